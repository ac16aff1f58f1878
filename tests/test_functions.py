import random
import sys
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldtally import Period
from fieldtally.functions import bitmasks, dates, numbers, text
from fieldtally.functions.predicates import null_safe_not_in
from tests.builders import nov
from tests.compare import assert_rows


def assert_maps(make, data_type, column_fn, expected):
    df = make.frame(f"cell {data_type}", [(value,) for value in expected])
    assert_rows(df.withColumn("result", column_fn(F.col("cell"))), expected.items())


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_normalize_name_only_trims_and_lowercases(make):
    expected = {
        "\t\xa0RENÉ  O'Dell . ": "rené  o'dell .",
        text.WHITE_SPACE: "",
        "A\xa0B": "a\xa0b",
        None: None,
    }
    assert_maps(make, "string", text.normalize_name, expected)


def test_split_names_splits_on_commas_only(make):
    expected = {
        "Rep One, REP TWO,": ["rep one", "rep two"],
        "a; b": ["a; b"],
        " ,,": [],
        None: None,
    }
    assert_maps(make, "string", text.split_names, expected)


def test_null_safe_not_in_keeps_nulls(make):
    expected = {"Saved": False, "saved": True, None: True}
    assert_maps(make, "string", lambda _: null_safe_not_in("cell", ["Saved"]), expected)


def test_parse_number_accepts_only_finite_decimals(make):
    valid = {" 21 ": 21.0, "2.1500E+01": 21.5, "-.5": -0.5, "+3.": 3.0}
    invalid = [
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "85%",
        "1,204",
        "0x1p3",
        "1e999",
        ".",
        "",
        "1\n",
    ]
    assert_maps(
        make, "string", numbers.parse_number, valid | dict.fromkeys([*invalid, None])
    )


def test_percentages_match_numpy_at_two_decimals(make):
    pairs = [(part, base) for base in range(1, 170) for part in range(base + 1)]
    percentages = make.frame("part long, base long", pairs).select(
        "*", numbers.percent("part", "base")
    )
    assert_rows(
        percentages, [(p, b, float(np.round(p / b * 100, 2))) for p, b in pairs]
    )
    assert_maps(
        make,
        "double",
        numbers.round_two_decimals,
        {0.125: 0.12, 1.015: 1.01, 0.375: 0.38},
    )


def test_truncate_to_long_tolerates_floating_point_error(make):
    expected = {2.5: 2, -2.5: -2, 0.9999999999999999: 1, 1e30: None}
    assert_maps(make, "double", numbers.truncate_to_long, expected)


def test_cap_treats_null_as_zero(make):
    pairs = make.frame("achieved long, assigned long", [(5, 3), (None, 3), (2, None)])
    assert_rows(pairs.select(numbers.cap("achieved", "assigned")), [(3,), (0,), (0,)])


def test_parse_sheet_date(make):
    valid = {"2025-03-15": date(2025, 3, 15), "45717": date(2025, 3, 1)}
    invalid = [
        "2025-02-30",
        "2025-3-1",
        " 2025-03-01",
        "2025-03-01\n",
        "2025",
        "457170",
        "45717.0",
    ]
    assert_maps(
        make, "string", dates.parse_sheet_date, valid | dict.fromkeys([*invalid, None])
    )


def test_parse_log_date(make):
    valid = {
        "3-1-25": date(2025, 1, 3),
        "31-12-68": date(2068, 12, 31),
        "01-01-69": date(1969, 1, 1),
        "29-02-00": date(2000, 2, 29),
    }
    invalid = [
        "29-02-25",
        "00-01-25",
        "01-13-25",
        "03/11/25",
        "03-11-2025",
        "3-11-5",
        " 03-11-25",
    ]
    assert_maps(
        make, "string", dates.parse_log_date, valid | dict.fromkeys([*invalid, None])
    )


@pytest.mark.parametrize("weekly_off", [0, 4, 6])
def test_working_days_match_brute_force_count(make, weekly_off):
    rng = random.Random(weekly_off)
    cases = [(0, None, nov(1), [])]
    expected = [(0, [], 0)]
    for case_id in range(1, 300):
        start = nov(rng.randint(1, 30))
        end = start + timedelta(rng.randint(-3, 40))
        holidays = [nov(day) for day in rng.sample(range(1, 31), 5)]
        date_range = (
            start + timedelta(offset) for offset in range((end - start).days + 1)
        )
        working_days = [
            day
            for day in date_range
            if day.weekday() != weekly_off and day not in holidays
        ]
        cases.append((case_id, start, end, holidays))
        expected.append((case_id, working_days, len(working_days)))
    interval_args = F.col("first"), F.col("last"), "holidays", weekly_off
    intervals = make.frame("id int, first date, last date, holidays array<date>", cases)
    result = intervals.select(
        "id",
        dates.working_dates(*interval_args),
        dates.count_working_days(*interval_args),
    )
    assert_rows(result, expected)


def test_date_range_mask_includes_day_31(make):
    def build_mask_to_month_end(start):
        return bitmasks.date_range_mask(start, F.lit(date(2025, 10, 31)))

    expected = {
        date(2025, 10, 1): bitmasks.first_n_days_mask(31),
        date(2025, 10, 31): 1 << 31,
        nov(1): 0,
    }
    assert_maps(make, "date", build_mask_to_month_end, expected)


def test_each_id_maps_to_a_unique_bit(make):
    ids = [*range(-70, 70), 2**63 - 1, -(2**63)]
    blocks = make.frame("id long", [(i,) for i in ids * 2]).groupBy(
        bitmasks.id_block("id")
    )
    masks = blocks.agg(F.bit_or(bitmasks.id_bit("id")).alias("ids"))
    assert_rows(masks.agg(F.sum(F.bit_count("ids"))), [(len(ids),)])


def test_period_must_be_within_one_month():
    assert Period.of_month(2024, 2).end == date(2024, 2, 29)
    assert Period.of_month(2026, 1).previous_month().label == "Dec 2025"
    for start, end in [(nov(5), nov(4)), (nov(5), date(2025, 12, 5))]:
        with pytest.raises(ValueError, match="within one month"):
            Period(start, end)
