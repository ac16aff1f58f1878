"""Year-to-date area manager cards, built from the manually maintained sheet and joint-work log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.dates import (
    SHORT_MONTH_FORMAT,
    truncate_to_month,
    parse_sheet_date,
)
from fieldtally.functions.numbers import (
    mean,
    parse_number,
    ratio,
    total,
    truncate_to_long,
)
from fieldtally.functions.text import has_text, normalize_name, add_prefix
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables

SHEET_METRICS = (
    "call_days",
    "actual_dr_calls",
    "doctor_call_avg",
    "tier2_freq_pct",
    "total_cov_pct",
)

# Card metrics and their display captions.
CAPTIONS = {
    "days": "No. of Days",
    "calls": "No. of Calls",
    "reps_worked": "No. of TBMs Worked",
    "hqs_visited": "No. of HQs Visited",
    "total_cov_pct": "%Total Coverage",
    "tier2_freq_pct": "2 PC %Coverage",
    "call_average": "Call Average",
}


@dataclass(frozen=True)
class CardLayout:
    """Cell positions in the card template. Rows and columns are 1-based.

    Attributes:
        title: The row and column of the title.
        rows: The row of each displayed metric, keyed by its name in ``CAPTIONS``.
        column: The value column for a card that aggregates the whole sheet.
        months: The column for each month number, for a card that is updated through the year.
    """

    title: Sequence[int] = (1, 1)
    rows: Mapping[str, int] = MappingProxyType(
        dict(zip(CAPTIONS, (2, 3, 4, 5, 8, 9, 10)))
    )
    column: int = 3
    months: Mapping[int, int] = MappingProxyType(
        {month: 14 - month for month in range(1, 13)}
    )

    def __post_init__(self) -> None:
        rows = set(self.rows.values())
        columns = set(self.months.values())
        if not self.rows or self.rows.keys() - CAPTIONS.keys():
            raise ValueError(
                f"A card shows some of {list(CAPTIONS)}, not {list(self.rows)}"
            )
        if min(*self.title, self.column, *rows, *columns) < 1:
            raise ValueError("The rows and columns of a card count from 1")
        overlaps_title = self.title[0] in rows and self.title[1] in {
            self.column,
            *columns,
        }
        if (
            overlaps_title
            or len(rows) < len(self.rows)
            or len(columns) < len(self.months)
        ):
            raise ValueError("The layout puts two things into one cell of the card")

    def columns_of(self, months: Sequence[date]) -> dict[date, int]:
        """Map each month's start date to its column number."""
        month_starts = sorted({month.replace(day=1) for month in months})
        columns = {start: self.months.get(start.month) for start in month_starts}
        if not columns or len(set(columns.values()) - {None}) < len(columns):
            raise ValueError(
                f"The layout lacks a column for each of {list(map(str, month_starts))}"
            )
        return columns


DEFAULT_LAYOUT = CardLayout()


def cast_sheet_metrics(sheet: DataFrame) -> DataFrame:
    """Keep rows with a manager name and cast their metrics to numbers.

    Invalid cells and missing columns become null.
    """
    metrics = {
        name: parse_number(
            (F.col(name) if name in sheet.columns else F.lit(None)).cast("string")
        )
        for name in SHEET_METRICS
    }
    return sheet.filter(has_text("abm_name")).withColumns(metrics)


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Cast the metrics, normalise the name as ``manager``, and parse and label the month."""
    cleaned = cast_sheet_metrics(sheet).withColumns(
        {
            "abm_name": normalize_name("abm_name"),
            "month_start": truncate_to_month(
                parse_sheet_date(F.col("month_start").cast("string"))
            ),
        }
    )
    labelled = cleaned.withColumn(
        "month_label", F.date_format("month_start", SHORT_MONTH_FORMAT)
    )
    return labelled.withColumnRenamed("abm_name", "manager")


def attach_joint_work(sheet: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each manager's monthly ``reps_worked`` onto the cleaned sheet, defaulting to 0."""
    joined = lookup_join(sheet, counts, ["manager", "month_start"]).fillna(
        0, ["reps_worked"]
    )
    return joined.select(*sheet.columns, "reps_worked")


def manager_cards(joint_sheet: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the sheet into one card per manager and any additional grouping ``keys``.

    Two metrics keep the card's legacy definitions: ``reps_worked`` sums the monthly count over
    every row, and ``call_average`` is the midpoint of days and calls. ``calls_per_day`` is the
    average as the scorecards define it.
    """
    cards = joint_sheet.groupBy("manager", *keys).agg(
        truncate_to_long(total("call_days")).alias("days"),
        truncate_to_long(total("actual_dr_calls")).alias("calls"),
        F.sum("reps_worked").alias("reps_worked"),
        F.sum("reps_worked").alias("hqs_visited"),
        mean("total_cov_pct").alias("total_cov_pct"),
        mean("tier2_freq_pct").alias("tier2_freq_pct"),
    )
    return cards.withColumns(
        {
            "call_average": F.expr(
                "if(days != 0 OR calls != 0, days / 2 + calls / 2, NULL)"
            ),
            "calls_per_day": ratio("calls", "days"),
        }
    )


def card_cells(cards: DataFrame, layout: CardLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Explode each card into template cells: a title, and one cell per metric even if null."""
    cells = F.array(_title_cell(layout), *_metric_cells(layout, layout.column))
    return cards.select("manager", F.inline(cells))


def month_cells(
    joint_sheet: DataFrame, months: Sequence[date], layout: CardLayout
) -> DataFrame:
    """Build each month's metric cells, tagged with ``month_start``, and a title cell per manager.

    Metrics are cumulative through each month and include rows with a null month. A manager has no
    cells for months before their first row.
    """
    columns = [
        F.struct(F.lit(month).alias("month"), F.lit(column).alias("column"))
        for month, column in layout.columns_of(months).items()
    ]
    start = F.col("month_start")
    target_months = F.filter(
        F.array(*columns), lambda c: start.isNull() | (start <= c["month"])
    )
    cards = manager_cards(
        joint_sheet.select("*", F.inline(target_months)), "month", "column"
    )
    metric_cells = F.inline(F.array(*_metric_cells(layout, F.col("column"))))
    return union_tables(
        cards.select("manager", F.col("month").alias("month_start"), metric_cells),
        cards.select("manager")
        .distinct()
        .select("manager", F.inline(F.array(_title_cell(layout)))),
    )


def _title_cell(layout: CardLayout) -> Column:
    return _cell(*layout.title, "Title", add_prefix("ABM: ", "manager"), F.lit(None))


def _metric_cells(layout: CardLayout, column: Column | int) -> list[Column]:
    rows = layout.rows.items()
    return [
        _cell(row, column, CAPTIONS[name], F.lit(None), F.col(name))
        for name, row in rows
    ]


def _cell(
    row: int, column: Column | int, metric: str, title: Column, value: Column
) -> Column:
    return F.struct(
        F.lit(row).alias("row_no"),
        F.lit(column).alias("column_no"),
        F.lit(metric).alias("metric"),
        title.cast("string").alias("title"),
        value.cast("double").alias("value"),
    )
