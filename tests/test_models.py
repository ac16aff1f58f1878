"""Check that the models outperform their baselines on the holdout month."""

import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fieldtally.models.call_forecast import forecast_calls, forecast_month_calls
from fieldtally.models.miss_risk import predict_frequency_miss
from fieldtally.models.outcomes_sql import FORECAST_OUTCOMES, MISS_OUTCOMES, WORK_HABITS
from fieldtally.models.segments import (
    HABIT_FEATURES,
    assign_segments,
    segment_employees,
)
from fieldtally.settings import DEFAULTS
from tests.builders import nov
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    read_csv_lines,
    collect_rows,
    run_sql,
)


def truncate_to_mid_month(source_dir, target_dir, name):
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    pq.write_table(
        table.filter(pc.field("work_date") <= nov(15)), target_dir / f"{name}.parquet"
    )


def read_published_errors(metrics_dir):
    _, (_, model_error, baseline_error) = read_csv_lines(metrics_dir)
    return float(model_error), float(baseline_error)


def test_miss_risk_beats_previous_month_miss_rate_baseline(spark, data_dir, tmp_path):
    scored_df = predict_frequency_miss(spark, data_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        scored_df.drop("risk"), MISS_OUTCOMES.format("2025-11-01"), data_dir
    )
    pdf = scored_df.toPandas()
    october_rate = np.mean(
        [row[-1] for row in run_sql(MISS_OUTCOMES.format("2025-10-01"), data_dir)[1]]
    )
    model_brier, baseline_brier = (
        ((pred - pdf.missed) ** 2).mean() for pred in (pdf.risk, october_rate)
    )
    assert pdf.risk.between(0, 1).all()
    assert model_brier <= 0.85 * baseline_brier
    published_errors = read_published_errors(tmp_path / "Miss risk error - Nov 2025")
    assert published_errors == pytest.approx((model_brier, baseline_brier))


def test_miss_risk_ignores_visits_after_mid_month(spark, tiny_dir, tmp_path):
    truncate_to_mid_month(tiny_dir, tmp_path, "visits")
    shutil.copy(f"{tiny_dir}/assignments.parquet", tmp_path)
    input_dirs = str(tmp_path), tiny_dir
    mid_month_df, full_df = (
        predict_frequency_miss(spark, path).drop("missed") for path in input_dirs
    )
    assert_rows(mid_month_df, collect_rows(full_df))


def test_forecast_beats_previous_month_baseline(spark, data_dir, tmp_path):
    forecasts_df = forecast_month_calls(spark, data_dir, output_dir=str(tmp_path))
    outcomes = run_sql(FORECAST_OUTCOMES, data_dir)[1]
    assert_rows(forecasts_df.drop("forecast_calls"), [row[:3] for row in outcomes])
    pdf = forecasts_df.toPandas()
    model_error = (pdf.forecast_calls - pdf.actual_calls).abs().median()
    baseline_error = np.median(
        [abs(october_calls - actual) for _, _, actual, october_calls in outcomes]
    )
    assert (pdf.forecast_calls >= pdf.calls_so_far).all()
    assert np.isfinite(pdf.forecast_calls).all()
    assert model_error <= 0.85 * baseline_error
    published_errors = read_published_errors(
        tmp_path / "Call forecast error - Nov 2025"
    )
    assert published_errors == pytest.approx((model_error, baseline_error), abs=1)


def test_forecast_ignores_reports_after_mid_month(spark, small_dir, tmp_path):
    truncate_to_mid_month(small_dir, tmp_path, "daily_work")
    mid_month_df, full_df = (
        forecast_month_calls(spark, path) for path in (str(tmp_path), small_dir)
    )
    assert_rows(
        mid_month_df.drop("actual_calls"), collect_rows(full_df.drop("actual_calls"))
    )


def test_forecast_uses_only_current_month_for_new_employees(make):
    reports_df = make(
        "daily_work", {"doctor_calls": 13}, {"employee_code": "E2", "doctor_calls": -5}
    )
    forecasts_df = forecast_calls(reports_df, DEFAULTS.period, DEFAULTS.weekly_off)
    assert_rows(
        forecasts_df.select("employee_code", "forecast_calls"),
        [("E1", 25.0), ("E2", -5.0)],
    )


def test_segments_are_compact_and_converged(spark, data_dir, tmp_path):
    segmented_df = segment_employees(spark, data_dir, str(tmp_path))
    assert_matches_sql(segmented_df.drop("segment"), WORK_HABITS, data_dir)
    pdf = segmented_df.toPandas()
    features = pdf[list(HABIT_FEATURES)].to_numpy()
    segments = pdf.segment.to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2}
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(3)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((scaled - centroids[segments]) ** 2).sum() <= 0.7 * (scaled**2).sum()
    assert sum(
        int(line[1]) for line in read_csv_lines(tmp_path / "Working styles")[1:]
    ) == len(scaled)


@pytest.mark.parametrize("delays", [[1.0], [0.1] * 5, [1.0, 1.0, 2.0]])
def test_handles_fewer_distinct_feature_vectors_than_segments(make, delays):
    schema = ", ".join(f"{name} double" for name in HABIT_FEATURES)
    segmented_df = assign_segments(
        make.frame(schema, [(0.3, 7.0, delay) for delay in delays])
    )
    assert segmented_df.select("segment").distinct().count() == len(set(delays))
