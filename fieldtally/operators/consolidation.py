"""Year-to-date consolidation of the manager sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import mean, coalesce_zero, total
from fieldtally.functions.text import has_text
from fieldtally.operators.cards import cast_sheet_metrics
from fieldtally.operators.relational import union_tables

SUM_COLUMNS = ("call_days", "actual_dr_calls")
AVG_COLUMNS = ("doctor_call_avg", "tier2_freq_pct", "total_cov_pct")


def consolidate(sheet: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute each manager's total days and calls, and the unweighted means of the three ratios.

    Names are not normalised, so misspellings stand out in the summary. A metric that is absent from
    the sheet, or listed in its rows' ``missing_fields``, is null rather than 0.
    """

    def sum_metric(name: str) -> Column:
        has_column = F.lit(name in sheet.columns)
        if "missing_fields" in sheet.columns:
            has_column = ~F.array_contains("missing_fields", name)
        return F.sum(F.when(has_column, coalesce_zero(name))).alias(name)

    means = (mean(name).alias(name) for name in AVG_COLUMNS)
    return (
        cast_sheet_metrics(sheet)
        .groupBy(*within, "abm_name")
        .agg(*map(sum_metric, SUM_COLUMNS), *means)
    )


def consolidation_totals(sheet: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling a summary with its source sheet."""
    name_flags = sheet.select(has_text("abm_name").alias("is_named"))
    return union_tables(name_flags, summary).agg(
        F.count("is_named").alias("sheet_rows"),
        F.count_if(~F.col("is_named")).alias("blank_rows"),
        F.count("abm_name").alias("managers"),
        *(total(name).alias(name) for name in SUM_COLUMNS),
        *(F.avg(name).alias(name) for name in AVG_COLUMNS),
    )
