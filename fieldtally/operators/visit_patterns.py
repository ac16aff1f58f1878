"""Visit analysis: doctor list compliance, tour plan adherence, overlap, reach and call gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.bitmasks import day_bit, count_days, agg_days_mask
from fieldtally.functions.dates import truncate_to_month
from fieldtally.functions.numbers import coalesce_zero, total
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.ordering import with_cumulative_counts, quantile
from fieldtally.operators.relational import union_tables
from fieldtally.settings import TIERS
from fieldtally.workspace import materialize, estimate_num_partitions

# account_id comes first because Spark sorts fastest when the leading key has high cardinality.
_ACCOUNT_EMPLOYEE_KEYS = ("account_id", "employee_code")

# 2**14 registers give a standard error of 0.8%, in sketches of at most 8 KB.
_SKETCH_BITS = 14

# This much compressed input holds up to a million calls, or a few hundred MB of aggregation state.
_VISIT_BYTES_PER_TASK = 8 << 20


def assignment_intervals(assignments: DataFrame) -> DataFrame:
    """Collect the assignment date intervals (``spells``) for each employee and account.

    Assignments are deduplicated by start date, so the array size is bounded by the date range.
    Intervals contained in an earlier one are dropped.
    """
    end_date = F.max(F.coalesce("deactivated_on", F.lit(date.max))).alias("ends")
    by_start = (
        assignments.filter(all_not_null(*_ACCOUNT_EMPLOYEE_KEYS))
        .groupBy(*_ACCOUNT_EMPLOYEE_KEYS, "effective_on")
        .agg(end_date)
    )
    preceding_window = (
        Window.partitionBy(*_ACCOUNT_EMPLOYEE_KEYS)
        .orderBy(F.asc_nulls_last("effective_on"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_coverage = F.coalesce(
        F.col("ends") > F.max("ends").over(preceding_window), F.lit(True)
    )
    intervals = by_start.withColumn(
        "spell", F.when(extends_coverage, F.struct("effective_on", "ends"))
    )
    return intervals.groupBy(*_ACCOUNT_EMPLOYEE_KEYS).agg(
        F.collect_list("spell").alias("spells")
    )


def off_list_visits(visits: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find calls on accounts ``never_assigned`` to the employee, or ``not_in_force`` on that day.

    The intervals are materialized and visits are deduplicated by id alone, so nothing depends on the
    join's partitioning. Adaptive query execution can then split a skewed join key, without a
    separate pass to detect it.
    """
    call_cols = ["visit_id", "employee_code", "account_id", "work_date"]
    calls = visits.filter(all_not_null(*call_cols)).select(*call_cols)
    is_assigned = F.exists(
        "spells",
        lambda interval: F.col("work_date").between(
            interval["effective_on"], interval["ends"]
        ),
    )
    reason = F.when(F.isnull("spells"), "never_assigned").otherwise("not_in_force")
    joined = calls.join(
        materialize(assignment_intervals(assignments)),
        list(_ACCOUNT_EMPLOYEE_KEYS),
        "left",
    )
    off_list = joined.filter(~is_assigned.eqNullSafe(True)).select(
        *call_cols, reason.alias("reason")
    )
    return off_list.dropDuplicates(["visit_id"])


def shared_doctors(visits: DataFrame) -> DataFrame:
    """Find accounts visited by multiple divisions in a month, and count the overlapping days.

    Calls are reduced in three stages: deduplicate, aggregate per account and employee, then
    aggregate each account's divisions. Each task emits one row per group, so even a hot key such as
    a catch-all account or a shared login receives only a few rows from each task. There are nearly
    as many groups as calls, so the partition count scales with table size to bound memory per task.
    """
    keys = ["account_id", "month_start"]
    call_cols = ["account_id", "visit_id", "division", "employee_code", "work_date"]
    num_partitions = estimate_num_partitions(visits, _VISIT_BYTES_PER_TASK)
    calls = visits.filter(all_not_null("account_id", "division", "work_date")).select(
        *call_cols
    )
    by_employee = (
        _repartition_into_buckets(calls, call_cols, num_partitions)
        .distinct()
        .withColumn("month_start", truncate_to_month("work_date"))
        .groupBy(*keys, "employee_code", "division", "lane")
        .agg(F.count("*").alias("calls"), agg_days_mask("work_date").alias("days"))
    )

    # An employee with calls in multiple divisions is counted only under the first division.
    employee_window = Window.partitionBy(*keys, "employee_code", "lane").orderBy(
        "division"
    )
    is_first_employee_row = all_not_null("employee_code") & (
        F.row_number().over(employee_window) == 1
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("employees", "calls")]

    def aggregate_by_division(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "division", "lane").agg(
            *sum_exprs, F.bit_or("days").alias("days")
        )

    employees = _repartition_into_buckets(
        by_employee, [*keys, "employee_code"], num_partitions
    )
    partial_totals = aggregate_by_division(
        employees.withColumn("employees", is_first_employee_row.cast("long"))
    )
    accounts = (
        aggregate_by_division(
            _repartition_into_buckets(partial_totals, keys, num_partitions)
        )
        .groupBy(*keys, "lane")
        .agg(
            *sum_exprs,
            F.collect_list(F.struct("division", "days")).alias("by_division"),
        )
    )
    return accounts.filter(F.size("by_division") > 1).select(
        *keys,
        F.sort_array("by_division.division").alias("divisions"),
        "employees",
        "calls",
        count_days(_overlapping_days_mask("by_division.days")).alias("clash_days"),
    )


def plan_adherence(plan: DataFrame, visits: DataFrame) -> DataFrame:
    """Compare planned and actual calls for each employee and month with a plan.

    A planned call is ``kept`` if made on the planned day, ``moved`` if the account was visited on
    another day of the month, and ``dropped`` otherwise. Calls made without a plan are ``unplanned``.
    """
    calls = union_tables(
        plan.select(
            *_ACCOUNT_EMPLOYEE_KEYS,
            F.col("plan_date").alias("day"),
            day_bit("plan_date").alias("due"),
        ),
        visits.select(
            *_ACCOUNT_EMPLOYEE_KEYS,
            F.col("work_date").alias("day"),
            day_bit("work_date").alias("made"),
        ),
    )
    account_masks = (
        calls.filter(all_not_null(*_ACCOUNT_EMPLOYEE_KEYS, "day"))
        .groupBy(*_ACCOUNT_EMPLOYEE_KEYS, truncate_to_month("day").alias("month_start"))
        .agg(
            coalesce_zero(F.bit_or("due")).alias("due"),
            coalesce_zero(F.bit_or("made")).alias("made"),
        )
    )
    missed_count = F.expr("bit_count(due & ~made)")
    monthly_totals = account_masks.groupBy("employee_code", "month_start").agg(
        F.expr("sum(bit_count(due)) AS planned"),
        F.expr("sum(bit_count(due & made)) AS kept"),
        total(F.when(F.col("made") != 0, missed_count)).alias("moved"),
        total(F.when(F.col("made") == 0, missed_count)).alias("dropped"),
        F.expr("sum(bit_count(made & ~due)) AS unplanned"),
    )
    return monthly_totals.filter("planned > 0")


def doctor_reach(visits: DataFrame) -> DataFrame:
    """Estimate distinct ``doctors`` per division, brand and month, with brand and division rollups.

    HyperLogLog sketches are built once at the finest grain and merged for the rollups.
    """
    monthly_sketches = (
        visits.filter(all_not_null("division", "brand", "account_id", "work_date"))
        .groupBy(
            "division", "brand", truncate_to_month("work_date").alias("month_start")
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("account_id", _SKETCH_BITS).alias("seen"),
        )
    )
    keys = ["division", "brand", "month_start"]
    rollups = monthly_sketches.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("rows").alias("visit_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("doctors"),
    )
    scope = (
        F.when(F.isnull("brand"), "division")
        .when(F.isnull("month_start"), "brand")
        .otherwise("brand_month")
    )
    return rollups.select(scope.alias("scope"), "*")


def visit_gaps(visits: DataFrame) -> DataFrame:
    """Summarize the days between an employee's consecutive calls on a doctor, per division and tier.

    Gaps are whole days, so a small histogram gives exact quantiles.
    """
    keys = ["division", "tier"]
    calls = visits.filter(
        all_not_null("division", *_ACCOUNT_EMPLOYEE_KEYS, "work_date")
        & F.col("tier").isin(*TIERS)
    )
    # Each set's size is bounded by the date range, regardless of the number of calls.
    visit_dates = calls.groupBy(*_ACCOUNT_EMPLOYEE_KEYS, *keys).agg(
        F.sort_array(F.collect_set("work_date")).alias("dates")
    )
    next_dates = F.slice("dates", 2, F.size("dates"))
    gap = F.explode(F.zip_with(next_dates, "dates", F.datediff)).alias("gap")
    histogram = (
        visit_dates.select(*keys, gap)
        .filter(all_not_null("gap"))
        .groupBy(*keys, "gap")
        .count()
    )
    grouped = with_cumulative_counts(histogram, keys, "gap").groupBy(*keys)
    return grouped.agg(
        F.sum("count").alias("gaps"),
        quantile("gap", 50).alias("median_gap"),
        quantile("gap", 90).alias("p90_gap"),
        F.max("gap").alias("max_gap"),
    )


def _repartition_into_buckets(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition by ``keys``. Grouping by the bucket id ``lane`` needs no further shuffle."""
    bucket_id = F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
    return df.withColumn("lane", bucket_id).repartitionById(num_partitions, "lane")


def _overlapping_days_mask(masks_col: str) -> Column:
    """Return a bitmask of the days set in at least two masks of the array."""

    def build_state(once: Column, twice: Column) -> Column:
        return F.struct(once.alias("once"), twice.alias("twice"))

    def merge_mask(acc: Column, mask: Column) -> Column:
        once, twice = acc["once"], acc["twice"]
        return build_state(once.bitwiseOR(mask), twice.bitwiseOR(once.bitwiseAND(mask)))

    empty_mask = F.lit(0).cast("long")
    return F.aggregate(masks_col, build_state(empty_mask, empty_mask), merge_mask)[
        "twice"
    ]
