"""Streaming feeds over the visits table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.bitmasks import day_bit, id_bit, id_block
from fieldtally.functions.dates import truncate_to_month
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.extracts import (
    filter_approved_doctor_calls,
    filter_scored_calls,
)
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables
from fieldtally.operators.specialties import specialty_map
from fieldtally.settings import TIERS
from fieldtally.sinks.stored_table import (
    StoredTable,
    partition_by_id_range,
    partition_by_month,
)
from fieldtally.sources.tables import read_table, stream_table
from fieldtally.streaming.feed import Feed
from fieldtally.workspace import materialize, resolve_output_folder

UNMAPPED = "UNMAPPED"


def daily_visits_feed(visits: DataFrame, masters: DataFrame, folder: str) -> Feed:
    """Maintain call counts per division, day and standard specialty, deduplicated by visit id.

    A duplicate can arrive arbitrarily late, so every id must be retained. A state table stores them
    as bitmaps with one bit per visit, whereas ``dropDuplicates`` would keep a state row for each.
    """
    spark = visits.sparkSession
    daily_keys = ["division", "work_date", "specialty_group"]
    seen_ids_table = StoredTable(
        spark,
        f"{folder}/seen_ids",
        "block bigint, ids bigint",
        ["block"],
        partition_by_id_range("block", 20),
    )
    daily_table = StoredTable(
        spark,
        f"{folder}/daily_visits",
        "division string, work_date date, specialty_group string, calls bigint, late_calls bigint",
        daily_keys,
        partition_by_month("work_date"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = seen_ids_table.matching(batch_df, ["block"], before=batch_id).toDF(
            "block", "seen"
        )
        new_calls = lookup_join(batch_df, seen_ids, ["block"]).filter(
            "ids & coalesce(seen, 0) = 0"
        )
        block_counts = (
            lookup_join(new_calls, specialty_map(masters), ["specialty"])
            .withColumn(
                "specialty_group", F.coalesce("standard_specialty", F.lit(UNMAPPED))
            )
            .groupBy(*daily_keys, "block")
            .agg(
                F.expr("bit_count(bit_or(ids)) AS calls"),
                F.expr(
                    "bit_count(bit_or(if(filed_date > work_date, ids, 0))) AS late_calls"
                ),
            )
        )
        daily_table.accumulate(
            block_counts, batch_id, calls=F.sum("calls"), late_calls=F.sum("late_calls")
        )
        ids_by_block = union_tables(batch_df, seen_ids.toDF("block", "ids")).groupBy(
            "block"
        )
        seen_ids_table.upsert(ids_by_block.agg(F.bit_or("ids").alias("ids")), batch_id)

    calls = filter_scored_calls(visits).filter(all_not_null("division", "work_date"))
    bitmap_columns = id_block("visit_id").alias("block"), id_bit("visit_id").alias(
        "ids"
    )
    detail_columns = ["division", "work_date", "filed_date", "specialty"]
    return Feed(
        calls.select(*bitmap_columns, *detail_columns), process_batch, daily_table
    )


def attainment_feed(visits: DataFrame, folder: str) -> Feed:
    """Maintain counts of doctors visited (``seen``) and on target (``met``) per employee, month and tier.

    A state table stores a bitmask of the days on which each doctor was visited. Each micro-batch
    merges in its days and increments the counts only for doctors that newly cross a threshold.
    """
    spark = visits.sparkSession
    group_keys = ["employee_code", "month_start", "tier"]
    doctor_keys = [*group_keys, "account_id"]
    group_schema = "employee_code string, month_start date, tier int"
    doctor_days_table = StoredTable(
        spark,
        f"{folder}/doctor_days",
        f"{group_schema}, account_id bigint, days bigint, days_before bigint",
        doctor_keys,
        partition_by_month(),
    )
    attainment_table = StoredTable(
        spark,
        f"{folder}/attainment",
        f"{group_schema}, seen bigint, met bigint",
        group_keys,
        partition_by_month(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days_before = F.expr("bit_or(if(is_stored, days, 0))")
        updated_doctors = doctor_days_table.accumulate(
            batch_df, batch_id, days=F.bit_or("days"), days_before=days_before
        )
        increments = updated_doctors.selectExpr(
            *group_keys,
            "bigint(days_before = 0) AS seen",
            "bigint(bit_count(days_before) < tier AND bit_count(days) >= tier) AS met",
        )
        attainment_table.accumulate(
            increments, batch_id, seen=F.sum("seen"), met=F.sum("met")
        )

    is_valid = all_not_null("employee_code", "account_id", "work_date") & F.col(
        "tier"
    ).isin(*TIERS)
    calls = (
        filter_scored_calls(visits)
        .filter(is_valid)
        .withColumn("month_start", truncate_to_month("work_date"))
    )
    return Feed(
        calls.select(*doctor_keys, day_bit("work_date").alias("days")),
        process_batch,
        attainment_table,
    )


def plan_matches_feed(tour_plan: DataFrame, visits: DataFrame, folder: str) -> Feed:
    """Maintain every planned call with its first matching visit, regardless of arrival order.

    A stream-stream join would keep every row in state and pair all plans and visits of a call.
    Instead, visits are aggregated to one stored row per call, and plans look that row up when they
    arrive and again whenever it changes.
    """
    spark = visits.sparkSession
    call_keys = ["account_id", "employee_code", "plan_date", "month_start"]
    schema = """
        employee_code string, account_id bigint, plan_date date, month_start date,
        first_visit_id bigint
    """
    made_calls_table = StoredTable(
        spark, f"{folder}/made_calls", schema, call_keys, partition_by_month()
    )
    planned_calls_table = StoredTable(
        spark,
        f"{folder}/planned_calls",
        f"plan_id bigint, {schema}",
        ["plan_id"],
        partition_by_month(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_visits = batch_df.filter(F.isnull("plan_id"))
        updated_calls = made_calls_table.accumulate(
            new_visits, batch_id, first_visit_id=F.min("first_visit_id")
        )

        new_plans = materialize(
            batch_df.filter(all_not_null("plan_id")).drop("first_visit_id")
        )
        new_plans = lookup_join(
            new_plans,
            made_calls_table.matching(new_plans, call_keys, before=batch_id),
            call_keys,
        )
        plans = union_tables(
            new_plans,
            planned_calls_table.matching(updated_calls, call_keys, before=batch_id),
        )
        joined_plans = lookup_join(
            plans,
            updated_calls.withColumnRenamed("first_visit_id", "latest"),
            call_keys,
        )
        first_visit = F.min(F.least("first_visit_id", "latest")).alias("first_visit_id")
        planned_calls_table.upsert(
            joined_plans.groupBy("plan_id", *call_keys).agg(first_visit), batch_id
        )

    plans_and_visits = union_tables(
        filter_approved_doctor_calls(tour_plan).select(
            "employee_code", "account_id", "plan_date", "plan_id"
        ),
        filter_scored_calls(visits).selectExpr(
            "employee_code",
            "account_id",
            "work_date AS plan_date",
            "visit_id AS first_visit_id",
        ),
    ).withColumn("month_start", truncate_to_month("plan_date"))
    return Feed(
        plans_and_visits.filter(all_not_null(*call_keys)),
        process_batch,
        planned_calls_table,
    )


def stream_daily_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available visits and return the updated daily call counts."""
    visits = stream_table(spark, data_dir, "visits")
    masters = read_table(spark, data_dir, "masters")
    return daily_visits_feed(
        visits, masters, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_frequency_attainment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available visits and return the updated attainment counts."""
    visits = stream_table(spark, data_dir, "visits")
    return attainment_feed(visits, resolve_output_folder(spark, output_dir)).catch_up()


def stream_plan_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match planned calls against all available visits and return them, matched or not."""
    feed = plan_matches_feed(
        stream_table(spark, data_dir, "tour_plan"),
        stream_table(spark, data_dir, "visits"),
        resolve_output_folder(spark, output_dir),
    )
    is_fulfilled = all_not_null("first_visit_id").alias("kept")
    return feed.catch_up().select(
        "plan_id",
        "employee_code",
        "account_id",
        "plan_date",
        is_fulfilled,
        "first_visit_id",
    )
