"""Check the physical plan properties that determine whether queries scale on a cluster."""

from types import SimpleNamespace

import pytest

from fieldtally.operators.joins import lookup_join
from fieldtally.operators.visit_patterns import off_list_visits, shared_doctors
from fieldtally.paths import is_file
from fieldtally.plans import (
    coverage,
    effort,
    landed,
    leave,
    manager_cards,
    organization,
    report_checks,
    visits,
)
from fieldtally.plans.month import Month
from fieldtally.plans.monthly_run import MonthlyRun
from fieldtally.settings import SCORED_ROLES
from fieldtally.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    shared_root,
    shuffle_partitions,
)
from tests.builders import nov
from tests.compare import assert_rows, capture_physical_plans, collect_rows

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "Python", "InPandas")


def build_all_scorecards(spark, data_dir):
    return Month.load(spark, data_dir).scorecards(SCORED_ROLES)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        build_all_scorecards,
        coverage.coverage_by_month,
        landed.scan_manager_sheets,
        leave.leave_by_month,
        manager_cards.unlisted_companions,
        organization.hierarchy_conflicts,
        report_checks.leave_conflicts,
        report_checks.missing_reports,
        visits.off_list_visits,
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, tiny_dir, plan_of, query):
    plan = plan_of(query(spark, tiny_dir))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_visits_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of
):
    plan = plan_of(coverage.visit_days(spark, tiny_dir), "formatted")
    for pushed_filter in (
        "EqualTo(company_code,1757)",
        "LessThanOrEqual(work_date,2025-11-30)",
    ):
        assert pushed_filter in plan
    assert "specialty" not in plan and "filed_date" not in plan


def test_scorecards_scan_each_large_table_once(spark, tiny_dir, plan_of):
    plan = plan_of(build_all_scorecards(spark, tiny_dir), "formatted")
    for table in ("visits", "assignments", "daily_work", "leave_requests"):
        assert plan.count(f"{table}.parquet") == 1


@pytest.mark.parametrize(
    ("query", "table", "scratch_tables"),
    [
        (visits.off_list_visits, "visits", 1),
        (visits.shared_doctors, "visits", 0),
        (organization.team_hierarchy, "org_nodes", 3),
    ],
)
def test_large_inputs_are_scanned_once_with_few_scratch_tables(
    spark, tiny_dir, without_broadcasts, query, table, scratch_tables
):
    plans = capture_physical_plans(spark, lambda: query(spark, tiny_dir).collect())
    assert sum(plan.count(f"{table}.parquet") for plan in plans) == 1
    assert (
        sum("InsertIntoHadoopFsRelationCommand" in plan for plan in plans)
        == scratch_tables
    )


def test_aqe_splits_skewed_partition_in_visits_assignments_join(spark, make):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    visits_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS visit_id",
        "'E1' AS employee_code",
        "if(id % 4 > 0, 1, id) AS account_id",
        "DATE '2025-11-03' AS work_date",
    )
    off_list_df = off_list_visits(
        visits_df, session.createDataFrame(make.arrow("assignments", {}))
    )
    assert "skew=true" in capture_physical_plans(session, off_list_df.collect)[-1]


def test_shared_doctors_partition_count_scales_with_input_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    partition_counts = []
    for row_count in (600, 360_000):
        session.range(row_count).selectExpr(
            "id AS visit_id",
            "id % 2 AS account_id",
            "string(id % 3) AS division",
            "nullif(string(id % 5), '0') AS employee_code",
            "DATE '2025-11-03' + int(id % 7) AS work_date",
            "sha2(string(id), 256) AS brand",
        ).write.parquet(f"{tmp_path}/{row_count}", compression="none")
        shared_df = shared_doctors(
            session.read.parquet(f"{tmp_path}/{row_count}")
        ).drop("month_start")
        assert_rows(
            shared_df,
            [(account, ["0", "1", "2"], 4, row_count // 2, 7) for account in (0, 1)],
        )
        partition_counts.append(shared_df.rdd.getNumPartitions())
    assert partition_counts[0] == 1 and partition_counts[1] >= 3


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(spark, make):
    visits_df = make("visits", {})
    shared_df = shared_doctors(spark.createDataFrame(visits_df.rdd, visits_df.schema))
    assert shared_df.rdd.getNumPartitions() == shuffle_partitions(spark)


def test_name_list_and_typo_keys_are_not_broadcast(spark, tiny_dir):
    plans = capture_physical_plans(
        spark, lambda: manager_cards.unlisted_companions(spark, tiny_dir).collect()
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_leave_days_are_computed_once(spark, tiny_dir):
    plans = capture_physical_plans(
        spark, lambda: leave.leave_days(spark, tiny_dir).collect()
    )
    assert sum("masters.parquet" in plan for plan in plans) == 1


def test_total_days_does_not_pivot_on_activity(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "1")
    assert effort.total_days(session, tiny_dir).where("worked_days > 0").count() > 0


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (coverage.visit_days, 1),
        (coverage.missed_doctors, 1),
        (visits.plan_adherence, 2),
        (visits.shared_doctors, 3),
    ],
)
def test_distinct_day_counts_add_no_extra_shuffle(
    spark, tiny_dir, plan_of, query, shuffles
):
    assert plan_of(query(spark, tiny_dir)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    ("key", "salted"), [("if(id % 3 = 0, 0, id)", True), ("id", False)]
)
def test_lookup_join_is_salted_only_for_hot_keys(
    spark, plan_of, without_broadcasts, key, salted
):
    df = spark.range(1000).selectExpr(f"{key} AS key")
    assert (
        "_salt" in plan_of(lookup_join(df, spark.range(9).toDF("key"), ["key"]))
    ) == salted


@pytest.mark.parametrize(("size", "broadcast"), [(1000, True), (2_000_000, False)])
def test_lookup_join_broadcasts_only_small_tables(spark, plan_of, size, broadcast):
    plan = plan_of(lookup_join(spark.range(2_000_000), spark.range(size), ["id"]))
    assert ("Broadcast" in plan) == broadcast


def test_intermediate_results_are_materialized_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
        scoped_files += run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )[0]
    assert not any(is_file(spark, file) for file in scoped_files)
    assert outer_df.count() == materialize(spark.range(3)).count() == 3


def test_shared_root_prefers_checkpoint_dir_over_warehouse_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/data"}
    )
    assert shared_root(session) == "hdfs:/data"
    session.conf["spark.checkpoint.dir"] = "hdfs:/shared/"
    assert shared_root(session) == "hdfs:/shared"


def test_monthly_run_computes_shared_results_once(spark, make, tmp_path, plan_of):
    leave_dates = {"from_date": nov(3), "to_date": nov(4)}
    duplicate_request = {**leave_dates, "request_id": 1}
    tables = make.tables(
        roster=[
            {},
            {},
            {"employee_code": None},
            {"employee_code": "E2", "division": None},
        ],
        leave_requests=[
            leave_dates,
            duplicate_request,
            {**leave_dates, "employee_code": None, "leave_type": None},
        ],
    )
    run = MonthlyRun(tables, str(tmp_path))
    reference_month = Month(tables)
    outputs = run.publish()
    for materialized_df, expected_df in [
        (run.month.leave_days, reference_month.leave_days),
        (run.month.stored_team, reference_month.team),
    ]:
        assert "Join" not in plan_of(materialized_df)
        assert_rows(materialized_df, collect_rows(expected_df))
    assert_rows(outputs["leave_days"][0].read().select("days"), [(2,)] * 3)
    assert_rows(
        outputs["rep_scorecard"][0].read().select("leaves"), [(4,), (4,), (0,), (0,)]
    )

    # One query lists the divisions and one finds their empty sheets; neither reruns per sheet.
    plans = capture_physical_plans(
        spark, lambda: run.scorecards.publish_reports(str(tmp_path))
    )
    assert sum("HashAggregate" in plan for plan in plans) == 2
