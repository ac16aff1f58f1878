"""Metrics for zone and national managers, rolled up from their teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import percent, ratio, total
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.extracts import filter_by_role
from fieldtally.operators.hierarchy import attach_node, primary_territories
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import rank_within_group
from fieldtally.operators.relational import unpivot_metrics
from fieldtally.settings import NATIONAL_MANAGER, REP, ZONE_MANAGER
from fieldtally.workspace import materialize

# Scorecard metrics used as inputs to the rollups.
TEAM_METRICS = (
    "call_days",
    "actual_calls",
    "assigned",
    "visited",
    "tier2_assigned",
    "tier2_met",
    "tier2_seen",
)

# Maps each summary metric's source column to its published label, in display order.
SUMMARY_METRICS = {
    "coverage_pct": "% Coverage For TBMs",
    "call_average": "Call Average Team For TBMs",
    "tier2_met_pct": "2 PC % Frequency For TBMs",
    "tier2_seen_pct": "2 PC % Cov For TBMs",
    "call_days": "FW days",
    "actual_calls": "No of Calls Made",
}


def reporting_divisions(roster: DataFrame) -> DataFrame:
    """Return the divisions that have a representative and therefore get their own reports."""
    return (
        filter_by_role(roster, REP)
        .filter(all_not_null("division"))
        .select("division")
        .distinct()
    )


def team_managers(team: DataFrame) -> DataFrame:
    """Return each division's distinct zone and national managers, including unresolved ones."""
    return team.select("division", _explode_manager_levels()).distinct()


def team_rollups(team: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute team ratios per zone and national node from ``metrics`` with one row per employee.

    Each is a ratio of team sums, so representatives with more assigned doctors carry more weight.
    """
    members = team.join(metrics, "employee_code", "left").select(
        "*", _explode_manager_levels()
    )
    by_node = members.filter(all_not_null("node_code")).groupBy(
        "designation", "node_code"
    )
    return by_node.agg(
        F.count("*").alias("reps"),
        percent(F.sum("visited"), F.sum("assigned")).alias("coverage_pct"),
        ratio(F.sum("actual_calls"), F.sum("call_days")).alias("call_average"),
        percent(F.sum("tier2_met"), F.sum("tier2_assigned")).alias("tier2_met_pct"),
        percent(F.sum("tier2_seen"), F.sum("tier2_assigned")).alias("tier2_seen_pct"),
    )


def leader_effort(roster: DataFrame, nodes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Aggregate zone managers' own days and calls by employee code and by national node."""
    managers = primary_territories(roster, ZONE_MANAGER)
    managers = lookup_join(
        managers, reporting_divisions(roster), ["division"], "left_semi"
    )
    managers = attach_node(managers, nodes, "territory", national_code="parent_code")
    rollup_keys = F.stack(
        F.lit(2),
        F.lit(ZONE_MANAGER),
        "employee_code",
        F.lit(NATIONAL_MANAGER),
        "national_code",
    )
    manager_effort = managers.join(metrics, "employee_code", "left").select(
        "call_days", "actual_calls", rollup_keys.alias("designation", "code")
    )
    by_leader = manager_effort.filter(all_not_null("code")).groupBy(
        "designation", "code"
    )
    return by_leader.agg(
        F.count("*").alias("zone_managers"),
        total("call_days").alias("call_days"),
        total("actual_calls").alias("actual_calls"),
    )


def leadership_summary(
    team: DataFrame, nodes: DataFrame, rollups: DataFrame, effort: DataFrame
) -> DataFrame:
    """Combine ``team_rollups`` and ``leader_effort`` into one row per division, manager and metric.

    Metrics that cannot be attributed to the manager are kept as nulls, so that gaps in the org
    sheets are visible in the report.
    """
    managers = attach_node(
        team_managers(team), nodes, "node_code", employee_code="employee_code"
    )
    is_zone = F.col("designation") == ZONE_MANAGER
    effort_join_key = F.when(is_zone, F.col("employee_code")).otherwise(
        F.col("node_code")
    )
    wide = (
        managers.join(rollups, ["designation", "node_code"], "left")
        .withColumn("code", effort_join_key)
        .join(effort, ["designation", "code"], "left")
    )
    id_cols = ["division", "designation", "node_code", "manager_name", "employee_code"]
    metric_order = F.array_position(
        F.lit(list(SUMMARY_METRICS.values())), F.col("metric")
    )
    return unpivot_metrics(wide, id_cols, SUMMARY_METRICS, "metric", "value").select(
        *id_cols, metric_order.cast("int").alias("metric_order"), "metric", "value"
    )


def summary_order() -> list[Column]:
    """Return the summary sort keys: national rows by metric, then zone rows by zone and metric."""
    is_zone = F.col("designation") == ZONE_MANAGER
    return [
        is_zone.asc(),
        F.when(is_zone, F.col("node_code")).asc_nulls_last(),
        F.asc("metric_order"),
        F.asc_nulls_last("node_code"),
        F.asc_nulls_last("manager_name"),
    ]


def zone_rep_ranking(team: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank representatives within each zone by coverage, then by call average."""
    score_cols = ["coverage_pct", "call_average"]
    members = team.filter(all_not_null("zone_code")).join(
        metrics, "employee_code", "left"
    )
    reps = materialize(
        members.select("employee_code", "zone_code", *score_cols).fillna(0, score_cols)
    )
    return rank_within_group(reps, "zone_code", *score_cols).selectExpr(
        *reps.columns, "rank AS zone_rank", "group_size AS zone_size"
    )


def _explode_manager_levels() -> Column:
    """Build a generator expression emitting a zone and national row per ``team_hierarchy`` row."""
    zone = F.lit(ZONE_MANAGER), "zone_code", "zone_name"
    national = F.lit(NATIONAL_MANAGER), "national_code", "national_name"
    return F.stack(F.lit(2), *zone, *national).alias(
        "designation", "node_code", "manager_name"
    )
