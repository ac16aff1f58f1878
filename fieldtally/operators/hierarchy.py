"""Reporting hierarchy built from manually maintained org sheets and the CRM territory tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.predicates import null_safe_not_in, all_not_null
from fieldtally.operators.extracts import is_active_territory, filter_by_role
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import keep_latest_by_key, union_tables
from fieldtally.settings import REP


def resolve_parents(
    org_nodes: DataFrame, roster: DataFrame, foreign_division_names: Sequence[str]
) -> DataFrame:
    """Return one row per node with its parent, headquarters and assigned employee.

    The node's last sheet row takes precedence. If it has no parent, fall back to the last active
    CRM territory with the same code. Deduplicating by node prevents repeated sheet rows from
    causing join fan-out and inflating downstream metrics.
    """
    sheet_row = F.struct("row_id", "parent_code", "parent_name", "hq", "employee_code")
    crm_row = F.when(
        is_active_territory(foreign_division_names),
        F.struct("roster_id", "parent_territory", "full_name"),
    )
    candidates = union_tables(
        org_nodes.select("node_code", sheet_row.alias("sheet")),
        roster.select(F.col("territory").alias("node_code"), crm_row.alias("crm")),
    )
    by_node = candidates.filter(all_not_null("node_code")).groupBy("node_code")
    return by_node.agg(
        F.max("sheet").alias("sheet"), F.max("crm").alias("crm")
    ).selectExpr(
        "node_code",
        "coalesce(sheet.parent_code, crm.parent_territory) AS parent_code",
        "sheet.parent_name",
        "sheet.hq",
        "sheet.employee_code",
        "crm.full_name AS holder_name",
    )


def attach_node(
    df: DataFrame, nodes: DataFrame, join_key: str, **columns: str
) -> DataFrame:
    """Left join the node identified by ``join_key``, adding columns as ``new_name=node_column``.

    ``nodes`` should be materialized so that adaptive query execution (AQE) can split skewed
    partitions without an extra pass to detect hot keys.
    """
    lookup = nodes.select("node_code", *columns.values()).toDF(join_key, *columns)
    return df.join(lookup, join_key, "left")


def primary_territories(roster: DataFrame, role: str) -> DataFrame:
    """Keep the latest territory per employee in a role, so that each employee counts once."""
    employees = filter_by_role(roster, role).filter(all_not_null("employee_code"))
    territories = employees.select(
        "roster_id", "employee_code", "division", "full_name", "territory"
    )
    return keep_latest_by_key(territories, ["employee_code"], "roster_id").drop(
        "roster_id"
    )


def territory_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the area, zone and national ancestors of each node, treating it as a ``territory``.

    The zone and national lookups run once per distinct area.
    """
    areas = nodes.selectExpr("parent_code AS area_code").distinct()
    areas = attach_node(
        areas, nodes, "area_code", zone_code="parent_code", zone_name="parent_name"
    )
    areas = attach_node(
        areas,
        nodes,
        "zone_code",
        zone_holder="holder_name",
        zone_hq="hq",
        national_code="parent_code",
        national_name="parent_name",
    )
    areas = attach_node(areas, nodes, "national_code", national_holder="holder_name")
    territory_exprs = [
        "node_code AS territory",
        "parent_code AS area_code",
        "parent_name AS area_name",
    ]
    return nodes.selectExpr(*territory_exprs).join(areas, "area_code", "left")


def team_hierarchy(
    roster: DataFrame, nodes: DataFrame, excluded_divisions: Sequence[str]
) -> DataFrame:
    """Return each representative with their territory's area, zone and national nodes.

    Zone and national manager names missing from the sheets fall back to the node's CRM employee.
    """
    team = primary_territories(roster, REP).filter(
        null_safe_not_in("division", excluded_divisions)
    )
    team = lookup_join(team, territory_ancestors(nodes), ["territory"], costly=True)
    return team.selectExpr(
        "employee_code",
        "division",
        "full_name",
        "territory",
        "area_code",
        "area_name",
        "zone_code",
        "coalesce(zone_name, zone_holder) AS zone_name",
        "zone_hq",
        "national_code",
        "coalesce(national_name, national_holder) AS national_name",
    )


def hierarchy_conflicts(org_nodes: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per node and ``issue`` that could attribute metrics to the wrong manager.

    - ``several_parents``: the node has more than one parent in the sheets.
    - ``unknown_parent``: a parent referenced in the sheets is not a node in the sheets or the CRM.
    - ``parent_differs``: a CRM parent matches none of the node's parents in the sheets.
    - ``not_in_sheets``: the node has an active employee but is missing from the sheets.
    """
    source_edges = union_tables(
        org_nodes.selectExpr("node_code", "parent_code", "true AS in_sheets"),
        roster.selectExpr(
            "territory AS node_code",
            "parent_territory AS parent_code",
            "false AS in_sheets",
            "active",
        ),
    ).filter(all_not_null("node_code"))
    edges = source_edges.groupBy("node_code", "parent_code").agg(
        F.bool_or("in_sheets").alias("in_sheets"), F.bool_or("active").alias("active")
    )

    is_sheet_parent = F.col("in_sheets") & all_not_null("parent_code")
    is_crm_only_parent = ~F.col("in_sheets") & all_not_null("parent_code")
    issues = F.array(
        F.when(F.count_if(is_sheet_parent) > 1, "several_parents"),
        F.when(
            F.bool_or(is_sheet_parent) & F.bool_or(is_crm_only_parent), "parent_differs"
        ),
        F.when(F.bool_or("active") & ~F.bool_or("in_sheets"), "not_in_sheets"),
    )
    node_issues = edges.groupBy("node_code").agg(
        F.array_compact(issues).alias("issues")
    )

    known_codes = source_edges.selectExpr("node_code AS parent_code").distinct()
    sheet_edges = org_nodes.select("node_code", "parent_code").filter(
        all_not_null("node_code", "parent_code")
    )
    orphans = (
        lookup_join(sheet_edges, known_codes, ["parent_code"], "left_anti")
        .select("node_code")
        .distinct()
    )
    return union_tables(
        node_issues.select("node_code", F.explode("issues").alias("issue")),
        orphans.withColumn("issue", F.lit("unknown_parent")),
    )
