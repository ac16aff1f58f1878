"""Reporting hierarchy queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import hierarchy, org_tree
from fieldtally.operators.extracts import exclude_drafts
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sources.tables import Tables, read_table


def resolve_parents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each node with the single resolved parent used in all rollups."""
    tables = Tables(spark, data_dir)
    return hierarchy.resolve_parents(
        tables["org_nodes"], tables["roster"], settings.foreign_division_names
    )


def team_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each representative's area, zone and national manager."""
    return Month.load(spark, data_dir, settings).team


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in the organization sheets that make rollups unreliable."""
    tables = Tables(spark, data_dir)
    return hierarchy.hierarchy_conflicts(tables["org_nodes"], tables["roster"])


def org_ancestors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all ancestors of each node, at any depth."""
    return org_tree.org_ancestors(resolve_parents(spark, data_dir, settings))


def org_roots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each node's root, or the dangling reference or cycle that ends its parent chain."""
    return org_tree.org_roots(resolve_parents(spark, data_dir, settings))


def org_subtree_effort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up non-draft reports and calls from all periods to every level of the hierarchy."""
    reports_df = exclude_drafts(read_table(spark, data_dir, "daily_work"))
    return org_tree.subtree_effort(
        resolve_parents(spark, data_dir, settings), reports_df
    )
