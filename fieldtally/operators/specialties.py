"""Doctor specialty mapping and manager call counts for focus specialties."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.predicates import all_not_null
from fieldtally.functions.text import normalize_name
from fieldtally.operators.extracts import master_entries, filter_by_role
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import keep_latest_by_key
from fieldtally.settings import MANAGER_ROLES


def specialty_map(masters: DataFrame) -> DataFrame:
    """The ``standard_specialty`` of each spelling, by its last entry; a blank one unmaps it."""
    entries = master_entries(masters, "specialty").selectExpr(
        "entry_id", "entry_name AS specialty", "standard_specialty"
    )
    latest = keep_latest_by_key(entries, ["specialty"], "entry_id").drop("entry_id")
    return latest.filter(all_not_null("specialty", "standard_specialty"))


def field_managers(roster: DataFrame) -> DataFrame:
    """Return the latest roster row with a territory for each area or zone manager."""
    managers = filter_by_role(roster, *MANAGER_ROLES).filter(
        all_not_null("employee_code", "territory")
    )
    manager_territories = managers.select(
        "roster_id", "employee_code", "full_name", "designation", "territory"
    )
    return keep_latest_by_key(manager_territories, ["employee_code"], "roster_id").drop(
        "roster_id"
    )


def manager_visits(
    visits: DataFrame, managers: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Return visits made by managers, enriched with manager details and the standard specialty."""
    return lookup_join(
        lookup_join(visits, managers, ["employee_code"], "inner"),
        specialties,
        ["specialty"],
    )


def focus_calls(
    visits: DataFrame,
    managers: DataFrame,
    specialties: DataFrame,
    focus_pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """Count each manager's calls in a division's focus specialties as ``hcp_count``.

    This counts calls, not distinct doctors. ``focus_pairs`` lists (division, standard specialty)
    pairs. Visits are aggregated to one row per division and employee before the join to managers.
    """
    divisions = sorted({division for division, _ in focus_pairs})
    calls = visits.filter(F.col("division").isin(divisions)).select(
        "division", "employee_code", "account_id", "specialty"
    )
    conditions = [
        (F.col("division") == division) & (F.col("standard_specialty") == specialty)
        for division, specialty in focus_pairs
    ]
    mapped = lookup_join(calls, specialties, ["specialty"], "inner")
    counts = (
        mapped.filter(reduce(operator.or_, conditions, F.lit(False)))
        .groupBy("division", "employee_code")
        .agg(F.count("account_id").alias("hcp_count"))
    )
    manager_counts = counts.join(
        managers.filter(all_not_null("full_name")), "employee_code"
    )
    return manager_counts.select("division", "employee_code", "full_name", "hcp_count")


def unmapped_specialties(visits: DataFrame, specialties: DataFrame) -> DataFrame:
    """Return unmapped specialties, with a ``suggestion`` where only case or padding differs."""
    visits_with_specialty = visits.filter(all_not_null("specialty")).select(
        "specialty", "visit_id", "account_id"
    )
    unmapped = (
        lookup_join(visits_with_specialty, specialties, ["specialty"], "left_anti")
        .groupBy("specialty")
        .agg(
            F.count_distinct("visit_id").alias("calls"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    normalized_names = F.array(
        normalize_name("specialty"), normalize_name("standard_specialty")
    )
    suggestions = (
        specialties.withColumn("normalized", F.explode(normalized_names))
        .groupBy("normalized")
        .agg(F.min("standard_specialty").alias("suggestion"))
    )
    normalized_unmapped = unmapped.withColumn("normalized", normalize_name("specialty"))
    return normalized_unmapped.join(suggestions, "normalized", "left").drop(
        "normalized"
    )
