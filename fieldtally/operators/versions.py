"""CRM record versioning: latest-version resolution, change detection and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.bitmaps import (
    hashed_page_count,
    estimate_page_count,
    flag_candidate_matches,
)
from fieldtally.operators.relational import union_tables
from fieldtally.workspace import materialize_with_metrics

# Maps flattened page columns to their names in the daily report table.
_PAGE_COLUMNS = {
    "user_company": "company_code",
    "user_division": "division",
    "user_target_territory": "territory",
    "user_alias": "employee_code",
    "user_name": "full_name",
    "activity1_name": "activity1",
    "activity2_name": "activity2",
}


def landed_versions(records: DataFrame) -> DataFrame:
    """Convert page records to daily reports, dropping any with no id or timestamp to version by."""
    valid_records = records.filter(all_not_null("report_id", "modified_at"))
    return valid_records.withColumnsRenamed(_PAGE_COLUMNS)


def exported_versions(daily_work: DataFrame) -> DataFrame:
    """Convert CRM export rows to report versions with a null ``file_id`` and ``position``."""
    return daily_work.selectExpr(
        "*", "bigint(NULL) AS file_id", "int(NULL) AS position", "true AS exported"
    )


def get_report_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert to merge the incoming versions into the stored reports.

    The latest landed version is chosen by ``modified_at``, then ``file_id``, then ``position``. An
    exported version overrides it only with a strictly later ``modified_at``, and a new export always
    supersedes an old one. ``exported`` is true if the report has appeared in any export.
    """
    versions = union_tables(
        stored.withColumn("is_stored", F.lit(True)),
        incoming.withColumn("is_stored", F.lit(False)),
    )
    payload = F.struct(
        *(name for name in stored.columns if name not in ("report_id", "exported"))
    )
    is_landed = all_not_null("file_id")
    is_stored = F.col("is_stored")
    version_order = F.struct("modified_at", "file_id", "position", "is_stored")
    reports = versions.groupBy("report_id").agg(
        F.max_by(payload, F.when(is_landed, version_order)).alias("landed"),
        F.min_by(payload, F.when(~is_landed, is_stored)).alias("export"),
        F.max(F.when(is_stored, F.struct(payload.alias("winner"), "exported"))).alias(
            "before"
        ),
        (F.count_if("exported") > 0).alias("exported"),
    )
    latest_version = F.expr(
        "if(export.modified_at > landed.modified_at, export, coalesce(landed, export))"
    )
    changed = reports.withColumn("winner", latest_version).filter(
        "NOT struct(winner, exported) <=> before"
    )
    return changed.select("report_id", "winner.*", "exported")


def detect_record_changes(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the incoming records that are ``new`` or ``changed``, with the changed column names.

    ``incoming`` has one row per key and at least the columns of ``stored``, which may contain
    duplicates. Shuffle size scales with ``incoming``, regardless of the size of the stored history.
    """
    incoming, stored, *_ = _split_by_incoming_keys(stored, incoming, key)
    compare_cols = sorted(name for name in stored.columns if name != key)
    old, new = (
        df.select(F.col(key).alias("record_id"), F.struct(*compare_cols).alias(side))
        for side, df in (("old", stored), ("new", incoming))
    )
    diff_sql = ", ".join(
        f"if(new.{name} <=> old.{name}, NULL, '{name}')" for name in compare_cols
    )
    changes = new.join(old, "record_id", "left").filter("NOT new <=> old")
    return changes.selectExpr(
        "record_id",
        "if(old IS NULL, 'new', 'changed') AS change",
        f"if(old IS NULL, array(), array_compact(array({diff_sql}))) AS changed_columns",
        "new.employee_code",
    ).distinct()


def upsert_records(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing all stored rows with a matching key.

    Unaffected rows go from the scan to the output without a shuffle. A second scan is needed only
    if the bitmap filter may have produced false positives.
    """
    incoming, candidates, unmatched, is_exact = _split_by_incoming_keys(
        stored, incoming, key
    )
    if is_exact:
        return union_tables(unmatched, incoming)
    return union_tables(
        unmatched, candidates.join(incoming.select(key), key, "left_anti"), incoming
    )


def _split_by_incoming_keys(
    stored: DataFrame, incoming: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, DataFrame, bool]:
    """Split ``stored`` by the incoming keys, returning (incoming, candidates, unmatched, is_exact).

    A key range filter lets the scan skip whole row groups, and a bitmap filters the remaining rows.
    The bitmap is exact (one bit per id) when that takes no more space than hashing the keys.
    Otherwise keys are hashed, and the candidates may include a few false positives.
    """
    incoming, metrics = materialize_with_metrics(
        incoming.select(*stored.columns),
        keys=F.count("*"),
        low=F.min(key),
        high=F.max(key),
        pages=estimate_page_count(F.col(key).try_cast("long")),
    )
    is_bigint_key = all((key, "bigint") in df.dtypes for df in (stored, incoming))
    is_exact = (
        is_bigint_key
        and (metrics["low"] or 0) >= 0
        and metrics["pages"] <= hashed_page_count(metrics["keys"])
    )
    flagged = flag_candidate_matches(
        stored, incoming, key, metrics["keys"], exact=is_exact
    )
    is_candidate = F.col(key).between(metrics["low"], metrics["high"]) & F.col(
        "suspect"
    )
    candidates = flagged.filter(is_candidate)
    unmatched = flagged.filter(~is_candidate.eqNullSafe(True))
    return incoming, candidates.drop("suspect"), unmatched.drop("suspect"), is_exact
