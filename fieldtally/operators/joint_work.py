"""Joint work: which representatives a manager accompanied on field visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.dates import truncate_to_month, parse_log_date
from fieldtally.functions.evaluation import evaluate_once
from fieldtally.functions.numbers import total
from fieldtally.functions.text import has_text, normalize_name, split_names
from fieldtally.operators.joins import lookup_join
from fieldtally.workspace import materialize, shuffle_partitions


def listed_names(rep_names: DataFrame) -> DataFrame:
    """Return the distinct normalized names in the first column as ``rep_name``."""
    entries = rep_names.toDF(
        "name", *(f"other{i}" for i in range(1, len(rep_names.columns)))
    )
    names = entries.filter(has_text("name")).select(
        normalize_name("name").alias("rep_name")
    )
    return names.distinct()


def explode_log_entries(log: DataFrame) -> DataFrame:
    """Explode log entries with valid dates into (``manager``, ``day``, ``rep_name``) rows.

    An entry with no representatives produces one row with a null ``rep_name``.
    """
    entries = (
        log.withColumn("manager", evaluate_once(normalize_name("user_full_name")))
        .withColumn("day", evaluate_once(parse_log_date(F.col("log_date"))))
        .filter("manager != '' AND day IS NOT NULL")
    )
    rep_name = F.explode_outer(split_names("work_with")).alias("rep_name")
    return entries.select("manager", "day", rep_name)


def monthly_companions(log: DataFrame, listed_reps: DataFrame) -> DataFrame:
    """Return the distinct companions per manager and month, with an ``is_listed`` flag."""
    monthly_entries = explode_log_entries(log).select(
        "manager", truncate_to_month("day").alias("month_start"), "rep_name"
    )
    flagged_reps = listed_reps.withColumn("is_listed", F.lit(True))
    joined = lookup_join(
        monthly_entries.distinct(), flagged_reps, ["rep_name"], costly=True
    )
    return joined.fillna({"is_listed": False, "rep_name": ""})


def joint_work_counts(companions: DataFrame) -> DataFrame:
    """Count listed reps in ``monthly_companions`` per manager and month as ``reps_worked``."""
    by_manager_month = companions.groupBy("manager", "month_start")
    return by_manager_month.agg(F.count_if("is_listed").alias("reps_worked"))


def joint_work_companions(log: DataFrame, listed_reps: DataFrame) -> DataFrame:
    """Return the joint day count and first and last dates per manager and listed representative."""
    by_pair = explode_log_entries(log).distinct().groupBy("manager", "rep_name")
    pairs = by_pair.agg(
        F.count("*").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return lookup_join(
        pairs, listed_reps, ["rep_name"], "left_semi", costly=True
    ).select(*pairs.columns)


def unlisted_companions(log: DataFrame, listed_reps: DataFrame) -> DataFrame:
    """Return unlisted companions, fuzzy matched to listed names at edit distance 1.

    To avoid pairwise comparison, listed names are counted per edit key and each companion sums the
    counts for its keys. Each single-character edit corresponds to exactly one shared key:

    - substitution: the names are equal after removing the character at that position;
    - deletion: the companion equals the listed name with one character removed;
    - insertion: the listed name equals the companion with one character removed.

    Both joins use sort-merge hints. Spark estimates the size of the list and its keys from the
    compressed file, which is hundreds of times smaller than the keys, and would broadcast them.
    """
    mentions = log.select(F.explode(split_names("work_with")).alias("rep_name"))
    mention_counts = mentions.groupBy("rep_name").agg(F.count("*").alias("mentions"))
    unlisted = materialize(
        mention_counts.join(listed_reps.hint("merge"), "rep_name", "left_anti")
    )

    index = (
        _explode_edit_keys(listed_reps, unlisted, whole="added", shortened="dropped")
        .groupBy("edit", "rest")
        .agg(F.count("*").alias("names"), F.min("rep_name").alias("first_name"))
    )
    probes = _explode_edit_keys(
        unlisted, listed_reps, whole="dropped", shortened="added"
    )
    return (
        probes.join(index.hint("merge"), ["edit", "rest"], "left")
        .groupBy(F.col("rep_name").alias("companion"), "mentions")
        .agg(
            total("names").alias("candidates"), F.min("first_name").alias("suggestion")
        )
    )


def _explode_edit_keys(
    names: DataFrame, other_names: DataFrame, whole: str, shortened: str
) -> DataFrame:
    """Explode names into (``edit``, ``rest``) keys: the full name and its one-character deletions.

    A value too long to be one edit from any of ``other_names``, such as a list with the wrong
    delimiter, gets only the full-name key.
    """
    max_other_length = other_names.agg(F.max(F.length("rep_name"))).scalar()
    num_positions = F.when(
        F.length("rep_name") <= max_other_length + 1, F.length("rep_name")
    ).otherwise(0)
    # Each name explodes into dozens of rows, so partitions must not be sized by the input alone.
    repartitioned = names.repartition(shuffle_partitions(names.sparkSession))
    exploded = repartitioned.withColumn("letters", num_positions).withColumn(
        "at", F.explode(F.sequence(F.lit(0), "letters"))
    )
    position = F.col("at")
    # Deleting either of two identical adjacent characters gives the same key; count it only once.
    is_repeated_char = F.expr(
        "at > 1 AND substr(rep_name, at, 1) = substr(rep_name, at - 1, 1)"
    )
    substitution_label = F.concat(F.lit("replaced "), position.cast("string"))
    edit_labels = (
        F.when(position == 0, F.lit([whole]))
        .when(is_repeated_char, F.array(substitution_label))
        .otherwise(F.array(substitution_label, F.lit(shortened)))
    )
    name_variant = F.expr("if(at = 0, rep_name, overlay(rep_name, '', at, 1))")
    return exploded.select(
        *names.columns, name_variant.alias("rest"), F.explode(edit_labels).alias("edit")
    )
