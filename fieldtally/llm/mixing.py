"""Mix sources to target weights using hash-based sampling.

Each document gets a deterministic sample hash (the ``draw`` column). A source sampled for 2.4
epochs contributes every document twice, plus a third copy of those whose hash is below a threshold.
The threshold is computed from histograms of size by hash, so documents are never sorted or
repartitioned by source. The hashes do not depend on the budget, so a smaller mix is a subset of
every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.corpus import text_or_empty, word_count
from fieldtally.llm.selection import content_hash
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import with_global_row_number
from fieldtally.workspace import materialize, materialize_with_metrics

MAX_EPOCHS = 3

_SAMPLE_HASH_BITS = 60
_BITS_PER_HISTOGRAM = 12


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = docs.select("source", _source_key().alias("source_key")).distinct()
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
    return with_global_row_number(sources, ["source_key"], "place").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled for each budget (a multiple of the corpus size).

    ``docs`` must have a ``source`` column, and ``size`` defaults to the word count. The budget is
    allocated by ``weights``, and whatever a source cannot supply within ``max_epochs`` is
    redistributed to the others. Returns ``doc_id``, ``budget``, ``size``, ``source_size``,
    ``target``, ``copies`` and ``taken``.

    Documents are sampled whole, so each source ends up within half a document of its target. A null
    or empty text has size 0. Null is treated as a regular source, and a source with no weight
    contributes nothing. Duplicate rows each count and are sampled together, unless the target is
    reached partway through them. Other columns are ignored, and empty input gives empty output.
    Long texts are counted in full and never truncated.
    """
    rows = _compute_row_sizes(docs, size, seed)
    plan = _build_sampling_plan(rows, weights, budgets, max_epochs)
    copy_counts = _with_copy_counts(rows.withColumn("row", F.struct("doc_id")), plan)
    return copy_counts.selectExpr(
        "doc_id",
        "budget",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def resample(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, repeated as many times as ``mix_sources`` samples it."""
    plan = _build_sampling_plan(
        _compute_row_sizes(docs, size, seed), weights, [budget], max_epochs
    )
    rows = docs.select(F.struct("*").alias("row"), *_source_and_sample_hash(size, seed))
    repeated_row = F.explode(F.array_repeat("row", F.col("copies"))).alias("row")
    return _with_copy_counts(rows, plan).select(repeated_row).select("row.*")


def _source_key() -> Column:
    """Return a non-null join key that sorts like ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _source_and_sample_hash(size: Column | None, seed: int) -> tuple[Column, Column]:
    """Return the source key and sample hash columns. Rows with the same hash have the same size."""
    content = [text_or_empty()] if size is None else [text_or_empty(), size]
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", *content), 64 - _SAMPLE_HASH_BITS
    )
    return _source_key().alias("source_key"), sample_hash.alias("draw")


def _with_copy_counts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the sampling plan and add ``copies``.

    Of the rows whose hash equals the threshold, ``extra`` get one more copy. These rows are
    duplicates and their count is unbounded, so they are numbered in parallel, in an order that
    depends only on the content of ``row``.
    """
    joined = lookup_join(rows, plan, ["source_key"], "inner")
    joined = joined.withColumn("copies", F.expr("int(epochs) + int(draw < threshold)"))
    if plan.filter("extra > 0").isEmpty():
        return joined
    is_tied = F.expr("draw = threshold AND extra > 0")
    group_keys = ["source_key", "budget"]
    tiebreakers = {
        "content": content_hash(F.col("row")),
        "serial": F.monotonically_increasing_id(),
    }
    ties = materialize(joined.filter(is_tied).withColumns(tiebreakers))
    ties = with_global_row_number(ties, [*group_keys, *tiebreakers], "place")
    ties = lookup_join(
        ties,
        materialize(ties.groupBy(group_keys).agg(F.min("place").alias("first"))),
        group_keys,
    )
    ties = ties.withColumn("copies", F.expr("copies + int(place - first < extra)"))
    return joined.filter(~is_tied).union(ties.select(joined.columns))


def _compute_row_sizes(docs: DataFrame, size: Column | None, seed: int) -> DataFrame:
    row_size = word_count() if size is None else F.zeroifnull(size.cast("long"))
    return materialize(
        docs.select(
            "doc_id", *_source_and_sample_hash(size, seed), row_size.alias("size")
        )
    )


def _build_sampling_plan(
    rows: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the target size, full epochs and partial-epoch threshold per source and budget."""
    weight = F.greatest(F.sum("weight").cast("double"), F.lit(0.0))
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        weight.alias("weight")
    )
    source_sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "source_key", "left").fillna(0.0, ["weight"])
    )
    targets = (
        _allocate_budget(sources, budget, max_epochs)
        for budget in set(map(float, budgets))
    )
    quotas = reduce(DataFrame.union, targets).selectExpr(
        "*",
        "CAST(round(target) AS long) DIV greatest(source_size, 1) AS epochs",
        "CAST(round(target) AS long) % greatest(source_size, 1) AS rest",
    )
    plan = quotas.join(
        _find_sampling_thresholds(rows, quotas), ["source_key", "budget"], "left"
    )
    return materialize(plan.fillna(0, ["threshold", "extra"]).drop("weight", "rest"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by raising the size per unit of weight until no more sources reach capacity."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = weight * rate > capacity
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            target = F.least(weight * rate, capacity)
            return sources.withColumns({"budget": F.lit(budget), "target": target})
        rate = next_rate


def _find_sampling_thresholds(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash threshold below which a source's total size is closest to its ``rest``.

    Each histogram pass resolves more leading bits of the hash, scanning only the buckets where the
    previous pass crossed a budget. A search ends when its bucket contains a single distinct hash.
    ``extra`` is the number of rows with that hash to include, if only some of them are needed.
    """
    join_keys = ["source_key", "prefix"]
    pending = quotas.filter("rest > 0").selectExpr(
        "source_key", "budget", "rest", "0L AS prefix"
    )
    rows = rows.filter("size > 0").select("source_key", "draw", "size")
    resolved = []
    for shift in range(
        _SAMPLE_HASH_BITS - _BITS_PER_HISTOGRAM, -1, -_BITS_PER_HISTOGRAM
    ):
        bucket = F.shiftright("draw", shift)
        cumulative_size = F.sum("size").over(
            Window.partitionBy(*join_keys).orderBy("bucket")
        )
        boundary_buckets, metrics = materialize_with_metrics(
            rows.groupBy("source_key", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.count("*").alias("rows"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("prefix", F.shiftright("bucket", _BITS_PER_HISTOGRAM))
            .withColumn("below", cumulative_size - F.col("size"))
            .join(pending, join_keys)
            .withColumn("rest", F.col("rest") - F.col("below"))
            .filter("rest >= 0 AND rest < size"),
            unsettled=F.count_if(F.col("low") < F.col("high")),
        )
        resolved.append(boundary_buckets.filter("low = high"))
        if not metrics["unsettled"]:
            break
        pending = boundary_buckets.filter("low < high")
        pending = pending.selectExpr("source_key", "budget", "rest", "bucket AS prefix")
        boundary_rows = lookup_join(
            rows.withColumn("prefix", bucket),
            pending.select(join_keys),
            join_keys,
            "left_semi",
        )
        rows = materialize(boundary_rows.drop("prefix"))
    rows_needed = "bigint(round(rest / (size / rows)))"
    return reduce(DataFrame.union, resolved).selectExpr(
        "source_key",
        "budget",
        f"low + {rows_needed} DIV rows AS threshold",
        f"{rows_needed} % rows AS extra",
    )
