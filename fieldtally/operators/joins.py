"""Many-to-one joins that handle skewed join keys.

A shared login, a placeholder name or a null can account for a third of a table. Adaptive query
execution (AQE) does not split such a key when the other side of the join is the output of an
aggregation, as nearly every lookup table here is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.workspace import (
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
)

# Size estimates come from compressed files; the in-memory size is larger by about this factor.
_SIZE_EXPANSION_FACTOR = 10

# Salted keys are hash partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 4


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The table is broadcast if it is
    within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the join is salted, unless ``rows``
    is too small to overload a task. Salting reads ``rows`` twice, so set ``costly`` to materialize
    it first if it is expensive to recompute.
    """
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _estimated_bytes(rows) <= broadcast_threshold:
        return rows.join(table, list(keys), how)
    if _estimated_bytes(table) * _SIZE_EXPANSION_FACTOR <= broadcast_threshold:
        return rows.join(F.broadcast(table), list(keys), how)
    if costly:
        return lookup_join(materialize(rows), table, keys, how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to distribute them across tasks.

    An initial scan of the join keys finds the hot keys; only their ``table`` rows are replicated.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    hot_keys = _find_hot_keys(rows, key_hash)
    if hot_keys is None:
        return rows.join(table, list(keys), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left")
        return joined.drop("_hot_key").fillna(1, ["_ways"])

    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salted = with_salt_count(rows).withColumn("_salt", F.pmod(row_hash, "_ways"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    replicated = with_salt_count(table).withColumn("_salt", all_salts)
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return hot key hashes and salt counts, or None if no key exceeds the average rows per task.

    A fixed number of salts is allocated in proportion to each key's row count. This bounds both the
    number of salted keys and the replication of the lookup table, regardless of data size.
    """
    total_salts = shuffle_partitions(rows.sparkSession) * _SALTS_PER_TASK
    key_counts = rows.groupBy(key_hash.alias("_hot_key")).count()
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        "_hot_key", F.ceil(row_fraction * total_salts).alias("_ways")
    ).filter("_ways > 1")
    hot_keys, metrics = materialize_with_metrics(salt_counts, most=F.max("_ways"))
    return hot_keys if (metrics["most"] or 0) > _SALTS_PER_TASK else None


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
