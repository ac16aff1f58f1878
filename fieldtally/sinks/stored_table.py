"""A keyed, merge-on-read Parquet table that supports batch upserts without full rewrites.

    <folder>/changes/<batch>/part=<n>     rows inserted or updated by a batch
    <folder>/snapshots/<batch>/part=<n>   periodic full copy of each changed partition

A batch writes only to its own folders and is committed once Spark writes ``_SUCCESS``, so rerunning
an interrupted batch neither loses nor duplicates rows. Folders older than their partition's last
two snapshots are never read again and can be expired by the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence, Set
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import keep_latest_by_key, union_tables
from fieldtally.paths import escape_glob, find_paths
from fieldtally.sinks.editions import (
    list_committed_versions,
    iter_committed_versions_desc,
    write_part,
)
from fieldtally.workspace import materialize_with_metrics

_MAX_ID_RANGES = 4096


def partition_by_month(date_col: str = "month_start") -> Column:
    """Return a partition expression for the calendar month, as ``yyyyMM``."""
    return F.year(date_col) * 100 + F.month(date_col)


def partition_by_id_range(id_col: str, range_bits: int) -> Column:
    """Return a partition expression that buckets ids into ranges of ``2 ** range_bits``.

    Consecutive ids tend to be of similar age. Bucket numbers wrap around to cap the partition
    count when ids are sparse.
    """
    return F.pmod(F.shiftright(id_col, range_bits), _MAX_ID_RANGES)


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table whose rows are uniquely identified by ``keys``, which must not be null.

    ``partition`` is an integer expression whose value must never change for a given key. Batches
    read, and snapshots rewrite, only the affected partitions.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partition: Column
    snapshot_every: int = 16

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return list_committed_versions(self.spark, f"{self.folder}/changes")

    def last_batch(self, before: int | None = None) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return next(self._newest("changes", before), -1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state at the start of batch ``before``."""
        return self._merged(before)

    def matching(
        self, probe: DataFrame, join_keys: Sequence[str], before: int
    ) -> DataFrame:
        """Return the rows matching ``probe`` on ``join_keys``, as of the start of batch ``before``.

        The join keys must determine the partition and be the same in every version of a row.
        """
        if self.last_batch(before) < 0:
            return self._empty
        # Materializing the keys gives Spark their size, so it can broadcast a small batch.
        probe_keys, metrics = materialize_with_metrics(
            probe.select(*join_keys).distinct(), parts=F.collect_set(self.partition)
        )
        row_filter = partial(
            lookup_join, table=probe_keys, keys=join_keys, how="left_semi"
        )
        return self._merged(before, set(metrics["parts"]), row_filter)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the written rows."""
        if (last_batch_id := self.last_batch()) > batch_id:
            raise ValueError(
                f"{self.folder} is at batch {last_batch_id}; writing {batch_id} would corrupt it"
            )
        changes = self._save(df, f"{self.folder}/changes/{batch_id}")
        if batch_id % self.snapshot_every == 0 and batch_id > next(
            self._newest("snapshots"), 0
        ):
            _, *change_layers = self._layers(before=batch_id + 1, parts=set())
            snapshot = self._merged(
                batch_id + 1, {part for layer in change_layers for part in layer}
            )
            self._save(snapshot, f"{self.folder}/snapshots/{batch_id}")
        return changes

    def accumulate(
        self, df: DataFrame, batch_id: int, **aggregates: Column
    ) -> DataFrame:
        """Compute ``aggregates`` per key over ``df`` and any existing row, and upsert the result.

        Aggregate expressions can use ``is_stored`` to distinguish the existing row from new ones.
        """
        existing = self.matching(df, self.keys, before=batch_id).withColumn(
            "is_stored", F.lit(True)
        )
        grouped = union_tables(df, existing).groupBy(*self.keys)
        return self.upsert(
            grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())),
            batch_id,
        )

    @cached_property
    def _empty(self) -> DataFrame:
        # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _merged(
        self,
        before: int | None,
        parts: Set[int] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge snapshots with subsequent changes for ``parts``, or for all partitions if None."""
        layers = (
            [folder for part, folder in layer.items() if parts is None or part in parts]
            for layer in self._layers(before, parts)
        )
        base, *updates = [self._load(*folders) for folders in layers if folders] or [
            self._empty
        ]
        if not updates:
            return row_filter(base)
        versioned = (
            df.withColumn("_order", F.lit(order)) for order, df in enumerate(updates)
        )
        changes = keep_latest_by_key(
            row_filter(union_tables(*versioned)), self.keys, "_order"
        ).drop("_order")
        # For a small change set, Spark broadcasts the keys and avoids shuffling the base.
        return union_tables(
            changes, row_filter(base).join(changes, list(self.keys), "left_anti")
        )

    def _layers(
        self, before: int | None, parts: Set[int] | None
    ) -> list[dict[int, str]]:
        """Return partition-to-folder mappings: the latest snapshots, then one per later batch.

        If ``parts`` is given, the snapshot search stops once all of those partitions are found.
        """

        def list_partitions(kind: str, batch_id: int) -> dict[int, str]:
            paths = find_paths(
                self.spark, f"{escape_glob(self.folder)}/{kind}/{batch_id}/part=*"
            )
            return {int(path.rpartition("=")[2]): path for path in paths}

        base, last_snapshot_id = {}, -1
        for snapshot_id in self._newest("snapshots", before):
            base, last_snapshot_id = list_partitions(
                "snapshots", snapshot_id
            ) | base, max(last_snapshot_id, snapshot_id)
            if parts is not None and parts <= base.keys():
                break
        later_batch_ids = takewhile(
            lambda batch_id: batch_id > last_snapshot_id,
            self._newest("changes", before),
        )
        return [
            base,
            *(
                list_partitions("changes", batch_id)
                for batch_id in sorted(later_batch_ids)
            ),
        ]

    def _newest(self, kind: str, before: int | None = None) -> Iterator[int]:
        return iter_committed_versions_desc(self.spark, f"{self.folder}/{kind}", before)

    def _save(self, df: DataFrame, path: str) -> DataFrame:
        with_partition = df.selectExpr(*self._empty.columns).withColumn(
            "part", self.partition
        )
        write_part(with_partition.hint("rebalance", "part"), path, "part")
        return self._load(path)

    def _load(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(escape_glob, folders), recursiveFileLookup=True)
