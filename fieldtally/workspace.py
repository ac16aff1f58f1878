"""Shared storage for intermediate results, and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldtally.paths import escape_glob, resolve_hadoop_path

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Beyond this, shuffle overhead outweighs the cost of larger tasks spilling to disk.
_MAX_PARTITIONS = 2**15


class UnsharedStorageError(OSError):
    """The folder for intermediate results is not shared by all cluster nodes."""

    def __init__(self, reason: str) -> None:
        super().__init__(
            f"{reason}. Set spark.checkpoint.dir to a folder that all machines share"
        )


def on_cluster(spark: SparkSession) -> bool:
    """Return whether tasks run in separate processes, which may have their own local disks."""
    return spark.sparkContext.master.partition("[")[0] != "local"


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or else the warehouse.

    On a cluster, a warehouse that has merely defaulted to the working directory is refused.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.removeprefix("file:") == os.path.abspath(
            "spark-warehouse"
        ) and on_cluster(spark):
            raise UnsharedStorageError(
                f"The default warehouse {root} is on this machine's disk"
            )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{shared_root(spark)}/fieldtally/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or else a new path on storage verified to be shared."""
    if not output_dir and on_cluster(spark):
        materialize(spark.range(2 * spark.sparkContext.defaultParallelism))
    return output_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to a new scratch table on shared storage.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the optimiser
    accurate size statistics. It is deleted when the enclosing ``scratch_scope`` or application ends.

    Executor writes to local disks succeed, but the files are silently missing on read. So on a
    cluster, the row count in the Parquet footers is validated against the number of rows written.
    """
    if not on_cluster(rows.sparkSession):
        return _checkpoint_to_parquet(rows)
    observation = Observation()
    materialized = _checkpoint_to_parquet(
        rows.observe(observation, F.count("*").alias("rows"))
    )
    num_written = observation.get["rows"]
    num_read = materialized.count()
    if num_read != num_written:
        root = shared_root(rows.sparkSession)
        raise UnsharedStorageError(
            f"Of {num_written} rows written under {root}, {num_read} were found"
        )
    return materialized


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created within the block on exit. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate aggregates over them in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the partitions needed to split the sources of ``rows`` into ``bytes_per_task`` each.

    Adaptive execution coalesces small partitions, but never splits large aggregation partitions.
    The session's shuffle partition count is the minimum, and the fallback for sources of unknown size.
    """
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    num_partitions = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_BYTES) / bytes_per_task
    )
    return max(
        shuffle_partitions(rows.sparkSession), min(num_partitions, _MAX_PARTITIONS)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a small write does not leave the cluster idle.

    Returns their results in order. A failure is raised only after all of them have finished.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        thread_targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def _checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    rows.write.parquet(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    if (scope := _scope.get()) is None:
        file_system.deleteOnExit(path)
    else:
        scope.callback(file_system.delete, path, True)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))
