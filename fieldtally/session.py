"""A Spark session tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scorecard stages run many small aggregations, each of which would reserve a 64 MB page.
    "spark.buffer.pageSize": "4m",
    # Sketches and day sets are small, so far more than the default 128 groups fit in memory.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Sheets and logs are small on disk but expensive to parse, so small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Loading ICU case mappings stalls each new executor for seconds; the JVM's suffice for names.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A monthly run compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("fieldtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_CONFIG, **(config or {})}).getOrCreate()
