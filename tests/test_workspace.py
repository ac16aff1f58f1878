"""Tests for materialization to cluster scratch storage and pre-shuffle bitmap filtering."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fieldtally.operators.bitmaps import (
    PAGE_BITS,
    probe_bitmap,
    build_bitmap,
    flag_candidate_matches,
)
from fieldtally.plans.extracts import daily_work_extract
from fieldtally.workspace import (
    UnsharedStorageError,
    materialize,
    materialize_with_metrics,
)


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return spark


@pytest.fixture
def one_executor_has_its_own_disk(monkeypatch):
    write_parquet = DataFrameWriter.parquet

    def write_and_delete_part_file(writer, path):
        write_parquet(writer, path)
        max(Path(path.removeprefix("file:")).glob("part-*")).unlink()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_delete_part_file)


def test_materialize_preserves_all_rows_on_shared_storage(cluster):
    materialized_df, metrics = materialize_with_metrics(
        cluster.range(100), top=F.max("id")
    )
    assert materialized_df.count() == 100 and metrics == {"top": 99}
    assert (
        materialize(cluster.range(5).filter("id < 0").groupBy("id").count()).count()
        == 0
    )


def test_unshared_storage_raises_error(
    cluster, one_executor_has_its_own_disk, tiny_dir
):
    with pytest.raises(
        UnsharedStorageError, match="Of 100 rows .* 75 were found.*checkpoint.dir"
    ):
        materialize(cluster.range(100, numPartitions=4))
    with pytest.raises(UnsharedStorageError):
        daily_work_extract(cluster, tiny_dir)


def test_default_warehouse_is_only_allowed_in_local_mode(spark, monkeypatch, tmp_path):
    monkeypatch.chdir(tmp_path)
    default_conf = {"spark.sql.warehouse.dir": f"file:{tmp_path}/spark-warehouse"}
    monkeypatch.setattr(spark.conf, "get", default_conf.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert materialize(spark.range(3)).count() == 3
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(UnsharedStorageError, match="default warehouse"):
        materialize(spark.range(3))


def test_bitmap_probe_matches_exactly_the_set_positions(spark):
    positions_df = spark.range(3 * PAGE_BITS).selectExpr(
        "id", "explode(array(1, 2)) AS owner"
    )
    is_selected = F.expr(
        "owner = 1 AND (id % 67 = 0 OR id BETWEEN 32000 AND 33000) OR id = 7"
    )
    bitmap_df = build_bitmap(
        positions_df.filter(is_selected), F.col("id"), F.col("owner")
    )
    probed_df = probe_bitmap(
        positions_df, bitmap_df, "is_set", F.col("id"), F.col("owner")
    )
    assert probed_df.columns == ["id", "owner", "is_set"]
    assert probed_df.filter(F.col("is_set") == is_selected).count() == 6 * PAGE_BITS


@pytest.mark.parametrize("max_bytes, most", [(1 << 20, 22_000), (1, 100_000)])
def test_bitmap_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most):
    df = spark.range(100_000)
    keys_df = df.filter("id % 5 = 0").selectExpr("int(id) AS id")
    candidates_df = flag_candidate_matches(df, keys_df, "id", 20_000, max_bytes).filter(
        "suspect"
    )
    assert (
        candidates_df.filter("id % 5 = 0").count() == 20_000
        and candidates_df.count() < most
    )
