"""A table is refused if any one of its files lacks a column, or holds it in another type."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldtally.operators.relational import MissingColumnsError
from fieldtally.plans.monthly_run import monthly_kpi_run
from fieldtally.sources import footers
from fieldtally.sources.tables import read_table, stream_table
from fieldtally.streaming.reports import call_totals_feed
from fieldtally.streaming.visits import attainment_feed
from tests.builders import SCHEMAS, nov, dec_timestamp


def write_parts(table_dir, tables):
    table_dir.mkdir(parents=True)
    for index, table in enumerate(tables):
        pq.write_table(table, table_dir / f"part {index:03}.parquet")


def with_column(table, name, values):
    return table.drop_columns(name).append_column(name, values)


@pytest.fixture(params=["one by one", "in tasks"])
def either_way(request, monkeypatch):
    if request.param == "in tasks":
        monkeypatch.setattr(footers, "FEW_FILES", 0)
        monkeypatch.delattr(footers, "_footer_columns")


def test_missing_column_in_one_part_file_blocks_publishing(spark, make, tmp_path):
    for name in SCHEMAS:
        valid_part = make.arrow(name, {})
        second_part = (
            valid_part.drop_columns("tier") if name == "visits" else valid_part
        )
        write_parts(tmp_path / f"{name}.parquet", [valid_part, second_part, valid_part])
    with pytest.raises(
        MissingColumnsError, match=r"visits lacks \['tier'\] in .*part 001"
    ):
        monthly_kpi_run(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(MissingColumnsError):
        stream_table(spark, str(tmp_path), "visits")


def test_distributed_footer_read_returns_only_distinct_schemas(spark, make, tmp_path):
    valid_part = make.arrow("visits", {})
    write_parts(
        tmp_path / "visits.parquet",
        [valid_part] * 150 + [valid_part.drop_columns("brand")] * 2,
    )
    assert footers.read_file_layouts(spark, f"{tmp_path}/visits.parquet").count() == 2
    with pytest.raises(MissingColumnsError, match=r"\['brand'\] in .*part 150"):
        read_table(spark, str(tmp_path), "visits")


def test_validates_nested_fields_and_manually_maintained_tables(
    spark, make, tmp_path, either_way
):
    roster = make.arrow("roster", {})
    joint_work = make.arrow("joint_work", {})
    cities = pa.array([[{"city": "Ford", "other_states": ""}]])
    without_state_name = roster.drop_columns("states").append_column("states", cities)
    write_parts(tmp_path / "roster.parquet", [roster, without_state_name])
    write_parts(
        tmp_path / "joint_work.parquet",
        [joint_work, joint_work.drop_columns("log_date")],
    )
    for name, missing in (("roster", "states.state_name"), ("joint_work", "log_date")):
        with pytest.raises(MissingColumnsError, match=rf"lacks \['{missing}'\]"):
            read_table(spark, str(tmp_path), name)


def test_accepts_partition_columns_case_differences_and_extra_columns(
    spark, make, tmp_path, either_way
):
    part = make.arrow("visits", {}).drop_columns("tier")
    variant_part = part.rename_columns({"brand": "Brand"}).append_column(
        "note", [["x"]]
    )
    write_parts(tmp_path / "visits.parquet" / "tier=2", [part, variant_part])
    rows = read_table(spark, str(tmp_path), "visits").select("tier", "brand").collect()
    assert rows == [(2, "B")] * 2


def test_validates_schema_on_hadoop_only_filesystem(spark, make, tmp_path, monkeypatch):
    monkeypatch.setattr(footers, "FEW_FILES", 0)
    valid_part = make.arrow("visits", {})
    write_parts(
        tmp_path / "visits.parquet",
        [valid_part, valid_part, valid_part.drop_columns("tier")],
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
    )
    with pytest.raises(MissingColumnsError, match="viewfs.*part 002"):
        read_table(spark, "viewfs://far/in", "visits")


def test_ignores_partition_directories_above_table_root(
    spark, make, tmp_path, either_way
):
    part = make.arrow("visits", {}).drop_columns("tier")
    write_parts(tmp_path / "tier=2" / "visits.parquet", [part])
    with pytest.raises(MissingColumnsError, match=r"lacks \['tier'\]"):
        read_table(spark, f"{tmp_path}/tier=2", "visits")


@pytest.mark.parametrize(
    "column, values, finding",
    [
        (
            "doctor_calls",
            pa.array([Decimal(12)], pa.decimal128(12, 2)),
            "decimal, not bigint",
        ),
        ("doctor_calls", pa.array([dec_timestamp(1)]), "timestamp, not bigint"),
        ("work_date", pa.array([45_964], pa.int32()), "int32, not date"),
    ],
)
def test_rejects_types_that_a_scan_would_silently_misread(
    spark, make, tmp_path, either_way, column, values, finding
):
    valid_part = make.arrow("daily_work", {})
    table_dir = tmp_path / "daily_work.parquet"
    write_parts(table_dir, [valid_part])
    drifted_path = table_dir / "zz drifted.parquet"
    pq.write_table(
        with_column(valid_part, column, values),
        drifted_path,
        store_decimal_as_integer=True,
    )
    unvalidated_df = spark.read.schema(SCHEMAS["daily_work"]).parquet(str(drifted_path))
    assert unvalidated_df.select(column).first()[0] not in (None, values[0].as_py())
    with pytest.raises(
        MissingColumnsError, match=f"holds {column} as {finding},.* in .*drifted"
    ):
        read_table(spark, str(tmp_path), "daily_work")


def test_reports_all_type_mismatches_that_would_fail_a_scan(
    spark, make, tmp_path, either_way
):
    part = with_column(make.arrow("roster", {}), "employee_code", [[1001]])
    part = with_column(
        part, "joined_on", pa.array([dec_timestamp(1)], pa.timestamp("ns"))
    )
    part = with_column(
        part, "states", [[[{"state_name": 7.0, "city": "", "other_states": ""}]]]
    )
    write_parts(tmp_path / "roster.parquet", [part])
    error_pattern = (
        "employee_code as int64.*joined_on as nanoseconds.*states.state_name as double"
    )
    with pytest.raises(MissingColumnsError, match=error_pattern):
        read_table(spark, str(tmp_path), "roster")


def test_narrower_types_and_untyped_nulls_are_read_losslessly(
    spark, make, tmp_path, either_way
):
    part = make.arrow("daily_work", {})
    part = with_column(part, "doctor_calls", pa.array([12], pa.int16()))
    part = with_column(part, "day_duration", pa.array([0.5], pa.float32()))
    part = with_column(part, "doctors_planned", pa.nulls(1))
    part = with_column(part, "status", pa.array(["Saved"]).dictionary_encode())
    pq.write_table(
        part, tmp_path / "daily_work.parquet", use_deprecated_int96_timestamps=True
    )
    df = read_table(spark, str(tmp_path), "daily_work").selectExpr(
        "doctor_calls",
        "day_duration",
        "doctors_planned",
        "status",
        "work_date",
        "day(modified_at)",
    )
    assert df.collect() == [(12, 0.5, None, "Saved", nov(3), 1)]


def test_stream_fails_on_file_with_type_mismatch(spark, make, tmp_path):
    valid_part = make.arrow("visits", {})
    write_parts(tmp_path / "visits.parquet", [valid_part])
    writer = stream_table(spark, str(tmp_path), "visits").writeStream.trigger(
        availableNow=True
    )
    serial_date_part = with_column(
        valid_part, "work_date", pa.array([45_964], pa.int32())
    )
    pq.write_table(serial_date_part, tmp_path / "visits.parquet" / "late one.parquet")
    with pytest.raises(StreamingQueryException, match="work_date as int32, not date"):
        writer.start(
            format="noop", checkpointLocation=f"{tmp_path}/progress"
        ).awaitTermination()


@pytest.mark.parametrize(
    "build, name, column",
    [
        (attainment_feed, "visits", "tier"),
        (call_totals_feed, "daily_work", "doctor_calls"),
    ],
)
def test_running_feed_fails_on_invalid_file_and_resumes_after_fix(
    spark, make, tmp_path, build, name, column
):
    first_part, second_part = (
        make.arrow(name, {"employee_code": code}) for code in ("A", "B")
    )
    write_parts(tmp_path / f"{name}.parquet", [first_part])

    def write_part_atomically(part):
        pq.write_table(part, tmp_path / "delivery")
        (tmp_path / "delivery").replace(
            tmp_path / f"{name}.parquet" / "late one.parquet"
        )

    def create_feed():
        return build(stream_table(spark, str(tmp_path), name), f"{tmp_path}/out")

    feed = create_feed()
    query = feed.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert len(query.lastProgress.sources) == 1
        write_part_atomically(second_part.drop_columns(column))
        with pytest.raises(
            StreamingQueryException, match=rf"lacks \['{column}'\] in .*late one"
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row.employee_code for row in feed.table.read().collect()] == ["A"]

    write_part_atomically(second_part)
    assert sorted(row.employee_code for row in create_feed().catch_up().collect()) == [
        "A",
        "B",
    ]
