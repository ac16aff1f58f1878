"""Test the paginated export queries against a reference built on the standard JSON parser."""

import json
import re
from collections import defaultdict
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtally.operators.versions import detect_record_changes, upsert_records
from fieldtally.plans import (
    crm_exports,
    leadership_sql,
    monthly_run_sql,
    restatement,
    scorecards_sql,
    visits_sql,
)
from fieldtally.sources.crm_exports import (
    CRM_OBJECTS,
    extract_records,
    parse_exports,
    record_count,
    get_unreadable_pages,
)
from fieldtally.sources.tables import Tables, read_table
from fieldtally.workspace import materialize
from tests.builders import SCHEMAS, make_page_payload, make_state_rows
from tests.compare import assert_rows, read_csv_lines, run_sql


def parse_page(payload):
    try:
        content = json.loads(payload.decode())
        return content if isinstance(content["records"], list) else None
    except (ValueError, KeyError, TypeError):
        return None


def find_nested_value(record, name):
    """Return a key's value from a record, searching its nested lookups recursively."""
    if name in record:
        return record[name]
    nested = (
        find_nested_value(value, name)
        for value in record.values()
        if isinstance(value, dict)
    )
    return next((value for value in nested if value is not None), None)


def cast_value(value, data_type):
    if value is not None and pa.types.is_temporal(data_type):
        value = (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return pa.scalar(value, data_type).as_py()


def read_known_object_pages(data_dir):
    pages = (
        pq.read_table(f"{data_dir}/crm_exports.parquet").sort_by("file_id").to_pylist()
    )
    return [
        p | {"page": parse_page(p["payload"])}
        for p in pages
        if p["object_name"] in CRM_OBJECTS
    ]


def reference_load(data_dir):
    """Return (latest row, file ID, position, delivery count) for each object and record ID."""
    schemas = {
        name: pq.read_schema(f"{data_dir}/{name}.parquet") for name in CRM_OBJECTS
    }
    loaded = {name: {} for name in CRM_OBJECTS}
    for file in read_known_object_pages(data_dir):
        table, schema = loaded[file["object_name"]], schemas[file["object_name"]]
        for position, record in enumerate(
            file["page"]["records"] if file["page"] else [], 1
        ):
            row = {
                f.name: cast_value(find_nested_value(record or {}, f.name), f.type)
                for f in schema
            }
            if (key := row[schema.names[0]]) is not None:
                table[key] = (
                    row,
                    file["file_id"],
                    position,
                    table.get(key, [0])[-1] + 1,
                )
    return loaded


@pytest.fixture(params=["given", "awkward"])
def exports_dir(request, make, tiny_dir, tmp_path):
    if request.param == "given":
        return tiny_dir
    # Synthetic edge cases: truncated, duplicate and unknown-object pages.
    visit = {
        "visit_id": 1,
        "report": {"work_date": "2025-11-03", "user": {"employee_code": "E1"}},
    }
    unfinished = b'{"totalSize": 1, "done": false, "records": [{"plan_id": 1}]}'
    pages = [
        (
            "visits",
            "a",
            1,
            make_page_payload(
                visit, None, {"account_id": 5}, {"visit_id": 2, "report": None}
            ),
        ),
        (
            "visits",
            "a",
            1,
            make_page_payload(
                visit, {**visit, "report": {"user": None}}, {"visit_id": 9}
            ),
        ),
        ("visits", "a", 3, make_page_payload(visit)[:-5]),
        ("visits", "A", 1, b"\xef\xbb\xbf" + make_page_payload()),
        (
            "roster",
            "a",
            1,
            make_page_payload(
                {"roster_id": 1, "states": []}, {"roster_id": 2, "states": None}
            ),
        ),
        (
            "roster",
            "b",
            0,
            make_page_payload(
                {"roster_id": 3, "states": make_state_rows("Vale", "Hill")}
            ),
        ),
        ("tour_plan", "a", 1, unfinished),
        ("masters", "a", 1, make_page_payload()),
        ("masters", "b", 1, b'{"done": true, "records": []}'),
        ("masters", "c", 1, b'{"totalSize": 0, "done": true}'),
        ("Visits", "a", 1, make_page_payload({"visit_id": 3})),
    ]
    columns = ("object_name", "export_name", "page_no", "payload")
    rows = {
        "crm_exports": [dict(zip(columns, page)) for page in pages],
        "visits": [{"visit_id": 1}, {"visit_id": 1}, {"visit_id": 2}],
        "roster": [
            {"states": None},
            {"states": None},
            {"states": make_state_rows("Hill", "Vale")},
        ],
    }
    (tmp_path / "data").mkdir()
    for name in SCHEMAS:
        pq.write_table(
            make.arrow(name, *rows.get(name, ())), tmp_path / "data" / f"{name}.parquet"
        )
    return f"{tmp_path}/data"


def test_load_overwrites_previous_output_with_latest_records(
    spark, make, exports_dir, tmp_path
):
    stale_page = {
        "object_name": "visits",
        "payload": make_page_payload({"visit_id": -1}),
    }
    crm_exports.load_tables(make("crm_exports", stale_page), f"{tmp_path}/out")
    result = crm_exports.load_crm_exports(spark, exports_dir, f"{tmp_path}/out")
    expected = []
    for name, records in reference_load(exports_dir).items():
        source_df = spark.read.parquet(f"{exports_dir}/{name}.parquet")
        stored_df = spark.read.parquet(f"{tmp_path}/out/CRM tables/{name}.parquet")
        assert stored_df.dtypes[:-3] == source_df.dtypes
        rows = (
            stored_df.select(source_df.columns)
            .toArrow()
            .sort_by(source_df.columns[0])
            .to_pylist()
        )
        assert rows == [records[key][0] for key in sorted(records)]
        for key, (row, *lineage) in records.items():
            non_null_count = sum(value is not None for value in row.values())
            expected.append(
                (
                    name,
                    key,
                    *lineage,
                    row["company_code"],
                    row["employee_code"],
                    non_null_count,
                )
            )
    assert_rows(result, expected)
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/Bad export pages").select(
        "file_id"
    )
    assert_rows(
        quarantined_df,
        [
            (p["file_id"],)
            for p in read_known_object_pages(exports_dir)
            if not p["page"]
        ],
    )


def test_export_completeness_matches_reference(spark, exports_dir):
    exports, expected = defaultdict(list), []
    for file in read_known_object_pages(exports_dir):
        exports[file["object_name"], file["export_name"]].append(file)
    for (name, export), files in exports.items():
        key = pq.read_schema(f"{exports_dir}/{name}.parquet").names[0]
        valid_files = [file for file in files if file["page"]]
        declared_total = (
            valid_files[-1]["page"].get("totalSize") if valid_files else None
        )
        ids = {
            (record or {}).get(key)
            for file in valid_files
            for record in file["page"]["records"]
        }
        expected_pages = set(range(1, max(file["page_no"] for file in files) + 1))
        missing_count = len(expected_pages - {file["page_no"] for file in valid_files})
        finished = any(file["page"].get("done") is True for file in valid_files)
        counts = (
            len(files),
            len(files) - len(valid_files),
            declared_total,
            len(ids - {None}),
            missing_count,
        )
        complete = (
            finished and not missing_count and len(ids - {None}) == declared_total
        )
        expected.append((name, export, *counts, finished, complete))
    assert_rows(crm_exports.export_completeness(spark, exports_dir), expected)


def test_change_detection_matches_reference(spark, exports_dir):
    expected = []
    for name, records in reference_load(exports_dir).items():
        table = pq.read_table(f"{exports_dir}/{name}.parquet")
        stored = dict(zip(table[0].to_pylist(), table.to_pylist()))
        for key, (row, *_) in records.items():
            old_row = stored.get(key, row)
            changed_columns = sorted(
                column for column in row if row[column] != old_row[column]
            )
            if row != stored.get(key):
                change_type = "changed" if key in stored else "new"
                expected.append(
                    (name, key, change_type, changed_columns, row["employee_code"])
                )
    assert {row[2] for row in expected} == {"new", "changed"}
    assert_rows(crm_exports.crm_export_changes(spark, exports_dir), expected)


def test_monthly_run_from_pages_matches_run_from_tables(spark, small_dir, tmp_path):
    (tmp_path / "org_nodes.parquet").symlink_to(f"{small_dir}/org_nodes.parquet")
    for name, records in reference_load(small_dir).items():
        source_table = pq.read_table(f"{small_dir}/{name}.parquet")
        rows = [row for row, *_ in records.values()]
        if name == "masters":
            rows += [
                row for row in source_table.to_pylist() if row["kind"] == "specialty"
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            tmp_path / f"{name}.parquet",
        )

    expected = []
    for dataset, *counts in run_sql(monthly_run_sql.MONTHLY_KPI_RUN, str(tmp_path))[1]:
        metric = crm_exports.CONTROL_TOTAL_COLUMNS.get(dataset)
        rows = monthly_run_sql.DATASETS[dataset]
        total_sql = f"SELECT coalesce(sum({metric}), 0)::DOUBLE FROM ({rows})"
        expected.append(
            (dataset, *counts, metric and run_sql(total_sql, str(tmp_path))[1][0][0])
        )
    assert all(row[2] for row in expected if row[0].endswith(("scorecard", "summary")))
    assert_rows(crm_exports.monthly_run_from_pages(spark, small_dir), expected)


def test_extract_records_returns_only_the_requested_object(make):
    # Synthetic pages: large, with null and duplicate records, empty, and truncated.
    edge_cases = [
        {"roster_id": 7},
        None,
        {"roster_id": None},
        {"roster_id": 7, "territory": "T2"},
    ]
    pages = make(
        "crm_exports",
        {
            "object_name": "visits",
            "payload": make_page_payload(*({"visit_id": n} for n in range(500))),
        },
        {
            "object_name": "roster",
            "payload": json.dumps({"records": edge_cases}).encode(),
        },
        {"object_name": "roster", "payload": make_page_payload()},
        {"object_name": "roster", "payload": b"{"},
    )
    parsed = materialize(parse_exports(pages))
    assert_rows(
        extract_records(parsed, "roster").select("roster_id", "file_id", "position"),
        [(7, 2, 1), (7, 2, 4)],
    )
    assert extract_records(parsed, "visits").count() == 500
    assert extract_records(parsed, "masters").count() == 0
    assert_rows(
        get_unreadable_pages(parsed).select("file_id", "object_name"), [(4, "roster")]
    )
    assert_rows(
        parsed.select("file_id", record_count()), [(1, 500), (2, 4), (3, 0), (4, 0)]
    )


@pytest.mark.parametrize("operation", [detect_record_changes, upsert_records])
def test_small_export_shuffles_few_stored_rows(
    spark, small_dir, without_broadcasts, operation
):
    stored_df = read_table(spark, small_dir, "visits")
    incoming_df = stored_df.filter("visit_id % 997 = 0").distinct().fillna(9, ["tier"])
    result = operation(stored_df, incoming_df, "visit_id")
    result.toArrow()
    query_plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", query_plan
    )
    assert "GreaterThanOrEqual(visit_id" in query_plan
    assert (
        0
        < max(map(float, shuffle_row_counts))
        < 4 * incoming_df.count()
        < stored_df.count() / 100
    )


@pytest.mark.parametrize(("step", "scans"), [(1, 1), (2**40, 2)])
def test_upsert_scans_once_unless_ids_are_sparse(
    spark, tmp_path, without_broadcasts, step, scans
):
    path = f"{tmp_path}/stored"
    spark.range(100_000).selectExpr(
        f"id * {step} AS id", "'old' AS note"
    ).write.parquet(path)
    stored_df = spark.read.parquet(path)
    incoming_df = spark.range(0, 110_000, 10).selectExpr(
        f"id * {step} AS id", "'new' AS note"
    )
    merged_df = upsert_records(stored_df, incoming_df, "id")
    sources = merged_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    files_per_source = [
        list(sources.apply(i).relation().inputFiles()) for i in range(sources.size())
    ]
    assert sum(path in files[0] for files in files_per_source) == scans
    assert_rows(merged_df.groupBy("note").count(), [("old", 90_000), ("new", 11_000)])


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None],
        [0, 5, 32_767, None],
        [32_768],
        [-5, -1],
        [2**63 - 1],
        [-(2**63), 5, 2**62],
    ],
)
def test_upsert_preserves_null_duplicate_and_extreme_ids(make, ids):
    stored_ids = [
        None,
        None,
        0,
        5,
        5,
        6,
        6,
        -1,
        -5,
        -32_763,
        32_767,
        32_768,
        32_773,
        -(2**63),
        2**63 - 1,
    ]
    old_rows = [(n, "old") for n in stored_ids]
    new_rows = [(n, "new") for n in ids]
    stored_df, incoming_df = (
        make.frame("id bigint, note string", rows) for rows in (old_rows, new_rows)
    )
    unmatched_rows = [row for row in old_rows if row[0] is None or row[0] not in ids]
    assert_rows(upsert_records(stored_df, incoming_df, "id"), unmatched_rows + new_rows)


def reference_merge(data_dir, output_dir):
    """Upsert the exported records into the tables, write to `output_dir` and return its path."""
    output_dir.mkdir()
    (output_dir / "org_nodes.parquet").symlink_to(f"{data_dir}/org_nodes.parquet")
    for name, records in reference_load(data_dir).items():
        source_table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = [
            row
            for row in source_table.to_pylist()
            if row[source_table.column_names[0]] not in records
        ]
        rows += [row for row, *_ in records.values()]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def reference_metrics(data_dir):
    metrics = {}
    for dataset, sql, key_count in [
        ("rep_scorecard", scorecards_sql.REP_SCORECARD, 1),
        ("manager_scorecard", scorecards_sql.MANAGER_SCORECARD, 1),
        ("focus_calls", visits_sql.FOCUS_CALLS, 2),
        ("team_rollups", leadership_sql.TEAM_ROLLUPS, 2),
    ]:
        columns, rows = run_sql(sql, data_dir)
        for row in rows:
            for (name, data_type), value in zip(columns[key_count:], row[key_count:]):
                if data_type in ("bigint", "double"):
                    subject = "/".join(map(str, row[:key_count]))
                    metrics[dataset, subject, name] = (
                        None if value is None else float(value)
                    )
    return metrics


def test_restatement_merges_republishes_and_writes_ledger(spark, small_dir, tmp_path):
    merged_dir = reference_merge(small_dir, tmp_path / "merged")
    output_dir = tmp_path / "out"
    old = reference_metrics(small_dir)
    new = reference_metrics(merged_dir)
    expected = [(*key, "added", None, new[key]) for key in new.keys() - old.keys()]
    expected += [(*key, "removed", old[key], None) for key in old.keys() - new.keys()]
    expected += [
        (*k, "changed", old[k], new[k]) for k in old if old[k] != new.get(k, old[k])
    ]
    ledger = restatement.merge_exports_and_restate(
        spark, small_dir, output_dir=str(output_dir)
    )
    assert_rows(ledger, expected)
    assert (
        len(read_csv_lines(output_dir / "Restatement Ledger - Nov 2025")) - 1
        == len(expected)
        > 0
    )

    for name in CRM_OBJECTS:
        stored_df = read_table(spark, f"{output_dir}/{crm_exports.MERGED_TABLES}", name)
        expected_df = read_table(spark, merged_dir, name)
        key = expected_df.columns[0]
        assert stored_df.toArrow().sort_by(key) == expected_df.toArrow().sort_by(key)
    header, *lines = read_csv_lines(output_dir / "final_KPI - Nov 2025")
    expected_visited = sum(value for key, value in new.items() if key[2] == "visited")
    assert (
        sum(int(line[header.index("Total DR Visited")]) for line in lines)
        == expected_visited
    )


def test_restatement_is_idempotent_and_cannot_overwrite_its_input(
    spark, make, tmp_path
):
    # Synthetic corrections: one employee vacates a position, and another's call count increases.
    tables = make.tables(
        roster=[{}, {"employee_code": "E2"}],
        daily_work=[{"doctor_calls": 4}, {"doctor_calls": 1}],
    )
    report = {"report_id": 1, "work_date": "2025-11-03", "doctor_calls": 9}
    report |= {"user": {"employee_code": "E1", "company_code": "1757"}}
    pages = make(
        "crm_exports",
        {
            "object_name": "roster",
            "payload": make_page_payload({"roster_id": 2, "user": None}),
        },
        {"object_name": "daily_work", "payload": make_page_payload(report)},
        {"object_name": "visits", "payload": b"{"},
    )
    for _ in range(2):
        ledger = restatement.restate_month(tables, pages, f"{tmp_path}/re run")
        assert_rows(
            ledger.filter("subject = '1'").select("figure", "old_value", "new_value"),
            [
                ("actual_calls", 5.0, 10.0),
                ("call_days", 2.0, 1.0),
                ("call_average", 2.5, 10.0),
            ],
        )
    assert_rows(
        ledger.filter("subject = '2'").groupBy("change").count(), [("removed", 25)]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/re run/Bad export pages").first().file_id == 3
    )
    merged = Tables(spark, f"{tmp_path}/re run/{crm_exports.MERGED_TABLES}")
    with pytest.raises(FileExistsError, match="input of this job"):
        crm_exports.merge_tables(merged, pages, f"{tmp_path}/re run")
    assert merged["daily_work"].count() == 2
