"""Reference parsers that process landed CSV files one at a time with the standard library."""

from __future__ import annotations

import csv
import io
import json

import pyarrow.parquet as pq

from fieldtally.sources.headers import METRIC_ALIASES
from fieldtally.sources.logs import LOG_HEADERS


def read_landed_files(data_dir: str, kind: str | None = None) -> list[dict]:
    files = pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
    return [file for file in files if kind in (None, file["kind"])]


def read_csv(payload: bytes) -> tuple[str, list[str], list[list[str]]]:
    """Parse a CSV payload and return its encoding, header and data records."""
    try:
        encoding, text = "UTF-8", payload.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", payload.decode("latin-1")
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    return encoding, header, records


def get_cell(header: list[str], record: list[str], name: str | None) -> str | None:
    return (
        dict(enumerate(record)).get(header.index(name)) or None
        if name in header
        else None
    )


def match_headers(header: list[str]) -> dict[str, tuple[str | None, str | None]]:
    """Map each field to its preferred header and its first substring match."""

    def normalise(text: str) -> str:
        return text.upper().translate(str.maketrans(" _", "--"))

    name_headers = [
        h for h in header if "ABM" in normalise(h) and "NAME" in normalise(h)
    ] + [None]
    matches = {"abm_name": (name_headers[0], name_headers[0])}
    for field, raw_aliases in METRIC_ALIASES.items():
        aliases = list(map(normalise, raw_aliases))
        partial_matches = [
            h
            for h in header
            if h and any(a in normalise(h) or normalise(h) in a for a in aliases)
        ]
        partial_matches.append(None)
        matches[field] = (
            ([h for h in header if normalise(h) in aliases] + partial_matches)[0],
            partial_matches[0],
        )
    return matches


def parse_log_rows(data_dir: str) -> list[tuple]:
    rows = []
    for file in read_landed_files(data_dir, "log_csv"):
        encoding, header, records = read_csv(file["payload"])
        if set(LOG_HEADERS.values()) <= set(header):
            for row_number, record in enumerate(records, 1):
                cells = (
                    get_cell(header, record, name) for name in LOG_HEADERS.values()
                )
                rows.append((file["file_id"], row_number, encoding, *cells))
    return rows


def read_manager_sheets(data_dir: str) -> list[dict]:
    return [
        file
        for file in read_landed_files(data_dir, "sheet_csv")
        if file["file_name"] == "ABM.csv"
    ]


def sheet_rows(data_dir: str, require_month: bool = False) -> list[tuple]:
    rows = []
    for file in read_manager_sheets(data_dir):
        _, header, records = read_csv(file["payload"])
        name_header, *metric_headers = (
            preferred for preferred, _ in match_headers(header).values()
        )
        if name_header and ("Month Start" in header or not require_month):
            for row_number, record in enumerate(records, 1):
                cells = (
                    get_cell(header, record, h)
                    for h in (name_header, "Month Start", *metric_headers)
                )
                rows.append((file["file_id"], row_number, file["folder"], *cells))
    return rows


def names(data_dir: str) -> list[tuple[int, str]]:
    return [
        (file["file_id"], record[0].strip().lower())
        for file in read_landed_files(data_dir, "name_csv")
        for record in read_csv(file["payload"])[2]
        if record[0].strip()
    ]


def reference_file_audit(file: dict) -> tuple[str, int | None]:
    """Return the expected audit status and record count for a file."""
    if not file["payload"]:
        return "empty", None
    if file["kind"] == "crm_page":
        try:
            records = json.loads(file["payload"].decode())["records"]
        except (ValueError, KeyError, TypeError):
            records = None
        return (
            ("ok", len(records)) if isinstance(records, list) else ("malformed", None)
        )
    _, header, records = read_csv(file["payload"])
    required_columns = {
        "log_csv": LOG_HEADERS.values(),
        "sheet_csv": ["Month Start", match_headers(header)["abm_name"][0]]
        * (file["file_name"] == "ABM.csv"),
    }
    has_required_columns = set(required_columns.get(file["kind"], ())) <= set(header)
    return ("ok", len(records)) if has_required_columns else ("missing_columns", None)
