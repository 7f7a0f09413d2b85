"""Tests for event ID list parsing, using Python's CSV reader as the reference."""

from __future__ import annotations

import csv

from oddsmill import tables
from oddsmill.ingest import id_list
from tests.support import create_table_df, collect_rows

# Synthetic test data, including deliberately malformed lines.
LINES = [
    "007,plain",
    '" 8 ","Alpha, Beta"',
    '"a""b",x',
    '"1,2"',
    ' "9",not quoted after a space',
    'x"y,z',
    "\t10\u00a0\u2003,padded",
    "11,too,many,fields",
    "15" + ",x" * 21_000,
    '12,"never closed',
    "a\\b,backslash",
    "#13,no comment",
    ",blank",
    '"",quoted blank',
    "Event_ID",
    "null",
    "007,again",
]


def collect_ordered_ids(ids_df):
    return [row["event_id"] for row in collect_rows(ids_df.orderBy("line_no"))]


def parse_first_csv_fields(lines):
    return [next(csv.reader([line]))[0].strip() for line in lines]


def test_lines_are_parsed_as_csv(spark):
    skipped_lines = ["\ufeffevent_id,title", '"event_id"', " event_id ,title", "", None]
    lines = [*skipped_lines, *LINES, "   ", '\ufeff"14",after a mark']
    rows = [dict(line_no=3 * i, line_text=line) for i, line in enumerate(lines)]
    ids_df = id_list.parse_id_lines(create_table_df(spark, tables.ID_LIST_LINES, rows))
    assert collect_ordered_ids(ids_df) == [*parse_first_csv_fields(LINES), "", "14"]


def test_files_are_read_in_name_order_without_headers(spark, tmp_path):
    extra_lines = [f"{i},title" for i in range(120)]
    for filename, lines in {"a.csv": LINES, "b.csv": extra_lines}.items():
        (tmp_path / filename).write_text(
            "\r\n".join(["event_id,title", *lines, ""]), "utf-8-sig"
        )
    ids_df = id_list.read_id_files(spark, str(tmp_path))
    assert collect_ordered_ids(ids_df) == parse_first_csv_fields(LINES + extra_lines)

    requests = collect_rows(id_list.requests(ids_df).orderBy("chunk_no"))
    assert [request["request_limit"] for request in requests] == [
        50,
        50,
        len(LINES) + 20,
    ]
    assert [
        event_id for request in requests for event_id in request["event_ids"]
    ] == collect_ordered_ids(ids_df)
