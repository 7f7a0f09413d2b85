"""WARC round trips and hand-written archives. The damage in here is made up for the tests."""

from __future__ import annotations

import gzip
import random
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmill import catalog
from oddsmill.llm.queries import archived_pages
from oddsmill.llm.warc import read_archives, resolve_revisits, write_archives
from oddsmill.llm.warc_format import MalformedWarcError, parse_http_response
from oddsmill.sources.scratch import stage
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import assert_same_rows, index_by_key, collect_rows, utc

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADER
    + b"5;note=1\r\nHello\r\nA\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
)


def make_edge_case_pages():
    rng = random.Random(1)
    shared_text = generate_text(rng)
    long_text = generate_text(rng, 200_000)
    warc_like_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é😀" * 200
    rows = [
        (9, "http://a.example/", shared_text),
        (3, None, shared_text),
        (3, None, shared_text),
    ]
    rows += [
        (None, "http://a.example/é b\r\nX: y", shared_text),
        (None, None, None),
        (4, "", ""),
    ]
    rows += [
        (5, "u", long_text),
        (6, "u", long_text),
        (7, "u", warc_like_text),
        (8, "u", None),
        (8, "u", None),
    ]
    rows += [
        (10, "u", "x" * 99),
        (11, "u", "x" * 99),
        (12, "u", "é" * 50),
        (13, "u", "é" * 50),
    ]
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def build_warc_record(block, **fields):
    header = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, block, **fields):
    type_fields = dict(
        WARC_Type="response", Content_Type="application/http;\r\n msgtype=response"
    )
    return build_warc_record(block, WARC_Record_ID=name, **type_fields, **fields)


def segments(name, total=len(CHUNKED_RESPONSE), size=8):
    first, *rest = [
        CHUNKED_RESPONSE[i : i + size] for i in range(0, len(CHUNKED_RESPONSE), size)
    ]
    records = [response(name, first, WARC_Segment_Number=1)]
    for segment_number, block in enumerate(rest, 2):
        fields = dict(WARC_Segment_Origin_ID=name, WARC_Segment_Number=segment_number)
        if segment_number > len(rest):
            fields["WARC_Segment_Total_Length"] = total
        records.append(build_warc_record(block, WARC_Type="continuation", **fields))
    return records


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_round_trip_matches_reference_sql(spark, sample_dir, tmp_path, kind):
    pages = (
        make_edge_case_pages()
        if kind == "odd"
        else pq.read_table(f"{sample_dir}/pages.parquet")
    )
    pages = pages[:0] if kind == "empty" else pages
    pq.write_table(pages, tmp_path / "pages.parquet")
    with duckdb.connect() as connection:
        connection.register("pages", pages)
        result = connection.sql(catalog.build_reference_sql("archived_pages"))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_payloads_round_trip_when_segments_span_multiple_files(spark, tmp_path):
    pages = make_edge_case_pages()
    archive_dir = tmp_path / "archives"
    limits = dict(segment_bytes=3_000, chunk_bytes=700, archive_bytes=90_000)
    pages_df = with_colliding_columns(spark.createDataFrame(pages))
    write_archives(pages_df, str(archive_dir), utc(2026, 5, 1), **limits)

    records = stage(read_archives(spark, str(archive_dir)))
    rows = collect_rows(resolve_revisits(records, "payload"))
    restored = Counter(
        (row["page_id"], (row["original"] or row)["payload"]) for row in rows
    )
    payloads = [
        (page["page_id"], (page["html"] or "").encode()) for page in pages.to_pylist()
    ]
    assert restored == Counter(payloads)
    assert len(index_by_key(rows, "record_id")) == len(pages)
    assert {(r["fault"], r["captured_at"]) for r in rows} == {
        (None, "2026-05-01T00:00:00Z")
    }
    assert "http://a.example/%C3%A9%20b%0D%0AX:%20y" in {row["url"] for row in rows}

    member_count = 0
    files = list(archive_dir.glob("*.warc.gz"))
    for remaining in (file.read_bytes() for file in files):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            assert (
                decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
                and decompressor.eof
            )
            remaining = decompressor.unused_data
            member_count = member_count + 1
    assert len(files) > 10 and member_count == sum(row["segments"] for row in rows)


def test_reassembles_segments_and_reports_faults_in_external_archives(spark, tmp_path):
    valid = segments("good")
    gap = segments("gap")
    conflicting = segments("twisted")
    assert len(valid) > 10
    records = [
        *valid,
        valid[3],
        *gap[:2],
        *gap[3:],
        *segments("short", total=len(CHUNKED_RESPONSE) + 1),
    ]
    records += [*segments("headless")[1:], *segments("endless")[:-1]]
    records += [
        *conflicting,
        segments("twisted", size=9)[2],
        response("cut", CHUNKED_RESPONSE[:60]),
    ]
    records += [
        response("forged", CHUNKED_RESPONSE, WARC_Payload_Digest=f"sha256:{'0' * 64}")
    ]
    records += [
        build_warc_record(
            b"plain", WARC_Record_ID="info", WARC_Type="warcinfo", Page_ID="9" * 30
        )
    ]
    random.Random(2).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    truncated = (
        gzip.compress(response("saved", CHUNKED_RESPONSE))
        + gzip.compress(response("lost", CHUNKED_RESPONSE))[:-30]
    )
    (tmp_path / "c.warc.gz").write_bytes(truncated)

    rows = index_by_key(read_archives(spark, str(tmp_path)), "record_id")
    assert {
        record_id: row["fault"] or row["payload"] for record_id, row in rows.items()
    } == {
        "good": b"Hello, archive!",
        "saved": b"Hello, archive!",
        "info": b"plain",
        "gap": "missing_segment",
        "headless": "missing_segment",
        "endless": "missing_segment",
        "short": "length_mismatch",
        "twisted": "conflicting_segments",
        "cut": "bad_chunks",
        "forged": "digest_mismatch",
        None: "damaged_archive",
    }
    assert rows["good"]["payload_digest"] == sha256(b"Hello, archive!").hexdigest()


@pytest.mark.parametrize(
    "body", [b"", b"zz\r\n", b"3\r\nab\r\n0\r\n\r\n", b"f" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedWarcError, match="bad_chunks"):
        parse_http_response(CHUNKED_HEADER + body)
