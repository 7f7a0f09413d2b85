"""Write pages to WARC archives, and read archives with segment reassembly.

A long record is stored as a first segment plus continuation records, which may be in different
files. The reader groups segments by origin id, sorts them by segment number and validates the
total length before decoding the HTTP framing. Unsegmented records are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from hashlib import sha256
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from oddsmill.llm.documents import pack_row
from oddsmill.llm.warc_format import (
    MalformedWarcError,
    Record,
    compress_record,
    parse_http_response,
    build_http_response,
    parse_records,
    record_id,
    segment_record,
)
from oddsmill.operators.joins import salted_join
from oddsmill.operators.rows import union_all
from oddsmill.sources.files import HadoopFileSystem
from oddsmill.sources.scratch import ScratchSpace

BATCH_BYTES = 4 << 20
MAX_SEGMENT_BYTES = 8 << 20
MAX_CONCURRENT_RENAMES = 32
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MEMBER_SCHEMA = pa.schema({"value": pa.binary()})
SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "headers": pa.list_(pa.list_(pa.string())),
        "block": pa.binary(),
        "file": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "refers_to": pa.string(),
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "segments": pa.int32(),
        "fault": pa.string(),
        "file": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    archive_bytes: int = 128 << 20,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the smallest id
    becomes the response record and the rest become revisit records. Payloads over `chunk_bytes` use
    chunked encoding, and blocks over `segment_bytes` are segmented, so that no file contains more
    than `archive_bytes` of blocks. Spark commits the files, so task retries create no duplicates.

    Null html is treated as empty. A null url is written as `about:blank`, and characters not valid
    in a URI are percent-encoded. Null ids sort last. Duplicate rows are separate captures.
    """
    if (
        not 0 < segment_bytes <= min(MAX_SEGMENT_BYTES, archive_bytes)
        or chunk_bytes < 1
    ):
        raise ValueError(
            "segments must hold 1 byte to 8 MiB and fit an archive; chunks 1 or more"
        )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _strip_trailing_zero(compress_record(*segment))
            for capture in _iter_rows(batches)
            for segment in segment_record(
                _build_headers(capture, location, date),
                build_http_response(capture["payload"], chunk_bytes),
                segment_bytes,
            )
        )
        return _to_record_batches(
            ({"value": member} for member in members), MEMBER_SCHEMA, "value"
        )

    with ScratchSpace(pages.sparkSession) as scratch:
        captures = _build_captures(pages, revisit_bytes, scratch)
        members = captures.mapInArrow(encode, from_arrow_schema(MEMBER_SCHEMA))
        members.select(col("value").cast("string")).write.option(
            "maxRecordsPerFile", archive_bytes // segment_bytes
        ).text(location, compression="none", lineSep="\0")
    _rename_part_files(HadoopFileSystem(pages.sparkSession, location), location)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read plain or gzipped WARC files, returning one row per logical record.

    The output follows `RECORD_SCHEMA`. `payload` is the decoded HTTP body, or the raw block if the
    record is not an HTTP response, and `payload_digest` is its SHA-256. Both are null for revisits;
    see `resolve_revisits`. Each task loads one file at a time, without decompressing it up front.

    Malformed records are never dropped and never raise. They have a null payload and a `fault`:
    `missing_segment`, `conflicting_segments`, `length_mismatch`, `bad_http_head`, `bad_chunks` or
    `digest_mismatch`. A truncated file yields its valid records plus one `damaged_archive` row.
    Identical segments are deduplicated.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(location).select("path", "content")
    segment = struct("number", "headers", "block")
    grouped_segments = (
        files.mapInArrow(_read_segments, from_arrow_schema(SEGMENT_SCHEMA))
        .groupBy("origin")
        .agg(
            sort_array(collect_set(segment)).alias("parts"), F.min("file").alias("file")
        )
    )
    schema = from_arrow_schema(RECORD_SCHEMA)
    return files.mapInArrow(_read_unsegmented_records, schema).union(
        grouped_segments.mapInArrow(_reassemble_segments, schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of the given columns from the record that each revisit refers to.

    It is null for non-revisit records and when the referenced record is missing. `records` is
    scanned several times, so select only the columns you need and stage it first.
    """
    rows = records.select(
        pack_row(records, without=["original"]), "record_id", "refers_to"
    )
    is_revisit = col("row.record_type").eqNullSafe("revisit")
    originals = records.where("record_type != 'revisit'").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    revisits = salted_join(
        rows.where(is_revisit),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "record_id",
    )
    return union_all([rows.where(~is_revisit), revisits]).select("row.*", "original")


def _build_captures(
    pages: DataFrame, revisit_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each page with a record `name` and its `payload` or the `first` page it duplicates.

    Revisits are identified by digest alone. Each task shuffles at most one payload per digest.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(isnull("page_id").alias("unnamed"), "page_id", "url").alias("page")
    rows = pages.select(
        page, payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    is_small = length("payload") < revisit_bytes
    staged_pages = scratch.stage(
        rows.withColumns(
            {
                "payload": when(is_small, col("payload")),
                "name": monotonically_increasing_id().cast("string"),
            }
        )
    )
    large_pages = staged_pages.where("payload IS NULL")
    digest_groups = scratch.stage(
        large_pages.groupBy("digest").agg(
            F.min(struct("page", "name")).alias("first"), count("*").alias("count")
        )
    )
    duplicates = salted_join(
        large_pages,
        digest_groups.where("count > 1"),
        ["digest"],
        "name",
        "inner",
        digest_groups,
    )

    rank = row_number().over(Window.partitionBy("digest").orderBy("page"))
    responses = rows.where(~is_small).withColumn("rank", rank).where("rank = 1")
    return union_all(
        [
            responses.withColumn("name", col("digest")),
            staged_pages.where("payload IS NOT NULL"),
            duplicates.where("name != first.name"),
        ]
    ).selectExpr("page.*", "payload", "digest", "name", "first.page AS first")


def _rename_part_files(fs: HadoopFileSystem, location: str) -> None:
    """Rename the part files to `.warc.gz`. Renames are I/O-bound, so they run concurrently."""

    def rename(part_path: str) -> None:
        archive_path = f"{part_path.removesuffix('.txt')}.warc.gz"
        if not fs.system.rename(fs.path(part_path), fs.path(archive_path)):
            raise OSError(f"cannot rename {part_path}")

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, fs.locations(f"{location}/part-*.txt")))


def _build_headers(capture: dict, collection: str, date: str) -> dict[str, str]:
    headers = {
        "WARC-Type": "revisit" if capture["first"] else "response",
        "WARC-Record-ID": record_id(f"{collection}#{date}/{capture['name']}"),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if capture["page_id"] is not None:
        headers["Page-ID"] = str(capture["page_id"])
    if capture["first"]:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = record_id(
            f"{collection}#{date}/{capture['digest']}"
        )
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(capture["first"]["url"])
        headers["WARC-Refers-To-Date"] = date
    return headers


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's last byte, which Spark's text writer restores as the NUL separator.

    It is the most significant byte of the uncompressed size, so it is zero for records under 16 MiB.
    """
    if member[-1]:
        raise ValueError("a url is too long for a WARC header")
    return member[:-1]


def _read_unsegmented_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_record_rows() -> Iterator[dict]:
        for path, record in _iter_stored_records(batches):
            if record is None:
                yield {"fault": "damaged_archive", "file": path}
            elif not _segment_origin_id(record[0]):
                yield _build_record_row([record], path)

    return _to_record_batches(iter_record_rows(), RECORD_SCHEMA, "payload")


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_segment_rows() -> Iterator[dict]:
        for path, record in _iter_stored_records(batches):
            if record and (origin_id := _segment_origin_id(record[0])):
                headers, block = record
                values = (
                    origin_id,
                    _segment_number(headers),
                    sorted(headers.items()),
                    block,
                    path,
                )
                yield dict(zip(SEGMENT_SCHEMA.names, values))

    return _to_record_batches(iter_segment_rows(), SEGMENT_SCHEMA, "block")


def _reassemble_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_record_rows() -> Iterator[dict]:
        for group in _iter_rows(batches):
            segments = [
                (dict(part["headers"]), part["block"]) for part in group["parts"]
            ]
            yield {
                **_build_record_row(segments, group["file"]),
                "record_id": group["origin"],
            }

    return _to_record_batches(iter_record_rows(), RECORD_SCHEMA, "payload")


def _build_record_row(segments: list[Record], path: str) -> dict:
    """Build a record's output row from its ordered segments."""
    headers = segments[0][0]
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": _parse_int64(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "segments": len(segments),
        "file": path,
    }
    has_payload = row["record_type"] != "revisit"
    is_http = headers.get("content-type", "").startswith("application/http")
    try:
        payload = _concat_segment_blocks(segments)
        if is_http and payload and row["record_type"] in ("response", "revisit"):
            row["http_status"], payload = parse_http_response(payload, has_payload)
        if has_payload:
            digest = sha256(payload).hexdigest()
            algorithm, _, expected = (
                headers.get("warc-payload-digest", "").lower().partition(":")
            )
            if (
                algorithm == "sha256"
                and len(expected) == len(digest)
                and expected != digest
            ):
                raise MalformedWarcError("digest_mismatch")
            row.update(payload=payload, payload_digest=digest)
    except MalformedWarcError as error:
        row["fault"] = str(error)
    return row


def _concat_segment_blocks(segments: list[Record]) -> bytes:
    segment_numbers = [_segment_number(headers) for headers, _ in segments]
    block = b"".join(block for _, block in segments)
    if segment_numbers == [None] and segments[0][0].get("warc-type") != "continuation":
        return block
    total_length = _parse_int64(segments[-1][0].get("warc-segment-total-length"))
    if len(set(segment_numbers)) < len(segment_numbers):
        raise MalformedWarcError("conflicting_segments")
    if total_length is None or segment_numbers != list(
        range(1, len(segment_numbers) + 1)
    ):
        raise MalformedWarcError("missing_segment")
    if total_length != len(block):
        raise MalformedWarcError("length_mismatch")
    return block


def _segment_origin_id(headers: dict[str, str]) -> str | None:
    """Return the id of the record that a segment belongs to, or None for an unsegmented record."""
    fallback_id = (
        headers.get("warc-record-id") if "warc-segment-number" in headers else None
    )
    return headers.get("warc-segment-origin-id", fallback_id)


def _segment_number(headers: dict[str, str]) -> int | None:
    return _parse_int64(headers.get("warc-segment-number"))


def _parse_int64(text: str | None) -> int | None:
    try:
        value = int(text or "")
    except ValueError:
        return None
    return value if -(1 << 63) <= value < 1 << 63 else None


def _iter_stored_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Record | None]]:
    """Yield `(path, record)` for every record, and `(path, None)` when a file fails to parse."""
    for file in _iter_rows(batches, at_once=1):
        try:
            for record in parse_records(file["content"]):
                yield file["path"], record
        except MalformedWarcError:
            yield file["path"], None


def _iter_rows(batches: Iterable[pa.RecordBatch], at_once: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch.slice(start, at_once).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about `BATCH_BYTES`, estimating row size from `binary_col`."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row.get(binary_col) or b"") + 1_000
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
