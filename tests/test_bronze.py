"""Loading bronze and laying it out by day. The corrupted bodies are made up for the tests."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

from oddsmill import open_warehouse, tables
from oddsmill.bronze import by_date
from oddsmill.bronze.load import load
from oddsmill.sources.folders import read_landed_responses, make_table_reader
from tests import brute_force
from tests.story import FIRST, response
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_table_df,
    collect_rows,
    utc,
)

NOW = utc(2026, 4, 20, 7)


def parse_json_with_raw_numbers(text):
    """Parse JSON, preserving the original text of numeric literals."""
    return json.loads(
        text, parse_int=lambda digits: (digits,), parse_float=lambda d: (d,)
    )


def get_data_file_mtimes(warehouse):
    root = Path(warehouse.root.removeprefix("file:"), "parts")
    return {
        path: path.stat().st_mtime_ns
        for path in root.glob("bronze/*_by_date/**/*.parquet")
    }


def test_payloads_preserve_all_fields_and_numeric_precision(spark, warehouse):
    numbers = f'[1.50, -0, 1E+2, 0.00001, 0.1234567890123456789012, {"9" * 60}, 12345678.5, 1e400]'
    misc_fields = '"text": "a: 1.50, \\"b\\" \\\\ é😀", "none": null, "": {"k": []}'
    large_object = json.dumps({"long": 'x"' * 200_000, "many": [0.5, "a"] * 50_000})
    extra_fields = f'"bulk": {large_object}, "numbers": {numbers}, {misc_fields}'
    market = f'{{"id": {"7" * 45}, {extra_fields}}}'
    series = f'{{"id": "s", {extra_fields}}}'
    event = f'{{"id": 1, "markets": [{market}], "series": [{series}], {extra_fields}}}'
    quote = f'{{"id": "{"7" * 45}", "volume24hr": 2.500, "volumeNum": 0.0, "liquidityNum": "0"}}'
    rows = [
        response(1, FIRST, "/events", f"[{event}]"),
        response(2, FIRST, "/markets", f"[{quote}]"),
    ]
    load(warehouse, create_table_df(spark, tables.API_RESPONSES, rows), NOW)

    enrichment_fields = (
        '"volume24hr": 2.500, "volumeNum": 0, "liquidityNum": "0", "_event_id": "1"'
    )
    for table, payload, params in [
        (tables.RAW_EVENTS, event, '{"id": 1}'),
        (tables.RAW_SERIES, series, None),
        (
            tables.RAW_MARKETS,
            f"{market[:-1]}, {enrichment_fields}}}",
            f'{{"id": {"7" * 45}}}',
        ),
    ]:
        (row,) = collect_rows(warehouse.read(table))
        assert parse_json_with_raw_numbers(
            row["raw_payload"]
        ) == parse_json_with_raw_numbers(payload)
        assert (row.get("request_params"), row["ingested_at"]) == (params, NOW)
    assert "fetch_errors" not in warehouse.current().layouts


def test_load_matches_reference_payloads_and_is_idempotent(
    spark, messy_dir, messy_data
):
    warehouse = open_warehouse(spark, data_dir=messy_dir, adopt=tables.BRONZE_TABLES)
    load(warehouse, read_landed_responses(spark, messy_dir), NOW)
    first_version = warehouse.current()

    expected = brute_force.simulate_bronze_load(messy_data)
    for table in tables.RAW_TABLES:
        actual_by_key, expected_by_key = index_by_key(
            first_version.read(table), *table.key
        ), index_by_key(expected[table], *table.key)
        assert actual_by_key.keys() == expected_by_key.keys()
        assert len({row["row_id"] for row in actual_by_key.values()}) == len(
            actual_by_key
        )
        for key, row in actual_by_key.items():
            payloads = row["raw_payload"], expected_by_key[key]["raw_payload"]
            assert payloads[0] == payloads[1] or json.loads(payloads[0]) == json.loads(
                payloads[1]
            )

    load(warehouse, read_landed_responses(spark, messy_dir), NOW)
    for table in (*tables.BRONZE_TABLES, tables.STRAY_BODIES, tables.LOAD_REPORT):
        assert index_by_key(warehouse.read(table), *table.key) == index_by_key(
            first_version.read(table), *table.key
        )


def test_non_array_responses_are_quarantined_once(spark, warehouse):
    bodies = ["<html>", '{"error": 1}', '[{"id": 1', None, "[]"]
    rows = [
        response(response_id, FIRST, "/events", body)
        for response_id, body in enumerate(bodies)
    ]
    rows += [rows[0], response(9, FIRST, "/events", "<html>", http_status=503)]
    load(warehouse, create_table_df(spark, tables.API_RESPONSES, rows))
    quarantined = index_by_key(warehouse.read(tables.STRAY_BODIES), "response_id")
    assert {key: row["body"] for key, row in quarantined.items()} == dict(
        enumerate([*bodies[:3], ""])
    )


def test_partitioned_copy_matches_source_and_can_overwrite_one_partition(
    spark, warehouse, messy_dir
):
    read_table = make_table_reader(spark, messy_dir)
    by_date.copy(warehouse, read_table)
    version_before = warehouse.current()
    by_date.copy(warehouse, read_table, [date(2026, 3, 3)])
    for raw_table, partitioned_table in by_date.DATE_PARTITIONED_TABLES.items():
        assert_same_rows(
            warehouse.read(partitioned_table).drop("ingest_date"), read_table(raw_table)
        )
        old_parts, new_parts = (
            set(v.layouts[partitioned_table.name].parts)
            for v in (version_before, warehouse.current())
        )
        assert {part.partition for part in old_parts ^ new_parts} == {"2026-03-03"}


def test_pruning_deletes_only_expired_partitions_and_is_idempotent(
    spark, warehouse, messy_dir
):
    by_date.copy(warehouse, make_table_reader(spark, messy_dir))
    mtimes = get_data_file_mtimes(warehouse)
    retained_mtimes = {
        path: mtime
        for path, mtime in mtimes.items()
        if path.parent.name >= "ingest_date=2026-03-07"
    }
    assert 0 < len(retained_mtimes) < len(mtimes)

    for expect_pruned_rows in (True, False):
        report = collect_rows(by_date.prune_expired_partitions(warehouse))
        warehouse.sweep(grace_seconds=0)
        assert any(row["pruned_rows"] for row in report) == expect_pruned_rows
        assert get_data_file_mtimes(warehouse) == retained_mtimes
