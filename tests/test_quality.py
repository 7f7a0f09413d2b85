"""Test data quality checks on tables that violate constraints the jobs normally maintain."""

from __future__ import annotations

import pytest

from oddsmill import open_warehouse, tables
from oddsmill.quality import gate
from oddsmill.quality.queries import constraint_violations
from oddsmill.silver.build import build
from oddsmill.sources.folders import make_table_reader
from tests.support import assert_same_rows, index_by_key, run_sql, write_input_tables

INVALID_DATA = {
    tables.SILVER_SERIES: [dict(series_id="1")] * 3 + [dict(series_id="2")] * 2,
    tables.SILVER_EVENTS: [dict(event_id="1"), dict(event_id=None)],
    tables.SILVER_MARKETS: [dict(condition_id=None, market_id="1", event_id="1")] * 2,
    tables.RAW_MARKETS: [dict(run_id="r", market_id="1")],
}


def test_null_keys_fail_quality_gate_and_all_failures_are_reported(spark, tmp_path):
    with pytest.raises(gate.QualityError) as exc_info:
        gate.enforce_checks(
            make_table_reader(spark, write_input_tables(tmp_path, INVALID_DATA))
        )
    assert str(exc_info.value).split("; ") == [
        "silver_events fails events_null_key with a count of 1",
        "silver_markets fails markets_null_key with a count of 2",
    ]


def test_counts_duplicate_keys_and_missing_values(spark, tmp_path):
    violations = index_by_key(
        constraint_violations(spark, write_input_tables(tmp_path, INVALID_DATA)),
        "table_name",
    )
    assert list(violations["silver_series"].values())[1:] == [5, 2, 3, 0]
    assert list(violations["raw_markets"].values())[1:] == [1, 0, 0, 1]
    assert_same_rows(
        list(violations.values()), run_sql("constraint_violations", INVALID_DATA)
    )


def test_silver_build_publishes_rejects_orphans_and_key_conflicts(
    spark, messy_dir, messy_data
):
    input_tables = (*tables.RAW_TABLES, *tables.SILVER_TABLES)
    warehouse = open_warehouse(spark, data_dir=messy_dir, adopt=input_tables)
    build(warehouse)
    rejects_df = warehouse.read(tables.QUARANTINE).drop("raw_payload")
    assert_same_rows(rejects_df, run_sql("silver_rejects", messy_data))
    assert_same_rows(
        warehouse.read(tables.ORPHANS), run_sql("silver_orphans", messy_data)
    )
    conflicts = run_sql("silver_key_conflicts", messy_data)
    expected_conflicts = [
        {name: row[name] for name in tables.KEY_CONFLICTS.columns} for row in conflicts
    ]
    assert_same_rows(warehouse.read(tables.KEY_CONFLICTS), expected_conflicts)
