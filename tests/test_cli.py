"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json

from oddsmill import Warehouse, catalog, tables
from oddsmill.cli import main
from oddsmill.monitoring.queries import failure_rate_alerts
from tests import brute_force
from tests.story import FIRST, FIRST_RUN_RESPONSES
from tests.support import assert_same_rows, index_by_key, collect_rows

UNFINISHED_RUN_ID = "2026-03-12T06:00:00Z"


def test_ingests_json_lines_and_runs_queries(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    lines = (
        json.dumps(row, default=lambda ts: ts.isoformat())
        for row in FIRST_RUN_RESPONSES
    )
    (landing_dir / "responses.json").write_text("\n".join(lines))

    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    assert main(["refresh", "--warehouse", root]) == 1
    run_args = (
        "run",
        "--warehouse",
        root,
        "--landing",
        str(landing_dir),
        "--format",
        "json",
    )
    assert FIRST in run_cli(*run_args)
    assert FIRST not in run_cli(*run_args)
    assert "Alpha v Beta" in run_cli("report", "--warehouse", root)
    assert "accepting_orders" in run_cli(
        "ask", "top_markets_by_volume24hr", "--warehouse", root
    )
    assert "not_returned" in run_cli(
        "sql", "SELECT * FROM fetch_errors", "--warehouse", root
    )

    run_cli(
        "query", "layer_row_counts", "--data", root, "--out", str(tmp_path / "counts")
    )
    counts = index_by_key(spark.read.parquet(str(tmp_path / "counts")), "tbl")
    assert counts["gold.market_enriched"]["row_count"] == 3


def test_resume_and_rebuild_after_importing_tables(
    spark, messy_dir, messy_data, tmp_path, capsys
):
    warehouse_args = ("--warehouse", str(tmp_path))
    assert main(["adopt", *warehouse_args, "--data", messy_dir]) == 0
    assert "orphaned" in capsys.readouterr().out
    assert main(["start", *warehouse_args]) == 0
    assert (
        main(
            [
                "resume",
                *warehouse_args,
                "--landing",
                f"{messy_dir}/api_responses.parquet",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.split() == [UNFINISHED_RUN_ID] * 2

    assert main(["compact", *warehouse_args]) == main(["rebuild", *warehouse_args]) == 0
    mart_df = Warehouse(spark, str(tmp_path)).read(tables.EVENT_SUMMARY)
    assert_same_rows(
        mart_df,
        brute_force.warehouse_rebuild_from_bronze(
            compute_expected_after_resume(messy_data)
        ),
    )


def compute_expected_after_resume(data):
    run_responses = [
        row for row in data[tables.API_RESPONSES] if row["run_id"] == UNFINISHED_RUN_ID
    ]
    return brute_force.simulate_bronze_load(
        data | {tables.API_RESPONSES: run_responses}
    )


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(catalog.queries())


def test_alert_is_recorded_once_per_run(spark, messy_dir, tmp_path):
    for _ in range(2):
        failure_rates = collect_rows(
            failure_rate_alerts(spark, messy_dir, str(tmp_path))
        )
    alerts = index_by_key(Warehouse(spark, str(tmp_path)).read(tables.ALERTS), "run_id")
    assert alerts and alerts.keys() == {
        row["run_id"] for row in failure_rates if row["alert"]
    }
