"""Tests for batch job output and for warehouse state after partial failures."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from oddsmill import Warehouse, tables
from oddsmill.bronze.load import load
from oddsmill.gold import marts, publish
from oddsmill.gold.queries import gold_refresh, top_markets_by_volume24hr
from oddsmill.monitoring import ledger
from oddsmill.plans import adoption, jobs, retirement
from oddsmill.quality.gate import QualityError
from oddsmill.quality.run_checks import StrictValidationError
from oddsmill.silver import build
from tests.story import (
    FIRST,
    FIRST_RUN_RESPONSES,
    SECOND,
    SECOND_RUN_RESPONSES,
    response,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_table_df,
    collect_rows,
    create_df_from_columns,
    utc,
    write_input_tables,
)

MONDAY = utc(2026, 4, 20, 7)
TUESDAY = utc(2026, 4, 21, 7)


def landed(warehouse, rows):
    return create_table_df(warehouse.spark, tables.API_RESPONSES, rows)


def get_run_statuses(warehouse):
    return {
        row["run_id"]: row["status"]
        for row in collect_rows(warehouse.read(tables.ETL_RUNS))
    }


@pytest.fixture(scope="module")
def after_first_run(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("first_run")
    warehouse = Warehouse(spark, str(root))
    jobs.run(warehouse, landed(warehouse, FIRST_RUN_RESPONSES), strict=True, now=MONDAY)
    return root


@pytest.fixture
def loaded(spark, after_first_run, tmp_path):
    return Warehouse(spark, str(shutil.copytree(after_first_run, tmp_path / "copy")))


def test_first_run_populates_every_layer(loaded):
    summary = index_by_key(loaded.read(tables.EVENT_SUMMARY), "event_id")
    game_start_time = utc(2026, 4, 25, 18)
    two_thirds = pytest.approx(2 / 3)
    expected_summary = [
        "101",
        "Alpha v Beta",
        "League",
        game_start_time,
        3,
        2,
        1,
        30,
        14,
        two_thirds,
        30,
        2,
    ]
    assert list(summary["101"].values()) == expected_summary
    assert list(summary["102"].values()) == ["102", "", None, None, *[0] * 8]

    markets = index_by_key(loaded.read(tables.MARKET_ENRICHED), "condition_id")
    metrics = {
        k: (m["volume24hr"], m["total_volume"], m["liquidity"])
        for k, m in markets.items()
    }
    assert metrics == {"0xa": (30, 11, 0), "market_2": (0, 0, 0), "0xc": (0, 3, 2)}
    assert markets["0xc"]["event_time"] == utc(2026, 4, 25, 18, 30)

    fetch_errors = index_by_key(loaded.read(tables.FETCH_ERRORS), "entity_id")
    assert set(fetch_errors) == {"103", "104"}
    for error in fetch_errors.values():
        assert (error["error_type"], error["root_cause"]) == ("not_returned", "5xx")
        assert error["error_message"] and error["attempted_at"]

    (run,) = collect_rows(loaded.read(tables.ETL_RUNS))
    assert list(run.values()) == [
        FIRST,
        utc(2026, 4, 20, 6),
        MONDAY,
        "completed",
        2,
        3,
        2,
        4,
        0,
    ]


def test_second_run_updates_only_mutable_fields(loaded):
    first_run_parts = loaded.current().layouts["raw_markets"].parts
    jobs.run(loaded, landed(loaded, SECOND_RUN_RESPONSES), now=TUESDAY)
    assert loaded.current().layouts["raw_markets"].parts[:1] == first_run_parts

    events = index_by_key(loaded.read(tables.SILVER_EVENTS), "event_id")
    assert events["101"]["title"] == "Alpha v Beta (moved)"
    assert events["101"]["game_start_time"] == utc(2026, 4, 25, 18)
    assert (events["101"]["ingested_at"], events["102"]["ingested_at"]) == (
        TUESDAY,
        MONDAY,
    )

    markets = index_by_key(loaded.read(tables.SILVER_MARKETS), "condition_id")
    assert (markets["0xa"]["volume24hr"], markets["0xa"]["outcome_prices"]) == (
        60,
        ["0.5", "0.5"],
    )
    assert (markets["0xc"]["volume"], markets["0xc"]["ingested_at"]) == (3, MONDAY)

    links = collect_rows(loaded.read(tables.SILVER_EVENT_SERIES))
    assert [link["is_primary"] for link in links] == [True, True]
    assert (
        index_by_key(loaded.read(tables.EVENT_SUMMARY), "event_id")["101"][
            "market_count"
        ]
        == 3
    )

    (quarantined_row,) = collect_rows(loaded.read(tables.QUARANTINE))
    assert (quarantined_row["run_id"], quarantined_row["bad_columns"]) == (
        SECOND,
        ["closed"],
    )
    assert "perhaps" in quarantined_row["raw_payload"]
    report = index_by_key(loaded.read(tables.BUILD_REPORT), "run_id", "table_name")
    assert list(report[FIRST, "markets"].values())[2:] == [3, 0, 0]
    assert list(report[SECOND, "markets"].values())[2:] == [0, 1, 1]


def test_rerun_recovers_from_failure_in_any_phase(loaded, monkeypatch):
    def raise_error(*_, **__):
        raise OSError("made up for the test")

    old_mart_rows = collect_rows(loaded.read(tables.EVENT_SUMMARY))
    for phase in [
        (jobs, "load"),
        (jobs, "build"),
        (publish, "refresh"),
        (ledger, "complete"),
    ]:
        assert_same_rows(loaded.read(tables.EVENT_SUMMARY), old_mart_rows)
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(*phase, raise_error)
            jobs.run(loaded, landed(loaded, SECOND_RUN_RESPONSES))
        assert get_run_statuses(loaded) == {FIRST: "completed", SECOND: "running"}

    assert (
        jobs.resume(loaded, landed(loaded, FIRST_RUN_RESPONSES + SECOND_RUN_RESPONSES))
        == SECOND
    )
    assert get_run_statuses(loaded) == {FIRST: "completed", SECOND: "completed"}
    assert (
        index_by_key(loaded.read(tables.EVENT_SUMMARY), "event_id")["101"][
            "total_volume"
        ]
        == 74
    )
    assert (
        len(index_by_key(loaded.read(tables.RAW_MARKETS), "run_id", "market_id")) == 5
    )
    assert len(collect_rows(loaded.read(tables.QUARANTINE))) == 1
    assert jobs.resume(loaded, landed(loaded, SECOND_RUN_RESPONSES)) is None


def test_strict_mode_rejects_run_before_writing_silver(loaded):
    writes_before = loaded.current().last_writes(tables.SILVER_TABLES)
    with pytest.raises(
        StrictValidationError, match=f"{SECOND} stops at markets_unreadable with 1"
    ):
        jobs.run(loaded, landed(loaded, SECOND_RUN_RESPONSES), strict=True)
    assert loaded.current().last_writes(tables.SILVER_TABLES) == writes_before


def test_failed_quality_gate_publishes_no_mart_and_leaves_run_open(warehouse):
    responses_without_series = [
        response(1, FIRST, "/events", [dict(id=1, markets=[dict(id=1)])])
    ]
    with pytest.raises(
        QualityError, match="silver_series fails series_not_empty .* count of 0"
    ):
        jobs.run(warehouse, landed(warehouse, responses_without_series))
    assert get_run_statuses(warehouse) == {FIRST: "running"}
    assert not collect_rows(warehouse.read(tables.EVENT_SUMMARY))


def test_duplicate_key_leaves_both_marts_unchanged(loaded):
    writes_before = loaded.current().last_writes(tables.MARTS)
    with loaded.transaction() as txn:
        txn.append(tables.SILVER_MARKETS, txn.read(tables.SILVER_MARKETS))
    with pytest.raises(QualityError, match="market_enriched must have one row per key"):
        publish.refresh(loaded)
    assert loaded.current().last_writes(tables.MARTS) == writes_before


def test_incremental_refresh_handles_renamed_series_reassigned_market_and_stale_mart(
    loaded, monkeypatch
):
    monkeypatch.setattr(publish, "REBUILD_SHARE", 1)

    def refresh_and_get_changes(rows):
        load(loaded, landed(loaded, rows))
        changed_rows = index_by_key(jobs.refresh_event_mart(loaded), "event_id")
        assert_same_rows(
            loaded.read(tables.EVENT_SUMMARY), marts.event_summary(loaded.read)
        )
        return {event_id: row["change"] for event_id, row in changed_rows.items()}

    rename_events = [dict(id=105, series=[dict(id=7, title="Premier")]), dict(id=102)]
    assert refresh_and_get_changes([response(6, SECOND, "/events", rename_events)]) == {
        "101": "update",
        "105": "insert",
    }

    backfill_events = [dict(id=106, markets=[dict(id=1, conditionId="0xa")])]
    backfill_response = response(7, "2026-04-01T06:00:00Z", "/events", backfill_events)
    assert refresh_and_get_changes([backfill_response]) == {
        "101": "update",
        "106": "insert",
    }

    load(loaded, landed(loaded, [response(8, SECOND, "/events", [dict(id=107)])]))
    build.build(loaded)
    assert refresh_and_get_changes([]) == {"107": "insert"}


def test_late_quote_for_completed_run_updates_gold_without_rewriting_other_runs(loaded):
    jobs.run(loaded, landed(loaded, FIRST_RUN_RESPONSES + SECOND_RUN_RESPONSES))
    second_run_last_write = loaded.current().last_writes(tables.RAW_TABLES)[SECOND]
    responses = [
        *FIRST_RUN_RESPONSES,
        *SECOND_RUN_RESPONSES,
        response(6, FIRST, "/markets", [dict(id=3, volume24hr=8)]),
    ]
    (counters,) = collect_rows(jobs.run(loaded, landed(loaded, responses)))
    assert (counters["run_id"], counters["markets_fetched"]) == (FIRST, 3)
    markets = index_by_key(loaded.read(tables.MARKET_ENRICHED), "condition_id")
    assert (markets["0xc"]["volume24hr"], markets["0xa"]["volume24hr"]) == (8, 60)
    assert (
        loaded.current().last_writes(tables.RAW_TABLES)[SECOND] == second_run_last_write
    )

    version = loaded.current().number
    assert not collect_rows(jobs.run(loaded, landed(loaded, responses + responses)))
    assert loaded.current().number == version


def test_reload_with_invalid_market_falls_back_to_previous_run(loaded):
    def load_and_get_volume(rows):
        load(loaded, landed(loaded, rows))
        build.build(loaded, renew=False)
        return index_by_key(loaded.read(tables.SILVER_MARKETS), "condition_id")["0xa"][
            "volume24hr"
        ]

    invalid_payload = [
        dict(id=101, markets=[dict(id=1, conditionId="0xa", closed="perhaps")])
    ]
    assert load_and_get_volume(SECOND_RUN_RESPONSES) == 60
    assert (
        load_and_get_volume(
            [*SECOND_RUN_RESPONSES, response(6, SECOND, "/events", invalid_payload)]
        )
        == 30
    )


def test_sql_views_resolve_to_latest_marts(spark, loaded, monkeypatch):
    def assert_views_are_current():
        for mart in tables.MARTS:
            view_df = spark.newSession().sql(f"SELECT * FROM copy.{mart.name}")
            assert_same_rows(view_df, marts.MART_BUILDERS[mart](loaded.read))

    def get_top_volume():
        return collect_rows(top_markets_by_volume24hr(spark, loaded.root))[0][
            "volume24hr"
        ]

    monkeypatch.setattr(publish, "REBUILD_SHARE", 1)
    load(loaded, landed(loaded, SECOND_RUN_RESPONSES))
    build.build(loaded)
    assert get_top_volume() == 30
    publish.refresh(loaded)
    assert get_top_volume() == 60
    assert_views_are_current()

    deleted_df = retirement.retire_events(
        loaded, create_df_from_columns(spark, event_id=["101", "0102", ""])
    )
    assert [tuple(row.values()) for row in collect_rows(deleted_df)] == [
        ("events", "102", "102", None)
    ]
    with pytest.raises(QualityError, match="events_not_empty"):
        retirement.retire_events(
            loaded, create_df_from_columns(spark, event_id=["other"])
        )
    assert loaded.read(tables.SILVER_EVENTS).count() == 1

    for mart in tables.MARTS:
        spark.sql(f"DROP VIEW copy.{mart.name}")
    ddl_script = Path(loaded.root.removeprefix("file:"), "marts.sql").read_text()
    for statement in ddl_script.split(";\n")[:-1]:
        spark.sql(statement)
    assert_views_are_current()
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{loaded.root}/gold/event_summary")

    log_df = (
        loaded.read(tables.REFRESH_LOG)
        .filter("mart = 'event_summary'")
        .orderBy("silver_version")
    )
    assert [(r["row_count"], r["rows_written"]) for r in collect_rows(log_df)] == [
        (2, 2),
        (2, 1),
        (1, 1),
    ]


def test_second_rebuild_replaces_rows_in_mart_views(spark, messy_dir, tmp_path):
    for _ in range(2):
        totals = index_by_key(
            gold_refresh(spark, messy_dir, str(tmp_path / "twice")), "mart"
        )
    for mart, row in totals.items():
        assert spark.sql(f"SELECT * FROM twice.{mart}").count() == row["row_count"]
    assert (
        Warehouse(spark, str(tmp_path / "twice")).read(tables.REFRESH_LOG).count() == 4
    )


def test_import_quarantines_constraint_violations(warehouse, tmp_path):
    valid_row = dict(
        run_id=FIRST, source_endpoint="/events", raw_payload="{}", ingested_at=MONDAY
    )
    valid_row |= dict(series_id="7", event_id="1", market_id="1", is_primary=True)
    raw_rows = [
        dict(valid_row, row_id=2),
        dict(valid_row, row_id=3),
        dict(valid_row, row_id=1, raw_payload=None),
    ]
    data = {
        tables.RAW_EVENTS: raw_rows,
        tables.RAW_MARKETS: raw_rows,
        tables.SILVER_SERIES: [valid_row],
        tables.SILVER_EVENTS: [
            valid_row,
            valid_row,
            dict(valid_row, event_id="2", ingested_at=None),
        ],
        tables.SILVER_EVENT_SERIES: [valid_row, dict(valid_row, series_id="07")],
        tables.SILVER_MARKETS: [
            dict(valid_row, condition_id=n, event_id=n) for n in "12"
        ],
    }
    data_dir = write_input_tables(tmp_path / "data", data)
    for _ in range(2):
        report = index_by_key(adoption.adopt(warehouse, data_dir), "table_name")
    assert {table: list(report[table.name].values())[1:] for table in data} == {
        tables.RAW_EVENTS: [3, 1, 1, 0, 1],
        tables.RAW_MARKETS: [3, 1, 1, 0, 1],
        tables.SILVER_SERIES: [1, 0, 0, 0, 1],
        tables.SILVER_EVENTS: [3, 1, 1, 0, 1],
        tables.SILVER_EVENT_SERIES: [2, 0, 0, 1, 1],
        tables.SILVER_MARKETS: [2, 0, 0, 1, 1],
    }
    retained_row_ids = [
        warehouse.read(t).first().row_id
        for t in (tables.RAW_EVENTS, tables.RAW_MARKETS)
    ]
    assert (
        retained_row_ids == [2, 3]
        and warehouse.read(tables.MARKET_ENRICHED).count() == 1
    )
    rejects = index_by_key(
        warehouse.read(tables.ADOPTION_REJECTS), "table_name", "reason"
    )
    assert len(rejects) == 8
    assert (
        json.loads(rejects["silver_markets", "orphaned"]["row"])["condition_id"] == "2"
    )
    with pytest.raises(ValueError, match="already holds tables"):
        adoption.adopt(warehouse, write_input_tables(tmp_path / "other", data))


def test_startup_opens_run_once_then_resumes_it(warehouse):
    assert ledger.open_or_resume_run(warehouse, MONDAY) == (
        "2026-04-20T07:00:00Z",
        "open",
        0,
    )
    (run,) = collect_rows(warehouse.read(tables.ETL_RUNS))
    assert list(run.values())[1:] == [MONDAY, None, "running", 0, 0, 0, 0, 0]

    version = warehouse.current().number
    assert ledger.open_or_resume_run(warehouse, TUESDAY) == (
        "2026-04-20T07:00:00Z",
        "resume",
        0,
    )
    assert warehouse.current().number == version
