"""Tests for streaming job output across micro-batches, restarts and replays."""

from __future__ import annotations

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from oddsmill import tables
from oddsmill.ingest.market_merge import figures
from oddsmill.quality.gate import QualityError
from oddsmill.quality.run_checks import StrictValidationError
from oddsmill.streaming import bronze, end_to_end, findings, gold, markets, responses
from oddsmill.streaming.feed import Feed, replay
from tests import brute_force
from tests.story import (
    FIRST,
    FIRST_RUN_RESPONSES,
    SECOND,
    SECOND_RUN_RESPONSES,
    response,
)
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    utc,
)


class StreamingJobHarness:
    """Writes one input file at a time and restarts the job from its checkpoint after each."""

    def __init__(self, spark, base_dir, **options):
        self.files = base_dir / "landing"
        self.progress = base_dir / "progress"
        self.files.mkdir(parents=True)
        self.feed = Feed(
            spark, str(self.files), str(self.progress), state_partitions=2, **options
        )
        self.numbers = count()

    def deliver(self, job, rows, table=tables.API_RESPONSES):
        pq.write_table(
            to_arrow_table(table, rows), self.files / f"{next(self.numbers)}.parquet"
        )
        return job(self.feed)

    def replay_last_batch(self, job):
        """Rerun the last batch, simulating a crash between its writes and the checkpoint commit."""
        commits_dir = self.progress / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        result = job(self.feed)
        assert (commits_dir / str(last_batch_id)).exists()
        return result


@pytest.fixture
def landing(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def make_raw_market(row_id, run_id, market_id, event_id, **fields):
    payload = json.dumps(dict(id=market_id, _event_id=event_id, **fields))
    ids = dict(row_id=row_id, run_id=run_id, market_id=market_id, event_id=event_id)
    return dict(ids, raw_payload=payload)


def test_merges_quotes_arriving_before_or_after_their_market(warehouse, landing):
    def run_batch(row):
        landing.deliver(partial(responses.merge_passes, warehouse), [row])
        merged = index_by_key(
            figures(warehouse.read(responses.MERGED_MARKETS)), "market_id"
        )
        return {key: (row["quoted"], row["volume24hr"]) for key, row in merged.items()}

    assert run_batch(response(2, FIRST, "/markets", [dict(id=1, volume24hr=5)])) == {}
    event = dict(id=9, markets=[dict(id=1), dict(id=2, volume24hr=3)])
    assert run_batch(response(1, FIRST, "/events", [event])) == {
        "1": (True, 5),
        "2": (False, 3),
    }
    assert run_batch(response(3, FIRST, "/markets", [dict(id=2)])) == {
        "1": (True, 5),
        "2": (True, 0),
    }


def test_each_series_is_emitted_once_and_matches_a_source_record(
    landing, messy_data, tmp_path
):
    rows = messy_data[tables.API_RESPONSES]
    job = partial(responses.first_seen_series, str(tmp_path / "series"))
    initial = index_by_key(landing.deliver(job, rows[:15]), "run_id", "series_id")
    landing.deliver(job, rows)
    final = index_by_key(landing.replay_last_batch(job), "run_id", "series_id")

    occurrences = {}
    for response_row, event in brute_force.delivered(rows, "/events"):
        for series in brute_force.documents(event.get("series")):
            occurrence = (
                response_row["response_id"],
                brute_force.text(event["id"]),
                series,
            )
            occurrences.setdefault(
                (response_row["run_id"], brute_force.text(series["id"])), []
            ).append(occurrence)
    assert final.keys() == occurrences.keys()
    assert 0 < len(initial) < len(final) and all(
        final[key] == row for key, row in initial.items()
    )
    for key, row in final.items():
        payload = json.loads(row["raw_payload"])
        assert (row["response_id"], row["event_id"], payload) in occurrences[key]


def test_failure_windows_deduplicate_across_batches(warehouse, landing, messy_data):
    rows = messy_data[tables.API_RESPONSES]
    job = partial(responses.watch_failures, warehouse)
    for batch in (rows[:50], rows):
        landing.deliver(job, batch)
        expected = run_sql("stream_failure_windows", {tables.API_RESPONSES: batch})
        assert_same_rows(warehouse.read(responses.FAILURE_WINDOWS), expected)
    landing.replay_last_batch(job)
    assert_same_rows(warehouse.read(responses.FAILURE_WINDOWS), expected)


def test_late_responses_are_never_dropped(spark, warehouse, tmp_path):
    def make_event_response(response_id, day):
        body = [
            dict(
                id=response_id,
                markets=[dict(id=response_id)],
                series=[dict(id=response_id)],
            )
        ]
        run_id = f"2026-04-{day:02}T06:00:00Z"
        return response(
            response_id, run_id, "/events", body, fetched_at=utc(2026, 4, day, 6)
        )

    jobs = {
        "merge": partial(responses.merge_passes, warehouse),
        "windows": partial(responses.watch_failures, warehouse),
        "series": partial(responses.first_seen_series, str(tmp_path / "output")),
    }
    for name, job in jobs.items():
        harness = StreamingJobHarness(spark, tmp_path / name)
        harness.deliver(
            job, [make_event_response(1, day=1), make_event_response(2, day=20)]
        )
        series_df = harness.deliver(
            job, [make_event_response(3, day=1), make_event_response(4, day=19)]
        )

    merged = index_by_key(warehouse.read(responses.MERGED_MARKETS), "market_id")
    assert (
        merged.keys()
        == index_by_key(series_df, "series_id").keys()
        == {"1", "2", "3", "4"}
    )
    windows = collect_rows(
        warehouse.read(responses.FAILURE_WINDOWS).orderBy("window_start")
    )
    assert [window["attempts"] for window in windows] == [2, 1, 1]


def test_replay_reads_multi_file_directory_in_place(spark, warehouse, tmp_path):
    source_dir = tmp_path / "api_responses.parquet"
    source_dir.mkdir()
    for row in FIRST_RUN_RESPONSES:
        pq.write_table(
            to_arrow_table(tables.API_RESPONSES, [row]),
            source_dir / f"{row['response_id']}.parquet",
        )
    rows_per_start = []

    def job(source):
        rows_per_start.append([])
        paths_df = source.read(tables.API_RESPONSES).select("_metadata.file_path")
        source.drain_into(
            warehouse,
            paths_df,
            lambda _, batch_df: rows_per_start[-1].extend(batch_df.collect()),
        )

    replay(spark, str(tmp_path), [tables.API_RESPONSES], job)
    assert [len(rows) for rows in rows_per_start] == [1, 2]
    assert {row[0] for rows in rows_per_start for row in rows} == {
        f"file:{f}" for f in source_dir.iterdir()
    }


def test_gold_stream_keeps_running_and_ingests_new_files(spark, warehouse, tmp_path):
    table_dirs = {table: tmp_path / table.name for table in tables.RAW_TABLES}

    def write_input_file(table, row):
        table_dirs[table].mkdir(exist_ok=True)
        pq.write_table(to_arrow_table(table, [row]), tmp_path / "incoming")
        (tmp_path / "incoming").rename(table_dirs[table] / f"{row['row_id']}.parquet")

    def wait_for_title(title):
        deadline = time.monotonic() + 300
        while [
            row["event_title"] for row in collect_rows(warehouse.read(tables.MARTS[0]))
        ] != [title]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)

    def make_raw_event(row_id, run_id, title):
        payload = json.dumps(dict(id=9, title=title))
        return dict(row_id=row_id, run_id=run_id, event_id="9", raw_payload=payload)

    write_input_file(
        tables.RAW_SERIES,
        dict(row_id=1, run_id=FIRST, series_id="7", raw_payload='{"id": 7}'),
    )
    write_input_file(tables.RAW_EVENTS, make_raw_event(1, FIRST, "Alpha v Beta"))
    write_input_file(tables.RAW_MARKETS, make_raw_market(1, FIRST, "1", "9"))
    landing_paths = {table: str(table_dir) for table, table_dir in table_dirs.items()}
    source = Feed(spark, landing_paths, str(tmp_path / "progress"), interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(gold.keep_fresh, warehouse, source)
        try:
            wait_for_title("Alpha v Beta")
            write_input_file(
                tables.RAW_EVENTS, make_raw_event(2, SECOND, "Alpha v Gamma")
            )
            wait_for_title("Alpha v Gamma")
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert [
        row["row_count"] for row in collect_rows(warehouse.read(tables.REFRESH_LOG))
    ] == [1] * 4


def test_strict_mode_fails_before_silver_and_reports_run_id(warehouse, landing):
    with pytest.raises(
        StrictValidationError, match=f"{SECOND} stops at markets_unreadable"
    ):
        landing.deliver(
            partial(end_to_end.run, warehouse, strict=True), SECOND_RUN_RESPONSES
        )
    assert not warehouse.current().last_writes(tables.SILVER_TABLES)


def assert_findings_match_batch(warehouse, response_rows):
    data = {tables.API_RESPONSES: response_rows}
    assert_same_rows(
        findings.build_audit_report(warehouse.read),
        brute_force.stream_constraint_audit(data),
    )
    expected_orphans = run_sql("silver_orphans", brute_force.simulate_bronze_load(data))
    assert_same_rows(warehouse.read(tables.ORPHANS), expected_orphans)


def test_late_responses_add_and_resolve_orphans_and_key_conflicts(warehouse, landing):
    def make_event_response(response_id, run_id, chunk_no, condition_ids, **fields):
        markets = [
            dict(id=n, conditionId=condition_id)
            for n, condition_id in enumerate(condition_ids)
        ]
        body = [dict(id=1, markets=markets, **fields)]
        return response(response_id, run_id, "/events", body, chunk_no=chunk_no)

    steps = [
        (
            [
                make_event_response(1, FIRST, 5, "aa"),
                make_event_response(2, SECOND, 5, "b", closed="perhaps"),
            ],
            0,
            1,
        ),
        (
            [
                make_event_response(3, FIRST, 4, "", closed="perhaps"),
                make_event_response(4, FIRST, 6, "ac"),
            ],
            3,
            0,
        ),
        ([make_event_response(5, SECOND, 3, "")], 2, 0),
    ]
    ingested_rows = []
    for rows, *expected_counts in steps:
        ingested_rows += rows
        landing.deliver(partial(end_to_end.run_to_silver, warehouse), rows)
        assert [
            warehouse.read(t).count() for t in (tables.ORPHANS, tables.KEY_CONFLICTS)
        ] == expected_counts
        assert_findings_match_batch(warehouse, ingested_rows)


def test_missing_ids_are_not_reported_while_input_is_incomplete(
    spark, warehouse, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, more_to_come=True)
    harness.deliver(partial(end_to_end.run, warehouse), FIRST_RUN_RESPONSES[2:])
    assert {
        row["error_type"] for row in collect_rows(warehouse.read(tables.FETCH_ERRORS))
    } == {"5xx"}
    assert [run["status"] for run in collect_rows(warehouse.read(tables.ETL_RUNS))] == [
        "running"
    ]


def test_late_response_retracts_not_returned_errors(warehouse, landing):
    def run_batch(rows):
        landing.deliver(partial(bronze.record_failures, warehouse), rows)
        dead_letters = index_by_key(warehouse.read(tables.FETCH_ERRORS), "entity_id")
        return {key: row["error_type"] for key, row in dead_letters.items()}

    empty_response = response(8, FIRST, "/events", [], requested_ids=["105"])
    assert run_batch([*FIRST_RUN_RESPONSES, empty_response]) == dict.fromkeys(
        ["103", "104", "105"], "not_returned"
    )
    late_response = response(9, FIRST, "/events", [dict(id=103), dict(id=105)])
    assert run_batch([late_response]) == {"103": "5xx", "104": "not_returned"}


def test_silver_upsert_follows_run_order_and_replay_is_idempotent(warehouse, landing):
    job = partial(markets.keep_silver_current, warehouse)
    newer = make_raw_market(1, SECOND, "1", "9", question="reworded", volume=20)
    older = make_raw_market(2, FIRST, "1", "9", question="original", volume=10)
    landing.deliver(job, [newer], tables.RAW_MARKETS)
    landing.deliver(
        job, [older, make_raw_market(3, FIRST, "2", "9", active="")], tables.RAW_MARKETS
    )
    (market,) = collect_rows(warehouse.read(tables.SILVER_MARKETS))
    assert (market["question"], market["volume"]) == ("original", 20)

    landing.replay_last_batch(job)
    assert collect_rows(warehouse.read(tables.SILVER_MARKETS)) == [market]
    assert [
        row["row_id"] for row in collect_rows(warehouse.read(tables.QUARANTINE))
    ] == [3]


def test_event_totals_reflect_latest_market_volume_and_event(warehouse, landing):
    def run_batch(*rows):
        landing.deliver(
            partial(markets.keep_totals_current, warehouse), rows, tables.RAW_MARKETS
        )
        totals = index_by_key(warehouse.read(markets.EVENT_TOTALS), "event_id")
        return {
            key: (row["market_count"], row["max_volume24hr"])
            for key, row in totals.items()
        }

    assert run_batch(
        make_raw_market(1, FIRST, "1", "a", volume24hr=50),
        make_raw_market(2, FIRST, "2", "b", volume24hr=9),
    ) == {"a": (1, 50), "b": (1, 9)}
    assert run_batch(make_raw_market(3, SECOND, "1", "b", volume24hr=4)) == {
        "b": (2, 9)
    }
    assert run_batch(
        make_raw_market(4, "2026-01-01T00:00:00Z", "1", "c", volume24hr=99)
    ) == {"b": (2, 9)}


def test_late_responses_retract_superseded_rows(warehouse, landing):
    def make_body(series_id, **market_fields):
        return [
            dict(
                id=1, series=[dict(id=series_id)], markets=[dict(id=1, **market_fields)]
            )
        ]

    batches = [
        [
            response(
                5, FIRST, "/events", make_body(7, conditionId="a", volume=1), chunk_no=1
            ),
            response(
                6,
                SECOND,
                "/events",
                make_body(8, conditionId="a", volume=2),
                chunk_no=1,
            ),
        ],
        [
            response(7, SECOND, "/events", make_body(9), chunk_no=0),
            response(
                8,
                SECOND,
                "/events",
                make_body(9, conditionId="b", closed=""),
                chunk_no=2,
            ),
        ],
        [
            response(
                9, FIRST, "/events", make_body(7, conditionId="c", volume=3), chunk_no=2
            ),
            response(
                10,
                SECOND,
                "/events",
                make_body(9, conditionId="b", volume=4),
                chunk_no=3,
            ),
        ],
    ]
    ingested_rows = []
    expected_results = [({"a": 2}, []), ({"a": 1}, [SECOND]), ({"b": 4, "c": 3}, [])]
    for rows, (volumes, quarantined_runs) in zip(batches, expected_results):
        ingested_rows += rows
        landing.deliver(partial(end_to_end.run, warehouse), rows)
        expected = brute_force.simulate_first_load(ingested_rows)
        assert {
            m["condition_id"]: m["volume"] for m in expected[tables.SILVER_MARKETS]
        } == volumes
        for table in tables.SILVER_TABLES:
            assert_same_rows(
                warehouse.read(table).select(*table.columns), expected[table]
            )
        assert [
            row["run_id"] for row in collect_rows(warehouse.read(tables.QUARANTINE))
        ] == quarantined_runs
    assert_findings_match_batch(warehouse, ingested_rows)


def test_final_stream_output_matches_batch_job(warehouse, landing, messy_data):
    job = partial(end_to_end.run, warehouse)
    rows = messy_data[tables.API_RESPONSES]
    with pytest.raises(QualityError):
        landing.deliver(
            job, [row for row in rows if row["endpoint"] == "/markets"][:20]
        )
    assert {run["status"] for run in collect_rows(warehouse.read(tables.ETL_RUNS))} == {
        "running"
    }

    landing.deliver(job, random.Random(4).sample(rows, len(rows)))
    landing.replay_last_batch(job)
    input_data = {tables.API_RESPONSES: rows}
    expected_enriched = brute_force.warehouse_first_load(input_data)
    assert_same_rows(warehouse.read(tables.MARKET_ENRICHED), expected_enriched)
    report_queries = {
        tables.FETCH_ERRORS: "dead_letters_load",
        tables.LOAD_REPORT: "bronze_load",
    }
    for table, query_name in report_queries.items():
        expected = run_sql(query_name, input_data)
        assert_same_rows(warehouse.read(table).select(*expected[0]), expected)
    assert_findings_match_batch(warehouse, rows)
    etl_runs = collect_rows(warehouse.read(tables.ETL_RUNS))
    assert all(
        r["status"] == "completed" and r["started_at"] < utc(2026, 4, 1)
        for r in etl_runs
    )
