"""Test every deterministic query against reference SQL or the row-by-row warehouse simulation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddsmill import catalog
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_tables,
    collect_rows,
    run_sql,
    write_input_tables,
)

QUERIES = catalog.queries()
QUERIES_WITH_REFERENCE = [
    name
    for name in QUERIES
    if name in catalog.find_sql_files() or name in brute_force.JOBS
]
QUALITY_GATED_QUERIES = {
    "warehouse_run",
    "warehouse_first_load",
    "warehouse_rebuild_from_bronze",
    "business_report",
    "warehouse_late_catch_up",
    "warehouse_adopt",
    "warehouse_retire_events",
    "gold_serving",
    "stream_warehouse_run",
    "stream_gold_refresh",
}


def run_jobs_concurrently(spark, data_dir, names):
    """Run the named jobs and return their futures, using threads as the tiny jobs mostly wait."""

    def run_job(name):
        return collect_rows(QUERIES[name](spark.newSession(), data_dir))

    slowest_first = sorted(
        names, key=lambda name: not name.startswith(("stream", "warehouse"))
    )
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_job, name) for name in slowest_first}


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def outcome(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return read_input_tables(data_dir), run_jobs_concurrently(
        spark, data_dir, QUERIES_WITH_REFERENCE
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_reference(outcome, name):
    data, futures = outcome
    expected = (
        brute_force.JOBS[name](data)
        if name in brute_force.JOBS
        else run_sql(name, data)
    )
    assert expected, "the tables give this query nothing to find"
    assert_same_rows(futures[name].result(), expected)


def test_only_quality_gated_jobs_fail_on_empty_tables(spark, tmp_path):
    futures = run_jobs_concurrently(spark, write_input_tables(tmp_path, {}), QUERIES)
    assert {
        name for name, future in futures.items() if future.exception()
    } == QUALITY_GATED_QUERIES
    for name, future in futures.items():
        if name in QUALITY_GATED_QUERIES:
            assert "events_not_empty" in str(future.exception())
        else:
            expected = run_sql(name, {}) if name in catalog.find_sql_files() else []
            assert_same_rows(future.result(), expected)
