"""Batch jobs that run the pipeline: ledger start, bronze, silver, quality gate, gold, ledger end.

Each phase is atomic and idempotent, so any failure can be recovered by rerunning the job. Runs stay
`running` until the job finishes, and readers see the old marts until the new ones have passed their
checks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from oddsmill import tables
from oddsmill.bronze.load import load
from oddsmill.functions.dates import utc_now
from oddsmill.gold import publish
from oddsmill.monitoring import growth, ledger
from oddsmill.silver.build import build
from oddsmill.sources.warehouse import Warehouse

STORED_TABLES = (tables.ETL_RUNS, *tables.BRONZE_TABLES, *tables.SILVER_TABLES)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing tables as empty tables. Existing tables are unchanged."""
    with warehouse.transaction() as txn:
        for table in tables.WAREHOUSE_TABLES:
            txn.create(table)


def run(
    warehouse: Warehouse,
    responses: DataFrame,
    strict: bool = False,
    now: datetime | None = None,
    reload: bool = False,
) -> DataFrame:
    """Process new responses from bronze through to the marts, and return the per-run counters.

    A run with a new response is loaded with all of its `responses`, even if it already completed,
    so that a late-arriving quote can be joined to its market. Response bodies of other runs are
    not read unless `reload` is set.
    """
    started_at = now or utc_now()
    create_tables(warehouse)
    counters = None
    pending_runs = [] if reload else ledger.find_pending_runs(warehouse, responses)
    if reload or pending_runs:
        responses = responses.filter(col("run_id").isin(pending_runs) | reload)
        ledger.mark_running(warehouse, responses, started_at)
        counters = load(warehouse, responses, started_at)
    build(warehouse, strict=strict, renew=False, now=started_at)
    publish.refresh(warehouse)
    if counters is None:
        return warehouse.read(tables.LOAD_REPORT).limit(0)
    ledger.complete(warehouse, counters, now)
    ledger.mark_responses_loaded(warehouse, responses)
    return counters


def resume(
    warehouse: Warehouse,
    responses: DataFrame,
    strict: bool = False,
    now: datetime | None = None,
    with_decoded: Callable[[DataFrame], object] | None = None,
) -> str | None:
    """Resume the latest unfinished run from its responses. Return its id, or None if there is none."""
    unfinished_run = ledger.find_unfinished_run(warehouse.read(tables.ETL_RUNS))
    if unfinished_run is None:
        return None

    responses = responses.filter(col("run_id") == unfinished_run.run_id)
    counters = load(warehouse, responses, now, with_decoded)
    build(warehouse, until=unfinished_run.run_id, strict=strict, renew=False, now=now)
    publish.refresh(warehouse)
    run_id_df = warehouse.spark.range(1).select(
        lit(unfinished_run.run_id).alias("run_id")
    )
    ledger.complete(
        warehouse, run_id_df.join(counters, "run_id", "left").fillna(0), now
    )
    ledger.mark_responses_loaded(warehouse, responses)
    return unfinished_run.run_id


def refresh_silver_and_gold(
    warehouse: Warehouse, strict: bool = False, from_scratch: bool = False
) -> None:
    """Refresh silver and both marts from bronze, with a full rebuild if `from_scratch` is set."""
    build(warehouse, strict=strict, from_scratch=from_scratch)
    publish.refresh(warehouse)


def refresh_with_growth_history(warehouse: Warehouse) -> DataFrame:
    """Refresh silver and gold, recording their sizes after each run in `growth_history`.

    A failed quality gate only blocks publishing the marts. Returns the full history.
    """
    build(warehouse, also=growth.record)
    publish.refresh_if_checks_pass(warehouse)
    return warehouse.read(tables.GROWTH_HISTORY)


def refresh_event_mart(warehouse: Warehouse, gated: bool = True) -> DataFrame:
    """Apply new bronze runs, then publish and return only the changed event mart rows."""
    build(warehouse)
    return publish.merge_event_changes(warehouse, gated)
