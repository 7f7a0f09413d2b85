"""Explicit schemas for the tables that the library reads or writes.

Schemas are never inferred from files. Tables written by this library have a few metadata columns
after their business columns. Externally written tables lack these columns, so they read as null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MONEY = "decimal(20,6)"
PRICE = "decimal(10,6)"
TOTAL = "decimal(30,6)"
LIST = "array<string>"

# Position of a bronze document within its run. The struct sorts in fetch order.
FETCH_POSITION = "struct<chunk_no:bigint,response_id:bigint,position:int,child_position:int,event_id:string>"
# Source bronze row of a silver value. The struct sorts in the order that payloads are applied.
BRONZE_POSITION = "struct<run_id:string,entity_id:string,row_id:bigint>"
# Position of an error within its run. Coverage check errors sort after all request errors.
ERROR_POSITION = (
    "struct<is_afterwards:boolean,chunk_no:bigint,response_id:bigint,position:int>"
)

COUNTERS = (
    "events_fetched",
    "markets_fetched",
    "series_fetched",
    "events_failed",
    "markets_failed",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns, unique key and partition column."""

    layer: str
    name: str
    key: tuple[str, ...]
    columns: dict[str, str]
    bookkeeping: dict[str, str] = field(default_factory=dict)
    partition: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each stored column, including metadata columns."""
        return self.columns | self.bookkeeping

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())


# Inputs

ID_LIST_LINES = Table(
    "landing", "id_list_lines", ("line_no",), dict(line_no="bigint", line_text="string")
)

API_RESPONSES = Table(
    "landing",
    "api_responses",
    ("response_id",),
    dict(
        response_id="bigint",
        run_id="string",
        endpoint="string",
        chunk_no="bigint",
        batch_no="int",
        requested_ids=LIST,
        attempt="int",
        fetched_at="timestamp",
        http_status="int",
        transport_error="string",
        body="string",
    ),
)

# Bronze

ETL_RUNS = Table(
    "bronze",
    "etl_runs",
    ("run_id",),
    dict(
        run_id="string",
        started_at="timestamp",
        completed_at="timestamp",
        status="string",
    )
    | dict.fromkeys(COUNTERS, "bigint"),
)

_ENVELOPE_COLUMNS = dict(
    source_endpoint="string", ingested_at="timestamp", raw_payload="string"
)

RAW_EVENTS = Table(
    "bronze",
    "raw_events",
    ("run_id", "event_id"),
    dict(
        row_id="bigint",
        run_id="string",
        event_id="string",
        **_ENVELOPE_COLUMNS,
        request_params="string",
    ),
    dict(fetch_place=FETCH_POSITION),
    partition="run_id",
)

RAW_MARKETS = Table(
    "bronze",
    "raw_markets",
    ("run_id", "market_id"),
    dict(
        row_id="bigint",
        run_id="string",
        market_id="string",
        event_id="string",
        **_ENVELOPE_COLUMNS,
        request_params="string",
    ),
    dict(fetch_place=FETCH_POSITION, quoted="boolean"),
    partition="run_id",
)

RAW_SERIES = Table(
    "bronze",
    "raw_series",
    ("run_id", "series_id"),
    dict(row_id="bigint", run_id="string", series_id="string", **_ENVELOPE_COLUMNS),
    dict(fetch_place=FETCH_POSITION),
    partition="run_id",
)

FETCH_ERRORS = Table(
    "bronze",
    "fetch_errors",
    ("run_id", "entity_type", "entity_id"),
    dict(
        row_id="bigint",
        run_id="string",
        entity_type="string",
        entity_id="string",
        endpoint="string",
        error_type="string",
        error_message="string",
        retry_count="int",
        attempted_at="timestamp",
    ),
    dict(root_cause="string", first_place=ERROR_POSITION, last_place=ERROR_POSITION),
    partition="run_id",
)

STRAY_BODIES = Table(
    "bronze",
    "stray_bodies",
    ("response_id",),
    dict(
        response_id="bigint",
        run_id="string",
        endpoint="string",
        fetched_at="timestamp",
        body="string",
    ),
    partition="run_id",
)

LOADED_RESPONSES = Table(
    "bronze",
    "loaded_responses",
    ("run_id", "response_id"),
    dict(run_id="string", response_id="bigint"),
    partition="run_id",
)

ADOPTION_REJECTS = Table(
    "bronze",
    "adoption_rejects",
    (),
    dict(table_name="string", reason="string", row="string"),
)

ADOPTION_REPORT = Table(
    "bronze",
    "adoption_report",
    ("table_name",),
    dict(table_name="string")
    | dict.fromkeys(
        "read_rows missing_value repeated_key orphaned adopted".split(), "bigint"
    ),
)

LOAD_REPORT = Table(
    "bronze",
    "load_report",
    ("run_id",),
    dict(
        run_id="string",
        events_fetched="bigint",
        markets_fetched="bigint",
        series_fetched="bigint",
        fallback_markets="bigint",
        events_failed="bigint",
        markets_failed="bigint",
    ),
)

# Silver

_LINEAGE_COLUMNS = dict(
    ingested_at="timestamp", first_source=BRONZE_POSITION, last_source=BRONZE_POSITION
)

SILVER_SERIES = Table(
    "silver",
    "silver_series",
    ("series_id",),
    dict(
        series_id="string",
        slug="string",
        title="string",
        series_type="string",
        recurrence="string",
        active="boolean",
        closed="boolean",
        volume24hr=MONEY,
        volume=MONEY,
        liquidity=MONEY,
        created_at="timestamp",
        updated_at="timestamp",
    ),
    _LINEAGE_COLUMNS,
)

SILVER_EVENTS = Table(
    "silver",
    "silver_events",
    ("event_id",),
    dict(
        event_id="string",
        ticker="string",
        slug="string",
        title="string",
        description="string",
        game_start_time="timestamp",
        end_date="timestamp",
        created_at="timestamp",
        updated_at="timestamp",
        active="boolean",
        closed="boolean",
        neg_risk="boolean",
        volume=MONEY,
        series_slug="string",
    ),
    _LINEAGE_COLUMNS,
)

SILVER_EVENT_SERIES = Table(
    "silver",
    "silver_event_series",
    ("event_id", "series_id"),
    dict(event_id="string", series_id="string", is_primary="boolean"),
    _LINEAGE_COLUMNS,
)

SILVER_MARKETS = Table(
    "silver",
    "silver_markets",
    ("condition_id",),
    dict(
        condition_id="string",
        market_id="string",
        event_id="string",
        question="string",
        slug="string",
        end_date="timestamp",
        game_start_time="timestamp",
        volume=MONEY,
        volume24hr=MONEY,
        liquidity=MONEY,
        active="boolean",
        closed="boolean",
        accepting_orders="boolean",
        neg_risk="boolean",
        outcomes=LIST,
        outcome_prices=LIST,
        clob_token_ids=LIST,
        last_trade_price=PRICE,
        best_bid=PRICE,
        best_ask=PRICE,
        created_at="timestamp",
        updated_at="timestamp",
    ),
    _LINEAGE_COLUMNS,
)

QUARANTINE = Table(
    "silver",
    "quarantine",
    ("table_name", "run_id", "entity_id", "row_id"),
    dict(
        table_name="string",
        row_id="bigint",
        run_id="string",
        entity_id="string",
        bad_columns=LIST,
        raw_payload="string",
    ),
    partition="run_id",
)

KEY_CONFLICTS = Table(
    "silver",
    "key_conflicts",
    ("run_id", "table_name", "key_1", "key_2"),
    dict(
        run_id="string",
        table_name="string",
        key_1="string",
        key_2="string",
        occurrences="bigint",
    ),
    partition="run_id",
)

ORPHANS = Table(
    "silver",
    "orphans",
    ("run_id", "relation", "child_id", "parent_id"),
    dict(
        run_id="string",
        relation="string",
        child_id="string",
        parent_id="string",
        resolved_later="boolean",
    ),
    partition="run_id",
)

BUILD_REPORT = Table(
    "silver",
    "build_report",
    ("run_id", "table_name"),
    dict(
        run_id="string",
        table_name="string",
        inserted="bigint",
        updated="bigint",
        rejected="bigint",
    ),
)

# Gold

MARKET_ENRICHED = Table(
    "gold",
    "market_enriched",
    ("condition_id",),
    dict(
        condition_id="string",
        market_id="string",
        event_id="string",
        market_question="string",
        event_title="string",
        series_title="string",
        event_time="timestamp",
        active="boolean",
        closed="boolean",
        accepting_orders="boolean",
        volume24hr=MONEY,
        total_volume=MONEY,
        liquidity=MONEY,
        last_trade_price=PRICE,
        best_bid=PRICE,
        best_ask=PRICE,
        outcomes=LIST,
        outcome_prices=LIST,
        neg_risk="boolean",
        series_slug="string",
    ),
)

EVENT_SUMMARY = Table(
    "gold",
    "event_summary",
    ("event_id",),
    dict(
        event_id="string",
        event_title="string",
        series_title="string",
        event_time="timestamp",
        market_count="bigint",
        active_market_count="bigint",
        accepting_orders_count="bigint",
        total_volume24hr=TOTAL,
        total_volume=TOTAL,
        avg_liquidity="double",
        max_volume24hr=MONEY,
        max_liquidity=MONEY,
    ),
)

ALERTS = Table(
    "gold",
    "alerts",
    ("run_id",),
    dict(
        run_id="string",
        attempted_events="bigint",
        failed_events="bigint",
        failed_markets="bigint",
        failure_share="double",
    ),
)

REFRESH_LOG = Table(
    "gold",
    "refresh_log",
    ("silver_version", "mart"),
    dict(
        silver_version="bigint",
        mart="string",
        refreshed_at="timestamp",
        row_count="bigint",
        rows_written="bigint",
    ),
)

GROWTH_HISTORY = Table(
    "gold",
    "growth_history",
    ("run_id", "tbl"),
    dict(
        run_id="string",
        tbl="string",
        row_count="bigint",
        growth="bigint",
        volume24hr=TOTAL,
    ),
)

RAW_BY_ENTITY_TYPE = {"series": RAW_SERIES, "event": RAW_EVENTS, "market": RAW_MARKETS}
RAW_TABLES = tuple(RAW_BY_ENTITY_TYPE.values())
BRONZE_TABLES = (*RAW_TABLES, FETCH_ERRORS)
SILVER_TABLES = (SILVER_SERIES, SILVER_EVENTS, SILVER_EVENT_SERIES, SILVER_MARKETS)
MARTS = (MARKET_ENRICHED, EVENT_SUMMARY)
FINDING_TABLES = (
    LOAD_REPORT,
    STRAY_BODIES,
    BUILD_REPORT,
    QUARANTINE,
    KEY_CONFLICTS,
    ORPHANS,
    ALERTS,
)
BOOKKEEPING_TABLES = (
    LOADED_RESPONSES,
    ADOPTION_REJECTS,
    ADOPTION_REPORT,
    REFRESH_LOG,
    GROWTH_HISTORY,
)
WAREHOUSE_TABLES = (
    ETL_RUNS,
    *BRONZE_TABLES,
    *SILVER_TABLES,
    *MARTS,
    *FINDING_TABLES,
    *BOOKKEEPING_TABLES,
)
