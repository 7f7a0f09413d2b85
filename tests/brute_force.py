"""Naive reference implementation of the warehouse job: row-by-row bronze, plain SQL silver."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

from oddsmill import tables
from oddsmill.gold.questions import QUESTIONS
from oddsmill.quality.constraints import (
    GENERATED_COLUMNS,
    PARENT_TABLES,
    REQUIRED_COLUMNS,
)
from tests.support import TableData, Rows, run_sql


def text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def documents(array: object) -> list[dict]:
    elements = array if isinstance(array, list) else []
    return [e for e in elements if isinstance(e, dict) and e.get("id") is not None]


def delivered(responses: Rows, endpoint: str) -> Iterator[tuple[dict, dict]]:
    """Yield (response, document) pairs from an endpoint's successful responses, in fetch order."""
    deduplicated = {
        response["response_id"]: response for response in responses
    }.values()
    for response in sorted(
        deduplicated, key=lambda r: (r["chunk_no"], r["response_id"])
    ):
        succeeded = (
            response["http_status"] == 200 and response["transport_error"] is None
        )
        if succeeded and response["endpoint"] == endpoint:
            try:
                body = json.loads(response["body"] or "")
            except ValueError:
                continue
            yield from ((response, document) for document in documents(body))


def merge_market_quote(market: dict, quote: dict | None) -> dict:
    if quote is None:
        return {"volume24hr": 0} | market
    lifetime_fields = ("volumeNum", "liquidityNum")
    updates = {
        name: quote[name]
        for name in ("volume24hr", *lifetime_fields)
        if quote.get(name)
    }
    return dict.fromkeys(lifetime_fields, 0) | market | {"volume24hr": 0} | updates


def simulate_bronze_load(data: TableData) -> TableData:
    responses = data.get(tables.API_RESPONSES, [])
    bronze = {
        table: {
            (row["run_id"], row[table.key[-1]]): dict(row)
            for row in data.get(table, [])
        }
        for table in tables.RAW_TABLES
    }

    def insert_if_absent(
        table: tables.Table, run_id: str, document: dict, **columns: str
    ) -> dict:
        key = (run_id, text(document["id"]))
        row = dict(zip(table.key, key), raw_payload=json.dumps(document), **columns)
        return bronze[table].setdefault(
            key, dict(row, row_id=2**62 + len(bronze[table]))
        )

    listings = {}
    for response, event in delivered(responses, "/events"):
        run_id = response["run_id"]
        insert_if_absent(tables.RAW_EVENTS, run_id, event)
        for series in documents(event.get("series")):
            insert_if_absent(tables.RAW_SERIES, run_id, series)
        for market in documents(event.get("markets")):
            key = (run_id, response["chunk_no"], text(market["id"]))
            listings[key] = market | {"_event_id": text(event["id"])}

    quotes = {
        (response["run_id"], response["chunk_no"], text(quote["id"])): quote
        for response, quote in delivered(responses, "/markets")
    }
    for key, market in sorted(listings.items()):
        row = insert_if_absent(
            tables.RAW_MARKETS, key[0], market, event_id=market["_event_id"]
        )
        row["raw_payload"] = json.dumps(merge_market_quote(market, quotes.get(key)))
    return data | {table: list(rows.values()) for table, rows in bronze.items()}


def simulate_silver_build(data: TableData) -> TableData:
    upserts = {t: t.name.replace("silver_", "upsert_") for t in tables.SILVER_TABLES}
    return data | {table: run_sql(name, data) for table, name in upserts.items()}


def simulate_first_load(responses: Rows) -> TableData:
    return simulate_silver_build(
        simulate_bronze_load({tables.API_RESPONSES: responses})
    )


def warehouse_run(data: TableData) -> Rows:
    return run_sql("event_summary", simulate_silver_build(simulate_bronze_load(data)))


def warehouse_first_load(data: TableData) -> Rows:
    return run_sql("market_enriched", simulate_first_load(data[tables.API_RESPONSES]))


def stream_warehouse_run(data: TableData) -> Rows:
    return run_sql("event_summary", simulate_first_load(data[tables.API_RESPONSES]))


def warehouse_rebuild_from_bronze(data: TableData) -> Rows:
    return run_sql(
        "event_summary", simulate_silver_build({t: data[t] for t in tables.RAW_TABLES})
    )


def warehouse_resume_run(data: TableData) -> Rows:
    runs = data[tables.ETL_RUNS]
    running = [
        (run["started_at"], run["run_id"]) for run in runs if run["status"] == "running"
    ]
    if not running:
        return []
    run_id = max(running)[1]

    def get_entity_keys(state: TableData) -> set[tuple[str, str]]:
        return {
            (entity_type, row[table.key[-1]])
            for entity_type, table in tables.RAW_BY_ENTITY_TYPE.items()
            for row in state[table]
            if row["run_id"] == run_id
        }

    existing = get_entity_keys(data)
    incoming = get_entity_keys(
        simulate_bronze_load({tables.API_RESPONSES: data[tables.API_RESPONSES]})
    )
    actions = dict.fromkeys(existing, "kept") | dict.fromkeys(incoming, "added")
    actions |= {
        key: "replaced" if key[0] == "market" else "skipped"
        for key in existing & incoming
    }
    return [
        dict(run_id=run_id, entity_type=entity_type, entity_id=entity_id, action=action)
        for (entity_type, entity_id), action in actions.items()
    ]


def gold_incremental_refresh(data: TableData) -> Rows:
    existing = {row["event_id"]: row for row in run_sql("event_summary", data)}
    return [
        dict(row, change="update" if row["event_id"] in existing else "insert")
        for row in run_sql("event_summary", simulate_silver_build(data))
        if row != existing.get(row["event_id"])
    ]


def business_report(data: TableData) -> Rows:
    state = simulate_silver_build(data)
    questions = {
        "top_markets": ("top_markets_by_volume24hr", "volume24hr"),
        "top_events_volume": ("top_events_by_volume24hr", "total_volume24hr"),
        "top_events_markets": ("top_events_by_market_count", "market_count"),
        "most_concentrated": ("most_concentrated_events", "concentration_pct"),
    }
    return [
        dict(
            question=question,
            rank=row["rank"],
            entity_id=row.get("condition_id", row.get("event_id")),
            label=row.get("market_question", row["event_title"]),
            measure=row[measure],
        )
        for question, (query_name, measure) in questions.items()
        for row in run_sql(query_name, state)
    ]


def warehouse_late_catch_up(data: TableData) -> Rows:
    responses = data[tables.API_RESPONSES]
    initial_state = simulate_first_load(
        [row for row in responses if row["attempt"] == 0]
    )
    final_state = simulate_silver_build(
        simulate_bronze_load(initial_state | {tables.API_RESPONSES: responses})
    )
    existing = {
        row["condition_id"]: row for row in run_sql("market_enriched", initial_state)
    }

    def get_change_type(row: dict) -> str:
        previous = existing.get(row["condition_id"])
        return "insert" if previous is None else "none" if previous == row else "update"

    return [
        dict(row, change=get_change_type(row))
        for row in run_sql("market_enriched", final_state)
    ]


def warehouse_adopt(data: TableData) -> Rows:
    report, valid_keys = [], {}
    for table, required in REQUIRED_COLUMNS.items():
        not_null_columns = (*table.key, *required, *GENERATED_COLUMNS[table])
        complete = [
            row for row in data[table] if None not in map(row.get, not_null_columns)
        ]
        deduplicated = {tuple(map(row.get, table.key)): row for row in complete}
        valid_keys[table] = {
            key
            for key, row in deduplicated.items()
            if all(
                (row[parent.key[0]],) in valid_keys[parent]
                for parent in PARENT_TABLES.get(table, ())
            )
        }
        row_counts = [
            len(rows)
            for rows in (data[table], complete, deduplicated, valid_keys[table], [])
        ]
        values = [
            table.name,
            row_counts[0],
            *(a - b for a, b in zip(row_counts, row_counts[1:])),
        ]
        report.append(dict(zip(tables.ADOPTION_REPORT.columns, values)))
    return report


def warehouse_retire_events(data: TableData) -> Rows:
    listed_ids = {row["event_id"] for row in run_sql("event_id_list_scan", data)} - {""}
    retired_ids = {row["event_id"] for row in data[tables.SILVER_EVENTS]} - listed_ids
    return [
        dict(
            table_name=table.name.removeprefix("silver_"),
            event_id=row["event_id"],
            entity_id=row[table.key[-1]],
            volume24hr=row.get("volume24hr"),
        )
        for table in (
            tables.SILVER_EVENTS,
            tables.SILVER_MARKETS,
            tables.SILVER_EVENT_SERIES,
        )
        for row in data[table]
        if row["event_id"] in retired_ids
    ]


def warehouse_growth_history(data: TableData) -> Rows:
    def get_table_stats(state: TableData) -> dict[str, tuple]:
        silver = {
            t.name.replace("_", ".", 1): (len(state[t]), None)
            for t in tables.SILVER_TABLES
        }
        marts = run_sql("gold_refresh", state)
        return silver | {
            f"gold.{m['mart']}": (m["row_count"], m["volume24hr"]) for m in marts
        }

    history, state = [], {table: data[table] for table in tables.SILVER_TABLES}
    before = get_table_stats(state)
    for run_id in sorted(
        {row["run_id"] for table in tables.RAW_TABLES for row in data[table]}
    ):
        run_data = {
            t: [row for row in data[t] if row["run_id"] == run_id]
            for t in tables.RAW_TABLES
        }
        state = simulate_silver_build(state | run_data)
        after = get_table_stats(state)
        for name, (count, volume) in after.items():
            values = (run_id, name, count, count - before[name][0], volume)
            history.append(dict(zip(tables.GROWTH_HISTORY.columns, values)))
        before = after
    return history


def gold_serving(data: TableData) -> Rows:
    rows = [
        dict(stage=stage, question=question, **row)
        for stage, state in dict(before=data, after=simulate_silver_build(data)).items()
        for question in QUESTIONS
        for row in run_sql(question, state)
    ]
    null_row = dict.fromkeys(name for row in rows for name in row)
    return [null_row | row for row in rows]


def stream_gold_refresh(data: TableData) -> Rows:
    return run_sql("market_enriched", simulate_silver_build(data))


def stream_constraint_audit(data: TableData) -> Rows:
    bronze = simulate_bronze_load({tables.API_RESPONSES: data[tables.API_RESPONSES]})
    child_table = dict(market_event="markets", link_series="event_series")
    conflicts, orphans, validations = (
        run_sql(f"silver_{name}", bronze)
        for name in ("key_conflicts", "orphans", "strict_validation")
    )
    conflicts = Counter((row["run_id"], row["table_name"]) for row in conflicts)
    orphans = Counter((row["run_id"], child_table[row["relation"]]) for row in orphans)
    validations = {row["run_id"]: row for row in validations}
    return [
        dict(
            row,
            conflicts=conflicts[row["run_id"], row["table_name"]],
            orphans=orphans[row["run_id"], row["table_name"]],
            accepted=validations[row["run_id"]]["accepted"],
            failed_check=validations[row["run_id"]]["failed_check"],
        )
        for row in run_sql("silver_build", bronze)
    ]


JOBS = {
    job.__name__: job
    for job in (
        warehouse_run,
        warehouse_first_load,
        warehouse_resume_run,
        warehouse_rebuild_from_bronze,
        gold_incremental_refresh,
        business_report,
        warehouse_late_catch_up,
        warehouse_adopt,
        warehouse_retire_events,
        warehouse_growth_history,
        gold_serving,
        stream_warehouse_run,
        stream_gold_refresh,
        stream_constraint_audit,
    )
}
