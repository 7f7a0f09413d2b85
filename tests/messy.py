"""Generate small random tables with frequent key collisions and dirty data.

All data is synthetic, including the deliberately corrupted bodies and payloads.
IDs are drawn from small pools so that documents repeat across chunks, keys collide and values tie.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from oddsmill import tables
from tests.support import TableData, Rows, utc

EVENT_IDS = ["7", "07", "9", "10", "11", "12", "13", "14", "é", "a/b=c"]
MARKET_IDS = [str(number) for number in range(1, 31)]
SERIES_IDS = ["9", "10", "42", "43", "44", "45"]
TEAMS = ["Alpha", "alpha", "Beta", "Gamma FC", "Žeta"]
MISSING = object()

_AMOUNTS = [
    0,
    0,
    5,
    5,
    12.25,
    "7.5",
    " 3 ",
    "1e2",
    "0",
    -4,
    "0.0000005",
    "",
    None,
    MISSING,
]
_PRICES = [0, 0.25, 0.5, 0.5, "0.75", 0.999, "", None, MISSING]
_FLAGS = [True, False, "t", " NO", "on", 0, 1, None, MISSING]
_TIMESTAMPS = [
    *(
        "2026-03-03",
        "20260305",
        "March 4, 2026",
        "2026-03-04T06:00:00Z",
        "2026-03-04 03:00:00-03",
    ),
    *("2026-03-06T01:30:00.25+0200", "2026-03-01T23:59:59.999999", "", None, MISSING),
]
_LISTS = [
    ["Yes", "No"],
    '["Yes", "No"]',
    [0.25, 1],
    '["0.5", null, "x"]',
    [],
    "",
    None,
    MISSING,
]
_TITLES = [
    "Alpha v Beta",
    "  Alpha v Beta ",
    "\tCup",
    'say "hi" \\',
    "",
    None,
    12,
    MISSING,
]
_INVALID_JSON_OBJECTS = [
    "",
    "null",
    "[]",
    '[{"id": 1}]',
    '"text"',
    '{"id": 1',
    "<html>",
    '{"id": 1} {}',
]
_INVALID_RESPONSE_BODIES = [
    None,
    "",
    " ",
    "{}",
    '"[]"',
    '[{"id": 7',
    "<html>",
    '[{"id": 7}] and more',
]


class _RandomDataGenerator(random.Random):
    def spoiled(self, values: list, *invalid_values: object) -> object:
        return (
            self.choice(invalid_values)
            if self.random() < 0.015
            else self.choice(values)
        )

    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def document(self, entity_id: str, **fields: object) -> dict:
        use_numeric_id = entity_id[0] in "123456789" and self.random() < 0.5
        raw_id = int(entity_id) if use_numeric_id else entity_id
        common = dict(
            id=self.spoiled([raw_id], None, MISSING),
            slug=self.choice(["a", "b", None]),
            active=self.spoiled([True] * 6 + _FLAGS, ""),
            closed=self.spoiled([False] * 12 + _FLAGS, "maybe"),
            volume=self.spoiled(_AMOUNTS, "1,5", "NaN"),
            createdAt=self.choice(_TIMESTAMPS),
            updatedAt=self.spoiled(_TIMESTAMPS, "2026-02-30", "soon"),
        )
        return {
            name: value
            for name, value in (common | fields).items()
            if value is not MISSING
        }

    def series(self, series_id: str) -> dict:
        return self.document(
            series_id, title=self.choice(_TITLES), liquidity=self.choice(_AMOUNTS)
        )

    def figures(self, *extra_values: object) -> dict:
        names = ("volume24hr", "volumeNum", "liquidityNum")
        return {name: self.spoiled([*_AMOUNTS, *extra_values], "n/a") for name in names}

    def market(self, market_id: str, **fields: object) -> dict:
        return self.document(
            market_id,
            conditionId=self.choice(
                [f"c{market_id}"] * 30 + ["c1", "C1", "2", "", None, MISSING]
            ),
            question=self.choice([f"{team} to win" for team in TEAMS]),
            acceptingOrders=self.choice(_FLAGS),
            liquidity=self.choice(_AMOUNTS),
            gameStartTime=self.choice(_TIMESTAMPS + [None] * 6),
            outcomes=self.spoiled(_LISTS, "Yes, No", {}),
            outcomePrices=self.choice(_LISTS),
            lastTradePrice=self.spoiled(_PRICES, 10_000),
            bestBid=self.choice([0.2, 0.5, 0.6] * 4 + _PRICES),
            bestAsk=self.choice([0.3, 0.5, 0.6] * 4 + _PRICES),
            **self.figures(),
            **fields,
        )

    def array(self, documents: list[dict]) -> list:
        invalid_elements = [None, 5, '{"id": 1}', [{"id": 1}], {}]
        elements = documents + (
            self.some(invalid_elements, 2) if self.random() < 0.3 else []
        )
        return self.sample(elements, len(elements))

    def event(self, event_id: str) -> dict:
        def generate_nested_field(documents: list[dict]) -> object:
            non_arrays = [None, MISSING, {"id": 1}, '[{"id": 1}]']
            return (
                self.choice(non_arrays)
                if self.random() < 0.15
                else self.array(documents)
            )

        return self.document(
            event_id,
            title=self.choice(_TITLES),
            startTime=self.choice(_TIMESTAMPS),
            gameStartTime=self.choice([*_TIMESTAMPS, "TBD"]),
            endDate=self.choice(_TIMESTAMPS),
            negRisk=self.choice([True] * 6 + _FLAGS),
            markets=generate_nested_field(
                [self.market(key) for key in self.some(MARKET_IDS, 5)]
            ),
            series=generate_nested_field(
                [self.series(key) for key in self.some(SERIES_IDS, 3)]
            ),
        )


def run_id(start_time: datetime) -> str:
    return start_time.strftime("%Y-%m-%dT%H:%M:%SZ")


def generate_input_tables(seed: int) -> TableData:
    """Generate all input tables. API responses cover a retry of the last bronze run and two new runs."""
    rng = _RandomDataGenerator(seed)
    start_times = [utc(2026, 3, day, 6) for day in (1, 2, 3, 4, 5, 11, 12, 13, 14)]
    lines = [
        *EVENT_IDS,
        '" 7 ",x',
        '"a""b","c,d"',
        "\ufeffevent_id,title",
        "",
        None,
        " ,x",
        "99\t",
    ]
    return {
        tables.ID_LIST_LINES: [
            dict(line_no=line_no, line_text=rng.choice(lines))
            for line_no in rng.sample(range(1000), 160)
        ],
        tables.ETL_RUNS: _generate_etl_runs(rng, start_times[:7]),
        tables.API_RESPONSES: _generate_api_responses(rng, start_times[6:]),
        **_generate_bronze_tables(rng, start_times[1:7]),
        **_generate_silver_tables(rng, start_times[0]),
    }


def _generate_etl_runs(rng: _RandomDataGenerator, start_times: list[datetime]) -> Rows:
    statuses = [
        "running",
        "completed",
        "failed",
        "completed",
        None,
        "completed",
        "running",
    ]
    return [
        dict(
            run_id=run_id(start_time),
            started_at=start_time,
            completed_at=(
                start_time + timedelta(seconds=90.5) if status == "completed" else None
            ),
            status=status,
            **{name: rng.choice([0, 3, 40]) for name in tables.COUNTERS},
        )
        for start_time, status in zip(start_times, statuses)
        if status
    ]


def _generate_api_responses(
    rng: _RandomDataGenerator, start_times: list[datetime]
) -> Rows:
    rows = []
    for response_id in rng.sample(range(1000), 110):
        start_time = rng.choice(start_times)
        endpoint = rng.choice(["/events", "/markets"] * 9 + ["/other"])
        ids = (
            rng.some(MARKET_IDS, 14)
            if endpoint == "/markets"
            else rng.some(EVENT_IDS, 3)
        )
        if endpoint == "/markets":
            documents = [rng.document(key, **rng.figures(False)) for key in ids]
        else:
            documents = [rng.event(key) for key in ids]
        body = json.dumps(rng.array(documents))
        rows.append(
            dict(
                response_id=response_id,
                run_id=run_id(start_time),
                endpoint=endpoint,
                chunk_no=rng.choice([0, 2, 10]),
                batch_no=rng.randint(0, 1),
                requested_ids=ids[1:] + rng.some([None, "99", "7", "7"], 2),
                attempt=rng.randint(0, 3),
                fetched_at=start_time
                + timedelta(minutes=rng.choice([0, 14.99, 15, 1800])),
                http_status=rng.choice([200] * 16 + [404, 429, 418, 503, None]),
                transport_error=rng.choice(
                    [None] * 24 + ["timeout", "network", "Timeout"]
                ),
                body=(
                    rng.choice(_INVALID_RESPONSE_BODIES)
                    if rng.random() < 0.15
                    else body
                ),
            )
        )
    rows += rng.choices(rows, k=20)
    return rng.sample(rows, len(rows))


def _generate_bronze_tables(
    rng: _RandomDataGenerator, start_times: list[datetime]
) -> TableData:
    data: TableData = {table: [] for table in tables.BRONZE_TABLES}
    row_ids = count()

    def append_row(
        table: tables.Table, start_time: datetime, document: dict, **ids: str
    ) -> None:
        payload = (
            rng.choice(_INVALID_JSON_OBJECTS)
            if rng.random() < 0.04
            else json.dumps(document)
        )
        ingested_at = start_time + timedelta(hours=rng.choice([0, 0, 0, 18, 24]))
        metadata = dict(
            row_id=-next(row_ids), run_id=run_id(start_time), source_endpoint="/stored"
        )
        data[table].append(
            dict(metadata, ingested_at=ingested_at, raw_payload=payload, **ids)
        )

    for run_index, start_time in enumerate(start_times):
        for key in rng.sample(SERIES_IDS[:-1], 3):
            append_row(tables.RAW_SERIES, start_time, rng.series(key), series_id=key)
        for key in rng.sample(EVENT_IDS[1:], 6):
            event = rng.event(rng.choice([key] * 9 + ["9"]))
            append_row(tables.RAW_EVENTS, start_time, event, event_id=key)
        for key in rng.sample(MARKET_IDS, 0 if run_index == 2 else 22):
            parent_event_id = rng.choice([EVENT_IDS[int(key) % 8]] * 12 + ["7"])
            payload_event_id = rng.choice([parent_event_id] * 24 + ["9", "", None])
            market = rng.market(
                rng.choice([key] * 30 + ["1"]), _event_id=payload_event_id
            )
            append_row(
                tables.RAW_MARKETS,
                start_time,
                market,
                market_id=key,
                event_id=parent_event_id,
            )
        entity_types = ("event", "market", "Event")
        for entity_type, key in rng.sample(
            [(t, i) for t in entity_types for i in ("7", "9", "10", "99")], 7
        ):
            data[tables.FETCH_ERRORS].append(
                dict(
                    row_id=next(row_ids),
                    run_id=run_id(start_time),
                    entity_type=entity_type,
                    entity_id=key,
                    endpoint="/stored",
                    error_type=rng.choice(["404", "5xx", "not_returned"]),
                    retry_count=rng.randint(0, 3),
                    attempted_at=start_time,
                )
            )
    return {table: rng.sample(rows, len(rows)) for table, rows in data.items()}


def _generate_silver_tables(
    rng: _RandomDataGenerator, ingested_at: datetime
) -> TableData:
    def generate_row(**columns: object) -> dict:
        amounts = [None, *map(Decimal, ("0", "5", "5", "-5", "0.000001", "123.456"))]
        flags = ("active", "closed", "accepting_orders", "neg_risk")
        timestamps = [
            None,
            None,
            utc(2026, 2, 1),
            utc(2026, 3, 1, 23, 30),
            utc(2026, 3, 2),
        ]
        return dict(
            {
                name: rng.choice(amounts)
                for name in ("volume", "volume24hr", "liquidity")
            }
            | dict(best_bid=rng.choice([None, Decimal(0), Decimal("0.4")]))
            | {
                name: rng.choice([name != "closed"] * 4 + [True, False, None])
                for name in flags
            }
            | {
                name: rng.choice(timestamps)
                for name in ("game_start_time", "end_date", "created_at")
            },
            title=rng.choice([None, "", "Cup", "Cup", "Alpha v Beta"]),
            best_ask=Decimal("0.45"),
            ingested_at=ingested_at,
            **columns,
        )

    pairs = [
        (event_id, series_id)
        for event_id in EVENT_IDS[:8]
        for series_id in SERIES_IDS[:5]
    ]
    return {
        tables.SILVER_SERIES: [
            generate_row(series_id=key) for key in [*SERIES_IDS[:3], "lonely"]
        ],
        tables.SILVER_EVENTS: [
            generate_row(event_id=key) for key in [*EVENT_IDS[1:7], "old"]
        ],
        tables.SILVER_EVENT_SERIES: [
            dict(event_id=event_id, series_id=series_id, is_primary=rng.random() < 0.7)
            for event_id, series_id in rng.sample(pairs, 12)
        ],
        tables.SILVER_MARKETS: [
            generate_row(
                condition_id=f"c{key}",
                market_id=rng.choice([key] * 9 + ["1"]),
                event_id=rng.choice(EVENT_IDS[:6]),
                question=rng.choice([None, *(f"{team} to win" for team in TEAMS)]),
                outcome_prices=rng.choice(
                    [None, [], ["1"], ["0.3", "0.7"], [" 6e-1"], ["x"]]
                ),
            )
            for key in MARKET_IDS[:20]
        ],
    }
