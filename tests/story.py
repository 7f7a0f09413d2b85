"""Synthetic API responses for two runs, small enough to verify every result by hand."""

from __future__ import annotations

import json

from tests.support import utc

FIRST = "2026-04-20T06:00:00Z"
SECOND = "2026-04-21T06:00:00Z"


def response(
    response_id: int, run_id: str, endpoint: str, body: object, **columns: object
) -> dict:
    """Build an API response row, by default a successful request for exactly the IDs in `body`."""
    is_raw_body = body is None or isinstance(body, str)
    return (
        dict(
            response_id=response_id,
            run_id=run_id,
            endpoint=endpoint,
            chunk_no=0,
            batch_no=0,
            requested_ids=(
                [] if is_raw_body else [str(document["id"]) for document in body]
            ),
            attempt=0,
            fetched_at=utc(2026, 4, 20, 6),
            http_status=200,
            transport_error=None,
            body=body if is_raw_body else json.dumps(body),
        )
        | columns
    )


_MATCH_EVENT = dict(
    id=101,
    title="  Alpha v Beta ",
    startTime="",
    gameStartTime="2026-04-25T18:00:00Z",
    endDate="2026-04-26",
    series=[dict(id=7, title=" League "), dict(id=8, title="Cup")],
    markets=[
        dict(id=1, conditionId="0xa", volume="10", liquidity="4", active=True)
        | dict(
            acceptingOrders=True, outcomes='["Yes", "No"]', outcomePrices=["0.5", "0.5"]
        ),
        dict(id=2, conditionId="", volumeNum=0, volume="9", active=True, closed=True),
        dict(
            id=3,
            conditionId="0xc",
            volumeNum=3,
            volume="5",
            liquidityNum=2,
            active=True,
        )
        | dict(gameStartTime="2026-04-25 18:30:00+00"),
    ],
)
_MARKET_PAYLOADS = [
    dict(id="1", volume24hr=30, volumeNum=11, liquidityNum=0),
    dict(id=2, volume24hr=None, volumeNum=0),
    dict(id=99, volume24hr=1000),
]
_RETRIES_EXHAUSTED = dict(attempt=3, http_status=503)

# Event 102 has only an ID, market 3 is missing from the /markets response, and the request for
# events 103 and 104 fails after exhausting its retries.
FIRST_RUN_RESPONSES = [
    response(1, FIRST, "/events", [_MATCH_EVENT, dict(id="102", title=None)]),
    response(2, FIRST, "/markets", _MARKET_PAYLOADS, requested_ids=["1", "2", "3"]),
    response(
        3,
        FIRST,
        "/events",
        None,
        chunk_no=1,
        requested_ids=["103", "104"],
        **_RETRIES_EXHAUSTED,
    ),
]

# The match is postponed and moves to the Cup series. Market 1 keeps trading, and market 3 has an
# unparseable `closed` value.
_POSTPONED_EVENT = _MATCH_EVENT | dict(
    title="Alpha v Beta (moved)",
    gameStartTime="2026-04-25T20:00:00Z",
    series=[dict(id=8, title="Cup")],
    markets=[
        dict(id=1, conditionId="0xa", outcomePrices=["0.9", "0.1"], active=True),
        dict(id=3, conditionId="0xc", closed="perhaps"),
    ],
)
SECOND_RUN_RESPONSES = [
    response(4, SECOND, "/events", [_POSTPONED_EVENT]),
    response(5, SECOND, "/markets", [dict(id=1, volume24hr=60, volumeNum=71)]),
]
