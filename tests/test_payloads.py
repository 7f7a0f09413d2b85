"""Reading payloads. The corrupted JSON in here is made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from oddsmill.silver import payloads
from tests.support import index_by_key, create_table_df, utc

INVALID = object()
LONG_ID = "1234567890" * 8

AMOUNT_CASES = {
    "null": "0",
    '""': "0",
    "-0": "0",
    '" 12.5 "': "12.5",
    '"+.5"': "0.5",
    '"5."': "5",
    '"1e3"': "1000",
    "2.5E-1": "0.25",
    "1057.0745375": "1057.074538",
    '"-0.0000005"': "-0.000001",
    "1.00000049999999999999999": "1",
    "99999999999999.999999": "99999999999999.999999",
    "12345678901234.123456e0": "12345678901234.123456",
    '"0e99"': "0",
    '"1e-999999999"': "0",
    "99999999999999.9999995": INVALID,
    '"1e999999999"': INVALID,
    "1e400": INVALID,
    '"NaN"': INVALID,
    '"Infinity"': INVALID,
    '"1,5"': INVALID,
    '" "': INVALID,
    '"\\t1"': INVALID,
    '"1\\n"': INVALID,
    '"1d"': INVALID,
    '"٣"': INVALID,
    "true": INVALID,
    "[1]": INVALID,
}
BOOLEAN_CASES = {
    "null": False,
    "1": True,
    "0": False,
    '" YeS "': True,
    '"on"': True,
    '"OFF"': False,
    '"n"': False,
    '""': INVALID,
    '"tru"': INVALID,
    '"true\\n"': INVALID,
    "1.0": INVALID,
    "2": INVALID,
}
TIMESTAMP_CASES = {
    "null": None,
    '""': None,
    '"2026-03-05"': utc(2026, 3, 5),
    '"20260305"': utc(2026, 3, 5),
    "20260305": utc(2026, 3, 5),
    '"March 5, 2026"': utc(2026, 3, 5),
    '"December 31, 2026"': utc(2026, 12, 31),
    '"2026-03-05 18:00:00"': utc(2026, 3, 5, 18),
    '"2026-03-05T18:00:00.123456Z"': utc(2026, 3, 5, 18, 0, 0, 123456),
    '"2026-03-05 23:00:00.5-03"': utc(2026, 3, 6, 2, 0, 0, 500000),
    '"2026-03-05T18:00:00+0530"': utc(2026, 3, 5, 12, 30),
    '"2026-03-05T18:00:00+02:00"': utc(2026, 3, 5, 16),
    '"2026-02-30"': INVALID,
    '"February 30, 2026"': INVALID,
    '"20261301"': INVALID,
    '"2026-03-05T25:00:00"': INVALID,
    '"2026-03-05T18:00"': INVALID,
    '"2026-03-05T18:00:00.1234567"': INVALID,
    '"2026"': INVALID,
    '"now"': INVALID,
}
LIST_CASES = {
    "null": None,
    '""': None,
    "[]": [],
    '"[]"': [],
    '["Yes", "No"]': ["Yes", "No"],
    json.dumps('["Yes", "No"]'): ["Yes", "No"],
    json.dumps(' [ "a\\", \\"b" , "" ,"é"] '): ['a", "b', "", "é"],
    '[null, true, [1], {"a": "b"}]': [None, "true", "[1]", '{"a":"b"}'],
    f"[0.50, 1.0, 0.0005, 1e2, {LONG_ID}]": ["0.50", "1.0", "0.0005", "1e2", LONG_ID],
    json.dumps("[0.50, 0.1234567890123456789012]"): [
        "0.50",
        "0.1234567890123456789012",
    ],
    '"Yes, No"': INVALID,
    json.dumps('["0.5", '): INVALID,
    json.dumps('["a"] x'): INVALID,
    json.dumps('["a"],["b"]'): INVALID,
    json.dumps("['a']"): INVALID,
    '"null"': INVALID,
    "{}": INVALID,
    "5": INVALID,
}
TEXT_CASES = {
    "null": None,
    '""': "",
    '" 1.50, "': " 1.50, ",
    "1.50": "1.50",
    "false": "false",
}
TEXT_CASES |= {number: number for number in ("-0", "0", "[-0]", "1e400")}


def read(spark, entity, raw_payloads):
    rows = [
        dict(row_id=row_id, raw_payload=payload)
        for row_id, payload in enumerate(raw_payloads)
    ]
    parsed_by_id = index_by_key(
        payloads.typed(entity, create_table_df(spark, entity.raw, rows)), "row_id"
    )
    return [parsed_by_id[row_id] for row_id in range(len(rows))]


def market(fields_json):
    return f'{{"id": 7, "_event_id": "1", {fields_json}}}'


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "field, column, cases",
    [
        (
            "volume",
            "volume",
            {k: v if v is INVALID else Decimal(v) for k, v in AMOUNT_CASES.items()},
        ),
        (
            "bestBid",
            "best_bid",
            {"9999.9999994": Decimal("9999.999999"), "9999.9999995": INVALID},
        ),
        ("closed", "closed", BOOLEAN_CASES),
        ("endDate", "end_date", TIMESTAMP_CASES),
        ("outcomes", "outcomes", LIST_CASES),
        ("question", "question", TEXT_CASES),
    ],
)
def test_parses_valid_field_formats_and_rejects_invalid_ones(
    spark, ansi, field, column, cases
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rows = read(
        session, payloads.MARKETS, [market(f'"{field}": {value}') for value in cases]
    )
    actual = {
        value: row[column] if row["readable"] else INVALID
        for value, row in zip(cases, rows)
    }
    assert actual == cases
    assert all(row["bad_columns"] == [column] for row in rows if not row["readable"])


def test_payload_must_be_a_single_well_formed_json_object(spark):
    valid = market('"slug": "a"')
    invalid_payloads = [
        "",
        " ",
        "null",
        "7",
        f"[{valid}]",
        json.dumps(valid),
        valid[:-1],
        valid + "x",
    ]
    invalid_payloads += [valid + valid, f"{valid},{valid}", valid + "]}"]
    invalid_payloads += [
        valid + '],"x":[1',
        f'{valid},{valid}],"x":[1',
        f'{valid}],"values":[{valid}',
    ]
    invalid_payloads += [valid.replace('"', "'"), market('"x": NaN')]
    for payload, row in zip(
        invalid_payloads, read(spark, payloads.MARKETS, invalid_payloads)
    ):
        assert (row["bad_columns"], row["raw_payload"]) == (["raw_payload"], payload)


def test_fallback_fields_are_validated_only_when_used(spark):
    unused, used, invalid, missing_ids = read(
        spark,
        payloads.MARKETS,
        [
            market('"conditionId": "0xa", "volumeNum": 0, "volume": "oops"'),
            market('"conditionId": "", "volumeNum": "", "volume": "4"'),
            market('"volumeNum": null, "volume": "oops", "active": ""'),
            '{"ID": 7}',
        ],
    )
    assert (unused["readable"], unused["condition_id"], unused["volume"]) == (
        True,
        "0xa",
        0,
    )
    assert (used["readable"], used["condition_id"], used["volume"]) == (
        True,
        "market_7",
        4,
    )
    assert invalid["bad_columns"] == ["active", "volume"]
    assert missing_ids["bad_columns"] == ["condition_id", "event_id", "market_id"]


def test_duplicate_json_keys_use_last_value(spark):
    payload = (
        '{"id": 1, "slug": "a", "slug": null, "id": 2, "series": [{"id": 3, "id": 4}]}'
    )
    (event,) = read(spark, payloads.EVENTS, [payload])
    assert (event["event_id"], event["slug"], event["series_ids"]) == ("2", None, ["4"])


def test_titles_trim_only_spaces_and_invalid_nested_records_are_tolerated(spark):
    padded, untitled = read(
        spark,
        payloads.EVENTS,
        [
            '{"id": 1, "title": "  \\tA v B\\u00a0 ", "markets": [{"volume": "NaN"}], "series": 5}',
            '{"id": 1, "series": [null, "{\\"id\\": 9}", {"id": 8}, {"ID": 7}]}',
        ],
    )
    assert (padded["readable"], padded["title"], padded["series_ids"]) == (
        True,
        "\tA v B\xa0",
        [],
    )
    assert (untitled["title"], untitled["series_ids"]) == ("", [None, None, "8", None])


def test_nested_ids_preserve_numeric_literals(spark):
    literals = ["7.0", "7", "8.50", "-0", "1e2", LONG_ID]
    raw_payloads = [
        f'{{"id": -0, "series": [{{"id" : {number}}}]}}' for number in literals
    ]
    events = read(spark, payloads.EVENTS, raw_payloads)
    assert [(e["event_id"], e["series_ids"]) for e in events] == [
        ("-0", [n]) for n in literals
    ]


def test_parses_very_long_strings_and_numbers(spark):
    long_text = "x" * 20_000_001
    long_text_row, long_number_row = read(
        spark,
        payloads.EVENTS,
        [
            f'{{"id": 1, "description": "{long_text}"}}',
            f'{{"id": 2, "extra": {"9" * 1_200}}}',
        ],
    )
    assert long_text_row["readable"] and len(long_text_row["description"]) == len(
        long_text
    )
    assert long_number_row["readable"]


def test_parses_market_with_deeply_nested_extra_field(spark):
    prefix = f'{{"id": 1, "_event_id": 2, "extra": {"[" * 50_000}'
    well_formed, unclosed = read(
        spark, payloads.MARKETS, [prefix + "]" * 50_000 + "}", prefix + "]}"]
    )
    assert well_formed["readable"] and (
        well_formed["market_id"],
        well_formed["event_id"],
    ) == ("1", "2")
    assert unclosed["bad_columns"] == ["raw_payload"]
