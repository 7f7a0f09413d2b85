"""Parse bronze payloads into typed silver columns.

Each entity declares a mapping from payload fields to columns. `typed` applies the mapping in one
pass and never fails on bad data: a payload with an unparseable value is flagged along with its
invalid columns, so that one malformed document does not fail a run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    trim,
    when,
)

from oddsmill import tables
from oddsmill.functions import casts, json_text
from oddsmill.operators.rows import spread, with_column_evaluated_once

# Patterns for numbers that JSON parsing may have reformatted in a way that affects the result. For
# fields kept verbatim, that is any unquoted decimal, zero or overflow; for amounts, only values
# that are very large or close to a rounding midpoint.
_REFORMATTED_NUMBER_PATTERN = r"\.\d++[E,\]}]|[\[,:](?:0[,\]}]|\"?-?Infinity)"
_LOSSY_AMOUNT_PATTERN = r"\.(?:\d++E|\d{6}(?:5|49))"
# Reformatting cannot be detected in a variant, so nested ids are checked in the raw JSON. Matches
# a number other than a plain integer under an `id` key, whose letters may be Unicode-escaped.
_LOSSY_ID_PATTERN = r'"(?:i|\\u0069)(?:d|\\u0064)"\s*+:\s*+(?:-0|-?\d++[.eE]|-?\d{19})'


@dataclass(frozen=True)
class FieldType:
    """Defines how a field's string value is parsed into a typed value.

    A null result is invalid if the type is `required` or the input string was non-empty.
    """

    read: Callable[[Column], Column]
    required: bool = False
    respelled: str | None = None


def _normalize_title(text: Column) -> Column:
    return trim(coalesce(text, lit("")))


TEXT = FieldType(lambda text: text, respelled=_REFORMATTED_NUMBER_PATTERN)
ID = FieldType(lambda text: text, required=True, respelled=_REFORMATTED_NUMBER_PATTERN)
TITLE = FieldType(_normalize_title, respelled=_REFORMATTED_NUMBER_PATTERN)
MONEY = FieldType(
    partial(casts.amount, sql_type=tables.MONEY), respelled=_LOSSY_AMOUNT_PATTERN
)
PRICE = FieldType(
    partial(casts.amount, sql_type=tables.PRICE), respelled=_LOSSY_AMOUNT_PATTERN
)
BOOLEAN = FieldType(casts.flag, required=True)
TIMESTAMP = FieldType(casts.instant)
LIST = FieldType(json_text.array_texts, respelled=_REFORMATTED_NUMBER_PATTERN)


@dataclass(frozen=True)
class Field:
    """A payload field. If it is null or empty, `fallback` is used with `prefix` prepended."""

    kind: FieldType
    name: str
    fallback: str | None = None
    prefix: str = ""

    def text(self, payload: Column) -> Column:
        """Return the string to parse, given a struct of the payload's fields as strings."""
        if self.fallback is None:
            return payload[self.name]
        fallback_value = concat(lit(self.prefix), payload[self.fallback])
        return coalesce(casts.null_if_empty(payload[self.name]), fallback_value)


@dataclass(frozen=True, eq=False)
class Entity:
    """A document type, with its bronze and silver tables and the source field of each column.

    `id_lists` names arrays of nested documents whose ids are also extracted. `carried` names bronze
    columns that typed rows keep under an alias, because the payload has its own value for them.
    """

    raw: tables.Table
    silver: tables.Table
    id_column: str
    fields: Mapping[str, Field]
    id_lists: Mapping[str, str] = field(default_factory=dict)
    carried: Mapping[str, str] = field(default_factory=dict)

    def subset(self, *columns: str) -> dict[str, Field]:
        """Return the field definitions for the given columns."""
        return {column: self.fields[column] for column in columns}


# Source fields, keyed by target silver column.
_COMMON_FIELDS = dict(
    slug=Field(TEXT, "slug"),
    active=Field(BOOLEAN, "active"),
    closed=Field(BOOLEAN, "closed"),
    created_at=Field(TIMESTAMP, "createdAt"),
    updated_at=Field(TIMESTAMP, "updatedAt"),
)

SERIES = Entity(
    tables.RAW_SERIES,
    tables.SILVER_SERIES,
    "series_id",
    dict(
        _COMMON_FIELDS,
        series_id=Field(ID, "id"),
        title=Field(TITLE, "title"),
        series_type=Field(TEXT, "seriesType"),
        recurrence=Field(TEXT, "recurrence"),
        volume24hr=Field(MONEY, "volume24hr"),
        volume=Field(MONEY, "volume"),
        liquidity=Field(MONEY, "liquidity"),
    ),
)

EVENTS = Entity(
    tables.RAW_EVENTS,
    tables.SILVER_EVENTS,
    "event_id",
    dict(
        _COMMON_FIELDS,
        event_id=Field(ID, "id"),
        ticker=Field(TEXT, "ticker"),
        title=Field(TITLE, "title"),
        description=Field(TEXT, "description"),
        game_start_time=Field(TIMESTAMP, "startTime", "gameStartTime"),
        end_date=Field(TIMESTAMP, "endDate"),
        neg_risk=Field(BOOLEAN, "negRisk"),
        volume=Field(MONEY, "volume"),
        series_slug=Field(TEXT, "seriesSlug"),
    ),
    id_lists=dict(series_ids="series"),
)

MARKETS = Entity(
    tables.RAW_MARKETS,
    tables.SILVER_MARKETS,
    "market_id",
    dict(
        _COMMON_FIELDS,
        condition_id=Field(ID, "conditionId", "id", prefix="market_"),
        market_id=Field(ID, "id"),
        event_id=Field(ID, "_event_id"),
        question=Field(TEXT, "question"),
        end_date=Field(TIMESTAMP, "endDate"),
        game_start_time=Field(TIMESTAMP, "gameStartTime"),
        volume=Field(MONEY, "volumeNum", "volume"),
        volume24hr=Field(MONEY, "volume24hr"),
        liquidity=Field(MONEY, "liquidityNum", "liquidity"),
        accepting_orders=Field(BOOLEAN, "acceptingOrders"),
        neg_risk=Field(BOOLEAN, "negRisk"),
        outcomes=Field(LIST, "outcomes"),
        outcome_prices=Field(LIST, "outcomePrices"),
        clob_token_ids=Field(LIST, "clobTokenIds"),
        last_trade_price=Field(PRICE, "lastTradePrice"),
        best_bid=Field(PRICE, "bestBid"),
        best_ask=Field(PRICE, "bestAsk"),
    ),
    carried=dict(listed_event_id="event_id"),
)

ENTITIES = (SERIES, EVENTS, MARKETS)

TypedFrames = Mapping[Entity, DataFrame]


def _parse_payload(fields: Mapping[str, Field], arrays: tuple[str, ...] = ()) -> Column:
    """Parse `raw_payload` into string fields and variant `arrays`; null if not a JSON object."""
    kinds = {
        name: spec.kind
        for spec in fields.values()
        for name in (spec.name, spec.fallback)
        if name
    }
    sql_types = dict.fromkeys(kinds, "string") | dict.fromkeys(arrays, "variant")
    return json_text.extract_object_fields(
        col("raw_payload"),
        sql_types,
        partial(_may_have_reformatted_number, kinds, arrays),
    )


def _may_have_reformatted_number(
    kinds: Mapping[str, FieldType], arrays: tuple[str, ...], payload: Column
) -> Column:
    """Return a condition that is true if any field matches its type's reformatted-number pattern.

    Values are concatenated with a comma on each side, so one regex search per pattern covers them.
    """
    values_by_pattern = defaultdict(list)
    for name, field_type in kinds.items():
        if field_type.respelled:
            values_by_pattern[field_type.respelled].append(payload[name])
    empty = lit("")
    conditions = [
        concat_ws(",", empty, *values, empty).rlike(pattern)
        for pattern, values in values_by_pattern.items()
    ]
    if arrays:
        conditions.append(col("raw_payload").rlike(_LOSSY_ID_PATTERN))
    return reduce(or_, conditions, lit(False))


@cache
def _build_typing_exprs(entity: Entity) -> tuple[Column, dict[str, Column], Column]:
    """Build expressions for the parsed payload, its typed values and the invalid column names."""
    payload = col("payload")
    value_exprs, error_exprs = {}, []
    for column, spec in sorted(entity.fields.items()):
        text = spec.text(payload)
        value_exprs[column] = spec.kind.read(text)
        is_null = col(column).isNull()
        error_exprs.append(
            when(is_null if spec.kind.required else is_null & (text != ""), column)
        )
    for column, name in entity.id_lists.items():
        value_exprs[column] = json_text.extract_element_ids(payload[name])
    bad_columns = when(payload.isNull(), "raw_payload").otherwise(
        concat_ws(",", *error_exprs)
    )
    return (
        _parse_payload(entity.fields, tuple(entity.id_lists.values())),
        value_exprs,
        bad_columns,
    )


def typed(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return every bronze row with the silver columns parsed from its payload.

    The bronze id column is renamed to `entity_id`. Invalid rows have `readable` set to false, keep
    their `raw_payload` and list their `bad_columns`.
    """
    json_text.allow_duplicate_keys(raw.sparkSession)
    parsed_payload, value_exprs, bad_columns = _build_typing_exprs(entity)
    df = spread(raw, entity.id_column).selectExpr(
        "row_id",
        "run_id",
        f"{entity.id_column} AS entity_id",
        *(f"{column} AS {alias}" for alias, column in entity.carried.items()),
        "ingested_at",
        "raw_payload",
    )
    df = with_column_evaluated_once(df, "payload", parsed_payload).withColumns(
        value_exprs
    )
    return with_column_evaluated_once(df, "faults", bad_columns).selectExpr(
        "row_id",
        "run_id",
        "entity_id",
        *entity.carried,
        "ingested_at",
        *entity.silver.columns,
        *entity.id_lists,
        "faults = '' AS readable",
        "if(faults = '', NULL, split(faults, ',')) AS bad_columns",
        "if(faults = '', NULL, raw_payload) AS raw_payload",
    )


def read_typed_entities(
    read_table: Callable[[tables.Table], DataFrame],
    entities: tuple[Entity, ...] = ENTITIES,
) -> dict[Entity, DataFrame]:
    """Read each entity's full bronze table and return the typed rows, keyed by entity."""
    return {entity: typed(entity, read_table(entity.raw)) for entity in entities}


def snapshots(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return an entity's valid snapshots over time, using the bronze ids instead of payload ids."""
    valid_df = typed(entity, raw).filter("readable")
    bronze_id_aliases = {entity.id_column: "entity_id"} | {
        c: alias for alias, c in entity.carried.items()
    }
    return valid_df.selectExpr(
        "row_id",
        "run_id",
        "ingested_at",
        *(
            f"{bronze_id_aliases.get(column, column)} AS {column}"
            for column in entity.silver.columns
        ),
    )


def links(typed_events_df: DataFrame) -> DataFrame:
    """Explode valid events into one row per listed series. The first series is the primary."""
    valid_events_df = typed_events_df.filter("readable").selectExpr(
        "row_id",
        "run_id",
        "entity_id",
        "event_id",
        "series_ids",
        "get(series_ids, 0) AS head",
    )
    return (
        valid_events_df.withColumn("series_id", explode("series_ids"))
        .filter(col("series_id").isNotNull())
        .withColumn("is_primary", col("series_id").eqNullSafe(col("head")))
        .drop("series_ids", "head")
    )


def get_rejected_rows(entity: Entity, typed_df: DataFrame) -> DataFrame:
    """Return the invalid rows in the quarantine table's schema."""
    rejected_df = typed_df.filter("NOT readable").withColumn(
        "table_name", lit(entity.raw.name)
    )
    return rejected_df.selectExpr(*tables.QUARANTINE.columns)


def extract_fields(rows: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Add columns parsed from `raw_payload`, each null if its value or the payload is invalid."""
    payload = col("payload")
    value_exprs = {
        column: when(payload.isNotNull(), spec.kind.read(spec.text(payload)))
        for column, spec in fields.items()
    }
    return (
        with_column_evaluated_once(rows, "payload", _parse_payload(fields))
        .withColumns(value_exprs)
        .drop("payload")
    )
