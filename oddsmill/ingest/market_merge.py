"""Merge the markets nested in events (listings) with their second-pass quotes.

Rows from both passes share one DataFrame and are combined in a single aggregation, rather than by
joining two deduplicated sides. Each body is parsed once, and each quote is projected to its three
metrics before the shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    map_filter,
    struct,
    substr,
    to_json,
    when,
)

from oddsmill.functions import json_text
from oddsmill.ingest import documents
from oddsmill.ingest.id_list import REQUEST_BATCH_SIZE
from oddsmill.ingest.responses import EVENTS_ENDPOINT, MARKETS_ENDPOINT
from oddsmill.operators.ranking import split_into_batches
from oddsmill.silver import payloads
from oddsmill.tables import FETCH_POSITION

CHUNK_KEY = ("run_id", "chunk_no", "market_id")

# The metric fields supplied by a quote, and the field holding a merged market's parent event id.
METRIC_FIELDS = ("volume24hr", "volumeNum", "liquidityNum")
PARENT_FIELD = "_event_id"

_METRIC_FIELD_TYPES = ",".join(f"{name}:string" for name in METRIC_FIELDS)
LISTING_SCHEMA = f"struct<fetch_place:{FETCH_POSITION},rest:string,request_params:string,{_METRIC_FIELD_TYPES}>"
QUOTE_SCHEMA = f"struct<response_id:bigint,position:int,{_METRIC_FIELD_TYPES}>"

# Matches a falsy JSON value: null, "", false or a numeric zero.
_FALSY_JSON = r'^(?:null|""|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?)\z'


def extract_market_occurrences(decoded_df: DataFrame) -> DataFrame:
    """Return one row per nested market, with a `listing`, and one per quote, with a `quote`.

    Both structs sort in fetch order and store each metric as JSON, or null if the field is missing.
    """
    documents_df = documents.delivered(decoded_df, EVENTS_ENDPOINT, MARKETS_ENDPOINT)
    market_elements, listing, quote = _occurrence_columns()
    markets_df = documents.explode_documents(
        documents_df, market_elements, "market", "child_position", "market_id"
    )
    return markets_df.select(*CHUNK_KEY, "endpoint", listing, quote)


@cache
def _occurrence_columns() -> tuple[Column, Column, Column]:
    document = col("document")
    market = col("market")
    is_listing = col("endpoint") == EVENTS_ENDPOINT
    nested_markets = json_text.elements(document, "markets")
    raw_metrics = [
        json_text.to_json_text(json_text.get_variant_field(market, name)).alias(name)
        for name in METRIC_FIELDS
    ]
    other_fields = map_filter(
        market.try_cast("map<string,variant>"),
        lambda name, _: ~name.isin(*METRIC_FIELDS, PARENT_FIELD),
    )
    listing = struct(
        documents.fetch_place().alias("fetch_place"),
        json_text.to_json_text(other_fields).alias("rest"),
        documents.request_params(market).alias("request_params"),
        *raw_metrics,
    )
    return (
        when(is_listing, nested_markets).otherwise(array(document)),
        when(is_listing, listing).alias("listing"),
        when(~is_listing, struct("response_id", "position", *raw_metrics)).alias(
            "quote"
        ),
    )


def build_quote_requests(
    occurrences_df: DataFrame, batch_size: int = REQUEST_BATCH_SIZE
) -> DataFrame:
    """Batch each chunk's distinct listed markets into second-pass requests, in first-seen order."""
    listings_df = occurrences_df.filter(col("listing").isNotNull())
    first_seen_df = listings_df.groupBy(*CHUNK_KEY).agg(
        F.min("listing.fetch_place").alias("seen")
    )
    partition_cols = ("run_id", "chunk_no")
    return split_into_batches(
        first_seen_df, "market_id", ["seen"], batch_size, partition_cols
    ).selectExpr(
        *partition_cols,
        "batch_no",
        "members AS market_ids",
        "size(members) AS request_limit",
    )


def pair_listings_with_quotes(occurrences_df: DataFrame) -> DataFrame:
    """Return the latest listing and the latest quote per run, chunk and market."""
    return occurrences_df.groupBy(*CHUNK_KEY).agg(
        F.max("listing").alias("listing"), F.max("quote").alias("quote")
    )


def merge_per_run(occurrences_df: DataFrame) -> DataFrame:
    """Return the last chunk's merged document and the first chunk's event per run and market.

    Listings are shuffled only once, by run and market, and the narrow quote rows are joined to them.
    """
    is_listing = col("endpoint") == EVENTS_ENDPOINT
    parent = struct(-col("chunk_no"), "listing.fetch_place", "listing.request_params")
    listings_df = (
        occurrences_df.filter(is_listing)
        .groupBy("run_id", "market_id")
        .agg(F.max("listing").alias("listing"), F.max(parent).alias("parent"))
    )
    quotes_df = (
        occurrences_df.filter(~is_listing).groupBy(*CHUNK_KEY).agg(F.max("quote"))
    )
    # Match the chunk with BETWEEN instead of equality so that it does not become a shuffle key.
    join_condition = expr(
        "run_id = quote_run AND market_id = quote_market"
        " AND quote_chunk BETWEEN listing.fetch_place.chunk_no AND listing.fetch_place.chunk_no"
    )
    quotes_df = quotes_df.toDF("quote_run", "quote_chunk", "quote_market", "quote")
    return listings_df.join(quotes_df, join_condition, "left").select(
        "run_id",
        "market_id",
        "parent.fetch_place.event_id",
        col("quote").isNotNull().alias("quoted"),
        _merged_payload().alias("raw_payload"),
        "parent.request_params",
        "listing.fetch_place",
    )


def merge(pairs_df: DataFrame) -> DataFrame:
    """Return each listed market's merged document as `raw_payload`, dropping unmatched quotes.

    A quote always overwrites `volume24hr`, and overwrites the other metrics unless its value is
    missing or falsy. With a quote, all metrics default to zero; without one, only `volume24hr` does.
    """
    return pairs_df.filter(col("listing").isNotNull()).select(
        *CHUNK_KEY,
        "listing.fetch_place.event_id",
        col("quote").isNotNull().alias("quoted"),
        _merged_payload().alias("raw_payload"),
    )


@cache
def _merged_payload() -> Column:
    listing = col("listing")
    quote = col("quote")
    zero = lit("0")
    quote_metrics = {
        name: when(~quote[name].rlike(_FALSY_JSON), quote[name])
        for name in METRIC_FIELDS
    }
    daily_field, *lifetime_fields = METRIC_FIELDS
    metrics = {
        daily_field: coalesce(
            quote_metrics[daily_field], when(quote.isNull(), listing[daily_field]), zero
        )
    }
    for name in lifetime_fields:
        metrics[name] = coalesce(
            quote_metrics[name], listing[name], when(quote.isNotNull(), zero)
        )

    other_fields_json = listing["rest"]
    parent_json = to_json(
        struct(listing["fetch_place"]["event_id"].alias(PARENT_FIELD))
    )
    return concat_ws(
        ",",
        left(other_fields_json, length(other_fields_json) - 1),
        *(concat(lit(f'"{name}":'), value) for name, value in metrics.items()),
        substr(parent_json, lit(2)),
    )


def figures(merged_df: DataFrame) -> DataFrame:
    """Extract trading metrics from merged documents as the silver layer would, null if invalid."""
    fields = payloads.MARKETS.subset("volume24hr", "volume", "liquidity")
    return payloads.extract_fields(merged_df, fields).select(
        *CHUNK_KEY, "event_id", "quoted", *fields
    )
