"""Analyses of market changes across runs.

All functions take market snapshots (`payloads.snapshots`). A market has at most one per run, so a
per-market window partition is bounded by the number of runs, however many markets its event has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lead,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from oddsmill.functions import casts
from oddsmill.functions.dates import seconds_between
from oddsmill.functions.measures import zero_if_null
from oddsmill.gold.marts import event_time
from oddsmill.operators.grouping import keep_last
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.ranking import top_k_per_group
from oddsmill.sources.scratch import stage
from oddsmill.tables import PRICE

TOP_MOVERS_LIMIT = 25

RUN_ORDER = ("run_id", "row_id")
_STATE_COLUMNS = ("active", "closed", "accepting_orders")
_PRICE_COLUMNS = ("last_trade_price", "best_bid", "best_ask")


def market_history_window() -> WindowSpec:
    """Return a window partitioned by market and ordered from oldest to newest snapshot."""
    return Window.partitionBy("market_id").orderBy(*RUN_ORDER)


def _get_latest_snapshots(snapshots: DataFrame, key: str, *columns: str) -> DataFrame:
    return keep_last(snapshots.select(key, *RUN_ORDER, *columns), [key], RUN_ORDER)


def outcomes(snapshots: DataFrame) -> DataFrame:
    """Explode each market's latest snapshot into one row per outcome, null-padding shorter arrays."""
    array_cols = ("outcomes", "outcome_prices", "clob_token_ids")
    zipped = arrays_zip(*(coalesce(name, array()).alias(name) for name in array_cols))
    exploded = _get_latest_snapshots(snapshots, "market_id", *array_cols).select(
        "market_id", "run_id", posexplode(zipped).alias("place", "entry")
    )
    return exploded.select(
        "market_id",
        (col("place") + 1).alias("position"),
        "run_id",
        col("entry.outcomes").alias("outcome"),
        casts.number(col("entry.outcome_prices"), PRICE).alias("price"),
        col("entry.clob_token_ids").alias("token_id"),
    )


def find_stale_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots whose `updated_at` is older than one seen for that market in an earlier run."""
    preceding_window = market_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_running_max = snapshots.withColumns(
        {
            "newest_before": F.max("updated_at").over(preceding_window),
            "is_latest": lead("run_id").over(market_history_window()).isNull(),
        }
    )
    seconds_behind = floor(seconds_between("updated_at", "newest_before")).cast(
        "bigint"
    )
    return with_running_max.filter("updated_at < newest_before").select(
        *("run_id", "market_id", "updated_at", "newest_before"),
        seconds_behind.alias("seconds_behind"),
        "is_latest",
    )


def build_state_periods(snapshots: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension with one row per period of unchanged market flags."""
    state = struct(*_STATE_COLUMNS)
    full_window = market_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = snapshots.select(
        "market_id",
        *RUN_ORDER,
        *_STATE_COLUMNS,
        row_number().over(market_history_window()).alias("place"),
        (count("*").over(full_window) + 1).alias("end"),
        state.eqNullSafe(lag(state).over(market_history_window())).alias("continues"),
    ).filter("NOT continues")
    return period_starts.select(
        "market_id",
        row_number().over(market_history_window()).alias("version"),
        *_STATE_COLUMNS,
        col("run_id").alias("from_run"),
        lead("run_id").over(market_history_window()).alias("to_run"),
        (
            coalesce(lead("place").over(market_history_window()), "end") - col("place")
        ).alias("snapshots"),
    )


def count_changes_by_run(snapshots: DataFrame) -> DataFrame:
    """Count the markets added, removed, changed and unchanged in each run since the previous run."""
    tracked_values = struct(
        "volume", "volume24hr", "liquidity", *_STATE_COLUMNS, *_PRICE_COLUMNS
    )
    transitions = snapshots.select(
        "run_id",
        lag("run_id").over(market_history_window()).alias("last_seen"),
        (tracked_values == lag(tracked_values).over(market_history_window())).alias(
            "is_same"
        ),
    )
    # Within a run, only the markets with the latest `last_seen` can have been in the previous run.
    run_stats = (
        transitions.groupBy("run_id", "last_seen")
        .agg(count("*").alias("markets"), count_if("is_same").alias("same"))
        .groupBy("run_id")
        .agg(
            F.sum("markets").alias("size"),
            F.max(struct("last_seen", "markets", "same")).alias("recent"),
        )
        .withColumn(
            "previous", lag(struct("run_id", "size")).over(Window.orderBy("run_id"))
        )
    )
    overlap = when(col("recent.last_seen") == col("previous.run_id"), col("recent"))
    retained_count = zero_if_null(overlap["markets"])
    unchanged_count = zero_if_null(overlap["same"])
    return run_stats.select(
        "run_id",
        col("previous.run_id").alias("previous_run"),
        (col("size") - retained_count).alias("appeared"),
        (zero_if_null("previous.size") - retained_count).alias("vanished"),
        (retained_count - unchanged_count).alias("changed"),
        unchanged_count.alias("unchanged"),
    )


def price_movers(snapshots: DataFrame, k: int = TOP_MOVERS_LIMIT) -> DataFrame:
    """Return the top `k` open markets per run by absolute price change.

    The change is measured from the last snapshot in which the market was open and had a trade price.
    """
    price = col("last_trade_price")
    previous_price = lag(price).over(market_history_window())
    price_changes = snapshots.filter(~col("closed") & (price > 0)).select(
        "run_id",
        "market_id",
        "event_id",
        lag("run_id").over(market_history_window()).alias("previous_run"),
        previous_price.alias("previous_price"),
        price.alias("price"),
        (price - previous_price).cast(PRICE).alias("price_change"),
    )
    order = [F.abs("price_change").desc(), "market_id"]
    top_movers = top_k_per_group(
        price_changes.filter("price_change != 0"), "run_id", order, k
    )
    return top_movers.select("run_id", "rank", *price_changes.columns[1:])


def get_snapshots_at_kickoff(
    snapshots: DataFrame, event_snapshots: DataFrame
) -> DataFrame:
    """Return each market's snapshot at its latest known kickoff, via an as-of join on `ingested_at`."""
    value_cols = ("run_id", "ingested_at", *_PRICE_COLUMNS, "volume")
    key_cols = ("market_id", "row_id", "event_id")
    history = stage(snapshots.select(*key_cols, "game_start_time", *value_cols))
    events = _get_latest_snapshots(
        event_snapshots.withColumn("fixture", event_time()), "event_id", "fixture"
    )
    kickoffs = lookup_join(
        _get_latest_snapshots(history, "market_id", "event_id", "game_start_time"),
        events.select("event_id", "fixture"),
        ["event_id"],
        spread_by="market_id",
    ).selectExpr(
        "market_id", "event_id", "coalesce(game_start_time, fixture) AS kickoff"
    )

    as_of_order = when(
        col("ingested_at") <= col("kickoff"), struct("ingested_at", *RUN_ORDER)
    )
    return (
        kickoffs.join(history.drop("event_id"), "market_id")
        .groupBy(*kickoffs.columns)
        .agg(max_by(struct(*value_cols), as_of_order).alias("chosen"))
        .select(*kickoffs.columns, "chosen.*")
    )
