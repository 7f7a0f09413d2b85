"""Track silver and gold table sizes after each run without rebuilding the tables per run.

Each row contributes a delta of 1 to its table in the run where it first appears, and each market
contributes its volume change in every run. Running totals of these deltas give the sizes, with one
row per run and table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, lag, lit, row_number, when

from oddsmill.functions.measures import zero_if_null
from oddsmill.operators.grouping import merge_first_and_last, sum_by_key
from oddsmill.operators.rows import union_all
from oddsmill.silver.build import EVENTS, MARKETS, TARGETS, UpsertTarget
from oddsmill.silver.payloads import TypedFrames
from oddsmill.sources.warehouse import Transaction, Version
from oddsmill.tables import GROWTH_HISTORY

# Sentinel run id for existing rows; the empty string sorts before every real run id.
_BASELINE_RUN_EXPR = "'' AS run_id"
_MARKET_MART = "gold.market_enriched"
_EVENT_MART = "gold.event_summary"


def record(draft: Transaction, typed: TypedFrames) -> None:
    """Write `growth_history` for the runs in `typed`. Call before applying them to silver."""
    labels = [
        *(f"silver.{target.label}" for target in TARGETS),
        _MARKET_MART,
        _EVENT_MART,
    ]
    runs = union_all(df.select("run_id") for df in typed.values()).distinct()
    first_seen = {
        target: _get_first_seen_runs(draft, target, typed) for target in TARGETS
    }

    deltas = [runs.withColumn("tbl", explode(lit(labels)))]
    for label, df in [
        *zip(labels, first_seen.values()),
        (_EVENT_MART, first_seen[EVENTS]),
    ]:
        deltas.append(df.selectExpr("run_id", f"'{label}' AS tbl", "1 AS growth"))
    deltas.append(
        _compute_market_deltas(draft, typed)
        .join(first_seen[EVENTS].withColumnRenamed("run_id", "event_run"), "event_id")
        .selectExpr(
            "greatest(run_id, event_run) AS run_id",
            f"stack(2, '{_MARKET_MART}', markets, '{_EVENT_MART}', 0L) AS (tbl, growth)",
            "volume",
        )
    )

    cumulative_window = Window.partitionBy("tbl").orderBy("run_id")
    running_totals = dict(
        row_count=F.sum("growth").over(cumulative_window),
        volume24hr=when(
            col("tbl").startswith("gold."), F.sum("volume").over(cumulative_window)
        ),
    )
    history = sum_by_key(deltas, GROWTH_HISTORY.key).withColumns(running_totals)
    draft.patch(GROWTH_HISTORY, history.filter("run_id != ''"))


def _get_first_seen_runs(
    baseline: Version, target: UpsertTarget, typed: TypedFrames
) -> DataFrame:
    """Return each silver key with its first run id, or the sentinel if it already exists."""
    key_cols = list(target.table.key)
    history = target.history(typed[target.entity])
    first_seen = history.groupBy(key_cols).agg(F.min("source.run_id").alias("run_id"))
    new_keys = first_seen.join(
        baseline.read(target.table, keys=history.select(key_cols)),
        key_cols,
        "left_anti",
    )
    return new_keys.union(
        baseline.read(target.table).selectExpr(*key_cols, _BASELINE_RUN_EXPR)
    )


def _compute_market_deltas(baseline: Version, typed: TypedFrames) -> DataFrame:
    """Compute the number of new `markets` and the change in 24-hour `volume` per event and run."""
    history = MARKETS.history(typed[MARKETS.entity])
    columns = ("condition_id", "event_id", "volume24hr")
    versions = history.select(*columns, "source.run_id", "source")
    run_states = merge_first_and_last(
        versions, ["condition_id", "run_id"], ["source"], from_last=["volume24hr"]
    )
    affected_markets = baseline.read(MARKETS.table, keys=history.select("condition_id"))

    market_window = Window.partitionBy("condition_id").orderBy("run_id")
    volume = zero_if_null("volume24hr")
    deltas = union_all(
        [run_states, affected_markets.selectExpr(*columns, _BASELINE_RUN_EXPR)]
    ).select(
        "run_id",
        first("event_id").over(market_window).alias("event_id"),
        (row_number().over(market_window) == 1).cast("int").alias("markets"),
        (volume - zero_if_null(lag(volume).over(market_window))).alias("volume"),
    )
    existing_markets = baseline.read(MARKETS.table)
    baseline_rows = existing_markets.selectExpr(
        _BASELINE_RUN_EXPR, "event_id", "1 AS markets", "volume24hr AS volume"
    )
    return sum_by_key(
        [deltas.filter("run_id != ''"), baseline_rows], ["event_id", "run_id"]
    )
