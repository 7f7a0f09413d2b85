"""Volume forecasting and anomaly detection over per-run market snapshots."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    last,
    least,
    lit,
    percentile,
    percentile_approx,
    unix_seconds,
    when,
)

from oddsmill.functions.dates import SECONDS_PER_DAY
from oddsmill.functions.measures import log_odds, clamped_log1p
from oddsmill.gold.marts import event_time
from oddsmill.history.markets import market_history_window
from oddsmill.operators.joins import lookup_join
from oddsmill.sources.scratch import stage

PHASES = ("undated", "early", "match_eve", "match_day", "settled")

TEST_RUNS = 2
RIDGE_PENALTY = 1e-3
# ln(1 + the maximum amount that the silver schema can store)
MAX_LOG_VOLUME = 32.3

# Anomaly threshold, in robust standard deviations.
ANOMALY_THRESHOLD = 4.0
# Lookback, in snapshots, for a market's baseline volume and liquidity.
RECENT_SNAPSHOTS = 5
# Floor on the robust standard deviation (log units), for phases where most markets do not move.
MIN_SPREAD = 0.25
# The 10th and 90th percentiles of a normal distribution are this many standard deviations apart.
DECILE_RANGE = 2.563


def phase(kickoff: Column) -> Column:
    """Classify a snapshot by time to kickoff, the main driver of trading activity."""
    days_to_kickoff = (
        unix_seconds(kickoff) - unix_seconds("ingested_at")
    ) / SECONDS_PER_DAY
    return (
        when(days_to_kickoff.isNull(), "undated")
        .when(days_to_kickoff >= 2, "early")
        .when(days_to_kickoff >= 0, "match_eve")
        .when(days_to_kickoff >= -1, "match_day")
        .otherwise("settled")
    )


def _build_forecast_features() -> dict[str, Column]:
    """Build features from a market's previous snapshots and the current snapshot's timestamp."""
    preceding_window = market_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )

    def lag(value: Column) -> Column:
        return F.lag(value).over(market_history_window())

    log_daily_volume = clamped_log1p(col("volume24hr"))
    features = dict(
        last_daily=lag(log_daily_volume),
        mean_daily=avg(log_daily_volume).over(preceding_window),
        was_idle=lag(log_daily_volume) == 0,
        last_lifetime=lag(clamped_log1p(col("volume"))),
        last_liquidity=lag(clamped_log1p(col("liquidity"))),
        was_closed=lag(col("closed")),
    )
    for name in PHASES[1:]:
        in_phase = (phase(lag(event_time())) == name).cast("double")
        features |= {
            name: in_phase,
            f"{name}_lifetime": in_phase * features["last_lifetime"],
        }
    return {name: value.cast("double") for name, value in features.items()}


def forecast_volume(snapshots: DataFrame, test_runs: int = TEST_RUNS) -> DataFrame:
    """Forecast 24-hour volume for the latest runs with a model trained on the earlier runs.

    A ridge regression predicts the change in log volume. The normal equation solver needs only a
    single pass over the data. Without training data, the forecast falls back to the previous value.
    """
    features = _build_forecast_features()
    features_df = stage(
        snapshots.select(
            "run_id",
            "market_id",
            F.lag("volume24hr").over(market_history_window()).alias("previous"),
            col("volume24hr").alias("actual"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    run_counts = features_df.groupBy("run_id").agg(count("previous").alias("examples"))
    runs_desc = sorted(run_counts.collect(), reverse=True)
    is_test = col("run_id").isin([run.run_id for run in runs_desc[:test_runs]])
    examples = features_df.filter("previous IS NOT NULL")

    predicted = greatest(col("previous").cast("double"), lit(0.0))
    if any(run.examples for run in runs_desc[test_runs:]):
        log_change = clamped_log1p(col("actual")) - col("last_daily")
        train_df = examples.filter(~is_test).withColumn("label", log_change)
        model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                train_df
            )
        )
        terms = (
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        )
        log_volume = sum(terms, col("last_daily") + model.intercept)
        predicted = expm1(least(greatest(log_volume, lit(0.0)), lit(MAX_LOG_VOLUME)))
    return examples.filter(is_test).select(
        "run_id", "market_id", "previous", "actual", predicted.alias("predicted")
    )


def _compute_log_changes() -> dict[str, Column]:
    """Return each signal's log-scale change from its baseline, or null if there is no baseline.

    Volume and liquidity use their rolling median as the baseline, so the return to normal after a
    spike is not flagged as a second anomaly. After an inactive period the baseline is the last
    positive value, or 0 if there never was one. Price has no typical level, so it is compared with
    the last valid price regardless of age.

    Zero volume indicates a missing quote and is ignored, as is the price jump at settlement.
    Liquidity dropping to zero is scored as long as the market is open.
    """
    preceding_window = market_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    rolling_window = market_history_window().rowsBetween(-RECENT_SNAPSHOTS, -1)

    def change_from_baseline(amount: Column) -> Column:
        log_amount = when(amount > 0, clamped_log1p(amount))
        baseline = coalesce(
            percentile(log_amount, 0.5).over(rolling_window),
            last(log_amount, ignorenulls=True).over(preceding_window),
            when(count("*").over(preceding_window) > 0, 0.0),
        )
        return clamped_log1p(amount) - baseline

    volume = col("volume24hr")
    liquidity = col("liquidity")
    is_open = ~col("closed")
    had_liquidity = is_open & (F.lag(liquidity).over(market_history_window()) > 0)
    price = col("last_trade_price").cast("double")
    price_logit = when(is_open & (price > 0) & (price < 1), log_odds(price))
    return dict(
        volume=when(volume > 0, change_from_baseline(volume)),
        price=price_logit - last(price_logit, ignorenulls=True).over(preceding_window),
        liquidity=when(
            (liquidity > 0) | had_liquidity, change_from_baseline(liquidity)
        ),
    )


def score_anomalies(
    snapshots: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each snapshot for anomalous changes in volume, price and liquidity.

    Each signal gets a robust z-score, based on the median and interdecile range of all changes in
    the same match phase. `score` is the largest absolute z-score, and `signal` names the signal
    that produced it. A snapshot with no baseline scores 0.
    """
    signals = _compute_log_changes()
    id_cols = ("run_id", "market_id", "event_id")
    change_cols = (change.alias(name) for name, change in signals.items())
    changes = stage(
        snapshots.select(*id_cols, phase(event_time()).alias("phase"), *change_cols)
    )
    deciles = (
        percentile_approx(n, [0.1, 0.5, 0.9]).alias(f"usual_{n}") for n in signals
    )
    phase_stats = stage(changes.groupBy("phase").agg(*deciles))

    def robust_z_score(name: str) -> Column:
        p10, median, p90 = (col(f"usual_{name}")[i] for i in range(3))
        return (col(name) - median) / greatest(
            (p90 - p10) / DECILE_RANGE, lit(MIN_SPREAD)
        )

    z_scores = {name: coalesce(robust_z_score(name), lit(0.0)) for name in signals}
    score = greatest(*map(F.abs, z_scores.values()))
    top_signal = coalesce(
        *(when(F.abs(z) == score, name) for name, z in z_scores.items())
    )
    return lookup_join(changes, phase_stats, ["phase"], spread_by="market_id").select(
        *id_cols,
        "phase",
        *(z.alias(f"{name}_score") for name, z in z_scores.items()),
        score.alias("score"),
        when(score > 0, top_signal).alias("signal"),
        (score >= threshold).alias("is_anomaly"),
    )
