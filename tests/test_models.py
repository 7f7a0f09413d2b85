"""Test estimates and ML models against exact results and holdout data."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr, timestamp_seconds

from oddsmill import catalog, tables
from oddsmill.models import events, opening_prices, trading
from oddsmill.monitoring import sizes
from oddsmill.silver.payloads import MARKETS, snapshots
from tests.support import (
    index_by_key,
    create_table_df,
    read_input_tables,
    collect_rows,
    run_sql,
    utc,
)

QUERIES = catalog.queries()


def history(spark, states):
    """Build market snapshots from a `{(day, market_id): payload_fields}` mapping."""
    rows = [
        dict(
            row_id=row_id,
            run_id=f"2026-03-{day:02}T06:00:00Z",
            market_id=market_id,
            event_id="1",
            ingested_at=utc(2026, 3, day, 6),
            raw_payload=json.dumps(dict(fields, id=market_id, _event_id="1")),
        )
        for row_id, ((day, market_id), fields) in enumerate(states.items())
    ]
    return snapshots(MARKETS, create_table_df(spark, tables.RAW_MARKETS, rows))


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_team_strengths_match_ridge_regression(spark, request, folder):
    folder = request.getfixturevalue(folder)
    data = read_input_tables(folder)
    prices_by_event = defaultdict(dict)
    for market in sorted(
        data[tables.SILVER_MARKETS], key=lambda row: row["condition_id"]
    ):
        first_price = (market["outcome_prices"] or ["x"])[0]
        if (
            (market["question"] or "").endswith(" to win")
            and first_price != "x"
            and 0 < float(first_price) < 1
        ):
            prices_by_event[market["event_id"]].setdefault(
                market["question"][:-7], float(first_price)
            )
    team_prices = (
        prices_by_event[event["event_id"]] for event in data[tables.SILVER_EVENTS]
    )
    matches = [list(prices.items()) for prices in team_prices if len(prices) == 2]
    teams = sorted({team for match in matches for team, _ in match})
    design = np.array(
        [[(t == a) - (t == b) for t in teams] for (a, _), (b, _) in matches]
    )
    log_odds = [math.log(pa / pb) for (_, pa), (_, pb) in matches]
    ratings = np.linalg.solve(
        design.T @ design + np.eye(len(teams)), design.T @ log_odds
    )

    actual = index_by_key(QUERIES["team_strength_ratings"](spark, folder), "team")
    assert sorted(actual) == teams
    assert [actual[team]["strength"] for team in teams] == pytest.approx(
        np.exp(ratings), rel=1e-8
    )
    assert [actual[team]["matches"] for team in teams] == list(
        np.abs(design).sum(axis=0)
    )


def compute_holdout_mse(rows):
    holdout_rows = [
        row for row in rows if row["label"] is not None and not row["is_train"]
    ]
    assert len(holdout_rows) >= 300
    return [
        np.mean([(row[column] - row["label"]) ** 2 for row in holdout_rows])
        for column in ("probability", "opening_price")
    ]


def test_calibration_error_is_within_tolerance_of_baseline_on_sample(spark, sample_dir):
    rows = collect_rows(QUERIES["outcome_probability_model"](spark, sample_dir))
    model_mse, baseline_mse = compute_holdout_mse(rows)
    assert model_mse <= 1.1 * baseline_mse and all(
        0 <= row["probability"] <= 1 for row in rows
    )


def test_calibration_outperforms_biased_prices_without_label_leakage(spark):
    rng, markets = random.Random(5), []
    for i in range(6_000):
        price = rng.uniform(0.05, 0.95)
        won = rng.random() < price**2 / (price**2 + (1 - price) ** 2)
        markets.append(
            dict(
                condition_id=str(i),
                outcome_prices=[str(price)],
                closed=True,
                last_trade_price=Decimal("0.99" if won else "0.01"),
                created_at=utc(2026, 2, 11 + i % 2),
            )
        )

    def score_markets(rows):
        result_df = opening_prices.calibrate_probabilities(
            create_table_df(spark, tables.SILVER_MARKETS, rows)
        )
        return [
            row for _, row in sorted(index_by_key(result_df, "condition_id").items())
        ]

    rows = score_markets(markets)
    model_mse, price = compute_holdout_mse(rows)
    assert model_mse < 0.97 * price
    unsettled = score_markets(
        dict(row, closed=row["created_at"].day == 11) for row in markets
    )
    assert [r["probability"] for r in unsettled] == pytest.approx(
        [r["probability"] for r in rows]
    )


@pytest.mark.parametrize("prices", [("0.5", "0.5"), ("1e-300", "0.99999999999")])
def test_calibration_handles_constant_and_extreme_prices(spark, prices):
    markets = [
        dict(
            condition_id=str(i),
            outcome_prices=[prices[i % 2]],
            closed=True,
            last_trade_price=Decimal("0.999" if i % 2 else "0.001"),
            created_at=utc(2026, 1, 1),
        )
        for i in range(10)
    ]
    for row in collect_rows(
        opening_prices.calibrate_probabilities(
            create_table_df(spark, tables.SILVER_MARKETS, markets)
        )
    ):
        assert row["probability"] == pytest.approx(row["opening_price"], abs=0.01)


def test_calibration_falls_back_to_price_for_single_class_and_drops_invalid_prices(
    spark,
):
    prices = [["0.25"], [" 5e-1 "], ["1"], ["0"], ["NaN"], [None, "0.5"], [], None]
    settled = dict(closed=True, created_at=utc(2026, 1, 1))
    markets = [
        dict(
            settled,
            condition_id=str(n),
            outcome_prices=price,
            last_trade_price=Decimal(n == 0),
        )
        for n, price in enumerate(prices)
    ]
    result_df = opening_prices.calibrate_probabilities(
        create_table_df(spark, tables.SILVER_MARKETS, markets)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("0", 0.25, 1, True, 0.25),
        ("1", 0.5, None, False, 0.5),
    ]


def test_forecast_outperforms_naive_baseline_on_latest_runs(spark, sample_dir):
    snapshot_rows = sorted(
        run_sql("market_snapshots", read_input_tables(sample_dir)),
        key=lambda s: s["run_id"],
    )
    test_runs = sorted({row["run_id"] for row in snapshot_rows})[-2:]
    last_volume = {}
    expected = {}
    for row in snapshot_rows:
        if row["run_id"] in test_runs and row["market_id"] in last_volume:
            expected[row["run_id"], row["market_id"]] = (
                last_volume[row["market_id"]],
                row["volume24hr"],
            )
        last_volume[row["market_id"]] = row["volume24hr"]

    forecasts = index_by_key(
        QUERIES["volume24hr_forecast"](spark, sample_dir), "run_id", "market_id"
    )
    assert {
        key: (row["previous"], row["actual"]) for key, row in forecasts.items()
    } == expected
    predicted, previous, actual = (
        np.log1p([max(float(row[column]), 0) for row in forecasts.values()])
        for column in ("predicted", "previous", "actual")
    )
    assert np.linalg.norm(predicted - actual) < 0.7 * np.linalg.norm(previous - actual)


def test_forecast_has_no_target_leakage(spark):
    rng = random.Random(6)
    states = {
        (day, str(market)): dict(
            volume24hr=rng.choice([-3, 0, 10, 500]), volume=100 * day
        )
        for day in range(1, 7)
        for market in range(20)
    }
    altered = {key: dict(volume24hr=1e9, closed=True) for key in states if key[0] == 6}

    def forecast(states):
        forecasts = index_by_key(
            trading.forecast_volume(history(spark, states)), "run_id", "market_id"
        )
        return {key: row["predicted"] for key, row in forecasts.items()}

    baseline = forecast(states)
    assert len(baseline) == 40 and all(
        0 <= value < math.inf for value in baseline.values()
    )
    assert forecast(states | altered) == pytest.approx(baseline, rel=1e-4)

    untrainable_states = {
        (1, "1"): dict(volume24hr=-3),
        (2, "1"): dict(volume24hr=8),
        (3, "1"): {},
    }
    assert sorted(forecast(untrainable_states).values()) == [0, 8]
    constant_states = {(day, "1"): dict(volume24hr=8) for day in range(1, 5)}
    assert list(forecast(constant_states).values()) == pytest.approx([8, 8])


def test_flags_injected_anomalies(spark):
    rng = random.Random(7)
    states = {
        (day, str(market)): dict(
            volume24hr=50 * (market + 1) * rng.uniform(0.6, 1.6),
            liquidity=1000 * rng.uniform(0.8, 1.2),
            lastTradePrice=rng.uniform(0.45, 0.55),
        )
        for day in range(1, 9)
        for market in range(40)
    }
    states[5, "1"]["volume24hr"] *= 200
    states[8, "2"]["lastTradePrice"] = 0.97
    states[8, "3"]["liquidity"] /= 100
    states[8, "4"] |= dict(closed=True, lastTradePrice=0.999, liquidity=0)
    states[5, "5"]["volume24hr"] = 0
    states[5, "6"]["volume24hr"] = "not a number"
    for day in range(1, 9):
        states[day, "7"]["volume24hr"] = 5_000_000 * (day == 8)
        states[day, "8"]["liquidity"] *= day < 6
        states[day, "9"]["lastTradePrice"] = {1: 0.5, 8: 0.97}.get(day, 0)

    rows = collect_rows(trading.score_anomalies(history(spark, states)))
    flagged = sorted(
        (row["market_id"], row["signal"]) for row in rows if row["is_anomaly"]
    )
    assert flagged[:3] == [("1", "volume"), ("2", "price"), ("3", "liquidity")]
    assert flagged[3:] == [("7", "volume"), ("8", "liquidity"), ("9", "price")]
    assert len(rows) == len(states) - 1 and all(
        0 <= row["score"] < math.inf for row in rows
    )


def test_segments_are_compact_and_converged(spark, sample_dir):
    actual = index_by_key(
        QUERIES["event_trading_segments"](spark, sample_dir), "event_id"
    )
    summary = run_sql("event_summary", read_input_tables(sample_dir))
    events_with_markets = [row for row in summary if row["market_count"]]
    feature_cols = ("market_count", "total_volume", "total_volume24hr", "avg_liquidity")
    features = np.log1p(
        [
            [max(float(row[name]), 0) for name in feature_cols]
            for row in events_with_markets
        ]
    )
    actual_values = np.array(
        [list(actual[row["event_id"]].values())[1:] for row in events_with_markets]
    )
    assert len(actual) == len(events_with_markets) and actual_values[
        :, :4
    ] == pytest.approx(features)

    features, labels = features / features.std(axis=0), actual_values[:, 4].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * len(
        features
    ) * features.var(axis=0).sum()


@pytest.mark.parametrize("volumes", [[None, -1, 0], [0, 0, 9]])
def test_events_with_identical_features_share_a_segment(spark, volumes):
    rows = [
        dict(event_id=str(n), volume=v and Decimal(v)) for n, v in enumerate(volumes)
    ]
    result_df = events.segments(
        create_table_df(
            spark, tables.SILVER_EVENTS, [*rows, dict(event_id="no markets")]
        ),
        create_table_df(spark, tables.SILVER_MARKETS, rows),
    )
    first, second, third = (
        row["segment"] for _, row in sorted(index_by_key(result_df, "event_id").items())
    )
    assert first == second and (second == third) == (volumes[2] == 0)


def test_series_suggestions_are_accurate_on_holdout_events(spark, sample_dir):
    data = read_input_tables(sample_dir)
    series_by_event = {
        row["event_id"]: row["series_id"] for row in run_sql("primary_links", data)
    }
    events_by_id = index_by_key(data[tables.SILVER_EVENTS], "event_id")
    train_ids = {
        key
        for key, row in events_by_id.items()
        if key in series_by_event and row["created_at"] < utc(2026, 2, 22)
    }
    class_counts = Counter(series_by_event[key] for key in train_ids)

    actual = index_by_key(QUERIES["series_suggestion"](spark, sample_dir), "event_id")
    assert actual.keys() == events_by_id.keys() - train_ids
    assert all(
        row["known_series"] == series_by_event.get(key) for key, row in actual.items()
    )
    eval_rows = [
        r
        for k, r in actual.items()
        if events_by_id[k]["title"] and class_counts[r["known_series"]] >= 10
    ]
    assert (
        np.mean([row["suggested_series"] == row["known_series"] for row in eval_rows])
        >= 0.7
    )


def test_series_suggestions_normalize_titles_and_are_null_for_unseen_teams(spark):
    train_labels = {"A v B": "league", "A v C": "league", "C v D": "cup"}
    test_labels = {
        " b V  a\t": "league",
        "D v X": "cup",
        "X v Y": None,
        "": None,
        None: None,
    }
    rows = [
        dict(event_id=title, title=title, created_at=utc(2026, 1, 1))
        for title in train_labels
    ]
    rows += [dict(event_id=repr(title), title=title) for title in test_labels]
    links = [
        dict(event_id=k, series_id=series, is_primary=True)
        for k, series in train_labels.items()
    ]
    links.append(
        dict(event_id=repr("X v Y"), series_id="unseen in training", is_primary=True)
    )
    result_df = events.suggested_series(
        create_table_df(spark, tables.SILVER_EVENTS, rows),
        create_table_df(spark, tables.SILVER_EVENT_SERIES, links),
    )
    suggested = {
        key: row["suggested_series"]
        for key, row in index_by_key(result_df, "event_id").items()
    }
    assert suggested == {repr(title): series for title, series in test_labels.items()}


def test_daily_and_cumulative_distinct_estimates_are_within_tolerance(spark):
    df = spark.range(300_000).select(
        timestamp_seconds(expr("id div 100000 * 86400 + 86399")).alias("ingested_at"),
        expr("string(id - id div 100000 * 50000)").alias("market_id"),
        expr("repeat('x', int(id % 3))").alias("event_id"),
    )
    days = [
        row
        for _, row in sorted(
            index_by_key(sizes.estimate_distinct_by_day(df), "ingest_date").items()
        )
    ]
    assert [(day["ingest_date"].day, day["row_count"]) for day in days] == [
        (day, 100_000) for day in (1, 2, 3)
    ]
    assert [day["markets"] for day in days] == pytest.approx([100_000] * 3, rel=0.02)
    assert [day["markets_to_date"] for day in days] == pytest.approx(
        [1e5, 1.5e5, 2e5], rel=0.02
    )
    assert {(day["events"], day["events_to_date"]) for day in days} == {(3, 3)}


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark):
    amounts_df = spark.range(40_000).selectExpr(
        "id AS row_id",
        "if(id = 0, 'single', 'many') AS run_id",
        f"CAST(if(id % 3 = 0, 0, id - 500) AS {tables.MONEY}) AS volume24hr",
        f"CAST(99999999999999.999999 - id * 1000.000001 AS {tables.MONEY}) AS volume",
        f"CAST(pmod(hash(id), 1000) / 7 AS {tables.MONEY}) AS liquidity",
    )
    rows = collect_rows(amounts_df)
    actual = index_by_key(
        sizes.estimate_quantiles_by_run(amounts_df), "run_id", "measure"
    )
    assert len(actual) == 6
    for (run_id, measure), row in actual.items():
        values = sorted(r[measure] for r in rows if r["run_id"] == run_id)
        size = len(values)
        assert row["value_count"] == size
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        for name, quantile in sizes.QUANTILES.items():
            allowed_values = values[
                max(int((quantile - 0.005) * size), 0) : int((quantile + 0.005) * size)
                + 1
            ]
            assert row[name] in allowed_values
