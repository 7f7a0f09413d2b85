"""Opening price models. Silver never updates `outcome_prices`, so it keeps the first-seen value."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    left,
    length,
    lit,
    min_by,
    struct,
)

from oddsmill.functions import casts
from oddsmill.functions.measures import log_odds
from oddsmill.operators import laplacian
from oddsmill.sources.scratch import stage

WIN_SUFFIX = " to win"

TRAIN_BEFORE = datetime(2026, 2, 12, tzinfo=timezone.utc)
# A closed market counts as settled if its last trade price is within this tolerance of 0 or 1.
SETTLEMENT_TOLERANCE = "0.01"
# Strength of the prior that prices are already calibrated, as a number of training markets.
PRIOR_MARKETS = 25


def filter_priced_markets(markets: DataFrame) -> DataFrame:
    """Add the first outcome's `opening_price`, keeping markets priced strictly between 0 and 1."""
    price = casts.number(get("outcome_prices", 0), "double")
    return markets.withColumn("opening_price", price).filter((price > 0) & (price < 1))


def matches(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Return a row per two-team event: teams `a` and `b`, and `edge`, a's log price minus b's."""
    question = col("question")
    team_price = struct("team", "price")
    return (
        filter_priced_markets(markets.filter(question.endswith(WIN_SUFFIX)))
        .groupBy(
            "event_id", left(question, length(question) - len(WIN_SUFFIX)).alias("team")
        )
        .agg(min_by("opening_price", "condition_id").alias("price"))
        .groupBy("event_id")
        .agg(
            count("*").alias("teams"),
            F.min(team_price).alias("one"),
            F.max(team_price).alias("other"),
        )
        .filter("teams = 2")
        .join(events, "event_id", "left_semi")
        .selectExpr(
            "one.team AS a",
            "other.team AS b",
            "ln(one.price) - ln(other.price) AS edge",
        )
    )


def estimate_team_strengths(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate each team's strength, adjusted for the strength of its opponents.

    Ratings are fitted by ridge regression of each match's `edge` on the difference between its
    teams' ratings, and strength is exp(rating). Rematches aggregate into one weighted graph edge.
    """
    pairs = stage(
        matches(events, markets)
        .groupBy("a", "b")
        .agg(count("*").alias("weight"), F.sum("edge").alias("edge"))
    )
    teams = (
        pairs.selectExpr("stack(2, a, edge, b, -edge) AS (node, lead)", "weight")
        .groupBy("node")
        .agg(F.sum("lead").alias("load"), F.sum("weight").alias("degree"))
    )
    ratings = teams.join(laplacian.solve(pairs, teams), "node")
    return ratings.selectExpr("node AS team", "degree AS matches", "exp(x) AS strength")


def calibrate_probabilities(
    markets: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Estimate a calibrated probability for each market, training on settled markets.

    Traders overpay for long shots (favourite-longshot bias), which pulls prices towards 0.5. A
    logistic regression on markets created before `train_before` learns a correction to the price's
    log-odds. The correction is regularised towards zero, so a small training set cannot perform
    much worse than the raw price.
    """
    label = expr(
        f"CASE WHEN closed AND last_trade_price >= 1 - {SETTLEMENT_TOLERANCE} THEN 1"
        f" WHEN closed AND last_trade_price > 0 AND last_trade_price <= {SETTLEMENT_TOLERANCE} THEN 0 END"
    )
    is_train = (label.isNotNull() & (col("created_at") < lit(train_before))).eqNullSafe(
        True
    )
    priced_markets = filter_priced_markets(markets).select(
        "condition_id",
        "opening_price",
        label.alias("label"),
        is_train.alias("is_train"),
    )
    price = col("opening_price")
    training = stage(
        priced_markets.filter("is_train").select(
            "label", log_odds(price).alias("log_odds")
        )
    )
    num_train, num_positive = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positive in (0, num_train):
        return priced_markets.withColumn("probability", price)

    model = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="log_odds",
        regParam=PRIOR_MARKETS / num_train,
        tol=1e-4,
    ).fit(
        VectorAssembler(inputCols=["log_odds"], outputCol="features").transform(
            training
        )
    )
    calibrated_log_odds = (
        log_odds(price) * (1 + float(model.coefficients[0])) + model.intercept
    )
    return priced_markets.withColumn("probability", 1 / (1 + exp(-calibrated_log_odds)))
