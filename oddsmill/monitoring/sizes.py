"""Row counts, distinct counts and distributions for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from oddsmill import tables
from oddsmill.functions.dates import utc_date
from oddsmill.functions.measures import total
from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.rows import union_all
from oddsmill.sources.folders import TableReader
from oddsmill.sources.scratch import stage

# 2^16 registers give a standard error of 0.4%.
HLL_PRECISION_BITS = 16
# Bounds the quantile rank error to 1/2000 of the row count.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MEASURES = ("volume24hr", "volume", "liquidity")
HEAVY_HITTER_SHARE = 0.01


def count_rows_by_layer(read_table: TableReader) -> DataFrame:
    """Count event and market rows in bronze, silver and the gold marts derived from silver."""
    bronze_counts = [
        read_table(table).selectExpr(
            f"'bronze.{table.name}' AS tbl", "count(*) AS row_count"
        )
        for table in (tables.RAW_EVENTS, tables.RAW_MARKETS)
    ]
    event_counts = sum_by_key(
        [
            read_table(tables.SILVER_EVENTS).selectExpr("event_id", "1 AS events"),
            read_table(tables.SILVER_MARKETS).selectExpr("event_id", "1 AS markets"),
        ],
        ["event_id"],
    )
    count_exprs = {
        "silver.events": total("events"),
        "silver.markets": total("markets"),
        "gold.market_enriched": total(col("events") * col("markets")),
        "gold.event_summary": total("events"),
    }
    count_map = map_from_arrays(
        lit(list(count_exprs)), array(*count_exprs.values())
    ).alias("counts")
    silver_gold_counts = event_counts.agg(count_map).selectExpr(
        "explode(counts) AS (tbl, row_count)"
    )
    return union_all([*bronze_counts, silver_gold_counts])


def estimate_distinct_by_day(raw_markets: DataFrame) -> DataFrame:
    """Estimate distinct markets and events per day and cumulatively.

    Each day is aggregated into HyperLogLog sketches. Cumulative counts merge the daily sketches
    instead of rescanning the history.
    """
    id_cols = {"markets": "market_id", "events": "event_id"}
    # Hash the ids first because HLL sketches ignore empty strings.
    sketches = [
        hll_sketch_agg(xxhash64(c), HLL_PRECISION_BITS).alias(n)
        for n, c in id_cols.items()
    ]
    daily_sketches = raw_markets.groupBy(
        utc_date("ingested_at").alias("ingest_date")
    ).agg(count("*").alias("row_count"), *sketches)
    cumulative_window = Window.orderBy("ingest_date")
    cumulative_sketches = {
        f"{name}_to_date": hll_union_agg(name).over(cumulative_window)
        for name in id_cols
    }
    return daily_sketches.select(
        "ingest_date",
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in id_cols),
        *(
            hll_sketch_estimate(sketch).alias(name)
            for name, sketch in cumulative_sketches.items()
        ),
    )


def estimate_quantiles_by_run(snapshots: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of volumes and liquidity per run.

    The quantile sketch uses doubles, which are less precise than the decimal amounts. A second
    pass therefore maps each estimate back to an original decimal value.
    """
    key_cols = ["run_id", "measure"]
    amounts = stage(snapshots.select("row_id", "run_id", *MEASURES))
    unpivoted = amounts.unpivot(
        ["row_id", "run_id"], list(MEASURES), "measure", "value"
    )
    value = col("value")
    double_value = col("value").cast("double")
    estimates = percentile_approx(
        double_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates_df = stage(unpivoted.groupBy(key_cols).agg(estimates.alias("estimates")))
    decimal_quantiles = [
        F.min(when(double_value == col("estimates")[i], value)).alias(name)
        for i, name in enumerate(QUANTILES)
    ]
    return (
        lookup_join(unpivoted, estimates_df, key_cols, spread_by="row_id")
        .groupBy(key_cols)
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            *decimal_quantiles,
            F.max(value).alias("max_value"),
        )
    )


def find_heavy_hitter_events(
    raw_markets: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return events that account for at least `min_share` of all market rows.

    Partial aggregation before the shuffle makes exact counts cheap enough to use.
    """
    event_counts = raw_markets.groupBy("event_id").agg(
        count("*").alias("estimated_rows")
    )
    with_total = event_counts.withColumn(
        "total_rows", raw_markets.agg(count("*")).scalar()
    )
    return with_total.filter(col("estimated_rows") / col("total_rows") >= min_share)
