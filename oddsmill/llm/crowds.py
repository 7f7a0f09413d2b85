"""Mitigate data skew by numbering the rows of hot keys, which have too many rows for one task.

Ids are normally unique, but a broken export can give a third of a corpus the same id, or a null
one. Hashing cannot distribute fully identical rows across partitions, so they are numbered instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, monotonically_increasing_id

from oddsmill.operators.ranking import Order, add_row_numbers
from oddsmill.sources.scratch import ScratchSpace, stage

# A key is hot if its row count exceeds both `MIN_HOT_KEY_ROWS` and total rows / `MAX_HOT_KEYS`.
MIN_HOT_KEY_ROWS = 100
MAX_HOT_KEYS = 100_000


def number_hot_key_rows(df: DataFrame, key: str, order_by: Order) -> DataFrame:
    """Add `row_no`, which is unique for each row of a hot `key` and null for all other rows.

    The key must not be null. Rows are numbered by key and then `order_by`, so the result is
    deterministic except for ties. There are fewer than `MAX_HOT_KEYS` hot keys, which bounds the
    broadcast size. For all other rows, only the key is shuffled.
    """
    observation = Observation()
    key_counts_df = df.groupBy(key).count()
    observed_df = key_counts_df.observe(
        observation, F.sum("count").alias("rows"), F.max("count").alias("most")
    )
    frequent_keys_df = stage(observed_df.filter(col("count") > MIN_HOT_KEY_ROWS))
    threshold = max((observation.get["rows"] or 0) / MAX_HOT_KEYS, MIN_HOT_KEY_ROWS)
    if (observation.get["most"] or 0) <= threshold:
        return df.withColumn("row_no", lit(None).cast("long"))

    hot_keys_df = broadcast(frequent_keys_df.filter(col("count") > threshold))
    with ScratchSpace(df.sparkSession) as scratch:
        hot_rows_df = df.join(hot_keys_df, key, "left_semi")
        staged_df = scratch.stage(
            hot_rows_df.withColumn("_tie", monotonically_increasing_id())
        )
        numbered_df = add_row_numbers(staged_df, [key, *order_by, "_tie"]).drop("_tie")
    return numbered_df.unionByName(
        df.join(hot_keys_df, key, "left_anti"), allowMissingColumns=True
    )
