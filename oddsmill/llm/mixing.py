"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only built-in functions.

Each source first contributes as many full epochs as fit within its target. To fill the remainder,
each document gets an exponentially distributed sampling key divided by its quality, and documents
are selected in key order until their cumulative size reaches the target. This is weighted sampling
without replacement (Efraimidis and Spirakis, 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from oddsmill.llm.crowds import number_hot_key_rows
from oddsmill.llm.documents import document_key, lookup_documents, text_or_empty
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.ranking import add_row_numbers, add_prefix_sums
from oddsmill.session import get_shuffle_partitions
from oddsmill.sources.scratch import stage

MIN_QUALITY = 1e-9
COPIES_PER_SALT = 1_000


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))


def prose_ratio() -> Column:
    """Return the fraction of letters and whitespace in `text`, a heuristic quality weight."""
    non_prose_chars = regexp_count(text_or_empty(), lit(r"[^\p{L}\s]"))
    return 1 - try_divide(non_prose_chars, length("text"))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` over the sorted sources, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    pattern_idx = (col("row_no") % len(pattern)).cast("int")
    return sources.select(
        "source", lit(list(map(float, pattern)))[pattern_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row go into the mix. `docs` must have a `source` column.

    A budget of `budget_fraction` times the corpus size is split between the sources according to
    `weights` (`source`, `weight`). Each target is capped at `max_epochs` times the source's size,
    and the excess is redistributed to the other sources by weight. `size` defaults to `word_count`
    and `quality` to `prose_ratio`; pass token counts and classifier scores if available.

    Returns one row per input row with `doc_id`, `source`, `key`, `size`, `quality`, `source_size`,
    `target`, `copies` and `taken`. Each source's total is within half a document of its target, and
    the selection depends only on the input rows and the seed.

    A null source is treated like any other. A source without a positive, finite weight contributes
    nothing, and multiple weights for one source are summed. Null and negative sizes count as 0.
    Rows without a positive, finite quality are sampled last. Duplicate rows all count and are
    adjacent in the sampling order, unless they form a hot key as defined by `number_hot_key_rows`,
    in which case each row is sampled independently.
    """
    if budget_fraction < 0 or not 0 < max_epochs < inf:
        raise ValueError(
            "budget_share must not be negative, and max_epochs positive and finite"
        )
    size = word_count() if size is None else size
    quality = prose_ratio() if quality is None else quality
    df = stage(
        docs.select(
            document_key("source"),
            _null_safe_source_key(),
            greatest(size.cast("long"), lit(0)).alias("size"),
            quality.cast("double").alias("quality"),
        )
    )
    targets = _compute_source_targets(df, weights, budget_fraction, max_epochs)

    numbered = number_hot_key_rows(df, "key", ["size", "quality"])
    df = numbered.withColumn("lot", xxhash64(lit(seed), "key", "row_no"))
    uniform = (shiftrightunsigned("lot", 12) + 0.5) / float(1 << 52)
    sort_key = -log(uniform) / greatest(_positive_or_null("quality"), lit(MIN_QUALITY))
    # For any quality distribution, the density of log(sort_key) is at most 1/e. Each bucket thus
    # holds less than one partition's share of even the largest source.
    cumulative = add_prefix_sums(
        df,
        {"ahead": "size"},
        _log_bucket(df, sort_key),
        [sort_key, "key", "size"],
        group=["origin"],
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    copies = epochs + (col("ahead") + col("size") / 2 < remainder).cast("long")
    return lookup_join(cumulative, targets, ["origin"], spread_by="lot").select(
        "key.doc_id",
        "origin.source",
        "key",
        "size",
        "quality",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row of `docs` according to its `plan_mix` plan.

    Rows with the same id, source and text are represented by one of them. Rows with more than
    `COPIES_PER_SALT` copies are salted so that replication is spread across tasks.
    """
    observation = Observation()
    totals = (
        plan.filter("copies > 0").groupBy("key").agg(F.sum("copies").alias("copies"))
    )
    copy_counts = stage(totals.observe(observation, F.max("copies").alias("most")))
    starts = sequence(lit(1), "copies", lit(COPIES_PER_SALT))
    selected = lookup_documents(docs, document_key("source"), copy_counts)
    salted = selected.withColumn("start", explode(starts))
    if (observation.get["most"] or 0) > COPIES_PER_SALT:
        salted = salted.repartition(
            get_shuffle_partitions(docs.sparkSession), "key", "start"
        )
    end = least("copies", col("start") + COPIES_PER_SALT - 1)
    return salted.select("row", explode(sequence("start", end))).select("row.*")


def _compute_source_targets(
    df: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `source_size` and `target` by water-filling.

    The target is the smaller of the source's cap and its weight times a common level. Sources
    saturate in order of cap / weight. Capping any prefix of that order and splitting the remaining
    budget gives a lower bound on the true level, which is the maximum of these bounds.
    """
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum(_positive_or_null("weight")).alias("weight")
    )
    sizes = df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = stage(
        sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    cap = col("source_size") * float(max_epochs)
    saturation_level = cap / col("weight")
    cumulative = add_prefix_sums(
        sources.filter("weight > 0"),
        {"caps_ahead": cap, "weight_ahead": "weight"},
        _log_bucket(sources, saturation_level),
        [saturation_level, "origin"],
    )
    remaining_budget = budget_fraction * (total_size or 0) - col("caps_ahead")
    remaining_weight = greatest((total_weight or 0) - col("weight_ahead"), "weight")
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    return sources.select(
        "origin", "source_size", least(cap, level * col("weight")).alias("target")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").alias("source")).alias("origin")


def _positive_or_null(col_name: str) -> Column:
    value = col(col_name).cast("double")
    return when((value > 0) & (value < inf), value)


def _log_bucket(df: DataFrame, value: Column) -> Column:
    return floor(log(value) * get_shuffle_partitions(df.sparkSession))
