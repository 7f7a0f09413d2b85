"""Even shards that keep linked documents together, in built-in functions alone.

This is balanced label propagation (Ugander and Backstrom, 2013). Linked documents start evenly
spread. In each step they ask for the shard that holds most of their neighbours, and each pair of
shards admits the best requests up to a quota. Documents without links come last and level the
shards out.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from oddsmill.functions.json_text import bind_once
from oddsmill.llm.crowds import number_hot_key_rows
from oddsmill.llm.documents import pack_row, text_or_empty
from oddsmill.operators.joins import MIN_ROWS_PER_SALT_BUCKET, lookup_join, salted_join
from oddsmill.operators.ranking import hash_range_bucket, add_prefix_sums
from oddsmill.session import get_shuffle_partitions
from oddsmill.sources.scratch import ScratchSpace, stage


def stored_bytes() -> Column:
    """The UTF-8 bytes of `text`, and one for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def passage_minhash(width: int) -> Column:
    """The least hash among the runs of `width` words in `text`; a shorter text is one run.

    This is a MinHash: two texts agree in it as often as a run of either is a run of both. Case and
    spacing play no part, and equal texts always agree.
    """

    def least(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))
        return array_min(
            transform(starts, lambda at: xxhash64(F.slice(words, at, width)))
        )

    words = regexp_extract_all(lower(text_or_empty()), lit(r"\S+"), 0)
    return bind_once(transform(words, lambda word: xxhash64(word)), least)


def build_links_by_key(docs: DataFrame, shared: Column) -> DataFrame:
    """Links `a`, `b` from each document to the first with the same `shared` value.

    A group of n documents has n - 1 links. Null values and null ids link with nothing.
    """
    named = docs.select(col("doc_id").alias("a"), shared.alias("shared"))
    rows = stage(named.withColumn("serial", monotonically_increasing_id())).dropna()
    groups = rows.groupBy("shared").agg(
        F.min("a").alias("b"), F.count("*").alias("count")
    )
    firsts = groups.filter("count > 1").drop("count")
    joined = salted_join(
        rows, firsts, ["shared"], spread_by="serial", how="inner", sizes=groups
    )
    return joined.filter("a != b").select("a", "b")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 8,
    size: Column | None = None,
    max_steps: int = 10,
    slack: float = 0.005,
) -> DataFrame:
    """Add `size`, `shard` and `slot`, cutting few of the undirected `links` (`a`, `b`) between ids.

    Shards are even in `size`, by default `stored_bytes`: to keep links whole, one may exceed the
    mean by the share `slack`, give or take single documents. A group too large for that is split.
    Slots count from 0 without gaps in each shard, in a shuffled order that reruns repeat.

    Rows with one id share a shard and get a slot each, the smaller first. If they are a crowd, as
    `number_crowds` defines it, they are placed one by one and without links. Rows with a null id
    have no links either. Null and negative sizes are 0. Links that repeat, loop or name no document
    are ignored. A document stays where it is unless another shard has more of its neighbours.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be at least 1, and slack must not be negative")
    size = greatest((stored_bytes() if size is None else size).cast("long"), lit(0))
    rows = _with_node_ids(docs, size)
    with ScratchSpace(docs.sparkSession) as scratch:
        arcs, lanes = _build_salted_edges(links, scratch)
        merged = rows.groupBy("node").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        nodes, sums = scratch.stage_measured(
            merged.join(lanes, "node", "left"),
            linked=F.sum(when(isnotnull("lanes"), col("size"))),
            loose=F.sum(when(isnull("lanes"), col("size"))),
        )
        linked_size = sums["linked"] or 0
        loose_size = sums["loose"] or 0
        capacity = (1 + slack) * (linked_size + loose_size) / shards

        placed = scratch.stage(
            _assign_balanced_shards(
                nodes.filter("lanes IS NOT NULL"), linked_size, [0] * shards
            )
        )
        placed = _propagate_labels(placed, arcs, shards, capacity, max_steps, scratch)
        filling = _assign_balanced_shards(
            nodes.filter("lanes IS NULL"), loose_size, _get_shard_loads(placed, shards)
        )
        everyone = scratch.stage(placed.unionByName(filling))

        draw = xxhash64(lit("slot"), "node")
        numbered = add_prefix_sums(
            everyone,
            {"first_slot": "rows"},
            hash_range_bucket(everyone, draw),
            [draw, "node"],
            ["shard"],
        )
        places = stage(numbered.select("node", "shard", "first_slot"))
    repeat_no = row_number().over(Window.partitionBy("node").orderBy("size")) - 1
    return rows.join(places, "node").select(
        "row.*", "size", "shard", (col("first_slot") + repeat_no).alias("slot")
    )


def write_shards(assigned: DataFrame, location: str) -> None:
    """Write a new Parquet folder per shard, whose files in name order hold the slots in order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(location)


def _with_node_ids(docs: DataFrame, size: Column) -> DataFrame:
    """Each `row` with its `size` and its `node`, whose rows move between the shards as one."""
    rows = docs.select(
        pack_row(docs, without=("size", "shard", "slot")),
        size.alias("size"),
        struct(col("doc_id").alias("doc_id")).alias("id"),
    )
    numbered = number_hot_key_rows(
        rows, "id", ["size", xxhash64(col("row").cast("string"))]
    )
    alone = when(isnotnull("row_no"), xxhash64(lit("crowd"), "row_no"))
    node = coalesce(alone, "id.doc_id", xxhash64("size"))
    return numbered.select("row", "size", node.alias("node"))


def _build_salted_edges(
    links: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Both directions of each link as `node`, `neighbour` and `lane`; and each node's `lanes`.

    The arcs into a hub are dealt into lanes here, once for all steps.
    """
    ends = links.select(col("a").cast("long"), col("b").cast("long")).filter("a != b")
    both_ways = ends.selectExpr(
        "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    )
    arcs, count = scratch.stage_counted(both_ways.distinct())
    share = max(
        count / get_shuffle_partitions(links.sparkSession), MIN_ROWS_PER_SALT_BUCKET
    )
    lanes = scratch.stage(
        arcs.groupBy("node").agg(ceil(F.count("*") / share).alias("lanes"))
    )
    # A hub has over a partition's share of the arcs, so there are fewer hubs than partitions.
    hubs = broadcast(lanes.filter("lanes > 1").toDF("neighbour", "lanes"))
    lane = pmod(xxhash64("node"), coalesce("lanes", lit(1))).alias("lane")
    return arcs.join(hubs, "neighbour", "left").select("node", "neighbour", lane), lanes


def _propagate_labels(
    placed: DataFrame,
    arcs: DataFrame,
    shards: int,
    capacity: float,
    max_steps: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Move nodes until none asks to, none is admitted, or the steps are used up."""
    arcs = scratch.stage(arcs)
    for step in range(max_steps):
        wishes, wishing = scratch.stage_counted(_propose_moves(placed, arcs, step))
        if not wishing:
            break
        room = [capacity - load for load in _get_shard_loads(placed, shards)]
        moves = _admit_moves(
            scratch.stage(_filter_conflicting_moves(wishes, arcs)), room, step
        )
        moved, counted = scratch.stage_measured(
            placed.join(moves, "node", "left"), moves=F.count("target")
        )
        placed = moved.withColumn("shard", coalesce("target", "shard")).drop("target")
        if not counted["moves"]:
            break
    return placed


def _count_neighbours(arcs: DataFrame, nodes: DataFrame, **facts: str) -> DataFrame:
    """Per `node`, the `count` of its neighbours among `nodes` by the given columns of theirs."""
    in_lanes = nodes.select(
        col("node").alias("neighbour"),
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        *(col(column).alias(name) for name, column in facts.items()),
    )
    return arcs.join(in_lanes, ["neighbour", "lane"]).groupBy("node", *facts).count()


def _propose_moves(placed: DataFrame, arcs: DataFrame, step: int) -> DataFrame:
    """The nodes that have `gain` more neighbours in a `target` shard than in their own."""
    pulls = _count_neighbours(arcs, placed, target="shard").join(placed, "node")
    strength = struct("count", xxhash64(lit(step), "node", "target"))
    at_home = F.sum(when(col("target") == col("shard"), col("count")).otherwise(0))
    best = pulls.groupBy("node", "size", "lanes", "shard").agg(
        max_by("target", strength).alias("target"),
        (F.max("count") - at_home).alias("gain"),
    )
    return best.filter("gain > 0")


def _filter_conflicting_moves(wishes: DataFrame, arcs: DataFrame) -> DataFrame:
    """The wishes that still pay once the neighbours with greater ids have had theirs.

    Without this, two linked documents would trade places for ever.
    """
    ahead = _count_neighbours(
        arcs.filter("neighbour > node"), wishes, leaves="shard", enters="target"
    )

    def worth(place: str) -> Column:
        return expr(
            f"CASE {place} WHEN target THEN count WHEN shard THEN -count ELSE 0 END"
        )

    revised = wishes.join(ahead, "node", "left").groupBy(
        "node", "size", "shard", "target"
    )
    gain = F.max("gain") + F.sum(worth("enters") - worth("leaves"))
    return revised.agg(gain.alias("gain")).filter("gain > 0")


def _admit_moves(wishes: DataFrame, room: Sequence[float], step: int) -> DataFrame:
    """The `node` and `target` of the best wishes that fit the quota from one shard to another.

    The quota is what the two can swap, plus a share of the target's room.
    """
    route = ["shard", "target"]
    pair = Window.partitionBy(F.least(*route), greatest(*route))
    swap = when(F.count("*").over(pair) == 2, F.min("asked").over(pair)).otherwise(0)
    share = try_divide("asked", F.sum("asked").over(Window.partitionBy("target")))
    quota = swap + coalesce(share, lit(0)) * lit(list(room))[col("target")]
    asked = wishes.groupBy(*route).agg(F.sum("size").alias("asked"))
    quotas = stage(asked.select(*route, quota.alias("quota")).hint("rebalance"))

    draw = xxhash64(lit(step), "node")
    band = struct(
        (-col("gain")).alias("rank"), hash_range_bucket(wishes, draw).alias("lot")
    )
    queued = add_prefix_sums(wishes, {"ahead": "size"}, band, [draw, "node"], route)
    admitted = lookup_join(queued, quotas, route, spread_by="node").filter(
        "ahead + size <= quota"
    )
    return admitted.select("node", "target")


def _get_shard_loads(placed: DataFrame, shards: int) -> list[int]:
    sums = dict(placed.groupBy("shard").sum("size").collect())
    return [sums.get(shard, 0) for shard in range(shards)]


def _assign_balanced_shards(
    nodes: DataFrame, total: int, loads: Sequence[int]
) -> DataFrame:
    """Give each of `nodes`, of size `total` in all, a `shard` so as to even out the `loads`."""
    level = min(
        (total + held) / count
        for count, held in enumerate(accumulate(sorted(loads)), 1)
    )
    starts = [0.0, *accumulate(max(level - load, 0.0) for load in loads[:-1])]
    draw = xxhash64(lit("shard"), "node")
    queued = add_prefix_sums(
        nodes, {"ahead": "size"}, hash_range_bucket(nodes, draw), [draw, "node"]
    )
    middle = col("ahead") + col("size") / 2
    shard = F.size(F.filter(lit(starts), lambda start: start <= middle)) - 1
    return queued.withColumn("shard", shard).drop("ahead")
