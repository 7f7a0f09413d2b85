"""Near-duplicate vector detection using an inverted multi-index.

Exact duplicates are merged first. Each distinct vector is assigned to its nearest cell of the
product grid (its home cell, where it is `resident`) and probes as many neighbouring cells as the
target recall requires. A cell's resident and probing vectors are compared in one task by exact
cosine similarity. Hot cells are split into tiles of bounded size, and each tile emits link counts
and a spanning forest instead of individual pairs.

A hot cell's core is the set of vectors within half the threshold angle of its centroid. By the
triangle inequality they are all linked to each other, so those links are counted without computing
similarities. The cost of a tight cluster of near-duplicates is therefore linear in its size.
"""

from __future__ import annotations

from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from oddsmill.llm.classes import with_component_ids
from oddsmill.llm.documents import hash_sample
from oddsmill.llm.multi_index import BATCH_ROWS, MultiIndex, fit_index, to_unit_vectors
from oddsmill.operators.joins import lookup_join, salted_join
from oddsmill.session import get_shuffle_partitions
from oddsmill.sources.scratch import ScratchSpace, stage

SAMPLE_ROWS_PER_CODEWORD = 8
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 128, 1_024
CELL_KEY = ["label", "width", "cell"]
# Well above the floating-point error of a cosine, so a core cannot contain false positives.
CORE_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.999,
    sample_rows: int = 20_000,
    cell_rows: int = 64,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) whose cosine similarity is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of links to other rows),
    `component_id` (the smallest id in its connected component) and `kept` (true for the row with
    that id). There are no false positives. Recall is about `target_recall` for pairs exactly at the
    threshold, and higher for closer pairs. The index is fitted on at most `sample_rows` vectors and
    targets `cell_rows` vectors per cell for the largest label. Every row is indexed.

    Only vectors with the same label and dimension are compared. A row has no links if its label is
    null, or if its vector is null, empty, all zeros or has a null or non-finite element. Duplicate
    rows are linked to each other. Rows with a null id are linked as usual but are never kept.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    with ScratchSpace(embeddings.sparkSession) as scratch:
        nodes, num_nodes = _deduplicate_vectors(embeddings, scratch)
        cells = array().cast("array<int>")
        if num_nodes:
            cells = _cells(
                _fit_multi_index(
                    nodes, threshold, target_recall, sample_rows, cell_rows
                )
            )
        probes = (
            scratch.stage(nodes.withColumn("cells", cells))
            .select("*", posexplode("cells").alias("turn", "cell"))
            .withColumn("resident", col("turn") == 0)
        )
        block_rows = _rows_per_block(probes, num_nodes)
        probes = _with_core_flag(probes, threshold, block_rows, scratch)
        probes = _with_hot_cell_stats(probes, block_rows, scratch)
        matches = scratch.stage(
            _verify(_replicate_to_tiles(probes), threshold).union(_core_links(probes))
        )
        edges = matches.filter("node != root").selectExpr("node AS a", "root AS b")
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = col("count") - 1 + coalesce("links", lit(0))
        linked_nodes = stage(
            with_component_ids(nodes, edges, scratch)
            .join(degrees, "node", "left")
            .select("digest", "leader", n_links.alias("n_links"))
            .filter("n_links > 0")
        )
    digests = embeddings.select(
        "vec_id", when(_is_valid_embedding(), _vector_digest()).alias("digest")
    )
    staged_digests = stage(digests.withColumn("serial", monotonically_increasing_id()))
    component_id = coalesce("leader", "vec_id")
    return salted_join(
        staged_digests, linked_nodes, ["digest"], spread_by="serial"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def estimate_link_recall(
    embeddings: DataFrame, result: DataFrame, threshold: float = 0.98, every: int = 100
) -> float:
    """Estimate the fraction of true links found in a `result` of `find_near_duplicate_vectors`.

    Rows whose id is divisible by `every` are compared with all rows by blockwise brute force. If
    they have no true links, the recall is 1.
    """
    is_query = col("vec_id") % every == 0
    with ScratchSpace(embeddings.sparkSession) as scratch:
        nodes, num_nodes = _deduplicate_vectors(embeddings, scratch)
        queries = _deduplicate_vectors(embeddings.filter(is_query), scratch)[0]
        queries = queries.withColumn("node", -1 - col("node"))
        probes = nodes.union(queries).withColumns(
            {"cell": lit(0), "resident": col("node") >= 0, "core": lit(False)}
        )
        probes = _with_hot_cell_stats(
            probes, _rows_per_block(probes, num_nodes), scratch
        )
        tiles = _replicate_to_tiles(probes).filter("meets_visitors")
        degrees = (
            _verify(tiles, threshold).groupBy("node").agg(F.sum("links").alias("links"))
        )
        non_self_links = F.sum(col("count") * (col("links") - 1))
        true_links = queries.join(degrees, "node").agg(non_self_links).first()[0]
    found_links = result.filter(is_query).agg(F.sum("n_links")).first()[0]
    return (found_links or 0) / true_links if true_links else 1.0


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    return array(*(xxhash64(lit(seed), "label", "embedding") for seed in range(2)))


def _deduplicate_vectors(
    embeddings: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return one node per distinct valid (label, embedding) pair, and the number of nodes.

    Each node has a unique `node` id, its row `count` and its smallest `vec_id` as `first`.
    """
    grouped = embeddings.filter(_is_valid_embedding()).groupBy("label", "embedding")
    return scratch.stage_counted(
        grouped.agg(
            F.count("*").alias("count"), F.min("vec_id").alias("first")
        ).withColumns(
            {
                "node": monotonically_increasing_id(),
                "digest": _vector_digest(),
                "width": F.size("embedding"),
            }
        )
    )


def _fit_multi_index(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    sample_rows: int,
    cell_rows: int,
) -> MultiIndex:
    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = hash_sample(nodes, col("digest")[0], sample_rows)
    vectors = sample.select("embedding").toArrow()["embedding"].combine_chunks()
    dim = pc.mode(pc.list_value_length(vectors))[0]["mode"].as_py()
    n_codewords = (
        min(
            isqrt(max_label_count // cell_rows),
            len(vectors) // SAMPLE_ROWS_PER_CODEWORD,
        )
        + 1
    )
    return fit_index(
        to_unit_vectors(vectors, dim), n_codewords, threshold, target_recall
    )


def _cells(index: MultiIndex) -> Column:
    """Return each vector's home cell, followed by the other cells it probes.

    Only cells with a higher id than the home cell are probed, so no pair is verified or counted
    twice.
    """

    def assign_cells(vectors: pa.Array) -> pa.Array:
        assignments = [
            [cell for cell in cells if cell >= cells[0]]
            for start in range(0, len(vectors), BATCH_ROWS)
            for cells in index.nearest_cells(
                to_unit_vectors(vectors.slice(start, BATCH_ROWS), index.width)
            )
        ]
        return pa.array(assignments, pa.list_(pa.int32()))

    return arrow_udf(assign_cells, "array<int>")("embedding")


def _rows_per_block(probes: DataFrame, num_vectors: int) -> int:
    """Return the block size in rows. A cell with more than twice this many rows is hot."""
    rows_per_partition = num_vectors // get_shuffle_partitions(probes.sparkSession)
    return min(max(rows_per_partition, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)


def _with_core_flag(
    probes: DataFrame, threshold: float, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add a `core` flag marking the rows that lie in the core of a hot cell."""
    hot_counts = probes.groupBy(*CELL_KEY).count().filter(col("count") > 2 * block_rows)
    hot_cells, num_hot_cells = scratch.stage_counted(
        hot_counts.select(CELL_KEY).hint("rebalance")
    )
    if not num_hot_cells:
        return probes.withColumn("core", lit(False))

    unit_vector = _l2_normalize(col("embedding").cast("array<double>"))
    centroids = scratch.stage(
        lookup_join(probes, hot_cells, CELL_KEY, spread_by="node", how="inner")
        .select(*CELL_KEY, posexplode(unit_vector).alias("axis", "value"))
        .groupBy(*CELL_KEY, "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy(*CELL_KEY)
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("total"))
        .select(*CELL_KEY, _l2_normalize(col("total")).alias("centre"))
        .hint("rebalance")
    )
    is_core = (
        _dot(unit_vector, col("centre")) >= sqrt((1 + threshold) / 2) + CORE_MARGIN
    )
    with_centroids = lookup_join(probes, centroids, CELL_KEY, spread_by="node")
    core_flag = when(isnotnull("centre"), is_core).eqNullSafe(True)
    return with_centroids.withColumn("core", core_flag).drop("centre")


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def _l2_normalize(vector: Column) -> Column:
    """Normalise to unit length. Scaling first keeps the squares from overflow and underflow."""

    def divide(values: Column, divisor: Column) -> Column:
        divisors = array_repeat(divisor, F.size(vector))
        return zip_with(values, divisors, lambda a, b: try_divide(a, b))

    scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
    return divide(
        scaled, F.sqrt(aggregate(scaled, lit(0.0), lambda acc, a: acc + a * a))
    )


def _with_hot_cell_stats(
    probes: DataFrame, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each hot cell's row count (`rows`), block counts and core totals to its rows.

    In the block count columns, `home` means resident, `away` probing and `rim` non-core.
    """
    resident, core = col("resident"), col("core")
    conditions = {
        "home_rim": resident & ~core,
        "home_core": resident & core,
        "away_rim": ~resident & ~core,
        "away_core": ~resident & core,
    }
    cell_stats = probes.groupBy(*CELL_KEY).agg(
        F.count("*").alias("rows"),
        *(
            ceil(count_if(cond) / block_rows).alias(name)
            for name, cond in conditions.items()
        ),
        F.sum(when(core, col("count"))).alias("core_rows"),
        F.sum(when(resident & core, col("count"))).alias("core_residents"),
        F.min(when(resident & core, col("node"))).alias("core_root"),
    )
    hot_cells = scratch.stage(
        cell_stats.filter(col("rows") > 2 * block_rows).hint("rebalance")
    )
    return lookup_join(probes, hot_cells, CELL_KEY, spread_by="node")


def _core_links(probes: DataFrame) -> DataFrame:
    """Derive the output `_verify` would produce for each core, without computing similarities.

    Pairs of non-resident vectors are excluded because they are compared in another cell.
    """
    return probes.filter("core_root IS NOT NULL AND core").selectExpr(
        "node",
        "if(resident, core_rows - count, core_residents) AS links",
        "core_root AS root",
    )


def _replicate_to_tiles(probes: DataFrame) -> DataFrame:
    """Replicate each row to every tile, a (`low`, `high`) block pair, that includes its `block`.

    A cell that is not hot is a single block. In a hot cell, resident blocks are numbered first, and
    non-core blocks precede core blocks. Two blocks are not paired if both are non-resident or both
    are in the core.
    """

    def block_range(start: Column, count: Column) -> Column:
        return F.slice(sequence(start, start + count), 1, count.cast("int"))

    is_single_block = isnull("rows")
    n_home = col("home_rim") + col("home_core")
    n_away = col("away_rim") + col("away_core")
    resident = col("resident")
    core = col("core")
    zero = lit(0)
    row_hash = col("digest")[1]
    block = (
        when(is_single_block, zero)
        .when(resident & ~core, pmod(row_hash, "home_rim"))
        .when(resident, col("home_rim") + pmod(row_hash, "home_core"))
        .when(~core, n_home + pmod(row_hash, "away_rim"))
        .otherwise(n_home + col("away_rim") + pmod(row_hash, "away_core"))
    )
    home_rim_blocks = block_range(zero, col("home_rim"))
    paired_blocks = (
        when(is_single_block, array(zero))
        .when(resident & ~core, block_range(zero, n_home + n_away))
        .when(resident, concat(home_rim_blocks, block_range(n_home, col("away_rim"))))
        .when(~core, block_range(zero, n_home))
        .otherwise(home_rim_blocks)
    )
    return (
        probes.withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .withColumn("meets_visitors", is_single_block | (col("high") >= n_home))
    )


def _verify(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify the candidate pairs in each tile by exact cosine similarity.

    Returns one row per tile and linked `node`, with the number of input rows it is linked to in
    that tile (`links`) and the `root` of its connected component.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        node, count, block, resident = (
            tile[name].to_numpy() for name in ("node", "count", "block", "resident")
        )
        vectors = to_unit_vectors(
            tile["embedding"].combine_chunks(), tile["width"][0].as_py()
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(resident & (block == low))
        right = np.flatnonzero(block == high)
        is_match = vectors[left] @ vectors[right].T >= threshold
        if low == high:
            is_match &= ~resident[right] | (left[:, None] < right)
        a, b = (
            side[indices] for side, indices in zip((left, right), is_match.nonzero())
        )

        links = np.bincount(a, count[b], len(node)) + np.bincount(
            b, count[a], len(node)
        )
        columns = [
            node,
            links.astype(np.int64),
            node[_find_component_roots(a, b, len(node))],
        ]
        return pa.table(columns, ["node", "links", "root"]).filter(links > 0)

    key = [*CELL_KEY, "low", "high"]
    grouped = tiles.select(
        *key, "node", "count", "block", "resident", "embedding"
    ).groupBy(*key)
    return grouped.applyInArrow(verify_tile, "node long, links long, root long")


def _find_component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest index in each row's component, using hooking and pointer jumping."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots
