"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours,
then relabels the edges. The graph shrinks by a constant factor per iteration regardless of its
shape, so a million-node chain takes about 20 iterations where label propagation takes a million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from oddsmill.sources.scratch import ScratchSpace, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a (`node`, `component`) row for each node of the undirected `edges` (`a`, `b`).

    The component label is one of its nodes. Nodes that only have self-loops are excluded.

    Every iteration reads materialised tables. This truncates the lineage and gives each join two
    plain scans of known size, so adaptive query execution can split the skewed partitions of
    high-degree nodes.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings: list[DataFrame] = []
        remaining_edges, edge_count = scratch.stage_counted(_deduplicate_edges(edges))
        while edge_count or not mappings:
            mappings.append(
                scratch.stage(_pick_merge_targets(remaining_edges, seed=len(mappings)))
            )
            remaining_edges, edge_count = scratch.stage_counted(
                _contract_edges(remaining_edges, mappings[-1])
            )

        labels = mappings.pop()
        for mapping in reversed(mappings):
            target_labels = labels.toDF("target", "final")
            labels = mapping.join(target_labels, "target", "left").select(
                "node", coalesce("final", "target").alias("target")
            )
        return stage(labels.toDF("node", "component"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _pick_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its merge `target`: the lowest-hash node among it and its neighbours."""
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("holder")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["holder"].alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return _deduplicate_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
