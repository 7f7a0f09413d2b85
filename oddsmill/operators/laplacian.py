"""Conjugate gradient solver for (I + L) x = b, where L is the Laplacian of a weighted graph.

Each iteration is one join and one aggregation, so no task has to hold a whole connected component.
The arcs (directed edges) are salted, partitioned and sorted once, and only node values are shuffled
between iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from oddsmill.operators.grouping import sum_by_key
from oddsmill.session import get_shuffle_partitions
from oddsmill.sources.scratch import ScratchSpace, stage

# No row sum of the inverse of I + L exceeds 1, so the maximum residual bounds the error in x.
TOLERANCE = 1e-9
MAX_ITERATIONS = 2_000
ARCS_PER_LANE = 20_000
BUCKETS_PER_TASK = 5


def solve(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Solve the system and return `x` for each `node`.

    `edges` (`a`, `b`, `weight`) lists each pair of distinct nodes at most once. `nodes` (`node`,
    `degree`, `load`) lists every node in `edges`, with its weighted degree and right-hand side b.
    """
    spark = edges.sparkSession
    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")
    with ScratchSpace(spark) as scratch:
        node_inputs = [
            nodes.select("node", "degree", "load"),
            arcs.selectExpr("node", "1 AS arcs"),
        ]
        nodes, metrics = scratch.stage_measured(
            sum_by_key(node_inputs, ["node"]), arcs=F.sum("arcs")
        )
        num_arcs = metrics["arcs"] or 0
        num_partitions = min(
            num_arcs // (ARCS_PER_LANE * BUCKETS_PER_TASK) + 1,
            get_shuffle_partitions(spark),
        )
        bucket_size = max(num_arcs / (num_partitions * BUCKETS_PER_TASK), ARCS_PER_LANE)
        nodes = nodes.withColumn("lanes", ceil(col("arcs") / bucket_size))

        # A hub has more arcs than fit in one salt bucket, so there are only a few hubs per task.
        hubs = broadcast(nodes.filter("lanes > 1").selectExpr("node AS other", "lanes"))
        salt = pmod(xxhash64("node"), coalesce("lanes", lit(1))).alias("lane")
        salted_arcs = scratch.stage(
            arcs.join(hubs, "other", "left").select(*arcs.columns, salt)
        )
        partitioned_arcs = salted_arcs.repartition(
            num_partitions, "other", "lane"
        ).sortWithinPartitions("other", "lane")
        try:
            return stage(
                _conjugate_gradients(scratch, partitioned_arcs.persist(), nodes)
            )
        finally:
            partitioned_arcs.unpersist()


def _conjugate_gradients(
    scratch: ScratchSpace, arcs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradients, in the Chronopoulos and Gear (1989) variant.

    This variant needs both inner products at the same point, so they are collected as metrics while
    the iteration's state is written. `r` is the residual, `u` the preconditioned residual, `p` the
    search direction, and `w` and `s` are the matrix times `u` and `p`.
    """
    static_cols = ("node", "degree", "lanes")
    state = nodes.selectExpr(*static_cols, "0D AS x", "load AS r", "0D AS p", "0D AS s")
    alpha, gamma = 1.0, None
    for _ in range(MAX_ITERATIONS):
        state = state.selectExpr("*", "r / (1 + degree) AS u")
        node_values = state.selectExpr(
            "node AS other", "explode(sequence(0, lanes - 1)) AS lane", "u"
        )
        # Force a sort-merge join: a broadcast would go through the driver on every iteration.
        joined_df = arcs.join(node_values.hint("merge"), ["other", "lane"])
        neighbor_terms = joined_df.selectExpr("node", "-weight * u AS w")
        state, metrics = scratch.stage_measured(
            sum_by_key([state.selectExpr("*", "r AS w"), neighbor_terms], ["node"]),
            worst=expr("coalesce(max(abs(r)), 0)"),
            gamma=expr("sum(r * u)"),
            delta=expr("sum(w * u)"),
        )
        if metrics["worst"] <= TOLERANCE:
            return state.select("node", "x")

        beta = metrics["gamma"] / gamma if gamma else 0.0
        gamma = metrics["gamma"]
        alpha = gamma / (metrics["delta"] - beta * gamma / alpha)
        p = f"(u + {beta!r}D * p)"
        s = f"(w + {beta!r}D * s)"
        update_exprs = (f"x + {alpha!r}D * {p} AS x", f"r - {alpha!r}D * {s} AS r")
        state = state.selectExpr(*static_cols, *update_exprs, f"{p} AS p", f"{s} AS s")
    raise ArithmeticError(
        f"a residual of {metrics['worst']} is left after {MAX_ITERATIONS} steps"
    )
