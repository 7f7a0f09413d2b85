"""Group ids into connected components based on shared keys.

Pairing all ids that share a key would be quadratic for a hot key. Instead, each id is linked to
the key's smallest id (its hub), which produces the same components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from oddsmill.operators.components import connected_components
from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.joins import lookup_join
from oddsmill.sources.scratch import stage


def _label_components(
    memberships: DataFrame, hubs: DataFrame, key_col: str, node_col: str
) -> DataFrame:
    """Return the `component` of each node linked to another. `hubs` maps each key to its `hub`."""
    edges = lookup_join(
        memberships.select(key_col, node_col),
        hubs.select(key_col, "hub"),
        [key_col],
        node_col,
    )
    return connected_components(edges.selectExpr(f"{node_col} AS a", "hub AS b"))


def _aggregate_components(
    nodes: DataFrame, labels: DataFrame, size_col: str
) -> DataFrame:
    """Return each `node` with its component's smallest node, size and sums of the other columns."""
    sums = [F.sum(name).alias(name) for name in nodes.columns if name != "node"]
    labelled = nodes.join(labels, "node", "left")
    labelled = stage(labelled.withColumn("component", coalesce("component", "node")))
    component_stats = labelled.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias(size_col), *sums
    )
    assignments = labelled.select("node", "component")
    return lookup_join(
        assignments, component_stats, ["component"], spread_by="node"
    ).drop("component")


def group_linked_series(series: DataFrame, links: DataFrame) -> DataFrame:
    """Group series (leagues and cups) connected, directly or transitively, by shared events."""
    hubs = links.groupBy("event_id").agg(F.min("series_id").alias("hub"))
    node_sources = [
        series.selectExpr("series_id AS node"),
        links.selectExpr("series_id AS node"),
        hubs.selectExpr("hub AS node", "1 AS group_events"),
    ]
    labels = _label_components(links, hubs, "event_id", "series_id")
    grouped = _aggregate_components(
        sum_by_key(node_sources, ["node"]), labels, "group_size"
    )
    return grouped.withColumnRenamed("node", "series_id")


def resolve_market_identities(
    typed_markets: DataFrame, stored_markets: DataFrame
) -> DataFrame:
    """Map each condition id to its connected component of co-occurring market and condition ids.

    If a component has more than one silver row, the marts may double-count that market.
    """
    id_cols = ("condition_id", "market_id")
    pair_sources = [
        typed_markets.filter("readable").select(*id_cols),
        stored_markets.selectExpr(*id_cols, "1 AS silver_rows"),
    ]
    id_pairs = stage(sum_by_key(pair_sources, id_cols))
    hubs = id_pairs.groupBy("condition_id").agg(F.min("market_id").alias("hub"))
    node_sources = [
        hubs.selectExpr("hub AS node", "1 AS condition_ids"),
        id_pairs.selectExpr("market_id AS node", "silver_rows"),
    ]
    labels = _label_components(id_pairs, hubs, "condition_id", "market_id")
    grouped = _aggregate_components(
        sum_by_key(node_sources, ["node"]), labels, "market_ids"
    )
    conditions = hubs.withColumnRenamed("hub", "node")
    return lookup_join(conditions, grouped, ["node"], spread_by="condition_id").drop(
        "node"
    )
