"""Group distinct values into duplicate clusters using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from oddsmill.operators.components import connected_components
from oddsmill.operators.joins import salted_join
from oddsmill.sources.scratch import ScratchSpace


def with_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add `leader` to each `node`: the minimum `first` in its connected component.

    The result reads from `scratch`, so stage it before that context exits.
    """
    components_df = scratch.stage(
        nodes_df.select("node", "first").join(connected_components(edges_df), "node")
    )
    leaders_df = components_df.groupBy("component").agg(F.min("first").alias("leader"))
    labeled_df = salted_join(components_df, leaders_df, ["component"], spread_by="node")
    return nodes_df.join(
        labeled_df.select("node", "leader"), "node", "left"
    ).withColumn("leader", coalesce("leader", "first"))
