"""Cluster near duplicates using the edges between distinct values."""

from pyspark.sql import DataFrame

from tillwatch.functions.columns import aliased_columns
from tillwatch.llm.joins import salted_join
from tillwatch.operators.graph import find_components_from_edges
from tillwatch.storage.scratch import materialize


def find_component_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each `node` with an edge (`node`, `other`) to its `leader`, the minimum `first` in its connected component."""
    components = materialize(
        find_components_from_edges(edges).join(nodes.select("node", "first"), "node")
    )
    representatives = components.groupBy("component").agg(
        *aliased_columns(leader="min(first)")
    )
    return salted_join(
        components, representatives, ["component"], spread_by="node"
    ).select("node", "leader")
