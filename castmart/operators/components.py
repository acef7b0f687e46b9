"""Connected components of graphs that may have long paths and high-degree nodes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from castmart.operators.skew import LookupTable
from castmart.runtime.scratch import pin

# Once contraction leaves at most this many edges, the remaining graph is processed in one task.
TASK_LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest member) and the component ``size``.

    ``edges`` has two columns of the same type. Direction and duplicates are ignored, and a node
    connected only to null or to itself forms a singleton component.

    Most nodes in real graphs have at most one neighbour and can inherit its component, so the
    component search only runs on internal nodes, which have several neighbours.
    """
    edges = edges.toDF("a", "b")
    nodes = pin(_assign_anchors(edges))
    internal_nodes = LookupTable(
        nodes.filter("node = anchor").select("anchor"), ["anchor"]
    )
    internal_edges = edges.filter("a != b")
    for endpoint in ("a", "b"):
        internal_edges = internal_nodes.matching(
            internal_edges.withColumn("anchor", col(endpoint))
        ).drop("anchor")

    anchor_roots = internal_nodes.table.join(
        _find_component_roots(internal_edges).toDF("anchor", "root"), "anchor", "left"
    )
    root_lookup = LookupTable(
        anchor_roots.withColumn("root", coalesce("root", "anchor")), ["anchor"]
    )
    nodes_by_root = root_lookup.attach(nodes, "inner").groupBy("root")
    component_stats = LookupTable(
        nodes_by_root.agg(F.min("node").alias("least"), count("*").alias("n")), ["root"]
    )
    # A component with no internal node is either a singleton or a pair.
    return component_stats.attach(root_lookup.attach(nodes)).select(
        "node",
        coalesce("least", least("node", "anchor")).alias("component"),
        coalesce("n", 1 + col("anchor").isNotNull().cast("long")).alias("size"),
    )


def _assign_anchors(edges: DataFrame) -> DataFrame:
    """Assign each node an ``anchor``: itself if internal, otherwise its only neighbour or null."""
    bidirectional_edges = expr("""if(a != b,
              array(struct(a AS node, b AS other), struct(b AS node, a AS other)),
              array(struct(coalesce(a, b) AS node, NULL AS other)))""")
    min_neighbour = F.min("other")
    max_neighbour = F.max("other")
    return (
        edges.select(inline(bidirectional_edges))
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            when(min_neighbour != max_neighbour, col("node"))
            .otherwise(min_neighbour)
            .alias("anchor")
        )
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each connected node to the root node that represents its component.

    In each iteration, every node merges into the node with the lowest hash among itself and its
    neighbours. This shrinks any graph by a constant factor on average, so the iteration count
    is logarithmic in the graph size regardless of path length. The algorithm is randomised
    contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    merge_lookups: list[LookupTable] = []
    edges = pin(_deduplicate_edges(edges))
    while edges.count() > TASK_LINKS:
        merge_lookups.append(
            LookupTable(_choose_merge_targets(edges, seed=len(merge_lookups)), ["node"])
        )
        edges = pin(_deduplicate_edges(_contract_edges(edges, merge_lookups[-1])))

    roots = _find_local_components(edges)
    for merge_lookup in reversed(merge_lookups):
        root_lookup = LookupTable(roots.toDF("target", "root"), ["target"])
        roots = root_lookup.attach(merge_lookup.table).select(
            "node", coalesce("root", "target")
        )
    return roots


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("target")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["target"].alias("target"))


def _contract_edges(edges: DataFrame, merge_lookup: LookupTable) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_with_target = merge_lookup.attach(
            edges.withColumnRenamed(endpoint, "node")
        )
        edges = edges_with_target.drop("node").withColumnRenamed("target", endpoint)
    return edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Compute (node, root) pairs in a single task, for a graph known to be small."""

    def label_components(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = pc.dictionary_encode(
            pa.concat_arrays([*table["a"].chunks, *table["b"].chunks])
        )
        a, b = np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"a": endpoints.dictionary, "b": endpoints.dictionary.take(root)}
        )

    return edges.coalesce(1).mapInArrow(label_components, edges.schema)
