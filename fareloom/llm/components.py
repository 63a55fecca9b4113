"""Connected components of an edge list, computed by iterative graph contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from fareloom.llm.corpus import stored
from fareloom.operators.sizes import estimate_size_bytes
from fareloom.sources.tables import create_dataframe

EDGE_SCHEMA = "a long, b long"
MAX_PENDING_EDGES = 2**20

Pairs = tuple[np.ndarray, np.ndarray]


def _to_star_edges(edge_chunks: list[Pairs]) -> Pairs:
    nodes, endpoints = np.unique(
        np.concatenate([a for a, _ in edge_chunks] + [b for _, b in edge_chunks]),
        return_inverse=True,
    )
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[roots[leaves]], nodes[leaves]


def reduce_to_star_edges(edge_chunks: Iterable[Pairs]) -> Pairs:
    """Reduce each connected component to a star, with an edge from its smallest node to each of its other nodes.

    Edges are merged incrementally, so memory scales with the number of nodes rather than the number of edges.
    """
    pending = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    pending_count = 0
    for chunk in edge_chunks:
        pending.append(chunk)
        pending_count += len(chunk[0])
        if pending_count > MAX_PENDING_EDGES:
            pending = [_to_star_edges(pending)]
            pending_count = 0
    return _to_star_edges(pending)


def build_edge_batch(edge_chunks: Iterable[Pairs]) -> pa.RecordBatch:
    """Return the result of `reduce_to_star_edges` as a record batch matching `EDGE_SCHEMA`."""
    return pa.record_batch(list(reduce_to_star_edges(edge_chunks)), names=["a", "b"])


def _merge_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield build_edge_batch(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )


def assign_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``. A node missing from ``components`` is its own component."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias("_component")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(output_col, coalesce("_component", node_col))
        .drop("_component")
    )


def compose_components(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings by applying the merges in ``later`` to the components in ``earlier``."""
    return (
        assign_component(earlier, later, "component", "component")
        .unionByName(later)
        .select("node", "component")
    )


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Pick a random leader in each node's neighbourhood and map the node to the smallest id in the leader's.

    Random leaders shorten long paths by a constant factor. The smallest node of a component always maps to itself.
    """
    leader = when(
        xxhash64("a", lit(seed)) < xxhash64("b", lit(seed)), col("a")
    ).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), "a", leader.alias("leader")
    )
    neighbourhoods = endpoints.groupBy("node").agg(
        F.min("a").alias("component"),
        min_by("leader", xxhash64("leader", lit(seed))).alias("leader"),
    )
    neighbourhoods = stored(neighbourhoods, "neighbourhoods")
    leader_components = neighbourhoods.select(col("node").alias("leader"), "component")
    return stored(
        neighbourhoods.drop("component")
        .join(leader_components, "leader")
        .select("node", "component"),
        "contraction",
    )


def connected_components(edges: DataFrame, bytes_per_task: int = 2**22) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its smallest reachable node as ``component``, omitting self-mappings.

    Each iteration merges edges locally in partitions of about ``bytes_per_task``, then contracts neighbourhoods
    across partitions. Converged components are dropped, and the number of iterations is logarithmic. High-degree
    nodes are partially aggregated before the shuffle.
    """
    edges = stored(edges.where("a != b"), "links")
    contractions = []
    while not edges.isEmpty():
        num_partitions = -(-estimate_size_bytes(edges) // bytes_per_task)
        edges = stored(
            edges.repartition(num_partitions).mapInArrow(
                _merge_within_partition, EDGE_SCHEMA
            ),
            "stars",
        )
        contractions.append(mapping := _contract_graph(edges, len(contractions)))
        contracted_edges = assign_component(
            assign_component(edges, mapping, "a", "a"), mapping, "b", "b"
        )
        edges = stored(contracted_edges.where("a != b"), "links")
    if not contractions:
        return create_dataframe(edges.sparkSession, [], "node long, component long")
    components = contractions.pop()
    for contraction in reversed(contractions):
        components = stored(
            assign_component(contraction, components, "component", "component"),
            "components",
        )
    return components.where("node != component").select("node", "component")
