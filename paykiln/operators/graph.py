"""Connected components and nearest-source search on DataFrame-based graphs.

Both algorithms run to convergence with no iteration limit. Each iteration is checkpointed to the
shared work directory, which truncates lineage and limits an executor loss to one iteration's work.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from paykiln.operators.joins import salted_lookup_join
from paykiln.operators.stacking import union_all
from paykiln.storage.scratch import materialize, passing_states

# Number of Arrow batches that a task processes at a time (one million edges by default).
BATCHES_PER_BLOCK = 100
EDGES_PER_TASK = 1_000_000


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it within each block of edges."""
    while block := list(islice(batches, BATCHES_PER_BLOCK)):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(block)
        )
        nodes, first_index, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.r_[rank_a, rank_b][first_index], kind="stable")
        nodes, (left, right) = nodes[rank_order], np.argsort(rank_order)[
            endpoints
        ].reshape(2, -1)
        # Union-find on nodes indexed by rank: link roots to lower-ranked roots, then compress paths.
        parent = np.arange(len(nodes))
        while (parent[left] != parent[right]).any():
            lower_roots, higher_roots = np.sort([parent[left], parent[right]], axis=0)
            np.minimum.at(parent, higher_roots, lower_roots)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "leader": nodes[parent]})


def _build_root_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its lowest-ranked local root (``leader``) across all tasks."""

    def hash_rank(column: str) -> Column:
        return xxhash64(lit(seed), column)

    return (
        edges.select("a", "b", hash_rank("a"), hash_rank("b"))
        .mapInArrow(_find_local_roots, "node bigint, leader bigint")
        .groupBy("node")
        .agg(min_by("leader", hash_rank("leader")).alias("leader"))
    )


def _relabel_nodes(pairs: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``root_mapping``, if it has one.

    The join is salted by the other column of ``pairs`` to mitigate skew from high-degree nodes.
    """
    (other_column,) = set(pairs.columns) - {column}
    roots = root_mapping.withColumnRenamed("node", column)
    joined = salted_lookup_join(pairs, roots, [column], "left", spread_by=other_column)
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the ``(a, b)`` edge list, ignoring self-loops.

    Nodes are 64-bit integers, and a component is identified by one of its nodes. Each iteration
    contracts every node into its lowest-ranked local root and keeps the edges between roots. Ranks
    are rehashed on each iteration, which shrinks the graph by a constant factor regardless of edge
    partitioning, so even a long chain converges in a logarithmic number of iterations (Lacki,
    Mirrokni and Wlodarczyk, "Connected components at scale via local contractions").
    """
    mappings = []
    with passing_states("edges") as checkpoint:
        edges = checkpoint(edges.select("a", "b").where("a != b"))
        while (edge_count := edges.count()) or not mappings:
            # Larger partitions merge more nodes per task, so coalesce as the graph shrinks.
            mapping = _build_root_mapping(
                edges.coalesce(edge_count // EDGES_PER_TASK + 1), seed=len(mappings)
            )
            mappings.append(materialize(mapping, "merges"))
            partially_relabelled = _relabel_nodes(edges, "a", mappings[-1]).distinct()
            contracted = _relabel_nodes(partially_relabelled, "b", mappings[-1]).where(
                "a != b"
            )
            undirected = contracted.select(least("a", "b"), greatest("a", "b"))
            edges = checkpoint(undirected.toDF("a", "b").distinct())

    # Later mappings are smaller, so resolve in reverse order, joining each mapping only once.
    resolved = mappings.pop()
    for mapping in reversed(mappings):
        relabelled = _relabel_nodes(mapping.toDF("member", "via"), "via", resolved)
        resolved = relabelled.select("member", "via").toDF("node", "leader")
    return resolved.toDF("node", "component")


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each reachable node's nearest ``source`` (smallest on ties) and distance in ``hops``.

    ``links`` holds bipartite edges from ``node`` to ``hub``; nodes that share a hub are one hop
    apart. The multi-source breadth-first search traverses hubs directly, avoiding a self-join on
    high-degree hubs. Each hub is visited once, so every hop reads fewer links than the last.
    """
    frontier = materialize(
        sources.select("node", lit(0).alias("hops"), col("node").alias("source")),
        "frontier",
    )
    levels = [frontier]
    with passing_states("links") as checkpoint:
        shared_hubs = links.groupBy("hub").count().where("count > 1")
        links = checkpoint(
            salted_lookup_join(links, shared_hubs, ["hub"], "left_semi", "node")
        )
        while not frontier.isEmpty():
            frontier_links = salted_lookup_join(
                links, frontier, ["node"], "inner", spread_by="hub"
            )
            hub_sources = frontier_links.groupBy("hub").agg(
                F.min("source").alias("source")
            )
            with_source = checkpoint(
                salted_lookup_join(
                    links, hub_sources, ["hub"], "left", spread_by="node"
                )
            )
            links = with_source.where("source IS NULL").drop("source")
            # Earlier levels have no links left, so only the current frontier needs to be excluded.
            frontier = materialize(
                with_source.where("source IS NOT NULL")
                .groupBy("node")
                .agg(lit(len(levels)).alias("hops"), F.min("source").alias("source"))
                .join(frontier, "node", "left_anti"),
                "frontier",
            )
            levels.append(frontier)
    return union_all(levels)
