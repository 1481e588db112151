"""Connected components of a graph, computed by randomized contraction.

Each iteration splits the edges into partitions of bounded size. Every node is merged into its
*leader*, the lowest-hash node reachable within a partition, which always considers its direct
neighbours. Edges are then rewritten to connect the leaders, until none remain. Each iteration
removes a constant fraction of the nodes, so even a long chain needs only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.operators.joins import lookup_join
from innclime.session import LINKS_PER_TASK
from innclime.sources.folders import materialize, scratch_scope


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node connected to the row's node, including itself.

    ``node_column`` names a 64-bit column of ``df``; ``edges`` has two such columns.
    """
    labelled = df.join(
        _find_connected_components(edges).toDF(node_column, "component"),
        node_column,
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", node_column))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to its ``leader``, the smallest node in its component."""
    edges_per_task = LINKS_PER_TASK.of(edges.sparkSession)
    with scratch_scope() as materialize_result:
        remaining = materialize(_deduplicate_edges(edges.toDF("a", "b")))
        leader_maps = []
        while n_edges := remaining.count():
            partitioned = remaining.repartition(math.ceil(n_edges / edges_per_task))
            leader_maps.append(
                materialize(_choose_leaders(partitioned, seed=len(leader_maps)))
            )
            contracted = _replace_with_leaders(
                _replace_with_leaders(remaining, "a", leader_maps[-1]),
                "b",
                leader_maps[-1],
            )
            remaining = materialize(_deduplicate_edges(contracted))

        leaders = leader_maps.pop() if leader_maps else remaining.toDF("node", "leader")
        for leader_map in reversed(leader_maps):
            leaders = materialize(_replace_with_leaders(leader_map, "leader", leaders))
        return materialize_result(
            _replace_with_leaders(
                leaders, "leader", leaders.groupBy("leader").agg(F.min("node"))
            )
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-hash node it reaches within any partition."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parent: dict[tuple[int, int], tuple[int, int]] = {}

        def find_root(hashed_node: tuple[int, int]) -> tuple[int, int]:
            while parent.setdefault(hashed_node, hashed_node) != hashed_node:
                parent[hashed_node] = parent[parent[hashed_node]]
                hashed_node = parent[hashed_node]
            return hashed_node

        for batch in batches:
            for a, b, a_hash, b_hash in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                lower, higher = sorted((find_root((a_hash, a)), find_root((b_hash, b))))
                parent[higher] = lower
        nodes = list(parent)
        local_leaders = {
            "node": [node for _, node in nodes],
            "leader": [find_root(node)[1] for node in nodes],
        }
        yield pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in local_leaders.items()}
        )

    hashed_edges = edges.select(
        "a", "b", *(F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    )
    candidates = hashed_edges.mapInArrow(
        find_local_leaders, "node bigint, leader bigint"
    )
    min_hash_leader = F.min_by("leader", F.xxhash64(F.lit(seed), "leader"))
    return candidates.groupBy("node").agg(min_hash_leader.alias("leader"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders. High-degree nodes are salted."""
    joined = lookup_join(
        df, leaders.toDF(column, "_leader"), [column], df.columns, "left"
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(df.columns)
