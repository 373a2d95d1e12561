"""Distributed connected components for graphs whose edges do not fit on one machine."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from quaymark.functions import alias_columns
from quaymark.llm import tasks
from quaymark.operators.joins import salted_join

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (node, root) edges, map each non-minimum node to the minimum node of its component.

    Each iteration first contracts edges within each partition. The large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), then merge components
    across partitions.
    """
    edges_df = tasks.materialize(edges_df, "edges")
    edge_count = edges_df.count()
    while True:
        partitioned_df = edges_df.repartition(
            max(math.ceil(edge_count / edges_per_task), 1)
        )
        edges_df = tasks.materialize(
            tasks.map_batches(partitioned_df, _contract_partition, EDGE_SCHEMA), "stars"
        )
        if _is_star_forest(edges_df):
            return edges_df
        edge_count = edges_df.count()
        edges_df = _small_star(tasks.materialize(_large_star(edges_df), "edges"))


def contract_to_star_forests(edge_batches: Iterable[Edges]) -> Iterator[Edges]:
    """Contract edges into star forests with the same connectivity, using a bounded buffer."""
    buffer, edge_count = [], 0
    for batch in edge_batches:
        buffer.append(np.stack(batch))
        edge_count += len(batch[0])
        if edge_count > EDGES_PER_TASK:
            yield _build_star_forest(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_star_forest(np.hstack(buffer))


def _contract_partition(batches: tasks.Batches) -> Iterator[Edges]:
    return contract_to_star_forests(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _build_star_forest(edges: np.ndarray) -> Edges:
    """Link roots to smaller roots and compress paths until no edge connects two trees."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[children], nodes[roots[children]]


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that each node has at most one parent and no parent has a parent of its own."""
    endpoints_df = edges_df.select("node", lit(1).alias("up")).union(
        edges_df.select("root", lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *alias_columns(up=F.sum("up"), total=count("*"))
    )
    return degrees_df.filter((col("up") > 0) & (col("total") > 1)).count() == 0


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour."""
    min_roots_df = _get_min_roots(edges_df).withColumnRenamed("node", "root")
    joined_df = salted_join(edges_df, min_roots_df, ["root"], "left", spread_by="node")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_roots_df = _get_min_roots(edges_df)
    joined_df = salted_join(edges_df, min_roots_df, ["node"], "inner", spread_by="root")
    return min_roots_df.union(joined_df.select("root", "least")).toDF("node", "root")
