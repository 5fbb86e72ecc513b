"""Distributed connected components, each labelled with its smallest node id."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from panelcast.llm.shipping import ship_library
from panelcast.operators.salting import salted_join
from panelcast.sources.storage import Workspace

LINK_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, work: Workspace, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    Roots have no row of their own, so the result can be passed back in with additional edges.

    Each task contracts ``links_per_task`` edges at a time into star graphs. Between contractions,
    hooking nodes to their smallest neighbour and pointer jumping halve the length of every path.
    """
    ship_library(edges.sparkSession)
    contract = partial(_contract_links, links_per_task=links_per_task)
    while True:
        edges = work.save(edges.select("node", "root"), "links")
        n_partitions = edges.count() // links_per_task + 1
        stars = work.save(
            edges.coalesce(n_partitions).mapInArrow(contract, LINK_SCHEMA), "stars"
        )
        if _are_stars_disjoint(stars):
            return stars
        edges = _hook_and_jump(stars, work)


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the root of each node in ``0..n_nodes - 1``, for edges that fit in a single task."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _contract_links(
    batches: Iterator[pa.RecordBatch], links_per_task: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= links_per_task:
            yield _build_star_links(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_links(pa.Table.from_batches(buffer))


def _build_star_links(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(*np.split(node_indices, 2), len(nodes))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return True if no node appears as a leaf more than once, or as both a leaf and a root."""
    leaves = stars.select("node", lit(1).alias("leaf"))
    by_node = leaves.union(stars.select("root", lit(0))).groupBy("node")
    return (
        by_node.agg((F.sum("leaf") - F.min("leaf")).alias("extra"))
        .filter("extra > 0")
        .isEmpty()
    )


def _hook_and_jump(stars: DataFrame, work: Workspace) -> DataFrame:
    parents = work.save(
        stars.groupBy("node").agg(F.min("root").alias("parent")), "parents"
    )
    hook_edges = (
        stars.join(parents, "node").filter("root != parent").select("root", "parent")
    )
    grandparents = parents.toDF("parent", "grandparent")
    jump_edges = salted_join(parents, grandparents, ["parent"], spread_by="node")
    jump_edges = jump_edges.select(
        "node", coalesce("grandparent", "parent").alias("root")
    )
    return jump_edges.union(hook_edges).distinct()
