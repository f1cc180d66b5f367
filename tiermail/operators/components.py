"""Connected components of members that share link values, directly or transitively.

Uses randomised graph contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each iteration draws a new random node order and merges every node into
the first node it is known to be connected to. This removes at least a quarter of the nodes on
average, so even a long chain converges in a logarithmic number of iterations. Each task also finds
the components of its own edges locally, which contracts much more per iteration and avoids a long
tail of small iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tiermail.operators.joins import lookup_join
from tiermail.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges that a task holds in memory at once.
CHUNK_EDGES = 1_000_000


def with_group_totals(
    members: DataFrame, links: DataFrame, member_col: str, link_col: str, **aggs: Column
) -> DataFrame:
    """Add named aggregates over each member's connected group. Unlinked members are singletons."""
    distinct_links = materialize(links.select(member_col, link_col).distinct(), "links")
    groups = find_connected_groups(distinct_links, member_col, link_col)
    grouped = members.join(groups, member_col, "left").withColumn(
        "group", coalesce("group", member_col)
    )
    grouped = materialize(grouped, "groups")
    group_totals = grouped.groupBy("group").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return lookup_join(grouped, group_totals, "group", "inner").drop("group")


def find_connected_groups(
    links: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Assign a ``group`` to every member that shares a ``link_col`` value with another.

    The group ID is an arbitrary member of the group. Members that share a value are connected to
    the smallest of them rather than pairwise, so there are never more edges than links.
    """
    representatives = (
        links.groupBy(link_col)
        .agg(F.min(member_col).alias("b"), F.max(member_col).alias("last"))
        .filter(col("b") != col("last"))
        .drop("last")
    )
    edges = lookup_join(
        links.select(col(member_col).alias("a"), link_col),
        representatives,
        link_col,
        "inner",
    )
    return find_connected_components(edges).toDF(member_col, "group")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``group``, identified by one of its nodes, to every ``node`` connected to another.

    Edges are undirected, are given by columns ``a`` and ``b``, and may contain duplicates.
    """
    leader_mappings: list[DataFrame] = []
    while True:
        edges = materialize(edges.select("a", "b").filter("a != b").distinct(), "edges")
        num_chunks = max(1, ceil(edges.count() / CHUNK_EDGES))
        local_roots = _find_local_components(
            edges.coalesce(num_chunks), seed=len(leader_mappings)
        )
        if num_chunks == 1:
            break
        first_root = min_by("root", xxhash64("root", lit(len(leader_mappings))))
        leaders = materialize(
            local_roots.groupBy("node").agg(first_root.alias("leader")), "leaders"
        )
        leader_mappings.append(leaders)
        # The root join key can be skewed, whereas a node appears at most once per chunk.
        with_root_leaders = lookup_join(
            local_roots, leaders.toDF("root", "b"), "root", "inner"
        )
        edges = with_root_leaders.join(leaders.toDF("node", "a"), "node")

    groups = local_roots
    for leaders in reversed(leader_mappings):
        resolved = lookup_join(leaders, groups.toDF("leader", "group"), "leader")
        groups = resolved.select("node", coalesce("group", "leader"))
    return groups.toDF("node", "group")


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``root``, the reachable node with the lowest hash, per edge chunk."""
    hashed = edges.withColumns(
        {f"{endpoint}_order": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_roots = hashed.mapInArrow(
        _find_roots_by_chunk, f"node {node_type}, root {node_type}"
    )
    return materialize(local_roots, "stars")


def _find_roots_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= CHUNK_EDGES:
            yield _find_roots(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _find_roots(pa.Table.from_batches(chunk))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    sort_keys = np.empty(len(endpoints.dictionary), np.int64)
    sort_keys[codes] = np.concatenate([edges["a_order"], edges["b_order"]])
    sort_idx = np.argsort(sort_keys)
    nodes = endpoints.dictionary.take(sort_idx)
    left, right = np.argsort(sort_idx)[codes].reshape(2, -1)

    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
