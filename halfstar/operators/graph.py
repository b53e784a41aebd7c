"""K-core and connected components of the bipartite user-item graph, in which each rating is an edge.

Both algorithms alternate global steps in Spark with local steps on shards of bounded size. The local
steps iterate to convergence, resolving long chains that would otherwise cost one pass over the data per edge.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, release, temporary_tables

CORE_DEGREE = 10
EDGES_PER_SHARD = 200_000

# Nodes whose degree is below this multiple of the minimum degree are at risk of cascading removal.
FRAGILE_FACTOR = 3

_SIDES = ("user", "item")
_NODE = ["side", "id"]


def compute_k_core(
    ratings: DataFrame,
    min_degree: int = CORE_DEGREE,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Find the largest set of distinct user-item pairs in which every node has at least ``min_degree`` neighbours.

    Returns the pairs with ``user_degree`` and ``item_degree``, counted within the core. The edges are materialized
    once. Each iteration removes the nodes that drop below ``min_degree`` and updates only their neighbours' degrees.
    """
    edges = materialize(ratings.select("user_id", "item_id").distinct())
    nodes = materialize(_count_degrees({side: edges for side in _SIDES}, "degree"))
    degree = col("degree")
    is_below_min = degree < min_degree
    is_at_risk = degree < FRAGILE_FACTOR * min_degree
    at_risk_degree_sums = [
        F.sum(when(is_at_risk & (col("side") == side), degree).otherwise(0))
        for side in _SIDES
    ]
    while True:
        n_below_min, max_at_risk_edges = nodes.agg(
            count_if(is_below_min), least(*at_risk_degree_sums)
        ).first()
        if n_below_min == 0:
            return _with_degrees(edges, nodes)
        shard = pmod(xxhash64("user_id"), 1 + max_at_risk_edges // edges_per_shard)
        shards = (
            _with_degrees(edges, nodes.filter(is_at_risk))
            .withColumn("shard", shard)
            .groupBy("shard")
        )
        peeled_nodes = shards.applyInArrow(
            lambda rows: _peel_shard(rows, min_degree), "side string, id bigint"
        )
        with temporary_tables() as keep:
            removed_nodes = materialize(
                nodes.filter(is_below_min).select(*_NODE).union(peeled_nodes)
            )
            previous_nodes, nodes = nodes, keep(
                materialize(_remove_nodes(nodes, removed_nodes, edges))
            )
        release(previous_nodes)


def connected_components(
    ratings: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return one row per component: ``component_id`` (its minimum user id), ``n_users``, ``n_items``, ``n_ratings``.

    Each user is first merged into one of their items. Edges are then contracted repeatedly, summing
    the counts of the merged nodes, until no edges remain.
    """
    users = materialize(
        ratings.groupBy("user_id").agg(
            F.min("item_id").alias("node"), F.count("*").alias("n")
        )
    )
    item_edges = ratings.join(users, "user_id").select(
        col("node").alias("a"), col("item_id").alias("b")
    )
    item_edges = materialize(item_edges.distinct())
    user_totals = users.selectExpr(
        "node", "user_id AS component_id", "1 AS n_users", "n AS n_ratings"
    )
    item_totals = item_edges.selectExpr("b AS node", "1 AS n_items").distinct()
    nodes = _aggregate_nodes(
        user_totals.unionByName(item_totals, allowMissingColumns=True)
    )

    edges = item_edges.filter(col("a") != col("b"))
    for step in count():
        n_edges = edges.count()
        if n_edges == 0:
            break
        roots = materialize(
            find_shard_roots(edges, math.ceil(n_edges / edges_per_shard), step)
        )
        contracted = replace_with_roots(
            replace_with_roots(edges, "a", roots), "b", roots
        ).filter(col("a") != col("b"))
        contracted = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        totals = _aggregate_nodes(replace_with_roots(nodes, "node", roots))
        stale_tables = (nodes, edges, roots)
        nodes, edges = run_concurrently(
            ratings.sparkSession, materialize, [totals, contracted]
        )
        release(*stale_tables)
    return nodes.drop("node")


def _select_side(nodes: DataFrame, side: str) -> DataFrame:
    renames = {"id": f"{side}_id", "degree": f"{side}_degree"}
    return nodes.filter(col("side") == side).drop("side").withColumnsRenamed(renames)


def _count_degrees(edges_by_side: dict[str, DataFrame], output_col: str) -> DataFrame:
    """Count each node's edges in the table for its side, as ``output_col``."""
    endpoints = (
        df.select(lit(side).alias("side"), col(f"{side}_id").alias("id"))
        for side, df in edges_by_side.items()
    )
    return (
        DataFrame.union(*endpoints).groupBy(*_NODE).agg(F.count("*").alias(output_col))
    )


def _with_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges between ``nodes``, with the degrees of both endpoints."""
    joined = edges.join(_select_side(nodes, "item"), "item_id").join(
        _select_side(nodes, "user"), "user_id"
    )
    return joined.select("user_id", "item_id", "user_degree", "item_degree")


def _remove_nodes(
    nodes: DataFrame, removed_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Drop ``removed_nodes`` and decrement the degrees of their remaining neighbours."""
    side_pairs = zip(_SIDES, reversed(_SIDES))
    removed_edges = {
        side: edges.join(_select_side(removed_nodes, other), f"{other}_id", "left_semi")
        for side, other in side_pairs
    }
    remaining = nodes.join(removed_nodes, _NODE, "left_anti").join(
        _count_degrees(removed_edges, "loss"), _NODE, "left"
    )
    return remaining.select(
        *_NODE, (col("degree") - zeroifnull("loss")).alias("degree")
    )


def _peel_shard(shard: pa.Table, min_degree: int) -> pa.Table:
    """Return the nodes that peeling pushes below ``min_degree``, even if all edges outside the shard remain."""
    ids, endpoints, degrees = [], [], []
    for side in _SIDES:
        unique_ids, first_idx, inverse = np.unique(
            shard[f"{side}_id"].to_numpy(), return_index=True, return_inverse=True
        )
        endpoints.append(inverse + sum(map(len, ids)))
        ids.append(unique_ids)
        degrees.append(shard[f"{side}_degree"].to_numpy()[first_idx])
    active_edges = np.stack(endpoints)
    initial_degrees = np.concatenate(degrees)
    current_degrees = initial_degrees.copy()
    while (
        is_removed := (current_degrees[active_edges] < min_degree).any(axis=0)
    ).any():
        np.subtract.at(current_degrees, active_edges[:, is_removed].ravel(), 1)
        active_edges = active_edges[:, ~is_removed]
    nodes = pa.table(
        {"side": np.repeat(_SIDES, list(map(len, ids))), "id": np.concatenate(ids)}
    )
    return nodes.filter(
        (current_degrees < min_degree) & (initial_degrees >= min_degree)
    )


def find_shard_roots(edges: DataFrame, n_shards: int, step: int) -> DataFrame:
    """Map each ``member`` to its root (``leader``), the lowest-priority node connected to it within any one shard.

    Priorities are random and reseeded in each step, so even a path graph shrinks by a constant fraction per step.
    """
    prioritized = edges.withColumns(
        {
            f"priority_{endpoint}": xxhash64(lit(step), endpoint)
            for endpoint in ("a", "b")
        }
    )
    sharded = prioritized.withColumn(
        "shard", pmod(xxhash64("a", "b"), n_shards)
    ).groupBy("shard")
    local_roots = sharded.applyInArrow(
        _find_local_roots, "member bigint, leader bigint, priority bigint"
    )
    return local_roots.groupBy("member").agg(
        min_by("leader", "priority").alias("leader")
    )


def _find_local_roots(shard: pa.Table) -> pa.Table:
    """Run union-find within one shard, with the nodes indexed in priority order."""
    endpoints = np.concatenate([shard["a"].to_numpy(), shard["b"].to_numpy()])
    nodes, first_idx, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priorities = np.concatenate(
        [shard["priority_a"].to_numpy(), shard["priority_b"].to_numpy()]
    )[first_idx]
    order = np.argsort(priorities)
    nodes = nodes[order]
    priorities = priorities[order]
    root = label_components(len(nodes), *np.argsort(order)[inverse].reshape(2, -1))
    return pa.table(
        {"member": nodes, "leader": nodes[root], "priority": priorities[root]}
    )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node index in its component, using root hooking and path compression."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined = rows.join(roots.withColumnRenamed("member", column), column, "left")
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")


def _aggregate_nodes(nodes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_users", "n_items", "n_ratings"))
    return nodes.groupBy("node").agg(F.min("component_id").alias("component_id"), *sums)
