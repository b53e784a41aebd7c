from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from halfstar.operators import graph
from halfstar.operators.graph import (
    EDGES_PER_SHARD,
    connected_components,
    compute_k_core,
)
from halfstar.queries.inputs import load_valid_ratings
from halfstar.queries.structure import dense_rating_core, rating_graph_components
from tests.support import collect_sorted_rows, table


def make_ratings_df(spark, pairs):
    return table(spark, "ratings", [(user, item, 3.0, 0) for user, item in pairs])


def collect_user_item_pairs(spark, data_dir):
    return collect_sorted_rows(
        load_valid_ratings(spark, data_dir), "user_id", "item_id"
    )


def reference_k_core(pairs, k):
    pairs = set(pairs)
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in pairs), Counter(
            item for _, item in pairs
        )
        remaining_pairs = {
            (user, item)
            for user, item in pairs
            if min(user_degrees[user], item_degrees[item]) >= k
        }
        if remaining_pairs == pairs:
            return sorted(
                (user, item, user_degrees[user], item_degrees[item])
                for user, item in pairs
            )
        pairs = remaining_pairs


def reference_connected_components(pairs):
    items_by_user = defaultdict(list)
    users_by_item = defaultdict(set)
    for user, item in pairs:
        items_by_user[user].append(item)
        users_by_item[item].add(user)
    components, unvisited = [], set(items_by_user)
    while unvisited:
        users, frontier = set(), {min(unvisited)}
        while frontier:
            users |= frontier
            adjacent_items = {item for user in frontier for item in items_by_user[user]}
            frontier = {
                user for item in adjacent_items for user in users_by_item[item]
            } - users
        rated_items = [item for user in users for item in items_by_user[user]]
        components.append(
            (min(users), len(users), len(set(rated_items)), len(rated_items))
        )
        unvisited -= users
    return components


def test_dense_rating_core_matches_reference(spark, any_dir):
    assert collect_sorted_rows(dense_rating_core(spark, any_dir)) == reference_k_core(
        collect_user_item_pairs(spark, any_dir), 10
    )


@pytest.mark.parametrize(
    "length, edges_per_shard", [(500, EDGES_PER_SHARD), (5, 8)], ids=["deep", "sharded"]
)
def test_k_core_peels_chain_and_keeps_dense_block(spark, length, edges_per_shard):
    block = [(user, item) for user in range(4) for item in range(4)]
    chain = [
        (user, user - offset) for user in range(4, 4 + length) for offset in range(3)
    ]
    core_df = compute_k_core(make_ratings_df(spark, block + chain), 3, edges_per_shard)
    assert collect_sorted_rows(core_df) == [(*pair, 4, 4) for pair in block]


def test_k_core_peels_chain_across_shards_without_rematerializing_edges(
    spark, monkeypatch
):
    materialized = []
    original_materialize = graph.materialize

    def spy_materialize(df):
        result = original_materialize(df)
        materialized.append(
            (result.columns, [Path(urlparse(uri).path) for uri in result.inputFiles()])
        )
        return result

    monkeypatch.setattr(graph, "materialize", spy_materialize)
    block = [(user, item) for user in range(4) for item in range(4)]
    chain = [(user, user - offset) for user in range(4, 20) for offset in range(3)]
    core_df = compute_k_core(
        make_ratings_df(spark, block + chain), 3, edges_per_shard=10
    )
    assert collect_sorted_rows(core_df) == [(*pair, 4, 4) for pair in block]
    assert (
        len(materialized) > 10
        and sum("item_id" in columns for columns, _ in materialized) == 1
    )
    assert sum(files[0].exists() for _, files in materialized) == 2


def test_k_core_can_be_empty(spark):
    assert (
        collect_sorted_rows(
            compute_k_core(
                make_ratings_df(spark, [(user, 1) for user in range(50)] * 2)
            )
        )
        == []
    )


def test_rating_graph_components_match_reference(spark, any_dir):
    assert collect_sorted_rows(
        rating_graph_components(spark, any_dir)
    ) == reference_connected_components(collect_user_item_pairs(spark, any_dir))


@pytest.mark.parametrize("edges_per_shard", [EDGES_PER_SHARD, 150])
def test_long_chains_are_connected_and_equal_user_and_item_ids_are_distinct_nodes(
    spark, edges_per_shard
):
    chains = [(user, user + step) for user in range(1000) for step in (0, 2)]
    pairs = [*chains, (-1, -2), (-2, -1), (-2, -1), (2**62, 2**62)]
    assert collect_sorted_rows(
        connected_components(make_ratings_df(spark, pairs), edges_per_shard)
    ) == reference_connected_components(pairs)
