import random
import re

import numpy as np
import pytest

from halfstar.llm import lookups
from halfstar.llm.queries import simhash_groups
from halfstar.llm.simhash import find_spanning_edges
from halfstar.sources.tables import create_local_table


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_close_pairs(fingerprints, distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_oversized_buckets_preserves_components(spark, distance):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    flippable_bits = [63, *rng.sample(range(63), 24)]
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(1, 6)))
        for _ in range(400)
    }
    fingerprints = np.array(list(variants), np.uint64).view(np.int64).tolist()

    edges = find_spanning_edges(
        create_local_table(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        bucket_size=30,
    ).collect()
    expected = reference_component_labels(
        fingerprints,
        brute_force_close_pairs(dict(zip(fingerprints, fingerprints)), distance),
    )
    assert reference_component_labels(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_chain_spanning_multiple_shards_gets_one_label(spark):
    edges_df = create_local_table(
        spark, [(node, node + 2) for node in range(200)], "a bigint, b bigint"
    )
    labels = dict(
        lookups.label_connected_components(edges_df, links_per_shard=70)
        .select("node", "label")
        .collect()
    )
    assert labels == {node: labels[node % 2] for node in range(202)}
    assert labels[0] != labels[1]
