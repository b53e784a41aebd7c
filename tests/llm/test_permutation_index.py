import numpy as np
import pytest
from halfstar.llm.corpus import read_table
from halfstar.llm.permutation_index import footrule_distances
from halfstar.llm.queries import nearest_vectors
from tests.support import collect_sorted_rows


def validate_and_compute_recall(results, vectors, query_ids):
    """Assert that ranks, ordering and scores are correct, then return recall@5."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 6)
    ]
    for start in range(0, len(results), 5):
        query_id, neighbours = results[start][0], [
            (-score, vec_id) for _, _, vec_id, score in results[start : start + 5]
        ]
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_id)]))
        del cosines[query_id]
        assert neighbours == sorted(set(neighbours))
        assert all(
            -score == pytest.approx(cosines[vec_id], abs=1e-12)
            for score, vec_id in neighbours
        )
        hits += sum(
            cosines[vec_id] >= sorted(cosines.values())[-5] - 1e-12
            for _, vec_id in neighbours
        )
    return hits / len(results)


def test_recall_on_stored_embeddings(spark, data_dir):
    vectors = dict(
        collect_sorted_rows(
            read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    results = collect_sorted_rows(
        nearest_vectors(spark, data_dir), "query_id", "rank", "vec_id", "score"
    )
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
        >= 0.9
    )


def test_footrule_distance_equals_sum_of_absolute_rank_differences():
    prefixes = np.array(
        [np.random.default_rng(seed).permutation(12)[:5] for seed in range(20)]
    )
    ranks = np.array(
        [[[*prefix, pivot].index(pivot) for pivot in range(12)] for prefix in prefixes]
    )
    assert (
        footrule_distances(prefixes[:7], prefixes, 12)
        == np.abs(ranks[:7, None] - ranks).sum(axis=2)
    ).all()
