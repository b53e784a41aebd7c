"""Tests for near-duplicate embedding detection, checked against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, when

from halfstar.llm.binary_codes import fit_quantiser, learn_rotation
from halfstar.llm.corpus import read_table
from halfstar.llm.embedding_dedup import DedupSettings, find_near_duplicate_vectors
from halfstar.llm.hamming_tables import (
    TILE_KEYS,
    HammingTables,
    retrieve_candidates,
    rebatch_by_tile,
)
from halfstar.llm.queries import embedding_groups
from halfstar.llm.vectors import l2_normalise
from halfstar.sources.tables import create_local_table

SCHEMA = "vec_id bigint, embedding array<double>"


def embeddings(spark, vectors):
    return create_local_table(spark, enumerate(vectors), SCHEMA).coalesce(3)


def rotate_vectors(rng, vectors, cosine):
    """Return randomly rotated unit vectors, each with cosine similarity ``cosine`` to its original."""
    vectors, noise = l2_normalise(vectors), rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = np.array(ids)
    while (
        (
            propagated_ids := np.where(
                adjacency, component_ids, component_ids.max()
            ).min(axis=1)
        )
        != component_ids
    ).any():
        component_ids = propagated_ids
    return sorted(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, component_ids == ids)
    )


def test_embedding_groups_match_brute_force(spark, data_dir):
    ids, vectors = zip(
        *read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    report_df = embedding_groups(spark, data_dir)
    assert (
        report_df.schema[:4].simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert sorted(row[:4] for row in report_df.collect()) == brute_force_dedup(
        ids, np.array(vectors)
    )


def test_clusters_duplicates_and_chains_match_brute_force_with_small_tiles(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((600, 48))
    chain = [rng.standard_normal((1, 48))]
    for _ in range(30):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    cluster = rotate_vectors(rng, base_vectors[[0] * 500], 0.995)
    border_points = rotate_vectors(rng, base_vectors[[0] * 4], 0.968)
    near_misses = rotate_vectors(rng, base_vectors[100:200], 0.9499)
    parts = [
        base_vectors,
        *chain,
        cluster,
        cluster[:50],
        border_points,
        base_vectors[[1] * 300],
        3 * base_vectors[1:20],
        near_misses,
    ]
    vectors = rng.permutation(np.vstack(parts))
    result = find_near_duplicate_vectors(
        embeddings(spark, vectors), settings=DedupSettings(miss_rate=1e-7, tile_rows=40)
    )
    assert sorted(result.groups.collect()) == brute_force_dedup(
        range(len(vectors)), vectors
    )
    assert result.recall == 1 and result.tables.key_bits == 5


@pytest.mark.parametrize("offset", [0, 1], ids=["spread out", "in a cone"])
def test_finds_pairs_just_above_threshold_and_none_below(spark, offset):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((1_500, 96)) + offset
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:1_000], 0.9501),
            rotate_vectors(rng, base_vectors[1_000:], 0.9499),
        ]
    )
    result = find_near_duplicate_vectors(embeddings(spark, vectors))
    n_links = np.array([row.n_links for row in sorted(result.groups.collect())])
    expected_links = np.array(
        [row[1] for row in brute_force_dedup(range(len(vectors)), vectors)]
    )
    assert (n_links <= expected_links).all() and result.tables.key_bits > 0
    assert (
        n_links.sum() / expected_links.sum() == pytest.approx(result.recall, abs=0.01)
        and result.recall >= 0.98
    )


def test_adds_hash_tables_when_recall_is_too_low(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((300, 32))
    embeddings_df = embeddings(
        spark, np.vstack([base_vectors, rotate_vectors(rng, base_vectors, 0.96)])
    )
    result = find_near_duplicate_vectors(
        embeddings_df, settings=DedupSettings(miss_rate=0.4, min_recall=0.99)
    )
    assert result.recall >= 0.99
    assert (
        result.tables.n_tables
        > HammingTables.sized_for(600, math.acos(0.95) / math.pi, 0.4).n_tables
    )


def test_empty_input_returns_no_groups(spark):
    result = find_near_duplicate_vectors(embeddings(spark, []))
    assert (
        result.groups.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result.groups.isEmpty()
    )


def test_tile_count_scales_linearly_with_clique_size(spark):
    clique = when(col("id") >= 10, 10).cast("bigint").alias("clique")
    constant_cols = [
        lit(2).alias("length"),
        lit(bytes(8)).alias("code"),
        array(lit(0)).alias("keys"),
    ]
    codes_df = spark.range(20_010).select(
        col("id").alias("vec_id"), clique, *constant_cols
    )
    postings_df = retrieve_candidates(
        codes_df,
        HammingTables(key_bits=1, n_tables=1, n_bits=64, radius=5),
        tile_rows=100,
    )
    sizes = [row["count"] for row in postings_df.groupBy(*TILE_KEYS).count().collect()]
    assert (
        len(sizes) == 1 + 200
        and max(sizes) < 200
        and sum(sizes) == 20_000 + 10 * len(sizes)
    )


@pytest.mark.parametrize("run_rows", [7, 100, 10_000])
def test_rebatched_tiles_yield_each_candidate_pair_exactly_once(run_rows):
    tables = HammingTables(3, 5, 128, radius=60)
    bits = np.random.default_rng(5).random((200, 128)) < 0.5
    keys = tables.keys(bits)
    codes = np.packbits(bits, axis=1)
    table, key, ids = np.array(
        sorted((table, key, row) for (row, table), key in np.ndenumerate(keys))
    ).T
    zero_cols = dict.fromkeys(["length", "part", "first_part", "second_part"], 0 * ids)
    vector_cols = {
        "vec_id": ids,
        "code": list(map(bytes, codes[ids])),
        "clique": pa.array(0 * ids, mask=ids >= 20),
    }
    postings = pa.table(
        {"table": table, "key": key, **zero_cols, **vector_cols}
    ).to_batches(333)

    batches = rebatch_by_tile(postings, run_rows)
    pairs = np.hstack(
        [
            batch["vec_id"].to_numpy()[np.array(tables.candidates(batch))]
            for batch in batches
        ]
    )
    is_candidate = ((bits[:, None] != bits).sum(axis=2) <= 60) & (
        keys[:, None] == keys
    ).any(axis=2)
    is_candidate[:20, :20] = False
    assert (
        sorted(pairs.T.tolist()) == np.argwhere(np.triu(is_candidate, 1)).tolist() != []
    )


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(4)
    sample = l2_normalise(rng.standard_normal((2_000, 16)) * np.linspace(1, 3, 16) + 2)
    centred = sample - sample.mean(axis=0)
    rotation = np.eye(16)
    errors = []
    for _ in range(10):
        errors.append(np.square(np.sign(centred @ rotation) - centred @ rotation).sum())
        rotation = learn_rotation(centred, rotation, iterations=1)
    assert (np.diff(errors) < 0).all() and np.allclose(
        rotation @ rotation.T, np.eye(16)
    )
    bits = fit_quantiser(sample, n_bits=40, seed=1).bits(sample)
    assert bits.shape == (2_000, 40) and np.abs(bits.mean(axis=0) - 0.5).max() < 0.06


def test_table_sizing_bounds_bucket_size_and_miss_rate():
    for n_rows in (10**6, 10**9):
        tables = HammingTables.sized_for(n_rows, flip_rate=0.1, miss_rate=0.001)
        assert n_rows / 2**tables.key_bits <= 64
        assert (1 - 0.9**tables.key_bits) ** tables.n_tables <= 0.001
