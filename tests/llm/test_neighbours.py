"""Test multi-index hashing against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from secondcart.llm import neighbours, queries
from secondcart.llm.corpus import read_corpus_table
from secondcart.llm.neighbours import BinaryCoder, HammingIndex, SubstringTables
from tests.llm.made_up import table
from tests.support import assert_same_rows, get_sample_dir

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            i: math.sumprod(vectors[query_id], v)
            for i, v in vectors.items()
            if i != query_id
        }
        top_k = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [
            (query_id, rank, i, float(scores[i])) for rank, i in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("radius", [0, 1, 4, 5, 9, 23, 64])
def test_probing_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((3000, 64)) < rng.random((3000, 1)) ** 3
    codes = np.packbits(bits ^ (rng.random(64) < 0.5), axis=1).view(np.int64).ravel()
    tables = SubstringTables(codes, radius)
    for code, query_bits in zip(codes[:40], bits):
        expected = np.flatnonzero((bits != query_bits).sum(axis=1) <= radius)
        assert tables.within_radius(code).tolist() == expected.tolist()


def test_learned_rotation_quantises_better_than_random_rotation(monkeypatch):
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(600, 96)) * np.geomspace(3, 0.1, 96) + 5
    fitted_coder = BinaryCoder.learn(sample)
    monkeypatch.setattr(neighbours, "ROTATION_STEPS", 1)
    margins = [
        np.abs((sample - coder.centre) @ coder.rotation).mean()
        for coder in (fitted_coder, BinaryCoder.learn(sample))
    ]
    assert margins[0] > 1.03 * margins[1]
    assert np.allclose(fitted_coder.rotation.T @ fitted_coder.rotation, np.eye(64))
    assert len(set(fitted_coder.encode(pa.array(list(sample))))) == len(sample)


def test_recall_with_varying_norms_duplicate_vectors_and_multiple_shards(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 24)) * rng.lognormal(0, 0.5, (900, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = table(spark, vectors.items(), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)

    index = HammingIndex.build(vectors_df, max_fit_rows=300, shard_rows=200)
    exact_df = index.exact_search(queries_df, 10)
    assert_same_rows(
        exact_df.drop("hamming").collect(),
        brute_force_knn(vectors, range(0, 900, 10), 10),
    )
    result_df = index.search(
        queries_df, 10, index.radius_for(queries_df, 10, 0.97, n_probes=50)
    )
    assert (
        result_df.count() == 900
        and neighbours.measure_recall(result_df, exact_df) >= 0.9
    )


def test_skips_invalid_vectors_and_widens_search_when_fewer_than_k_candidates(spark):
    valid = {0: [1.0, 0.0], 1: [-1.0, 0.5], 2: [2.0, 1.0], 3: [2.0, 1.0], 4: [3.0, 0.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [
        *(valid | {4: [3.0]}).items(),
        *enumerate(invalid, 5),
        (2, valid[2]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(spark, rows, SCHEMA)
    result_df = HammingIndex.build(vectors_df).search(vectors_df, 20, radius=14)
    assert_same_rows(
        result_df.drop("hamming").collect(), brute_force_knn(valid, valid, 20)
    )


def test_reloaded_index_returns_same_results(spark, tmp_path):
    vectors_df = table(
        spark,
        enumerate(np.random.default_rng(2).normal(size=(200, 8)).tolist()),
        SCHEMA,
    )
    index = HammingIndex.build(vectors_df, shard_rows=80)
    index.save(str(tmp_path))
    loaded_index = HammingIndex.load(spark, str(tmp_path))
    queries_df = vectors_df.filter("vec_id < 20")
    assert loaded_index.n_shards == 3
    assert_same_rows(
        loaded_index.search(queries_df, 3, 24).collect(),
        index.search(queries_df, 3, 24).collect(),
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], SCHEMA)
    assert neighbours.nearest_neighbours(empty_df, empty_df, 5).collect() == []


def test_query_meets_target_recall_on_sample(spark):
    data_dir = get_sample_dir("sf0.1")
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(vectors_df.collect())
    expected = brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = set(
        queries.embedding_neighbours(spark, data_dir)["query_id", "vec_id"].collect()
    )
    assert len(actual) == len(expected)
    assert np.mean([(query_id, i) in actual for query_id, _, i, _ in expected]) >= 0.95
