"""Test the byte-level quality classifier's gradients, text coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from secondcart.llm import queries
from secondcart.llm.byte_network import (
    CHUNK_BYTES,
    PADDING,
    ByteNetwork,
    split_into_chunks,
)
from secondcart.llm.corpus import read_corpus_table
from secondcart.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.made_up import make_edge_case_rows, documents, prose, table
from tests.support import assert_same_rows, collect_by_key, get_sample_dir

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words):
    # Deliberately corrupt synthetic text to produce a low-quality example.
    return prose(seed, n_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(i, (prose if i % 3 else junk)(i, 20 + i % 200)) for i in range(100, 400)]
    labels = [(i, int(i % 3 > 0)) for i, _ in texts]
    labels += [(0, 0), (4, 1), (4, 1), (3, None), (None, 1)]
    docs_df = documents(spark, texts + make_edge_case_rows())
    return fit_quality_model(docs_df, table(spark, labels, LABEL_SCHEMA), n_steps=100)


def test_chunks_contain_exactly_the_byte_5grams_of_padded_text():
    def get_ngrams(data):
        return {data[i : i + 5] for i in range(len(data) - 4)}

    texts = [prose(size, 200)[:size] for size in (0, 3, 195, 196, 197, 388, 389, 1000)]
    chunks, counts = split_into_chunks(pa.array(["sliced off", *texts])[1:])
    for text, text_chunks in zip(texts, np.split(chunks, np.cumsum(counts))):
        padded = text.encode().ljust(CHUNK_BYTES, bytes([PADDING]))
        assert set().union(
            *[get_ngrams(chunk.tobytes()) for chunk in text_chunks]
        ) == get_ngrams(padded)


def test_gradients_match_finite_differences():
    normal = np.random.default_rng(0).normal
    network = ByteNetwork(
        *[normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(0.5, 0)]
    )
    texts = pa.array([prose(i, 80)[:300] for i in range(4)])
    labels = np.array([0, 1, 1, 0])
    gradients = network.gradients(split_into_chunks(texts)[0], labels)

    def compute_loss(**overrides):
        return -np.log(
            np.abs(1 - labels - network._replace(**overrides).probabilities(texts))
        ).mean()

    for name, weights, gradient in zip(network._fields, network, gradients):
        step = normal(0, 1e-7, weights.shape)
        central_diff = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_score_weights_start_and_end_of_long_text_equally(model):
    texts = [
        prose(1, 9000),
        prose(1, 1000) + junk(2, 8000),
        junk(2, 1000) + prose(1, 8000),
    ]
    assert (model.probabilities(pa.array(texts)) >= 0.7).tolist() == [True, False, True]


def test_row_score_depends_only_on_its_text(spark, model):
    rows = [*make_edge_case_rows(), (50, junk(0, 50))]
    docs_df = documents(spark, rows)
    score_by_text = {
        text: model.probabilities(pa.array([text or ""])).item() for _, text in rows
    }
    assert_same_rows(
        score_quality(docs_df, model).collect(),
        [(i, score_by_text[t]) for i, t in rows],
    )
    for threshold in (0, 0.7):
        expected = [
            row for row in docs_df.collect() if score_by_text[row.text] >= threshold
        ]
        assert_same_rows(
            drop_low_quality(docs_df, model, threshold).collect(), expected
        )


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(1, 1)], 1), ([(1, 0), (7, 1)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = fit_quality_model(
        documents(spark, [(1, "a")]), table(spark, labels, LABEL_SCHEMA)
    )
    assert model.probabilities(pa.array(["", "b"])) == pytest.approx(
        [score, score], abs=1e-5
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_reloaded_model_reproduces_scores_without_labels(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    model_path = f"{tmp_path}/quality.json"
    read_corpus_table(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    expected_df = queries.quality_scores(spark, data_dir, save_model=model_path)
    result_df = queries.quality_scores(spark, tmp_path, load_model=model_path)
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_held_out_accuracy_meets_target_without_label_leakage(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    predictions = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    held_out_ids = [i for i in predictions if zlib.crc32(str(i).encode()) % 4 == 2]
    assert held_out_ids == [i for i in predictions if predictions[i].held_out]
    is_correct = [
        predictions[r.doc_id].predicted == r.quality
        for r in labels_df.collect()
        if r.doc_id in held_out_ids
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, data_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.quality_scores(spark, tmp_path).collect(), predictions.values()
    )
