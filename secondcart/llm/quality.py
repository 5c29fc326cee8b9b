"""Classify document quality from raw bytes, using the model defined in ``byte_network``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.config import SEED
from secondcart.llm.batches import (
    map_arrow_batches,
    flatten_text_bytes,
    lengths_to_offsets,
)
from secondcart.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from secondcart.llm.corpus import bounded_sample, deduplicate_by_id, whole_text
from secondcart.sources import files
from secondcart.sources.scratch import materialize

MIN_GOOD_SCORE = 0.7
MAX_FIT_DOCS = 8192
MAX_FIT_CHUNKS = 12
N_STEPS = 600


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_fit_docs: int = MAX_FIT_DOCS,
    max_fit_chunks: int = MAX_FIT_CHUNKS,
    n_steps: int = N_STEPS,
    seed: int = SEED,
) -> ByteNetwork:
    """Train a binary classifier on texts joined to their 0/1 ``labels`` by ``doc_id``.

    Training samples at most ``max_fit_docs`` labelled documents and at most ``max_fit_chunks``
    evenly spaced chunks from each, up to 19 MB by default. Null ids and other label values are
    ignored, and conflicting labels resolve to 0. If the sample has only one class, the model always
    predicts that class; if it is empty, every text passes.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
    )
    matched = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled = F.broadcast(bounded_sample(matched, "doc_id", max_fit_docs, seed))

    def sample_chunks(batch: pa.RecordBatch) -> list:
        chunks, counts = split_into_chunks(batch["text"])
        indices_per_doc = (
            offset
            + np.linspace(0, count - 1, min(count, max_fit_chunks)).round().astype(int)
            for offset, count in zip(lengths_to_offsets(counts), counts)
        )
        return [[chunks[indices].tobytes() for indices in indices_per_doc]]

    texts = (
        docs.select("doc_id", "text")
        .join(sampled, "doc_id")
        .withColumn("text", whole_text())
    )
    chunked = map_arrow_batches(
        texts, ["doc_id", "label"], "chunks binary", lambda: sample_chunks
    )
    examples = (
        deduplicate_by_id(materialize(chunked, "examples")).toArrow().sort_by("doc_id")
    )
    targets = examples["label"].to_numpy()
    if len(set(targets)) < 2:
        return ByteNetwork.untrained(targets.min(initial=1), seed)
    data, offsets = flatten_text_bytes(examples["chunks"].combine_chunks())
    counts = np.diff(offsets) // CHUNK_BYTES
    return ByteNetwork.fit(
        data.reshape(-1, CHUNK_BYTES), counts, targets, n_steps, seed
    )


def save_quality_model(spark: SparkSession, model: ByteNetwork, path: str) -> None:
    """Write the weights to a new JSON file, so that later batches are scored consistently."""
    files.write_json(
        spark, path, {name: arr.tolist() for name, arr in model._asdict().items()}
    )


def load_quality_model(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a saved model, which reproduces the original model's scores exactly."""
    weights = {
        name: np.array(values) for name, values in files.read_json(spark, path).items()
    }
    return ByteNetwork(**weights | {"filters": weights["filters"].astype(np.float32)})


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and a full-text ``score`` from 0 to 1 for every row, regardless of its id.

    Null text is scored as an empty string, and extra columns are ignored.
    """
    return _score_rows(docs.select("doc_id", whole_text()), ["doc_id"], model)


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = MIN_GOOD_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged."""
    row_struct = F.struct("*").withField("text", F.col("text").isNotNull()).alias("row")
    scored = _score_rows(docs.select(row_struct, whole_text()), ["row", "text"], model)
    restored = F.col("row").withField("text", F.when(F.col("row.text"), F.col("text")))
    return (
        scored.filter(F.col("score") >= min_score)
        .select(restored.alias("row"))
        .select("row.*")
    )


def _score_rows(
    df: DataFrame, passthrough_cols: list[str], model: ByteNetwork
) -> DataFrame:
    def kernel(batch: pa.RecordBatch) -> list:
        # Round off floating-point noise that would make a text's score depend on its batch.
        return [model.probabilities(batch["text"]).round(9)]

    return map_arrow_batches(df, passthrough_cols, "score double", lambda: kernel)
