"""Convert raw documents to token ids: filter, deduplicate lines and documents, mix, and encode.

Each stage reads the previous stage's output. All but the last preserve the document schema.
Stage 2 drops rows with a null or duplicate ``doc_id``, and stage 4 drops documents with no words.
Every stage accepts empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR [STORE]
"""

from __future__ import annotations

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.llm import byte_bpe
from secondcart.llm.corpus import read_corpus_table
from secondcart.llm.lines import drop_repeated_lines
from secondcart.llm.mixing import sample_mixture_documents
from secondcart.llm.near_duplicates import drop_near_duplicates
from secondcart.llm.quality import drop_low_quality, fit_quality_model
from secondcart.llm.queries import ENCODING_RANKS, TRAINING_MIX
from secondcart.llm.stages import resume_stages
from secondcart.llm.vocabularies import vocabulary_path
from secondcart.session import build_session
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import Store

# Use a single epoch so sampling does not reintroduce duplicates. Dropping 20% of the tokens is
# what allows the mixture weights to take effect.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, max_epochs=1, corpus_share=0.8)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to best match the target domain, language and source weights."""
    return sample_mixture_documents(docs, SINGLE_EPOCH_MIX)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    encoded = byte_bpe.encode(docs, vocabulary_path(ENCODING_RANKS))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared Parquet storage.

    If ``store`` is set, stage outputs are persisted there instead, and a rerun on the same input
    files resumes after the last completed stage.
    """
    if store:
        settings = SINGLE_EPOCH_MIX, vocabulary_path(ENCODING_RANKS)
        return resume_stages(Store(spark, store), sf_dir, STAGES, settings)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data_dir, output_dir, *optional_store = sys.argv[1:]
    run(build_session(), data_dir, *optional_store).write.parquet(output_dir)
