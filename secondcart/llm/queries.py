"""Entry points that run each corpus operator on a full table in the data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.llm import byte_bpe
from secondcart.llm.chat import render_perspectives
from secondcart.llm.corpus import deduplicate_by_id, read_corpus_table
from secondcart.llm.fingerprints import fingerprint_documents
from secondcart.llm.licenses import MIN_CONTAINMENT, scan_licenses
from secondcart.llm.lines import MIN_KEY_CHARS, deduplicate_lines
from secondcart.llm.mixing import MixtureConfig, build_mixture
from secondcart.llm.near_duplicates import MinHashConfig, near_duplicate_components
from secondcart.llm.neighbours import nearest_neighbours
from secondcart.llm.quality import (
    MAX_FIT_DOCS,
    MIN_GOOD_SCORE,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from secondcart.llm.token_counts import count_tokens
from secondcart.llm.vocabularies import vocabulary_path
from secondcart.sources.scratch import materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

# The budget equals the corpus token count. Curated sources and smaller languages are upsampled.
TRAINING_MIX = MixtureConfig(
    domains={
        "src1": "reference",
        "src2": "reference",
        "src3": "reference",
        "src4": "books",
        "src5": "books",
        "src6": "forums",
        "src7": "forums",
        "src8": "forums",
    },
    weights={"web": 11, "reference": 4, "books": 3, "forums": 2, "en": 3},
    max_epochs=3,
)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document. Identical texts have the same fingerprint."""
    return fingerprint_documents(read_corpus_table(spark, data_dir))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of ids divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Group exact and near duplicates, and flag the document to keep in each group."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir), MinHashConfig(threshold)
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = COUNTING_TOKENIZER,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count tokens per document, and flag documents that exceed the context length ``limit``."""
    path = vocabulary_path(tokenizer, tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_line_removal(
    spark: SparkSession, data_dir: str, *, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Drop lines seen in an earlier document, and return a digest of each remaining text."""
    cleaned = deduplicate_lines(read_corpus_table(spark, data_dir), min_key_chars)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text", "kept")
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, *, speaker: str = "role"
) -> DataFrame:
    """Render every conversation from each participant's perspective, with its training spans."""
    return render_perspectives(
        read_corpus_table(spark, data_dir, "conversations"), speaker
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_fit_docs: int = MAX_FIT_DOCS,
    load_model: str | None = None,
    save_model: str | None = None,
) -> DataFrame:
    """Train a quality model with a quarter of the labels held out, and score every document.

    ``save_model`` is the path of a new file for the model. ``load_model`` loads a saved model
    instead of training one, so no labels are needed.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    if load_model:
        model = load_quality_model(spark, load_model)
    else:
        labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        model = fit_quality_model(docs, labels, max_fit_docs=max_fit_docs)
    if save_model:
        save_quality_model(spark, model, save_model)
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: str = ENCODING_RANKS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded bytes."""
    path = vocabulary_path(ranks, tokenizer_dir)
    encoded = byte_bpe.encode(read_corpus_table(spark, data_dir), path).select(
        "*",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ","), "ids"),
    )
    decoded = byte_bpe.decode(encoded, path)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", _sha256("decoded", "decoded")
    )


def license_findings(
    spark: SparkSession, data_dir: str, *, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Label each document with the licences that it names or quotes."""
    return scan_licenses(
        read_corpus_table(spark, data_dir), min_containment=min_containment
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    total_tokens: int | None = None,
    tokenizer: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample the training mixture, returning each epoch's documents and the tokens used from each.

    The budget is ``total_tokens``, which defaults to the corpus token count. Tokens are counted
    with the ``tokenizer`` file if given; otherwise word counts are used.
    """
    docs = read_corpus_table(spark, data_dir)
    config = replace(TRAINING_MIX, total_tokens=total_tokens)
    if not tokenizer:
        return build_mixture(docs, config).draws
    docs = deduplicate_by_id(docs)
    counts = count_tokens(docs, vocabulary_path(tokenizer, tokenizer_dir))
    doc_sizes = materialize(
        docs.select("doc_id", "lang", "source").join(counts, "doc_id"), "tokens"
    )
    return build_mixture(doc_sizes, config, F.col("n_tokens")).draws


def _sha256(column: str | Column, prefix: str) -> Column:
    return F.sha2(column, 256).alias(f"{prefix}_sha256")
