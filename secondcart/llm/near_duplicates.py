"""Detect near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute each document's MinHash signature (Broder, 1997) and shingle set digest in one pass.
2. Deduplicate by digest, so exact duplicates add no further cost.
3. Compare the full signatures of documents that share an LSH band. Documents that match closely
   enough, directly or transitively, form a candidate cluster.
4. Build full shingle sets for the candidates only, and link them by exact similarity.
5. Compute connected components with the large-star/small-star algorithm.

Pages that share a template can overfill an LSH bucket without being near duplicates. To avoid
all-pairs comparison, every member of an oversized bucket becomes a candidate, and the group is then
split by its rare shingles; see ``crowds``.

No text is shuffled for this, and there are no false positives. The false negative probability per
link is at most ``MISS_PROBABILITY`` for banding and the same again for signature comparison, and is
much lower above the threshold.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.config import SEED
from secondcart.llm.batches import (
    Kernel,
    map_arrow_batches,
    flatten_text_bytes,
    to_list_array,
    lengths_to_offsets,
    sorted_unique,
)
from secondcart.llm.components import connected_components
from secondcart.llm.corpus import deduplicate_by_id, whole_text, join_on_ids
from secondcart.llm.crowds import find_candidate_groups
from secondcart.llm.linking import spanning_links
from secondcart.sources.scratch import materialize

MISS_PROBABILITY = 1e-6

# When sizing comparison blocks, a document with more shingles than this counts as multiple rows.
TYPICAL_SHINGLES = 512

# Number of matrix columns processed at a time, so that they fit in the CPU cache.
STRIP_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words has one shingle, and a text with no words has none.

    Attributes:
        threshold: minimum Jaccard similarity for two documents to be linked.
        block_rows: documents on each side of a task's comparison block. Does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 128
    block_rows: int = 1024
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size that keeps misses at the threshold within ``MISS_PROBABILITY``."""
        sizes = range(1, self.n_hashes + 1)
        miss_probs = {
            rows: (1 - self.threshold**rows) ** (self.n_hashes // rows)
            for rows in sizes
        }
        return max(
            (rows for rows in sizes if miss_probs[rows] <= MISS_PROBABILITY), default=1
        )

    @property
    def min_agreement(self) -> int:
        """The number of matching MinHash values a pair at the threshold almost always reaches."""
        n, p = self.n_hashes, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= MISS_PROBABILITY for tail in itertools.accumulate(pmf))


DEFAULT_MINHASH = MinHashConfig()


def near_duplicate_components(
    docs: DataFrame, config: MinHashConfig = DEFAULT_MINHASH
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` per document.

    Texts that are null or have no words are never linked. Rows with a null ``doc_id`` are dropped,
    the rest are deduplicated by ``doc_id``, and extra columns are ignored.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", whole_text())), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = DEFAULT_MINHASH
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = _assign_components(docs.select("doc_id", whole_text()), config)
    return join_on_ids(
        docs, components.filter("NOT kept").select("doc_id"), "left_anti"
    )


def _assign_components(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    sketch_cols = ["n_shingles", "signature", "bands"]
    schema = "digest binary, n_shingles long, signature binary, bands array<long>"
    sketches = materialize(
        map_arrow_batches(
            texts, ["doc_id"], schema, lambda: _make_minhash_kernel(config)
        ),
        "minhash",
    )
    grouped = sketches.filter("n_shingles > 0").groupBy("digest")
    distinct = materialize(
        grouped.agg(
            F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in sketch_cols]
        ),
        "sets",
    )

    candidates = connected_components(_signature_links(distinct, config))
    components = connected_components(_exact_links(texts, candidates, config))

    by_digest = distinct.join(components, "node", "left").select(
        "digest", "node", "component"
    )
    component = F.coalesce("component", "node", "doc_id")
    return sketches.join(by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _signature_links(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Link sets that share a band and enough MinHash values, and all sets in oversized buckets."""
    min_matches = config.min_agreement
    width = config.n_hashes

    def match_signatures(left: pa.Array, right: pa.Array) -> np.ndarray:
        lhs, rhs = (
            flatten_text_bytes(side)[0].reshape(-1, width) for side in (left, right)
        )
        return np.array(
            [(rhs == sig).sum(axis=1, dtype=np.uint16) >= min_matches for sig in lhs]
        )

    block_fraction = F.lit(1 / config.block_rows).alias("fills")
    buckets = sketches.select(F.explode("bands").alias("group"), "node", block_fraction)
    signatures = sketches.selectExpr("node", "signature AS payload")
    return spanning_links(
        buckets, signatures, match_signatures, link_crowds=lambda links: links
    )


def _exact_links(
    texts: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Link candidates within a cluster whose exact Jaccard similarity meets the threshold."""
    n_words = config.shingle_words
    threshold = Fraction(config.threshold).limit_denominator(10**6)

    def build_shingles(batch: pa.RecordBatch) -> list:
        sets = list(_shingle_sets(batch["text"], n_words))
        return [
            to_list_array([len(s) for s in sets], np.concatenate(sets).view(np.int64))
        ]

    def is_similar(left: pa.Array, right: pa.Array) -> np.ndarray:
        overlap = _intersection_sizes(left, right)
        size_sum = np.add.outer(
            left.value_lengths().to_numpy(), right.value_lengths().to_numpy()
        )
        return threshold.denominator * overlap >= threshold.numerator * (
            size_sum - overlap
        )

    candidate_texts = join_on_ids(
        texts.withColumnRenamed("doc_id", "node"), candidates.select("node")
    )
    shingled = map_arrow_batches(
        candidate_texts, ["node"], "payload array<long>", lambda: build_shingles
    )
    sets = materialize(shingled, "shingles")
    block_fraction = F.ceil(F.size("payload") / TYPICAL_SHINGLES) / config.block_rows
    sizes = sets.select("node", F.least(block_fraction, F.lit(1)).alias("fills"))

    def link_oversized_groups(oversized: DataFrame) -> DataFrame:
        regrouped = find_candidate_groups(
            join_on_ids(sets, oversized.select("node")), threshold
        )
        return spanning_links(regrouped.join(sizes, "node"), sets, is_similar)

    members = candidates.toDF("node", "group").join(sizes, "node")
    return spanning_links(members, sets, is_similar, link_oversized_groups)


def _make_minhash_kernel(config: MinHashConfig) -> Kernel:
    """Build a kernel that computes each text's digest, shingle count, signature and band hashes.

    Hash i of shingle x is the high bits of a[i] * x + b[i] modulo 2 ** 64, a universal hash family.
    Bands use the full MinHash values. The signature keeps one byte of each (b-bit MinHash; Li and
    König, 2010), which can only increase the apparent similarity of two documents.
    """
    rng = np.random.default_rng(config.seed)
    rows = config.band_rows
    a, b, band_coeffs = (
        rng.integers(2**64, size=(3, config.n_hashes, 1), dtype=np.uint64) | 1
    )
    n_bands = config.n_hashes // rows

    def kernel(batch: pa.RecordBatch) -> list:
        minima = np.full((len(batch), config.n_hashes), 2**64 - 1, np.uint64)
        digests, sizes = [], []
        for doc_minima, shingles in zip(
            minima, _shingle_sets(batch["text"], config.shingle_words)
        ):
            digests.append(xxhash.xxh3_128_digest(shingles))
            sizes.append(len(shingles))
            for start in range(0, len(shingles), STRIP_SIZE):
                hashed = a * shingles[start : start + STRIP_SIZE]
                hashed += b
                np.minimum(doc_minima, hashed.min(axis=1), out=doc_minima)
        signatures = [row.tobytes() for row in (minima >> 24).astype(np.uint8)]
        bands = (
            ((minima >> 24) * band_coeffs.T)[:, : n_bands * rows]
            .reshape(-1, rows)
            .sum(axis=1)
        )
        return [
            digests,
            sizes,
            signatures,
            to_list_array([n_bands] * len(batch), bands.view(np.int64)),
        ]

    return kernel


def _shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(non_empty).dictionary_encode()
    text_indices = split.value_parent_indices().filter(non_empty).to_numpy()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.zeros(len(text_indices) + n_words * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_indices)) + n_words * text_indices] = hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(len(padded) - n_words, np.uint64)
    for offset in range(n_words):
        shingles ^= shingles >> 29
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += padded[offset : offset + len(shingles)]

    lengths = np.bincount(text_indices, minlength=len(texts))
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    for start, count in zip(lengths_to_offsets(lengths + n_words), counts):
        yield sorted_unique(shingles[start : start + count])


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets.

    Multiplies incidence matrices over the elements present on both sides. If the inputs are equal,
    elements that occur in only one set are also skipped, so the diagonal is undercounted.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    elements = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    counts = [np.bincount(side, minlength=len(encoded.dictionary)) for side in elements]
    is_shared = np.minimum(*counts) > left.equals(right)
    col_index = np.cumsum(is_shared) - 1

    def iter_tiles(sets: pa.ListArray, ids: np.ndarray) -> Iterator[np.ndarray]:
        positions = np.flatnonzero(is_shared[ids])
        positions = positions[np.argsort(ids[positions])]
        rows = sets.value_parent_indices().to_numpy()[positions]
        columns = col_index[ids[positions]]
        for start in range(0, is_shared.sum(), STRIP_SIZE):
            entries = slice(*np.searchsorted(columns, [start, start + STRIP_SIZE]))
            incidence = np.zeros((len(sets), STRIP_SIZE), np.float32)
            incidence[rows[entries], columns[entries] - start] = 1
            yield incidence

    sizes = np.zeros((len(left), len(right)))
    for left_tile, right_tile in zip(
        iter_tiles(left, elements[0]), iter_tiles(right, elements[1])
    ):
        sizes += left_tile @ right_tile.T
    return sizes.astype(np.int64)
