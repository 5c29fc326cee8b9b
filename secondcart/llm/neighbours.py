"""Inner product nearest neighbour search using multi-index hashing of learned binary codes.

Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation, and the signs of a rotated
vector form its 64-bit code. The code is split into substrings, each with its own hash table
(Norouzi, Punjani and Fleet, 2012). If two codes differ in at most r bits, one of their m substrings
differs in at most r / m, so probing every table to that distance finds all codes within the radius.
The candidates are then reranked by exact inner product.

Rows are hash-partitioned by id into shards and queries into blocks. Each task processes one shard
and one block, so its memory use is bounded regardless of how many vectors share a code.

Both indexed and query vectors are dropped if they are null, empty or all zero, contain a null or
non-finite value, or have no id. Vectors are deduplicated by id, and shorter ones are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from secondcart.config import SEED
from secondcart.llm.batches import map_arrow_batches, lengths_to_offsets, concat_ranges
from secondcart.llm.corpus import bounded_sample, deduplicate_by_id
from secondcart.operators.reshape import union_by_name
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import StoredTable

CODE_BITS = 64
ROTATION_STEPS = 30

# Substrings of about log2(SHARD_ROWS) bits give one or two rows per bucket.
SUBSTRING_BITS = (13, 13, 13, 13, 12)
SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score", "hamming")


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as binary codes by centring, rotating and taking each component's sign."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, seed: int = SEED) -> BinaryCoder:
        """Fit a rotation of the principal components that minimises binary quantisation error."""
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        projected = centred @ components
        target = np.random.default_rng(seed).normal(
            size=(components.shape[1], CODE_BITS)
        )
        for _ in range(ROTATION_STEPS):
            u, _, vh = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vh
            target = projected.T @ np.sign(projected @ rotation)
        return cls(centre, components @ rotation)

    def encode(self, embeddings: pa.Array) -> np.ndarray:
        """Return a 64-bit code for each vector."""
        signs = (
            as_matrix(embeddings, len(self.centre)) - self.centre
        ) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.int64).ravel()


class SubstringTables:
    """Hash tables for a shard, one per substring, storing row indices sorted by bucket."""

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._codes = codes.view(np.uint64)
        self._radius = radius
        self._tables = []
        for i, (shift, bits) in enumerate(
            zip(lengths_to_offsets(SUBSTRING_BITS), SUBSTRING_BITS)
        ):
            buckets = (codes >> shift) % 2**bits
            sizes = np.bincount(buckets, minlength=2**bits)
            # Across tables, (sub_radius + 1) sums to radius + 1, so by the pigeonhole principle
            # every code within the radius is found in at least one table.
            sub_radius = (radius - i) // len(SUBSTRING_BITS)
            masks = np.flatnonzero(
                np.bitwise_count(np.arange(2**bits)).astype(int) <= sub_radius
            )
            self._tables.append(
                (shift, masks, lengths_to_offsets(sizes), sizes, np.argsort(buckets))
            )

    def within_radius(self, code: np.int64) -> np.ndarray:
        """Return the sorted indices of exactly those codes within the Hamming radius."""
        in_radius = np.zeros(len(self._codes), bool)
        for shift, masks, offsets, sizes, rows in self._tables:
            buckets = (code >> shift) % len(sizes) ^ masks
            candidates = rows[concat_ranges(offsets[buckets], sizes[buckets])]
            distances = np.bitwise_count(self._codes[candidates] ^ code.view(np.uint64))
            in_radius[candidates] = distances <= self._radius
        return np.flatnonzero(in_radius)


@dataclass(frozen=True)
class HammingIndex:
    """A searchable index over stored ``rows`` of ``vec_id``, ``embedding`` and ``code``.

    Queries also have a ``vec_id`` and an ``embedding``, and never match the row with the same id.
    Results contain ``query_id``, a 1-based ``rank``, ``vec_id``, the exact inner product as
    ``score``, and the ``hamming`` distance. Ties are broken by ascending ``vec_id``.
    """

    coder: BinaryCoder
    rows: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_fit_rows: int = 8192,
        shard_rows: int = SHARD_ROWS,
        seed: int = SEED,
    ) -> HammingIndex:
        """Fit the coder on at most ``max_fit_rows`` random vectors, then index all vectors."""
        valid_vectors = _filter_valid_vectors(vectors)
        n_rows, dim = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample = bounded_sample(valid_vectors, "vec_id", max_fit_rows, seed).toArrow()[
            "embedding"
        ]
        coder = BinaryCoder.learn(as_matrix(sample, dim or 1), seed)
        return cls(
            coder,
            _encode_vectors(valid_vectors, coder),
            max(1, math.ceil(n_rows / shard_rows)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HammingIndex:
        """Load the latest version of the index saved at ``path``."""
        table = StoredTable(spark, path)
        metadata = table.manifest()["origin"]
        coder = BinaryCoder(
            np.array(metadata["centre"]), np.array(metadata["rotation"])
        )
        return cls(coder, table.read(), metadata["n_shards"])

    def save(self, path: str) -> None:
        """Save the rows and coder together as a new version that persists across runs."""
        coder_params = {
            name: array.tolist() for name, array in vars(self.coder).items()
        }
        table = StoredTable(self.rows.sparkSession, path)
        table.replace(self.rows, origin=coder_params | {"n_shards": self.n_shards})

    def search(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return each query's top ``k`` rows within Hamming distance ``radius`` of its code.

        Queries with too few matches retry with a larger radius, so each gets ``k`` rows if possible.
        """
        pending = _encode_vectors(_filter_valid_vectors(queries), self.coder)
        results = []
        while True:
            matches = materialize(
                self._best(pending, k, _make_radius_search(radius)), "neighbours"
            )
            completed_ids = matches.filter(F.col("rank") == k).select("query_id")
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            if radius >= CODE_BITS or pending.isEmpty():
                return union_by_name([*results, matches])
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            radius = min(2 * radius + 4, CODE_BITS)

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's exact top ``k`` rows using brute-force search."""
        return self._best(
            _encode_vectors(_filter_valid_vectors(queries), self.coder),
            k,
            _make_exhaustive_search,
        )

    def radius_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        n_probes: int = 256,
        seed: int = SEED,
    ) -> int:
        """Return the smallest radius that achieves ``recall`` on ``n_probes`` sampled queries."""
        exact = self.exact_search(
            bounded_sample(_filter_valid_vectors(queries), "vec_id", n_probes, seed), k
        )
        counts = np.zeros(CODE_BITS + 1)
        for distance, n_neighbours in exact.groupBy("hamming").count().collect():
            counts[distance] = n_neighbours
        return int(np.searchsorted(np.cumsum(counts), recall * counts.sum()))

    def _best(self, queries: DataFrame, k: int, make_search: Callable) -> DataFrame:
        """Rerank each shard's candidates from ``make_search`` and merge into a global top ``k``."""
        n_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
        dim = len(self.coder.centre)

        def partition(n_partitions: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), n_partitions).cast("int")

        def replicate(n_partitions: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

        shards = self.rows.select(
            "*", partition(self.n_shards).alias("i"), replicate(n_blocks).alias("j")
        )
        blocks = queries.select(
            "*", replicate(self.n_shards).alias("i"), partition(n_blocks).alias("j")
        )
        cogrouped = shards.groupBy("i", "j").cogroup(blocks.groupBy("i", "j"))
        local_top_k = cogrouped.applyInArrow(
            lambda shard, block: _rerank(shard, block, dim, k, make_search),
            "query_id long, vec_id long, score double, hamming int",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = local_top_k.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(*RESULT_COLUMNS)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    seed: int = SEED,
) -> DataFrame:
    """Index ``vectors``, calibrate the radius to the target ``recall``, and run all queries."""
    index = HammingIndex.build(vectors, seed=seed)
    return index.search(queries, k, index.radius_for(queries, k, recall, seed=seed))


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    hits = results.select("query_id", "vec_id", F.lit(True).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_true = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_true if n_true else 1.0


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with ``dim`` columns."""
    padded = pc.list_slice(embeddings, 0, dim, return_fixed_size_list=True)
    return np.asarray(pc.list_flatten(padded).fill_null(0), np.float64).reshape(-1, dim)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(df.filter(is_finite & is_nonzero), "vec_id")


def _encode_vectors(vectors: DataFrame, coder: BinaryCoder) -> DataFrame:
    def kernel(batch: pa.RecordBatch) -> list:
        return [coder.encode(batch["embedding"])]

    return materialize(
        map_arrow_batches(vectors, vectors.columns, "code long", lambda: kernel),
        "codes",
    )


def _make_radius_search(radius: int) -> Callable:
    return lambda codes: SubstringTables(codes, radius).within_radius


def _make_exhaustive_search(codes: np.ndarray) -> Callable:
    return lambda code: slice(None)


def _rerank(
    shard: pa.Table, block: pa.Table, dim: int, k: int, make_search: Callable
) -> pa.Table:
    """Return each query's top ``k`` candidates in one shard by exact inner product."""
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    codes = shard["code"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    query_codes = block["code"].to_numpy()
    vectors = as_matrix(shard["embedding"], dim)
    positions = np.arange(len(shard))
    find_candidates = make_search(codes)

    top_rows = np.full((len(block), k), -1)
    top_scores = np.zeros((len(block), k))
    for query_idx, vector in enumerate(as_matrix(block["embedding"], dim)):
        candidates = find_candidates(query_codes[query_idx])
        # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[candidates], vector)
        rows = positions[candidates]
        cutoff = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
        shortlist = np.flatnonzero(
            (scores >= cutoff) & (ids[rows] != query_ids[query_idx])
        )
        top = shortlist[np.argsort(-scores[shortlist], kind="stable")[:k]]
        top_rows[query_idx, : len(top)], top_scores[query_idx, : len(top)] = (
            rows[top],
            scores[top],
        )

    query_idx, rank_idx = np.nonzero(top_rows >= 0)
    row_idx = top_rows[query_idx, rank_idx]
    differing_bits = (codes[row_idx] ^ query_codes[query_idx]).view(np.uint64)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[row_idx],
            "score": top_scores[query_idx, rank_idx],
            "hamming": np.bitwise_count(differing_bits).astype(np.int32),
        }
    )
