"""Split long texts into overlapping chunks and align them at shared pre-token boundaries.

A chunk that starts mid-word may be pre-tokenised incorrectly at first. However, pre-tokenisation
runs left to right and restarts at every pre-token boundary, and no token crosses one. So if two
adjacent chunks share a boundary in their overlap, and the left chunk is correct up to that point,
the right chunk is correct from there on. The first chunk is correct from its start, so by induction
the aligned pieces are tokenised exactly as the whole text would be.

A text's chunks are distributed across all tasks. If any overlap has no shared boundary, such as
inside a very long word, the text is retried with wider overlaps, at worst as a single chunk.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.llm.batches import Kernel, map_arrow_batches
from secondcart.operators.reshape import union_by_name
from secondcart.sources.scratch import materialize

# Grouping key for a long text: its nullable id, its hash, and the number of rows sharing both.
TEXT_KEY = ("doc_id", "text_hash", "n_rows")

OVERLAP_GROWTH_FACTOR = 4

# A text's pre-token boundaries as (code point offset, preceding unit count) pairs, and its total
# unit count. The caller defines what counts as a unit.
Scan = tuple[Iterable[tuple[int, int]], int]

# Scans chunks for boundaries. It may omit those in the given range, which lies between the overlaps.
Scanner = Callable[[list[str], range], Iterable[Scan]]


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings, in code points. They affect how work is distributed, never the result.

    Attributes:
        stride: the distance between the starts of consecutive chunks.
        overlap: how far a chunk extends into the next one.
        margin: boundaries this close to a chunk edge are ignored, as the edge may split a special
            token.
    """

    stride: int = 16_384
    overlap: int = 256
    margin: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.stride:
            raise ValueError(f"overlap must be positive and at most the stride: {self}")

    @property
    def fits_one(self) -> Column:
        """Whether ``text`` is guaranteed to fit in a single chunk, and so needs no alignment."""
        return F.octet_length("text") <= self.stride + self.overlap

    def widened(self) -> ChunkingConfig:
        """Return a config with a wider overlap, for retrying texts that failed to align."""
        overlap = OVERLAP_GROWTH_FACTOR * self.overlap
        return ChunkingConfig(max(self.stride, 2 * overlap), overlap, self.margin)


DEFAULT_CHUNKING = ChunkingConfig()


def split_at_token_boundaries(
    texts: DataFrame, scanner_factory: Callable[[], Scanner], chunking: ChunkingConfig
) -> DataFrame:
    """Split rows of ``doc_id`` and ``text`` into pieces that can be tokenised independently.

    Each output row contains ``TEXT_KEY``, the ``chunk`` index, the ``piece`` and its ``n_units``.
    """
    pending = texts.select(
        "*", F.xxhash64("text").alias("text_hash"), F.lit(1).alias("n_rows")
    )
    aligned_dfs = []
    while True:
        scanned = _scan(
            _split_into_chunks(pending, chunking), scanner_factory, chunking
        )
        pieces = materialize(_trim_overlaps(scanned, chunking.stride), "pieces")
        aligned_dfs.append(pieces.filter("aligned").drop("aligned"))
        unaligned = pieces.filter("NOT aligned")
        if unaligned.isEmpty():
            return union_by_name(aligned_dfs)
        pending = unaligned.groupBy(*TEXT_KEY).agg(
            F.array_join(collect_in_chunk_order("piece"), "").alias("text")
        )
        chunking = chunking.widened()


def collect_in_chunk_order(col_name: str) -> Column:
    """Aggregate a column's values into an array ordered by chunk index."""
    return F.sort_array(F.collect_list(F.struct("chunk", col_name)))[col_name]


def aggregate_chunks(pieces: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate pieces by text, returning ``doc_id`` and the aggregates for each original row."""
    texts = pieces.groupBy(*TEXT_KEY).agg(*aggregates)
    repeated = texts.withColumn("n_rows", F.explode(F.sequence(F.lit(1), "n_rows")))
    return repeated.drop("text_hash", "n_rows")


def _split_into_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Split texts into overlapping chunks in linear time using a single regex.

    The ``groupBy`` both shuffles the chunks across tasks and deduplicates them.
    """
    stride = chunking.stride
    overlap = chunking.overlap
    pattern = f"(?s)(?=(.{{1,{stride + overlap}}}+)).{{1,{stride}}}+"
    n_chunks = F.greatest(F.ceil((F.length("text") - overlap) / stride), F.lit(1)).cast(
        "int"
    )
    chunks = F.slice(F.regexp_extract_all("text", F.lit(pattern), 1), 1, n_chunks)
    return (
        texts.select(*TEXT_KEY, F.posexplode(chunks).alias("chunk", "piece"))
        .groupBy("doc_id", "text_hash", "chunk", "piece")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _scan(
    chunks: DataFrame, scanner_factory: Callable[[], Scanner], chunking: ChunkingConfig
) -> DataFrame:
    """Add ``n_units`` and the stable boundaries in each chunk's ``head`` and ``tail`` overlaps."""
    stride = chunking.stride
    offsets = range(chunking.margin + 1, chunking.overlap - chunking.margin)
    interior = range(chunking.overlap, stride)

    def find_overlap_boundaries(text: str, scan: Scan) -> tuple:
        units_before, n_units = dict(scan[0]), scan[1]
        head, tail = (
            [
                (i, units_before[s + i])
                for i in offsets
                if s + i in units_before and _is_stable_boundary(text, s + i)
            ]
            for s in (0, stride)
        )
        return n_units, head, tail

    def make_kernel() -> Kernel:
        scanner = scanner_factory()

        def kernel(batch: pa.RecordBatch) -> list:
            texts = batch["piece"].to_pylist()
            return list(
                zip(*map(find_overlap_boundaries, texts, scanner(texts, interior)))
            )

        return kernel

    schema = "n_units int, head map<int, int>, tail map<int, int>"
    return map_arrow_batches(chunks, chunks.columns, schema, make_kernel)


def _is_stable_boundary(text: str, offset: int) -> bool:
    """Check that truncating the text at this boundary does not change how it is pre-tokenised.

    Whitespace is split differently depending on what follows it, and regex engines disagree on
    code points that are newer than their Unicode tables.
    """
    context = text[max(offset - 4, 0) : offset + 1]
    return not text[offset - 1].isspace() and "Cn" not in map(
        unicodedata.category, context
    )


def _trim_overlaps(chunks: DataFrame, stride: int) -> DataFrame:
    """Trim each chunk to the first boundary it shares with each adjacent chunk.

    If an overlap has no shared boundary, ``aligned`` is false for the whole text. Its pieces still
    concatenate to the original text.
    """
    text_window = Window.partitionBy(*TEXT_KEY)
    ordered_window = text_window.orderBy("chunk")

    def first_shared_boundary(tail: str | Column, head: str | Column) -> Column:
        return F.array_min(F.array_intersect(F.map_keys(tail), F.map_keys(head)))

    with_boundaries = chunks.withColumns(
        {
            "opening": first_shared_boundary(
                F.lag("tail").over(ordered_window), "head"
            ),
            "closing": first_shared_boundary(
                "tail", F.lead("head").over(ordered_window)
            ),
            "is_last": F.lead("chunk").over(ordered_window).isNull(),
        }
    )
    opening = F.col("opening")
    closing = F.col("closing")
    is_last = F.col("is_last")
    start = F.coalesce(opening, F.lit(0))
    end = F.when(is_last, F.length("piece")).otherwise(
        stride + F.coalesce(closing, F.lit(0))
    )
    units_before = F.coalesce(F.try_element_at("head", opening), F.lit(0))
    return with_boundaries.select(
        *TEXT_KEY,
        "chunk",
        F.substring("piece", start + 1, end - start).alias("piece"),
        (F.coalesce(F.try_element_at("tail", closing), "n_units") - units_before).alias(
            "n_units"
        ),
        F.min(is_last | closing.isNotNull()).over(text_window).alias("aligned"),
    )
