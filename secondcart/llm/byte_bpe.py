"""Byte-level BPE using a merge ranks file: encode texts of any length and decode ids to bytes.

Long texts are pre-tokenised in parallel as overlapping chunks, then aligned at shared pre-token
boundaries; see ``chunks``. The resulting pieces are encoded independently and produce exactly the
same ids as encoding the whole text.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.llm.batches import Kernel, map_arrow_batches, to_list_array
from secondcart.llm.chunks import (
    DEFAULT_CHUNKING,
    TEXT_KEY,
    ChunkingConfig,
    Scan,
    collect_in_chunk_order,
    aggregate_chunks,
    split_at_token_boundaries,
)
from secondcart.llm.corpus import whole_text
from secondcart.llm.vocabularies import broadcast_vocabulary

# Pre-tokenisation regex used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on about a million consecutive spaces.
MAX_MATCHED_CHARS = 500_000


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Encode each row's text, returning ``doc_id`` and token ``ids`` without special tokens.

    Rows with a null or duplicate ``doc_id`` are kept. Null or empty text produces an empty list,
    and other columns are ignored. The pattern must match every character and must not use capture
    groups or lookbehind.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, ranks_path)
    splitter = regex.compile(pattern)

    def pre_tokenise(texts: list[str], interior: range) -> Iterator[Scan]:
        for matches in map(splitter.findall, texts):
            yield zip(itertools.accumulate(map(len, matches)), itertools.count(1)), len(
                matches
            )

    def make_encode_kernel() -> Kernel:
        vocab_kwargs = {
            "mergeable_ranks": _parse_ranks(vocabulary.value),
            "special_tokens": {},
        }
        encoder = tiktoken.Encoding("splitting", pat_str=pattern, **vocab_kwargs)

        def encode_piece(piece: str) -> np.ndarray:
            if len(piece) <= MAX_MATCHED_CHARS:
                return encoder.encode_to_numpy(piece)
            merge_encoder = tiktoken.Encoding(
                "merging", pat_str="(?s).+", **vocab_kwargs
            )
            return np.concatenate(
                [merge_encoder.encode_to_numpy(m) for m in splitter.findall(piece)]
            )

        def kernel(batch: pa.RecordBatch) -> list:
            ids = [encode_piece(piece) for piece in batch["piece"].to_pylist()]
            return [
                to_list_array(
                    [len(piece_ids) for piece_ids in ids],
                    np.concatenate(ids).view(np.int32),
                )
            ]

        return kernel

    texts = docs.select("doc_id", whole_text())
    short_texts = texts.filter(chunking.fits_one).toDF("doc_id", "piece")
    pieces = split_at_token_boundaries(
        texts.filter(~chunking.fits_one), lambda: pre_tokenise, chunking
    )
    encoded_pieces = map_arrow_batches(
        pieces, [*TEXT_KEY, "chunk"], "ids array<int>", make_encode_kernel
    )
    encoded_long = aggregate_chunks(
        encoded_pieces, F.flatten(collect_in_chunk_order("ids"))
    )
    return map_arrow_batches(
        short_texts, ["doc_id"], "ids array<int>", make_encode_kernel
    ).union(encoded_long)


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the concatenated raw bytes of those tokens.

    The result is binary because a slice of a text's ids may not decode to valid UTF-8. A null list
    decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, ranks_path)

    def make_decode_kernel() -> Kernel:
        id_to_token = {
            rank: token for token, rank in _parse_ranks(vocabulary.value).items()
        }
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

        def kernel(batch: pa.RecordBatch) -> list:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            token_bytes = tokens.take(
                np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids)
            )
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            return [pc.binary_join(to_list_array(lengths, token_bytes), b"")]

        return kernel

    keep_cols = [name for name in df.columns if name not in ("ids", "decoded")]
    return map_arrow_batches(df, keep_cols, "decoded binary", make_decode_kernel)


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ranks file with one Base64-encoded token and its rank per line."""
    fields = content.split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
