"""Exact token counts for texts of any length, using a ``tokenizers`` or SentencePiece vocabulary.

Long texts are encoded as overlapping chunks with offsets, and the counts are merged at token
boundaries shared by adjacent chunks; see ``chunks``. This avoids encoding a very large text in one
call, which would use about 100 times its size in memory.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from secondcart.llm.batches import (
    Kernel,
    map_arrow_batches,
    flatten_text_bytes,
    lengths_to_offsets,
)
from secondcart.llm.chunks import (
    DEFAULT_CHUNKING,
    ChunkingConfig,
    Scan,
    aggregate_chunks,
    split_at_token_boundaries,
)
from secondcart.llm.corpus import whole_text
from secondcart.llm.vocabularies import broadcast_vocabulary

# Each task clears its cache of per-word token counts once it exceeds this size.
MAX_CACHED_WORDS = 500_000
TEXTS_PER_CALL = 1024
SLICE_BYTES = 2**22

WHOLE_WORDS = re.compile("(?<=[!-~]) .*[!-~](?= )", re.DOTALL)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row. IDs need not be unique.

    The tokenizer is a ``.json`` or ``.model`` file. No special tokens are added, and truncation and
    padding are disabled. Special tokens already in the text get the library's default handling.
    Null text is treated as empty, and other columns are ignored.
    """
    counter_cls = (
        SentencePieceCounter if tokenizer_path.endswith(".model") else TokenizersCounter
    )
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    margin = chunking.margin + counter_cls(vocabulary.value).longest_special

    def create_count_kernel() -> Kernel:
        counter = counter_cls(vocabulary.value)
        return lambda batch: [counter.count(batch["text"])]

    texts_df = docs.select("doc_id", whole_text())
    short_df = texts_df.filter(chunking.fits_one).withColumn(
        "n_bytes", F.octet_length("text")
    )
    short_counts_df = map_arrow_batches(
        short_df,
        ["doc_id", "n_bytes"],
        "n_tokens long",
        create_count_kernel,
        SLICE_BYTES,
    )
    chunks_df = split_at_token_boundaries(
        texts_df.filter(~chunking.fits_one),
        lambda: counter_cls(vocabulary.value).scan,
        ChunkingConfig(chunking.stride, chunking.overlap, margin),
    )
    return short_counts_df.union(
        aggregate_chunks(chunks_df, F.sum(F.octet_length("piece")), F.sum("n_units"))
    )


class TokenizersCounter:
    """Token counter backed by the ``tokenizers`` library.

    The byte-level pre-tokenizer regex always splits at a space that follows a visible ASCII
    character. When it is in use, texts are split into words at those positions and the counts are
    cached, so each distinct word is encoded only once.
    """

    def __init__(self, definition: bytes) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )

        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_at_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(t.lstrip or t.rstrip or " " in t.content for t in added_tokens)
        )
        self._word_counts: dict[str, int] = {}

    def scan(self, texts: list[str], inner_span: range) -> Iterator[Scan]:
        """Yield the pre-token boundaries and token count of each chunk.

        Whole words between the overlap regions are counted without computing offsets.
        """
        middle_spans = [self._words_within(text, inner_span) for text in texts]
        middle_texts = pa.array(
            [text[start:end] for text, (start, end) in zip(texts, middle_spans)]
        )
        for text, (start, end), n_middle in zip(
            texts, middle_spans, self.count(middle_texts).tolist()
        ):
            head_boundaries, n_head = self._with_offsets(text[:start], 0, 0)
            tail_boundaries, n_tokens = self._with_offsets(
                text[end:], end, n_head + n_middle
            )
            yield head_boundaries + tail_boundaries, n_tokens

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self._splits_at_spaces:
            return np.array(self._lengths(texts.to_pylist()))
        data, text_offsets = flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        encoded = words.dictionary_encode()
        counts = self._count_words(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return np.diff(
            lengths_to_offsets(counts[encoded.indices.to_numpy()])[
                word_offsets.searchsorted(text_offsets)
            ]
        )

    def _words_within(self, text: str, span: range) -> tuple[int, int]:
        match = self._splits_at_spaces and WHOLE_WORDS.search(
            text, span.start, span.stop
        )
        return match.span() if match else (len(text), len(text))

    def _with_offsets(self, text: str, char_offset: int, token_offset: int) -> Scan:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        spans = encoding.offsets
        word_starts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        boundaries = [
            (char_offset + spans[i][0], token_offset + i) for i in word_starts.tolist()
        ]
        return boundaries, token_offset + len(encoding)

    def _count_words(self, words: list[str]) -> np.ndarray:
        cache = self._word_counts
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        uncached_words = [word for word in words if word not in cache]
        cache.update(zip(uncached_words, self._lengths(uncached_words)))
        return np.fromiter(map(cache.get, words), np.int64, len(words))

    def _lengths(self, texts: list[str]) -> list[int]:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        batches = (
            texts[i : i + TEXTS_PER_CALL] for i in range(0, len(texts), TEXTS_PER_CALL)
        )
        return [len(encoding) for batch in batches for encoding in encode(batch)]


class SentencePieceCounter:
    """Token counter backed by a SentencePiece model, treating words as pre-tokens."""

    longest_special = 0

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._keeps_words_apart = not any(re.search("[^▁]▁", piece) for piece in pieces)

    def scan(self, texts: list[str], inner_span: range) -> Iterator[Scan]:
        """Yield the pre-token boundaries and token count of each chunk."""
        for text in texts:
            encoding = self._model.encode(text, out_type="offset_mapping")
            tokens = enumerate(zip(encoding["pieces"], encoding["offsets"]))
            boundaries = [
                (start, i) for i, (piece, (start, _)) in tokens if piece[0] == "▁"
            ]
            yield boundaries if self._keeps_words_apart else [], len(encoding["ids"])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.array([len(self._model.encode(text)) for text in texts.to_pylist()])
