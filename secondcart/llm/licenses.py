"""Detect license notices with an exact set-containment join between text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words, in any order. Blocks are sliding windows of words, so line breaks do not matter. The stride
is the template length rounded up to a power of two, and each block is two strides long, so every
passage as long as the template is fully contained in some block.

The join follows Xiao, Wang, Lin and Yu (2008). Words are ordered by corpus-wide frequency, rarest
first. A matching block must contain a word from the template's short prefix (prefix filter), be
long enough (length filter) and have enough words left after that position (positional filter).
Overlap is computed only for candidates that pass, and the filters produce no false negatives.

Words are runs of digits, letters a-z (after lowercasing A-Z) and non-ASCII characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.llm.batches import (
    map_arrow_batches,
    flatten_text_bytes,
    to_list_array,
    sorted_unique,
)
from secondcart.llm.corpus import whole_text
from secondcart.llm.license_texts import PHRASES, TEMPLATES
from secondcart.operators.reshape import create_report_df
from secondcart.sources.scratch import materialize

MIN_CONTAINMENT = 0.9
WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")

# The template index is broadcast if it holds at most this many words, and shuffled otherwise.
MAX_BROADCAST_WORDS = 4_000_000

FINDINGS_SCHEMA = (
    "n_words long, terms array<int>, places array<struct<word long, phrase int>>, "
    "blocks array<struct<stride int, word long, terms array<int>>>"
)


class LicensePattern(NamedTuple):
    """A tokenized phrase or template; ``terms`` are indices into the shared vocabulary."""

    label: str
    terms: list[int]

    @property
    def stride(self) -> int:
        """The step, in words, between the blocks that this pattern is compared with."""
        return 2 ** (len(self.terms) - 1).bit_length()

    def needed(self, min_containment: float) -> int:
        """Return how many of the pattern's distinct words a block must contain to match."""
        return math.ceil(
            Fraction(min_containment).limit_denominator(10**6) * len(set(self.terms))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan documents for license notices, returning one row per input row regardless of its ID.

    Null text is treated as empty, and extra columns are ignored.

    ``n_base`` counts exact phrase matches, ``first_word`` and ``last_word`` are the zero-based word
    offsets of the first and last of them, and ``base_labels`` holds their labels. ``matches`` lists
    every block that matches a template. ``labels`` holds both phrase and template labels, sorted
    and comma-separated. ``score`` is the highest containment: 1 for a phrase, 0 for no match.
    """
    raw_patterns = (*templates, *phrases)
    tokenized = [
        (label, WORD_PATTERN.findall(text.encode().lower()))
        for label, text in raw_patterns
    ]
    if not (
        templates and all(words for _, words in tokenized) and 0 < min_containment <= 1
    ):
        raise ValueError(
            "a scan needs templates, no empty wording and a containment in (0, 1]"
        )
    vocabulary = sorted({word for _, words in tokenized for word in words})
    term_ids = {word: term for term, word in enumerate(vocabulary)}
    patterns = [
        LicensePattern(label, [term_ids[word] for word in words])
        for label, words in tokenized
    ]
    template_patterns = patterns[: len(templates)]
    phrase_patterns = patterns[len(templates) :]

    def scan_batch(batch: pa.RecordBatch) -> list:
        index = _VocabularyIndex(batch["text"], vocabulary)
        blocks = index.blocks(template_patterns, min_containment)
        return [
            index.n_words,
            index.distinct_terms(),
            index.places(phrase_patterns),
            blocks,
        ]

    scanned = map_arrow_batches(
        docs.select("doc_id", whole_text()),
        ["doc_id"],
        FINDINGS_SCHEMA,
        lambda: scan_batch,
    )
    findings = materialize(
        scanned.withColumn("row", F.monotonically_increasing_id()), "findings"
    )
    matches = _containment_join(
        findings,
        template_patterns,
        _rank_terms_by_frequency(findings, len(vocabulary)),
        min_containment,
    )

    phrase_labels = F.lit([phrase.label for phrase in phrase_patterns]).cast(
        "array<string>"
    )
    base_labels = F.transform(
        "places", lambda occurrence: phrase_labels[occurrence.phrase]
    )
    phrase_score = F.when(F.size("places") > 0, 1.0)
    return (
        findings.join(matches, "row", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places.word").alias("first_word"),
            F.array_max("places.word").alias("last_word"),
            F.array_join(F.sort_array(F.array_distinct(base_labels)), ",").alias(
                "base_labels"
            ),
            F.array_join(
                F.sort_array(F.array_union(base_labels, "matches.label")), ","
            ).alias("labels"),
            F.coalesce(
                phrase_score, F.array_max("matches.containment"), F.lit(0.0)
            ).alias("score"),
            "matches",
        )
    )


def _rank_terms_by_frequency(findings: DataFrame, n_terms: int) -> list[int]:
    """Return each term's global rank by ascending document frequency."""
    frequencies = np.zeros(n_terms, np.int64)
    occurrences = findings.select(F.explode("terms").alias("term"))
    for term, count in occurrences.groupBy("term").count().collect():
        frequencies[term] = count
    return np.argsort(np.argsort(frequencies, kind="stable")).tolist()


def _containment_join(
    findings: DataFrame,
    templates: Sequence[LicensePattern],
    ranks: list[int],
    min_containment: float,
) -> DataFrame:
    """Return the block-template ``matches`` for each ``row`` that has at least one."""
    entries = []
    for template_id, template in enumerate(templates):
        sorted_ranks = sorted({ranks[t] for t in template.terms})
        min_overlap = template.needed(min_containment)
        for token in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]:
            entries.append(
                (
                    template.stride,
                    token,
                    template_id,
                    template.label,
                    min_overlap,
                    sorted_ranks,
                )
            )
    schema = "stride int, token int, template int, label string, needed int, wanted array<int>"
    can_broadcast = sum(len(entry[-1]) for entry in entries) <= MAX_BROADCAST_WORDS
    prefix_index = create_report_df(findings.sparkSession, entries, schema)

    tokens = F.sort_array(
        F.transform("terms", lambda term: F.lit(np.int32(ranks))[term])
    )
    blocks = findings.select("row", F.inline("blocks")).withColumn("tokens", tokens)
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    # A pair can join on several prefix tokens. Keep only the first to avoid duplicate matches.
    is_match = (F.size("common") >= F.col("needed")) & (
        F.array_min("common") == F.col("token")
    )
    match = F.struct(
        F.col("word").alias("first_word"),
        (2 * F.col("stride")).alias("n_words"),
        "template",
        "label",
        (F.size("common") / F.size("wanted")).alias("containment"),
    )
    return (
        blocks.select("*", F.posexplode("tokens").alias("position", "token"))
        .join(
            prefix_index.hint("broadcast" if can_broadcast else "merge"),
            ["stride", "token"],
        )
        .filter(length_filter & positional_filter)
        .withColumn("common", F.array_intersect("tokens", "wanted"))
        .filter(is_match)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )


class _VocabularyIndex:
    """Positional index of vocabulary words in a batch of texts. Other words can never match."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[bytes]) -> None:
        data, offsets = flatten_text_bytes(texts)
        lower_bytes = (bytes([value]).lower() for value in range(256))
        normalized = data.tobytes().translate(
            b"".join(c if WORD_PATTERN.match(c) else b" " for c in lower_bytes)
        )
        normalized_texts = pa.LargeStringArray.from_buffers(
            len(texts), *map(pa.py_buffer, (offsets, normalized))
        )
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized_texts))
        self.n_words = words.value_lengths().to_numpy() * (
            pc.binary_length(pc.list_element(words, 0)).to_numpy() > 0
        )

        term_ids = pc.index_in(words.flatten(), pa.array(vocabulary, pa.large_string()))
        term_positions = (
            pc.indices_nonzero(term_ids.is_valid()).to_numpy().astype(np.int64)
        )
        self._term = term_ids.drop_null().to_numpy()
        self._text = words.value_parent_indices().to_numpy()[term_positions]
        self._word = term_positions - words.offsets.to_numpy()[self._text]
        self._n_terms = len(vocabulary)

    def distinct_terms(self) -> pa.ListArray:
        """Return the distinct terms of each text."""
        text, term = np.divmod(
            sorted_unique(self._text * self._n_terms + self._term), self._n_terms
        )
        return to_list_array(np.bincount(text, minlength=len(self.n_words)), term)

    def places(self, phrases: Sequence[LicensePattern]) -> list[list[tuple]]:
        """Return each text's exact phrase matches as (start word offset, phrase index) pairs."""
        occurrences = [[] for _ in self.n_words]
        for phrase_id, phrase in enumerate(phrases):
            starts = np.arange(len(self._term) - len(phrase.terms) + 1)
            for offset, term in enumerate(phrase.terms):
                starts = starts[self._term[starts + offset] == term]
            ends = starts + len(phrase.terms) - 1
            is_contiguous = self._word[ends] - self._word[starts] == ends - starts
            for start in starts[
                is_contiguous & (self._text[ends] == self._text[starts])
            ]:
                occurrences[self._text[start]].append((self._word[start], phrase_id))
        return occurrences

    def blocks(
        self, templates: Sequence[LicensePattern], min_containment: float
    ) -> list[list[tuple]]:
        """Return each text's blocks that meet the lowest overlap requirement for their stride."""
        blocks = [[] for _ in self.n_words]
        shape = len(self.n_words), self.n_words.max() + 1, self._n_terms
        for stride in sorted({template.stride for template in templates}):
            stride_templates = [
                template for template in templates if template.stride == stride
            ]
            mask = np.isin(
                self._term,
                [term for template in stride_templates for term in template.terms],
            )
            text, last_block, term = (
                self._text[mask],
                self._word[mask] // stride,
                self._term[mask],
            )
            covering_blocks = np.stack([np.maximum(last_block - 1, 0), last_block])
            keys = sorted_unique(
                np.ravel_multi_index((text, covering_blocks, term), shape).ravel()
            )
            _, starts, sizes = np.unique(
                keys // shape[2], return_index=True, return_counts=True
            )
            is_candidate = sizes >= min(
                template.needed(min_containment) for template in stride_templates
            )
            for start, size in zip(starts[is_candidate], sizes[is_candidate]):
                text_ids, block_ids, terms = np.unravel_index(
                    keys[start : start + size], shape
                )
                blocks[text_ids[0]].append(
                    (stride, stride * block_ids[0], terms.tolist())
                )
        return blocks
