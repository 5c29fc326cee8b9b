"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

Entry i of a text's prefix array is the sum of (code point j + 1) * base ** j over all j < i, modulo
a prime. Two entries give the hash of any span, so spans of any length are compared in constant
time, and a binary search finds the longest common extension from any two positions.

Two 31-bit primes are used, giving a collision probability of about 1 in 2 ** 62. The bases are
fixed to keep fingerprints comparable across runs, so they are not safe against adversarial input.

Every operator here returns one row per input row, regardless of its ID. Null text is treated as an
empty string, and extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.llm.batches import (
    map_arrow_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from secondcart.llm.corpus import deduplicate_by_id, materialize_lookup, whole_text
from secondcart.sources.scratch import materialize

MODULI = np.array([[2_147_483_647], [2_147_483_629]], np.uint64)
BASES = np.array([[742_938_285], [1_343_714_438]], np.uint64)

# Number of polynomial terms that can be summed in 64 bits before a modular reduction is needed.
TILE_SIZE = 4096

PROBE_COLS = ("left_id", "left_start", "right_id", "right_start", "length")
SPAN_COLS = ("left_start", "right_start", "length")
PROBES_PER_BATCH = 4096


def fingerprint_documents(docs: DataFrame, prefix_arrays: bool = False) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and a ``fingerprint`` that is equal for identical texts.

    With ``prefix_arrays``, ``prefix_hashes`` holds the hash of every prefix, from the empty prefix
    to the full text, with one residue packed into each half of a long.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        hashes = PrefixHashes(batch["text"])
        (start,), (length,) = hashes.starts, hashes.lengths
        columns = [length, hashes.fingerprints(start, length)]
        if prefix_arrays:
            columns.append(to_list_array(length + 1, hashes.of_prefixes(start, length)))
        return columns

    schema = (
        "n_chars long, fingerprint string"
        + ", prefix_hashes array<long>" * prefix_arrays
    )
    return map_arrow_batches(
        docs.select("doc_id", whole_text()),
        ["doc_id"],
        schema,
        lambda: fingerprint_batch,
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the text columns in ``other_cols``.

    Returns ``keep_cols``, ``n_chars``, ``fingerprint`` and one struct per compared column. Each
    struct holds that text's ``fingerprint``, the lengths in code points of the ``shared_prefix``
    and the non-overlapping ``shared_suffix``, and ``likeness``: the fraction of the longer text
    that these cover, or 1 for identical texts.
    """

    def compare_batch(batch: pa.RecordBatch) -> list:
        hashes = PrefixHashes(*[batch[name] for name in ("text", *other_cols)])
        start = hashes.starts[0]
        length = hashes.lengths[0]
        columns = [length, hashes.fingerprints(start, length)]
        for other_start, other_length in zip(hashes.starts[1:], hashes.lengths[1:]):
            min_len, max_len = np.sort([length, other_length], axis=0)
            prefix = hashes.extension(start, other_start, min_len)
            ends = start + length, other_start + other_length
            suffix = hashes.extension(*ends, min_len - prefix, direction=-1)
            comparison = {
                "fingerprint": hashes.fingerprints(other_start, other_length),
                "shared_prefix": prefix,
                "shared_suffix": suffix,
                "likeness": np.where(
                    max_len > 0, (prefix + suffix) / np.maximum(max_len, 1), 1.0
                ),
            }
            columns.append(pa.record_batch(comparison).to_struct_array())
        return columns

    dtype = "struct<fingerprint string, shared_prefix long, shared_suffix long, likeness double>"
    schema = ", ".join(
        ["n_chars long, fingerprint string", *[f"{c} {dtype}" for c in other_cols]]
    )
    texts = df.select(*keep_cols, *map(whole_text, ("text", *other_cols)))
    return map_arrow_batches(
        texts, keep_cols, schema, lambda: compare_batch, slice_bytes=2**22
    )


def match_spans(
    docs: DataFrame, probes: DataFrame, bundle_probes: int = PROBES_PER_BATCH
) -> DataFrame:
    """Compare the spans given by probes ``(left_id, left_start, right_id, right_start, length)``.

    ``equal`` is true if both spans exist and contain the same text. ``extension`` is the length in
    code points of the longest common extension from the two zero-based starts. Unknown documents
    are treated as empty. A null or out-of-bounds start never matches, nor does a null length.
    Duplicate probes each produce an output row.

    Each pair of texts is shuffled and hashed once per batch of about ``bundle_probes`` probes.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    probe_batches = _batch_probes(probes, bundle_probes)
    for side in ("left", "right"):
        probe_batches = probe_batches.join(
            texts.toDF(f"{side}_id", side), f"{side}_id", "left"
        )

    def match_batch(batch: pa.RecordBatch) -> list:
        hashes = PrefixHashes(batch["left"], batch["right"])
        spans = batch["spans"].flatten()
        counts = batch["spans"].value_lengths().to_numpy()
        *starts, length = (
            spans.field(name).fill_null(-1).to_numpy() for name in SPAN_COLS
        )
        text_starts, text_lengths = np.repeat(
            [hashes.starts, hashes.lengths], counts, axis=2
        )
        clipped_starts = np.clip(starts, 0, text_lengths)
        in_bounds = (clipped_starts == starts).all(axis=0)
        left, right = text_starts + clipped_starts
        limit = (text_lengths - clipped_starts).min(axis=0) * in_bounds
        clipped_length = np.clip(length, 0, limit)
        is_equal = hashes.of(left, clipped_length) == hashes.of(right, clipped_length)
        results = in_bounds & (clipped_length == length) & is_equal, hashes.extension(
            left, right, limit
        )
        return [to_list_array(counts, result) for result in results]

    keep_cols = ["left_id", "right_id", "spans"]
    schema = "equal array<boolean>, extension array<long>"
    text_pairs = probe_batches.select(
        *keep_cols, whole_text("left"), whole_text("right")
    )
    return (
        map_arrow_batches(text_pairs, keep_cols, schema, lambda: match_batch)
        .select(
            "left_id", "right_id", F.inline(F.arrays_zip("spans", "equal", "extension"))
        )
        .select("*", "spans.*", F.explode(F.sequence(F.lit(1), "spans.count")))
        .select(*PROBE_COLS, "equal", "extension")
    )


def _batch_probes(probes: DataFrame, bundle_probes: int) -> DataFrame:
    """Group each document pair's distinct ``spans`` into rows of about ``bundle_probes`` each."""
    probe_counts = materialize(probes.groupBy(*PROBE_COLS).count(), "probes").select(
        F.struct("left_id", "right_id").alias("pair"),
        F.struct(*SPAN_COLS, "count").alias("span"),
    )
    batch_counts = probe_counts.groupBy("pair").agg(
        F.ceil(F.count("*") / bundle_probes).alias("n_bundles")
    )
    return (
        probe_counts.join(materialize_lookup(batch_counts), "pair")
        .groupBy("pair", F.pmod(F.xxhash64("span"), "n_bundles"))
        .agg(F.collect_list("span").alias("spans"))
        .select("pair.*", "spans")
    )


class PrefixHashes:
    """A prefix hash array over the concatenated distinct texts of the given columns.

    ``starts`` and ``lengths`` locate each text in the array, indexed by column and row. The methods
    take positions in this array and are vectorized over rows.
    """

    def __init__(self, *columns: pa.Array) -> None:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        texts = encoded.dictionary.to_pylist()
        offsets = lengths_to_offsets([len(text) for text in texts])
        text_indices = encoded.indices.to_numpy().reshape(len(columns), -1)
        self.starts = offsets[text_indices]
        self.lengths = np.diff(offsets)[text_indices]

        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32) + 1
        powers = _modular_powers(np.arange(TILE_SIZE + 1))
        scale = np.ones_like(BASES)
        self._sums = np.zeros((len(MODULI), len(codes) + 1), np.uint32)
        for start in range(0, len(codes), TILE_SIZE):
            tile = codes[start : start + TILE_SIZE]
            tile_sums = np.cumsum(tile * powers[:, : len(tile)], axis=1) % MODULI
            carry = self._sums[:, start, None]
            self._sums[:, start + 1 : start + 1 + TILE_SIZE] = (
                carry + tile_sums * scale
            ) % MODULI
            scale = scale * powers[:, TILE_SIZE:] % MODULI

    def of(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span."""
        return _pack_residues(
            self._between(start, start + length) * _modular_powers(-start) % MODULI
        )

    def of_prefixes(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the hashes of all prefixes of each span, concatenated in span order."""
        sums = self._between(
            np.repeat(start, length + 1), concat_ranges(start, length + 1)
        )
        return _pack_residues(
            sums * np.repeat(_modular_powers(-start), length + 1, axis=1) % MODULI
        )

    def fingerprints(self, start: np.ndarray, length: np.ndarray) -> list[str]:
        """Encode the hash and length of each span as 24 hexadecimal digits."""
        return [
            f"{value:016x}{size:08x}"
            for value, size in zip(self.of(start, length), length)
        ]

    def extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, direction: int = 1
    ) -> np.ndarray:
        """Return the length of the longest common extension of two positions, up to ``limit``.

        Pass ``direction=-1`` to search backwards.
        """
        shift = _modular_powers(right - left)
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            mid = (low + high + 1) // 2
            left_sum, right_sum = (
                self._between(i, i + direction * mid) for i in (left, right)
            )
            is_equal = (left_sum * shift % MODULI == right_sum).all(axis=0)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def _between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (MODULI + self._sums[:, end] - self._sums[:, start]) % MODULI


def _modular_powers(exponents: np.ndarray) -> np.ndarray:
    """Raise each base to each exponent, modulo its prime.

    Negative exponents give modular inverses, by Fermat's little theorem.
    """
    remaining = exponents % (MODULI.astype(np.int64) - 1)
    result = np.ones(remaining.shape, np.uint64)
    square = BASES
    while remaining.any():
        result = np.where(remaining & 1, result * square % MODULI, result)
        square = square * square % MODULI
        remaining = remaining >> 1
    return result


def _pack_residues(residues: np.ndarray) -> np.ndarray:
    return (residues[0] << np.uint64(32) | residues[1]).astype(np.int64)
