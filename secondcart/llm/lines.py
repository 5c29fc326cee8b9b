"""Deduplicate lines across documents, such as menus and footers. No Python runs on executors.

Text is split on LF; null or empty text counts as a single empty line. A line's deduplication key is
the line with ASCII whitespace trimmed and A-Z lowercased. Lines with a given key are kept in the
document with the smallest ID that contains the key and dropped from all others. Lines with short
keys are always kept.

Only 128-bit hashes are sorted to find duplicates, and the result is a compressed bitmap per
document. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.llm.corpus import deduplicate_by_id, get_shuffle_partitions, whole_text
from secondcart.sources.scratch import materialize

MIN_KEY_CHARS = 10
HASH_COLS = ("hash_high", "hash_low")


def compute_keep_bitmaps(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and a ``keep`` bitmap for each document with dropped lines.

    The bitmap is run-length encoded: it lists the zero-based ``start`` and the ``length`` of each
    run of retained lines. Documents absent from the result keep all their lines.
    """
    return _build_bitmaps(
        deduplicate_by_id(docs.select("doc_id", "text")), min_key_chars
    )


def deduplicate_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return each document's original ``n_lines``, ``n_dropped`` and deduplicated ``kept_text``.

    The input row, including any extra columns, is preserved in the ``document`` struct.
    """
    docs = deduplicate_by_id(docs)
    nested_docs = docs.select("doc_id", F.struct("*").alias("document"))
    text = whole_text("document.text")
    lines = _split_lines(whole_text("document.text"))

    # Wrapping the lines in a one-element array splits the text once instead of once per run.
    def slice_runs(all_lines: Column) -> Column:
        return F.flatten(
            F.transform("keep", lambda r: F.slice(all_lines, r.start + 1, r.length))
        )

    deduplicated_text = F.array_join(F.transform(F.array(lines), slice_runs)[0], "\n")
    # Use a shuffle hash join built on the small bitmaps to avoid sorting the texts.
    bitmaps = _build_bitmaps(docs, min_key_chars).hint("shuffle_hash")
    return nested_docs.join(bitmaps, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_lines", F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), text)
        .otherwise(deduplicated_text)
        .alias("kept_text"),
        "document",
    )


def drop_repeated_lines(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Drop duplicate lines from ``text``, keeping all columns and updating ``n_chars`` if present.

    A document with all lines dropped is kept with empty text. One with none dropped is unchanged.
    """
    document = F.col("document")
    updated = document.withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", n_chars)
    row = F.when(F.col("n_dropped") > 0, updated).otherwise(document)
    return deduplicate_lines(docs, min_key_chars).select(F.inline(F.array(row)))


def _build_bitmaps(docs: DataFrame, min_key_chars: int) -> DataFrame:
    # Range partitioning reads its input twice, so materialize the line hashes first.
    hashes = materialize(_line_hashes(docs, min_key_chars), "line-hashes")

    # Line frequency can be arbitrarily skewed, so salt the key: find the first document in each
    # salt bucket, then the first document across buckets.
    salted = hashes.withColumn(
        "stripe", F.pmod(F.xxhash64("doc_id"), get_shuffle_partitions(docs))
    )
    local_flags = materialize(
        _with_is_first(salted, *HASH_COLS, "stripe"), "line-stripes"
    )
    global_flags = _with_is_first(local_flags.filter("is_first"), *HASH_COLS)
    duplicates = local_flags.unionByName(global_flags).filter("NOT is_first")

    dropped_positions = F.sort_array(F.collect_list("position")).alias("gaps")
    runs = F.zip_with(
        F.array_prepend("gaps", -1),
        F.array_append("gaps", F.col("n_lines")),
        lambda gap, end: F.struct(
            (gap + 1).alias("start"), (end - gap - 1).alias("length")
        ),
    )
    return (
        duplicates.groupBy("doc_id", "n_lines")
        .agg(dropped_positions)
        .select(
            "doc_id",
            "n_lines",
            F.size("gaps").alias("n_dropped"),
            F.filter(runs, lambda run: run.length > 0).alias("keep"),
        )
    )


def _line_hashes(docs: DataFrame, min_key_chars: int) -> DataFrame:
    split_docs = docs.select("doc_id", _split_lines(whole_text()).alias("lines"))
    with_counts = split_docs.withColumn("n_lines", F.size("lines"))
    lines = with_counts.select(
        "doc_id", "n_lines", F.posexplode_outer("lines").alias("at", "line")
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    eligible_lines = lines.filter(F.length(trimmed) >= min_key_chars).withColumn(
        "line", trimmed
    )
    return eligible_lines.withColumn("key", _lower_ascii(F.col("line"))).select(
        F.xxhash64("key").alias(HASH_COLS[0]),
        F.xxhash64(F.lit(1), "key").alias(HASH_COLS[1]),
        "doc_id",
        F.col("at").alias("position"),
        "n_lines",
    )


def _with_is_first(lines: DataFrame, *keys: str) -> DataFrame:
    """Stream lines sorted by key, document and position, flagging each key's first document."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sorted_df = lines.repartitionByRange(*keys).sortWithinPartitions(
        *keys, "doc_id", "position"
    )
    return sorted_df.withColumn(
        "is_first", F.col("doc_id") == F.first("doc_id").over(running_window)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is correct only for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
