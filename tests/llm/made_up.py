"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.operators.reshape import create_report_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row score node keep n_lines document count piece chunk leaf n_tokens ids rank part code "
    "label digest kept_text budget fingerprint matches perspective"
).split()

FRAGMENTS = (
    *(
        "a",
        "The",
        "word",
        "naïve",
        "ÉTÉ",
        "日本語",
        "😀",
        "12",
        "3456",
        "'s",
        "'ll",
        "'",
        "!?",
        "-",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        " ",
        " ",
    ),
    *("é", "\U00010d50", "\U000323b0", "<|endoftext|>", "<|endof", "▁"),
)


def prose(seed: int, n_words: int) -> str:
    """Generate text from random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def make_random_text(seed: int, n_fragments: int) -> str:
    """Generate a random mix of Unicode scripts, whitespace and special tokens."""
    return "".join(random.Random(seed).choices(FRAGMENTS, k=n_fragments))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and very long text, extreme and null IDs, and duplicates."""
    long_text = prose(1, 40_000)
    return [
        *enumerate(
            [
                None,
                "",
                " \t\n",
                "x",
                long_text,
                make_random_text(1, 300),
                make_random_text(1, 300),
            ]
        ),
        (2**63 - 1, "the largest id has a line of its own"),
        (-(2**63), "the smallest id has a line of its own"),
        (4, long_text),
        (3, "x"),
        (None, long_text),
        (None, None),
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    df = create_report_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {c: F.lit("extra") for c in CONFLICTING_COLUMN_NAMES if c not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a test DataFrame from (``doc_id``, ``text``) rows."""
    return table(spark, rows, "doc_id long, text string")
