"""Test line deduplication against a reference that maps each line to its first document."""

import random

from pyspark.sql import functions as F

from secondcart.llm import lines, queries
from secondcart.statements import definition
from tests.llm.made_up import make_edge_case_rows, documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    get_sample_dir,
)

FOOTER = "Subscribe to our letter"
LINES = (
    *(FOOTER, FOOTER, FOOTER.upper(), f" \t{FOOTER}\x0b\x0c\r", f" {FOOTER}", ""),
    *(
        "123456789",
        "1234567890",
        "😀" * 9,
        "😀" * 10,
        "ÉTÉ À PARIS",
        "été à paris",
        "ÉtÉ À paris",
    ),
)


def brute_force_line_dedup(rows):
    first_doc_by_line, results = {}, []
    for doc_id, text in sorted({(i, text or "") for i, text in rows if i is not None}):
        kept_lines, all_lines = [], text.split("\n")
        for line in all_lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        results.append(
            (
                doc_id,
                len(all_lines),
                len(all_lines) - len(kept_lines),
                "\n".join(kept_lines),
            )
        )
    return results


def test_keeps_duplicate_lines_only_in_first_document(spark):
    rng = random.Random(0)
    line_pool = [*LINES, *[f"a rarer line, number {i}" for i in range(20)]]
    sizes = [20_000, *[rng.randrange(1, 9) for _ in range(300)]]
    rows = [*make_edge_case_rows(), (99, f"{FOOTER}\n{FOOTER}")]
    rows += [
        (500 - i, "\n".join(rng.choices(line_pool, k=n))) for i, n in enumerate(sizes)
    ]
    result_df = lines.deduplicate_lines(documents(spark, rows)).drop("document")
    assert_same_rows(result_df.collect(), brute_force_line_dedup(rows))


def test_keep_bitmaps_are_run_length_encoded_and_use_range_partitioning(spark):
    texts = [FOOTER, f"a\nb\n{FOOTER}\n{FOOTER}\nc", FOOTER, "untouched by all this"]
    bitmaps_df = lines.compute_keep_bitmaps(documents(spark, enumerate(texts)))
    assert sorted(bitmaps_df.collect()) == [(1, 5, 2, [(0, 2), (4, 1)]), (2, 1, 1, [])]
    plan = get_physical_plan(bitmaps_df)
    assert (
        "rangepartitioning(hash_high" in plan
        and "hashpartitioning(hash_high" not in plan
    )


def test_drop_repeated_lines_updates_only_text_and_n_chars(spark):
    texts = [FOOTER, f"é\n{FOOTER}", FOOTER, None]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    cleaned_df = lines.drop_repeated_lines(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    actual = [row for _, row in sorted(collect_by_key(cleaned_df, "doc_id").items())]
    assert [(r.text, r.n_chars) for r in actual] == [
        (FOOTER, -1),
        ("é", 1),
        ("", 0),
        (None, -1),
    ]
    assert {row.keep for row in actual} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert lines.drop_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_sql_definition_without_python_udfs(spark):
    data_dir = get_sample_dir("sf0.01")
    result_df = queries.repeated_line_removal(spark, data_dir)
    assert_matches_sql(result_df, definition("repeated_line_removal"), data_dir)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
