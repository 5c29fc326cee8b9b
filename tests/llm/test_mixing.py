"""Test mixture budgets against worked examples and sampling against a sequential epoch scan."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from secondcart.llm import queries
from secondcart.llm.corpus import read_corpus_table
from secondcart.llm.mixing import MixtureConfig, build_mixture, sample_mixture_documents
from secondcart.llm.vocabularies import vocabulary_path
from secondcart.operators.sampling import uniform
from tests.llm.made_up import make_edge_case_rows, table
from tests.support import assert_same_rows, get_physical_plan, get_sample_dir, settings

SIZE_SCHEMA = "doc_id long, lang string, source string, size long"
TEXT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize(
    "total, expected",
    [
        (80, [15, 15, 10, 40]),
        (200, [20, 55, 25, 100]),
        (400, [20, 100, 80, 200]),
        (1000, [20, 100, 200, 680]),
        (9000, [20, 100, 200, 1000]),
    ],
    ids=[
        "no shortage",
        "sibling source",
        "other language",
        "other domain",
        "all run dry",
    ],
)
def test_budget_shortfall_is_reallocated_to_nearest_leaves_first(
    spark, total, expected
):
    leaf_sizes = [("en", "a", 10), ("en", "b", 50), ("de", "c", 100), (None, "d", 500)]
    leaf_sizes.append(("de", "e", 9))
    docs_df = table(
        spark, [(i, *leaf) for i, leaf in enumerate(leaf_sizes)], SIZE_SCHEMA
    )
    weights = {"web/en": 3, "en": 99, "e": 0}
    config = MixtureConfig(
        {"d": "books"}, weights=weights, total_tokens=total, max_epochs=2
    )
    budgets_df = build_mixture(docs_df, config, F.col("size")).budgets.orderBy(
        "leaf.source"
    )
    assert [row.budget for row in budgets_df.collect()] == expected


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "a", "b", None], [20, 3, 1, 2], k=1500)
    sizes = rng.choices([None, 0, 1, 7, 7, 40, 900], k=1500)
    rows = [
        (i, rng.choice(["en", "de", None]), sources[i], sizes[i]) for i in range(1500)
    ]
    docs_df = table(spark, rows, SIZE_SCHEMA)
    config = MixtureConfig(
        {"a": "books"}, weights={"web": 2.7}, total_tokens=200_003, max_epochs=2.5
    )
    mixture = build_mixture(docs_df, config, F.col("size"))

    epochs_df = docs_df.filter("size > 0").selectExpr(
        "*", "explode(sequence(0L, 2L)) AS epoch"
    )
    keyed_df = epochs_df.withColumn("place", uniform(config.seed, "epoch", "doc_id"))
    sorted_rows = keyed_df.orderBy("epoch", "place").collect()
    budgets = mixture.budgets.collect()
    expected = []
    for allocation in budgets:
        leaf_rows = [
            row for row in sorted_rows if (row.lang, row.source) == allocation.leaf[1:]
        ]
        for row, start in zip(
            leaf_rows, itertools.accumulate([r.size for r in leaf_rows], initial=0)
        ):
            if start < allocation.budget:
                n_taken = min(row.size, allocation.budget - start)
                expected.append(
                    (
                        row.doc_id,
                        *allocation.leaf,
                        row.epoch,
                        row.place,
                        row.size,
                        n_taken,
                    )
                )
    assert_same_rows(mixture.draws.collect(), expected)
    assert sum(row[-1] for row in expected) == 200_003
    assert {row[4] for row in expected} == {0, 1, 2}
    assert all(allocation.budget <= 2.5 * allocation.supply for allocation in budgets)


def test_budget_join_uses_broadcast_when_auto_broadcast_is_disabled(spark):
    docs_df = table(spark, [(i, "en", "hot", 3) for i in range(50)], SIZE_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin [leaf" in get_physical_plan(
            build_mixture(docs_df, MixtureConfig(), F.col("size")).draws
        )


def test_samples_whole_documents_once_per_epoch(spark):
    docs_df = table(
        spark, [(*row, None, None) for row in make_edge_case_rows()], TEXT_SCHEMA
    )
    valid_rows = {
        row
        for row in docs_df.collect()
        if row.doc_id is not None and (row.text or "").strip()
    }
    sampled_df = sample_mixture_documents(
        docs_df, MixtureConfig(corpus_share=2, max_epochs=2)
    )
    assert_same_rows(sampled_df.collect(), 2 * list(valid_rows))


def test_empty_input_returns_empty_mixture(spark):
    assert (
        sample_mixture_documents(
            table(spark, [], TEXT_SCHEMA), MixtureConfig()
        ).collect()
        == []
    )


def test_query_respects_domain_weights(spark):
    data_dir = get_sample_dir("sf0.01")
    n_words = sum(
        len(row.text.split()) for row in read_corpus_table(spark, data_dir).collect()
    )
    words_by_domain = dict(
        queries.source_mixture(spark, data_dir)
        .groupBy("domain")
        .sum("n_taken")
        .collect()
    )
    shares = {"web": 0.55, "reference": 0.2, "books": 0.15, "forums": 0.1}
    assert words_by_domain == pytest.approx(
        {name: n_words * share for name, share in shares.items()}, abs=1
    )


def test_query_meets_token_budget_with_configured_tokenizer(spark):
    data_dir = get_sample_dir("sf0.001")
    tokenizer_name = queries.COUNTING_TOKENIZER
    draws = queries.source_mixture(
        spark, data_dir, total_tokens=50_000, tokenizer=tokenizer_name
    ).collect()
    assert sum(row.n_taken for row in draws) == 50_000
    texts = dict(read_corpus_table(spark, data_dir)["doc_id", "text"].collect())
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    for row in draws:
        assert row.n_tokens == len(
            tokenizer.encode(texts[row.doc_id], add_special_tokens=False)
        )
