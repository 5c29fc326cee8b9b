"""Test MinHash deduplication and star contraction against brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from secondcart.llm import linking, queries
from secondcart.llm.components import connected_components
from secondcart.llm.crowds import find_candidate_groups
from secondcart.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from secondcart.operators.reshape import create_report_df
from secondcart.statements import definition
from tests.llm.made_up import make_edge_case_rows, documents, prose
from tests.support import assert_matches_sql, assert_same_rows, get_sample_dir


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, threshold):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2)
        if left and len(left & right) >= Fraction(threshold) * len(left | right)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [(i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in shingle_sets]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(0, len(words), 7)] = rng.choice("xy")
    return " ".join(words)


def test_star_contraction_finds_components_of_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *[(nodes[60], node) for node in nodes[61:200]],
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(130)]
    edges_df = create_report_df(
        spark, [*edges, *edges[:9], (777, 777), (None, 778)], "a long, b long"
    )
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert_same_rows(connected_components(edges_df).collect(), expected.items())


@pytest.mark.parametrize("threshold, block_rows", [("0.85", 1024), ("0.8", 32)])
def test_skewed_group_near_threshold_matches_brute_force(spark, threshold, block_rows):
    rng, base_text = random.Random(1), prose(0, 150)
    texts = [
        apply_random_edits(base_text, rng.randrange(1, 7), rng) for _ in range(220)
    ]
    texts += [prose(1, 30)] * 120 + [
        prose(2, 60) + " " + prose(i, 12) for i in range(10, 70)
    ]
    texts += [" ".join(prose(3, 400).split()[i : i + 200]) for i in range(0, 200, 14)]
    rng.shuffle(texts)
    config = MinHashConfig(float(threshold), block_rows=block_rows)
    result_df = near_duplicate_components(documents(spark, enumerate(texts)), config)
    assert_same_rows(
        result_df.collect(), brute_force_near_duplicates(enumerate(texts), threshold)
    )


def test_templated_pages_match_brute_force_with_bounded_tile_count(spark, monkeypatch):
    low_overlap = [f"{prose(1, 60)} {prose(i, 22)}" for i in range(1000, 1300)]
    high_overlap = [f"{prose(2, 60)} {prose(i, 10)}" for i in range(2000, 2200)]
    template_only_matches = [
        f"{prose(3, 60)} {prose(i, 12)}" for i in range(3000, 3150)
    ]
    texts = [*low_overlap, *high_overlap, *template_only_matches, prose(3, 60)]
    texts += [f"{text} again" for text in texts[:500:25]]
    random.Random(0).shuffle(texts)

    member_dfs = []
    original_remaining_tiles = linking._remaining_tiles

    def spy_remaining_tiles(members, payloads):
        member_dfs.append(members)
        return original_remaining_tiles(members, payloads)

    monkeypatch.setattr(linking, "_remaining_tiles", spy_remaining_tiles)
    result_df = near_duplicate_components(
        documents(spark, enumerate(texts)), MinHashConfig(block_rows=16)
    )
    assert_same_rows(
        result_df.collect(), brute_force_near_duplicates(enumerate(texts), "0.8")
    )
    assert all(
        df.filter(df.n_loose > linking.MAX_NON_CORE_BLOCKS).isEmpty()
        for df in member_dfs
    )


@pytest.mark.parametrize("threshold", [Fraction("0.6"), Fraction("0.85")])
def test_candidate_groups_keep_similar_sets_together(spark, threshold):
    rng, sets = random.Random(2), []
    for cluster_id in range(1, 200):
        cluster_items = range(
            100 * cluster_id, 100 * cluster_id + rng.randrange(12, 30)
        )
        all_items = [*range(rng.randrange(20)), *cluster_items]
        sizes = rng.choices(
            range(len(all_items) // 2, len(all_items) + 1), k=1 + cluster_id % 3
        )
        sets += [set(rng.sample(all_items, size)) for size in sizes]
    sets += [set(range(-100, 0)), set(range(-int(100 * threshold), 0))]
    sets_df = create_report_df(
        spark, enumerate(map(list, sets)), "node long, payload array<long>"
    )
    groups = dict(find_candidate_groups(sets_df, threshold).collect())

    jaccard = {
        (a, b): Fraction(len(left & right), len(left | right))
        for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2)
    }
    assert threshold in jaccard.values()
    assert all(
        groups[a] == groups[b]
        for (a, b), value in jaccard.items()
        if value >= threshold
    )
    assert len(groups) < len(sets) and len(groups) <= 3 * len(set(groups.values()))


def test_handles_edge_case_texts_and_similarity_equal_to_threshold(spark):
    at_threshold = prose(5, 104).split()
    below_threshold = prose(6, 104).split()
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:89],
            below_threshold,
            below_threshold[:88],
        )
    ]
    texts += [
        "A b",
        "a\x0b\tB ",
        "a\x1cb",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
        "a a a a",
    ]
    rows = [*make_edge_case_rows(), *enumerate([*texts, prose(1, 39_000)], 100)]
    actual = near_duplicate_components(
        documents(spark, rows), MinHashConfig(0.85)
    ).collect()
    assert_same_rows(actual, brute_force_near_duplicates(rows, "0.85"))
    assert {(101, 85, 100, False), (103, 84, 103, True)} <= set(actual)


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    kept_ids = {
        doc_id
        for doc_id, *_, is_kept in brute_force_near_duplicates(
            make_edge_case_rows(), "0.8"
        )
        if is_kept
    }
    expected = {row for row in docs_df.collect() if row.doc_id in kept_ids}
    assert_same_rows(drop_near_duplicates(docs_df).collect(), expected)


def test_band_rows_and_min_agreement_are_derived_from_threshold():
    assert (
        MinHashConfig(0.85).band_rows,
        MinHashConfig(0.8).band_rows,
        MinHashConfig(1).band_rows,
    ) == (5, 4, 128)
    assert (
        80 < MinHashConfig(0.85).min_agreement < 90
        and MinHashConfig(1).min_agreement == 128
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_query_matches_sql_definition(spark):
    data_dir = get_sample_dir("sf0.01")
    result_df = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result_df, definition("near_duplicate_groups"), data_dir)
