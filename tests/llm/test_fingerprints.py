"""Test prefix-hash fingerprints against direct string comparison."""

import random
from os.path import commonprefix

from secondcart.llm import fingerprints
from secondcart.llm.fingerprints import (
    compare_texts,
    fingerprint_documents,
    match_spans,
)
from tests.llm.made_up import make_edge_case_rows, documents, make_random_text, table
from tests.support import assert_same_rows, collect_by_key

PROBE_SCHEMA = (
    "left_id long, left_start long, right_id long, right_start long, length long"
)


def reference_prefix_hashes(text):
    hash_halves = []
    for (base,), (modulus,) in zip(
        fingerprints.BASES.tolist(), fingerprints.MODULI.tolist()
    ):
        prefix_sums, power = [0], 1
        for character in text:
            prefix_sums.append(
                (prefix_sums[-1] + (ord(character) + 1) * power) % modulus
            )
            power = power * base % modulus
        hash_halves.append(prefix_sums)
    return [high << 32 | low for high, low in zip(*hash_halves)]


def test_prefix_arrays_match_reference_polynomial_hash(spark):
    expected = []
    for doc_id, text in make_edge_case_rows():
        hashes = reference_prefix_hashes(text or "")
        size = len(hashes) - 1
        expected.append((doc_id, size, f"{hashes[-1]:016x}{size:08x}", hashes))
    result_df = fingerprint_documents(
        documents(spark, make_edge_case_rows()), prefix_arrays=True
    )
    assert_same_rows(result_df.collect(), expected)


def test_similarity_uses_common_prefix_and_suffix(spark):
    long_text = make_random_text(2, 9000)
    pairs = [
        (None, ""),
        ("", "a"),
        ("aaa", "aa"),
        ("a\0", "a"),
        ("a😀c", "a😁c"),
        (long_text, long_text),
    ]
    pairs.append((long_text, long_text[:9000] + "edit" + long_text[9100:]))
    schema = "doc_id long, text string, other string"
    pairs_df = table(spark, [(i, *pair) for i, pair in enumerate(pairs)], schema)
    results_by_id = collect_by_key(compare_texts(pairs_df, ["other"]), "doc_id")
    for doc_id, (text, other) in enumerate(pairs):
        text = text or ""
        comparison = results_by_id[doc_id].other
        prefix_len = len(commonprefix([text, other]))
        suffix_len = len(
            commonprefix([text[prefix_len:][::-1], other[prefix_len:][::-1]])
        )
        similarity = (
            1
            if text == other
            else (prefix_len + suffix_len) / max(len(text), len(other))
        )
        assert comparison[1:] == (prefix_len, suffix_len, similarity)
        assert (comparison.fingerprint == results_by_id[doc_id].fingerprint) == (
            text == other
        )


def test_span_equality_and_longest_common_extension_match_string_slicing(spark):
    rng = random.Random(3)
    texts = {i: "".join(rng.choices("aé😀", [30, 1, 1], k=60)) for i in range(4)}
    starts = [None, *range(-1, 63)]
    lengths = [None, -1, 0, 1, 5, 20, 70]
    choices = (range(5), starts, [None, *range(4)], starts, lengths)
    probes = [tuple(map(rng.choice, choices)) for _ in range(600)]

    def get_suffix(doc_id, start):
        text = texts.get(doc_id, "")
        return text[start:] if start in range(len(text) + 1) else None

    def compute_expected(left_id, left_start, right_id, right_start, length):
        suffixes = [get_suffix(left_id, left_start), get_suffix(right_id, right_start)]
        if None in suffixes:
            return False, 0
        return length in range(len(commonprefix(suffixes)) + 1), len(
            commonprefix(suffixes)
        )

    result_df = match_spans(
        documents(spark, texts.items()), table(spark, probes, PROBE_SCHEMA)
    )
    assert_same_rows(
        result_df.collect(), [(*probe, *compute_expected(*probe)) for probe in probes]
    )


def test_probes_for_hot_document_pair_run_in_bounded_batches(spark):
    text = "abc" * 400
    probes = [(1, 0, 1, start, 3) for start in range(1000)] + [(1, 0, 1, 3, 3)] * 500
    probes_df = table(spark, probes, PROBE_SCHEMA)
    batch_sizes = [
        len(row.spans) for row in fingerprints._batch_probes(probes_df, 100).collect()
    ]
    assert len(batch_sizes) == 10 and max(batch_sizes) < 150

    result_df = match_spans(documents(spark, [(1, text)]), probes_df, bundle_probes=100)
    match_lengths = [len(commonprefix([text, text[probe[3] :]])) for probe in probes]
    assert_same_rows(
        result_df.collect(),
        [(*probe, n >= 3, n) for probe, n in zip(probes, match_lengths)],
    )


def test_empty_input_returns_no_fingerprints_or_matches(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert (
        match_spans(documents(spark, []), table(spark, [], PROBE_SCHEMA)).collect()
        == []
    )
