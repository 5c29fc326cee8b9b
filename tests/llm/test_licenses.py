"""Test the filtered license join against brute-force template matching. Notices are synthetic."""

import random
import re
from fractions import Fraction

import pytest

from secondcart.llm import licenses, queries
from secondcart.llm.corpus import read_corpus_table
from secondcart.llm.license_texts import PHRASES, TEMPLATES
from secondcart.llm.licenses import scan_licenses
from tests.llm.made_up import make_edge_case_rows, documents, prose
from tests.support import assert_same_rows, collect_by_key, get_sample_dir


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_license_matches(doc_id, text, containment):
    words, phrase_hits, matches = tokenize_words(text), [], []
    for label, phrase in PHRASES:
        target_words = phrase.split()
        phrase_hits += [
            (i, label)
            for i in range(len(words))
            if words[i : i + len(target_words)] == target_words
        ]
    for template_id, (label, template) in enumerate(TEMPLATES):
        target_words = set(tokenize_words(template))
        stride = next(2**i for i in range(20) if 2**i >= len(tokenize_words(template)))
        min_overlap = Fraction(containment) * len(target_words)
        for start in range(0, len(words), stride):
            overlap = len(target_words.intersection(words[start : start + 2 * stride]))
            if overlap and overlap >= min_overlap:
                matches.append(
                    (start, 2 * stride, template_id, label, overlap / len(target_words))
                )
    starts = [i for i, _ in phrase_hits]
    phrase_labels = {label for _, label in phrase_hits}
    return (
        *(
            doc_id,
            len(words),
            len(phrase_hits),
            min(starts, default=None),
            max(starts, default=None),
        ),
        ",".join(sorted(phrase_labels)),
        ",".join(sorted(phrase_labels | {match[3] for match in matches})),
        1.0 if phrase_hits else max((match[4] for match in matches), default=0.0),
        sorted(matches),
    )


def plain(findings_df):
    return [
        (*row[:-1], [tuple(match) for match in row.matches])
        for row in findings_df.collect()
    ]


@pytest.mark.parametrize("containment", ["0.9", "0.6"])
def test_candidate_filters_keep_all_matching_blocks(spark, containment):
    rng = random.Random(0)

    def make_noisy_notice():
        words = rng.choice(TEMPLATES + PHRASES)[1].split()
        separators = rng.choices(
            [" ", "\n# ", "_", "\x00", " é ", " "], [30, 3, 1, 1, 1, 1], k=99
        )
        return "".join(
            word + sep for word, sep in zip(words, separators) if rng.random() < 0.93
        )

    texts = [
        f"{prose(i, i % 40)} {make_noisy_notice()}{prose(i, i % 5)} {make_noisy_notice()}"
        for i in range(300)
    ]
    texts += [
        "cc by",
        "nc",
        "CC-BY-NC cc by nc",
        "cc by x nc",
        "under the mit licenseé",
        "?!",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    findings_df = scan_licenses(
        documents(spark, rows), min_containment=float(containment)
    )
    assert_same_rows(
        plain(findings_df),
        [brute_force_license_matches(*row, containment) for row in rows],
    )


def test_templates_detect_licenses_without_phrase_matches(spark):
    texts = [
        "Redistribution and use in source and binary\n * forms, with or without changes, are "
        "permitted provided that the following conditions are met:",
        "under version 3 of the GNU General Public License",
        "all of the men have rights to the many good seats that are reserved",
    ]
    texts.append(texts[0].replace("that ", ""))
    findings = collect_by_key(
        scan_licenses(documents(spark, enumerate(texts)), phrases=[]), "doc_id"
    )
    expected = [("bsd", 18 / 19), ("gpl-3", 1), ("", 0), ("", 0)]
    assert [(findings[i].labels, findings[i].score) for i in range(4)] == expected


def test_findings_are_unchanged_when_index_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", 0)
    rows = [
        (i, f"{prose(i, i)} {template}") for i, (_, template) in enumerate(TEMPLATES)
    ]
    findings_df = scan_licenses(documents(spark, rows))
    assert_same_rows(
        plain(findings_df), [brute_force_license_matches(*row, "0.9") for row in rows]
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark):
    data_dir = get_sample_dir("sf0.001")
    rows = read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    findings = plain(queries.license_findings(spark, data_dir))
    assert_same_rows(
        findings, [brute_force_license_matches(*row, "0.9") for row in rows]
    )
