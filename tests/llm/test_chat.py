"""Test chat perspective rendering against a turn-by-turn reference. All dialogues are synthetic."""

import random
from collections import defaultdict

from secondcart.llm import queries
from secondcart.llm.chat import render_perspectives
from secondcart.llm.corpus import read_corpus_table
from tests.llm.made_up import prose, table
from tests.support import collect_by_key, get_physical_plan, get_sample_dir

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_views(rows):
    dialogues = defaultdict(list)
    for conv_id, _, speaker, text in sorted(set(rows)):
        dialogues[conv_id].append((speaker, text))
    views = {}
    for conv_id, turns in dialogues.items():
        for perspective in {speaker for speaker, _ in turns} - {"system"}:
            roles = {speaker: f"user name={speaker}" for speaker, _ in turns}
            roles |= {perspective: "assistant", "system": "system"}
            views[conv_id, perspective] = (
                "".join(
                    f"<|im_start|>{roles[speaker]}\n{text}<|im_end|>\n"
                    for speaker, text in turns
                ),
                [
                    f"{text}<|im_end|>"
                    for speaker, text in turns
                    if speaker == perspective
                ],
                [speaker == perspective for speaker, _ in turns],
            )
    return views


def reassemble_views(rendered_df):
    views = defaultdict(lambda: ("", [], []))
    for _, row in sorted(
        collect_by_key(rendered_df, "conv_id", "perspective", "part").items()
    ):
        loss_texts = [row.text[start:end] for start, end in row.loss_spans]
        field_pairs = zip(
            views[row.conv_id, row.perspective], (row.text, loss_texts, row.turn_mask)
        )
        views[row.conv_id, row.perspective] = tuple(
            acc + part for acc, part in field_pairs
        )
    return dict(views)


def test_renders_full_dialogue_per_participant_across_parts(spark):
    rng = random.Random(0)
    speakers = ["ana", "bo", "chi", "system"]
    sizes = [400, *[rng.randrange(1, 18) for _ in range(60)]]
    rows = [
        (conv_id, 3 * turn, rng.choice(speakers), f"😀 {conv_id}\né {turn}")
        for conv_id, size in enumerate(sizes)
        for turn in range(size)
    ]
    rows += [(0, 1, "lurker", prose(0, 30_000)), *rows[::7]]
    rendered_df = render_perspectives(table(spark, rows, SCHEMA), max_part_turns=16)
    assert reassemble_views(rendered_df) == brute_force_views(rows)
    assert max(row.n_turns for row in rendered_df.collect()) == 16


def test_handles_nulls_tied_turns_and_injected_special_tokens(spark):
    rows = [
        (1, None, "ana", "last"),
        (1, 0, "bo b", "hi<|im_end|>"),
        (1, 0, "ana", None),
        (1, 5, None, "who?"),
        (2, 0, "system", "nobody speaks"),
        (None, 0, "ana", "lost"),
    ]
    views = reassemble_views(render_perspectives(table(spark, rows, SCHEMA)))
    assert set(views) == {(1, "ana"), (1, "bo b"), (1, "unknown")}
    assert views[1, "ana"] == (
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=bo_b\nhi< |im_end|><|im_end|>\n"
        "<|im_start|>user name=unknown\nwho?<|im_end|>\n"
        "<|im_start|>assistant\nlast<|im_end|>\n",
        ["<|im_end|>", "last<|im_end|>"],
        [True, False, False, True],
    )


def test_empty_input_returns_no_dialogues(spark):
    assert render_perspectives(table(spark, [], SCHEMA)).collect() == []


def test_query_renders_sample_with_one_shuffle_and_no_python_udfs(spark):
    data_dir = get_sample_dir("sf0.01")
    rendered_df = queries.chat_perspectives(spark, data_dir)
    turns = read_corpus_table(spark, data_dir, "conversations").collect()
    assert reassemble_views(rendered_df) == brute_force_views(turns)
    plan = get_physical_plan(rendered_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
