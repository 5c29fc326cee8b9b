"""Render each dialogue from every participant's perspective, without Python UDFs.

In each rendering, the participant's turns take the assistant role and other speakers become named
users, so a dialogue with n speakers yields n training examples. The loss mask covers the
participant's content and end-of-turn markers. System turns keep their role and are excluded from
the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.llm.corpus import whole_text, join_on_ids
from secondcart.operators.ordering import with_rank
from secondcart.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
MAX_PART_TURNS = 512

# Sort key for the turns of a dialogue. The hash is only a tie-breaker.
TURN_SORT_COLS = ("unnumbered", "turn", "speaker", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn, which is formatted as: start, role, LF, content, end, LF."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, so content cannot inject a turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


CHAT_MARKUP = ChatTemplate()


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = CHAT_MARKUP,
    max_part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, speaker and ``text`` from every ``perspective``.

    Each output row contains the rendered ``text``, a ``turn_mask`` that is true for the
    participant's own turns, and the ``loss_spans`` to train on, as zero-based, end-exclusive code
    point offsets. Dialogues longer than ``max_part_turns`` are split across rows so that they are
    never collected in a single task. Concatenating their texts in ``part`` order gives the full
    rendering.

    Null text is treated as empty, and a null speaker becomes ``unknown``. Unnumbered turns sort
    last, and ties are broken by speaker and content. Identical rows are deduplicated. Rows with a
    null ``conv_id`` and dialogues with only system turns are dropped. Other columns are ignored.
    """
    cleaned = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.xxhash64(whole_text()).alias("text_hash"),
        template.defused(whole_text()).alias("content"),
    )
    turn_counts = cleaned.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > max_part_turns).select("conv_id"), "long"
    )
    if long_ids.isEmpty():
        return _render(_build_dialogue_views(cleaned), template)
    short_views = _build_dialogue_views(join_on_ids(cleaned, long_ids, "left_anti"))
    long_views = _build_split_dialogue_views(
        join_on_ids(cleaned, long_ids), max_part_turns
    )
    return _render(short_views.unionByName(long_views), template)


def _build_dialogue_views(turns: DataFrame) -> DataFrame:
    dialogues = _collect_turns(turns.withColumn("part", F.lit(0)))
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return dialogues.withColumn("perspective", F.explode(participants))


def _build_split_dialogue_views(turns: DataFrame, max_part_turns: int) -> DataFrame:
    """Build one row per part and participant, even if the participant has no turns in that part."""
    ranked = with_rank(turns.distinct(), ["conv_id"], TURN_SORT_COLS)
    part = F.floor((F.col("rank") - 1) / max_part_turns).cast("int")
    speakers = ranked.select(
        "conv_id", F.col("speaker").alias("perspective")
    ).distinct()
    participants = speakers.filter(F.col("perspective") != SYSTEM)
    return _collect_turns(ranked.withColumn("part", part)).join(participants, "conv_id")


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct(*TURN_SORT_COLS, "content")))
    return turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))


def _render(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_message(turn: Column) -> Column:
        is_own_turn = turn.speaker == F.col("perspective")
        name = template.defused(F.regexp_replace(turn.speaker, r"\s", "_"))
        role = (
            F.when(is_own_turn, "assistant")
            .when(turn.speaker == SYSTEM, SYSTEM)
            .otherwise(F.concat(F.lit("user name="), name))
        )
        return F.struct(
            F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
            F.concat(turn.content, F.lit(template.end)).alias("body"),
            is_own_turn.alias("own"),
        )

    def accumulate_spans(acc: Column, msg: Column) -> Column:
        start = acc.length + F.length(msg.head)
        end = start + F.length(msg.body)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(msg.own, F.array_append(acc.spans, span)).otherwise(acc.spans)
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    acc_type = "struct<length long, spans array<struct<start long, end long>>>"
    initial_acc = F.struct(F.lit(0), F.array()).cast(acc_type)
    rendered = F.transform(
        "messages", lambda msg: F.concat(msg.head, msg.body, F.lit("\n"))
    )
    return views.withColumn("messages", F.transform("turns", format_message)).select(
        "conv_id",
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        F.col("messages.own").alias("turn_mask"),
        F.aggregate("messages", initial_acc, accumulate_spans).spans.alias(
            "loss_spans"
        ),
    )
