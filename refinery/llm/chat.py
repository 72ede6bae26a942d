"""Rendering dialogues for training once from the view of every participant.

For each speaker of a conversation the whole dialogue is written with that
speaker as the assistant and everybody else as a named user.  Loss spans mark
the assistant's words, the only ones that a model should learn to produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NARRATOR = "system"
TURNS_PER_PART = 256


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per turn and perspective: the rendered message and the part of it to learn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Messages of the narrator role ``system`` keep that role in every view, and
    the narrator gets no view of its own; a conversation with nobody else has
    none.  A missing speaker is a user named ``unknown`` without a view, a
    missing text is an empty message, and exact repeats of a turn count once.
    Marks inside a text that look like message borders are spaced out.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    speakers = (
        turns.filter(F.col("role").isNotNull() & (F.col("role") != NARRATOR))
        .select("conv_id", F.col("role").alias("perspective")).distinct()
    )
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\s<>|]+", "_")
    learned = F.coalesce(F.col("role") == F.col("perspective"), F.lit(False))
    header = (
        F.when(learned, F.lit("assistant"))
        .when(F.col("role") == NARRATOR, F.lit(NARRATOR))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    head = F.concat(F.lit(OPEN), header, F.lit("\n"))
    # The closing mark is learned too: it ends the assistant's answer.
    return turns.join(speakers, "conv_id").select(
        "conv_id", "perspective", "turn", "role", "text",
        F.concat(head, plain, F.lit(CLOSE + "\n")).alias("message"),
        F.when(learned, F.char_length(head)).alias("learn_start"),
        F.when(learned, F.char_length(head) + F.char_length(plain) + len(CLOSE)).alias("learn_end"),
    )


def assemble_dialogues(messages: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """The messages of each view joined into texts, in parts of ``turns_per_part`` turn numbers.

    ``text`` is the dialogue (or its part, from ``part`` 0), ``loss_spans`` the
    character ranges to learn, end exclusive.  Parts keep a conversation of any
    length from being gathered in one task.  Turns without a number follow in
    parts of their own, dealt out by text.
    """
    numbered = F.col("turn").isNotNull()
    part = F.when(numbered, F.floor(F.col("turn") / turns_per_part))
    loose = F.when(~numbered, F.xxhash64("role", "text"))
    entry = F.struct("turn", "role", "message", "learn_start", "learn_end")

    def step(state, m):
        span = F.struct((state.at + m.learn_start).alias("start"), (state.at + m.learn_end).alias("end"))
        return F.struct(
            (state.at + F.char_length(m.message)).alias("at"),
            F.when(m.learn_start.isNotNull(), F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"),
        )

    start = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"),
    )
    return (
        messages.groupBy("conv_id", "perspective", part.alias("part"), loose.alias("loose"))
        .agg(F.array_sort(F.collect_list(entry)).alias("m"))
        .select(
            "conv_id", "perspective", "part",
            F.size("m").cast("long").alias("n_messages"),
            F.array_join(F.transform("m", lambda m: m.message), "").alias("text"),
            F.aggregate("m", start, step, lambda s: s.spans).alias("loss_spans"),
        )
    )


def chat_perspectives(conversations: DataFrame) -> DataFrame:
    """Every conversation rendered from the view of each of its participants."""
    return assemble_dialogues(rotate_perspectives(conversations))
