"""Chat formatting from every participant's point of view.

A dialogue of several speakers is rendered once for each of them.  That
speaker becomes the assistant, all others become users who keep their names,
and only the assistant's words are marked for training.

The result has one row per message and perspective, in an order that its
columns give.  So a conversation of any length is spread over tasks, and
joining the messages' text in that order gives the rendered dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unnamed"
START, STOP = "<|im_start|>", "<|im_end|>"


def _inert(text: Column | str) -> Column:
    """``text`` with its own start and stop marks broken up by a space, so that
    a message can't begin or end a turn."""
    return F.regexp_replace(text, r"<(?=\|im_(?:start|end)\|>)", "< ")


def render_perspectives(messages: DataFrame) -> DataFrame:
    """Render ``messages(conv_id, turn, role, text)`` for every participant.

    Returns ``conv_id``, ``speaker`` (whose perspective it is), ``turn``,
    ``source_role``, ``role`` (system, user or assistant), ``name`` (of
    users), ``rendered``, and ``mask_start`` and ``mask_end``: the characters
    of ``rendered`` to train on, null in messages of others.

    Participants are the distinct roles but ``system``, whose messages stay
    the same for all; a conversation with system messages alone gives no
    rows.  A null or blank role is the participant ``unnamed``, a null text
    is empty.  Equal turns follow each other by ``source_role`` and text, and
    repeated rows are repeated.  Start and stop marks inside a text or a name
    are broken up by a space, and white space in a name becomes one.  Rows without a ``conv_id`` are left out.
    Other columns are ignored.
    """
    role = F.coalesce(F.nullif(F.btrim("role"), F.lit("")), F.lit(UNNAMED))
    own = messages.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("source_role"), F.coalesce(_inert("text"), F.lit("")).alias("_text")
    )
    speakers = (
        own.where(F.col("source_role") != SYSTEM).select("conv_id", F.col("source_role").alias("speaker")).distinct()
    )
    seen = own.join(speakers, "conv_id").withColumn(
        "role",
        F.when(F.col("source_role") == SYSTEM, SYSTEM)
        .when(F.col("source_role") == F.col("speaker"), "assistant")
        .otherwise("user"),
    )
    named = seen.withColumn("name", F.when(F.col("role") == "user", F.col("source_role")))
    head = F.concat(
        F.lit(START), "role", F.coalesce(F.concat(F.lit(" name="), _inert(F.regexp_replace("name", r"\s+", " "))), F.lit("")), F.lit("\n")
    )
    trained = F.col("role") == "assistant"
    return named.select(
        "conv_id",
        "speaker",
        "turn",
        "source_role",
        "role",
        "name",
        F.concat(head, "_text", F.lit(f"{STOP}\n")).alias("rendered"),
        F.when(trained, F.length(head)).alias("mask_start"),
        # the stop mark is learned, too, so that the model ends its turn
        F.when(trained, F.length(head) + F.length("_text") + len(STOP)).alias("mask_end"),
    )
