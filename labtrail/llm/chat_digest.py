"""Checksums of formatted conversations, taken from what the formatted text reads back to."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from labtrail.llm.chat import ChatTemplate, format_conversations, read_turns, trained_text


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation: ``conv_id``, ``n_turns``, digest of all turns, length and digest of the trained text.

    ``turns_sha256`` covers role, line break, text, line break of every turn.
    """
    turn_text = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(turns, template)
        .withColumn("read", read_turns(F.col("formatted"), template))
        .withColumn("trained", trained_text(F.col("segments")))
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turn_text, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
