"""Chat logs folded into final messages and rendered as training text with a loss mask.

A log is a series of events.  Sorted by sequence number, they start a message, stream more text
to it, edit it, or generate it again, which also discards the turns after it.  Everything here is
DataFrame operations; a conversation's events meet in one task, as its text is one value.

A turn is rendered as ``<|im_start|>role``, a new line, the text and ``<|im_end|>``.  Texts cannot
forge these marks: a backslash becomes ``\\0`` and ``<|`` becomes ``\\1``, which reading back undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\0")), F.lit("<|"), F.lit("\\1"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\1"), F.lit("<|")), F.lit("\\0"), F.lit("\\"))


def message_events(conversations: DataFrame) -> DataFrame:
    """The rows of a table of finished turns (conv_id, turn, role, text) as events that each start a message.

    Rows are taken by turn, nulls first; rows with the same turn all stay, by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        "conv_id", F.row_number().over(order).alias("turn"), F.lit("message").alias("kind"), "role", "text"
    ).withColumn("seq", F.col("turn"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, turn, role, text`` of a log ``conv_id, seq, turn, kind, role, text``.

    ``message``, ``edit`` and ``regenerate`` replace what the turn said before, ``delta`` adds to
    it.  ``regenerate`` also removes what was said in later turns up to then.  The role is the latest
    one given; a null text or role is empty.  An event that arrives again changes nothing.  If different events of a turn have the same ``seq``,
    the last text that replaces, by code points, counts before the ones that add to it.
    """
    again = F.when(F.col("kind") == "regenerate", F.col("seq"))
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    same_turn = Window.partitionBy("conv_id", "turn")
    live = events.withColumn("cut", F.max(again).over(earlier_turns)).where("cut is null or seq > cut")
    live = live.withColumn("start", F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(same_turn))
    parts = F.sort_array(F.collect_set(F.struct("seq", (F.col("kind") == "delta").alias("adds"), F.coalesce("text", F.lit("")).alias("text"))))
    # Replacing texts come first, and all but the last of them are void.
    replacing = F.size(F.filter("parts", lambda p: ~p.adds))
    kept = F.slice("parts", F.greatest(replacing, F.lit(1)), F.size("parts"))
    return (
        live.where("start is null or seq >= start")
        .groupBy("conv_id", "turn")
        .agg(F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("latest"), parts.alias("parts"))
        .select("conv_id", "turn", F.coalesce("latest.role", F.lit("")).alias("role"), F.array_join(kept.getField("text"), "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``pieces array<struct<text, loss>>``, whose texts in order are the training text.

    Only what assistants say counts for the loss.  A role's line breaks become spaces.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.array(
                    piece(F.concat(F.lit(TURN), escaped(F.translate(t.role, "\r\n", "  ")), F.lit("\n")), F.lit(False)),
                    piece(escaped(t.text), t.role == "assistant"),
                    piece(F.lit(END), F.lit(False)),
                ),
            )
        ).alias("pieces"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """What a trainer sees: ``conv_id, formatted, turns array<struct<role, text>>, loss_text``, marks and escapes undone."""
    split = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda _, i: i > 0)
    role = lambda turn: F.substring_index(turn, "\n", 1)
    text = lambda turn: F.substr(turn, F.length(role(turn)) + 2, F.length(turn) - F.length(role(turn)) - 1 - len(END))
    return rendered.withColumn("formatted", F.array_join("pieces.text", "")).select(
        "conv_id",
        "formatted",
        F.transform(split, lambda t: F.struct(unescaped(role(t)).alias("role"), unescaped(text(t)).alias("text"))).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p.loss), lambda p: unescaped(p.text)), "").alias("loss_text"),
    )


def formatting_digests(conversations: DataFrame) -> DataFrame:
    """Formats finished conversations and sums up what can be read back from the output, one row each."""
    seen = read_back(render(fold_events(message_events(conversations))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return seen.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
