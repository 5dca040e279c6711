"""Chat formatting: one training example per assistant reply, with everything before it as context.

Each turn becomes ``<s>[INST] role [/INST] text</s>``.  An example is the formatted
turns up to an assistant turn, and only that reply's text is under its loss mask.
Turns behind the last reply are kept in a closing example without a target, so a
conversation can be read back from its last example.

Control strings inside roles and texts get a backslash behind their first
character, and one more if they already have some.  ``unescape`` takes one away,
so any text survives the round trip and none can open or close a turn.

Turns are ordered by number, then role and text, so repeated turn numbers have a
defined order and repeated rows all stay.  Null roles and texts count as empty.
Conversations shuffle once, by their ID; an example is as long as its context,
which is what the method asks for, and no row holds more than one example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET_ROLE = "assistant"

_CONTROL = r"/?s>|/?INST\]"
_OPEN, _MIDDLE, _CLOSE = "<s>[INST] ", " [/INST] ", "</s>"


def escape(text: Column) -> Column:
    """Mark every control string in a text as ordinary text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def format_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """One row per example: conversation, ``n_turns`` it holds, ``formatted`` text and the loss mask.

    ``loss_start`` and ``loss_end`` are code-point offsets into ``formatted``, the end exclusive; both are null in
    a closing example.  ``is_last`` marks the example that holds the whole conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    head = F.concat(F.lit(_OPEN), escape(role), F.lit(_MIDDLE))
    marked = turns.select(F.col(conv_col), F.col(turn_col).alias("turn"), role.alias("role"), head.alias("head"),
                          escape(text).alias("body"))
    order = Window.partitionBy(conv_col).orderBy("turn", "role", "body")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segment = F.concat("head", "body", F.lit(_CLOSE))
    is_target = F.col("role") == TARGET_ROLE
    examples = (marked.withColumn("n_turns", F.row_number().over(order).cast("bigint"))
                .withColumn("is_last", F.lead("role").over(order).isNull())
                .withColumn("segments", F.collect_list(segment).over(so_far))
                .where(is_target | F.col("is_last"))
                .withColumn("formatted", F.array_join("segments", "")))
    end = F.length("formatted") - len(_CLOSE)
    return examples.select(conv_col, "n_turns", "is_last", "formatted",
                           F.when(is_target, end - F.length("body")).alias("loss_start"),
                           F.when(is_target, end).alias("loss_end"))


def loss_text(example: DataFrame) -> Column:
    """The text under an example's loss mask as it was before formatting; null in a closing example."""
    return unescape(F.substring(example["formatted"], example["loss_start"] + 1,
                                example["loss_end"] - example["loss_start"]))


def turns_text(formatted: Column) -> Column:
    """A formatted conversation as ``role``, newline, ``text``, newline for each turn, unescaped."""
    turn = r"(?s)<s>\[INST\] (.*?) \[/INST\] (.*?)</s>"
    return unescape(F.regexp_replace(formatted, turn, "$1\n$2\n"))


def conversation_digests(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples hold: turns, trainable text and size, with digests to compare stores."""
    read = examples.withColumn("loss", loss_text(examples))
    replies = F.array_join(F.transform(F.array_sort(F.collect_list(
        F.when(F.col("loss").isNotNull(), F.struct("n_turns", "loss")))), lambda reply: reply["loss"]), "")
    return (read.groupBy(conv_col)
            .agg(F.max("n_turns").alias("n_turns"), F.max(F.when(F.col("is_last"), F.col("formatted"))).alias("whole"),
                 replies.alias("replies"), F.sum(F.length("formatted")).alias("formatted_chars"))
            .select(conv_col, "n_turns", F.sha2(turns_text(F.col("whole")), 256).alias("turns_sha256"),
                    F.length("replies").cast("bigint").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"),
                    "formatted_chars"))
