"""Chat formatting: one training example for each reply of the assistant.

An example holds the whole conversation up to a reply, and only that reply is
trained on.  Turns are marked with control strings; where a text contains the
like, it is escaped so that it can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put a backslash into each ``<|``, or one more where some are there already; no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Format conversations as one example for each assistant turn.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't
    matter.  Returns ``conv_id``, ``example`` (from 1 on), ``formatted``,
    ``loss_start`` and ``loss_length`` (the trained characters of
    ``formatted``, counted from 0) and ``closing`` (whether it holds the whole
    conversation).  Turns after the last reply come in a last example with
    nothing to train on.  Null roles and texts are empty.  Turns with the same
    number follow by role and text, repeated rows included; a null number
    comes first.  Rows without a ``conv_id`` are one conversation.  An empty
    table gives an empty result.
    """
    turns = conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    # A conversation is read by one person or model at a time and so has a natural length.
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    marked = whole.select(
        "conv_id", F.transform("turns", lambda t: F.concat(F.lit(START), escape(t.role), F.lit(SEPARATOR), escape(t.text), F.lit(END))).alias("marked"),
        F.transform("turns", lambda t: F.when(t.role == "assistant", F.length(escape(t.text)))).alias("reply"), F.size("turns").alias("n"),
    )
    ends = F.expr("array_distinct(concat(filter(sequence(1, n), i -> reply[i - 1] is not null), array(n)))")
    return marked.select("*", F.posexplode(ends).alias("before", "upto")).select(
        "conv_id", (F.col("before") + 1).alias("example"), F.array_join(F.slice("marked", F.lit(1), F.col("upto")), "").alias("formatted"),
        F.expr("reply[upto - 1]").alias("length"), (F.col("upto") == F.col("n")).alias("closing"),
    ).select(
        "conv_id", "example", "formatted",
        F.when(F.col("length").isNull(), 0).otherwise(F.length("formatted") - len(END) - F.col("length")).alias("loss_start"),
        F.coalesce("length", F.lit(0)).alias("loss_length"), "closing",
    )


def read_turns(formatted: Column) -> Column:
    """Read the turns of a formatted conversation back: an array of role and text."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), SEPARATOR, 1)).alias("role"),
        unescape(F.element_at(F.split(p, r"<\|im_sep\|>", 2), 2)).alias("text"),
    ))


def trained_text(example_columns: DataFrame) -> DataFrame:
    """Add ``trained``: the text that each example is trained on, as it was before formatting."""
    return example_columns.withColumn("trained", unescape(F.expr("substring(formatted, loss_start + 1, loss_length)")))
