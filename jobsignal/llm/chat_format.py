"""Chat formatting: one training example per assistant turn, with all turns before it as context.

An example holds the conversation up to and including one assistant turn; only that reply is
trainable. Turns after the last reply, or a conversation without one, form a last example without
a trainable part, so the output holds the whole conversation.

The template marks a turn as ``<|role|>text<|end|>``. Strings that a chat template or tokenizer
reads as control signs are escaped inside roles and texts: a backslash is put after their first
character, and one is taken away when the text is read back, so texts that already hold such a
backslash survive too.

Defined cases: null roles and texts count as empty; turns are ordered by turn, then role, then
text, so repeated turns are kept and ties have one order; a null conversation id is a conversation
of its own; an empty table gives no examples; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
END = "<|end|>"
# What may follow "<" or "[" in a control string: the template's marks, sentence marks, instruction
# and system marks of common chat templates.
CONTROL_TAILS = r"\||/?s>|/?INST\]|/?SYS>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL_TAILS})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL_TAILS})", "$1$2$3")


def escape_role(role: Column) -> Column:
    """A role that neither closes its mark early nor makes it the mark of an end."""
    return F.regexp_replace(F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>"), r"\A(\\*end)\z", r"\\$1")


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(F.regexp_replace(role, r"\A\\(\\*end)\z", "$1"), r"\|\\(\\*)>", "|$1>"))


def format_examples(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Examples of all conversations: conv, example number, text, and the loss mask's start and
    length in it (code points; length null where nothing is trainable)."""
    empty = F.lit("")
    turn = F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    gathered = turns.groupBy(F.col(conv).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def rendered(t: Column) -> Column:
        head = F.concat(F.lit("<|"), escape_role(t["role"]), F.lit("|>"))
        return F.struct((t["role"] == ASSISTANT).alias("reply"), F.length(head).alias("head"), F.concat(head, escape(t["text"]), F.lit(END)).alias("text"))

    # One row per example before any context is built, so only one example is in memory at a time.
    parts = gathered.select("conv_id", F.transform("turns", rendered).alias("parts"))
    last = F.size("parts") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.col("parts")[i]["reply"] | (i == last))
    each = parts.select("conv_id", "parts", F.posexplode(ends).alias("example", "at"))
    text = F.array_join(F.slice("parts.text", F.lit(1), F.col("at") + 1), "")
    whole = each.select("conv_id", "example", text.alias("text"), F.col("parts")[F.col("at")].alias("part"))
    reply = F.length("part.text") - F.col("part.head")
    return whole.select(
        "conv_id",
        "example",
        "text",
        (F.length("text") - reply).alias("loss_start"),
        F.when(F.col("part.reply"), reply - len(END)).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of an example's text."""

    def turn(x: Column) -> Column:
        cut = F.locate("|>", x, 3)
        return F.struct(
            unescape_role(F.substring(x, F.lit(3), cut - 3)).alias("role"),
            unescape(F.substring(x, cut + 2, F.length(x))).alias("text"),
        )

    pieces = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_text(text: Column, start: Column, length: Column) -> Column:
    """The unescaped text under the loss mask; empty where nothing is trainable."""
    return F.coalesce(unescape(F.substring(text, start + 1, length)), F.lit(""))


def summarise(examples: DataFrame) -> DataFrame:
    """One row per conversation, read from its examples: turns, trainable text and digests."""
    by_conv = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("said")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.col("replies.said"), "")
    return by_conv.withColumn("turns", read_turns(F.col("whole"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
