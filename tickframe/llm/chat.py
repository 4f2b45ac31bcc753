"""Chat transcripts as training text, formatted with Spark expressions only.

The turns of a conversation are collected as structs, sorted, merged where the same role speaks again,
and concatenated:

    <|start|>user<|text|>Hello<|end|><|start|>assistant<|text|>Hi<|turn|>How can I help?<|end|>

``<|turn|>`` keeps the border between merged turns. Control strings that occur inside a text, of this
template or of other common ones, are escaped by a backslash after their first character. A string that
is escaped already gets one more backslash, so taking one away restores every text exactly.

The loss mask covers the texts of assistant turns, without any control string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.expressions import let

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"
LEARNED_ROLE = "assistant"
# What may follow the first character, "<" or "[", of a control string.
_CONTROL = r"(\|[^|<>]{1,40}\|>|/?s>|/?INST\]|/?SYS>)"
_ESCAPE = rf"([<\[])(\\*){_CONTROL}"
_ESCAPED = rf"([<\[])\\(\\*){_CONTROL}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``. Turns are sorted by ``turn`` (nulls first; then by role and
    text), repeated rows are kept, a null text or role counts as empty, and rows without a ``conv_id``
    form one conversation. ``loss_spans`` are ``start, length`` in characters of ``formatted``, one for each
    assistant turn, in order.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    opening = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT))
    pieces = let(F.col("turns"), lambda turns: F.transform(turns, lambda t, i: F.struct(
        t["role"].alias("role"),
        F.when(i == 0, opening(t)).when(F.get(turns, i - 1)["role"] == t["role"], F.lit(TURN)).otherwise(F.concat(F.lit(END), opening(t))).alias("head"),
        escape(t["text"]).alias("body"),
    )))
    merged = ordered.select("conv_id", pieces.alias("pieces"))
    formatted = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), ""), F.lit(END))
    sized = F.transform("pieces", lambda p: F.struct(
        (p["role"] == LEARNED_ROLE).alias("learned"), F.char_length(p["head"]).alias("head"), F.char_length(p["body"]).alias("body")
    ))
    walked = F.aggregate(
        sized, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + p["head"] + p["body"]).alias("at"),
            F.when(p["learned"], F.concat(done["spans"], F.array(F.struct((done["at"] + p["head"]).alias("start"), p["body"].alias("length")))))
            .otherwise(done["spans"]).alias("spans"),
        ),
    )
    return merged.select("conv_id", formatted.alias("formatted"), walked["spans"].alias("loss_spans"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` rows with ``turns``, the array of ``role, text`` structs read back from the text."""
    messages = F.filter(F.split("formatted", r"<\|end\|>"), lambda m: m != "")
    turns = F.flatten(F.transform(messages, lambda m: F.transform(
        F.split(F.substring_index(m, TEXT, -1), r"<\|turn\|>"),
        lambda t: F.struct(unescape(F.substring(F.substring_index(m, TEXT, 1), len(START) + 1, 1 << 30)).alias("role"), unescape(t).alias("text")),
    )))
    return formatted.withColumn("turns", turns)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
