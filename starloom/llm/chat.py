"""Conversations as training text with a loss mask, by Spark expressions only.

Turns are sorted, neighbours of one role are merged under one header, and everything is
concatenated.  The control characters of the template are escaped inside texts, so that
the turns can be read back exactly.

    ### user: Hello<turn>Are you there?</turn>
    ### assistant: Yes.</turn>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, NEXT, END = "### ", "<turn>", "</turn>\n"
#: Characters with a meaning in the template and how texts write them, the escape character first.
ESCAPES = [("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c")]


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its ``segments`` (``text``, ``loss``), which concatenate to it.

    ``loss`` marks the texts of the role to learn from.  Turns come in order of ``turn``,
    then role and text; repeated rows are turns of their own.  NULL roles and texts are
    empty, and turns without a ``conv_id`` form one conversation.  Other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("turns"))

    def segments(t: Column) -> Column:
        def of(x: Column, i: Column) -> Column:
            merged = (i > 0) & (F.get(t, i - 1)["role"] == x["role"])
            header = F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(HEADER), escape(x["role"]), F.lit(": "))
            return F.array(
                F.struct(F.when(merged, F.lit(NEXT)).otherwise(header).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(x["text"]).alias("text"), (x["role"] == learn_from).alias("loss")),
            )

        return F.concat(F.flatten(F.transform(t, of)), F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))

    built = sorted_turns.select("conv_id", F.get(F.transform(F.array("turns"), segments), F.lit(0)).alias("segments"))
    return built.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before merging and escaping."""

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring(block, len(HEADER) + 1, 2**31 - 1), ": ", 1))
        texts = F.split(F.regexp_replace(block, r"(?s)\A### [^:]*: ", ""), NEXT, -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, END, -1)
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turn count, digests and lengths of every formatted conversation, read back from its text and loss mask."""
    built = format_conversations(turns)
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = built.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
