"""Chat transcripts as training examples, one per assistant reply.

Each reply becomes an example of its own: all earlier turns are its context
and only the reply is trained on.  A conversation that does not end with a
reply gets one more example without a trained part, so that every turn can be
read back from the examples.

A turn is written as ``<s>[INST] role [/INST]text</s>``.  Where a role or a
text holds one of these marks itself, a backslash is put behind the mark's
first character; where backslashes already stand there, one more is added, so
taking one away restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
END = "</s>"
ROLE_END = " [/INST]"
ROLE_START = "<s>[INST] "


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*/?(?:s>|INST\]))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*/?(?:s>|INST\]))", "$1$2")


def format_examples(turns: DataFrame) -> DataFrame:
    """Training examples from rows ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, equal ones by role and text; nulls come
    first, and a null role or text is an empty one.  Returns ``conv_id,
    example`` (the number of turns it holds), ``text`` (the formatted turns),
    ``loss_start`` and ``loss_length`` (the trained code points; length null
    where nothing is trained) and ``last`` (holds the whole conversation).
    """
    empty = F.lit("")
    turn = F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(ROLE_START), escape(t["role"]), F.lit(ROLE_END)))
    bodies = F.transform("turns", lambda t: escape(t["text"]))
    written = whole.select(
        "conv_id", heads.alias("heads"), bodies.alias("bodies"),
        F.transform("turns", lambda t: t["role"] == REPLY_ROLE).alias("replies"))
    ends = F.filter(F.sequence(F.lit(1), F.size("replies")), lambda i: F.get("replies", i - 1)
                    | (i == F.size("replies")))
    parts = F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END)))
    expanded = (written.withColumn("parts", parts).withColumn("example", F.explode(ends))
                .withColumn("before", F.array_join(F.slice("parts", F.lit(1), F.col("example") - 1), "")))
    head, body = F.get("heads", F.col("example") - 1), F.get("bodies", F.col("example") - 1)
    return expanded.select(
        "conv_id", "example",
        F.concat("before", F.get("parts", F.col("example") - 1)).alias("text"),
        (F.length("before") + F.length(head)).alias("loss_start"),
        F.when(F.get("replies", F.col("example") - 1), F.length(body)).alias("loss_length"),
        (F.col("example") == F.size("replies")).alias("last"))


def trained_text(examples: DataFrame) -> Column:
    """The part of an example's text that is trained on, as it was said."""
    return unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text holds."""
    marked = F.split(text, END)

    def turn(part: Column) -> Column:
        cut = F.instr(part, ROLE_END)
        return F.struct(
            unescape(F.substring(part, F.lit(len(ROLE_START) + 1), cut - len(ROLE_START) - 1)).alias("role"),
            unescape(F.substring(part, cut + len(ROLE_END), F.length(part))).alias("text"))

    return F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from
    them: all turns, the trained text and the size written."""
    examples = format_examples(turns)
    said = F.struct("example", trained_text(examples).alias("text"))
    back = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("last"), F.col("text"))).alias("whole"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("loss_length").isNotNull(), said)))
                     .getField("text"), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (back.withColumn("turns", read_turns(F.col("whole"))).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
