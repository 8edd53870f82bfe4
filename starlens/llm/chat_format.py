"""Chat transcripts as training examples: one per assistant reply, with everything before it as context.

A turn is written ``### role: text</turn>`` and a line feed. Inside roles and texts a backslash keeps
the marks from appearing, so a transcript can be read back exactly whatever people typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, COLON, END = "### ", ": ", "</turn>\n"
REPLYING_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double every backslash, and break up the marks of a turn with one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("### "), F.lit("##\\# "))
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _write_turn(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit(COLON), F.lit(":\\ "))
    return F.concat(F.lit(HEAD), role, F.lit(COLON), escape(turn["text"]), F.lit(END))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Explode every assistant turn of each conversation into an example of its own.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The result has conv_id,
    example (1, 2, ... in a conversation), text (all turns up to and including the reply), and
    loss_start and loss_end: only the code points from loss_start to loss_end (exclusive), the reply
    without its marks, are trained on.

    A conversation that doesn't end with an assistant turn gets one more example with nothing to train
    on, so that no turn is lost. Turns are ordered by turn, then role, then text; a null turn comes
    first, null roles and texts are empty, repeated rows stay, and rows without a conv_id form one
    conversation. An empty table gives no rows. Examples repeat their context, so a conversation's
    output grows with the square of its turns.
    """
    ordered = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    whole = (ordered.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
             .withColumn("written", F.transform("turns", _write_turn)))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last),
                    lambda i: (i == last) | (F.element_at("turns", i)["role"] == REPLYING_ROLE))
    each = whole.select("conv_id", "turns", "written", F.posexplode(ends).alias("place", "upto"))
    target = F.element_at("turns", F.col("upto"))
    text = F.array_join(F.slice("written", F.lit(1), F.col("upto")), "")
    loss_end = F.length("text") - F.lit(len(END))
    loss_chars = F.when(F.col("role") == REPLYING_ROLE, F.length(escape(F.col("reply")))).otherwise(F.lit(0))
    return (each.select("conv_id", (F.col("place") + 1).alias("example"), text.alias("text"),
                        target["role"].alias("role"), target["text"].alias("reply"))
            .select("conv_id", "example", "text", (loss_end - loss_chars).alias("loss_start"),
                    loss_end.alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted transcript, as an array of role and text."""
    written = F.split(text, END)
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(HEAD) + 1)), COLON, 1)).alias("role"),
        unescape(F.substr(t, F.locate(COLON, t, len(HEAD) + 1) + F.lit(len(COLON)))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back and sum up each conversation, to prove that formatting lost nothing.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of every turn),
    loss_chars and loss_sha256 (all trained text in order, unescaped) and formatted_chars (the length
    of all examples).
    """
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.select("conv_id", "example", "text", reply.alias("reply")).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    trained = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    turns = whole.select("conv_id", read_turns(F.col("text")).alias("turns"), trained.alias("trained"),
                         "formatted_chars")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        "formatted_chars")
