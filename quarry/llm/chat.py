"""Chat transcripts as training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are the
context and only the reply is trainable. Turns are set between marks; marks and
backslashes inside a role or text are escaped so that the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, so that it holds no mark."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<|"), F.lit("<\\p|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\p|"), F.lit("<|")), F.lit("\\s"), F.lit("\\"))


def _role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def training_examples(turns: DataFrame, learner: str = "assistant") -> DataFrame:
    """``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_chars``
    (the trainable part of ``text``, in characters) from rows of ``conv_id``,
    ``turn``, ``role`` and ``text``.

    Turns go by ``turn``, ties by role and text, nulls first; repeated rows are
    repeated turns. A null role or text counts as empty. Where no reply follows
    the last turns, a last example without a trainable part holds them. A row
    without ``conv_id`` belongs to no other row: equal ones share a conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", role, text))
    rows = turns.select("conv_id", alone.alias("alone"), F.struct("turn", role.alias("role"), text.alias("text")).alias("turn"))
    whole = rows.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    pieces = F.transform("turns", lambda t: F.concat(F.lit(TURN), _role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END)))
    replies = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (F.get("turns", i)["role"] == learner) | (i == F.size("turns") - 1))
    each = whole.select("conv_id", "alone", "turns", pieces.alias("pieces"), F.posexplode(replies).alias("example", "last"))
    reply = F.get("turns", F.col("last"))
    loss = F.when(reply["role"] == learner, F.length(escape(reply["text"]))).otherwise(0)
    text = F.array_join(F.slice("pieces", F.lit(1), F.col("last") + 1), "")
    return each.select("conv_id", "alone", "example", text.alias("text"), loss.cast("long").alias("loss_chars")).select(
        "conv_id", "alone", "example", "text", (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars"
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, from its examples alone: ``turns`` (role and text),
    ``replies`` (the trainable texts in order) and ``formatted_chars``."""
    trained = F.struct("example", F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")).alias("text"))
    whole = examples.groupBy("conv_id", "alone").agg(
        F.sort_array(F.collect_list(trained)).alias("trained"), F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars")
    )
    pieces = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda p: p.startswith(TURN))
    role = lambda p: unescape(F.replace(F.substring_index(p, "\n", 1), F.lit("\\n"), F.lit("\n")))
    turn = lambda p: F.struct(role(F.substring(p, len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(F.substring(p, F.locate("\n", p) + 1, F.length(p))).alias("text"))
    return whole.select("conv_id", F.transform(pieces, turn).alias("turns"), F.transform("trained", lambda t: unescape(t["text"])).alias("replies"), "formatted_chars")
