"""Chat logs as training text, without the snapshots that longer logs contain.

Applications log a conversation again after every turn, so most logged conversations are the
beginning of a longer one. Every beginning of a conversation gets a hash that follows from
its turns' own hashes by exclusive or; a whole conversation whose hash is also that of a
longer one's beginning is dropped by an anti-join, and of equal ones the smallest id stays.
Running hashes and rendered texts are made in parts of a chosen number of turns, so one endless
conversation is spread over tasks like many short ones.

Defined results: repeated rows count once; turns with one number follow each other by role
and text; a null role or text is an empty one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.operators.sequence import number_within
from bookingflow.session import Tables

TURNS_A_PART = 500


def _beginnings(turns: DataFrame) -> DataFrame:
    """Numbered turns with the hashes of the conversation up to and including each."""
    hashes = [F.xxhash64(F.lit(seed), "n", "role", "text").alias(f"h{seed}") for seed in (1, 2)]
    rows = turns.select("conv_id", "n", "part", *hashes)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    starts = parts.select("conv_id", "part", *[F.coalesce(F.bit_xor(x).over(before), F.lit(0).cast("long")).alias(x)
                                               for x in ("x1", "x2")])
    inside = Window.partitionBy("conv_id", "part").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumns({h: F.bit_xor(h).over(inside) for h in ("h1", "h2")}).join(starts, ["conv_id", "part"])
    return running.select("conv_id", "n", *[F.col(f"x{k}").bitwiseXOR(F.col(f"h{k}")).alias(f"h{k}") for k in (1, 2)])


def longest_conversations(chats: DataFrame, turns_a_part: int = TURNS_A_PART) -> DataFrame:
    """The turns, numbered from 1 as ``n``, of conversations that begin no longer one, and each turn's ``part``."""
    rows = chats.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).distinct()
    numbered = number_within(saved(rows, "chat-turns"), ["conv_id"], ["turn", "role", "text"], "n")
    turns = saved(numbered.withColumn("part", F.floor((F.col("n") - 1) / turns_a_part)), "chat-numbered")
    length = turns.groupBy("conv_id").agg(F.max("n").alias("length"))
    begun = saved(_beginnings(turns).join(length, "conv_id"), "chat-beginnings")
    whole = begun.where("n = length").groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    longer = begun.where("n < length").select("n", "h1", "h2").distinct()
    return turns.join(whole.join(longer, ["n", "h1", "h2"], "left_anti").select("conv_id"), "conv_id")


def render_chats(chats: DataFrame, turns_a_part: int = TURNS_A_PART) -> DataFrame:
    """``conv_id``, ``part`` from 0, ``n_turns`` and ``text``: each turn as its role in marks, then its words.

    A conversation of up to ``turns_a_part`` turns is one row. A longer one is a row for each part, whose texts
    joined in order are the whole; that bounds what one task holds."""
    line = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n"))
    rendered = (longest_conversations(chats, turns_a_part).groupBy("conv_id", "part")
                .agg(F.sort_array(F.collect_list(F.struct("n", line.alias("line")))).alias("turns")))
    return rendered.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.line", "").alias("text"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every longest conversation of a corpus folder as training text."""
    return render_chats(Tables(spark, folder)["conversations"])
