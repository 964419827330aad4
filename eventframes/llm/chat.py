"""Render logged conversations for training, each only once.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  A running hash over the
turns names every beginning; conversations whose end is a beginning
elsewhere are dropped before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframes.llm.ordering import running_total
from eventframes.sources.tables import load

#: Turns rendered into one string; longer conversations have several parts.
PART_TURNS = 512
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _placed(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 0, as ``at``.

    Turns are ordered by number, then role and text; nulls come first."""
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62)))
    order = [F.col("turn"), F.col("role"), F.col("text")]
    return running_total(turns, ["conv"], part, order, F.lit(1)).withColumnsRenamed({"before": "at", "total": "turns"})


def _beginnings(placed: DataFrame) -> DataFrame:
    """Add ``head``: two hashes of the conversation up to and with each turn.

    A turn's hashes cover its place, so combining them by exclusive or
    depends on the order; parts are combined first within, then across."""
    turn = F.struct("at", "role", "text", F.col("role").isNull(), F.col("text").isNull())
    rows = placed.withColumns({"part": F.floor(F.col("at") / PART_TURNS), "h1": F.xxhash64(turn), "h2": F.xxhash64(F.lit(1), turn)})
    whole = rows.groupBy("conv", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select(
        F.col("conv").alias("_conv"), F.col("part").alias("_part"),
        *[F.coalesce(F.bit_xor(f"p{i}").over(earlier), F.lit(0)).alias(f"c{i}") for i in (1, 2)])
    within = Window.partitionBy("conv", "part").orderBy("at")
    inside = rows.withColumns({f"w{i}": F.bit_xor(f"h{i}").over(within) for i in (1, 2)})
    joined = inside.join(carried, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
    head = F.struct(*[F.col(f"w{i}").bitwiseXOR(F.col(f"c{i}")).alias(f"h{i}") for i in (1, 2)])
    return joined.select("conv", "at", "turns", head.alias("head"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv, turn, role, text) of conversations that are not the
    beginning of a longer one, with ``at``, their place from 0.

    Of equal conversations the one with the least id stays.  Repeated rows
    are turns of their own, and turns without an id are one conversation."""
    placed = _placed(turns)
    heads = _beginnings(placed)
    ends = heads.filter("at = turns - 1").groupBy("at", "head").agg(F.min(F.struct(F.col("conv").isNotNull(), "conv")).alias("first"))
    longer = heads.filter("at < turns - 1").select("at", "head").distinct()
    kept = ends.join(longer, ["at", "head"], "left_anti").select(F.col("first.conv").alias("kept"))
    return placed.join(kept, F.col("conv").eqNullSafe(F.col("kept")), "left_semi")


def rendered(role: Column, text: Column) -> Column:
    """One turn in chat markup.  Markup inside a text is broken by a space, a
    null role is ``user`` and a null text is empty."""
    safe = lambda c: F.replace(F.replace(c, F.lit(OPEN), F.lit("<| im_start|>")), F.lit(CLOSE), F.lit("<| im_end|>"))
    return F.concat(F.lit(OPEN), safe(F.coalesce(role, F.lit("user"))), F.lit("\n"), safe(F.coalesce(text, F.lit(""))), F.lit(CLOSE + "\n"))


def formatted_chats(df: DataFrame, conv: Column, turn: Column, role: Column, text: Column) -> DataFrame:
    """Each maximal conversation in chat markup: ``conv``, ``part``, ``turns``
    in the part and ``chat``.

    Parts of a conversation, 512 turns each, joined in order are the whole;
    nearly all conversations have just part 0."""
    turns = maximal_conversations(df.select(conv.alias("conv"), turn.alias("turn"), role.alias("role"), text.alias("text")))
    shown = turns.select("conv", F.floor(F.col("at") / PART_TURNS).alias("part"), F.struct("at", rendered(F.col("role"), F.col("text")).alias("chat")).alias("turn"))
    parts = shown.groupBy("conv", "part").agg(F.array_sort(F.collect_list("turn")).alias("list"))
    return parts.select("conv", "part", F.size("list").alias("turns"), F.array_join(F.col("list.chat"), "").alias("chat"))


def conversation_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, ready for training."""
    turns = load(spark, data_dir, "conversations")
    return formatted_chats(turns, *map(F.col, ("conv_id", "turn", "role", "text"))).withColumnRenamed("conv", "conv_id")
