"""Chat formatting: one training rendering of a dialogue per participant.

A dialogue between several speakers holds a training example for each of
them.  In a participant's rendering that speaker is the assistant, everybody
else is a named user, and the mask marks the characters to learn from: the
assistant's own messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.sources.tables import read_table

SYSTEM = "system"
UNNAMED = "unknown"


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", turns_per_part: int = 512, messages_per_part: int = 4096) -> DataFrame:
    """Render every conversation once from each participant's point of view.

    Returns one row per conversation, participant (``assistant``) and part:
    ``first_turn``, ``last_turn``, ``part``, ``n_messages``, the rendered
    ``text`` and ``mask``, an array of ``(start, length)`` character spans of
    ``text`` that the assistant spoke, closing marker included.

    Ordinary dialogues have one part.  Long ones are cut at fixed turn numbers
    and a turn number shared by very many messages is cut further, so that no
    row and no task grows with the length of a dialogue; read in the order
    ``first_turn`` (null last), ``part``, the parts are the whole dialogue.

    - System messages stay system messages and are not a participant; a
      conversation that holds nothing else gives no row.
    - A null speaker is the participant ``unknown``; a null text is empty.
    - Messages without a turn number come last, in a part of their own.
      Messages of the same turn are ordered by a hash of speaker and text.
    - A message stored several times in full is rendered once.
    - A null conversation id is a conversation of its own.
    - Marker-like text inside a message is broken up, so no message can forge
      a speaker change.
    """
    said = messages.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit(UNNAMED)).alias("speaker"),
        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"),
    ).distinct().withColumn("tie", F.xxhash64("speaker", "said")).withColumn("block", F.floor(F.col("turn") / turns_per_part))

    crowded = (said.groupBy("conv", "block").count().where(F.col("count") > messages_per_part)
               .select(F.col("conv").alias("c"), F.col("block").alias("b"),
                       F.ceil(F.col("count") / messages_per_part).alias("pieces")))
    cut = (said.join(crowded, F.col("conv").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b")), "left")
           .withColumn("start", F.when(F.col("pieces").isNull(), F.col("block") * turns_per_part).otherwise(F.col("turn")))
           .withColumn("part", F.when(F.col("pieces").isNull(), 0).otherwise(_tie_range("tie", "pieces")).cast("int"))
           .drop("c", "b", "block", "pieces"))

    people = (said.where(F.col("speaker") != SYSTEM).select(F.col("conv").alias("c"), F.col("speaker").alias("assistant"))
              .distinct())
    seen = cut.join(people, F.col("conv").eqNullSafe(F.col("c"))).drop("c")

    own = F.col("speaker") == F.col("assistant")
    header = (F.when(own, F.lit("assistant")).when(F.col("speaker") == SYSTEM, F.lit(SYSTEM))
              .otherwise(F.concat(F.lit("user name="), F.regexp_replace("speaker", r"[\s<>|]+", "_"))))
    opening = F.concat(F.lit("<|im_start|>"), header, F.lit("\n"))
    closing = F.lit("<|im_end|>")
    keys = ["conv", "assistant", "start", "part"]
    order = Window.partitionBy(*keys).orderBy(F.col("turn").asc_nulls_last(), "tie", "speaker", "said")
    placed = (seen.withColumn("opening", opening).withColumn("body", F.concat("said", closing))
              .withColumn("piece", F.concat("opening", "body", F.lit("\n")))
              .withColumn("position", F.row_number().over(order))
              .withColumn("end", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    span = F.when(own, F.struct((F.col("end") - 1 - F.length("body")).alias("start"),
                                F.length("body").cast("long").alias("length")))
    return placed.groupBy(*keys).agg(
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"), F.count("*").alias("n_messages"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "piece"))), lambda m: m["piece"]), "")
        .alias("text"),
        F.sort_array(F.collect_list(span)).alias("mask"),
    ).select(F.col("conv").alias(conversation), "assistant", "first_turn", "last_turn", "part", "n_messages", "text", "mask")


def _tie_range(tie: str, pieces: str) -> Column:
    """Which of ``pieces`` equal ranges of the 64-bit hashes holds ``tie``."""
    share = F.col(tie).cast("double") / 2.0**64 + 0.5
    return F.least(F.floor(share * F.col(pieces)), F.col(pieces) - 1)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the ``conversations`` table from each participant's point of view."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
