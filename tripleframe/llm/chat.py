"""Chat transcripts for training, without the snapshots of growing conversations.

Chat services often log a conversation again after every turn. A rolling hash gives
each turn the identity of everything said so far; a conversation whose full hash is
also the hash of a longer one's beginning is a snapshot and goes. What remains is
rendered with a chat template.

A conversation's turns are numbered and hashed in segments, and the segments joined
by their totals, so a very long conversation is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT = 256  # consecutive turn numbers handled together, and turns per rendered part


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its ``position`` from 1 and the hashes ``h1``, ``h2`` up to it.

    Turns run by turn number, then role and text; a null number comes first. The
    hash of a prefix is the XOR of hashes of (position, role, text).
    """
    rows = (turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
            .withColumn("segment", F.coalesce(F.expr(f"turn div {SEGMENT}"), F.lit(-2**62))))
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "segment").orderBy("turn", "role", "text")
    counts = rows.groupBy("conv_id", "segment").agg(F.count("*").alias("n"))
    placed = (rows.join(counts.select("conv_id", "segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                        ["conv_id", "segment"])
              .withColumn("position", F.col("before") + F.row_number().over(inside)).drop("before"))
    marks = ["position", F.coalesce("role", F.lit("")), F.isnull("role"), F.coalesce("text", F.lit("")), F.isnull("text")]
    placed = placed.withColumn("x1", F.xxhash64(F.lit(1), *marks)).withColumn("x2", F.xxhash64(F.lit(2), *marks))
    folds = placed.groupBy("conv_id", "segment").agg(F.bit_xor("x1").alias("f1"), F.bit_xor("x2").alias("f2"))
    carried = folds.select("conv_id", "segment", *(F.coalesce(F.bit_xor(f"f{i}").over(earlier), F.lit(0)).alias(f"c{i}") for i in (1, 2)))
    so_far = Window.partitionBy("conv_id", "segment").orderBy("position")
    return placed.join(carried, ["conv_id", "segment"]).select(
        "conv_id", "position", "role", "text",
        *(F.col(f"c{i}").bitwiseXOR(F.bit_xor(f"x{i}").over(so_far)).alias(f"h{i}") for i in (1, 2)))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of conversations that do not begin a longer one.

    Of equal conversations the one with the smallest conv_id stays.
    """
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct("position", "h1", "h2")).alias("end")).select("conv_id", "end.*")
    lengths = ends.select("conv_id", F.col("position").alias("n_turns"))
    begun = (hashed.join(lengths, "conv_id").where("position < n_turns").select("position", "h1", "h2").distinct())
    distinct = ends.groupBy("position", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    return distinct.join(begun, ["position", "h1", "h2"], "left_anti").select("conv_id", F.col("position").alias("n_turns"))


def _plain(text: Column) -> Column:
    """Text in which the template's marks are broken up, so that it cannot pose as a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Rendered text of every maximal conversation: (conv_id, part, n_turns, text).

    Each turn reads ``<|im_start|>role``, the text on the next lines, ``<|im_end|>``. A
    null role is written as ``user``, a null text as an empty one; ``<|im_`` within either
    becomes ``< |im_``. A conversation of more
    than 256 turns is rendered in consecutive parts, numbered from 0. Repeated rows
    count once; rows without a conv_id belong to no conversation.
    """
    hashed = rolling_hashes(turns)
    kept = maximal_conversations(hashed)
    line = F.concat(F.lit("<|im_start|>"), _plain(F.coalesce("role", F.lit("user"))), F.lit("\n"),
                    _plain(F.coalesce("text", F.lit(""))), F.lit("<|im_end|>\n"))
    return (hashed.join(kept, "conv_id")
            .groupBy("conv_id", F.expr(f"(position - 1) div {SEGMENT}").alias("part"), "n_turns")
            .agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
            .select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text")))


def chat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training transcripts of the ``conversations`` table."""
    return render_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
