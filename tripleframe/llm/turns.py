"""Conversations as sequences of turns, without their texts.

A turn's place is given by its number; ties are ordered by role and text. Operators
that only need to know which turns are equal work on 16-byte digests, so texts
don't travel with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD = 64  # characters of a text that order turns with one number; then the digest does

# Sorting by these columns, nulls first, puts a conversation's turns in order.
ORDER = ["turn", "role", "head", "digest"]


def turn_rows(turns: DataFrame, **fields: Column) -> DataFrame:
    """``conv_id``, the columns of ``ORDER`` and ``fields`` for each turn of a known conversation.

    A null role or text counts as an empty one. ``digest`` is equal for turns of
    equal role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                    role.alias("role"), text.alias("text"))
            .select("conv_id", "turn", "role", F.substring("text", 1, HEAD).alias("head"),
                    F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("digest"),
                    *(column.alias(name) for name, column in fields.items())))


def gather_turns(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array in order.

    ``conversations`` names further conversations by ``conv_id``; those without
    rows have an empty array.
    """
    turn = F.struct(*ORDER, *(c for c in rows.columns if c not in ("conv_id", *ORDER)))
    packed = rows.select("conv_id", turn.alias("one"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).alias("one"))
        packed = packed.unionByName(ids)
    return packed.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
