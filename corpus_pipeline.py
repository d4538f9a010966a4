"""Prepare a training corpus: drop toxic and poor documents, deduplicate, mix, encode.

``STAGES`` lists the steps. Each takes (spark, docs, tables_dir) and returns a
DataFrame; all but the last keep the columns of ``docs``. ``run`` applies them to the
``documents`` table and stores every step's output in the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.byte_pairs import RANKS_FILE, encode_texts
from tripleframe.llm.mixing import mix_documents
from tripleframe.llm.near_duplicates import group_duplicates
from tripleframe.llm.quality_rules import quality_verdicts
from tripleframe.llm.toxicity import REJECT_AT, score_texts
from tripleframe.session import job_dir, materialize

NEAR_PERCENT = 80  # overlap of word shingles from which two documents count as near copies


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit. Empty texts are scored too."""
    scored = score_texts(docs, _labels(spark, tables_dir), carry=docs.columns)
    return scored.where(F.col("score") < REJECT_AT).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; short, empty and null texts go."""
    judged = quality_verdicts(docs, _labels(spark, tables_dir), carry=docs.columns)
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    dropped = group_duplicates(docs, NEAR_PERCENT).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Runs of the documents' words by shard and slot, so that sources meet their target weights."""
    return mix_documents(docs, places=True)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian 32-bit integers, with its other columns."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_texts(docs, path, carry=_others(docs)).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c != "text"]


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), job_dir(spark, f"corpus-{name}"))
    return docs
