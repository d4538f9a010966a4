"""A stored graph that grows by batches, with its lookup layouts.

Every batch is written once, under its own name in each layout, and never rewritten.
The plain triples of a batch come first and the copy sorted by object comes last: only
batches found in both count, so one whose writing failed half way is as if it had never begun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.operators.layouts import SLOTS, encode_namespaces, sorted_copy
from tripleframe.session import materialize, task_count

TRIPLES, ENCODED = "triples", "encoded"


def add_batch(triples: DataFrame, namespaces: DataFrame, path: str) -> DataFrame:
    """Write distinct ``triples`` as a new batch of all layouts; returns them read back.

    The caller makes sure that the store lacks them. All batches of a store must be
    encoded with the same ``namespaces``. The batch is worked out once, and the other
    layouts are made from its stored triples.
    """
    batch = f"batch=b{uuid.uuid4().hex}"
    triples = materialize(triples.select(*SLOTS), f"{path}/{TRIPLES}/{batch}")
    encoded = materialize(encode_namespaces(triples, namespaces, keep=()), f"{path}/{ENCODED}/{batch}")
    partitions = task_count(encoded)
    for slot in SLOTS:
        sorted_copy(encoded, slot, partitions).write.parquet(f"{path}/by_{slot}/{batch}")
    return triples


def complete_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the batches that all layouts hold, from the lists of files alone."""
    first, last = ({file.split("/batch=")[-1].split("/")[0] for file in spark.read.parquet(f"{path}/{layout}").inputFiles()}
                   for layout in (TRIPLES, f"by_{SLOTS[-1]}"))
    return sorted(first & last)


def read_layout(spark: SparkSession, path: str, layout: str = TRIPLES) -> DataFrame:
    """A layout of the store: ``triples``, ``encoded``, or ``by_s``, ``by_p`` or ``by_o``."""
    return spark.read.parquet(f"{path}/{layout}").where(F.col("batch").isin(complete_batches(spark, path))).drop("batch")


def extend_store(triples: DataFrame, namespaces: DataFrame, path: str) -> DataFrame:
    """Add the distinct ``triples`` that the store lacks; returns them. Stored files stay as they are."""
    stored = read_layout(triples.sparkSession, path)
    new = triples.where("s is not null and p is not null and o is not null").select(*SLOTS).distinct().join(stored, [*SLOTS], "left_anti")
    return add_batch(new, namespaces, path)
