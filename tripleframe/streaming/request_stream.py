"""Counting API requests per day and fragment while their log arrives.

Each micro-batch is counted on its own and stored under its batch number, so a batch
that is repeated after a failure replaces its earlier counts. The counts of all
batches add up to the result; no state is held between them, however late rows come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripleframe.operators.requests import read_requests

FRAGMENT = ("day", "dataset", "s", "p", "o")


def count_requests(requests: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Number of requests and deepest page per day and fragment."""
    read = read_requests(requests, namespaces).withColumn("day", F.to_date("requested_at"))
    return read.groupBy(*FRAGMENT).agg(F.count(F.lit(1)).alias("requests"), F.max("n").alias("deepest_page"))


def start_request_stream(spark: SparkSession, source: str, schema: StructType, namespaces: DataFrame,
                         sink_path: str, checkpoint_path: str, files_per_batch: int = 1000):
    """Start counting the Parquet files at ``source`` that ``checkpoint_path`` has not recorded yet.

    The query stops when all present files are counted; start it again for later ones.
    """
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        count_requests(batch, namespaces).write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return (stream.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


def read_request_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The counts of all batches so far, added up."""
    return spark.read.parquet(sink_path).groupBy(*FRAGMENT).agg(
        F.sum("requests").alias("requests"), F.max("deepest_page").alias("deepest_page"))
