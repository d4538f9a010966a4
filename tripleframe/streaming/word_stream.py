"""Word counts per micro-batch of a text stream.

A Structured Streaming query reads new rows from a folder of Parquet files,
and ``foreachBatch`` counts the words of each micro-batch on its own (no
state crosses batches). Each batch's counts are written to their own
``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its earlier output instead of adding to it; the checkpoint records
which input files each batch consumed, so a restart resumes where the last
committed batch ended, without recounting or skipping rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.operators.text import word_count


def start_word_stream(spark: SparkSession, source_dir: str, schema: str, sink_path: str,
                      checkpoint_path: str, column: str = "text", files_per_batch: int | None = None,
                      file_glob: str | None = None):
    """Start the stream and return the StreamingQuery (trigger: all available data, then stop).

    ``source_dir`` is the folder the stream watches; ``file_glob`` limits it
    to matching file names.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir).select(column)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(batch, column).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counts.select("word", "count").write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    return (stream.writeStream.foreachBatch(count_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start())


def read_batch_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The per-batch counts written so far: ``batch_id, word, count``."""
    return spark.read.parquet(sink_path).select(F.col("batch_id").cast("long"), "word",
                                                F.col("count").cast("long"))
