"""Sample data jobs: word counts over a text table, per micro-batch over a stream, and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.operators.text import word_count as count_words
from tripleframe.session import job_dir
from tripleframe.sources.tables import read_table
from tripleframe.streaming.word_stream import read_batch_counts, start_word_stream


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated word over all documents."""
    return count_words(read_table(spark, tables_dir, "documents"))


def stream_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Word counts per micro-batch of the documents read as a stream.

    ``work_dir`` keeps counts and progress: a later call with the same folder counts
    only what has arrived since. By default each call starts anew.
    """
    out = work_dir or job_dir(spark, "word_stream")
    # As a pattern, the path may be one file or a folder of part files.
    query = start_word_stream(spark, f"{tables_dir}/documents.parque[t]", "text string", f"{out}/counts",
                              f"{out}/checkpoint")
    query.awaitTermination()
    return read_batch_counts(spark, f"{out}/counts")


def kmeans_clusters(spark: SparkSession, tables_dir: str, k: int = 7, max_iter: int = 100,
                    sample_rows: int = 1000, seed: int = 7) -> DataFrame:
    """Cluster parts by their zero-filled, unit-variance size; return a sample of assignments.

    The feature is divided by its sample standard deviation (no centring),
    Spark ML's k-means runs distributed with ``tol=0`` (until assignments stop
    changing, at most ``max_iter`` rounds), and about ``sample_rows`` rows are
    kept by Bernoulli sampling.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    parts = read_table(spark, tables_dir, "part").select(
        "p_partkey", F.coalesce(F.col("p_size"), F.lit(0)).cast("double").alias("size"))
    assembled = VectorAssembler(inputCols=["size"], outputCol="raw").transform(parts)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    centers = F.array(*[F.lit(float(c[0])) for c in model.clusterCenters()])
    assigned = model.transform(scaled).select(
        "p_partkey", F.col("cluster").cast("int"),
        F.element_at(centers, F.col("cluster") + 1).alias("center"))
    total = parts.count()
    fraction = min(1.0, sample_rows / total) if total else 1.0
    return assigned if fraction >= 1.0 else assigned.sample(fraction=fraction, seed=seed)


# ------------------------------------------------- reference SQL (DuckDB)

WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
