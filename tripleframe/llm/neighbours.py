"""Approximate nearest neighbours by cosine over balanced posting lists.

Centroids are fitted on a bounded sample; every vector is then listed under its nearest
centroid and, if it lies near a border, under the others that are almost as near. A
query finds its nearest centroids by walking a graph of them held in memory and reads
the lists whose distance is within a ratio of the nearest, and always as many as it
takes to hold enough candidates. Lists above a fixed length are
dealt to several tasks, and so are the queries that read them.

Equal vectors are indexed once, with the smallest ids that carry them: more could never
be among a query's nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleframe.session import job_dir, materialize

FIT_ROWS = 20_000  # bound on the sample that centroids are fitted on
LIST_ROWS = 400  # vectors per list that the number of centroids aims at
TASK_ROWS = 4_000  # longest part of a list, and most queries, compared in one go
BORDER, MOST_LISTS = 1.03, 4  # copies of a border vector: distance ratio and number
REACH = 1.35  # distance ratio up to which a query reads lists


class CentroidGraph:
    """Unit centroids, each linked to its nearest others and to a few far ones."""

    def __init__(self, sample: np.ndarray, lists: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        lists = max(1, min(lists, len(sample)))
        centres = sample[rng.choice(len(sample), lists, replace=False)]
        for _ in range(12):
            nearest = (sample @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, sample)
            sizes = np.bincount(nearest, minlength=lists)
            # Balance: an almost empty list moves to a vector of the fullest one.
            for i in np.flatnonzero(sizes < 0.2 * len(sample) / lists):
                full = int(sizes.argmax())
                sums[i] = sample[rng.choice(np.flatnonzero(nearest == full))]
                sizes[full] //= 2
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        self.centres = centres
        near = np.argsort(-(centres @ centres.T), 1)[:, :24]
        self.links = np.concatenate([near, rng.integers(0, lists, (lists, 4))], 1)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each vector, nearest first, and their distances."""
        lists = len(self.centres)
        width = min(width, lists)
        entry = np.linspace(0, lists - 1, min(lists, max(width, 32))).astype(int)
        beam = np.repeat(entry[None], len(vectors), 0)
        best = None
        while True:
            beam = np.sort(beam, 1)
            closeness = np.einsum("bkd,bd->bk", self.centres[beam], vectors)
            closeness[:, 1:][beam[:, 1:] == beam[:, :-1]] = -2  # visited twice
            top = np.argsort(-closeness, 1, kind="stable")[:, :max(width, min(32, lists))]
            beam, closeness = np.take_along_axis(beam, top, 1), np.take_along_axis(closeness, top, 1)
            if best is not None and (closeness <= best + 1e-12).all():
                return beam[:, :width], np.sqrt(np.maximum(2 - 2 * closeness[:, :width], 0))
            best = closeness
            beam = np.concatenate([beam, self.links[beam[:, :16]].reshape(len(beam), -1)], 1)


def usable_vectors(table: DataFrame, dims: int | None = None) -> DataFrame:
    """(vec_id, vector) of rows that take part: finite, not zero, without nulls."""
    vector = F.col("embedding").cast("array<double>")
    good = F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = table.where(F.col("vec_id").isNotNull() & good).select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return rows if dims is None else rows.where(F.size("vector") == dims)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: (query_id, rank, vec_id, score).

    ``table`` and ``queries`` have ``vec_id`` and ``embedding``; a query's own id is no
    answer. ``score`` is the cosine in double precision; ties go to the smaller vec_id.
    Vectors that are null, zero, not finite or of another length than most take no part.
    """
    spark = table.sparkSession
    sample = usable_vectors(table).orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = int(np.bincount([len(v) for v in sample]).argmax())
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    classes = materialize(
        usable_vectors(table, dims).withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .select(F.get("ids", F.lit(0)).alias("id"), "vector", "ids"), job_dir(spark, "vectors"))
    asked = materialize(usable_vectors(queries, dims).select(F.col("vec_id").alias("query_id"), "vector").distinct()
                        .join(classes.select("id", "vector"), "vector", "left")
                        .select("query_id", F.coalesce("id", "query_id").alias("id"), "vector"), job_dir(spark, "queries"))
    graph = CentroidGraph(_unit(np.stack([v for v in sample if len(v) == dims])), -(-classes.count() // LIST_ROWS))

    def listed(rows: DataFrame, ratio: float, width: int, held: np.ndarray | None = None) -> DataFrame:
        """Each row under its lists. With ``held``, the vectors per list, these hold more than ``k`` if there are so many."""
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.slice(at, 500)
                    lists, far = graph.search(_unit(_matrix(part.column("vector"))), width)
                    chosen = far <= ratio * far[:, :1] + 1e-9
                    if held is not None:
                        chosen |= np.cumsum(held[lists], 1) - held[lists] <= k
                    row, rank = np.nonzero(chosen)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(row)), part.column("vector").take(pa.array(row)),
                         pa.array(lists[row, rank], pa.int64()), pa.array(rank == 0)], ["id", "vector", "list", "nearest"])

        return rows.select("id", "vector").mapInArrow(assign, "id long, vector array<double>, list long, nearest boolean")

    vectors = materialize(listed(classes, BORDER, MOST_LISTS), job_dir(spark, "lists"))
    # Vectors count in their nearest list only, so that none counts twice.
    held = np.zeros(len(graph.centres), np.int64)
    for row in vectors.where("nearest").groupBy("list").agg(F.count("*").alias("n")).collect():
        held[row["list"]] = row["n"]
    reads = materialize(listed(asked.dropDuplicates(["id"]), REACH, len(graph.centres), held), job_dir(spark, "reads"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.expr(f"cast(ceil(count(*) / {TASK_ROWS}) as int)").alias(name))

    sizes = parts(vectors, "vector_parts").join(parts(reads, "query_parts"), "list")

    def dealt(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        rows = rows.join(sizes, "list").withColumn("theirs", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        pair = (mine, F.col("theirs")) if query else (F.col("theirs"), mine)
        return rows.select(F.xxhash64("list", *pair).alias("task"), F.lit(query).alias("query"), "id", "vector")

    both = dealt(vectors, "vector_parts", "query_parts", False).union(dealt(reads, "query_parts", "vector_parts", True))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.concat_tables([*([held] if held is not None else []), pa.Table.from_batches([batch])])
            tasks = held.column("task").to_numpy()
            whole = int(np.searchsorted(tasks, tasks[-1])) if len(tasks) else 0
            if whole:
                yield from _nearest_in_tasks(held.slice(0, whole), k + 1)
                held = held.slice(whole)
        if held is not None and len(held):
            yield from _nearest_in_tasks(held, k + 1)

    found = (both.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "asked long, id long, score double")
             .dropDuplicates(["asked", "id"]))
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "id"))).where(F.col("place") <= k + 1)
    answers = (asked.select("query_id", F.col("id").alias("asked")).join(best, "asked").join(classes.select("id", "ids"), "id")
               .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nearest_in_tasks(table: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest vectors for each query of every complete task in a sorted table."""
    tasks, query, ids = (table.column(c).to_numpy() for c in ("task", "query", "id"))
    vectors = _matrix(table.column("vector").combine_chunks())
    units = _unit(vectors)
    bounds = np.concatenate([[0], np.flatnonzero(tasks[1:] != tasks[:-1]) + 1, [len(tasks)]])
    for a, b in zip(bounds[:-1], bounds[1:]):
        asks, rows = a + np.flatnonzero(query[a:b]), a + np.flatnonzero(~query[a:b])
        for at in range(0, len(asks) if len(rows) else 0, 256):
            some = asks[at:at + 256]
            close = units[some] @ units[rows].T
            top = np.argpartition(-close, min(k, len(rows)) - 1, 1)[:, :k]
            left, right = np.repeat(some, top.shape[1]), rows[top.ravel()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[left]), pa.array(ids[right]), pa.array(cosines(vectors[left], vectors[right]))], ["asked", "id", "score"])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows; equal rows give equal results wherever they stand."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of ``embeddings``."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 50 = 0"))
