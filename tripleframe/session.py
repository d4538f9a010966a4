"""Spark session defaults and shared output locations.

Every job in this package is a plain DataFrame transformation, so the only
session-level concerns are the settings that make those plans behave well at
scale (adaptive execution, skew splitting, sane shuffle sizes) and a shared
folder for tables that jobs write and read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: adaptive execution re-plans joins from
# runtime sizes (a join side only becomes a broadcast when its measured size is
# under the threshold), coalesces small shuffle partitions, and splits skewed
# join partitions such as the hot `rdf:type` or popular-product keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # A generated method longer than the JVM's JIT limit (8,000 bytes of
    # bytecode) would run interpreted; past this size Spark splits the stage
    # into smaller compiled pieces instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Rows that a task sorts or groups at a time; triples take about 300 bytes each in memory.
ROWS_PER_TASK = 500_000


def build_session(master: str | None = None, app_name: str = "tripleframe",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a folder under the session's warehouse location. On a
    cluster that location must be shared: a local one is an error, because each
    machine would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = f"{warehouse.rstrip('/')}/_tripleframe_jobs"
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    This cuts lineage the way a checkpoint would, but into a named table that
    survives executor loss and that later steps (and the caller) reuse instead
    of recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def task_count(df: DataFrame) -> int:
    """How many partitions ``df`` needs so that none is much larger than ``ROWS_PER_TASK``.

    Left to itself, adaptive execution makes one partition per core, so a task's memory
    would grow with the table. Counting a stored table reads little more than its footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def union_all(frames: list[DataFrame], by_name: bool = True) -> DataFrame:
    """Bag union of many DataFrames, built as a balanced tree.

    Each union step analyses the plan built so far, so a left-deep chain of n
    unions costs O(n^2) analysis; a balanced tree keeps it near O(n log n).
    Catalyst flattens the tree into one n-ary union when it optimises.
    """
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    level = list(frames)
    while len(level) > 1:
        nxt = []
        for i in range(0, len(level) - 1, 2):
            a, b = level[i], level[i + 1]
            nxt.append(a.unionByName(b) if by_name else a.union(b))
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]
