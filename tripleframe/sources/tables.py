"""Opening stored triple tables and other inputs.

The triple table as a delimited load delivers it has columns ``subject,
predicate, object, source``; inside the package every triple table uses the
short names ``s, p, o`` (plus ``source`` or ``g`` when present). Renaming is a
projection, so Parquet column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIPLE_RENAMES = {"subject": "s", "predicate": "p", "object": "o"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def as_triples(df: DataFrame, keep=("source", "g")) -> DataFrame:
    """Rename a subject/predicate/object table to s, p, o, keeping extra tag columns."""
    cols = [F.col(src).alias(dst) for src, dst in TRIPLE_RENAMES.items() if src in df.columns]
    cols += [F.col(c) for c in ("s", "p", "o") if c in df.columns]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def read_graph_triples(spark: SparkSession, base_dir: str, name: str = "graph_triples") -> DataFrame:
    """Open the delimited triple table as ``s, p, o, source``."""
    return as_triples(read_table(spark, base_dir, name))


def read_triple_table(spark: SparkSession, path: str, view: str | None = None,
                      cache: bool = False) -> DataFrame:
    """Open a stored Parquet triple table, optionally naming and caching it.

    An empty table is a valid graph.
    """
    df = as_triples(spark.read.parquet(path))
    if view:
        df.createOrReplaceTempView(view)
    if cache:
        df = df.persist()
    return df


def read_triples_csv(spark: SparkSession, path: str, sep: str = "\t",
                     header: bool = False) -> DataFrame:
    """Read delimited triples (subject, predicate, object[, source]) with a fixed schema."""
    schema = "s string, p string, o string, source string"
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header)
            .option("multiLine", True).option("quote", "\u0000")
            .csv(path))
