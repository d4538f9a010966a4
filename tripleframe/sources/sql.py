"""Running SQL text over registered triple tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` with named parameters.

    Constants go in through ``args`` (``:name`` markers), never pasted into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
