"""Operators on solution tables: projection, filters, distinct, order, slices,
unions, CONSTRUCT, DESCRIBE and ASK.

Ordering with positions is the one place where a naive plan (``row_number``
over an unpartitioned window) would pull every row into a single task. Here a
full ordering is a range-partitioned sort; each partition then counts its
rows, and a small table of per-partition offsets turns local indexes into
global positions. Only a slice with a limit (a top-k) ranks inside one task,
and that task holds at most ``offset + limit`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleframe.functions.terms import comparable_number, is_blank, is_iri, is_literal
from tripleframe.operators.cleaning import deskolem_term
from tripleframe.session import job_dir, materialize, task_count

_LOCAL_BITS = 33


def select_vars(solutions: DataFrame, variables: Sequence[str] | str = "*",
                deskolemize: bool = False) -> DataFrame:
    """Project variables (or ``*``), keeping duplicates; an unknown variable is a NULL column.

    With ``deskolemize=True``, skolem IRIs in the result turn back into blank labels.
    """
    names = solutions.columns if variables == "*" else [v[1:] if v.startswith("?") else v for v in variables]
    cols = []
    for name in names:
        col = F.col(name) if name in solutions.columns else F.lit(None).cast("string")
        if deskolemize:
            col = deskolem_term(col)
        cols.append(col.alias(name))
    return solutions.select(*cols)


def filter_bindings(solutions: DataFrame, condition: Column, keep_unbound: bool = False) -> DataFrame:
    """Keep solutions whose condition is true; an error (NULL) drops the row.

    ``keep_unbound=True`` keeps rows whose condition cannot be evaluated.
    """
    if keep_unbound:
        return solutions.where(F.coalesce(condition, F.lit(True)))
    return solutions.where(F.coalesce(condition, F.lit(False)))


def distinct_bindings(solutions: DataFrame) -> DataFrame:
    """Remove duplicate solutions, comparing by column; unbound equals unbound."""
    return solutions.distinct()


def union_bindings(*branches: DataFrame) -> DataFrame:
    """Bag union of branches whose variables may differ (missing ones are NULL)."""
    if not branches:
        raise ValueError("union_bindings needs at least one branch")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), branches)


def term_sort_keys(term: Column | str, descending: bool = False) -> list[Column]:
    """Sort keys that order terms: unbound, blank, IRI, literal; numbers by value.

    Numbers come before other literals; within each kind the stored text breaks ties.
    """
    t = F.col(term) if isinstance(term, str) else term
    kind = (F.when(t.isNull(), 0).when(is_blank(t), 1).when(is_iri(t), 2)
            .when(is_literal(t) & comparable_number(t).isNotNull(), 3).otherwise(4))
    num = comparable_number(t)
    keys = [kind, num, t]
    if descending:
        return [k.desc_nulls_last() for k in keys]
    return [k.asc_nulls_first() for k in keys]


def order_by(solutions: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Sort on any expressions, which need not be projected."""
    return solutions.orderBy(*keys)


def slice_rows(solutions: DataFrame, keys: Sequence[Column], offset: int = 0,
               limit: int | None = None, position: str | None = "pos") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of the ordering, with their 1-based position.

    With a limit this is a top-k: each task keeps its best ``offset + limit``
    rows and one task merges them, so no step holds more than that.
    """
    offset = max(int(offset), 0)
    if limit is None:
        ranked = assign_positions(solutions, keys, name=position or "pos")
        out = ranked.where(F.col(position or "pos") > offset)
        return out if position else out.drop("pos")
    limit = max(int(limit), 0)
    top = solutions.orderBy(*keys).limit(offset + limit)
    ranked = top.withColumn("__pos", F.row_number().over(Window.orderBy(*keys)))
    out = ranked.where(F.col("__pos") > offset)
    if position:
        return out.withColumnRenamed("__pos", position)
    return out.drop("__pos")


def assign_positions(df: DataFrame, keys: Sequence[Column], group_cols: Sequence[str] = (),
                     name: str = "pos", work_dir: str | None = None,
                     per_group: Mapping[str, Column] | None = None) -> DataFrame:
    """Give every row its 1-based position in ``keys`` order (within ``group_cols``).

    The table is range-partitioned and sorted, so a hot group spreads over
    many tasks. Each row records its partition and local index; the sorted
    table is written once (lineage cut, and the same split is used for counts
    and positions); a small table of per-partition counts gives each
    (group, partition) the number of rows before it. That table is stored too, so its
    size is known when it is joined, and the rows need not move again. ``per_group``
    adds columns that follow from the group; they are worked out in the small table.
    """
    spark = df.sparkSession
    order = [F.col(c).asc() for c in group_cols] + list(keys)
    tagged = (df.repartitionByRange(task_count(df), *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn(
        "__local", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _LOCAL_BITS))
    path = work_dir or job_dir(spark, "positions")
    tagged = materialize(tagged.drop("__mid"), f"{path}/rows")
    gcols = list(group_cols)
    counts = tagged.groupBy(*gcols, "__pid").agg(F.count(F.lit(1)).alias("__n"),
                                                 F.min("__local").alias("__first"))
    w = Window.partitionBy(*gcols).orderBy("__pid") if gcols else Window.orderBy("__pid")
    offsets = counts.withColumn(
        "__before", F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select(*gcols, "__pid", F.coalesce("__before", F.lit(0)).alias("__before"),
                             "__first").withColumns(dict(per_group or {}))
    offsets = materialize(offsets, f"{path}/offsets")
    joined = tagged.join(offsets, on=[*gcols, "__pid"], how="inner")
    return (joined.withColumn(name, F.col("__before") + F.col("__local") - F.col("__first") + 1)
            .drop("__pid", "__local", "__before", "__first"))


def construct(solutions: DataFrame, template: Sequence[tuple[str, str, str]],
              distinct: bool = True) -> DataFrame:
    """Fill a triple template per solution; triples with an unbound slot are skipped.

    ``?v`` slots take the solution's value, other strings are constants, and a
    ``_:label`` in the template is a fresh blank node per solution, named from a
    hash of the solution so that task retries give the same labels.
    """
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in solutions.columns])), 256)

    def slot(value: str) -> Column:
        if value.startswith("?"):
            return F.col(value[1:])
        if value.startswith("_:"):
            return F.concat(F.lit(value + "_"), F.substring(row_hash, 1, 16))
        return F.lit(value)

    entries = [F.struct(slot(s).alias("s"), slot(p).alias("p"), slot(o).alias("o"))
               for s, p, o in template]
    triples = (solutions.select(F.inline(F.array(*entries)))
               .where(F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull()))
    return triples.distinct() if distinct else triples


def describe(triples: DataFrame, resources: DataFrame, column: str | None = None) -> DataFrame:
    """Outgoing triples of the chosen resources, each distinct triple once."""
    col = column or resources.columns[0]
    keys = resources.select(F.col(col).alias("s")).where(F.col("s").isNotNull()).distinct()
    return triples.select("s", "p", "o").join(keys, on="s", how="left_semi").distinct()


def ask(solutions: DataFrame) -> DataFrame:
    """One row: whether any solution exists. Stops after the first match."""
    return solutions.limit(1).agg((F.count(F.lit(1)) > 0).alias("answer"))
