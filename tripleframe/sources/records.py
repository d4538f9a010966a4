"""Turn any record table into triples.

Each record gets a type triple and one triple per mapped field, written as an
IRI or a literal; empty and NULL values give no triple. All fields of a table
are either one ``select`` per field with a literal predicate (so filters on the
predicate prune whole branches) or one scan with ``inline(array(struct(...)))``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.functions.terms import RDF_TYPE
from tripleframe.session import union_all


@dataclass(frozen=True)
class FieldMap:
    """One output triple per record: ``predicate`` (a stored term) and the object term.

    ``obj`` is a Column, or a function returning one so that the expression is
    only built when its branch is used.
    """

    predicate: str
    obj: Column | Callable[[], Column]

    def column(self) -> Column:
        return self.obj() if callable(self.obj) else self.obj


def _column(value: Column | Callable[[], Column]) -> Column:
    return value() if callable(value) else value


def iri_from_template(prefix: str, key: Column) -> Column:
    """``<prefix{key}>`` with the key written as a decimal string."""
    return F.concat(F.lit("<" + prefix), key.cast("string"), F.lit(">"))


def _non_empty(value: Column) -> Column:
    return value.isNotNull() & (value.cast("string") != "")


def literal_field(value: Column) -> Column:
    """A plain literal of the value's text, NULL when empty."""
    return F.when(_non_empty(value), F.concat(F.lit('"'), value.cast("string"), F.lit('"')))


def typed_field(value: Column, datatype_iri: str) -> Column:
    return F.when(_non_empty(value),
                  F.concat(F.lit('"'), value.cast("string"), F.lit(f'"^^<{datatype_iri}>')))


def tagged_field(value: Column, tag: Column) -> Column:
    return F.when(_non_empty(value),
                  F.when(_non_empty(tag), F.concat(F.lit('"'), value, F.lit('"@'), F.lower(tag)))
                   .otherwise(F.concat(F.lit('"'), value, F.lit('"'))))


def link_field(prefix: str, key: Column) -> Column:
    return F.when(_non_empty(key), iri_from_template(prefix, key))


def records_to_triples(records: DataFrame, subject: Column | Callable[[], Column], rdf_type: str | None,
                       fields: list[FieldMap], single_scan: bool = False) -> DataFrame:
    """Triples ``s, p, o`` for every record: its type and each non-empty mapped field.

    By default each field is its own ``select`` with a literal predicate, and
    the selects are unioned: a later filter on ``p`` (every triple pattern
    with a constant predicate) then removes whole branches before any scan,
    and each remaining branch reads only its own columns. With
    ``single_scan=True`` all fields come from one pass over the table
    (``inline`` of an array of structs), which suits exporting the whole graph.
    """
    subject = _column(subject)
    entries = []
    if rdf_type is not None:
        entries.append((RDF_TYPE, F.lit(rdf_type)))
    entries += [(f.predicate, f.column()) for f in fields]
    if single_scan:
        structs = [F.struct(F.lit(p).alias("p"), o.alias("o")) for p, o in entries]
        return (records.select(subject.alias("s"), F.inline(F.array(*structs)))
                .where(F.col("o").isNotNull()))
    branches = [records.select(subject.alias("s"), F.lit(p).alias("p"), o.alias("o")).where(F.col("o").isNotNull())
                for p, o in entries]
    return union_all(branches)


class PredicateGraph:
    """A graph kept as lazily built ``(s, o)`` branches, grouped by predicate.

    Each branch is a function that builds its DataFrame on demand. A triple
    pattern with a constant predicate asks only for that predicate's
    branches, so only those tables are opened, analysed and read; a pattern
    with a variable predicate gets the union of all branches. Catalyst would
    prune the other branches of a full union too, but building and analysing
    every branch of a wide derived graph costs more than the small queries
    that use it.
    """

    def __init__(self, spark: SparkSession):
        self.sparkSession = spark
        self._branches: dict[str, list[Callable[[], DataFrame]]] = {}

    def add(self, predicate: str, build: Callable[[], DataFrame]) -> None:
        """Register a branch: ``build()`` returns a DataFrame with columns ``s, o``."""
        self._branches.setdefault(predicate, []).append(build)

    def predicates(self) -> list[str]:
        return list(self._branches)

    def triples(self, predicate: str | None = None) -> DataFrame:
        """``s, p, o`` of one predicate (or of all when ``predicate`` is None)."""
        preds = list(self._branches) if predicate is None else [predicate]
        frames = [build().select("s", F.lit(p).alias("p"), "o").where(F.col("o").isNotNull())
                  for p in preds for build in self._branches.get(p, [])]
        if not frames:
            return self.sparkSession.createDataFrame([], "s string, p string, o string")
        return union_all(frames)


def add_record_branches(graph: PredicateGraph, records: Callable[[], DataFrame],
                        subject: Column | Callable[[], Column], rdf_type: str | None,
                        fields: list[FieldMap]) -> None:
    """Register a record table's type triple and field triples as branches of ``graph``.

    Nothing is read or built until a branch is asked for.
    """
    if rdf_type is not None:
        graph.add(RDF_TYPE, lambda: records().select(_column(subject).alias("s"), F.lit(rdf_type).alias("o")))
    for f in fields:
        graph.add(f.predicate, lambda f=f: records().select(_column(subject).alias("s"), f.column().alias("o")))
