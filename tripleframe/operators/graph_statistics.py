"""Statistics that tell how large a query's answer is, and which sources can take part in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframe.functions.terms import is_blank


def characteristic_sets(triples: DataFrame) -> DataFrame:
    """Subjects per set of predicates they have: ``predicates``, ``subjects`` and ``triples``.

    ``triples`` counts, for each predicate of the set, the distinct triples that these
    subjects have with it. Triples with a null object are left out.
    """
    per_predicate = triples.where("o is not null").select("s", "p", "o").distinct().groupBy("s", "p").agg(F.count("*").alias("n"))
    per_subject = per_predicate.groupBy("s").agg(F.sort_array(F.collect_list(F.struct("p", "n"))).alias("had"))
    counts = (per_subject.select(F.col("had.p").alias("predicates"), F.posexplode("had.n").alias("at", "n"))
              .groupBy("predicates", "at").agg(F.count("*").alias("subjects"), F.sum("n").alias("n")))
    return counts.groupBy("predicates").agg(F.max("subjects").alias("subjects"),
                                            F.sort_array(F.collect_list(F.struct("at", "n"))).getField("n").alias("triples"))


def star_subjects(sets: DataFrame, predicates: Sequence[str]) -> int:
    """Number of subjects that have all of ``predicates``, from the table of ``characteristic_sets``."""
    star = F.array(*map(F.lit, predicates)).cast("array<string>")
    row = sets.where(F.size(F.array_except(star, "predicates")) == 0).agg(F.sum("subjects")).first()
    return row[0] or 0


def _scoped(term: Column) -> Column:
    """A blank node together with its source, as equal labels in two sources are different nodes."""
    return F.when(is_blank(term), F.concat_ws(" ", term, "source")).otherwise(term)


def source_links(triples: DataFrame) -> DataFrame:
    """Links from each source to the entities that each source describes, per predicate.

    A link is a distinct triple of a source whose object is an IRI or a blank node.
    ``target`` is a source that has the object as a subject, null if none has it. Links
    to one entity are counted before the join, so a popular entity is one row there.
    """
    links = (triples.where(F.col("o").startswith("<") | is_blank(F.col("o"))).select("source", "s", "p", "o").distinct()
             .groupBy("source", "p", _scoped(F.col("o")).alias("entity")).agg(F.count("*").alias("n")))
    described = triples.where("s is not null").select(F.col("source").alias("target"), _scoped(F.col("s")).alias("entity")).distinct()
    return (links.join(described, "entity", "left").groupBy("source", F.col("p").alias("predicate"), "target")
            .agg(F.sum("n").alias("links"), F.count("*").alias("entities")))
