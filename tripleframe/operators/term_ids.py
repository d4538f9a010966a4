"""Dictionaries made from a graph's own terms: numbers for terms, and namespaces of IRIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframe.operators.solutions import assign_positions

SHARED, SUBJECT, OBJECT, PREDICATE = "shared", "subject", "object", "predicate"


def number_terms(triples: DataFrame) -> DataFrame:
    """The dictionary ``role, id, term`` of distinct ``triples``, in the four groups of the HDT format.

    Terms that are both subjects and objects (``shared``) have the first numbers, from 1;
    those that are only one of them go on from there, each for itself. Predicates are
    numbered apart. Within a group, numbers follow the order of the terms.
    """
    ends = triples.select(F.col("s").alias("term"), F.lit(True).alias("is_s")).union(triples.select("o", F.lit(False)))
    roles = ends.groupBy("term").agg(F.min("is_s").alias("always_s"), F.max("is_s").alias("ever_s")).select(
        F.when(F.col("always_s"), SUBJECT).when(F.col("ever_s"), SHARED).otherwise(OBJECT).alias("role"), "term")
    roles = roles.union(triples.select(F.lit(PREDICATE), "p").distinct())
    numbered = assign_positions(roles, [F.col("term")], ["role"], "id")
    shared = numbered.where(F.col("role") == SHARED).count()
    after = F.when(F.col("role").isin(SUBJECT, OBJECT), F.lit(shared)).otherwise(F.lit(0))
    return numbered.select("role", (F.col("id") + after).alias("id"), "term")


def encode_ids(triples: DataFrame, terms: DataFrame) -> DataFrame:
    """``triples`` as ``s_id, p_id, o_id`` by the dictionary of :func:`number_terms`."""
    for slot, roles in (("s", (SHARED, SUBJECT)), ("p", (PREDICATE,)), ("o", (SHARED, OBJECT))):
        ids = terms.where(F.col("role").isin(*roles)).select(F.col("term").alias(slot), F.col("id").alias(f"{slot}_id"))
        triples = triples.join(ids, slot)
    return triples.select("s_id", "p_id", "o_id")


def decode_ids(encoded: DataFrame, terms: DataFrame) -> DataFrame:
    """Inverse of :func:`encode_ids`."""
    for slot, roles in (("s", (SHARED, SUBJECT)), ("p", (PREDICATE,)), ("o", (SHARED, OBJECT))):
        names = terms.where(F.col("role").isin(*roles)).select(F.col("id").alias(f"{slot}_id"), F.col("term").alias(slot))
        encoded = encoded.join(names, f"{slot}_id")
    return encoded.select("s", "p", "o")


def derive_namespaces(triples: DataFrame, prefixes: DataFrame) -> DataFrame:
    """A namespace dictionary from the distinct IRIs of ``triples``: ``ns_id, prefix, namespace, terms``.

    The namespace of an IRI goes up to its last ``#``, or else its last ``/``. The one with
    the most IRIs has number 1. A namespace keeps its prefix of the table ``prefixes``;
    others get one made of letters that no prefix there begins with, and their number.
    """
    iris = triples.select(F.explode(F.array("s", "p", "o")).alias("term")).where("term like '<%'").distinct()
    inner = F.expr("substr(term, 2, length(term) - 2)")
    namespace = F.coalesce(*(F.nullif(F.regexp_extract(inner, rf"(?s)^(.*{end})", 1), F.lit("")) for end in "#/"))
    counts = iris.select(namespace.alias("namespace")).where("namespace is not null").groupBy("namespace").agg(F.count("*").alias("terms"))
    stem = "ns"
    while prefixes.where(F.col("prefix").rlike(f"^{stem}[0-9]+$")).take(1):
        stem += "x"
    given = prefixes.where("namespace is not null").groupBy("namespace").agg(F.min("prefix").alias("given"))
    ranked = assign_positions(counts, [F.col("terms").desc(), F.col("namespace")], name="ns_id")
    return ranked.join(given, "namespace", "left").select(
        "ns_id", F.coalesce("given", F.concat(F.lit(stem), "ns_id")).alias("prefix"), "namespace", "terms")
