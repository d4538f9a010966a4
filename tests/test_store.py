"""Stored graphs that grow, numbered terms and derived dictionaries."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tripleframe.operators import graph_statistics as S
from tripleframe.operators import layouts as L
from tripleframe.operators import term_ids as T
from tripleframe.plans import store_jobs
from tripleframe.session import job_dir
from tripleframe.sinks import triple_store
from tripleframe.sources.tables import read_graph_triples, read_table

GRAPH = [("<a#1>", "<p/x>", "<a#2>"), ("<a#2>", "<p/x>", '"t"'), ("<a#2>", "<p/y>", "_:b"), ("_:b", "<p/y>", "<a#1>"), ("<q/1>", "<p/x>", "<plain>")]
NAMESPACES = [(1, "ns7", "a#"), (2, "p", "p/")]


def graph(spark, rows=GRAPH):
    return spark.createDataFrame(rows, "s string, p string, o string")


def rows_of(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_a_batch_adds_only_new_triples_and_no_old_file_changes(spark):
    namespaces = spark.createDataFrame(NAMESPACES, "ns_id int, prefix string, namespace string")
    path = job_dir(spark, "store")
    triple_store.add_batch(graph(spark, GRAPH[:3]), namespaces, path)

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}

    before = files()
    new = triple_store.extend_store(graph(spark, GRAPH[2:] + GRAPH[3:] + [("<s>", "<p>", None)]), namespaces, path)
    assert rows_of(new) == Counter(GRAPH[3:])
    assert before.items() <= files().items()
    assert triple_store.extend_store(graph(spark), namespaces, path).count() == 0
    assert rows_of(triple_store.read_layout(spark, path)) == Counter(GRAPH)
    for layout in ("encoded", "by_s", "by_p", "by_o"):
        assert rows_of(L.decode_namespaces(triple_store.read_layout(spark, path, layout), namespaces)) == Counter(GRAPH)
    # A batch that was not finished does not count.
    L.encode_namespaces(graph(spark), namespaces).write.parquet(f"{path}/encoded/batch=bhalf")
    graph(spark, [("<half>", "<p/x>", None)] * 2).write.parquet(f"{path}/triples/batch=bhalf")
    L.encode_namespaces(graph(spark), namespaces).write.parquet(f"{path}/by_o/batch=bother")
    for layout in ("triples", "encoded", "by_o"):
        assert triple_store.read_layout(spark, path, layout).count() == len(GRAPH)


def test_extended_graph(spark, tables_dir):
    new = store_jobs.extend_triple_store(spark, tables_dir)
    stored = {tuple(r) for r in read_table(spark, tables_dir, "graph_triples").select("subject", "predicate", "object").collect()}
    rows = rows_of(new)
    assert rows and set(rows.values()) == {1} and not stored & rows.keys()


def test_numbered_terms_give_back_the_triples(spark):
    terms = T.number_terms(graph(spark))
    assert rows_of(terms) == Counter([
        ("shared", 1, "<a#1>"), ("shared", 2, "<a#2>"), ("shared", 3, "_:b"), ("subject", 4, "<q/1>"),
        ("object", 4, '"t"'), ("object", 5, "<plain>"), ("predicate", 1, "<p/x>"), ("predicate", 2, "<p/y>")])
    assert rows_of(T.decode_ids(T.encode_ids(graph(spark), terms), terms)) == Counter(GRAPH)


def test_derived_namespaces(spark, tables_dir):
    known = spark.createDataFrame(NAMESPACES, "ns_id int, prefix string, namespace string")
    assert rows_of(T.derive_namespaces(graph(spark), known)) == Counter([(1, "ns7", "a#", 2), (2, "p", "p/", 2), (3, "nsx3", "q/", 1)])
    rows = store_jobs.build_namespace_dictionary(spark, tables_dir).orderBy("ns_id").collect()
    assert [r.ns_id for r in rows] == list(range(1, len(rows) + 1)) and len({r.prefix for r in rows}) == len(rows)
    assert [(-r.terms, r.namespace) for r in rows] == sorted((-r.terms, r.namespace) for r in rows)


def test_size_of_any_star(spark, tables_dir):
    triples = read_graph_triples(spark, tables_dir)
    sets = S.characteristic_sets(triples).cache()
    frequent = [r.p for r in triples.groupBy("p").count().orderBy(F.desc("count")).limit(4).collect()]
    for star in ([], frequent[:1], frequent[:2], frequent[1:], [*frequent, "<none>"]):
        rows = triples.where("o is not null")
        if star:
            rows = rows.where(F.col("p").isin(star)).groupBy("s").agg(F.count_distinct("p").alias("n")).where(F.col("n") == len(star))
        assert S.star_subjects(sets, star) == rows.select("s").distinct().count()


def test_a_batch_is_worked_out_once_for_all_layouts(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(term):
        seen.add(1)
        return term

    namespaces = spark.createDataFrame(NAMESPACES, "ns_id int, prefix string, namespace string")
    batch = graph(spark).withColumn("s", F.udf(count, "string")("s"))
    assert rows_of(triple_store.add_batch(batch, namespaces, job_dir(spark, "store"))) == Counter(GRAPH)
    assert seen.value == len(GRAPH)


def test_each_row_of_a_batch_is_stored_once_per_layout(spark):
    namespaces = spark.createDataFrame(NAMESPACES, "ns_id int, prefix string, namespace string")
    path = job_dir(spark, "store")
    folder = os.path.dirname(path).removeprefix("file:")
    before = {*os.listdir(folder)}
    added = triple_store.add_batch(graph(spark, GRAPH + [("<s>", "<p>", None), ("", "<p/x>", "")]), namespaces, path)
    assert added.count() == len(GRAPH) + 2
    assert triple_store.add_batch(added.limit(0), namespaces, path).count() == 0
    assert {*os.listdir(folder)} - before == {os.path.basename(path)}
    assert rows_of(triple_store.read_layout(spark, path)) == rows_of(added)
