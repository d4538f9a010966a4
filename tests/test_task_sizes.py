"""Rows that one task sorts or groups stay few, however large the table is."""

import pytest
from conftest import triples_df
from pyspark.sql import functions as F

from tripleframe import session
from tripleframe.operators import fragments as FR
from tripleframe.operators import layouts as L
from tripleframe.operators import patterns as P
from tripleframe.operators import solutions as S
from tripleframe.plans.graph_queries import void_statistics
from tripleframe.plans.workload_jobs import SHAPES, answer_workload


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)


def graph(spark, n=1000):
    return triples_df(spark, [(f"<http://s/{i % 500:03}>", f"<http://p/{i % 2}>", f'"{i:04}"') for i in range(n)])


def largest_file(rows):
    return rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_positions_are_found_in_small_sorts(spark, tmp_path, small_tasks):
    ranked = S.assign_positions(graph(spark), [F.col("o")], ["p"], work_dir=str(tmp_path / "work"))
    assert [r.pos for r in ranked.where("p = '<http://p/0>'").orderBy("o").collect()] == list(range(1, 501))
    assert largest_file(spark.read.parquet(str(tmp_path / "work" / "rows"))) < 200


def test_sorted_copies_are_made_in_small_sorts(spark, tmp_path, small_tasks):
    names = spark.createDataFrame([(1, "s", "http://s/")], "ns_id int, prefix string, namespace string")
    paths = L.write_sorted_copies(L.encode_namespaces(graph(spark), names), str(tmp_path))
    assert all(largest_file(spark.read.parquet(path)) < 200 for path in paths.values())


def test_predicate_order_is_made_in_small_sorts(spark, tmp_path, small_tasks):
    assert L.write_by_predicate(graph(spark), str(tmp_path / "t")) == 1000
    assert largest_file(spark.read.parquet(str(tmp_path / "t"))) < 200


def test_statistics_deal_out_the_terms(spark, tmp_path, small_tasks):
    rows = graph(spark).union(triples_df(spark, [("<http://s/000>", "<http://p/0>", None)]))
    rows.selectExpr("s subject", "p predicate", "o object", "'x' source").write.parquet(str(tmp_path / "graph_triples.parquet"))
    found = void_statistics(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("<http://p/0>", 501, 250, 500), ("<http://p/1>", 500, 250, 500)}
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()


def test_published_pages_are_put_together_in_small_groups(spark, tmp_path, small_tasks):
    names = spark.createDataFrame([(1, "s", "http://s/")], "ns_id int, prefix string, namespace string")
    rows = graph(spark)
    FR.publish_pages(FR.checked_pages(rows, names, 5), FR.fragment_metadata(rows, 5)).write.parquet(str(tmp_path / "site"))
    site = spark.read.parquet(str(tmp_path / "site"))
    assert site.agg(F.sum("triples")).first()[0] == 1000 and largest_file(site) < 50


def test_solutions_of_one_subject_are_made_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(P, "SOLUTIONS_PER_BLOCK", 100, raising=False)
    star = SHAPES["S"]
    rows = triples_df(spark, [("", p, f'"{i}"') for _, p, _ in star[1] for i in range(8)])
    answers = answer_workload(rows, {"S": star}, str(tmp_path))
    assert {tuple(r) for r in answers.collect()} == {("S", f'"{i}"', 8 ** 3) for i in range(8)}
    assert largest_file(spark.read.parquet(str(tmp_path / "S"))) <= 100


def test_matches_of_an_unbound_variable_are_dealt_out(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(P, "SOLUTIONS_PER_BLOCK", 100)
    left = spark.range(40).selectExpr("id", "cast(null as string) c").coalesce(1)
    right = spark.range(50).selectExpr("cast(id as string) c", "id k").coalesce(1)
    P.extend_bindings(left, right).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    assert rows.distinct().count() == 2000 and largest_file(rows) <= 200
