"""Published pages parse back to their triples; answers and harvest reports on rows built here."""

import json
import os
import xml.etree.ElementTree as ET
from datetime import datetime

from conftest import triples_df
from pyspark.sql import functions as F

from tripleframe.operators import fragments as FR
from tripleframe.plans.export_jobs import write_ask_results
from tripleframe.sinks.files import write_files

NAMESPACES = [(1, "ex", "http://x/ns#")]


def _site(spark, rows, page_size=3):
    graph = triples_df(spark, rows)
    names = spark.createDataFrame(NAMESPACES, "ns_id int, prefix string, namespace string")
    checked = FR.checked_pages(graph, names, page_size)
    return FR.publish_pages(checked, FR.fragment_metadata(graph, page_size), describe_dataset=True), checked


def test_page_paths_differ_and_stay(spark):
    urls = spark.createDataFrame([("http://x/?predicate=a",), ("http://x/?predicate=A",)], "url string")
    paths = [r[0] for r in urls.select(FR.page_path(F.col("url"))).collect()]
    assert len({path.lower() for path in paths}) == 2
    assert paths == [r[0] for r in urls.select(FR.page_path(F.col("url"))).collect()]


def test_every_row_gets_a_file_of_its_own(spark, tmp_path):
    rows = spark.createDataFrame([("a/1.txt", "é\n"), ("a/2.txt", ""), (None, "x"), ("b", None)], "path string, text string")
    assert write_files(rows, str(tmp_path), "path", "text") == 2
    assert (tmp_path / "a/1.txt").read_text(encoding="utf-8") == "é\n"
    assert sorted(os.listdir(tmp_path)) == ["a"]


def test_pages_of_a_frequent_predicate_are_complete(spark, monkeypatch):
    monkeypatch.setattr(FR, "PAGES_PER_BLOCK", 4)
    graph = triples_df(spark, [("<s>", "<p>", str(i)) for i in range(25)] + [("<s>", "<q>", "1")])
    pages = FR.fragment_metadata(graph, page_size=2).groupBy("predicate").agg(F.sort_array(F.collect_list("page")))
    assert dict(map(tuple, pages.collect())) == {"<p>": list(range(1, 14)), "<q>": [1]}


def test_harvest_coverage_reports_the_next_page(spark):
    old, new = datetime(2026, 1, 1), datetime(2026, 1, 2)
    nxt, total = "<http://www.w3.org/ns/hydra/core#next>", "<http://rdfs.org/ns/void#triples>"
    one, two, three = (f"http://x/g?predicate=p&page={n}" for n in (1, 2, 3))
    rows = [(one, "<a>", "<p>", '"1"', old), (one, "<a>", "<p>", '"2"', new), (one, "<a>", "<p>", '"2"', new),
            (one, f"<{one}>", nxt, f"<{two}>", new), (one, f"<{one}>", total, '"7"', new),
            (two, "<a>", "<p>", '"2"', new), (two, "<a>", "<p>", '"3"', new), (two, f"<{two}>", nxt, f"<{three}>", new),
            ("http://x/h?page=1", "<a>", "<p>", '"1"', new)]
    pages = spark.createDataFrame([(*r[:4], None, r[4]) for r in rows],
                                  "page_url string, s string, p string, o string, g string, fetched_at timestamp")
    got = {tuple(r) for r in FR.harvest_coverage(pages).collect()}
    assert got == {("http://x/g?predicate=p", 2, 2, 7, three), ("http://x/h", 1, 1, None, None)}


def test_answers_are_complete_documents(spark, tables_dir):
    for row in write_ask_results(spark, tables_dir).collect():
        if row.format == "json":
            assert json.loads(row.document) == {"head": {}, "boolean": row.answer}
        else:
            root = ET.fromstring(row.document)
            assert [child.tag.split("}")[1] for child in root] == ["head", "boolean"]
            assert root[1].text == str(row.answer).lower()
