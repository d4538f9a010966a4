"""Pages are published again only if what they say has changed."""

import os

from tripleframe.operators.fragments import fragment_metadata
from tripleframe.operators.publications import page_digests, publish_changes
from tripleframe.session import job_dir


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if not f.startswith(".")}


def test_only_changed_pages_are_written(spark):
    namespaces = spark.createDataFrame([(1, "e", "http://e/")], "ns_id int, prefix string, namespace string")

    def graph(**fragments):
        rows = [(f"<http://s/{i:03}>", f"<http://p/{p}>", o) for p, objects in fragments.items() for i, o in enumerate(objects)]
        return spark.createDataFrame(rows[::-1], "s string, p string, o string")

    out = job_dir(spark, "site")
    words = [f'"{i}"' for i in range(25)]
    first = graph(same=words, edited=words, longer=words[:20], gone=words[:3], holes=[None, "", '"x"'])
    statuses, last = publish_changes(first, namespaces, None, f"{out}/1", page_size=10)
    assert {r.status for r in statuses.collect()} == {"new"} and len(files(f"{out}/1/site")) == last.count() == 3 + 3 + 2 + 1 + 1

    second = graph(same=words, edited=[*words[:12], '"other"', *words[13:]], longer=words[:21], holes=["", None, '"x"'], added=words[:1])
    statuses, now = publish_changes(second, namespaces, last, f"{out}/2", page_size=10)
    found = {(r.predicate[len("<http://p/"):-1], r.page): r.status for r in statuses.collect()}
    assert found == {**{("same", n): "same" for n in (1, 2, 3)}, ("edited", 1): "same", ("edited", 2): "changed", ("edited", 3): "same",
                     ("longer", 1): "changed", ("longer", 2): "changed", ("longer", 3): "new", ("gone", 1): "gone",
                     ("holes", 1): "changed", ("added", 1): "new"}
    assert len(files(f"{out}/2/site")) == 6
    assert {r.folder for r in now.where("predicate = '<http://p/same>'").collect()} == {f"{out}/1/site"}

    statuses, _ = publish_changes(second, namespaces, now, f"{out}/3", page_size=10)
    assert {r.status for r in statuses.collect()} == {"same"} and not files(f"{out}/3/site")


def test_totals_are_taken_from_the_pages(spark):
    rows = [(f"<s{i // 2}>", "<p>" if i % 3 else "<q>", None if i % 5 else f'"{i}"') for i in range(60)] + [("<s>", None, '"x"')] * 2
    graph = spark.createDataFrame(rows, "s string, p string, o string")
    digests = page_digests(graph, page_size=10)
    assert "positions-" not in digests._jdf.queryExecution().toString()  # the table of all rows, read once before
    assert {(r.predicate, r.page, r.total) for r in digests.collect()} == {("<p>", n, 40) for n in range(1, 5)} | {("<q>", 1, 20), ("<q>", 2, 20)}
    totals = digests.selectExpr("predicate p", "total").distinct()
    counted = fragment_metadata(graph.where("p is not null"), 10)
    assert sorted(fragment_metadata(graph, 10, totals=totals).collect()) == sorted(counted.collect())


def test_triples_without_a_predicate_are_on_no_page(spark):
    namespaces = spark.createDataFrame([(1, "e", "http://e/")], "ns_id int, prefix string, namespace string")
    graph = spark.createDataFrame([("<s>", "<p>", '"1"'), ("<s>", "<p>", '"1"'), ("<s>", None, '"1"')], "s string, p string, o string")
    out = job_dir(spark, "site")
    statuses, now = publish_changes(graph, namespaces, None, out)
    assert [(r.predicate, r.page, r.status) for r in statuses.collect()] == [("<p>", 1, "new")]
    assert now.count() == len(files(f"{out}/site")) == 1
