from collections import Counter

from pyspark.sql import functions as F

from tripleframe.operators import fragments as FR

HYDRA = "http://www.w3.org/ns/hydra/core#"


def test_pages_partition_fragments_and_match_paging(spark):
    rows = [(f"<s{i % 37}>", "<p>" if i % 3 else "<q>", f'"{i}"') for i in range(250)]
    rows += [("<s1>", "<p>", None), ("<s1>", "<p>", '"1"')]
    g = spark.createDataFrame(rows, "s string, p string, o string")
    pages = FR.fragment_pages(g, page_size=10).collect()
    assert len(pages) == len(rows)
    by_pred = {}
    for r in pages:
        by_pred.setdefault(r.predicate, []).append(r)
    for pred, rs in by_pred.items():
        counts = Counter(r.page for r in rs)
        n_pages = max(counts)
        assert all(counts[k] == 10 for k in range(1, n_pages))
        page2 = sorted((r.subject, r.object or "") for r in rs if r.page == 2)
        direct = FR.page_of(g, (None, pred, None), page=2, page_size=10).collect()
        assert page2 == sorted((r.s, r.o or "") for r in direct)
    url = [r.page_url for r in pages if r.predicate == "<p>" and r.page == 3][0]
    assert url == "http://fragments.example.org/graph?predicate=p&page=3"


def test_metadata_links(spark):
    g = spark.createDataFrame([("<s>", "<http://x/p#a>", f'"{i}"') for i in range(20)],
                              "s string, p string, o string")
    meta = {r.page: r for r in FR.fragment_metadata(g, page_size=10).collect()}
    assert set(meta) == {1, 2}
    assert meta[1].next is not None and meta[2].next is None and meta[1].previous is None
    assert meta[2].url.endswith("predicate=http%3A%2F%2Fx%2Fp%23a&page=2") and meta[2].total == 20
    served = FR.serve_fragment(g, None, "<http://x/p#a>", None, page=2, page_size=10).collect()
    assert sum(1 for r in served if r.kind == "data") == 10
    links = {r.p for r in served if r.kind == "meta"}
    assert f"<{HYDRA}next>" not in links and f"<{HYDRA}previous>" in links
    empty = FR.serve_fragment(g, None, "<none>", None, page=1, page_size=10).collect()
    assert [r.o for r in empty if r.p == f"<{HYDRA}totalItems>"] == [
        '"0"^^<http://www.w3.org/2001/XMLSchema#integer>']


def test_harvest_counts_and_controls(spark):
    url = "http://f.org/g?predicate=http%3A%2F%2Fx%2Fp&page=1"
    decoded_subject = "<http://f.org/g?predicate=http://x/p&page=1>"
    rows = [
        (url, "<http://d/1>", "<http://x/p>", "<http://d/2>", None, 1),
        (url, f"<{url}>", "<http://rdfs.org/ns/void#triples>", '"120"^^<int>', None, 1),
        (url, decoded_subject, f"<{HYDRA}totalItems>", '"about 130 items"', None, 1),
        (url, f"<{url}>", f"<{HYDRA}next>", "<http://f.org/n2>", None, 1),
        (url, f"<{url}>", f"<{HYDRA}next>", "<http://f.org/n1>", None, 1),
        (url, "<http://f.org/g#dataset>", f"<{HYDRA}search>", "_:t", None, 1),
        (url, "_:t", f"<{HYDRA}template>", '"http://f.org/g{?s,p,o}"', None, 1),
        (url, "_:t", f"<{HYDRA}mapping>", "_:m", None, 1),
        (url, "_:m", f"<{HYDRA}variable>", '"subject"', None, 1),
        (url, "_:m", f"<{HYDRA}property>", "<http://www.w3.org/1999/02/22-rdf-syntax-ns#subject>", None, 1),
        (url, "<http://d/1>", "<http://x/p>", "<http://d/3>", url + "#metadata", 1),
        (url, "<http://d/9>", "<http://x/p>", "<http://d/9>", None, 0),
        ("http://f.org/other", "<http://d/1>", "<http://x/p>", "<http://d/2>", None, 1),
    ]
    pages = spark.createDataFrame(rows, "page_url string, s string, p string, o string, g string, t int") \
        .withColumn("fetched_at", F.timestamp_seconds(F.col("t") * 3600)).drop("t")
    counts = {r.page_url: r.total for r in FR.extract_counts(pages).collect()}
    assert counts == {url: 130, "http://f.org/other": None}
    ctrl = {r.page_url: r for r in FR.extract_controls(pages).collect()}[url]
    assert (ctrl.next, ctrl.template, ctrl.subject_var, ctrl.total) == (
        "http://f.org/n1", "http://f.org/g{?s,p,o}", "subject", 130)
    flags = Counter((r.s, r.is_metadata) for r in FR.split_metadata(pages).collect())
    assert flags[("<http://d/1>", True)] == 1 and flags[(decoded_subject, True)] == 1
    data = {(r.page_url, r.s, r.o) for r in FR.harvest_data(pages).collect()}
    assert data == {(url, "<http://d/1>", "<http://d/2>"), ("http://f.org/other", "<http://d/1>", "<http://d/2>")}


def test_harvesting_published_metadata_recovers_counts_and_links(spark):
    g = spark.createDataFrame([("<s>", "<http://x/p>", f'"{i}"') for i in range(25)] +
                              [("<s>", "<http://x/q>", '"only"')], "s string, p string, o string")
    meta = FR.fragment_metadata(g, page_size=10)
    published = FR.metadata_triples(meta, FR.FRAGMENT_BASE + "#dataset", FR.search_template())
    pages = published.select("page_url", "s", "p", "o", F.lit(None).cast("string").alias("g"),
                             F.current_timestamp().alias("fetched_at"))
    harvested = {r.page_url: r for r in FR.extract_controls(pages).collect()}
    expected = {r.url: r for r in meta.collect()}
    assert set(harvested) == set(expected)
    for url, m in expected.items():
        h = harvested[url]
        assert (h.total, h.first, h.next, h.previous) == (m.total, m.first, m.next, m.previous)
        assert (h.subject_var, h.predicate_var, h.object_var) == ("subject", "predicate", "object")
        assert h.template == FR.search_template()


def test_assigned_pages_equal_paging_on_stored_graph(spark, tables_dir):
    from tripleframe.plans.fragment_jobs import assign_fragment_pages
    from tripleframe.sources.tables import read_graph_triples
    pages = assign_fragment_pages(spark, tables_dir)
    assert pages.count() == read_graph_triples(spark, tables_dir).count()
    likes = "<http://data.example.org/vocab#likes>"
    for page in (1, 2, 4):
        assigned = Counter((r.subject, r.object) for r in
                           pages.where((F.col("predicate") == likes) & (F.col("page") == page)).collect())
        paged = Counter((r.s, r.o) for r in
                        FR.page_of(read_graph_triples(spark, tables_dir), (None, likes, None), page).collect())
        assert assigned == paged
