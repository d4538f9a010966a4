"""Reading request URLs and counting them as a stream, on rows built here."""

from datetime import datetime

from tripleframe.operators.requests import LAST_PAGE_NUMBER, read_requests
from tripleframe.plans.request_jobs import stream_request_counts

BASE = "http://fragments.example.org/"


def _names(spark):
    return spark.createDataFrame([(1, "ex", "http://x/ns#")], "ns_id int, prefix string, namespace string")


def test_ways_of_writing_a_request(spark):
    cases = {
        "g": ("g", None, None, None, 1),
        "g?subject=ex%3Aa&page=3": ("g", "<http://x/ns#a>", None, None, 3),
        "g?page=0&subject=%3Chttp%3A%2F%2Fx%2Fns%23a%3E": ("g", "<http://x/ns#a>", None, None, 1),
        "g?subject=ex%3Aa%2Fb&predicate=%3Fp&object=": ("g", "<ex:a/b>", None, None, 1),
        "g?object=%22a+b%22%40en&page=two": ("g", None, None, '"a b"@en', 1),
        "g?predicate=_x&page=99999999999999999999": ("g", None, None, None, LAST_PAGE_NUMBER),
    }
    rows = spark.createDataFrame([(BASE + url,) for url in cases] + [(None,)], "url string")
    got = {r.url: (r.dataset, r.s, r.p, r.o, r.n) for r in read_requests(rows, _names(spark)).collect()}
    assert got == {BASE + url: want for url, want in cases.items()} | {None: (None, None, None, None, 1)}


def test_a_stopped_count_goes_on_where_it_ended(spark, tmp_path):
    tables, work = tmp_path / "tables", str(tmp_path / "work")
    _names(spark).write.parquet(f"{tables}/namespaces.parquet")
    day = datetime(2026, 1, 1, 12)
    for n, total in ((1, 1), (2, 2), (None, 2)):
        if n:
            spark.createDataFrame([(n, f"{BASE}g?page={n}", day)], "request_id long, url string, requested_at timestamp") \
                .write.mode("append").parquet(f"{tables}/fragment_requests.parquet")
        row = stream_request_counts(spark, str(tables), work).collect()
        assert [(r.dataset, r.requests, r.deepest_page) for r in row] == [("g", total, total)]
