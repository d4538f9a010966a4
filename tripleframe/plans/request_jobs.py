"""Jobs over the access log of the paged triple-pattern API (``fragment_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleframe.operators.requests import answer_requests, read_requests, request_links
from tripleframe.session import job_dir, materialize
from tripleframe.sources.tables import read_graph_triples, read_table, table_path
from tripleframe.streaming.request_stream import read_request_counts, start_request_stream


def answer_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged request: its page of matches and their total. Page links are stored beside."""
    out = job_dir(spark, "request_answers")
    requests = materialize(read_requests(read_table(spark, tables_dir, "fragment_requests"),
                                         read_table(spark, tables_dir, "namespaces")), f"{out}/requests")
    answers = materialize(answer_requests(requests, read_graph_triples(spark, tables_dir)), f"{out}/answers")
    links = request_links(requests, answers.select("request_id", "total").distinct())
    links.write.parquet(f"{out}/links")
    return answers


def stream_request_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Requests per day and fragment, read from the log as a stream.

    ``work_dir`` keeps counts and progress: a later call with the same folder counts
    only what has arrived since. By default each call starts anew.
    """
    out = work_dir or job_dir(spark, "request_stream")
    schema = read_table(spark, tables_dir, "fragment_requests").schema
    # As a pattern, the path may be one file or a folder of part files.
    source = table_path(tables_dir, "fragment_requests")[:-1] + "[t]"
    start_request_stream(spark, source, schema, read_table(spark, tables_dir, "namespaces"),
                         f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return read_request_counts(spark, f"{out}/counts")


# ------------------------------------------------- reference SQL (DuckDB)

def _term_sql(name: str) -> str:
    literal = "WHEN v LIKE '\"%' THEN v" if name == "object" else ""
    return f"""(SELECT CASE WHEN v = '' OR v LIKE '?%' OR v LIKE '\\_%' ESCAPE '\\' THEN NULL
        WHEN v LIKE '<%>' THEN v {literal}
        ELSE '<' || coalesce((SELECT namespace || substr(v, strpos(v, ':') + 1) FROM namespaces
                              WHERE prefix = split_part(v, ':', 1) AND regexp_full_match(v, '[^:]*:[^/#:]*')), v) || '>' END
      FROM (SELECT url_decode(replace(regexp_extract(url, '[?&]{name}=([^&]*)', 1), '+', ' ')) AS v))"""


_REQUESTS = f"""asked AS (
  SELECT request_id, requested_at, regexp_extract(url, '^http://fragments.example.org/([^?]*)', 1) AS dataset,
         {_term_sql('subject')} AS s, {_term_sql('predicate')} AS p, {_term_sql('object')} AS o,
         greatest(1, coalesce(try_cast(regexp_extract(url, '[?&]page=([0-9]+)(&|$)', 1) AS BIGINT), 1)) AS n
  FROM fragment_requests)"""

REQUEST_COUNTS_SQL = f"""
WITH {_REQUESTS}
SELECT CAST(requested_at AS DATE) AS day, dataset, s, p, o, count(*) AS requests, max(n) AS deepest_page
FROM asked GROUP BY ALL
"""

REQUEST_ANSWERS_SQL = f"""
WITH {_REQUESTS},
fragments AS (SELECT DISTINCT dataset, s, p, o FROM asked),
matches AS (
  SELECT f.dataset, f.s AS fs, f.p AS fp, f.o AS fo, g.subject AS s, g.predicate AS p, g.object AS o,
         row_number() OVER (PARTITION BY f.dataset, f.s, f.p, f.o
                            ORDER BY g.subject NULLS FIRST, g.predicate NULLS FIRST, g.object NULLS FIRST) AS pos,
         count(*) OVER (PARTITION BY f.dataset, f.s, f.p, f.o) AS total
  FROM fragments f JOIN graph_triples g ON g.source = f.dataset AND (f.s IS NULL OR f.s = g.subject)
    AND (f.p IS NULL OR f.p = g.predicate) AND (f.o IS NULL OR f.o = g.object)),
totals AS (SELECT DISTINCT dataset, fs, fp, fo, total FROM matches)
SELECT a.request_id, coalesce(t.total, 0) AS total, m.pos, m.s, m.p, m.o
FROM asked a
LEFT JOIN totals t ON t.dataset = a.dataset AND t.fs IS NOT DISTINCT FROM a.s
  AND t.fp IS NOT DISTINCT FROM a.p AND t.fo IS NOT DISTINCT FROM a.o
LEFT JOIN matches m ON m.dataset = a.dataset AND m.fs IS NOT DISTINCT FROM a.s AND m.fp IS NOT DISTINCT FROM a.p
  AND m.fo IS NOT DISTINCT FROM a.o AND m.pos BETWEEN 100 * (a.n - 1) + 1 AND 100 * a.n
"""
