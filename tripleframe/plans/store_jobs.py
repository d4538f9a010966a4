"""Jobs that keep, number and measure the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.operators import graph_statistics as S
from tripleframe.operators import term_ids as T
from tripleframe.operators.cleaning import known_namespaces, normalize_literal_columns, validate_triples
from tripleframe.operators.runstats import flag_incomplete_runs as flag_runs
from tripleframe.session import job_dir, materialize
from tripleframe.sinks.triple_store import add_batch, extend_store
from tripleframe.sources.ntriples import load_ntriples
from tripleframe.sources.tables import read_graph_triples, read_table


def _valid_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_rows(spark, tables_dir).distinct()


def _valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_triples(read_graph_triples(spark, tables_dir)).where("reason is null").select("s", "p", "o")


def characteristic_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects per set of predicates, from which the size of any star query follows."""
    return S.characteristic_sets(read_graph_triples(spark, tables_dir))


def source_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between the sources, which show where a join across them can find anything."""
    return S.source_links(read_graph_triples(spark, tables_dir))


def encode_term_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph as numbered terms; the dictionary and the numbered triples are stored."""
    out = job_dir(spark, "term_ids")
    triples = materialize(_valid_triples(spark, tables_dir), f"{out}/source")
    terms = materialize(T.number_terms(triples), f"{out}/terms")
    return materialize(T.encode_ids(triples, terms), f"{out}/triples")


def build_namespace_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The namespaces of the graph's own terms, stored for the jobs that encode and decode."""
    found = T.derive_namespaces(_valid_triples(spark, tables_dir), read_table(spark, tables_dir, "namespaces"))
    return materialize(found, f"{job_dir(spark, 'namespaces')}/namespaces.parquet")


def extend_triple_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the graph, then add what the N-Triples dumps state beyond it; returns the new triples."""
    out = job_dir(spark, "triple_store")
    namespaces = read_table(spark, tables_dir, "namespaces")
    stored = _valid_rows(spark, tables_dir).withColumn("o", normalize_literal_columns(F.col("o"))["object"]).distinct()
    add_batch(stored, namespaces, f"{out}/store")
    parsed = materialize(load_ntriples(read_table(spark, tables_dir, "nt_lines"), known_namespaces(namespaces)), f"{out}/parsed")
    parsed.where("reason is not null").select("file", "line_no", "reason").write.parquet(f"{out}/rejected")
    return extend_store(parsed.where("reason is null"), namespaces, f"{out}/store")


def flag_incomplete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every client run; each system's mean time over its complete runs is written beside it."""
    out = job_dir(spark, "run_status")
    runs = materialize(flag_runs(read_table(spark, tables_dir, "client_events")), f"{out}/runs")
    (runs.where("status = 'complete'").groupBy("system").agg(F.avg("total_ms").alias("mean_ms"), F.count("*").alias("runs"))
     .write.parquet(f"{out}/means"))
    return runs.drop("total_ms")


# Reference SQL over the same tables.

CHARACTERISTIC_SETS_SQL = """
WITH n AS (SELECT subject, predicate, count(DISTINCT object) AS n FROM graph_triples WHERE object IS NOT NULL GROUP BY ALL),
sets AS (SELECT subject, list(predicate ORDER BY predicate) AS predicates FROM n GROUP BY subject),
totals AS (SELECT predicates, predicate, sum(n)::BIGINT AS n FROM n JOIN sets USING (subject) GROUP BY ALL)
SELECT predicates, (SELECT count(*) FROM sets s WHERE s.predicates = t.predicates), list(n ORDER BY predicate)
FROM totals t GROUP BY predicates
"""

SOURCE_LINKS_SQL = """
WITH links AS (SELECT DISTINCT source, subject, predicate, object FROM graph_triples WHERE object LIKE '<%' OR object LIKE '\\_:%' ESCAPE '\\'),
described AS (SELECT DISTINCT source AS target, subject AS entity FROM graph_triples)
SELECT source, predicate, target, count(*), count(DISTINCT object)
FROM links LEFT JOIN described ON object = entity AND (object LIKE '<%' OR source = target)
GROUP BY ALL
"""

VALID_TRIPLES_SQL = """
SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM graph_triples
WHERE (regexp_full_match(subject, '<[^ <>"]+>') OR regexp_full_match(subject, '_:[A-Za-z0-9_.\\-]+'))
  AND regexp_full_match(predicate, '<[^ <>"]+>')
  AND (regexp_full_match(object, '<[^ <>"]+>') OR regexp_full_match(object, '_:[A-Za-z0-9_.\\-]+')
       OR regexp_full_match(object, '(?s)".*"(@[A-Za-z]+(-[A-Za-z0-9]+)*|\\^\\^<[^ <>"]+>)?'))
"""

TERM_IDS_SQL = f"""
WITH t AS ({VALID_TRIPLES_SQL}), shared AS (SELECT s AS term FROM t INTERSECT SELECT o FROM t),
ids AS (
  SELECT 'so' AS role, term, row_number() OVER (ORDER BY term) AS id FROM shared UNION ALL
  SELECT 's', term, row_number() OVER (ORDER BY term) + (SELECT count(*) FROM shared)
  FROM (SELECT s AS term FROM t EXCEPT FROM shared) UNION ALL
  SELECT 'o', term, row_number() OVER (ORDER BY term) + (SELECT count(*) FROM shared)
  FROM (SELECT o AS term FROM t EXCEPT FROM shared) UNION ALL
  SELECT 'p', term, row_number() OVER (ORDER BY term) FROM (SELECT DISTINCT p AS term FROM t))
SELECT a.id, b.id, c.id FROM t JOIN ids a ON s = a.term AND a.role IN ('s', 'so')
JOIN ids b ON p = b.term AND b.role = 'p' JOIN ids c ON o = c.term AND c.role IN ('o', 'so')
"""

RUN_STATUS_SQL = """
WITH e AS (SELECT DISTINCT ON (run_id, seq) * FROM client_events),
r AS (SELECT run_id, arg_min(system, seq) AS system, arg_min(query_file, seq) AS query_file,
        count(*) FILTER (WHERE kind = 'result') AS results, bool_or(kind = 'timeout') AS late, bool_or(kind = 'error') AS failed
      FROM e GROUP BY run_id)
SELECT run_id, system, query_file, results, max(results) OVER (PARTITION BY query_file) AS expected,
  CASE WHEN late THEN 'timeout' WHEN failed THEN 'error'
       WHEN results < max(results) OVER (PARTITION BY query_file) THEN 'incomplete' ELSE 'complete' END
FROM r
"""
