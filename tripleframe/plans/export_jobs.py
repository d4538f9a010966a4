"""Export jobs: triple tables, harvested quads and query solutions as text formats.

Each job builds the text as a DataFrame, writes part files under a fresh
folder of the shared job location, and returns the text table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.functions.terms import is_blank, is_iri, is_literal
from tripleframe.operators import cleaning as C
from tripleframe.operators import patterns as P
from tripleframe.operators.cleaning import header_namespaces
from tripleframe.operators import solutions as S
from tripleframe.session import job_dir, materialize, task_count, union_all
from tripleframe.sinks import rdf_text as W
from tripleframe.sinks.files import write_files
from tripleframe.sources.tables import read_graph_triples, read_table
from tripleframe.vocab import dv, entity, pn

SOLUTION_VARIABLES = ["u", "n", "e"]


def _valid_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = C.validate_triples(read_graph_triples(spark, tables_dir))
    return g.where(F.col("reason").isNull()).select("s", "p", "o")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fragment_pages")


def name_email_solutions(triples: DataFrame) -> DataFrame:
    """?u pn:name ?n with an optional ?u pn:email ?e; u an IRI or blank, n and e literals."""
    names = P.match_pattern(triples, ("?u", pn("name"), "?n"))
    names = names.where((is_iri(F.col("u")) | is_blank(F.col("u"))) & is_literal(F.col("n")))
    emails = P.match_pattern(triples, ("?u", pn("email"), "?e")).where(is_literal(F.col("e")))
    return P.optional(names, emails).select(*SOLUTION_VARIABLES)


def write_ntriples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid triples as N-Triples lines, written as text part files."""
    out = job_dir(spark, "ntriples_export")
    lines = materialize(W.ntriples_lines(_valid_triples(spark, tables_dir)), f"{out}/lines_table")
    W.write_lines(lines, f"{out}/ntriples")
    return lines


def write_nquads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested quads as N-Quads lines, written as text part files."""
    out = job_dir(spark, "nquads_export")
    lines = materialize(W.nquads_lines(_pages(spark, tables_dir)), f"{out}/lines_table")
    W.write_lines(lines, f"{out}/nquads")
    return lines


def write_turtle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid triples as Turtle blocks per subject; part files start with the prefix lines."""
    out = job_dir(spark, "turtle_export")
    entries = header_namespaces(read_table(spark, tables_dir, "namespaces"))
    blocks = materialize(W.turtle_blocks(_valid_triples(spark, tables_dir), entries)
                         .select(F.col("s").alias("subject"), "block"), f"{out}/blocks")
    W.write_documents(blocks, f"{out}/turtle", W.prefix_lines(entries))
    return blocks


def write_trig(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested pages as TriG blocks per (graph, subject), with prefix lines per file."""
    out = job_dir(spark, "trig_export")
    entries = header_namespaces(read_table(spark, tables_dir, "namespaces"))
    blocks = materialize(W.trig_blocks(_pages(spark, tables_dir), entries), f"{out}/blocks")
    W.write_documents(blocks, f"{out}/trig", W.prefix_lines(entries))
    return blocks


def write_jsonld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid triples as one JSON-LD node per subject, one node per line."""
    out = job_dir(spark, "jsonld_export")
    partitions = task_count(read_graph_triples(spark, tables_dir))
    nodes = materialize(W.jsonld_nodes(_valid_triples(spark, tables_dir), partitions), f"{out}/nodes_table")
    W.write_lines(nodes.select("node"), f"{out}/jsonld")
    return nodes


def write_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and email solutions in the SPARQL JSON results format."""
    out = job_dir(spark, "results_json")
    sols = name_email_solutions(read_graph_triples(spark, tables_dir))
    bindings = materialize(W.results_json_bindings(sols, SOLUTION_VARIABLES), f"{out}/bindings_table")
    W.write_documents(bindings, f"{out}/results", W.results_json_head(SOLUTION_VARIABLES),
                      footer="]}}", text_col="binding", separator=",")
    return bindings


def write_results_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and email solutions in the SPARQL XML results format."""
    out = job_dir(spark, "results_xml")
    sols = name_email_solutions(read_graph_triples(spark, tables_dir))
    elements = materialize(W.results_xml_elements(sols, SOLUTION_VARIABLES), f"{out}/results_table")
    W.write_documents(elements, f"{out}/results", W.results_xml_head(SOLUTION_VARIABLES),
                      footer=W.RESULTS_XML_TAIL, text_col="result")
    return elements


# Questions whose answer is yes if any triple matches.
QUESTIONS = {
    1: ("?x", dv("follows"), "?x"),
    2: (entity("user", 1), dv("likes"), None),
    3: (entity("genre", 2), dv("likes"), None),
}


def write_ask_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yes-or-no answers as SPARQL result documents in JSON and XML, one file each."""
    out = job_dir(spark, "ask_results")
    graph = read_graph_triples(spark, tables_dir)
    answers = union_all([S.ask(P.match_pattern(graph, pattern)).select(F.lit(i).alias("question"), "answer")
                         for i, pattern in QUESTIONS.items()])
    documents = materialize(union_all([
        answers.select("question", F.lit(form).alias("format"), "answer",
                       W.ask_document(F.col("answer"), form).alias("document")) for form in ("json", "xml")]),
        f"{out}/table")
    name = F.format_string("question-%d.%s", "question", "format")
    write_files(documents.withColumn("path", name), f"{out}/documents", "path", "document")
    return documents


def write_rows_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and email solutions as plain CSV rows with a header (and as JSON rows)."""
    out = job_dir(spark, "rows_export")
    sols = name_email_solutions(read_graph_triples(spark, tables_dir))
    rows = materialize(W.plain_rows(sols, SOLUTION_VARIABLES), f"{out}/rows_table")
    W.write_csv_rows(rows, f"{out}/csv")
    W.write_json_rows(rows, f"{out}/json")
    return rows


# ------------------------------------------------- reference SQL (DuckDB)

_SOLUTIONS = """
  SELECT n.subject AS u, n.object AS n, e.object AS e
  FROM graph_triples n LEFT JOIN graph_triples e
    ON e.subject = n.subject AND e.predicate = '<http://people.example.net/ns#email>' AND e.object LIKE '"%'
  WHERE n.predicate = '<http://people.example.net/ns#name>' AND n.object LIKE '"%'
    AND (n.subject LIKE '<%>' OR n.subject LIKE '\\_:%' ESCAPE '\\')
"""

PLAIN_ROWS_SQL = f"""
WITH sol AS ({_SOLUTIONS})
SELECT CASE WHEN u LIKE '<%>' THEN substr(u, 2, length(u) - 2) ELSE u END AS u,
       regexp_extract(n, '(?s)^"(.*)"', 1) AS n,
       CASE WHEN e IS NOT NULL THEN regexp_extract(e, '(?s)^"(.*)"', 1) END AS e
FROM sol
"""

NQUADS_LINES_SQL = r"""
SELECT concat_ws(' ',
  CASE WHEN s LIKE '"%' THEN '"' || replace(replace(replace(replace(regexp_extract(s, '(?s)^"(.*)"', 1), '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"' || regexp_extract(s, '(?s)^".*"([^"]*)$', 1) ELSE s END,
  p,
  CASE WHEN o LIKE '"%' THEN '"' || replace(replace(replace(replace(regexp_extract(o, '(?s)^"(.*)"', 1), '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"' || regexp_extract(o, '(?s)^".*"([^"]*)$', 1) ELSE o END,
  CASE WHEN g IS NOT NULL THEN '<' || g || '>' END, '.') AS line
FROM fragment_pages
"""
