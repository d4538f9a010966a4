"""Cleaning, encoding and layout jobs over the delimited triple table.

Each job takes ``(spark, tables_dir)`` and reads ``graph_triples`` (and the
``namespaces`` dictionary where terms are encoded or expanded).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.functions.terms import short_label
from tripleframe.operators import cleaning as C
from tripleframe.operators import layouts as L
from tripleframe.plans.graph_queries import COUNTRY_3, GENRE_2, LOOKUP_REQUESTS
from tripleframe.sinks.rdf_text import write_csv_rows
from tripleframe.sinks.tables import record_load
from tripleframe.session import job_dir, materialize
from tripleframe.sources.sql import run_sql
from tripleframe.sources.tables import read_graph_triples, read_table
from tripleframe.vocab import RDF, dv, pn, rdfs



def _graph(spark, tables_dir):
    return read_graph_triples(spark, tables_dir)


def _ns(spark, tables_dir):
    return read_table(spark, tables_dir, "namespaces")


def _as_named(df: DataFrame) -> DataFrame:
    extra = [c for c in df.columns if c not in ("s", "p", "o")]
    return df.select(F.col("s").alias("subject"), F.col("p").alias("predicate"),
                     F.col("o").alias("object"), *extra)


def validate_triple_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each triple's terms; valid rows go to a clean table, invalid ones to quarantine."""
    out = job_dir(spark, "validated")
    validated = C.validate_triples(_graph(spark, tables_dir))
    checked = materialize(_as_named(validated), f"{out}/all")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def expand_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefixed names and datatypes expanded to full IRIs."""
    return _as_named(C.expand_prefixes(_graph(spark, tables_dir), _ns(spark, tables_dir)))


def normalize_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal objects split into text, language and datatype, in normal form."""
    return C.normalize_literals(_graph(spark, tables_dir))


def encode_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term as (namespace id, local name) by the longest known namespace."""
    return L.encode_namespaces(_graph(spark, tables_dir), _ns(spark, tables_dir))


def decode_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded layout decoded back into stored terms (decode of encode is the identity)."""
    ns = _ns(spark, tables_dir)
    encoded = L.encode_namespaces(_graph(spark, tables_dir), ns)
    return _as_named(L.decode_namespaces(encoded, ns))


def skolemize_blank_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank subjects and objects as IRIs under a per-source prefix."""
    return _as_named(C.skolemize(_graph(spark, tables_dir)))


def deskolemize_iris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skolem IRIs (from skolemizing the graph) turned back into blank labels."""
    return _as_named(C.deskolemize(C.skolemize(_graph(spark, tables_dir))))


def short_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short human label for each distinct object term."""
    objects = _graph(spark, tables_dir).select(F.col("o").alias("term")).where(F.col("term").isNotNull())
    return objects.distinct().select("term", short_label(F.col("term")).alias("label"))


def _request_namespaces(namespaces: DataFrame) -> list[tuple[int, str, str]]:
    return L.constant_namespaces([term for request in LOOKUP_REQUESTS.values() for term in request], namespaces)


def _encoded_requests(encoded: DataFrame, entries) -> DataFrame:
    ids = F.array_compact(F.array(*[
        F.when(L.encoded_condition(req, entries), F.lit(i)) for i, req in LOOKUP_REQUESTS.items()]))
    return encoded.select(F.explode(ids).alias("request"), *encoded.columns)


def find_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups on the encoded layout: constants encoded, filtered, results decoded."""
    ns = _ns(spark, tables_dir)
    entries = _request_namespaces(ns)
    encoded = L.encode_namespaces(_graph(spark, tables_dir), ns)
    hits = _encoded_requests(encoded, entries)
    decoded = L.decode_namespaces(hits, ns)
    return decoded.select(F.col("request").cast("int").alias("request"), "s", "p", "o")


def count_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup counts on the encoded layout, without decoding."""
    ns = _ns(spark, tables_dir)
    entries = _request_namespaces(ns)
    encoded = L.encode_namespaces(_graph(spark, tables_dir), ns)
    wide = encoded.agg(*[F.count_if(L.encoded_condition(r, entries)).alias(f"r{i}")
                         for i, r in LOOKUP_REQUESTS.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("request"), F.col(f"r{i}").cast("long").alias("total"))
        for i in LOOKUP_REQUESTS])))


def find_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups that each read only the sorted copy of their first bound slot."""
    ns = _ns(spark, tables_dir)
    entries = _request_namespaces(ns)
    out = job_dir(spark, "sorted_copies")
    encoded = materialize(L.encode_namespaces(_graph(spark, tables_dir), ns, keep=()), f"{out}/encoded")
    paths = L.write_sorted_copies(encoded, out)
    ns.write.mode("overwrite").parquet(f"{out}/namespaces")
    parts = []
    for i, req in LOOKUP_REQUESTS.items():
        copy = spark.read.parquet(paths[L.first_bound_slot(req)])
        hits = copy.where(L.encoded_condition(req, entries))
        parts.append(L.decode_namespaces(hits, ns).select(F.lit(i).cast("int").alias("request"), "s", "p", "o"))
    return reduce(lambda a, b: a.unionByName(b), parts)


# Predicates of the property table for star queries, with their column names.
PROPERTY_COLUMNS = {
    pn("name"): "name",
    pn("email"): "email",
    pn("age"): "age",
    dv("nationality"): "nationality",
    dv("livesIn"): "lives_in",
    dv("likes"): "likes",
    dv("follows"): "follows",
    f"<{RDF}type>": "type",
}
PRODUCT_COLUMNS = {rdfs("label"): "label", dv("hasGenre"): "has_genre"}
FLATTENED_COLUMNS = ("name", "nationality", "likes")


def _columns(*names: str) -> dict[str, str]:
    """The predicates behind some columns, so that a query gathers no others."""
    return {term: name for term, name in (PROPERTY_COLUMNS | PRODUCT_COLUMNS).items() if name in names}


def build_property_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide property table; written as Parquet, flattened as CSV, with its column map."""
    out = job_dir(spark, "property_table")
    table = materialize(L.property_table(_graph(spark, tables_dir), PROPERTY_COLUMNS), f"{out}/table")
    mapping = spark.createDataFrame(list(PROPERTY_COLUMNS.items()), "predicate string, column string")
    mapping.write.mode("overwrite").parquet(f"{out}/columns")
    flat = L.flatten_property_table(table, FLATTENED_COLUMNS)
    write_csv_rows(flat, f"{out}/flattened_csv")
    return table


def flatten_property_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects' name, nationality and likes combinations from the property table."""
    table = L.property_table(_graph(spark, tables_dir), PROPERTY_COLUMNS)
    return L.flatten_property_table(table, ["name", "nationality", "likes"])


def star_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and email of users of country 3, from the property table."""
    table = L.property_table(_graph(spark, tables_dir), _columns("name", "email", "nationality"))
    return L.star_match(table, {"nationality": COUNTRY_3}, {"name": "n", "email": "e"}, "u")


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of country 3 joined with the products of genre 2 that they like."""
    graph = _graph(spark, tables_dir)
    users = L.star_match(L.property_table(graph, _columns("name", "nationality", "likes")),
                         {"nationality": COUNTRY_3}, {"name": "n", "likes": "p"}, "u")
    products = L.star_match(L.property_table(graph, _columns("label", "has_genre")),
                            {"has_genre": GENRE_2}, {"label": "l"}, "p")
    return users.join(products, "p").select("u", "n", "p", "l").distinct()


def encoded_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star join on stored encoded terms: matched and joined as (id, local name), decoded last."""
    ns = _ns(spark, tables_dir)
    constants = [dv("nationality"), dv("hasGenre"), dv("likes"), pn("name"), rdfs("label"), COUNTRY_3, GENRE_2]
    entries = L.constant_namespaces(constants, ns)
    encoded = materialize(L.encode_namespaces(_graph(spark, tables_dir), ns, keep=()), job_dir(spark, "encoded"))

    def match(predicate: str, obj: str | None, **names: str) -> DataFrame:
        """Encoded terms of the rows with this predicate (and object), renamed by slot."""
        rows = encoded.where(L.encoded_condition((None, predicate, obj), entries) & F.col("o_ns").isNotNull())
        return rows.select(*[F.col(f"{slot}_{part}").alias(f"{name}_{part}")
                             for slot, name in names.items() for part in ("ns", "local")]).distinct()

    user, product = ["u_ns", "u_local"], ["p_ns", "p_local"]
    users = match(dv("nationality"), COUNTRY_3, s="u").join(match(pn("name"), None, s="u", o="n"), user)
    products = match(dv("hasGenre"), GENRE_2, s="p").join(match(rdfs("label"), None, s="p", o="l"), product)
    joined = match(dv("likes"), None, s="u", o="p").join(users, user).join(products, product)
    return L.decode_namespaces(joined, ns, slots=("u", "n", "p", "l"))


def load_delimited_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the delimited table as a Parquet triple table in predicate order; check its row count.

    Nothing is cleaned or validated: NULLs, empty strings and repeats stay.
    """
    out = job_dir(spark, "triple_table")
    source = _graph(spark, tables_dir)
    expected = source.count()
    written = L.write_by_predicate(source, f"{out}/triples")
    if written != expected:
        raise RuntimeError(f"wrote {written} triples, expected {expected}")
    record_load(spark, f"{out}/triples", written)
    return spark.read.parquet(f"{out}/triples").select("s", "p", "o", "source")


def sql_over_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's SQL over the registered triple table: triples per source and predicate."""
    return run_sql(spark, PREDICATE_USAGE_SQL, {"graph_triples": _graph(spark, tables_dir)})


PREDICATE_USAGE_SQL = """
SELECT source, p AS predicate, COUNT(*) AS triples
FROM graph_triples GROUP BY source, p
"""


# ------------------------------------------------- reference SQL (DuckDB)

STORED_TRIPLES_SQL = "SELECT subject, predicate, object, source FROM graph_triples"

DELIMITED_TRIPLES_SQL = "SELECT subject AS s, predicate AS p, object AS o, source FROM graph_triples"

SKOLEMIZED_SQL = """
SELECT CASE WHEN subject LIKE '\\_:%' ESCAPE '\\'
            THEN '<http://fragments.example.org/.well-known/genid/' || source || '/' || substr(subject, 3) || '>'
            ELSE subject END AS subject,
       predicate,
       CASE WHEN object LIKE '\\_:%' ESCAPE '\\'
            THEN '<http://fragments.example.org/.well-known/genid/' || source || '/' || substr(object, 3) || '>'
            ELSE object END AS object,
       source
FROM graph_triples
"""

DESKOLEMIZED_SQL = """
SELECT CASE WHEN subject LIKE '\\_:%' ESCAPE '\\'
            THEN '_:' || regexp_replace(source || '/' || substr(subject, 3), '[^A-Za-z0-9_]', '_', 'g')
            ELSE subject END AS subject,
       predicate,
       CASE WHEN object LIKE '\\_:%' ESCAPE '\\'
            THEN '_:' || regexp_replace(source || '/' || substr(object, 3), '[^A-Za-z0-9_]', '_', 'g')
            ELSE object END AS object,
       source
FROM graph_triples
"""

VALIDATED_SQL = """
SELECT subject, predicate, object, source,
  CASE WHEN subject IS NULL OR predicate IS NULL OR object IS NULL THEN 'null_term'
       WHEN NOT (regexp_full_match(subject, '<[^ <>"]+>') OR regexp_full_match(subject, '_:[A-Za-z0-9_.\\-]+'))
         THEN 'bad_subject'
       WHEN NOT regexp_full_match(predicate, '<[^ <>"]+>') THEN 'bad_predicate'
       WHEN NOT (regexp_full_match(object, '<[^ <>"]+>') OR regexp_full_match(object, '_:[A-Za-z0-9_.\\-]+')
                 OR regexp_full_match(object, '(?s)".*"(@[A-Za-z]+(-[A-Za-z0-9]+)*|\\^\\^<[^ <>"]+>)?'))
         THEN 'bad_object'
  END AS reason
FROM graph_triples
"""

SHORT_LABELS_SQL = """
SELECT term,
  CASE WHEN term LIKE '<%>' THEN
         CASE WHEN regexp_extract(substr(term, 2, length(term) - 2), '([^#/]*)$', 1) = ''
              THEN substr(term, 2, length(term) - 2)
              ELSE regexp_extract(substr(term, 2, length(term) - 2), '([^#/]*)$', 1) END
       WHEN regexp_matches(term, '(?s)^".*"') THEN regexp_extract(term, '(?s)^"(.*)"', 1)
       ELSE term END AS label
FROM (SELECT DISTINCT object AS term FROM graph_triples WHERE object IS NOT NULL)
"""

STAR_MATCH_SQL = """
SELECT DISTINCT n.subject AS u, n.object AS n, e.object AS e
FROM graph_triples n JOIN graph_triples e ON e.subject = n.subject
JOIN graph_triples k ON k.subject = n.subject
WHERE n.predicate = '<http://people.example.net/ns#name>' AND n.object IS NOT NULL
  AND e.predicate = '<http://people.example.net/ns#email>' AND e.object IS NOT NULL
  AND k.predicate = '<http://data.example.org/vocab#nationality>' AND k.object = '<http://data.example.org/country/3>'
"""

STAR_JOIN_SQL = """
SELECT DISTINCT n.subject AS u, n.object AS n, l.object AS p, lb.object AS l
FROM graph_triples n
JOIN graph_triples k ON k.subject = n.subject
JOIN graph_triples l ON l.subject = n.subject
JOIN graph_triples lb ON lb.subject = l.object
JOIN graph_triples g ON g.subject = l.object
WHERE n.predicate = '<http://people.example.net/ns#name>' AND n.object IS NOT NULL
  AND k.predicate = '<http://data.example.org/vocab#nationality>' AND k.object = '<http://data.example.org/country/3>'
  AND l.predicate = '<http://data.example.org/vocab#likes>' AND l.object IS NOT NULL
  AND lb.predicate = '<http://www.w3.org/2000/01/rdf-schema#label>' AND lb.object IS NOT NULL
  AND g.predicate = '<http://data.example.org/vocab#hasGenre>' AND g.object = '<http://data.example.org/genre/2>'
"""

FLATTENED_PROPERTIES_SQL = """
WITH subj AS (
  SELECT DISTINCT subject AS s FROM graph_triples WHERE object IS NOT NULL AND predicate IN (
    '<http://people.example.net/ns#name>', '<http://people.example.net/ns#email>',
    '<http://people.example.net/ns#age>', '<http://data.example.org/vocab#nationality>',
    '<http://data.example.org/vocab#livesIn>', '<http://data.example.org/vocab#likes>',
    '<http://data.example.org/vocab#follows>', '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')),
vals AS (SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM graph_triples WHERE object IS NOT NULL)
SELECT subj.s, n.o AS name, k.o AS nationality, l.o AS likes FROM subj
LEFT JOIN vals n ON n.s = subj.s AND n.p = '<http://people.example.net/ns#name>'
LEFT JOIN vals k ON k.s = subj.s AND k.p = '<http://data.example.org/vocab#nationality>'
LEFT JOIN vals l ON l.s = subj.s AND l.p = '<http://data.example.org/vocab#likes>'
"""

SQL_OVER_GRAPH_SQL = """
SELECT source, predicate, COUNT(*) AS triples FROM graph_triples GROUP BY source, predicate
"""

ENCODED_TRIPLES_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid, * FROM graph_triples),
slots AS (
  SELECT rid, 's' AS slot, subject AS term FROM t UNION ALL
  SELECT rid, 'p', predicate FROM t UNION ALL
  SELECT rid, 'o', object FROM t),
best AS (
  SELECT slots.rid, slots.slot, slots.term,
         arg_max(n.ns_id, length(n.namespace)) AS ns_id, max(length(n.namespace)) AS ns_len
  FROM slots LEFT JOIN namespaces n
    ON slots.term LIKE '<%>' AND starts_with(substr(slots.term, 2, length(slots.term) - 2), n.namespace)
  GROUP BY ALL),
enc AS (
  SELECT rid, slot,
         CASE WHEN term IS NULL THEN NULL ELSE coalesce(ns_id, 0) END AS ns,
         CASE WHEN term IS NULL THEN NULL WHEN ns_id IS NULL THEN term
              ELSE substr(term, ns_len + 2, length(term) - ns_len - 2) END AS local
  FROM best)
SELECT s.ns AS s_ns, s.local AS s_local, p.ns AS p_ns, p.local AS p_local, o.ns AS o_ns, o.local AS o_local, t.source
FROM t JOIN enc s ON s.rid = t.rid AND s.slot = 's' JOIN enc p ON p.rid = t.rid AND p.slot = 'p'
JOIN enc o ON o.rid = t.rid AND o.slot = 'o'
"""

EXPANDED_PREFIXES_SQL = """
WITH x AS (
  SELECT subject, predicate, object, source,
         CASE WHEN object LIKE '"%' AND regexp_matches(object, '(?s)^(".*")\\^\\^([^:<>"]*):([^"<>]*)$')
              THEN regexp_extract(object, '(?s)^(".*")\\^\\^([^:<>"]*):([^"<>]*)$', 2) END AS dt_prefix
  FROM graph_triples)
SELECT
  CASE WHEN ns_s.namespace IS NOT NULL THEN '<' || ns_s.namespace || substr(subject, strpos(subject, ':') + 1) || '>'
       ELSE subject END AS subject,
  CASE WHEN predicate = 'a' THEN '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
       WHEN ns_p.namespace IS NOT NULL THEN '<' || ns_p.namespace || substr(predicate, strpos(predicate, ':') + 1) || '>'
       ELSE predicate END AS predicate,
  CASE WHEN ns_o.namespace IS NOT NULL THEN '<' || ns_o.namespace || substr(object, strpos(object, ':') + 1) || '>'
       WHEN ns_d.namespace IS NOT NULL
         THEN regexp_extract(object, '(?s)^(".*")\\^\\^([^:<>"]*):([^"<>]*)$', 1) || '^^<' || ns_d.namespace
              || regexp_extract(object, '(?s)^(".*")\\^\\^([^:<>"]*):([^"<>]*)$', 3) || '>'
       ELSE object END AS object,
  source
FROM x
LEFT JOIN namespaces ns_s ON NOT (subject LIKE '<%' OR subject LIKE '"%' OR subject LIKE '\\_:%' ESCAPE '\\')
  AND strpos(subject, ':') > 0 AND ns_s.prefix = split_part(subject, ':', 1)
LEFT JOIN namespaces ns_p ON NOT (predicate LIKE '<%' OR predicate LIKE '"%' OR predicate LIKE '\\_:%' ESCAPE '\\')
  AND strpos(predicate, ':') > 0 AND ns_p.prefix = split_part(predicate, ':', 1)
LEFT JOIN namespaces ns_o ON NOT (object LIKE '<%' OR object LIKE '"%' OR object LIKE '\\_:%' ESCAPE '\\')
  AND strpos(object, ':') > 0 AND ns_o.prefix = split_part(object, ':', 1)
LEFT JOIN namespaces ns_d ON ns_d.prefix = x.dt_prefix
"""

NORMALIZED_LITERALS_SQL = """
WITH x AS (
  SELECT subject, predicate, object,
    object LIKE '"%' AND regexp_matches(object, '(?s)^"(.*)"(@([A-Za-z]+(-[A-Za-z0-9]+)*)|\\^\\^<([^<>"]*)>)?$') AS is_lit,
    regexp_extract(object, '(?s)^"(.*)"(@([A-Za-z]+(-[A-Za-z0-9]+)*)|\\^\\^<([^<>"]*)>)?$', 1) AS lex,
    lower(regexp_extract(object, '(?s)^"(.*)"(@([A-Za-z]+(-[A-Za-z0-9]+)*)|\\^\\^<([^<>"]*)>)?$', 3)) AS tag,
    regexp_extract(object, '(?s)^"(.*)"(@([A-Za-z]+(-[A-Za-z0-9]+)*)|\\^\\^<([^<>"]*)>)?$', 5) AS dt,
    CASE WHEN regexp_full_match(object, '[+-]?[0-9]+') THEN 'http://www.w3.org/2001/XMLSchema#integer'
         WHEN regexp_full_match(object, '[+-]?[0-9]*\\.[0-9]+') THEN 'http://www.w3.org/2001/XMLSchema#decimal'
         WHEN regexp_full_match(object, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+')
           THEN 'http://www.w3.org/2001/XMLSchema#double' END AS bare_dt
  FROM graph_triples)
SELECT subject, predicate,
  CASE WHEN is_lit AND tag <> '' THEN '"' || lex || '"@' || tag
       WHEN is_lit THEN object
       WHEN bare_dt IS NOT NULL THEN '"' || object || '"^^<' || bare_dt || '>'
       ELSE object END AS object,
  CASE WHEN is_lit THEN lex WHEN bare_dt IS NOT NULL THEN object END AS lex,
  CASE WHEN is_lit AND tag <> '' THEN tag END AS lang,
  CASE WHEN is_lit AND dt <> '' THEN dt WHEN NOT coalesce(is_lit, false) AND bare_dt IS NOT NULL THEN bare_dt END AS datatype
FROM x
"""
