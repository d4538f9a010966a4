"""Checking, expanding and normalising the terms of a triple table.

All of it is row-local Column logic. A small namespace dictionary is collected
once and becomes a literal map or a ``when`` chain inside generated code; a large
one stays a table and is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframe.functions.term_syntax import BLANK, IRI, LANG
from tripleframe.functions.terms import (RDF_TYPE, XSD_DECIMAL, XSD_DOUBLE, XSD_INTEGER,
                                         is_blank, is_iri, is_literal)

# A dictionary larger than this is joined as a table, not turned into an expression.
MAX_DICTIONARY_ENTRIES = 500

# (ns_id, prefix, namespace) rows, or the table that holds them.
Namespaces = Sequence[tuple[int, str, str]] | DataFrame

IRI_TERM = rf"^{IRI}\z"
BLANK_TERM = rf"^{BLANK}\z"
LITERAL_TERM = rf'(?s)^".*"({LANG}|\^\^{IRI})?\z'

SKOLEM_MARKER = "/.well-known/genid/"
SKOLEM_BASE = "http://fragments.example.org" + SKOLEM_MARKER


def known_namespaces(namespaces: DataFrame) -> Namespaces:
    """The dictionary as (ns_id, prefix, namespace) rows if it is small, else the table itself.

    At most ``MAX_DICTIONARY_ENTRIES + 1`` rows are ever brought to the driver.
    """
    rows = namespaces.select("ns_id", "prefix", "namespace").limit(MAX_DICTIONARY_ENTRIES + 1).collect()
    if len(rows) > MAX_DICTIONARY_ENTRIES:
        return namespaces
    return [(int(r.ns_id), r.prefix, r.namespace) for r in rows]


def header_namespaces(namespaces: DataFrame) -> list[tuple[int, str, str]]:
    """The rows that a document's header can declare: none if the dictionary is large.

    Documents then spell their IRIs out.
    """
    known = known_namespaces(namespaces)
    return [] if isinstance(known, DataFrame) else list(known)


def with_prefixes(rows: DataFrame, used: Sequence[Column], namespaces: Namespaces) -> tuple[DataFrame, Column]:
    """``rows`` and a map column from prefix to namespace that knows at least the prefixes ``used``.

    A large dictionary is joined once per entry of ``used``; the map is then a new
    column ``__prefixes`` of the rows.
    """
    if not isinstance(namespaces, DataFrame):
        pairs = [F.lit(text) for _, prefix, namespace in namespaces for text in (prefix, namespace)]
        return rows, F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    known = namespaces.where("prefix is not null").groupBy("prefix").agg(F.min("namespace").alias("namespace"))
    found = []
    for i, prefix in enumerate(used):
        key, value = f"__prefix{i}", f"__namespace{i}"
        rows = rows.withColumn(key, prefix).join(
            known.select(F.col("prefix").alias(key), F.col("namespace").alias(value)), key, "left")
        found += [key, value]
    pairs = F.array(*(F.struct(F.col(k).alias("k"), F.col(v).alias("v")) for k, v in zip(found[::2], found[1::2])))
    mapping = F.map_from_entries(F.array_distinct(F.filter(pairs, lambda e: e.v.isNotNull())))
    return rows.withColumn("__prefixes", mapping).drop(*found), F.col("__prefixes")


# ---------------------------------------------------------------- validation

def term_reason(s: Column, p: Column, o: Column) -> Column:
    """The first failing check of a triple, or NULL when it is valid."""
    valid_node = s.rlike(IRI_TERM) | s.rlike(BLANK_TERM)
    valid_obj = o.rlike(IRI_TERM) | o.rlike(BLANK_TERM) | o.rlike(LITERAL_TERM)
    return (F.when(s.isNull() | p.isNull() | o.isNull(), F.lit("null_term"))
             .when(~valid_node, F.lit("bad_subject"))
             .when(~p.rlike(IRI_TERM), F.lit("bad_predicate"))
             .when(~valid_obj, F.lit("bad_object")))


def validate_triples(triples: DataFrame) -> DataFrame:
    """Add a ``reason`` column: NULL for a valid triple, else why it is rejected."""
    return triples.withColumn("reason", term_reason(F.col("s"), F.col("p"), F.col("o")))


# ---------------------------------------------------------------- prefixes

def expand_term(term: Column, prefixes: Column) -> Column:
    """``prefix:local`` to ``<namespace local>`` when the prefix is known; else unchanged."""
    prefix = F.regexp_extract(term, r"(?s)^([^:]*):", 1)
    local = F.regexp_extract(term, r"(?s)^[^:]*:(.*)$", 1)
    ns = F.try_element_at(prefixes, prefix)
    candidate = (~term.startswith("<") & ~term.startswith('"') & ~term.startswith("_:")
                 & term.contains(":"))
    return F.when(candidate & ns.isNotNull(), F.concat(F.lit("<"), ns, local, F.lit(">"))).otherwise(term)


def expand_datatype(term: Column, prefixes: Column) -> Column:
    """A literal ending in ``^^prefix:local`` gets ``^^<namespace local>``."""
    pat = r'(?s)^(".*")\^\^([^:<>"]*):([^"<>]*)$'
    head = F.regexp_extract(term, pat, 1)
    ns = F.try_element_at(prefixes, F.regexp_extract(term, pat, 2))
    local = F.regexp_extract(term, pat, 3)
    return F.when(is_literal(term) & term.rlike(pat) & ns.isNotNull(),
                  F.concat(head, F.lit("^^<"), ns, local, F.lit(">"))).otherwise(term)


def expand_prefixes(triples: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Expand prefixed names in s, p, o and in literal datatypes; ``a`` becomes rdf:type."""
    name, datatype = r"(?s)^([^:]*):", r'(?s)^".*"\^\^([^:<>"]*):[^"<>]*$'
    p, o = F.col("p"), F.col("o")
    used = [F.regexp_extract("s", name, 1), F.regexp_extract("p", name, 1),
            F.when(is_literal(o), F.regexp_extract(o, datatype, 1)).otherwise(F.regexp_extract(o, name, 1))]
    rows, prefixes = with_prefixes(triples, used, known_namespaces(namespaces))
    return rows.withColumns({
        "s": expand_term(F.col("s"), prefixes),
        "p": F.when(p == "a", F.lit(RDF_TYPE)).otherwise(expand_term(p, prefixes)),
        "o": expand_datatype(expand_term(o, prefixes), prefixes),
    }).select(*triples.columns)


# ---------------------------------------------------------------- literals

STRICT_LITERAL = r'(?s)^"(.*)"(@([A-Za-z]+(-[A-Za-z0-9]+)*)|\^\^<([^<>"]*)>)?\z'
BARE_INTEGER = r"^[+-]?[0-9]+\z"
BARE_DECIMAL = r"^[+-]?[0-9]*\.[0-9]+\z"
BARE_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+\z"


def normalize_literal_columns(o: Column) -> dict[str, Column]:
    """Normal form of an object plus its lexical text, language and datatype."""
    is_lit = o.startswith('"') & o.rlike(STRICT_LITERAL)
    lex = F.regexp_extract(o, STRICT_LITERAL, 1)
    tag = F.lower(F.regexp_extract(o, STRICT_LITERAL, 3))
    dt = F.regexp_extract(o, STRICT_LITERAL, 5)
    bare_dt = (F.when(o.rlike(BARE_INTEGER), F.lit(XSD_INTEGER))
                .when(o.rlike(BARE_DECIMAL), F.lit(XSD_DECIMAL))
                .when(o.rlike(BARE_DOUBLE), F.lit(XSD_DOUBLE)))
    lit_obj = (F.when(tag != "", F.concat(F.lit('"'), lex, F.lit('"@'), tag))
                .otherwise(o))
    return {
        "object": F.when(is_lit, lit_obj)
                   .when(bare_dt.isNotNull(), F.concat(F.lit('"'), o, F.lit('"^^<'), bare_dt, F.lit(">")))
                   .otherwise(o),
        "lex": F.when(is_lit, lex).when(bare_dt.isNotNull(), o),
        "lang": F.when(is_lit & (tag != ""), tag),
        "datatype": F.when(is_lit & (dt != ""), dt).when(bare_dt.isNotNull(), bare_dt),
    }


def normalize_literals(triples: DataFrame) -> DataFrame:
    """Split literal objects into text, language and datatype; lower-case tags; type bare numbers."""
    cols = normalize_literal_columns(F.col("o"))
    return triples.select(F.col("s").alias("subject"), F.col("p").alias("predicate"),
                          cols["object"].alias("object"), cols["lex"].alias("lex"),
                          cols["lang"].alias("lang"), cols["datatype"].alias("datatype"))


# ---------------------------------------------------------------- blank nodes

def skolem_iri(term: Column, dataset: Column, base: str = SKOLEM_BASE) -> Column:
    return F.when(is_blank(term), F.concat(F.lit("<" + base), dataset, F.lit("/"),
                                           term.substr(F.lit(3), F.length(term)), F.lit(">"))
                  ).otherwise(term)


def skolemize(triples: DataFrame, dataset_col: str = "source", base: str = SKOLEM_BASE) -> DataFrame:
    """Blank subjects and objects become IRIs under a per-dataset prefix."""
    ds = F.col(dataset_col)
    return triples.withColumns({"s": skolem_iri(F.col("s"), ds, base), "o": skolem_iri(F.col("o"), ds, base)})


def deskolem_term(term: Column) -> Column:
    """A ``<...{marker}ID>`` IRI becomes ``_:ID`` with non-word characters as ``_``."""
    tail = F.regexp_extract(term, r"(?s)" + SKOLEM_MARKER.replace(".", r"\.") + r"(.*)>$", 1)
    return F.when(is_iri(term) & term.contains(SKOLEM_MARKER),
                  F.concat(F.lit("_:"), F.regexp_replace(tail, r"[^A-Za-z0-9_]", "_"))).otherwise(term)


def deskolemize(triples: DataFrame) -> DataFrame:
    return triples.withColumns({"s": deskolem_term(F.col("s")), "o": deskolem_term(F.col("o"))})
