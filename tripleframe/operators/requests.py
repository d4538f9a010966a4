"""Requests to a paged triple-pattern API: reading their URLs and answering a whole log at once.

A URL names a dataset and, as parameters, a subject, predicate, object and page. An
IRI may be written in several ways; they all become one stored term, so requests for
the same fragment can be grouped and joined.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframe.functions.terms import percent_encode
from tripleframe.operators.fragments import DEFAULT_PAGE_SIZE, unbracket
from tripleframe.operators.solutions import assign_positions

API_BASE = "http://fragments.example.org/"
SLOTS = {"s": "subject", "p": "predicate", "o": "object"}
SHORT_NAME = r"^([^:]*):([^/#:]*)\z"
LAST_PAGE_NUMBER = 2**63 - 1


def _parameter(url: Column, name: str) -> Column:
    """The decoded value of the first parameter of this name; NULL if it is absent or empty."""
    raw = F.regexp_extract(url, rf"^[^?]*\?(?:.*?&)?{name}=([^&]*)", 1)
    return F.when(raw != "", F.coalesce(F.try_url_decode(raw), raw))


def page_number(text: Column) -> Column:
    """A page parameter as a number: 1 unless it is all digits and above 1."""
    number = F.coalesce(text.try_cast("long"), F.lit(LAST_PAGE_NUMBER))
    return F.when(text.rlike(r"^[0-9]+\z"), F.greatest(number, F.lit(1))).otherwise(F.lit(1)).cast("long")


def read_requests(requests: DataFrame, namespaces: DataFrame, base: str = API_BASE) -> DataFrame:
    """Add ``dataset``, the terms ``s``, ``p``, ``o`` and the page number ``n`` that each ``url`` asks for.

    A term is NULL where the request matches everything: the parameter is missing,
    empty or a variable. Prefixed names are looked up by a join with the dictionary,
    which may be of any size. Works on streams too.
    """
    url = F.col("url")
    known = (namespaces.where("prefix is not null").groupBy("prefix")
             .agg(F.min("namespace").alias("__namespace")))
    out = (requests
           .withColumn("dataset", F.when(url.startswith(base), F.regexp_extract(
               url.substr(F.lit(len(base) + 1), F.length(url)), r"^([^?]*)", 1)))
           .withColumn("n", page_number(_parameter(url, "page"))))
    for slot, name in SLOTS.items():
        value = _parameter(url, name)
        out = out.withColumn(slot, F.when(~value.rlike(r"^[?_]"), value))
        value = F.col(slot)
        stored = value.rlike(r"(?s)^<.*>\z") | (value.startswith('"') if slot == "o" else F.lit(False))
        prefix = F.when(~stored & value.rlike(SHORT_NAME), F.regexp_extract(value, SHORT_NAME, 1))
        out = out.withColumn("__prefix", prefix).join(
            known.withColumnRenamed("prefix", "__prefix"), "__prefix", "left")
        namespace = F.col("__namespace")
        out = out.withColumn(slot, F.when(stored, value).when(namespace.isNotNull(), F.concat(
            F.lit("<"), namespace, F.regexp_extract(value, SHORT_NAME, 2), F.lit(">")))
            .otherwise(F.concat(F.lit("<"), value, F.lit(">")))).drop("__prefix", "__namespace")
    return out


def _fragment_matches(triples: DataFrame, asked: DataFrame) -> DataFrame:
    """``fragment, s, p, o`` for each triple of each fragment in ``asked``.

    A triple can belong to eight fragments of its source, one per choice of bound
    slots. It is offered to all of them in one pass and joined on equality.
    """
    shapes = []
    for bound in product((True, False), repeat=3):
        terms = [F.when(F.lit(b), F.col(c)) for b, c in zip(bound, SLOTS)]
        complete = [F.col(c).isNotNull() for b, c in zip(bound, SLOTS) if b]
        usable = F.lit(True)
        for condition in complete:
            usable = usable & condition
        key = F.struct(*[t.alias(f"k{c}") for t, c in zip(terms, SLOTS)])
        shapes.append(F.when(usable, key))
    offered = triples.select("source", "s", "p", "o", F.inline(F.array_compact(F.array(*shapes))))
    wanted = asked.select("fragment", "dataset", *[F.col(c).alias(f"w{c}") for c in SLOTS])
    same = F.col("source") == F.col("dataset")
    for c in SLOTS:
        same = same & F.col(f"k{c}").eqNullSafe(F.col(f"w{c}"))
    return offered.join(wanted, same).select("fragment", "s", "p", "o")


def with_fragment(requests: DataFrame) -> DataFrame:
    """Add ``fragment``, a short name for what a request asks for apart from the page."""
    return requests.withColumn("fragment", F.sha2(F.to_json(F.struct("dataset", *SLOTS)), 256))


def answer_requests(requests: DataFrame, triples: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The matches on each request's page with their positions, and the total over all pages.

    ``requests`` has the columns of :func:`read_requests`. Each fragment is searched and
    ordered once, however often it is asked for. A request for an empty page gives one
    row with the total only.
    """
    requests = with_fragment(requests).select("request_id", "fragment", "dataset", *SLOTS, "n")
    asked = requests.select("fragment", "dataset", *SLOTS).distinct()
    keys = [F.col(c).asc_nulls_first() for c in SLOTS]
    ranked = assign_positions(_fragment_matches(triples, asked), keys, group_cols=["fragment"])
    totals = ranked.groupBy("fragment").agg(F.count(F.lit(1)).alias("total"))
    paged = ranked.withColumn("n", F.ceil(F.col("pos") / F.lit(page_size)).cast("long"))
    return (requests.drop(*SLOTS).join(totals, "fragment", "left").join(paged, ["fragment", "n"], "left")
            .select("request_id", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.col("pos").cast("long").alias("pos"), *SLOTS))


def request_links(requests: DataFrame, totals: DataFrame, page_size: int = DEFAULT_PAGE_SIZE,
                  base: str = API_BASE) -> DataFrame:
    """The URLs of each request's first, previous and next page.

    ``totals`` gives the number of matches as ``request_id, total``.
    """
    pages = F.ceil(F.col("total") / F.lit(page_size))

    def url(n: Column) -> Column:
        given = [F.concat(F.lit(f"{name}="), percent_encode(unbracket(F.col(c)))) for c, name in SLOTS.items()]
        return F.concat(F.lit(base), F.col("dataset"), F.lit("?"),
                        F.concat_ws("&", *given, F.concat(F.lit("page="), n.cast("string"))))

    n = F.col("n")
    return requests.join(totals, "request_id").select(
        "request_id", url(F.lit(1)).alias("first"), F.when(n > 1, url(n - 1)).alias("previous"),
        F.when(n < pages, url(n + 1)).alias("next"))
