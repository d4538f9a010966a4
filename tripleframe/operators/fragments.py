"""Paged triple-pattern fragments: publishing them and harvesting fetched pages.

A fragment is every triple matching one pattern; it is served in pages of a
fixed size, ordered by subject, predicate, object, with a count and paging
links (Hydra and VoID metadata). Publishing works on whole tables of pages at
once, and harvesting turns a table of fetched pages back into data triples and
per-page counts and controls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframe.functions.escaping import turtle_form
from tripleframe.functions.terms import XSD_INTEGER, lexical, percent_decode, percent_encode
from tripleframe.operators.cleaning import expand_prefixes, validate_triples
from tripleframe.operators.patterns import pattern_condition
from tripleframe.operators.solutions import assign_positions, slice_rows
from tripleframe.session import task_count
from tripleframe.vocab import HYDRA, RDF, VOID, hydra, rdf, void

DEFAULT_PAGE_SIZE = 100
FRAGMENT_BASE = "http://fragments.example.org/graph"
PAGES_PER_BLOCK = 10_000

# Prefix lines written at the top of every published Turtle document.
TURTLE_PREFIXES = (
    f"@prefix rdf: <{RDF}> .\n"
    f"@prefix hydra: <{HYDRA}> .\n"
    f"@prefix void: <{VOID}> .\n"
    f"@prefix xsd: <http://www.w3.org/2001/XMLSchema#> .\n"
)


def unbracket(term: Column) -> Column:
    """A term's text as used in a request: an IRI without its angle brackets."""
    return F.regexp_replace(term, r"(?s)^<(.*)>$", "$1")


def fragment_url(base: str, params: Sequence[tuple[str, Column]], page: Column | None) -> Column:
    """``base?name=enc(value)&...&page=n``."""
    pieces: list[Column] = []
    for i, (name, value) in enumerate(params):
        pieces += [F.lit(("?" if i == 0 else "&") + name + "="), percent_encode(unbracket(value))]
    if page is not None:
        pieces += [F.lit("&page=" if params else "?page="), page.cast("string")]
    return F.concat(F.lit(base), *pieces)


def page_url(fragment: Column, page: Column) -> Column:
    """The URL of a page, given that of its fragment."""
    return F.concat(fragment, F.lit("&page="), page.cast("string"))


def page_of(triples: DataFrame, pattern: tuple, page: int, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Page ``page`` (1-based) of a pattern's matches in s, p, o order, with positions.

    A top-k: no task holds more than ``page * page_size`` rows.
    """
    matches = triples.where(pattern_condition(pattern)).select("s", "p", "o")
    keys = [F.col("s").asc_nulls_first(), F.col("p").asc_nulls_first(), F.col("o").asc_nulls_first()]
    return slice_rows(matches, keys, offset=(page - 1) * page_size, limit=page_size).select("pos", "s", "p", "o")


def fragment_pages(triples: DataFrame, page_size: int = DEFAULT_PAGE_SIZE,
                   base: str = FRAGMENT_BASE) -> DataFrame:
    """Every triple with its page number and page URL, fragments keyed by predicate.

    Positions come from a range-partitioned sort, so a predicate holding a
    large share of the graph (such as rdf:type) is split over many tasks.
    """
    keys = [F.col("s").asc_nulls_first(), F.col("o").asc_nulls_first()]
    fragment = fragment_url(base, [("predicate", F.col("p"))], None)
    ranked = assign_positions(triples.select("s", "p", "o"), keys, group_cols=["p"], per_group={"fragment": fragment})
    page = F.ceil(F.col("pos") / F.lit(page_size)).cast("long")
    return ranked.select(
        F.col("s").alias("subject"), F.col("p").alias("predicate"), F.col("o").alias("object"),
        page.alias("page"), page_url(F.col("fragment"), page).alias("page_url"))


def fragment_metadata(triples: DataFrame, page_size: int = DEFAULT_PAGE_SIZE,
                      base: str = FRAGMENT_BASE, totals: DataFrame | None = None) -> DataFrame:
    """One row per page of each predicate fragment: count, page size and links.

    The count is an aggregate per predicate (partial counts before the
    shuffle), and pages are generated from it, so no triple moves. A frequent
    predicate's pages are made in blocks, dealt to many tasks. If the counts are
    known already, pass them as ``totals`` (``p, total``), and no triple is read.
    """
    if totals is None:
        totals = triples.groupBy("p").agg(F.count(F.lit(1)).alias("total"))
    n_pages = F.ceil(F.col("total") / F.lit(page_size)).cast("long")
    fragment = fragment_url(base, [("predicate", F.col("p"))], None).alias("fragment")
    blocks = totals.select("p", "total", fragment, F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((n_pages - 1) / PAGES_PER_BLOCK).cast("long"))).alias("block"))
    first = F.col("block") * PAGES_PER_BLOCK
    pages = blocks.repartition("p", "block").select("p", "total", "fragment", F.explode(F.sequence(
        first + 1, F.least(first + PAGES_PER_BLOCK, n_pages))).alias("page"))
    n = F.col("page")

    def url(k: Column) -> Column:
        return page_url(F.col("fragment"), k)

    return pages.select(
        F.col("p").alias("predicate"), n.alias("page"), url(n).alias("url"), F.col("total"),
        F.lit(page_size).cast("int").alias("page_size"), url(F.lit(1)).alias("first"),
        F.when(n > 1, url(n - 1)).alias("previous"),
        F.when(n < n_pages, url(n + 1)).alias("next"))


def _typed_int(value: Column) -> Column:
    return F.concat(F.lit('"'), value.cast("string"), F.lit(f'"^^<{XSD_INTEGER}>'))


def page_triples(meta: DataFrame) -> DataFrame:
    """Counts and paging links of each page row (``url, total, page_size, first, previous,
    next``) as triples; ``page_url`` says which page each triple belongs to."""
    page = F.concat(F.lit("<"), F.col("url"), F.lit(">"))

    def link(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.concat(F.lit("<"), F.col(c), F.lit(">")))

    rows = [
        (void("triples"), _typed_int(F.col("total"))),
        (hydra("totalItems"), _typed_int(F.col("total"))),
        (hydra("itemsPerPage"), _typed_int(F.col("page_size"))),
        *[(hydra(name), link(name)) for name in ("first", "previous", "next")],
    ]
    entries = [F.struct(page.alias("s"), F.lit(p).alias("p"), o.alias("o")) for p, o in rows]
    return (meta.select(F.col("url").alias("page_url"), F.inline(F.array(*entries)))
            .where(F.col("o").isNotNull()))


def metadata_triples(meta: DataFrame, dataset: str, template: str) -> DataFrame:
    """All Hydra and VoID triples of each page row: :func:`page_triples` and the search form."""
    rows = [(f"<{dataset}>", hydra("search"), "_:triplePattern"),
            ("_:triplePattern", hydra("template"), f'"{template}"')]
    for slot in ("subject", "predicate", "object"):
        rows += [("_:triplePattern", hydra("mapping"), f"_:{slot}"),
                 (f"_:{slot}", hydra("variable"), f'"{slot}"'),
                 (f"_:{slot}", hydra("property"), rdf(slot))]
    entries = [F.struct(F.lit(s).alias("s"), F.lit(p).alias("p"), F.lit(o).alias("o")) for s, p, o in rows]
    form = meta.select(F.col("url").alias("page_url"), F.inline(F.array(*entries)))
    return page_triples(meta).unionByName(form)


def search_template(base: str = FRAGMENT_BASE) -> str:
    return base + "{?subject,predicate,object}"


def search_form(base: str = FRAGMENT_BASE) -> str:
    """The search form as a Turtle statement. Its blank nodes have no labels, so they
    cannot coincide with any in the data."""
    mappings = " , ".join(f'[ hydra:variable "{slot}" ; hydra:property rdf:{slot} ]'
                          for slot in ("subject", "predicate", "object"))
    return (f'<{base}#dataset> hydra:search [ hydra:template "{search_template(base)}" ; '
            f"hydra:mapping {mappings} ] .\n")


def dataset_description(url: Column, base: str = FRAGMENT_BASE) -> Column:
    """What a page says of the dataset that it belongs to, as a Turtle statement."""
    return F.concat(F.lit(f"<{base}#dataset> a void:Dataset , hydra:Collection ; void:subset <"), url,
                    F.lit(f'> ; void:uriLookupEndpoint "{search_template(base)}" .\n'))


def page_path(url: Column) -> Column:
    """Where a page is stored within the site. It depends on the URL alone."""
    name = F.sha2(url, 256)
    return F.concat(name.substr(1, 3), F.lit("/"), name, F.lit(".ttl"))


def turtle_line(s: Column, p: Column, o: Column) -> Column:
    return F.concat_ws(" ", turtle_form(s), turtle_form(p), turtle_form(o), F.lit("."))


def checked_pages(triples: DataFrame, namespaces: DataFrame, page_size: int = DEFAULT_PAGE_SIZE,
                  base: str = FRAGMENT_BASE) -> DataFrame:
    """The triples of every page with full IRIs, and the ``reason`` why one cannot be published."""
    return check_pages(fragment_pages(triples, page_size, base), namespaces)


def check_pages(pages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """:func:`checked_pages` of rows that already have their pages."""
    terms = pages.select(
        "page_url", F.col("subject").alias("s"), F.col("predicate").alias("p"), F.col("object").alias("o"))
    return validate_triples(expand_prefixes(terms, namespaces))


def publish_pages(checked: DataFrame, meta: DataFrame, base: str = FRAGMENT_BASE,
                  describe_dataset: bool = False) -> DataFrame:
    """One Turtle document per page: prefixes, valid triples once each, metadata, search form.

    ``checked`` comes from :func:`checked_pages`, ``meta`` from :func:`fragment_metadata`.
    ``triples`` is the number of distinct triples on the page. Each document is put
    together from at most a page of lines plus a fixed number, so groups are bounded.
    The triples are dealt out by page once; finding the distinct ones and joining the
    metadata then happens where they are.
    """
    line = turtle_line(F.col("s"), F.col("p"), F.col("o")).alias("line")
    data = checked.where(F.col("reason").isNull()).select("page_url", "s", "p", "o")
    n = task_count(checked)
    stated = (data.repartition(n, "page_url").distinct().select("page_url", line)
              .groupBy("page_url").agg(F.collect_list("line").alias("stated")))
    links = (page_triples(meta).select("page_url", line).repartition(n, "page_url")
             .groupBy("page_url").agg(F.collect_list("line").alias("links")))
    url, none = F.col("page_url"), F.array().cast("array<string>")
    described = dataset_description(url, base) if describe_dataset else F.lit("")
    lines = F.array_join(F.sort_array(F.concat("links", F.coalesce("stated", none))), "\n")
    return links.join(stated, "page_url", "left").select(
        url.alias("url"), page_path(url).alias("path"), F.size(F.coalesce("stated", none)).cast("long").alias("triples"),
        F.concat(F.lit(TURTLE_PREFIXES), lines, F.lit("\n"), F.lit(search_form(base)), described).alias("body"))


def serve_fragment(triples: DataFrame, subject: str | None, predicate: str | None,
                   obj: str | None, page: int, page_size: int = DEFAULT_PAGE_SIZE,
                   base: str = FRAGMENT_BASE) -> DataFrame:
    """One fragment page: the data rows plus count, paging links and the search form.

    The total is an exact count over the whole fragment; the data is a top-k.
    """
    pattern = (subject, predicate, obj)
    matches = triples.where(pattern_condition(pattern))
    data = page_of(triples, pattern, page, page_size).select(
        F.lit("data").alias("kind"), "s", "p", "o")
    params = [(name, F.lit(v)) for name, v in
              (("subject", subject), ("predicate", predicate), ("object", obj)) if v is not None]
    n_pages = F.ceil(F.col("total") / F.lit(page_size))

    def url(k: Column) -> Column:
        return fragment_url(base, params, k)

    meta = matches.agg(F.count(F.lit(1)).alias("total")).select(
        url(F.lit(page)).alias("url"), "total", F.lit(page_size).alias("page_size"),
        url(F.lit(1)).alias("first"),
        (url(F.lit(page - 1)) if page > 1 else F.lit(None).cast("string")).alias("previous"),
        F.when(F.lit(page) < n_pages, url(F.lit(page + 1))).alias("next"))
    meta_rows = metadata_triples(meta, base + "#dataset", search_template(base)).select(
        F.lit("meta").alias("kind"), "s", "p", "o")
    return data.unionByName(meta_rows)


# ------------------------------------------------------------- harvesting

def _page_subject_matches(s: Column, page_url: Column) -> Column:
    inner = F.regexp_extract(s, r"(?s)^<(.*)>$", 1)
    return s.startswith("<") & s.endswith(">") & (percent_decode(inner) == percent_decode(page_url))


def split_metadata(pages: DataFrame) -> DataFrame:
    """Flag each harvested row as metadata (named graph, page subject or Hydra predicate) or data."""
    is_meta = (F.col("g").isNotNull()
               | F.coalesce(_page_subject_matches(F.col("s"), F.col("page_url")), F.lit(False))
               | F.col("p").startswith(f"<{HYDRA}"))
    return pages.withColumn("is_metadata", F.coalesce(is_meta, F.lit(False)))


COUNT_PREDICATES = (void("triples"), hydra("totalItems"))


def extract_counts(pages: DataFrame) -> DataFrame:
    """Each page's total: the largest first integer of its page-subject count triples."""
    is_count = F.col("p").isin(*COUNT_PREDICATES) & _page_subject_matches(F.col("s"), F.col("page_url"))
    digits = F.regexp_extract(F.coalesce(lexical(F.col("o")), F.lit("")), r"[0-9]+", 0)
    number = F.when(is_count & (digits != ""), digits.try_cast("long"))
    return pages.groupBy("page_url").agg(F.max(number).alias("total"))


def extract_controls(pages: DataFrame) -> DataFrame:
    """One row per page: paging links, search template, the three variable names and total."""
    link_preds = {"first": "first", "next": "next", "previous": "previous", "last": "lastPage"}
    iri_text = F.regexp_extract(F.col("o"), r"(?s)^<(.*)>$", 1)
    links = pages.groupBy("page_url").agg(*[
        F.min(F.when((F.col("p") == hydra(pred)) & F.col("o").startswith("<"), iri_text)).alias(name)
        for name, pred in link_preds.items()])
    hyd = pages.where(F.col("p").startswith(f"<{HYDRA}")).select("page_url", "s", "p", "o")
    hyd = hyd.distinct()
    forms = hyd.where(F.col("p") == hydra("search")).select("page_url", F.col("o").alias("form"))
    templates = (hyd.where(F.col("p") == hydra("template"))
                 .select("page_url", F.col("s").alias("form"), lexical(F.col("o")).alias("template")))
    mappings = (hyd.where(F.col("p") == hydra("mapping"))
                .select("page_url", F.col("s").alias("form"), F.col("o").alias("m")))
    props = (hyd.where(F.col("p") == hydra("property"))
             .select("page_url", F.col("s").alias("m"), F.col("o").alias("prop")))
    variables = (hyd.where(F.col("p") == hydra("variable"))
                 .select("page_url", F.col("s").alias("m"), lexical(F.col("o")).alias("var")))
    form_template = (forms.join(templates, ["page_url", "form"])
                     .groupBy("page_url").agg(F.min("template").alias("template")))
    var_rows = (forms.join(mappings, ["page_url", "form"]).join(props, ["page_url", "m"])
                .join(variables, ["page_url", "m"]))
    var_cols = var_rows.groupBy("page_url").agg(*[
        F.min(F.when(F.col("prop") == rdf(slot), F.col("var"))).alias(f"{slot}_var")
        for slot in ("subject", "predicate", "object")])
    counts = extract_counts(pages)
    return (links.join(form_template, "page_url", "left").join(var_cols, "page_url", "left")
            .join(counts, "page_url", "left")
            .select("page_url", "first", "next", "previous", "last", "template",
                    "subject_var", "predicate_var", "object_var", "total"))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Only the rows of each page's latest fetch.

    The latest time per page is an aggregate (combined before the shuffle), and
    the rows are kept by a join on (page_url, fetched_at), so a page fetched
    very often never lands in one window partition.
    """
    latest = pages.groupBy("page_url").agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(latest, ["page_url", "fetched_at"], "left_semi")


def harvest_data(pages: DataFrame) -> DataFrame:
    """Distinct data triples per page, from each page's latest fetch."""
    flagged = split_metadata(latest_fetches(pages))
    return flagged.where(~F.col("is_metadata")).select("page_url", "s", "p", "o").distinct()


def harvest_coverage(pages: DataFrame) -> DataFrame:
    """What has been fetched of each fragment, its total, and the page to fetch next.

    A fragment is a page URL without its page number. ``next_url`` is the smallest link
    to a next page that has not been fetched; it is NULL if nothing is left to fetch.
    """
    fragment = F.regexp_replace("page_url", r"[?&]page=[^&]*\z", "").alias("fragment")
    latest = latest_fetches(pages)
    link = F.when((F.col("p") == hydra("next")) & F.col("o").startswith("<"), F.regexp_extract("o", r"(?s)^<(.*)>\z", 1))
    links = latest.groupBy("page_url").agg(F.min(link).alias("next_url"))
    fetched = pages.select(F.col("page_url").alias("next_url")).distinct()
    known = links.join(fetched.withColumn("known", F.lit(True)), "next_url", "left").select(
        "page_url", F.when(F.col("known").isNull(), F.col("next_url")).alias("next_url"))
    per_page = known.join(extract_counts(latest), "page_url")
    reached = per_page.groupBy(fragment).agg(
        F.count(F.lit(1)).alias("pages"), F.max("total").alias("total"), F.min("next_url").alias("next_url"))
    data = split_metadata(latest).where(~F.col("is_metadata")).select(fragment, "s", "p", "o").distinct()
    triples = data.groupBy("fragment").agg(F.count(F.lit(1)).alias("triples"))
    return reached.join(triples, "fragment", "left").select(
        "fragment", "pages", F.coalesce("triples", F.lit(0)).cast("long").alias("triples"), "total", "next_url")
