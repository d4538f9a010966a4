"""Alternative physical layouts of a triple table.

* **Encoded**: each term becomes ``(ns_id, local)``; id 0 keeps the whole term.
  The longest matching namespace wins, so decode(encode(x)) = x.
* **Sorted copies**: three copies range-partitioned and sorted on the
  subject, predicate and object key, so a lookup on the first bound slot
  reads only the row groups whose min/max statistics can hold it.
* **Property table**: one row per subject, one array column per predicate,
  which answers a subject star with no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripleframe.operators.cleaning import known_namespaces
from tripleframe.session import task_count

SLOTS = ("s", "p", "o")


# ---------------------------------------------------------------- encoding

def _by_length(entries):
    return sorted(entries, key=lambda e: len(e[2]), reverse=True)


def namespace_id(term: Column, entries: Sequence[tuple[int, str, str]]) -> Column:
    """Id of the longest namespace that an IRI term ``<X>`` starts with, else 0 (NULL for NULL).

    One CASE WHEN over the namespaces, longest first, testing the stored term
    against ``<`` + namespace; it compiles into the generated code of the scan.
    """
    is_iri = term.startswith("<") & term.endswith(">")
    chain = None
    for i, _prefix, namespace in _by_length(entries):
        cond = term.startswith("<" + namespace)
        chain = F.when(cond, F.lit(i)) if chain is None else chain.when(cond, F.lit(i))
    ns_id = F.lit(0) if chain is None else chain.otherwise(F.lit(0))
    return F.when(term.isNotNull(), F.when(is_iri, ns_id).otherwise(F.lit(0)).cast("int"))


def local_name(term: Column, ns_id: Column, entries: Sequence[tuple[int, str, str]]) -> Column:
    """The rest of the term after its namespace (whole term for id 0)."""
    lengths = F.create_map(*[x for i, _, ns in entries for x in (F.lit(i), F.lit(len(ns)))]) \
        if entries else F.create_map().cast("map<int,int>")
    n = F.try_element_at(lengths, ns_id)
    inner_len = F.length(term) - n - 2
    return F.when(ns_id > 0, term.substr(n + 2, inner_len)).otherwise(term)


def encode_constant(term: str | None, entries: Sequence[tuple[int, str, str]]) -> tuple[int, str] | None:
    """The same encoding for a Python constant (used to encode lookup requests)."""
    if term is None:
        return None
    if term.startswith("<") and term.endswith(">") and len(term) >= 2:
        inner = term[1:-1]
        for i, _prefix, namespace in _by_length(entries):
            if inner.startswith(namespace):
                return i, inner[len(namespace):]
    return 0, term


def encode_namespaces(triples: DataFrame, namespaces: DataFrame,
                      slots: Sequence[str] = SLOTS, keep: Sequence[str] = ("source",)) -> DataFrame:
    """Encode every slot against the namespace dictionary.

    Ids are computed in one projection and local names from them in the next,
    so each CASE WHEN chain is evaluated once per term. A large dictionary is joined.
    """
    entries = known_namespaces(namespaces)
    extra = [c for c in triples.columns if c not in slots and (c in keep)]
    others = [c for c in triples.columns if c not in slots and c not in extra]
    if isinstance(entries, DataFrame):
        return _encode_by_join(triples, entries, slots).select(
            *others, *(f"{slot}_{part}" for slot in slots for part in ("ns", "local")), *extra)
    with_ids = triples.select(*others, *slots, *extra,
                              *[namespace_id(F.col(s), entries).alias(f"{s}_ns") for s in slots])
    cols = []
    for slot in slots:
        cols += [F.col(f"{slot}_ns"),
                 F.when(F.col(slot).isNotNull(), local_name(F.col(slot), F.col(f"{slot}_ns"), entries))
                 .alias(f"{slot}_local")]
    return with_ids.select(*others, *cols, *extra)


def longest_namespaces(terms: DataFrame, namespaces: DataFrame) -> DataFrame:
    """``term``, ``ns_id`` and the namespace's length ``n`` for each IRI of ``terms`` that has a known namespace.

    A longest-prefix join: a term offers one key for each length that namespaces have,
    and the longest one that hits wins. There are no more lengths than characters in
    the longest namespace, however many namespaces there are.
    """
    known = namespaces.select(F.col("namespace").alias("key"), "ns_id").where("key is not null")
    lengths = [r.n for r in known.select(F.length("key").alias("n")).distinct().collect()]
    inner = F.col("term").substr(F.lit(2), F.length("term") - 2)
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("term") - 2)
    offered = (terms.where(F.col("term").startswith("<") & F.col("term").endswith(">") & (F.length("term") > 1))
               .withColumn("n", F.explode(fitting)).withColumn("key", inner.substr(F.lit(1), F.col("n"))))
    hits = offered.join(known, "key").groupBy("term").agg(F.max(F.struct("n", "ns_id")).alias("hit"))
    return hits.select("term", F.col("hit.ns_id").cast("int").alias("ns_id"), F.col("hit.n").alias("n"))


def _encode_by_join(triples: DataFrame, namespaces: DataFrame, slots: Sequence[str]) -> DataFrame:
    terms = triples.select(F.explode(F.array(*slots)).alias("term")).distinct()
    found = longest_namespaces(terms, namespaces)
    for slot in slots:
        term, n = F.col(slot), F.col("__n")
        triples = triples.join(found.select(F.col("term").alias(slot), F.col("ns_id").alias("__ns"), F.col("n").alias("__n")), slot, "left")
        triples = triples.withColumns({
            f"{slot}_ns": F.when(term.isNotNull(), F.coalesce("__ns", F.lit(0))).cast("int"),
            f"{slot}_local": F.when(n.isNull(), term).otherwise(term.substr(n + 2, F.length(term) - n - 2))}).drop("__ns", "__n")
    return triples


def constant_namespaces(terms: Sequence[str | None], namespaces: DataFrame) -> list[tuple[int, str, str]]:
    """The dictionary's rows that some constant IRI starts with: all that encoding the constants needs."""
    iris = F.array(*(F.lit(t[1:]) for t in {*terms} if t and t.startswith("<"))).cast("array<string>")
    rows = namespaces.where(F.exists(iris, lambda t: t.startswith(F.col("namespace")))).collect()
    return [(int(r.ns_id), r.prefix, r.namespace) for r in rows]


def _namespace_map(entries) -> Column:
    pairs = []
    for i, _prefix, namespace in entries:
        pairs += [F.lit(i), F.lit(namespace)]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<int,string>")


def decode_term(ns: Column, local: Column, nsmap: Column) -> Column:
    return (F.when(ns.isNull() | local.isNull(), F.lit(None).cast("string"))
             .when(ns > 0, F.concat(F.lit("<"), F.try_element_at(nsmap, ns), local, F.lit(">")))
             .otherwise(local))


def decode_namespaces(encoded: DataFrame, namespaces: DataFrame, slots: Sequence[str] = SLOTS) -> DataFrame:
    """Inverse of :func:`encode_namespaces`."""
    entries = known_namespaces(namespaces)
    if isinstance(entries, DataFrame):
        return _decode_by_join(encoded, entries, slots)
    nsmap = _namespace_map(entries)
    enc_cols = {f"{s}_{k}" for s in slots for k in ("ns", "local")}
    others = [c for c in encoded.columns if c not in enc_cols]
    return encoded.select(*[decode_term(F.col(f"{s}_ns"), F.col(f"{s}_local"), nsmap).alias(s) for s in slots],
                          *others)


def _decode_by_join(encoded: DataFrame, namespaces: DataFrame, slots: Sequence[str]) -> DataFrame:
    others = [c for c in encoded.columns if c not in {f"{s}_{k}" for s in slots for k in ("ns", "local")}]
    for slot in slots:
        ns, local = F.col(f"{slot}_ns"), F.col(f"{slot}_local")
        encoded = encoded.join(namespaces.select(F.col("ns_id").alias(f"{slot}_ns"), F.col("namespace").alias("__namespace")), f"{slot}_ns", "left")
        full = F.when(ns > 0, F.concat(F.lit("<"), "__namespace", local, F.lit(">"))).when(ns.isNotNull(), local)
        encoded = encoded.withColumn(slot, full).drop("__namespace", f"{slot}_ns", f"{slot}_local")
    return encoded.select(*slots, *others)


def encoded_condition(request: Sequence[str | None], entries) -> Column:
    """Filter on the encoded layout for a lookup request of stored terms."""
    conds = []
    for slot, term in zip(SLOTS, request):
        enc = encode_constant(term, entries)
        if enc is not None:
            conds += [F.col(f"{slot}_ns") == F.lit(enc[0]), F.col(f"{slot}_local") == F.lit(enc[1])]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


# ---------------------------------------------------------------- sorted copies

def sorted_copy(encoded: DataFrame, slot: str, partitions: int | None = None) -> DataFrame:
    """The encoded table range-partitioned and sorted on one slot's (id, local).

    The other two terms follow as sort keys, so the rows of a frequent term (a common
    predicate, say) are split over many partitions. By default their number follows from the row count.
    """
    order = [slot, *[other for other in SLOTS if other != slot]]
    keys = [F.col(f"{name}_{part}") for name in order for part in ("ns", "local")]
    return encoded.repartitionByRange(partitions or task_count(encoded), *keys).sortWithinPartitions(*keys)


def write_sorted_copies(encoded: DataFrame, out_dir: str, partitions: int | None = None) -> dict[str, str]:
    """Write one ordered Parquet directory per slot; returns slot -> path."""
    paths = {}
    for slot in SLOTS:
        path = f"{out_dir}/{slot}"
        sorted_copy(encoded, slot, partitions).write.mode("overwrite").parquet(path)
        paths[slot] = path
    return paths


def first_bound_slot(request: Sequence[str | None]) -> str:
    for slot, term in zip(SLOTS, request):
        if term is not None:
            return slot
    return "s"


# ---------------------------------------------------------------- property table

def property_table(triples: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """One row per subject having any of ``predicates`` (term -> column name).

    Each column holds the subject's distinct objects for that predicate,
    sorted, or NULL. One aggregation keyed on the subject, with partial
    aggregation before the shuffle; only the listed predicates are read.
    """
    rows = triples.where(F.col("p").isin(*predicates.keys()) & F.col("o").isNotNull())
    aggs = []
    for pred, name in predicates.items():
        values = F.array_sort(F.collect_set(F.when(F.col("p") == F.lit(pred), F.col("o"))))
        aggs.append(values.alias(name))
    wide = rows.groupBy("s").agg(*aggs)
    return wide.select("s", *[F.when(F.size(F.col(n)) > 0, F.col(n)).alias(n) for n in predicates.values()])


def flatten_property_table(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per combination of a subject's values in ``columns``; an empty cell gives one NULL."""
    out = table.select("s", *columns)
    for c in columns:
        out = out.withColumn(c, F.explode_outer(F.col(c)))
    return out


def star_match(table: DataFrame, constants: Mapping[str, str], variables: Mapping[str, str],
               subject_var: str = "s") -> DataFrame:
    """Answer a subject star from the property table without joins.

    ``constants`` maps columns to a required value; ``variables`` maps columns
    to output variable names. Distinct solutions.
    """
    cond = reduce(lambda a, b: a & b,
                  [F.array_contains(F.col(c), F.lit(v)) for c, v in constants.items()], F.lit(True))
    out = table.where(cond).select(F.col("s").alias(subject_var),
                                   *[F.col(c).alias(v) for c, v in variables.items()])
    for v in variables.values():
        out = out.withColumn(v, F.explode(F.col(v)))
    return out.distinct()


# ---------------------------------------------------------------- predicate order

def write_by_predicate(triples: DataFrame, path: str, partitions: int | None = None) -> int:
    """Write the triple table in the order of predicate, subject and object; returns the row count.

    Rows are range-partitioned on all three terms, so a predicate holding a large
    share of the graph is split over many tasks and files, and Parquet statistics
    let a filter on the predicate skip the other files. ``path`` must not exist yet.
    """
    keys = ("p", "s", "o")
    ranged = triples.repartitionByRange(partitions or task_count(triples), *keys)
    obs = Observation("rows_by_predicate")
    # Observed after the range exchange: the sampling pass that picks the
    # range bounds reads the input too, and must not be counted.
    ranged.sortWithinPartitions(*keys).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(obs.get["rows"])
