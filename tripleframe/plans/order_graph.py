"""An RDF graph derived from the order tables, and the flagship query over it.

Subjects are ``<http://example.org/{kind}/{key}>`` for region, nation,
customer, supplier, part, order and document; predicates live in
``http://example.org/vocab#``. Supplier-part and order-part links come from
the distinct pairs of ``lineitem``; a labelled document points to a blank node
carrying its quality and toxicity.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.functions.terms import XSD_DECIMAL, XSD_INTEGER, XSD, lexical, numeric_value
from tripleframe.operators.patterns import match_graph
from tripleframe.sources.records import (FieldMap, PredicateGraph, add_record_branches, iri_from_template,
                                         link_field, literal_field, records_to_triples, tagged_field,
                                         typed_field)
from tripleframe.session import union_all
from tripleframe.sources.tables import read_table

BASE = "http://example.org/"
EX = "http://example.org/vocab#"
XSD_DATE = f"{XSD}date"


def ex(name: str) -> str:
    return f"<{EX}{name}>"


def _money(c: str):
    return typed_field(F.col(c).cast("decimal(18,2)"), XSD_DECIMAL)


def _record_specs():
    """(table, subject, type, fields) of every record kind of the graph.

    Subjects and field objects are functions, so a query that uses a few
    predicates builds only their expressions.
    """
    def iri(prefix: str, col: str):
        return lambda: iri_from_template(BASE + prefix, F.col(col))

    def lit(col: str):
        return lambda: literal_field(F.col(col))

    def link(prefix: str, col: str):
        return lambda: link_field(BASE + prefix, F.col(col))

    def money(col: str):
        return lambda: _money(col)

    return [
        ("region", iri("region/", "r_regionkey"), ex("Region"), [
            FieldMap(ex("name"), lit("r_name"))]),
        ("nation", iri("nation/", "n_nationkey"), ex("Nation"), [
            FieldMap(ex("name"), lit("n_name")),
            FieldMap(ex("region"), link("region/", "n_regionkey"))]),
        ("customer", iri("customer/", "c_custkey"), ex("Customer"), [
            FieldMap(ex("name"), lit("c_name")),
            FieldMap(ex("segment"), lit("c_mktsegment")),
            FieldMap(ex("balance"), money("c_acctbal")),
            FieldMap(ex("nation"), link("nation/", "c_nationkey"))]),
        ("supplier", iri("supplier/", "s_suppkey"), ex("Supplier"), [
            FieldMap(ex("name"), lit("s_name")),
            FieldMap(ex("balance"), money("s_acctbal")),
            FieldMap(ex("nation"), link("nation/", "s_nationkey"))]),
        ("part", iri("part/", "p_partkey"), ex("Part"), [
            FieldMap(ex("name"), lit("p_name")),
            FieldMap(ex("brand"), lit("p_brand")),
            FieldMap(ex("size"), lambda: typed_field(F.col("p_size"), XSD_INTEGER)),
            FieldMap(ex("retailPrice"), money("p_retailprice"))]),
        ("orders", iri("order/", "o_orderkey"), ex("Order"), [
            FieldMap(ex("status"), lit("o_orderstatus")),
            FieldMap(ex("priority"), lit("o_orderpriority")),
            FieldMap(ex("totalPrice"), money("o_totalprice")),
            FieldMap(ex("date"), lambda: typed_field(F.date_format(F.col("o_orderdate"), "yyyy-MM-dd"), XSD_DATE)),
            FieldMap(ex("customer"), link("customer/", "o_custkey"))]),
    ]


def _document_subject():
    return iri_from_template(BASE + "document/", F.col("doc_id"))


def _label_node():
    return F.concat(F.lit("_:label"), F.col("doc_id").cast("string"))


def _document_fields():
    # The excerpt carries the document's whole text, tagged with its language.
    return [FieldMap(ex("excerpt"), lambda: tagged_field(F.col("text"), F.col("lang"))),
            FieldMap(ex("source"), lambda: literal_field(F.col("source")))]


def _label_fields():
    return [FieldMap(ex("quality"), lambda: typed_field(F.col("quality"), XSD_INTEGER)),
            FieldMap(ex("toxic"), lambda: typed_field(F.col("toxic"), XSD_INTEGER))]


def _labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return labels.join(documents.select("doc_id"), "doc_id", "left_semi")


def _table_reader(spark: SparkSession, tables_dir: str):
    """Open each table at most once, and only when first needed."""
    cache: dict[str, DataFrame] = {}

    def read(name: str) -> DataFrame:
        if name not in cache:
            cache[name] = read_table(spark, tables_dir, name)
        return cache[name]
    return read


def order_graph_index(spark: SparkSession, tables_dir: str) -> PredicateGraph:
    """The order graph as lazily built branches per predicate (see :class:`PredicateGraph`)."""
    t = _table_reader(spark, tables_dir)
    graph = PredicateGraph(spark)
    for table, subject, rdf_type, fields in _record_specs():
        add_record_branches(graph, lambda table=table: t(table), subject, rdf_type, fields)
    graph.add(ex("supplies"), lambda: _pair_links(t("lineitem"), "l_suppkey", "l_partkey",
                                                  BASE + "supplier/", ex("supplies")))
    graph.add(ex("includes"), lambda: _pair_links(t("lineitem"), "l_orderkey", "l_partkey",
                                                  BASE + "order/", ex("includes")))
    add_record_branches(graph, lambda: t("documents"), _document_subject, ex("Document"), _document_fields())
    add_record_branches(graph, lambda: _labelled(t("documents"), t("labels")), _document_subject, None,
                        [FieldMap(ex("label"), _label_node)])
    add_record_branches(graph, lambda: _labelled(t("documents"), t("labels")), _label_node, None,
                        _label_fields())
    return graph


def order_graph(spark: SparkSession, tables_dir: str, single_scan: bool = False) -> DataFrame:
    """Build the order graph ``s, p, o`` from the shared order tables.

    The default form is one union branch per predicate (a filter on ``p``
    prunes the others); ``single_scan=True`` reads each table once with all of
    its fields, for exporting the whole graph.
    """
    if not single_scan:
        return order_graph_index(spark, tables_dir).triples()
    t = _table_reader(spark, tables_dir)
    parts = [records_to_triples(t(table), subject, rdf_type, fields, single_scan=True)
             for table, subject, rdf_type, fields in _record_specs()]
    lineitem = t("lineitem")
    parts += [_pair_links(lineitem, "l_suppkey", "l_partkey", BASE + "supplier/", ex("supplies")),
              _pair_links(lineitem, "l_orderkey", "l_partkey", BASE + "order/", ex("includes"))]
    documents, labelled = t("documents"), _labelled(t("documents"), t("labels"))
    parts += [records_to_triples(documents, _document_subject(), ex("Document"), _document_fields(), single_scan=True),
              records_to_triples(labelled, _document_subject(), None, [FieldMap(ex("label"), _label_node())],
                                 single_scan=True),
              records_to_triples(labelled, _label_node(), None, _label_fields(), single_scan=True)]
    return union_all(parts)


def _pair_links(lineitem: DataFrame, from_key: str, part_key: str, prefix: str,
                predicate: str) -> DataFrame:
    # distinct() is a shuffle keyed on the pair; partial aggregation on the map
    # side removes most repeats before the exchange.
    pairs = (lineitem.where(F.col(from_key).isNotNull() & F.col(part_key).isNotNull())
             .select(from_key, part_key).distinct())
    return pairs.select(iri_from_template(prefix, F.col(from_key)).alias("s"),
                        F.lit(predicate).alias("p"),
                        iri_from_template(BASE + "part/", F.col(part_key)).alias("o"))


# The flagship question: orders above 200,000 from BUILDING customers in ASIA.
FLAGSHIP_PATTERNS = [
    ("?r", ex("name"), '"ASIA"'),
    ("?n", ex("region"), "?r"),
    ("?c", ex("nation"), "?n"),
    ("?c", ex("segment"), '"BUILDING"'),
    ("?order", ex("customer"), "?c"),
    ("?order", ex("totalPrice"), "?price"),
]


def flagship_orders(graph: DataFrame | PredicateGraph) -> DataFrame:
    """Orders above 200,000 by BUILDING customers in ASIA, price as decimal(18,2)."""
    solutions = match_graph(graph, FLAGSHIP_PATTERNS)
    return (solutions.where(numeric_value(F.col("price")) > 200000)
            .select(F.col("order"), F.col("c"),
                    lexical(F.col("price")).cast("decimal(18,2)").alias("price")))


def flagship_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship question over the predicate-indexed order graph."""
    return flagship_orders(order_graph_index(spark, tables_dir))


def records_to_triples_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole order graph, each table read once."""
    return order_graph(spark, tables_dir, single_scan=True)


FLAGSHIP_ORDERS_SQL = """
SELECT '<http://example.org/order/' || o.o_orderkey || '>' AS "order",
       '<http://example.org/customer/' || c.c_custkey || '>' AS c,
       CAST(o.o_totalprice AS DECIMAL(18,2)) AS price
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE c.c_mktsegment = 'BUILDING' AND r.r_name = 'ASIA'
  AND CAST(o.o_totalprice AS DECIMAL(18,2)) > 200000
"""
