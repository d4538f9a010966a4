from collections import Counter

from pyspark.sql import functions as F

from tripleframe.operators import layouts as L
from tripleframe.operators import patterns as P
from tripleframe.operators.cleaning import (deskolemize, expand_prefixes, normalize_literals, skolemize,
                                            validate_triples)

XSD = "http://www.w3.org/2001/XMLSchema#"
NS_ROWS = [(1, "ex", "http://e.org/"), (2, "user", "http://e.org/user/"), (3, "xsd", XSD)]


def ns(spark):
    return spark.createDataFrame(NS_ROWS, "ns_id int, prefix string, namespace string")


TERMS = [("<http://e.org/user/7>", "<http://e.org/p>", '"x"'), ("<http://e.org/user/>", "<http://e.org/>", "_:b"),
         ("<http://other/x>", "<http://e.org/p>", None), ("", "ex:p", "<http://e.org/a>"),
         ("user:1", "a", f'"5"^^xsd:integer')]


def test_encode_longest_namespace_and_round_trip(spark):
    g = spark.createDataFrame(TERMS, "s string, p string, o string")
    enc = L.encode_namespaces(g, ns(spark), keep=()).collect()
    assert (enc[0].s_ns, enc[0].s_local) == (2, "7")
    assert (enc[1].s_ns, enc[1].s_local, enc[1].p_ns, enc[1].p_local) == (2, "", 1, "")
    assert (enc[2].s_ns, enc[2].s_local, enc[2].o_ns, enc[2].o_local) == (0, "<http://other/x>", None, None)
    back = L.decode_namespaces(L.encode_namespaces(g, ns(spark), keep=()), ns(spark))
    assert Counter(tuple(r) for r in back.collect()) == Counter(TERMS)
    assert L.encode_constant("<http://e.org/user/7>", NS_ROWS) == (2, "7")


def test_expand_and_validate(spark):
    g = spark.createDataFrame(TERMS, "s string, p string, o string")
    ex = {(r.s, r.p, r.o) for r in expand_prefixes(g, ns(spark)).collect()}
    assert ("<http://e.org/user/1>", "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>",
            f'"5"^^<{XSD}integer>') in ex
    assert ("", "<http://e.org/p>", "<http://e.org/a>") in ex
    reasons = [r.reason for r in validate_triples(g).collect()]
    assert reasons == [None, None, "null_term", "bad_subject", "bad_subject"]
    trailing = spark.createDataFrame([("<http://a> ", "<http://p>", '"x"')], "s string, p string, o string")
    assert validate_triples(trailing).first().reason == "bad_subject"


def test_normalize_literals(spark):
    g = spark.createDataFrame([("<s>", "<p>", '"Hi"@EN-GB'), ("<s>", "<p>", "12"), ("<s>", "<p>", "1.5"),
                               ("<s>", "<p>", "2E3"), ("<s>", "<p>", '"a"b"'), ("<s>", "<p>", "<x>")],
                              "s string, p string, o string")
    rows = normalize_literals(g).collect()
    assert (rows[0].object, rows[0].lex, rows[0].lang) == ('"Hi"@en-gb', "Hi", "en-gb")
    assert (rows[1].object, rows[1].datatype) == (f'"12"^^<{XSD}integer>', f"{XSD}integer")
    assert rows[2].datatype == f"{XSD}decimal" and rows[3].datatype == f"{XSD}double"
    assert rows[4].lex == 'a"b' and rows[5].lex is None


def test_skolem_round_trip(spark):
    g = spark.createDataFrame([("_:a-1", "<p>", "_:b", "shop"), ("_:a-1", "<p>", "<x>", "geo")],
                              "s string, p string, o string, source string")
    sk = skolemize(g).collect()
    assert sk[0].s == "<http://fragments.example.org/.well-known/genid/shop/a-1>"
    assert sk[0].s != sk[1].s
    back = deskolemize(skolemize(g)).collect()
    assert back[0].s == "_:shop_a_1" and back[1].o == "<x>"


def test_property_table_star_equals_join(spark):
    rows = [("<u1>", "<name>", '"A"'), ("<u1>", "<name>", '"A2"'), ("<u1>", "<mail>", '"m"'),
            ("<u1>", "<nat>", "<c3>"), ("<u2>", "<name>", '"B"'), ("<u2>", "<nat>", "<c3>"),
            ("<u1>", "<name>", '"A"'), ("<u3>", "<mail>", None)]
    g = spark.createDataFrame(rows, "s string, p string, o string")
    table = L.property_table(g, {"<name>": "name", "<mail>": "mail", "<nat>": "nat"})
    t = {r.s: r for r in table.collect()}
    assert t["<u1>"].name == ['"A"', '"A2"'] and t["<u2>"].mail is None and "<u3>" not in t
    star = L.star_match(table, {"nat": "<c3>"}, {"name": "n", "mail": "e"}, "u")
    joined = P.match_graph(g, [("?u", "<name>", "?n"), ("?u", "<mail>", "?e"), ("?u", "<nat>", "<c3>")]).distinct()
    assert {tuple(r) for r in star.collect()} == {(r.u, r.n, r.e) for r in joined.collect()}
    flat = L.flatten_property_table(table, ["name", "mail"]).collect()
    assert Counter(r.s for r in flat) == Counter({"<u1>": 2, "<u2>": 1})
    assert [r.mail for r in flat if r.s == "<u2>"] == [None]


def test_sorted_copies_order(spark, tmp_path):
    g = spark.createDataFrame([(f"<http://e.org/user/{i % 13}>", "<http://e.org/p>", f'"{i}"') for i in range(200)],
                              "s string, p string, o string")
    enc = L.encode_namespaces(g, ns(spark), keep=())
    paths = L.write_sorted_copies(enc, str(tmp_path / "copies"), partitions=4)
    copy = spark.read.parquet(paths["s"])
    per_file = copy.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("s_local").alias("lo"), F.max("s_local").alias("hi")).orderBy("f").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo
    assert copy.count() == 200


def test_predicate_order_keeps_rows_and_splits_a_frequent_predicate(spark, tmp_path):
    rows = [(f"<s{i}>", "<p>" if i % 10 else ["1999-01-01", "", None][i % 3], f'"{i}"', "x") for i in range(200)]
    g = spark.createDataFrame(rows, "s string, p string, o string, source string")
    path = str(tmp_path / "by_predicate")
    assert L.write_by_predicate(g, path, partitions=4) == 200
    back = spark.read.parquet(path)
    assert Counter(tuple(r) for r in back.select("s", "p", "o", "source").collect()) == Counter(rows)
    frequent = back.where(F.col("p") == "<p>")
    assert frequent.select(F.input_file_name()).distinct().count() >= 3
    assert "EqualTo(p,<p>)" in frequent._jdf.queryExecution().executedPlan().toString()
