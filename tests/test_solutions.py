from collections import Counter

from pyspark.sql import functions as F

from tripleframe.operators import solutions as S


def test_assign_positions_matches_brute_force(spark):
    rows = [(g, v, i) for i, (g, v) in enumerate(
        [("a", 3), ("a", 1), ("b", 2), ("a", 1), ("b", None), ("c", 5)] * 7)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = S.assign_positions(df, [F.col("v").asc_nulls_first(), F.col("i").asc()], ["g"]).collect()
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for k, r in enumerate(ordered, 1):
            want[r[2]] = k
    assert {r.i: r.pos for r in got} == want
    flat = S.assign_positions(df, [F.col("i").desc()]).collect()
    assert sorted(r.pos for r in flat) == list(range(1, len(rows) + 1))
    assert {r.i: r.pos for r in flat} == {i: len(rows) - i for i in range(len(rows))}


def test_slice_edges(spark):
    df = spark.range(25).withColumnRenamed("id", "x")
    keys = [F.col("x").desc()]
    page = S.slice_rows(df, keys, offset=10, limit=5).collect()
    assert [(r.pos, r.x) for r in page] == [(11, 14), (12, 13), (13, 12), (14, 11), (15, 10)]
    assert S.slice_rows(df, keys, offset=30, limit=5).count() == 0
    assert S.slice_rows(df, keys, offset=0, limit=0).count() == 0
    assert S.slice_rows(df, keys, offset=-3, limit=2).count() == 2
    assert S.slice_rows(df, keys, offset=20).count() == 5


def test_select_distinct_union(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "n string, e string")
    assert S.select_vars(df, ["?n", "?zz"]).columns == ["n", "zz"]
    assert S.distinct_bindings(df).count() == 2
    other = spark.createDataFrame([("q",)], "c string")
    u = S.union_bindings(df, other)
    assert sorted(u.columns) == ["c", "e", "n"] and u.count() == 4


def test_filter_unbound_rule(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "v int")
    cond = F.col("v") > 2
    assert S.filter_bindings(df, cond).count() == 1
    assert S.filter_bindings(df, cond, keep_unbound=True).count() == 2


def test_construct_skips_unbound_and_freshens_blanks(spark):
    sols = spark.createDataFrame([("<a>", "<b>"), ("<c>", None), ("<a>", "<b>")], "x string, y string")
    out = S.construct(sols, [("?x", "<p>", "?y"), ("_:n", "<of>", "?x")]).collect()
    triples = Counter((r.s, r.p, r.o) for r in out)
    assert triples[("<a>", "<p>", "<b>")] == 1
    assert not any(r.o is None for r in out)
    blanks = {r.s for r in out if r.p == "<of>"}
    assert len(blanks) == 2 and all(b.startswith("_:n_") for b in blanks)
    assert S.construct(sols.limit(0), [("?x", "<p>", "?y")]).count() == 0


def test_describe_and_ask(spark):
    g = spark.createDataFrame([("<a>", "<p>", "<b>"), ("<a>", "<p>", "<b>"), ("<b>", "<q>", '"1"')],
                              "s string, p string, o string")
    res = spark.createDataFrame([("<a>",), ("<a>",), ("<zz>",)], "r string")
    assert S.describe(g, res, "r").count() == 1
    assert S.ask(g.where("p = '<q>'")).first().answer is True
    assert S.ask(g.where("p = '<none>'")).first().answer is False
