from collections import Counter

from pyspark.sql import functions as F

from tripleframe.operators import patterns as P
from tripleframe.operators.federation import federate, source_counts
from tripleframe.operators.solutions import select_vars


def test_federation_keeps_duplicates_and_scopes_blanks(spark):
    a = spark.createDataFrame([("_:b1", "<p>", "<x>"), ("<s>", "<q>", "_:b1")], "s string, p string, o string")
    b = spark.createDataFrame([("_:b1", "<p>", "<y>"), ("<s>", "<q>", "_:b1")], "s string, p string, o string")
    fed = federate(spark, {"one": a, "two": b})
    rows = Counter((r.s, r.o, r.source) for r in fed.collect())
    assert rows[("_:one_b1", "<x>", "one")] == 1 and rows[("_:two_b1", "<y>", "two")] == 1
    joined = P.match_graph(fed, [("<s>", "<q>", "?b"), ("?b", "<p>", "?o")])
    assert Counter((r.b, r.o) for r in joined.collect()) == Counter({("_:one_b1", "<x>"): 1, ("_:two_b1", "<y>"): 1})
    assert federate(spark, {}).count() == 0
    assert federate(spark, {"one": a, "again": a}, distinct=True).count() == 4


def test_source_counts_include_zeros_and_totals(spark):
    g = spark.createDataFrame([("<a>", "<p>", "<x>", "s1"), ("<a>", "<q>", "<x>", "s2"), ("<b>", "<p>", "<y>", "s1")],
                              "s string, p string, o string, source string")
    out = {(r.pattern, r.source): r.total for r in source_counts(g, {1: F.col("p") == "<p>"}).collect()}
    assert out == {(1, "s1"): 2, (1, "s2"): 0, (1, None): 2}


def test_select_vars_can_deskolemize(spark):
    df = spark.createDataFrame([("<http://f.org/.well-known/genid/shop/a-1>", "<x>")], "u string, v string")
    assert select_vars(df, ["?u", "?w"], deskolemize=True).first().asDict() == {"u": "_:shop_a_1", "w": None}


def test_missing_source_raises_unless_skipped(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from tripleframe.operators.federation import federate_tables
    path = str(tmp_path / "one")
    spark.createDataFrame([("<a>", "<p>", "<b>")], "s string, p string, o string").write.parquet(path)
    with pytest.raises(AnalysisException):
        federate_tables(spark, {"one": path, "gone": str(tmp_path / "missing")})
    assert federate_tables(spark, {"one": path, "gone": str(tmp_path / "missing")}, skip_missing=True).count() == 1
