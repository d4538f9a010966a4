from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import triples_df
from tripleframe.operators import patterns as P

ROWS = [
    ("<u1>", "<knows>", "<u2>"), ("<u2>", "<knows>", "<u3>"), ("<u3>", "<knows>", "<u3>"),
    ("<u1>", "<knows>", "<u2>"),  # a repeated row multiplies solutions
    ("_:b", "<knows>", "<u1>"), ("<u1>", "<name>", '"Ann"'), ("<u2>", "<name>", '"Bo"'),
    ("<u4>", "<name>", '"Cy"'), ("<u2>", "<age>", '"70"^^<http://www.w3.org/2001/XMLSchema#integer>'),
    ("<u1>", "<age>", "30"), ("<u2>", "<email>", None), ('"lit"', "<knows>", "<u1>"),
]


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_repeated_variable_and_constants(spark):
    g = triples_df(spark, ROWS)
    assert bag(P.match_pattern(g, ("?x", "<knows>", "?x"))) == Counter({("<u3>",): 1})
    m = P.match_pattern(g, ("?x", "<knows>", "<u2>"))
    assert bag(m) == Counter({("<u1>",): 2})
    hidden = P.match_pattern(g, ("_:any", "<knows>", "?y"))
    assert hidden.columns == ["y"]
    assert sum(bag(hidden).values()) == 6


def test_null_object_matches_only_wildcards(spark):
    g = triples_df(spark, ROWS)
    assert P.match_pattern(g, ("?u", "<email>", "?e")).count() == 0
    assert P.match_pattern(g, ("?u", "<email>", None)).count() == 1


def test_match_graph_is_order_independent(spark):
    g = triples_df(spark, ROWS)
    pats = [("?a", "<knows>", "?b"), ("?b", "<name>", "?n"), ("?a", "<name>", "?m")]
    want = bag(P.match_graph(g, pats), ["a", "b", "n", "m"])
    assert want == Counter({("<u1>", "<u2>", '"Bo"', '"Ann"'): 2})
    for order in ([2, 1, 0], [1, 0, 2], [1, 2, 0]):
        got = P.match_graph(g, [pats[i] for i in order])
        assert bag(got, ["a", "b", "n", "m"]) == want
    assert P.match_graph(g, []).count() == 1


STAR = [("?u", f"<{p}>", f"?{p}") for p in ("land", "name", "age", "mail")]


def star_rows():
    """One subject with eight values per predicate, one of them twice, beside ordinary subjects."""
    rows = [("", p, f'"{i}"') for _, p, _ in STAR for i in (*range(7), 0)]
    return rows + [(f"<u{i}>", p, f'"{i}"') for _, p, _ in STAR for i in range(5)] + [("", "<name>", None), ("<u9>", "<name>", '"9"')]


@pytest.mark.parametrize("few", [0, 1000])
def test_star_in_blocks_has_the_solutions_of_the_join(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(P, "SOLUTIONS_PER_BLOCK", 100)
    monkeypatch.setattr(P, "ROWS_PER_TASK", few)
    g = triples_df(spark, star_rows())
    for n, patterns in enumerate([STAR, [*STAR[:3], ("?u", "<mail>", '"0"')], [*STAR[:3], ("?u", "<mail>", "?name")],
                                  [("_:x", p, o) for _, p, o in STAR]]):
        want = P.match_graph(g, patterns)
        got = P.match_star(g, patterns, str(tmp_path / str(n)))
        assert got.columns == want.columns and bag(got) == bag(want)


def test_join_pattern_unbound_takes_right_value(spark):
    g = triples_df(spark, ROWS)
    left = spark.createDataFrame([("<u1>", "<u2>"), ("<u9>", None)], "x string, b string")
    out = P.join_pattern(left, g, ("?b", "<name>", "?n"), nullable=["b"])
    assert bag(out, ["x", "b", "n"]) == Counter({
        ("<u1>", "<u2>", '"Bo"'): 1, ("<u9>", "<u1>", '"Ann"'): 1,
        ("<u9>", "<u2>", '"Bo"'): 1, ("<u9>", "<u4>", '"Cy"'): 1})


@pytest.mark.parametrize("few", [7, 1000])
def test_rows_with_and_without_a_value_meet_their_matches(spark, monkeypatch, few):
    monkeypatch.setattr(P, "SOLUTIONS_PER_BLOCK", 20)
    monkeypatch.setattr(P, "ROWS_PER_TASK", few)
    left = [("<a>", "1", None), ("<a>", "1", None), (None, "2", "<c1>"), ("<b>", None, "<c0>"), ("<b>", "3", "<none>")]
    right = [(f"<c{i % 9}>", f"<k{i % 5}>") for i in range(30)] + [("", "<k>"), ("<c0>", "<k0>")]
    want = Counter((u, n, c, k) for u, n, known in left for c, k in right if known in (None, c))
    a, b = spark.createDataFrame(left, "u string, n string, c string"), spark.createDataFrame(right, "c string, k string")
    assert bag(P.extend_bindings(a, b)) == want
    assert bag(P.extend_bindings(a.where("c is not null"), b)) == Counter({r: n for r, n in want.items() if r[0] != "<a>"})
    assert P.extend_bindings(a, b.limit(0)).count() == 0


def test_optional_filter_stays_inside(spark):
    g = triples_df(spark, ROWS)
    names = P.match_pattern(g, ("?u", "<name>", "?n"))
    ages = P.match_pattern(g, ("?u", "<age>", "?a"))
    cond = F.regexp_extract(F.col("r.a"), r"([0-9]+)", 1).cast("int") >= 65
    out = P.optional(names, ages, condition=cond)
    assert bag(out, ["u", "a"]) == Counter({("<u1>", None): 1, ("<u2>", ages.where("u = '<u2>'").first().a): 1,
                                            ("<u4>", None): 1})


def test_without_match_and_cross(spark):
    g = triples_df(spark, ROWS)
    names = P.match_pattern(g, ("?u", "<name>", "?n"))
    no_email = P.without_match(names, P.match_pattern(g, ("?u", "<email>", None)), on=["u"])
    assert bag(no_email, ["u"]) == Counter({("<u1>",): 1, ("<u4>",): 1})
    cross = P.cross_patterns(g, [("<u1>", "<name>", "?n")], [("<u2>", "<name>", "?m")])
    assert bag(cross) == Counter({('"Ann"', '"Bo"'): 1})
    empty = P.cross_patterns(g, [("<u1>", "<name>", "?n")], [("<zz>", "<name>", "?m")])
    assert empty.count() == 0


def test_case_clash_rejected(spark):
    g = triples_df(spark, ROWS)
    try:
        P.match_pattern(g, ("?x", "<knows>", "?X"))
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_predicate_graph_matches_the_full_table(spark):
    from tripleframe.sources.records import PredicateGraph
    built = []
    g = PredicateGraph(spark)
    rows = [r for r in ROWS if r[1] is not None]
    for pred in sorted({r[1] for r in rows}):
        def build(pred=pred):
            built.append(pred)
            return triples_df(spark, [r for r in rows if r[1] == pred]).select("s", "o")
        g.add(pred, build)
    table = triples_df(spark, rows)
    pats = [("?a", "<knows>", "?b"), ("?b", "<name>", "?n")]
    assert bag(P.match_graph(g, pats), ["a", "b", "n"]) == bag(P.match_graph(table, pats), ["a", "b", "n"])
    assert sorted(set(built)) == ["<knows>", "<name>"]
    nulls = bag(P.match_pattern(table, ("?x", "?p", "?y")).where("y is not null"), ["x", "p", "y"])
    assert bag(P.match_pattern(g, ("?x", "?p", "?y")), ["x", "p", "y"]) == nulls


def test_pattern_order_does_not_change_results_on_stored_graph(spark, tables_dir):
    import itertools

    from tripleframe.plans.graph_queries import BGP_COMPLEX
    from tripleframe.sources.tables import read_graph_triples
    g = read_graph_triples(spark, tables_dir)
    cols = ["u", "p", "r", "k", "o"]
    want = bag(P.match_graph(g, BGP_COMPLEX), cols)
    orders = list(itertools.permutations(range(len(BGP_COMPLEX))))[::97][:4]
    for order in orders:
        assert bag(P.match_graph(g, [BGP_COMPLEX[i] for i in order]), cols) == want
