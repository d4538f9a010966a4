"""A namespace dictionary of thousands of entries gives what a small one gives."""

import random
from collections import Counter

import pytest

from tripleframe.operators import cleaning as C
from tripleframe.operators import layouts as L
from tripleframe.plans import export_jobs, layout_jobs

SCHEMA = "ns_id int, prefix string, namespace string"


def entries(count):
    """Namespaces that extend one another, some without a separator at their end."""
    rows = [(i, f"p{i}", f"http://n.example/{i % 700}/" + "ab/"[:i // 700 % 4] * (i // 2800 + 1) + f"{i}" * (i % 3 == 0)) for i in range(1, count + 1)]
    return [*{ns: (i, p, ns) for i, p, ns in rows}.values()]


def rows_of(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_large_dictionary_equals_brute_force(spark):
    known = entries(6000)
    assert len(known) > 5000
    table = spark.createDataFrame(known, SCHEMA)
    rng = random.Random(4)
    terms = [f"<{rng.choice(known)[2]}{rng.choice(['', 'x', 'a/b', '7'])}>" for _ in range(500)] + ["<", "<>", "<http://other/x>", "_:b", '"<x>"', None]
    triples = [tuple(rng.choice(terms) for _ in range(3)) + ("shop",) for _ in range(800)]
    graph = spark.createDataFrame(triples, "s string, p string, o string, source string")

    def encode(term):
        if term is None:
            return None, None
        best = max((e for e in known if term[:1] == "<" and term[-1:] == ">" and len(term) > 1 and term[1:-1].startswith(e[2])),
                   key=lambda e: len(e[2]), default=None)
        return (best[0], term[1 + len(best[2]):-1]) if best else (0, term)

    codes = {t: encode(t) for t in terms}
    encoded = L.encode_namespaces(graph, table)
    assert encoded.columns == ["s_ns", "s_local", "p_ns", "p_local", "o_ns", "o_local", "source"]
    assert rows_of(encoded) == Counter((*codes[s], *codes[p], *codes[o], x) for s, p, o, x in triples)
    assert rows_of(L.decode_namespaces(encoded, table)) == Counter(triples)
    some = [t for t in terms if t and t.startswith("<http")][:5]
    assert [L.encode_constant(t, L.constant_namespaces(some, table)) for t in some] == [codes[t] for t in some]


@pytest.mark.parametrize("job", [layout_jobs.encode_namespaces, layout_jobs.decode_namespaces, layout_jobs.expand_prefixes, layout_jobs.find_encoded,
                                 layout_jobs.count_encoded, layout_jobs.find_sorted])
def test_jobs_give_the_same_with_a_joined_dictionary(spark, tables_dir, monkeypatch, job):
    expected = rows_of(job(spark, tables_dir))
    monkeypatch.setattr(C, "MAX_DICTIONARY_ENTRIES", 2)
    assert rows_of(job(spark, tables_dir)) == expected


def test_turtle_without_prefixes(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(C, "MAX_DICTIONARY_ENTRIES", 2)
    assert all(r.block.startswith(("<", "_:")) for r in export_jobs.write_turtle(spark, tables_dir).collect())
