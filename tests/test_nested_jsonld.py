"""Triples of made-up JSON-LD documents, written by hand; blank labels are free."""

import json
from collections import Counter

import pytest

from tripleframe.session import job_dir
from tripleframe.sources.nested_jsonld import Context, document_triples, ingest_nested_jsonld
from tripleframe.sources.tables import read_table

V, RDF, XSD = "http://v/", "http://www.w3.org/1999/02/22-rdf-syntax-ns#", "http://www.w3.org/2001/XMLSchema#"

CASES = {
    "inner nodes and typed terms": (
        {"@context": {"@base": "http://b/", "@vocab": V, "on": {"@type": XSD + "date"}}, "@id": "o/7", "on": "1998-03-01", "n": 3, "f": 2.50, "ok": True,
         "gone": None, "buyer": {"@id": "c/5", "home": {"nation": "PERU"}}},
        ['<http://b/o/7> <v:on> "1998-03-01"^^<xsd:date>', '<http://b/o/7> <v:n> "3"^^<xsd:integer>', '<http://b/o/7> <v:f> "2.50"^^<xsd:double>',
         '<http://b/o/7> <v:ok> "true"^^<xsd:boolean>', "<http://b/o/7> <v:buyer> <http://b/c/5>", "<http://b/c/5> <v:home> _:1", '_:1 <v:nation> "PERU"']),
    "lists": (
        {"@context": {"@vocab": V, "parts": {"@type": "@id", "@container": "@list"}}, "@id": "http://a", "parts": ["http://p", "http://q"],
         "none": {"@list": []}},
        ["<http://a> <v:parts> _:1", "_:1 <rdf:first> <http://p>", "_:1 <rdf:rest> _:2", "_:2 <rdf:first> <http://q>", "_:2 <rdf:rest> <rdf:nil>",
         "<http://a> <v:none> <rdf:nil>"]),
    "prefixes that build on each other, aliases and scoped contexts": (
        {"@context": [{"e": "http://e/", "id": "@id", "kind": "@type"}, {"f": "e:f#", "name": "f:name", "@language": "DE"}], "id": "e:1", "kind": "f:T",
         "name": ["Aa", {"@value": "Bb", "@language": "en"}, {"@value": "Cc"}], "skipped": "no name for it",
         "f:in": {"@context": {"name": {"@id": "e:other", "@language": None}}, "id": "_:x", "name": "Dd"}},
        ["<http://e/1> <rdf:type> <http://e/f#T>", '<http://e/1> <http://e/f#name> "Aa"@de', '<http://e/1> <http://e/f#name> "Bb"@en',
         '<http://e/1> <http://e/f#name> "Cc"', "<http://e/1> <http://e/f#in> _:x", '_:x <http://e/other> "Dd"']),
    "reverse links, sets and maps": (
        {"@context": {"@vocab": V, "madeBy": {"@reverse": V + "made"}, "label": {"@container": "@language"}, "by": {"@container": "@index"}},
         "@graph": [{"@id": "http://a", "madeBy": {"@id": "http://m"}, "label": {"en": ["x", "y"], "fr": "z"}, "by": {"k": {"@id": "http://k"}}},
                    {"@id": "http://b", "@reverse": {"knows": [{"@id": "http://c"}]}, "s": {"@set": ["1", None, "2"]}}]},
        ["<http://m> <v:made> <http://a>", '<http://a> <v:label> "x"@en', '<http://a> <v:label> "y"@en', '<http://a> <v:label> "z"@fr',
         "<http://a> <v:by> <http://k>", "<http://c> <v:knows> <http://b>", '<http://b> <v:s> "1"', '<http://b> <v:s> "2"']),
}


def without_labels(triples):
    """Triples with blank labels replaced by what is said about the node, which tells the nodes of these cases apart."""
    def look(term, depth=4):
        if not term.startswith("_:") or not depth:
            return "_" if term.startswith("_:") else term
        return "[" + "; ".join(sorted(f"{p} {look(o, depth - 1)}" for s, p, o in triples if s == term)) + "]"

    return Counter((look(s), p, look(o)) for s, p, o in triples)


@pytest.mark.parametrize("name", CASES)
def test_triples_by_hand(name):
    document, lines = CASES[name]
    expected = [tuple(line.replace("<v:", f"<{V}").replace("<rdf:", f"<{RDF}").replace("<xsd:", f"<{XSD}").split(" ", 2)) for line in lines]
    found, reason = document_triples(json.dumps(document).replace("2.5,", "2.50,"))
    assert reason is None and without_labels(found) == without_labels(expected)


def test_rejected_documents_have_a_reason(spark):
    bodies = [None, "{", '{"@context": "http://elsewhere/"}', '{"@context": {"a": 5}}', "[" * 100_000, '{"@id": "http://a", "http://p": "x"}', "[]"]
    docs = spark.createDataFrame([(i, b, 1) for i, b in enumerate(bodies)], "doc_id long, body string, s int")
    out = job_dir(spark, "nested")
    assert [tuple(r) for r in ingest_nested_jsonld(docs, out).collect()] == [(5, "<http://a>", "<http://p>", '"x"')]
    assert {r.doc_id: r.reason for r in spark.read.parquet(f"{out}/rejected").collect()} == {
        0: "null_body", 1: "invalid_json", 2: "remote_context", 3: "invalid_jsonld", 4: "invalid_json"}


def test_a_shared_context_is_worked_out_once(monkeypatch):
    seen, extend = [], Context.extend
    monkeypatch.setattr(Context, "extend", lambda self, added: seen.append(added) or extend(self, added))
    for name in ("x/1", "x//2", "../3"):
        triples, _ = document_triples(json.dumps({"@context": {"@base": "http://once/a/b?q", "p": "http://p"}, "@id": name, "p": 1}))
        assert triples[0][0] == {"x/1": "<http://once/a/x/1>", "x//2": "<http://once/a/x/2>", "../3": "<http://once/3>"}[name]
    assert len(seen) == 1
