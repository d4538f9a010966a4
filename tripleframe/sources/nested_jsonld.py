"""JSON-LD documents of any shape as triples: inner nodes, lists, typed and scoped terms.

Flat documents are read by ``sources.jsonld`` in native expressions. Here a context may
stand at any depth and change what the names below it mean, so each document is walked
once, from the outside in, within the task that holds it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframe.functions.terms import RDF_TYPE, XSD_BOOLEAN, XSD_DOUBLE, XSD_INTEGER
from tripleframe.vocab import rdf

FIRST, REST, NIL = map(rdf, ("first", "rest", "nil"))
KEYWORDS = {"@context", "@id", "@value", "@language", "@type", "@container", "@list", "@set", "@reverse", "@index", "@base", "@vocab", "@graph"}


PLAIN_PATH = re.compile(r"[A-Za-z0-9_\-]+(?:/[A-Za-z0-9_\-]+)*")


@lru_cache(1000)
def _directory(base: str) -> str:
    """What stands before a plain relative path once it is resolved."""
    return urljoin(base, "x")[:-1]


def _join(base: str, reference: str) -> str:
    return _directory(base) + reference if PLAIN_PATH.fullmatch(reference) else urljoin(base, reference)


class Term(NamedTuple):
    """What a context says about a name."""

    iri: str | None = None
    type: str | None = None
    container: str | None = None
    language: Any = False  # False: the context's default
    reverse: bool = False


class Context(NamedTuple):
    base: str = ""
    vocab: str | None = None
    language: str | None = None
    terms: dict[str, Term] = {}

    def iri(self, name: str, as_name: bool = False) -> str | None:
        """The full form of an IRI, or of a property or type name (``as_name``)."""
        if name in KEYWORDS:
            return name
        if as_name and name in self.terms:
            return self.terms[name].iri
        prefix, colon, local = name.partition(":")
        if colon:
            known = self.terms.get(prefix) if prefix != "_" and not local.startswith("//") else None
            return known.iri + local if known and known.iri else name
        if as_name:
            return None if self.vocab is None else self.vocab + name
        return _join(self.base, name)

    def extend(self, added: Any) -> Context:
        """This context with another one on top. Contexts kept elsewhere are an error."""
        if added is None:
            return Context()
        if isinstance(added, list):
            context = self
            for one in added:
                context = context.extend(one)
            return context
        if not isinstance(added, dict):
            raise ValueError("remote_context")
        context = self
        if "@base" in added:
            context = context._replace(base=urljoin(self.base, added["@base"]) if added["@base"] else "")
        if "@vocab" in added:
            context = context._replace(vocab=added["@vocab"])
        if "@language" in added:
            context = context._replace(language=added["@language"])
        context = context._replace(terms=dict(self.terms))
        waiting = {name: value for name, value in added.items() if name not in KEYWORDS}
        while waiting:
            context._define(next(iter(waiting)), waiting)
        return context

    def _define(self, name: str, waiting: dict[str, Any]) -> None:
        """Define a term, and before it the terms of the same context that it is made of."""
        value = waiting.pop(name)
        self.terms.pop(name, None)
        value = {"@id": value} if value is None or isinstance(value, str) else value

        def full(text: str) -> str | None:
            for part in (text, text.partition(":")[0]):
                if part in waiting:
                    self._define(part, waiting)
            return self.iri(text, as_name=True)

        reverse = value.get("@reverse")
        own = reverse or value.get("@id", name)
        if own is None:
            iri = None
        elif own == name:
            iri = full(name) if ":" in name else None if self.vocab is None else self.vocab + name
        else:
            iri = full(own)
        kind = value.get("@type")
        self.terms[name] = Term(iri, full(kind) if kind else None, value.get("@container"), value.get("@language", False), bool(reverse))


@lru_cache(100)
def _outer_context(base: str, added: str) -> Context:
    """The context that a document begins with. Documents of one origin mostly share it."""
    return Context(base).extend(json.loads(added))


class Number(str):
    """A number with a fraction or exponent, as written."""


class Walker:
    """Collects the triples of one document."""

    def __init__(self, body: str):
        self.triples: list[tuple[str, str, str]] = []
        self.stem, self.count = "_:n", 0
        while self.stem in body:  # names of inner nodes must not meet labels of the document
            self.stem += "n"

    def blank(self) -> str:
        self.count += 1
        return f"{self.stem}{self.count}"

    def state(self, s: str | None, p: str | None, o: str | None) -> None:
        if s and p and o and not p.startswith("_:"):
            self.triples.append((s, p, o))

    @staticmethod
    def term(iri: str | None) -> str | None:
        """An IRI or blank label as a term; none if it is still relative."""
        return None if not iri or ":" not in iri else iri if iri.startswith("_:") else f"<{iri}>"

    def node(self, node: dict[str, Any], context: Context) -> str | None:
        """State what a node says; returns its term."""
        if "@context" in node:
            added = node["@context"]
            context = _outer_context(context.base, json.dumps(added)) if context == Context(context.base) else context.extend(added)
        names = {key: context.iri(key, as_name=True) for key in node if key != "@context"}
        ids = [node[key] for key, name in names.items() if name == "@id"]
        subject = self.term(context.iri(ids[0])) if ids else self.blank()
        for key, name in names.items():
            value, about = node[key], context.terms.get(key, Term())
            if name == "@type":
                for kind in _listed(value):
                    self.state(subject, RDF_TYPE, self.term(context.iri(kind, as_name=True) or context.iri(kind)))
            elif name == "@graph":
                for inner in _listed(value):
                    self.node(inner, context)
            elif name == "@reverse":
                for inner_key, inner in value.items():
                    self.property(subject, context.iri(inner_key, as_name=True), inner, context, context.terms.get(inner_key, Term()), True)
            elif name and name not in KEYWORDS:
                self.property(subject, name, value, context, about, about.reverse)
        return subject

    def property(self, subject: str | None, name: str | None, value: Any, context: Context, about: Term, reverse: bool) -> None:
        predicate = self.term(name)
        if about.container == "@language" and isinstance(value, dict):
            value = [{"@value": text, "@language": tag} for tag, texts in value.items() for text in _listed(texts)]
        elif about.container == "@index" and isinstance(value, dict):
            value = [one for group in value.values() for one in _listed(group)]
        elif about.container == "@list" and not (isinstance(value, dict) and "@list" in _keywords(value, context)):
            value = {"@list": value}
        for one in _listed(value):
            for term in self.value(one, context, about):
                self.state(*((term, predicate, subject) if reverse else (subject, predicate, term)))

    def value(self, value: Any, context: Context, about: Term) -> Iterator[str | None]:
        """The terms that a value stands for: one, or several for a set."""
        if isinstance(value, dict):
            words = _keywords(value, context)
            if "@value" in words:
                kind = words.get("@type")
                yield _literal(words["@value"], context.iri(kind, as_name=True) if kind else None, words.get("@language"))
            elif "@list" in words:
                yield self.chain([t for one in _listed(words["@list"]) for t in self.value(one, context, about) if t])
            elif "@set" in words:
                for one in _listed(words["@set"]):
                    yield from self.value(one, context, about)
            else:
                yield self.node(value, context)
        elif about.type in ("@id", "@vocab") and isinstance(value, str) and not isinstance(value, Number):
            yield self.term(about.type == "@vocab" and context.iri(value, as_name=True) or context.iri(value))
        else:
            language = context.language if about.language is False else about.language
            yield _literal(value, None if about.type in ("@id", "@vocab") else about.type, language)

    def chain(self, terms: list[str]) -> str:
        """A list as nodes linked by rdf:first and rdf:rest."""
        nodes = [self.blank() for _ in terms] + [NIL]
        for node, term, rest in zip(nodes, terms, nodes[1:]):
            self.state(node, FIRST, term)
            self.state(node, REST, rest)
        return nodes[0]


def _listed(value: Any) -> list[Any]:
    """A value as a list without nulls; inner lists are taken apart."""
    if isinstance(value, list):
        return [one for part in value for one in _listed(part)]
    return [] if value is None else [value]


def _keywords(value: dict[str, Any], context: Context) -> dict[str, Any]:
    return {name: value[key] for key in value if (name := context.iri(key, as_name=True)) in KEYWORDS}


def _literal(value: Any, datatype: str | None, language: str | None) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        value, datatype = str(value).lower(), datatype or XSD_BOOLEAN
    elif isinstance(value, int):
        value, datatype = str(value), datatype or XSD_INTEGER
    elif isinstance(value, Number):
        datatype = datatype or XSD_DOUBLE
    return f'"{value}"^^<{datatype}>' if datatype else f'"{value}"@{language.lower()}' if language else f'"{value}"'


def document_triples(body: str | None, base: str | None = None) -> tuple[list[tuple[str, str, str]], str | None]:
    """The distinct triples of a document, or none and the reason why it is rejected."""
    if body is None:
        return [], "null_body"
    try:
        document = json.loads(body, parse_float=Number)
    except (ValueError, RecursionError):
        return [], "invalid_json"
    walker = Walker(body)
    try:
        for node in _listed(document):
            walker.node(node, Context(base or ""))
    except RecursionError:
        return [], "nested_too_deeply"
    except ValueError as error:
        return [], str(error) if str(error) == "remote_context" else "invalid_jsonld"
    except (AttributeError, TypeError, KeyError):  # a value of a kind that JSON-LD doesn't allow there
        return [], "invalid_jsonld"
    return list(dict.fromkeys(walker.triples)), None


def parse_nested_jsonld(documents: DataFrame) -> DataFrame:
    """``doc_id, s, p, o, reason`` for the documents' distinct triples.

    ``documents`` has ``doc_id``, ``body`` and maybe ``base_iri``. A rejected document has one
    row with a ``reason``. Nodes without ``@id`` get blank labels, which like those of the
    document hold within it only. Triples of named graphs are given without their graph.
    """
    base = F.col("base_iri") if "base_iri" in documents.columns else F.lit(None).cast("string")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, body, base_iri in zip(*(column.to_pylist() for column in batch.columns)):
                triples, reason = document_triples(body, base_iri)
                rows += [(doc_id, *triple, None) for triple in triples] if reason is None else [(doc_id, None, None, None, reason)]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.string()) for i, c in enumerate(columns)],
                                             ["doc_id", "s", "p", "o", "reason"])

    return documents.select(F.col("doc_id").cast("long"), "body", base).mapInArrow(parse, "doc_id long, s string, p string, o string, reason string")


def ingest_nested_jsonld(documents: DataFrame, out: str) -> DataFrame:
    """Store the triples of JSON-LD documents under ``out``/triples, and rejected ones with a reason under ``out``/rejected."""
    parsed = parse_nested_jsonld(documents)
    parsed.write.parquet(f"{out}/parsed")
    parsed = documents.sparkSession.read.parquet(f"{out}/parsed")
    parsed.where("reason is not null").select("doc_id", "reason").write.parquet(f"{out}/rejected")
    return parsed.where("reason is null").drop("reason")
