"""Vocabulary of the social-commerce graph, as stored terms."""

from __future__ import annotations

DV = "http://data.example.org/vocab#"
PN = "http://people.example.net/ns#"
DATA = "http://data.example.org/"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
HYDRA = "http://www.w3.org/ns/hydra/core#"
VOID = "http://rdfs.org/ns/void#"


def dv(name: str) -> str:
    return f"<{DV}{name}>"


def pn(name: str) -> str:
    return f"<{PN}{name}>"


def rdfs(name: str) -> str:
    return f"<{RDFS}{name}>"


def rdf(name: str) -> str:
    return f"<{RDF}{name}>"


def hydra(name: str) -> str:
    return f"<{HYDRA}{name}>"


def void(name: str) -> str:
    return f"<{VOID}{name}>"


def entity(kind: str, n: int | str) -> str:
    return f"<{DATA}{kind}/{n}>"
