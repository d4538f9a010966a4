"""A small recursive-descent Turtle/TriG reader, used only to check the Spark plan.

It covers the same language subset: directives, IRIs, prefixed names, `a`,
literals (short, long, single-quoted, escapes, tags, datatypes), numbers,
booleans, labelled and `[ ]` blank nodes, `( )` collections, `;` and `,`
lists and TriG graph blocks. Any error rejects the whole document.
"""

import json
import re
from urllib.parse import urljoin

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
TOKEN = re.compile(r'''
 (?P<lit>("""(?:[^"\\]|\\.|"(?!""))*"""|'\'\'(?:[^'\\]|\\.|'(?!''))*'\'\'|"(?:[^"\\\n\r]|\\.)*"|'(?:[^'\\\n\r]|\\.)*')
        (?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^(?:<[^<>"{}|^`\\\s]*>|(?:[A-Za-z][A-Za-z0-9_.\-]*)?:[A-Za-z0-9_\-:/%]*(?:[A-Za-z0-9_.\-:/#%]*[A-Za-z0-9_\-:/#%])?))?)
|(?P<iri><[^<>"{}|^`\\\s]*>)
|(?P<dir>@prefix\b|@base\b)
|(?P<bnode>_:[A-Za-z0-9_](?:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])?)
|(?P<pname>(?:[A-Za-z][A-Za-z0-9_.\-]*)?:(?:[A-Za-z0-9_\-:/%](?:[A-Za-z0-9_.\-:/#%]*[A-Za-z0-9_\-:/#%])?)?)
|(?P<num>[+-]?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|\.[0-9]+(?:[eE][+-]?[0-9]+)?))
|(?P<word>[A-Za-z][A-Za-z0-9_\-]*)
|(?P<comment>\#[^\n]*)
|(?P<punct>[.;,\[\](){}])
|(?P<ws>\s+)
|(?P<bad>.)''', re.X | re.S)


class Reject(Exception):
    pass


def unescape(text):
    text = re.sub(r"\\U([0-9A-Fa-f]{8})", lambda m: chr(int(m.group(1), 16)), text)
    text = re.sub(r'(?<!\\)((?:\\\\)*)"', r'\1\\"', text)
    text = text.replace("\\'", "'")
    try:
        return json.loads('"' + text.replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t") + '"')
    except json.JSONDecodeError as err:
        raise Reject("escape") from err


def resolve(ref, base):
    if re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", ref) or base is None:
        return ref
    nofrag = base.split("#")[0]
    if ref == "":
        return nofrag
    if ref.startswith("#"):
        return nofrag + ref
    if ref.startswith("//"):
        return re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", base).group(0) + ref
    return urljoin(nofrag, ref)


def parse(body, base_iri, trig=False):
    if body is None:
        raise Reject("null")
    toks = [(m.lastgroup, m.group()) for m in TOKEN.finditer(body) if m.lastgroup not in ("ws", "comment")]
    if any(k == "bad" for k, _ in toks):
        raise Reject("bad")
    prefixes, base, out, anon = {}, base_iri, [], [0]
    i = 0

    def peek(k=0):
        return toks[i + k] if i + k < len(toks) else (None, None)

    def take():
        nonlocal i
        if i >= len(toks):
            raise Reject("end")
        i += 1
        return toks[i - 1]

    def pname(t):
        p, local = t.split(":", 1)
        if p not in prefixes:
            raise Reject("prefix")
        return "<" + prefixes[p] + re.sub(r"\\(.)", r"\1", local) + ">"

    def term(kind, t):
        if kind == "iri":
            return "<" + resolve(t[1:-1], base) + ">"
        if kind == "pname":
            return pname(t)
        if kind == "bnode":
            return t
        if kind == "num":
            dt = "double" if re.search("[eE]", t) else "decimal" if "." in t else "integer"
            return f'"{t}"^^<{XSD}{dt}>'
        if kind == "word" and t in ("true", "false"):
            return f'"{t}"^^<{XSD}boolean>'
        if kind == "lit":
            m = re.match(r'(?s)^("""|\'\'\'|"|\')(.*)\1(@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^(.*))?$', t)
            text = unescape(m.group(2))
            if m.group(3) is None:
                return f'"{text}"'
            if m.group(3).startswith("@"):
                return f'"{text}"{m.group(3).lower()}'
            dt = m.group(4)
            return f'"{text}"^^' + ("<" + resolve(dt[1:-1], base) + ">" if dt.startswith("<") else pname(dt))
        raise Reject("term")

    def node(g):
        kind, t = take()
        if t == "(":
            items = []
            while peek()[1] != ")":
                if peek()[0] is None:
                    raise Reject("collection")
                items.append(node(g))
            take()
            if not items:
                return "<http://www.w3.org/1999/02/22-rdf-syntax-ns#nil>"
            anon[0] += 1
            names = [f"_:list{anon[0]}_{k}" for k in range(len(items))]
            for k, item in enumerate(items):
                out.append((names[k], "<http://www.w3.org/1999/02/22-rdf-syntax-ns#first>", item, g))
                rest = names[k + 1] if k + 1 < len(items) else "<http://www.w3.org/1999/02/22-rdf-syntax-ns#nil>"
                out.append((names[k], "<http://www.w3.org/1999/02/22-rdf-syntax-ns#rest>", rest, g))
            return names[0]
        if t == "[":
            anon[0] += 1
            b = f"_:anon{anon[0]}"
            if peek()[1] != "]":
                pred_objs(b, g)
            if take()[1] != "]":
                raise Reject("bracket")
            return b
        return term(kind, t)

    def pred_objs(s, g):
        while True:
            kind, t = take()
            p = RDF_TYPE if (kind, t) == ("word", "a") else term(kind, t)
            if not (p.startswith("<")):
                raise Reject("pred")
            while True:
                out.append((s, p, node(g), g))
                if peek()[1] == ",":
                    take()
                    continue
                break
            if peek()[1] != ";":
                return
            while peek()[1] == ";":
                take()
            if peek()[1] in (".", "]", "}", None):
                return

    def statement(g):
        nonlocal base
        kind, t = peek()
        if kind == "dir" or (kind == "word" and t.lower() in ("prefix", "base")):
            take()
            if t.lower().endswith("prefix"):
                p = take()[1]
                prefixes[p[:-1]] = resolve(take()[1][1:-1], base)
            else:
                base = resolve(take()[1][1:-1], base)
            if kind == "dir" and take()[1] != ".":
                raise Reject("dot")
            return
        bracketed = peek()[1] == "["
        s = node(g)
        if s.startswith('"'):
            raise Reject("subject")
        if not (bracketed and peek()[1] == "."):
            pred_objs(s, g)
        if peek()[1] == "}" and g is not None:
            return
        if take()[1] != ".":
            raise Reject("dot")

    while i < len(toks):
        kind, t = peek()
        if trig and (t == "{" or peek(1)[1] == "{" or (kind == "word" and t.upper() == "GRAPH")):
            if kind == "word" and t.upper() == "GRAPH":
                take()
            g = None
            if peek()[1] != "{":
                g = term(*take())
            take()
            while peek()[1] != "}":
                if peek()[0] is None:
                    raise Reject("block")
                statement(g)
            take()
            continue
        statement(None)
    return out
