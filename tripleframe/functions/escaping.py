"""Escaping and unescaping literal text for the line and document formats.

Stored literals hold their text unescaped; escaping happens only when a term
is written out, and unescaping only when text is read in. Both are chains of
native string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripleframe.functions.term_syntax import IRI, TURTLE_BLANK
from tripleframe.functions.terms import is_blank, is_iri, is_literal

_SUFFIX = r'(?s)^".*"([^"]*)$'


def escape_text(text: Column) -> Column:
    """N-Triples string escaping: backslash, quote, newline and carriage return."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def literal_suffix(term: Column) -> Column:
    """What follows a literal's last quote: '', '@tag' or '^^<datatype>'."""
    return F.regexp_extract(term, _SUFFIX, 1)


def escape_term(term: Column) -> Column:
    """A stored term in N-Triples form: literal text escaped, everything else as stored."""
    text = F.regexp_extract(term, r'(?s)^"(.*)"', 1)
    return F.when(is_literal(term) & term.rlike(r'(?s)^".*"'),
                  F.concat(F.lit('"'), escape_text(text), F.lit('"'), literal_suffix(term))
                  ).otherwise(term)


# Characters that may not stand in an IRI of a Turtle document, besides those that no IRI term holds.
NOT_IN_IRI = r"[\\{}|^`\x00-\x1F]"


def escape_iri(term: Column) -> Column:
    """An IRI term with characters that may not be written in one as ``\\uXXXX``."""
    def written(char: Column) -> Column:
        code = F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(char)), 4, "0"))
        return F.when(char.rlike(NOT_IN_IRI), code).otherwise(char)

    return F.when(term.rlike(NOT_IN_IRI), F.array_join(F.transform(F.split(term, ""), written), "")).otherwise(term)


def turtle_form(term: Column) -> Column:
    """A stored term as Turtle and TriG can hold it, prefixes aside.

    Characters that an IRI or datatype may not hold are escaped, and blank labels that
    Turtle does not allow are spelt in hexadecimal digits.
    """
    label = term.substr(F.lit(3), F.length(term))
    blank = F.when(term.rlike(rf"^{TURTLE_BLANK}\z"), term).otherwise(F.concat(F.lit("_:x"), F.hex(label)))
    suffix = literal_suffix(term)
    literal = F.when(suffix.startswith("^^"), F.concat(
        F.lit('"'), escape_text(F.regexp_extract(term, r'(?s)^"(.*)"', 1)), F.lit('"^^'),
        escape_iri(suffix.substr(F.lit(3), F.length(suffix))))).otherwise(escape_term(term))
    return F.when(is_iri(term), escape_iri(term)).when(is_blank(term), blank).otherwise(literal)


def unescape_iri(term: Column) -> Column:
    """An IRI term with its ``\\uXXXX`` and ``\\UXXXXXXXX`` escapes decoded.

    Other backslashes stay. NULL if the result holds a character that no IRI term may hold.
    """
    escape = r"\\(?:u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8})"
    decoded = unescape_text(F.regexp_replace(term, rf"(?!{escape})\\", r"\\u005C"))
    return F.when(~term.contains("\\"), term).when(~term.rlike(escape), term).when(decoded.rlike(rf"^{IRI}\z"), decoded)


def unescape_text(text: Column) -> Column:
    """Decode N-Triples/Turtle string escapes in one pass.

    ``\\UXXXXXXXX`` escapes are first rewritten as surrogate pairs so that the
    JSON string decoder handles them; raw control characters are allowed
    inside the decoded string. Text with an unknown escape decodes to NULL.
    Text without backslashes and quotes, by far the most, is returned as it is.
    """
    # An escaped backslash becomes a code of its own first, so that it cannot
    # seem to escape what follows it.
    prepared = _rewrite_big_escapes(F.regexp_replace(text, r"\\\\", r"\\u005C"))
    prepared = F.regexp_replace(prepared, r"\\'", "'")
    decoded = F.from_json(F.concat(F.lit('["'), prepared, F.lit('"]')), "array<string>",
                          {"allowUnquotedControlChars": "true"})
    return F.when(~text.contains("\\") & ~text.contains('"'), text).when(~prepared.contains("\\/"), decoded.getItem(0))


def _utf16_escape(cp: Column) -> Column:
    """``\\uXXXX`` (or a surrogate pair of them) for a code point."""
    def hex4(v: Column) -> Column:
        return F.lpad(F.upper(F.hex(v)), 4, "0")

    above = cp - F.lit(0x10000)
    pair = F.concat(F.lit("\\u"), hex4(F.lit(0xD800) + F.shiftright(above, 10)),
                    F.lit("\\u"), hex4(F.lit(0xDC00) + above % 1024))
    return F.when(cp >= 0x10000, pair).otherwise(F.concat(F.lit("\\u"), hex4(cp)))


def _rewrite_big_escapes(text: Column) -> Column:
    """Rewrite every ``\\UXXXXXXXX`` escape as ``\\uXXXX`` escapes (surrogates above the BMP)."""
    pieces = F.split(text, r"\\U")

    def piece(p: Column) -> Column:
        head = p.substr(1, 8)
        ok = head.rlike("^[0-9A-Fa-f]{8}$")
        cp = F.conv(head, 16, 10).cast("long")
        return F.when(ok, F.concat(_utf16_escape(cp), p.substr(F.lit(9), F.length(p))))\
            .otherwise(F.concat(F.lit("\\U"), p))

    rest = F.array_join(F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), piece), "")
    return F.when(text.contains("\\U"), F.concat(F.element_at(pieces, 1), rest)).otherwise(text)
