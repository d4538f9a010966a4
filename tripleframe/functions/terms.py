"""Column expressions over RDF terms stored as strings.

A term is one string: ``<iri>``, ``_:label``, ``"text"``, ``"text"@tag`` or
``"text"^^<datatype>``; literal text ends at the last quote. NULL means
unbound. Every helper here returns a native Column, so filters and
projections stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = f"<{RDF}type>"
XSD_STRING = f"{XSD}string"
XSD_INTEGER = f"{XSD}integer"
XSD_DECIMAL = f"{XSD}decimal"
XSD_DOUBLE = f"{XSD}double"
XSD_BOOLEAN = f"{XSD}boolean"
NUMERIC_DATATYPES = (XSD_INTEGER, XSD_DECIMAL, XSD_DOUBLE)

# Lexical forms of bare (unquoted) numbers, as Turtle writes them.
BARE_INTEGER = r"^[+-]?[0-9]+$"
BARE_DECIMAL = r"^[+-]?[0-9]*\.[0-9]+$"
BARE_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"
BARE_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_LEX = r'(?s)^"(.*)"'
_LANG = r'(?s)^".*"@([^"]*)$'
_DATATYPE = r'(?s)^".*"\^\^<([^"]*)>$'


def _c(term: Column | str) -> Column:
    return F.col(term) if isinstance(term, str) else term


def iri(value: str) -> str:
    """The stored form of an IRI given without brackets."""
    return f"<{value}>"


def is_iri(term) -> Column:
    t = _c(term)
    return t.startswith("<") & t.endswith(">")


def is_blank(term) -> Column:
    return _c(term).startswith("_:")


def is_literal(term) -> Column:
    return _c(term).startswith('"')


def lexical(term) -> Column:
    """Text of a literal (between first and last quote); NULL otherwise."""
    t = _c(term)
    return F.when(is_literal(t), F.regexp_extract(t, _LEX, 1))


def lang(term) -> Column:
    """Language tag in lower case; '' for an untagged literal; NULL for non-literals."""
    t = _c(term)
    return F.when(is_literal(t), F.lower(F.regexp_extract(t, _LANG, 1)))


def datatype(term) -> Column:
    """Datatype IRI (without brackets) of a typed literal, else NULL."""
    t = _c(term)
    dt = F.regexp_extract(t, _DATATYPE, 1)
    return F.when(is_literal(t) & (dt != ""), dt)


def iri_value(term) -> Column:
    """An IRI's text without brackets; NULL for other terms."""
    t = _c(term)
    return F.when(is_iri(t), t.substr(F.lit(2), F.length(t) - 2))


def numeric_text(term) -> Column:
    """The text to read as a number: a numeric typed literal's lexical form or a bare number."""
    t = _c(term)
    return (F.when(is_literal(t) & datatype(t).isin(*NUMERIC_DATATYPES), lexical(t))
             .when(t.rlike(BARE_NUMBER), t))


def numeric_value(term) -> Column:
    """Numeric value as a double (NaN kept), NULL when the term is not a number."""
    return numeric_text(term).try_cast("double")


def comparable_number(term) -> Column:
    """Numeric value with NaN turned into NULL, for ordering comparisons."""
    v = numeric_value(term)
    return F.when(~F.isnan(v), v)


def term_compare(left, op: str, right) -> Column:
    """Compare two terms by numeric value; NULL where no comparison is possible.

    Non-numeric literals of the same datatype (and language) compare by text.
    """
    a, b = _c(left), _c(right)
    na, nb = comparable_number(a), comparable_number(b)
    la, lb = lexical(a), lexical(b)
    same_kind = (is_literal(a) & is_literal(b) & na.isNull() & nb.isNull()
                 & (F.coalesce(datatype(a), F.lit("")) == F.coalesce(datatype(b), F.lit("")))
                 & (lang(a) == lang(b)))
    ops = {
        "<": lambda x, y: x < y, "<=": lambda x, y: x <= y,
        ">": lambda x, y: x > y, ">=": lambda x, y: x >= y,
    }
    fn = ops[op]
    return F.when(na.isNotNull() & nb.isNotNull(), fn(na, nb)).when(same_kind, fn(la, lb))


def compare_to_number(term, op: str, number: float) -> Column:
    """Compare a term's numeric value with a constant; NULL when not numeric or NaN."""
    v = comparable_number(term)
    ops = {
        "<": v < F.lit(number), "<=": v <= F.lit(number),
        ">": v > F.lit(number), ">=": v >= F.lit(number),
    }
    return ops[op]


def term_equal(left, right) -> Column:
    """Term identity: the same stored string (so "1" and "1.0" differ)."""
    return _c(left) == _c(right)


def term_str(term) -> Column:
    """str(): an IRI or blank becomes a plain literal of its text; literals stay as they are."""
    t = _c(term)
    return (F.when(is_iri(t), F.concat(F.lit('"'), iri_value(t), F.lit('"')))
             .when(is_blank(t), F.concat(F.lit('"'), t, F.lit('"')))
             .otherwise(t))


def lang_matches(term, language_range: str) -> Column:
    """Basic language-range matching, ignoring case; '*' matches any non-empty tag."""
    tag = lang(term)
    rng = language_range.lower()
    if rng == "*":
        return F.coalesce(tag != "", F.lit(False))
    return F.coalesce((tag == rng) | tag.startswith(rng + "-"), F.lit(False))


def term_regex(term, pattern: str) -> Column:
    """Unanchored regular-expression search in a literal's text or an IRI's text."""
    t = _c(term)
    text = F.coalesce(lexical(t), iri_value(t))
    return text.rlike(pattern)


def effective_boolean(term) -> Column:
    """Coerce a term to a boolean: empty text, numeric zero, NaN and 'false' are false."""
    t = _c(term)
    lex = lexical(t)
    num = numeric_value(t)
    dt = datatype(t)
    return (F.when(t.isNull(), F.lit(None).cast("boolean"))
             .when(dt == XSD_BOOLEAN, lex.isin("true", "1"))
             .when(num.isNotNull(), ~(F.isnan(num) | (num == 0)))
             .when(is_literal(t), lex != "")
             .otherwise(F.lit(None).cast("boolean")))


def to_double(term) -> Column:
    """xsd:double cast of a numeric term, with no rounding."""
    return numeric_value(term)


def bound(var) -> Column:
    return _c(var).isNotNull()


def numeric_literal(value: Column, dtype: str) -> Column:
    """Build a typed numeric literal from a numeric column."""
    return F.concat(F.lit('"'), value.cast("string"), F.lit(f'"^^<{dtype}>'))


def plain_literal(value: Column) -> Column:
    return F.concat(F.lit('"'), value, F.lit('"'))


def tagged_literal(value: Column, tag: Column) -> Column:
    return F.concat(F.lit('"'), value, F.lit('"@'), F.lower(tag))


def typed_literal(value: Column, dtype: str) -> Column:
    return F.concat(F.lit('"'), value, F.lit(f'"^^<{dtype}>'))


def short_label(term) -> Column:
    """A human label: an IRI's local name, a literal's text, a blank as stored."""
    t = _c(term)
    inner = iri_value(t)
    local = F.regexp_extract(inner, r"([^#/]*)$", 1)
    iri_label = F.when(local == "", inner).otherwise(local)
    return (F.when(is_iri(t), iri_label)
             .when(is_literal(t) & t.rlike(r'(?s)^".*"'), lexical(t))
             .otherwise(t))


def percent_encode(text) -> Column:
    """RFC 3986 percent-encoding: every byte but ASCII letters, digits and -._~, upper-case hex.

    ``url_encode`` writes a space as '+' and keeps '*' and '~' differently, so
    its output is rewritten to the unreserved-set form.
    """
    enc = F.url_encode(_c(text))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return enc


def percent_decode(text) -> Column:
    """Percent-decoding that keeps '+' as '+' (URI decoding, not form decoding)."""
    protected = F.replace(_c(text), F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), _c(text))


def term_arithmetic(op: str, left, right) -> Column:
    """``+ - * /`` on the numeric values of two terms (or a term and a number).

    The result is a double with no rounding; it is NULL when an operand is
    not a number, and division by zero is NULL rather than an error.
    """
    a = numeric_value(left) if not isinstance(left, (int, float)) else F.lit(float(left))
    b = numeric_value(right) if not isinstance(right, (int, float)) else F.lit(float(right))
    ops = {"+": F.try_add, "-": F.try_subtract, "*": F.try_multiply, "/": F.try_divide}
    if op == "/":
        return F.when(b != 0, F.try_divide(a, b))
    return ops[op](a, b)
