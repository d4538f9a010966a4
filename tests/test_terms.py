from pyspark.sql import functions as F

from tripleframe.functions import terms as T
from tripleframe.functions.escaping import escape_term, unescape_text

XSD = "http://www.w3.org/2001/XMLSchema#"


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("v")).first().v


def test_numeric_value_kinds(spark):
    cases = {
        f'"7"^^<{XSD}integer>': 7.0, f'"2.5"^^<{XSD}decimal>': 2.5, f'"1e3"^^<{XSD}double>': 1000.0,
        "42": 42.0, "-0.5": -0.5, '"abc"^^<' + XSD + 'integer>': None, '"9"': None, "<http://x/9>": None,
        None: None,
    }
    for term, want in cases.items():
        assert one(spark, T.numeric_value, term) == want, term
    nan = one(spark, T.numeric_value, f'"NaN"^^<{XSD}double>')
    assert nan != nan
    assert one(spark, T.comparable_number, f'"NaN"^^<{XSD}double>') is None


def test_lexical_lang_datatype(spark):
    term = '"say "hi"@x"@EN-gb'
    assert one(spark, T.lexical, term) == 'say "hi"@x'
    assert one(spark, T.lang, term) == "en-gb"
    assert one(spark, T.lang, '"plain"') == ""
    assert one(spark, T.lang, "<http://x>") is None
    assert one(spark, T.datatype, f'"1"^^<{XSD}integer>') == f"{XSD}integer"
    assert one(spark, T.lexical, '""') == ""


def test_term_str_and_labels(spark):
    assert one(spark, T.term_str, "<http://x/a>") == '"http://x/a"'
    assert one(spark, T.term_str, "_:b1") == '"_:b1"'
    assert one(spark, T.term_str, '"v"@en') == '"v"@en'
    assert one(spark, T.short_label, "<http://x/a#frag>") == "frag"
    assert one(spark, T.short_label, "<http://x/a/>") == "http://x/a/"
    assert one(spark, T.short_label, '"t"^^<http://x#d>') == "t"
    assert one(spark, T.short_label, "_:b") == "_:b"


def test_lang_matches_and_regex(spark):
    rows = spark.createDataFrame([('"a"@en',), ('"a"@EN',), ('"a"@en-GB',), ('"a"@fr',), ('"a"',)], "t string")
    got = [r.m for r in rows.select(T.lang_matches("t", "en").alias("m")).collect()]
    assert got == [True, True, True, False, False]
    star = [r.m for r in rows.select(T.lang_matches("t", "*").alias("m")).collect()]
    assert star == [True, True, True, True, False]
    assert one(spark, lambda c: T.term_regex(c, "a[a-z]* T"), '"Xeno Tom"') is False
    assert one(spark, lambda c: T.term_regex(c, "a[a-z]* T"), '"Lara Tom"') is True
    assert one(spark, lambda c: T.term_regex(c, "(?i)lara"), '"LARA"') is True


def test_compare_numbers_and_text(spark):
    df = spark.createDataFrame([("9", "10"), (f'"b"^^<{XSD}string>', f'"a"^^<{XSD}string>'),
                                ('"x"', "5")], "a string, b string")
    got = [r.v for r in df.select(T.term_compare("a", "<", "b").alias("v")).collect()]
    assert got == [True, False, None]


def test_effective_boolean(spark):
    df = spark.createDataFrame([('""',), ('"x"',), ("0",), (f'"NaN"^^<{XSD}double>',),
                                (f'"false"^^<{XSD}boolean>',), (None,)], "t string")
    assert [r.v for r in df.select(T.effective_boolean("t").alias("v")).collect()] == \
        [False, True, False, False, False, None]


def test_percent_encoding_round_trip(spark):
    raw = "http://x.org/a b~*+é?&="
    enc = one(spark, T.percent_encode, raw)
    assert enc == "http%3A%2F%2Fx.org%2Fa%20b~%2A%2B%C3%A9%3F%26%3D"
    assert one(spark, T.percent_decode, enc) == raw
    assert one(spark, T.percent_decode, "a+b") == "a+b"


def test_escape_round_trip_with_long_literal(spark):
    long_text = 'x"\\\n\r' * 40000
    term = '"' + long_text + '"@en'
    written = one(spark, escape_term, term)
    assert "\n" not in written and written.endswith('"@en')
    inner = written[1:written.rindex('"')]
    assert one(spark, unescape_text, inner) == long_text


def test_unescape_unicode_forms(spark):
    assert one(spark, unescape_text, r"café \U0001F600 \t") == "café \U0001F600 \t"
    assert one(spark, unescape_text, r"bad \q escape") is None


def test_identity_arithmetic_and_sort_keys(spark):
    from tripleframe.operators.solutions import term_sort_keys
    df = spark.createDataFrame([('"1"', '"1.0"'), ("<a>", "<a>")], "a string, b string")
    assert [r.v for r in df.select(T.term_equal("a", "b").alias("v")).collect()] == [False, True]
    nums = spark.createDataFrame([(f'"7"^^<{XSD}integer>', "2"), (f'"7"^^<{XSD}integer>', "0"), ('"x"', "2")],
                                 "a string, b string")
    got = nums.select(T.term_arithmetic("/", "a", "b").alias("q"), T.term_arithmetic("+", "a", 1).alias("s")).collect()
    assert [(r.q, r.s) for r in got] == [(3.5, 8.0), (None, 8.0), (None, None)]
    terms = spark.createDataFrame([(t,) for t in ['"10"^^<' + XSD + 'integer>', '"9"^^<' + XSD + 'integer>',
                                                  '"b"', "<http://x>", "_:z", None]], "t string")
    ordered = [r.t for r in terms.orderBy(*term_sort_keys("t")).collect()]
    assert ordered == [None, "_:z", "<http://x>", '"9"^^<' + XSD + 'integer>', '"10"^^<' + XSD + 'integer>', '"b"']


def test_unescape_reads_escaped_backslashes_first(spark):
    assert one(spark, unescape_text, r"it\\'s") == r"it\'s"
    assert one(spark, unescape_text, r"\\U0001F600") == r"\U0001F600"
    assert one(spark, unescape_text, r"a\/b") is None
