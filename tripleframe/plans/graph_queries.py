"""Graph-pattern jobs over the social-commerce triple table.

Each job takes ``(spark, tables_dir)``, opens ``graph_triples`` there as
``s, p, o, source`` and returns a lazy DataFrame. Constants in the patterns
reach the Parquet scan as pushed filters; everything else is joins, filters
and aggregates that Catalyst and adaptive execution plan as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.functions import terms as T
from tripleframe.operators import patterns as P
from tripleframe.operators import solutions as S
from tripleframe.operators.federation import scope_blank_nodes
from tripleframe.operators.fragments import page_of
from tripleframe.session import job_dir, task_count
from tripleframe.sources.tables import read_graph_triples
from tripleframe.vocab import dv, entity, pn, rdfs

USER_1 = entity("user", 1)
USER_2 = entity("user", 2)
PRODUCT_1 = entity("product", 1)
COUNTRY_3 = entity("country", 3)
GENRE_2 = entity("genre", 2)
FOLLOWS = dv("follows")

# Lookup requests over (subject, predicate, object); None means "any value".
LOOKUP_REQUESTS = {
    1: (None, None, None),
    2: (USER_1, None, None),
    3: (None, FOLLOWS, None),
    4: (None, None, USER_2),
    5: (USER_1, FOLLOWS, None),
    6: (USER_1, None, USER_2),
    7: (None, FOLLOWS, USER_2),
    8: (USER_1, FOLLOWS, USER_2),
}


def _graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_graph_triples(spark, tables_dir)


def request_condition(request: tuple, columns=("s", "p", "o")):
    conds = [F.col(c) == F.lit(v) for v, c in zip(request, columns) if v is not None]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def count_requests(triples: DataFrame, requests: dict[int, tuple],
                   columns=("s", "p", "o"), key: str = "request") -> DataFrame:
    """Exact match counts for many lookup requests in a single scan."""
    aggs = [F.count_if(request_condition(r, columns)).alias(f"r{i}") for i, r in requests.items()]
    wide = triples.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias(key), F.col(f"r{i}").cast("long").alias("total"))
        for i in requests]))
    return wide.select(stacked)


def find_requests(triples: DataFrame, requests: dict[int, tuple],
                  columns=("s", "p", "o")) -> DataFrame:
    """Every matching row for every request, from one scan: a row is emitted once
    per request it satisfies."""
    ids = F.array_compact(F.array(*[
        F.when(request_condition(r, columns), F.lit(i)) for i, r in requests.items()]))
    exploded = triples.select(F.explode(ids).alias("request"), *columns)
    return exploded.withColumn("request", F.col("request").cast("int"))


# ---------------------------------------------------------------- lookups

def count_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts of the eight lookup shapes; request 1 is the graph's size."""
    return count_requests(_graph(spark, tables_dir), LOOKUP_REQUESTS)


def find_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matching rows of the eight lookup shapes, repeats kept."""
    return find_requests(_graph(spark, tables_dir), LOOKUP_REQUESTS)


def pattern_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match counts of several patterns in one pass, to choose a join order."""
    patterns = {
        1: (None, dv("likes"), None),
        2: (None, dv("hasReview"), None),
        3: (None, dv("reviewer"), None),
        4: (None, dv("nationality"), None),
        5: (None, dv("includes"), None),
        6: (None, dv("eligibleRegion"), entity("country", 0)),
    }
    return count_requests(_graph(spark, tables_dir), patterns, key="pattern")


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per pattern and source (zeros included) plus a per-pattern sum."""
    patterns = {
        1: (None, dv("makesPurchase"), None),
        2: (None, dv("purchaseFor"), PRODUCT_1),
        3: (None, pn("name"), None),
    }
    g = _graph(spark, tables_dir)
    per_source = g.rollup("source").agg(*[
        F.count_if(request_condition(r)).alias(f"r{i}") for i, r in patterns.items()])
    return per_source.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("pattern"), F.col("source"),
                 F.col(f"r{i}").cast("long").alias("total"))
        for i in patterns])))


def match_pattern_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who follow themselves: the pattern (?x, follows, ?x)."""
    return P.match_pattern(_graph(spark, tables_dir), ("?x", FOLLOWS, "?x"))


def ask_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any user follows themselves."""
    return S.ask(P.match_pattern(_graph(spark, tables_dir), ("?x", FOLLOWS, "?x")))


# ------------------------------------------------------- basic graph patterns

BGP_LINEAR = [("?u", FOLLOWS, USER_1), ("?u", dv("livesIn"), "?c"), ("?c", dv("inCountry"), "?k")]
BGP_STAR = [("?u", dv("nationality"), COUNTRY_3), ("?u", pn("name"), "?n"), ("?u", pn("age"), "?a"),
            ("?u", pn("email"), "?e")]
BGP_SNOWFLAKE = [("?p", dv("hasGenre"), GENRE_2), ("?p", rdfs("label"), "?l"),
                 ("?o", dv("includes"), "?p"), ("?o", dv("price"), "?x"),
                 ("?t", dv("offers"), "?o"), ("?t", rdfs("label"), "?tl")]
BGP_COMPLEX = [("?p", dv("hasReview"), "?r"), ("?r", dv("reviewer"), "?u"), ("?u", dv("likes"), "?p"),
               ("?u", dv("nationality"), "?k"), ("?o", dv("includes"), "?p"),
               ("?o", dv("eligibleRegion"), "?k")]


def bgp_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers of a hot user, their city and its country."""
    return P.match_graph(_graph(spark, tables_dir), BGP_LINEAR).select("u", "c", "k")


def bgp_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, age and email of users of one nationality."""
    return P.match_star(_graph(spark, tables_dir), BGP_STAR, job_dir(spark, "star")).select("u", "n", "a", "e")


def bgp_snowflake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of one genre with their offers, prices and retailers."""
    return P.match_graph(_graph(spark, tables_dir), BGP_SNOWFLAKE).select("p", "l", "o", "x", "t", "tl")


def bgp_complex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who reviewed a product they like, with an offer of it eligible in their country."""
    # Offers join on product and country together, so a popular product does not multiply rows.
    *users, includes, region = BGP_COMPLEX
    return P.match_graph(_graph(spark, tables_dir), [*users, [includes, region]]).select("u", "p", "r", "k", "o")


def cross_patterns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product of a user's names and a product's labels (no shared variable)."""
    g = _graph(spark, tables_dir)
    return P.cross_patterns(g, [(USER_1, pn("name"), "?n")], [(PRODUCT_1, rdfs("label"), "?l")])


def optional_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named users, extended with ages of 65 or more where present."""
    g = _graph(spark, tables_dir)
    left = P.match_pattern(g, ("?u", pn("name"), "?n"))
    ages = P.match_pattern(g, ("?u", pn("age"), "?a")).where(
        F.coalesce(T.compare_to_number("a", ">=", 65), F.lit(False)))
    return P.optional(left, ages).select("u", "n", "a")


def without_match_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named users who have no email triple at all."""
    g = _graph(spark, tables_dir)
    names = P.match_pattern(g, ("?u", pn("name"), "?n"))
    emails = P.match_pattern(g, ("?u", pn("email"), None))
    return P.without_match(names, emails, on=["u"])


def theta_match_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow links from an older user to a younger one."""
    g = _graph(spark, tables_dir)
    pats = [("?u", FOLLOWS, "?v"), ("?u", pn("age"), "?a"), ("?v", pn("age"), "?b")]
    cond = F.coalesce(T.comparable_number("a") > T.comparable_number("b"), F.lit(False))
    return P.theta_match(g, pats, cond).select("u", "v", "a", "b")


def join_pattern_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named users with an optional city, extended with the city's country.

    A user whose city is unbound takes every country link's city.
    """
    g = _graph(spark, tables_dir)
    left = P.optional(P.match_pattern(g, ("?u", pn("name"), "?n")),
                      P.match_pattern(g, ("?u", dv("livesIn"), "?c")))
    return P.join_pattern(left, g, ("?c", dv("inCountry"), "?k"), nullable=["c"]).select("u", "n", "c", "k")


def union_bindings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails and home cities of users, as one bag of solutions."""
    g = _graph(spark, tables_dir)
    return S.union_bindings(P.match_pattern(g, ("?u", pn("email"), "?x")),
                            P.match_pattern(g, ("?u", dv("livesIn"), "?c"))).select("u", "x", "c")


def select_vars_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names projected with an unknown variable, which stays NULL."""
    g = _graph(spark, tables_dir)
    return S.select_vars(P.match_pattern(g, ("?u", pn("name"), "?n")), ["?n", "?missing"])


def filter_bindings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings numerically above 8; NaN and non-numbers are errors and drop the row."""
    g = _graph(spark, tables_dir)
    ratings = P.match_pattern(g, ("?r", dv("rating"), "?v"))
    return S.filter_bindings(ratings, T.compare_to_number("v", ">", 8))


def _names_with_email(g: DataFrame) -> DataFrame:
    return P.optional(P.match_pattern(g, ("?u", pn("name"), "?n")),
                      P.match_pattern(g, ("?u", pn("email"), "?e")))


def distinct_bindings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (name, email) pairs; an unbound email equals another unbound one."""
    return S.distinct_bindings(_names_with_email(_graph(spark, tables_dir)).select("n", "e"))


def _numeric_first_keys(term: str):
    v = T.comparable_number(term)
    return [F.when(v.isNotNull(), 0).otherwise(1).asc(), v.desc_nulls_last()]


def order_by_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings by numeric value, highest first, then non-numeric ones, with positions."""
    ratings = P.match_pattern(_graph(spark, tables_dir), ("?r", dv("rating"), "?v"))
    keys = _numeric_first_keys("v") + [F.col("r").asc(), F.col("v").asc()]
    return S.assign_positions(ratings, keys).select("pos", "r", "v")


def top_k_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users 11 to 110 by age, oldest first."""
    ages = P.match_pattern(_graph(spark, tables_dir), ("?u", pn("age"), "?a"))
    ages = ages.where(T.comparable_number("a").isNotNull())
    keys = [T.comparable_number("a").desc(), F.col("u").asc(), F.col("a").asc()]
    return S.slice_rows(ages, keys, offset=10, limit=100).select("pos", "u", "a")


def page_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 (positions 201-300) of the likes of product 1, ordered by s, p, o."""
    g = _graph(spark, tables_dir)
    return page_of(g, (None, dv("likes"), PRODUCT_1), page=3, page_size=100)


def describe_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing triples of the products user 1 likes, each once."""
    g = _graph(spark, tables_dir)
    liked = P.match_pattern(g, (USER_1, dv("likes"), "?p"))
    return S.describe(g, liked, "p")


def construct_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New likedBy and contact triples from likes and optional emails."""
    g = _graph(spark, tables_dir)
    sols = P.optional(P.match_pattern(g, ("?u", dv("likes"), "?p")),
                      P.match_pattern(g, ("?u", pn("email"), "?e")))
    template = [("?p", dv("likedBy"), "?u"), ("?u", dv("contact"), "?e")]
    return S.construct(sols, template)


def liked_or_reviewed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 labelled products user 1 liked or reviewed, by label."""
    g = _graph(spark, tables_dir)
    liked = P.match_pattern(g, (USER_1, dv("likes"), "?p"))
    reviewed = P.match_graph(g, [("?r", dv("reviewer"), USER_1), ("?p", dv("hasReview"), "?r")]).select("p")
    products = S.union_bindings(liked, reviewed)
    labelled = P.join_bindings(products, P.match_pattern(g, ("?p", rdfs("label"), "?l")))
    distinct = S.distinct_bindings(labelled.select("p", "l"))
    return S.slice_rows(distinct, [F.col("l").asc(), F.col("p").asc()], 0, 20).select("pos", "p", "l")


def optional_filter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of country 3 whose name starts with K, with optional email, first 50 by name."""
    g = _graph(spark, tables_dir)
    users = P.match_graph(g, [("?u", dv("nationality"), COUNTRY_3), ("?u", pn("name"), "?n")])
    users = users.where(F.coalesce(T.lexical("n").startswith("K"), F.lit(False)))
    sols = P.optional(users, P.match_pattern(g, ("?u", pn("email"), "?e")))
    keys = [F.col("n").asc(), F.col("u").asc(), F.col("e").asc_nulls_first()]
    return S.slice_rows(sols, keys, 0, 50).select("pos", "u", "n", "e")


# ------------------------------------------------------------- functions

def term_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price arithmetic on numeric literals; division by zero is NULL."""
    g = _graph(spark, tables_dir)
    sols = P.match_graph(g, [("?o", dv("price"), "?x"), ("?o", dv("validThrough"), "?d")])
    x = T.numeric_value("x")
    return sols.select(
        "o", "x",
        F.try_subtract(T.term_arithmetic("*", 2, "x"), F.lit(1.0)).alias("doubled"),
        F.when((x - x != 0) & ~F.isnan(x - x), x / (x - x)).alias("share"),
        T.term_arithmetic("/", "x", 4).alias("ratio"))


def term_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term identity between follower and followed."""
    sols = P.match_pattern(_graph(spark, tables_dir), ("?u", FOLLOWS, "?v"))
    same = T.term_equal("u", "v")
    return sols.select("u", "v", same.alias("same"), (~same).alias("differ"))


def term_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each age is 18 or more, NULL where it is not a number."""
    sols = P.match_pattern(_graph(spark, tables_dir), ("?u", pn("age"), "?a"))
    return sols.select("u", "a", T.compare_to_number("a", ">=", 18).alias("adult"))


def term_logic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(NOT young) OR name starts with K, in three-valued logic."""
    g = _graph(spark, tables_dir)
    sols = P.optional(P.match_pattern(g, ("?u", pn("name"), "?n")),
                      P.match_pattern(g, ("?u", pn("age"), "?a")))
    young = T.compare_to_number("a", "<", 30)
    starts_k = T.lexical("n").startswith("K")
    return sols.select("u", "n", "a", ((~young) | starts_k).alias("value"))


def _captions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.match_pattern(_graph(spark, tables_dir), ("?p", dv("caption"), "?c"))


def term_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each caption's language tag in lower case."""
    return _captions(spark, tables_dir).select("p", "c", T.lang("c").alias("lang"))


def term_lang_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions in English, any region."""
    return _captions(spark, tables_dir).where(T.lang_matches("c", "en")).select("p", "c")


def term_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names containing a match of ``a[a-z]* T``."""
    sols = P.match_pattern(_graph(spark, tables_dir), ("?u", pn("name"), "?n"))
    return sols.where(F.coalesce(T.lexical("n").rlike("a[a-z]* T"), F.lit(False))).select("u", "n")


def term_str(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The objects of user 1 turned into literals."""
    sols = P.match_pattern(_graph(spark, tables_dir), (USER_1, "?p", "?o"))
    return sols.select("p", "o", T.term_str("o").alias("str"))


def term_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings cast to doubles with no rounding; NaN stays NaN."""
    sols = P.match_pattern(_graph(spark, tables_dir), ("?r", dv("rating"), "?v"))
    return sols.select("r", "v", T.to_double("v").alias("d"))


def term_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each named user's optional email is bound."""
    sols = _names_with_email(_graph(spark, tables_dir))
    return sols.select("u", "n", "e", T.bound("e").alias("has_email"))


# ------------------------------------------------------------- federation

def federate_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph as a bag union of its sources, blank labels scoped per source."""
    return scope_blank_nodes(_graph(spark, tables_dir)).select("s", "p", "o", "source")


def federated_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers of product 1 and their names, across sources."""
    fed = scope_blank_nodes(_graph(spark, tables_dir))
    pats = [("?u", dv("makesPurchase"), "?b"), ("?b", dv("purchaseFor"), PRODUCT_1),
            ("?u", pn("name"), "?n")]
    return P.match_graph(fed, pats).select("u", "b", "n")



def void_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per predicate: triples, distinct subjects and distinct objects (VoID property partitions).

    These are the statistics a fragment server publishes and a join planner
    reads. Distinct counts are exact: the terms are dealt out by predicate and term,
    so a hot predicate is spread over many tasks and none holds more than its share.
    """
    g = _graph(spark, tables_dir)
    used = g.select("p", F.posexplode(F.array("s", "o")).alias("slot", "term"))
    terms = (used.repartition(2 * task_count(g), "p", "slot", "term")
             .groupBy("p", "slot", "term").agg(F.count(F.lit(1)).alias("n")))
    is_subject, known = F.col("slot") == 0, F.col("term").isNotNull()
    return terms.groupBy(F.col("p").alias("predicate")).agg(
        F.sum(F.when(is_subject, F.col("n"))).alias("triples"),
        F.count_if(is_subject & known).alias("distinct_subjects"),
        F.count_if(~is_subject & known).alias("distinct_objects"))

# ------------------------------------------------- reference SQL (DuckDB)
# Each constant states what one query above returns, over the original
# ``graph_triples(subject, predicate, object, source)`` table, sharing no code
# with the DataFrame plans.

_DV = "http://data.example.org/vocab#"
_PN = "http://people.example.net/ns#"
_XSD = "http://www.w3.org/2001/XMLSchema#"


def _num_sql(x: str) -> str:
    """SQL for a term's numeric value (NaN kept); NULL when not a number."""
    return (f"(CASE WHEN {x} LIKE '\"%' AND regexp_extract({x}, '(?s)\"\\^\\^<([^\"]*)>$', 1) IN "
            f"('{_XSD}integer', '{_XSD}decimal', '{_XSD}double') "
            f"THEN TRY_CAST(regexp_extract({x}, '(?s)^\"(.*)\"', 1) AS DOUBLE) "
            f"WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


def _cmp_sql(x: str) -> str:
    """Numeric value with NaN as NULL."""
    return f"(CASE WHEN isnan({_num_sql(x)}) THEN NULL ELSE {_num_sql(x)} END)"


def _lex_sql(x: str) -> str:
    return f"(CASE WHEN {x} LIKE '\"%' THEN regexp_extract({x}, '(?s)^\"(.*)\"', 1) END)"


def _pat(pred: str, s: str = "subject", o: str = "object", name: str = "t") -> str:
    return (f"(SELECT subject AS {s}, object AS {o} FROM graph_triples "
            f"WHERE predicate = '<{pred}>' AND subject IS NOT NULL AND object IS NOT NULL) {name}")


COUNT_PATTERN_SQL = """
SELECT r.request, COUNT(g.subject) AS total FROM (VALUES
 (1, NULL, NULL, NULL), (2, '<http://data.example.org/user/1>', NULL, NULL),
 (3, NULL, '<http://data.example.org/vocab#follows>', NULL), (4, NULL, NULL, '<http://data.example.org/user/2>'),
 (5, '<http://data.example.org/user/1>', '<http://data.example.org/vocab#follows>', NULL),
 (6, '<http://data.example.org/user/1>', NULL, '<http://data.example.org/user/2>'),
 (7, NULL, '<http://data.example.org/vocab#follows>', '<http://data.example.org/user/2>'),
 (8, '<http://data.example.org/user/1>', '<http://data.example.org/vocab#follows>', '<http://data.example.org/user/2>')
) r(request, cs, cp, co)
LEFT JOIN graph_triples g ON (r.cs IS NULL OR g.subject = r.cs) AND (r.cp IS NULL OR g.predicate = r.cp)
  AND (r.co IS NULL OR g.object = r.co)
GROUP BY r.request
"""

FIND_TRIPLES_SQL = """
SELECT r.request, g.subject AS s, g.predicate AS p, g.object AS o FROM (VALUES
 (1, NULL, NULL, NULL), (2, '<http://data.example.org/user/1>', NULL, NULL),
 (3, NULL, '<http://data.example.org/vocab#follows>', NULL), (4, NULL, NULL, '<http://data.example.org/user/2>'),
 (5, '<http://data.example.org/user/1>', '<http://data.example.org/vocab#follows>', NULL),
 (6, '<http://data.example.org/user/1>', NULL, '<http://data.example.org/user/2>'),
 (7, NULL, '<http://data.example.org/vocab#follows>', '<http://data.example.org/user/2>'),
 (8, '<http://data.example.org/user/1>', '<http://data.example.org/vocab#follows>', '<http://data.example.org/user/2>')
) r(request, cs, cp, co)
JOIN graph_triples g ON (r.cs IS NULL OR g.subject = r.cs) AND (r.cp IS NULL OR g.predicate = r.cp)
  AND (r.co IS NULL OR g.object = r.co)
"""

PATTERN_CARDINALITIES_SQL = f"""
SELECT r.pattern, COUNT(g.subject) AS total FROM (VALUES
 (1, '<{_DV}likes>', NULL), (2, '<{_DV}hasReview>', NULL), (3, '<{_DV}reviewer>', NULL),
 (4, '<{_DV}nationality>', NULL), (5, '<{_DV}includes>', NULL),
 (6, '<{_DV}eligibleRegion>', '<http://data.example.org/country/0>')) r(pattern, cp, co)
LEFT JOIN graph_triples g ON g.predicate = r.cp AND (r.co IS NULL OR g.object = r.co)
GROUP BY r.pattern
"""

SOURCE_COVERAGE_SQL = f"""
WITH pats(pattern, cp, co) AS (VALUES (1, '<{_DV}makesPurchase>', NULL),
  (2, '<{_DV}purchaseFor>', '<http://data.example.org/product/1>'), (3, '<{_PN}name>', NULL)),
srcs AS (SELECT DISTINCT source FROM graph_triples),
per AS (
  SELECT pats.pattern, srcs.source,
         (SELECT COUNT(*) FROM graph_triples g WHERE g.source = srcs.source AND g.predicate = pats.cp
            AND (pats.co IS NULL OR g.object = pats.co)) AS total
  FROM pats CROSS JOIN srcs)
SELECT pattern, source, total FROM per
UNION ALL SELECT pattern, NULL, SUM(total)::BIGINT FROM per GROUP BY pattern
"""

MATCH_PATTERN_SQL = f"""
SELECT subject AS x FROM graph_triples
WHERE predicate = '<{_DV}follows>' AND subject = object
"""

ASK_PATTERN_SQL = f"""
SELECT EXISTS (SELECT 1 FROM graph_triples WHERE predicate = '<{_DV}follows>' AND subject = object) AS answer
"""

BGP_LINEAR_SQL = f"""
SELECT a.u, b.c, k.k FROM {_pat(_DV + 'follows', 'u', 'x', 'a')}
JOIN {_pat(_DV + 'livesIn', 'u', 'c', 'b')} ON a.u = b.u
JOIN {_pat(_DV + 'inCountry', 'c', 'k', 'k')} ON b.c = k.c
WHERE a.x = '<http://data.example.org/user/1>'
"""

BGP_STAR_SQL = f"""
SELECT n.u, n.n, a.a, e.e FROM {_pat(_PN + 'name', 'u', 'n', 'n')}
JOIN {_pat(_PN + 'age', 'u', 'a', 'a')} ON n.u = a.u
JOIN {_pat(_PN + 'email', 'u', 'e', 'e')} ON n.u = e.u
JOIN {_pat(_DV + 'nationality', 'u', 'k', 'k')} ON n.u = k.u
WHERE k.k = '<http://data.example.org/country/3>'
"""

BGP_SNOWFLAKE_SQL = f"""
SELECT g.p, l.l, i.o, x.x, t.t, tl.tl FROM {_pat(_DV + 'hasGenre', 'p', 'genre', 'g')}
JOIN {_pat('http://www.w3.org/2000/01/rdf-schema#label', 'p', 'l', 'l')} ON g.p = l.p
JOIN {_pat(_DV + 'includes', 'o', 'p', 'i')} ON i.p = g.p
JOIN {_pat(_DV + 'price', 'o', 'x', 'x')} ON x.o = i.o
JOIN {_pat(_DV + 'offers', 't', 'o', 't')} ON t.o = i.o
JOIN {_pat('http://www.w3.org/2000/01/rdf-schema#label', 't', 'tl', 'tl')} ON tl.t = t.t
WHERE g.genre = '<http://data.example.org/genre/2>'
"""

BGP_COMPLEX_SQL = f"""
SELECT l.u, l.p, h.r, n.k, i.o FROM {_pat(_DV + 'likes', 'u', 'p', 'l')}
JOIN {_pat(_DV + 'hasReview', 'p', 'r', 'h')} ON h.p = l.p
JOIN {_pat(_DV + 'reviewer', 'r', 'u', 'v')} ON v.r = h.r AND v.u = l.u
JOIN {_pat(_DV + 'nationality', 'u', 'k', 'n')} ON n.u = l.u
JOIN {_pat(_DV + 'includes', 'o', 'p', 'i')} ON i.p = l.p
JOIN {_pat(_DV + 'eligibleRegion', 'o', 'k', 'e')} ON e.o = i.o AND e.k = n.k
"""

CROSS_PATTERNS_SQL = f"""
SELECT a.object AS n, b.object AS l FROM graph_triples a, graph_triples b
WHERE a.subject = '<http://data.example.org/user/1>' AND a.predicate = '<{_PN}name>' AND a.object IS NOT NULL
  AND b.subject = '<http://data.example.org/product/1>'
  AND b.predicate = '<http://www.w3.org/2000/01/rdf-schema#label>' AND b.object IS NOT NULL
"""

OPTIONAL_MATCH_SQL = f"""
SELECT n.u, n.n, a.a FROM {_pat(_PN + 'name', 'u', 'n', 'n')}
LEFT JOIN (SELECT * FROM {_pat(_PN + 'age', 'u', 'a', 'x')} WHERE {_cmp_sql('x.a')} >= 65) a ON a.u = n.u
"""

WITHOUT_MATCH_SQL = f"""
SELECT n.u, n.n FROM {_pat(_PN + 'name', 'u', 'n', 'n')}
WHERE NOT EXISTS (SELECT 1 FROM graph_triples g WHERE g.subject = n.u AND g.predicate = '<{_PN}email>')
"""

THETA_MATCH_SQL = f"""
SELECT f.u, f.v, a.a, b.b FROM {_pat(_DV + 'follows', 'u', 'v', 'f')}
JOIN {_pat(_PN + 'age', 'u', 'a', 'a')} ON a.u = f.u
JOIN {_pat(_PN + 'age', 'v', 'b', 'b')} ON b.v = f.v
WHERE {_cmp_sql('a.a')} > {_cmp_sql('b.b')}
"""

JOIN_PATTERN_SQL = f"""
WITH lft AS (SELECT n.u, n.n, c.c FROM {_pat(_PN + 'name', 'u', 'n', 'n')}
             LEFT JOIN {_pat(_DV + 'livesIn', 'u', 'c', 'c')} ON c.u = n.u),
rgt AS (SELECT * FROM {_pat(_DV + 'inCountry', 'c', 'k', 'r')})
SELECT lft.u, lft.n, rgt.c, rgt.k FROM lft JOIN rgt ON lft.c IS NULL OR lft.c = rgt.c
"""

UNION_BINDINGS_SQL = f"""
SELECT u, x, NULL AS c FROM {_pat(_PN + 'email', 'u', 'x', 'a')}
UNION ALL SELECT u, NULL, c FROM {_pat(_DV + 'livesIn', 'u', 'c', 'b')}
"""

SELECT_VARS_SQL = f"""
SELECT n, NULL AS missing FROM {_pat(_PN + 'name', 'u', 'n', 'a')}
"""

FILTER_BINDINGS_SQL = f"""
SELECT r, v FROM {_pat(_DV + 'rating', 'r', 'v', 'a')} WHERE {_cmp_sql('v')} > 8
"""

DISTINCT_BINDINGS_SQL = f"""
SELECT DISTINCT n.n, e.e FROM {_pat(_PN + 'name', 'u', 'n', 'n')}
LEFT JOIN {_pat(_PN + 'email', 'u', 'e', 'e')} ON e.u = n.u
"""

ORDER_BY_TERMS_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY {_cmp_sql('v')} IS NULL, {_cmp_sql('v')} DESC, r, v) AS pos, r, v
FROM {_pat(_DV + 'rating', 'r', 'v', 'a')}
"""

TOP_K_BINDINGS_SQL = f"""
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY {_cmp_sql('a')} DESC, u, a) AS pos, u, a
  FROM {_pat(_PN + 'age', 'u', 'a', 'x')} WHERE {_cmp_sql('a')} IS NOT NULL)
WHERE pos BETWEEN 11 AND 110
"""

PAGE_TRIPLES_SQL = f"""
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY subject, predicate, object) AS pos, subject AS s, predicate AS p, object AS o
  FROM graph_triples WHERE predicate = '<{_DV}likes>' AND object = '<http://data.example.org/product/1>')
WHERE pos BETWEEN 201 AND 300
"""

DESCRIBE_RESOURCES_SQL = f"""
SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM graph_triples
WHERE subject IN (SELECT object FROM graph_triples
                  WHERE subject = '<http://data.example.org/user/1>' AND predicate = '<{_DV}likes>')
"""

CONSTRUCT_GRAPH_SQL = f"""
WITH sol AS (SELECT l.u, l.p, e.e FROM {_pat(_DV + 'likes', 'u', 'p', 'l')}
             LEFT JOIN {_pat(_PN + 'email', 'u', 'e', 'e')} ON e.u = l.u)
SELECT DISTINCT p AS s, '<{_DV}likedBy>' AS p, u AS o FROM sol
UNION SELECT DISTINCT u, '<{_DV}contact>', e FROM sol WHERE e IS NOT NULL
"""

LIKED_OR_REVIEWED_SQL = f"""
WITH prods AS (
  SELECT object AS p FROM graph_triples WHERE subject = '<http://data.example.org/user/1>'
    AND predicate = '<{_DV}likes>' AND object IS NOT NULL
  UNION ALL
  SELECT h.subject FROM graph_triples r JOIN graph_triples h ON h.object = r.subject
  WHERE r.predicate = '<{_DV}reviewer>' AND r.object = '<http://data.example.org/user/1>'
    AND h.predicate = '<{_DV}hasReview>' AND h.subject IS NOT NULL),
lab AS (SELECT DISTINCT prods.p, l.object AS l FROM prods JOIN graph_triples l ON l.subject = prods.p
        WHERE l.predicate = '<http://www.w3.org/2000/01/rdf-schema#label>' AND l.object IS NOT NULL)
SELECT * FROM (SELECT ROW_NUMBER() OVER (ORDER BY l, p) AS pos, p, l FROM lab) WHERE pos <= 20
"""

OPTIONAL_FILTER_SQL = f"""
WITH users AS (
  SELECT k.u, n.n FROM {_pat(_DV + 'nationality', 'u', 'k', 'k')}
  JOIN {_pat(_PN + 'name', 'u', 'n', 'n')} ON n.u = k.u
  WHERE k.k = '<http://data.example.org/country/3>' AND starts_with({_lex_sql('n.n')}, 'K')),
sol AS (SELECT users.u, users.n, e.e FROM users LEFT JOIN {_pat(_PN + 'email', 'u', 'e', 'e')} ON e.u = users.u)
SELECT * FROM (SELECT ROW_NUMBER() OVER (ORDER BY n, u, e NULLS FIRST) AS pos, u, n, e FROM sol) WHERE pos <= 50
"""

TERM_ARITHMETIC_SQL = f"""
SELECT p.o, p.x, 2 * {_num_sql('p.x')} - 1 AS doubled, NULL::DOUBLE AS share, {_num_sql('p.x')} / 4 AS ratio
FROM {_pat(_DV + 'price', 'o', 'x', 'p')} JOIN {_pat(_DV + 'validThrough', 'o', 'd', 'd')} ON d.o = p.o
"""

TERM_EQUALITY_SQL = f"""
SELECT u, v, u = v AS same, u <> v AS differ FROM {_pat(_DV + 'follows', 'u', 'v', 'f')}
"""

TERM_COMPARISON_SQL = f"""
SELECT u, a, {_cmp_sql('a')} >= 18 AS adult FROM {_pat(_PN + 'age', 'u', 'a', 'x')}
"""

TERM_LOGIC_SQL = f"""
SELECT n.u, n.n, a.a, (NOT ({_cmp_sql('a.a')} < 30)) OR starts_with({_lex_sql('n.n')}, 'K') AS value
FROM {_pat(_PN + 'name', 'u', 'n', 'n')} LEFT JOIN {_pat(_PN + 'age', 'u', 'a', 'a')} ON a.u = n.u
"""

TERM_LANG_SQL = f"""
SELECT p, c, CASE WHEN c LIKE '"%' THEN lower(regexp_extract(c, '(?s)^".*"@([^"]*)$', 1)) END AS lang
FROM {_pat(_DV + 'caption', 'p', 'c', 'x')}
"""

TERM_LANG_MATCHES_SQL = f"""
SELECT p, c FROM {_pat(_DV + 'caption', 'p', 'c', 'x')}
WHERE lower(regexp_extract(c, '(?s)^".*"@([^"]*)$', 1)) = 'en'
   OR starts_with(lower(regexp_extract(c, '(?s)^".*"@([^"]*)$', 1)), 'en-')
"""

TERM_REGEX_SQL = f"""
SELECT u, n FROM {_pat(_PN + 'name', 'u', 'n', 'x')} WHERE regexp_matches({_lex_sql('n')}, 'a[a-z]* T')
"""

TERM_STR_SQL = """
SELECT predicate AS p, object AS o,
  CASE WHEN object LIKE '<%>' THEN '"' || substr(object, 2, length(object) - 2) || '"'
       WHEN object LIKE '\\_:%' ESCAPE '\\' THEN '"' || object || '"' ELSE object END AS str
FROM graph_triples WHERE subject = '<http://data.example.org/user/1>' AND object IS NOT NULL
  AND predicate IS NOT NULL
"""

TERM_TO_DOUBLE_SQL = f"""
SELECT r, v, {_num_sql('v')} AS d FROM {_pat(_DV + 'rating', 'r', 'v', 'x')}
"""

TERM_BOUND_SQL = f"""
SELECT n.u, n.n, e.e, e.e IS NOT NULL AS has_email FROM {_pat(_PN + 'name', 'u', 'n', 'n')}
LEFT JOIN {_pat(_PN + 'email', 'u', 'e', 'e')} ON e.u = n.u
"""

FEDERATE_SOURCES_SQL = """
SELECT CASE WHEN subject LIKE '\\_:%' ESCAPE '\\' THEN '_:' || source || '_' || substr(subject, 3) ELSE subject END AS s,
       predicate AS p,
       CASE WHEN object LIKE '\\_:%' ESCAPE '\\' THEN '_:' || source || '_' || substr(object, 3) ELSE object END AS o,
       source
FROM graph_triples
"""

FEDERATED_MATCH_SQL = f"""
WITH fed AS ({FEDERATE_SOURCES_SQL})
SELECT m.s AS u, m.o AS b, n.o AS n FROM fed m
JOIN fed f ON f.s = m.o JOIN fed n ON n.s = m.s
WHERE m.p = '<{_DV}makesPurchase>' AND f.p = '<{_DV}purchaseFor>' AND f.o = '<http://data.example.org/product/1>'
  AND n.p = '<{_PN}name>' AND n.o IS NOT NULL AND m.o IS NOT NULL AND m.s IS NOT NULL
"""

VOID_STATISTICS_SQL = """
SELECT predicate, count(*) AS triples, count(DISTINCT subject) AS distinct_subjects,
       count(DISTINCT object) AS distinct_objects
FROM graph_triples GROUP BY predicate
"""
