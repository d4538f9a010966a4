"""A whole workload of pattern queries answered at once.

Queries that differ only in one constant are one query with a variable in its place:
the graph is matched once per shape, however many constants are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.operators.patterns import Pattern, is_star, match_graph, match_star
from tripleframe.plans import graph_queries as GQ
from tripleframe.session import job_dir, materialize, union_all
from tripleframe.sources.tables import read_graph_triples
from tripleframe.vocab import dv


def _asked(patterns: list[Pattern], constant: str) -> list[Pattern]:
    return [tuple("?constant" if term == constant else term for term in pattern) for pattern in patterns]


# Shape -> the predicate whose objects are the constants, and the patterns to match.
SHAPES = {
    "L": (dv("follows"), _asked(GQ.BGP_LINEAR, GQ.USER_1)),
    "S": (dv("nationality"), _asked(GQ.BGP_STAR, GQ.COUNTRY_3)),
    "F": (dv("hasGenre"), _asked(GQ.BGP_SNOWFLAKE, GQ.GENRE_2)),
    "C": (dv("nationality"), [*_asked(GQ.BGP_COMPLEX, "?k")[:-2], _asked(GQ.BGP_COMPLEX, "?k")[-2:]]),
}


def answer_workload(triples: DataFrame, shapes: dict[str, tuple[str, list]], out: str) -> DataFrame:
    """``shape``, ``constant`` and number of ``results`` of each query; solutions go to ``out``/shape.

    A constant without solutions has a row too.
    """
    counts = []
    for shape, (predicate, patterns) in shapes.items():
        matched = match_star(triples, patterns, f"{out}/{shape}_parts") if is_star(patterns) else match_graph(triples, patterns)
        solutions = materialize(matched.where("constant is not null"), f"{out}/{shape}")
        asked = triples.where((F.col("p") == predicate) & F.col("o").isNotNull()).select(F.col("o").alias("constant")).distinct()
        found = solutions.groupBy("constant").agg(F.count("*").alias("results"))
        counts.append(asked.join(found, "constant", "left").select(
            F.lit(shape).alias("shape"), "constant", F.coalesce("results", F.lit(0)).alias("results")))
    return union_all(counts)


def run_query_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solutions per query of the linear, star, snowflake and complex patterns, asked for every constant."""
    return answer_workload(read_graph_triples(spark, tables_dir), SHAPES, job_dir(spark, "workload"))


def _counts(shape: str, predicate: str, joins: str, key: str) -> str:
    return f"""
SELECT '{shape}' AS shape, c.object AS constant, coalesce(n, 0) AS results
FROM (SELECT DISTINCT object FROM graph_triples WHERE predicate = '{dv(predicate)}' AND object IS NOT NULL) c
LEFT JOIN (SELECT {key} AS object, count(*) AS n FROM {joins} GROUP BY ALL) USING (object)"""


def _table(predicate: str, name: str) -> str:
    return f"(SELECT subject AS s, object AS o FROM graph_triples WHERE predicate = '{predicate}' AND object IS NOT NULL) {name}"


_LABEL = GQ.BGP_SNOWFLAKE[1][1]
_NAME, _AGE, _EMAIL = (pattern[1] for pattern in GQ.BGP_STAR[1:])

WORKLOAD_SQL = " UNION ALL ".join([
    _counts("L", "follows", f"{_table(dv('follows'), 'f')} JOIN {_table(dv('livesIn'), 'l')} ON l.s = f.s "
            f"JOIN {_table(dv('inCountry'), 'c')} ON c.s = l.o", "f.o"),
    _counts("S", "nationality", f"{_table(dv('nationality'), 'k')} JOIN {_table(_NAME, 'n')} ON n.s = k.s "
            f"JOIN {_table(_AGE, 'a')} ON a.s = k.s JOIN {_table(_EMAIL, 'e')} ON e.s = k.s", "k.o"),
    _counts("F", "hasGenre", f"{_table(dv('hasGenre'), 'g')} JOIN {_table(_LABEL, 'l')} ON l.s = g.s "
            f"JOIN {_table(dv('includes'), 'i')} ON i.o = g.s JOIN {_table(dv('price'), 'x')} ON x.s = i.s "
            f"JOIN {_table(dv('offers'), 't')} ON t.o = i.s JOIN {_table(_LABEL, 'tl')} ON tl.s = t.s", "g.o"),
    _counts("C", "nationality", f"{_table(dv('likes'), 'l')} JOIN {_table(dv('hasReview'), 'h')} ON h.s = l.o "
            f"JOIN {_table(dv('reviewer'), 'v')} ON v.s = h.o AND v.o = l.s JOIN {_table(dv('nationality'), 'n')} ON n.s = l.s "
            f"JOIN {_table(dv('includes'), 'i')} ON i.o = l.o JOIN {_table(dv('eligibleRegion'), 'e')} ON e.s = i.s AND e.o = n.o", "n.o"),
])
