"""Accept or reject URLs: host and path rules first, character models for the rest.

The URLs that the rules decide teach two character models, one of accepted and one
of rejected URLs. Each predicts a character from the two before it and falls back
smoothly to shorter contexts where counts are few. A URL that no rule fits is
judged by the difference of its mean log-likelihoods, against a threshold set on
the URLs that the rules decide.

Everything runs as DataFrame expressions. The alphabet is fixed, so a model has at
most ``len(ALPHABET) ** 3`` entries whatever the number of URLs; it reaches the
scoring scan as one array value, and URLs are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Characters the models tell apart; digits count as 0, anything else as ~, and ^ is the start.
ALPHABET = "^abcdefghijklmnopqrstuvwxyz0./-_~"
SIZE = len(ALPHABET)
SMOOTHING = 5.0  # weight of the next shorter context, in observations
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.col(url).substr(mark + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule is a host and the beginning of a path, like ``example.org/news``. It
    fits the host and its subdomains. Among equally long rules the first wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in reversed(sorted(rules, key=lambda r: -len(r[0]))):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _trigrams(text: Column) -> Column:
    """Index of every run of three characters, with two start marks in front."""
    plain = F.regexp_replace(F.translate(text, "123456789" + UPPER, "0" * 9 + LOWER), r"[^a-z0./_-]", "~")
    return F.transform(F.sequence(F.lit(1), F.length(plain)), lambda i: _index(F.concat(F.lit("^^"), plain), i))


def _index(text: Column, i: Column) -> Column:
    codes = [F.call_function("instr", F.lit(ALPHABET), text.substr(i + k, F.lit(1))) - 1 for k in range(3)]
    return (codes[0] * SIZE + codes[1]) * SIZE + codes[2]


def log_ratios(urls: DataFrame) -> DataFrame:
    """One row with array ``ratios``: log p(accepted) - log p(rejected) per trigram index.

    ``urls`` has ``trigrams`` and ``verdict``; rows without a verdict teach nothing.
    """
    seen = (urls.where("verdict is not null").select("verdict", F.explode("trigrams").alias("code"))
            .groupBy("code").agg(F.count_if(F.col("verdict") == "allow").alias("allow"),
                                 F.count_if(F.col("verdict") == "block").alias("block")))
    grid = (urls.sparkSession.range(SIZE**3).withColumnRenamed("id", "code").join(seen, "code", "left")
            .select("code", F.expr(f"code div {SIZE * SIZE}").alias("a"), F.expr(f"code div {SIZE} % {SIZE}").alias("b"),
                    (F.col("code") % SIZE).alias("c"), F.coalesce("allow", F.lit(0)).alias("allow"),
                    F.coalesce("block", F.lit(0)).alias("block")))

    def likelihood(n: str) -> Column:
        def total(*keys: str) -> Column:
            return F.sum(n).over(Window.partitionBy(*(keys or [F.lit(0)])))

        one = (total("c") + 1) / (total() + SIZE)
        two = (total("b", "c") + SMOOTHING * one) / (total("b") + SMOOTHING)
        return (F.col(n) + SMOOTHING * two) / (total("a", "b") + SMOOTHING)

    ratios = grid.select("code", F.log(likelihood("allow") / likelihood("block")).alias("ratio"))
    return ratios.agg(F.transform(F.array_sort(F.collect_list(F.struct("code", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def threshold(scored: DataFrame) -> DataFrame:
    """One row with the score that best parts accepted from rejected URLs.

    Both classes weigh the same. Scores are counted in steps of 0.01 between -10
    and 10, so the table of levels stays small. 0 if a class is missing.
    """
    level = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))), 2)
    levels = (scored.where("verdict is not null").groupBy(level.alias("level"))
              .agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")))
    below, everything = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    error = (F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.nullif(F.sum("allow").over(everything), F.lit(0))
             + 1 - F.coalesce(F.sum("block").over(below), F.lit(0)) / F.nullif(F.sum("block").over(everything), F.lit(0)))
    return (levels.select("level", error.alias("error"))
            .agg(F.coalesce(F.min_by("level", F.struct("error", "level")), F.lit(0.0)).alias("threshold")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    Existing columns of those names are replaced. ``rule`` is null where the
    models decide. A null URL, or one without ``://``, has an empty host and path
    and a score of 0.
    """
    host, path = split_url(url)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "score", "verdict", "trigrams")]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    text = F.concat("host", "path")
    parts = parts.select("*", rule.alias("rule"), verdict.alias("verdict"),
                         F.when(F.length(text) > 0, _trigrams(text)).otherwise(F.array().cast("array<int>")).alias("trigrams"))
    model = log_ratios(parts.select("trigrams", "verdict")).scalar()

    def scored(rows: DataFrame) -> DataFrame:
        rows = rows.select("*", model.alias("_ratios"))
        total = F.aggregate("trigrams", F.lit(0.0), lambda s, i: s + F.get("_ratios", i))
        return rows.withColumn("score", total / F.greatest(F.size("trigrams"), F.lit(1))).drop("_ratios", "trigrams")

    limit = threshold(scored(parts.select("trigrams", "verdict"))).scalar()
    judged = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return scored(parts).withColumn("verdict", F.coalesce("verdict", judged))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "score")
