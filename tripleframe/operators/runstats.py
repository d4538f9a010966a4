"""Latency analytics over a table of query timings, and client run summaries.

Timing rows have ``system, scale, template, query_class, instance, seconds``
(plus ``log_file, line_no``). Averages are plain aggregates with partial
aggregation before the shuffle. Exact quantiles, ranks and trimming need
positions within a group; those come from :func:`assign_positions`, which
range-partitions the sort, so one very large group is still spread over many
tasks instead of being collected into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframe.operators.solutions import assign_positions

QUERY_KEYS = ["system", "scale", "template", "instance"]


def latency_means(timings: DataFrame) -> DataFrame:
    """Mean per template, then the unweighted mean of template means per class."""
    per_template = (timings.groupBy("system", "scale", "query_class", "template")
                    .agg(F.avg("seconds").alias("template_mean")))
    return (per_template.groupBy("system", "scale", "query_class")
            .agg(F.avg("template_mean").alias("mean_seconds"),
                 F.count(F.lit(1)).cast("long").alias("templates")))


def exact_quantiles(values: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    Quantile p sits at 0-based position p*(n-1). Rows get positions from a
    range-partitioned sort; the two order statistics around each position are
    picked with conditional aggregates. Equal values are told apart by a number,
    so that a frequent one is spread over many tasks.
    """
    gcols = list(group_cols)
    numbered = values.select(*gcols, value_col, F.monotonically_increasing_id().alias("tie"))
    ranked = assign_positions(numbered, [F.col(value_col).asc(), F.col("tie")], gcols)
    counts = ranked.groupBy(*gcols).agg(F.count(F.lit(1)).alias("n"))
    joined = ranked.join(counts, gcols)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos) + 1
        hi = F.ceil(pos) + 1
        aggs += [F.max(F.when(F.col("pos") == lo, F.col(value_col))).alias(f"{name}__lo"),
                 F.max(F.when(F.col("pos") == hi, F.col(value_col))).alias(f"{name}__hi"),
                 F.max(pos - F.floor(pos)).alias(f"{name}__frac")]
    q = joined.groupBy(*gcols).agg(F.max("n").cast("long").alias("n"), *aggs)
    return q.select(*gcols, "n", *[
        (F.col(f"{name}__lo") + (F.col(f"{name}__hi") - F.col(f"{name}__lo")) * F.col(f"{name}__frac"))
        .alias(name) for name in probs])


def latency_distribution(timings: DataFrame) -> DataFrame:
    """Box-plot statistics per system and scale: quartiles, whiskers and outlier count."""
    keys = ["system", "scale"]
    q = exact_quantiles(timings, keys, "seconds", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = timings.select(*keys, "seconds").join(
        q.select(*keys, (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_fence"),
                 (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_fence")), keys)
    whiskers = fenced.groupBy(*keys).agg(
        F.min(F.when(F.col("seconds") >= F.col("lo_fence"), F.col("seconds"))).alias("low"),
        F.max(F.when(F.col("seconds") <= F.col("hi_fence"), F.col("seconds"))).alias("high"))
    with_w = fenced.join(whiskers, keys)
    outliers = with_w.groupBy(*keys).agg(
        F.count_if((F.col("seconds") < F.col("low")) | (F.col("seconds") > F.col("high")))
        .cast("long").alias("outliers"))
    return (q.join(whiskers, keys).join(outliers, keys)
            .select(*keys, "n", "q1", "median", "q3", "low", "high", "outliers"))


def latency_rank(timings: DataFrame) -> DataFrame:
    """Each system's runs ranked fastest first; ties by log file then line."""
    keys = [F.col("seconds").asc(), F.col("log_file").asc(), F.col("line_no").asc()]
    ranked = assign_positions(timings, keys, ["system", "scale"], name="rank")
    return ranked.select("system", "scale", F.col("rank").cast("long"), "log_file", "line_no",
                         "template", "seconds")


# Systems of the comparison table and their column names.
SYSTEM_COLUMNS = {
    "spark": "spark",
    "spark-encoded": "spark_encoded",
    "impala": "impala",
    "impala-encoded": "impala_encoded",
    "tpf-memory": "tpf_memory",
    "store-x": "store_x",
}


def latency_comparison(timings: DataFrame, systems: dict[str, str] = SYSTEM_COLUMNS) -> DataFrame:
    """Mean seconds per template and scale, one column per system."""
    wide = (timings.groupBy("template", "scale")
            .pivot("system", list(systems.keys())).agg(F.avg("seconds")))
    return wide.select("template", "scale",
                       *[F.col(f"`{k}`").cast("double").alias(v) for k, v in systems.items()])


def latency_statistics(timings: DataFrame, trim: int = 0) -> DataFrame:
    """Per query over repeated runs: totals, means, extremes, sample variance and rates.

    With ``trim = k``, each query's k fastest and k slowest runs are dropped first.
    """
    rows = timings
    if trim > 0:
        ranked = assign_positions(rows, [F.col("seconds").asc(), F.col("log_file").asc(),
                                         F.col("line_no").asc()], QUERY_KEYS)
        counts = ranked.groupBy(*QUERY_KEYS).agg(F.count(F.lit(1)).alias("__n"))
        rows = (ranked.join(counts, QUERY_KEYS)
                .where((F.col("pos") > trim) & (F.col("pos") <= F.col("__n") - trim)))
    x = F.col("seconds")
    stats = rows.groupBy(*QUERY_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum(x).alias("total"),
        F.avg(x).alias("mean"),
        F.exp(F.avg(F.when(x > 0, F.log(x)))).alias("geo_mean"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        F.var_samp(x).alias("variance"))
    mean = F.col("mean")
    return stats.select(
        *QUERY_KEYS, "runs", "total", "mean", "geo_mean", "min", "max",
        F.when(F.col("runs") >= 2, F.col("variance")).alias("variance"),
        F.when(F.col("runs") >= 2, F.sqrt(F.col("variance"))).alias("stddev"),
        F.when(mean != 0, 1.0 / mean).alias("qps"),
        F.when(mean != 0, 3600.0 / mean).alias("qph"))


def benchmark_summary(timings: DataFrame) -> DataFrame:
    """Per system and scale: runs, mean, median and the four class means."""
    keys = ["system", "scale"]
    basic = timings.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("runs"),
                                       F.avg("seconds").alias("mean_seconds"))
    median = exact_quantiles(timings, keys, "seconds", {"median_seconds": 0.5}).drop("n")
    classes = (latency_means(timings).groupBy(*keys)
               .pivot("query_class", ["C", "F", "L", "S"]).agg(F.first("mean_seconds")))
    classes = classes.select(*keys, *[F.col(c).alias(f"mean_{c.lower()}") for c in ["C", "F", "L", "S"]])
    return (basic.join(median, keys, "left").join(classes, keys, "left")
            .select(*keys, "runs", "mean_seconds", "median_seconds", "mean_c", "mean_f", "mean_l", "mean_s"))


# ------------------------------------------------------------- client runs

def run_summary(events: DataFrame) -> DataFrame:
    """One row per client run: result times, total time, counts, timeout, CPU, memory, errors."""
    ev = events.dropDuplicates(["run_id", "seq"])
    results = ev.where(F.col("kind") == "result").select("run_id", "seq", "elapsed_ms")
    ranked = assign_positions(results, [F.col("elapsed_ms").asc(), F.col("seq").asc()], ["run_id"])
    n_results = ranked.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    half_index = F.ceil((F.col("n") - 1) / 2) + 1
    picked = ranked.join(n_results, "run_id").groupBy("run_id").agg(
        F.max("n").cast("long").alias("result_count"),
        F.max(F.when(F.col("pos") == 1, F.col("elapsed_ms"))).alias("time_first_ms"),
        F.max(F.when(F.col("pos") == half_index, F.col("elapsed_ms"))).alias("time_half_ms"))
    kind = F.col("kind")
    message = F.regexp_replace(F.col("message"), r"\r\n|\n|\r", " ")
    per_run = ev.groupBy("run_id").agg(
        F.min("system").alias("system"),
        F.min("query_file").alias("query_file"),
        F.max(F.when(kind == "timeout", F.col("elapsed_ms"))).alias("timeout_ms"),
        F.max(F.when(kind == "total", F.col("elapsed_ms"))).alias("total_ms"),
        F.count_if(kind == "timeout").alias("timeouts"),
        F.count_if(kind == "request").cast("long").alias("request_count"),
        F.avg(F.when(kind == "sample", F.col("cpu_pct"))).alias("cpu_mean"),
        F.avg(F.when(kind == "sample", F.col("mem_bytes"))).alias("mem_avg"),
        F.array_sort(F.collect_list(F.when((kind == "error") & F.col("message").isNotNull(),
                                           F.struct(F.col("seq"), message.alias("m"))))).alias("errors"))
    out = per_run.join(picked, "run_id", "left")
    timed_out = F.col("timeouts") > 0
    return out.select(
        "run_id", "system", "query_file", "time_first_ms", "time_half_ms",
        F.when(timed_out, F.col("timeout_ms")).otherwise(F.col("total_ms")).alias("time_ms"),
        F.coalesce(F.col("result_count"), F.lit(0)).cast("long").alias("result_count"),
        "request_count", timed_out.alias("timed_out"), "cpu_mean",
        (F.col("mem_avg") / 1_000_000.0).alias("mem_mean_mb"),
        F.array_join(F.transform("errors", lambda e: e["m"]), " ").alias("error"))


def flag_incomplete_runs(events: DataFrame) -> DataFrame:
    """One row per client run: its results, those expected of its query, and a status.

    ``expected`` is the most results that any run of the query gave. A run timed out,
    failed, is incomplete (fewer results) or complete; the first that holds counts.
    ``total_ms`` is the run's time. Events repeated in the log count once.
    """
    once = events.dropDuplicates(["run_id", "seq"])
    first = F.min(F.struct("seq", "system", "query_file"))
    runs = once.groupBy("run_id").agg(
        first.alias("first"), F.count_if(F.col("kind") == "result").alias("results"),
        F.bool_or(F.col("kind") == "timeout").alias("late"), F.bool_or(F.col("kind") == "error").alias("failed"),
        F.max(F.when(F.col("kind") == "total", F.col("elapsed_ms"))).alias("total_ms")).select(
        "run_id", "first.system", "first.query_file", "results", "late", "failed", "total_ms")
    runs = runs.join(runs.groupBy("query_file").agg(F.max("results").alias("expected")), "query_file")
    status = (F.when(F.col("late"), "timeout").when(F.col("failed"), "error")
              .when(F.col("results") < F.col("expected"), "incomplete").otherwise("complete"))
    return runs.select("run_id", "system", "query_file", "results", "expected", status.alias("status"), "total_ms")
