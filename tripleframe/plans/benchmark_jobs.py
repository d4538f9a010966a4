"""Jobs over benchmark result files and client event logs.

``run_log_lines`` holds raw result files one line per row; ``client_events``
holds the events a benchmark client logged per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleframe.operators import runstats as R
from tripleframe.session import job_dir, materialize
from tripleframe.sources.runlogs import read_run_log
from tripleframe.sources.tables import read_table


def _timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_run_log(read_table(spark, tables_dir, "run_log_lines"))


def read_run_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing rows parsed from the three result-file formats."""
    return _timings(spark, tables_dir)


def latency_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted class means of template means."""
    return R.latency_means(_timings(spark, tables_dir))


def latency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics per system and scale."""
    return R.latency_distribution(_timings(spark, tables_dir))


def latency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ranked fastest first within each system and scale."""
    return R.latency_rank(_timings(spark, tables_dir))


def latency_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seconds, templates by systems, per scale."""
    return R.latency_comparison(_timings(spark, tables_dir))


def latency_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-query statistics over repeated runs (no trimming)."""
    return R.latency_statistics(_timings(spark, tables_dir), trim=0)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per client run."""
    return R.run_summary(read_table(spark, tables_dir, "client_events"))


def benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored run table, class means and comparison CSVs, and a per-system summary."""
    out = job_dir(spark, "benchmark_report")
    timings = materialize(_timings(spark, tables_dir), f"{out}/runs")
    R.latency_means(timings).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/class_means")
    (R.latency_comparison(timings).coalesce(1).write.mode("overwrite")
     .option("header", True).csv(f"{out}/comparison"))
    return materialize(R.benchmark_summary(timings), f"{out}/summary")


# ------------------------------------------------- reference SQL (DuckDB)

RUN_LOG_TIMINGS_SQL = r"""
WITH hdr AS (
  SELECT log_file, arg_min(line, line_no) AS header, min(line_no) AS first_no FROM run_log_lines GROUP BY log_file),
l AS (
  SELECT r.log_file, r.line_no, regexp_replace(r.line, '\r$', '') AS line, h.header, r.line_no = h.first_no AS is_header,
         string_split(r.log_file, '/') AS parts,
         CASE WHEN starts_with(trim(h.header), 'query,time') THEN 'elapsed'
              WHEN starts_with(h.header, 'id,timeFirst') THEN 'client'
              WHEN starts_with(h.header, 'query_name') THEN 'statistics' END AS fmt
  FROM run_log_lines r JOIN hdr h USING (log_file)),
e AS (
  SELECT log_file, line_no, parts, regexp_extract(line, '^(.*?),\s*(?:([0-9]+):)?([0-9]+):([0-9]+(?:\.[0-9]+)?)\s*$', 1) AS path,
         coalesce(TRY_CAST(nullif(regexp_extract(line, '^(.*?),\s*(?:([0-9]+):)?([0-9]+):([0-9]+(?:\.[0-9]+)?)\s*$', 2), '') AS DOUBLE), 0) * 3600
         + TRY_CAST(regexp_extract(line, '^(.*?),\s*(?:([0-9]+):)?([0-9]+):([0-9]+(?:\.[0-9]+)?)\s*$', 3) AS DOUBLE) * 60
         + TRY_CAST(regexp_extract(line, '^(.*?),\s*(?:([0-9]+):)?([0-9]+):([0-9]+(?:\.[0-9]+)?)\s*$', 4) AS DOUBLE) AS seconds
  FROM l WHERE fmt = 'elapsed' AND NOT is_header
    AND regexp_matches(line, '^(.*?),\s*(?:([0-9]+):)?([0-9]+):([0-9]+(?:\.[0-9]+)?)\s*$')),
c AS (
  SELECT log_file, line_no, parts,
         TRY_CAST(regexp_extract(line, '^\s*([0-9]+),', 1) AS BIGINT) - 1 AS idx,
         TRY_CAST(regexp_extract(line, '^\s*([0-9]+),(-?[0-9.]+),(-?[0-9.]+),(-?[0-9.]+)(,|$)', 4) AS DOUBLE) / 1000 AS seconds
  FROM l WHERE fmt = 'client' AND NOT is_header
    AND regexp_matches(line, '^\s*([0-9]+),(-?[0-9.]+),(-?[0-9.]+),(-?[0-9.]+)(,|$)')),
s AS (
  SELECT log_file, line_no, parts, split_part(line, ',', 1) AS path,
         TRY_CAST(trim(regexp_replace(trim(split_part(line, ',', list_position(string_split(header, ','), 'Average Runtime (Arithmetic)'))),
                                 '^[A-Za-z_][A-Za-z0-9_.]*\((.*)\)$', '\1')) AS DOUBLE) AS seconds
  FROM l WHERE fmt = 'statistics' AND NOT is_header),
u AS (
  SELECT log_file, line_no, parts, TRY_CAST(nullif(regexp_extract(path, 'gen_queries_([0-9]+)_([A-Za-z][0-9]+)\.txt', 1), '') AS INTEGER) AS instance,
         nullif(regexp_extract(path, 'gen_queries_([0-9]+)_([A-Za-z][0-9]+)\.txt', 2), '') AS template, seconds FROM e
  UNION ALL
  SELECT log_file, line_no, parts, (idx // 20)::INTEGER,
         ['C1','C2','C3','F1','F2','F3','F4','F5','L1','L2','L3','L4','L5','S1','S2','S3','S4','S5','S6','S7'][(idx % 20) + 1],
         seconds FROM c WHERE idx >= 0
  UNION ALL
  SELECT log_file, line_no, parts, TRY_CAST(nullif(regexp_extract(path, 'gen_queries_([0-9]+)_([A-Za-z][0-9]+)\.txt', 1), '') AS INTEGER),
         nullif(regexp_extract(path, 'gen_queries_([0-9]+)_([A-Za-z][0-9]+)\.txt', 2), ''), seconds FROM s)
SELECT log_file, line_no, parts[len(parts) - 2] AS system, parts[len(parts) - 1] AS scale, template,
       substr(template, 1, 1) AS query_class, instance, seconds
FROM u WHERE seconds IS NOT NULL AND template IS NOT NULL AND instance IS NOT NULL AND NOT isnan(seconds)
"""

LATENCY_MEANS_SQL = f"""
WITH t AS ({RUN_LOG_TIMINGS_SQL}),
m AS (SELECT system, scale, query_class, template, avg(seconds) AS tm FROM t GROUP BY ALL)
SELECT system, scale, query_class, avg(tm) AS mean_seconds, count(*) AS templates FROM m GROUP BY ALL
"""

LATENCY_DISTRIBUTION_SQL = f"""
WITH t AS ({RUN_LOG_TIMINGS_SQL}),
q AS (SELECT system, scale, count(*) AS n, quantile_cont(seconds, 0.25) AS q1, quantile_cont(seconds, 0.5) AS median,
             quantile_cont(seconds, 0.75) AS q3 FROM t GROUP BY ALL),
w AS (SELECT q.system, q.scale, min(seconds) FILTER (WHERE seconds >= q1 - 1.5 * (q3 - q1)) AS low,
             max(seconds) FILTER (WHERE seconds <= q3 + 1.5 * (q3 - q1)) AS high
      FROM t JOIN q USING (system, scale) GROUP BY ALL)
SELECT q.system, q.scale, n, q1, median, q3, low, high,
       (SELECT count(*) FROM t WHERE t.system = q.system AND t.scale = q.scale AND (seconds < low OR seconds > high)) AS outliers
FROM q JOIN w USING (system, scale)
"""

LATENCY_RANK_SQL = f"""
WITH t AS ({RUN_LOG_TIMINGS_SQL})
SELECT system, scale, row_number() OVER (PARTITION BY system, scale ORDER BY seconds, log_file, line_no) AS rank,
       log_file, line_no, template, seconds FROM t
"""

LATENCY_COMPARISON_SQL = f"""
WITH t AS ({RUN_LOG_TIMINGS_SQL})
SELECT template, scale,
  avg(seconds) FILTER (WHERE system = 'spark') AS spark,
  avg(seconds) FILTER (WHERE system = 'spark-encoded') AS spark_encoded,
  avg(seconds) FILTER (WHERE system = 'impala') AS impala,
  avg(seconds) FILTER (WHERE system = 'impala-encoded') AS impala_encoded,
  avg(seconds) FILTER (WHERE system = 'tpf-memory') AS tpf_memory,
  avg(seconds) FILTER (WHERE system = 'store-x') AS store_x
FROM t GROUP BY ALL
"""

LATENCY_STATISTICS_SQL = f"""
WITH t AS ({RUN_LOG_TIMINGS_SQL})
SELECT system, scale, template, instance, count(*) AS runs, sum(seconds) AS total, avg(seconds) AS mean,
       exp(avg(ln(seconds)) FILTER (WHERE seconds > 0)) AS geo_mean, min(seconds) AS min, max(seconds) AS max,
       var_samp(seconds) AS variance, sqrt(var_samp(seconds)) AS stddev,
       CASE WHEN avg(seconds) <> 0 THEN 1 / avg(seconds) END AS qps,
       CASE WHEN avg(seconds) <> 0 THEN 3600 / avg(seconds) END AS qph
FROM t GROUP BY ALL
"""

BENCHMARK_REPORT_SQL = f"""
WITH t AS ({RUN_LOG_TIMINGS_SQL}),
m AS (SELECT system, scale, query_class, template, avg(seconds) AS tm FROM t GROUP BY ALL),
c AS (SELECT system, scale, query_class, avg(tm) AS cm FROM m GROUP BY ALL)
SELECT system, scale, count(*) AS runs, avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds,
  (SELECT cm FROM c WHERE c.system = t.system AND c.scale = t.scale AND query_class = 'C') AS mean_c,
  (SELECT cm FROM c WHERE c.system = t.system AND c.scale = t.scale AND query_class = 'F') AS mean_f,
  (SELECT cm FROM c WHERE c.system = t.system AND c.scale = t.scale AND query_class = 'L') AS mean_l,
  (SELECT cm FROM c WHERE c.system = t.system AND c.scale = t.scale AND query_class = 'S') AS mean_s
FROM t GROUP BY ALL
"""

RUN_SUMMARY_SQL = r"""
WITH ev AS (SELECT DISTINCT ON (run_id, seq) * FROM client_events),
res AS (SELECT run_id, elapsed_ms, row_number() OVER (PARTITION BY run_id ORDER BY elapsed_ms, seq) - 1 AS k,
               count(*) OVER (PARTITION BY run_id) AS n FROM ev WHERE kind = 'result'),
r AS (SELECT run_id, max(n) AS n, max(elapsed_ms) FILTER (WHERE k = 0) AS first_ms,
             max(elapsed_ms) FILTER (WHERE k = ceil((n - 1) / 2)) AS half_ms FROM res GROUP BY run_id),
g AS (SELECT run_id, min(system) AS system, min(query_file) AS query_file,
             count(*) FILTER (WHERE kind = 'timeout') > 0 AS timed_out,
             max(elapsed_ms) FILTER (WHERE kind = 'timeout') AS timeout_ms,
             max(elapsed_ms) FILTER (WHERE kind = 'total') AS total_ms,
             count(*) FILTER (WHERE kind = 'request') AS request_count,
             avg(cpu_pct) FILTER (WHERE kind = 'sample') AS cpu_mean,
             avg(mem_bytes) FILTER (WHERE kind = 'sample') / 1000000 AS mem_mean_mb,
             coalesce(string_agg(regexp_replace(message, '\r\n|\n|\r', ' ', 'g'), ' ' ORDER BY seq)
                      FILTER (WHERE kind = 'error' AND message IS NOT NULL), '') AS error
      FROM ev GROUP BY run_id)
SELECT g.run_id, system, query_file, r.first_ms AS time_first_ms, r.half_ms AS time_half_ms,
       CASE WHEN timed_out THEN timeout_ms ELSE total_ms END AS time_ms, coalesce(r.n, 0) AS result_count,
       request_count, timed_out, cpu_mean, mem_mean_mb, error
FROM g LEFT JOIN r USING (run_id)
"""
