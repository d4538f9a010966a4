"""Reading benchmark result files into one table of query timings.

The raw table has one row per physical line (``log_file, line_no, line``).
Three formats occur, told apart by each file's first line:

* ``query,time`` - ``path, M:SS.ff`` or ``path, H:MM:SS.ff`` per query;
* ``id,timeFirst(ms),...`` - a client CSV whose query id maps to a template
  by position in the fixed template list, with ``time(ms)`` as the latency;
* ``query_name,...`` - a statistics CSV whose ``Average Runtime
  (Arithmetic)`` column holds seconds.

Each file's header is found with one aggregate per file and joined back, so
the parse is a single pass plus a small per-file table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The workload's query templates, in the order a client numbers its queries.
TEMPLATES = ["C1", "C2", "C3", "F1", "F2", "F3", "F4", "F5",
             "L1", "L2", "L3", "L4", "L5", "S1", "S2", "S3", "S4", "S5", "S6", "S7"]

TIMING_COLUMNS = ["log_file", "line_no", "system", "scale", "template", "query_class",
                  "instance", "seconds"]

_QUERY_FILE = r"gen_queries_([0-9]+)_([A-Za-z][0-9]+)\.txt"
_ELAPSED = r"^(.*?),\s*(?:([0-9]+):)?([0-9]+):([0-9]+(?:\.[0-9]+)?)\s*$"
_CLIENT_ROW = r"^\s*([0-9]+),(-?[0-9.]+),(-?[0-9.]+),(-?[0-9.]+)(,|$)"


def _path_fields(path: Column) -> tuple[Column, Column]:
    instance = F.regexp_extract(path, _QUERY_FILE, 1)
    template = F.regexp_extract(path, _QUERY_FILE, 2)
    return (F.when(instance != "", instance.try_cast("int")), F.when(template != "", template))


def _split_csv(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes."""
    return F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')


def read_run_log(lines: DataFrame) -> DataFrame:
    """Parse raw result lines into timing rows; unparsable lines give no row."""
    path_parts = F.split(F.col("log_file"), "/")
    n_parts = F.size(path_parts)
    headers = (lines.groupBy("log_file")
               .agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("first_no")))
    stat_index = F.array_position(_split_csv(F.col("header")), "Average Runtime (Arithmetic)")
    headers = headers.withColumn(
        "format",
        F.when(F.trim(F.col("header")).startswith("query,time"), F.lit("elapsed"))
         .when(F.col("header").startswith("id,timeFirst"), F.lit("client"))
         .when(F.col("header").startswith("query_name"), F.lit("statistics"))
    ).withColumn("stat_index", stat_index)

    rows = lines.join(headers, "log_file")
    rows = rows.where(F.col("line_no") != F.col("first_no"))
    line = F.regexp_replace(F.col("line"), r"\r$", "")

    # query,time
    el_path = F.regexp_extract(line, _ELAPSED, 1)
    h = F.regexp_extract(line, _ELAPSED, 2)
    m = F.regexp_extract(line, _ELAPSED, 3)
    s = F.regexp_extract(line, _ELAPSED, 4)
    el_seconds = F.when(line.rlike(_ELAPSED),
                        F.coalesce(F.when(h != "", h.cast("double")), F.lit(0.0)) * 3600
                        + m.cast("double") * 60 + s.cast("double"))
    el_inst, el_tmpl = _path_fields(el_path)

    # client CSV
    cid = F.regexp_extract(line, _CLIENT_ROW, 1)
    ctime = F.regexp_extract(line, _CLIENT_ROW, 4)
    is_client_row = line.rlike(_CLIENT_ROW)
    idx = cid.try_cast("long") - 1
    cl_inst = F.when(is_client_row & (idx >= 0), F.floor(idx / len(TEMPLATES)).cast("int"))
    cl_tmpl = F.when(is_client_row & (idx >= 0),
                     F.element_at(F.array(*[F.lit(t) for t in TEMPLATES]),
                                  (F.pmod(idx, F.lit(len(TEMPLATES))) + 1).cast("int")))
    cl_seconds = F.when(is_client_row, ctime.try_cast("double") / 1000.0)

    # statistics CSV
    fields = _split_csv(line)
    raw_value = F.when(F.col("stat_index") > 0, F.try_element_at(fields, F.col("stat_index").cast("int")))
    # Values may be wrapped as a call, e.g. np.float64(8.51); keep what is inside.
    unwrapped = F.regexp_replace(F.trim(F.coalesce(raw_value, F.lit(""))), r"^[A-Za-z_][A-Za-z0-9_.]*\((.*)\)$", "$1")
    st_seconds = F.trim(unwrapped).try_cast("double")
    st_inst, st_tmpl = _path_fields(F.try_element_at(fields, F.lit(1)))

    fmt = F.col("format")

    def pick(a: Column, b: Column, c: Column) -> Column:
        return F.when(fmt == "elapsed", a).when(fmt == "client", b).when(fmt == "statistics", c)

    parsed = rows.select(
        "log_file", "line_no",
        F.element_at(path_parts, n_parts - 2).alias("system"),
        F.element_at(path_parts, n_parts - 1).alias("scale"),
        pick(el_tmpl, cl_tmpl, st_tmpl).alias("template"),
        pick(el_inst, cl_inst, st_inst).alias("instance"),
        pick(el_seconds, cl_seconds, st_seconds).alias("seconds"))
    parsed = parsed.withColumn("query_class", F.substring("template", 1, 1))
    return (parsed.where(F.col("seconds").isNotNull() & F.col("template").isNotNull()
                         & F.col("instance").isNotNull() & ~F.isnan("seconds"))
            .select(*TIMING_COLUMNS))
