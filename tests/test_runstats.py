import math

import numpy as np
from pyspark.sql import functions as F

from tripleframe.operators import runstats as R
from tripleframe.sources.runlogs import read_run_log

# Log lines made up for the test, one file per format.
LOGS = {
    "results/a/spark/100k/run-1.log": [
        "query,time", "q/gen_queries_0_C1.txt, 0:01.50", "q/gen_queries_0_S2.txt, 1:00:02.25",
        "WARNING: socket hang up", "q/gen_queries_1_C1.txt, 75:00.00", ""],
    "results/a/tpf-memory/100k/run-2.csv": [
        "id,timeFirst(ms),timeHalf(ms),time(ms),resultCount,requestCount,timeOut,cpu(%),memory(MB),error",
        '1,-1,-1,3000,0,5,false,1,2,""', '21,5,6,2500,3,4,false,1,2,"Error: x, y"', "not,a,row"],
    "results/a/store-x/1M/run-3.csv": [
        "query_name,Operation,Type,Total Runtime,Average Runtime (Arithmetic),Min Runtime",
        "/d/gen_queries_2_L3.txt,Query,Remote,np.float64(9.0),np.float64(1.5),0.1"],
}


def timings(spark):
    rows = [(f, i + 1, line) for f, lines in LOGS.items() for i, line in enumerate(lines)]
    return read_run_log(spark.createDataFrame(rows, "log_file string, line_no long, line string"))


def test_read_run_log_formats(spark):
    got = {(r.log_file.split("/")[2], r.line_no): r for r in timings(spark).collect()}
    assert set(got) == {("spark", 2), ("spark", 3), ("spark", 5), ("tpf-memory", 2), ("tpf-memory", 3),
                        ("store-x", 2)}
    assert got[("spark", 2)].seconds == 1.5
    assert got[("spark", 3)].seconds == 3602.25 and got[("spark", 3)].template == "S2"
    assert got[("spark", 5)].seconds == 4500.0 and got[("spark", 5)].instance == 1
    assert (got[("tpf-memory", 2)].template, got[("tpf-memory", 2)].instance) == ("C1", 0)
    assert (got[("tpf-memory", 3)].template, got[("tpf-memory", 3)].instance) == ("C1", 1)
    assert got[("store-x", 2)].seconds == 1.5 and got[("store-x", 2)].scale == "1M"
    assert got[("store-x", 2)].query_class == "L"


def test_quantiles_and_distribution_against_numpy(spark):
    vals = [0.0, 1.0, 2.0, 2.0, 3.5, 4.0, 100.0, 7.0, 8.0]
    df = spark.createDataFrame([("s", "k", v) for v in vals], "system string, scale string, seconds double")
    q = R.exact_quantiles(df, ["system", "scale"], "seconds", {"q1": 0.25, "m": 0.5, "q3": 0.75}).first()
    assert math.isclose(q.q1, np.percentile(vals, 25)) and math.isclose(q.q3, np.percentile(vals, 75))
    box = R.latency_distribution(df).first()
    iqr = box.q3 - box.q1
    inside = [v for v in vals if box.q1 - 1.5 * iqr <= v <= box.q3 + 1.5 * iqr]
    assert (box.low, box.high, box.outliers, box.n) == (min(inside), max(inside), 1, 9)


def test_statistics_and_trim(spark):
    df = spark.createDataFrame([("s", "k", "C1", 0, float(v), f"f{v}", 1) for v in (0, 1, 2, 3, 10)],
                               "system string, scale string, template string, instance int, seconds double,"
                               " log_file string, line_no long")
    st = R.latency_statistics(df).first()
    assert st.runs == 5 and st.min == 0 and math.isclose(st.geo_mean, (1 * 2 * 3 * 10) ** 0.25)
    assert math.isclose(st.variance, np.var([0, 1, 2, 3, 10], ddof=1))
    trimmed = R.latency_statistics(df, trim=1).first()
    assert trimmed.runs == 3 and trimmed.max == 3


def test_run_summary_cases(spark):
    ev = []

    def add(run, seq, kind, ms, cpu=None, mem=None, msg=None):
        ev.append((run, "sys", f"q/gen_queries_0_C{run}.txt", seq, kind, float(ms), cpu, mem, msg))
    add(1, 0, "request", 1); add(1, 1, "total", 50)
    add(2, 0, "result", 7); add(2, 1, "total", 9)
    for i, ms in enumerate([40, 10, 30, 20]):
        add(3, i, "result", ms)
    add(3, 4, "sample", 5, 10.0, 2_000_000); add(3, 5, "sample", 6, 20.0, 4_000_000)
    add(3, 6, "error", 7, msg="bad\nthing"); add(3, 7, "error", 8, msg="again"); add(3, 8, "total", 99)
    add(4, 0, "result", 3); add(4, 1, "timeout", 1000)
    add(4, 1, "timeout", 1000)
    df = spark.createDataFrame(ev, "run_id long, system string, query_file string, seq long, kind string,"
                                   " elapsed_ms double, cpu_pct double, mem_bytes long, message string") \
        .withColumn("logged_at", F.current_timestamp())
    out = {r.run_id: r for r in R.run_summary(df).collect()}
    assert (out[1].result_count, out[1].time_first_ms, out[1].time_ms, out[1].error) == (0, None, 50, "")
    assert (out[2].time_first_ms, out[2].time_half_ms) == (7, 7)
    assert (out[3].time_first_ms, out[3].time_half_ms, out[3].result_count) == (10, 30, 4)
    assert (out[3].cpu_mean, out[3].mem_mean_mb, out[3].error) == (15.0, 3.0, "bad thing again")
    assert (out[4].timed_out, out[4].time_ms) == (True, 1000)
