"""Physical-plan properties: constants reach the scan, no Python evaluation, no stray products."""

from tripleframe.plans import graph_queries as GQ
from tripleframe.plans import layout_jobs as LJ
from tripleframe.plans import order_graph as OG

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pattern_constants_are_pushed_to_the_scan(spark, tables_dir):
    df = GQ.bgp_linear(spark, tables_dir)
    plan = plan_text(df)
    jvm = spark.sparkContext._jvm
    formatted = df._jdf.queryExecution().explainString(
        jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pushed = [line for line in formatted.splitlines() if line.strip().startswith("PushedFilters")]
    assert len(pushed) == 3
    assert any("EqualTo(predicate,<http://data.example.org/vocab#follows>)" in p and
               "EqualTo(object,<http://data.example.org/user/1>)" in p for p in pushed)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_in_query_plans(spark, tables_dir):
    for query in (GQ.bgp_complex, GQ.theta_match_query, GQ.term_arithmetic, LJ.encode_namespaces, LJ.star_join):
        plan = plan_text(query(spark, tables_dir))
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = plan_text(GQ.count_pattern(spark, tables_dir))
    assert "ReadSchema: struct<subject:string,predicate:string,object:string>" in plan


def test_derived_graph_prunes_unused_tables(spark, tables_dir):
    plan = plan_text(OG.flagship_orders_query(spark, tables_dir))
    assert "lineitem.parquet" not in plan and "documents.parquet" not in plan


def test_joins_with_unbound_variables_read_the_graph_once_per_pattern(spark, tables_dir):
    assert "graph_triples" not in plan_text(GQ.join_pattern_query(spark, tables_dir))
