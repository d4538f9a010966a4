"""Each query with a reference SQL statement returns the same multiset of rows as DuckDB."""

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tripleframe.plans import benchmark_jobs as BJ
from tripleframe.plans import export_jobs as EJ
from tripleframe.plans import graph_queries as GQ
from tripleframe.plans import layout_jobs as LJ
from tripleframe.plans import order_graph as OG
from tripleframe.plans import request_jobs as RJ
from tripleframe.plans import sample_jobs as SJ
from tripleframe.plans import store_jobs as TJ
from tripleframe.plans import workload_jobs as WJ

CASES = [
    (OG.flagship_orders_query, OG.FLAGSHIP_ORDERS_SQL),
    (GQ.count_pattern, GQ.COUNT_PATTERN_SQL), (GQ.find_triples, GQ.FIND_TRIPLES_SQL),
    (GQ.pattern_cardinalities, GQ.PATTERN_CARDINALITIES_SQL), (GQ.source_coverage, GQ.SOURCE_COVERAGE_SQL),
    (GQ.match_pattern_query, GQ.MATCH_PATTERN_SQL), (GQ.ask_pattern, GQ.ASK_PATTERN_SQL),
    (GQ.bgp_linear, GQ.BGP_LINEAR_SQL), (GQ.bgp_star, GQ.BGP_STAR_SQL),
    (GQ.bgp_snowflake, GQ.BGP_SNOWFLAKE_SQL), (GQ.bgp_complex, GQ.BGP_COMPLEX_SQL),
    (GQ.cross_patterns_query, GQ.CROSS_PATTERNS_SQL), (GQ.optional_match, GQ.OPTIONAL_MATCH_SQL),
    (GQ.without_match_query, GQ.WITHOUT_MATCH_SQL), (GQ.theta_match_query, GQ.THETA_MATCH_SQL),
    (GQ.join_pattern_query, GQ.JOIN_PATTERN_SQL), (GQ.union_bindings_query, GQ.UNION_BINDINGS_SQL),
    (GQ.select_vars_query, GQ.SELECT_VARS_SQL), (GQ.filter_bindings_query, GQ.FILTER_BINDINGS_SQL),
    (GQ.distinct_bindings_query, GQ.DISTINCT_BINDINGS_SQL), (GQ.order_by_terms, GQ.ORDER_BY_TERMS_SQL),
    (GQ.top_k_bindings, GQ.TOP_K_BINDINGS_SQL), (GQ.page_triples, GQ.PAGE_TRIPLES_SQL),
    (GQ.describe_resources, GQ.DESCRIBE_RESOURCES_SQL), (GQ.construct_graph, GQ.CONSTRUCT_GRAPH_SQL),
    (GQ.liked_or_reviewed_query, GQ.LIKED_OR_REVIEWED_SQL), (GQ.optional_filter_query, GQ.OPTIONAL_FILTER_SQL),
    (GQ.term_arithmetic, GQ.TERM_ARITHMETIC_SQL), (GQ.term_equality, GQ.TERM_EQUALITY_SQL),
    (GQ.term_comparison, GQ.TERM_COMPARISON_SQL), (GQ.term_logic, GQ.TERM_LOGIC_SQL),
    (GQ.term_lang, GQ.TERM_LANG_SQL), (GQ.term_lang_matches, GQ.TERM_LANG_MATCHES_SQL),
    (GQ.term_regex, GQ.TERM_REGEX_SQL), (GQ.term_str, GQ.TERM_STR_SQL),
    (GQ.term_to_double, GQ.TERM_TO_DOUBLE_SQL), (GQ.term_bound, GQ.TERM_BOUND_SQL),
    (GQ.federate_sources, GQ.FEDERATE_SOURCES_SQL), (GQ.federated_match, GQ.FEDERATED_MATCH_SQL),
    (GQ.void_statistics, GQ.VOID_STATISTICS_SQL),
    (LJ.find_encoded, GQ.FIND_TRIPLES_SQL), (LJ.count_encoded, GQ.COUNT_PATTERN_SQL),
    (LJ.decode_namespaces, LJ.STORED_TRIPLES_SQL), (LJ.load_delimited_triples, LJ.DELIMITED_TRIPLES_SQL),
    (LJ.skolemize_blank_nodes, LJ.SKOLEMIZED_SQL), (LJ.deskolemize_iris, LJ.DESKOLEMIZED_SQL),
    (LJ.validate_triple_table, LJ.VALIDATED_SQL), (LJ.short_labels, LJ.SHORT_LABELS_SQL),
    (LJ.star_match, LJ.STAR_MATCH_SQL), (LJ.star_join, LJ.STAR_JOIN_SQL),
    (LJ.flatten_property_table, LJ.FLATTENED_PROPERTIES_SQL), (LJ.sql_over_graph, LJ.SQL_OVER_GRAPH_SQL),
    (LJ.encode_namespaces, LJ.ENCODED_TRIPLES_SQL), (LJ.expand_prefixes, LJ.EXPANDED_PREFIXES_SQL),
    (LJ.normalize_literals, LJ.NORMALIZED_LITERALS_SQL),
    (BJ.read_run_log_query, BJ.RUN_LOG_TIMINGS_SQL), (BJ.latency_means, BJ.LATENCY_MEANS_SQL),
    (BJ.latency_distribution, BJ.LATENCY_DISTRIBUTION_SQL), (BJ.latency_rank, BJ.LATENCY_RANK_SQL),
    (BJ.latency_comparison, BJ.LATENCY_COMPARISON_SQL), (BJ.latency_statistics, BJ.LATENCY_STATISTICS_SQL),
    (BJ.benchmark_report, BJ.BENCHMARK_REPORT_SQL), (BJ.run_summary, BJ.RUN_SUMMARY_SQL),
    (EJ.write_rows_csv, EJ.PLAIN_ROWS_SQL), (EJ.write_nquads, EJ.NQUADS_LINES_SQL),
    (SJ.word_count, SJ.WORD_COUNT_SQL), (LJ.encoded_star_join, LJ.STAR_JOIN_SQL),
    (TJ.characteristic_sets, TJ.CHARACTERISTIC_SETS_SQL), (TJ.source_links, TJ.SOURCE_LINKS_SQL),
    (WJ.run_query_workload, WJ.WORKLOAD_SQL), (TJ.encode_term_ids, TJ.TERM_IDS_SQL), (TJ.flag_incomplete_runs, TJ.RUN_STATUS_SQL),
    (RJ.answer_request_log, RJ.REQUEST_ANSWERS_SQL), (RJ.stream_request_counts, RJ.REQUEST_COUNTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, tables_dir, duck, query, sql):
    got = Counter(tuple(norm(x) for x in r) for r in query(spark, tables_dir).collect())
    want = Counter(tuple(norm(x) for x in r) for r in duck.sql(sql).fetchall())
    assert got == want


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for f in os.listdir(odd_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{odd_dir}/{f}'")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, query, sql):
    got = Counter(tuple(norm(x) for x in r) for r in query(spark, odd_dir).collect())
    want = Counter(tuple(norm(x) for x in r) for r in odd_duck.sql(sql).fetchall())
    assert got == want
