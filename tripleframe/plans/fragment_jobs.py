"""Jobs that publish the graph as paged fragments and harvest fetched pages.

Publishing jobs read ``graph_triples``; harvesting jobs read ``fragment_pages``
(one row per triple of a fetched page). Jobs whose output is a set of files
write them under a fresh folder of the session's shared checkpoint location and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.operators import fragments as FR
from tripleframe.session import job_dir, materialize
from tripleframe.sinks.files import write_files
from tripleframe.sources.tables import read_graph_triples, read_table
from tripleframe.vocab import dv, entity


def assign_fragment_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every triple with its predicate-fragment page number and page URL."""
    return FR.fragment_pages(read_graph_triples(spark, tables_dir))


def fragment_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, page size and links per page of each predicate fragment.

    Also writes each page's Hydra and VoID metadata triples (search form
    included) as a Parquet table beside the page table.
    """
    out = job_dir(spark, "fragment_metadata")
    meta = materialize(FR.fragment_metadata(read_graph_triples(spark, tables_dir)), f"{out}/pages")
    triples = FR.metadata_triples(meta, FR.FRAGMENT_BASE + "#dataset", FR.search_template())
    triples.write.mode("overwrite").parquet(f"{out}/metadata_triples")
    return meta


def serve_fragment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 2 of the fragment (?, likes, product 1): data plus exact count and links."""
    g = read_graph_triples(spark, tables_dir)
    return FR.serve_fragment(g, None, dv("likes"), entity("product", 1), page=2)


def publish_fragment_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every predicate-fragment page as a Turtle document, written one file per page."""
    return _publish(spark, tables_dir, job_dir(spark, "fragment_site")).select("url", "body")


def publish_fragment_site_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published site with each page's path; pages also describe the dataset."""
    return _publish(spark, tables_dir, job_dir(spark, "fragment_site"), describe_dataset=True)


def _publish(spark: SparkSession, tables_dir: str, out: str, describe_dataset: bool = False) -> DataFrame:
    """Write the site's pages, the table of their paths, and the triples left out with a reason."""
    graph = read_graph_triples(spark, tables_dir)
    checked = materialize(FR.checked_pages(graph, read_table(spark, tables_dir, "namespaces")), f"{out}/checked")
    site = materialize(FR.publish_pages(checked, FR.fragment_metadata(graph), describe_dataset=describe_dataset),
                       f"{out}/pages")
    write_files(site, f"{out}/site", "path", "body")
    site.select("url", "path").write.parquet(f"{out}/paths")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/left_out")
    return site


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fragment_pages")


def split_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested rows flagged as data or metadata; the two parts are written separately."""
    out = job_dir(spark, "split_metadata")
    flagged = materialize(FR.split_metadata(_pages(spark, tables_dir)).select(
        "page_url", "s", "p", "o", "g", "is_metadata"), f"{out}/all")
    flagged.where(~F.col("is_metadata")).drop("is_metadata").write.mode("overwrite").parquet(f"{out}/data")
    flagged.where(F.col("is_metadata")).drop("is_metadata").write.mode("overwrite").parquet(f"{out}/metadata")
    return flagged


def extract_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched page's total match count."""
    return FR.extract_counts(_pages(spark, tables_dir))


def extract_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched page's paging links, search template, variable names and count."""
    return FR.extract_controls(_pages(spark, tables_dir))


def harvest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each fragment has been fetched, and which page to fetch next."""
    return FR.harvest_coverage(_pages(spark, tables_dir))


def harvest_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fetch of each page, split into a data triple table and a page table."""
    out = job_dir(spark, "harvest")
    latest = materialize(FR.latest_fetches(_pages(spark, tables_dir)), f"{out}/latest_fetches")
    data = materialize(FR.harvest_data(latest), f"{out}/data")
    FR.extract_controls(latest).write.mode("overwrite").parquet(f"{out}/page_table")
    return data
