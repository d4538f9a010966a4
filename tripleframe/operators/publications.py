"""Publishing only the fragment pages that changed since the last publication.

A publication is a table with one row per page: ``predicate``, ``page``, ``url``, a
``digest`` of what the page says, and the ``folder`` in which its document lies. A page
that stayed the same keeps the document of an earlier publication, so nothing is written
for it, and one that is gone is no longer listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframe.operators import fragments as FR
from tripleframe.session import job_dir, materialize
from tripleframe.sinks.files import write_files

NEW, GONE, CHANGED, SAME = "new", "gone", "changed", "same"


def _marked(term: str) -> Column:
    """A term that differs from any other when joined to it, null included."""
    return F.coalesce(F.concat(F.length(term), F.lit(":"), F.col(term)), F.lit("-"))


def page_digests(triples: DataFrame, page_size: int = FR.DEFAULT_PAGE_SIZE) -> DataFrame:
    """``predicate, page, url, digest, total`` of each page of the predicate fragments."""
    return digest_pages(FR.fragment_pages(triples, page_size))


def digest_pages(pages: DataFrame) -> DataFrame:
    """:func:`page_digests` of rows that already have their pages.

    The digest covers the page's subjects and objects, whatever their order, and the
    fragment's total, from which the links follow. It rests on sums of the rows' hashes,
    so that only a few numbers per page leave the task that reads its rows. These are
    stored in a job folder, as the totals would otherwise read all rows a second time.
    """
    row = F.sha2(F.concat(_marked("subject"), _marked("object")), 256)
    parts = [F.conv(row.substr(start, 12), 16, 10).cast("long") for start in range(1, 61, 12)]
    sums = pages.groupBy("predicate", "page").agg(F.count("*").alias("rows"), *(F.sum(part).alias(f"sum{i}") for i, part in enumerate(parts)))
    sums = materialize(sums, job_dir(pages.sparkSession, "page_sums"))
    totals = sums.groupBy("predicate").agg(F.sum("rows").alias("total"))
    fragment = FR.fragment_url(FR.FRAGMENT_BASE, [("predicate", F.col("predicate"))], None)
    return sums.join(totals.withColumn("fragment", fragment), "predicate").select(
        "predicate", "page", FR.page_url(F.col("fragment"), F.col("page")).alias("url"),
        F.sha2(F.concat_ws(" ", "total", "rows", *(f"sum{i}" for i in range(len(parts)))), 256).alias("digest"), "total")


def compare_publications(last: DataFrame, new: DataFrame) -> DataFrame:
    """``predicate, page, url, status`` of every page of either publication."""
    a, b = last.select("predicate", "page", "url", F.col("digest").alias("before")), new.select("predicate", "page", "url", F.col("digest").alias("after"))
    status = (F.when(F.col("before").isNull(), NEW).when(F.col("after").isNull(), GONE)
              .when(F.col("before") != F.col("after"), CHANGED).otherwise(SAME))
    return a.join(b, ["predicate", "page", "url"], "full").select("predicate", "page", "url", status.alias("status"))


def publish_changes(triples: DataFrame, namespaces: DataFrame, last: DataFrame | None, out: str,
                    page_size: int = FR.DEFAULT_PAGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """Publish the fragments of ``triples`` in the new folder ``out``; returns the page statuses and the publication.

    Only documents of new and changed pages are written. Pass the publication as ``last``
    next time.
    """
    pages = FR.fragment_pages(triples, page_size)
    digests = materialize(digest_pages(pages), f"{out}/digests")
    known = digests.limit(0).withColumn("folder", F.lit("")) if last is None else last
    statuses = materialize(compare_publications(known, digests), f"{out}/statuses")
    fresh = statuses.where(F.col("status").isin(NEW, CHANGED)).select("url")
    # Stored first: a filter on the reason would otherwise check every row a second time.
    checked = materialize(FR.check_pages(pages.join(fresh.withColumnRenamed("url", "page_url"), "page_url", "left_semi"), namespaces),
                          f"{out}/checked")
    totals = digests.select(F.col("predicate").alias("p"), "total").distinct()
    documents = FR.publish_pages(checked, FR.fragment_metadata(triples, page_size, totals=totals).join(fresh, "url", "left_semi"))
    write_files(documents, f"{out}/site", "path", "body")
    kept = statuses.where(F.col("status") == SAME).select("url").join(known.select("url", "folder"), "url")
    folders = kept.union(fresh.withColumn("folder", F.lit(f"{out}/site")))
    return statuses, materialize(digests.join(folders, "url").select("predicate", "page", "url", "digest", "folder"), f"{out}/publication")
