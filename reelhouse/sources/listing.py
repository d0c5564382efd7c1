"""Landed listing pages: per-page outcome, run aborts and listed items.

``discover_pages`` holds one row per attempt to fetch one page of a run's
popularity-sorted listing.  A page that never returned 200 aborts its run,
since a load stops at a failed page before any detail is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _chosen_page(pages: DataFrame) -> DataFrame:
    """Per (run_id, page): attempts, success, and the newest status-200 attempt's results."""
    ok_attempt = F.when(
        F.col("http_status") == 200,
        F.struct(F.col("fetched_at"), F.col("page_fetch_id"), F.col("results")),
    )
    return pages.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.max(F.col("http_status") == 200), F.lit(False)).alias("succeeded"),
        F.max(ok_attempt).alias("_ok"),
    )


def run_aborts(pages: DataFrame) -> DataFrame:
    """Per run with listing pages: ``aborted`` is true when some page never returned 200."""
    per_page = pages.groupBy("run_id", "page").agg(
        F.coalesce(F.max(F.col("http_status") == 200), F.lit(False)).alias("succeeded"))
    return per_page.groupBy("run_id").agg((~F.min("succeeded")).alias("aborted"))


def scan_discover_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page): attempts, success, item count and whether the run aborts."""
    chosen = _chosen_page(pages)
    items = F.when(F.col("succeeded"), F.coalesce(F.size(F.col("_ok.results")), F.lit(0)))
    per_page = chosen.select("run_id", "page", "attempts", "succeeded", items.cast("int").alias("items"))
    aborted = per_page.groupBy("run_id").agg((~F.min("succeeded")).alias("run_aborted"))
    return per_page.join(aborted, "run_id").select(
        "run_id", "page", "attempts", "succeeded", "items", "run_aborted")


def extract_ids(pages: DataFrame) -> DataFrame:
    """One row per listed item with an id on each page's newest successful attempt.

    ``pos`` is the 0-based index in the page's results, counting items without an id.
    """
    chosen = _chosen_page(pages).filter(F.col("succeeded"))
    items = chosen.select("run_id", "page", F.posexplode(F.col("_ok.results")).alias("pos", "item"))
    return items.filter(F.col("item.id").isNotNull()).select(
        "run_id", "page", "pos", F.col("item.id").alias("movie_id"))


def first_places(items: DataFrame) -> DataFrame:
    """Per (run_id, movie_id): the smallest (page, pos) and the number of distinct pages."""
    per_page = items.groupBy("run_id", "movie_id", "page").agg(F.min("pos").alias("pos"))
    agg = per_page.groupBy("run_id", "movie_id").agg(
        F.min(F.struct("page", "pos")).alias("_first"),
        F.count(F.lit(1)).alias("pages"),
    )
    return agg.select("run_id", "movie_id", F.col("_first.page").alias("first_page"),
                      F.col("_first.pos").alias("first_pos"), "pages")


def distinct_ids_ordered(pages: DataFrame) -> DataFrame:
    """Each non-aborted run's distinct listed ids, ranked by first appearance (page, pos).

    This is the order in which a load fetches details.  Ranks are computed
    over range partitions of (run, page, pos), so a run with a very long
    listing is numbered by many tasks, not one.
    """
    from reelhouse.operators.ranking import row_number_within

    firsts = first_places(extract_ids(pages))
    ok_runs = run_aborts(pages).filter(~F.col("aborted")).select("run_id")
    kept = firsts.join(ok_runs, "run_id", "left_semi").select("run_id", "movie_id", "first_page", "first_pos")
    ranked = row_number_within(kept, ["run_id"], ["first_page", "first_pos"], "ord")
    return ranked.select("run_id", "movie_id", "ord")
