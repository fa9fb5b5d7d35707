"""Crawl jobs: from days to listing URLs, crawled pages to replay download links,
and the daily job's run log to its reports.

The live requests of the daily job are replaced by a table of crawled pages
(``url, status, html``) looked up by exact URL.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import absolute_url, error_text, format_run_time, listing_url
from ..operators.html import html_elements as parse_html
from ..operators.html import listing_rows, page_links
from ..operators.sizing import stored_side
from ..session import new_run_folder
from ..sources.tables import read_table

DEFAULT_BASE_URL = "https://stats.example"
REJECT_COLUMNS = ("ds", "stage", "item", "reason")

# Stages of the daily job that a rejected day can fail in.
STAGE_LIST = "list_matches"
STAGE_MATCH_PAGES = "resolve_match_pages"
STAGE_DEMO_LINKS = "resolve_demo_links"


@dataclass
class Resolved:
    """Result of following listings to download links: rows and rejected days."""

    links: DataFrame     # ds, pos, stats_url, match_url, demo_url
    rejects: DataFrame   # ds, stage, item, reason
    visited: DataFrame   # ds, url: every listing, statistics and match URL a day asked for


# --- days, listing URLs and page lookups ------------------------------------------------

def listing_urls_for(days: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The listing page URL of each day."""
    return days.select("ds").distinct().select("ds", listing_url(base_url, "ds").alias("url"))


def lookup_pages_for(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Each URL with its crawled response (exact match); NULL status when never fetched."""
    return urls.join(pages.select("url", "status", "html"), "url", "left").select("ds", "url", "status", "html")


def require_status(responses: DataFrame, on_error: str = "reject", stage: str = STAGE_LIST):
    """Split responses into accepted (status exactly 200) and rejected ones.

    ``on_error="reject"`` returns ``(ok, rejects)`` with rejects
    ``ds, stage, item, reason`` (``Error {status} for {url}``); ``"fail"`` makes
    the job fail on the first bad response, as the daily job does.
    """
    good = F.col("status") == 200
    if on_error == "fail":
        checked = responses.withColumn(
            "status", F.when(F.coalesce(good, F.lit(False)), F.col("status"))
            .otherwise(F.raise_error(error_text("status", "url"))).cast("int"))
        return checked, checked.limit(0).select(*[F.lit(None).cast("string").alias(c) for c in REJECT_COLUMNS])
    if on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    ds = F.col("ds") if "ds" in responses.columns else F.lit(None).cast("string")
    bad = responses.filter(~F.coalesce(good, F.lit(False))).select(
        ds.alias("ds"), F.lit(stage).alias("stage"), F.col("url").alias("item"), error_text("status", "url").alias("reason"))
    return responses.filter(good), bad


def listing_pages(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Crawled pages that are day listings, with the day taken from the URL."""
    ds = F.regexp_extract("url", r"[?&]startDate=(\d{4}-\d{2}-\d{2})&", 1)
    return (pages.withColumn("ds", ds)
            .filter((F.col("ds") != "") & (F.col("url") == listing_url(base_url, F.col("ds")))))


def extract_listing(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> tuple[DataFrame, DataFrame]:
    """Statistics links of every listing page with status 200, in page order.

    Returns ``(rows, rejects)``: rows ``ds, pos, url`` for pages whose every
    matching row has a cell, an anchor and an ``href``; one reject per other page.
    """
    listings = listing_pages(pages, base_url).filter(F.col("status") == 200)
    rows = listing_rows(parse_html(listings, tags=("tr", "td", "a")))
    w = Window.partitionBy("url")
    ordered = (rows.withColumn("_bad", F.max(F.col("href").isNull().cast("int")).over(w))
               .withColumn("pos", (F.row_number().over(w.orderBy("row_pos")) - 1).cast("int")))
    days = listings.select("url", "ds")
    good = (ordered.filter(F.col("_bad") == 0).join(days, "url")
            .select("ds", "pos", absolute_url(base_url, "href").alias("url")))
    bad = (ordered.filter(F.col("_bad") == 1).groupBy("url").agg(F.min("row_pos").alias("_row")).join(days, "url")
           .select("ds", F.lit(STAGE_LIST).alias("stage"), F.col("url").alias("item"),
                   F.format_string("listing row at element %d has no date cell, anchor or href", "_row")
                   .alias("reason")))
    return good, bad


def page_link_table(pages: DataFrame) -> DataFrame:
    """Per crawled page with status 200: its match-page and demo-link anchors."""
    ok = pages.filter(F.col("status") == 200)
    return page_links(parse_html(ok, tags=("a",)))


def extract_match_page(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> tuple[DataFrame, DataFrame]:
    """Match-page link of each statistics page (status 200, ``/stats/matches/mapstatsid/``)."""
    stats_pages = pages.filter((F.col("status") == 200) & F.col("url").contains("/stats/matches/mapstatsid/"))
    links = stats_pages.select("url").join(page_link_table(stats_pages), "url", "left")
    good = links.filter(F.col("match_href").isNotNull()).select(
        "url", absolute_url(base_url, "match_href").alias("match_url"))
    bad = links.filter(F.col("match_href").isNull()).select(
        F.lit(None).cast("string").alias("ds"), F.lit(STAGE_MATCH_PAGES).alias("stage"), F.col("url").alias("item"),
        F.lit("no match-page-link button anchor with href").alias("reason"))
    return good, bad


def extract_demo(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> tuple[DataFrame, DataFrame]:
    """Download link of each match page (status 200, ``{base}/matches/``); NULL when
    it offers none; a first stream-box anchor without the attribute is rejected."""
    match_pages = pages.filter((F.col("status") == 200) & F.col("url").contains(f"{base_url}/matches/"))
    links = match_pages.select("url").join(page_link_table(match_pages), "url", "left")
    missing_attr = F.coalesce(F.col("has_stream_box"), F.lit(False)) & F.col("demo_link").isNull()
    good = links.filter(~missing_attr).select(
        "url", F.when(F.col("demo_link").isNotNull(), absolute_url(base_url, "demo_link")).alias("demo_url"))
    bad = links.filter(missing_attr).select(
        F.lit(None).cast("string").alias("ds"), F.lit(STAGE_DEMO_LINKS).alias("stage"), F.col("url").alias("item"),
        F.lit("first stream-box anchor has no data-demo-link").alias("reason"))
    return good, bad


def resolve(pages: DataFrame, base_url: str = DEFAULT_BASE_URL, days: DataFrame | None = None) -> Resolved:
    """Follow each day's listing to statistics pages, match pages and download links.

    Days are the listing pages present in the page store (optionally only those in
    ``days``). A day whose listing, statistics or match page is absent or not
    status 200, or lacks a required anchor or attribute, yields no rows and one
    reject: its first failure, as the statistics pages of a day are all read before
    its match pages, each in listing order. Listing order and repeated links
    are kept; links without a download link are dropped.

    Only pages reachable from the wanted listings are parsed, each once: every
    hop's extraction is checkpointed into the shared folder, so the links, the
    rejects and the visited URLs all read the same small results.
    """
    listings = listing_pages(pages, base_url)
    if days is not None:
        listings = listings.join(days.select("ds").distinct(), "ds", "left_semi")
    listings = listings.select("ds", "url", "status", "html")
    ok_listings = listings.filter(F.col("status") == 200)
    rows_all = listing_rows(parse_html(ok_listings, tags=("tr", "td", "a")))
    w = Window.partitionBy("url")
    hop1 = (rows_all.withColumn("_bad", F.max(F.col("href").isNull().cast("int")).over(w))
            .withColumn("pos", (F.row_number().over(w.orderBy("row_pos")) - 1).cast("int"))
            .join(ok_listings.select("url", "ds"), "url")
            .select("ds", F.col("url").alias("listing_url"), "pos", "row_pos", "_bad",
                    F.when(F.col("href").isNotNull(), absolute_url(base_url, "href")).alias("stats_url"))
            .checkpoint(eager=True))
    rows = hop1.filter(F.col("_bad") == 0).select("ds", "pos", F.col("stats_url").alias("url"))
    faulty = (hop1.filter(F.col("_bad") == 1).groupBy("ds", "listing_url").agg(F.min("row_pos").alias("_row"))
              .select("ds", F.lit(STAGE_LIST).alias("stage"), F.col("listing_url").alias("item"),
                      F.format_string("listing row at element %d has no date cell, anchor or href", "_row")
                      .alias("reason")))
    status = pages.select("url", "status")

    def links_of(urls: DataFrame) -> DataFrame:
        # The URLs are stored and sent to every task, so that no HTML is shuffled.
        wanted = pages.filter(F.col("status") == 200).join(stored_side(urls.distinct(), "wanted-urls"), "url", "left_semi")
        return page_link_table(wanted).checkpoint(eager=True)

    stats_links = links_of(rows.select("url"))
    s = (rows.withColumnRenamed("url", "stats_url")
         .join(status.withColumnRenamed("url", "stats_url").withColumnRenamed("status", "s_status"), "stats_url", "left")
         .join(stats_links.select(F.col("url").alias("stats_url"), F.col("match_href")), "stats_url", "left")
         .withColumn("match_url", F.when(F.col("match_href").isNotNull(), absolute_url(base_url, "match_href"))))
    match_links = links_of(s.select(F.col("match_url").alias("url")).filter(F.col("url").isNotNull()))
    m = (s.join(status.withColumnRenamed("url", "match_url").withColumnRenamed("status", "m_status"), "match_url", "left")
         .join(match_links.select(F.col("url").alias("match_url"), "has_stream_box", "demo_link"), "match_url", "left"))
    visited = (listings.select("ds", "url")
               .unionByName(hop1.filter(F.col("stats_url").isNotNull()).select("ds", F.col("stats_url").alias("url")))
               .unionByName(s.filter(F.col("match_url").isNotNull()).select("ds", F.col("match_url").alias("url")))
               .distinct())
    failure = (
        F.when(F.col("s_status").isNull() | (F.col("s_status") != 200),
               F.struct(F.lit(STAGE_MATCH_PAGES).alias("stage"), F.col("stats_url").alias("item"),
                        error_text("s_status", "stats_url").alias("reason")))
        .when(F.col("match_url").isNull(),
              F.struct(F.lit(STAGE_MATCH_PAGES).alias("stage"), F.col("stats_url").alias("item"),
                       F.lit("no match-page-link button anchor with href").alias("reason")))
        .when(F.col("m_status").isNull() | (F.col("m_status") != 200),
              F.struct(F.lit(STAGE_DEMO_LINKS).alias("stage"), F.col("match_url").alias("item"),
                       error_text("m_status", "match_url").alias("reason")))
        .when(F.coalesce(F.col("has_stream_box"), F.lit(False)) & F.col("demo_link").isNull(),
              F.struct(F.lit(STAGE_DEMO_LINKS).alias("stage"), F.col("match_url").alias("item"),
                       F.lit("first stream-box anchor has no data-demo-link").alias("reason"))))
    judged = m.withColumn("_failure", failure)
    per_day = Window.partitionBy("ds")
    turn = F.struct((F.col("_failure.stage") == STAGE_DEMO_LINKS).alias("later"), "pos")
    judged = judged.withColumn("_first_failure",
                               F.min_by("_failure", F.when(F.col("_failure").isNotNull(), turn)).over(per_day))
    good_links = (judged.filter(F.col("_first_failure").isNull())
                  .withColumn("demo_url", F.when(F.col("demo_link").isNotNull(), absolute_url(base_url, "demo_link")))
                  .filter(F.col("demo_url").isNotNull() & (F.col("demo_url") != ""))
                  .select("ds", "pos", "stats_url", "match_url", "demo_url"))
    row_rejects = (judged.filter(F.col("_first_failure").isNotNull()).select("ds", "_first_failure.*").distinct())
    listing_rejects = listings.filter(F.col("status").isNull() | (F.col("status") != 200)).select(
        "ds", F.lit(STAGE_LIST).alias("stage"), F.col("url").alias("item"), error_text("status", "url").alias("reason"))
    rejects = listing_rejects.unionByName(faulty).unionByName(row_rejects)
    # A day already rejected at its listing has no rows, so each day has one reject at most.
    bad_days = rejects.select("ds").distinct()
    return Resolved(links=good_links.join(bad_days, "ds", "left_anti"), rejects=rejects, visited=visited)


def download_report_for(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per accepted day: number of download links and the links in listing order."""
    r = resolve(pages, base_url)
    days = (listing_pages(pages, base_url).select("ds").distinct()
            .join(r.rejects.select("ds").distinct(), "ds", "left_anti"))
    per_day = (r.links.groupBy("ds")
               .agg(F.count(F.lit(1)).alias("n_demos"),
                    F.sort_array(F.collect_list(F.struct("pos", "demo_url"))).alias("_links")))
    out = days.join(per_day, "ds", "left")
    return out.select("ds", F.coalesce("n_demos", F.lit(0)).cast("long").alias("n_demos"),
                      F.coalesce(F.transform("_links", lambda x: x["demo_url"]),
                                 F.array().cast("array<string>")).alias("demo_urls"))


# --- run log reports ---------------------------------------------------------------------

def completed_days(task_runs: DataFrame) -> DataFrame:
    """Days whose retention task succeeded: the daily job's completion mark."""
    return (task_runs.filter((F.col("task_id") == "clean_staging") & (F.col("state") == "success"))
            .select("ds").distinct())


def pending_days_for(task_runs: DataFrame, start: date = date(2022, 1, 1),
                     as_of: date = date(2024, 1, 1)) -> DataFrame:
    """Finished UTC days from ``start`` to the day before ``as_of`` not yet completed."""
    spark = task_runs.sparkSession
    n_days = (as_of - start).days
    days = spark.range(0, max(n_days, 0)).select(
        F.date_format(F.date_add(F.lit(start), F.col("id").cast("int")), "yyyy-MM-dd").alias("ds"))
    return days.join(completed_days(task_runs), "ds", "left_anti")


def failure_report_for(task_runs: DataFrame) -> DataFrame:
    """Per day and task with failed tries: how many failed, the first error and when
    that try started (``MMM-dd HH:mm:ss``, UTC)."""
    failed = task_runs.filter(F.col("state") == "failed")
    order = F.struct(F.col("start_date").isNull(), "start_date", "map_index", "try_number")
    return (failed.groupBy("ds", "task_id")
            .agg(F.count(F.lit(1)).alias("n_failed"),
                 F.min_by(F.struct("error", "start_date"), order).alias("_first"))
            .select("ds", "task_id", "n_failed", F.col("_first.error").alias("first_error"),
                     format_run_time(F.col("_first.start_date")).alias("run_time")))


# --- reference SQL (DuckDB) -------------------------------------------------------------

LISTING_URLS_SQL = """
SELECT DISTINCT ds, 'https://stats.example/stats/matches?startDate=' || ds || '&endDate=' || ds
       || '&rankingFilter=Top50' AS url FROM task_runs
"""

LOOKUP_PAGES_SQL = """
WITH u AS (SELECT DISTINCT ds, 'https://stats.example/stats/matches?startDate=' || ds || '&endDate=' || ds
                  || '&rankingFilter=Top50' AS url FROM task_runs)
SELECT u.ds, u.url, p.status, p.html FROM u LEFT JOIN crawl_pages p USING (url)
"""

PAGE_STATUS_ERRORS_SQL = """
SELECT url, status, 'Error ' || coalesce(CAST(status AS VARCHAR), 'None') || ' for ' || url AS message
FROM crawl_pages WHERE status IS DISTINCT FROM 200
"""

PENDING_DAYS_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS ds FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
WHERE strftime(d, '%Y-%m-%d') NOT IN (SELECT ds FROM task_runs WHERE task_id = 'clean_staging' AND state = 'success')
"""

FAILURE_REPORT_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY ds, task_id
                                        ORDER BY start_date NULLS LAST, map_index, try_number) AS rn,
                  count(*) OVER (PARTITION BY ds, task_id) AS n
           FROM task_runs WHERE state = 'failed')
SELECT ds, task_id, n AS n_failed, error AS first_error, strftime(start_date, '%b-%d %H:%M:%S') AS run_time
FROM f WHERE rn = 1
"""


# --- jobs -------------------------------------------------------------------------------

def listing_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing page URL of every day the daily job has a run for."""
    return listing_urls_for(read_table(spark, tables_dir, "task_runs"))


def lookup_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's listing URL with its crawled response, NULL when never fetched."""
    urls = listing_urls_for(read_table(spark, tables_dir, "task_runs"))
    return lookup_pages_for(urls, read_table(spark, tables_dir, "crawl_pages"))


def html_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page as an element table in document order."""
    return parse_html(read_table(spark, tables_dir, "crawl_pages"))


def _store_rejects(rejects: DataFrame, location: str | None) -> None:
    """Add rejects to the table ``_rejects`` under ``location`` (a fresh run folder by default)."""
    location = location or new_run_folder(rejects.sparkSession, "links")
    rejects.write.mode("append").parquet(f"{location}/_rejects")


def extract_listing_links(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Statistics page links of every listing page, in page order."""
    rows, rejects = extract_listing(read_table(spark, tables_dir, "crawl_pages"))
    _store_rejects(rejects, location)
    return rows


def extract_match_page_link(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Match-page link of every fetched statistics page."""
    rows, rejects = extract_match_page(read_table(spark, tables_dir, "crawl_pages"))
    _store_rejects(rejects, location)
    return rows


def extract_demo_link(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Download link of every fetched match page, NULL when it offers none."""
    rows, rejects = extract_demo(read_table(spark, tables_dir, "crawl_pages"))
    _store_rejects(rejects, location)
    return rows


def resolve_demo_links(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Replay download links of every listed day, in listing order."""
    resolved = resolve(read_table(spark, tables_dir, "crawl_pages"))
    _store_rejects(resolved.rejects, location)
    return resolved.links


def page_status_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page whose status is not 200, with the daily job's error text."""
    pages = read_table(spark, tables_dir, "crawl_pages")
    return (pages.filter(F.col("status").isNull() | (F.col("status") != 200))
            .select("url", "status", error_text("status", "url").alias("message")))


def download_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted day, the number of download links and the ordered list."""
    return download_report_for(read_table(spark, tables_dir, "crawl_pages"))


def failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and task: failed tries, first error and when it ran."""
    return failure_report_for(read_table(spark, tables_dir, "task_runs"))


def pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished days since 2022-01-01 that the daily job has not completed."""
    return pending_days_for(read_table(spark, tables_dir, "task_runs"))
