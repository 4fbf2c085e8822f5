"""Remove boilerplate lines by how common they are on their own site.

Navigation, notices and footers stand on most pages of a host, while real text stands on few.  For each
host the pages that hold a line are counted and divided by the host's pages; lines above a ratio are
dropped from all pages of that host, and only there.  The crawled pages are a sample of a site, so the count must
lie above the ratio by more than chance explains: on a few pages, a shared line says little.

A host has at most (lines per page / ratio) such lines, however many pages it has, so they fit into one
row per host.  Counting shuffles hashes of lines, combined before the shuffle; page text moves only if
the table of hosts is too large for Spark to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import stage

# Share of a host's pages above which a line is boilerplate.
RATIO = 0.3
# Standard deviations by which a count must exceed the ratio: chance alone does so in 5 % of cases.
MARGIN = 1.645

_HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|div|dd|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav"
           r"|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")


def lines_of(html: Column) -> Column:
    """The visible lines of a page: text between block elements and line breaks, white space tidied."""
    text = F.regexp_replace(html, _HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), "<[^>]*>", "")
    text = F.regexp_replace(F.regexp_replace(text, r"[ \t\x0B\f\r ]+", " "), r" ?\n[ \n]*", "\n")
    return F.filter(F.split(F.trim(text), "\n"), lambda x: x != "")


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def drop_site_boilerplate(pages: DataFrame, ratio: float = RATIO, margin: float = MARGIN) -> DataFrame:
    """page_id, host, n_lines, n_dropped and text (the lines that stay) for every row of `pages`.

    A line counts once per page.  It goes if its pages exceed `ratio` of the host's by `margin` standard deviations (binomial,
    with half a page taken off as continuity correction): 3 of 3 pages do, 6 of 10 and 39 of 100.  Pages whose url is NULL or has no host belong to no site and keep all
    lines; a NULL or empty page has no lines and an empty text.  Repeated rows are pages like any other."""
    host = F.when(host_of(F.col("url")) != "", host_of(F.col("url")))
    lines = stage(pages.select("page_id", host.alias("host"), F.coalesce(lines_of(F.col("html")), F.array().cast("array<string>")).alias("lines")), "page_lines")
    sited = lines.where("host is not null")
    hashes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    counts = sited.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = sited.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))

    def exceeds(pages: Column) -> Column:
        return F.col("n") - 0.5 > ratio * pages + margin * F.sqrt(ratio * (1 - ratio) * pages)

    # no line is on more pages than its host has, so most lines are out before hosts are looked up
    common = counts.where(exceeds(F.col("n"))).join(totals, "host").where(exceeds(F.col("pages")))
    common = stage(common.groupBy("host").agg(F.collect_list("line").alias("common")), "site_boilerplate")
    joined = lines.join(common, "host", "left")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x))))
    return joined.withColumn("_kept", kept).select(
        "page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("_kept")).alias("n_dropped"),
        F.array_join("_kept", "\n").alias("text"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every crawled page without the lines that its site repeats."""
    return drop_site_boilerplate(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
