"""Site boilerplate: lines that a large share of one site's pages repeat.

For every host, the pages that contain a line are divided by the host's pages.
Lines above ``max_share`` are boilerplate there and are dropped from its pages;
the same line may be content elsewhere. A host can only have so many of them (its
mean number of lines per page, divided by the share), so each host's list is
short, and pages meet it in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.llm.url_filter import url_host
from tradesight.session import stage

MAX_SHARE = 0.1
MIN_PAGES = 3
SHARE_PAGES = 1000
_UNSEEN = r"(?is)<(script|style|noscript|template)\b[^>]*+>.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|nav|h[1-6]|tr|td|th|table|article|section|header|footer|aside|main|title|head|body|html|a|form|pre|blockquote)\b[^>]*+|br\b[^>]*+|!doctype[^>]*+)>"
_TAGS = r"<[^>]*+>"


def html_lines(html: Column) -> Column:
    """The visible text of a page as an array of trimmed lines, none empty."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _UNSEEN, ""), _BREAKS, "\n"), _TAGS, "")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda x: x != "")


def site_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, boilerplate)``: hashes of the lines that more than ``max_share`` of the host's pages have.

    ``pages`` has ``host`` and ``lines``. A line needs ``min_pages`` pages at least.
    """
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    seen = pages.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line")).groupBy(
        "host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    return seen.join(totals, "host").where(F.col("n") > max_share * F.col("pages")).groupBy("host").agg(
        F.collect_list("line").alias("boilerplate"))


def drop_site_lines(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per page: page_id, host, text (the lines that stay), lines, dropped (how many).

    ``pages`` has page_id, url and html. A null page has no lines; pages without a
    host are one site. Repeated pages count, and come back, as often as given.
    """
    cut = pages.select(quoted(pages, "page_id").alias("page_id"), url_host(quoted(pages, "url")).alias("host"),
                       html_lines(whole_text(quoted(pages, "html"))).alias("lines"))
    listed = site_boilerplate(cut, max_share, min_pages)
    kept = F.filter("lines", lambda x: ~F.array_contains("boilerplate", F.xxhash64(x)))
    # A host may have a large share of all pages: they go to as many tasks as they need, each with a copy of the short list.
    large = stage(cut.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / SHARE_PAGES).cast("int").alias("shares")).where(F.col("shares") > 1))
    shares = F.coalesce("shares", F.lit(1))
    dealt = cut.join(large, "host", "left").withColumn("share", F.pmod(F.xxhash64("page_id", F.size("lines")), shares).cast("int")).drop("shares")
    copies = listed.join(large, "host", "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
    cleaned = dealt.join(copies, ["host", "share"], "left").withColumn("kept", F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(kept))
    return cleaned.select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("lines"),
                          (F.size("lines") - F.size("kept")).alias("dropped"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of all ``pages`` without the lines that their site repeats."""
    return drop_site_lines(table(spark, data_dir, "pages"))
