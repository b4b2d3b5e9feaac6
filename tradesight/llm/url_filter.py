"""Allow and block rules for page addresses, matched by hashed expressions.

A rule is a host and the start of a path. It fits the host itself and all its
subdomains when the page's path starts with the rule's. Every address is expanded
into the expressions that could be a rule (each host suffix with each path
prefix), their digests meet the rules' digests in an equi-join on the first 32
bits, and only full digests count. Of the rules that fit, the longest decides;
among equally long ones block comes before allow. Pages that no rule fits are
allowed.

Only shapes that some rule has are expanded (so many host labels, so many path
characters), so long addresses don't multiply. Each distinct host and path is
judged once, however many pages share it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table

DEFAULT_VERDICT = "allow"
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def rules_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``(host, path, verdict)`` from a list in the program."""
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), r, strict=True)]) for r in rules]
    empty = "array<struct<host:string,path:string,verdict:string>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(empty)))


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next slash, question mark or hash, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, to the next question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule (null if none fits), verdict.

    A null address, or one without ``://``, has an empty host and path. Repeated
    pages come back as often as given. Rules with a null in any column are left
    out; without rules every page gets the default verdict. Other columns are
    ignored.
    """
    known = rules.select("host", "path", "verdict").na.drop().distinct()
    shapes = known.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("starts")).first()
    addressed = pages.select(quoted(pages, id_col).alias("page_id"), url_host(quoted(pages, url_col)).alias("host"), url_path(quoted(pages, url_col)).alias("path"))
    labels, starts = (F.array(*map(F.lit, sorted(x))).cast("array<int>") for x in shapes)
    host_labels = F.size(F.split("host", r"\."))
    targets = addressed.select("host", "path").distinct()
    expanded = targets.withColumn("n", F.explode(F.filter(labels, lambda n: n <= host_labels))).withColumn(
        "m", F.explode(F.filter(starts, lambda m: m <= F.length("path"))))
    digest = F.sha2(F.expr("concat(substring_index(host, '.', -n), left(path, m))"), 256)
    expanded = expanded.select("host", "path", digest.alias("digest")).withColumn("short", F.left("digest", F.lit(8)))
    rule = F.concat("host", "path")
    listed = known.select(F.sha2(rule, 256).alias("rule_digest"), F.struct(F.length(rule).alias("size"), "verdict", rule.alias("rule")).alias("rule")).withColumn(
        "short", F.left("rule_digest", F.lit(8)))
    judged = expanded.join(listed, "short").where(F.col("digest") == F.col("rule_digest")).groupBy("host", "path").agg(F.max("rule").alias("best"))
    return addressed.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each of ``pages`` may be used, by the standing rules."""
    return judge_urls(table(spark, data_dir, "pages"), rules_table(spark))
