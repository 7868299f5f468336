"""URL allow and block rules matched by hash.

A rule names a host and the start of a path, such as `example.com/de/`. It fits
the host itself, all of its subdomains, and every path that starts so. Each URL
is expanded into the host suffixes and path prefixes that rules can have; the
expressions meet the rules in an equi-join on a short hash, full digests
confirm each match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.llm import tables
from gridgap.operators.conform import bounded_broadcast

# Rule tables up to this many rows are broadcast; larger ones join by shuffle.
BROADCAST_RULES = 1_000_000
DEFAULT_VERDICT = "allow"
# The standard rules: (verdict, rule).
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def host_of(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, ASCII letters lowered; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end; '' without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _with_hashes(df: DataFrame) -> DataFrame:
    """Add the short hash joined on and the digest that confirms a match."""
    key = F.concat_ws("\n", "rule_host", "rule_path")
    return df.withColumn("short", F.xxhash64(key).bitwiseAND(F.lit(0xFFFFFFFF))).withColumn("digest", F.sha2(key, 256))


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules as a table (rule, verdict) from (verdict, rule) pairs."""
    return spark.createDataFrame([(rule, verdict) for verdict, rule in rules], "rule string, verdict string")


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge distinct URLs: (url, host, path, rule, verdict), one row per distinct value.

    `rules` holds (rule, verdict); a rule splits at its first `/`. Among rules
    that fit, the one with most characters wins, then the longer host; if a
    rule is listed twice, `allow` wins. URLs without a rule get a NULL rule and
    the default verdict. NULL URLs and URLs without `://` have an empty host
    and path, which no rule with a host fits.
    """
    prepared = (
        rules.where("rule IS NOT NULL AND verdict IS NOT NULL")
        .select("rule", "verdict", F.lower(F.substring_index("rule", "/", 1)).alias("rule_host"))
        .withColumn("rule_path", F.expr("substring(rule, length(rule_host) + 1)"))
        .groupBy("rule_host", "rule_path")
        .agg(F.min("rule").alias("rule"), F.min("verdict").alias("verdict"))
    )
    # Rules have few distinct path lengths and host depths, so only those expressions are built.
    shape = prepared.agg(
        F.sort_array(F.collect_set(F.length("rule_path"))).alias("paths"),
        F.sort_array(F.collect_set(F.size(F.split("rule_host", r"\.")))).alias("hosts"),
    ).first()
    judged = (
        urls.select(F.col(url_col).alias("url"))
        .distinct()
        .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    )
    depths = F.filter(F.lit(shape["hosts"]).cast("array<int>"), lambda n: n <= F.size(F.split("host", r"\.")))
    lengths = F.filter(F.lit(shape["paths"]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (
        judged.withColumn("depth", F.explode_outer(depths))
        .withColumn("length", F.explode_outer(lengths))
        .withColumn("rule_host", F.expr("substring_index(host, '.', -depth)"))
        .withColumn("rule_path", F.expr("substring(path, 1, length)"))
    )
    fits = F.struct(F.length("rule").alias("size"), F.length("matched_host").alias("host_size"), "rule", "verdict")
    return (
        _with_hashes(expressions)
        .join(
            bounded_broadcast(_with_hashes(prepared).withColumnsRenamed({"rule_host": "matched_host", "rule_path": "matched_path", "digest": "matched"}), BROADCAST_RULES),
            "short",
            "left",
        )
        .groupBy("url", "host", "path")
        .agg(F.max(F.when(F.col("digest") == F.col("matched"), fits)).alias("best"))
        .select("url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the standard rules."""
    pages = tables.pages(spark, base_dir).select("page_id", "url")
    verdicts = judge_urls(pages, rule_table(spark)).withColumnRenamed("url", "judged")
    return pages.join(verdicts, pages["url"].eqNullSafe(verdicts["judged"])).select(
        "page_id", "host", "path", "rule", "verdict", "url"
    )
