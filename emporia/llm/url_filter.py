"""Allow or block pages by rules on hosts and paths, with hashed lookups.

A URL is expanded into every host ending and path beginning that some rule
could have. The expressions are joined to the rules on a short hash prefix, as
one would with a published list of prefixes, and confirmed by the whole digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# (verdict, host, path) of the rules in force
RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]
_PREFIX_DIGITS = 8  # hex digits: 32 bits


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules written out in code as a table: verdict, host, path."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
            for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, ``?`` or ``#``, in small ASCII letters."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Give every row of ``pages`` (with ``url``) the verdict of its longest fitting rule.

    ``rules`` has verdict, host and path. A rule fits its host and all
    subdomains of it if the URL's path starts with the rule's. The longest
    host with path wins; among equal rules, a block does. Adds host, path,
    rule (null if none fits) and verdict (``otherwise`` if none fits). A null
    URL or one without ``://`` has an empty host and path and fits no rule. Rules with
    a null part are ignored.
    """
    parts = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    split = pages.select(*parts, url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    rules = rules.where("verdict is not null and host is not null and path is not null")
    # lengths that rules have: few, however many the rules
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.length("path")).alias("lengths")).first()
    labels, lengths = (F.array(*map(F.lit, sorted(x))).cast("array<int>") for x in shape)
    hosts = F.filter(labels, lambda n: n <= F.size(F.split("host", r"\.")))
    paths = F.filter(lengths, lambda n: n <= F.length("path"))
    expressions = split.select("host", "path").distinct() \
        .withColumn("n", F.explode(hosts)).withColumn("length", F.explode(paths)) \
        .withColumn("digest", _digest(
            F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("n")),
            F.substring("path", F.lit(1), F.col("length")))) \
        .withColumn("prefix", F.substring("digest", 1, _PREFIX_DIGITS))
    digest = _digest(F.col("host"), F.col("path"))
    listed = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", digest.alias("full"),
        F.substring(digest, 1, _PREFIX_DIGITS).alias("prefix"))
    fitting = expressions.join(listed, "prefix").where("digest = full")
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") == BLOCK).alias("block"),
                       "rule", "verdict")).alias("best rule"))
    return split.join(best, ["host", "path"], "left").select(
        *parts, "host", "path", F.col("`best rule`.rule").alias("rule"),
        F.coalesce("`best rule`.verdict", F.lit(otherwise)).alias("verdict"))
