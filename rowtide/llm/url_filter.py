"""URL filters: host and path rules first, then patterns found through their rarest token.

Host rules allow or block a host, its subdomains and a path below; the longest rule that fits a
URL decides. Every other URL is judged by pattern rules, regular expressions such as those of spam
and tracker lists. Running every expression on every URL would cost rules times URLs. Instead each
rule names the literal tokens that a matching URL must contain, and is indexed by the one that is
rarest among the URLs at hand. A URL's own tokens then fetch the few rules that can match, and only
those run. A URL is blocked if one of them matches, and allowed otherwise.

Everything is built from SQL functions. Rules are tables, so lists of any size are joined as Spark
sees fit. Repeated URLs are judged once.

Defined cases: a null URL, or one without ``://``, has an empty host and path and is allowed; an
empty rule table decides nothing; rows may repeat and carry other columns, which pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import without
from rowtide.sources.storage import materialize
from rowtide.sources.tables import read_table

# host, path, verdict
HOST_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# The expression, and the tokens (runs of a-z and 0-9) that every URL it matches contains. The
# expressions see the URL in lower case.
PATTERN_RULES = [
    (r"[./-]cheap-pills[./-]", ["cheap", "pills"]),
    (r"://(?:[^/]*[.-])?adult[.-]", ["adult"]),
    (r"[./-]casino[./-].*[?&]ref=", ["casino", "ref"]),
    (r"[./-](?:free-)?porn[./-]", ["porn"]),
    (r"[./-]xxx[./-]", ["xxx"]),
    (r"[./-]payday-loans?[./-]", ["payday"]),
    (r"[./-]replica-watches[./-]", ["replica", "watches"]),
    (r"://(?:ads|track|click)\d*\.[^/]+/.*[?&]clickid=", ["clickid"]),
    (r"/wp-login\.php(?:$|[?#])", ["wp", "login", "php"]),
    (r"[?&]sessionid=[0-9a-f]{16,}", ["sessionid"]),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), upper, lower)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _tokens(url: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit("[a-z0-9]+"), F.lit(0)))


def _parents(host: Column) -> Column:
    """The host and every domain above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def match_host_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each ``url`` (distinct, with host and path) that a rule fits: the longest rule."""
    rules = rules.select(F.col("host").alias("domain"), F.col("path").alias("below"), F.col("verdict").alias("decided"))
    fits = urls.withColumn("domain", F.explode(_parents(F.col("host")))).join(rules, "domain")
    length = F.struct(F.length("domain") + F.length("below"), F.length("domain"), "decided")
    return (
        fits.where(F.startswith("path", "below"))
        .groupBy("url")
        .agg(F.max_by(F.struct(F.concat("domain", "below").alias("rule"), "decided"), length).alias("best"))
        .select("url", "best.rule", "best.decided")
    )


def match_patterns(urls: DataFrame, patterns: DataFrame) -> DataFrame:
    """The URLs that a pattern matches. ``patterns``: ``pattern`` and its literal ``tokens``.

    A pattern without tokens is tried on every URL: both then count as having an empty token.
    """
    every = F.array(F.lit(""))
    tokens = F.when(F.size("tokens") > 0, F.transform("tokens", F.lower)).otherwise(every)
    named = patterns.select("pattern", F.explode(tokens).alias("token"))
    found = urls.select("url", F.explode(F.concat(_tokens(F.col("url")), every)).alias("token"))
    frequency = found.join(named.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    # A rule with a token that no URL has cannot match; n is null for it and sorts first.
    rarest = named.join(frequency, "token", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("r")
    )
    index = rarest.where(F.col("r.n") > 0).select("pattern", F.col("r.token").alias("token"))
    return found.join(index, "token").where(F.expr("lower(url) RLIKE pattern")).select("url").distinct()


def filter_urls(df: DataFrame, host_rules: DataFrame, patterns: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, the deciding host ``rule`` (or null) and the ``verdict``."""
    df = without(df, "host", "path", "rule", "verdict", "decided", "matched")
    host, path = host_and_path(F.col("url"))
    known = df.select(F.col(url).alias("url")).where(F.col("url").isNotNull()).distinct()
    urls = materialize(known.withColumns({"host": host, "path": path}))
    ruled = materialize(match_host_rules(urls, host_rules))
    open_urls = materialize(urls.join(ruled, "url", "left_anti"))
    matched = match_patterns(open_urls, patterns).withColumn("matched", F.lit(True))
    judged = urls.join(ruled, "url", "left").join(matched, "url", "left").withColumnRenamed("url", "_url")
    by_pattern = F.when(F.col("matched"), "block").otherwise("allow")
    return df.join(judged, F.col(url) == F.col("_url"), "left").select(
        *[df[c] for c in df.columns],
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "rule",
        F.coalesce("decided", by_pattern).alias("verdict"),
    )


def rule_tables(
    spark: SparkSession,
    host_rules: Sequence[tuple[str, str, str]] = tuple(HOST_RULES),
    patterns: Sequence[tuple[str, list[str]]] = tuple(PATTERN_RULES),
) -> tuple[DataFrame, DataFrame]:
    return (
        spark.createDataFrame(list(host_rules), "host string, path string, verdict string"),
        spark.createDataFrame(list(patterns), "pattern string, tokens array<string>"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, *rule_tables(spark)).drop("url")
