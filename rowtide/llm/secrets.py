"""Secret scan: single secrets, and credentials whose parts only count together.

Three patterns find secrets that stand on their own: assignments to a secret's name, access
identifiers and long hexadecimal strings. Other strings are weak candidates: a random-looking
token, or a service's host or address. Multipart linking reports them only when complementary
parts co-occur within ``reach`` characters: an access identifier and a token make a credential, so
the token is reported; an endpoint is reported only near both. A token that consists of little more
than the identifier, such as ``aws_access_key_id=AKIA...``, needs an endpoint as well.

The distance is the gap between two parts. Parts of a kind don't overlap, so of those that start
before a candidate's reach ends, the last one decides: one ordered pass over a text's parts finds
it, and a text full of candidates makes no pairs of candidates. Each different text is searched for
links once, however many copies it has.

Everything is built from SQL functions. Positions are code points from 0, ends exclusive.

Defined cases: a null text counts as empty and has no spans; equal texts get equal spans; rows may
repeat and carry other columns, which pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.common import without
from rowtide.sources.storage import materialize
from rowtide.sources.tables import read_table


@dataclass(frozen=True)
class Pattern:
    """A kind of span; if ``group`` is given, that group must have ``least`` characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


ACCESS = r"AKIA[A-Z0-9]{12,}"
KEY_LEAST = 32
# Kinds that stand on their own, in the order in which spans that start together are listed.
# A run of characters is matched whole or not at all, so its least length may stand in the pattern;
# a short assignment uses up its text instead, and is dropped after matching.
BASE = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Pattern("access", ACCESS),
    Pattern("hex", r"[0-9a-f]{32,}"),
)
# Parts that are weak on their own: long tokens with a digit, and addresses of services. Both start
# only where a run of their characters starts, so a long run is read once and not from every place.
WEAK = (
    Pattern("key", r"(?<![A-Za-z0-9+/=_])(?=[A-Za-z+/=_]*+[0-9])[A-Za-z0-9+/=_]{%d,}+" % KEY_LEAST),
    Pattern("endpoint", r"(?<![a-z0-9+])[a-z0-9+]++://[A-Za-z0-9.:@_-]+|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b"),
)
KINDS = [p.kind for p in BASE + WEAK]
PARTS = ["access", "key", "endpoint"]
REACH = 400
SPAN = "struct<start:int,end:int,kind:string>"


def _is_key(token: Column) -> Column:
    """Whether a token is long enough for a key without the access identifiers in it."""
    return F.length(F.regexp_replace(token, ACCESS, "")) >= KEY_LEAST


def _matches(text: Column, pattern: Pattern) -> Column:
    """The text before each match, the match and what its length is judged by, all as lengths."""
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group)) if pattern.group else found
    before = F.slice(F.split(text, pattern.regex, -1), F.lit(1), F.size(found))
    return F.struct(
        F.lit(pattern.kind).alias("kind"),
        F.arrays_zip(
            F.transform(before, F.length).alias("before"),
            F.transform(found, F.length).alias("size"),
            F.transform(judged, lambda x: F.length(x) >= pattern.least).alias("long_enough"),
            F.transform(found, _is_key if pattern.kind == "key" else lambda x: F.lit(False)).alias("is_key"),
        ).alias("matches"),
    )


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _all_spans(docs: DataFrame, text: str) -> DataFrame:
    """Every match in every different text: text_key, kind, start, end, is_key."""
    content = F.coalesce(F.col(text), F.lit(""))
    with_access = F.when(F.contains(content, F.lit("AKIA")), content).otherwise("")
    kinds = F.array(*[_matches(content, p) for p in BASE], *[_matches(with_access, p) for p in WEAK])
    hits = docs.select(_text_key(content).alias("text_key"), F.filter(kinds, lambda k: F.size(k["matches"]) > 0).alias("kinds"))
    hits = materialize(hits.where(F.size("kinds") > 0).dropDuplicates(["text_key"]))
    each = hits.select("text_key", F.explode("kinds").alias("k")).select("text_key", "k.kind", F.posexplode("k.matches").alias("i", "m"))
    so_far = Window.partitionBy("text_key", "kind").orderBy("i")
    end = F.sum(F.col("m.before") + F.col("m.size")).over(so_far).cast("int")
    return each.withColumn("end", end).where("m.long_enough").select(
        "text_key", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end", "m.is_key"
    )


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """The keys within ``reach`` of an access identifier, and weak parts near both other parts."""
    parts = spans.where(F.col("kind").isin(PARTS))
    starts = parts.withColumns({"at": F.col("start"), "asks": F.lit(False)})
    asking = parts.where(F.col("kind") != "access").withColumns({"at": F.col("end") + reach, "asks": F.lit(True)})
    so_far = Window.partitionBy("text_key").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def near(kind: str) -> Column:
        last_end = F.max(F.when(~F.col("asks") & (F.col("kind") == kind), F.col("end"))).over(so_far)
        return F.coalesce(last_end >= F.col("start") - reach, F.lit(False))

    found = starts.unionByName(asking).withColumns({f"near_{k}": near(k) for k in PARTS}).where("asks")
    # A part is always near itself, so all three together mean both others.
    together = F.col("near_access") & F.col("near_key") & F.col("near_endpoint")
    return found.where(together | (F.col("is_key") & F.col("near_access"))).select("text_key", "kind", "start", "end")


def secret_spans(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """For each different text with secrets: ``text_key`` (SHA-256) and ``spans`` in text order."""
    spans = _all_spans(docs, text)
    base = spans.where(F.col("kind").isin([p.kind for p in BASE])).drop("is_key")
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    # What a base pattern has found at the very same place needs no second report.
    added = _linked(spans, reach).join(base.select("text_key", "start", "end"), ["text_key", "start", "end"], "left_anti")
    listed = base.unionByName(added).groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans")
    )
    return listed.withColumn("spans", F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))


def scan_secrets(docs: DataFrame, text: str = "text", reach: int = REACH, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``spans``, the places of its secrets; the text itself only with ``keep_text``."""
    docs = without(docs, "spans", "text_key")
    keyed = docs.withColumn("text_key", _text_key(F.coalesce(F.col(text), F.lit(""))))
    rows = (keyed if keep_text else keyed.drop(text)).join(secret_spans(docs, text, reach), "text_key", "left")
    return rows.drop("text_key").withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    joined = F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["done"])
            .otherwise(F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))
            .alias("done"),
        ),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spans_of: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their places and the list of all places."""
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*[p.kind for p in BASE])
    counts = [F.size(of(p.kind)).cast("long").alias(f"n_{p.kind}") for p in BASE]
    return spans_of.select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, by kind and place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_report(scan_secrets(docs))
