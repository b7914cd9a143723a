"""Comparing a source table with its replica, and finding what a sync will never read.

The source and the target each hold one row per key, so the full outer join below shuffles both
sides once on the key and no key can be hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.cursor import Cursor, at_or_before
from rowtide.operators.skew import split_hot_join


def _rows_differ(columns: Sequence[str], left: str, right: str) -> Column:
    diff = F.lit(False)
    for c in columns:
        diff = diff | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return diff


def source_target_diff(src: DataFrame, dst: DataFrame, key: str, watermark: str) -> DataFrame:
    """One row per key in either table: 'equal', 'stale', 'missing' (source only) or 'orphan'.

    Values compare exactly (null-safe); text compares byte for byte.
    """
    columns = [c for c in src.columns if c != key]
    s = src.select(key, F.struct(*columns).alias("s"), F.lit(True).alias("_in_s"))
    d = dst.select(key, F.struct(*columns).alias("d"), F.lit(True).alias("_in_d"))
    joined = s.join(d, key, "full_outer")
    status = (
        F.when(F.col("_in_d").isNull(), F.lit("missing"))
        .when(F.col("_in_s").isNull(), F.lit("orphan"))
        .when(_rows_differ(columns, "s", "d"), F.lit("stale"))
        .otherwise(F.lit("equal"))
    )
    return joined.select(
        key,
        status.alias("status"),
        F.col(f"s.{watermark}").alias(f"src_{watermark}"),
        F.col(f"d.{watermark}").alias(f"dst_{watermark}"),
    )


def reconcile_counts(src: DataFrame, dst: DataFrame, key: str, watermark: str) -> DataFrame:
    """One row: the rows of each table, and how many compared rows have each status."""
    diff = source_target_diff(src, dst, key, watermark)
    statuses = [F.count_if(F.col("status") == s).alias(s) for s in ("equal", "stale", "missing", "orphan")]
    src_rows, dst_rows = (t.agg(F.count(F.lit(1))).scalar() for t in (src, dst))
    counts = diff.agg(*statuses)
    return counts.select(src_rows.alias("src_rows"), dst_rows.alias("dst_rows"), *counts.columns)


def late_rows(src: DataFrame, dst: DataFrame, cursor: Cursor, key: str, watermark: str) -> DataFrame:
    """Source rows at or before ``cursor`` that the target lacks ('missing') or holds otherwise ('stale')."""
    columns = [c for c in src.columns if c != key]
    behind = src.where(at_or_before(src, cursor, watermark, key))
    s = behind.select(key, F.struct(*columns).alias("s"))
    d = dst.select(key, F.struct(*columns).alias("d"))
    joined = s.join(d, key, "left")
    status = F.when(F.col("d").isNull(), F.lit("missing")).when(_rows_differ(columns, "s", "d"), F.lit("stale"))
    return joined.select(
        key,
        F.col(f"s.{watermark}").alias(watermark),
        F.col(f"d.{watermark}").alias(f"target_{watermark}"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def late_changes(changes: DataFrame, dst: DataFrame, key: str, watermark: str) -> DataFrame:
    """Complete change rows older than the target's version of the same key.

    The change feed can be heavily skewed (one key may hold a large share of its rows), so its
    hot keys are joined against a broadcast of their target rows and only the rest is shuffled.
    """
    complete = changes
    for c in changes.columns:
        complete = complete.where(F.col(c).isNotNull())
    t = dst.select(key, F.col(watermark).alias(f"target_{watermark}"))
    return (
        split_hot_join(complete.select(key, watermark), t, key, "inner")
        .where(F.col(watermark) < F.col(f"target_{watermark}"))
        .select(key, watermark, f"target_{watermark}")
    )


def watermark_ties(src: DataFrame, key: str, watermark: str) -> DataFrame:
    """Watermark values held by more than one row, with their row count and key range."""
    return (
        src.groupBy(watermark)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key"))
        .where(F.col("rows") > 1)
    )
