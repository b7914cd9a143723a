"""Profiling a change feed: volume per day, redeliveries, hot keys and the newest version per key.

All of these are grouped aggregates with partial aggregation, so a key or a day that holds a
large share of the feed is reduced on every partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_day(watermark: str):
    """Calendar date of the watermark as stored (no time-zone shift for zone-less timestamps)."""
    return F.to_date(F.col(watermark)).alias("day")


def daily_volume(changes: DataFrame, key: str, watermark: str) -> DataFrame:
    """Per day of change: all rows, distinct non-null keys and rows without a key."""
    return changes.groupBy(change_day(watermark)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_events"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )


def approx_daily_keys(changes: DataFrame, key: str, watermark: str, rsd: float = 0.01) -> DataFrame:
    """Per day: an estimate of distinct keys (HyperLogLog++, relative error ``rsd``) and exact rows.

    One pass, no exchange of distinct keys: each partition keeps a fixed-size sketch per day.
    """
    return changes.groupBy(change_day(watermark)).agg(
        F.approx_count_distinct(F.col(key), rsd).alias("approx_events"),
        F.count(F.lit(1)).alias("rows"),
    )


def redelivered_rows(changes: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with ``copies``; nulls compare equal."""
    return changes.groupBy(*changes.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def hot_keys(changes: DataFrame, key: str, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most rows (ties by key), their rank and share of all rows."""
    per_key = changes.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = changes.agg(F.count(F.lit(1))).scalar()
    order = [F.col("rows").desc(), F.col(key).asc()]
    best = per_key.where(F.col(key).isNotNull()).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        key,
        "rows",
        (F.col("rows") / total).cast("double").alias("share"),
    )
