"""Replaying a sync schedule over the history of its source.

A run loads at most one batch of the rows it can see, and leaves the rest to the next. What has been loaded
after a run therefore follows from the numbers of rows seen so far: run ``i`` ends at the least of
``seen(j) + batch * (i - j)`` over all runs ``j`` up to it. That is a running minimum, so no run has to be
simulated. Windows without partitions hold one row for each run, never the source's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.cursor import cursor_order, typed_literal
from rowtide.operators.ranking import number_rows

_DAY = 86_400_000_000


def _microseconds_since(start: dt.datetime, moment: Column) -> Column:
    """Exact distance of zone-less times, whatever the session's time zone."""
    clock = F.hour(moment) * 3600 + F.minute(moment) * 60
    of_day = clock.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), moment) * 1_000_000).cast("long")
    begun = (start - dt.datetime.combine(start.date(), dt.time())) // dt.timedelta(microseconds=1)
    return F.datediff(F.to_date(moment), F.lit(start.date())).cast("long") * _DAY + of_day - begun


def replay_schedule(
    source: DataFrame, start: dt.datetime, every: dt.timedelta, batch_size: int, watermark: str, key: str
) -> DataFrame:
    """One row for each run from ``start`` to the one that loads the last row.

    A run at time t sees the rows with a watermark up to t. ``waiting_rows`` are seen but left for later.
    """
    spark, step = source.sparkSession, every // dt.timedelta(microseconds=1)
    rows = source.where(F.col(watermark).isNotNull()).select(watermark, key)
    numbered, total = number_rows(rows, cursor_order(watermark, key), "position")
    # The first run that sees a row; runs count from 1.
    first_seen = F.greatest(F.lit(1), F.ceil(_microseconds_since(start, F.col(watermark)) / step) + 1).cast("long")
    arrived = numbered.groupBy(first_seen.alias("run_no")).agg(F.count(F.lit(1)).alias("arrived"))
    last = (arrived.agg(F.max("run_no")).first()[0] or 0) + -(-total // batch_size)
    so_far = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, 0)
    seen = spark.range(1, last + 1).withColumnRenamed("id", "run_no").join(arrived, "run_no", "left").select(
        "run_no", F.coalesce(F.sum("arrived").over(so_far), F.lit(0)).alias("seen")
    )
    spare = F.min(F.col("seen") - F.col("run_no") * batch_size).over(so_far)
    loaded = seen.withColumn("loaded", F.col("run_no") * batch_size + F.least(F.lit(0), spare))
    loaded = loaded.withColumn("before", F.lag("loaded", 1, 0).over(Window.orderBy("run_no"))).where(F.col("before") < total)
    ends = numbered.select(F.col("position").alias("loaded"), F.col(watermark).alias("last_watermark"), F.col(key).alias("last_key"))
    nexts = numbered.select((F.col("position") - 1).alias("loaded"), F.col(watermark).alias("next_watermark"))
    waiting = F.col("seen") - F.col("loaded")
    since_start = F.make_dt_interval(secs=((F.col("run_no") - 1) * step / 1_000_000).cast("decimal(18,6)"))
    return loaded.join(ends, "loaded", "left").join(nexts, "loaded", "left").select(
        "run_no",
        (typed_literal(start, source.schema[watermark].dataType) + since_start).alias("run_at"),
        (F.col("loaded") - F.col("before")).alias("loaded_rows"),
        waiting.alias("waiting_rows"),
        F.when(waiting > 0, F.col("next_watermark")).alias("oldest_waiting"),
        "last_watermark",
        "last_key",
    )
