"""The quality gate over a table that only grows, load by load.

``gate_report`` groups the whole table by key. A table to which loads are appended can do with less:

* ``gate_history`` gives the verdict after every load in one pass. Rows are counted once for each key and
  load, and each key's running count tells when it became a repeated one;
* ``LoadGate`` keeps the count of every key in storage. Checking a new load reads the load and the stored
  counts of its own keys, which lie in parts of neighbouring keys, and never the table.

Both give the numbers that ``gate_report`` gives for all rows loaded so far. All null keys form one group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.sources.storage import materialize, read_if_present

# Neighbouring keys stored together, and the most parts that are named when reading counts.
KEYS_IN_PART = 1_000_000
NAMED_PARTS = 1_000


def _failure() -> Column:
    return F.when(F.col("dup_groups") > 0, "duplicate").when(F.col("null_rows") > 0, "null")


def _changes(key: str) -> dict[str, Column]:
    """What keys with ``n`` new rows on top of ``before`` old ones add to the gate's numbers."""
    after, repeated_before = F.col("before") + F.col("n"), F.col("before") > 1
    return {
        "loaded_rows": F.sum("n"),
        "window_dup_keys": F.count_if(F.col("n") > 1),
        "known_keys": F.count_if(F.col("before") > 0),
        "dup_groups": F.count_if((after > 1) & ~repeated_before),
        "dup_rows": F.sum(F.when(after > 1, after - F.when(repeated_before, F.col("before")).otherwise(0)).otherwise(0)),
        "null_rows": F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(F.col("null_watermarks"))),
    }


def _counts(rows: DataFrame, key: str, watermark: str, *load: str) -> DataFrame:
    return rows.groupBy(*load, key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(watermark).isNull()).alias("null_watermarks")
    )


def gate_history(rows: DataFrame, load: str, key: str, watermark: str) -> DataFrame:
    """One row for each value of ``load``, in whose order (null last) the rows were loaded.

    ``loaded_rows``, ``window_dup_keys`` (repeated within the load) and ``known_keys`` (brought by an
    earlier load) describe the load; the other columns are the gate's verdict after it.
    """
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_last(load)).rowsBetween(Window.unboundedPreceding, -1)
    counted = _counts(rows, key, watermark, load).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    loads = counted.groupBy(load).agg(*[c.alias(name) for name, c in _changes(key).items()])
    # One row for each load is left, so a single task can add them up.
    so_far = Window.orderBy(F.asc_nulls_last(load)).rowsBetween(Window.unboundedPreceding, 0)
    sums = loads.withColumns({name: F.sum(name).over(so_far) for name in ("dup_groups", "dup_rows", "null_rows")})
    return sums.withColumn("failure", _failure()).withColumn("passed", F.col("failure").isNull())


class LoadGate:
    """The gate's result for a growing table, kept at ``location`` and brought up to date by each load.

    A load's counts are written first and its result last. Counts without a result, left by a run that
    stopped between the two, are never read, so the load can simply be added again.
    """

    TOTALS = ("dup_groups", "dup_rows", "null_rows")

    def __init__(self, spark: SparkSession, location: str, key: str, watermark: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = key
        self.watermark = watermark

    def _results(self) -> DataFrame:
        schema = "number long, load string, " + ", ".join(f"{t} long" for t in self.TOTALS)
        found = read_if_present(self.spark, f"{self.location}/results")
        return self.spark.createDataFrame([], schema) if found is None else found

    def report(self) -> dict:
        """The verdict after the last load."""
        last = self._results().orderBy(F.desc("number")).select(*self.TOTALS, _failure().alias("failure")).first()
        found = dict.fromkeys(self.TOTALS, 0) | {"failure": None} if last is None else last.asDict()
        return found | {"passed": found["failure"] is None}

    def add(self, batch: DataFrame) -> dict:
        """Take in a load and return the verdict on everything loaded so far."""
        part = F.floor(F.col(self.key) / KEYS_IN_PART).cast("long")
        counts = materialize(_counts(batch, self.key, self.watermark).withColumn("part", F.coalesce(part, F.lit(-1))))
        results = self._results()
        stored = read_if_present(self.spark, f"{self.location}/counts")
        known = counts.withColumn("before", F.lit(0).cast("long"))
        if stored is not None:
            parts = [r["part"] for r in counts.select("part").distinct().limit(NAMED_PARTS + 1).collect()]
            near = stored.where(F.col("part").isin(parts)) if len(parts) <= NAMED_PARTS else stored
            near = near.join(results.select("load"), "load", "left_semi").select(F.col(self.key).alias("_key"), F.col("n").alias("_n"))
            same = counts[self.key].eqNullSafe(near["_key"])
            known = counts.join(near, same, "left").groupBy(*counts.columns).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("before"))
        added = known.agg(*[c.alias(name) for name, c in _changes(self.key).items()]).first()
        last, load = self.report(), uuid.uuid4().hex
        number = (results.agg(F.max("number")).first()[0] or 0) + 1
        counts.withColumn("load", F.lit(load)).write.mode("append").partitionBy("part").parquet(f"{self.location}/counts")
        totals = [last[t] + (added[t] or 0) for t in self.TOTALS]
        row = self.spark.createDataFrame([(number, load, *totals)], results.schema)
        row.coalesce(1).write.mode("append").parquet(f"{self.location}/results")
        return self.report()
