"""Keyed merges of a batch into a target table, and what a merge did.

Two rules are supported:

* **batch wins** (``merge_batch_wins``): a matched target row takes every column of the batch
  row, even if the batch row is older; new keys are inserted; other target rows stay.
* **newer wins** (``merge_newer_wins``): a batch row replaces the target row only if its
  watermark is greater than or equal to the target's.

Both leave target rows whose keys are not in the batch untouched (deletes never propagate), and
both are idempotent: merging the same batch again changes nothing.

Plans. A batch of a proven small size (its exact row count is known from staging) is broadcast,
so the large target is scanned once and never shuffled. A batch without such a bound is joined
with a shuffle on the key instead. The batch must have unique, non-null keys; callers validate
that first (see ``rowtide.operators.quality``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest batch, in rows, whose keys pass through the driver to every executor during a merge: at 16 bytes
# a key and a watermark, about 3 MB before hashing. Larger batches are shuffled.
BROADCAST_BATCH_ROWS = 200_000


def _maybe_broadcast(df: DataFrame, batch_rows: int | None) -> DataFrame:
    if batch_rows is not None and batch_rows <= BROADCAST_BATCH_ROWS:
        return F.broadcast(df)
    return df


def merge_batch_wins(
    target: DataFrame, batch: DataFrame, key: str, batch_rows: int | None = None
) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row."""
    columns = target.columns
    batch_keys = _maybe_broadcast(batch.select(key), batch_rows)
    kept = target.join(batch_keys, key, "left_anti")
    return kept.select(*columns).unionByName(batch.select(*columns))


def merge_newer_wins(
    target: DataFrame, batch: DataFrame, key: str, watermark: str, batch_rows: int | None = None
) -> DataFrame:
    """A batch row wins where its key is new or its watermark is not older than the target's.

    A null watermark counts as older than any other, and as equal to a null. The result has one
    row for each key; the batch's size only decides whether it is broadcast.
    """
    columns = target.columns

    def newer(target_time: Column, batch_time: Column) -> Column:
        return target_time.isNotNull() & (batch_time.isNull() | (target_time > batch_time))

    if batch_rows is None or batch_rows > BROADCAST_BATCH_ROWS:
        # Both sides are shuffled once on the key, which neither repeats, so no key can be hot.
        t = target.select(key, F.struct(*columns).alias("_t"))
        b = batch.select(key, F.struct(*columns).alias("_b"))
        target_stays = F.col("_b").isNull() | (
            F.col("_t").isNotNull() & newer(F.col(f"_t.{watermark}"), F.col(f"_b.{watermark}"))
        )
        picked = t.join(b, key, "full_outer").select(F.when(target_stays, F.col("_t")).otherwise(F.col("_b")).alias("_r"))
        return picked.select(*[F.col(f"_r.{c}").alias(c) for c in columns])
    # The target is scanned twice but never shuffled.
    b = F.broadcast(batch.select(key, F.col(watermark).alias("_bw"), F.lit(True).alias("_in_batch")))
    target_newer = newer(F.col(watermark), F.col("_bw"))
    kept = target.join(b, key, "left").where(F.col("_in_batch").isNull() | target_newer)
    # At most one target row for each batch row, so this side is as small as the batch.
    losers = target.select(key, watermark).join(b, key).where(target_newer).select(key)
    winning = batch.join(F.broadcast(losers), key, "left_anti")
    return kept.select(*columns).unionByName(winning.select(*columns))


def merge_summary(target: DataFrame, batch: DataFrame, key: str, batch_rows: int | None = None) -> DataFrame:
    """One row describing a batch-wins merge: batch rows, updates, inserts, kept and result rows.

    ``updated`` counts batch keys already in the target whether or not a value changes. Two
    one-row aggregates come back to the driver and are combined there.
    """
    batch_keys = _maybe_broadcast(batch.select(key).withColumn("_in_batch", F.lit(True)), batch_rows)
    per_target = target.select(key).join(batch_keys, key, "left")
    t = per_target.agg(
        F.count_if(F.col("_in_batch").isNull()).alias("kept"),
        F.count_if(F.col("_in_batch").isNotNull()).alias("updated"),
    ).first()
    batch_n = batch_rows if batch_rows is not None else batch.count()
    kept, updated = int(t["kept"]), int(t["updated"])
    return target.sparkSession.createDataFrame(
        [(int(batch_n), updated, int(batch_n) - updated, kept, kept + int(batch_n))],
        "batch_rows bigint, updated bigint, inserted bigint, kept bigint, result_rows bigint",
    )


def merge_preview(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Per key, what a batch-wins merge would do: 'insert', 'update', 'unchanged' or 'kept'.

    'unchanged' marks a batch row equal in every column to the target row it replaces, as a
    replayed batch is; 'kept' marks target rows the batch does not touch. Values compare
    exactly and null-safely. Both sides hold one row per key, so the join has no hot key.
    """
    columns = [c for c in target.columns if c != key]
    t = target.select(key, F.struct(*columns).alias("_t"))
    b = batch.select(key, F.struct(*columns).alias("_b"))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"_t.{c}").eqNullSafe(F.col(f"_b.{c}"))
    action = (
        F.when(F.col("_b").isNull(), F.lit("kept"))
        .when(F.col("_t").isNull(), F.lit("insert"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return t.join(b, key, "full_outer").select(key, action.alias("action"))


def latest_per_key(changes: DataFrame, key: str, watermark: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest watermark for every key.

    ``max_by`` aggregates partially on each partition before the shuffle, so a key that holds a
    large share of all rows is reduced to one row per partition before it moves.
    """
    cols = list(columns or changes.columns)
    best = F.max_by(F.struct(*cols), F.col(watermark)).alias("_row")
    return changes.groupBy(key).agg(best).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
