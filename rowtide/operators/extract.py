"""Bounded, ordered extraction of the next batch after a cursor, and the cursor a batch ends at.

The batch is the ``batch_size`` first rows after the cursor in ascending ``(watermark, key)``
order. Finding it is split in two so that wide rows never pass through one task:

1. ``batch_upper_bound`` looks only at the two cursor columns. It counts rows by ranges until few
   are left around row ``batch_size`` and sorts those: the last one is the cursor the batch ends at;
2. ``batch_between`` then selects the full rows strictly after the old cursor and at or before
   that bound, with a filter and no sort.

Fixing the upper bound first also means that the batch can be re-read with exactly the same
rows, which is what makes a retried step converge.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.cursor import Cursor, after, between, cursor_order, select_after, typed_literal
from rowtide.operators.ranking import global_row_number
from rowtide.sources.storage import materialize


def _order_key(watermark: str, key: str) -> Column:
    """The cursor order as one comparable struct, nulls last in both parts."""
    return F.struct(
        F.col(watermark).isNull().alias("wn"),
        F.col(watermark).alias("w"),
        F.col(key).isNull().alias("kn"),
        F.col(key).alias("k"),
    )


# Rows, as a multiple of the batch, among which the end of a batch is looked up by sorting.
SORTED_BATCHES = 8
RANGES = 64


def _around_cut(keys: DataFrame, batch_size: int, watermark: str, key: str) -> tuple[DataFrame, int]:
    """Few rows of ``keys`` that hold row ``batch_size``, and how many rows come before them.

    A top-k over all rows would have every partition send ``batch_size`` rows to one task. Instead
    rows are counted by ranges of the watermark, and the range with the cut is divided again until
    few rows are left; inside a single watermark the key is divided the same way. The source is read
    twice at most: once for quantiles, and once to copy the keys up to one that surely lies behind the
    cut. All counting happens on that copy.
    """
    before, copied = 0, False
    for column in (watermark, key):
        kind = keys.schema[column].dataType
        while True:
            marks = F.percentile_approx(column, [k / RANGES for k in range(1, RANGES)], 1000)
            n, low, high, edges = keys.agg(F.count(F.lit(1)), F.min(column), F.max(column), marks).first()
            if n <= SORTED_BATCHES * batch_size or before + n <= batch_size:
                return keys, before
            if not copied:
                # A quantile's rank is off by a thousandth of the rows at most.
                behind = math.ceil(RANGES * (batch_size / n + 0.002))
                if edges and behind < RANGES:
                    keys = keys.where(F.col(column) <= typed_literal(edges[behind - 1], kind))
                keys, copied = materialize(keys), True
                continue
            if low is None or low == high and keys.where(F.col(column).isNull()).isEmpty():
                break  # one value only: the next column decides
            edges = sorted({low, *edges} - {high}) + [high]
            place = F.lit(len(edges))
            for k in reversed(range(len(edges))):
                place = F.when(F.col(column) <= typed_literal(edges[k], kind), k).otherwise(place)
            counts = dict(keys.groupBy(place.alias("range")).count().collect())
            for k in sorted(counts):
                if before + counts[k] >= batch_size:
                    break
                before += counts[k]
            keys = keys.where(place == k)
    return keys, before


def next_batch(df: DataFrame, cursor: Cursor, batch_size: int, watermark: str, key: str) -> DataFrame:
    """The ``batch_size`` first rows after ``cursor`` in (watermark, key) order, nulls last.

    Works when keys repeat or are null, as in a raw change feed. A pair repeated at the cut
    means its rows are copies of one another, so any of them may be taken. Planned in two
    phases: a top-k over the two cursor columns finds the last pair of the batch and how many
    of its rows the batch takes; then the full rows before that pair are selected with a filter,
    plus that many rows of the pair itself. Only 16-byte pairs pass through a single task.
    """
    qualifying = select_after(df, cursor, watermark, key)
    near, earlier = _around_cut(qualifying.select(watermark, key), batch_size, watermark, key)
    top = near.orderBy(*cursor_order(watermark, key)).limit(batch_size - earlier)
    order = _order_key(watermark, key)
    last = top.agg(F.max(order).alias("_b"), F.count(F.lit(1)).alias("_n")).first()
    if last["_n"] == 0:
        return qualifying.where(F.lit(False))
    b = last["_b"]
    bound = F.struct(
        F.lit(b["wn"]).alias("wn"),
        typed_literal(b["w"], df.schema[watermark].dataType).alias("w"),
        F.lit(b["kn"]).alias("kn"),
        typed_literal(b["k"], df.schema[key].dataType).alias("k"),
    )
    taken_at_cut = top.where(order.eqNullSafe(bound)).count()
    before = qualifying.where(order < bound)
    at_cut = qualifying.where(order.eqNullSafe(bound)).limit(taken_at_cut)
    return before.unionByName(at_cut)


def max_cursor_row(df: DataFrame, watermark: str, key: str) -> DataFrame:
    """One row: the greatest (watermark, key) pair compared as a pair; nulls on empty input.

    ``max(struct(wm, key))`` is a single partial aggregate, so this scans the input once.
    """
    best = F.max(F.struct(F.col(watermark).alias("w"), F.col(key).alias("k"))).alias("_m")
    return df.agg(best).select(F.col("_m.w").alias("last_watermark"), F.col("_m.k").alias("last_key"))


def max_cursor(df: DataFrame, watermark: str, key: str) -> Cursor:
    row = max_cursor_row(df, watermark, key).first()
    return Cursor(row["last_watermark"], row["last_key"])


def batch_upper_bound(
    df: DataFrame, cursor: Cursor, batch_size: int, watermark: str, key: str, day_column: str | None = None
) -> tuple[Cursor, int]:
    """The cursor the next batch ends at and the batch's row count, from the two cursor columns.

    Returns ``(cursor, 0)`` when no row qualifies. A batch that would hold a null watermark or a
    null key cannot be cut at a cursor, so it raises ``ConstraintError``.
    """
    from rowtide.operators.quality import ConstraintError

    keys = select_after(df, cursor, watermark, key, day_column).select(watermark, key)
    near, earlier = _around_cut(keys, batch_size, watermark, key)
    top = near.orderBy(*cursor_order(watermark, key)).limit(batch_size - earlier)
    row = top.agg(
        F.max(F.struct(F.col(watermark).alias("w"), F.col(key).alias("k"))).alias("_m"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(watermark).isNull() | F.col(key).isNull()).alias("_nulls"),
    ).first()
    if row["_nulls"]:
        raise ConstraintError(f"the next batch holds {row['_nulls']} rows with a null {watermark} or {key}")
    if row["_n"] == 0:
        return cursor, 0
    upper = Cursor(row["_m"]["w"], row["_m"]["k"])
    if earlier:
        last = typed_literal(upper.watermark, df.schema[watermark].dataType)
        nulls = keys.where(F.col(key).isNull() & (F.col(watermark) < last)).count()
        if nulls:
            raise ConstraintError(f"the next batch holds {nulls} rows with a null {key}")
    return upper, earlier + int(row["_n"])


def batch_between(
    df: DataFrame, lower: Cursor, upper: Cursor, watermark: str, key: str, day_column: str | None = None
) -> DataFrame:
    """Rows strictly after ``lower`` and at or before ``upper``: a fixed, re-readable batch."""
    return df.where(between(df, lower, upper, watermark, key, day_column))


def qualifying_count(df: DataFrame, cursor: Cursor, watermark: str, key: str) -> DataFrame:
    """One row with the number of rows after ``cursor`` (the whole backlog)."""
    pred = after(df, cursor, watermark, key)
    rows = df if pred is None else df.where(pred)
    return rows.agg(F.count(F.lit(1)).alias("backlog_rows"))


def batch_row_count(df: DataFrame, cursor: Cursor, batch_size: int, watermark: str, key: str) -> DataFrame:
    """One row: how many rows the next batch after ``cursor`` holds (at most ``batch_size``)."""
    return qualifying_count(df, cursor, watermark, key).select(
        F.least(F.col("backlog_rows"), F.lit(batch_size).cast("long")).alias("row_count")
    )


def with_batch_positions(
    batch: DataFrame, watermark: str, key: str, name: str = "batch_pos"
) -> DataFrame:
    """Number the rows of a batch from 1 in cursor order."""
    return global_row_number(batch, cursor_order(watermark, key), name)


def extract_positions(
    df: DataFrame, cursor: Cursor, batch_size: int, watermark: str, key: str, columns: Sequence[str]
) -> DataFrame:
    """The next batch after ``cursor`` with its rows numbered ``batch_pos`` from 1."""
    upper, n = batch_upper_bound(df, cursor, batch_size, watermark, key)
    if n == 0:
        batch = df.where(F.lit(False))
    else:
        batch = batch_between(df, cursor, upper, watermark, key)
    return with_batch_positions(batch.select(*columns), watermark, key)
