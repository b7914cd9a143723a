"""The replication cursor and the predicates that select rows after it.

A cursor is a ``(watermark, key)`` pair ordered lexicographically. Either part may be missing:
with no watermark every row qualifies (a key alone is ignored); with a watermark but no key only
rows strictly later than the watermark qualify, so a whole tie of equal watermarks is skipped;
with both, rows strictly after the pair qualify, so a batch can resume inside a tie.

Predicates are built from typed literals so that Catalyst can push them into the Parquet scan.
A ``struct(...) > struct(...)`` comparison would not be pushed down, so the expanded
``wm > w OR (wm = w AND key > k)`` form is used.

A large source is best stored partitioned by the calendar day of its watermark. Catalyst does
not derive a partition filter from a timestamp predicate, so when ``day_column`` names that
partition column the predicates add ``day >= date(w)`` (or ``<=``) themselves, and whole days
before the cursor are never listed or read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Cursor:
    """A saved position in ``(watermark, key)`` order. ``None`` parts mean "not saved"."""

    watermark: Any = None
    key: Any = None

    @property
    def is_start(self) -> bool:
        return self.watermark is None


START = Cursor()


def typed_literal(value: Any, data_type: T.DataType) -> Column:
    """A literal of exactly ``data_type``.

    Timestamps go through their ISO text so that a zone-less value keeps every microsecond and
    is not shifted by the session time zone.
    """
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(data_type)
    return F.lit(value).cast(data_type)


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _day_bound(df: DataFrame, cursor: Cursor, day_column: str | None, op: str) -> Column | None:
    if day_column is None or cursor.watermark is None:
        return None
    day = cursor.watermark.date() if isinstance(cursor.watermark, dt.datetime) else cursor.watermark
    lit = typed_literal(day, _field_type(df, day_column))
    return F.col(day_column) >= lit if op == ">=" else F.col(day_column) <= lit


def _with_day(pred: Column, day: Column | None) -> Column:
    return pred if day is None else (day & pred)


def after(df: DataFrame, cursor: Cursor, watermark: str, key: str, day_column: str | None = None) -> Column | None:
    """Predicate for rows strictly after ``cursor``; ``None`` when every row qualifies.

    A null watermark or key in a row makes its comparison fail, as in SQL.
    """
    if cursor.watermark is None:
        return None
    w = typed_literal(cursor.watermark, _field_type(df, watermark))
    wm = F.col(watermark)
    day = _day_bound(df, cursor, day_column, ">=")
    if cursor.key is None:
        return _with_day(wm > w, day)
    k = typed_literal(cursor.key, _field_type(df, key))
    return _with_day((wm > w) | ((wm == w) & (F.col(key) > k)), day)


def at_or_before(
    df: DataFrame, cursor: Cursor, watermark: str, key: str, day_column: str | None = None
) -> Column:
    """Predicate for rows at or before ``cursor``: what a sync from that cursor never reads."""
    if cursor.watermark is None:
        return F.lit(False)
    w = typed_literal(cursor.watermark, _field_type(df, watermark))
    wm = F.col(watermark)
    day = _day_bound(df, cursor, day_column, "<=")
    if cursor.key is None:
        return _with_day(wm <= w, day)
    k = typed_literal(cursor.key, _field_type(df, key))
    return _with_day((wm < w) | ((wm == w) & (F.col(key) <= k)), day)


def between(
    df: DataFrame, lower: Cursor, upper: Cursor, watermark: str, key: str, day_column: str | None = None
) -> Column:
    """Rows strictly after ``lower`` and at or before ``upper`` (a fixed, re-readable range)."""
    upper_pred = at_or_before(df, upper, watermark, key, day_column)
    lower_pred = after(df, lower, watermark, key, day_column)
    return upper_pred if lower_pred is None else (lower_pred & upper_pred)


def select_after(df: DataFrame, cursor: Cursor, watermark: str, key: str, day_column: str | None = None) -> DataFrame:
    pred = after(df, cursor, watermark, key, day_column)
    return df if pred is None else df.where(pred)


def cursor_order(watermark: str, key: str) -> list[Column]:
    """Ascending cursor order; null keys sort last, as the source database orders them."""
    return [F.col(watermark).asc_nulls_last(), F.col(key).asc_nulls_last()]
