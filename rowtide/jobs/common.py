"""Parameters shared by the jobs: which cursor they start from and the batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.cursor import Cursor
from rowtide.functions.schema import EVENT_KEY, EVENT_WATERMARK
from rowtide.sources.cursor_store import latest_cursors
from rowtide.sources.tables import read_events, read_table

# The event sync's cursor name in the control table, and its rows per batch.
SYNC_NAME = "events_sync"
BATCH_SIZE = 10_000
KEY = EVENT_KEY
WM = EVENT_WATERMARK


def source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, tables_dir, "src_events")


def target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, tables_dir, "dst_events")


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, tables_dir, "event_changes")


def cursor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sync_cursors")


def saved_cursor(spark: SparkSession, tables_dir: str, name: str = SYNC_NAME) -> Cursor:
    """The latest saved cursor of ``name`` (greatest run_id); the start if none was saved."""
    rows = latest_cursors(cursor_rows(spark, tables_dir).where(F.col("cursor_name") == name)).collect()
    if not rows:
        return Cursor()
    return Cursor(rows[0]["last_watermark"], rows[0]["last_key"])
