"""The cursor control table: one append-only row per saved cursor of each sync job.

A save appends ``(cursor_name, run_id, last_watermark, last_key, row_count, saved_at)``; the
current cursor of a name is its row with the greatest ``run_id``, whatever order the rows are
stored in. Appends never rewrite earlier rows, so a failed save leaves the previous cursor in
force. Rows saved by earlier tooling can be passed as ``history`` and are read together with the
rows this store appends.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.cursor import Cursor
from rowtide.sources.storage import append_row, read_if_present

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("cursor_name", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("last_watermark", T.TimestampNTZType(), True),
        T.StructField("last_key", T.LongType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("saved_at", T.TimestampNTZType(), True),
    ]
)
CURSOR_COLUMNS = [f.name for f in CURSOR_SCHEMA.fields]


def latest_cursors(history: DataFrame) -> DataFrame:
    """One row per cursor_name: the values of its row with the greatest run_id.

    ``max_by`` aggregates partially on every partition, so the table can be large.
    """
    cols = [c for c in CURSOR_COLUMNS if c != "cursor_name"]
    return history.groupBy("cursor_name").agg(
        F.max_by(F.struct(*cols), F.col("run_id")).alias("_latest")
    ).select("cursor_name", *[F.col(f"_latest.{c}").alias(c) for c in cols])


def cursor_history(history: DataFrame) -> DataFrame:
    """Every saved cursor with its sequence number per name and whether it moved forward.

    A null watermark sorts below every watermark and a null key below every key. The first run
    of a name counts as a move unless it saved no watermark. The window is partitioned by name,
    and each name holds one row per run.
    """
    from pyspark.sql import Window

    by_name = Window.partitionBy("cursor_name").orderBy(F.col("run_id").asc())
    prev_wm = F.lag("last_watermark").over(by_name)
    prev_key = F.lag("last_key").over(by_name)
    seq = F.row_number().over(by_name).cast("long")
    wm, key = F.col("last_watermark"), F.col("last_key")
    # Strictly greater in (watermark, key) order with nulls lowest.
    wm_gt = wm.isNotNull() & (prev_wm.isNull() | (wm > prev_wm))
    wm_eq = (wm.isNull() & prev_wm.isNull()) | (wm == prev_wm)
    key_gt = key.isNotNull() & (prev_key.isNull() | (key > prev_key))
    advanced = F.when(seq == 1, wm.isNotNull()).otherwise(wm_gt | (F.coalesce(wm_eq, F.lit(False)) & key_gt))
    return history.select(
        "cursor_name",
        "run_id",
        seq.alias("seq"),
        "last_watermark",
        "last_key",
        "row_count",
        "saved_at",
        F.coalesce(advanced, F.lit(False)).alias("advanced"),
    )


def run_stats(history: DataFrame) -> DataFrame:
    """Per sync job: runs, runs that loaded nothing, rows loaded, first and last save, last run."""
    return history.groupBy("cursor_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("row_count") == 0).alias("empty_runs"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.min("saved_at").alias("first_saved_at"),
        F.max("saved_at").alias("last_saved_at"),
        F.max("run_id").alias("last_run_id"),
    )


class CursorStore:
    """Cursor rows appended below ``location``, read together with optional earlier rows."""

    def __init__(self, spark: SparkSession, location: str, history: DataFrame | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.history = history
        self._last_run: int | None = None

    def rows(self) -> DataFrame:
        parts = []
        if self.history is not None:
            parts.append(self.history.select(*CURSOR_COLUMNS))
        saved = read_if_present(self.spark, self.location, CURSOR_SCHEMA)
        if saved is not None:
            parts.append(saved)
        if not parts:
            return self.spark.createDataFrame([], CURSOR_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def load(self, cursor_name: str) -> Cursor:
        """The current cursor of ``cursor_name``; a name never saved starts from the beginning."""
        found = self.load_row(cursor_name)
        if found is None:
            return Cursor()
        return Cursor(found["last_watermark"], found["last_key"])

    def load_row(self, cursor_name: str):
        named = self.rows().where(F.col("cursor_name") == cursor_name)
        rows = latest_cursors(named).collect()
        return rows[0] if rows else None

    def save(self, cursor_name: str, cursor: Cursor, row_count: int) -> DataFrame:
        """Append one cursor row with a run_id above every saved one; return the row as saved."""
        return self.saved(cursor_name, self.append(cursor_name, cursor, row_count))

    def saved(self, cursor_name: str, run: int) -> DataFrame:
        """The cursor row that this store saved with run_id ``run``."""
        rows = self.spark.read.schema(CURSOR_SCHEMA).parquet(self.location)
        return rows.where((F.col("cursor_name") == cursor_name) & (F.col("run_id") == run))

    def _now(self) -> dt.datetime:
        """The time on the clock of the session's time zone."""
        try:
            return dt.datetime.now(ZoneInfo(self.spark.conf.get("spark.sql.session.timeZone"))).replace(tzinfo=None)
        except (ZoneInfoNotFoundError, ValueError):
            # Spark also knows offsets such as +02:00. It evaluates an inline table without a job.
            return self.spark.sql("VALUES (localtimestamp())").collect()[0][0]

    def append(self, cursor_name: str, cursor: Cursor, row_count: int) -> int:
        """Append one cursor row with a run_id above every saved one; return that run_id.

        Files are named by run, so this store reads the saved rows only when another one has saved since.
        A drain saves after every batch, so no Spark job runs for it.
        """
        while True:
            if self._last_run is None:
                self._last_run = int(self.rows().agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0])
            run = self._last_run + 1
            row = (cursor_name, run, cursor.watermark, cursor.key, int(row_count), self._now())
            try:
                named = append_row(self.spark, self.location, row, CURSOR_SCHEMA, f"run-{run}.parquet")
            except FileExistsError:
                self._last_run = None
                continue
            self._last_run = run if named else None
            return run
