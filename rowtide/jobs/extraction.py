"""Jobs that look at what the next extractions would read, and at the saved cursors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.cursor import Cursor, after, typed_literal
from rowtide.functions.schema import EVENT_SCHEMA, column_names, conform, schema_report
from rowtide.jobs.common import BATCH_SIZE, KEY, WM, changes, cursor_rows, saved_cursor, source
from rowtide.operators.extract import (
    batch_row_count as count_next_batch,
    extract_positions,
    max_cursor_row,
    next_batch,
)
from rowtide.operators import drain
from rowtide.operators.schedule import replay_schedule
from rowtide.sources.cursor_store import cursor_history as history_with_moves
from rowtide.sources.cursor_store import latest_cursors, run_stats
from rowtide.sources.tables import read_table

EVENT_COLUMNS = column_names(EVENT_SCHEMA)
# The committed cursor that the replication's fixed extraction examples start from.
FIXED_CURSOR = Cursor(dt.datetime(2026, 2, 14, 9, 0, 0), 6)


def extract_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First extraction, no cursor: the 10,000 earliest rows in (updated_ts, event_id) order."""
    return extract_positions(source(spark, tables_dir), Cursor(), BATCH_SIZE, WM, KEY, EVENT_COLUMNS)


EXTRACT_INITIAL_SQL = """
SELECT event_id, event_ts, payload, updated_ts,
       row_number() OVER (ORDER BY updated_ts, event_id) AS batch_pos
FROM src_events
ORDER BY updated_ts, event_id
LIMIT 10000
"""


def extract_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark-only extraction: rows strictly after 2026-02-14 09:00:00, the whole tie skipped."""
    cursor = Cursor(FIXED_CURSOR.watermark, None)
    return extract_positions(source(spark, tables_dir), cursor, BATCH_SIZE, WM, KEY, EVENT_COLUMNS)


EXTRACT_WATERMARK_SQL = """
SELECT *, row_number() OVER (ORDER BY updated_ts, event_id) AS batch_pos
FROM (SELECT event_id, event_ts, payload, updated_ts FROM src_events
      WHERE updated_ts > TIMESTAMP '2026-02-14 09:00:00'
      ORDER BY updated_ts, event_id LIMIT 10000)
"""


def extract_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite-cursor extraction after (2026-02-14 09:00:00, 6), resuming inside the tie."""
    return extract_positions(source(spark, tables_dir), FIXED_CURSOR, BATCH_SIZE, WM, KEY, EVENT_COLUMNS)


EXTRACT_COMPOSITE_SQL = """
SELECT *, row_number() OVER (ORDER BY updated_ts, event_id) AS batch_pos
FROM (SELECT event_id, event_ts, payload, updated_ts FROM src_events
      WHERE updated_ts > TIMESTAMP '2026-02-14 09:00:00'
         OR (updated_ts = TIMESTAMP '2026-02-14 09:00:00' AND event_id > 6)
      ORDER BY updated_ts, event_id LIMIT 10000)
"""


def extract_changes_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The composite-cursor batch over the raw change feed, nulls and repeated rows as they are.

    Keys repeat here, so the batch is a plain ordered top-k rather than a key range. A batch
    like this fails the constraint check before any merge (see ``enforce_constraints``).
    """
    return next_batch(changes(spark, tables_dir), FIXED_CURSOR, BATCH_SIZE, WM, KEY)


def next_batch_from_saved_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every sync job, the next batch its saved cursor would extract, numbered from 1.

    One small job per cursor name: the number of sync jobs is small and does not grow with data.
    """
    src = source(spark, tables_dir)
    latest = latest_cursors(cursor_rows(spark, tables_dir)).collect()
    parts = []
    for row in latest:
        cursor = Cursor(row["last_watermark"], row["last_key"])
        batch = extract_positions(src, cursor, BATCH_SIZE, WM, KEY, [KEY, WM])
        parts.append(batch.select(F.lit(row["cursor_name"]).alias("cursor_name"), KEY, WM, "batch_pos"))
    if not parts:
        return spark.createDataFrame([], "cursor_name string, event_id bigint, updated_ts timestamp_ntz, batch_pos bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def max_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest (updated_ts, event_id) pair of the source, compared as a pair."""
    return max_cursor_row(source(spark, tables_dir), WM, KEY)


MAX_CURSOR_SQL = """
SELECT max(updated_ts) AS last_watermark,
       max(event_id) FILTER (WHERE updated_ts = (SELECT max(updated_ts) FROM src_events)) AS last_key
FROM src_events
"""


def batch_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the next batch after the saved 'events_sync' cursor (at most 10,000)."""
    cursor = saved_cursor(spark, tables_dir)
    return count_next_batch(source(spark, tables_dir), cursor, BATCH_SIZE, WM, KEY)


BATCH_ROW_COUNT_SQL = """
WITH c AS (SELECT last_watermark AS w, last_key AS k FROM sync_cursors
           WHERE cursor_name = 'events_sync' ORDER BY run_id DESC LIMIT 1)
SELECT least(count(*), 10000)::BIGINT AS row_count
FROM src_events, c
WHERE updated_ts > c.w OR (updated_ts = c.w AND event_id > c.k)
"""


def drain_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan of a drain from the saved cursor: per batch of 10,000, its size and end cursor.

    All batches come from one global numbering of the backlog (computed in parallel), so the
    plan costs one pass however many batches there are.
    """
    src = source(spark, tables_dir).select(KEY, WM)
    cursor = saved_cursor(spark, tables_dir)
    pred = after(src, cursor, WM, KEY)
    backlog = src if pred is None else src.where(pred)
    return drain.drain_plan(backlog, BATCH_SIZE, WM, KEY)


DRAIN_CURSORS_SQL = """
WITH c AS (SELECT last_watermark AS w, last_key AS k FROM sync_cursors
           WHERE cursor_name = 'events_sync' ORDER BY run_id DESC LIMIT 1),
b AS (SELECT event_id, updated_ts,
             row_number() OVER (ORDER BY updated_ts, event_id) AS rn
      FROM src_events, c
      WHERE updated_ts > c.w OR (updated_ts = c.w AND event_id > c.k)),
g AS (SELECT ((rn - 1) // 10000 + 1)::BIGINT AS batch_no, count(*)::BIGINT AS row_count,
             max(rn) AS last_rn
      FROM b GROUP BY 1)
SELECT g.batch_no, g.row_count, b.updated_ts AS last_watermark, b.event_id AS last_key
FROM g JOIN b ON b.rn = g.last_rn
"""


def drain_tie_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each planned batch of a drain from the saved cursor: whether it ends inside a tie."""
    src = source(spark, tables_dir).select(KEY, WM)
    cursor = saved_cursor(spark, tables_dir)
    pred = after(src, cursor, WM, KEY)
    backlog = src if pred is None else src.where(pred)
    return drain.drain_tie_cuts(backlog, BATCH_SIZE, WM, KEY)


DRAIN_TIE_CUTS_SQL = """
WITH c AS (SELECT last_watermark AS w, last_key AS k FROM sync_cursors
           WHERE cursor_name = 'events_sync' ORDER BY run_id DESC LIMIT 1),
b AS (SELECT event_id, updated_ts, row_number() OVER (ORDER BY updated_ts, event_id) AS rn
      FROM src_events, c
      WHERE updated_ts > c.w OR (updated_ts = c.w AND event_id > c.k)),
t AS (SELECT updated_ts, min(rn) AS f, max(rn) AS l FROM b GROUP BY updated_ts)
SELECT ((b.rn - 1) // 10000 + 1)::BIGINT AS batch_no, b.updated_ts AS last_watermark, b.event_id AS last_key,
       (t.l - t.f + 1)::BIGINT AS tie_rows, (t.l - b.rn)::BIGINT AS rows_after_cut, t.l > b.rn AS cuts_tie
FROM b JOIN t USING (updated_ts)
WHERE b.rn % 10000 = 0 OR b.rn = (SELECT count(*) FROM b)
"""


def sync_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every sync cursor: rows waiting, batches needed and how far its watermark trails.

    One scan of the source counts the backlog of every cursor at once (one conditional count
    per sync job).
    """
    src = source(spark, tables_dir).select(KEY, WM)
    latest = latest_cursors(cursor_rows(spark, tables_dir)).collect()
    aggs = [F.max(WM).alias("_src_wm")]
    for i, row in enumerate(latest):
        pred = after(src, Cursor(row["last_watermark"], row["last_key"]), WM, KEY)
        aggs.append((F.count(F.lit(1)) if pred is None else F.count_if(pred)).alias(f"_n{i}"))
    counted = src.agg(*aggs)
    per_name = []
    for i, row in enumerate(latest):
        wm = typed_literal(row["last_watermark"], src.schema[WM].dataType)
        per_name.append(
            F.struct(
                F.lit(row["cursor_name"]).alias("cursor_name"),
                F.col(f"_n{i}").cast("long").alias("backlog_rows"),
                F.ceil(F.col(f"_n{i}") / F.lit(BATCH_SIZE)).cast("long").alias("batches"),
                F.col("_src_wm").alias("source_watermark"),
                F.timestamp_diff("MICROSECOND", wm, F.col("_src_wm")).cast("long").alias("lag_us"),
            )
        )
    if not per_name:
        return spark.createDataFrame(
            [], "cursor_name string, backlog_rows bigint, batches bigint, source_watermark timestamp_ntz, lag_us bigint"
        )
    return counted.select(F.explode(F.array(*per_name)).alias("_r")).select("_r.*")


SYNC_BACKLOG_SQL = """
WITH c AS (SELECT cursor_name, last_watermark AS w, last_key AS k
           FROM (SELECT *, row_number() OVER (PARTITION BY cursor_name ORDER BY run_id DESC) AS r
                 FROM sync_cursors) WHERE r = 1),
m AS (SELECT max(updated_ts) AS src_wm FROM src_events),
n AS (SELECT c.cursor_name, count(e.event_id) AS backlog
      FROM c LEFT JOIN src_events e
        ON c.w IS NULL
        OR (c.k IS NULL AND e.updated_ts > c.w)
        OR (c.k IS NOT NULL AND (e.updated_ts > c.w OR (e.updated_ts = c.w AND e.event_id > c.k)))
      GROUP BY c.cursor_name)
SELECT c.cursor_name, n.backlog::BIGINT AS backlog_rows, ceil(n.backlog / 10000)::BIGINT AS batches,
       m.src_wm AS source_watermark, date_diff('microsecond', c.w, m.src_wm)::BIGINT AS lag_us
FROM c JOIN n USING (cursor_name), m
"""


def watermark_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark values shared by several source rows, with their size and key range."""
    from rowtide.operators.compare import watermark_ties as ties

    return ties(source(spark, tables_dir), KEY, WM)


WATERMARK_TIES_SQL = """
SELECT updated_ts, count(*)::BIGINT AS rows, min(event_id) AS min_key, max(event_id) AS max_key
FROM src_events GROUP BY updated_ts HAVING count(*) > 1
"""


def watermark_only_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a drain with a watermark-only cursor never loads.

    Each batch of such a drain is the first 10,000 rows strictly after the saved watermark; the
    rows tied with a batch's last watermark but cut off after its last key are lost.
    """
    return drain.watermark_only_losses(source(spark, tables_dir), BATCH_SIZE, WM, KEY)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw change rows conformed to the declared schema: declared columns, order and types."""
    return conform(read_table(spark, tables_dir, "event_changes"), EVENT_SCHEMA)


CONFORM_SCHEMA_SQL = """
SELECT CAST(event_id AS BIGINT) AS event_id, CAST(event_ts AS TIMESTAMP) AS event_ts,
       CAST(payload AS VARCHAR) AS payload, CAST(updated_ts AS TIMESTAMP) AS updated_ts
FROM event_changes
"""


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each event table has the declared replication schema (metadata only)."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("src_events", "dst_events", "event_changes")}
    return schema_report(spark, tables, EVENT_SCHEMA)


def cursor_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current cursor of every sync job: its row with the greatest run_id."""
    return latest_cursors(cursor_rows(spark, tables_dir)).select(
        "cursor_name", "run_id", "last_watermark", "last_key", "row_count"
    )


CURSOR_LATEST_SQL = """
SELECT cursor_name, run_id, last_watermark, last_key, row_count
FROM (SELECT *, row_number() OVER (PARTITION BY cursor_name ORDER BY run_id DESC) AS r FROM sync_cursors)
WHERE r = 1
"""


def cursor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved cursor in run order per job, and whether it moved forward."""
    return history_with_moves(cursor_rows(spark, tables_dir))


CURSOR_HISTORY_SQL = """
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY cursor_name ORDER BY run_id) AS seq,
         lag(last_watermark) OVER (PARTITION BY cursor_name ORDER BY run_id) AS pw,
         lag(last_key) OVER (PARTITION BY cursor_name ORDER BY run_id) AS pk
  FROM sync_cursors)
SELECT cursor_name, run_id, seq::BIGINT AS seq, last_watermark, last_key, row_count, saved_at,
       CASE WHEN seq = 1 THEN last_watermark IS NOT NULL
            ELSE coalesce(
                   (last_watermark IS NOT NULL AND (pw IS NULL OR last_watermark > pw))
                   OR (((last_watermark IS NULL AND pw IS NULL) OR last_watermark = pw)
                       AND last_key IS NOT NULL AND (pk IS NULL OR last_key > pk)), false)
       END AS advanced
FROM h
"""


def cursor_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sync job has been running: runs, empty runs, rows loaded, first and last save."""
    return run_stats(cursor_rows(spark, tables_dir))


CURSOR_RUN_STATS_SQL = """
SELECT cursor_name, count(*)::BIGINT AS runs, count_if(row_count = 0)::BIGINT AS empty_runs,
       coalesce(sum(row_count), 0)::BIGINT AS rows_loaded, min(saved_at) AS first_saved_at,
       max(saved_at) AS last_saved_at, max(run_id) AS last_run_id
FROM sync_cursors GROUP BY cursor_name
"""


def schedule_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the target would lag with one batch of 10,000 rows every 20 minutes from 2026-01-01 on."""
    return replay_schedule(source(spark, tables_dir), dt.datetime(2026, 1, 1), dt.timedelta(minutes=20), BATCH_SIZE, WM, KEY)


# The ready-made jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "extract_initial",
    "extract_watermark",
    "extract_composite",
    "extract_changes_composite",
    "next_batch_from_saved_cursor",
    "max_cursor",
    "batch_row_count",
    "drain_cursors",
    "drain_tie_cuts",
    "sync_backlog",
    "watermark_ties",
    "watermark_only_loss",
    "conform_schema",
    "schema_check",
    "cursor_latest",
    "cursor_history",
    "cursor_run_stats",
    "schedule_lag",
)
