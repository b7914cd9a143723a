"""Jobs that compare the source with its replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.common import KEY, WM, saved_cursor, source, target
from rowtide.operators import compare


def source_target_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of either table with its status: equal, stale, missing or orphan."""
    return compare.source_target_diff(source(spark, tables_dir), target(spark, tables_dir), KEY, WM)


SOURCE_TARGET_DIFF_SQL = """
SELECT coalesce(s.event_id, d.event_id) AS event_id,
       CASE WHEN d.event_id IS NULL THEN 'missing' WHEN s.event_id IS NULL THEN 'orphan'
            WHEN s.event_ts IS NOT DISTINCT FROM d.event_ts AND s.payload IS NOT DISTINCT FROM d.payload
                 AND s.updated_ts IS NOT DISTINCT FROM d.updated_ts THEN 'equal'
            ELSE 'stale' END AS status,
       s.updated_ts AS src_updated_ts, d.updated_ts AS dst_updated_ts
FROM src_events s FULL OUTER JOIN dst_events d ON s.event_id = d.event_id
"""


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both tables and the number of keys in each comparison status."""
    return compare.reconcile_counts(source(spark, tables_dir), target(spark, tables_dir), KEY, WM)


RECONCILE_COUNTS_SQL = f"""
WITH d AS ({SOURCE_TARGET_DIFF_SQL})
SELECT (SELECT count(*) FROM src_events)::BIGINT AS src_rows, (SELECT count(*) FROM dst_events)::BIGINT AS dst_rows,
       count_if(status = 'equal')::BIGINT AS equal, count_if(status = 'stale')::BIGINT AS stale,
       count_if(status = 'missing')::BIGINT AS missing, count_if(status = 'orphan')::BIGINT AS orphan
FROM d
"""


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows behind the committed cursor that the target lacks or holds in another version."""
    cursor = saved_cursor(spark, tables_dir)
    return compare.late_rows(source(spark, tables_dir), target(spark, tables_dir), cursor, KEY, WM)


LATE_ROWS_SQL = """
WITH c AS (SELECT last_watermark AS w, last_key AS k FROM sync_cursors
           WHERE cursor_name = 'events_sync' ORDER BY run_id DESC LIMIT 1),
b AS (SELECT s.* FROM src_events s, c WHERE s.updated_ts < c.w OR (s.updated_ts = c.w AND s.event_id <= c.k))
SELECT b.event_id, b.updated_ts, d.updated_ts AS target_updated_ts,
       CASE WHEN d.event_id IS NULL THEN 'missing' ELSE 'stale' END AS status
FROM b LEFT JOIN dst_events d ON b.event_id = d.event_id
WHERE d.event_id IS NULL OR b.event_ts IS DISTINCT FROM d.event_ts OR b.payload IS DISTINCT FROM d.payload
   OR b.updated_ts IS DISTINCT FROM d.updated_ts
"""


# The ready-made jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "source_target_diff",
    "reconcile_counts",
    "late_rows",
)
