"""Jobs that profile the change feed before it is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.common import KEY, WM, changes, target
from rowtide.operators import compare, feed
from rowtide.operators.history import version_history


def change_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of change: rows, distinct events and rows without a key."""
    return feed.daily_volume(changes(spark, tables_dir), KEY, WM)


CHANGE_VOLUME_DAILY_SQL = """
SELECT CAST(updated_ts AS DATE) AS day, count(*)::BIGINT AS rows,
       count(DISTINCT event_id)::BIGINT AS distinct_events,
       count_if(event_id IS NULL)::BIGINT AS null_keys
FROM event_changes GROUP BY 1
"""


def approx_daily_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of change: an estimate of distinct events (a sketch per partition) and exact rows."""
    return feed.approx_daily_keys(changes(spark, tables_dir), KEY, WM).select("day", "approx_events", "rows")


def change_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows delivered more than once, with how many copies arrived."""
    return feed.redelivered_rows(changes(spark, tables_dir))


CHANGE_DUPLICATES_SQL = """
SELECT event_id, event_ts, payload, updated_ts, count(*)::BIGINT AS copies
FROM event_changes GROUP BY ALL HAVING count(*) > 1
"""


def change_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 events with the most change rows, and their share of the whole feed."""
    return feed.hot_keys(changes(spark, tables_dir), KEY, 10)


CHANGE_HOT_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY rows DESC, event_id)::BIGINT AS rank, event_id, rows,
       rows / (SELECT count(*) FROM event_changes)::DOUBLE AS share
FROM (SELECT event_id, count(*)::BIGINT AS rows FROM event_changes WHERE event_id IS NOT NULL
      GROUP BY event_id ORDER BY rows DESC, event_id LIMIT 10)
"""


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete change rows older than the version the target already holds."""
    return compare.late_changes(changes(spark, tables_dir), target(spark, tables_dir), KEY, WM)


LATE_CHANGES_SQL = """
SELECT c.event_id, c.updated_ts, d.updated_ts AS target_updated_ts
FROM event_changes c JOIN dst_events d ON c.event_id = d.event_id
WHERE c.event_ts IS NOT NULL AND c.payload IS NOT NULL AND c.updated_ts IS NOT NULL
  AND c.updated_ts < d.updated_ts
"""


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every event, which the target overwrites, with the span in which it was valid."""
    return version_history(target(spark, tables_dir), changes(spark, tables_dir), KEY, WM)


EVENT_HISTORY_SQL = """
WITH v AS (
  SELECT event_id, event_ts, payload, updated_ts FROM (
    SELECT *, 0 AS c FROM dst_events
    UNION ALL
    SELECT *, 1 FROM event_changes
    WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND payload IS NOT NULL AND updated_ts IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY event_id, updated_ts ORDER BY c DESC) = 1)
SELECT event_id, row_number() OVER w AS version, event_ts, payload, updated_ts AS valid_from,
       lead(updated_ts) OVER w AS valid_to, lead(updated_ts) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY event_id ORDER BY updated_ts)
"""


# The ready-made jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "change_volume_daily",
    "approx_daily_events",
    "change_duplicates",
    "change_hot_keys",
    "late_changes",
    "event_history",
)
