"""Jobs that merge a batch into a keyed table, and that describe a merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.cursor import typed_literal
from rowtide.functions.schema import EVENT_SCHEMA, column_names
from rowtide.jobs.common import KEY, WM, changes, source, target
from rowtide.operators import merge as merge_ops
from rowtide.operators.merge import latest_per_key, merge_batch_wins
from rowtide.operators.quality import enforce_constraints, valid_rows
from rowtide.sources.storage import materialize

EVENT_COLUMNS = column_names(EVENT_SCHEMA)
# Start of the replay window: every source row changed on or after it is merged again.
REPLAY_FROM = dt.datetime(2026, 3, 1, 0, 0, 0)


def replay_batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Source rows changed on or after the replay start, validated; with their row count."""
    src = source(spark, tables_dir)
    batch = src.where(F.col(WM) >= typed_literal(REPLAY_FROM, src.schema[WM].dataType))
    report = enforce_constraints(batch, EVENT_COLUMNS, KEY)
    return batch, int(report["rows"])


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay window merged into the target, batch winning; nothing deleted."""
    batch, rows = replay_batch(spark, tables_dir)
    return merge_batch_wins(target(spark, tables_dir), batch, KEY, batch_rows=rows)


MERGE_UPSERT_SQL = """
WITH b AS (SELECT * FROM src_events WHERE updated_ts >= TIMESTAMP '2026-03-01 00:00:00')
SELECT * FROM dst_events d WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.event_id = d.event_id)
UNION ALL
SELECT * FROM b
"""


def merge_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same batch merged twice, as a retry does; equal to merging it once."""
    batch, rows = replay_batch(spark, tables_dir)
    once = merge_batch_wins(target(spark, tables_dir), batch, KEY, batch_rows=rows)
    return merge_batch_wins(once, batch, KEY, batch_rows=rows)


MERGE_REPLAY_SQL = MERGE_UPSERT_SQL


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of what the replay-window merge does: updates, inserts, kept rows."""
    batch, rows = replay_batch(spark, tables_dir)
    return merge_ops.merge_summary(target(spark, tables_dir), batch, KEY, batch_rows=rows)


MERGE_SUMMARY_SQL = """
WITH b AS (SELECT * FROM src_events WHERE updated_ts >= TIMESTAMP '2026-03-01 00:00:00'),
u AS (SELECT count(*) AS n FROM b WHERE event_id IN (SELECT event_id FROM dst_events)),
k AS (SELECT count(*) AS n FROM dst_events WHERE event_id NOT IN (SELECT event_id FROM b))
SELECT (SELECT count(*) FROM b)::BIGINT AS batch_rows, u.n::BIGINT AS updated,
       ((SELECT count(*) FROM b) - u.n)::BIGINT AS inserted, k.n::BIGINT AS kept,
       (k.n + (SELECT count(*) FROM b))::BIGINT AS result_rows
FROM u, k
"""


def merge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, what merging the replay window would do: insert, update, unchanged or kept."""
    batch, _ = replay_batch(spark, tables_dir)
    return merge_ops.merge_preview(target(spark, tables_dir), batch, KEY)


MERGE_PREVIEW_SQL = """
WITH b AS (SELECT * FROM src_events WHERE updated_ts >= TIMESTAMP '2026-03-01 00:00:00')
SELECT coalesce(d.event_id, b.event_id) AS event_id,
       CASE WHEN b.event_id IS NULL THEN 'kept' WHEN d.event_id IS NULL THEN 'insert'
            WHEN d.event_ts IS NOT DISTINCT FROM b.event_ts AND d.payload IS NOT DISTINCT FROM b.payload
                 AND d.updated_ts IS NOT DISTINCT FROM b.updated_ts THEN 'unchanged'
            ELSE 'update' END AS action
FROM dst_events d FULL OUTER JOIN b ON d.event_id = b.event_id
"""


def merge_newer_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole source merged into the target where the source row is not older."""
    return merge_ops.merge_newer_wins(target(spark, tables_dir), source(spark, tables_dir), KEY, WM)


MERGE_NEWER_WINS_SQL = """
SELECT d.* FROM dst_events d
WHERE NOT EXISTS (SELECT 1 FROM src_events s WHERE s.event_id = d.event_id AND s.updated_ts >= d.updated_ts)
UNION ALL
SELECT s.* FROM src_events s
WHERE NOT EXISTS (SELECT 1 FROM dst_events d WHERE d.event_id = s.event_id AND d.updated_ts > s.updated_ts)
"""


def latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest complete version of every event in the change feed."""
    return latest_per_key(valid_rows(changes(spark, tables_dir), EVENT_COLUMNS), KEY, WM)


LATEST_CHANGE_PER_KEY_SQL = """
SELECT DISTINCT event_id, event_ts, payload, updated_ts FROM (
  SELECT *, max(updated_ts) OVER (PARTITION BY event_id) AS m
  FROM event_changes
  WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND payload IS NOT NULL AND updated_ts IS NOT NULL)
WHERE updated_ts = m
"""


def upsert_on_conflict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the newest complete change of each event into the source table, overwriting on key conflict."""
    load = materialize(latest_per_key(valid_rows(changes(spark, tables_dir), EVENT_COLUMNS), KEY, WM))
    report = enforce_constraints(load, EVENT_COLUMNS, KEY)
    return merge_batch_wins(source(spark, tables_dir), load, KEY, batch_rows=int(report["rows"]))


UPSERT_ON_CONFLICT_SQL = f"""
WITH l AS ({LATEST_CHANGE_PER_KEY_SQL})
SELECT * FROM src_events s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.event_id = s.event_id)
UNION ALL
SELECT * FROM l
"""


# The ready-made jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "merge_upsert",
    "merge_replay",
    "merge_summary",
    "merge_preview",
    "merge_newer_wins",
    "latest_change_per_key",
    "upsert_on_conflict",
)
