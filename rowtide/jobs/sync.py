"""Jobs that replicate: stage, upsert, gated runs, drains, backfills and the change stream.

Each job starts from the given tables without copying them: the versioned target adopts the
stored ``dst_events`` as its first version, and the cursor store reads the stored
``sync_cursors`` rows as its history. Everything the job writes goes below a fresh folder in the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.cursor import Cursor
from rowtide.functions.schema import EVENT_SCHEMA, struct_type
from rowtide.jobs.common import BATCH_SIZE, KEY, SYNC_NAME, WM, cursor_rows, saved_cursor, source
from rowtide.jobs.common import target as stored_target
from rowtide.operators.extract import batch_between, batch_upper_bound
from rowtide.operators.payload import with_event_fields
from rowtide.plans.daily_summary import DailySummary, SummarisedReplicator
from rowtide.plans.late_rows import sync_late_rows
from rowtide.plans.replication import Replicator, ReplicationSpec, open_target
from rowtide.plans.sinks import AppendedTable, upsert
from rowtide.plans.sweep import sweep_deleted
from rowtide.sources.cursor_store import CursorStore, latest_cursors
from rowtide.sources.enriched import EnrichedTable
from rowtide.sources.storage import new_work_dir
from rowtide.sources.tables import table_path
from rowtide.sources.versioned import VersionedTable, create_parquet_if_absent
from rowtide.streaming.change_stream import ChangeStreamSync, StreamSpec, read_change_stream

SPEC = ReplicationSpec(batch_size=BATCH_SIZE, cursor_name=SYNC_NAME)


def replicator(spark: SparkSession, tables_dir: str, label: str, spec: ReplicationSpec = SPEC) -> Replicator:
    """A replicator from the stored source into a versioned copy of the stored target."""
    work = new_work_dir(spark, label)
    target = open_target(spark, f"{work}/target", spec)
    target.adopt(table_path(tables_dir, "dst_events"))
    staging = open_target(spark, f"{work}/staging", spec)
    cursors = CursorStore(spark, f"{work}/cursors", history=cursor_rows(spark, tables_dir))
    return Replicator(spark, source(spark, tables_dir), target, staging, cursors, spec)


def create_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the typed target where the stored target already is: twice, changing nothing."""
    location = table_path(tables_dir, "dst_events")
    schema = struct_type(EVENT_SCHEMA)
    create_parquet_if_absent(spark, location, schema)
    return create_parquet_if_absent(spark, location, schema)


def stage_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the first batch, then the batch after the saved cursor in its place; read it back."""
    rep = replicator(spark, tables_dir, "stage_batch")
    for cursor in (Cursor(), saved_cursor(spark, tables_dir)):
        upper, n = batch_upper_bound(rep.source, cursor, BATCH_SIZE, WM, KEY)
        if n:
            rep.stage(batch_between(rep.source, cursor, upper, WM, KEY))
    return rep.staging.read()


def upsert_sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the next batch into a Parquet target as a new version; read the newest version."""
    rep = replicator(spark, tables_dir, "upsert_sink_parquet")
    cursor = saved_cursor(spark, tables_dir)
    upper, n = batch_upper_bound(rep.source, cursor, BATCH_SIZE, WM, KEY)
    if n:
        staged = rep.stage(batch_between(rep.source, cursor, upper, WM, KEY))
        upsert(rep.target, staged, KEY)
    return rep.target.read()


def incremental_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One replication step from the saved cursor: the target after the next batch is merged."""
    rep = replicator(spark, tables_dir, "incremental_step")
    rep.step(rep.cursors.load(SYNC_NAME))
    return rep.target.read()


def gated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run (load, gate, save); returns the cursor row it appended."""
    rep = replicator(spark, tables_dir, "gated_load")
    _, saved = rep.gated_run()
    return saved


def sync_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated runs of 10,000 rows until the target has caught up; the final target."""
    rep = replicator(spark, tables_dir, "sync_drain")
    rep.drain()
    return rep.target.read()


def backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole backlog after the saved cursor merged at once; the final target."""
    rep = replicator(spark, tables_dir, "backfill_load")
    rep.backfill()
    return rep.target.read()


def sync_with_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after a sync that also loads rows from behind the cursor, and how each row got there."""
    rep = replicator(spark, tables_dir, "sync_with_late_rows")
    loaded = sync_late_rows(rep).select(KEY, F.when(F.col("late"), "late").otherwise("new").alias("loaded_as"))
    return rep.target.read().join(loaded, KEY, "left").fillna("kept", ["loaded_as"])


def migrate_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target moved to a schema with event type and client, and then drained into; the final target."""
    rep = replicator(spark, tables_dir, "migrate_target")
    schema = struct_type([*EVENT_SCHEMA, ("event_type", "text"), ("client_id", "bigint")])
    target = EnrichedTable(spark, rep.target.location, schema, with_event_fields)
    target.migrate()
    Replicator(spark, rep.source, target, rep.staging, rep.cursors, SPEC).drain()
    return target.read()


def refresh_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, clients and amounts by day, type and currency, kept up to date while the target is drained into."""
    rep = replicator(spark, tables_dir, "refresh_daily_summary")
    summarised = SummarisedReplicator(spark, rep.source, rep.target, rep.staging, rep.cursors, SPEC)
    summarised.summary = DailySummary(spark, f"{new_work_dir(spark, 'daily_summary')}/counts", rep.target, KEY)
    summarised.summary.refresh()
    summarised.drain()
    return summarised.summary.read()


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of a new, empty target: created if absent, then drained from no cursor."""
    spec = ReplicationSpec(batch_size=BATCH_SIZE, cursor_name="events_initial_load")
    work = new_work_dir(spark, "initial_load")
    target = open_target(spark, f"{work}/target", spec)
    target.create_if_absent(struct_type(spec.schema))
    target.create_if_absent(struct_type(spec.schema))
    staging = open_target(spark, f"{work}/staging", spec)
    cursors = CursorStore(spark, f"{work}/cursors")
    rep = Replicator(spark, source(spark, tables_dir), target, staging, cursors, spec)
    rep.drain()
    return target.read()


def sync_all_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved sync job drained into a target of its own; all final targets, by cursor name.

    A job that has a cursor continues from the stored target and only appends to it. One without
    starts an empty versioned table. The control table holds few jobs, and they run in turn.
    """
    work = new_work_dir(spark, "sync_all_jobs")
    history, schema = cursor_rows(spark, tables_dir), struct_type(EVENT_SCHEMA)
    cursors = CursorStore(spark, f"{work}/cursors", history=history)
    done = []
    for number, job in enumerate(latest_cursors(history).orderBy("cursor_name").collect()):
        spec = ReplicationSpec(batch_size=BATCH_SIZE, cursor_name=job["cursor_name"])
        if job["last_watermark"] is None:
            target = open_target(spark, f"{work}/target-{number}", spec)
            target.create_if_absent(schema)
        else:
            target = AppendedTable(spark, f"{work}/target-{number}", schema, KEY, stored_target(spark, tables_dir))
        staging = open_target(spark, f"{work}/staging-{number}", spec)
        Replicator(spark, source(spark, tables_dir), target, staging, cursors, spec).drain()
        done.append(target.read().select(F.lit(job["cursor_name"]).alias("cursor_name"), *schema.names))
    if not done:
        return spark.createDataFrame([], schema).select(F.lit("").alias("cursor_name"), "*")
    return reduce(DataFrame.unionByName, done)


def sweep_deleted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events deleted at the source moved from the target to an archive; the target afterwards."""
    rep = replicator(spark, tables_dir, "sweep_deleted_events")
    archive = open_target(spark, f"{new_work_dir(spark, 'deleted_events')}/archive")
    sweep_deleted(rep.target, rep.source, archive, KEY)
    return rep.target.read()


def _stream(spark: SparkSession, tables_dir: str, label: str, newer_wins: bool) -> DataFrame:
    work = new_work_dir(spark, label)
    spec = StreamSpec(newer_wins=newer_wins)
    target = VersionedTable(spark, f"{work}/target", struct_type(spec.schema))
    target.adopt(table_path(tables_dir, "dst_events"))
    sync = ChangeStreamSync(spark, target, f"{work}/quarantine", spec)
    # A brace pattern matches exactly the stored change file; a stream source needs a pattern
    # or a folder.
    stream = read_change_stream(spark, f"{tables_dir.rstrip('/')}/{{event_changes.parquet}}", spec)
    sync.run(stream, f"{work}/checkpoint", available_now=True)
    return target.read()


def sync_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed streamed into the target, newest version per key winning."""
    return _stream(spark, tables_dir, "sync_stream", newer_wins=True)


def sync_stream_batch_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed streamed into the target where the later-applied row always wins."""
    return _stream(spark, tables_dir, "sync_stream_batch_wins", newer_wins=False)


_CURSOR_CTE = """c AS (SELECT last_watermark AS w, last_key AS k FROM sync_cursors
           WHERE cursor_name = 'events_sync' ORDER BY run_id DESC LIMIT 1)"""
_AFTER = "(s.updated_ts > c.w OR (s.updated_ts = c.w AND s.event_id > c.k))"
_NEXT_BATCH_CTE = f"""{_CURSOR_CTE},
b AS (SELECT s.* FROM src_events s, c WHERE {_AFTER} ORDER BY s.updated_ts, s.event_id LIMIT 10000)"""
_BACKLOG_CTE = f"""{_CURSOR_CTE},
b AS (SELECT s.* FROM src_events s, c WHERE {_AFTER})"""
_BATCH_WINS = """
SELECT * FROM dst_events d WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.event_id = d.event_id)
UNION ALL
SELECT * FROM b
"""

CREATE_IF_ABSENT_SQL = "SELECT * FROM dst_events"
STAGE_BATCH_SQL = f"WITH {_NEXT_BATCH_CTE} SELECT * FROM b"
INCREMENTAL_STEP_SQL = f"WITH {_NEXT_BATCH_CTE}{_BATCH_WINS}"
UPSERT_SINK_PARQUET_SQL = INCREMENTAL_STEP_SQL
SYNC_DRAIN_SQL = f"WITH {_BACKLOG_CTE}{_BATCH_WINS}"
BACKFILL_LOAD_SQL = SYNC_DRAIN_SQL
SYNC_WITH_LATE_ROWS_SQL = f"""
WITH {_BACKLOG_CTE},
l AS (SELECT s.*, CASE WHEN {_AFTER} THEN 'new' ELSE 'late' END AS loaded_as FROM src_events s, c
      WHERE {_AFTER} OR NOT EXISTS (SELECT 1 FROM dst_events d WHERE d.event_id = s.event_id AND d.event_ts = s.event_ts
                                    AND d.payload = s.payload AND d.updated_ts = s.updated_ts))
SELECT d.*, 'kept' AS loaded_as FROM dst_events d WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.event_id = d.event_id)
UNION ALL
SELECT * FROM l
"""
INITIAL_LOAD_SQL = "SELECT * FROM src_events"
_FIELDS = """CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.{0}') = 'VARCHAR'
       THEN payload->>'$.{0}' END"""
MIGRATE_TARGET_SQL = f"""
WITH t AS ({SYNC_DRAIN_SQL})
SELECT *, {_FIELDS.format("type")} AS event_type,
  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.client_id') IN ('UBIGINT', 'BIGINT')
       THEN (payload->>'$.client_id')::BIGINT END AS client_id
FROM t
"""
REFRESH_DAILY_SUMMARY_SQL = f"""
WITH m AS ({MIGRATE_TARGET_SQL})
SELECT event_ts::DATE AS event_day, event_type, {_FIELDS.format("currency")} AS currency, count(*)::BIGINT AS events,
  count(DISTINCT client_id)::BIGINT AS active_clients,
  sum(CASE WHEN json_valid(payload) AND json_type(payload, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN (payload->>'$.amount')::DECIMAL(38, 2) END)::DECIMAL(38, 2) AS total_amount
FROM m GROUP BY ALL
"""
SYNC_ALL_JOBS_SQL = """
WITH j AS (SELECT cursor_name, last_watermark AS w, last_key AS k FROM sync_cursors
           QUALIFY row_number() OVER (PARTITION BY cursor_name ORDER BY run_id DESC) = 1),
b AS (SELECT j.cursor_name, s.* FROM src_events s, j
      WHERE j.w IS NULL OR s.updated_ts > j.w OR (s.updated_ts = j.w AND s.event_id > j.k))
SELECT j.cursor_name, d.* FROM j, dst_events d WHERE j.w IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.cursor_name = j.cursor_name AND b.event_id = d.event_id)
UNION ALL
SELECT * FROM b
"""
SWEEP_DELETED_EVENTS_SQL = "SELECT * FROM dst_events WHERE event_id IN (SELECT event_id FROM src_events)"
SYNC_STREAM_SQL = """
WITH l AS (
  SELECT DISTINCT event_id, event_ts, payload, updated_ts FROM (
    SELECT *, max(updated_ts) OVER (PARTITION BY event_id) AS m FROM event_changes
    WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND payload IS NOT NULL AND updated_ts IS NOT NULL)
  WHERE updated_ts = m)
SELECT d.* FROM dst_events d
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.event_id = d.event_id AND l.updated_ts >= d.updated_ts)
UNION ALL
SELECT l.* FROM l
WHERE NOT EXISTS (SELECT 1 FROM dst_events d WHERE d.event_id = l.event_id AND d.updated_ts > l.updated_ts)
"""


# The ready-made jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "create_if_absent",
    "stage_batch",
    "upsert_sink_parquet",
    "incremental_step",
    "gated_load",
    "sync_drain",
    "backfill_load",
    "sync_with_late_rows",
    "migrate_target",
    "refresh_daily_summary",
    "initial_load",
    "sync_all_jobs",
    "sweep_deleted_events",
    "sync_stream",
    "sync_stream_batch_wins",
)
