"""Quality jobs: the target gate, batch constraints and the change feed's bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.schema import EVENT_SCHEMA, column_names
from rowtide.jobs.common import KEY, WM, changes, target
from rowtide.operators import quality
from rowtide.operators.load_gate import gate_history
from rowtide.sources.storage import new_work_dir

EVENT_COLUMNS = column_names(EVENT_SCHEMA)
# Order in which a quarantined row's first null column is named.
QUARANTINE_REASON_ORDER = ("event_id", "updated_ts", "event_ts", "payload")


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed checked as one batch against the target's NOT NULL and unique-key rules."""
    return quality.constraint_report(changes(spark, tables_dir), EVENT_COLUMNS, KEY)


CONSTRAINT_REPORT_SQL = """
SELECT count(*)::BIGINT AS rows,
       count_if(event_id IS NULL)::BIGINT AS null_event_id,
       count_if(event_ts IS NULL)::BIGINT AS null_event_ts,
       count_if(payload IS NULL)::BIGINT AS null_payload,
       count_if(updated_ts IS NULL)::BIGINT AS null_updated_ts,
       count(DISTINCT event_id)::BIGINT AS distinct_keys,
       (count(event_id) - count(DISTINCT event_id))::BIGINT AS repeated_key_rows,
       (count_if(event_id IS NULL) = 0 AND count_if(event_ts IS NULL) = 0 AND count_if(payload IS NULL) = 0
        AND count_if(updated_ts IS NULL) = 0 AND count(event_id) = count(DISTINCT event_id)) AS ok
FROM event_changes
"""


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event_id of the change feed that occurs more than once, with its row count."""
    return quality.duplicate_keys(changes(spark, tables_dir), KEY)


DUPLICATE_KEYS_SQL = """
SELECT event_id, count(*)::BIGINT AS cnt FROM event_changes GROUP BY event_id HAVING count(*) > 1
"""


def duplicate_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 repeated keys in key order (nulls first), for an error message."""
    return quality.duplicate_sample(changes(spark, tables_dir), KEY, 10)


DUPLICATE_SAMPLE_SQL = """
SELECT row_number() OVER (ORDER BY event_id NULLS FIRST)::BIGINT AS pos, event_id, cnt
FROM (SELECT event_id, count(*)::BIGINT AS cnt FROM event_changes GROUP BY event_id HAVING count(*) > 1
      ORDER BY event_id NULLS FIRST LIMIT 10)
"""


def null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the change feed with a null key or watermark."""
    return quality.null_count(changes(spark, tables_dir), KEY, WM)


NULL_COUNT_SQL = """
SELECT count(*)::BIGINT AS cnt FROM event_changes WHERE event_id IS NULL OR updated_ts IS NULL
"""


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate-then-null gate over the replicated target."""
    return quality.gate_report(target(spark, tables_dir), KEY, WM)


def _gate_sql(table: str) -> str:
    return f"""
WITH g AS (SELECT event_id, count(*) AS cnt FROM {table} GROUP BY event_id),
s AS (SELECT count_if(cnt > 1)::BIGINT AS dup_groups,
             coalesce(sum(cnt) FILTER (WHERE cnt > 1), 0)::BIGINT AS dup_rows,
             (SELECT count(*) FROM {table} WHERE event_id IS NULL OR updated_ts IS NULL)::BIGINT AS null_rows
      FROM g)
SELECT dup_groups, dup_rows, null_rows,
       CASE WHEN dup_groups > 0 THEN 'duplicate' WHEN null_rows > 0 THEN 'null' END AS failure,
       (dup_groups = 0 AND null_rows = 0) AS passed
FROM s
"""


QUALITY_GATE_SQL = _gate_sql("dst_events")


def quality_gate_dirty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target gate applied to the raw change feed; it fails with duplicates first."""
    return quality.gate_report(changes(spark, tables_dir), KEY, WM)


QUALITY_GATE_DIRTY_SQL = _gate_sql("event_changes")


def quarantine_bad_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows the target cannot store, with the first null column as the reason.

    The rows are appended to their own quarantine table, which is read back.
    """
    location = new_work_dir(spark, "quarantine")
    bad = quality.quarantine(changes(spark, tables_dir), QUARANTINE_REASON_ORDER)
    bad.write.mode("append").parquet(location)
    return spark.read.parquet(location)


QUARANTINE_BAD_CHANGES_SQL = """
SELECT event_id, event_ts, payload, updated_ts,
       CASE WHEN event_id IS NULL THEN 'null_event_id' WHEN updated_ts IS NULL THEN 'null_updated_ts'
            WHEN event_ts IS NULL THEN 'null_event_ts' ELSE 'null_payload' END AS reason
FROM event_changes
WHERE event_id IS NULL OR updated_ts IS NULL OR event_ts IS NULL OR payload IS NULL
"""


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows the target cannot store, counted per day of change and reason."""
    from pyspark.sql import functions as F

    bad = quality.quarantine(changes(spark, tables_dir), QUARANTINE_REASON_ORDER)
    return bad.groupBy(F.to_date(F.col(WM)).alias("day"), "reason").agg(F.count(F.lit(1)).alias("rows"))


QUARANTINE_SUMMARY_SQL = f"""
SELECT CAST(updated_ts AS DATE) AS day, reason, count(*)::BIGINT AS rows
FROM ({QUARANTINE_BAD_CHANGES_SQL}) GROUP BY 1, 2
"""


def gate_by_load_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate after each day's load of the change feed into a table without constraints."""
    rows = changes(spark, tables_dir).withColumn("load_day", F.to_date(WM))
    return gate_history(rows, "load_day", KEY, WM)


GATE_BY_LOAD_WINDOW_SQL = """
WITH p AS (SELECT updated_ts::DATE AS load_day, coalesce(updated_ts::DATE, DATE '9999-12-31') AS d, event_id, count(*) AS n,
                  count_if(event_id IS NULL OR updated_ts IS NULL) AS nulls
           FROM event_changes GROUP BY ALL),
l AS (SELECT load_day, d, sum(n) AS loaded_rows, count_if(n > 1) AS window_dup_keys,
             count_if(EXISTS (SELECT 1 FROM p q WHERE q.event_id IS NOT DISTINCT FROM p.event_id AND q.d < p.d)) AS known_keys
      FROM p GROUP BY load_day, d),
k AS (SELECT l.d, p.event_id, sum(p.n) AS n, sum(p.nulls) AS nulls FROM l JOIN p ON p.d <= l.d GROUP BY l.d, p.event_id),
g AS (SELECT d, count_if(n > 1) AS dup_groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS dup_rows, sum(nulls) AS null_rows
      FROM k GROUP BY d)
SELECT load_day, loaded_rows::BIGINT AS loaded_rows, window_dup_keys::BIGINT AS window_dup_keys, known_keys::BIGINT AS known_keys,
       dup_groups::BIGINT AS dup_groups, dup_rows::BIGINT AS dup_rows, null_rows::BIGINT AS null_rows,
       CASE WHEN dup_groups > 0 THEN 'duplicate' WHEN null_rows > 0 THEN 'null' END AS failure,
       dup_groups = 0 AND null_rows = 0 AS passed
FROM l JOIN g USING (d)
"""


# The ready-made jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "constraint_report",
    "duplicate_keys",
    "duplicate_sample",
    "null_count",
    "quality_gate",
    "quality_gate_dirty",
    "quarantine_bad_changes",
    "quarantine_summary",
    "gate_by_load_window",
)
