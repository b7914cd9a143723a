"""The JDBC source and sink, up to the statements they send (no database is started here)."""

import pytest

from rowtide.sources.jdbc import _custom_schema, merge_statement, read_table, upsert
from rowtide.functions.schema import EVENT_SCHEMA


def test_merge_statement_updates_every_non_key_column_and_inserts_new_keys():
    sql = merge_statement("dbo.dst_events", "dbo.stg_dst_events", "event_id", ["event_id", "event_ts", "payload", "updated_ts"])
    assert sql.startswith("MERGE INTO dbo.dst_events AS tgt USING dbo.stg_dst_events AS src ON tgt.event_id = src.event_id")
    assert "UPDATE SET event_ts = src.event_ts, payload = src.payload, updated_ts = src.updated_ts" in sql
    assert sql.endswith("INSERT (event_id, event_ts, payload, updated_ts) VALUES (src.event_id, src.event_ts, src.payload, src.updated_ts);")


def test_key_only_table_only_inserts():
    sql = merge_statement("t", "s", "id", ["id"])
    assert "UPDATE" not in sql and "INSERT (id) VALUES (src.id)" in sql


def test_declared_types_for_the_reader():
    assert _custom_schema(EVENT_SCHEMA) == "event_id BIGINT, event_ts TIMESTAMP_NTZ, payload STRING, updated_ts TIMESTAMP_NTZ"


def test_unsafe_names_are_rejected_before_any_read_or_write(spark, seed_events):
    # Names made up for the test.
    with pytest.raises(ValueError):
        read_table(spark, "jdbc:none:", "events) --", "event_id")
    with pytest.raises(ValueError):
        read_table(spark, "jdbc:none:", "dbo..dst_events", "event_id")
    with pytest.raises(ValueError):
        upsert(seed_events, "jdbc:none:", "dbo.dst_events", "stg; drop", "event_id")


def test_empty_batch_touches_nothing(spark, seed_events):
    assert upsert(seed_events.limit(0), "jdbc:none:", "dbo.dst_events", "dbo.stg", "event_id") == 0
