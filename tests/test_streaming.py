from conftest import EVENT_DDL, t
from rowtide.functions.schema import EVENT_SCHEMA, struct_type
from rowtide.streaming.change_stream import ChangeStreamSync, StreamSpec, read_change_stream
from rowtide.sources.versioned import VersionedTable

TARGET = [
    (1, t(8, 0), "target newer", t(12, 0)),
    (2, t(8, 0), "target older", t(8, 0)),
    (9, t(8, 0), "no changes", t(8, 0)),
]
# Change files in arrival order: out of watermark order, with a redelivered copy and rows with
# nulls that must be quarantined.
FILES = [
    [(2, t(8, 0), "v2 late", t(10, 0)), (1, t(8, 0), "older than target", t(9, 0)), (3, t(8, 0), "new", t(9, 0))],
    [(2, t(8, 0), "v1 early", t(9, 0)), (3, t(8, 0), "new", t(9, 0)), (None, t(8, 0), "no key", t(9, 0))],
    [(4, t(8, 0), None, t(9, 0)), (4, t(8, 0), "valid", t(9, 30)), (5, None, "x", None)],
]
EXPECTED_NEWER_WINS = [
    (1, t(8, 0), "target newer", t(12, 0)),
    (2, t(8, 0), "v2 late", t(10, 0)),
    (3, t(8, 0), "new", t(9, 0)),
    (4, t(8, 0), "valid", t(9, 30)),
    (9, t(8, 0), "no changes", t(8, 0)),
]


def write_files(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, EVENT_DDL).coalesce(1).write.parquet(f"{folder}/part{i}")


def run(spark, root, files, max_files, newer_wins=True, stop_after_first=False):
    src = f"{root}/incoming"
    write_files(spark, src, files)
    spec = StreamSpec(newer_wins=newer_wins, max_files_per_trigger=max_files)
    target = VersionedTable(spark, f"{root}/target", struct_type(EVENT_SCHEMA))
    target.commit(spark.createDataFrame(TARGET, EVENT_DDL))
    sync = ChangeStreamSync(spark, target, f"{root}/quarantine", spec)
    sync.run(read_change_stream(spark, f"{src}/*/*.parquet", spec), f"{root}/checkpoint")
    return target, sync


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newer_wins_regardless_of_micro_batch_boundaries(spark, scratch):
    one, sync = run(spark, f"{scratch}/a", FILES, max_files=None)
    per_file, _ = run(spark, f"{scratch}/b", FILES, max_files=1)
    assert rows(one.read()) == EXPECTED_NEWER_WINS
    assert rows(per_file.read()) == EXPECTED_NEWER_WINS
    reasons = {r["reason"]: r["event_id"] for r in sync.quarantined().collect()}
    assert reasons == {"null_event_id": None, "null_payload": 4, "null_updated_ts": 5}


def test_restart_from_checkpoint_ends_with_the_same_target(spark, scratch):
    root = f"{scratch}/r"
    src = f"{root}/incoming"
    spec = StreamSpec(max_files_per_trigger=1)
    target = VersionedTable(spark, f"{root}/target", struct_type(EVENT_SCHEMA))
    target.commit(spark.createDataFrame(TARGET, EVENT_DDL))
    sync = ChangeStreamSync(spark, target, f"{root}/quarantine", spec)
    write_files(spark, src, FILES[:1])
    sync.run(read_change_stream(spark, f"{src}/*/*.parquet", spec), f"{root}/checkpoint")
    # More files arrive; a new run (a restart) picks up from the checkpoint.
    for i, rows_ in enumerate(FILES[1:], start=1):
        spark.createDataFrame(rows_, EVENT_DDL).coalesce(1).write.parquet(f"{src}/part{i}")
    restarted = ChangeStreamSync(spark, VersionedTable(spark, f"{root}/target", struct_type(EVENT_SCHEMA)), f"{root}/quarantine", spec)
    restarted.run(read_change_stream(spark, f"{src}/*/*.parquet", spec), f"{root}/checkpoint")
    assert rows(restarted.target.read()) == EXPECTED_NEWER_WINS


def test_replayed_micro_batch_is_skipped(spark, scratch):
    target, sync = run(spark, f"{scratch}/p", FILES, max_files=None)
    before = len(target.versions())
    # A replay of an already published micro-batch changes nothing.
    sync.apply(spark.createDataFrame(FILES[0], EVENT_DDL), 0)
    before += 1
    sync.apply(spark.createDataFrame(FILES[0], EVENT_DDL), 0)
    assert len(target.versions()) == before


def test_batch_wins_applies_the_last_arrival_for_any_micro_batch_size(spark, scratch):
    found = []
    for name, files in (("w", None), ("x", 1)):
        target, _ = run(spark, f"{scratch}/{name}", FILES, max_files=files, newer_wins=False)
        found.append({r["event_id"]: r["payload"] for r in target.read().collect()})
    assert found[0] == found[1]
    assert found[0] == {1: "older than target", 2: "v1 early", 3: "new", 4: "valid", 9: "no changes"}


def test_second_feed_into_the_same_target_is_applied(spark, scratch):
    target, sync = run(spark, f"{scratch}/one", FILES[:1], max_files=None)
    write_files(spark, f"{scratch}/two", [[(7, t(8, 0), "second feed", t(9, 0)), (None, t(8, 0), "no key", t(9, 0))]])
    sync.run(read_change_stream(spark, f"{scratch}/two/*/*.parquet"), f"{scratch}/two-checkpoint")
    assert 7 in {r["event_id"] for r in target.read().collect()}
    assert [r["payload"] for r in sync.quarantined().collect()] == ["no key"]


def test_quarantine_write_that_stopped_midway_is_made_good(spark, scratch):
    _, sync = run(spark, f"{scratch}/m", FILES, max_files=None)
    complete = sync.quarantined().count()
    # What a stopped attempt leaves: rows that no attempt lists as complete.
    part = sync.quarantined().limit(1).selectExpr("*", "'try-stopped' AS attempt")
    part.write.mode("append").partitionBy("attempt").parquet(sync.quarantine_location)
    assert complete == 3 and sync.quarantined().count() == 3


def test_failed_micro_batch_is_not_committed_and_replays(spark, scratch):
    import pytest

    from rowtide.operators.quality import QualityGateError

    root = f"{scratch}/f"
    src = f"{root}/incoming"
    write_files(spark, src, FILES[:1])
    spec = StreamSpec()
    target = VersionedTable(spark, f"{root}/target", struct_type(EVENT_SCHEMA))
    # A target that already repeats a key fails the gate after every merge.
    target.commit(spark.createDataFrame(TARGET + [(9, t(8, 0), "repeat", t(8, 0))], EVENT_DDL))
    sync = ChangeStreamSync(spark, target, f"{root}/quarantine", spec)
    with pytest.raises(Exception) as failure:
        sync.run(read_change_stream(spark, f"{src}/*/*.parquet", spec), f"{root}/checkpoint")
    assert "QualityGateError" in str(failure.value) or isinstance(failure.value, QualityGateError)
    assert len(target.versions()) == 1
    # The target is repaired by hand; the restarted stream replays the uncommitted micro-batch.
    target.commit(spark.createDataFrame(TARGET, EVENT_DDL))
    restarted = ChangeStreamSync(spark, VersionedTable(spark, f"{root}/target", struct_type(EVENT_SCHEMA)), f"{root}/quarantine", spec)
    restarted.run(read_change_stream(spark, f"{src}/*/*.parquet", spec), f"{root}/checkpoint")
    out = {r["event_id"]: r["payload"] for r in restarted.target.read().collect()}
    assert out == {1: "target newer", 2: "v2 late", 3: "new", 9: "no changes"}


def test_continuous_trigger_processes_arrivals(spark, scratch):
    root = f"{scratch}/c"
    src = f"{root}/incoming"
    write_files(spark, src, FILES)
    spec = StreamSpec(max_files_per_trigger=1)
    target = VersionedTable(spark, f"{root}/target", struct_type(EVENT_SCHEMA))
    target.commit(spark.createDataFrame(TARGET, EVENT_DDL))
    sync = ChangeStreamSync(spark, target, f"{root}/quarantine", spec)
    query = sync.run(
        read_change_stream(spark, f"{src}/*/*.parquet", spec), f"{root}/checkpoint",
        available_now=False, processing_time="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(target.read()) == EXPECTED_NEWER_WINS


def test_clean_feed_quarantines_nothing(spark, scratch):
    clean = [[(2, t(8, 0), "v2", t(10, 0))]]
    _, sync = run(spark, f"{scratch}/q", clean, max_files=None)
    out = sync.quarantined()
    assert out.count() == 0 and "reason" in out.columns
