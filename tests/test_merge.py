from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F
from conftest import EVENT_DDL, t
from rowtide.operators.merge import latest_per_key, merge_batch_wins, merge_newer_wins, merge_preview, merge_summary

KEY, WM = "event_id", "updated_ts"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_always_wins_even_when_older(spark):
    target = spark.createDataFrame([(1, t(9, 0), "new", t(10, 0)), (2, t(9, 0), "keep", t(9, 0))], EVENT_DDL)
    batch = spark.createDataFrame([(1, t(9, 0), "old", t(8, 0)), (3, t(9, 0), "ins", t(9, 0))], EVENT_DDL)
    out = rows(merge_batch_wins(target, batch, KEY, batch_rows=2))
    assert out == [(1, t(9, 0), "old", t(8, 0)), (2, t(9, 0), "keep", t(9, 0)), (3, t(9, 0), "ins", t(9, 0))]


def test_deleted_source_rows_stay_in_target(spark):
    target = spark.createDataFrame([(7, t(9, 0), "gone at source", t(9, 0))], EVENT_DDL)
    batch = spark.createDataFrame([], EVENT_DDL)
    assert rows(merge_batch_wins(target, batch, KEY, batch_rows=0)) == [(7, t(9, 0), "gone at source", t(9, 0))]


def test_key_only_schema_inserts_new_keys(spark):
    target = spark.createDataFrame([(1,), (2,)], "event_id bigint")
    batch = spark.createDataFrame([(2,), (3,)], "event_id bigint")
    assert rows(merge_batch_wins(target, batch, KEY, batch_rows=2)) == [(1,), (2,), (3,)]


def test_newer_wins_keeps_newer_target_rows_in_both_plans(spark):
    target = spark.createDataFrame(
        [(1, t(9, 0), "target newer", t(10, 0)), (2, t(9, 0), "target older", t(8, 0)), (3, t(9, 0), "tie", t(9, 0)),
         (4, t(9, 0), "untouched", t(9, 0))],
        EVENT_DDL,
    )
    batch = spark.createDataFrame(
        [(1, t(9, 0), "batch older", t(9, 0)), (2, t(9, 0), "batch newer", t(9, 0)), (3, t(9, 0), "tie batch", t(9, 0)),
         (5, t(9, 0), "new", t(9, 0))],
        EVENT_DDL,
    )
    expected = [
        (1, t(9, 0), "target newer", t(10, 0)),
        (2, t(9, 0), "batch newer", t(9, 0)),
        (3, t(9, 0), "tie batch", t(9, 0)),
        (4, t(9, 0), "untouched", t(9, 0)),
        (5, t(9, 0), "new", t(9, 0)),
    ]
    assert rows(merge_newer_wins(target, batch, KEY, WM, batch_rows=4)) == expected
    assert rows(merge_newer_wins(target, batch, KEY, WM, batch_rows=None)) == expected


def test_merge_summary(spark):
    target = spark.createDataFrame([(1, t(9, 0), "a", t(9, 0)), (2, t(9, 0), "b", t(9, 0))], EVENT_DDL)
    batch = spark.createDataFrame([(2, t(9, 0), "b", t(9, 0)), (3, t(9, 0), "c", t(9, 0))], EVENT_DDL)
    r = merge_summary(target, batch, KEY, batch_rows=2).first().asDict()
    assert r == {"batch_rows": 2, "updated": 1, "inserted": 1, "kept": 1, "result_rows": 3}


def test_payloads_survive_exactly(spark, tmp_path):
    # Payload text made up for the test: JSON that looks like a bind parameter, a quote,
    # Cyrillic, the empty string, a line break and a tab.
    payloads = ['{"k":1}', "it's", "привет", "", "a\nb\tc", "é"]
    target = spark.createDataFrame([], EVENT_DDL)
    batch = spark.createDataFrame([(i, t(9, 0), p, t(9, 0)) for i, p in enumerate(payloads)], EVENT_DDL)
    merged = merge_batch_wins(target, batch, KEY, batch_rows=len(payloads))
    merged.write.parquet(str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out")).orderBy(KEY).collect()
    assert [r["payload"] for r in back] == payloads


def test_latest_per_key_ignores_arrival_order(spark):
    changes = [(3, t(9, 0), "v1", t(9, 1)), (3, t(9, 0), "v3", t(9, 3)), (3, t(9, 0), "v2", t(9, 2)),
               (3, t(9, 0), "v3", t(9, 3)), (4, t(9, 0), "only", t(9, 0))]
    df = spark.createDataFrame(changes, EVENT_DDL)
    assert rows(latest_per_key(df, KEY, WM)) == [(3, t(9, 0), "v3", t(9, 3)), (4, t(9, 0), "only", t(9, 0))]


keys = st.integers(min_value=0, max_value=30)
minutes = st.integers(min_value=0, max_value=59)


@settings(max_examples=6, deadline=None)
@given(
    target_rows=st.dictionaries(keys, minutes, max_size=15),
    batch_rows=st.dictionaries(keys, minutes, max_size=15),
)
def test_merging_twice_equals_merging_once(spark, target_rows, batch_rows):
    target = spark.createDataFrame([(k, t(9, 0), f"t{k}", t(9, m)) for k, m in target_rows.items()], EVENT_DDL)
    batch = spark.createDataFrame([(k, t(9, 0), f"b{k}", t(9, m)) for k, m in batch_rows.items()], EVENT_DDL)
    once = merge_batch_wins(target, batch, KEY, batch_rows=len(batch_rows))
    twice = merge_batch_wins(once, batch, KEY, batch_rows=len(batch_rows))
    assert rows(once) == rows(twice)
    expected = {k: (k, t(9, 0), f"t{k}", t(9, m)) for k, m in target_rows.items()}
    expected.update({k: (k, t(9, 0), f"b{k}", t(9, m)) for k, m in batch_rows.items()})
    assert rows(once) == sorted(expected.values())
    newer_once = merge_newer_wins(target, batch, KEY, WM, batch_rows=None)
    assert rows(merge_newer_wins(newer_once, batch, KEY, WM, batch_rows=len(batch_rows))) == rows(newer_once)


def test_merge_preview_tells_replays_from_updates(spark):
    target = spark.createDataFrame(
        [(1, t(9, 0), "same", t(9, 0)), (2, t(9, 0), "old", t(9, 0)), (3, t(9, 0), None, t(9, 0)), (4, t(9, 0), "k", t(9, 0))],
        EVENT_DDL,
    )
    batch = spark.createDataFrame(
        [(1, t(9, 0), "same", t(9, 0)), (2, t(9, 0), "new", t(9, 0)), (3, t(9, 0), None, t(9, 0)), (5, t(9, 0), "n", t(9, 0))],
        EVENT_DDL,
    )
    out = {r[KEY]: r["action"] for r in merge_preview(target, batch, KEY).collect()}
    assert out == {1: "unchanged", 2: "update", 3: "unchanged", 4: "kept", 5: "insert"}


def test_newer_wins_has_one_rule_for_any_batch_size_and_null_watermarks(spark):
    ddl = "event_id bigint, payload string, updated_ts timestamp_ntz"
    old, new = t(9, 0), t(10, 0)
    target = [(1, "t", None), (2, "t", old), (3, "t", None), (4, "t", new), (5, "t", old), (6, "t", old)]
    batch = [(1, "b", old), (2, "b", None), (3, "b", None), (4, "b", old), (5, "b", new), (7, "b", None)]
    sides = spark.createDataFrame(target, ddl), spark.createDataFrame(batch, ddl)
    for size in (6, 10**9, None):
        merged = merge_newer_wins(*sides, "event_id", "updated_ts", batch_rows=size).collect()
        assert sorted((r.event_id, r.payload) for r in merged) == [
            (1, "b"), (2, "t"), (3, "b"), (4, "t"), (5, "b"), (6, "t"), (7, "b"),
        ]


def test_a_batch_of_a_million_rows_does_not_pass_through_the_driver(spark):
    rows = spark.range(10).select(F.col("id").alias("k"), F.col("id").alias("w"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for size, broadcast in ((10, True), (1_000_000, False)):
            for merged in (merge_newer_wins(rows, rows, "k", "w", size), merge_batch_wins(rows, rows, "k", size)):
                assert ("BroadcastExchange" in merged._jdf.queryExecution().toString()) is broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
