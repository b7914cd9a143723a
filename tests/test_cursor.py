import datetime as dt

import pytest

from conftest import t
from rowtide.functions.cursor import Cursor, after, typed_literal
from rowtide.functions.names import checked_name
from rowtide.operators.extract import (
    batch_between,
    batch_row_count,
    batch_upper_bound,
    extract_positions,
    max_cursor,
    next_batch,
)

WM, KEY = "updated_ts", "event_id"


def ids(df):
    return sorted(r[KEY] for r in df.collect())


@pytest.mark.parametrize(
    "cursor, size, expected_ids, expected_cursor",
    [
        (Cursor(), 10_000, [1, 2, 3, 4, 5], Cursor(t(9, 40), 5)),
        (Cursor(), 3, [1, 2, 3], Cursor(t(9, 20), 3)),
        (Cursor(t(9, 20), 3), 100, [4, 5], Cursor(t(9, 40), 5)),
        (Cursor(t(9, 20), None), 100, [5], Cursor(t(9, 40), 5)),
        (Cursor(None, 3), 100, [1, 2, 3, 4, 5], Cursor(t(9, 40), 5)),
        (Cursor(t(9, 40), 5), 100, [], Cursor(t(9, 40), 5)),
    ],
)
def test_seed_extraction_and_cursor(seed_events, cursor, size, expected_ids, expected_cursor):
    batch = next_batch(seed_events, cursor, size, WM, KEY)
    assert ids(batch) == expected_ids
    upper, n = batch_upper_bound(seed_events, cursor, size, WM, KEY)
    assert n == len(expected_ids)
    assert upper == expected_cursor
    if n:
        assert ids(batch_between(seed_events, cursor, upper, WM, KEY)) == expected_ids


def test_max_cursor_is_a_pair_not_two_maxima(spark):
    rows = [(1, t(9, 0)), (3, t(9, 20)), (4, t(9, 20)), (9, t(9, 0))]
    df = spark.createDataFrame(rows, "event_id bigint, updated_ts timestamp_ntz")
    assert max_cursor(df, WM, KEY) == Cursor(t(9, 20), 4)


def test_max_cursor_of_nothing_is_null(spark):
    df = spark.createDataFrame([], "event_id bigint, updated_ts timestamp_ntz")
    assert max_cursor(df, WM, KEY) == Cursor(None, None)


def test_key_zero_is_a_real_cursor_key(spark):
    rows = [(0, t(9, 0)), (1, t(9, 0)), (2, t(9, 0)), (3, t(9, 5))]
    df = spark.createDataFrame(rows, "event_id bigint, updated_ts timestamp_ntz")
    assert ids(next_batch(df, Cursor(t(9, 0), 0), 10, WM, KEY)) == [1, 2, 3]


def test_row_behind_the_cursor_is_never_read(spark, seed_events):
    late = spark.createDataFrame([(6, t(8, 0), "late", t(9, 10))], seed_events.schema)
    grown = seed_events.unionByName(late)
    assert ids(next_batch(grown, Cursor(t(9, 20), 3), 100, WM, KEY)) == [4, 5]


def test_microsecond_watermarks_round_trip(spark):
    a, b = t(9, 0, 0, 1), t(9, 0, 0, 2)
    df = spark.createDataFrame([(1, a), (2, b)], "event_id bigint, updated_ts timestamp_ntz")
    assert max_cursor(df, WM, KEY) == Cursor(b, 2)
    assert ids(next_batch(df, Cursor(a, None), 10, WM, KEY)) == [2]
    lit = df.select(typed_literal(b, df.schema[WM].dataType).alias("x")).first()["x"]
    assert lit == b


def test_text_watermark_is_cast_to_the_column_type(spark, seed_events):
    pred = after(seed_events, Cursor("2026-01-01 09:20:00", 3), WM, KEY)
    assert ids(seed_events.where(pred)) == [4, 5]


def test_batch_positions_and_count(seed_events):
    out = extract_positions(seed_events, Cursor(), 4, WM, KEY, [KEY, WM]).orderBy("batch_pos").collect()
    assert [(r[KEY], r["batch_pos"]) for r in out] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert batch_row_count(seed_events, Cursor(t(9, 20), 3), 1, WM, KEY).first()["row_count"] == 1


def test_cursor_filter_reaches_the_parquet_scan(spark, sf01):
    df = spark.read.parquet(f"{sf01}/src_events.parquet")
    pred = after(df, Cursor(dt.datetime(2026, 2, 14, 9), 6), WM, KEY)
    plan = df.where(pred)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(GreaterThan(updated_ts" in plan


def test_names():
    assert checked_name("dbo.dst_events") == "dbo.dst_events" and checked_name("2024_events") == "2024_events"
    for bad in ("sales..orders", ".orders", "orders.", "", "a-b", "x y", "t)--", "naïve", "orders\n"):
        with pytest.raises(ValueError):
            checked_name(bad)
    with pytest.raises(ValueError):
        checked_name("dbo.event_id", 1)


def test_next_batch_cuts_inside_repeated_copies_and_keeps_null_keys_last(spark):
    # A change-feed shape: copies of one version, a null key after the cursor, a null watermark.
    rows = [
        (1, t(9, 0), "a", t(9, 0)),
        (2, t(9, 0), "b", t(9, 1)),
        (2, t(9, 0), "b", t(9, 1)),
        (2, t(9, 0), "b", t(9, 1)),
        (None, t(9, 0), "nk", t(9, 1)),
        (3, t(9, 0), "c", t(9, 2)),
        (4, t(9, 0), "nw", None),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, event_ts timestamp_ntz, payload string, updated_ts timestamp_ntz")
    got = sorted((r[KEY] or -1, r["payload"]) for r in next_batch(df, Cursor(t(9, 0), 1), 3, WM, KEY).collect())
    assert got == [(2, "b"), (2, "b"), (2, "b")]
    got = sorted((r[KEY] or -1, r["payload"]) for r in next_batch(df, Cursor(t(9, 0), 1), 2, WM, KEY).collect())
    assert got == [(2, "b"), (2, "b")]
    got = sorted((r[KEY] or -1, r["payload"]) for r in next_batch(df, Cursor(t(9, 0), 1), 4, WM, KEY).collect())
    assert got == [(-1, "nk"), (2, "b"), (2, "b"), (2, "b")]
    got = sorted((r[KEY] or -1, r["payload"]) for r in next_batch(df, Cursor(), 10, WM, KEY).collect())
    assert len(got) == 7
    got = sorted((r[KEY] or -1, r["payload"]) for r in next_batch(df, Cursor(), 6, WM, KEY).collect())
    assert (4, "nw") not in got and len(got) == 6
