import pytest

from conftest import EVENT_DDL, t
from rowtide.operators.quality import (
    ConstraintError,
    QualityGateError,
    constraint_report,
    duplicate_keys,
    duplicate_sample,
    enforce_constraints,
    enforce_gate,
    gate_report,
    null_count,
    quarantine,
)

KEY, WM = "event_id", "updated_ts"
COLS = ["event_id", "event_ts", "payload", "updated_ts"]


def test_gate_passes_clean_table(seed_events):
    report = enforce_gate(seed_events, KEY, WM)
    assert report == {"dup_groups": 0, "dup_rows": 0, "null_rows": 0, "failure": None, "passed": True}


def test_one_null_key_is_a_null_failure_two_are_a_duplicate(spark):
    one = spark.createDataFrame([(None, t(9, 0), "x", t(9, 0)), (1, t(9, 0), "y", t(9, 0))], EVENT_DDL)
    with pytest.raises(QualityGateError, match="null"):
        enforce_gate(one, KEY, WM)
    two = one.unionByName(spark.createDataFrame([(None, t(9, 0), "z", t(9, 0))], EVENT_DDL))
    r = gate_report(two, KEY, WM).first().asDict()
    assert r == {"dup_groups": 1, "dup_rows": 2, "null_rows": 2, "failure": "duplicate", "passed": False}
    with pytest.raises(QualityGateError, match="repeated"):
        enforce_gate(two, KEY, WM)


def test_null_watermark_and_key_count_once(spark):
    df = spark.createDataFrame(
        [(None, t(9, 0), "a", None), (1, t(9, 0), "b", None), (2, t(9, 0), "c", t(9, 0))], EVENT_DDL
    )
    assert null_count(df, KEY, WM).first()["cnt"] == 2
    assert gate_report(df, KEY, WM).first()["null_rows"] == 2


def test_duplicate_report_and_sample(spark):
    rows = [(k, t(9, 0), "p", t(9, 0)) for k in [5, 5, 1, 1, 1, 2, None, None] + list(range(10, 22)) * 2]
    df = spark.createDataFrame(rows, EVENT_DDL)
    dups = {r[KEY]: r["cnt"] for r in duplicate_keys(df, KEY).collect()}
    assert dups[None] == 2 and dups[1] == 3 and dups[5] == 2 and 2 not in dups
    sample = duplicate_sample(df, KEY, 10).orderBy("pos").collect()
    assert [r[KEY] for r in sample] == [None, 1, 5, 10, 11, 12, 13, 14, 15, 16]
    assert [r["pos"] for r in sample] == list(range(1, 11))


def test_constraint_report_and_enforcement(spark, seed_events):
    assert enforce_constraints(seed_events, COLS, KEY)["ok"] is True
    dirty = seed_events.unionByName(seed_events.limit(1)).unionByName(
        spark.createDataFrame([(None, t(9, 0), None, t(9, 0))], EVENT_DDL)
    )
    r = constraint_report(dirty, COLS, KEY).first().asDict()
    assert r == {
        "rows": 7, "null_event_id": 1, "null_event_ts": 0, "null_payload": 1, "null_updated_ts": 0,
        "distinct_keys": 5, "repeated_key_rows": 1, "ok": False,
    }
    with pytest.raises(ConstraintError):
        enforce_constraints(dirty, COLS, KEY)


def test_quarantine_names_the_first_null_column(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), (1, None, None, None), (2, None, "p", t(9, 0)), (3, t(9, 0), None, t(9, 0)),
         (4, t(9, 0), "ok", t(9, 0))],
        EVENT_DDL,
    )
    out = {r[KEY]: r["reason"] for r in quarantine(df, ["event_id", "updated_ts", "event_ts", "payload"]).collect()}
    assert out == {None: "null_event_id", 1: "null_updated_ts", 2: "null_event_ts", 3: "null_payload"}
