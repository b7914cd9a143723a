"""The gate over a growing table: after every load it must agree with the gate over all rows."""

import datetime as dt
import random

import pytest

from rowtide.operators import load_gate
from rowtide.operators.quality import gate_report


def test_each_verdict_equals_the_full_gate(spark, scratch, monkeypatch):
    monkeypatch.setattr(load_gate, "KEYS_IN_PART", 10)
    draw = random.Random(2)
    moment = dt.datetime(2026, 1, 1)
    loads = [
        [(1, moment), (2, moment)],
        [(3, None)],
        [(draw.choice([None, *range(40)]), draw.choice([None, moment, moment])) for _ in range(30)],
        [],
        [(draw.choice([None, *range(60)]), moment) for _ in range(30)],
    ]
    gate = load_gate.LoadGate(spark, f"{scratch}/gate", "k", "w")
    assert gate.report()["passed"]
    rows, verdicts = [], []
    for number, load in enumerate(loads):
        rows += [(number, *r) for r in load]
        report = gate.add(spark.createDataFrame(load, "k long, w timestamp_ntz"))
        assert report == gate_report(spark.createDataFrame(rows, "load int, k long, w timestamp_ntz"), "k", "w").first().asDict()
        verdicts.append(report)
    history = load_gate.gate_history(spark.createDataFrame(rows, "load int, k long, w timestamp_ntz"), "load", "k", "w")
    found = {r["load"]: r.asDict() for r in history.collect()}
    assert set(found) == {0, 1, 2, 4} and all(verdicts[n].items() <= r.items() for n, r in found.items())
    assert found[4]["loaded_rows"] == 30 and found[0]["known_keys"] == 0


def test_counts_of_a_stopped_load_do_not_count(spark, scratch, monkeypatch):
    gate = load_gate.LoadGate(spark, f"{scratch}/gate", "k", "w")
    batch = spark.createDataFrame([(1, dt.datetime(2026, 1, 1))], "k long, w timestamp_ntz")
    assert gate.add(batch)["passed"]
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(spark, "createDataFrame", lambda *a: 1 / 0)  # the result can't be written
        gate.add(batch)
    assert spark.read.parquet(f"{scratch}/gate/counts").count() == 2
    assert gate.add(batch)["dup_rows"] == 2
