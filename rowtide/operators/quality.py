"""Checks that a keyed table can be trusted: repeated keys, missing keys and watermarks.

Every report here is one grouped aggregate. Spark aggregates partially on each partition before
the shuffle, so a key that holds a large share of the rows (a hot key, or the group of all null
keys) costs one row per partition, not one task holding all its rows. Only one-row reports and
a bounded sample (at most ``sample_size`` keys) ever reach the driver.

The gate reports duplicates before nulls: several null keys form one repeated group, so they
surface as a duplicate first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(ValueError):
    """Raised when a table fails its key or watermark checks."""


class ConstraintError(ValueError):
    """Raised when a batch would store a null value or a repeated key."""


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; all null keys form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, cnt)`` for every key value that occurs more than once, the null group included."""
    return key_counts(df, key).where(F.col("cnt") > 1)


def duplicate_sample(df: DataFrame, key: str, sample_size: int = 10) -> DataFrame:
    """The first ``sample_size`` repeated keys in key order (the null group first), numbered ``pos``."""
    from pyspark.sql import Window

    first = duplicate_keys(df, key).orderBy(F.col(key).asc_nulls_first()).limit(sample_size)
    return first.select(
        F.row_number().over(Window.orderBy(F.col(key).asc_nulls_first())).cast("long").alias("pos"),
        key,
        "cnt",
    )


def null_rows(key: str, watermark: str) -> Column:
    return F.col(key).isNull() | F.col(watermark).isNull()


def null_count(df: DataFrame, key: str, watermark: str) -> DataFrame:
    """One row: rows whose key or watermark is null, each counted once."""
    return df.agg(F.count_if(null_rows(key, watermark)).alias("cnt"))


def gate_report(df: DataFrame, key: str, watermark: str) -> DataFrame:
    """One row: dup_groups, dup_rows, null_rows, failure ('duplicate', 'null' or null) and passed.

    Computed from a single ``groupBy(key)``: each key group carries its row count and how many
    of its rows lack a watermark, so both checks share one shuffle.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col(watermark).isNull()).alias("null_wm"),
    )
    summary = per_key.agg(
        F.count_if(F.col("cnt") > 1).alias("dup_groups"),
        F.coalesce(F.sum(F.when(F.col("cnt") > 1, F.col("cnt"))), F.lit(0)).cast("long").alias("dup_rows"),
        F.coalesce(
            F.sum(F.when(F.col(key).isNull(), F.col("cnt")).otherwise(F.col("null_wm"))), F.lit(0)
        ).cast("long").alias("null_rows"),
    )
    failure = (
        F.when(F.col("dup_groups") > 0, F.lit("duplicate"))
        .when(F.col("null_rows") > 0, F.lit("null"))
        .otherwise(F.lit(None).cast("string"))
    )
    return summary.select("dup_groups", "dup_rows", "null_rows", failure.alias("failure")).withColumn(
        "passed", F.col("failure").isNull()
    )


def gate_after_merges(stored: DataFrame, batches: DataFrame, number: str, key: str, watermark: str) -> DataFrame:
    """``dup_groups`` and ``null_rows`` of the whole table after each of several batch-wins merges.

    One pass over the table and all batches, which ``number`` numbers from 0; the table before them has
    number -1. A merge leaves of each of its keys the batch's rows alone, so the state of a key changes only
    with the batches that hold it, and the changes add up.
    """
    from pyspark.sql import Window

    before = stored.select(key, watermark, F.lit(-1).cast("long").alias(number))
    states = before.unionByName(batches.select(key, watermark, F.col(number).cast("long").alias(number))).groupBy(key, number).agg(
        (F.count(F.lit(1)) > 1).cast("long").alias("dup_groups"),
        F.count_if(null_rows(key, watermark)).alias("null_rows"),
    )
    names, by_key, so_far = ("dup_groups", "null_rows"), Window.partitionBy(key).orderBy(number), Window.orderBy(number)
    changes = states.select(number, *[(F.col(c) - F.lag(c, 1, 0).over(by_key)).alias(c) for c in names])
    # One row for each batch is left, so a single task can add them up.
    return changes.groupBy(number).agg(*[F.sum(c).alias(c) for c in names]).select(
        number, *[F.sum(c).over(so_far).alias(c) for c in names]
    )


def enforce_gate(df: DataFrame, key: str, watermark: str, sample_size: int = 10) -> dict:
    """Run the gate and raise ``QualityGateError`` if it fails; return the report as a dict.

    The report is collected and checked in Python: a check expression that nothing reads would
    be pruned from the plan and could never fail.
    """
    report = gate_report(df, key, watermark).first().asDict()
    if report["failure"] == "duplicate":
        sample = [(r[key], r["cnt"]) for r in duplicate_sample(df, key, sample_size).collect()]
        raise QualityGateError(
            f"found {report['dup_groups']} repeated {key} values; first {len(sample)}: {sample}"
        )
    if report["failure"] == "null":
        raise QualityGateError(f"found {report['null_rows']} rows with a null {key} or {watermark}")
    return report


def constraint_report(
    batch: DataFrame, columns: Sequence[str], key: str, watermark: str | None = None, by: str | None = None
) -> DataFrame:
    """One row (with ``by``, one for each of its values) checking a batch against NOT NULL on every column and a unique key.

    ``repeated_key_rows`` is the number of rows with a non-null key minus the distinct keys, so
    an exact repeated row counts as a repeated key. With ``watermark``, the same pass also
    returns the batch's greatest (watermark, key) pair as ``last_watermark`` and ``last_key``.
    """
    extra = []
    if watermark is not None:
        extra.append(F.max(F.struct(F.col(watermark).alias("w"), F.col(key).alias("k"))).alias("_m"))
    groups = [] if by is None else [by]
    per_key = batch.groupBy(*groups, key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns if c != key],
        *extra,
    )
    aggs = [F.sum("_n").alias("rows")]
    for c in columns:
        if c == key:
            aggs.append(F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias(f"null_{c}"))
        else:
            aggs.append(F.sum(f"_null_{c}").alias(f"null_{c}"))
    aggs.append(F.count(F.col(key)).alias("distinct_keys"))
    aggs.append(F.sum(F.when(F.col(key).isNotNull(), F.col("_n") - 1).otherwise(0)).alias("repeated_key_rows"))
    if watermark is not None:
        aggs.append(F.max("_m").alias("_m"))
    summary = per_key.groupBy(*groups).agg(*aggs)
    names = ["rows", *[f"null_{c}" for c in columns], "distinct_keys", "repeated_key_rows"]
    cursor_cols = [F.col("_m.w").alias("last_watermark"), F.col("_m.k").alias("last_key")] if watermark else []
    typed = summary.select(*groups, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names], *cursor_cols)
    ok = F.lit(True)
    for n in names[1:-2] + ["repeated_key_rows"]:
        ok = ok & (F.col(n) == 0)
    return typed.withColumn("ok", ok)


def enforce_constraints(batch: DataFrame, columns: Sequence[str], key: str, watermark: str | None = None) -> dict:
    """Raise ``ConstraintError`` if the batch has a null value or a repeated key."""
    return accept_batch(constraint_report(batch, columns, key, watermark).first().asDict())


def accept_batch(report: dict) -> dict:
    """Raise ``ConstraintError`` if a batch's constraint report found anything."""
    if not report["ok"]:
        problems = {k: v for k, v in report.items() if k.startswith("null_") and v}
        if report["repeated_key_rows"]:
            problems["repeated_key_rows"] = report["repeated_key_rows"]
        raise ConstraintError(f"batch violates the target constraints: {problems}")
    return report


def quarantine(df: DataFrame, reason_order: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``reason_order``'s columns, with ``reason`` = 'null_<first such column>'."""
    reason = F.lit(None).cast("string")
    for c in reversed(list(reason_order)):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def valid_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null in ``columns``: what a target with NOT NULL columns can store."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
