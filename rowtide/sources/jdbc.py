"""Relational databases over JDBC: a parallel keyed read, and an upsert through a staging table.

Reading splits the table into ``num_partitions`` ranges of the key, read by the executors in
parallel, with the declared types. The key's bounds come from one small query first.

Spark's JDBC writer commits each partition on its own and cannot merge. The upsert therefore
has two parts. The executors write the batch into an ordinary staging table: a session temp
table would be invisible to their connections, and the table's definition is kept with
``truncate``. The driver then sends one ``MERGE`` that applies the staging table to the target
in a single transaction. The target changes all at once or not at all.

Every table name is checked before it is spliced into a statement. A name may be
schema-qualified (``dbo.dst_events``), but each part must be letters, digits and underscores.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.names import checked_name
from rowtide.functions.schema import EVENT_SCHEMA, Schema, conform, spark_type

# Rows per INSERT round trip when the batch is written to the staging table.
STAGING_BATCH_ROWS = 1000


def _custom_schema(schema: Schema) -> str:
    return ", ".join(f"{checked_name(name, 1)} {spark_type(t).simpleString().upper()}" for name, t in schema)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    schema: Schema = EVENT_SCHEMA,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key ranges, conformed to ``schema``."""
    name = checked_name(table)
    key = checked_name(key, 1)
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}")
        .load()
        .first()
    )
    reader = (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", name)
        .option("customSchema", _custom_schema(schema))
        .option("preferTimestampNTZ", "true")
    )
    if bounds is not None and bounds[0] is not None:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(int(bounds[0])))
            .option("upperBound", str(int(bounds[1]) + 1))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), schema)


def merge_statement(target: str, staging: str, key: str, columns: Sequence[str]) -> str:
    """One ``MERGE`` applying ``staging`` to ``target``: matched rows take every non-key column
    of the staged row, new keys are inserted. A key-only table only inserts."""
    t = checked_name(target)
    s = checked_name(staging)
    k = checked_name(key, 1)
    cols = [checked_name(c, 1) for c in columns]
    others = [c for c in cols if c != k]
    parts = [f"MERGE INTO {t} AS tgt USING {s} AS src ON tgt.{k} = src.{k}"]
    if others:
        parts.append("WHEN MATCHED THEN UPDATE SET " + ", ".join(f"{c} = src.{c}" for c in others))
    parts.append(
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('src.' + c for c in cols)})"
    )
    return "\n".join(parts) + ";"  # SQL Server requires the semicolon


def _execute_in_transaction(spark: SparkSession, url: str, properties: Mapping[str, str], statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def upsert(
    batch: DataFrame,
    url: str,
    target: str,
    staging: str,
    key: str,
    properties: Mapping[str, str] | None = None,
    batch_rows: int | None = None,
) -> int:
    """Stage ``batch`` in parallel, then merge it into ``target`` in one transaction.

    Returns the batch row count; an empty batch returns 0 and touches neither table. The batch
    must already be validated (unique, non-null keys).
    """
    statement = merge_statement(target, staging, key, batch.columns)
    rows = batch_rows if batch_rows is not None else batch.count()
    if rows == 0:
        return 0
    props = dict(properties or {})
    (
        batch.write.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", checked_name(staging))
        .option("truncate", "true")
        .option("batchsize", str(STAGING_BATCH_ROWS))
        .mode("overwrite")
        .save()
    )
    _execute_in_transaction(batch.sparkSession, url, props, statement)
    return int(rows)
