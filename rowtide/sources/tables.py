"""Reading the tables of a dataset folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.schema import EVENT_SCHEMA, Schema, struct_type


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as stored, schema taken from the files."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_declared(spark: SparkSession, path: str, schema: Schema = EVENT_SCHEMA) -> DataFrame:
    """Read Parquet with a declared schema instead of the one in the files."""
    return spark.read.schema(struct_type(schema)).parquet(path)


def read_events(spark: SparkSession, tables_dir: str, name: str, schema: Schema = EVENT_SCHEMA) -> DataFrame:
    """Read one of the event tables with the declared four-column replication schema."""
    return read_declared(spark, table_path(tables_dir, name), schema)
