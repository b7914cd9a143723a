"""The declared replication schema and how a DataFrame is conformed to it.

A replicated table is described by an ordered list of ``(column name, type name)`` pairs.
Only three logical type names can be replicated; each maps to one Spark type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Schema = Sequence[tuple[str, str]]

# The event table of the replication: key event_id, watermark updated_ts.
EVENT_SCHEMA: tuple[tuple[str, str], ...] = (
    ("event_id", "bigint"),
    ("event_ts", "timestamp"),
    ("payload", "text"),
    ("updated_ts", "timestamp"),
)
EVENT_KEY = "event_id"
EVENT_WATERMARK = "updated_ts"

# Logical type names that can be replicated, and the Spark type each one is stored as.
_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "timestamp": T.TimestampNTZType(),
    "text": T.StringType(),
}


def spark_type(type_name: str) -> T.DataType:
    """Spark type of a declared type name (case-insensitive); other names are an error."""
    found = _TYPES.get(type_name.strip().lower())
    if found is None:
        raise ValueError(f"unsupported column type {type_name!r}; expected one of {sorted(_TYPES)}")
    return found


def struct_type(schema: Schema) -> T.StructType:
    """Nullable ``StructType`` of a declared schema, for reading files without inference."""
    return T.StructType([T.StructField(name, spark_type(type_name), True) for name, type_name in schema])


def column_names(schema: Schema) -> list[str]:
    return [name for name, _ in schema]


def conform(df: DataFrame, schema: Schema, keep: Sequence[str] = ()) -> DataFrame:
    """Declared columns in declared order with the declared types.

    Input columns are matched ignoring case; extra columns are dropped (except those named in
    ``keep``, appended as they are) and a declared column the input lacks comes back as a typed
    null. Values are cast, never trimmed or rounded.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out: list[Column] = []
    for name, type_name in schema:
        target = spark_type(type_name)
        source = by_lower.get(name.lower())
        value = F.col(f"`{source}`").cast(target) if source is not None else F.lit(None).cast(target)
        out.append(value.alias(name))
    out.extend(F.col(f"`{by_lower[k.lower()]}`").alias(k) for k in keep)
    return df.select(*out)


def schema_report(spark: SparkSession, tables: dict[str, DataFrame], schema: Schema) -> DataFrame:
    """One row per table and declared column: the type found (by name, ignoring case) and whether it fits.

    Only table metadata is inspected; no data is scanned.
    """
    rows = []
    for table_name, df in tables.items():
        found = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        for ordinal, (name, type_name) in enumerate(schema, start=1):
            expected = spark_type(type_name).simpleString()
            got = found.get(name.lower())
            rows.append((table_name, name, ordinal, expected, got, got == expected))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, ordinal bigint, expected_type string, "
        "found_type string, ok boolean",
    )
