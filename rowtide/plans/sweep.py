"""Moves rows that were deleted at the source out of a target, which no sync ever does."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.sources.versioned import VersionedTable


def sweep_deleted(target: VersionedTable, source: DataFrame, archive: VersionedTable, key: str) -> int:
    """Move the target rows whose key ``source`` lacks to ``archive``; return how many.

    The archive is written first, by key, so a sweep that stops in between can simply run again. What
    is removed is exactly what was archived, also if the source changes meanwhile.
    """
    stored = target.read()
    archive.create_if_absent(stored.schema)
    gone = target.spark.read.schema(stored.schema).parquet(
        archive.write_files(stored.join(source.select(key), key, "left_anti").select(*stored.columns))
    )
    rows = gone.count()
    if rows:
        archive.upsert(gone, key, rows)
        target.commit(stored.join(gone.select(key), key, "left_anti").select(*stored.columns))
    return rows
