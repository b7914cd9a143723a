"""A Parquet table that is replaced by writing new versions, never by overwriting files.

Parquet has no row-level updates, and overwriting a folder that the same plan reads deletes the
data before it is read. So each change of the table is written as a complete new version into
its own folder, and only then recorded in a small version log (``_versions``). Readers take the
newest version in the log. A write that fails before its log row is committed leaves no trace
that readers can see: they keep reading the previous version. Nothing is ever deleted.

The first version may adopt an existing Parquet dataset in place, so a table that already exists
elsewhere can be taken over without copying it.

A drain of many batches would rewrite the table for each. ``add_batch`` publishes a version that only adds
the files of one staged batch to the version before; readers merge them. The next complete version holds
everything again.

Every read looks up the newest version. Publishing fails if another writer has published since
this object last read the table, because the new version could not hold the other's rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.merge import latest_per_key, merge_batch_wins
from rowtide.sources.storage import append_row, read_if_present

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), True),
        T.StructField("key", T.StringType(), True),
    ]
)
# Partition column that numbers the batches of a staged backlog.
BATCH = "_batch"


def published_batches(batches: Iterable[tuple[int, str]], read: Callable[[str], DataFrame]) -> DataFrame:
    """The rows of staged batches, given as (number, path) in order of publication; ``BATCH`` holds the number.

    Batches staged together are read together, up to the last one published.
    """
    last = {}
    for number, path in batches:
        root, place = path.rsplit(f"/{BATCH}=", 1)
        last[root] = (int(place), number)
    parts = [
        read(root).where(F.col(BATCH) <= place).withColumn(BATCH, F.col(BATCH) + (number - place))
        for root, (place, number) in last.items()
    ]
    return reduce(DataFrame.unionByName, parts)


class StaleVersionError(RuntimeError):
    """Another writer has published a version that this one has not read."""


@dataclass(frozen=True)
class Version:
    version: int
    path: str
    tag: str | None
    # The key by which this version's rows replace those of the version before; None if it is complete.
    key: str | None = None


class VersionedTable:
    """A table stored as a log of complete Parquet versions below ``location``."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self._seen: int | None = None
        self._names_checked = False

    @property
    def log_path(self) -> str:
        return f"{self.location}/_versions"

    def _log(self) -> DataFrame | None:
        return read_if_present(self.spark, self.log_path, _LOG_SCHEMA)

    def versions(self) -> list[Version]:
        """All committed versions, oldest first (the log holds one small row per version)."""
        log = self._log()
        if log is None:
            return []
        rows = log.orderBy("version").collect()
        return [Version(r["version"], r["path"], r["tag"], r["key"]) for r in rows]

    def current(self) -> Version | None:
        log = self._log()
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return Version(r["version"], r["path"], r["tag"], r["key"])

    def exists(self) -> bool:
        return self.current() is not None

    def has_tag(self, tag: str) -> bool:
        """Whether any published version carries ``tag`` (scans the version log)."""
        log = self._log()
        return log is not None and not log.where(F.col("tag") == tag).limit(1).isEmpty()

    def read(self, version: int | None = None) -> DataFrame:
        """The newest complete version, or a given one."""
        if version is None:
            found = self.current()
            self._seen = None if found is None else found.version
        else:
            found = next((v for v in self.versions() if v.version == version), None)
        if found is None:
            raise FileNotFoundError(f"no committed version of the table at {self.location}")
        return self._rows(found, self.schema)

    def _rows(self, found: Version, schema: T.StructType | None) -> DataFrame:
        def files(path: str, *extra: T.StructField) -> DataFrame:
            reader = self.spark.read if schema is None else self.spark.read.schema(T.StructType([*schema, *extra]))
            return reader.parquet(path)

        if found.key is None:
            return files(found.path)
        known = [v for v in self.versions() if v.version <= found.version]
        complete = max(n for n, v in enumerate(known) if v.key is None)
        base = files(known[complete].path)
        batches = [(v.version, v.path) for v in known[complete + 1 :]]
        added = published_batches(batches, lambda root: files(root, T.StructField(BATCH, T.LongType())))
        return self._with_batches(base, added, found.key)

    def _with_batches(self, base: DataFrame, added: DataFrame, key: str) -> DataFrame:
        """The complete rows of ``base`` after the published batches ``added``, which ``BATCH`` puts in order."""
        return merge_batch_wins(base, latest_per_key(added, key, BATCH, base.columns), key)

    def _append_log(self, version: int, path: str, tag: str | None, key: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            row, name = (version, path, tag, now, key), f"version-{version}.parquet"
            self._names_checked = append_row(self.spark, self.log_path, row, _LOG_SCHEMA, name)
        except FileExistsError:
            raise StaleVersionError(f"{self.location} has a version {version} already") from None

    def adopt(self, path: str, tag: str | None = "adopted") -> Version:
        """Make an existing Parquet dataset the first version, without copying it."""
        if self.exists():
            raise FileExistsError(f"a table already exists at {self.location}")
        self._append_log(0, path, tag)
        self._seen = 0
        return Version(0, path, tag)

    def create_if_absent(self, schema: T.StructType) -> bool:
        """Commit an empty first version with ``schema`` unless a table exists; True if created."""
        if self.exists():
            return False
        self.commit(self.spark.createDataFrame([], schema), tag="created")
        return True

    def write_files(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` as the files of a future version; readers do not see it yet."""
        path = f"{self.location}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        return path

    def publish(self, path: str, tag: str | None = None) -> Version:
        """Make fully written files the newest version."""
        current = self.current()
        if self._seen is not None and (current is None or current.version != self._seen):
            raise StaleVersionError(f"{self.location} has changed since version {self._seen} was read")
        version = 0 if current is None else current.version + 1
        self._append_log(version, path, tag)
        self._seen = version
        return Version(version, path, tag)

    def commit(self, df: DataFrame, tag: str | None = None) -> Version:
        """Write ``df`` as the next version and publish it once every file is written."""
        return self.publish(self.write_files(df), tag)

    def hold_batches(self, path: str, batches: DataFrame) -> str:
        """The folder from which ``add_batch`` can publish the batches staged at ``path``."""
        return path

    def add_batch(self, path: str, key: str, tag: str | None = None) -> Version:
        """Publish a validated, staged batch whose rows replace those with the same key; copies nothing."""
        if self._seen is None or not self._names_checked:
            newest = self.current().version
            if self._seen not in (None, newest):
                raise StaleVersionError(f"{self.location} has changed since version {self._seen} was read")
            self._seen = newest
        version = self._seen + 1
        self._append_log(version, path, tag, key)
        self._seen = version
        return Version(version, path, tag, key)

    def upsert(self, batch: DataFrame, key: str, rows: int) -> Version:
        """Merge a validated batch of ``rows`` rows, the batch winning, into a new version."""
        return self.commit(merge_batch_wins(self.read(), batch, key, batch_rows=rows))


def create_parquet_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty typed Parquet table at ``path`` unless something is already there.

    Spark's ``ignore`` save mode leaves an existing location exactly as it is.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)
