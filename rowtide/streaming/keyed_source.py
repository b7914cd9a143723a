"""Following a keyed table as a stream, from a saved ``(watermark, key)`` position.

A file stream sees new files; a mutable table has changed rows instead. ``KeyedTableSource`` is a
streaming data source whose offset is a position in ``(watermark, key)`` order, plus the version of the
table that was newest when the position was planned. Each micro-batch holds the rows after the last
position and up to the new one, read from that one version, so reading it again gives the same rows while
the table moves on. A row that changes gets a later watermark and comes up again behind the position.

A micro-batch takes every row that waits, unless ``batch_rows`` bounds it. The table is a ``VersionedTable``.
Planning reads only the two cursor columns, and only of row groups whose statistics leave room for the end of
the batch. Tasks read one row group each.

``SourceFollower`` loads every micro-batch as a drain loads a backlog: in batches of the replicator's size. Each
is checked and merged, the whole target passes the gate, and only then is the position saved in the cursor
table. So the target is read once for all rows that wait, however many batches they make. The saved position
is the only one that counts. Every start therefore takes a new checkpoint folder and begins at the saved position,
also when the last run stopped between rows of equal watermarks or between a merge and its save.
"""

from __future__ import annotations

import datetime as dt
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.functions.cursor import Cursor
from rowtide.plans.replication import Replicator
from rowtide.sources.storage import open_filesystem as _open
from rowtide.sources.versioned import VersionedTable

_EPOCH = dt.datetime(1970, 1, 1)
_MICROSECOND = dt.timedelta(microseconds=1)


def _files(path: str) -> ds.Dataset:
    filesystem, inside = _open(path)
    return ds.dataset(inside, filesystem=filesystem, format="parquet")


def _complete_versions(location: str) -> pa.Table:
    """Number and path of every version that holds the whole table; others only add a batch."""
    filesystem, inside = _open(f"{location}/_versions")
    columns = pa.schema([("version", pa.int64()), ("path", pa.string()), ("key", pa.string())])
    log = ds.dataset(inside, columns, filesystem=filesystem, format="parquet")
    return log.to_table(columns=["version", "path"], filter=ds.field("key").is_null())


@dataclass
class RowGroup(InputPartition):
    """One row group of a file, and the positions between which its rows count."""

    path: str
    group: int
    start: dict
    end: dict


class KeyedTableReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns = schema.names
        self.location = options["path"].rstrip("/")
        self.key, self.watermark = options["key"], options["watermark"]
        self.batch_rows = int(options["batch_rows"]) if "batch_rows" in options else None
        self.until = json.loads(options["until"]) if "until" in options else None
        after = options.get("after_watermark")
        # Without a watermark the stream starts before every row; without a key, after the whole tie.
        self.first = {"version": -1, "watermark": None, "key": None}
        if after is not None:
            key = options.get("after_key")
            moment = (dt.datetime.fromisoformat(after) - _EPOCH) // _MICROSECOND
            self.first |= {"watermark": moment, "key": None if key is None else int(key)}
        self.planned = self.first

    def initialOffset(self) -> dict:
        return self.first

    def latestOffset(self) -> dict:
        log = _complete_versions(self.location)
        version = pc.max(log["version"]).as_py()
        path = log.filter(pc.equal(log["version"], version))["path"][0].as_py()
        find = self._last_position if self.batch_rows is None else self._end_of_batch
        end = find(path, self.planned)
        if end is not None:
            self.planned = {"version": version, "watermark": end[0], "key": end[1]}
        return self.planned

    def _wanted(self, start: dict) -> ds.Expression:
        after = self._after(start)
        return after if self.until is None else after & self._up_to(self.until)

    def _after(self, start: dict) -> ds.Expression:
        if start["watermark"] is None:
            return ds.field(self.watermark).is_valid()
        moment = pa.scalar(start["watermark"], pa.timestamp("us"))
        later = ds.field(self.watermark) > moment
        if start["key"] is None:
            return later
        return later | ((ds.field(self.watermark) == moment) & (ds.field(self.key) > start["key"]))

    def _up_to(self, end: dict) -> ds.Expression:
        moment = pa.scalar(end["watermark"], pa.timestamp("us"))
        return (ds.field(self.watermark) < moment) | ((ds.field(self.watermark) == moment) & (ds.field(self.key) <= end["key"]))

    def _row_groups(self, path: str, wanted: ds.Expression) -> Iterator[ds.ParquetFileFragment]:
        """Row groups whose statistics leave room for wanted rows."""
        for file in _files(path).get_fragments():
            yield from file.split_by_row_group(wanted)

    def _positions(self, group: ds.ParquetFileFragment, wanted: ds.Expression) -> tuple[np.ndarray, np.ndarray]:
        rows = group.to_table(columns=[self.watermark, self.key], filter=wanted)
        if rows[self.key].null_count:
            raise ValueError(f"the source holds rows without a {self.key}")
        return rows[self.watermark].cast(pa.timestamp("us")).cast(pa.int64()).to_numpy(), rows[self.key].to_numpy()

    def _last_position(self, path: str, start: dict) -> tuple[int, int] | None:
        """The greatest position after ``start``; None if nothing follows. Holds one row group at a time."""
        wanted, last = self._wanted(start), None
        for group in self._row_groups(path, wanted):
            greatest = (group.row_groups[0].statistics or {}).get(self.watermark, {}).get("max")
            if last and greatest is not None and (greatest - _EPOCH) // _MICROSECOND < last[0]:
                continue
            moments, keys = self._positions(group, wanted)
            if len(moments):
                found = int(moments.max()), int(keys[moments == moments.max()].max())
                last = found if last is None else max(last, found)
        return last

    def _end_of_batch(self, path: str, start: dict) -> tuple[int, int] | None:
        """The last of the next ``batch_rows`` positions after ``start``; None if nothing follows."""
        wanted = self._wanted(start)

        def earliest(group: ds.ParquetFileFragment) -> int:
            found = group.row_groups[0].statistics or {}
            least = found.get(self.watermark, {}).get("min")
            return np.iinfo(np.int64).min if least is None else (least - _EPOCH) // _MICROSECOND

        groups = [(earliest(g), n, g) for n, g in enumerate(self._row_groups(path, wanted))]
        heapq.heapify(groups)
        moments = keys = np.zeros(0, np.int64)
        while groups:
            least, _, group = heapq.heappop(groups)
            if len(moments) == self.batch_rows and least > moments[-1]:
                break  # every row that is left comes after the batch
            found = self._positions(group, wanted)
            moments, keys = np.concatenate([moments, found[0]]), np.concatenate([keys, found[1]])
            first = np.lexsort((keys, moments))[: self.batch_rows]
            moments, keys = moments[first], keys[first]
        return (int(moments[-1]), int(keys[-1])) if len(moments) else None

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        if start == end:
            return []
        log = _complete_versions(self.location)
        path = log.filter(pc.equal(log["version"], end["version"]))["path"][0].as_py()
        # The path keeps its scheme, so that executors open the same file system.
        prefix = path[: len(path) - len(_open(path)[1])] if path.endswith(_open(path)[1]) else ""
        groups = self._row_groups(path, self._after(start) & self._up_to(end))
        return [RowGroup(prefix + g.path, g.row_groups[0].id, start, end) for g in groups]

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        filesystem, inside = _open(partition.path)
        file = ds.ParquetFileFormat().make_fragment(inside, filesystem, row_groups=[partition.group])
        wanted = self._after(partition.start) & self._up_to(partition.end)
        yield from file.to_batches(columns=self.columns, filter=wanted)


class KeyedTableSource(DataSource):
    """``spark.readStream.format("keyed_table")`` over the folder of a ``VersionedTable``."""

    @classmethod
    def name(cls) -> str:
        return "keyed_table"

    def streamReader(self, schema: StructType) -> KeyedTableReader:
        return KeyedTableReader(schema, dict(self.options))


class SourceFollower:
    """Keeps a replicator's target in step with ``source`` while that table changes."""

    def __init__(self, replicator: Replicator, source: VersionedTable):
        self.replicator = replicator
        self.source = source

    def _read(self, cursor: Cursor, batch_rows: int | None, until: Cursor | None) -> DataFrame:
        spec, spark = self.replicator.spec, self.replicator.spark
        spark.dataSource.register(KeyedTableSource)
        options: dict[str, Any] = {"key": spec.key, "watermark": spec.watermark}
        if batch_rows is not None:
            options["batch_rows"] = batch_rows
        if until is not None:
            options["until"] = json.dumps({"watermark": (until.watermark - _EPOCH) // _MICROSECOND, "key": until.key})
        if cursor.watermark is not None:
            options["after_watermark"] = cursor.watermark.isoformat()
            if cursor.key is not None:
                options["after_key"] = cursor.key
        reader = reduce(lambda r, option: r.option(*option), options.items(), spark.readStream.format("keyed_table"))
        return reader.schema(self.source.schema).load(self.source.location)

    def _load(self, batch: DataFrame, _: int) -> None:
        self.replicator.load(batch)

    def start(self, checkpoint: str, batch_rows: int | None = None, until: Cursor | None = None) -> StreamingQuery:
        """Follow the source from the saved position until the query is stopped.

        ``checkpoint`` must be a new folder. ``batch_rows`` bounds each micro-batch (default: every row that
        waits). Rows after the position ``until`` are left for a later start.
        """
        spec = self.replicator.spec
        stream = self._read(self.replicator.cursors.load(spec.cursor_name), batch_rows, until)
        return stream.writeStream.foreachBatch(self._load).option("checkpointLocation", checkpoint).start()
