"""Structured Streaming sync of arriving change files into a versioned target.

Change files are read as a file stream with the declared schema (no inference). Each micro-batch
is handled by ``foreachBatch``:

1. rows with a null in any column are appended to a quarantine table with the reason;
2. the valid rows lose exact copies and collapse to one row per key, the one with the greatest
   watermark (a grouped ``max_by``, aggregated partially before the shuffle, so a key that is
   rewritten constantly costs one row per partition);
3. the collapsed rows are merged into the current target, newest version winning by default;
4. the merged table is written as a new version's files, the duplicate-then-null gate runs over
   those files, and only then is the version published.

An exception anywhere leaves the micro-batch uncommitted in the checkpoint, so a restart replays
it. Published versions are tagged with the stream's id, which its checkpoint keeps over restarts,
and the micro-batch id. A micro-batch replayed after its version was published, but before the
checkpoint recorded it, finds its tag and is skipped, so a restart after a stop ends with the same
target; another stream into the same target has an id of its own.

Quarantined rows are written to a new folder at each attempt, and an attempt counts once it is
listed as complete, so one that stopped midway leaves nothing behind that readers see.

With newer-wins the result depends neither on arrival order nor on micro-batch boundaries. With
batch-wins the row that arrived last wins: by file time, file name and place in the file.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.schema import EVENT_KEY, EVENT_SCHEMA, EVENT_WATERMARK, Schema, column_names, struct_type
from rowtide.operators.merge import merge_batch_wins, merge_newer_wins
from rowtide.operators.quality import enforce_gate, quarantine, valid_rows
from rowtide.sources.storage import materialize, read_if_present
from rowtide.sources.versioned import VersionedTable


# When and where a change row arrived; the order in which batch-wins applies rows.
ARRIVAL = "_arrival"
_ATTEMPTS = "stream string, batch_id bigint, attempt string"


@dataclass(frozen=True)
class StreamSpec:
    schema: Schema = EVENT_SCHEMA
    key: str = EVENT_KEY
    watermark: str = EVENT_WATERMARK
    newer_wins: bool = True
    max_files_per_trigger: int | None = None

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    @property
    def reason_order(self) -> list[str]:
        """Quarantine reasons: key first, then watermark, then the other columns in order."""
        rest = [c for c in self.columns if c not in (self.key, self.watermark)]
        return [self.key, self.watermark, *rest]


def read_change_stream(spark: SparkSession, source_glob: str, spec: StreamSpec = StreamSpec()) -> DataFrame:
    """A streaming DataFrame over the Parquet change files matching ``source_glob``."""
    reader = spark.readStream.schema(struct_type(spec.schema))
    if spec.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", spec.max_files_per_trigger)
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return reader.parquet(source_glob).select("*", arrival.alias(ARRIVAL))


def collapse_changes(rows: DataFrame, spec: StreamSpec) -> DataFrame:
    """One row per key: the greatest watermark, or with batch-wins the last arrival."""
    cols = spec.columns
    by_arrival = not spec.newer_wins and ARRIVAL in rows.columns
    best = F.max_by(F.struct(*cols), F.col(ARRIVAL if by_arrival else spec.watermark)).alias("_row")
    return rows.groupBy(spec.key).agg(best).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


class ChangeStreamSync:
    """Applies change-file micro-batches to ``target``; bad rows go to ``quarantine_location``."""

    def __init__(
        self,
        spark: SparkSession,
        target: VersionedTable,
        quarantine_location: str,
        spec: StreamSpec = StreamSpec(),
    ):
        self.spark = spark
        self.target = target
        self.quarantine_location = quarantine_location.rstrip("/")
        self.spec = spec

    def _attempts(self) -> DataFrame:
        """Complete quarantine writes, one for each micro-batch of each stream."""
        found = read_if_present(self.spark, f"{self.quarantine_location}/_attempts")
        found = self.spark.createDataFrame([], _ATTEMPTS) if found is None else found
        return found.groupBy("stream", "batch_id").agg(F.min("attempt").alias("attempt"))

    def _set_aside(self, rows: DataFrame, stream: str, batch_id: int) -> None:
        if not self._attempts().where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty():
            return
        attempt = f"try-{uuid.uuid4().hex}"
        bad = quarantine(rows.select(*self.spec.columns), self.spec.reason_order)
        marked = bad.withColumns({"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
        marked.write.mode("append").partitionBy("attempt").parquet(self.quarantine_location)
        done = self.spark.createDataFrame([(stream, batch_id, attempt)], _ATTEMPTS)
        done.coalesce(1).write.mode("append").parquet(f"{self.quarantine_location}/_attempts")

    def apply(self, micro_batch: DataFrame, batch_id: int) -> None:
        spec = self.spec
        # Spark names the running stream in a local property; its id survives restarts.
        stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
        tag = f"{stream}/batch-{batch_id}"
        if self.target.has_tag(tag):
            return
        rows = micro_batch.select(*spec.columns, *[c for c in micro_batch.columns if c == ARRIVAL])
        self._set_aside(rows, stream, batch_id)
        # The collapsed micro-batch is checkpointed once, so its exact size is known and it can be
        # broadcast into the merge when small: the target is then never shuffled.
        candidates = materialize(collapse_changes(valid_rows(rows, spec.columns), spec))
        n = candidates.count()
        current = self.target.read()
        if spec.newer_wins:
            merged = merge_newer_wins(current, candidates, spec.key, spec.watermark, batch_rows=n)
        else:
            merged = merge_batch_wins(current, candidates, spec.key, batch_rows=n)
        path = self.target.write_files(merged)
        enforce_gate(self.spark.read.schema(struct_type(spec.schema)).parquet(path), spec.key, spec.watermark)
        self.target.publish(path, tag)

    def run(self, stream: DataFrame, checkpoint_location: str, available_now: bool = True, processing_time: str | None = None):
        """Start the sync; with ``available_now`` it processes everything there and stops."""
        writer = stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint_location)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def quarantined(self) -> DataFrame:
        """Every quarantined row with its reason and micro-batch id; empty if none was set aside."""
        schema = struct_type(self.spec.schema).add("reason", "string").add("batch_id", "long").add("attempt", "string")
        found = read_if_present(self.spark, self.quarantine_location, schema)
        found = self.spark.createDataFrame([], schema) if found is None else found
        return found.join(self._attempts().select("attempt"), "attempt", "left_semi").drop("attempt")
