"""Incremental replication of a keyed, mutable table into a target (see ``rowtide.plans.sinks``).

One **step** reads the next bounded batch after the saved cursor, stages it once, validates it,
merges it into the target (the batch wins) and returns the new cursor and the row count. A
**gated run** is a step followed by the quality gate over the whole target, and the cursor is
saved only when the gate passes. A **drain** writes the backlog once, split into batches, and
loads each as a gated run, until nothing is left. One pass over the target and the backlog checks every
batch and gives the gate's verdict on the whole target after each of them. A
**backfill** moves everything between the saved cursor and the source's current highest cursor
in one merge.

Failure behaviour. The batch is staged before anything else uses it, and the merge, the new
cursor and the row count are all derived from that staged copy, so a source that changes while
the step runs cannot make the cursor pass rows that were never written. The cursor is appended only
after the gate passes, so any failure leaves the saved cursor where it was, and re-running from
it converges because the merge is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.cursor import Cursor, cursor_order, select_after
from rowtide.functions.schema import EVENT_KEY, EVENT_SCHEMA, EVENT_WATERMARK, Schema, column_names, conform, struct_type
from rowtide.operators.extract import batch_between, batch_upper_bound, max_cursor
from rowtide.operators.quality import accept_batch, constraint_report, enforce_constraints, enforce_gate, gate_after_merges
from rowtide.operators.ranking import number_rows
from rowtide.plans.sinks import Target
from rowtide.sources.cursor_store import CursorStore
from rowtide.sources.enriched import EnrichedTable
from rowtide.sources.versioned import BATCH, VersionedTable


@dataclass(frozen=True)
class ReplicationSpec:
    """What is replicated: the declared schema, key, watermark, batch size and cursor name."""

    schema: Schema = EVENT_SCHEMA
    key: str = EVENT_KEY
    watermark: str = EVENT_WATERMARK
    batch_size: int = 10_000
    cursor_name: str = "events_sync"
    # Partition column holding the calendar day of the watermark, when the source has one.
    day_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)


@dataclass(frozen=True)
class StepResult:
    """The cursor after a step, the rows it extracted and, if the target has versions, the new one."""

    cursor: Cursor
    row_count: int
    version: Any = None


class Replicator:
    """Moves rows of ``source`` into ``target``, one bounded batch at a time.

    ``staging`` holds the batch being loaded (each staged batch replaces the previous one) and
    ``cursors`` is the control table of saved cursors.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: DataFrame,
        target: Target,
        staging: VersionedTable,
        cursors: CursorStore,
        spec: ReplicationSpec = ReplicationSpec(),
    ):
        self.spark = spark
        self.spec = spec
        keep = () if spec.day_column is None else (spec.day_column,)
        self.source = conform(source, spec.schema, keep=keep)
        self.target = target
        self.staging = staging
        self.cursors = cursors

    # -- one step ---------------------------------------------------------------------------

    def stage(self, batch: DataFrame, publish: bool = True) -> DataFrame:
        """Write the batch once to staging and return the staged copy.

        With ``publish`` the batch becomes the staging table's current content; without it the
        files stay private to the caller, which is enough when only this step reads them.
        """
        path = self.staging.write_files(batch.select(*self.spec.columns))
        if publish:
            self.staging.publish(path)
        return self._staged(path)

    def _staged(self, path: str) -> DataFrame:
        return self.spark.read.schema(struct_type(self.spec.schema)).parquet(path)

    def merge_staged(self, staged: DataFrame) -> StepResult:
        """Validate a staged batch, merge it into the target and derive the new cursor from it."""
        spec = self.spec
        report = enforce_constraints(staged, spec.columns, spec.key, spec.watermark)
        rows = int(report["rows"])
        if rows == 0:
            return StepResult(Cursor(), 0)
        new_cursor = Cursor(report["last_watermark"], report["last_key"])
        return StepResult(new_cursor, rows, self.target.upsert(staged, spec.key, rows))

    def step(self, cursor: Cursor) -> StepResult:
        """Extract the next batch after ``cursor`` and upsert it; an empty batch writes nothing."""
        spec = self.spec
        upper, n = batch_upper_bound(self.source, cursor, spec.batch_size, spec.watermark, spec.key, spec.day_column)
        if n == 0:
            return StepResult(cursor, 0)
        staged = self.stage(
            batch_between(self.source, cursor, upper, spec.watermark, spec.key, spec.day_column), publish=False
        )
        result = self.merge_staged(staged)
        if result.row_count == 0:
            return StepResult(cursor, 0)
        return result

    # -- gated runs ---------------------------------------------------------------------------

    def gate(self) -> dict:
        """The duplicate-then-null gate over the whole current target; raises on failure."""
        return enforce_gate(self.target.read(), self.spec.key, self.spec.watermark)

    def gated_run(self) -> tuple[StepResult, DataFrame]:
        """Load one batch from the saved cursor, gate the target, then save the new cursor.

        After an empty batch the old cursor is saved again with row count 0.
        """
        result = self.step(self.cursors.load(self.spec.cursor_name))
        return result, self.cursors.saved(self.spec.cursor_name, self.settle(result))

    def settle(self, result: StepResult, passed: bool = False) -> int:
        """Gate the whole target, unless it is known to have ``passed``, then save the cursor of a finished step.

        Returns the run_id of the saved cursor.
        """
        if not passed:
            self.gate()
        return self.cursors.append(self.spec.cursor_name, result.cursor, result.row_count)

    def _stage_backlog(self, cursor: Cursor, max_batches: int | None) -> list[str]:
        """Write the rows after ``cursor`` once; the folders of their batches, in order."""
        spec = self.spec
        return self._stage_batches(select_after(self.source, cursor, spec.watermark, spec.key, spec.day_column), max_batches)

    def _stage_batches(self, backlog: DataFrame, max_batches: int | None = None) -> list[str]:
        spec = self.spec
        numbered, total = number_rows(backlog.select(*spec.columns), cursor_order(spec.watermark, spec.key), "_rn")
        batches = -(-total // spec.batch_size)
        if max_batches is not None and max_batches < batches:
            batches = max_batches
            numbered = numbered.where(F.col("_rn") <= batches * spec.batch_size)
        if not batches:
            return []
        batch = F.floor((F.col("_rn") - 1) / spec.batch_size).cast("long")
        staged = numbered.select(*spec.columns, batch.alias(BATCH))
        # The target adds the staged files as they are, so they hold the columns that it computes.
        if isinstance(self.target, EnrichedTable):
            staged = self.target.enrich(staged)
        path = self.staging.write_files(staged, partition_by=BATCH)
        return [f"{path}/{BATCH}={number}" for number in range(batches)]

    def _staged_batches(self, paths: list[str]) -> DataFrame:
        """The rows of all staged batches, which ``BATCH`` numbers from 0."""
        schema = struct_type([*self.spec.schema, (BATCH, "bigint")])
        return self.spark.read.schema(schema).parquet(paths[0].rsplit("/", 1)[0])

    def _load_batches(self, paths: list[str]) -> Iterator[StepResult]:
        """Load staged batches in turn, each followed by the gate's verdict and its cursor."""
        spec, root = self.spec, paths[0].rsplit("/", 1)[0]
        batches = self._staged_batches(paths)
        checks = constraint_report(batches, spec.columns, spec.key, spec.watermark, by=BATCH).collect()
        checks = {check[BATCH]: check.asDict() for check in checks}
        states = gate_after_merges(self.target.read(), batches, BATCH, spec.key, spec.watermark).collect()
        failing = {state[BATCH] for state in states if state["dup_groups"] or state["null_rows"]}
        by_name = hasattr(self.target, "add_batch") and len(paths) > 1
        held = self.target.hold_batches(root, batches) if by_name else root
        sound = -1 not in failing
        for number, path in enumerate(paths):
            check = accept_batch(checks[number])
            rows = int(check["rows"])
            # The last batch makes a versioned target complete again, in one merge with all before it.
            if by_name and number < len(paths) - 1:
                version = self.target.add_batch(f"{held}/{BATCH}={number}", spec.key)
            else:
                version = self.target.upsert(self._staged(path), spec.key, rows)
            result = StepResult(Cursor(check["last_watermark"], check["last_key"]), rows, version)
            # Stores differ in how they merge into keys they repeat, so after a bad state the gate looks itself.
            self.settle(result, passed=sound and number not in failing)
            sound = True
            yield result

    def load(self, rows: DataFrame) -> list[StepResult]:
        """Gated runs, each of one batch, that load the given rows in order of the cursor."""
        paths = self._stage_batches(rows)
        return list(self._load_batches(paths)) if paths else []

    def drain(self, max_runs: int | None = None) -> list[StepResult]:
        """Gated runs one after another until a run loads nothing.

        The source is read for the whole backlog at once and not for each batch. Rows that change
        meanwhile make up the next backlog. A drain that stops resumes after its last saved batch.
        """
        results = []
        while max_runs is None or len(results) < max_runs:
            cursor = self.cursors.load(self.spec.cursor_name)
            paths = self._stage_backlog(cursor, None if max_runs is None else max_runs - len(results))
            if not paths:
                results.append(StepResult(cursor, 0))
                self.settle(results[-1])
                break
            results.extend(self._load_batches(paths))
        return results

    def backfill(self) -> StepResult:
        """Everything between the saved cursor and the source's highest cursor, in one merge.

        The upper cursor is fixed before the batch is read, so rows that arrive meanwhile are
        left for the next run. The merge shuffles on the key when the backlog is too large to
        broadcast.
        """
        spec = self.spec
        lower = self.cursors.load(spec.cursor_name)
        upper = max_cursor(self.source, spec.watermark, spec.key)
        if upper.watermark is None:
            result = StepResult(lower, 0)
        else:
            staged = self.stage(batch_between(self.source, lower, upper, spec.watermark, spec.key, spec.day_column))
            merged = self.merge_staged(staged)
            # Everything up to the fixed upper cursor has been considered, so that is the cursor.
            result = StepResult(upper, merged.row_count, merged.version) if merged.row_count else StepResult(lower, 0)
        self.gate()
        self.cursors.save(spec.cursor_name, result.cursor, result.row_count)
        return result


def open_target(spark: SparkSession, location: str, spec: ReplicationSpec = ReplicationSpec()) -> VersionedTable:
    return VersionedTable(spark, location, struct_type(spec.schema))
