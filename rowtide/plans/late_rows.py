"""A sync that also loads what appeared or changed behind the saved cursor.

A cursor only looks ahead: a row committed late, with a watermark behind it, is never read. This plan
compares the source behind the cursor with the target by digests (see ``rowtide.operators.digests``), and
loads the rows that differ together with everything after the cursor, in one merge and one gated run. Run
again, it finds nothing to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.cursor import Cursor, at_or_before
from rowtide.operators.digests import changed_rows, differing_ranges
from rowtide.operators.extract import batch_between, max_cursor
from rowtide.plans.replication import Replicator, StepResult
from rowtide.sources.storage import materialize


def late_batch(replicator: Replicator, cursor: Cursor) -> DataFrame:
    """Source rows at or before ``cursor`` that the target lacks or holds otherwise."""
    spec = replicator.spec
    behind = replicator.source.where(at_or_before(replicator.source, cursor, spec.watermark, spec.key, spec.day_column))
    behind, target = behind.select(*spec.columns), replicator.target.read()
    # Rows after the cursor are loaded anyway. Rows deleted at the source do make their range look
    # different; such a range is compared row by row for nothing, and sweeping them avoids that.
    known = target.where(at_or_before(target, cursor, spec.watermark, spec.key))
    ranges = materialize(differing_ranges(behind, known, spec.key, spec.columns))
    return changed_rows(behind, target, spec.key, ranges, ranges.count())


def sync_late_rows(replicator: Replicator) -> DataFrame:
    """Load late and new rows as one gated run; the staged rows with ``late`` telling them apart."""
    spec = replicator.spec
    lower = replicator.cursors.load(spec.cursor_name)
    upper = max_cursor(replicator.source, spec.watermark, spec.key)
    if upper.watermark is None:
        upper = lower
    new = batch_between(replicator.source, lower, upper, spec.watermark, spec.key, spec.day_column).select(*spec.columns)
    staged = replicator.stage(late_batch(replicator, lower).unionByName(new), publish=False)
    merged = replicator.merge_staged(staged)
    # Late rows never move the cursor back.
    behind = at_or_before(staged, lower, spec.watermark, spec.key)
    ahead = merged.row_count > 0 and not staged.where(~behind).isEmpty()
    replicator.settle(StepResult(upper if ahead else lower, merged.row_count, merged.version))
    return staged.withColumn("late", behind)
