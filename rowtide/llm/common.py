"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of the corpus statistics: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
REMEMBERED_WORDS = 200_000


class WordNumbers(dict):
    """The number that ``make`` gives a word, worked out once for words that recur.

    Python workers outlive their tasks and go on to serve other steps, so each task makes its own and
    leaves no words behind in the worker.
    """

    def __init__(self, make: Callable[[str], int]):
        self.make = make

    def __missing__(self, word: str) -> int:
        number = self[word] = self.make(word)
        return number

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken])


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``max_bytes`` in each (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def replace_columns(batch: pa.RecordBatch, drop: set[str], new: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` without the dropped columns and with the new ones behind the others."""
    kept = [(n, batch.column(i)) for i, n in enumerate(batch.schema.names) if n not in drop]
    return pa.RecordBatch.from_arrays(
        [c for _, c in kept] + list(new.values()), names=[n for n, _ in kept] + list(new)
    )
