"""Work on many small groups of rows without a call of Spark's for each."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each key from batches sorted by the keys; keys are whole numbers, not null."""
    held: list[pa.RecordBatch] = []

    def key(batch: pa.RecordBatch, row: int) -> list:
        return [batch.column(k)[row] for k in keys]

    def whole() -> pa.RecordBatch:
        return held[0] if len(held) == 1 else pa.concat_batches(held)

    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for k in keys:
            values = batch.column(k).to_numpy()
            changes |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        if held and key(held[-1], 0) != key(batch, 0):
            yield whole()
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield whole()
                held = []
    if held:
        yield whole()


def map_groups(df: DataFrame, keys: list[str], work: Callable[[pa.RecordBatch], dict],
               schema: str) -> DataFrame:
    """Give ``work`` the rows of each key, all in one record batch, and collect the columns that
    it returns. A task holds one group and the batch behind it at a time."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        rows = 0
        for group in _groups(batches, keys):
            result = work(group)
            if len(result[names[0]]):
                done.append(result)
                rows += len(result[names[0]])
            if rows > 10_000:
                yield pa.RecordBatch.from_pydict(
                    {n: np.concatenate([d[n] for d in done]) for n in names})
                done, rows = [], 0
        if done:
            yield pa.RecordBatch.from_pydict(
                {n: np.concatenate([d[n] for d in done]) for n in names})

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
