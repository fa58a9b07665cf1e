"""Process whole groups of rows inside tasks, many small groups per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_groups(df: DataFrame, key: str, func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Apply ``func`` to an Arrow table per value of the non-null long column ``key``.

    Rows are shuffled by ``key`` and sorted within their partition, so a task
    streams through its groups and holds one batch and one group at a time.
    ``func`` yields the record batches of a group; they are sent on together.
    A group has to fit in a task's memory: callers bound its size.
    """
    def run(batches):
        pending = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if pending is not None:
                table = pa.concat_tables([pending, table])
            # The last group may go on in the next batch.
            keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            pending = table.slice(cut)
            yield from _joined(table.slice(0, cut), keys[:cut])
        if pending is not None:
            yield from _joined(pending, pending.column(key).to_numpy())

    def _joined(table, keys):
        if not len(keys):
            return
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        out = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            out += func(table.slice(start, end - start))
        if out:
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
