"""Streaming deduplication."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds its state.
    Each Arrow batch is therefore deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
