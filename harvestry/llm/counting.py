"""Look up the corpus-wide frequency of each document's n-grams.

Joining one row per n-gram to its count would shuffle many times the corpus size and skew on
frequent n-grams. Instead, each block of documents sends each distinct n-gram once, with its local
count, to the bucket that owns it. The bucket sums the counts and replies in request order, so
replies need no keys. A frequent n-gram costs its bucket only one entry per block.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.arrays import to_list_array, flatten_lists, list_sizes, find_runs
from harvestry.llm.tables import hash_partition_id, materialize_bucketed
from harvestry.llm.words import BATCH_BYTES


def batch_count(texts: DataFrame, batch_bytes: int = BATCH_BYTES) -> int:
    """Return the number of batches needed to keep each batch small and all cores busy."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_bytes / batch_bytes), 3 * parallelism)


class TextBlocks:
    """Texts with unique ids, hash-partitioned into ``count`` blocks, stable across passes."""

    def __init__(self, texts: DataFrame, block_bytes: int = BATCH_BYTES):
        self.count = batch_count(texts, block_bytes)
        self._texts = self.assign(texts)
        self._blocks = self._texts.groupBy("block")

    def store(self) -> None:
        """Materialize the texts bucketed by block so that later passes avoid a shuffle."""
        self._blocks = materialize_bucketed(self._texts, "block", self.count).groupBy(
            "block"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column by hashing each row's ``doc_id``."""
        return df.withColumn("block", hash_partition_id(self.count, "doc_id"))

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the documents of each block."""
        return self._blocks.applyInArrow(lambda docs: func(docs), schema)

    def apply_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``replies`` by block and apply ``func`` to each group."""
        cogrouped = self._blocks.cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, block_replies: func(docs, block_replies), schema
        )


def build_bucket_requests(
    docs: pa.Table, n_buckets: int, keys: np.ndarray, **counts: np.ndarray
) -> pa.Table:
    """Group a block's distinct, ascending keys and their local counts into one row per bucket."""
    bucket = ((keys >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)
    starts, sizes = find_runs(bucket)
    return pa.table(
        {
            "block": docs["block"].take(np.zeros(len(starts), int)),
            "bucket": bucket[starts],
            "keys": to_list_array(keys.view(np.int64), sizes),
            **{
                name: to_list_array(count.astype(np.int32), sizes)
                for name, count in counts.items()
            },
        }
    )


class BucketRequests:
    """The requests received by one bucket, and their distinct ``keys``."""

    def __init__(self, requests: pa.Table):
        self._received = requests
        self._asked, self.keys = pd.factorize(flatten_lists(requests["keys"]))

    def total(self, column: str) -> np.ndarray:
        """Sum the counts in ``column`` per key across all blocks."""
        return np.bincount(self._asked, flatten_lists(self._received[column])).astype(
            np.int64
        )

    def reply(self, **columns: np.ndarray) -> pa.Table:
        """Return one row per request with the values for its keys, in request order."""
        replies = self._received.select(["block", "bucket"])
        sizes = list_sizes(self._received["keys"])
        for name, values in columns.items():
            replies = replies.append_column(
                name, to_list_array(values[self._asked], sizes)
            )
        return replies


def merge_replies(replies: pa.Table, column: str) -> np.ndarray:
    """Concatenate ``column`` across a block's replies, in ascending key order."""
    return flatten_lists(replies.sort_by("bucket")[column])
