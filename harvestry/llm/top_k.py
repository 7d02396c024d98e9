"""Exact top-k search with coarse-to-fine pruning based on segment statistics.

Split two vectors into segments of w components. Within a segment their squared distance is at least
w * ((mean - mean')^2 + (std - std')^2), and narrower segments give a tighter bound. Since
2 q.x = |q|^2 + |x|^2 - |q - x|^2, a lower bound on the distance gives an upper bound on the inner
product. A candidate is scored exactly only if no bound shows it is worse than the current k-th best.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from harvestry.llm.arrays import list_sizes, positions_in_lists, find_runs
from harvestry.llm.tables import hash_partition_id, explode_partition_ids
from harvestry.llm.vectors import to_padded_matrix, deduplicate_vectors, is_finite

_MAX_MATRIX_CELLS = 1 << 21
# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_LONG_MAX = 2**63 - 1


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    metric: str = "inner_product",
    exclude_self: bool = False,
    segment_widths: Sequence[int] = (16, 4, 2),
    query_block: int = 4096,
    candidate_block: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates for each query, or all of them if there are fewer.

    ``metric`` ranks by highest ``inner_product`` or lowest ``squared_distance``. Each pair of query
    and candidate blocks is processed in its own task, so neither input has to fit in memory.
    ``exclude_self`` skips the candidate with the same id as the query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id.
    Integer vectors get exact long scores, clamped to the long range; other vectors get doubles.
    Vectors that are null or have a null or non-finite component are skipped, and shorter vectors
    are zero-padded. Rows with a null id are dropped, and the maximum vector is kept for duplicate
    ids. Other columns are ignored, and the result is empty if either input is empty.
    """
    if metric not in ("inner_product", "squared_distance"):
        raise ValueError(f"unknown metric {metric}")
    if min(k, query_block, candidate_block, *segment_widths) < 1:
        raise ValueError("k, the block sizes and the segment widths must be positive")
    inputs = [
        deduplicate_vectors(df, id_col, vector_col) for df in (queries, candidates)
    ]
    element_types = (df.schema["vector"].dataType.elementType for df in inputs)
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    n_query_blocks = max(1, math.ceil(inputs[0].count() / query_block))
    cores_per_block = (
        queries.sparkSession.sparkContext.defaultParallelism // n_query_blocks
    )
    n_candidate_blocks = max(
        1, cores_per_block, math.ceil(inputs[1].count() / candidate_block)
    )
    block_counts = {
        "query_block": n_query_blocks,
        "candidate_block": n_candidate_blocks,
    }

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        replicated = df.filter(is_finite("vector")).select(
            "vec_id",
            F.col("vector").cast(f"array<{score_type}>").alias("vector"),
            hash_partition_id(block_counts[block_col], "vec_id").alias(block_col),
            explode_partition_ids(block_counts[other_block_col]).alias(other_block_col),
        )
        return replicated.groupBy(*block_counts)

    search = SegmentSearch(k, metric, exclude_self, tuple(segment_widths))
    tiles = group_by_tile(inputs[0], *block_counts).cogroup(
        group_by_tile(inputs[1], *reversed(block_counts))
    )
    schema = f"query_id long, vec_id long, score {score_type}"
    tile_top_k = tiles.applyInArrow(
        lambda left, right: search.best(left, right), schema
    )
    score_order = F.desc("score") if metric == "inner_product" else F.asc("score")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Compute the mean and standard deviation of each segment.

    Values are scaled so the distance between two rows is a lower bound on the vectors' distance.
    """
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % width))
    )
    segments = padded.reshape(len(vectors), padded.shape[1] // width, width)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(width)


@dataclass(frozen=True)
class SegmentSearch:
    """Top-k search within one tile. A gain is a score signed so that higher is always better."""

    k: int
    metric: str
    exclude_self: bool
    segment_widths: tuple[int, ...]

    def best(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the top-k candidates for each query in the tile."""
        width = max(
            list_sizes(table["vector"]).max(initial=1)
            for table in (queries, candidates)
        )
        query_vecs, candidate_vecs = (
            to_padded_matrix(table["vector"], width) for table in (queries, candidates)
        )
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        query_stats_by_width = [
            segment_statistics(query_vecs, size) for size in self.segment_widths
        ]

        query_idx, top_ids, top_gains = (
            np.zeros(0, int),
            np.zeros(0, np.int64),
            np.zeros(0, query_vecs.dtype),
        )
        thresholds = np.full(len(query_vecs), -np.inf)
        start = 0
        while start < len(candidate_vecs):
            # Chunks double in size, so thresholds tighten before most candidates are evaluated.
            stop = start + max(
                1,
                min(
                    max(start, self.k + 1), _MAX_MATRIX_CELLS // max(len(query_vecs), 1)
                ),
            )
            mask = self.survivors(
                query_stats_by_width, candidate_vecs[start:stop], thresholds
            )
            if self.exclude_self:
                mask &= query_ids[:, None] != candidate_ids[start:stop]
            rows, columns = np.nonzero(mask)
            gains = self._gains(query_vecs, candidate_vecs[start:stop], rows, columns)
            meets_threshold = ~(gains < thresholds[rows])
            query_idx = np.concatenate([query_idx, rows[meets_threshold]])
            top_ids = np.concatenate(
                [top_ids, candidate_ids[start + columns[meets_threshold]]]
            )
            top_gains = np.concatenate([top_gains, gains[meets_threshold]])

            order = np.lexsort((top_ids, -top_gains, query_idx))
            rank = positions_in_lists(find_runs(query_idx[order])[1]) + 1
            thresholds[query_idx[order[rank == self.k]]] = top_gains[
                order[rank == self.k]
            ]
            query_idx, top_ids, top_gains = (
                column[order[rank <= self.k]]
                for column in (query_idx, top_ids, top_gains)
            )
            start = stop
        scores = top_gains if self.metric == "inner_product" else 0 - top_gains
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": top_ids, "score": scores}
        )

    def survivors(
        self,
        query_stats_by_width: list[np.ndarray],
        candidate_vecs: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return a query-by-candidate mask of the pairs not pruned at any segment width."""
        mask = np.ones((len(candidate_vecs), len(thresholds)), bool)
        for size, query_stats in zip(self.segment_widths, query_stats_by_width):
            active_idx = np.flatnonzero(mask.any(axis=1))
            candidate_stats = segment_statistics(candidate_vecs[active_idx], size)
            squared_norms = (candidate_stats**2).sum(axis=1)[:, None] + (
                query_stats**2
            ).sum(axis=1)
            min_distance = (
                squared_norms * (1 - _ROUNDING_TOLERANCE)
                - 2 * candidate_stats @ query_stats.T
            )
            max_gain = (
                (squared_norms - min_distance) / 2
                if self.metric == "inner_product"
                else -min_distance
            )
            mask[active_idx] &= ~(np.maximum(max_gain, -float(_LONG_MAX)) < thresholds)
        return mask.T

    def _gains(
        self,
        query_vecs: np.ndarray,
        candidate_vecs: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        gains = np.zeros(len(rows), query_vecs.dtype)
        may_overflow = (
            _may_overflow(query_vecs)[rows] | _may_overflow(candidate_vecs)[columns]
        )
        chunk_size = max(1, _MAX_MATRIX_CELLS // query_vecs.shape[1])
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            left = query_vecs[rows[chunk]]
            right = candidate_vecs[columns[chunk]]
            overflow_mask = may_overflow[chunk]
            gains[chunk] = self._gain(left, right)
            if overflow_mask.any():
                exact_gains = self._gain(
                    left[overflow_mask].astype(object),
                    right[overflow_mask].astype(object),
                )
                gains[chunk][overflow_mask] = np.clip(
                    exact_gains, -_LONG_MAX, _LONG_MAX
                )
        return gains

    def _gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.metric == "squared_distance":
            left, right = left - right, right - left
        return np.einsum("ij,ij->i", left, right)


def _may_overflow(vectors: np.ndarray) -> np.ndarray:
    """Flag integer vectors whose norm is large enough that a score could overflow int64."""
    if vectors.dtype.kind != "i":
        return np.zeros(len(vectors), bool)
    return (vectors.astype(np.float64) ** 2).sum(axis=1) >= 2.0**60
