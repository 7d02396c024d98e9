"""An exact Jaccard similarity join on word shingles, prefix-filtered under several token orders.

When all sets are sorted in one global order, similar sets share a token in their prefixes. This
holds for any order, so a pair is verified only if it passes the prefix filter under each of several
orders. All orders put rare shingles first and differ in how they permute those of similar frequency.

Each document is represented by its distinct shingles of ``shingle_words`` words, ASCII-lowercased
and identified by 64-bit fingerprints. A shorter text yields one shingle. Null or blank texts have
no shingles and no matches; long texts are not truncated. The threshold is inclusive. Rows with a
null id are dropped, and the greatest text is kept for duplicate ids. Other columns are ignored,
and empty input gives an empty result.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from harvestry.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_sizes,
    parent_indices,
    positions_in_lists,
    find_runs,
)
from harvestry.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from harvestry.llm.counting import (
    TextBlocks,
    BucketRequests,
    merge_replies,
    build_bucket_requests,
)
from harvestry.llm.tables import (
    hash_partition_id,
    explode_partition_ids,
    select_texts_by_id,
    replicate_to_tiles,
    materialize,
)
from harvestry.llm.words import combine_hashes, hash_ngrams, split_words

# A set with more shingles than this counts as multiple sets towards the slice size.
_TYPICAL_SET_SIZE = 1000
_MATRIX_CELLS = 1 << 22

_SETS_SCHEMA = """doc_id long, n_shingles long, set_id struct<first: long, second: long>,
    shingles array<long>, rarity array<tinyint>, prefix array<long>, n_short long"""
_PAIRS_SCHEMA = "doc_id long, other_id long, intersection long, similarity double"


class JaccardJoin:
    """A self-join of documents whose shingle sets have a similarity of at least ``threshold``.

    Documents with identical sets form an equivalence class, and only its smallest id is compared.
    Classes that share a prefix token are grouped into a neighbourhood, keyed by the first document
    with that token in its short prefix, so a set is shuffled once per neighbourhood rather than
    once per token or pair. Neighbourhoods with more than ``slice_size`` sets are split into slices,
    and a task holds at most two slices.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        threshold: float = 0.75,
        shingle_words: int = 5,
        orders: int = 3,
        slice_size: int = 400,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 0 < threshold <= 1 or min(shingle_words, orders, slice_size) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes be positive"
            )
        self._filter = PrefixFilter(
            Fraction(threshold).limit_denominator(10**6), orders
        )
        self._slice_size = slice_size
        texts = select_texts_by_id(docs, id_col, text_col)
        self._sets = materialize(
            _build_shared_shingle_sets(texts, shingle_words, self._filter),
            "shingle-sets",
        )
        classes = self._sets.where(F.col("set_id").isNotNull()).groupBy("set_id")
        self._classes = materialize(
            classes.agg(F.min("doc_id").alias("class_id")), "set-classes"
        )
        members = materialize(self._neighbourhoods(), "neighbourhoods")
        slice_counts = members.groupBy("hood").agg(
            self._slices(F.sum("room")).alias("slices")
        )
        self._crowds = materialize(slice_counts.where("slices > 1"), "crowds")
        self._members = members.join(self._crowds, "hood", "left").fillna(1, "slices")

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for each document."""
        sets = self._sets.select("doc_id", "n_shingles", "set_id")
        singletons = sets.where(F.col("set_id").isNull()).withColumn(
            "class_id", F.col("doc_id")
        )
        return singletons.unionByName(sets.join(self._classes, "set_id")).drop("set_id")

    def pairs(self) -> DataFrame:
        """Return matching class pairs: ``doc_id < other_id``, ``intersection``, ``similarity``."""
        tiles = self._with_sets(replicate_to_tiles(self._members, "doc_id"))
        prefix_filter = self._filter
        return tiles.applyInArrow(
            lambda sets: prefix_filter.links(sets), _PAIRS_SCHEMA
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

        ``component_id`` is the smallest id in the connected component. To avoid comparing all pairs
        in an oversized neighbourhood, it is sliced in two ways and compared within each slice. Only
        members still outside its largest component are then compared with all other members.
        """
        sliced = self._members.withColumn(
            "low", explode_partition_ids(F.least("slices", F.lit(2)))
        )
        sliced = sliced.withColumn(
            "high", hash_partition_id(F.col("slices"), "doc_id", "low")
        )
        components = connected_components(self._spanning_links(sliced))
        if (tiles := self._stray_tiles(components)) is not None:
            components = connected_components(
                self._spanning_links(tiles).union(components)
            )
        labels = components.withColumnRenamed("node", "class_id")
        labelled = self.membership().join(labels, "class_id", "left")
        component_id = F.coalesce("component_id", "class_id").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component_id, "class_id")

    def _neighbourhoods(self) -> DataFrame:
        representatives = self._classes.select(F.col("class_id").alias("doc_id"))
        postings = self._sets.join(representatives, "doc_id", "left_semi").select(
            "doc_id",
            F.ceil(F.col("n_shingles") / _TYPICAL_SET_SIZE).alias("room"),
            "n_short",
            F.posexplode("prefix").alias("place", "token"),
        )
        min_id = F.min(F.when(F.col("place") < F.col("n_short"), F.col("doc_id")))
        tokens = postings.groupBy("token").agg(
            min_id.alias("hood"), F.count("*").alias("holders")
        )
        tokens = materialize(
            tokens.where("holders > 1 AND hood IS NOT NULL"), "prefix-tokens"
        )
        return (
            postings.join(tokens, "token").select("hood", "doc_id", "room").distinct()
        )

    def _stray_tiles(self, components: DataFrame) -> DataFrame | None:
        """Build tiles that compare each oversized neighbourhood with its outliers.

        Outliers are the members outside its largest component. Returns None if there are none.
        """
        if self._crowds.isEmpty():
            return None
        oversized = self._members.where("slices > 1")
        oversized = oversized.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        oversized = materialize(
            oversized.withColumn("part", F.coalesce("component_id", "doc_id")), "parts"
        )
        component_sizes = oversized.groupBy("hood", "part").agg(
            F.sum("room").alias("room")
        )
        largest_components = component_sizes.groupBy("hood").agg(
            F.max(F.struct("room", "part"))["part"].alias("main"),
            self._slices(F.sum("room") - F.max("room")).alias("stray_slices"),
        )
        largest_components = materialize(
            largest_components.where("stray_slices > 0"), "main-parts"
        )
        if largest_components.isEmpty():
            return None
        oversized = oversized.join(largest_components, "hood")
        outliers = oversized.where("part != main").withColumns(
            {
                "low": hash_partition_id(F.col("stray_slices"), "doc_id"),
                "high": explode_partition_ids(F.col("slices")),
            }
        )
        all_members = oversized.withColumns(
            {
                "low": explode_partition_ids(F.col("stray_slices")),
                "high": hash_partition_id(F.col("slices"), "doc_id"),
            }
        )
        return outliers.union(all_members).distinct()

    def _slices(self, weight: Column) -> Column:
        return F.ceil(weight / self._slice_size).cast("int")

    def _with_sets(self, tiles: DataFrame) -> GroupedData:
        sets = self._sets.where(F.col("set_id").isNotNull())
        sets = sets.select("doc_id", "n_shingles", "shingles", "rarity")
        tile_cols = ["hood", "low", "high"]
        return (
            tiles.select(*tile_cols, "doc_id").join(sets, "doc_id").groupBy(*tile_cols)
        )

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        prefix_filter = self._filter

        def build_spanning_forest(sets: pa.Table) -> pa.Table:
            matches = prefix_filter.links(sets)
            return contract_edges(
                matches["doc_id"].to_numpy(), matches["other_id"].to_numpy()
            )

        return self._with_sets(tiles).applyInArrow(build_spanning_forest, EDGE_SCHEMA)


@dataclass(frozen=True)
class PrefixFilter:
    """Candidate pair generation and verification for a few hundred sets.

    A set is represented by its size and the shingles it shares with any other document. Its unique
    shingles sort first in every order, so they only take up prefix positions.
    """

    threshold: Fraction
    orders: int

    def long_prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to contain a token of any similar set."""
        return sizes + 1 - _ceil_fraction(sizes, self.threshold)

    def short_prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to overlap any similar set at least as large."""
        return (
            sizes + 1 - _ceil_fraction(sizes, 2 * self.threshold / (1 + self.threshold))
        )

    def candidates(self, sets: pa.Table) -> np.ndarray:
        """Return a mask of the pairs that pass the prefix filter under every order.

        ``sets`` must be sorted by ascending size.
        """
        sizes = sets["n_shingles"].to_numpy()
        n_shared = list_sizes(sets["shingles"])
        shingles = flatten_lists(sets["shingles"])
        rarity = flatten_lists(sets["rarity"])
        row_idx = parent_indices(n_shared)
        positions = (sizes - n_shared)[row_idx] + positions_in_lists(n_shared)
        in_short = positions < self.short_prefix(sizes)[row_idx]
        in_long = positions < self.long_prefix(sizes)[row_idx]
        is_candidate = np.triu(
            sizes[:, None] >= _ceil_fraction(sizes, self.threshold), 1
        )
        for order in range(self.orders):
            prefixes = shingles[_argsort_shingles(order, row_idx, shingles, rarity)][
                in_long
            ]
            is_candidate &= (
                _count_overlaps(
                    len(sizes), row_idx[in_long], prefixes, in_short[in_long]
                )
                > 0
            )
        return is_candidate

    def links(self, sets: pa.Table) -> pa.Table:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        sets = sets.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
        ids = sets["doc_id"].to_numpy()
        sizes = sets["n_shingles"].to_numpy()
        is_candidate = self.candidates(sets)
        row_idx = parent_indices(list_sizes(sets["shingles"]))
        has_candidate = (is_candidate.any(0) | is_candidate.any(1))[row_idx]
        left, right = np.nonzero(is_candidate)
        intersection = _count_overlaps(
            len(ids),
            row_idx[has_candidate],
            flatten_lists(sets["shingles"])[has_candidate],
        )[left, right]
        union = sizes[left] + sizes[right] - intersection
        columns = {
            "doc_id": np.minimum(ids[left], ids[right]),
            "other_id": np.maximum(ids[left], ids[right]),
            "intersection": intersection,
            "similarity": intersection / union,
        }
        return pa.table(columns).filter(
            pa.array(intersection >= _ceil_fraction(union, self.threshold))
        )


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Compute ``ceil(sizes * fraction)`` using only integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def _argsort_shingles(
    order: int, row_idx: np.ndarray, shingles: np.ndarray, rarity: np.ndarray
):
    return np.lexsort(
        (combine_hashes(shingles.view(np.uint64), order), rarity, row_idx)
    )


def _count_overlaps(
    n_sets: int,
    row_idx: np.ndarray,
    tokens: np.ndarray,
    left_mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Count the tokens shared by each pair of sets, restricting the left set to ``left_mask``."""
    col_idx, distinct_tokens = pd.factorize(tokens)
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = max(1, min(_MATRIX_CELLS // n_sets, len(distinct_tokens)))
    for offset in range(0, len(distinct_tokens), chunk_size):
        in_chunk = (col_idx >= offset) & (col_idx < offset + chunk_size)
        left, right = np.zeros((2, n_sets, chunk_size), np.float32)
        left[row_idx[in_chunk & left_mask], col_idx[in_chunk & left_mask] - offset] = 1
        right[row_idx[in_chunk], col_idx[in_chunk] - offset] = 1
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _build_shared_shingle_sets(
    texts: DataFrame, shingle_words: int, prefix_filter: PrefixFilter
) -> DataFrame:
    """Return each document's set size, plus its shared shingles if any fall within its prefix."""
    blocks = TextBlocks(texts)
    build_requests = partial(
        _build_frequency_requests, shingle_words=shingle_words, n_buckets=blocks.count
    )
    requests = blocks.apply(
        build_requests, "block int, bucket int, keys array<long>, holders array<int>"
    )
    rarities = requests.groupBy("bucket").applyInArrow(
        _compute_rarity_classes, "block int, bucket int, rarity array<tinyint>"
    )
    reduce_sets = partial(
        _reduce_sets, shingle_words=shingle_words, prefix_filter=prefix_filter
    )
    return blocks.apply_with(
        materialize(rarities, "shingle-rarities"), reduce_sets, _SETS_SCHEMA
    )


def _extract_shingles(
    docs: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, row index) pairs as two arrays, sorted by shingle."""
    words = split_words(docs["text"], lower=True)
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    tokens = np.insert(
        words.fingerprints(), np.repeat(np.cumsum(words.counts), padding), 0
    )
    shingles, sizes = hash_ngrams(tokens, words.counts + padding, shingle_words)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    row_idx = parent_indices(sizes)[order]
    distinct_idx, _ = find_runs(shingles, row_idx)
    return shingles[distinct_idx], row_idx[distinct_idx]


def _build_frequency_requests(
    docs: pa.Table, shingle_words: int, n_buckets: int
) -> pa.Table:
    shingles, _ = _extract_shingles(docs, shingle_words)
    starts, doc_counts = find_runs(shingles)
    return build_bucket_requests(docs, n_buckets, shingles[starts], holders=doc_counts)


def _compute_rarity_classes(received: pa.Table) -> pa.Table:
    """Bin shingles by document frequency: 0 if unique, then one class per fourfold increase."""
    requests = BucketRequests(received)
    return requests.reply(
        rarity=np.ceil(np.log2(requests.total("holders")) / 2).astype(np.int8)
    )


def _reduce_sets(
    docs: pa.Table, replies: pa.Table, shingle_words: int, prefix_filter: PrefixFilter
) -> pa.Table:
    shingles, row_idx = _extract_shingles(docs, shingle_words)
    rarity = np.repeat(merge_replies(replies, "rarity"), find_runs(shingles)[1])
    sizes = np.bincount(row_idx, minlength=len(docs))
    n_unique = np.bincount(row_idx[rarity == 0], minlength=len(docs))
    n_long = np.clip(prefix_filter.long_prefix(sizes) - n_unique, 0, sizes - n_unique)

    shared_idx = np.flatnonzero((rarity > 0) & (n_long > 0)[row_idx])
    shared_idx = shared_idx[
        _argsort_shingles(
            0, row_idx[shared_idx], shingles[shared_idx], rarity[shared_idx]
        )
    ]
    shingles = shingles[shared_idx]
    rarity = rarity[shared_idx]
    row_idx = row_idx[shared_idx]
    n_shared = np.bincount(row_idx, minlength=len(docs))

    # A set with unique shingles cannot equal any other, so hash its document id into its set_id.
    ids = docs["doc_id"].to_numpy().view(np.uint64)
    set_hashes = [
        np.where(n_unique > 0, combine_hashes(ids, seed), 0) for seed in (0, 1)
    ]
    for seed, sums in enumerate(set_hashes):
        np.add.at(sums, row_idx, combine_hashes(shingles, seed))
    set_id = pa.StructArray.from_arrays(
        [sums.view(np.int64) for sums in set_hashes],
        ["first", "second"],
        mask=pa.array(n_long == 0),
    )
    shingles = shingles.view(np.int64)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "set_id": set_id,
            "shingles": to_list_array(shingles, n_shared),
            "rarity": to_list_array(rarity, n_shared),
            "prefix": to_list_array(
                shingles[positions_in_lists(n_shared) < n_long[row_idx]], n_long
            ),
            "n_short": prefix_filter.short_prefix(sizes) - n_unique,
        }
    )
