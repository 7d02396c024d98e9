"""Cluster near-duplicate embeddings using multi-index Hamming tables of learned binary codes.

Only the compact codes are indexed. Entries with a candidate match are joined back to their original
vectors and verified by exact cosine similarity. Tasks emit match counts and a spanning forest
instead of pairs. Matches within a large near-duplicate cluster are counted without a search.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.arrays import to_list_array, find_runs
from harvestry.llm.binary_codes import BinaryCodeIndex, learn_index
from harvestry.llm.components import connected_components, contract_edges
from harvestry.llm.cones import ConeIndex
from harvestry.llm.tables import (
    bounded_sample,
    hash_partition_id,
    replicate_to_tiles,
    materialize,
)
from harvestry.llm.vectors import (
    to_padded_matrix,
    deduplicate_vectors,
    is_finite,
    l2_normalize_rows,
)

_TILE_KEY = ["table", "key", "low", "high"]
_ENTRIES_PER_SHARD = 20_000
_VECTOR_BATCH_SIZE = 2048
_CODES_SCHEMA = "node long, copies long, code binary, cone long, keys array<long>"
_MATCHES_SCHEMA = "node long, parent long, n_links long"


def embedding_near_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_size: int = 10_000,
    slice_size: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Match vectors whose double-precision cosine similarity is at least ``threshold``.

    There are no false positives. Codes are trained on at most ``sample_size`` vectors, and each
    vector is indexed in enough tables to reach ``recall`` at the threshold, with higher recall for
    closer pairs. Buckets with more than ``slice_size`` entries are compared slice by slice.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` (whether the two ids are equal). Vectors that are null, empty or zero, or contain a
    null or non-finite value, have no matches. Identical vectors are indexed once and match each
    other. Shorter vectors are zero-padded. Rows with a null id are dropped, and the greatest vector
    is kept for duplicate ids. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and min(sample_size, slice_size) > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and sizes be positive"
        )
    deduped = deduplicate_vectors(embeddings, id_col, vector_col)
    valid = deduped.filter(is_finite("vector") & F.exists("vector", lambda x: x != 0))
    valid = valid.withColumn(
        "digest", F.unhex(F.sha2(F.col("vector").cast("string"), 256))
    )
    digests = materialize(valid.select("vec_id", "digest"), "vector-digests")
    classes = digests.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    classes = materialize(classes, "vector-classes")

    matches = embeddings.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    if n_vectors := classes.count():
        vectors = deduped.withColumnRenamed("vec_id", "node").join(
            classes.drop("digest"), "node"
        )
        vectors = materialize(vectors, "distinct-vectors")
        n_dims = vectors.agg(F.max(F.size("vector"))).first()[0]
        sample = bounded_sample(vectors, "node", sample_size).toArrow()["vector"]
        sample = l2_normalize_rows(to_padded_matrix(sample, n_dims))
        index = learn_index(sample, n_vectors, threshold, recall, seed)
        encode = partial(_encode, index=index, cones=ConeIndex(sample, threshold))
        codes = materialize(vectors.mapInArrow(encode, _CODES_SCHEMA), "binary-codes")
        tiles = _assign_tiles(codes, n_vectors * index.tables, slice_size)
        matches = _search_tiles(tiles, vectors, index, threshold).union(
            _links_within_cones(codes)
        )
        matches = materialize(matches, "vector-links")

    components = connected_components(
        matches.filter("node != parent").select("node", "parent")
    )
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = digests.join(classes, "digest")
    matched_nodes = materialize(
        link_counts.join(components, "node", "left"), "linked-vectors"
    )
    joined = deduped.select("vec_id").join(
        joined.join(matched_nodes, "node", "left"), "vec_id", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    component = F.coalesce("component_id", "node", "vec_id")
    is_kept = (component == F.col("vec_id")).alias("kept")
    return joined.select(
        "vec_id", n_links.alias("n_links"), component.alias("component_id"), is_kept
    )


def _links_within_cones(codes: DataFrame) -> DataFrame:
    members = codes.filter("cone > 0")
    cones = members.groupBy("cone").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("all")
    )
    members = members.join(materialize(cones, "cones"), "cone")
    return members.select("node", "parent", F.col("all") - F.col("copies"))


def _assign_tiles(codes: DataFrame, n_entries: int, slice_size: int) -> DataFrame:
    """Assign all hash table entries to tiles. An oversized bucket's largest cone is its core."""
    bucket_cols = ["table", "key"]
    count = F.col("count")
    entries = codes.select(
        "node", "code", "cone", F.posexplode("keys").alias(*bucket_cols)
    )
    largest_cone = F.max(F.when(F.col("cone") > 0, F.struct("count", "cone")))
    core_size = F.zeroifnull(largest_cone["count"])
    cone_sizes = entries.groupBy(*bucket_cols, "cone").count()
    bucket_stats = cone_sizes.groupBy(*bucket_cols).agg(
        largest_cone["cone"].alias("core"),
        F.ceil(core_size / slice_size).cast("int").alias("core_slices"),
        F.ceil((F.sum(count) - core_size) / slice_size).cast("int").alias("slices"),
        F.sum(count).alias("count"),
    )
    entries = entries.join(
        materialize(bucket_stats.filter(count > slice_size), "crowded"),
        bucket_cols,
        "left",
    )
    entries = entries.fillna({"slices": 1, "core_slices": 0, "core": -1})
    tiles = replicate_to_tiles(
        entries, "node", F.col("cone") == F.col("core"), F.col("core_slices")
    )

    # Most tiles are tiny and are batched into shards; tiles of oversized buckets get a shard each.
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_entries / _ENTRIES_PER_SHARD), 4 * parallelism)
    shard = F.when(F.col("high") > 0, F.xxhash64(*_TILE_KEY)).otherwise(
        hash_partition_id(n_shards, *_TILE_KEY)
    )
    return tiles.select(
        shard.alias("shard"), *_TILE_KEY, "slice", "node", "code", "cone"
    )


def _search_tiles(
    tiles: DataFrame, vectors: DataFrame, index: BinaryCodeIndex, threshold: float
) -> DataFrame:
    candidates = tiles.groupBy("shard").applyInArrow(
        lambda entries: _filter_entries_with_candidates(entries, index), tiles.schema
    )
    candidates = candidates.join(vectors, "node").groupBy("shard")
    return candidates.applyInArrow(
        lambda entries: _rerank(entries, index, threshold), _MATCHES_SCHEMA
    )


def _encode(
    batches: Iterable[pa.RecordBatch], index: BinaryCodeIndex, cones: ConeIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch.slice(offset, _VECTOR_BATCH_SIZE)
            unit_vectors = l2_normalize_rows(
                to_padded_matrix(chunk["vector"], len(index.centre))
            )
            bits = index.bits(unit_vectors)
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "copies": chunk["copies"],
                    "code": pa.array(
                        map(bytes, np.packbits(bits, axis=1)), pa.binary()
                    ),
                    "cone": cones.of(unit_vectors),
                    "keys": to_list_array(
                        index.keys(bits).ravel(), np.full(len(chunk), index.tables)
                    ),
                }
            )


def _find_candidate_pairs(
    entries: pa.Table, index: BinaryCodeIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a mask of pairs within the Hamming radius, per tile.

    Pairs already covered by a cone, another tile or an earlier table are excluded.
    """
    tile_keys = [entries[name].to_numpy() for name in _TILE_KEY]
    table, _, low, high = tile_keys
    slice_ids = entries["slice"].to_numpy()
    cone_ids = entries["cone"].to_numpy()
    codes = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8).reshape(
        len(entries), -1
    )
    n_bits = index.projection.shape[1]
    order = np.lexsort(tile_keys)
    for start, size in zip(*find_runs(*(column[order] for column in tile_keys))):
        rows = order[start : start + size]
        bits = np.unpackbits(codes[rows], axis=1, count=n_bits)
        signs = bits.astype(np.float32) * 2 - 1
        is_candidate = np.triu(signs @ signs.T >= n_bits - 2 * index.radius, 1)
        if is_candidate.any():
            is_candidate &= (cone_ids[rows, None] != cone_ids[rows]) | (
                cone_ids[rows] == 0
            )
            if low[rows[0]] != high[rows[0]]:
                is_candidate &= slice_ids[rows, None] != slice_ids[rows]
            for earlier_keys in index.keys(bits).T[: table[rows[0]]]:
                is_candidate &= earlier_keys[:, None] != earlier_keys
            yield rows, is_candidate


def _filter_entries_with_candidates(
    entries: pa.Table, index: BinaryCodeIndex
) -> pa.Table:
    has_candidate = np.zeros(len(entries), bool)
    for rows, is_candidate in _find_candidate_pairs(entries, index):
        has_candidate[rows] = is_candidate.any(axis=0) | is_candidate.any(axis=1)
    return entries.filter(pa.array(has_candidate))


def _rerank(entries: pa.Table, index: BinaryCodeIndex, threshold: float) -> pa.Table:
    """Verify a shard's candidate pairs by exact cosine similarity.

    Returns per-node match counts (rows where ``parent == node``) and spanning forest edges.
    """
    nodes = entries["node"].to_numpy()
    copies = entries["copies"].to_numpy()
    vectors = entries["vector"].combine_chunks()
    n_links = np.zeros(len(entries), np.int64)
    forests = []
    for rows, is_candidate in _find_candidate_pairs(entries, index):
        unit_vectors = l2_normalize_rows(
            to_padded_matrix(vectors.take(rows), len(index.centre))
        )
        is_match = is_candidate & (unit_vectors @ unit_vectors.T >= threshold)
        n_links[rows] = (is_match | is_match.T) @ copies[rows]
        forests.append(contract_edges(*nodes[rows][np.array(np.nonzero(is_match))]))
    counts = pa.table({"node": nodes, "parent": nodes, "n_links": n_links})
    results = [counts.filter(pa.array(n_links > 0)), *forests]
    return pa.concat_tables(results, promote_options="default").combine_chunks()
