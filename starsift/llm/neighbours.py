"""Approximate nearest neighbour search by cosine similarity, using an IVF index with early pruning.

Each vector is assigned to the inverted list of its nearest centroid, rotated and stored in column
blocks (see :mod:`starsift.llm.dimension_scan`). A search runs in two passes: the first scans a
query's nearest lists to get a search radius, and the second uses that radius to prune the
remaining probed lists.

Small neighbouring lists are grouped into a ``bundle``; a large list gets its own bundle. Within a
bundle, indexed rows are hash-partitioned by ``part`` and queries by ``lot``. A task processes one
tile (one index partition and one query partition) at a time, so a query is shuffled once per index
partition, regardless of how many of that partition's lists it probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from starsift.llm.arrays import (
    to_list_array,
    slices_by_size,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from starsift.llm.dimension_scan import (
    Shard,
    top_k_per_query,
    column_block_offsets,
    column_blocks,
    rowwise_cosine,
    pruning_thresholds,
    nearest_in_shards,
    l2_normalize,
)
from starsift.llm.tables import materialize_stage
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release
from starsift.plans.sizing import literal_table
from starsift.plans.tasks import (
    matrix_to_list_array,
    list_array_to_matrix,
    register_pickle_by_value,
)

_FOUND = "query_id bigint, vec_id bigint, score double"
_SHARDS = (
    "bundle bigint, part bigint, list bigint, ids binary, vectors binary, blocks binary"
)
# Maximum number of vector elements in the centroid training sample and in one stored shard.
_SAMPLE_VALUES = 1 << 23
_SHARD_VALUES = 1 << 16
# Approximate element limit per index or query partition. Small indexes still get several partitions.
_TILE_VALUES = 1 << 21
_LEAST_PARTS = 32
_SCORES_AT_ONCE = 1 << 21
_SAMPLE_ROWS_PER_LIST = 16
_FIT_ROUNDS = 8
_FIRST_WAVE_SHARE = 1 / 8


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index: shards, each list's ``bundle`` and ``parts`` count, centroids and rotation."""

    shards: DataFrame
    lists: DataFrame
    bundle_of: np.ndarray
    space: Broadcast
    block_width: int


def build_index(
    vectors: DataFrame, sample_rows: int = 65536, block_width: int = 16, seed: int = 1
) -> IvfIndex:
    """Build an IVF index from the valid ``vec_id`` and ``embedding`` rows.

    Centroids are fitted on at most ``sample_rows`` rows, sampled by id hash. A row is dropped if
    its id is null, or if its vector is null, is all zeros, contains a null or non-finite value, or
    differs from the most common length. Duplicate ids keep the lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    valid_df = materialize_stage(_valid_vectors(vectors))
    length_counts = valid_df.groupBy(size("vector").alias("length")).count()
    dimensions, row_count = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    rows = valid_df.filter(size("vector") == dimensions)

    rng = np.random.default_rng(seed)
    _, sample = _sample_vectors(
        rows, dimensions, min(sample_rows, _SAMPLE_VALUES // dimensions), seed
    )
    num_lists = max(1, min(math.isqrt(row_count), len(sample) // _SAMPLE_ROWS_PER_LIST))
    centroids = (
        _fit_centroids(l2_normalize(sample), num_lists, rng)
        if row_count
        else np.ones((1, 1))
    )
    centroids = _order_by_proximity(centroids, rng)
    rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
    space = spark.sparkContext.broadcast((centroids, rotation))

    assigned_df = materialize_stage(
        rows.withColumn("list", _nearest_lists(space, 1)[0])
    )
    part_rows = max(1, min(_TILE_VALUES // dimensions, row_count // _LEAST_PARTS))
    list_bundles = _bundle_lists(assigned_df, len(centroids), part_rows)
    lists = literal_table(
        spark, list_bundles, "list bigint, bundle bigint, parts bigint"
    )

    partitioned_df = lookup_join(assigned_df, lists, "list").withColumn(
        "part", pmod(xxhash64("id"), "parts")
    )
    serialized_df = partitioned_df.groupBy("bundle", "part").applyInArrow(
        lambda part: _serialize_shards(part, space.value[1], block_width), _SHARDS
    )
    shards = materialize_stage(serialized_df)
    release(valid_df, assigned_df)
    return IvfIndex(
        shards,
        lists,
        np.array([bundle for _, bundle, _ in list_bundles]),
        space,
        block_width,
    )


def search(
    index: IvfIndex,
    queries: DataFrame,
    k: int = 5,
    probes: int | None = None,
    significance: float = 0.001,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, excluding self-matches.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact
    cosine similarity of the original vectors, and ties are broken by the smaller id. Queries are
    validated like indexed rows, and other columns are ignored. The result is empty if there are no
    queries or candidates. A query returns fewer than ``k`` rows only if no more candidates exist.

    ``significance`` is the probability that a single pruning test discards a true neighbour. If
    ``probes`` is not given, :func:`tune_probes` estimates how many lists to scan.
    """
    num_lists, dimensions = index.space.value[0].shape
    valid_queries = materialize_stage(
        _valid_vectors(queries).filter(size("vector") == dimensions)
    )
    probes = probes or tune_probes(index, valid_queries.toDF("vec_id", "embedding"), k)
    routed_queries = materialize_stage(
        valid_queries.withColumn("lists", _nearest_lists(index.space, probes))
    )
    thresholds = pruning_thresholds(dimensions, index.block_width, significance)

    nearest_lists = F.slice("lists", 1, math.ceil(probes * _FIRST_WAVE_SHARE))
    first_pass_queries = routed_queries.withColumns(
        {"lists": nearest_lists, "radius": lit(math.inf)}
    )
    first_pass_results = materialize_stage(
        _top_k_neighbours(_scan_lists(index, first_pass_queries, thresholds, k), k)
    )

    # A query with fewer than k candidates so far has no radius, so it scans all remaining lists.
    radii = first_pass_results.filter(col("rank") == k).selectExpr(
        "query_id AS id", "2 - 2 * score AS radius"
    )
    all_lists = sequence(lit(0).cast("bigint"), lit(num_lists - 1))
    probed_lists = when(isnull("radius"), all_lists).otherwise(col("lists"))
    second_pass_queries = routed_queries.join(
        radii.hint("merge"), "id", "left"
    ).withColumns(
        {
            "lists": array_except(probed_lists, nearest_lists),
            "radius": nvl("radius", lit(math.inf)),
        }
    )
    second_pass_results = _scan_lists(
        index, materialize_stage(second_pass_queries), thresholds, k
    )
    release(valid_queries, routed_queries)
    return _top_k_neighbours(
        first_pass_results.drop("rank").unionByName(second_pass_results), k
    )


def tune_probes(
    index: IvfIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.98,
    sample_rows: int = 256,
) -> int:
    """Return the minimum number of lists to probe per query to reach the target ``recall`` at ``k``.

    Ground truth comes from a brute-force search of the index for at most ``sample_rows`` queries.
    """
    centroids = index.space.value[0]
    block_width = index.block_width
    dimensions = centroids.shape[1]
    valid_queries = _valid_vectors(queries).filter(size("vector") == dimensions)
    ids, sample = _sample_vectors(valid_queries, dimensions, sample_rows, seed=0)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = [*np.zeros((2, 0), np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for shard_row in (row for batch in batches for row in batch.to_struct_array()):
            shard = _deserialize_shard(shard_row, dimensions, block_width)
            nearest = np.argsort(
                -l2_normalize(sample) @ l2_normalize(shard.vectors).T, kind="stable"
            )[:, : k + 1]
            query_idx, rank_idx = np.nonzero(shard.ids[nearest] != ids[:, None])
            row_idx = nearest[query_idx, rank_idx]
            list_ids = np.full(len(query_idx), shard_row["list"].as_py())
            candidates = [
                query_idx,
                shard.ids[row_idx],
                rowwise_cosine(sample[query_idx], shard.vectors[row_idx]),
                list_ids,
            ]
            top_k = [
                np.concatenate(pair) for pair in zip(top_k, candidates, strict=True)
            ]
            top_k_idx = top_k_per_query(*top_k[:3], k)
            top_k = [column[top_k_idx] for column in top_k]
        yield pa.record_batch(top_k, ["query_id", "vec_id", "score", "list"])

    ground_truth = _top_k_neighbours(
        index.shards.mapInArrow(brute_force_search, f"{_FOUND}, list bigint"), k
    ).toArrow()
    if not len(ground_truth):
        return 1
    list_ranks = np.argsort(
        np.argsort(-l2_normalize(sample) @ centroids.T, kind="stable")
    )
    required_probes = (
        list_ranks[ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()]
        + 1
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    return rows.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_vectors(
    rows: DataFrame, dimensions: int, most: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the ids and vectors of up to ``most`` rows with the smallest id hashes."""
    id_hash = xxhash64(lit(seed), "id")
    fraction = 2 * most / max(rows.count(), 1)
    oversampled_df = rows.filter(id_hash / 2.0**64 + 0.5 <= fraction)
    table = oversampled_df.orderBy(id_hash).limit(most).toArrow().sort_by("id")
    return table["id"].to_numpy(), list_array_to_matrix(table["vector"], dimensions)


def _fit_centroids(
    sample: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run a few iterations of spherical k-means. Lists only need to be balanced, not optimal."""
    sample = sample.astype(np.float32)
    centroids = rng.choice(sample, num_centroids, replace=False)
    for _ in range(_FIT_ROUNDS):
        assignments = _nearest_centroids(sample, centroids, 1)[:, 0]
        sums = np.column_stack(
            [np.bincount(assignments, column, num_centroids) for column in sample.T]
        )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = l2_normalize(sums[is_nonzero])
    return centroids


def _order_by_proximity(centroids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Order centroids so that nearby ones are adjacent and a query's probes span few bundles."""
    coarse_centroids = _fit_centroids(centroids, math.isqrt(len(centroids)), rng)
    return centroids[
        np.argsort(
            _nearest_centroids(centroids, coarse_centroids, 1)[:, 0], kind="stable"
        )
    ]


def _bundle_lists(
    assigned_df: DataFrame, num_lists: int, part_rows: int
) -> list[tuple[int, int, int]]:
    """Return ``(list id, bundle id, number of partitions in the bundle)`` for each list."""
    row_counts = dict(assigned_df.groupBy("list").count().collect())
    sizes = [row_counts.get(list_id, 0) for list_id in range(num_lists)]
    return [
        (list_id, bundle, max(1, math.ceil(sum(sizes[list_slice]) / part_rows)))
        for bundle, list_slice in enumerate(slices_by_size(sizes, part_rows))
        for list_id in range(num_lists)[list_slice]
    ]


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``count`` nearest centroids, nearest first."""

    def top_indices(scores: np.ndarray) -> np.ndarray:
        if count == 1:
            return scores.argmax(axis=1, keepdims=True)
        return np.argsort(-scores, kind="stable")[:, :count].copy()

    chunks = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // _SCORES_AT_ONCE
    )
    return np.concatenate([top_indices(chunk @ centroids.T) for chunk in chunks])


def _nearest_lists(space: Broadcast, count: int) -> Column:
    def find_nearest(vectors: pa.Array) -> pa.Array:
        centroids = space.value[0]
        return matrix_to_list_array(
            _nearest_centroids(
                l2_normalize(list_array_to_matrix(vectors, centroids.shape[1])),
                centroids,
                count,
            )
        )

    return arrow_udf(find_nearest, "array<bigint>")("vector")


def _to_shard(rows: pa.Table, rotation: np.ndarray, block_width: int) -> Shard:
    vectors = list_array_to_matrix(rows["vector"], len(rotation))
    return Shard(
        rows["id"].to_numpy(), vectors, column_blocks(vectors, rotation, block_width)
    )


def _serialize_shards(
    part: pa.Table, rotation: np.ndarray, block_width: int
) -> pa.Table:
    """Serialize an index partition into shards, each containing rows from a single list."""
    part = part.sort_by([("list", "ascending"), ("id", "ascending")])
    chunk_ids = np.arange(len(part)) // max(1, _SHARD_VALUES // len(rotation))
    starts = np.flatnonzero(run_start_mask(part["list"].to_numpy(), chunk_ids))
    spans = pairwise([*starts.tolist(), len(part)])
    shards = [
        _to_shard(part[start:stop], rotation, block_width) for start, stop in spans
    ]
    return pa.table(
        {name: part[name].take(starts) for name in ("bundle", "part", "list")}
        | {
            "ids": [shard.ids.tobytes() for shard in shards],
            "vectors": [shard.vectors.tobytes() for shard in shards],
            "blocks": [b"".join(shard.blocks) for shard in shards],
        }
    )


def _deserialize_shard(
    shard_row: pa.StructScalar, dimensions: int, block_width: int
) -> Shard:
    ids = np.frombuffer(shard_row["ids"].as_py(), np.int64)
    vectors = np.frombuffer(shard_row["vectors"].as_py()).reshape(-1, dimensions)
    rotated = np.frombuffer(shard_row["blocks"].as_py(), np.float32)
    spans = pairwise(
        len(ids) * offset for offset in column_block_offsets(dimensions, block_width)
    )
    return Shard(
        ids,
        vectors,
        [rotated[start:stop].reshape(len(ids), -1) for start, stop in spans],
    )


def _lists_by_bundle(bundle_of: np.ndarray) -> Column:
    """Group each query's probed ``lists`` into an array of ``(bundle, lists)`` structs."""

    def group_by_bundle(lists: pa.Array) -> pa.Array:
        query_idx, list_ids = _flatten_probes(lists)
        list_ids = list_ids[np.lexsort((list_ids, query_idx))]
        starts = np.flatnonzero(run_start_mask(query_idx, bundle_of[list_ids]))
        columns = [
            bundle_of[list_ids[starts]],
            to_list_array(list_ids, np.append(starts, len(list_ids))),
        ]
        bundle_probes = pa.StructArray.from_arrays(columns, ["bundle", "lists"])
        return to_list_array(
            bundle_probes,
            lengths_to_offsets(np.bincount(query_idx[starts], minlength=len(lists))),
        )

    return arrow_udf(
        group_by_bundle, "array<struct<bundle: bigint, lists: array<bigint>>>"
    )("lists")


def _flatten_probes(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the query index and list id of each probe."""
    return (
        lengths_to_segment_ids(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def _scan_lists(
    index: IvfIndex, queries: DataFrame, thresholds: list[float], k: int
) -> DataFrame:
    """Scan each query's ``lists`` for the top ``k`` rows per index partition within its ``radius``."""
    space = index.space
    block_width = index.block_width
    dimensions = len(space.value[1])
    probes_df = queries.select(
        "id", "vector", "radius", inline(_lists_by_bundle(index.bundle_of))
    )
    num_query_partitions = ceil(F.count("*") * dimensions / _TILE_VALUES).alias("lots")
    bundles = index.lists.select("bundle", "parts").distinct()
    partition_counts = materialize_stage(
        probes_df.groupBy("bundle").agg(num_query_partitions).join(bundles, "bundle")
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def scan_tile(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
        neighbours = *np.zeros((2, 0), np.int64), np.zeros(0)
        if len(shard_table) and len(query_table):
            # Radii shrink after each shard, so sort the input to keep task retries deterministic.
            shard_table = shard_table.sort_by(
                [("list", "ascending"), ("ids", "ascending")]
            )
            query_table = query_table.sort_by("id")
            query_idx, list_ids = _flatten_probes(query_table["lists"])
            probed_shards = (
                (_deserialize_shard(row, dimensions, block_width), shard_query_idx)
                for row in shard_table.to_struct_array()
                if len(shard_query_idx := query_idx[list_ids == row["list"].as_py()])
            )
            query_shard = _to_shard(query_table, space.value[1], block_width)
            radii = query_table["radius"].to_numpy()
            neighbours = nearest_in_shards(
                probed_shards, query_shard, radii, thresholds, k
            )
        return pa.table(list(neighbours), ["query_id", "vec_id", "score"])

    tile_keys = ["bundle", "part", "lot"]
    shards = lookup_join(index.shards, partition_counts, "bundle", "inner").select(
        "bundle", "part", explode_range("lots").alias("lot"), "list", *Shard._fields
    )
    query_partition = pmod(xxhash64("id"), "lots").alias("lot")
    probes_df = lookup_join(probes_df, partition_counts, "bundle", "inner").select(
        "bundle",
        explode_range("parts").alias("part"),
        query_partition,
        "id",
        "vector",
        "radius",
        "lists",
    )
    return (
        shards.groupBy(tile_keys)
        .cogroup(probes_df.groupBy(tile_keys))
        .applyInArrow(scan_tile, _FOUND)
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, *candidates.columns[1:]).filter(
        col("rank") <= k
    )


register_pickle_by_value(__name__)
