"""Item-item nearest neighbours by cosine similarity of bias model residuals.

Similarities are the product of the movie-by-user matrix and its transpose. The result is exact, and
pairs of a user's ratings are never expanded into rows:

* Movies are hash-partitioned into blocks, and each rating is stored once, in its movie's block. A
  task keeps one block in memory and streams other blocks against it, so blocks are not replicated
  on disk. It sums products a few movies at a time and emits only pairs with enough common users.
* A movie with too many ratings for one block is sharded by user, and its partial sums are merged
  afterwards.
* Cost is quadratic in a user's rating count, so the most active ("heavy") users are excluded from
  the multiplication. There are fewer of them than a pair requires, so they cannot produce a pair on
  their own. Their contributions are added to the candidate pairs generated by the other users.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    expr,
    isnotnull,
    row_number,
    zeroifnull,
)

from starsift.functions.vectors import array_from_exprs
from starsift.operators.columns import append_rows
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize, release, retain, temporary_tables
from starsift.plans.sizing import round_up_to_core_multiple
from starsift.plans.tasks import (
    serialize_arrays,
    concat_ranges,
    register_pickle_by_value,
    deserialize_arrays,
)
from starsift.ratings.bias import BiasModel
from starsift.ratings.exploration import TIE_DECIMALS
from starsift.ratings.sets import drop_null_ratings

register_pickle_by_value(__name__)

# Approximate limit on both the rating products a task holds in memory and the ratings per block.
TASK_PRODUCTS = 1 << 21
# Approximate limit on the number of one user's ratings in a single row.
SEGMENT_RATINGS = 4096
# Approximate number of products summed per batch, small enough to fit in the CPU cache.
_STEP_PRODUCTS = 1 << 16
_PAIRS = (
    "one bigint, other bigint, common_users bigint, similarity double, is_whole boolean"
)


class _MovieBlock(NamedTuple):
    """A block of ``movies`` and their ratings, sorted by user.

    ``places`` holds each rating's index into ``movies``, and ``is_whole`` marks unsharded movies.
    ``extras`` has one column per excluded heavy user, with NaN where they did not rate the movie.
    ``needed`` is the minimum number of common non-heavy users for a movie's pairs to qualify.
    """

    movies: np.ndarray
    is_whole: np.ndarray
    needed: np.ndarray
    extras: np.ndarray
    users: np.ndarray
    places: np.ndarray
    values: np.ndarray


def user_movie_residuals(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Compute the ``residual`` (mean rating minus prediction) for each user-movie pair."""
    pairs = (
        drop_null_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("rating"))
    )
    predictions = model.predict(materialize(pairs))
    return predictions.selectExpr(
        "user_id", "movie_id", "rating - prediction AS residual"
    )


def nearest_movies(
    residuals: DataFrame,
    n: int = 10,
    min_common: int = 5,
    task_products: int = TASK_PRODUCTS,
) -> DataFrame:
    """Return each movie's top ``n`` by :func:`movie_similarities`, with a 1-based ``position``.

    Only positive similarities are kept. Ties at nine decimal places are broken by ascending ID.
    """
    rounded_similarity = F.round("similarity", TIE_DECIMALS)
    symmetric_pairs = (
        movie_similarities(residuals, min_common, task_products)
        .filter(rounded_similarity > 0)
        .selectExpr(
            "*", "stack(2, one, other, other, one) AS (movie_id, similar_movie_id)"
        )
    )
    window = Window.partitionBy("movie_id").orderBy(
        rounded_similarity.desc(), "similar_movie_id"
    )
    ranked_df = symmetric_pairs.withColumn("position", row_number().over(window))
    columns = ["movie_id", "position", "similar_movie_id", "common_users", "similarity"]
    return ranked_df.filter(col("position") <= n).select(columns)


@temporary_tables()
def movie_similarities(
    residuals: DataFrame, min_common: int = 5, task_products: int = TASK_PRODUCTS
) -> DataFrame:
    """Compute cosine ``similarity`` for pairs ``one`` < ``other`` with enough ``common_users``.

    A movie's L2 norm covers all its residuals, not just those from common users. Movies whose norm
    rounds to 0 at nine decimal places are excluded.
    """
    if min_common < 1:
        raise ValueError("two movies need at least one user in common")
    residuals = materialize(
        residuals.selectExpr("bigint(user_id)", "bigint(movie_id)", "residual")
    )
    movies = materialize(_compute_movie_norms(residuals, min_common))
    valid_df = residuals.filter("user_id IS NOT NULL")
    users = materialize(valid_df.groupBy("user_id").agg(count("*").alias("rated")))
    most_active = users.orderBy(desc("rated"), "user_id").head(min_common - 1)
    heavy_user_ids = [row["user_id"] for row in most_active]

    num_blocks = _choose_block_count(
        users.filter(~col("user_id").isin(heavy_user_ids)), task_products
    )
    blocks = materialize(
        _build_blocks(
            _normalize_residuals(valid_df, movies),
            heavy_user_ids,
            num_blocks,
            task_products,
        )
    )
    heavy_entries = _normalize_residuals(
        valid_df.filter(col("user_id").isin(heavy_user_ids)), movies
    )
    heavy_values_col = array_from_exprs(
        f"max(if(user_id = {user_id}L, value, NULL))" for user_id in heavy_user_ids
    )
    heavy_values = heavy_entries.groupBy("movie_id").agg(
        heavy_values_col.cast("array<double>")
    )
    heavy_values = materialize(heavy_values.toDF("movie_id", "extra_values"))
    release(residuals, users)
    pairs = materialize(_multiply_blocks(blocks, num_blocks, min_common, task_products))
    release(blocks)

    merged_pairs = _merge_partial_sums(
        pairs.filter("NOT is_whole"), heavy_values, len(heavy_user_ids)
    )
    all_pairs = append_rows(pairs.filter("is_whole").drop("is_whole"), merged_pairs)
    return retain(materialize(all_pairs.filter(col("common_users") >= min_common)))


def _compute_movie_norms(residuals: DataFrame, min_common: int) -> DataFrame:
    """Return the user count ``users`` and L2 norm ``length`` of movies that can have neighbours."""
    norm = expr("sqrt(sum(residual * residual)) AS length")
    movies = residuals.groupBy("movie_id").agg(count("*").alias("users"), norm)
    return movies.filter(
        (col("users") >= min_common) & (F.round("length", TIE_DECIMALS) > 0)
    )


def _normalize_residuals(residuals: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep the residuals of ``movies`` and add ``value``, the residual divided by its L2 norm."""
    joined_df = lookup_join(residuals, movies, "movie_id", "inner")
    return joined_df.withColumn("value", expr("residual / length"))


def _choose_block_count(users: DataFrame, task_products: int) -> int:
    """Choose a block count that fits two blocks per task and, given enough work, uses all cores."""
    totals = users.selectExpr(
        "zeroifnull(sum(rated))", "zeroifnull(sum(pow(rated, 2)))"
    )
    num_ratings, num_products = totals.first()
    target_blocks = min(
        round_up_to_core_multiple(users.sparkSession, num_ratings / task_products),
        num_products / task_products,
    )
    return max(math.ceil(target_blocks), 1)


def _build_blocks(
    entries: DataFrame, heavy_user_ids: list[int], num_blocks: int, task_products: int
) -> DataFrame:
    """Partition the entries and return one row per ``block`` with its serialized ``arrays``."""
    block_expr = f"int(pmod(xxhash64(movie_id) % {num_blocks} + pmod(xxhash64(user_id), shards), {num_blocks}))"
    return (
        entries.withColumn("shards", ceil(col("users") * 4 / task_products))
        .selectExpr(
            f"{block_expr} AS block",
            "user_id",
            "movie_id",
            "value",
            "shards = 1 AS is_whole",
        )
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda own: _serialize_block(own, heavy_user_ids),
            "block int, arrays binary",
        )
    )


def _serialize_block(entries: pa.Table, heavy_user_ids: list[int]) -> pa.Table:
    columns = ("user_id", "movie_id", "value", "is_whole")
    users, movie_ids, values, is_whole = (entries[name].to_numpy() for name in columns)
    movies, movie_idx = np.unique(movie_ids, return_inverse=True)
    is_whole = np.bincount(movie_idx, is_whole) > 0
    heavy_values = np.full((len(movies), len(heavy_user_ids)), np.nan)
    for col_idx, user_id in enumerate(heavy_user_ids):
        heavy_values[movie_idx[users == user_id], col_idx] = values[users == user_id]
    min_required = 1 + np.isnan(heavy_values).sum(axis=1)

    keep_idx = np.flatnonzero(~np.isin(users, heavy_user_ids))
    keep_idx = keep_idx[
        np.argsort(
            np.unique(users[keep_idx], return_inverse=True)[1] << 32
            | movie_idx[keep_idx]
        )
    ]
    ratings = users[keep_idx], movie_idx[keep_idx].astype(np.int32), values[keep_idx]
    payload = serialize_arrays(
        *_MovieBlock(movies, is_whole, min_required, heavy_values, *ratings)
    )
    return pa.table({"block": entries["block"][:1], "arrays": [payload]})


def _multiply_blocks(
    blocks: DataFrame, num_blocks: int, min_common: int, task_products: int
) -> DataFrame:
    """Return unsharded movie pairs with enough common users, and all sharded movies' partial sums.

    To balance the tasks, blocks are arranged in a ring and each is multiplied by the half of the
    ring that follows it.
    """
    step = min(task_products, _STEP_PRODUCTS)
    pair_dfs = [
        blocks.mapInArrow(partial(_pairs_within_block, min_common, step), _PAIRS)
    ]
    for block_id in range(num_blocks):
        last_id = block_id + (num_blocks - (2 * block_id >= num_blocks)) // 2
        if last_id > block_id:
            other_blocks = blocks.filter(
                f"block > {block_id} AND block <= {last_id} OR block <= {last_id - num_blocks}"
            )
            task_input = append_rows(
                blocks.filter(f"block = {block_id}").coalesce(1),
                other_blocks.coalesce(1),
            )
            compute_pairs = partial(_compute_block_pairs, block_id, min_common, step)
            pair_dfs.append(task_input.coalesce(1).mapInArrow(compute_pairs, _PAIRS))
    return append_rows(*pair_dfs)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _MovieBlock]]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        yield row["block"].as_py(), _MovieBlock(*deserialize_arrays(row["arrays"]))


def _pairs_within_block(
    min_common: int, step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block in _iter_blocks(batches):
        for pair_sums in map(_sum_products, _iter_rating_segments(block, block, step)):
            upper_triangle = np.flatnonzero(pair_sums[0] < pair_sums[1])
            yield _aggregate_and_filter_pairs(
                block,
                block,
                tuple(arr[upper_triangle] for arr in pair_sums),
                min_common,
            )


def _compute_block_pairs(
    own: int, min_common: int, step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Multiply block ``own`` by each other block. It is read first, so the others can stream."""
    buffered = {}
    for block_id, block in _iter_blocks(batches):
        buffered[block_id] = block
        for other in map(
            buffered.pop, buffered.keys() - {own} if own in buffered else ()
        ):
            for pair_sums in map(
                _sum_products, _iter_rating_segments(buffered[own], other, step)
            ):
                yield _aggregate_and_filter_pairs(
                    buffered[own], other, pair_sums, min_common
                )


def _merge_partial_sums(
    partial_sums: DataFrame, heavy_values: DataFrame, num_heavy_users: int
) -> DataFrame:
    """Merge each pair's partial sums and add the contributions of the excluded heavy users."""
    aggs = (F.sum(name).alias(name) for name in ("common_users", "similarity"))
    pairs = materialize(partial_sums.groupBy("one", "other").agg(*aggs))
    for side in ("one", "other"):
        lookup_df = heavy_values.selectExpr(
            f"movie_id AS {side}", f"extra_values AS of_{side}"
        )
        pairs = lookup_join(pairs, lookup_df, side)
    products = [expr(f"of_one[{i}] * of_other[{i}]") for i in range(num_heavy_users)]
    common_users = sum(
        (isnotnull(product).cast("int") for product in products), col("common_users")
    )
    similarity = sum(map(zeroifnull, products), col("similarity")).alias("similarity")
    return pairs.select("one", "other", common_users.alias("common_users"), similarity)


def _iter_rating_segments(
    own: _MovieBlock, other: _MovieBlock, most: int
) -> Iterator[pa.Table]:
    """Yield tables pairing each ``own`` rating with segments of that user's ratings in ``other``.

    An ``own`` movie is never split across tables. Each table covers about ``most`` products, unless
    a single movie has more. Segments are zero-copy views, and movies are identified by their index
    within their block.
    """
    starts, ends = (
        np.searchsorted(other.users, own.users, side) for side in ("left", "right")
    )
    rating_idx = np.flatnonzero(starts < ends)
    rating_idx = (
        np.sort(own.places[rating_idx].astype(np.int64) << 32 | rating_idx) & 0xFFFFFFFF
    )
    segment_counts = -((starts - ends)[rating_idx] // SEGMENT_RATINGS)
    rating_idx = np.repeat(rating_idx, segment_counts)
    starts = (
        starts[rating_idx]
        + concat_ranges(np.zeros_like(segment_counts), segment_counts) * SEGMENT_RATINGS
    )
    sizes = np.minimum(ends[rating_idx] - starts, SEGMENT_RATINGS)
    movie_idx = own.places[rating_idx]
    views = (
        pa.ListViewArray.from_arrays(starts, sizes, arr)
        for arr in (other.places, other.values)
    )
    columns = ["own_movie", "own_value", "movie_id", "value"]
    rows = pa.table([movie_idx, own.values[rating_idx], *views], columns)

    movie_starts = np.flatnonzero(np.diff(movie_idx, prepend=-1))
    batch_ids = (np.cumsum(sizes) - sizes)[movie_starts] // most
    for start, end in pairwise(
        [*movie_starts[np.diff(batch_ids, prepend=-1) > 0], len(rows)]
    ):
        yield rows[start:end]


def _sum_products(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Aggregate a table from :func:`_iter_rating_segments` by movie pair.

    Returns arrays of the left and right movie indices, common user counts and dot products.
    """
    movies, values = (rows[name].chunk(0) for name in ("movie_id", "value"))
    sizes = movies.sizes.to_numpy()
    right_idx = concat_ranges(movies.offsets.to_numpy(), sizes)
    products = (
        np.repeat(rows["own_value"].to_numpy(), sizes)
        * values.values.to_numpy()[right_idx]
    )
    keys = np.repeat(rows["own_movie"].to_numpy().astype(np.int64) << 32, sizes)
    keys |= movies.values.to_numpy()[right_idx]
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    pair_keys = keys[group_starts]
    counts = np.diff(group_starts, append=len(keys))
    return (
        pair_keys >> 32,
        pair_keys & 0xFFFFFFFF,
        counts,
        np.add.reduceat(products[order], group_starts),
    )


def _aggregate_and_filter_pairs(
    own: _MovieBlock,
    other: _MovieBlock,
    pair_sums: tuple[np.ndarray, ...],
    min_common: int,
) -> pa.RecordBatch:
    """Add heavy user contributions to unsharded pairs and drop those with too few common users.

    Pairs that involve a sharded movie pass through as partial sums.
    """
    left, right, counts, _ = pair_sums
    is_whole = own.is_whole[left] & other.is_whole[right]
    keep_idx = np.flatnonzero(
        ~is_whole | (counts >= np.maximum(own.needed[left], other.needed[right]))
    )
    left, right, counts, sums, is_whole = (
        arr[keep_idx] for arr in (*pair_sums, is_whole)
    )
    heavy_products = np.where(
        is_whole[:, None], own.extras[left] * other.extras[right], np.nan
    )
    counts = counts + (~np.isnan(heavy_products)).sum(axis=1)
    sums = sums + np.nansum(heavy_products, axis=1)
    movie_ids = own.movies[left], other.movies[right]
    columns = [np.minimum(*movie_ids), np.maximum(*movie_ids), counts, sums, is_whole]
    pairs = pa.record_batch(
        columns, ["one", "other", "common_users", "similarity", "is_whole"]
    )
    return pairs.filter(~is_whole | (counts >= min_common))
