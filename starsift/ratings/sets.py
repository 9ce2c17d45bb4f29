"""Filter ratings and split them into train, test and validation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starsift.functions.dates import epoch_year
from starsift.operators.sampling import StratifiedDraw, number_copies, stratified_split
from starsift.operators.splits import (
    Holdout,
    Splits,
    StoredSplits,
    draw_holdout,
    repair_holdout,
    store_splits,
    train_test_validation,
)
from starsift.sources.store import Version

# A model can score a rating only if both key values appear in its training data.
RATING_KEYS = ("user_id", "movie_id")
# Ratings have no row ID, so they are sampled by user and movie. Repeat ratings of the same movie by
# a user therefore tend to land in the same split.
RATING_SAMPLER = StratifiedDraw(
    outcome="rating",
    identity=RATING_KEYS,
    tie_breakers=("rated_at", "rating"),
    fraction=0.1,
    seed=1,
)


def drop_null_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``rating``."""
    return ratings.filter("rating IS NOT NULL")


def split_ratings(
    ratings: DataFrame, sampler: StratifiedDraw = RATING_SAMPLER
) -> Splits:
    """Split ratings deterministically into about 81% train, 9% test and 10% validation."""
    return train_test_validation(ratings, sampler, RATING_KEYS)


def write_splits(
    ratings: DataFrame,
    output_version: Version,
    sampler: StratifiedDraw = RATING_SAMPLER,
) -> StoredSplits:
    """Write the :func:`split_ratings` splits, bucketed by user for downstream model fitting."""
    return store_splits(ratings, sampler, RATING_KEYS, output_version)


def get_development_ratings(
    ratings: DataFrame, sampler: StratifiedDraw = RATING_SAMPLER
) -> DataFrame:
    """Return the combined train and test rows of :func:`split_ratings`, sampling only once."""
    return draw_holdout(ratings, sampler, RATING_KEYS).train


def hold_out_at_random(
    ratings: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Add ``stratum`` and ``held_out`` to the non-null ratings, sampling each row independently.

    Unlike in :func:`split_ratings`, even duplicate rows are sampled independently, so a movie or
    year that consists mostly of duplicates is still held out proportionally.
    """
    numbered_df = number_copies(drop_null_ratings(ratings), "_copy")
    sampler = StratifiedDraw(
        "rating", identity=numbered_df.columns, fraction=fraction, seed=seed
    )
    return stratified_split(numbered_df, sampler).drop("_copy")


def hold_out_latest_year(ratings: DataFrame) -> Holdout:
    """Hold out ratings from the latest UTC year whose user and movie appear in earlier years."""
    valid_df = drop_null_ratings(ratings)
    latest_year = valid_df.agg(epoch_year(F.max("rated_at"))).first()[0]
    return repair_holdout(
        valid_df, epoch_year("rated_at") == lit(latest_year), RATING_KEYS
    )
