"""Penalty tuning and model comparison for bias models.

A loop would refit the model for every penalty. Instead, each effect is a vector with one element
per penalty, so the whole grid takes as many passes over the ratings as a single fit does.

The per-user vectors are larger than the ratings themselves. If the ratings are bucketed by user,
those vectors are aggregated, stored and joined in the same buckets, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, posexplode, zeroifnull

from starsift.functions.vectors import double_literal, array_from_exprs
from starsift.operators.columns import append_rows
from starsift.operators.splits import Splits
from starsift.operators.summaries import count_and_sum
from starsift.plans.buckets import SHARD_COLUMN, BucketLayout
from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import materialize, materialize_if_large
from starsift.plans.sizing import fits_broadcast, literal_table
from starsift.plans.skew import HotKeys, hot_keys_by_column
from starsift.ratings.bias import (
    MOVIE_USER_KEYS,
    can_pool_residuals,
    fit_bias_model,
    join_effect,
    mean_from_totals,
    sum_per_key,
)
from starsift.ratings.catalogue import Catalogue
from starsift.ratings.errors import rmse
from starsift.ratings.sets import drop_null_ratings

PENALTY_GRID = tuple(step / 4 for step in range(41))
# RMSEs equal to this many decimals are tied; ties go to the smaller penalty.
RMSE_DECIMALS = 12
# Models to compare: name, number of effects, and whether the penalty is tuned or 0.
METHODS = [
    ("Just the average", 0, False),
    ("movie bias added", 1, False),
    ("movie and user bias added", 2, False),
    ("regularization method", 2, True),
    ("regularization method enhanced with year and genre", 4, True),
]


@dataclass(frozen=True)
class BiasGrid:
    """A bias model fitted over a grid of penalties.

    Each key's table holds ``<key>_n`` and ``<key>_total``, from which its effect is computed. The
    first key's table has one total for all penalties, plus any key columns from the catalogue;
    later keys have a vector of totals. ``tallies`` (count and sum per first key) and ``hot`` are
    computed from the training data. With ``buckets``, the rows to score must have the same shards
    as the training data.
    """

    mu: float | None
    penalties: Sequence[float]
    tables: Mapping[str, DataFrame]
    tallies: DataFrame
    hot: Mapping[str, HotKeys]
    buckets: BucketLayout | None

    def errors(self, test: DataFrame) -> DataFrame:
        """Compute the test RMSE at every ``penalty``, using the first 0, 1, 2 ... ``effects``.

        ``is_best`` flags the best penalty for each number of effects.
        """
        test = drop_null_ratings(test)
        residuals_df = _compute_residuals(
            test, list(self.tables), self.tallies, self.mu
        )
        for key, table in self.tables.items():
            residuals_df = _join_effect_table(
                residuals_df, table, key, self.hot[key], self.buckets
            )
        penalty_slots = posexplode(
            array_from_exprs(map(double_literal, self.penalties))
        ).alias("slot", "penalty")

        residual_exprs = ["residual"]
        for index, key in enumerate(self.tables):
            residual_exprs.append(
                f"{residual_exprs[-1]} - {_effect_sql(index, key, 'slot', 'penalty')}"
            )
        strict_rmse = "if(count({0}) = count(*), sqrt(avg(({0}) * ({0}))), NULL)"
        metrics = (
            residuals_df.select("*", penalty_slots)
            .groupBy("slot")
            .agg(
                count("*").alias("n"),
                array_from_exprs(map(strict_rmse.format, residual_exprs)).alias(
                    "rmses"
                ),
            )
        )
        grid = literal_table(
            test.sparkSession,
            [
                (num_effects, *slot)
                for num_effects in range(len(residual_exprs))
                for slot in enumerate(self.penalties)
            ],
            "effects int, slot int, penalty double",
        )
        errors = grid.join(broadcast(metrics), "slot", "left").selectExpr(
            "effects",
            "penalty",
            "zeroifnull(n) AS scored_rows",
            "rmses[effects] AS rmse",
        )
        return flag_best_penalty(errors, by=["effects"])


def fit_bias_grid(
    train: DataFrame,
    keys: Sequence[str],
    penalties: Sequence[float] = PENALTY_GRID,
    catalogue: Catalogue | None = None,
    buckets: BucketLayout | None = None,
) -> BiasGrid:
    """Fit one effect per key, in order, for all penalties at once.

    With a ``catalogue``, the movie key must come first. Year and genres are then looked up once per
    movie and added to the ratings in the same join as the movie effect. ``buckets`` is the bucket
    layout of ``train``; its key must be the second key.
    """
    if not penalties or min(penalties) < 0:
        raise ValueError("give at least one penalty, and no negative one")
    if buckets and list(keys[1:2]) != [buckets.key]:
        raise ValueError(f"{buckets.key} must be the second key")
    train = drop_null_ratings(train)
    key_stats = count_and_sum(train, keys[0], "rating")
    catalogue_keys = [k for k in keys if k not in train.columns]
    if catalogue:
        key_stats = catalogue.describe(materialize_if_large(key_stats)).select(
            *key_stats.columns, *catalogue_keys
        )
    key_stats = materialize(key_stats)
    mu = mean_from_totals(key_stats)
    # Years and genre combinations have low cardinality, so treat every value as a hot key.
    hot = hot_keys_by_column(
        train,
        keys,
        {key: HotKeys(train, key, known=lit(True)) for key in catalogue_keys},
    )

    residuals_df = _compute_residuals(train, keys, key_stats, mu)
    penalty_exprs = list(map(double_literal, penalties))
    # One SQL expression per penalty: a row's residual after the effects fitted so far.
    residual_exprs = ["residual"] * len(penalties)

    tables = {}
    for index, key in enumerate(keys):
        value_exprs, stat_cols = ["1D", *residual_exprs], _unpack_sums(
            key, len(penalties)
        )
        if index == 0:
            total = (col("total") - col("n") * mu).alias(f"{key}_total")
            tables[key] = key_stats.select(
                key, *catalogue_keys, col("n").alias(f"{key}_n"), total
            )
        elif index == 1 and buckets:
            if not fits_broadcast(tables[keys[0]]):
                # The first join shuffled the rows, so re-bucket and store them once for reuse.
                residuals_df = buckets.store(buckets.deal(residuals_df))
            sums = buckets.aggregate(
                residuals_df,
                array_from_exprs(f"sum({expr})" for expr in value_exprs).alias("sums"),
            )
            tables[key] = buckets.store(sums.select(*buckets.columns, *stat_cols))
        else:
            tables[key] = materialize(
                sum_per_key(residuals_df, key, value_exprs, hot[key]).select(
                    key, *stat_cols
                )
            )

        if remaining_keys := keys[index + 1 :]:
            residuals_df = _join_effect_table(
                residuals_df, tables[key], key, hot[key], buckets
            )
            residual_exprs = [
                f"{residual} - {_effect_sql(index, key, slot, penalty_exprs[slot])}"
                for slot, residual in enumerate(residual_exprs)
            ]
        if can_pool_residuals(key, remaining_keys):
            tables |= _fit_coarse_keys(
                residuals_df, remaining_keys, residual_exprs, penalty_exprs, hot
            )
            break
    return BiasGrid(
        mu, [float(penalty) for penalty in penalties], tables, key_stats, hot, buckets
    )


def sweep_penalties(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str],
    penalties: Sequence[float] = PENALTY_GRID,
    catalogue: Catalogue | None = None,
    buckets: BucketLayout | None = None,
) -> DataFrame:
    """Return the test ``rmse`` of the model over ``keys`` at each ``penalty``, flagging the best."""
    grid = fit_bias_grid(train, keys, penalties, catalogue, buckets)
    return get_penalty_curve(grid.errors(test), len(keys))


def get_penalty_curve(errors: DataFrame, num_effects: int) -> DataFrame:
    """Select one model's penalty sweep from the output of :meth:`BiasGrid.errors`."""
    return errors.filter(col("effects") == num_effects).select(
        "penalty", "rmse", "is_best"
    )


def flag_best_penalty(sweeps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``is_best``, true for the lowest RMSE of each sweep; ties go to the smallest penalty."""
    rmse_asc = F.round("rmse", RMSE_DECIMALS).asc_nulls_last()
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(rmse_asc, "penalty")
    )
    return sweeps.withColumn("is_best", row_number == 1)


def get_best_penalty(sweep: DataFrame) -> float:
    """Return the best penalty of a single sweep."""
    return sweep.filter("is_best").first()["penalty"]


def build_leaderboard(errors: DataFrame) -> DataFrame:
    """Return one row per model in :data:`METHODS` that :meth:`BiasGrid.errors` covers."""
    spark = errors.sparkSession
    methods = literal_table(spark, METHODS, "method string, effects int, tuned boolean")
    selected = errors.join(broadcast(methods), "effects").filter(
        "if(tuned, is_best, penalty = 0)"
    )
    sorted_by_complexity = selected.sortWithinPartitions("effects", "tuned")
    return sorted_by_complexity.select("method", "penalty", "scored_rows", "rmse")


def compute_validation_errors(
    splits: Splits,
    penalty: float,
    fit_on: Sequence[str] = ("validation", "train"),
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Compute the validation RMSE of the movie and user model for each dataset in ``fit_on``.

    Fitting on ``validation`` itself gives a training error, which is optimistic. Fitting on
    ``train``, meaning all other rows, gives the error to expect on unseen ratings.
    """
    training_sets = {"validation": splits.validation, "train": splits.development}
    hot = hot_keys_by_column(splits.validation, MOVIE_USER_KEYS, hot)

    def fit_and_evaluate(split_name: str) -> DataFrame:
        model = fit_bias_model(training_sets[split_name], MOVIE_USER_KEYS, penalty, hot)
        fitted_row_count = model.effects["user_id"].agg(zeroifnull(F.sum("n"))).scalar()
        return rmse(model.predict(splits.validation, hot=hot)).select(
            lit(split_name).alias("fit_on"),
            lit(model.penalty).alias("penalty"),
            fitted_row_count.alias("fitted_rows"),
            "scored_rows",
            "rmse",
        )

    spark = splits.train.sparkSession
    return append_rows(
        *run_concurrently(
            spark, [partial(fit_and_evaluate, split_name) for split_name in fit_on]
        )
    )


def _compute_residuals(
    ratings: DataFrame, keys: Sequence[str], key_stats: DataFrame, mu: float | None
) -> DataFrame:
    """Mean-center the ratings, keeping the first key and any keys its table does not provide."""
    key_cols = [keys[0], *(key for key in keys if key not in key_stats.columns)]
    shard_cols = [SHARD_COLUMN] if SHARD_COLUMN in ratings.columns else []
    return ratings.select(
        *key_cols, *shard_cols, (col("rating") - mu).alias("residual")
    )


def _join_effect_table(
    df: DataFrame,
    effect_table: DataFrame,
    key: str,
    hot: HotKeys,
    buckets: BucketLayout | None,
) -> DataFrame:
    if buckets and key == buckets.key:
        return buckets.join(df, effect_table)
    return join_effect(df, effect_table, key, hot)


def _fit_coarse_keys(
    df: DataFrame,
    keys: Sequence[str],
    residual_exprs: Sequence[str],
    penalty_exprs: Sequence[str],
    hot: Mapping[str, HotKeys],
) -> dict[str, DataFrame]:
    """Fit effect tables for low-cardinality keys from a single aggregation by key combination.

    There are few enough combinations to explode to one row per penalty, which keeps plans small.
    """
    residual_sums = array_from_exprs(
        f"sum({residual})" for residual in residual_exprs
    ).alias("residuals")
    cells = materialize(df.groupBy(*keys).agg(count("*").alias("n"), residual_sums))
    cells = cells.select(*keys, "n", posexplode("residuals").alias("slot", "residual"))
    cells = cells.withColumn("penalty", array_from_exprs(penalty_exprs)[col("slot")])
    tables = {}
    for prev_key, key in zip([None, *keys], keys, strict=False):
        if prev_key:
            updated_residual = F.expr(
                f"residual - n * {_effect_sql(1, prev_key, 'slot', 'penalty')}"
            )
            cells = join_effect(cells, tables[prev_key], prev_key, hot[prev_key])
            cells = cells.withColumn("residual", updated_residual)
        slot_sums = cells.groupBy(key, "slot").agg(
            *(F.sum(name).alias(name) for name in ("n", "residual"))
        )
        totals = F.expr(
            f"sort_array(collect_list(struct(slot, residual))).residual AS {key}_total"
        )
        tables[key] = materialize(
            slot_sums.groupBy(key).agg(F.max("n").alias(f"{key}_n"), totals)
        )
    return tables


def _unpack_sums(key: str, num_penalties: int) -> list[Column]:
    """Split the ``sums`` vector into the count and the per-penalty totals.

    Division is deferred to where they are used. Dividing here makes the aggregate's generated
    method too long for the JVM to compile, and it runs once for every user.
    """
    return [
        col("sums")[0].alias(f"{key}_n"),
        F.slice("sums", 2, num_penalties).alias(f"{key}_total"),
    ]


def _effect_sql(index: int, key: str, slot: int | str, penalty: str) -> str:
    """Build the SQL for the effect of the ``index``-th key at position ``slot`` of the grid."""
    total = f"{key}_total" if index == 0 else f"{key}_total[{slot}]"
    return f"{total} / ({key}_n + {penalty})"
