"""Additive bias models that predict a rating as the global mean plus one effect per key.

Effects are fitted sequentially in a single pass over the keys. Each effect is the group's sum of
residuals from the previous effects, divided by its row count plus a regularisation penalty that
shrinks effects estimated from few ratings (Koren, Bell and Volinsky, 2009).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, zeroifnull

from starsift.functions.vectors import array_from_exprs
from starsift.operators.columns import append_rows
from starsift.operators.histograms import histogram_by_bins
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize, materialize_if_large
from starsift.plans.sizing import literal_table
from starsift.plans.skew import HotKeys, hot_keys_by_column, sum_terms_by_sparse_key
from starsift.ratings.catalogue import Catalogue
from starsift.ratings.sets import drop_null_ratings
from starsift.sources.store import Version

MOVIE_KEYS = ("movie_id",)
MOVIE_USER_KEYS = ("movie_id", "user_id")
MOVIE_USER_YEAR_GENRE_KEYS = ("movie_id", "user_id", "movie_year", "genres")
DEFAULT_PENALTY = 2.0
EFFECT_BINS = 10


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model with global mean ``mu``.

    ``effects`` maps each key, in fitting order, to a DataFrame of that key, ``n`` and ``effect``.
    """

    mu: float | None
    penalty: float
    effects: Mapping[str, DataFrame]

    @property
    def mean(self) -> Column:
        """``mu`` as a literal column, null if the training set was empty."""
        return lit(self.mu).cast("double")

    def with_effects(
        self, df: DataFrame, hot: Mapping[str, HotKeys] | None = None
    ) -> DataFrame:
        """Add a ``<key>_effect`` column per key, null for values not seen in training."""
        scored_df = df
        hot = hot_keys_by_column(df, self.effects, hot)
        for key, effect_df in self.effects.items():
            lookup_df = effect_df.select(key, col("effect").alias(f"{key}_effect"))
            scored_df = join_effect(scored_df, lookup_df, key, hot[key])
        return scored_df

    def prediction(self, cold_start: str = "null") -> Column:
        """Return the unclipped prediction expression for the output of :meth:`with_effects`.

        ``cold_start`` controls whether a missing effect is treated as null or zero.
        """
        if cold_start not in ("null", "zero"):
            raise ValueError(f"cold_start must be 'null' or 'zero': {cold_start!r}")
        to_term = zeroifnull if cold_start == "zero" else col
        return sum((to_term(f"{key}_effect") for key in self.effects), self.mean)

    def predict(
        self,
        df: DataFrame,
        cold_start: str = "null",
        output: str = "prediction",
        hot: Mapping[str, HotKeys] | None = None,
    ) -> DataFrame:
        """Add the predicted rating as the ``output`` column."""
        scored_df = self.with_effects(df, hot).withColumn(
            output, self.prediction(cold_start)
        )
        return scored_df.drop(*(f"{key}_effect" for key in self.effects))

    def effect_rows(
        self, effect_names: Mapping[str, str], output: str, data_type: str
    ) -> DataFrame:
        """Union the selected effect tables in long format.

        The columns are ``effect`` (its name), the key aliased to ``output``, ``n`` and ``value``.
        """
        return append_rows(
            *(
                self.effects[key].select(
                    lit(name).alias("effect"),
                    col(key).cast(data_type).alias(output),
                    "n",
                    col("effect").alias("value"),
                )
                for key, name in effect_names.items()
            )
        )

    def save(self, version: Version) -> BiasModel:
        """Write the model and return a copy backed by the written tables."""
        metadata_df = literal_table(
            version.spark,
            [(self.mu, self.penalty, list(self.effects))],
            "mu double, penalty double, keys array<string>",
        )
        tables = {
            f"{key}_effects": effect_df for key, effect_df in self.effects.items()
        }
        written = version.write_all({"bias_model": metadata_df, **tables})
        return replace(
            self, effects={key: written[f"{key}_effects"] for key in self.effects}
        )

    @classmethod
    def load(cls, version: Version) -> BiasModel:
        """Load a model written by :meth:`save`."""
        mu, penalty, keys = version.read("bias_model").first()
        return cls(mu, penalty, {key: version.read(f"{key}_effects") for key in keys})


def with_model_keys(ratings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add release year and genres, and materialize so that later passes do not repeat the join."""
    enriched_df = catalogue.describe(ratings)
    return materialize(enriched_df.select(*ratings.columns, "movie_year", "genres"))


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the global mean rating, or ``None`` if there are no ratings."""
    return ratings.agg(avg("rating")).first()[0]


def mean_from_totals(totals_df: DataFrame) -> float | None:
    """Return the global mean rating from pre-aggregated ``n`` and ``total`` columns."""
    return totals_df.selectExpr("sum(total) / sum(n)").first()[0]


def join_effect(
    df: DataFrame, effect_df: DataFrame, key: str, hot: HotKeys
) -> DataFrame:
    """Join an effect table on ``key``.

    IDs are never null. Other keys use a null-safe join because null forms its own group.
    """
    return lookup_join(
        df, effect_df, key, null_safe=key not in MOVIE_USER_KEYS, hot=hot
    )


def sum_per_key(
    df: DataFrame, key: str, terms: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Sum each SQL expression in ``terms`` per key into a ``sums`` array.

    Only ``user_id`` has too few rows per value to benefit from partial aggregation.
    """
    if key == "user_id":
        return sum_terms_by_sparse_key(df, key, terms, hot)
    return df.groupBy(key).agg(
        array_from_exprs(f"sum({term})" for term in terms).alias("sums")
    )


def can_pool_residuals(fitted_key: str, remaining_keys: Sequence[str]) -> bool:
    """Return whether the last ID key was just fitted and several low-cardinality keys remain.

    If so, the residuals can be pre-aggregated by the remaining keys, and their effects fitted from
    that small table without rescanning the ratings.
    """
    only_coarse_keys = len(remaining_keys) > 1 and not set(remaining_keys) & set(
        MOVIE_USER_KEYS
    )
    return only_coarse_keys and fitted_key in MOVIE_USER_KEYS


def fit_bias_model(
    train: DataFrame,
    keys: Sequence[str] = MOVIE_USER_KEYS,
    penalty: float = DEFAULT_PENALTY,
    hot: Mapping[str, HotKeys] | None = None,
) -> BiasModel:
    """Fit one effect per key, in order. With no keys, the model always predicts the global mean."""
    if penalty < 0:
        raise ValueError("the penalty cannot be negative")
    train = drop_null_ratings(train)
    mu = mean_rating(train)
    residuals = train.select(
        *keys, lit(1).alias("n"), (col("rating") - mu).alias("residual")
    )
    aggs = [F.sum("n").alias("n"), F.sum("residual").alias("residual")]
    effect_col = (col("residual") / (col("n") + float(penalty))).alias("effect")

    effects = {}
    hot = hot_keys_by_column(train, keys, hot)
    for index, key in enumerate(keys):
        effects[key] = materialize_if_large(
            residuals.groupBy(key).agg(*aggs).select(key, "n", effect_col)
        )
        if remaining_keys := keys[index + 1 :]:
            residuals = join_effect(residuals, effects[key].drop("n"), key, hot[key])
            residuals = residuals.selectExpr(
                *remaining_keys, "n", "residual - n * effect AS residual"
            )
        if can_pool_residuals(key, remaining_keys):
            residuals = materialize(residuals.groupBy(*remaining_keys).agg(*aggs))
    return BiasModel(mu, float(penalty), effects)


def build_movie_effect_histogram(
    movie_tallies: DataFrame, mu: float | None
) -> DataFrame:
    """Build a histogram of unregularised movie effects from each movie's ``n`` and ``total``."""
    effects = movie_tallies.select((expr("total / n") - mu).alias("effect"))
    return histogram_by_bins(effects, "effect", EFFECT_BINS).withColumnRenamed(
        "n", "movies"
    )


def compare_cold_start_policies(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Compute the model's RMSE under three policies for ratings with a key not seen in training.

    ``strict`` reports a null RMSE if any such ratings exist, ``known`` excludes them, and ``zero``
    treats their missing effects as 0.
    """
    errors = model.with_effects(drop_null_ratings(ratings)).select(
        (col("rating") - model.prediction("null")).alias("known"),
        (col("rating") - model.prediction("zero")).alias("zero"),
    )
    metrics = errors.selectExpr(
        "count(*) AS n",
        "count_if(known IS NULL) AS n_missing",
        "sqrt(avg(known * known)) AS known",
        "sqrt(avg(zero * zero)) AS zero",
    )
    return metrics.selectExpr("""stack(3,
            'strict', n, n_missing, if(n_missing = 0, known, NULL),
            'known', n - n_missing, n_missing, known,
            'zero', n, n_missing, zero
        ) AS (policy, scored_rows, n_missing, rmse)""")
