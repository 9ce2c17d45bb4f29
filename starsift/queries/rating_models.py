"""Rating prediction queries: model fitting, tuning, evaluation and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from starsift.jobs import rating_study
from starsift.jobs.refresh import refresh_model
from starsift.operators.splits import Splits, StoredSplits, load_splits
from starsift.plans.scratch import materialize
from starsift.queries import common_sql as sql
from starsift.ratings import bias, neighbours, recommend, tuning
from starsift.ratings.backtest import backtest_by_year
from starsift.ratings.bias import (
    DEFAULT_PENALTY,
    MOVIE_KEYS,
    MOVIE_USER_KEYS,
    MOVIE_USER_YEAR_GENRE_KEYS,
)
from starsift.ratings.catalogue import Catalogue
from starsift.ratings.convergence import fit_converged_model
from starsift.ratings.errors import rmse
from starsift.ratings.evaluation import evaluate_rankings
from starsift.ratings.exploration import TIE_DECIMALS, aggregate_movie_totals
from starsift.ratings.factors import fit_factor_model
from starsift.ratings.sets import split_ratings, write_splits
from starsift.sources.lines import RATING_COLUMNS, parse_ratings
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table

_ID_EFFECTS = {"movie_id": "movie", "user_id": "user"}


def _load_splits(spark: SparkSession, data_dir: str) -> Splits:
    return split_ratings(read_table(spark, data_dir, "ratings"))


def _build_stored_splits(spark: SparkSession, data_dir: str) -> StoredSplits:
    with VersionedStore(spark).commit() as scratch:
        return write_splits(read_table(spark, data_dir, "ratings"), scratch)


def _round_effects(effects: DataFrame, column: str) -> DataFrame:
    return effects.withColumn(column, F.round(column, TIE_DECIMALS))


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the baseline model that always predicts the training mean."""
    train, test, _ = _load_splits(spark, data_dir)
    train_count, mu = train.agg(count("*"), avg("rating")).first()
    model = bias.BiasModel(mu, penalty=0.0, effects={})
    return rmse(model.predict(test)).select(
        lit(train_count).cast("bigint").alias("train_rows"),
        col("scored_rows").alias("test_rows"),
        model.mean.alias("mu"),
        "rmse",
    )


MEAN_BASELINE_RMSE_SQL = f"""
WITH {sql.SPLITS}, {sql.bias_model("model", "train", "test", [])}
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows,
       (SELECT avg(rating) FROM train) AS mu, {sql.RMSE} AS rmse
FROM model"""


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's bias: the mean deviation of its ratings from the global mean."""
    model = bias.fit_bias_model(
        read_table(spark, data_dir, "ratings"), MOVIE_KEYS, penalty=0
    )
    return _round_effects(
        model.effects["movie_id"].withColumnRenamed("effect", "b_i"), "b_i"
    )


MOVIE_EFFECTS_SQL = f"""
WITH {sql.RATED}, {sql.bias_model("model", "rated", "rated", MOVIE_KEYS, "[0]")}
SELECT movie_id, n, round(effect, 9) AS b_i FROM model_movie_id"""


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating bias, controlling for movie effects."""
    model = bias.fit_bias_model(
        read_table(spark, data_dir, "ratings"), MOVIE_USER_KEYS, penalty=0
    )
    return _round_effects(
        model.effects["user_id"].withColumnRenamed("effect", "b_u"), "b_u"
    )


USER_EFFECTS_SQL = f"""
WITH {sql.RATED}, {sql.bias_model("model", "rated", "rated", MOVIE_USER_KEYS, "[0]")}
SELECT user_id, n, round(effect, 9) AS b_u FROM model_user_id"""


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 10-bin histogram of the movie effects."""
    movie_totals = materialize(
        aggregate_movie_totals(read_table(spark, data_dir, "ratings"))
    )
    return bias.build_movie_effect_histogram(
        movie_totals, bias.mean_from_totals(movie_totals)
    )


MOVIE_EFFECT_HISTOGRAM_SQL = f"""
WITH {sql.RATED},
points AS (SELECT avg(rating) - (SELECT avg(rating) FROM rated) AS x FROM rated GROUP BY movie_id),
{sql.histogram("points", 10, "movies")}"""


def regularized_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save the movie and user model, and return its regularized effects.

    Effects estimated from few ratings are shrunk toward zero.
    """
    model = bias.fit_bias_model(
        read_table(spark, data_dir, "ratings"), MOVIE_USER_KEYS, penalty
    )
    with VersionedStore(spark, output_dir).commit() as out:
        effects = model.save(out).effect_rows(_ID_EFFECTS, "id", "bigint")
    return _round_effects(effects, "value").withColumn("mu", model.mean)


REGULARIZED_EFFECTS_SQL = f"""
WITH {sql.RATED}, {sql.bias_model("model", "rated", "rated", MOVIE_USER_KEYS)}
SELECT name AS effect, id, n, round(shift, 9) AS value, (SELECT avg(rating) FROM rated) AS mu
FROM (SELECT 'movie' AS name, movie_id AS id, n, effect AS shift FROM model_movie_id
      UNION ALL SELECT 'user', user_id, n, effect FROM model_user_id)"""


def year_genre_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the release year and genre combination effects, controlling for movie and user.

    The full four-effect model is saved.
    """
    catalogue = Catalogue.read(spark, data_dir)
    ratings = bias.with_model_keys(read_table(spark, data_dir, "ratings"), catalogue)
    model = bias.fit_bias_model(ratings, MOVIE_USER_YEAR_GENRE_KEYS, penalty)
    effect_names = {"movie_year": "movie_year", "genres": "genres"}
    with VersionedStore(spark, output_dir).commit() as out:
        return _round_effects(
            model.save(out).effect_rows(effect_names, "label", "string"), "value"
        )


YEAR_GENRE_EFFECTS_SQL = f"""
WITH {sql.RATED}, {sql.CATALOGUE}, enriched AS {sql.with_catalogue_columns("rated")},
{sql.bias_model("model", "enriched", "enriched", MOVIE_USER_YEAR_GENRE_KEYS)}
SELECT name AS effect, label, n, round(shift, 9) AS value
FROM (SELECT 'genres' AS name, genres AS label, n, effect AS shift FROM model_genres
      UNION ALL SELECT 'movie_year', movie_year::VARCHAR, n, effect FROM model_movie_year)"""


def converged_effects(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return movie and user effects fitted to convergence rather than in a single pass."""
    model = fit_converged_model(read_table(spark, data_dir, "ratings"), penalty)
    return model.effect_rows(_ID_EFFECTS, "id", "bigint")


def predict_test_ratings(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Predict each test rating with the movie, user, year and genre model."""
    catalogue = Catalogue.read(spark, data_dir)
    train, test = (
        bias.with_model_keys(df, catalogue) for df in _load_splits(spark, data_dir)[:2]
    )
    model = bias.fit_bias_model(train, MOVIE_USER_YEAR_GENRE_KEYS, penalty)
    return model.predict(test).select(*RATING_COLUMNS, "prediction")


_ENRICHED_SPLITS_CTE = f"""{sql.SPLITS}, {sql.CATALOGUE},
full_train AS {sql.with_catalogue_columns("train")}, full_test AS {sql.with_catalogue_columns("test")}"""

PREDICT_TEST_RATINGS_SQL = f"""
WITH {_ENRICHED_SPLITS_CTE},
{sql.bias_model("model", "full_train", "full_test", MOVIE_USER_YEAR_GENRE_KEYS)}
SELECT user_id, movie_id, rating, rated_at, prediction FROM model"""


def latent_factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a bias model (``baseline``) and a factor model (``prediction``)."""
    train, test, _ = _load_splits(spark, data_dir)
    model = fit_factor_model(train)
    return model.predict(model.baseline.predict(test, output="baseline"))


def penalty_sweep_two_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie and user model's test RMSE for 41 penalties and flag the best."""
    (train, test, _), buckets = _build_stored_splits(spark, data_dir)
    return tuning.sweep_penalties(train, test, MOVIE_USER_KEYS, buckets=buckets)


PENALTY_SWEEP_TWO_EFFECTS_SQL = f"""
WITH {sql.SPLITS}, {sql.penalty_sweep("sweep", "train", "test", MOVIE_USER_KEYS)}
SELECT penalty, rmse, is_best FROM sweep"""


def penalty_sweep_four_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-effect model's test RMSE for 41 penalties and flag the best."""
    (train, test, _), buckets = _build_stored_splits(spark, data_dir)
    keys = MOVIE_USER_YEAR_GENRE_KEYS
    catalogue = Catalogue.read(spark, data_dir)
    return tuning.sweep_penalties(
        train, test, keys, catalogue=catalogue, buckets=buckets
    )


_FULL_SWEEP_CTE = f"""{_ENRICHED_SPLITS_CTE},
{sql.penalty_sweep("full_sweep", "full_train", "full_test", MOVIE_USER_YEAR_GENRE_KEYS)}"""

_BEST_PENALTY = "[(SELECT penalty FROM full_sweep WHERE is_best)]"

PENALTY_SWEEP_FOUR_EFFECTS_SQL = (
    f"WITH {_FULL_SWEEP_CTE} SELECT penalty, rmse, is_best FROM full_sweep"
)


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE both in-sample (fitted on the validation set) and as a holdout."""
    splits = _build_stored_splits(spark, data_dir)
    catalogue = Catalogue.read(spark, data_dir)
    (train, test, _), buckets = splits
    grid = tuning.fit_bias_grid(
        train, MOVIE_USER_YEAR_GENRE_KEYS, catalogue=catalogue, buckets=buckets
    )
    sweep = tuning.get_penalty_curve(grid.errors(test), len(MOVIE_USER_YEAR_GENRE_KEYS))
    return tuning.compute_validation_errors(
        splits.sets, tuning.get_best_penalty(sweep), hot=grid.hot
    )


VALIDATION_RMSE_SQL = f"""
WITH {_FULL_SWEEP_CTE},
{sql.bias_model("refit", "validation", "validation", MOVIE_USER_KEYS, _BEST_PENALTY)},
{sql.bias_model("held_out", "development", "validation", MOVIE_USER_KEYS, _BEST_PENALTY)}
SELECT 'validation' AS fit_on, penalty, count(*) AS fitted_rows, count(*) AS scored_rows,
       {sql.RMSE} AS rmse
FROM refit GROUP BY penalty
UNION ALL
SELECT 'train', penalty, (SELECT count(*) FROM development), count(*), {sql.RMSE}
FROM held_out GROUP BY penalty"""


def rating_model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return the test RMSE of five bias models and the final validation RMSE.

    The ratings are split first, unless ``splits_dir`` points to a store with existing splits.
    """
    if splits_dir is None:
        splits = _build_stored_splits(spark, data_dir)
    else:
        splits = load_splits(VersionedStore(spark, splits_dir).latest())
    with VersionedStore(spark, output_dir).commit() as out:
        return rating_study.compare_models(splits, Catalogue.read(spark, data_dir), out)


RATING_MODEL_LEADERBOARD_SQL = f"""
WITH {_FULL_SWEEP_CTE},
{sql.penalty_sweep("sweep", "train", "test", MOVIE_USER_KEYS)},
{sql.bias_model("average", "train", "test", [], "[0]")},
{sql.bias_model("movie_only", "train", "test", MOVIE_KEYS, "[0]")},
{sql.bias_model("refit", "validation", "validation", MOVIE_USER_KEYS, _BEST_PENALTY)}
SELECT 'Just the average' AS method, penalty, count(*) AS scored_rows, {sql.RMSE} AS rmse
FROM average GROUP BY penalty
UNION ALL SELECT 'movie bias added', penalty, count(*), {sql.RMSE} FROM movie_only GROUP BY penalty
UNION ALL SELECT 'movie and user bias added', penalty, n, rmse FROM sweep WHERE penalty = 0
UNION ALL SELECT 'regularization method', penalty, n, rmse FROM sweep WHERE is_best
UNION ALL SELECT 'regularization method enhanced with year and genre', penalty, n, rmse
          FROM full_sweep WHERE is_best
UNION ALL SELECT 'validation', penalty, count(*), {sql.RMSE} FROM refit GROUP BY penalty"""


def rating_prediction_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the model comparison on the zipped exports and save each stage's tables."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("rating_archives", "year_overrides")
    )
    with VersionedStore(spark, output_dir).commit() as out:
        return rating_study.run(*tables, out)


def rating_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the bias model by refitting at the start of each year and scoring that year."""
    return backtest_by_year(read_table(spark, data_dir, "ratings"))


def rating_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each effect before and after merging the incoming rating and movie lines.

    The merged tables and the models are saved.
    """
    ratings = read_table(spark, data_dir, "ratings")
    catalogue = Catalogue.read(spark, data_dir)
    new_lines = (
        read_table(spark, data_dir, name) for name in ("rating_lines", "movie_lines")
    )
    return refresh_model(
        ratings, catalogue, *new_lines, VersionedStore(spark, output_dir).path
    )


def cold_start_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on new ratings under three cold-start policies for unseen users and movies."""
    model = bias.fit_bias_model(read_table(spark, data_dir, "ratings"))
    new_ratings = parse_ratings(read_table(spark, data_dir, "rating_lines"))
    return bias.compare_cold_start_policies(model, new_ratings)


COLD_START_RMSE_SQL = f"""
WITH {sql.RATED}, {sql.VALID_LINES}, {sql.bias_model("model", "rated", "good_lines", MOVIE_USER_KEYS)},
totals AS (
    SELECT count(*) AS n, count(*) - count(prediction) AS n_missing, {sql.RMSE} AS known,
           sqrt(avg((rating - (SELECT avg(rating) FROM rated)
                     - coalesce(m.effect, 0) - coalesce(u.effect, 0)) ** 2)) AS zero
    FROM model LEFT JOIN model_movie_id m USING (movie_id) LEFT JOIN model_user_id u USING (user_id)
    WHERE rating IS NOT NULL)
SELECT 'zero' AS policy, n AS scored_rows, n_missing, zero AS rmse FROM totals
UNION ALL SELECT 'known', n - n_missing, n_missing, known FROM totals
UNION ALL SELECT 'strict', n, n_missing, if(n_missing = 0, known, NULL) FROM totals"""


def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return each user's top ``n`` unrated movies by predicted rating."""
    ratings = read_table(spark, data_dir, "ratings")
    return recommend.recommend_unseen(bias.fit_bias_model(ratings), ratings, n)


RECOMMEND_UNSEEN_MOVIES_SQL = f"""
WITH {sql.RATED}, {sql.bias_model("model", "rated", "rated", MOVIE_USER_KEYS)},
chart AS (
    SELECT movie_id, effect, row_number() OVER (ORDER BY round(effect, 9) DESC, movie_id) AS place
    FROM model_movie_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS position, movie_id,
       (SELECT avg(rating) FROM rated) + chart.effect + u.effect AS prediction
FROM (SELECT *, unnest(generate_series(1, n + 10)) AS place FROM model_user_id) u
JOIN chart USING (place) ANTI JOIN rated USING (user_id, movie_id)
QUALIFY position <= 10"""


def recommendation_evaluation(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Compute top-``n`` ranking metrics on the test set for the bias and popularity rankings."""
    train, test, _ = _load_splits(spark, data_dir)
    rankings = {
        "popular": recommend.rank_movies_by_popularity(train),
        "bias": recommend.rank_movies_by_bias(bias.fit_bias_model(train, MOVIE_KEYS)),
    }
    return evaluate_rankings(rankings, train, test, n)


RECOMMENDATION_EVALUATION_SQL = f"""
WITH {sql.SPLITS}, {sql.bias_model("model", "train", "train", MOVIE_KEYS)},
liked AS (
    SELECT user_id, movie_id FROM test WHERE rating >= 4
    EXCEPT SELECT user_id, movie_id FROM train),
fans AS (SELECT user_id, count(*) AS favourites FROM liked GROUP BY ALL),
charts AS (
    SELECT 'popular' AS method, movie_id, row_number() OVER (ORDER BY n DESC, movie_id) AS place
    FROM model_movie_id
    UNION ALL SELECT 'bias', movie_id, row_number() OVER (ORDER BY round(effect, 9) DESC, movie_id)
    FROM model_movie_id),
searched AS (
    SELECT user_id, favourites, unnest(generate_series(1, count(*) + 10)) AS place
    FROM fans JOIN train USING (user_id) GROUP BY user_id, favourites),
picks AS (
    SELECT *, row_number() OVER (PARTITION BY method, user_id ORDER BY place) AS position
    FROM searched JOIN charts USING (place) ANTI JOIN train USING (user_id, movie_id)
    QUALIFY position <= 10),
lists AS (
    SELECT method, user_id, count(is_hit) AS found, found / favourites AS recall,
           sum(if(is_hit, 1 / log2(position + 1), 0))
               / sum(if(position <= favourites, 1 / log2(position + 1), 0)) AS ndcg
    FROM picks LEFT JOIN (SELECT *, true AS is_hit FROM liked) USING (user_id, movie_id)
    GROUP BY method, user_id, favourites)
SELECT method, count(user_id) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
       (SELECT count(DISTINCT movie_id) FROM picks WHERE picks.method = methods.method) AS movies,
       hits / nullif(10 * users, 0) AS precision, avg(recall) AS recall, avg(ndcg) AS ndcg
FROM (VALUES ('popular'), ('bias')) methods(method) LEFT JOIN lists USING (method)
GROUP BY method"""


def similar_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each movie's ``n`` nearest neighbours by cosine similarity of bias model residuals."""
    ratings = read_table(spark, data_dir, "ratings")
    residuals = neighbours.user_movie_residuals(bias.fit_bias_model(ratings), ratings)
    return neighbours.nearest_movies(residuals, n)


SIMILAR_MOVIES_SQL = f"""
WITH {sql.RATED}, {sql.bias_model("model", "rated", "rated", MOVIE_USER_KEYS)},
residuals AS (
    SELECT *, sqrt(sum(residual ** 2) OVER (PARTITION BY movie_id)) AS length
    FROM (SELECT user_id, movie_id, avg(rating - prediction) AS residual FROM model GROUP BY ALL)
    QUALIFY round(length, 9) > 0),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_users,
           sum(a.residual * b.residual / a.length / b.length) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY ALL)
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id
       )::INT AS position,
       similar_movie_id, common_users, similarity
FROM pairs WHERE common_users >= 5 AND round(similarity, 9) > 0 QUALIFY position <= 10"""


def top_movies_per_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` movies per genre by regularized mean rating.

    Movies with few ratings are shrunk toward the global mean.
    """
    model = bias.fit_bias_model(read_table(spark, data_dir, "ratings"), MOVIE_KEYS)
    return recommend.best_per_genre(model, read_table(spark, data_dir, "movies"), n)


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {sql.RATED}, {sql.bias_model("model", "rated", "rated", MOVIE_KEYS)}
SELECT genre, movie_id, title, n, adjusted_rating,
       rank() OVER (PARTITION BY genre ORDER BY round(adjusted_rating, 9) DESC)::INT AS movie_rank
FROM (SELECT DISTINCT movie_id, title, {sql.EXPLODED_GENRES} AS genre FROM movies)
JOIN (SELECT *, (SELECT avg(rating) FROM rated) + effect AS adjusted_rating FROM model_movie_id)
USING (movie_id)
WHERE genre != '' QUALIFY movie_rank <= 10"""
