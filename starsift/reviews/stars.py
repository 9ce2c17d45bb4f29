"""A sentiment model trained on customers' star scores instead of a fixed lexicon.

A word's weight is the mean score residual of the texts that contain it, shrunk toward zero when
the evidence is weak. A linear regression maps a text's combined word weights to a star score. It
is fitted on leave-one-out weights, so that it generalizes to unseen texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    lit,
    lower,
    md5,
    unhex,
    zeroifnull,
)

from starsift.functions.text import strip_tags
from starsift.operators.summaries import count_and_sum
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import literal_table
from starsift.reviews.terms import filter_tokens, tokenize
from starsift.sources.store import Version

# Pseudo-count: a word's mean is shrunk as if it also appeared in this many average texts.
PRIOR_TEXTS = 5
# A word's weight is halved when its squared z-score equals this value.
HALF_WEIGHT_EVIDENCE = 12
_MODEL_PARAMS_SCHEMA = (
    "baseline double, lowest double, highest double, slope double, intercept double"
)


@dataclass(frozen=True)
class StarModel:
    """A ``weight`` per ``word``, the training scores' mean and range, and the linear fit."""

    words: DataFrame
    baseline: float | None
    lowest: float | None
    highest: float | None
    slope: float
    intercept: float

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``prediction`` to rows with a raw ``text``; null if untrained."""
        hashed_reviews = reviews.withColumn("_text", _hash_text(strip_tags("text")))
        tokens = tokenize(
            hashed_reviews.select("_text", strip_tags("text").alias("text"))
        )
        matched_tokens = lookup_join(tokens, self.words, "word", "inner").distinct()
        opinion_scores = materialize(
            matched_tokens.groupBy("_text").agg(_opinion_score(col("weight")))
        )
        baseline = lit(self.baseline).cast("double")
        raw_prediction = baseline + self.intercept + self.slope * zeroifnull("_opinion")
        prediction = least(
            greatest(raw_prediction, lit(self.lowest)), lit(self.highest)
        )
        scored = lookup_join(hashed_reviews, opinion_scores, "_text").withColumn(
            "baseline", baseline
        )
        return scored.withColumn("prediction", prediction).drop("_text", "_opinion")

    def save(self, folder: Version) -> None:
        """Write the model parameters and word weights."""
        row = self.baseline, self.lowest, self.highest, self.slope, self.intercept
        params_df = literal_table(folder.spark, [row], _MODEL_PARAMS_SCHEMA)
        folder.write_all({"star_model": params_df, "star_words": self.words})

    @classmethod
    def load(cls, folder: Version) -> StarModel:
        """Load a model written by :meth:`save`."""
        return cls(folder.read("star_words"), *folder.read("star_model").first())


def fit_star_model(cleaned: DataFrame, stop_words: DataFrame) -> StarModel:
    """Fit the model on all cleaned reviews. Duplicate texts add no evidence, so they count once."""
    baseline, min_score, max_score, variance = cleaned.selectExpr(
        "avg(score)", "double(min(score))", "double(max(score))", "var_pop(score)"
    ).first()
    hashed_reviews = cleaned.select(
        _hash_text(col("text")).alias("_text"), "score", "text"
    )
    word_residuals = materialize(
        filter_tokens(tokenize(hashed_reviews), stop_words)
        .groupBy("_text", "word")
        .agg((avg("score") - baseline).alias("residual"))
    )
    word_stats = materialize(count_and_sum(word_residuals, "word", "residual"))

    def compute_weight(n: Column, total: Column) -> Column:
        z_squared = total * total / ((n + PRIOR_TEXTS) * (variance or 1.0))
        return (
            total / (n + PRIOR_TEXTS) * z_squared / (z_squared + HALF_WEIGHT_EVIDENCE)
        )

    leave_one_out_weight = compute_weight(col("n") - 1, col("total") - col("residual"))
    slope, intercept = (
        lookup_join(word_residuals, word_stats, "word")
        .groupBy("_text")
        .agg(avg("residual").alias("y"), _opinion_score(leave_one_out_weight))
        .selectExpr("regr_slope(y, _opinion)", "regr_intercept(y, _opinion)")
        .first()
    )
    weights = word_stats.select(
        "word", compute_weight(col("n"), col("total")).alias("weight")
    )
    return StarModel(
        weights, baseline, min_score, max_score, slope or 0.0, intercept or 0.0
    )


def compute_prediction_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the RMSE of ``baseline`` and ``prediction``, ignoring null scores."""
    return scored.selectExpr(
        "count(score) AS scored_rows",
        "sqrt(avg(pow(score - baseline, 2))) AS baseline_rmse",
        "sqrt(avg(pow(score - prediction, 2))) AS prediction_rmse",
    )


def _hash_text(text: Column) -> Column:
    return unhex(md5(lower(text)))


def _opinion_score(weight: Column) -> Column:
    """Aggregate a text's word weights into a score from -1 to 1, near 0 if all are small."""
    return (F.sum(weight) / (F.sum(F.abs(weight)) + 1)).alias("_opinion")
