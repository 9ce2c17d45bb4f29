"""Common table expressions (CTEs) shared by the SQL definitions of several queries."""

from __future__ import annotations

from collections.abc import Sequence

from starsift.reviews.emotions import CATEGORIES

RATED = "rated AS (SELECT * FROM ratings WHERE rating IS NOT NULL)"

IS_VALID_LINE = r"regexp_full_match(line, '[0-9]{1,18}::[0-9]{1,18}::([0-9]+(\.[0-9]+)?)?::[0-9]{0,10}')"

VALID_LINES = f"""
good_lines AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS rated_at
    FROM (SELECT line_id, string_split(line, '::') AS f FROM rating_lines WHERE {IS_VALID_LINE}))"""

PARSED_MOVIES = """
parsed_movies AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN f[1]::BIGINT END AS movie_id,
           CASE WHEN f IS NOT NULL THEN coalesce(f[2], '') END AS title,
           CASE WHEN f IS NOT NULL THEN coalesce(array_to_string(f[3:], '::'), '') END AS genres
    FROM (SELECT line_id, string_split(line, '::') AS f FROM movie_lines))"""

TITLE_YEAR = "TRY_CAST(regexp_extract(title, '[0-9]{4}') AS INT)"

RATING_YEAR = "year(make_timestamp(rated_at * 1000000))::INT"

CATALOGUE = f"""
catalogue AS (
    SELECT *, 2022 - movie_year AS movie_age
    FROM (SELECT movie_id, title, genres, coalesce(movie_year, {TITLE_YEAR}) AS movie_year
          FROM movies FULL JOIN year_overrides USING (movie_id)))"""

EXPLODED_GENRES = "unnest(coalesce(string_split(genres, '|'), [NULL]))"

CLEANED_REVIEWS = """
cleaned AS (
    SELECT review_id, productid, score, regexp_replace(text, '<[^>]+>', '', 'g') AS text
    FROM reviews WHERE productid IS NOT NULL AND score IS NOT NULL AND text IS NOT NULL)"""

WORDS = r"regexp_extract_all(lower(text), '[\pL\pM\pN_]+(?:[''’.][\pL\pM\pN_]+)*')"

TERMS = f"""{CLEANED_REVIEWS},
terms AS (
    SELECT productid, word, score, count(*) AS n
    FROM (SELECT productid, score, unnest({WORDS}) AS word FROM cleaned)
    WHERE word NOT IN (SELECT word FROM stop_words) AND regexp_matches(word, '[a-z]')
    GROUP BY ALL)"""


def with_catalogue_columns(source: str) -> str:
    """Return a subquery that left-joins ``source`` to :data:`CATALOGUE`."""
    return f"(SELECT * FROM {source} LEFT JOIN catalogue USING (movie_id))"


def stratified_split(
    name: str, source: str, seed: int, hash_keys: str = "user_id, movie_id"
) -> str:
    """Build a CTE that assigns each rating a ``stratum`` and flags 10% of each as ``held_out``."""
    return f"""
{name} AS MATERIALIZED (
    SELECT user_id, movie_id, rating, rated_at, stratum::INT AS stratum,
           row_number() OVER (
               PARTITION BY stratum
               ORDER BY md5(concat_ws(':', {seed}, {hash_keys})), rated_at NULLS LAST, rating
           ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held_out
    FROM (SELECT *, len(list_filter(cuts, lambda q: q > list_min(cuts) AND q < rating)) AS stratum
          FROM (SELECT *, (SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75]))
                           FROM {source}) AS cuts
                FROM {source})))"""


def repaired_holdout(name: str, source: str) -> str:
    """Build a CTE that adds a ``held`` flag to ``source``, excluding cold-start rows.

    A row is ``held`` if it is ``held_out`` and its user and movie both appear in the training rows.
    """
    return f"""
{name} AS (
    SELECT *, held_out AND user_id IN (SELECT user_id FROM {source} WHERE NOT held_out)
                       AND movie_id IN (SELECT movie_id FROM {source} WHERE NOT held_out) AS held
    FROM {source})"""


SPLITS = f"""{RATED},
{stratified_split("first_draw", "rated", 1)}, {repaired_holdout("first_holdout", "first_draw")},
validation AS (SELECT user_id, movie_id, rating, rated_at FROM first_holdout WHERE held),
development AS (SELECT user_id, movie_id, rating, rated_at FROM first_holdout WHERE NOT held),
{stratified_split("second_draw", "development", 2)}, {repaired_holdout("second_holdout", "second_draw")},
test AS (SELECT user_id, movie_id, rating, rated_at FROM second_holdout WHERE held),
train AS (SELECT user_id, movie_id, rating, rated_at FROM second_holdout WHERE NOT held)"""


def bias_model(
    name: str,
    train_table: str,
    eval_table: str,
    keys: Sequence[str],
    penalties: str = "[2.0]",
) -> str:
    """Build one effects CTE ``<name>_<key>`` per key and a predictions CTE ``<name>``.

    Each CTE is computed for every ``penalty`` in the SQL list ``penalties``.
    """
    baseline = f"unnest({penalties})::DOUBLE AS penalty, (SELECT avg(rating) FROM {train_table})"
    train_sql = f"(SELECT *, {baseline} AS prediction FROM {train_table})"
    eval_sql = f"(SELECT *, {baseline} AS prediction FROM {eval_table})"
    ctes = []
    for key in keys:
        ctes.append(f"""
{name}_{key} AS (
    SELECT penalty, {key}, count(*) AS n, sum(rating - prediction) / (count(*) + penalty) AS effect
    FROM {train_sql} GROUP BY penalty, {key})""")
        train_sql, eval_sql = (
            f"""(
    SELECT r.* REPLACE (prediction + effect AS prediction) FROM {subquery} r
    LEFT JOIN {name}_{key} e ON r.penalty = e.penalty AND r.{key} IS NOT DISTINCT FROM e.{key})"""
            for subquery in (train_sql, eval_sql)
        )
    return ",".join([*ctes, f"\n{name} AS {eval_sql}"])


RMSE = "sqrt(avg((rating - prediction) ** 2))"


def penalty_sweep(
    name: str, train_table: str, eval_table: str, keys: Sequence[str]
) -> str:
    """Build the CTE ``<name>`` with ``n``, ``rmse`` and ``is_best`` per penalty from 0 to 10."""
    model = bias_model(
        f"{name}_model",
        train_table,
        eval_table,
        keys,
        "[step / 4 FOR step IN range(41)]",
    )
    return f"""{model},
{name} AS MATERIALIZED (
    SELECT penalty, count(*) AS n, {RMSE} AS rmse,
           row_number() OVER (ORDER BY round(rmse, 12), penalty) = 1 AS is_best
    FROM {name}_model GROUP BY penalty)"""


STATISTICS = """
       min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS maximum"""


def histogram(source: str, bins: int, count_name: str) -> str:
    """Build the final CTEs and SELECT for a histogram of ``source.x``, which cannot be constant."""
    return f"""
scaled AS (
    SELECT (max(x) OVER () - min(x) OVER ()) / {bins - 1} AS width, round(x / width, 9) AS place
    FROM {source}),
binned AS (
    SELECT greatest(ceil(place - 0.5), floor(min(place) OVER () + 0.5))::BIGINT AS bin FROM scaled)
SELECT bin, bin * (SELECT max(width) FROM scaled) AS center,
       (SELECT count(*) FROM binned WHERE binned.bin = axis.bin) AS {count_name}
FROM (SELECT unnest(generate_series(min(bin), max(bin))) AS bin FROM binned) axis"""


def emotion_counts(source: str) -> str:
    """Build the ``emotions`` CTE: ``stars`` and ten category counts per review in ``source``."""
    counts = ", ".join(
        f"count(*) FILTER (sentiment = '{name}') AS {name}" for name in CATEGORIES
    )
    return f"""
matches AS (
    SELECT DISTINCT review_id, word, sentiment
    FROM (SELECT review_id, unnest(regexp_extract_all(lower(text), '[a-z'']+')) AS word
          FROM {source})
    JOIN emotion_lexicon USING (word)),
emotions AS (
    SELECT review_id, productid, score AS stars, text IS NULL AS is_unreadable, {counts}
    FROM {source} LEFT JOIN matches USING (review_id) GROUP BY ALL)"""


EMOTION_COLUMNS = ", ".join(CATEGORIES)

EMOTION_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in CATEGORIES)


def local_fits(origins: str = "SELECT origin FROM grid") -> str:
    """Build LOESS CTEs on ``points``: a plot ``grid``, and ``weights`` and ``fits`` per origin."""
    window_clause = "WINDOW fit AS (PARTITION BY origin)"
    return f"""
extent AS (SELECT min(x) AS low, max(x) AS high FROM points),
grid AS (
    SELECT point::INT AS point, if(point = 80, high, (high - low) / 79 * (point - 1) + low) origin
    FROM extent, range(1, 81) AS steps(point)),
reaches AS (
    SELECT origin, list_sort(list(abs(x - origin)))[count(*) * 3 // 4] AS reach
    FROM (SELECT DISTINCT origin FROM ({origins})), points GROUP BY origin),
near AS (
    SELECT origin, x, y, (x - origin) / reach AS u, (1 - abs(u) ^ 3) ^ 3 AS mass
    FROM reaches, points WHERE abs(x - origin) < reach
    {window_clause} QUALIFY count(DISTINCT x) OVER fit >= 3),
linear AS (
    SELECT *, sum(mass * u) OVER fit / sum(mass) OVER fit AS center, u - center AS p1
    FROM near {window_clause}),
quadratic AS (
    SELECT *, sum(mass * p1 ^ 3) OVER fit / sum(mass * p1 ^ 2) OVER fit AS skew,
           sum(mass * p1 ^ 2) OVER fit / sum(mass) OVER fit AS spread,
           (p1 - skew) * p1 - spread AS p2
    FROM linear {window_clause}),
weights AS (
    SELECT origin, x, y, sum(mass * y) OVER fit / sum(mass) OVER fit AS level,
           mass * (1 / sum(mass) OVER fit - center * p1 / sum(mass * p1 ^ 2) OVER fit
                   + ((center + skew) * center - spread) * p2 / sum(mass * p2 ^ 2) OVER fit) AS w
    FROM quadratic {window_clause}),
fits AS (
    SELECT origin, max(level) + sum(w * (y - level)) AS fitted, sum(w * w) AS gain
    FROM weights GROUP BY origin)"""


# The 0.975 quantile of Student's t-distribution for ``freedom.df``, found by Newton's method. The
# density of ``atan(t / sqrt(df))`` is a power of its cosine, integrated here with Simpson's rule.
T_CRITICAL_VALUE = """
student AS (
    WITH RECURSIVE newton(step, df, angle) AS (
        SELECT 0, df, 0::DOUBLE FROM freedom
        UNION ALL
        SELECT step + 1, df, angle + (
            0.475 * sqrt(pi()) * exp(lgamma(df / 2) - lgamma((df + 1) / 2))
            - angle / 60000 * list_sum([
                cos(angle * i / 20000) ^ (df - 1) * if(i % 20000 = 0, 1, 2 + 2 * (i % 2))
                FOR i IN range(20001)])) / cos(angle) ^ (df - 1)
        FROM newton WHERE step < 12)
    SELECT sqrt(df) * tan(angle) AS t FROM newton WHERE step = 12)"""
