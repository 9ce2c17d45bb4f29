"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased, space-padded words.
Each text is assigned the language whose profile has the smallest out-of-place distance to the
text's own n-gram ranking.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    desc,
    floor,
    isnotnull,
    lit,
    percentile,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from starsift.llm.arrays import (
    slices_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sum_by_key,
)
from starsift.llm.batches import sanitized_text, with_batch_results
from starsift.plans.scratch import materialize, write_and_read
from starsift.plans.tasks import register_pickle_by_value

UNDETERMINED = "und"
LANGUAGE_GRAMS = 1000
DOCUMENT_GRAMS = 300
MAX_LANGUAGES = 1000
# Bits per code point when an n-gram is packed, left to right, into a single integer.
_POINT_BITS = 21
_WINDOW_CHARS = 1 << 18
_BLANK = 1
# Scores are quantized to this many steps to bound the memory used by exact percentiles.
_SCORE_STEPS = 1024

Profiles = Mapping[str, Sequence[int]]


def learn_profiles(docs: DataFrame) -> Profiles:
    """Return the most frequent n-grams for each ``lang``, breaking ties by code point.

    Rows with a null language or no words are ignored, so the result may be empty.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        "lang", sanitized_text().alias("text")
    )
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram bigint, n bigint"
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    profiles = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= LANGUAGE_GRAMS)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .head(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
    return dict(sorted(profiles))


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed only from each row's full ``text``.

    The score is 1 minus the out-of-place distance divided by its maximum possible value. Ties are
    broken by language name. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if there are no profiles. Duplicate rows are preserved, empty input returns an empty
    result, and existing columns with either name are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    return with_batch_results(
        docs,
        sanitized_text(),
        "lang_pred string, score double",
        lambda: _Classifier(broadcast_profiles.value).predict,
        batch_bytes=_WINDOW_CHARS // 2,
    )


def learn_min_scores(docs: DataFrame, profiles: Profiles) -> dict[str, float]:
    """Learn per-language score thresholds that separate real text from character-shuffled text.

    Each threshold is the minimum observed score, clamped between the median and 99th percentile of
    the shuffled scores so that junk documents cannot drag it down. It is also capped at 80% of the
    5th percentile of the real scores, for languages where shuffling has little effect.

    Null texts and texts without letters are ignored, duplicate rows are each counted, and empty
    input returns no thresholds.
    """
    return _compute_score_thresholds(
        _score_with_baseline(docs.select("text"), profiles)
    )


def filter_recognized_languages(
    docs: DataFrame,
    profiles: Profiles,
    min_scores: Mapping[str, float] | None = None,
    learn_from: Column | None = None,
) -> DataFrame:
    """Keep rows whose score meets the ``min_scores`` threshold for their predicted language.

    By default, thresholds are learned from the rows matching ``learn_from``, or from all rows if it
    is omitted. The scored rows are then materialized to avoid classifying any text twice. Languages
    without a threshold use the lowest one.

    Texts that are null, have no letters or use an unknown script are dropped. If there are no
    profiles, every text containing a letter is kept. Rows are returned unchanged, duplicates are
    kept or dropped together, and empty input returns an empty result.
    """
    if not profiles:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_training = lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    rows = docs.select(struct("*").alias("row"), "text", is_training.alias("teaches"))
    if min_scores is None:
        training_rows = _score_with_baseline(rows.filter("teaches"), profiles)
        other_rows = identify_languages(rows.filter("NOT teaches"), profiles)
        combined = training_rows.unionByName(other_rows, allowMissingColumns=True).drop(
            "text"
        )
        scored = materialize(combined, partial(write_and_read, compression="zstd"))
        min_scores = _compute_score_thresholds(scored.filter("teaches"))
    else:
        scored = identify_languages(rows, profiles)
    fallback = min(min_scores.values(), default=0.0)
    map_args = (
        lit(x) for lang in profiles for x in (lang, min_scores.get(lang, fallback))
    )
    threshold = try_element_at(create_map(*map_args), "lang_pred")
    return scored.filter((col("score") > 0) & (col("score") >= threshold)).select(
        "row.*"
    )


def _score_with_baseline(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Like :func:`identify_languages`, but also add each text's ``shuffled`` baseline score."""
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    return with_batch_results(
        docs,
        sanitized_text(),
        "lang_pred string, score double, shuffled double",
        lambda: _Classifier(broadcast_profiles.value).predict_with_baseline,
        batch_bytes=_WINDOW_CHARS // 2,
    )


def _compute_score_thresholds(scored: DataFrame) -> dict[str, float]:
    quantiles = (
        percentile(floor(col(name) * _SCORE_STEPS) / _SCORE_STEPS, probabilities)
        for name, probabilities in (("score", [0.0, 0.05]), ("shuffled", [0.5, 0.99]))
    )
    stats = (
        scored.filter(col("score") > 0).groupBy("lang_pred").agg(*quantiles).collect()
    )
    return {
        language: min(max(score_min, baseline_p50), baseline_p99, 0.8 * score_p05)
        for language, (score_min, score_p05), (baseline_p50, baseline_p99) in stats
    }


class _Classifier:
    """Language classifier that stores profiles as Arrow arrays for vectorized n-gram lookups."""

    def __init__(self, profiles: Profiles) -> None:
        languages = sorted(profiles)
        self._labels = pa.array([UNDETERMINED, *languages])
        self._profiles = [
            pa.array(profiles[language], pa.int64()) for language in languages
        ]

    def predict(self, batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = batch.to_pylist()
        text_ids, ngrams, counts = count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort((text_ids << 32) - counts, kind="stable")
        ranks = concat_ranges(0, np.bincount(text_ids, minlength=len(texts)))
        is_top_k = ranks < DOCUMENT_GRAMS
        text_ids = text_ids[is_top_k]
        ranks = ranks[is_top_k]
        ngrams = pc.dictionary_encode(ngrams[order[is_top_k]])

        # Column 0 is UNDETERMINED, which argmin only picks when every distance is infinite.
        distances = np.full((len(texts), len(self._labels)), np.inf)
        for column, profile in enumerate(self._profiles, 1):
            matches = (
                pc.index_in(ngrams.dictionary, profile)
                .fill_null(-1)
                .take(ngrams.indices)
            )
            profile_ranks = matches.to_numpy()
            penalties = np.where(
                profile_ranks < 0, LANGUAGE_GRAMS, np.abs(profile_ranks - ranks)
            )
            distances[:, column] = np.bincount(text_ids, penalties, len(texts))
        distances[[not any(map(str.isalpha, text)) for text in texts]] = np.inf

        max_distances = LANGUAGE_GRAMS * np.bincount(
            text_ids, minlength=len(texts)
        ).clip(1)
        scores = (1 - distances.min(axis=1) / max_distances).clip(0)
        return self._labels.take(distances.argmin(axis=1)), scores

    def predict_with_baseline(
        self, batch: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        shuffled = pa.array(map(_shuffle_characters, batch.to_pylist()), batch.type)
        return *self.predict(batch), self.predict(shuffled)[1]


def _shuffle_characters(text: str) -> str:
    """Shuffle the characters deterministically, using a checksum of the text as the seed."""
    encoded = bytearray(text, "utf-32-le")
    rng = np.random.default_rng(zlib.crc32(encoded))
    return (
        rng.permutation(np.frombuffer(encoded, np.uint32)).tobytes().decode("utf-32-le")
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_size(pc.binary_length(batch["text"]), 8 * _WINDOW_CHARS):
            languages = pc.dictionary_encode(batch["lang"][chunk])
            lang_ids, ngrams, counts = count_ngrams(
                batch["text"][chunk].to_pylist(), languages.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_ids),
                    "gram": ngrams,
                    "n": counts,
                }
            )


def count_ngrams(texts: list[str], group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group, given one group ID for each text.

    Returns arrays of group IDs, n-grams and counts, sorted by group ID and n-gram. Texts are
    processed in fixed-size windows, so working memory does not grow with text length.
    """
    joined = f" {' '.join(texts)}  "
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    windows = []
    for start in range(0, offsets[-1], _WINDOW_CHARS):
        lengths = np.diff(offsets.clip(start, start + _WINDOW_CHARS))
        windows.append(
            _count_window(joined[start : start + _WINDOW_CHARS + 2], group_ids, lengths)
        )
    if len(windows) == 1:
        return windows[0]
    group_ids, ngrams, counts = (
        np.concatenate(column) for column in zip(*windows, strict=True)
    )
    order = np.lexsort((ngrams, group_ids))
    starts = np.flatnonzero(run_start_mask(group_ids[order], ngrams[order]))
    return (
        group_ids[order[starts]],
        ngrams[order[starts]],
        np.add.reduceat(counts[order], starts),
    )


def _count_window(
    text: str, group_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count the trigram centered on each letter, then derive unigram and bigram counts."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [0, ord(" "), *(_normalize_char(chr(cp)) for cp in unique_code_points)]
    alphabet, symbol_ids = np.unique(normalized, return_inverse=True)
    base = len(alphabet)
    dtype = np.uint32 if (int(group_ids.max()) + 1) * base**3 < 1 << 32 else np.uint64
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, dtype)
    symbol_lookup[unique_code_points] = symbol_ids[2:]

    def pack(group, first, second, third):
        return ((group * base + first) * base + second) * base + third

    def unpack(keys):
        return keys // base**3, keys // base**2 % base, keys // base % base, keys % base

    symbols = symbol_lookup[code_points]
    packed = pack(
        np.repeat(group_ids.astype(dtype), lengths),
        symbols[:-2],
        symbols[1:-1],
        symbols[2:],
    )
    trigrams, counts = np.unique(packed[symbols[1:-1] != _BLANK], return_counts=True)
    group, left, center, right = unpack(trigrams)
    is_start = left == _BLANK
    derived = (
        pack(group, center, 0, 0),
        pack(group, center, right, 0),
        (trigrams - right)[is_start],
    )
    keys, counts = sum_by_key(
        np.concatenate([trigrams, *derived]),
        np.concatenate([np.tile(counts, 3), counts[is_start]]),
    )
    group, *ngram_symbols = unpack(keys)
    first, second, third = (alphabet[symbol] for symbol in ngram_symbols)
    return (
        group.astype(np.int64),
        (first << _POINT_BITS | second) << _POINT_BITS | third,
        counts,
    )


def _normalize_char(character: str) -> int:
    """Return the lowercase code point of a letter or mark, or that of a space for anything else."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


register_pickle_by_value(__name__)
