"""Tests that streaming results match batch results regardless of micro-batching and restarts."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from starsift.plans.filesystem import ManagedDirectory
from starsift.plans.skew import SALT_COLUMN
from starsift.queries import streams
from starsift.sources.store import VersionedStore
from starsift.sources.tables import SCHEMAS, read_table, stream_table
from starsift.streaming import sinks
from starsift.streaming.ratings import read_movie_effects, track_movie_effects
from starsift.streaming.reviews import read_product_sentiment, track_product_sentiment
from tests.awkward_tables import BAD_RATING_LINES, write_table
from tests.support import assert_matches_sql, assert_rows_equal, read_input_rows

STREAMED_TABLES = {
    "stream_rating_ingest": "rating_lines",
    "stream_movie_effects": "ratings",
    "stream_yearly_genre_stats": "ratings",
    "stream_prediction_error": "rating_lines",
    "stream_product_emotions": "review_bodies",
    "stream_product_sentiment": "reviews",
}


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_restarted_stream_processes_each_row_exactly_once(
    spark, awkward_dir, tmp_path, name, streamed
):
    run_query = getattr(streams, name)
    expected_sql = getattr(streams, f"{name.upper()}_SQL")
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for table_name in SCHEMAS.keys() - {streamed}:
        write_table(input_dir, table_name, read_input_rows(awkward_dir, table_name))
    rows = read_input_rows(awkward_dir, streamed)
    random.Random(9).shuffle(rows)

    (input_dir / f"{streamed}.parquet").mkdir()
    initial_df = run_query(spark, str(input_dir), output_dir)
    assert initial_df.isEmpty()
    for batch_index in range(2):
        write_table(
            input_dir, streamed, rows[batch_index::2], part=f"arrival-{batch_index}"
        )
        assert_matches_sql(
            run_query(spark, str(input_dir), output_dir), str(input_dir), expected_sql
        )
    final_df = run_query(spark, str(input_dir), output_dir)
    assert_matches_sql(final_df, awkward_dir, expected_sql)
    assert initial_df.dtypes == final_df.dtypes


def test_stream_salts_join_key_when_lexicon_is_too_large_to_broadcast(
    spark, awkward_dir, tmp_path, no_broadcast, capsys
):
    lookup_dfs = [
        read_table(spark, awkward_dir, table_name)
        for table_name in ("stop_words", "polarity_lexicon")
    ]
    store = VersionedStore(spark, str(tmp_path))
    reviews_df = stream_table(spark, awkward_dir, "reviews")
    query = track_product_sentiment(reviews_df, *lookup_dfs, store)
    query.awaitTermination()
    query.explain()
    assert re.search(
        rf"hashpartitioning\(word#\d+, {SALT_COLUMN}#", capsys.readouterr().out
    )
    expected_sql = streams.STREAM_PRODUCT_SENTIMENT_SQL
    assert_matches_sql(read_product_sentiment(store), awkward_dir, expected_sql)


def test_malformed_lines_are_quarantined(spark, awkward_dir, tmp_path):
    streams.stream_rating_ingest(spark, awkward_dir, str(tmp_path))
    lines = read_input_rows(awkward_dir, "rating_lines")
    expected = [row for row in lines if row[2] in BAD_RATING_LINES]
    assert_rows_equal(
        VersionedStore(spark, str(tmp_path)).read_appended("bad_lines"), expected
    )


def test_replace_mode_retains_only_recent_versions(spark, tmp_path):
    for part in range(5):
        write_table(tmp_path, "stop_words", [("word",)], part=f"part-{part}")
    store = VersionedStore(spark, str(tmp_path / "output"))
    stream_df = stream_table(spark, str(tmp_path), "stop_words", files_per_batch=1)
    sinks.write_stream(
        stream_df, store, lambda batch_df: {"words": batch_df}
    ).awaitTermination()
    assert [version.number for version in store.versions()] == [2, 3, 4]


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("stream_movie_effects", "movie_tallies", (1, 1, 4.0, 5)),
        ("stream_product_emotions", "product_emotions", (1, "new", 5, b"tasty")),
        ("stream_product_sentiment", "product_sentiment", (1, "new", 5, "tasty")),
    ],
)
def test_single_row_batch_writes_one_row(
    spark, awkward_dir, tmp_path, name, table, row
):
    run_query = getattr(streams, name)
    streamed_table = STREAMED_TABLES[name]
    output_dir = tmp_path / "output"
    for input_table in {
        streamed_table,
        "stop_words",
        "polarity_lexicon",
        "emotion_lexicon",
    }:
        write_table(
            tmp_path,
            input_table,
            read_input_rows(awkward_dir, input_table),
            part="first",
        )
    run_query(spark, str(tmp_path), str(output_dir))
    write_table(tmp_path, streamed_table, [row], part="second")
    run_query(spark, str(tmp_path), str(output_dir))
    first_version, second_version = VersionedStore(spark, str(output_dir)).versions()
    assert (
        first_version.read(table).count() > 5
        and second_version.read(table).count() == 1
    )


@pytest.mark.parametrize("is_stateful", [False, True])
@pytest.mark.parametrize("after_commit", [False, True])
def test_crash_before_or_after_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, is_stateful, after_commit
):
    def run_stream():
        stream_df = stream_table(spark, str(tmp_path), "stop_words")
        sinks.write_stream(
            stream_df.groupBy("word").count() if is_stateful else stream_df,
            VersionedStore(spark, output_dir),
            lambda batch_df: {"words": batch_df},
            output_mode="complete" if is_stateful else "append",
            replace=is_stateful,
        ).awaitTermination()

    def simulate_crash(directory, name):
        if after_commit:
            original_touch(directory, name)
        raise InterruptedError

    output_dir = str(tmp_path / "output")
    original_touch = ManagedDirectory.touch
    write_table(tmp_path, "stop_words", [("a",), ("b",)], part="first")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ManagedDirectory, "touch", simulate_crash)
        run_stream()
    write_table(tmp_path, "stop_words", [("a",)], part="second")
    run_stream()

    if is_stateful:
        assert_rows_equal(
            VersionedStore(spark, output_dir).read("words"), [("a", 2), ("b", 1)]
        )
    else:
        assert_rows_equal(
            VersionedStore(spark, output_dir).read_appended("words"),
            [("a",), ("a",), ("b",)],
        )
