"""End-to-end tests for the file-to-table pipelines and incremental merges."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from starsift.queries import rating_intake, rating_models, review_intake, review_terms
from starsift.queries.rating_splits import train_test_validation_split
from starsift.reviews.cleaning import clean
from starsift.sources.store import VersionedStore, Version
from starsift.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import BAD_RATING_LINES, write_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    read_input_rows,
)


def list_written_tables(spark, output_dir):
    version_dir = Path(
        urlparse(VersionedStore(spark, str(output_dir)).latest().path).path
    )
    return {
        str(path.relative_to(version_dir))
        for path in version_dir.rglob("*")
        if path.is_dir()
    }


def expected_file_terms(data_dir):
    records = brute_force.parse_review_records(
        read_input_rows(data_dir, "review_files")
    )
    return brute_force.count_terms(records, read_input_rows(data_dir, "stop_words"))


def expected_merged_terms(data_dir):
    stored_tables = (
        read_input_rows(data_dir, name) for name in ("reviews", "stop_words")
    )
    return brute_force.tf_idf(
        brute_force.count_terms(*stored_tables) + expected_file_terms(data_dir)
    )


def test_rating_preparation(spark, data_dir):
    archives = read_input_rows(data_dir, "rating_archives")
    expected = brute_force.enrich_ratings(
        brute_force.read_archived_ratings(archives),
        brute_force.read_archived_movies(archives),
        dict(read_input_rows(data_dir, "year_overrides")),
    )
    assert_rows_equal(rating_intake.rating_preparation(spark, data_dir), expected)


def test_rerun_replaces_prepared_table_and_reports(spark, awkward_dir, tmp_path):
    first_run = collect_rows(
        rating_intake.rating_preparation(spark, awkward_dir, str(tmp_path))
    )
    rating_intake.rating_preparation(spark, awkward_dir, str(tmp_path))
    store = VersionedStore(spark, str(tmp_path))
    assert_rows_equal(store.read("prepared_ratings").drop("rated_at"), first_run)
    assert_rows_equal(
        store.read("bad_rating_lines").select("line"), zip(BAD_RATING_LINES[1:])
    )
    audit_df = store.read("release_year_audit").select("movie_id", "movie_year", "side")
    assert_rows_equal(audit_df, [(5, 3000, "high")])
    assert store.read("unreadable_archives").count() == 2


def test_rating_study_matches_leaderboard_on_extracted_tables(
    spark, data_dir, tmp_path
):
    archives = read_input_rows(data_dir, "rating_archives")
    extracted_dir = tmp_path / "unpacked"
    write_table(extracted_dir, "ratings", brute_force.read_archived_ratings(archives))
    write_table(extracted_dir, "movies", brute_force.read_archived_movies(archives))
    write_table(
        extracted_dir, "year_overrides", read_input_rows(data_dir, "year_overrides")
    )

    result_df = rating_models.rating_prediction_study(
        spark, data_dir, str(tmp_path / "output")
    )
    assert_matches_sql(
        result_df, str(extracted_dir), rating_models.RATING_MODEL_LEADERBOARD_SQL
    )
    assert list_written_tables(spark, tmp_path / "output") >= {
        *("sets/split=train", "sets/split=test", "sets/split=validation"),
        *("release_year_audit", "unreadable_archives"),
        *(
            "exploration_report",
            "column_summary",
            "user_activity",
            "user_activity_summary",
        ),
        *(
            "ratings_per_title_histogram",
            "ratings_per_user_histogram",
            "movie_effect_histogram",
        ),
        *("movie_age_trend", "user_rating_trend", "model_comparison"),
        *("movie_age_confidence_band", "user_rating_spline"),
        *("penalty_sweep_two_effects", "penalty_sweep_four_effects"),
    }


def test_leaderboard_runs_from_stored_splits(spark, awkward_dir, tmp_path):
    splits_dir = str(tmp_path / "sets")
    catalogue_dir = tmp_path / "catalogue"
    train_test_validation_split(spark, awkward_dir, splits_dir)
    for name in ("movies", "year_overrides"):
        write_table(catalogue_dir, name, read_input_rows(awkward_dir, name))
    result_df = rating_models.rating_model_leaderboard(
        spark, str(catalogue_dir), splits_dir=splits_dir
    )
    assert_matches_sql(
        result_df, awkward_dir, rating_models.RATING_MODEL_LEADERBOARD_SQL
    )


def test_review_preparation(spark, data_dir, tmp_path):
    tf_idf_df = review_intake.review_preparation(spark, data_dir, str(tmp_path))
    assert_rows_equal(tf_idf_df, brute_force.tf_idf(expected_file_terms(data_dir)))

    store = VersionedStore(spark, str(tmp_path))
    records = brute_force.parse_review_records(
        read_input_rows(data_dir, "review_files")
    )
    complete_records = brute_force.clean_reviews(records)
    assert_rows_equal(
        store.read("cleaned_reviews").select("productid", "score", "text"),
        complete_records,
    )
    totals_df = store.read("load_report").selectExpr("sum(records)", "sum(incomplete)")
    assert_rows_equal(totals_df, [(len(records), len(records) - len(complete_records))])


@pytest.mark.parametrize("name", ["append_new_ratings", "upsert_latest_ratings"])
def test_rating_merge_is_idempotent_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def write_or_crash(version, table, df):
        if table == "bad_lines":
            raise InterruptedError
        return original_write(version, table, df)

    query = getattr(rating_intake, name)
    original_write = Version.write
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "write", write_or_crash)
        query(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        merged_df = query(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            merged_df, awkward_dir, getattr(rating_intake, f"{name.upper()}_SQL")
        )
    assert VersionedStore(spark, str(tmp_path)).read("bad_lines").count() == len(
        BAD_RATING_LINES
    )


def test_movie_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        collect_rows(
            rating_intake.upsert_movie_catalogue(spark, awkward_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert Counter(row[3] for row in first_run) == {
        "unchanged": 10,
        "updated": 3,
        "inserted": 2,
    }
    assert_rows_equal(second_run, [(*row[:3], "unchanged") for row in first_run])


def test_merged_term_table_matches_full_rebuild(spark, data_dir):
    assert_rows_equal(
        review_terms.merge_term_table(spark, data_dir), expected_merged_terms(data_dir)
    )
