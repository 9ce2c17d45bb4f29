"""Tests for versioned output directories."""

import pytest

from starsift.sources.store import VersionedStore
from tests.support import assert_rows_equal


def commit_number(store, number):
    with store.commit() as version:
        version.write("numbers", store.spark.range(number, number + 1))


def test_read_returns_latest_version_and_read_appended_returns_all(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "a store"))
    assert store.is_empty()
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    commit_number(store, 10)
    commit_number(store, 11)
    assert [version.number for version in store.versions()] == [0, 1]
    assert_rows_equal(store.read("numbers"), [(11,)])
    assert_rows_equal(store.read_appended("numbers"), [(10,), (11,)])


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    commit_number(store, 10)
    with pytest.raises(InterruptedError), store.commit() as version:
        version.write("numbers", spark.range(99, 100))
        raise InterruptedError
    assert not store.has(1)
    assert_rows_equal(store.read("numbers"), [(10,)])
    commit_number(store, 11)
    assert_rows_equal(store.read_appended("numbers"), [(10,), (11,)])


def test_prune_preserves_files_and_versions_from_earlier_runs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    commit_number(VersionedStore(spark, str(tmp_path)), 0)
    store = VersionedStore(spark, str(tmp_path))
    for number in (1, 2, 3):
        commit_number(store, number)
    store.prune(keep=1)
    assert [version.number for version in store.versions()] == [0, 3]
    assert (tmp_path / "notes.txt").exists()
