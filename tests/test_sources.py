"""Tests for reading archives, delimited lines and review exports. All malformed input is synthetic."""

import codecs
import csv
import hashlib
import random
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id
from starsift.plans.sizing import literal_table
from starsift.queries.rating_intake import archive_member_lines
from starsift.queries.review_intake import load_review_files, review_load_report
from starsift.sources import archives, files, review_files
from starsift.sources.store import VersionedStore
from starsift.sources.tables import SCHEMAS, read_files
from tests import brute_force
from tests.awkward_tables import csv_bytes, jsonl_bytes, zip_bytes
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    session_setting,
    read_input_rows,
)

HEADER = ["Id", "ProductId", "Score", "Text"]
EDGE_CASE_NAMES = [
    "plain",
    "münchen",
    "茶/😋",
    "a b",
    "100%",
    "%20+&=;",
    "[1]{2,3}",
    "what?#*",
    "b\\c",
]


def extract_test_archives(spark, contents, block_bytes=archives.BLOCK_BYTES):
    archives_df = literal_table(spark, contents.items(), SCHEMAS["rating_archives"])
    return archives.extract_archives(archives_df, ["ratings.dat"], block_bytes)


@pytest.fixture(params=["table", "folder"])
def exports(request, spark, tmp_path):
    """Return a factory for review file DataFrames holding either inline bytes or file paths."""

    def make_files_df(contents):
        if request.param == "table":
            return literal_table(spark, contents.items(), SCHEMAS["review_files"])
        (tmp_path / "some exports").mkdir()
        for name, content in contents.items():
            (tmp_path / "some exports" / name).write_bytes(content)
        return read_files(spark, str(tmp_path / "some exports"), "review_files")

    return make_files_df


@pytest.fixture
def parse_files(exports):
    return lambda contents: review_files.parse_records(exports(contents))


def test_archive_lines_match_standard_library(spark, data_dir):
    expected = brute_force.read_member_lines(
        read_input_rows(data_dir, "rating_archives"), "ratings.dat"
    )
    assert_rows_equal(archive_member_lines(spark, data_dir), expected)


def test_unreadable_archives_are_reported(spark, awkward_dir, tmp_path):
    archive_member_lines(spark, awkward_dir, str(tmp_path))
    report_df = VersionedStore(spark, str(tmp_path)).read("unreadable_archives")
    assert_rows_equal(
        report_df.select("archive_name"), [("cut-off.zip",), ("empty.zip",)]
    )


@pytest.mark.parametrize("block_bytes", [1, 3, 1000])
def test_line_splitting_is_independent_of_block_size(spark, block_bytes):
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "a\r",
        "a\r\r\nb\rc\n",
        "é\r\n\r\n茶\u2028x\x0b\n",
        "\ufeffa\n",
    ]
    contents = {
        f"{n}.zip": zip_bytes({"d/ratings.dat": text}) for n, text in enumerate(texts)
    }
    lines_df = archives.explode_member_lines(
        extract_test_archives(spark, contents, block_bytes), "ratings.dat"
    )
    assert_rows_equal(
        lines_df, brute_force.read_member_lines(contents.items(), "ratings.dat")
    )


def test_corrupt_member_yields_no_lines(spark):
    valid_zip = zip_bytes(
        {"ratings.dat": "1::2::3::4\n" * 5000 + "last\n"}, zipfile.ZIP_STORED
    )
    blocks_df = extract_test_archives(
        spark, {"damaged.zip": valid_zip.replace(b"last", b"lost")}, block_bytes=100
    )
    assert archives.explode_member_lines(blocks_df, "ratings.dat").isEmpty()
    assert "CRC" in archives.unreadable_archives(blocks_df).first()["error"]


def test_large_file_is_parsed_by_multiple_tasks(spark, parse_files):
    zip_content = zip_bytes({"ratings.dat": "1::2::3::4\n" * 100_000})
    csv_content = csv_bytes(HEADER, [(1, "P", 5, "same")] * 5000)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        for df in (
            extract_test_archives(spark, {"a.zip": zip_content}),
            parse_files({"a.csv": csv_content}),
        ):
            assert df.select(spark_partition_id()).distinct().count() == 4


def test_archives_are_read_from_directory(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "a.zip").write_bytes(zip_bytes({"movies.dat": "one\ntwo"}))
    (tmp_path / "notes.txt").write_text("not an archive")
    lines_df = archives.read_archive_lines(spark, str(tmp_path), "movies.dat")
    assert_rows_equal(lines_df.select("line_no", "line"), [(1, "one"), (2, "two")])


def test_review_files_match_standard_library(spark, data_dir):
    expected = brute_force.parse_review_records(
        read_input_rows(data_dir, "review_files")
    )
    assert_rows_equal(load_review_files(spark, data_dir), expected)


def test_exports_load_from_raw_files_in_data_directory(spark, awkward_dir, tmp_path):
    contents = read_input_rows(awkward_dir, "review_files")
    (tmp_path / "review_files").mkdir()
    for name, content in contents:
        (tmp_path / "review_files" / name).write_bytes(content)
    assert_rows_equal(
        load_review_files(spark, str(tmp_path)),
        brute_force.parse_review_records(contents),
    )


def test_load_report_counts_incomplete_records(spark, data_dir):
    records = brute_force.parse_review_records(
        read_input_rows(data_dir, "review_files")
    )
    record_counts = Counter(row[0] for row in records)
    incomplete_counts = Counter(row[0] for row in records if None in row)
    file_names = [name for name, _ in read_input_rows(data_dir, "review_files")]
    export_names = [name for name in file_names if name.endswith((".csv", ".jsonl"))]
    expected = [
        (name, record_counts[name], 0, incomplete_counts[name], 0)
        for name in export_names
    ]
    assert_rows_equal(review_load_report(spark, data_dir), expected)


def test_arbitrary_text_round_trips_through_csv_and_jsonl(parse_files):
    rng = random.Random(3)
    fragments = ['""', "\r\n", "NA", *'",\n\\ \t#é😋\u2028\ufeff']
    texts = ["".join(rng.choices(fragments, k=rng.randrange(1, 8))) for _ in range(400)]
    rows = [
        (n, texts[-n], n % 5, text)
        for n, text in enumerate([*texts, '"x",\n' * 20_000])
    ]
    contents = {
        "minimal.csv": csv_bytes(HEADER, rows),
        "quoted.csv": csv_bytes(
            HEADER, rows, quoting=csv.QUOTE_ALL, lineterminator="\n"
        )[:-1],
        "records.jsonl": jsonl_bytes(HEADER, rows),
    }
    accepted_df = review_files.get_accepted_records(parse_files(contents))
    assert_rows_equal(accepted_df, [(name, *row) for name in contents for row in rows])


def test_leading_byte_order_mark_is_stripped(parse_files):
    rows = [(1, "P", 5, "text")]
    contents = {
        "quoted.csv": csv_bytes(HEADER, rows, quoting=csv.QUOTE_ALL),
        "late.jsonl": b"\n" + jsonl_bytes(HEADER, rows),
        "bare.csv": b"",
    }
    contents_with_bom = {
        name: codecs.BOM_UTF8 + content for name, content in contents.items()
    }
    expected = [
        (name, 1, *rows[0], None, False) for name in ("quoted.csv", "late.jsonl")
    ]
    assert_rows_equal(parse_files(contents_with_bom), expected)


def test_missing_empty_and_invalid_values_become_null(parse_files):
    contents = {
        "a.csv": b'text,ID,score\r\n"",9223372036854775808,2147483648\r\n\r\nshort\r\n,,\r\n',
        "b.jsonl": b'{"ID": "07", "Score": 5.0, "ProductId": 12, "x": [{}]}\r\n\n{"text": null}',
    }
    null_row = (None, None, None, None)
    assert_rows_equal(
        review_files.get_accepted_records(parse_files(contents)).drop("file_name"),
        [
            null_row,
            (None, None, None, "short"),
            null_row,
            (7, "12", None, None),
            null_row,
        ],
    )


def test_ambiguous_and_malformed_records_are_rejected(exports):
    contents = {
        "a.csv": b"Id,Text,TEXT\n1,x,y\n",
        "b.jsonl": b'{"id": 1, "ID": 2}\n{"id": 3\n{"id": 4}\n',
    }
    files_df = exports(contents)
    records_df = review_files.parse_records(files_df)
    collision_error = "field names collide once lower-cased"
    assert_rows_equal(
        review_files.get_rejected_records(records_df),
        [
            ("a.csv", 1, collision_error),
            ("b.jsonl", 1, collision_error),
            ("b.jsonl", 2, "not a JSON object"),
        ],
    )
    assert collect_rows(review_files.get_accepted_records(records_df)) == [
        ("b.jsonl", 4, None, None, None)
    ]
    report_df = review_files.load_report(records_df, files_df)
    assert_rows_equal(report_df, [("a.csv", 1, 1, 0, 0), ("b.jsonl", 3, 2, 1, 0)])


def test_every_export_has_a_report_row(exports):
    files_df = exports(
        {
            "header only.csv": b"Id,ProductId,Score,Text\n",
            "empty.jsonl": b"",
            "unnamed.csv": b'Id,ProductId,Score,Text,,\n1,P,5,a 5" tin,,\n2,P,5,"never closed\n',
            "latin.csv": b"Id,ProductId,Score,Text\n1,P,5,caf\xe9\n2,P,5,tea\n",
            "[1]%20+é.jsonl": b'{"id": 1, "productid": "P", "score": 5, "text": "caf\xe9"}',
            "notes.txt": b"skipped",
        }
    )
    expected = [("header only.csv", 0, 0), ("empty.jsonl", 0, 0), ("unnamed.csv", 2, 0)]
    expected += [("latin.csv", 2, 1), ("[1]%20+é.jsonl", 1, 1)]
    report_df = review_files.load_report(review_files.parse_records(files_df), files_df)
    assert_rows_equal(
        report_df,
        [
            (name, num_records, 0, 0, num_repaired)
            for name, num_records, num_repaired in expected
        ],
    )


def test_large_jsonl_file_is_scanned_by_multiple_tasks(spark, tmp_path, scratch_dir):
    rows = [(n, "P", 5, "text " * (n % 9 + 1)) for n in range(1, 3001)]
    (tmp_path / "large.jsonl").write_bytes(
        jsonl_bytes(HEADER, rows).replace(b"\n", b"\n\n")
    )
    manifest_df = read_files(spark, str(tmp_path), "review_files")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "50k"):
        records_df = review_files.parse_records(manifest_df)
    assert "content" not in manifest_df.columns
    assert (
        max(
            len(list(directory.glob("rows/*.parquet")))
            for directory in scratch_dir.iterdir()
        )
        > 3
    )
    assert_rows_equal(
        records_df.select("record_no", "review_id"), [(n, n) for n, *_ in rows]
    )


def test_single_csv_file_is_scanned_by_multiple_tasks(spark, tmp_path, scratch_dir):
    rng = random.Random(5)
    fragments = [
        b'"',
        b'""',
        b",",
        b',"',
        b"\n",
        b"\r\n",
        b"\n\n",
        b"7",
        b"word",
        b"\xe9 ",
    ]
    rows = [(n, "P", 5, 'a "b",\r\n\n' * rng.choice([1, 2, 150])) for n in range(20)]
    contents = {
        "long.csv": csv_bytes(HEADER, rows),
        "random.csv": csv_bytes(HEADER, [])
        + b"".join(rng.choices(fragments, k=4000))
        + b'x"\n',
        "unclosed.csv": csv_bytes(HEADER, rows[:3])
        + b'1,P,5,"open\n'
        + b"2,P,4,tea\n\n" * 200,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        records_df = review_files.parse_records(
            read_files(spark, str(tmp_path), "review_files")
        )
    scratch_dfs = [
        spark.read.parquet(str(directory / "rows"))
        for directory in scratch_dir.iterdir()
    ]
    assert any(
        df.select("split").distinct().count() > 3
        for df in scratch_dfs
        if "split" in df.columns
    )
    unsplit_files_df = literal_table(spark, contents.items(), SCHEMAS["review_files"])
    assert_rows_equal(
        records_df, collect_rows(review_files.parse_records(unsplit_files_df))
    )


@pytest.fixture(params=["streamed by Arrow", "fetched by Spark"])
def odd_folder(request, spark, tmp_path, monkeypatch):
    """Return a factory that writes files to a directory with special characters in its name.

    The factory returns the file manifest and whether Arrow, rather than Spark, reads the files.
    """
    is_streamed = request.param == "streamed by Arrow"
    if not is_streamed:
        monkeypatch.setattr(files, "ARROW_SCHEMES", {})

    def make_manifest(table_name, contents):
        for name, content in contents.items():
            (tmp_path / "März 5%" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "März 5%" / name).write_bytes(content)
        return read_files(spark, str(tmp_path / "März 5%"), table_name), is_streamed

    return make_manifest


def order_with_file_first(manifest_df, prefix):
    """Reorder the manifest so that file names starting with `prefix` come first."""
    rows = sorted(
        collect_rows(manifest_df), key=lambda row: not row[0].startswith(prefix)
    )
    return literal_table(manifest_df.sparkSession, rows, manifest_df.schema.toDDL())


@pytest.mark.parametrize("first", ["plain", "münchen"])
def test_archives_with_special_character_names_load_in_any_order(odd_folder, first):
    contents = {
        f"{name}.zip": zip_bytes({"ratings.dat": name}) for name in EDGE_CASE_NAMES
    }
    manifest_df, is_streamed = odd_folder("rating_archives", {**contents, "ö.zip": b""})
    manifest_df = order_with_file_first(manifest_df, first)
    blocks_df = archives.extract_archives(manifest_df, ["ratings.dat"])
    lines_df = archives.explode_member_lines(blocks_df, "ratings.dat").select(
        "archive_name", "line"
    )
    assert_rows_equal(lines_df, [(f"{name}.zip", name) for name in EDGE_CASE_NAMES])
    assert_rows_equal(
        archives.unreadable_archives(blocks_df).select("archive_name"), [("ö.zip",)]
    )
    assert (
        "path" in files.distribute_files(manifest_df, "archive_name").columns
    ) == is_streamed


@pytest.mark.parametrize("first", ["plain", "münchen"])
def test_exports_with_special_character_names_are_scanned_in_splits_and_reported(
    odd_folder, all_plans, first
):
    contents = {"ä.csv": b"", "ö.jsonl": b""}
    for name in EDGE_CASE_NAMES:
        contents[f"{name}.csv"] = csv_bytes(HEADER, [(1, "P", 5, "tea")])
        contents[f"{name}.jsonl"] = jsonl_bytes(HEADER, [(1, "P", 5, "tea")])
    manifest_df = order_with_file_first(odd_folder("review_files", contents)[0], first)
    report_df = review_files.load_report(
        review_files.parse_records(manifest_df), manifest_df
    )
    assert_rows_equal(
        report_df,
        [(name, int(bool(content)), 0, 0, 0) for name, content in contents.items()],
    )
    assert "binaryFile" not in all_plans(report_df)
    digests = [
        (name, hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
    assert_rows_equal(files.compute_file_digests(manifest_df, "file_name"), digests)


def test_archive_members_are_distributed_across_tasks(spark, tmp_path):
    members = {
        f"{year}/ratings.dat": f"{year}\n" * (year - 2000) for year in range(2000, 2013)
    }
    content = zip_bytes({**members, "old_ratings.dat": "noise"})
    (tmp_path / "years.zip").write_bytes(content)
    manifest_df = read_files(spark, str(tmp_path), "rating_archives")
    assignments_df = archives.distribute_members(manifest_df, ["ratings.dat"])
    partition_counts_df = assignments_df.groupBy(spark_partition_id()).agg(
        F.sum(size("entries"))
    )
    assert sorted(count for _, count in collect_rows(partition_counts_df)) == [
        3,
        3,
        3,
        4,
    ]
    assert "binaryFile" not in get_physical_plan(assignments_df)
    lines_df = archives.read_archive_lines(spark, str(tmp_path), "ratings.dat")
    assert_rows_equal(
        lines_df, brute_force.read_member_lines([("years.zip", content)], "ratings.dat")
    )


def test_missing_or_partially_corrupt_archive_is_reported_once(spark, tmp_path):
    members = {
        "a/ratings.dat": "sound",
        "b/ratings.dat": "last",
        "c/ratings.dat": "last",
    }
    valid_zip = zip_bytes(members, zipfile.ZIP_STORED)
    (tmp_path / "damaged.zip").write_bytes(valid_zip.replace(b"last", b"lost"))
    (tmp_path / "intact.zip").write_bytes(valid_zip)
    manifest_rows = [
        (name, (tmp_path / name).as_uri())
        for name in ("damaged.zip", "intact.zip", "gone")
    ]
    manifest_df = literal_table(
        spark, manifest_rows, "archive_name string, path string"
    )
    blocks_df = archives.extract_archives(manifest_df, ["ratings.dat"])
    lines_df = archives.explode_member_lines(blocks_df, "ratings.dat")
    assert_rows_equal(
        lines_df,
        brute_force.read_member_lines([("intact.zip", valid_zip)], "ratings.dat"),
    )
    unreadable_df = archives.unreadable_archives(blocks_df).select("archive_name")
    assert_rows_equal(unreadable_df, [("damaged.zip",), ("gone",)])


def test_invalid_bytes_in_a_member_are_counted(spark):
    content = zip_bytes({"ratings.dat": b"\xff\n\xef\xbf\xbd\n\xfe"})
    assert_rows_equal(
        archives.find_repaired_members(extract_test_archives(spark, {"a": content})),
        [("a", "ratings.dat", 2)],
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_uniform_review_files_use_built_in_readers(spark, tmp_path, file_format):
    rows = [(1, "007", 5, 'say "hi",\nbye'), (2, None, None, "NA")]
    reviews_df = literal_table(
        spark, rows, "Id bigint, ProductId string, SCORE int, Text string"
    )
    path = str(tmp_path / "reviews")
    reviews_df.write.save(path, file_format, header=True, escape='"')
    assert_rows_equal(review_files.read_reviews(spark, path, file_format), rows)
