"""Read CSV and JSON Lines review exports whose field names vary in case and order by file.

Spark's built-in readers apply one header to all files, so mixed exports are parsed with string
functions instead: each file is split into records, the records are repartitioned so that a large
file does not skew one task, and each record is mapped to the field names of its own file.

Files in a folder are scanned in splits and never loaded whole, on any file system. A CSV split may
start inside a quoted field, so it is parsed for both initial quote states, and the preceding splits
then determine which one applies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    from_json,
    get,
    inline_outer,
    is_valid_utf8,
    lag,
    last,
    length,
    lit,
    lower,
    make_valid_utf8,
    map_keys,
    map_values,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions.text import parse_unsigned_int
from starsift.operators.columns import lowercase_columns
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import literal_table
from starsift.sources.files import normalize_path, collect_paths, scan_files

# The declared schema: maps each column to its lowercase source field name and data type.
REVIEW_FIELDS = {
    "review_id": ("id", "bigint"),
    "productid": ("productid", "string"),
    "score": ("score", "int"),
    "text": ("text", "string"),
}
REVIEW_COLUMNS = list(REVIEW_FIELDS)

_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
# RFC 4180: a quoted field may contain any character, with quotes doubled. Blank lines are skipped.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_CSV_RECORD = rf"{_BYTE_ORDER_MARK}(?!\r?\n|\z)({_CSV_FIELD}(?:,{_CSV_FIELD})*+)"
_JSON_RECORD = rf"{_BYTE_ORDER_MARK}(\S[^\n]*+)"
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_READER_OPTIONS = {
    "csv": {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False},
    "json": {"primitivesAsString": True},
}


def read_reviews(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read reviews from CSV, JSON, Parquet or ORC files that all share one schema."""
    options = _READER_OPTIONS.get(file_format, {})
    df = lowercase_columns(spark.read.load(path, file_format, **options))
    return df.select(_build_review_columns(lambda name: df[name].cast("string")))


def parse_records(files: DataFrame) -> DataFrame:
    """Parse each record into a typed row with its ``file_name``, ``record_no`` and any ``problem``.

    A record is flagged ``repaired`` if invalid UTF-8 bytes in it were replaced with U+FFFD. Only
    ``.csv`` and ``.jsonl`` files are read. Pass the result to :func:`get_accepted_records` and
    :func:`get_rejected_records`.
    """
    split_fn = _scan_records if "path" in files.columns else _split_records
    records = split_fn(_filter_supported_files(files)).repartition(
        "file_name", "record_no"
    )
    is_csv = col("header").isNotNull()
    records = records.withColumn(
        "json", when(~is_csv, from_json("record", "map<string, string>"))
    )
    names = coalesce("header", transform(map_keys("json"), lower))
    values = when(is_csv, _parse_csv_fields(col("record"))).otherwise(
        map_values("json")
    )
    fields = struct(names.alias("names"), values.alias("values"))
    # The generator blocks predicate pushdown, which would re-parse each record for later filters.
    parsed = records.select(
        "file_name", "record_no", "repaired", inline_outer(array(fields))
    )

    def get_field(name: str) -> Column:
        return get("values", (array_position("names", name) - 1).cast("int"))

    non_empty_names = array_remove("names", "")
    problem = when(col("names").isNull(), "not a JSON object").when(
        size(array_distinct(non_empty_names)) < size(non_empty_names),
        "field names collide once lower-cased",
    )
    quality_columns = problem.alias("problem"), "repaired"
    return parsed.select(
        "file_name", "record_no", *_build_review_columns(get_field), *quality_columns
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the parsable records, including incomplete ones, with their ``file_name``."""
    return records.filter(col("problem").isNull()).select("file_name", *REVIEW_COLUMNS)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the location and rejection reason of each malformed or ambiguous record."""
    return records.filter(col("problem").isNotNull()).select(
        "file_name", "record_no", "problem"
    )


def load_report(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count the ``records`` and data quality issues per file, including empty files.

    A record may be either ``rejected`` or ``incomplete``, and independently ``repaired``.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in REVIEW_COLUMNS)
    combined = records.unionByName(
        _filter_supported_files(files).select("file_name"), allowMissingColumns=True
    )
    return combined.groupBy("file_name").agg(
        count("record_no").alias("records"),
        count("problem").alias("rejected"),
        expr(f"count_if(record_no > 0 AND problem IS NULL AND ({has_null}))").alias(
            "incomplete"
        ),
        count_if("repaired").alias("repaired"),
    )


def _filter_supported_files(files: DataFrame) -> DataFrame:
    return files.filter("endswith(file_name, '.csv') OR endswith(file_name, '.jsonl')")


def _split_records(files: DataFrame) -> DataFrame:
    """Split file contents into records numbered from 1, with the ``header`` names for CSV files."""
    is_csv = col("file_name").endswith(".csv")
    text = make_valid_utf8(col("content").cast("string"))
    pattern = when(is_csv, _CSV_RECORD).otherwise(_JSON_RECORD)
    header = transform(_parse_csv_fields(get("records", 0)), lower)
    records = (
        files.withColumn("is_valid", is_valid_utf8(col("content").cast("string")))
        .select(
            "file_name",
            "is_valid",
            regexp_extract_all(text, pattern, 1).alias("records"),
        )
        .withColumn("header", when(is_csv, header))
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (index, record)"
        )
    )
    record_no = col("index").cast("bigint") + when(is_csv, 0).otherwise(1)
    repaired = ~col("is_valid") & col("record").contains("\N{REPLACEMENT CHARACTER}")
    numbered = records.withColumns({"record_no": record_no, "repaired": repaired})
    return numbered.filter("record_no > 0")


def _scan_records(files: DataFrame) -> DataFrame:
    """Return the same records as :func:`_split_records`, for a manifest of file paths."""
    schema = "file_name string, header binary, record_no bigint, record binary"
    records = literal_table(files.sparkSession, [], schema)
    for suffix, scan_fn in ((".csv", _scan_csv), (".jsonl", _scan_json_lines)):
        if paths := collect_paths(files.filter(col("file_name").endswith(suffix))):
            records = records.unionByName(
                scan_fn(files, paths), allowMissingColumns=True
            )
    header, record = (col(name).cast("string") for name in ("header", "record"))
    return records.withColumns(
        {
            "header": transform(_parse_csv_fields(make_valid_utf8(header)), lower),
            "record": make_valid_utf8(record),
            "repaired": ~is_valid_utf8(record),
        }
    )


def _scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line as ``value``, without the line feed, with its ``path`` and ``split``."""
    return scan_files(spark, paths, "text", lineSep="\n")


def _scan_json_lines(files: DataFrame, paths: list[str]) -> DataFrame:
    """Read non-blank lines, numbered within each split and offset by cumulative line counts."""
    lines = _scan_lines(files.sparkSession, paths)
    lines = materialize(
        lines.filter(col("value").rlike(r"\S")).select(
            "path",
            "split",
            monotonically_increasing_id().alias("serial"),
            col("value").cast("binary").alias("record"),
        )
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    splits = (
        lines.groupBy("path", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last"))
        .join(files.select("file_name", normalize_path()), "path")
        .select(
            "path",
            "split",
            "file_name",
            (cumulative_lines - col("last")).alias("offset"),
        )
    )
    numbered = lookup_join(lines, materialize(splits), ["path", "split"])
    return numbered.selectExpr("file_name", "serial + offset AS record_no", "record")


def _scan_csv(files: DataFrame, paths: list[str]) -> DataFrame:
    """Read CSV records, reassembling multiline fields. An unclosed quote is treated as text."""
    lines = materialize(_scan_csv_line_states(files.sparkSession, paths))
    splits = _compute_csv_split_offsets(lines).join(
        files.select("file_name", normalize_path()), "path"
    )
    in_quotes = expr("if(starts_open, if_open, if_closed)")
    records_ended = expr("ends_before + if(starts_open, ends_if_open, ends_if_closed)")
    trailing_lines = expr("filled_before + filled - last_end")
    record_no = records_ended - (col("is_filled") & ~in_quotes).cast("int")
    is_unclosed = in_quotes & (records_ended == col("all_ends"))
    numbered = (
        lookup_join(lines, materialize(splits), ["path", "split"])
        .filter(col("is_filled") | (in_quotes & ~is_unclosed))
        .withColumn(
            "record_no",
            when(is_unclosed, records_ended + trailing_lines - 1).otherwise(record_no),
        )
    )

    sorted_lines = sort_array(collect_list(struct("split", "serial", "line")))["line"]
    record = (
        array_join(sorted_lines.cast("array<string>"), "\n")
        .cast("binary")
        .alias("record")
    )
    strip_cr_expr = (
        "substring(record, 1, length(record) - int(endswith(record, X'0D')))"
    )
    records = numbered.groupBy("file_name", "record_no").agg(record)
    records = records.withColumn("record", expr(strip_cr_expr))
    headers = records.filter("record_no = 0").selectExpr(
        "file_name", "record AS header"
    )
    return lookup_join(
        records.filter("record_no > 0"), materialize(headers), "file_name"
    )


def _scan_csv_line_states(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Compute each line's final quote state and the running count of records ended in its split.

    Both are given for a split that starts outside quotes (``if_closed``) and inside (``if_open``).
    """
    value = col("value")
    lines = _scan_lines(spark, paths).select(
        "path",
        "split",
        monotonically_increasing_id().alias("serial"),
        value.cast("binary").alias("line"),
        (~value.isin("", "\r")).alias("is_filled"),
        value.rlike(_ENDS_IN_QUOTES).alias("if_closed"),
        concat(lit('"'), value).rlike(_ENDS_IN_QUOTES).alias("if_open"),
    )
    split_window = Window.partitionBy("path", "split").orderBy("serial")
    counts = {"filled": count_if("is_filled").over(split_window)}
    for state in ("if_closed", "if_open"):
        counts[f"ends_{state}"] = count_if(col("is_filled") & ~col(state)).over(
            split_window
        )
    return _propagate_quote_state(lines, split_window).withColumns(counts)


def _compute_csv_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state and its record and non-empty line offsets."""
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("split")
    state_columns = ("if_closed", "if_open", "ends_if_closed", "ends_if_open", "filled")
    splits = lines.groupBy("path", "split").agg(
        *(max_by(name, "serial").alias(name) for name in state_columns),
        expr(
            "max(filled) FILTER (WHERE is_filled AND NOT if_closed) AS last_if_closed"
        ),
        expr("max(filled) FILTER (WHERE is_filled AND NOT if_open) AS last_if_open"),
    )
    records_ended = expr("if(starts_open, ends_if_open, ends_if_closed)")
    last_end = expr("filled_before + if(starts_open, last_if_open, last_if_closed)")
    return (
        _propagate_quote_state(splits, running_window)
        .withColumn("starts_open", lag("if_closed", 1, False).over(running_window))
        .withColumn(
            "filled_before", F.sum("filled").over(running_window) - col("filled")
        )
        .select(
            "path",
            "split",
            "starts_open",
            "filled_before",
            (F.sum(records_ended).over(running_window) - records_ended).alias(
                "ends_before"
            ),
            F.sum(records_ended).over(file_window).alias("all_ends"),
            coalesce(F.max(last_end).over(file_window), lit(0)).alias("last_end"),
        )
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``if_closed`` and ``if_open`` relative to the start of the window, not of each row.

    Each row preserves the quote state, toggles it, or resets it to a fixed value. The current state
    is therefore the value at the last reset, inverted once for each toggle since.
    """
    if_closed = col("if_closed")
    if_open = col("if_open")
    flipped = col("flipped")
    df = df.withColumn("flipped", count_if(if_closed & ~if_open).over(window) % 2 == 1)
    last_reset = last(
        when(if_closed == if_open, if_closed != flipped), ignorenulls=True
    )
    initial_states = {"if_closed": False, "if_open": True}
    states = {
        name: coalesce("settled", lit(initial)) != flipped
        for name, initial in initial_states.items()
    }
    df = df.withColumn("settled", last_reset.over(window))
    return df.withColumns(states).drop("flipped", "settled")


def _parse_csv_fields(record: Column) -> Column:
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_CSV_FIELD})"), 1)
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _build_review_columns(field: Callable[[str], Column]) -> list[Column]:
    """Build the typed review columns; ``field`` maps a lowercase field name to a string column."""

    def parse_value(text: Column, data_type: str) -> Column:
        return (
            nullif(text, lit(""))
            if data_type == "string"
            else parse_unsigned_int(text, data_type)
        )

    return [
        parse_value(field(name), data_type).alias(column)
        for column, (name, data_type) in REVIEW_FIELDS.items()
    ]
