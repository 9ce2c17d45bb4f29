"""Generate a complete data directory of small tables that cover edge cases.

All content is synthetic test data, including the malformed lines, bytes and archives.
"""

from __future__ import annotations

import codecs
import csv
import io
import json
import random
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources.tables import SCHEMAS

HUGE_ID = 2**59 + 1
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}

MOVIES = [
    (1, "Plain Sailing (1994)", "Caper|Road"),
    (2, "2001: A Voyage (1968)", "Saga"),
    (3, "20000 Miles (1954)  ", "Saga|Saga|"),
    (4, "Furnace 0451 (1966)", ""),
    (5, "Year 3000 (1999)", None),
    (6, None, "road| Road"),
    (7, "No Year", "(unsorted)"),
    (8, "Plain Sailing (1994)", "Caper|Road"),
    (9, "Edge (1900)", "Caper"),
    (10, "Other Edge (2018)\n", "Fable"),
    (11, "２０１０ 茶 (2011)", "Ünïcode|😋|ｚ"),
    (12, "Never Rated 1492 (2003)", "Fable"),
    (HUGE_ID, '"Quoted" (2019)', "Fable|Road"),
]
YEAR_OVERRIDES = [(5, 1999), (1, 1994), (13, 1987), (999, 2000)]
BAD_RATING_LINES = [
    None,
    "",
    "user::movie::rating::time",
    " 1::2::3::4",
    "1::2::3,5::4",
    "1::2::NaN::4",
    "1::2::3.::4",
    "1::-2::3::4",
    "1:::2::3::4",
    "1::2::3",
    "1::2::3::4::5",
    "1::2::3::12345678901",
    "1234567890123456789::2::3::4",
    "１::2::3::4",
    "1\t2\t3\t4",
]
MOVIE_LINES = [
    "1::Plain Sailing (1994)::Caper|Road",
    "2::First Try::Saga",
    " 2 ::Second Try::Saga::Extra",
    "4:::Colon",
    "5::Year 3000 (1999)",
    '20::"New" One (2020)::Fable',
    "21",
    "x22::Unusable::Fable",
    "\t23::Tabbed::Fable",
    "",
    None,
]
THEMES = [
    "brew leaf kettle steep mug jasmine oolong aroma".split(),
    "kibble leash puppy chew bowl collar treat bark".split(),
    "cocoa fudge wafer nougat praline truffle toffee sugar".split(),
]
EDGE_CASE_TEXTS = [
    "",
    "42 ... !!!",
    "<b></b>",
    "good<br />value and a < b > c <> <open",
    "Don't stop: 3.5oz, gluten-free café cafe\u0301 it’s ЧАЙ 茶 😋 12oz snake_case",
    'She said "tasty, TASTY"\r\nthen left \\ early <a\nhref="x">link</a>',
    "NA",
    "tasty " * 3000 + "finale",
]
STOP_WORDS = ["the", "and", "a", "the", "Tasty", "stale ", "fine"]
POLARITY_LEXICON = [
    ("tasty", "positive"),
    ("tasty", "positive"),
    ("fine", "positive"),
    ("sharp", "positive"),
    ("sharp", "negative"),
    ("stale", "negative"),
    ("finale", "negative"),
    ("42", "negative"),
]
EMOTION_LEXICON = [
    ("tasty", "joy"),
    ("tasty", "joy"),
    ("tasty", "positive"),
    ("fine", "trust"),
    ("stale", "disgust"),
    ("stale", "negative"),
    ("don't", "anger"),
    ("caf", "surprise"),
    ("oz", "fear"),
    ("finale", "sadness"),
]


def write_table(
    folder: Path, name: str, rows: Sequence[Sequence], part: str = ""
) -> None:
    """Write rows as the Parquet table ``name``, or as one of its part files if ``part`` is set."""
    fields = dict(field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in fields.items()})
    path = folder / f"{name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def zip_bytes(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return a zip archive with the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def csv_bytes(header: Sequence[str], rows: Sequence[Sequence], **options) -> bytes:
    """Serialize rows as CSV using the standard library writer."""
    buffer = io.StringIO()
    csv.writer(buffer, **options).writerows([header, *rows])
    return buffer.getvalue().encode()


def jsonl_bytes(columns: Sequence[str], rows: Sequence[Sequence]) -> bytes:
    """Serialize rows as JSON Lines."""
    return "".join(
        json.dumps(dict(zip(columns, row, strict=True))) + "\n" for row in rows
    ).encode()


def make_ratings(rng: random.Random, count: int) -> list[tuple]:
    """Generate skewed ratings with nulls and duplicates; one user and one movie each have a third."""
    movie_ids = [*range(2, 12), 13, 14, HUGE_ID]
    timestamps = [946684799, 946684800, 1609459199, 1609459200, 1640995199, None]
    rows = []
    for _ in range(count):
        user = rng.choice([7, rng.randrange(10, 40), rng.randrange(40, count)])
        movie = 1 if rng.random() < 1 / 3 else rng.choice(movie_ids)
        stars = min(10, max(1, round(rng.gauss(5 + movie % 4 + user % 3, 1.5)))) / 2
        timestamp = rng.choice(
            [*timestamps, *(rng.randrange(10**9, 1640995199) for _ in range(9))]
        )
        rows.append((user, movie, None if rng.random() < 0.03 else stars, timestamp))
    singletons = [
        (HUGE_ID, 500, 0.5, 1640995199),
        (7, 501, 5.0, 1640995199),
        (8, 502, None, None),
    ]
    return [*rows, *rows[: count // 5], *singletons]


def make_reviews(rng: random.Random, count: int, first_id: int) -> list[tuple]:
    """Generate reviews in three themes, a third for one product, with edge-case texts and nulls."""
    rows = []
    for _ in range(count):
        product = 42 if rng.random() < 1 / 3 else rng.randrange(24)
        words = rng.choices(THEMES[product % 3], k=rng.randrange(3, 25))
        words += rng.choices(["the", "and", "Tasty", "fine", "sharp", "stale"], k=3)
        rows.append((f"PX{product:08d}", rng.choice([1, 2, 4, 5, 5]), " ".join(words)))
    rows += [
        (rng.choice(["PX00000042", "px00000042", "PX00000001 "]), 5, t)
        for t in EDGE_CASE_TEXTS
    ]
    rows += [("WORDLESS", 1, "42"), (None, 5, "tasty"), ("PX00000042", None, "tasty")]
    rows += [("PX00000042", 5, None), *rows[:5]]
    return [(first_id + index, *row) for index, row in enumerate(rows)]


def format_rating_line(rating: Sequence) -> str:
    """Format a rating as a raw ``::``-delimited line."""
    return "::".join("" if value is None else str(value) for value in rating)


def write_edge_case_tables(folder: Path) -> None:
    """Write all twelve tables."""
    rng = random.Random(5)
    ratings = make_ratings(rng, 900)
    updates = [
        (user, movie, 2.5, timestamp) for user, movie, _, timestamp in ratings[40:80]
    ]
    raw_lines = [
        *map(format_rating_line, [*ratings[:40], *updates, *make_ratings(rng, 120)]),
        "007::01::3.50::",
    ]
    reviews = make_reviews(rng, 150, first_id=1)
    tables = {
        "ratings": ratings,
        "movies": MOVIES,
        "year_overrides": YEAR_OVERRIDES,
        "rating_lines": _make_line_rows([*raw_lines, *BAD_RATING_LINES]),
        "movie_lines": _make_line_rows(MOVIE_LINES),
        "rating_archives": _make_archives(
            [format_rating_line(row) for row in make_ratings(rng, 700)]
        ),
        "reviews": reviews,
        "review_files": _make_review_files(make_reviews(rng, 120, first_id=1000)),
        "review_bodies": _make_review_bodies(reviews),
        "stop_words": [(word,) for word in STOP_WORDS],
        "polarity_lexicon": POLARITY_LEXICON,
        "emotion_lexicon": EMOTION_LEXICON,
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def _make_line_rows(lines: Sequence[str | None]) -> list[tuple]:
    return [
        (3 * index, f"delivery-{index % 3}.dat", line)
        for index, line in enumerate(lines)
    ]


def _make_archives(lines: Sequence[str]) -> list[tuple]:
    catalogue = [f"{movie}::{title}::{genres}" for movie, title, genres in MOVIES[:9]]
    first_members = {
        "ratings.dat": "\n".join([*lines[:500], *BAD_RATING_LINES[1:]]) + "\n",
        "movies.dat": "\n".join(MOVIE_LINES[:-1]),
        "old_ratings.dat": "9::9::1::9\n",
    }
    second_members = {
        "a/b/ratings.dat": "\r\n".join(lines[500:]),
        "c/ratings.dat": "",
        "notes.txt": "hi",
    }
    return [
        ("first.zip", zip_bytes(first_members)),
        ("second.zip", zip_bytes(second_members)),
        ("catalogue.zip", zip_bytes({"x/movies.dat": "\r\n".join(catalogue) + "\r\n"})),
        ("cut-off.zip", zip_bytes(first_members)[:-30]),
        ("empty.zip", b""),
    ]


def _make_review_files(rows: Sequence[tuple]) -> list[tuple]:
    columns = ["Id", "ProductId", "Score", "Text"]
    edge_case_rows = [
        (7, "STRANGER", 3, "zzz qqq"),
        (8, "PX1", "five", "tea"),
        ("", "PX1", 3.5, "tea"),
    ]
    reordered = [
        (text, 0, score, review_id, product)
        for review_id, product, score, text in rows[40:70]
    ]
    csv_with_votes = csv_bytes(["TEXT", "Votes", "SCORE", "ID", "productid"], reordered)
    return [
        (
            "a.csv",
            csv_bytes(
                columns, [*rows[:40], *rows[-20:], *edge_case_rows], lineterminator="\n"
            ),
        ),
        ("b.csv", codecs.BOM_UTF8 + csv_with_votes),
        ("c.jsonl", jsonl_bytes(columns, [*rows[70:], *edge_case_rows])),
        ("header-only.csv", csv_bytes(columns, [])),
        ("empty.jsonl", b""),
        ("readme.txt", b"Id,ProductId,Score,Text\n1,IGNORED,5,ignored\n"),
    ]


def _make_review_bodies(reviews: Sequence[tuple]) -> list[tuple]:
    bodies = [
        (*row[:3], None if row[3] is None else row[3].encode()) for row in reviews[-40:]
    ]
    utf8_edge_cases = [
        b"tasty \xff",
        b"\xc3",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xef\xbb\xbftasty \xef\xbf\xbd",
    ]
    return bodies + [
        (9000 + index, "PX00000042", 4, body)
        for index, body in enumerate(utf8_edge_cases)
    ]
