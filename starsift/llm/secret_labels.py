"""Generate labelled training data for the secret scanner when a corpus has no reviewed findings.

Matches of the two high-precision rules are labelled as secrets. Other candidates in the corpus are
labelled as benign if they are clearly words or code, and skipped if ambiguous. To cover more
formats, the data is augmented by injecting random credentials and hard negatives into corpus
passages. All generated credentials are synthetic.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, pmod, substring, xxhash64

from starsift.functions.hashing import seeded_uniform
from starsift.llm.arrays import slices_by_size
from starsift.llm.batches import sanitized_text
from starsift.llm.secret_network import extract_context
from starsift.llm.secret_patterns import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_potential_secrets,
)
from starsift.plans.sizing import literal_table
from starsift.plans.tasks import register_pickle_by_value

FINDINGS_SCHEMA = (
    "family string, secret boolean, before string, candidate string, after string"
)
_PASSAGE_CHARS = 160

# Template syntax: <x8> expands to eight characters from alphabet x, and <x8-12> to eight to twelve.
# <w1> is a lowercase word from the passage, <W1> a capitalised word and <U1> an uppercase word.
# {} is the placeholder for the value.
ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "u": string.digits + string.ascii_uppercase,
    "l": string.digits + string.ascii_lowercase,
    "a": string.digits + string.ascii_letters,
    "b": string.digits + string.ascii_letters + "+/",
    "k": string.digits + string.ascii_letters + "-_",
    "p": string.digits + string.ascii_letters + "!#$%^*?~@&",
    "s": string.ascii_lowercase,
    "c": string.ascii_uppercase,
    "e": "=",
    "m": "-",
}
PROSE_TEMPLATES = (" {} ", " {}. ", "\n{}\n", " ({}) ", ' "{}" ', " {}, ", " {}")
SECRET_TEMPLATES = (
    ' auth = "{}" ',
    "\nPRIVATE_KEY={}\n",
    ' "credential": "{}", ',
    " access_key: {}\n",
    " Authorization: Bearer {} ",
    "&signing_key={}&",
    " SECRET_KEY = '{}' ",
    " X-Api-Key: {} ",
    ' <w1>_token = "{}" ',
)
PASSWORD_TEMPLATES = (
    " pwd={} ",
    ' password: "{}" ',
    " db://<w1>:{}@<w1>/ ",
    "\nDB_PASS={}\n",
)
DIGEST_TEMPLATES = (
    " commit {} ",
    " sha256: {}\n",
    ' "checksum": "{}", ',
    " md5={} ",
    " etag {} ",
)
PLAIN_TEMPLATES = (
    *PROSE_TEMPLATES,
    " <w1>: {} ",
    ' <w1> = "{}" ',
    "\n<W1>={}\n",
    ' "id": "{}", ',
)
ASSIGNMENT_TEMPLATES = tuple(
    template for template in SECRET_TEMPLATES if "Bearer" not in template
)
PROSE_AND_SECRET_TEMPLATES = (*PROSE_TEMPLATES, *SECRET_TEMPLATES)
# Maps each family name to (is_secret, value templates, context templates).
FAMILIES = {
    "prefixed key": (
        True,
        (
            "ghp_<a36>",
            "sk_live_<a24-32>",
            "sk-<a32-48>",
            "AIza<k35>",
            "xoxb-<d12>-<d12>-<a24>",
        ),
        PROSE_AND_SECRET_TEMPLATES,
    ),
    "random key": (
        True,
        ("<a20-64>", "<b40>", "<b43>=", "<b22>==", "<k24-64>"),
        PROSE_AND_SECRET_TEMPLATES,
    ),
    "web token": (True, ("eyJ<k17-33>.eyJ<k24-80>.<k43>",), PROSE_AND_SECRET_TEMPLATES),
    "plain key": (True, ("<h24-64>", "<l20-40>", "<u20-32>"), SECRET_TEMPLATES),
    "password": (True, ("<p10-20>", "<W1><d2-4><W1>!", "<a10-16>"), PASSWORD_TEMPLATES),
    "letter key": (True, ("<c16-32>", "<s16-32>"), ASSIGNMENT_TEMPLATES),
    "weak password": (
        True,
        (
            "<w1><w1><w1><w1>",
            "<w1>-<w1>-<w1>",
            "<s8-28>",
            "<W1>@<w1><d1-4>",
            "<w1><d1-3>",
        ),
        PASSWORD_TEMPLATES,
    ),
    "word": (
        False,
        (
            "<w1>",
            "<W1>",
            "<s1-3>",
            "<w1><w1><w1>",
            "<w1>-<w1>",
            "<W1> <w1> <w1> <w1>",
            "<d1-4>",
        ),
        (
            " <w1>: {} ",
            " <W1>: {}. ",
            ' <w1>: "{}" ',
            ' <w1> = "{}" ',
            "\n<W1>={}\n",
            " <w1>={} ",
        ),
    ),
    "expression": (
        False,
        (
            "<w1>.<w1>(<w1>)",
            "<w1>.<w1>_<w1>",
            "<w1>._<w1>",
            "<W1><W1>(<w1>, <w1>)",
            "<w1>_<w1>(",
            "<w1>[<w1>]",
            "(<w1>, <w1>)",
            "[<w1>.<w1>()]",
        ),
        (
            "\n    <w1> = {}\n",
            "\n    key = {}\n",
            "\n<w1>_token = {}\n",
            "(<w1>, key={})\n",
        ),
    ),
    "digest": (False, ("<h32>", "<h40>", "<h64>", "<h12>"), DIGEST_TEMPLATES),
    "record id": (
        False,
        (
            "<h8>-<h4>-<h4>-<h4>-<h12>",
            "<u3>-<d4>-<d5-8>",
            "<d12-20>",
            "<d4>-<d4>-<d4>-<d4>",
        ),
        PLAIN_TEMPLATES,
    ),
    "number": (
        False,
        (
            "<d2-3>.<d2-3>.<d1-3>.<d2-3>",
            "<d3>-<d3>-<d4>",
            "20<d2>-<d2>-<d2>T<d2>",
            "<d3>.<d9-14>",
        ),
        PLAIN_TEMPLATES,
    ),
    "name": (
        False,
        (
            "<w1><W1><W1>",
            "<W1><W1><W1><W1>",
            "<w1>_<w1>_<d1-4>",
            "<w1><w1><d1-4>",
            "get<W1><W1>",
        ),
        PLAIN_TEMPLATES,
    ),
    "identifier": (
        False,
        (
            "<U1>_<U1>_<U1>",
            "<c2-4><d1-3>_<U1>",
            "<c3-5><d1>_<c3-6><d1-3>_<c3-4>",
            "<W1><c2-4><W1>",
            "<c2-4><d1-2><W1><W1>",
            "<W1><W1><W1>",
            "<w1>.<W1><W1>",
            "<s2>_<c2>.<c3><d1-4>-<d1>",
            "<w1>_<s2-4><d1-3>_<W1>",
        ),
        (*PROSE_TEMPLATES, "({})", " '{}', ", "\n    {}(", "\nclass {}:\n"),
    ),
    "layout": (
        False,
        (
            "+<e8-60>+<e8-60>+",
            "+<m8-60>+<e8-30>+",
            "<e2-6><U1><e2-6>",
            "<c2>:<c2>:<c2>.<s3-6>",
        ),
        (*PLAIN_TEMPLATES, "\n# {}\n"),
    ),
    "address": (
        False,
        (
            "<w1><w1>.<d1-3>@<w1><d1>.example.com",
            "https://www.<w1>.org/<w1>/<d4>/<W1>-<w1>.html",
            "/usr/<w1>/<w1><d1>/<w1>_<d2>.txt",
            "<w1>-<d1>.<d1-2>.<d1-2>-rc<d1>.tar.gz",
            "<W1>-<d1>.<d1>-<w1>",
        ),
        PLAIN_TEMPLATES,
    ),
}
_CASINGS = {"w": str.lower, "W": str.capitalize, "U": str.upper}
_FALLBACK_WORDS = (
    "user",
    "index",
    "value",
    "report",
    "client",
    "number",
    "string",
    "factory",
    "by",
)
# Sensitive key names, whose values may be secrets even if they consist of ordinary words.
_SECRET_NAME_PATTERN = re.compile(
    r"(?:(?:pass|pwd|secret|token|key|auth|credential|bearer)\w*|://\w*)\W*\Z",
    re.IGNORECASE,
)
_EXPRESSION_PATTERN = re.compile(r"[][(){}]|\A\w+(?:\.\w+)+\Z|\A\D{1,7}\Z")
_LONG_ALNUM_PATTERN = re.compile(r"[A-Za-z0-9]{8,}")
_WORD_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_TEMPLATE_FIELD_PATTERN = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")


def label_findings(
    docs: DataFrame, num_synthetic: int = 9000, seed: int = 1
) -> DataFrame:
    """Label the unambiguous findings in ``docs`` and add about ``num_synthetic`` generated ones.

    The result follows :data:`FINDINGS_SCHEMA`.
    """
    texts = docs.select(
        sanitized_text().alias("text"), xxhash64("doc_id", "text").alias("draw")
    )
    samples_per_doc = num_synthetic / max(docs.count(), 1)
    jitter = seeded_uniform(seed, "draw")
    # The row hash (``draw``) determines how many values to inject and into which passage.
    # Duplicate rows are grouped and their sample counts combined.
    start = pmod("draw", greatest(F.length("text") - _PASSAGE_CHARS, lit(1))) + 1
    passage = substring("text", start.cast("int"), _PASSAGE_CHARS).alias("passage")
    grouped = (
        texts.filter(samples_per_doc + jitter >= 1).groupBy("draw", passage).count()
    )
    passages = grouped.select(
        "draw", "passage", floor(samples_per_doc * col("count") + jitter).alias("share")
    )
    # Generate some values without a passage, so there are examples even if no row is sampled.
    standalone_rows = [(0, "", num_synthetic // 10)]
    passages = passages.union(
        literal_table(docs.sparkSession, standalone_rows, passages.schema.toDDL())
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for passage_row in batch.to_pylist()
                for row in _generate_synthetic_findings(passage_row, seed)
            ]
            yield from _to_record_batches(rows)

    corpus_findings = texts.select("text").mapInArrow(_label_batches, FINDINGS_SCHEMA)
    return corpus_findings.unionByName(
        passages.mapInArrow(generate_batches, FINDINGS_SCHEMA)
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].filter(
            pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
        )
        for chunk in slices_by_size(pc.binary_length(texts), 1 << 20):
            yield from _to_record_batches(
                [row for text in texts[chunk].to_pylist() for row in _label_text(text)]
            )


def _label_text(text: str) -> Iterator[tuple]:
    for finding in find_potential_secrets(text):
        before, candidate, after = extract_context(
            text, finding.value_start, finding.end
        )
        is_function_call = after.startswith("(")
        if finding.kind in ("assign", "access") and not (
            _EXPRESSION_PATTERN.search(candidate) or is_function_call
        ):
            yield finding.kind, True, before, candidate, after
        elif finding.kind == "model" and (family := _benign_family(before, candidate)):
            yield family, False, before, candidate, after


def _benign_family(before: str, candidate: str) -> str | None:
    """Return the family of a clearly benign candidate, or None if it might be a secret.

    Families group candidates by format, so that rare formats are sampled like common ones.
    """
    alnum_runs = _LONG_ALNUM_PATTERN.findall(candidate)
    if any(len(run) < 3 * len(_WORD_PART_PATTERN.findall(run)) for run in alnum_runs):
        return None
    if _SECRET_NAME_PATTERN.search(before):
        return (
            "own, under a telling name"
            if _EXPRESSION_PATTERN.search(candidate)
            else None
        )
    features = {
        "long": len(candidate) >= 16,
        "quoted": before.endswith(("'", '"')),
        "upper-case": candidate.isupper(),
        "with digits": any(map(str.isdigit, candidate)),
    }
    return ", ".join(
        ["own", *(feature for feature, is_present in features.items() if is_present)]
    )


def _generate_synthetic_findings(passage_row: dict, seed: int) -> Iterator[tuple]:
    """Inject synthetic values into a passage and yield the labelled candidates that overlap them.

    A secret that produces no candidate is yielded with its full span.
    """
    rng = Random(f"{seed}:{passage_row['draw']}")
    passage = passage_row["passage"]
    words = [*re.findall(r"[a-z]{3,12}", passage), *_FALLBACK_WORDS]

    def expand_field(field: re.Match) -> str:
        alphabet, min_length, max_length = field.groups()
        if alphabet in _CASINGS:
            return _CASINGS[alphabet](rng.choice(words))
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(ALPHABETS[alphabet], k=length))

    for family in rng.choices(list(FAMILIES), k=passage_row["share"]):
        is_secret, value_templates, context_templates = FAMILIES[family]
        prefix, suffix = _TEMPLATE_FIELD_PATTERN.sub(
            expand_field, rng.choice(context_templates)
        ).split("{}")
        insert_pos = rng.randint(0, len(passage))
        before = passage[:insert_pos] + prefix
        value = _TEMPLATE_FIELD_PATTERN.sub(expand_field, rng.choice(value_templates))
        text = before + value + suffix + passage[insert_pos:]
        value_start, value_end = len(before), len(before) + len(value)
        spans = [
            (start, end)
            for start, end in find_candidate_spans(text)
            if start < value_end and end > value_start
        ]
        if is_secret and not spans:
            spans = [(value_start, value_end)]
        for start, end in spans:
            yield family, is_secret, *extract_context(text, start, end)


def _to_record_batches(rows: list[tuple]) -> list[pa.RecordBatch]:
    column_names = [field.split()[0] for field in FINDINGS_SCHEMA.split(",")]
    return (
        [pa.record_batch(list(zip(*rows, strict=True)), column_names)] if rows else []
    )


register_pickle_by_value(__name__)
