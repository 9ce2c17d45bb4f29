"""I-Match fingerprints with randomised lexicons (Kolcz, Chowdhury and Alspector, 2004).

The lexicon contains the terms within an inverse document frequency (IDF) band, which excludes
uninformative common terms and noisy rare ones. A signature is the hash of a document's sorted,
distinct terms in one random subset of the lexicon, and a fingerprint has one signature per subset.
An edit changes only the signatures whose subsets contain an added or removed term.

The first subset is the full lexicon, and each subsequent one is sparser. The fraction of matching
signatures therefore falls gradually with edit size, for both long and short documents.

The band can exclude nearly all of a text, for example when heavy duplication makes its terms
common. Every text is therefore also signed with a secondary lexicon of all terms outside the band.
This needs no lookup table, since a term's hash determines its subset membership. The secondary
lexicon's weight in a comparison increases smoothly as the band's weight decreases.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    octet_length,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starsift.functions.hashing import seeded_uniform
from starsift.llm.tables import materialize_stage
from starsift.operators.ranking import add_row_number_distributed
from starsift.plans.joins import lookup_join

# A term's code packs its position in the sorted lexicon above one membership bit per subset.
# Secondary terms use their hash instead of a position, and have the sign bit set.
MAX_SUBSETS = 32
_SECONDARY_FLAG = -1 << 63
SECONDARY_WEIGHT = 0.25
_SUBSETS_PER_PREFILTER = 6
# Added to every text so that texts without words are not dropped. It belongs to no subset.
_SENTINEL_TERM = ""
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class Lexicon:
    """A ``term`` to ``code`` lookup table, its hash table size, and subset sampling parameters."""

    terms: DataFrame
    subsets: int
    memory_bytes: int
    thinning: float
    seed: int


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = (2.0, 8.0),
    n_subsets: int = MAX_SUBSETS,
    thinning: float = 0.8,
    seed: int = 1,
) -> Lexicon:
    """Build a lexicon of terms with ``ln(document count / document frequency)`` in ``idf_band``.

    Terms are lowercased runs of letters and digits. Subset ``j`` includes each with probability
    ``thinning ** j``. Regardless of corpus size, the lexicon has at most ``exp(idf_band[1])`` times
    as many terms as the average document. Every row counts as a document, including null texts and
    duplicates.
    """
    if not 1 <= n_subsets <= MAX_SUBSETS:
        raise ValueError(f"there must be from 1 to {MAX_SUBSETS} subsets")
    idf = log(docs.count() / col("count"))
    is_term = col("term") != _SENTINEL_TERM
    doc_frequencies = docs.select(_explode_terms()).groupBy("term").count()
    selected_terms = materialize_stage(
        doc_frequencies.filter(idf.between(*idf_band) | ~is_term).select("term")
    )
    memory_bytes = (
        selected_terms.agg(F.sum(octet_length("term") + _BYTES_PER_ENTRY)).first()[0]
        or 0
    )

    bitmask = when(
        is_term, _subset_bitmask("term", n_subsets, thinning, seed)
    ).otherwise(0)
    code = shiftleft("place", MAX_SUBSETS).bitwiseOR(bitmask)
    terms = add_row_number_distributed(selected_terms, ["term"], "place").select(
        "term", code.alias("code")
    )
    return Lexicon(terms, n_subsets, memory_bytes, thinning, seed)


def fingerprint_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the ``keys`` columns and the ``fingerprint`` of each full ``text``.

    A fingerprint has ``band`` and ``secondary`` structs, each with a ``terms`` count and a
    ``signatures`` array with one entry per subset. A signature is null if the text has no term in
    that subset. A text with no terms uses its own hash as a secondary term, and null text is
    treated as empty. Rows are deduplicated on keys and text, and empty input gives empty output.
    No other columns are read.

    A lexicon larger than ``broadcast_bytes`` uses a shuffle join that splits skewed terms.
    """
    # Plain aliases preserve any partitioning of ``docs`` by key and avoid name collisions.
    aliases = {f"key_{i}": key for i, key in enumerate(keys)}
    key_cols = [col(key).alias(alias) for alias, key in aliases.items()]
    text_hash = xxhash64(coalesce("text", lit(""))).alias("whole")
    terms = docs.select(*key_cols, text_hash, "text").select(
        *aliases, "whole", _explode_terms()
    )
    if lexicon.memory_bytes <= broadcast_bytes:
        joined = terms.join(broadcast(lexicon.terms), "term", "left")
    else:
        joined = lookup_join(terms, lexicon.terms, "term")
    secondary_bitmask = _subset_bitmask(
        "term_hash", lexicon.subsets, lexicon.thinning, lexicon.seed
    )
    code = coalesce("code", _secondary_code("term_hash", secondary_bitmask)).alias(
        "code"
    )
    doc_codes = (
        joined.withColumn("term_hash", xxhash64("term"))
        .select(*aliases, "whole", code)
        .groupBy(*aliases, "whole")
        .agg(sort_array(collect_set("code")).alias("codes"))
    )

    def build_signatures(codes: Column) -> Column:
        subset_codes = _codes_by_subset(codes, range(lexicon.subsets))
        signatures = transform(
            subset_codes, lambda subset: when(size(subset) > 0, xxhash64(subset))
        )
        return struct(size(codes).alias("terms"), signatures.alias("signatures"))

    fallback_codes = when(size("codes") == 1, array(_secondary_code("whole", lit(1))))
    codes_by_field = {
        "band": F.filter(
            "codes", lambda code: code.bitwiseAND(_SECONDARY_FLAG | 1) == 1
        ),
        "secondary": fallback_codes.otherwise(F.filter("codes", lambda code: code < 0)),
    }
    fields = (
        _let(codes, build_signatures).alias(field)
        for field, codes in codes_by_field.items()
    )
    return doc_codes.select(*aliases, struct(*fields)).toDF(*keys, "fingerprint")


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are null.

    The band and secondary fractions are averaged, weighted by their squared term counts. Secondary
    terms count as a quarter, so the band dominates unless it excludes most of both texts.
    """
    weighted_sum = total_weight = lit(0.0)
    for field, term_weight in (("band", 1.0), ("secondary", SECONDARY_WEIGHT)):
        sides = [col(name)[field] for name in (left_col, right_col)]
        signatures = [side["signatures"] for side in sides]
        n_matching, n_compared = (
            size(array_compact(zip_with(*signatures, combine)))
            for combine in (lambda a, b: when(a == b, a), lambda a, b: coalesce(a, b))
        )
        weight = ((sides[0]["terms"] + sides[1]["terms"]) * term_weight) ** 2
        weighted_sum += weight * (n_matching / greatest(n_compared, lit(1)))
        total_weight += weight
    return weighted_sum / total_weight


def format_fingerprint(fingerprint_col: str) -> Column:
    """Format both structs as hexadecimal ``terms:signature,signature``, separated by a semicolon.

    Null signatures are written as empty strings.
    """

    def format_field(field: Column) -> Column:
        signatures = transform(field["signatures"], lambda signature: F.hex(signature))
        return concat_ws(":", F.hex(field["terms"]), array_join(signatures, ",", ""))

    formatted_fields = (
        format_field(col(fingerprint_col)[name]) for name in ("band", "secondary")
    )
    return lower(concat_ws(";", *formatted_fields))


def _subset_bitmask(
    term_col: str, n_subsets: int, thinning: float, seed: int
) -> Column:
    """Return a bitmask with a bit set for each subset that contains the term."""
    bitmask = lit(0)
    for subset in range(n_subsets):
        is_member = seeded_uniform(seed, lit(subset), term_col) < thinning**subset
        bitmask = bitmask.bitwiseOR(shiftleft(is_member.cast("bigint"), subset))
    return bitmask


def _secondary_code(hash_col: str, bitmask: Column) -> Column:
    return (
        shiftleft(hash_col, MAX_SUBSETS).bitwiseOR(bitmask).bitwiseOR(_SECONDARY_FLAG)
    )


def _codes_by_subset(codes: Column, subsets: range) -> Column:
    """Return the codes in each subset. Sparse subsets scan only their prefiltered union."""

    def filter_codes(subset_range: range) -> Column:
        mask = lit(sum(1 << subset for subset in subset_range)).cast("bigint")
        return F.filter(codes, lambda code: code.bitwiseAND(mask) != 0)

    dense = subsets[:_SUBSETS_PER_PREFILTER]
    sparse = subsets[_SUBSETS_PER_PREFILTER:]
    dense_codes = array(
        *(
            filter_codes(range(subset, subset + 1)) if subset else codes
            for subset in dense
        )
    )
    if not sparse:
        return dense_codes
    return concat(
        dense_codes,
        _let(
            filter_codes(sparse),
            lambda prefiltered: _codes_by_subset(prefiltered, sparse),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), body), 0)


def _explode_terms() -> Column:
    """Explode a text into its distinct terms. The leading space adds the empty sentinel term."""
    text = concat(lit(" "), lower(coalesce("text", lit(""))))
    return explode(array_distinct(split(text, r"[^\p{L}\p{M}\p{N}]+"))).alias("term")
