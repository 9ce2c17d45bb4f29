"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

Queries return per-document counts and digests, so results can be compared across runs or systems
without transferring the text. Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from starsift.llm.alignment import LINK_COLUMNS, align_texts, score_links
from starsift.llm.bpe import encode_texts
from starsift.llm.fingerprints import (
    format_fingerprint,
    build_lexicon,
    fingerprint_texts,
)
from starsift.llm.jaccard import jaccard_join
from starsift.llm.language import identify_languages, learn_profiles
from starsift.llm.manifest import build_manifest
from starsift.llm.mixing import cyclic_weights, plan_mix
from starsift.llm.neighbours import build_index, search
from starsift.llm.pieces import encode_pieces
from starsift.llm.repeats import remove_repeats
from starsift.llm.secret_labels import label_findings
from starsift.llm.secret_scan import scan_secrets, train_secret_model
from starsift.llm.tables import read_documents, read_embeddings, tokenizer_path
from starsift.llm.token_counts import count_tokens
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.plans.scratch import create_scratch_dir
from starsift.plans.sizing import repartition_if_small

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
MANIFEST_ARITY = 3


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of ``every``.

    Neighbours are ranked by cosine similarity and exclude the query vector itself.
    """
    vectors = read_embeddings(spark, data_dir)
    return search(build_index(vectors), vectors.filter(col("vec_id") % every == 0), k=5)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's I-Match fingerprint as a string, using a corpus-wide lexicon."""
    docs = _load_documents(spark, data_dir)
    fingerprints = fingerprint_texts(docs, build_lexicon(docs))
    return fingerprints.withColumn("fingerprint", format_fingerprint("fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words ``taken`` per document, weighting the sources 1, 2, 3, 1, ... in order."""
    plan = plan_mix(_load_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    words_taken = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts by kind, rule match digest and finding spans."""
    docs = _load_documents(spark, data_dir)
    scanned = scan_secrets(docs, train_secret_model(label_findings(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_span(finding: Column) -> Column:
        return concat_ws(":", finding["kind"], finding["start"], finding["end"])

    def format_spans(findings: Column) -> Column:
        return array_join(transform(findings, format_span), ",")

    rules = ("assign", "access", "hex")
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(rule)).cast("bigint").alias(f"n_{rule}")
            for rule in rules
        ),
        sha2(format_spans(filter_by_kind(*rules)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size(filter_by_kind("model")).cast("bigint").alias("n_model"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = _load_documents(spark, data_dir)
    encoded = encode_texts(docs, tokenizer_path(BYTE_TOKENIZER), round_trip=True)
    return encoded.select("doc_id", "n_tokens", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return SHA-256 expressions for the ``ids`` and ``decoded`` columns."""
    return [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]


def packed_token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    path = output_dir or create_scratch_dir(spark).path
    docs = read_documents(spark, data_dir)
    write_token_files(docs, path, tokenizer_path(BYTE_TOKENIZER), end_id=0)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_lengths(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Return each document's byte and token counts, flagging those over the context ``limit``."""
    token_counts = count_tokens(
        _load_documents(spark, data_dir), tokenizer_path(PIECE_TOKENIZER)
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return jaccard_join(read_documents(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _load_documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    predictions = identify_languages(docs, learn_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics from deduplicating 100-byte substrings."""
    return remove_repeats(read_documents(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score links by corpus frequency."""
    tokenizer_paths = map(tokenizer_path, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned = align_texts(_load_documents(spark, data_dir), *tokenizer_paths)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    base_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    scored = score_links(
        aligned.select(*base_cols, digest.alias("groups_sha256"), *LINK_COLUMNS)
    )
    return scored.select(*base_cols, "n_best", "count_sum", "groups_sha256")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = _load_documents(spark, data_dir)
    return encode_pieces(docs, tokenizer_path(PIECE_TOKENIZER), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hash and its inclusion proof against the corpus's Merkle root."""
    return build_manifest(read_documents(spark, data_dir), MANIFEST_ARITY)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_documents(spark, data_dir))
