"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tillwatch.llm.chat import format_chats
from tillwatch.llm.decontamination import BenchmarkOverlap
from tillwatch.llm.embedding_dedup import SearchConfig, cluster_embeddings
from tillwatch.llm.extraction import extract_main_text
from tillwatch.llm.language import fit_languages, identify_languages
from tillwatch.llm.packing import Capacity, pack_pieces, split_into_pieces
from tillwatch.llm.simhash import cluster_by_simhash
from tillwatch.llm.tables import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    STORAGE_END_ID,
    STORAGE_TOKENIZER,
    read_table,
)
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokenizing import get_tokenizer_path
from tillwatch.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    fit_toxicity,
    score_toxicity,
)
from tillwatch.llm.warc import read_warc, resolve_revisits, write_warc
from tillwatch.storage.scratch import materialize, new_scratch_path

# DuckDB SQL equivalent of `archived_pages`. Every 5 hex digits of a digest map to 4 Base32 digits.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               (('0x' || substr(hex, i // 4 * 5 + 1, 5))::BIGINT >> 15 - i % 4 * 5) % 32 + 1
           ]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id > first_id, 'revisit', 'response') AS record_type,
       if(page_id > first_id, first_id, NULL) AS refers_to,
       true AS verified
FROM payloads
"""

# DuckDB SQL equivalent of `embedding_near_duplicates`, assuming its index has perfect recall.
EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return per-record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    return resolve_revisits(read_warc(spark, output_dir)).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error IS NULL AS verified",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a fifth of the documents held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    predictions = identify_languages(
        documents, fit_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, read them back, and return per-document metadata."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, get_tokenizer_path(STORAGE_TOKENIZER), STORAGE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece with its sequence id and offset."""
    documents = read_table(spark, data_dir, "documents")
    capacity = Capacity(tokens=4096)
    pieces = split_into_pieces(
        documents, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return BenchmarkOverlap(documents, benchmark).verdicts()


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it as ChatML."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out of training and calibration.

    `predicted` applies one fixed threshold. `predicted_by_language` applies the calibrated `language_threshold`.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = materialize(
        score_toxicity(documents, fit_toxicity(documents, labels)).select(
            "doc_id", "lang", "score"
        )
    )
    threshold = calibrate_thresholds(scores, labels).of("lang")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        threshold.alias("language_threshold"),
        (col("score") >= threshold).cast("int").alias("predicted_by_language"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), SearchConfig(threshold=0.98)
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash, using three-word shingles and a maximum Hamming distance of 3."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
