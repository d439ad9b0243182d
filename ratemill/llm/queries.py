"""Queries that run the corpus operators with production settings on the tables at ``<folder>/<name>.parquet``."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    to_json,
)

from ratemill.llm.decontamination import find_contamination
from ratemill.llm.frames import to_utf8_bytes
from ratemill.llm.jaccard import JaccardJoin
from ratemill.llm.language import LanguageIdentifier
from ratemill.llm.language_model import score_documents
from ratemill.llm.licenses import scan_licenses
from ratemill.llm.mixing import schedule_sources, temperature_weights
from ratemill.llm.repeats import remove_duplicate_substrings
from ratemill.llm.sharding import shuffle_into_shards
from ratemill.llm.warc import PAGE_ID_FIELD, Archive, header_field, sha1_base32
from ratemill.scratch import new_scratch_path

SQL_FOLDER = Path(__file__).with_name("sql")

N_SHARDS = 16


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write each page as a WARC record, then read the records back and return their metadata."""
    archive = Archive(spark, new_scratch_path(spark))
    archive.store_pages(
        read_corpus_table(spark, folder, "pages"), captured_at=datetime.now(UTC)
    )
    captures_df = archive.captures().withColumn("sha1", sha1("payload"))
    return captures_df.select(
        header_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1_base32("sha1").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        header_field(PAGE_ID_FIELD, "original_header").cast("long").alias("refers_to"),
    )


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the common licenses detected in each document, with their match spans."""
    scanned_df = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return scanned_df.select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("license_matches").alias("n_matches"),
        array_max("license_matches.coverage").alias("best_coverage"),
        to_json("license_matches").alias("matches"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model trained on a 75% split."""
    documents = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", _is_in_fold(2, n_folds=4)
    )
    identifier = LanguageIdentifier.fit(documents.filter("NOT held_out"))
    return documents.select(
        "doc_id", "held_out", identifier.identify("text").alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        to_json("verdict.spans").alias("spans"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards with equal row counts."""
    sharded_df = shuffle_into_shards(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text"), N_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and return per-document removal statistics."""
    deduplicated_df = remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents"), length=200
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    ).groups()


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram language model trained on a 90% split."""
    return score_documents(
        read_corpus_table(spark, folder, "documents"),
        ~_is_in_fold(0, n_folds=10),
        order=3,
    )


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in a mixture that weights sources by the square root of their row counts."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "source")
    return schedule_sources(documents, temperature_weights(documents, exponent=0.5))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null ``doc_id`` belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
