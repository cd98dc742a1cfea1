"""Queries that run each corpus operator on a folder of tables and return audit columns.

Texts and token ids are replaced by hashes, so two runs can be compared without storing either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger import filesystem
from laneledger.llm import packing
from laneledger.llm.bpe import encode_documents
from laneledger.llm.jaccard import near_duplicate_groups
from laneledger.llm.license_rules import BASE_RULES
from laneledger.llm.licenses import scan_licenses
from laneledger.llm.line_dedup import drop_common_lines
from laneledger.llm.lm_scoring import score_documents
from laneledger.llm.neighbours import nearest_neighbours
from laneledger.llm.pii import BASE_KINDS, find_personal_data
from laneledger.llm.quality import score_quality
from laneledger.llm.substring_dedup import remove_repeated_substrings


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(filesystem.literal_path(f"{folder}/{name}.parquet"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest confidence."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    base_matches = F.filter("matches", lambda match: match["rule"] < len(BASE_RULES))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        _join_distinct_labels(F.col("base.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("base.label", "detections.label")).alias(
            "labels"
        ),
        F.nvl(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
        _join_distinct_labels(F.col("detections.label")).alias("resolved_labels"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return line counts and a text hash."""
    cleaned = drop_common_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document is kept, its probability of being good and its failed rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_table(spark, folder, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good", "objections"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    docs = read_table(spark, folder, "documents")
    checksum = F.crc32("ids").alias("ids_crc32")
    chunks = packing.chunk_documents(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(chunks, packing.count_pools(docs))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans and the span count for each base kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return counts and a text hash."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    decoded = encode_documents(read_table(spark, folder, "documents"), round_trip=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, query_stride: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by `query_stride`."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % query_stride == 0), vectors
    )


def language_model_scores(
    spark: SparkSession, folder: str, folds: int = 10
) -> DataFrame:
    """Score each document with a language model trained on all but one fold, split by id hash."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    return score_documents(read_table(spark, folder, "documents"), held_out)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
