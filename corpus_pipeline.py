"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one and is materialized before the next starts,
so losing an executor recomputes at most part of one stage. All but the last preserve the schema.

Every stage drops rows with a null id, treats null text as empty, processes long text without
truncation, and returns empty output for empty input. Rows sharing an id are kept or dropped
together, unless they are blank. Columns other than `text` and `n_chars` pass through unchanged,
regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.llm.corpus import ASCII_SPACE
from laneledger.llm.jaccard import drop_near_duplicates
from laneledger.llm.line_dedup import drop_common_lines
from laneledger.llm.packing import pack_documents
from laneledger.llm.pii import mask_personal_data
from laneledger.llm.quality import drop_low_quality
from laneledger.llm.queries import read_table
from laneledger.runtime import (
    own_checkpoints,
    scratch_folder,
    working_folder,
    materialize_to_parquet,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are missing an id or text."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, then drop documents left blank.

    A document with that many exact or near duplicates is not treated as boilerplate: its first
    copy is kept intact.
    """
    cleaned_df = drop_common_lines(docs, with_counts=False, spare_originals=True)
    return _refresh_char_count(
        cleaned_df.filter(F.btrim("text", F.lit(ASCII_SPACE)) != "")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Blank texts are not clustered."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with type placeholders, without dropping documents."""
    return _refresh_char_count(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("pii", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, retaining only the final output."""
    docs = read_table(spark, sf_dir, "documents")
    with working_folder(spark) as work_dir:
        paths = [f"{work_dir}/{name}" for name, _ in STAGES[:-1]]
        paths.append(scratch_folder(spark, "sequences"))
        for (_, stage), path in zip(STAGES, paths, strict=True):
            with own_checkpoints(spark):
                docs = materialize_to_parquet(stage(spark, docs, sf_dir), path)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
