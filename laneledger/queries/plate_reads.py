"""Queries on the plate-read feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import plate_reads
from laneledger.queries.inputs import feed_tables, scored_reads
from laneledger.queries.sql_parts import PLATE_READS, try_cast_integer
from laneledger.rules import DEFAULT_RULES, Rules


def filter_ocr_eligible(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw plate reads that are eligible for the OCR audit."""
    reads_df = feed_tables(spark, data_dir, rules).plate_reads()
    return reads_df.filter(plate_reads.is_eligible()).drop("received_at")


FILTER_OCR_ELIGIBLE_SQL = (
    "SELECT * EXCLUDE (received_at) FROM ocr_reads WHERE csc = 'Y'"
)


def normalize_ocr(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned, eligible plate reads with numeric confidence scores."""
    return scored_reads(spark, data_dir, rules).select(
        "source_file", "row_ord", "lane", "date", "hour", "direction", "score", "passed"
    )


NORMALIZE_OCR_SQL = f"""WITH {PLATE_READS}
SELECT source_file, row_ord, lane, date, hour, direction, score, passed FROM eligible"""


def ocr_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the OCR pass rate per date and direction."""
    return plate_reads.ocr_audit(scored_reads(spark, data_dir, rules)).drop("reads")


OCR_AUDIT_SQL = f"""WITH {PLATE_READS}
SELECT date, direction, avg(passed::INT) AS pass_rate
FROM eligible WHERE date IS NOT NULL GROUP BY ALL"""


def ocr_audit_with_trip(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the OCR pass rate for reads linked to a trip, regardless of eligibility."""
    reads_df = feed_tables(spark, data_dir, rules).plate_reads()
    return plate_reads.ocr_audit(plate_reads.prepare_trip_reads(reads_df, rules))


OCR_AUDIT_WITH_TRIP_SQL = f"""WITH {PLATE_READS}
SELECT date, direction, count(*) AS reads, avg(passed::INT) AS pass_rate
FROM scored WHERE date IS NOT NULL AND {try_cast_integer("trip_ref")} IS NOT NULL GROUP BY ALL"""


def ocr_file_pass_rate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each file's OCR pass rate, with the date and direction of its first eligible read."""
    return plate_reads.file_pass_rates(scored_reads(spark, data_dir, rules))


OCR_FILE_PASS_RATE_SQL = f"""WITH {PLATE_READS}
SELECT source_file, date, direction, count(*) OVER file AS reads,
       avg(passed::INT) OVER file AS pass_rate
FROM eligible WINDOW file AS (PARTITION BY source_file) QUALIFY row_ord = min(row_ord) OVER file"""


def legacy_ocr_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reproduce the OCR audit from past submissions by summing per-file pass rates."""
    return plate_reads.legacy_ocr_audit(scored_reads(spark, data_dir, rules)).drop(
        "reads"
    )


LEGACY_OCR_AUDIT_SQL = f"""
SELECT date, direction, sum(pass_rate) AS pass_rate
FROM ({OCR_FILE_PASS_RATE_SQL}) WHERE date IS NOT NULL GROUP BY date, direction"""
