"""Queries on the transmittal and unsent-count feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import transmittals
from laneledger.queries import sql_parts
from laneledger.queries.inputs import feed_tables, typed_transmittals
from laneledger.queries.sql_parts import TRANSMITTALS
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.sinks.outputs import OutputFolder
from laneledger.sinks.publishing import quarantine
from laneledger.sources.feeds import Feed
from laneledger.sources.screening import validate_transmittals, validate_unsent_counts


def normalize_transmittals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Parse and unpivot transmittal counts by type, quarantining rows with a bad date or count."""
    valid_df, rejected_df = validate_transmittals(
        feed_tables(spark, data_dir, rules).transmittals(), rules
    )
    quarantine(OutputFolder.at(spark, output), Feed.TRANSMITTALS, rejected_df)
    return transmittals.unpivot_type_counts(valid_df, rules)


NORMALIZE_TRANSMITTALS_SQL = f"WITH {TRANSMITTALS} SELECT * FROM sent"


def transmittal_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily totals of transmitted trips per type."""
    return transmittals.transmittal_summary(
        typed_transmittals(spark, data_dir, rules), rules
    )


TRANSMITTAL_SUMMARY_SQL = f"""WITH {TRANSMITTALS}
SELECT date, trx_type, sum(accepted + prev_accepted)::BIGINT AS total FROM sent GROUP BY ALL"""


def unsent_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return daily unsent totals per type, flagging monitored types with a positive total.

    Invalid rows are quarantined.
    """
    valid_df, rejected_df = validate_unsent_counts(
        feed_tables(spark, data_dir, rules).unsent_counts(), rules
    )
    quarantine(OutputFolder.at(spark, output), Feed.UNSENT, rejected_df)
    return transmittals.unsent_reconciliation(valid_df, rules)


UNSENT_RECONCILIATION_SQL = f"""
SELECT date, trx_type, sum(held)::BIGINT AS total, trx_type IN (500, 505) AND total > 0 AS flagged
FROM (SELECT *, {sql_parts.date("trx_date")} AS date, {sql_parts.count("unsent")} AS held
      FROM unsent_counts)
WHERE plaza NOTNULL AND trx_type NOTNULL AND date NOTNULL AND held NOTNULL
GROUP BY date, trx_type"""
