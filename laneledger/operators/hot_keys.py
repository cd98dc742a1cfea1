"""Salted join for skewed join keys when the lookup table is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_THRESHOLD = 0.02


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `df` to `lookup_df`, salting hot keys to distribute their rows across tasks.

    A single pass finds a bounded candidate list containing every key whose share of rows exceeds
    `HOT_KEY_THRESHOLD`. Only those keys' lookup rows are replicated. The result matches an
    unsalted join regardless of which keys are selected.
    """
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in join_keys]
    )
    (hot_hashes,) = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_THRESHOLD).first()
    )
    num_salts = F.when(
        key_hash.isin(hot_hashes), 8 * df.sparkSession.sparkContext.defaultParallelism
    )
    num_salts = num_salts.otherwise(1)
    salted_df = df.withColumn("salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], "left").drop("salt")
