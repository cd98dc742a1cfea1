"""Remove boilerplate lines shared by many documents, such as menus, footers and notices."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.corpus import (
    ASCII_SPACE,
    let,
    apply_findings,
    text_key,
    select_texts,
    text_or_empty,
)
from laneledger.runtime import broadcast_if_small, checkpoint


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    with_counts: bool = True,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove lines that appear in at least `min_documents` documents.

    Lines are compared after trimming whitespace and lower-casing ASCII letters. Lines shorter than
    `min_length` after trimming are always kept. `text` is replaced with the remaining lines.
    `with_counts` adds or overwrites `n_lines` and `n_dropped`. Other columns pass through.

    Every line of a heavily duplicated text is common, so by default all copies are emptied. With
    `spare_originals`, a document that would lose more than half its bytes keeps the lines that
    appear in no document with a lower id. This preserves one copy of the text.

    Null or empty text counts as one empty line. Documents that lose every line are kept with empty
    text. Each document counts once per line, even if the line or the row is duplicated. Runtime is
    linear in text length. Rows with a null id are dropped.
    """
    lines_df = checkpoint(_hash_lines(docs, min_length))
    # The distinct count shuffles on (line_hash, doc_id), which avoids skew from frequent lines.
    line_stats_df = lines_df.groupBy("line_hash").agg(
        F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("original")
    )
    common_lines_df = line_stats_df.filter(F.col("documents") >= min_documents).drop(
        "documents"
    )
    position_aggs = [F.collect_set("position").alias("common")]
    if spare_originals:
        duplicate_position = F.when(
            F.col("doc_id") > F.col("original"), F.col("position")
        )
        position_aggs.append(F.collect_set(duplicate_position).alias("copied"))
    findings_df = (
        lines_df.join(broadcast_if_small(common_lines_df), "line_hash")
        .groupBy("doc_id", "text_key")
        .agg(F.struct(*position_aggs).alias("finding"))
    )

    def clean_text(finding: Column) -> Column:
        def preserve_original_lines(cleaned: Column) -> Column:
            too_short = 2 * F.octet_length(cleaned["text"]).cast(
                "long"
            ) < F.octet_length("text")
            return F.when(
                too_short, _rebuild_text(finding["copied"], with_counts)
            ).otherwise(cleaned)

        cleaned = _rebuild_text(finding["common"], with_counts)
        return let(cleaned, preserve_original_lines) if spare_originals else cleaned

    return apply_findings(docs, findings_df, clean_text)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each line's position and 128-bit hash, so the line text is never shuffled."""
    lines_df = (
        select_texts(docs)
        .select("doc_id", text_key(), "text")
        .select(
            "doc_id",
            "text_key",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
    )
    trimmed = F.btrim("line", F.lit(ASCII_SPACE))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    key = F.when(
        F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)
    ).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    return lines_df.filter(F.length(trimmed) >= min_length).select(
        "doc_id", "text_key", "position", F.unhex(F.md5(key)).alias("line_hash")
    )


def _rebuild_text(drop_positions: Column, with_counts: bool) -> Column:
    drop_positions = F.coalesce(drop_positions, F.array())

    def remove_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        text = F.array_join(
            F.transform(positions, lambda i: F.get(lines, i)), "\n"
        ).alias("text")
        n_lines = F.size(lines).cast("long").alias("n_lines")
        n_dropped = F.size(drop_positions).cast("long").alias("n_dropped")
        return F.struct(text, n_lines, n_dropped) if with_counts else F.struct(text)

    return let(F.split(text_or_empty(), "\n"), remove_lines)
