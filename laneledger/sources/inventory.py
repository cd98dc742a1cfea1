"""Profile a drop folder's files and schema drift before loading."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import checkpoint
from laneledger.sources.drop_folder import Exports
from laneledger.sources.export_bytes import DAMAGED
from laneledger.sources.feeds import Feed, get_file_layout
from laneledger.sources.unpacking import PLAIN


def build_file_inventory(exports: Exports, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the column count, non-empty data line count and last data line per file and feed.

    Corrupt files and files without a header are included with a null column count.
    """

    def summarize_feed(feed: Feed) -> DataFrame:
        layout = get_file_layout(feed, rules)
        data_line = F.when(F.col("row_ord") > layout.header_line, F.col("row_ord"))
        lines_df = exports.lines(layout).withColumn("feed", F.lit(feed.value))
        return lines_df.groupBy("source_file", "feed").agg(
            F.max("width").alias("header_fields"),
            F.count(data_line).alias("data_lines"),
            F.max(data_line).alias("last_data_line"),
        )

    return reduce(DataFrame.unionByName, map(summarize_feed, exports.folder.feeds))


def summarize_header_layouts(
    exports: Exports, rules: Rules = DEFAULT_RULES, deliveries: DataFrame | None = None
) -> DataFrame:
    """Summarize each feed's distinct headers, with first and last seen times and missing columns.

    `deliveries` maps each `source_file` to its `received_at`. If omitted, file modification times
    are used instead.
    """

    def read_feed_headers(feed: Feed) -> DataFrame:
        layout = get_file_layout(feed, rules)
        header_text = F.array_join("headings", "|")
        missing = F.array_except(F.lit(layout.headings), F.split(header_text, r"\|"))
        return exports.headers(layout).select(
            "source_file",
            F.lit(feed.value).alias("feed"),
            header_text.alias("layout"),
            F.array_join(missing, "|").alias("missing"),
        )

    return (
        reduce(DataFrame.unionByName, map(read_feed_headers, exports.folder.feeds))
        .join(
            exports.files() if deliveries is None else deliveries, "source_file", "left"
        )
        .groupBy("feed", "layout", "missing")
        .agg(
            F.count("*").alias("files"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .select("feed", "layout", "files", "first_seen", "last_seen", "missing")
    )


def find_duplicate_files(
    exports: Exports, deliveries: DataFrame | None = None
) -> DataFrame:
    """Return each `source_file` whose text is byte-identical to an earlier file in its `feed`.

    The earliest received file is the original, with ties broken by name. See
    `summarize_header_layouts` for `deliveries`. Corrupt files are never reported as duplicates.
    Files whose uncompressed size is unique within their feed need not be read.
    """
    candidates = _filter_duplicate_candidates(exports.available())

    def hash_feed_lines(feed: Feed) -> DataFrame:
        layout = get_file_layout(feed, exports.folder.rules)
        chunks_df = candidates.pieces(layout).filter(F.col("form") != DAMAGED)
        latin1_text = F.decode("text", "ISO-8859-1")
        lines_df = chunks_df.select(
            "*", F.posexplode(F.split(latin1_text, "\n")).alias("at", "line")
        )
        line_number = F.col("first_line") + F.col("at")
        digest = F.when(
            F.col("line") != "", F.md5(F.concat_ws(":", line_number, "line"))
        )
        return lines_df.select(
            F.lit(feed.value).alias("feed"),
            "source_file",
            line_number.alias("n"),
            digest.alias("md5"),
        )

    # Hashing numbered lines makes the digest independent of compression and chunk boundaries.
    digest_parts = [
        F.bit_xor(F.conv(F.substring("md5", pos, 15), 16, 10).cast("long"))
        for pos in (1, 17)
    ]
    deliveries_df = exports.files() if deliveries is None else deliveries
    digests_df = checkpoint(
        reduce(DataFrame.unionByName, map(hash_feed_lines, exports.folder.feeds))
        .groupBy("feed", "source_file")
        .agg(F.struct(F.max("n"), *digest_parts).alias("digest"))
        .join(deliveries_df.select("source_file", "received_at"), "source_file", "left")
    )
    earliest_file = F.min_by(
        "source_file", F.struct("received_at", "source_file")
    ).alias("source_file")
    originals_df = digests_df.groupBy("feed", "digest").agg(earliest_file)
    return digests_df.join(originals_df, ["feed", "source_file"], "left_anti").select(
        "feed", "source_file"
    )


def _filter_duplicate_candidates(exports: Exports) -> Exports:
    """Exclude files that belong to a single feed and have a unique uncompressed size within it."""
    # For large plain-text files, per-range `text_bytes` values are only estimates.
    text_size = F.when(F.col("form") == PLAIN, F.max("size")).otherwise(
        F.sum("text_bytes")
    )
    tokens = F.lit([feed.value for feed in exports.folder.feeds])
    feeds = F.filter(tokens, lambda token: F.contains("source_file", token))
    unique_files_df = (
        exports.ranges.groupBy("source_file", "form")
        .agg(text_size.alias("length"))
        .select("*", F.size(feeds).alias("feeds"), F.explode(feeds).alias("feed"))
        .groupBy("feed", "length")
        .agg(F.sum("feeds").alias("feeds"), F.min("source_file").alias("source_file"))
        .filter("feeds = 1")
        .select("source_file")
    )
    # Force a sort-merge join: Spark estimates size from the upstream listing and would otherwise
    # broadcast all the file names.
    return replace(
        exports,
        ranges=checkpoint(exports.without(unique_files_df.hint("merge")).ranges),
    )
