"""Detect and mask personal data (PII) using bootstrapped contextual extraction.

Identifiers with a well-known format are the *seeds*. Every candidate identifier token is an
*instance*, and its surrounding words are its *patterns*. Confidence propagates through the
corpus-wide pattern-instance graph, as in Snowball (Agichtein and Gravano, 2000): a pattern is
trusted if most of its distinct instances are, and an instance is trusted if a trusted pattern
extracts it. For example, "call me on" is learned from international phone numbers and then matches
local ones, which in turn yield new patterns.

Uses only built-in expressions, joins and aggregations. Only mentions are shuffled, not texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.corpus import (
    let,
    apply_findings,
    prefix_sums,
    text_key,
    select_texts,
    text_or_empty,
)
from laneledger.runtime import broadcast_if_small, checkpoint

BASE_KINDS = ("email", "ip", "card", "phone")
RUN_ON = "number"
SECRET = "secret"
DISCOVERED = "id"
KINDS = (*BASE_KINDS, RUN_ON, SECRET, DISCOVERED)

# Lookbehinds and possessive quantifiers keep matching linear and stack-safe on very long inputs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# A card or phone number adjacent to another number fails validation but must still be masked.
RUN_ON_CARD = (
    r"(?<![0-9])(?:(?<=[0-9][ -])[0-9]{14,19}+(?![0-9])|[0-9]{14,19}+(?=[ -][0-9]))"
)
BYTE_VALUE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Access keys with a known prefix, and values assigned to a credential-like name.
ACCESS_KEY = (
    r"\b(?:A[KS]IA[A-Z0-9]{16}\b|(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{16,}+)"
)
CREDENTIAL = (
    r"""((?i:password|passwd|secret|token|api_?key) ?= ?["']?)[A-Za-z0-9+/_-]{8,}+=*+"""
)
# A token of at least six characters that contains an at sign or three digits.
INSTANCE = (
    r"(?<![\p{L}\w@.+/-])(?=[\w@.+/-]{6})(?=[\w.+/-]*+@|(?:[A-Za-z_.+/-]*+[0-9]){3})"
    r"[\w@+][\w@.+/-]*[A-Za-z0-9]"
)
# Space-delimited tokens needed to cover the longest pattern: two words and standalone punctuation.
CONTEXT_PIECES = 4
EDGES_PER_PART = 1_000_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence settings for bootstrapping patterns and instances.

    A pattern's confidence is the total confidence of its distinct instances divided by their count
    plus the smoothing term `doubt`, so a pattern needs several instances to be trusted. An
    instance's confidence is that of its best trusted pattern times `decay`, so it decreases with
    distance from the seeds. Bootstrapping runs to convergence unless capped by `iterations`.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0
    decay: float = 0.95
    iterations: int | None = None


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id`, `text_key` and the PII `spans`, sorted by (start, kind, end).

    Offsets are in code points and ends are exclusive. `BASE_KINDS` spans may overlap, with ties
    broken in that order; a `DISCOVERED` span never overlaps another. Null or empty texts have no
    spans, and long texts are not truncated. Duplicate rows and rows sharing an id each get a
    result, but duplicates do not increase a pattern's confidence. Rows with a null id and all
    other columns are dropped.
    """
    mentions = checkpoint(_extract_mentions(docs))
    instances = mentions.select("doc_id", "text_key", F.inline("instances"))
    graph = instances.select(
        "instance", "is_seed", F.explode_outer("patterns").alias("pattern")
    )
    trusted = score_instances(graph, config).select("instance")
    discovered = (
        instances.filter("NOT is_seed")
        .join(broadcast_if_small(trusted), "instance", "left_semi")
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(_build_span(F.col("start"), DISCOVERED, F.col("end"))).alias(
                "discovered"
            )
        )
    )
    spans = F.transform(
        F.sort_array(F.concat("seeds", F.coalesce("discovered", F.array()))),
        lambda span: span.withField("kind", F.get(F.lit([*KINDS]), span["kind"])),
    )
    joined = mentions.join(discovered, ["doc_id", "text_key"], "left")
    return joined.select("doc_id", "text_key", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. Null text becomes an empty string.
    Other columns pass through, and rows with a null id are dropped.
    """
    findings = find_personal_data(docs, config).filter(F.size("spans") > 0)
    return apply_findings(
        docs, findings.distinct().withColumnRenamed("spans", "finding"), _mask_spans
    )


def score_instances(
    graph: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Compute the `confidence` of each trusted `instance` from (instance, is_seed, pattern) rows.

    Edges are deduplicated first, which reduces a frequent instance to one row per pattern.
    """
    # The graph is much smaller than the corpus, so coalesce its many intermediate DataFrames.
    parallelism = graph.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, graph.count() // EDGES_PER_PART)
    distinct_edges = graph.groupBy("pattern", "instance").agg(
        F.max("is_seed").alias("is_seed")
    )
    edges = checkpoint(distinct_edges.coalesce(n_partitions))
    seeds = edges.filter("is_seed").select("instance").distinct()
    trusted = checkpoint(
        seeds.withColumn("confidence", F.lit(1.0)).coalesce(n_partitions)
    )
    for _ in islice(count(), config.iterations):
        patterns = score_patterns(edges, trusted, config).coalesce(n_partitions)
        new_instances = checkpoint(
            edges.join(broadcast_if_small(patterns), "pattern")
            .groupBy("instance")
            .agg((F.max("confidence") * config.decay).alias("confidence"))
            .join(trusted, "instance", "left_anti")
            .coalesce(n_partitions)
        )
        if new_instances.isEmpty():
            break
        trusted = trusted.unionByName(new_instances)
    return trusted


def score_patterns(
    edges: DataFrame, trusted: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the `confidence` of each `pattern` that meets the `min_confidence` threshold."""
    # Sum as decimals so the result is order-independent and the trusted patterns are deterministic.
    support = F.sum(F.col("confidence").cast("decimal(7, 6)")).cast("double")
    return (
        edges.filter("pattern IS NOT NULL")
        .join(trusted, "instance", "left")
        .groupBy("pattern")
        .agg((support / (F.count("*") + config.doubt)).alias("confidence"))
        .filter(F.col("confidence") >= config.min_confidence)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each document's `seeds` and `instances`. Cheap prefilters skip most regex scans."""
    text = F.col("text")
    texts = select_texts(docs).withColumn("numeric", text.rlike("[0-9@]"))
    numeric = F.col("numeric")
    may_contain_key = text.contains("IA") | text.contains("_") | text.contains("xox")
    seeds = F.concat(
        _find_seed_spans("email", EMAIL, numeric & text.contains("@")),
        _find_seed_spans(
            "ip", IP, numeric, lambda ip: ip.rlike(rf"^(?:{BYTE_VALUE}(?:\.|$)){{4}}")
        ),
        _find_seed_spans(
            "card",
            CARD,
            numeric,
            lambda card: let(_extract_digits(card), _is_card_number),
        ),
        _find_seed_spans(
            "phone",
            PHONE,
            numeric,
            lambda phone: F.length(_extract_digits(phone)).between(10, 15),
        ),
        _find_seed_spans(RUN_ON, RUN_ON_CARD, numeric, _is_card_number),
        _find_seed_spans(
            RUN_ON, PHONE, numeric, lambda phone: F.length(_extract_digits(phone)) > 15
        ),
        _find_seed_spans(SECRET, ACCESS_KEY, may_contain_key),
        _find_seed_spans(SECRET, CREDENTIAL, text.contains("="), has_lead_in=True),
    )
    with_seeds = texts.withColumn("seeds", F.sort_array(seeds))
    instances = F.when(numeric, _find_instances(F.col("seeds"))).alias("instances")
    return with_seeds.select("doc_id", text_key(), "seeds", instances)


def _build_span(start: Column, kind: str, end: Column) -> Column:
    """Build a span struct with its kind as an index, so spans sort by start, then `KINDS` order."""
    return F.struct(
        start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")
    )


def _find_matches(pattern: str) -> Column:
    """Return each match in `text` with its offsets and the unmatched text `before` and `after`."""

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            prefix_sums(lengths),
            lambda end, i: F.struct(
                F.get(values, i).alias("value"),
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(gaps, i).alias("before"),
                F.get(gaps, i + 1).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split("text", pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), add_context)


def _find_seed_spans(
    kind: str,
    pattern: str,
    prefilter: Column,
    is_valid: Callable[[Column], Column] = F.isnotnull,
    has_lead_in: bool = False,
) -> Column:
    """Return the spans of valid `pattern` matches, excluding capture group 1 if `has_lead_in`."""

    def to_span(match: Column) -> Column:
        prefix_length = (
            F.length(F.regexp_extract(match["value"], pattern, 1)) if has_lead_in else 0
        )
        return _build_span(match["start"] + prefix_length, kind, match["end"])

    valid_matches = F.filter(
        _find_matches(pattern), lambda match: is_valid(match["value"])
    )
    return F.when(prefilter, F.transform(valid_matches, to_span)).otherwise(F.array())


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _is_card_number(digits: Column) -> Column:
    """Check that there are 14 to 19 digits and that they pass the Luhn check."""

    def add_digit(acc: Column, position: Column) -> Column:
        value = F.substring(digits, -position, F.lit(1)).cast("int") * (
            2 - position % 2
        )
        return acc + F.when(value > 9, value - 9).otherwise(value)

    checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _find_instances(seeds: Column) -> Column:
    """Return each candidate identifier with its patterns and whether it overlaps any of `seeds`."""

    def build_instance(match: Column, is_seed: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.xxhash64(F.lower(match["value"])).alias("instance"),
            is_seed.alias("is_seed"),
            _extract_context_patterns(match["before"], match["after"]).alias(
                "patterns"
            ),
        )

    def flag_seed_overlaps(matches: Column) -> Column:
        n_started = _count_below(seeds["start"], matches["end"])
        n_ended = _count_below(
            seeds["end"], F.transform(matches["start"], lambda start: start + 1)
        )
        return F.zip_with(
            matches, F.zip_with(n_started, n_ended, lambda a, b: a > b), build_instance
        )

    return let(_find_matches(INSTANCE), flag_seed_overlaps)


def _count_below(values: Column, bounds: Column) -> Column:
    """Count the `values` below each of the ascending `bounds`, using a single combined sort."""
    merged = F.sort_array(
        F.concat(
            F.transform(bounds, lambda b: 2 * b),
            F.transform(values, lambda v: 2 * v + 1),
        )
    )
    positions = F.transform(merged, lambda key, i: F.when(key % 2 == 0, i))
    return F.transform(
        F.filter(positions, lambda i: i.isNotNull()), lambda i, rank: i - rank
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Extract context patterns: the two preceding words, a label, and the words on both sides.

    A single word only counts if it is a label (followed by a colon or similar), because a word
    like "the" can precede anything.
    """
    left = F.lower(
        F.substring_index(F.regexp_replace(before, r"\s+", " "), " ", -CONTEXT_PIECES)
    )
    word = r"(?<!\p{L})\p{L}++"
    placeholder = F.lit("_")
    patterns = F.array(
        F.concat(
            F.regexp_substr(left, F.lit(word + r" \p{L}++\P{L}{1,3}$")), placeholder
        ),
        F.concat(
            F.regexp_substr(left, F.lit(word + r" ?[:=#]\P{L}{0,2}$")), placeholder
        ),
        F.concat(
            F.regexp_substr(left, F.lit(word + r"\P{L}{1,3}$")),
            placeholder,
            F.lower(F.regexp_substr(after, F.lit(r"^\P{L}{1,3}\p{L}+"))),
        ),
    )
    return F.filter(patterns, lambda pattern: pattern.isNotNull())


def _mask_spans(spans: Column) -> Column:
    def to_events(span: Column) -> Column:
        start_event = F.struct(
            span["start"].alias("at"),
            F.lit(1).alias("step"),
            span["kind"].alias("kind"),
        )
        end_event = F.struct(
            span["end"].alias("at"), F.lit(-1).alias("step"), F.lit("").alias("kind")
        )
        return F.array(start_event, end_event)

    def apply_masks(events: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(chars, start + 1, F.nvl(end, F.size(chars)) - start), ""
            )

        def render_segment(depth: Column, i: Column) -> Column:
            event = F.get(events, i)
            next_event = F.get(events, i + 1)
            mask = F.concat(F.lit("["), F.upper(event["kind"]), F.lit("]"))
            return F.when(depth == 0, slice_text(event["at"], next_event["at"])).when(
                (depth == 1) & (event["step"] == 1), mask
            )

        segments = F.transform(prefix_sums(events["step"]), render_segment)
        return F.concat(
            slice_text(F.lit(0), events[0]["at"]), F.array_join(segments, "")
        )

    # Slicing an array of characters is linear overall, whereas `substring` rescans for each span.
    events = F.sort_array(F.flatten(F.transform(spans, to_events)))
    chars = F.split(text_or_empty(), "")
    masked = let(events, lambda e: let(chars, lambda c: apply_masks(e, c)))
    return F.struct(
        F.when(spans.isNull(), text_or_empty()).otherwise(masked).alias("text")
    )
