"""Detect licence statements with ordered signature rules, in a single scan without a shuffle.

Text is tokenised into lower-case words. Each rule starts with a keyword, so its regex is evaluated
only where that keyword occurs, over a window bounded by the rule's maximum match length. Most
documents contain no keywords. Overlapping matches are resolved by priority and containment.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.corpus import let, select_texts
from laneledger.llm.license_rules import RULES, Signature

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

RULE_TYPE = "struct<regex: string, reach: int, label: string, priority: int, confidence: double, rule: int>"


def scan_licenses(docs: DataFrame, rules: Sequence[Signature] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, all rule `matches`, and the `detections` left after suppression.

    Each match has `start` and exclusive `end` word offsets, plus its rule's `label`, `priority`,
    `confidence` and index. A match is suppressed by an overlapping match of higher priority or a
    containing match of equal priority; ties go to the earlier rule. Unlabelled rules, such as
    negations, only suppress other matches.

    Null or empty text has no words or matches. Long texts are scanned in full, in linear time.
    Duplicate rows and rows sharing an id each produce a result. Rows with a null id and all other
    columns are dropped.
    """
    by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        fields = {
            "regex": f"^(?:{rule.pattern})(?![^ ])",
            "rule": index,
            **rule._asdict(),
        }
        by_keyword[rule.keyword].append(fields | {"reach": rule.reach})
    max_words = max((rule.reach for rule in rules), default=1)
    rule_map = F.from_json(
        F.lit(json.dumps(by_keyword)), f"map<string, array<{RULE_TYPE}>>"
    )

    # Pad the text so that the first and last tokens are always empty.
    tokens = F.split(F.concat(F.lit(" "), F.lower("text"), F.lit(" ")), SEPARATORS)
    tokens_df = select_texts(docs).select("doc_id", tokens.alias("pieces"))
    matches_df = tokens_df.select(
        "doc_id",
        (F.size("pieces") - 2).cast("long").alias("n_words"),
        _find_rule_matches(F.col("pieces"), rule_map, max_words).alias("matches"),
    )
    best_matches = F.transform("matches", _select_best_match)
    return matches_df.select(
        "doc_id",
        "n_words",
        F.flatten("matches").alias("matches"),
        let(best_matches, lambda rivals: _suppress_overlaps(rivals, max_words)).alias(
            "detections"
        ),
    )


def _find_rule_matches(
    tokens: Column, rules_by_keyword: Column, max_words: int
) -> Column:
    """Return one array of matches for each token position where a rule matches, in text order."""

    def match_at(pos: Column, context: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            window = F.call_function(
                "substring_index", context, F.lit(" "), rule["reach"]
            )
            n_words = F.array_size(F.split(F.regexp_substr(window, rule["regex"]), " "))
            fields = [
                rule[name].alias(name)
                for name in ("label", "priority", "confidence", "rule")
            ]
            return F.struct(
                (pos - 1).alias("start"), (pos - 1 + n_words).alias("end"), *fields
            )

        candidates = F.transform(rules_by_keyword[F.get(tokens, pos)], apply_rule)
        return F.filter(candidates, lambda match: match["end"].isNotNull())

    def match_keywords(keywords: Column) -> Column:
        def match_if_keyword(word: Column, i: Column) -> Column:
            context = F.array_join(F.slice(tokens, i + 1, max_words), " ")
            return F.when(
                F.array_contains(keywords, word), let(context, lambda c: match_at(i, c))
            )

        matches = F.filter(
            F.transform(tokens, match_if_keyword), lambda arr: F.array_size(arr) > 0
        )
        return F.when(F.size(keywords) > 0, matches).otherwise(F.array())

    return let(F.array_intersect(tokens, F.map_keys(rules_by_keyword)), match_keywords)


def _select_best_match(rivals: Column) -> Column:
    """Select among matches with the same start by priority, then length, then rule order."""

    def sort_key(match: Column) -> Column:
        return F.struct(match["priority"], match["end"])

    def keep_best(best: Column, match: Column) -> Column:
        return F.when(sort_key(match) > sort_key(best), match).otherwise(best)

    return F.aggregate(rivals, rivals[0], keep_best)


def _suppress_overlaps(matches: Column, max_words: int) -> Column:
    """Drop unlabelled matches and those suppressed by an overlapping match.

    `matches` must have distinct, ascending starts, so that any overlapping match is within
    `max_words` array positions.
    """

    def should_keep(match: Column, pos: Column) -> Column:
        def suppresses(other: Column) -> Column:
            overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
            contains = (other["start"] < match["start"]) & (
                match["end"] <= other["end"]
            )
            priority_diff = other["priority"] - match["priority"]
            return (overlaps & (priority_diff > 0)) | (contains & (priority_diff == 0))

        neighbours = F.slice(
            matches, F.greatest(pos + 1 - max_words, F.lit(1)), 2 * max_words + 1
        )
        return match["label"].isNotNull() & ~F.exists(neighbours, suppresses)

    return F.filter(matches, should_keep)
