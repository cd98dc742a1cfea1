"""Test the license scan against hand-written cases and a brute-force reference."""

from __future__ import annotations

import random
import re

import pytest

from laneledger.llm.license_rules import RULES, Signature
from laneledger.llm.licenses import SEPARATORS, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    build_documents_df,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "This is not licensed under the MIT license.": [],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "CC BY-NC-SA 4.0, or else the BSD 3-Clause License": [
        "cc-by-nc-sa",
        "bsd-3-clause",
    ],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Tous droits RÉSERVÉS": ["all-rights-reserved"],
    "Submit license fees mit der Post; the general public is cc'd by mail": [],
}


def detections_by_brute_force(text: str | None) -> list[tuple]:
    words = re.sub(SEPARATORS, " ", (text or "").lower()).strip(" ").split(" ")
    best_matches = {}
    for start in range(len(words)):
        context = " ".join(words[start:])
        for rule_index, rule in enumerate(RULES):
            if match := re.match(f"(?:{rule.pattern})(?![^ ])", context):
                candidate = (
                    rule.priority,
                    start + len(match[0].split(" ")),
                    -rule_index,
                )
                best_matches[start] = max(best_matches.get(start, candidate), candidate)
    return [
        (start, end, RULES[-negated_index].label)
        for start, (priority, end, negated_index) in best_matches.items()
        if RULES[-negated_index].label
        and not any(
            (other_priority > priority and other_start < end and start < other_end)
            or (other_priority == priority and other_start < start and end <= other_end)
            for other_start, (other_priority, other_end, _) in best_matches.items()
        )
    ]


def test_every_rule_starts_with_a_literal_keyword():
    assert len(RULES) > 250
    assert all(re.fullmatch(r"\w+", rule.keyword) for rule in RULES)


def test_labels_license_notices(spark):
    actual = collect_by_doc_id(
        scan_licenses(build_corpus(spark, NOTICES)), "detections"
    )
    assert [[match["label"] for match in matches] for matches in actual] == list(
        NOTICES.values()
    )


def test_keyword_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(3)
    phrases = [
        *NOTICES,
        "not covered by",
        "lesser",
        "gnu",
        "unlike",
        "version 3",
        "licence",
    ]
    texts = [" ".join(rng.choices(phrases, k=6)) for _ in range(30)] + EDGE_CASE_TEXTS
    actual = collect_by_doc_id(scan_licenses(build_corpus(spark, texts)), "detections")
    spans = [
        [(match["start"], match["end"], match["label"]) for match in matches]
        for matches in actual
    ]
    assert spans == [detections_by_brute_force(text) for text in texts]


def test_context_window_covers_max_match_length_of_each_rule(spark):
    clause = " ".join(f"term{i}" for i in range(38)) + " mit license"
    rules = [
        Signature("long", clause, 2, 1.0),
        Signature("gapped", "from (?:[^ ]+ ){0,50}to", 1, 1.0),
        Signature("open", "begin .* end", 1, 1.0, max_words=60),
        Signature("word", "term1", 1, 1.0),
        Signature("mit", "mit license", 1, 1.0),
    ]
    texts = [
        clause,
        f"from {'x ' * 50}to",
        f"begin {'x ' * 58}end",
        f"begin {'x ' * 59}end",
    ]
    actual = collect_by_doc_id(
        scan_licenses(build_corpus(spark, texts), rules), "detections"
    )
    ends = [[(match["label"], match["end"]) for match in matches] for matches in actual]
    assert ends == [[("long", 40)], [("gapped", 52)], [("open", 60)], []]
    for unbounded_pattern in (
        "begin .* end",
        "begin (?:x )+end",
        r"begin [a-z ]{9}",
        r"begin x\s+end",
    ):
        with pytest.raises(ValueError, match="needs max_words"):
            scan_licenses(
                build_corpus(spark, texts),
                [Signature("open", unbounded_pattern, 1, 1.0)],
            )


def test_long_and_duplicate_rows_are_fully_scanned(spark):
    text = "lesser general public license " * 20_000
    scanned_df = scan_licenses(
        build_documents_df(spark, [(1, text), (1, text), (2, None)])
    )
    sizes_df = scanned_df.selectExpr(
        "doc_id", "n_words", "size(matches) AS m", "size(detections) AS d"
    )
    assert collect_by_doc_id(sizes_df, "n_words", "m", "d") == [
        (80_000, 40_000, 20_000)
    ] * 2 + [(0, 0, 0)]


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    scanned_df = scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|EvalPython|InArrow|InPandas", plan)
