"""Score document quality using weak supervision.

When documents must pass every filter, each added rule discards more good documents. Instead, each
rule votes good or bad, or abstains. A label model estimates each rule's accuracy from the whole
corpus, and a document is kept if it is more likely good than bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.corpus import exclude_documents
from laneledger.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from laneledger.llm.text_measures import measure_texts
from laneledger.runtime import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Fitting collects one count per vote combination to the driver: up to 3 ** n rows for n rules.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labeling function on the ratio of two text metrics, `count` / `unit`.

    `good` and `bad` are SQL predicates on that ratio. The rule abstains if neither matches, or if
    `unit` is below `min_units`.
    """

    name: str
    count: str
    good: str
    bad: str
    unit: str = "n_words"
    min_units: int = 1

    def vote(self) -> Column:
        """Return the rule's vote for a row of text metrics."""
        ratio = f"try_divide({self.count}, {self.unit})"
        return (
            F.when(F.col(self.unit) < self.min_units, ABSTAIN)
            .when(F.expr(f"{ratio} {self.bad}"), BAD)
            .when(F.expr(f"{ratio} {self.good}"), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", good="<= 0.02", bad="> 0.1"),
    Rule("plain_words", "n_plain_words", good=">= 0.85", bad="< 0.65"),
    Rule(
        "stop_words", "n_stop_words", good=">= 0.15", bad="< 0.06", min_units=MIN_WORDS
    ),
    Rule(
        "word_length", "word_chars", good="BETWEEN 4 AND 7", bad="NOT BETWEEN 3 AND 10"
    ),
    Rule("capitals", "n_upper_words", good="<= 0.1", bad="> 0.4"),
    Rule("exclamations", "n_exclamations", good="<= 0.03", bad="> 0.2"),
    Rule("sentences", "n_sentence_ends", good=">= 0.03", bad="< 0.005", min_units=50),
    Rule("top_word", "n_top_word", good="<= 0.12", bad="> 0.25", min_units=MIN_WORDS),
    Rule("repeated_passages", "n_repeat_words", good="<= 0.05", bad="> 0.2"),
    Rule(
        "repeated_lines",
        "n_dup_lines",
        good="= 0",
        bad="> 0.3",
        unit="n_lines",
        min_units=4,
    ),
)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the text metrics, `base_failed`, `kept`, `p_good` and `objections`.

    Texts that are null, empty, shorter than `MIN_WORDS` words or highly repetitive are flagged
    `base_failed` and never kept. Others are kept if `p_good` is at least `min_probability`.
    `objections` lists the rules that voted bad. Long texts are not truncated. Duplicate rows and
    rows sharing an id each contribute votes and get a result. Rows with a null id and all other
    columns are dropped.
    """
    metrics = checkpoint(measure_texts(docs))
    model = fit_rules(metrics, rules)
    log_odds_terms = [
        F.when(rule.vote() == GOOD, float(w_good))
        .when(rule.vote() == BAD, float(w_bad))
        .otherwise(0)
        for rule, w_good, w_bad in zip(
            rules, model.weights(GOOD), model.weights(BAD), strict=True
        )
    ]
    failed_rules = [F.when(rule.vote() == BAD, rule.name) for rule in rules]
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    scored = metrics.withColumns(
        {
            "p_good": 1
            / (1 + F.exp(-sum(log_odds_terms, F.lit(model.prior_log_odds)))),
            "objections": F.concat_ws(",", *failed_rules),
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
    )


def fit_rules(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the accuracy of each rule from the votes on all rows of `metrics`."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules")
    votes = [
        rule.vote().cast("byte").alias(f"vote_{i}") for i, rule in enumerate(rules)
    ]
    patterns = metrics.groupBy(*votes).count().toArrow()
    *votes, doc_counts = patterns.sort_by(
        [(name, "ascending") for name in patterns.column_names]
    )
    return fit_label_model(np.column_stack(votes), doc_counts.to_numpy())


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Drop all rows for any `doc_id` that has a row rejected by `score_quality`."""
    return exclude_documents(docs, score_quality(docs, rules).filter("NOT kept"))
