"""Test the label model on simulated votes, and quality predictions against held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from laneledger.llm.label_model import fit_label_model
from laneledger.llm.quality import drop_low_quality, score_quality
from laneledger.llm.queries import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    generate_prose,
    build_documents_df,
)


def test_recovers_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.95, 0.6, 0.55])
    accuracy_on_bad = np.array([0.9, 0.8, 0.7, 0.5, 0.5])
    labels = np.where(rng.random((50_000, 1)) < 0.6, 1, -1)
    is_correct = rng.random((50_000, 5)) < np.where(
        labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, labels, -labels) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert model.good_share == pytest.approx(0.6, abs=0.04)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.08)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == (labels[:, 0] == 1))
    assert (
        np.mean((model.posterior(votes) >= 0.5) == (labels[:, 0] == 1))
        > majority_vote_accuracy + 0.05
    )


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    labeled_pdf = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        labeled_pdf.kept[(labeled_pdf.quality == 1) & ~labeled_pdf.base_failed].mean()
        > 0.995
    )
    assert labeled_pdf.kept[labeled_pdf.quality == 0].mean() < 0.02


def test_single_negative_vote_does_not_reject_document(spark):
    unpunctuated = [generate_prose(n, 200).replace(".", "") for n in range(5)]
    spam = [generate_prose(n, 200).replace(" ", "$$$ ") for n in range(20)]
    texts = unpunctuated + spam + [generate_prose(n, 200) for n in range(100)]
    predictions = collect_by_doc_id(
        score_quality(build_corpus(spark, texts)), "kept", "objections"
    )
    assert predictions[:5] == [(True, "sentences")] * 5
    assert [kept for kept, _ in predictions[5:]] == [False] * 20 + [True] * 100


@pytest.mark.parametrize(("filler", "kept"), [(" ", True), ("### ", False)])
def test_homogeneous_corpus_gets_single_label(spark, filler, kept):
    texts = [generate_prose(n, 20 + n).replace(" ", filler) for n in range(300)]
    assert set(
        collect_by_doc_id(score_quality(build_corpus(spark, texts)), "kept")
    ) == {kept}


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(1, 200_000)),
        (21, generate_prose(2, 50)),
        (21, generate_prose(2, 50)),
    ]
    docs_df = build_documents_df(
        spark,
        [*rows, (None, generate_prose(3, 50)), (22, generate_prose(4, 50)), (22, "")],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [20, 21, 21]
