"""Test line deduplication with hand-written cases."""

from __future__ import annotations

from laneledger.llm.line_dedup import drop_common_lines
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    build_corpus,
    build_documents_df,
)


def test_drops_lines_that_reach_document_frequency_threshold(spark):
    texts = [
        "Menu\nfirst\n\nÉ",
        " menu\t\nMENU\n\nÉ",
        "mEnu",
        "é\n\ntwice\ntwice\ntwice",
        None,
    ]
    cleaned_df = drop_common_lines(build_corpus(spark, texts), min_documents=3)
    assert collect_by_doc_id(cleaned_df, "text", "n_lines", "n_dropped") == [
        ("first\n\nÉ", 4, 1),
        ("\nÉ", 4, 2),
        ("", 1, 1),
        ("é\n\ntwice\ntwice\ntwice", 5, 0),
        ("", 1, 0),
    ]
    assert set(collect_by_doc_id(cleaned_df, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }


def test_rows_with_duplicate_ids_count_once_and_are_not_merged(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\na"), (2, "a\nd")]
    cleaned_df = drop_common_lines(build_documents_df(spark, rows), min_documents=2)
    assert sorted(collect_by_doc_id(cleaned_df, "text")) == ["b", "b", "c", "d"]


def test_long_document_is_reassembled_in_order(spark):
    unique_lines = [f"line {n}" for n in range(100_000)]
    cleaned_df = drop_common_lines(
        build_corpus(spark, ["\nad\n".join(unique_lines), "ad"]), min_documents=2
    )
    assert collect_by_doc_id(cleaned_df, "text", "n_dropped") == [
        ("\n".join(unique_lines), 99_999),
        ("", 1),
    ]
