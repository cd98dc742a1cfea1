"""Test periodic runs against hand-written cases and a brute-force word comparison at every lag."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laneledger.llm import periodic_runs
from laneledger.llm.periodic_runs import (
    audit_runs,
    collapse_periodic_runs,
    drop_periodic_runs,
    find_runs,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    generate_prose,
    build_documents_df,
    read_sample_texts,
)


def runs_by_brute_force(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    word_ids = np.unique(words, return_inverse=True)[1]
    smallest_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (word_ids[period:] == word_ids[:-period]).tobytes()
        for match in re.finditer(b"\1+", match_mask):
            if (length := len(match[0]) + period) >= max(
                min_words, min_repeats * period
            ):
                smallest_periods.setdefault((match.start(), length), period)
    runs = [(*span, period) for span, period in smallest_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def audit_by_brute_force(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = runs_by_brute_force([word + "." for word in words])
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    most_repeated = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    return (
        len(runs),
        *(
            (*most_repeated, 1000 * most_repeated[1] // most_repeated[2])
            if most_repeated
            else [None] * 4
        ),
        sha256("".join("{},{},{}\n".format(*run) for run in runs).encode()).hexdigest(),
        sha256(
            " ".join(w for i, w in enumerate(words) if i not in dropped).encode()
        ).hexdigest(),
    )


def cleaned_by_brute_force(text: str | None) -> str:
    tokens = re.findall(r"([\x20\x09-\x0D]*)([^\x20\x09-\x0D]*)", text or "")
    runs = runs_by_brute_force([word + "." for _, word in tokens if word])
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return "".join(
        space + word for i, (space, word) in enumerate(tokens) if i not in dropped
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a three-word vocabulary, with noise and partial periods."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1) + rng.choices(
        range(3), k=rng.randint(0, 2)
    )
    return unit * rng.randint(1, 5) + unit[: rng.randint(0, len(unit))]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 2**32), st.integers(0, 4), st.sampled_from([(6, 4), (1, 2), (20, 3)])
)
def test_nested_runs_match_brute_force(seed, depth, thresholds):
    words = generate_nested_repeats(random.Random(seed), depth)
    actual = find_runs(np.array(words), *thresholds)
    assert list(map(tuple, actual)) == runs_by_brute_force(words, *thresholds)


@pytest.mark.parametrize("period", [1, 2, 5, 6, 18, 19, 57, 58, 174, 175])
def test_finds_minimum_length_run_at_period_band_boundaries(period):
    length = max(6, 4 * period)
    words = np.concatenate([[900], np.arange(length) % period, [901]])
    assert find_runs(words, 6, 4).tolist() == [[1, length, period]]
    assert find_runs(np.delete(words, 1), 6, 4).tolist() == []


def test_collapses_runs_in_known_examples(spark):
    cases = {
        "so ha ha ha ha ha ha\nthen": ([(1, 6, 1)], "so ha then"),
        "ha ha ha ha ha": ([], "ha ha ha ha ha"),
        " a b\ta b a b a b a c ": ([(0, 9, 2)], "a b c"),
        "x x x x x x y "
        * 4: ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "x y"),
        "A a A a a a": ([], "A a A a a a"),
        None: ([], ""),
    }
    actual = collect_by_doc_id(
        collapse_periodic_runs(build_corpus(spark, cases)), "runs", "collapsed"
    )
    assert [([(*run.values(),) for run in runs], text) for runs, text in actual] == [
        *cases.values()
    ]


def test_audit_matches_brute_force_on_sample_edge_case_and_adjacent_texts(
    spark, sample_dir
):
    rng = random.Random(2)
    fibonacci = ["a", "a b"]
    thue_morse = " ".join(str(n.bit_count() % 2) for n in range(4096))
    for _ in range(14):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [" ".join(map(str, generate_nested_repeats(rng, 3))) for _ in range(200)]
    texts += ["go go go"] * 4 + [fibonacci[-1], f"{thue_morse} " * 4, *EDGE_CASE_TEXTS]
    texts += read_sample_texts(sample_dir)[:400]
    audit_df = audit_runs(collapse_periodic_runs(build_corpus(spark, texts)))
    assert collect_by_doc_id(audit_df, *audit_df.columns[1:]) == [
        audit_by_brute_force(text) for text in texts
    ]


def test_collapses_runs_in_long_texts_and_duplicate_rows(spark):
    rows = [
        (1, "a " * 2_000_000),
        (2, f"{generate_prose(1, 30_000)} " * 5),
        (2, f"{generate_prose(1, 30_000)} " * 5),
    ]
    actual = collect_by_doc_id(
        collapse_periodic_runs(build_documents_df(spark, rows)), "runs", "collapsed"
    )
    assert actual == [([{"start": 0, "length": 2_000_000, "period": 1}], "a")] + 2 * [
        ([{"start": 0, "length": 150_000, "period": 30_000}], generate_prose(1, 30_000))
    ]


def test_match_is_extended_once_regardless_of_seed_count(monkeypatch):
    extended_positions = []
    original_agreement = periodic_runs._agreement

    def record_extensions(words, positions, lags, sign):
        extended_positions.extend(positions[: len(positions) * (sign > 0)])
        return original_agreement(words, positions, lags, sign)

    monkeypatch.setattr(periodic_runs, "_agreement", record_extensions)
    words = np.concatenate([np.arange(9000) % 3, [7], np.arange(9000) % 3])
    assert len(find_runs(words, 6, 4)) == 2
    assert len(extended_positions) < 20


def test_dropping_repeats_preserves_remaining_bytes_and_columns(spark, sample_dir):
    rng = random.Random(4)
    vocab = ["é", "漢字", "go"]
    separators = [" ", " ", "\n", "\r\n\n", "\t "]
    texts = [
        "Title\n\nso ha ha\tha ha ha ha\nthen  ",
        *EDGE_CASE_TEXTS,
        *["go go go"] * 4,
    ]
    for _ in range(200):
        texts.append(
            "".join(
                vocab[n] + rng.choice(separators)
                for n in generate_nested_repeats(rng, 3)
            )[:-1]
        )
    texts += read_sample_texts(sample_dir)[:200]
    cleaned_df = drop_periodic_runs(docs_df := build_corpus(spark, texts))
    actual = collect_by_doc_id(cleaned_df, "text")
    assert actual[0] == "Title\n\nso ha\nthen  "
    assert actual == [cleaned_by_brute_force(text) for text in texts]
    assert cleaned_df.dtypes == docs_df.dtypes
    assert set(collect_by_doc_id(cleaned_df, "start")) == {"start"}


def test_drops_repeats_in_long_texts_and_duplicate_rows(spark):
    rows = [(1, None), *[(2, "again " * 500_000 + "\nend")] * 2, (3, "once")]
    cleaned_df = drop_periodic_runs(build_documents_df(spark, rows).coalesce(1))
    assert collect_by_doc_id(cleaned_df, "text") == [
        "",
        "again \nend",
        "again \nend",
        "once",
    ]


def test_empty_table(spark):
    assert drop_periodic_runs(build_corpus(spark, [])).isEmpty()
    assert audit_runs(collapse_periodic_runs(build_corpus(spark, []))).isEmpty()
