"""Test suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laneledger.llm import census, substring_dedup
from laneledger.llm.substring_dedup import remove_repeated_substrings
from laneledger.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    generate_prose,
    build_documents_df,
    read_sample_texts,
)


def removals_by_brute_force(texts: list[str | None], width: int) -> list[tuple]:
    seen, results = set(), []
    for data in [(text or "").encode() for text in texts]:
        windows = [data[pos : pos + width] for pos in range(len(data) - width + 1)]
        mask = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen:
                mask[pos : pos + width] = b"x" * width
        seen.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 2, 4, 256]),
    st.integers(0, 600),
    st.integers(1, 3),
)
def test_suffix_and_lcp_arrays_match_brute_force(seed, alphabet_size, size, n_copies):
    text = bytes(random.Random(seed).choices(range(alphabet_size), k=size)) * n_copies
    data = np.frombuffer(text, np.uint8)
    suffixes = sorted(text[pos:] for pos in range(len(text)))
    order = suffix_array(data)
    assert [text[pos:] for pos in order] == suffixes
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp_array(data, order)[order].tolist() == expected_lcp


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    result_df = remove_repeated_substrings(build_corpus(spark, texts), crowd_limit=20)
    assert collect_by_doc_id(result_df, "removed", "kept") == removals_by_brute_force(
        texts, 50
    )


@pytest.mark.parametrize(
    ("width", "crowd_limit"), [(50, 256), (50, 3), (7, 5), (1, 256)]
)
def test_handles_frequent_passages_document_boundaries_and_edge_cases(
    spark, width, crowd_limit
):
    rng = random.Random(width)
    passage = generate_prose(0, 60)
    digits = "".join(map(str, range(10, 99)))
    excerpts = [passage[rng.randint(0, 9) : rng.randint(40, 300)] for _ in range(200)]
    texts = [
        generate_prose(n, n % 10) + excerpt + generate_prose(1000 + n, 2)
        for n, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 40_000,
        "ab" * 30,
        "ba" * 20_000,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        generate_prose(500, 30_000),
        generate_prose(500, 20_000),
        "é" * 26,
        "ǩ" + "é" * 24 + "è",
    ]
    rng.shuffle(texts)
    texts += [digits[:30], digits[30:60], digits[:60], digits[:49], digits[:50]]
    result_df = remove_repeated_substrings(
        build_corpus(spark, texts), width, crowd_limit
    )
    assert collect_by_doc_id(result_df, "removed", "kept") == removals_by_brute_force(
        texts, width
    )


@pytest.mark.parametrize(("width", "fan_out"), [(50, 5), (1, 256)])
def test_splitting_texts_into_sections_preserves_results(
    spark, monkeypatch, width, fan_out
):
    monkeypatch.setattr(census, "FAN_OUT", fan_out)
    monkeypatch.setattr(substring_dedup, "SECTIONS_PER_BLOCK", census.BLOCK_BYTES // 36)
    rng = random.Random(1)
    passage = generate_prose(0, 200)
    texts = [
        f"{generate_prose(n, 9)}{passage[rng.randrange(900) :][:120]}é" * 2
        for n in range(1, 40)
    ]
    texts += [
        "ab" * 3000,
        passage * 3,
        "ba" * 2000,
        *[passage[:size] for size in (36, 37, 38, 74)],
    ]
    texts += EDGE_CASE_TEXTS
    rows = [*enumerate(texts), *enumerate(texts)]
    actual = collect_by_doc_id(
        remove_repeated_substrings(build_documents_df(spark, rows), width),
        "removed",
        "kept",
    )
    assert actual[::2] == actual[1::2] == removals_by_brute_force(texts, width)


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    text = generate_prose(1, 30)
    rows = [(-7, text), (-7, text), (-7, text + text), (2**40, text + "!")]
    actual = collect_by_doc_id(
        remove_repeated_substrings(build_documents_df(spark, rows)), "kept"
    )
    assert sorted(actual) == [b"!", text.encode(), text.encode(), 2 * text.encode()]


def test_empty_table(spark):
    assert remove_repeated_substrings(build_corpus(spark, [])).isEmpty()


def test_texts_are_scanned_and_shuffled_once_for_all_passes(spark, sample_dir):
    # The low limit forces hot keys; without them, Spark would optimize away the second pass.
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result_df = remove_repeated_substrings(docs_df, crowd_limit=20)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
    assert "Exchange hashpartitioning(block" not in final_plan
    assert final_plan.count("FlatMapGroupsInArrow [bucket") == 2
