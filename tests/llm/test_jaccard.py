"""Tests for PartEnum signatures and the Jaccard similarity join against all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laneledger.llm import jaccard
from laneledger.llm.arrays import lengths_to_offsets
from laneledger.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from laneledger.llm.partenum import PARTS, select_probe_signatures, compute_signatures
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    generate_prose,
    build_documents_df,
    read_sample_texts,
)


def groups_by_brute_force(
    texts: list[str | None], threshold_percent: int = 80
) -> list[tuple[int, int]]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - 4, bool(words)))
        shingle_sets.append({b" ".join(words[start : start + 5]) for start in starts})
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(map(len, shingle_sets), roots))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["x", "y"])
    return " ".join(words)


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 400), st.integers(0, 2**32), st.sampled_from([50, 80, 90, 100]))
def test_sets_at_similarity_threshold_share_a_probe_signature(overlap, seed, percent):
    rng = np.random.default_rng(seed)
    num_differences = overlap * (100 - percent) // percent
    features = rng.integers(0, 2**64, overlap + num_differences, np.uint64)
    num_left_only = rng.integers(num_differences + 1)
    sets = [features[: num_left_only + overlap], features[num_left_only:]]
    sets += [
        rng.choice(features, len(sets[0]), replace=False)
        for _ in range(rng.integers(3))
    ]
    signature_batch = compute_signatures(
        np.concatenate(sets),
        lengths_to_offsets([*map(len, sets)]),
        Fraction(percent, 100),
    )
    _, inverse, counts = np.unique(
        signature_batch.signatures, return_inverse=True, return_counts=True
    )
    probes = select_probe_signatures(signature_batch, counts[inverse])
    set_ids = np.repeat(signature_batch.sets, PARTS * signature_batch.n_groups)[probes]
    probe_signatures = signature_batch.signatures.ravel()[probes]
    assert set(probe_signatures[set_ids == 0]) & set(probe_signatures[set_ids == 1])


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    actual = collect_by_doc_id(
        near_duplicate_groups(build_corpus(spark, texts)), "n_shingles", "component_id"
    )
    assert actual == groups_by_brute_force(texts)


@pytest.mark.parametrize(("percent", "lot_documents"), [(80, 3), (60, 200)])
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, percent, lot_documents
):
    monkeypatch.setattr(jaccard, "MAX_CHOICES", 3)
    rng = random.Random(percent)
    cluster = [
        apply_random_edits(generate_prose(1, 70), rng.randint(2, 3), rng)
        for _ in range(250)
    ]
    chain = [
        " ".join(generate_prose(2, 400).split()[start : start + 49])
        for start in range(0, 350, 5)
    ]
    prefixes = [generate_prose(3, num_words) for num_words in range(1, 14)] + [
        generate_prose(3, 4).upper()
    ]
    long_texts = [
        generate_prose(4, 60_000),
        apply_random_edits(generate_prose(4, 60_000), 900, rng),
    ]
    texts = cluster + chain + prefixes + long_texts + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        build_corpus(spark, texts), percent / 100, lot_documents=lot_documents
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id"
    ) == groups_by_brute_force(texts, percent)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of texts that each join sends for cross-component comparison."""
    counts = []
    build_tiles = jaccard._tiles_between_components

    def build_and_count_tiles(*args):
        counts.append((tiles_df := build_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles_between_components", build_and_count_tiles)
    return counts


@pytest.mark.parametrize("first_rival", [0, 1])
def test_templated_pages_and_similar_clusters_avoid_all_pairs_comparison(
    spark, tile_rows, first_rival
):
    pages = [
        f"{generate_prose(1, 90)} {generate_prose(n, 13)}" for n in range(100, 400)
    ]
    cluster_texts = [
        f"{generate_prose(2, 90)} {generate_prose(3 + n % 2, 13)} {n}"
        for n in range(300)
    ]
    cluster_texts[0] = cluster_texts[2 + first_rival] + "th"
    groups_df = near_duplicate_groups(
        build_corpus(spark, pages + cluster_texts), lot_documents=10
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id"
    ) == groups_by_brute_force(pages + cluster_texts)
    assert tile_rows[0] < len(pages + cluster_texts)


def test_boilerplate_page_replication_stays_bounded_as_corpus_grows(spark, tile_rows):
    rng = random.Random(1)
    boilerplate = [generate_prose(n, 40) for n in range(40)]
    pages = ["\n".join(rng.sample(boilerplate, 4)) for _ in range(1600)]
    for texts in (pages[:400], pages):
        groups_df = near_duplicate_groups(build_corpus(spark, texts), lot_documents=20)
        assert collect_by_doc_id(
            groups_df, "n_shingles", "component_id"
        ) == groups_by_brute_force(texts)
        assert tile_rows[-1] < 3 * len(texts)


def test_duplicate_doc_ids_merge_connected_components(spark):
    rows = [
        (-3, generate_prose(1, 30)),
        (5, generate_prose(1, 30)),
        (5, generate_prose(2, 30)),
        (9, generate_prose(2, 31)),
    ]
    docs_df = build_documents_df(spark, [*rows, (10, None), (10, None)])
    assert collect_by_doc_id(near_duplicate_groups(docs_df), "component_id") == [
        -3,
        -3,
        -3,
        -3,
        10,
        10,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "text") == [
        generate_prose(1, 30),
        None,
        None,
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(build_corpus(spark, [])).isEmpty()
