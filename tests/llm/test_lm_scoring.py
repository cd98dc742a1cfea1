"""Test language model scores against a sequential context tree and on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laneledger.llm import context_tree
from laneledger.llm.context_tree import BORDER, iter_byte_ngrams, predict_bytes
from laneledger.llm.lm_scoring import score_documents
from laneledger.llm.queries import language_model_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    generate_prose,
    build_documents_df,
    read_sample_texts,
)


class SequentialContextTree:
    """Reference context tree weighting (CTW): each bit updates its context nodes, leaf to root."""

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated, self.children, self.weighted = (
            defaultdict(float) for _ in range(3)
        )

    def log10_probability(self, data: bytes, learn: bool) -> float:
        padded = BORDER * self.depth + data + BORDER
        total = 0.0
        for pos in range(self.depth, len(padded)):
            bits = f"{padded[pos]:08b}"
            for n in range(8):
                total += self._step(
                    padded[pos - self.depth : pos], bits[:n], int(bits[n]), learn
                )
        return total / math.log(10)

    def _step(self, context: bytes, bit_prefix: str, bit: int, learn: bool) -> float:
        log_prob_delta = 0.0
        for offset in range(self.depth + 1):
            node = (context[offset:], bit_prefix)
            counts = self.counts[node]
            children = self.children[node] + log_prob_delta
            estimated = self.estimated[node] + math.log(
                (counts[bit] + 0.5) / (sum(counts) + 1)
            )
            weighted = (
                np.logaddexp(estimated, children) - math.log(2) if offset else estimated
            )
            log_prob_delta = weighted - self.weighted[node]
            if learn:
                counts[bit] += 1
                self.estimated[node], self.children[node] = estimated, children
                self.weighted[node] = weighted
        return log_prob_delta


def to_lowercase_bytes(texts: list[str | None]) -> list[bytes]:
    return [(text or "").encode().lower() for text in texts]


def baseline_by_brute_force(
    texts: list[str | None], held_out: list[bool]
) -> list[tuple]:
    tokenized_docs = [[*data.split(), "end"] for data in to_lowercase_bytes(texts)]
    counts = Counter(
        token
        for doc, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in doc
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            is_held_out,
            len(doc),
            sum(token in counts for token in doc),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total) for token in doc
                ),
                1e-11,
            ),
        )
        for doc, is_held_out in zip(tokenized_docs, held_out)
    ]


BASELINE_COLUMNS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.mark.parametrize(("depth", "broadcast_entries"), [(0, 10**6), (2, 0), (6, 500)])
def test_scores_match_sequential_algorithm(spark, depth, broadcast_entries):
    texts = (
        [generate_prose(n % 9, 25).title() for n in range(14)]
        + EDGE_CASE_TEXTS
        + ["ab" * 90, "end end"]
    )
    held_out = [doc_id % 3 == 0 for doc_id in range(len(texts))]
    tree = SequentialContextTree(depth)
    for data, is_held_out in zip(to_lowercase_bytes(texts), held_out):
        tree.log10_probability(data, learn=not is_held_out)

    docs_df = build_corpus(spark, texts)
    scored_df = score_documents(
        docs_df, F.col("doc_id") % 3 == 0, depth, broadcast_entries
    )
    actual = collect_by_doc_id(scored_df, "score", *BASELINE_COLUMNS)
    expected = [
        tree.log10_probability(data, learn=False) for data in to_lowercase_bytes(texts)
    ]
    np.testing.assert_allclose([row[0] for row in actual], expected, rtol=1e-8)
    assert [row[1:] for row in actual] == baseline_by_brute_force(texts, held_out)


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    ((ngrams, _),) = iter_byte_ngrams(pa.array([generate_prose(1, 2000)]), 3)
    counts = Counter(ngrams.tolist())
    contexts = [*{ngram >> 8 for ngram in ngrams[:20].tolist()}, 0x010203]
    rows = {
        context << 8 | byte: 0 for context in contexts for byte in range(256)
    } | counts
    predictions_df = predict_bytes(
        spark.createDataFrame(rows.items(), "key long, count long"), 3
    )
    totals_df = predictions_df.groupBy(F.shiftright("key", 8)).agg(
        F.sum(F.pow(10.0, "log10_p"))
    )
    totals = dict(totals_df.collect())
    np.testing.assert_allclose([totals[context] for context in contexts], 1)


def test_sample_baseline_matches_brute_force_and_held_out_compression_beats_zlib(
    spark, sample_dir
):
    texts = read_sample_texts(sample_dir)
    held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in range(len(texts))]
    actual = collect_by_doc_id(
        language_model_scores(spark, sample_dir), "score", *BASELINE_COLUMNS
    )
    assert [row[1:] for row in actual] == baseline_by_brute_force(texts, held_out)
    held_out_bytes = b"".join(
        data
        for data, is_held_out in zip(to_lowercase_bytes(texts), held_out)
        if is_held_out
    )
    encoded_size = -sum(
        score for score, is_held_out, *_ in actual if is_held_out
    ) / math.log10(256)
    assert encoded_size < 0.8 * len(zlib.compress(held_out_bytes, 9))


def test_noise_has_higher_cross_entropy_and_long_or_duplicate_rows_are_fully_scored(
    spark,
):
    noise = "".join(random.Random(1).choices("qz#7%1x{", k=500))
    rows = [
        (-2, noise),
        (-1, generate_prose(1, 100)),
        (-1, generate_prose(1, 100)),
        (1, f"{generate_prose(2, 9000)} " * 60),
    ]
    scored_df = score_documents(
        build_documents_df(spark, rows), F.col("doc_id") < 0, depth=2
    )
    (_, noise_bits_per_byte), first, second, (n_bytes, _) = collect_by_doc_id(
        scored_df, "n_bytes", "bits_per_byte"
    )
    assert first == pytest.approx(second) and first[1] < 6 < noise_bits_per_byte
    assert n_bytes == len(rows[-1][1].encode())


def test_batched_ngrams_match_unbatched_ngrams(monkeypatch):
    texts = pa.array(["", "abc", generate_prose(1, 30), "", "é"])
    (unbatched,) = iter_byte_ngrams(texts, 4)
    monkeypatch.setattr(context_tree, "LOT_BYTES", 7)
    np.testing.assert_equal(
        [*map(np.concatenate, zip(*iter_byte_ngrams(texts, 4)))], unbatched
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(
        build_corpus(spark, ["ab c", None]), F.lit(True), depth=1
    )
    actual = collect_by_doc_id(
        scored_df, "bits_per_byte", "train_tokens", "n_known", "base_score"
    )
    assert actual == [pytest.approx((8, 0, 0, 0))] * 2


def test_empty_table(spark):
    assert score_documents(build_corpus(spark, []), depth=1).isEmpty()
