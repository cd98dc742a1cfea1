"""Test every corpus query column against plain Python on sample, edge-case and empty tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from laneledger.llm import queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    generate_prose,
    read_sample_texts,
)
from tests.llm.test_jaccard import groups_by_brute_force
from tests.llm.test_substring_dedup import removals_by_brute_force

WORD = r"[^\x20\x09-\x0D]+"
SPACE = " \t\n\x0b\x0c\r"
PHRASES = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}
# The addresses and numbers below are synthetic test data.
EDGE_CASE_CORPUS = [
    *EDGE_CASE_TEXTS * 10,
    *[
        f"{generate_prose(n, 30)}\n{' ' * n}MIT_License 10.0.0.{30 * n}\n\tFooter É\r"
        for n in range(11)
    ],
    "general public general public license apache\nlicense # a@b.org " * 400,
    f"{generate_prose(1, 30)} 4111 1111 1111 1111, +1 (555) 555-0100",
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def texts(request, data_root) -> list[str | None]:
    sample = read_sample_texts(data_root / "sf0.001")
    return {"sample": sample, "odd": EDGE_CASE_CORPUS, "empty": []}[request.param]


@pytest.fixture
def ask(spark, texts, tmp_path):
    """Return a function that queries the texts and collects the given columns in doc_id order."""
    table = pa.table([range(len(texts)), texts], schema=SCHEMA)
    pq.write_table(table, tmp_path / "documents.parquet")
    return lambda query, columns: collect_by_doc_id(
        query(spark, str(tmp_path)), *columns.split()
    )


def sha256_hex(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def load_tokenizer(filename: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{filename}")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_license_scan(ask, texts):
    def compute_expected(text: str) -> tuple:
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        matches = {
            pos: label
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        return (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )

    base_columns = "n_words n_base first_word last_word base_labels"
    actual = ask(queries.license_scan, f"{base_columns} labels score")
    assert [row[:5] for row in actual] == [
        compute_expected(text or "") for text in texts
    ]
    for *_, base_labels, labels, score in actual:
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def test_line_dedup(ask, texts):
    def normalize(line: str) -> bytes:
        return line.strip(SPACE).encode().lower()

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_frequency = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    deduped_docs = [
        [line for line in lines if doc_frequency[normalize(line)] < 10]
        for lines in doc_lines
    ]
    assert ask(queries.line_dedup, "n_lines n_dropped kept_sha256") == [
        (
            len(lines),
            len(lines) - len(retained_lines),
            sha256_hex("\n".join(retained_lines)),
        )
        for lines, retained_lines in zip(doc_lines, deduped_docs)
    ]


def test_near_duplicates(ask, texts):
    assert ask(
        queries.near_duplicates, "n_shingles component_id"
    ) == groups_by_brute_force(texts)


def test_quality_verdicts(ask, texts):
    def compute_expected(text: str) -> tuple:
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        sizes = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
        return *sizes, len(lines) - len(set(lines)), len(repeated), failed

    count_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words"
    actual = ask(queries.quality_verdicts, f"{count_columns} base_failed kept")
    assert [row[:-1] for row in actual] == [
        compute_expected(text or "") for text in texts
    ]
    assert not any(failed and kept for *_, failed, kept in actual)


def test_packed_pieces(ask, texts):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    sequences = defaultdict(list)
    columns = "start length ids_crc32 doc_tokens sequence_id offset"
    chunks = iter(ask(queries.packed_pieces, columns))
    for text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        coverage = np.zeros(len(ids), int)
        while not coverage.all():
            start, length, checksum, doc_tokens, sequence_id, offset = next(chunks)
            assert (checksum, doc_tokens) == (
                zlib.crc32(ids[start : start + length]),
                len(ids),
            )
            coverage[start : start + length] += 1
            sequences[sequence_id] += range(offset, offset + length)
        assert coverage.max() == 1
    assert next(chunks, None) is None
    assert all(
        sorted(offsets) == [*range(len(offsets))][:2048]
        for offsets in sequences.values()
    )


def test_substring_dedup(ask, texts):
    sizes = [len((text or "").encode()) for text in texts]
    assert ask(queries.substring_dedup, "n_bytes n_removed n_spans kept_sha256") == [
        (size, size - len(retained_bytes), len(spans), sha256_hex(retained_bytes))
        for size, (spans, retained_bytes) in zip(
            sizes, removals_by_brute_force(texts, 50)
        )
    ]


def test_bpe_round_trip(ask, texts):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert ask(queries.bpe_round_trip, "n_tokens ids_sha256 decoded_sha256") == [
        (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids, False)),
        )
        for ids in encoded
    ]
