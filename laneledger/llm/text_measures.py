"""Document-level text metrics used by the quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from laneledger.llm.arrays import (
    get_bytes_and_offsets,
    split_batches,
    get_lengths,
    mix64,
    ranges,
    lengths_to_run_ids,
    run_offsets,
    run_sums,
)
from laneledger.llm.corpus import ASCII_SPACE, select_texts
from laneledger.llm.words import TokenizedTexts, split_words, window_hashes

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:?\"'()«»„“”‘’¿"
REPEAT_WINDOW = 8
# The most common stop words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for on with as was be by at this from are have
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un une du que est pour qui dans par pas sur au
    el y los las del se por con no una su para es al lo
""".split()

MEASURES = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in a window of {REPEAT_WINDOW} words that the text holds twice",
    "n_lines": "lines with a word",
    "n_plain_words": "words of letters only, apart from the punctuation around them",
    "n_upper_words": "words of several characters whose letters are all capitals",
    "n_stop_words": "function words",
    "n_top_word": "occurrences of the most frequent word",
    "n_exclamations": "exclamation marks",
    "n_sentence_ends": "words that end in a full stop or question mark",
}


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `MEASURES` for each row with an id, in one pass without a shuffle."""

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = batch["text"]
            words = split_words(texts)
            metrics = (
                _measure_words(words)
                | _measure_repetition(words)
                | _measure_symbols(texts)
                | _measure_lines(texts)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | {name: metrics[name] for name in MEASURES}
            )

    schema = ", ".join(f"{name} long" for name in ["doc_id", *MEASURES])
    return select_texts(docs).mapInArrow(measure_batches, schema)


def _measure_words(words: TokenizedTexts) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary)
    trimmed = pc.utf8_trim(vocabulary, PUNCTUATION)
    word_metrics = {
        "word_chars": lengths,
        "n_plain_words": pc.utf8_is_alpha(trimmed),
        "n_upper_words": pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1)),
        "n_stop_words": pc.is_in(pc.ascii_lower(trimmed), pa.array(STOP_WORDS)),
        "n_sentence_ends": pc.or_(
            pc.ends_with(vocabulary, "."), pc.ends_with(vocabulary, "?")
        ),
    }
    return {"n_words": np.diff(words.offsets)} | {
        name: run_sums(
            values.to_numpy(zero_copy_only=False).take(words.ids), words.offsets
        )
        for name, values in word_metrics.items()
    }


def _measure_repetition(words: TokenizedTexts) -> dict[str, np.ndarray]:
    counts = np.diff(words.offsets)
    doc_word_keys = lengths_to_run_ids(counts) << 32 | words.ids

    starts = ranges(words.offsets[:-1], np.maximum(counts - REPEAT_WINDOW + 1, 0))
    ngram_hashes = window_hashes(mix64(doc_word_keys), REPEAT_WINDOW)[starts]
    order = np.argsort(ngram_hashes)
    matches = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    duplicate_starts = starts[order[np.append(matches, matches + 1)]]
    is_repeated = np.zeros(len(doc_word_keys), bool)
    for step in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + step] = True

    doc_word_keys.sort()
    runs = run_offsets(doc_word_keys)
    top_word_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(top_word_counts, doc_word_keys[runs[:-1]] >> 32, np.diff(runs))
    return {
        "n_repeat_words": run_sums(is_repeated, words.offsets),
        "n_top_word": top_word_counts,
    }


def _measure_symbols(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)

    def count_characters(characters: str) -> np.ndarray:
        is_match = np.logical_or.reduce([data == code for code in characters.encode()])
        return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))

    return {
        "n_symbols": count_characters(SYMBOLS),
        "n_exclamations": count_characters("!"),
    }


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = get_lengths(pc.ascii_ltrim(lines.flatten(), ASCII_SPACE)) > 0
    doc_indices = lengths_to_run_ids(get_lengths(lines))[is_nonblank]
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()[is_nonblank]
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(doc_indices << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
