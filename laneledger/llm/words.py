"""Word tokenization and shingling for batches of texts, using flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from laneledger.llm.arrays import (
    ODD_MULTIPLIER,
    get_lengths,
    mix64,
    lengths_to_offsets,
    ranges,
)


class TokenizedTexts(NamedTuple):
    """Word `i` is `vocabulary[ids[i]]`; text `t` has words `offsets[t]` up to `offsets[t + 1]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = get_lengths(tokens.flatten()) > 0
    words = tokens.flatten().filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[lengths_to_offsets(get_lengths(tokens))]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values, zero-padded at the end."""
    hashes = values.copy()
    for step in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes[:-step] += values[step:]
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, plus offsets.

    ASCII letters are lowercased. A text with fewer than `width` words forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], word_counts)] = word_hashes[words.ids]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(
        window_hashes(padded, width)[ranges(padded_offsets[:-1], shingle_counts)]
    )

    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]
