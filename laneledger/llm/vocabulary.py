"""Batch tokenization with a `tokenizers` vocabulary, encoding each distinct word only once."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from laneledger.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    get_lengths,
    list_array,
    lengths_to_offsets,
)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
WORD_LEVEL_FILE = "word_bpe_49k.json"
MAX_CACHE_BYTES = 120 << 20
CACHE_ENTRY_BYTES = 140
WORDS_PER_CALL = 1024
# If encoding this text whole and word by word gives the same ids, assume that holds for all texts.
PROBE_TEXT = "It's one of the  12345 tests, in a.\nRow: é 'll !? \t x..\n\ny\nz "

# Latin and Cyrillic letters, which a byte-level tokenizer never splits from a leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
# Byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_file: str
) -> Callable[[], Vocabulary]:
    """Broadcast a tokenizer and return a function that tasks call to get its `Vocabulary`.

    The tokenizer is read from `path`, falling back to `default_file` in TOKENIZER_DIR. The file is
    a few megabytes regardless of corpus size, and executors need no local copy. Workers retain
    broadcasts between tasks, so each worker reuses one vocabulary and its cache.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], default_file))
    broadcast = spark.sparkContext.broadcast({"definition": file.read_text("utf-8")})
    return lambda: broadcast.value.setdefault(
        "vocabulary", Vocabulary(broadcast.value["definition"])
    )


class Vocabulary:
    """Tokenizer wrapper that encodes and decodes without special tokens, truncation or padding.

    Token ids are cached per word, up to `MAX_CACHE_BYTES`. If tokens can span word boundaries,
    whole texts are encoded instead.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded because Spark already runs a task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.tokenizer.get_vocab().values()) + 1

    @cached_property
    def added_tokens(self) -> list[str]:
        """The strings that encode to a single token id wherever they appear."""
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def encode_one(self, text: str) -> list[int]:
        """Return the token ids of one text, bypassing the cache."""
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._splits_at_words:
            words, offsets = _pre_tokenize(texts)
        else:
            words, offsets = texts, np.arange(len(texts) + 1)
        dict_encoded = words.dictionary_encode()
        packed, byte_offsets = get_bytes_and_offsets(
            self._packed_ids(dict_encoded.dictionary)
        )
        ids = list_array(packed.view(np.int32), byte_offsets // 4).take(
            dict_encoded.indices
        )
        return list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().view(np.uint32), self.size
        )
        offsets = lengths_to_offsets(get_lengths(ids))
        if self.tokenizer.decoder is not None:
            sequences = [
                text_ids.tolist() for text_ids in np.split(flat_ids, offsets[1:])[:-1]
            ]
            return pa.array(self.tokenizer.decode_batch(sequences, False), pa.string())
        tokens = self._spellings.take(flat_ids)
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(list_array(tokens.drop_null(), offsets), " ")

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.size + 1)), pa.string()
        )

    @cached_property
    def _splits_at_words(self) -> bool:
        probe = " ".join([PROBE_TEXT, *self.added_tokens, PROBE_TEXT])
        words = _pre_tokenize(pa.array([probe]))[0].to_pylist()
        return [n for word in words for n in self.encode_one(word)] == self.encode_one(
            probe
        )

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._memo.get, words))
        for misses in batched(
            [i for i, ids in enumerate(packed) if ids is None], WORDS_PER_CALL
        ):
            uncached = [words[i] for i in misses]
            encoded = [
                array("i", ids).tobytes() for ids in self._encode_words(uncached)
            ]
            for i, ids in zip(misses, encoded, strict=True):
                packed[i] = ids
            if self._memo_bytes < MAX_CACHE_BYTES:
                self._memo.update(zip(uncached, encoded, strict=True))
                self._memo_bytes += CACHE_ENTRY_BYTES * len(misses) + sum(
                    map(len, uncached + encoded)
                )
        return pa.array(packed, pa.binary())

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode each word. As a fast path, alphabetic words go directly to byte-level BPE."""
        plain_mask = [
            self._is_byte_level and _PLAIN_WORD.fullmatch(word) for word in words
        ]
        others = [
            word
            for word, is_plain in zip(words, plain_mask, strict=True)
            if not is_plain
        ]
        encodings = iter(
            self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        )
        tokenize = self.tokenizer.model.tokenize
        return [
            (
                [
                    token.id
                    for token in tokenize(
                        charmap_decode(word.encode(), "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
                if is_plain
                else next(encodings).ids
            )
            for word, is_plain in zip(words, plain_mask, strict=True)
        ]

    @cached_property
    def _is_byte_level(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and not (pre_tokenizer.add_prefix_space or self.tokenizer.normalizer)
            and all(re.search(r"[^\w ]", token) for token in self.added_tokens)
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` at boundaries no token can span. Return the pieces and per-text offsets.

    Splits occur between a visible character and a space or line feed, between a letter and
    punctuation, and after a line feed surrounded by visible characters.
    """
    data, offsets = get_bytes_and_offsets(texts)
    inner = data[3:-1]
    separators = np.flatnonzero((inner == ord(" ")) | (inner == ord("\n"))) + 3
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    maybe_whitespace = (data[separators - 2] == 0xC2) | (
        data[separators - 3] - np.uint8(0xE1) < 3
    )
    separators = separators[(data[separators - 1] > ord(" ")) & ~maybe_whitespace]
    line_starts = separators[data[separators] == ord("\n")] + 1
    punctuation = np.flatnonzero(inner - np.uint8(ord("!")) <= ord("/") - ord("!")) + 3

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[separators] = True
    is_boundary[line_starts[_is_letter(data[line_starts])]] = True
    is_boundary[punctuation[_is_letter(data[punctuation - 1])]] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return (codes | 0x20) - np.uint8(ord("a")) < 26
