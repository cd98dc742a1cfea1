"""Convert conversations into token ids and loss masks for supervised fine-tuning.

Each role and text is escaped and encoded separately, so no token spans two of them, and the markers
are inserted as reserved ids that no text can produce. The loss mask is the prefix sum of +1/-1
deltas at the boundaries of the texts to train on. A decoded conversation looks like this:

    <|turn|>user<|text|>Hi</s><|turn|>assistant<|text|>Hello</s>
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    LOT_BYTES,
    split_batches,
    split_batches_by_group,
    get_lengths,
    list_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
    find_true_runs,
)
from laneledger.llm.vocabulary import BYTE_LEVEL_FILE, Vocabulary, broadcast_vocabulary

TURNS_PER_PART = 128
PART_KEYS = ("conv_id", "part", "overflow")

_PART_KEY_SCHEMA = "conv_id long, part long, overflow long"
FORMATTED_SCHEMA = f"{_PART_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
DECODED_SCHEMA = f"{_PART_KEY_SCHEMA}, turns array<struct<role: string, text: string>>, learnt string, text string"
AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat markers and loss mask settings. Marker ids follow the vocabulary's, in field order.

    Content is escaped by doubling backslashes and inserting one after the first character of each
    marker, tokenizer special token, and `foreign` marker from other templates.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "</s>"
    foreign: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
    )
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    @property
    def markers(self) -> tuple[str, str, str]:
        """The markers placed before a role, before a text and after a text."""
        return self.turn, self.text, self.end


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build `input_ids` and `loss_mask` from rows of `conv_id, turn, role, text`.

    A conversation of up to `turns_per_part` turns, numbered from 0, produces one row. A longer one
    is split across tasks into rows that concatenate in order of `part` (a range of turn numbers)
    and `overflow` (which subdivides a part that duplicate turn numbers have made too large).

    A null role or text is treated as empty, and texts are never split or truncated. Null turn
    numbers sort last. Tied rows are all kept, ordered by role and text. Rows with a null `conv_id`
    and all other columns are dropped.
    """
    vocabulary = broadcast_vocabulary(
        turns.sparkSession, tokenizer_path, BYTE_LEVEL_FILE
    )
    control_strings = [*template.markers, *template.foreign, *vocabulary().added_tokens]

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_group(batches, PART_KEYS, "text"):
            yield _format_batch(batch, vocabulary(), template)

    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.nvl(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)).alias("part"),
        "turn",
        *[
            F.nvl(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    sort_cols = [F.col(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "part").orderBy(*sort_cols)
    )
    return (
        rows.withColumn("overflow", F.floor((row_number - 1) / turns_per_part))
        .sortWithinPartitions("conv_id", "part", *sort_cols)
        .select(
            *PART_KEYS,
            *[escape(F.col(c), control_strings).alias(c) for c in ("role", "text")],
        )
        .mapInArrow(format_partition, FORMATTED_SCHEMA)
    )


def decode_conversations(
    formatted: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode the token ids and loss mask of each formatted row, for inspection and audits.

    Returns the `turns` and the text selected by the loss mask (`learnt`), both unescaped, and the
    full `text` with markers. The results are exact for a lossless (e.g. byte-level) tokenizer.
    """
    vocabulary = broadcast_vocabulary(
        formatted.sparkSession, tokenizer_path, BYTE_LEVEL_FILE
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "input_ids", LOT_BYTES // 8):
            yield _decode_batch(batch, vocabulary(), template)

    return formatted.select(*PART_KEYS, "input_ids", "loss_mask").mapInArrow(
        decode_partition, DECODED_SCHEMA
    )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from `decode_conversations` output.

    Digests must be computed sequentially, so parts are streamed in order rather than buffered.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "transcript")
            for row in batch.to_pylist()
        )
        audits = (
            _audit_conversation(conv_id, conv_parts)
            for conv_id, conv_parts in groupby(rows, itemgetter("conv_id"))
        )
        return (pa.RecordBatch.from_pylist(chunk) for chunk in batched(audits, 4096))

    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    summaries = parts.select(
        *PART_KEYS,
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        "learnt",
        F.length("text").alias("formatted_chars"),
    )
    sorted_summaries = summaries.repartition("conv_id").sortWithinPartitions(*PART_KEYS)
    return sorted_summaries.mapInArrow(audit_partition, AUDIT_SCHEMA)


def escape(text: Column, control_strings: Sequence[str]) -> Column:
    """Escape backslashes and all `control_strings` in `text`. Reversible with `unescape`."""
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise ValueError(
            "A control string needs two characters or more, and no backslash"
        )
    first_char_patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    ]
    return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")


def unescape(texts: pa.Array) -> pa.Array:
    """Restore escaped `texts` to their original values."""
    return pc.replace_substring_regex(texts, r"(?s)\\(.)", r"\1")


def _format_batch(
    turns: pa.RecordBatch, vocabulary: Vocabulary, template: ChatTemplate
) -> pa.RecordBatch:
    role_ids = vocabulary.encode(turns["role"])
    text_ids = vocabulary.encode(turns["text"])
    offsets = lengths_to_offsets(
        get_lengths(role_ids) + get_lengths(text_ids) + len(template.markers)
    )
    role_starts = offsets[:-1] + 1
    text_ends = offsets[1:] - 1
    text_starts = text_ends - get_lengths(text_ids)

    ids = np.empty(offsets[-1], np.int32)
    ids[ranges(role_starts, get_lengths(role_ids))] = role_ids.values
    ids[ranges(text_starts, get_lengths(text_ids))] = text_ids.values
    for marker, positions in enumerate([role_starts - 1, text_starts - 1, text_ends]):
        ids[positions] = vocabulary.size + marker

    is_target = np.array(
        pc.is_in(turns["role"], pa.array(template.learnt_roles, pa.string()))
    )
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_starts[is_target]] += 1
    mask_deltas[text_ends[is_target] + template.learn_end] -= 1
    mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    part_offsets = run_offsets(*[turns[key].to_numpy() for key in PART_KEYS])
    keys = {key: turns[key].take(part_offsets[:-1]) for key in PART_KEYS}
    token_offsets = offsets[part_offsets]
    return pa.record_batch(
        keys
        | {
            "input_ids": list_array(ids, token_offsets),
            "loss_mask": list_array(mask, token_offsets),
        }
    )


def _decode_batch(
    parts: pa.RecordBatch, vocabulary: Vocabulary, template: ChatTemplate
) -> pa.RecordBatch:
    ids = parts["input_ids"].flatten().to_numpy()
    offsets = lengths_to_offsets(get_lengths(parts["input_ids"]))
    is_marker = ids >= vocabulary.size

    def decode_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        lengths = ends - starts
        return vocabulary.decode(
            list_array(ids[ranges(starts, lengths)], lengths_to_offsets(lengths))
        )

    def group_by_part(values: pa.Array, starts: np.ndarray) -> pa.ListArray:
        return list_array(values, np.searchsorted(starts, offsets))

    marker_positions = np.flatnonzero(is_marker)
    markers = ids[marker_positions] - vocabulary.size
    segments = decode_spans(
        marker_positions + 1, np.append(marker_positions[1:], len(ids))
    )
    prefixed_segments = pc.binary_join_element_wise(
        pa.array(template.markers).take(markers), segments, ""
    )
    roles, texts = (unescape(segments.filter(markers == marker)) for marker in (0, 1))
    turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])
    starts, ends = find_true_runs(np.array(parts["loss_mask"].flatten()) & ~is_marker)
    return pa.record_batch(
        {key: parts[key] for key in PART_KEYS}
        | {
            "turns": group_by_part(turns, marker_positions[markers == 0]),
            "learnt": pc.binary_join(
                group_by_part(unescape(decode_spans(starts, ends)), starts), ""
            ),
            "text": pc.binary_join(
                group_by_part(prefixed_segments, marker_positions), ""
            ),
        }
    )


def _audit_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["learnt"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["learnt"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
