"""NumPy and Arrow helpers for the ragged data that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take many times the size of their text, so tasks take text in lots of this size.
LOT_BYTES = 2 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Integers scrambled one-to-one into evenly spread 64-bit values (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range `start, ..., start + length - 1`, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive elements that are equal in all `keys`."""
    edges = np.ones(len(keys[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edges)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of `values` between each pair of neighbouring `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true `flags`."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of `data`, and from its end, as zero-padded integers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary `values`, end to end, and the offsets of the values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of `values`, cut at the element `offsets`."""
    cuts = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, cuts, data])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """`values` cut into lists at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The number of elements of each list, or of bytes of each string."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = LOT_BYTES
) -> Iterator[pa.RecordBatch]:
    """`batches` cut so that the lengths in `column` add up to `size` plus one row at most."""
    for batch in batches:
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(get_lengths(batch[column]))[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    size: int = LOT_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like `in_lots`, for rows sorted by integer `keys`, but never cutting between equal keys."""
    held = []
    for lot in split_batches(batches, column, size):
        rows = pa.concat_batches([*held, lot])
        last_group = run_offsets(*[rows[key].to_numpy() for key in keys])[-2]
        if last_group:
            yield rows.slice(0, last_group)
        held = [rows.slice(last_group)]
    yield from held
