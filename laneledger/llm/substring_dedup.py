"""Remove substrings that occur in an earlier document, using sharded suffix arrays.

A *window* is a substring of the minimum length that counts as a duplicate. A suffix array only
finds duplicates within its shard, so shards are partitioned by content to co-locate equal windows:

1. A window's *anchor* (minimizer) is the smallest hash among its substrings of two thirds its
   length. About ten adjacent windows share one. Anchors are counted across the whole corpus.
2. Windows with a hot anchor are recounted by their own hash, which spreads out the skewed key.
3. A window whose anchor or hash occurs only once can't be a duplicate. The rest are shuffled by
   their *owner*, the partition key returned with the count. Consecutive windows are merged into
   one *passage*, and identical passages are sent once.
4. Each shard of passages builds a suffix array and uses its longest common prefixes (LCP) to find
   each window's occurrences in the earliest document. All other candidate windows are removed.

Hashes are only used for routing. Removal is based on exact byte comparison.

Long texts are split into *sections* of bounded size that overlap by the window length minus one.
Each section therefore has every window touching its own bytes. Results are merged at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    get_bytes_and_offsets,
    sliding_uint64_words,
    split_batches_by_group,
    get_lengths,
    list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    lengths_to_run_ids,
    run_offsets,
    find_true_runs,
)
from laneledger.llm.census import (
    BLOCK_BYTES,
    QUESTIONS,
    DocumentBlocks,
    BucketRouting,
    build_count_requests,
    read_count_responses,
)
from laneledger.llm.corpus import let, select_texts
from laneledger.llm.suffix_array import permuted_lcp_array, suffix_array
from laneledger.runtime import checkpoint

# Bytes of text per owner. Together with the hot-anchor threshold, this bounds each owner's input.
OWNED_BYTES = 1024
CROWD_LIMIT = 256
# Text with hot anchors produces many overlapping passages, so each owner covers a smaller range.
OWNED_CROWDED_BYTES = 96
# Windows are hashed in chunks that fit in the CPU cache.
STRETCH_BYTES = 1 << 14
SHARD_BYTES = 1 << 20
SECTIONS_PER_BLOCK = 16
# Every window of a long text may have a hot anchor, and such windows use several times more memory.
SECTION_WEIGHT = 4
# Splitting a long repetitive passage at this many windows yields only a few distinct passages.
PASSAGE_WINDOWS = 2048

# Each `places` entry packs a block id in the upper 32 bits and an in-block offset in the lower 32.
PASSAGES = "owner long, passage binary, doc_id long, places array<long>"
ORIGINALS = "block int, start long, end long"
RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
SECTION_RESULT = f"{RESULT}, text_key long, offset long"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    crowd_limit: int = CROWD_LIMIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove each byte covered by a `min_bytes` substring that also occurs in a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, the maximal `removed` byte spans (end exclusive) and the `kept`
    bytes, which may end mid-character. `crowd_limit` (the hot-anchor threshold) and `block_bytes`
    only affect how work is distributed. Duplicates within a document are kept. Rows sharing an id
    each get a result and are not deduplicated against each other. Nothing is removed from null,
    empty or short texts, and long texts are searched in full across multiple tasks. Rows with a
    null id and all other columns are dropped.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    section_bytes = block_bytes // SECTIONS_PER_BLOCK + 1
    texts = _split_into_sections(select_texts(docs), section_bytes, min_bytes - 1)
    weight = F.when(F.isnull("text_key"), 1).otherwise(SECTION_WEIGHT)
    blocks = DocumentBlocks.of(texts, block_bytes, weight)
    search = _SubstringSearch(min_bytes, crowd_limit, section_bytes, blocks.routing)

    anchor_counts = blocks.answer(blocks.map(search.ask_anchors, QUESTIONS))
    window_counts = blocks.answer(
        blocks.map_with(anchor_counts, search.ask_crowds, QUESTIONS)
    )
    responses = anchor_counts.withColumn("on", F.lit("anchors")).unionByName(
        window_counts.withColumn("on", F.lit("crowds"))
    )
    doc_rank = F.rank().over(Window.partitionBy("owner", "passage").orderBy("doc_id"))
    originals = (
        blocks.map_with(responses, search.cut_passages, PASSAGES)
        .repartition("owner")
        .withColumn("seniority", doc_rank)
        .filter("seniority = 1")
        .sortWithinPartitions("owner", "passage")
        .mapInArrow(search.find_originals, ORIGINALS)
        .withColumn("on", F.lit("originals"))
    )
    # Empty `owners` instead of dropping it: column pruning would force recomputing the responses.
    without_owners = responses.withColumn("owners", F.substring("owners", 1, 0))
    removal_inputs = without_owners.unionByName(originals, allowMissingColumns=True)
    sections = blocks.map_with(removal_inputs, search.remove_repeats, SECTION_RESULT)
    if blocks.longest_text < section_bytes:
        return sections.drop("text_key", "offset")
    sections = checkpoint(sections)
    unsplit = sections.filter(F.isnull("text_key")).drop("text_key", "offset")
    return unsplit.unionByName(
        _merge_sections(sections.filter(F.isnotnull("text_key")))
    )


def _split_into_sections(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into `size`-byte sections plus `overlap`. Only split texts get a `text_key`."""
    n_bytes = F.octet_length("text")
    offset = F.col("offset")
    with_sizes = texts.select(
        "doc_id",
        F.col("text").cast("binary"),
        n_bytes.cast("long").alias("n_bytes"),
        F.when(n_bytes > size, F.xxhash64("text")).alias("text_key"),
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(size)
    )
    start = F.greatest(offset - overlap, F.lit(0))
    return with_sizes.withColumn("offset", F.explode(offsets)).withColumn(
        "text", F.substring("text", start + 1, offset - start + size + overlap)
    )


def _merge_sections(sections: DataFrame) -> DataFrame:
    """Merge section results into a result for each split text, preserving duplicate input rows."""
    key_cols = ["doc_id", "n_bytes", "text_key"]
    section = F.first(F.struct("offset", "removed", "kept")).alias("section")
    deduplicated = sections.groupBy(*key_cols, "offset").agg(
        section, F.count("*").alias("copies")
    )
    sorted_sections = F.sort_array(F.collect_list("section")).alias("all")
    grouped = deduplicated.groupBy(*key_cols, "copies").agg(sorted_sections)

    def merge_adjacent_spans(spans: Column) -> Column:
        firsts = F.filter(
            spans, lambda s, i: ~s["start"].eqNullSafe(F.get(spans, i - 1)["end"])
        )
        lasts = F.filter(
            spans, lambda s, i: ~s["end"].eqNullSafe(F.get(spans, i + 1)["start"])
        )
        return F.zip_with(
            firsts, lasts, lambda first, last: first.withField("end", last["end"])
        )

    return grouped.select(
        "doc_id",
        "n_bytes",
        let(F.flatten("all.removed"), merge_adjacent_spans).alias("removed"),
        F.array_join(F.col("all.kept").cast("array<string>"), "")
        .cast("binary")
        .alias("kept"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    ).drop("copy")


@dataclass(frozen=True)
class _SubstringSearch:
    """Per-block and per-shard logic for each pass. Positions are byte offsets within a block."""

    width: int
    crowd_limit: int
    section_bytes: int
    routing: BucketRouting

    def ask_anchors(self, block: int, documents: pa.Table) -> pa.Table:
        starts, lengths, anchors = self._anchor_runs(
            *get_bytes_and_offsets(documents["text"])
        )
        return build_count_requests(
            block,
            self.routing,
            anchors,
            starts // OWNED_BYTES,
            1 + lengths // self.width,
        )

    def ask_crowds(
        self, block: int, documents: pa.Table, responses: pa.Table
    ) -> pa.Table:
        data, offsets = get_bytes_and_offsets(documents["text"])
        starts, lengths, anchors = self._anchor_runs(data, offsets)
        is_hot = read_count_responses(responses, anchors).totals > self.crowd_limit
        window_starts = ranges(starts[is_hot], lengths[is_hot])
        hashes = self._window_hashes(data, window_starts)
        range_ids = window_starts // OWNED_CROWDED_BYTES
        return build_count_requests(
            block, self.routing, hashes, range_ids, np.ones(len(window_starts), bool)
        )

    def cut_passages(
        self, block: int, documents: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Return each distinct passage with its locations in the first document containing it."""
        data, offsets = get_bytes_and_offsets(documents["text"])
        starts, lengths, owners = self._suspect_runs(data, offsets, responses)
        window_offsets = lengths_to_offsets(lengths)
        run_bounds = run_offsets(
            owners,
            starts - window_offsets[:-1],
            _positions_to_text_indices(offsets, starts),
        )
        n_windows = np.diff(window_offsets[run_bounds])
        n_passages = -(-n_windows // PASSAGE_WINDOWS)
        run_ids = lengths_to_run_ids(n_passages)
        n_skipped = ranges(0, n_passages) * PASSAGE_WINDOWS
        starts = starts[run_bounds[run_ids]] + n_skipped
        lengths = (
            np.minimum(n_windows[run_ids] - n_skipped, PASSAGE_WINDOWS) + self.width - 1
        )
        texts = binary_array(data[ranges(starts, lengths)], lengths_to_offsets(lengths))
        doc_ids = documents["doc_id"].to_numpy()[
            _positions_to_text_indices(offsets, starts)
        ]
        owners = owners[run_bounds[run_ids]].astype(np.int64)
        key_cols = {"owner": owners, "passage": texts, "doc_id": doc_ids}
        passage_ids = texts.dictionary_encode().indices.to_numpy()
        first_doc_ids = doc_ids[np.unique(passage_ids, return_index=True)[1]]
        passages = pa.table({**key_cols, "at": block << 32 | starts})
        earliest = passages.filter(doc_ids == first_doc_ids[passage_ids])
        locations = earliest.group_by([*key_cols], use_threads=False).aggregate(
            [("at", "list")]
        )
        return locations.rename_columns({"at_list": "places"})

    def find_originals(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield runs of windows absent from earlier documents, using one suffix array per shard."""
        for batch in split_batches_by_group(batches, ["owner"], "passage", SHARD_BYTES):
            shard = _deduplicate_passages(batch)
            data, offsets = get_bytes_and_offsets(shard["passage"])
            is_original = _build_coverage_mask(
                offsets[:-1], offsets[1:] - self.width + 1, len(data)
            )
            is_multi_doc = _has_multiple_documents(
                shard["owner"].to_numpy(), shard["doc_id"].to_numpy()
            )
            is_original[is_multi_doc.repeat(np.diff(offsets))] = self._originals(
                shard.filter(is_multi_doc)
            )

            starts, ends = _find_runs_within_texts(is_original, offsets)
            passage_indices = _positions_to_text_indices(offsets, starts)
            locations = shard["places"].take(passage_indices)
            n_copies = get_lengths(locations)
            blocks, positions = np.divmod(locations.flatten().to_numpy(), 1 << 32)
            shifts = positions - np.repeat(offsets[passage_indices], n_copies)
            yield pa.record_batch(
                {
                    "block": blocks.astype(np.int32),
                    "start": np.repeat(starts, n_copies) + shifts,
                    "end": np.repeat(ends, n_copies) + shifts,
                }
            )

    def remove_repeats(
        self, block: int, documents: pa.Table, responses: pa.Table
    ) -> pa.Table:
        data, offsets = get_bytes_and_offsets(documents["text"])
        starts, lengths, _ = self._suspect_runs(data, offsets, responses)
        originals = responses.filter(pc.field("on") == "originals").sort_by("start")
        removed = _build_coverage_mask(starts, starts + lengths, len(data))
        removed &= ~_build_coverage_mask(
            originals["start"].to_numpy(), originals["end"].to_numpy(), len(data)
        )
        for step in _doubling_steps(self.width):
            removed[step:] |= removed[:-step].copy()

        section_offsets = documents["offset"].to_numpy()
        core_starts = offsets[:-1] + np.minimum(section_offsets, self.width - 1)
        core_ends = np.minimum(core_starts + self.section_bytes, offsets[1:])
        in_core = _build_coverage_mask(core_starts, core_ends, len(data))
        starts, ends = _find_runs_within_texts(removed & in_core, offsets)
        origins = (core_starts - section_offsets)[
            _positions_to_text_indices(offsets, starts)
        ]
        spans = pa.StructArray.from_arrays(
            [starts - origins, ends - origins], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, offsets)
        kept_offsets = (
            lengths_to_offsets(core_ends - core_starts)
            - lengths_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_bytes": documents["n_bytes"],
                "removed": list_array(spans, span_offsets),
                "kept": binary_array(data[in_core & ~removed], kept_offsets),
                "text_key": documents["text_key"],
                "offset": documents["offset"],
            }
        )

    def _originals(self, shard: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the passage bytes that start a window absent from earlier documents."""
        data, offsets = get_bytes_and_offsets(shard["passage"])
        is_window_start = _build_coverage_mask(
            offsets[:-1], offsets[1:] - self.width + 1, len(data)
        )
        _, doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
        doc_ranks = np.where(
            is_window_start,
            doc_ranks.astype(np.int32).repeat(np.diff(offsets)),
            len(shard),
        )

        order = suffix_array(data).astype(np.intp)
        group_starts = np.flatnonzero(
            (permuted_lcp_array(data, order) < self.width)[order]
        )
        doc_ranks = doc_ranks[order]
        min_ranks = np.minimum.reduceat(doc_ranks, group_starts)
        is_original = np.empty(len(data), bool)
        is_original[order] = doc_ranks == min_ranks.repeat(
            np.diff(group_starts, append=len(data))
        )
        return is_original & is_window_start

    def _anchor_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and anchor of each run of same-anchor windows in a document."""
        anchor_width = max(1, 2 * self.width // 3 - 1)
        start_limits = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        is_window_start = _build_coverage_mask(offsets[:-1], start_limits, len(data))
        is_doc_start = np.zeros(len(data) + 1, bool)
        is_doc_start[offsets] = True

        words = sliding_uint64_words(data)
        runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for pos in range(0, len(data) - self.width + 1, STRETCH_BYTES):
            chunk = words[
                pos : min(pos + STRETCH_BYTES + self.width - 1, len(data))
            ].copy()
            n_hashes = len(chunk) - anchor_width + 1
            min_hashes = _hash_strings(
                lambda offset: chunk[offset : offset + n_hashes], anchor_width
            )
            for step in _doubling_steps(self.width - anchor_width + 1):
                min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            valid = is_window_start[pos : pos + len(min_hashes)]
            is_boundary = np.append(is_doc_start[pos : pos + len(min_hashes)], True)
            is_boundary[0] = True
            is_boundary[1:-1] |= (min_hashes[1:] != min_hashes[:-1]) | (
                valid[1:] != valid[:-1]
            )
            boundaries = np.flatnonzero(is_boundary)
            is_valid_run = valid[boundaries[:-1]]
            starts = boundaries[:-1][is_valid_run]
            runs.append(
                (
                    pos + starts,
                    np.diff(boundaries)[is_valid_run],
                    mix64(min_hashes[starts]),
                )
            )
        return tuple(map(np.concatenate, zip(*runs, strict=True)))

    def _window_hashes(self, data: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        words = sliding_uint64_words(data)
        return mix64(
            _hash_strings(lambda offset: words[window_starts + offset], self.width)
        )

    def _suspect_runs(
        self, data: np.ndarray, offsets: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and owner of each candidate duplicate run, sorted by start."""
        starts, lengths, anchors = self._anchor_runs(data, offsets)
        anchor_counts = read_count_responses(
            responses.filter(pc.field("on") == "anchors"), anchors
        )
        is_hot = anchor_counts.totals > self.crowd_limit
        window_starts = ranges(starts[is_hot], lengths[is_hot])
        hashes = self._window_hashes(data, window_starts)
        window_counts = read_count_responses(
            responses.filter(pc.field("on") == "crowds"), hashes
        )

        run_mask = (anchor_counts.totals > 1) & ~is_hot
        window_mask = window_counts.totals > 1
        starts = np.concatenate([starts[run_mask], window_starts[window_mask]])
        lengths = np.concatenate(
            [lengths[run_mask], np.ones(window_mask.sum(), np.int64)]
        )
        owners = np.concatenate(
            [anchor_counts.owners[run_mask], window_counts.owners[window_mask]]
        )
        order = np.argsort(starts, kind="stable")
        return starts[order], lengths[order], owners[order]


def _deduplicate_passages(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate sorted `rows` by owner and passage, merging `places` from different blocks."""
    passage_ids = rows["passage"].dictionary_encode().indices.to_numpy()
    group_offsets = run_offsets(rows["owner"].to_numpy(), passage_ids)
    locations = list_array(
        rows["places"].flatten(),
        lengths_to_offsets(get_lengths(rows["places"]))[group_offsets],
    )
    return (
        rows.drop_columns("places")
        .take(group_offsets[:-1])
        .append_column("places", locations)
    )


def _has_multiple_documents(owners: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag passages whose owner spans multiple documents, as only those need comparing."""
    bounds = run_offsets(owners)
    is_multi_doc = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    return is_multi_doc.repeat(np.diff(bounds))


def _hash_strings(read_words: Callable[[int], np.ndarray], length: int) -> np.ndarray:
    """Hash strings of equal `length`. `read_words` returns eight bytes of each at an offset."""
    hashes = np.zeros_like(read_words(0))
    for offset in range(0, length, 8):
        excess_bits = 8 * (offset + 8 - length)
        hashes += (
            read_words(offset) << excess_bits if excess_bits > 0 else read_words(offset)
        )
        hashes *= ODD_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for a sliding-window reduction over `width` positions by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _positions_to_text_indices(
    offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of the text containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the given sorted, non-overlapping ranges."""
    boundaries = np.concatenate([[0], np.c_[starts, ends].ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _find_runs_within_texts(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal runs of true `flags`, split at text boundaries."""
    starts, ends = find_true_runs(flags)
    boundaries = np.unique(offsets[(offsets > 0) & (offsets < len(flags))])
    split_points = boundaries[flags[boundaries] & flags[boundaries - 1]]
    return np.sort(np.append(starts, split_points)), np.sort(
        np.append(ends, split_points)
    )
