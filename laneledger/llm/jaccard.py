"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Compute each document's PartEnum signatures and count their global frequencies. Most documents
   have too many unique signatures to be similar to any other, and are pruned.
2. Route the rest to the *cell* (candidate bucket) for each of their rarest shared signatures, so
   that every similar pair shares a cell. Documents with identical shingle sets are deduplicated.
3. Verify cells exactly, in *tiles* of bounded size. A tile emits a spanning forest instead of all
   matching pairs. An oversized cell is first split into tiles that share one pivot document, which
   connects a group of near duplicates at linear cost. This leaves other groups in the cell
   fragmented, so the remaining members are tiled again around a pivot from the largest fragment.
4. If an oversized cell still spans several components, verify the remaining candidate pairs in
   tiles too, so no edge is missed. If there are many, a second counting pass first measures each
   member's overlap with other components, which prunes pairs such as pages built from one template.
5. That pass also groups co-occurring shingles, such as boilerplate paragraphs, into *classes*. The
   remaining members are repartitioned into cells by the classes that a match would have to share,
   adding one class at a time as in weighted PartEnum. This repeats while it reduces the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    split_batches,
    split_batches_by_group,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_offsets,
    run_sums,
)
from laneledger.llm.census import (
    HOLDER_QUESTIONS,
    QUESTIONS,
    DocumentBlocks,
    BucketRouting,
    build_count_requests,
    build_holder_requests,
    read_count_responses,
)
from laneledger.llm.corpus import let, select_texts, exclude_documents
from laneledger.llm.partenum import (
    PARTS,
    SetSignatures,
    select_probe_signatures,
    compute_signatures,
)
from laneledger.llm.words import shingle_sets
from laneledger.operators.components import (
    connected_components,
    local_connected_components,
)
from laneledger.runtime import broadcast_if_small, checkpoint

# A tile holds one or two batches, each limited to roughly this many documents or shingles.
LOT_DOCUMENTS = 200
LOT_SHINGLES = 500_000
# Comparing a member against up to this many batches is cheaper than a second counting pass.
MAX_LOTS_UNSIFTED = 8
# Maximum groups per cell that get their own pivot pass. The final verification merges any others.
MAX_PIVOTS = 4
# Maximum splits per cell, and the fraction of work a split may add, since the next may save more.
MAX_SPLITS = 10
SPLIT_SLACK = 0.1
# After the first split, a cell is left unsplit if any member would fan out to more cells than this.
MAX_CHOICES = 64
SHINGLES_PER_PRODUCT = 8192

PROFILES = "doc_id long, n_shingles long, digest binary, cells array<long>, text string"
LINKS = "node long, lower long"
LINKABLE = (
    "doc_id long, node long, text string, block int, n_shingles long, aloof boolean, spare long, "
    "classes array<struct<id: long, start: long, end: long>>"
)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    lot_documents: int = LOT_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.

    Two documents share an edge if the Jaccard similarity of their `width`-word shingles, compared
    as 64-bit hashes, is at least `threshold`. `lot_documents` sets the batch size and does not
    affect the result.

    A text shorter than `width` words is one shingle. A null or blank text has none and matches
    nothing. Long texts are never truncated. Rows with the same id each get an output row and share
    their edges. Rows with a null id and all other columns are dropped.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    blocks = DocumentBlocks.of(select_texts(docs))
    join = _SimilarityJoin(
        Fraction(threshold).limit_denominator(10_000), width, blocks.routing
    )
    signature_counts = blocks.answer(blocks.map(join.ask_signatures, QUESTIONS))
    profiles = checkpoint(
        blocks.map_with(signature_counts, join.choose_cells, PROFILES)
    )

    candidates = profiles.filter(F.col("digest").isNotNull())
    first_doc = F.min(F.struct("doc_id", "n_shingles", "cells", "text")).alias("first")
    deduplicated = checkpoint(
        candidates.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )
    canonical_ids = broadcast_if_small(
        deduplicated.select("digest", F.col("doc_id").alias("lower"))
    )
    duplicates = candidates.join(canonical_ids, "digest").filter("doc_id > lower")

    members = deduplicated.select(
        F.explode("cells").alias("cell"), "doc_id", "n_shingles", "text"
    )
    cell_sizes = members.groupBy("cell").agg(
        _count_batches(F.sum(_document_load(lot_documents))).alias("lots"),
        F.min("doc_id").alias("pivot"),
    )
    members = members.join(
        broadcast_if_small(cell_sizes.filter("lots > 1")), "cell", "left"
    )
    edges = join.links_in(
        _build_pivot_tiles(members.withColumn("node", F.col("doc_id")))
    )
    roots = connected_components(edges.union(duplicates.select("doc_id", "lower")))

    oversized = members.filter("lots > 1").drop("pivot")
    for n_processed in range(1, MAX_PIVOTS):
        remaining = _assign_next_pivot(_with_components(oversized, roots), n_processed)
        if (
            new_edges := checkpoint(join.links_in(_build_pivot_tiles(remaining)))
        ).isEmpty():
            break
        roots = connected_components(roots.union(new_edges))

    oversized_members = _with_components(oversized, roots)
    missed_edges = checkpoint(
        join.links_in(_tiles_between_components(oversized_members, join, lot_documents))
    )
    grouped = _with_components(profiles.select("doc_id", "n_shingles"), roots)
    if not missed_edges.isEmpty():
        merged_roots = broadcast_if_small(connected_components(missed_edges))
        grouped = grouped.join(merged_roots, "node", "left").withColumn(
            "node", F.nvl("lower", "node")
        )
    return grouped.select("doc_id", "n_shingles", F.col("node").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the smallest id in each near-duplicate group."""
    groups = near_duplicate_groups(docs, threshold, width)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def _document_load(lot_documents: int) -> Column:
    """Return a document's weight for batch sizing, which is its clamped shingle count."""
    min_load = F.lit(LOT_SHINGLES // lot_documents)
    max_load = F.lit(LOT_SHINGLES)
    return F.greatest(min_load, F.least("n_shingles", max_load))


def _count_batches(load: Column) -> Column:
    return F.ceil(load / LOT_SHINGLES)


def _assign_batch(n_batches: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id"), n_batches)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the root of each document's connected component to `rows` as `node`."""
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("node", F.nvl("lower", "doc_id")).drop("lower")


def _assign_next_pivot(crowds: DataFrame, n_processed: int) -> DataFrame:
    """Drop each cell's `n_processed` largest components and take a `pivot` from the next largest."""
    components = crowds.groupBy("cell", "node").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.desc("size"), "node")
    )
    ranked = components.filter("size > 1").withColumn("rank", rank)
    largest = broadcast_if_small(ranked.filter(F.col("rank") <= n_processed + 1))
    pivots = largest.filter(F.col("rank") > n_processed).select("cell", "pivot")
    processed = largest.filter(F.col("rank") <= n_processed).select("cell", "node")
    return crowds.join(pivots, "cell").join(processed, ["cell", "node"], "left_anti")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per cell, or several for an oversized cell, replicating its pivot to each."""
    n_batches = F.nvl("lots", F.lit(1))
    tiles = F.when(F.col("doc_id") == F.col("pivot"), _index_range(n_batches))
    tiles = tiles.otherwise(F.array(_assign_batch(n_batches)))
    return members.select("cell", F.explode(tiles).alias("tile"), "node", "text")


def _tiles_between_components(
    crowds: DataFrame, join: _SimilarityJoin, lot_documents: int
) -> DataFrame:
    """Build tiles that pair each batch outside a cell's core with every other batch in the cell."""
    crowds = crowds.withColumn("aloof", F.lit(False))
    cells = _plan_core_batches(crowds, lot_documents)
    n_inner, n_outer = F.col("inner"), F.col("outer")
    batches_per_doc = (
        crowds.join(cells, "cell").groupBy("doc_id").agg(F.sum(n_outer).alias("lots"))
    )
    if not batches_per_doc.filter(F.col("lots") > MAX_LOTS_UNSIFTED).isEmpty():
        members = _filter_linkable_members(
            crowds.join(cells, "cell", "left_semi"), join.threshold, join.width
        )
        crowds = _split_by_classes(members, lot_documents)
        cells = _plan_core_batches(crowds, lot_documents)

    in_core = F.coalesce(F.col("node") == F.col("largest"), "aloof")
    batch = F.when(in_core, n_outer + _assign_batch(n_inner)).otherwise(
        _assign_batch(n_outer)
    )
    paired_batches = _index_range(F.when(in_core, n_outer).otherwise(n_outer + n_inner))
    tiles = F.transform(
        paired_batches,
        lambda other: F.greatest(batch, other) * n_outer + F.least(batch, other),
    )
    return crowds.join(cells, "cell").select(
        "cell", F.explode(tiles).alias("tile"), "node", "text"
    )


def _plan_core_batches(crowds: DataFrame, lot_documents: int) -> DataFrame:
    """Count the core (`inner`) and non-core (`outer`) batches of each cell from `_cell_loads`."""
    n_inner = _count_batches(F.col("core")).alias("inner")
    n_outer = _count_batches(F.col("rest")).alias("outer")
    cells = _cell_loads(crowds, lot_documents)
    return broadcast_if_small(cells.select("cell", "largest", n_inner, n_outer))


def _cell_loads(crowds: DataFrame, lot_documents: int, *extra_keys: str) -> DataFrame:
    """Compute the `core` and non-core (`rest`) loads of cells with members outside their core.

    The core is a set of members that need no comparison with each other. It is either the cell's
    `largest` component or, if their load is greater, its low-overlap (`aloof`) members.
    """
    load = _document_load(lot_documents)
    component_loads = crowds.groupBy("cell", *extra_keys, "node").agg(
        F.sum(load).alias("load"),
        F.sum(load * F.col("aloof").cast("int")).alias("aloof"),
    )
    core_load = F.greatest(F.max("load"), F.sum("aloof"))
    cells = component_loads.groupBy("cell", *extra_keys).agg(
        F.when(F.max("load") == core_load, F.max_by("node", "load")).alias("largest"),
        core_load.alias("core"),
        (F.sum("load") - core_load).alias("rest"),
    )
    return cells.filter(F.col("rest") > 0)


def _split_by_classes(members: DataFrame, lot_documents: int) -> DataFrame:
    """Assign linkable `members` to new cells such that every similar pair still shares a cell."""
    core_load = F.col("core")
    rest_load = F.col("rest")
    comparison_cost = rest_load.cast("double") * (rest_load + 2 * core_load)
    rows = members.drop("text", "classes").selectExpr("*", "0L AS cell", "0 AS next")
    finalised = []
    for depth in range(MAX_SPLITS):
        loads = _cell_loads(rows.filter(F.isnotnull("next")), lot_documents)
        oversized = loads.filter(core_load + rest_load > LOT_SHINGLES).select(
            "cell", comparison_cost.alias("before")
        )
        oversized = broadcast_if_small(oversized.withColumnRenamed("cell", "parent"))
        if oversized.isEmpty():
            break
        parents = rows.withColumnRenamed("cell", "parent").join(
            oversized, "parent", "left_semi"
        )
        parents = parents.join(members.select("member", "classes"), "member")
        children = checkpoint(_split_by_next_class(parents, is_limited=depth > 0))
        child_costs = _cell_loads(children, lot_documents, "parent").withColumn(
            "after", comparison_cost
        )
        within_budget = F.zeroifnull(F.sum("after")) <= (1 + SPLIT_SLACK) * F.max(
            "before"
        )
        decisions = (
            child_costs.unionByName(oversized, True)
            .groupBy("parent")
            .agg(within_budget.alias("saves"))
        )
        high_fanout = children.filter(F.isnull("cell")).select("parent")
        cells_to_split = broadcast_if_small(
            decisions.filter("saves").select("parent").subtract(high_fanout)
        )
        finalised.append(rows.join(cells_to_split.toDF("cell"), "cell", "left_anti"))
        rows = children.join(cells_to_split, "parent", "left_semi").drop("parent")
    cells = reduce(DataFrame.unionByName, finalised, rows).drop("next", "spare")
    return checkpoint(cells).join(members.select("member", "text"), "member")


def _split_by_next_class(rows: DataFrame, is_limited: bool) -> DataFrame:
    """Explode each member into one `cell` per class that could be the next it shares with a match.

    Classes skipped from `next` onwards are unshared, and may total at most `spare` shingles. If all
    remaining classes fit in that budget, the member also goes to a leaf cell that is never split.
    If `is_limited`, a member whose fan-out exceeds `MAX_CHOICES` gets a single null cell instead.
    """
    classes = F.col("classes")
    skip_budget = F.col("spare")
    start_index = F.col("next")

    def shingle_offset(index: Column) -> Column:
        return F.nvl(F.get(classes, index)["start"], F.element_at(classes, -1)["end"])

    def build_choice(index: Column) -> Column:
        return F.struct(
            F.xxhash64("parent", F.get(classes, index)["id"]).alias("cell"),
            (skip_budget - shingle_offset(index) + shingle_offset(start_index)).alias(
                "spare"
            ),
            F.when(index < F.size(classes), index + 1).alias("next"),
        )

    def apply_fanout_limit(choices: Column) -> Column:
        return (
            F.when(F.size(choices) <= MAX_CHOICES, choices) if is_limited else choices
        )

    valid_choices = F.filter(
        F.transform(F.sequence(start_index, F.size(classes)), build_choice),
        lambda c: c.spare >= 0,
    )
    exploded = rows.withColumn(
        "choice", F.explode_outer(let(valid_choices, apply_fanout_limit))
    )
    return (
        exploded.drop("classes", "spare", "next").select("*", "choice.*").drop("choice")
    )


def _filter_linkable_members(
    crowds: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly match one.

    `aloof` flags members whose overlap is too low to match another `aloof` member. `classes` counts
    the shared shingles by class, and `spare` is how many of them a match may lack.
    """
    blocks = DocumentBlocks.of(
        checkpoint(crowds.select("doc_id", "node", "text").distinct())
    )
    routing = blocks.routing

    def build_shingle_requests(block: int, documents: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(documents["text"].combine_chunks(), width)
        component_ids = np.repeat(documents["node"].to_numpy(), np.diff(offsets))
        return build_holder_requests(block, routing, shingles, component_ids)

    def count_shared_shingles(
        block: int, documents: pa.Table, responses: pa.Table
    ) -> pa.Table:
        shingles, offsets = shingle_sets(documents["text"].combine_chunks(), width)
        totals, owners = read_count_responses(responses, shingles)
        sizes, (numerator, denominator) = np.diff(offsets), threshold.as_integer_ratio()
        n_shared = run_sums(totals > 1, offsets)
        skip_budget = (n_shared * denominator - sizes * numerator) // denominator
        return (
            documents.append_column("n_shingles", pa.array(sizes))
            .append_column(
                "aloof",
                pa.array(n_shared * (numerator + denominator) < 2 * numerator * sizes),
            )
            .append_column("spare", pa.array(skip_budget))
            .append_column(
                "classes", _build_shingle_classes(owners[totals > 1], n_shared)
            )
            .filter(skip_budget >= 0)
        )

    shingle_counts = blocks.answer(blocks.map(build_shingle_requests, HOLDER_QUESTIONS))
    members = blocks.map_with(shingle_counts, count_shared_shingles, LINKABLE).drop(
        "block"
    )
    return checkpoint(members.withColumn("member", F.monotonically_increasing_id()))


def _build_shingle_classes(owners: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Return each document's sorted distinct class ids (`owners`) with cumulative shingle counts."""
    packed_keys, class_sizes = np.unique(
        lengths_to_run_ids(counts) << 32 | owners, return_counts=True
    )
    (doc_indices, class_ids), offsets = np.divmod(
        packed_keys, 1 << 32
    ), lengths_to_offsets(class_sizes)
    classes = pa.StructArray.from_arrays(
        [class_ids, offsets[:-1], offsets[1:]], ["id", "start", "end"]
    )
    return list_array(classes, np.searchsorted(doc_indices, np.arange(len(counts) + 1)))


@dataclass(frozen=True)
class _SimilarityJoin:
    """Per-block and per-tile operations for each pass of the similarity join."""

    threshold: Fraction
    width: int
    routing: BucketRouting

    def ask_signatures(self, block: int, documents: pa.Table) -> pa.Table:
        sigs, _, _ = self._sign(documents)
        doc_indices = np.repeat(sigs.sets, PARTS * sigs.n_groups)
        weights = np.ones(len(doc_indices), bool)
        return build_count_requests(
            block, self.routing, sigs.signatures.ravel(), doc_indices, weights
        )

    def choose_cells(
        self, block: int, documents: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Return one profile per document, with a null digest and text if it has no cells."""
        sigs, sizes, digests = self._sign(documents)
        counts = read_count_responses(responses, sigs.signatures.ravel())
        probes = select_probe_signatures(sigs, counts.totals.reshape(-1, PARTS))
        doc_indices = np.repeat(sigs.sets, PARTS * sigs.n_groups)[probes]
        doc_indices, cells = np.divmod(
            np.unique(doc_indices << 32 | counts.owners[probes]), 1 << 32
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(documents) + 1))
        candidates = pa.array(np.arange(len(documents)), mask=np.diff(offsets) == 0)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests).take(candidates),
                "cells": list_array(cells, offsets),
                "text": documents["text"].take(candidates),
            }
        )

    def links_in(self, tiles: DataFrame) -> DataFrame:
        """Return edges that connect the `node`s of similar texts within each tile."""

        def check_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                self._check_tiles,
                split_batches_by_group(batches, ["cell", "tile"], "text"),
            )

        sorted_tiles = tiles.repartition("cell", "tile").sortWithinPartitions(
            "cell", "tile", "node"
        )
        return sorted_tiles.mapInArrow(check_tiles, LINKS)

    def _sign(
        self, documents: pa.Table
    ) -> tuple[SetSignatures, np.ndarray, list[bytes]]:
        """Compute a block's signatures, and the size and 128-bit digest of each shingle set."""
        batch_sigs, sizes, digests = [], [], []
        for batch in split_batches(documents.to_batches(), "text"):
            shingles, offsets = shingle_sets(batch["text"], self.width)
            sigs = compute_signatures(shingles, offsets, self.threshold)
            batch_sigs.append(sigs._replace(sets=sigs.sets + len(digests)))
            sizes.append(np.diff(offsets))
            digests += map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
        return (
            SetSignatures(*map(np.concatenate, zip(*batch_sigs))),
            np.concatenate(sizes),
            digests,
        )

    def _check_tiles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = shingle_sets(batch["text"], self.width)
        nodes = batch["node"].to_numpy()
        roots = np.arange(len(batch))
        for start, end in pairwise(
            run_offsets(batch["cell"].to_numpy(), batch["tile"].to_numpy())
        ):
            if nodes[start] != nodes[end - 1]:
                sizes = np.diff(offsets[start : end + 1])
                is_similar = self._similar(
                    shingles[offsets[start] : offsets[end]], sizes
                )
                roots[start:end] = start + local_connected_components(
                    end - start, *np.nonzero(is_similar)
                )
        edges = np.unique(np.c_[nodes, nodes[roots]][nodes != nodes[roots]], axis=0)
        return pa.record_batch({"node": edges[:, 0], "lower": edges[:, 1]})

    def _similar(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Flag the set pairs that meet the threshold, using a matrix product on shared shingles."""
        order = np.argsort(shingles)
        doc_freqs = np.diff(run_offsets(shingles[order]))
        rows = lengths_to_run_ids(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
        chunk_ids, columns = np.divmod(
            lengths_to_run_ids(doc_freqs[doc_freqs > 1]), SHINGLES_PER_PRODUCT
        )
        intersection = np.zeros((len(sizes), len(sizes)), np.int64)
        for start, end in pairwise(run_offsets(chunk_ids)):
            incidence = np.zeros((len(sizes), columns[end - 1] + 1), np.float32)
            incidence[rows[start:end], columns[start:end]] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        union = sizes[:, None] + sizes - intersection
        return np.tril(
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator,
            -1,
        )
