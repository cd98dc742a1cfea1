"""Repair conversations with missing, duplicate, blank or misattributed turns.

`turn_alignment` finds the minimum-cost edits for a few dozen turns. A typical conversation is
shuffled once and aligned in one pass. A longer one is split into parts that are processed in
parallel, with the same result:

1. Align each part for every pair of entry and exit states in the grammar.
2. Run a backward and then a forward pass over these small cost matrices to resolve the state at
   every part boundary.
3. Repair each part using its resolved entry and exit states.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laneledger.llm.arrays import LOT_BYTES
from laneledger.llm.corpus import ASCII_SPACE
from laneledger.llm.turn_alignment import (
    ASSISTANT,
    COSTS,
    DELETE,
    INSERT,
    KEEP,
    REQUIRED_CLOSING_TURNS,
    SYSTEM,
    USER,
    TurnState,
    Turn,
    align,
)
from laneledger.runtime import broadcast_if_small, checkpoint

TURNS_PER_PART = 24
SENTENCE_ENDS = (".", "!", "?")
ROLES = {USER: "user", ASSISTANT: "assistant"}
VALID_ROLE_TRANSITIONS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

_FINDINGS_SCHEMA = (
    ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", audit string"
)
REPAIRED_SCHEMA = f"conv_id long, part long, {_FINDINGS_SCHEMA}, turns array<struct<role: string, text: string>>"
AUDIT_SCHEMA = f"conv_id long, {_FINDINGS_SCHEMA}, repaired_sha256 string"
_PART_END_SCHEMA = "conv_id long, part long, last_initial string, last_turn long"
_BOUNDARY_STATE_SCHEMA = (
    "entry int, leaving int, initial_before string, turn_before long"
)
_SORT_COLUMNS = ("conv_id", "turn", "role", "text")


def repair_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the repaired turns and quality metrics for rows of `conv_id, turn, role, text`.

    A row gets the first fault that applies: `blank`, `duplicate` (same role and text as an earlier
    row) or `truncated` (no sentence-ending punctuation). Blank and duplicate rows are always
    deleted. `illegal` counts invalid role transitions, and `gaps` counts missing turn numbers.
    `audit` is the edit script, with one letter per Delete, Insert, Keep or Rerole. Ties on the
    minimum `cost` go to the lexicographically smallest script. Roles are identified by their first
    letter. Inserted turns have empty text.

    A conversation of up to `turns_per_part` rows produces one output row. A longer one produces
    several: sum their counts, and concatenate their turns and audits in `part` order.

    A null role or text is treated as empty, and long texts are never truncated. Null turn numbers
    sort first, and ties are broken by role and text. Rows with a null `conv_id` and all other
    columns are dropped. Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    rows = turns.where(F.isnotnull("conv_id")).select(
        *[F.col(name).cast("long") for name in ("conv_id", "turn")],
        *[
            F.nvl(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    turn_counts = rows.groupBy("conv_id").count()
    long_conv_ids = broadcast_if_small(
        turn_counts.where(F.col("count") > turns_per_part).select("conv_id")
    )
    short_convs = rows.join(long_conv_ids, "conv_id", "left_anti").repartition(
        "conv_id"
    )
    repaired = _map_groups(
        short_convs.sortWithinPartitions(*_SORT_COLUMNS),
        ["conv_id"],
        _repair_turns,
        REPAIRED_SCHEMA,
    )
    if long_conv_ids.isEmpty():
        return repaired
    parts = _split_into_parts(
        rows.join(long_conv_ids, "conv_id", "left_semi"), turns_per_part
    )
    parts_with_states = parts.join(_resolve_boundary_states(parts), ["conv_id", "part"])
    return repaired.unionByName(
        _map_parts(parts_with_states, _repair_turns, REPAIRED_SCHEMA)
    )


def audit_repairs(repaired: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Aggregate the metrics per conversation and compute the SHA-256 of its `role:text` lines.

    A `conv_id` in `expected` with no rows gets zero counts, an empty audit and the digest of the
    empty string. Hashing is order-dependent, so parts are streamed through it sequentially.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    parts = repaired.withColumn("text", F.array_join(lines, "\n")).drop("turns")
    if expected is not None:
        expected_ids = (
            expected.where(F.isnotnull("conv_id")).select("conv_id").distinct()
        )
        parts = (
            parts.unionByName(expected_ids, allowMissingColumns=True)
            .fillna(0)
            .fillna("")
        )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return _map_groups(sorted_parts, ["conv_id"], _audit_conversation, AUDIT_SCHEMA)


def _split_into_parts(rows: DataFrame, part_size: int) -> DataFrame:
    """Add a sort position (`place`), a `part` and a `repeated` flag to long conversations' rows.

    Range partitioning spreads a conversation over as many tasks as needed, regardless of its turn
    numbers. Identical rows are deduplicated, with their count stored in `copies`.
    """
    deduplicated = checkpoint(
        rows.groupBy(*_SORT_COLUMNS).agg(F.count("*").alias("copies"))
    )
    partitioned = deduplicated.repartitionByRange(
        *_SORT_COLUMNS[:-1], F.substring("text", 1, 64)
    )
    sorted_rows = checkpoint(
        partitioned.sortWithinPartitions(*_SORT_COLUMNS).withColumns(
            {
                "place": F.monotonically_increasing_id(),
                "content": F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256)),
            }
        )
    )
    first_occurrences = sorted_rows.groupBy("conv_id", "content").agg(
        F.min("place").alias("first")
    )
    return checkpoint(
        sorted_rows.join(
            broadcast_if_small(first_occurrences), ["conv_id", "content"]
        ).select(
            *_SORT_COLUMNS,
            "copies",
            "place",
            F.expr(f"place div {part_size}").alias("part"),
            (F.col("place") > F.col("first")).alias("repeated"),
        )
    )


def _resolve_boundary_states(parts: DataFrame) -> DataFrame:
    """Return each part's optimal entry and exit states, and the preceding role initial and turn."""
    transition_schema = "costs array<long>, audits array<string>"
    transitions = _map_parts(
        parts, _compute_transition_costs, f"{_PART_END_SCHEMA}, {transition_schema}"
    ).repartition("conv_id")
    parts_desc = transitions.sortWithinPartitions("conv_id", F.desc("part"))
    exit_states = _map_groups(
        parts_desc,
        ["conv_id"],
        _choose_exit_states,
        f"{_PART_END_SCHEMA}, exits array<int>",
    )
    parts_asc = exit_states.sortWithinPartitions("conv_id", "part")
    return _map_groups(
        parts_asc,
        ["conv_id"],
        _trace_best_path,
        f"conv_id long, part long, {_BOUNDARY_STATE_SCHEMA}",
    )


def _compute_transition_costs(rows: Iterable[dict]) -> Iterator[dict]:
    """Compute a part's cost and audit for every (entry, exit) state pair, null if unreachable."""
    rows = list(rows)
    turns = _get_alignable_turns(rows, _detect_faults(rows))
    alignments = [
        align(turns, entry_state, exit_state)
        for entry_state in TurnState
        for exit_state in TurnState
    ]
    yield {
        **rows[-1],
        "last_initial": rows[-1]["role"][:1],
        "last_turn": rows[-1]["turn"],
        "costs": [alignment and alignment.cost for alignment in alignments],
        "audits": [alignment and alignment.audit for alignment in alignments],
    }


def _choose_exit_states(parts_backwards: Iterable[dict]) -> Iterator[dict]:
    """Choose each part's optimal exit state for every entry state, starting from the last part."""
    remaining_costs = [
        COSTS[INSERT] * len(REQUIRED_CLOSING_TURNS[state]) for state in TurnState
    ]
    for reverse_index, part in enumerate(parts_backwards):
        best = [
            min(
                (
                    part["costs"][index] + remaining_costs[exit_state],
                    part["audits"][index],
                    exit_state,
                )
                for index, exit_state in enumerate(
                    TurnState, entry_state * len(TurnState)
                )
                if part["costs"][index] is not None
            )
            for entry_state in TurnState
        ]
        remaining_costs = [cost for cost, _, _ in best]
        yield part | {
            "exits": [
                exit_state if reverse_index else None for _, _, exit_state in best
            ]
        }


def _trace_best_path(parts: Iterable[dict]) -> Iterator[dict]:
    boundary = {"entry": TurnState.NONE}
    for part in parts:
        exit_state = part["exits"][boundary["entry"]]
        yield part | boundary | {"leaving": exit_state}
        boundary = {
            "entry": exit_state,
            "initial_before": part["last_initial"],
            "turn_before": part["last_turn"],
        }


def _detect_faults(rows: Sequence[dict]) -> list[str | None]:
    faults, seen = [], set()
    for row in rows:
        stripped_text = row["text"].rstrip(ASCII_SPACE)
        dedup_key = (row["role"], row["text"])
        if not stripped_text:
            faults.append(BLANK)
        elif dedup_key in seen or row.get("repeated"):
            faults.append(DUPLICATE)
        else:
            faults.append(None if stripped_text.endswith(SENTENCE_ENDS) else TRUNCATED)
        seen.add(dedup_key)
    return faults


def _get_alignable_turns(
    rows: Sequence[dict], faults: Sequence[str | None]
) -> tuple[Turn, ...]:
    return tuple(
        Turn(row["role"][:1], fault == TRUNCATED)
        for row, fault in zip(rows, faults, strict=True)
        if fault in (None, TRUNCATED)
    )


def _repair_turns(rows: Iterable[dict]) -> Iterator[dict]:
    """Repair a whole conversation, or a single part whose rows include its boundary states."""
    rows = list(rows)
    faults, first_row = _detect_faults(rows), rows[0]
    alignment = align(
        _get_alignable_turns(rows, faults),
        first_row.get("entry", 0),
        first_row.get("leaving"),
    )
    edits = iter(alignment.audit)
    role_initials = iter(alignment.target)
    counts, audit, turns = Counter(faults), [], []

    def apply_edit(edit: str, row: dict | None) -> None:
        audit.append(edit)
        if edit != DELETE:
            role_initial = next(role_initials)
            role = row["role"] if edit == KEEP else ROLES[role_initial]
            turns.append((role, "" if edit == INSERT else row["text"]))

    # Blank and duplicate rows aren't aligned. Delete them before inserting, as D sorts before I.
    for row, fault in zip(rows, faults, strict=True):
        if fault in (None, TRUNCATED):
            while (edit := next(edits)) == INSERT:
                apply_edit(edit, None)
        else:
            edit = DELETE
        apply_edit(edit, row)
        if extra_copies := row.get("copies", 1) - 1:
            counts[BLANK if fault == BLANK else DUPLICATE] += extra_copies
            counts["illegal"] += extra_copies
            audit.append(DELETE * extra_copies)
    for edit in edits:
        apply_edit(edit, None)

    roles = [first_row.get("initial_before"), *[row["role"][:1] for row in rows]]
    turn_numbers = [first_row.get("turn_before"), *[row["turn"] for row in rows]]
    counts["illegal"] += sum(
        pair not in VALID_ROLE_TRANSITIONS
        for pair in pairwise(roles)
        if None not in pair
    )
    counts["gaps"] = sum(
        max(b - a - 1, 0) for a, b in pairwise(turn_numbers) if a is not None
    )
    counts["cost"] = alignment.cost + COSTS[DELETE] * (
        counts[BLANK] + counts[DUPLICATE]
    )
    yield {
        "conv_id": first_row["conv_id"],
        "part": first_row.get("part", 0),
        **{name: counts[name] for name in COUNT_COLUMNS},
        "audit": "".join(audit),
        "turns": turns,
    }


def _audit_conversation(parts: Iterable[dict]) -> Iterator[dict]:
    totals = dict.fromkeys(COUNT_COLUMNS, 0)
    audits = []
    digest = sha256()
    separator = ""
    for part in parts:
        for name in COUNT_COLUMNS:
            totals[name] += part[name]
        audits.append(part["audit"])
        if part["text"]:
            digest.update((separator + part["text"]).encode())
            separator = "\n"
    yield part | totals | {
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _map_parts(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    sorted_rows = rows.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "place"
    )
    return _map_groups(sorted_rows, ["conv_id", "part"], func, schema)


def _map_groups(
    rows: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each group of consecutive rows with equal `keys`, passed as an iterator."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, slices_read, slices_flushed = [], 0, 0

        def iter_rows() -> Iterator[dict]:
            nonlocal slices_read
            for batch in batches:
                slice_size = len(batch) * LOT_BYTES // (batch.nbytes + 1) + 1
                for start in range(0, len(batch), slice_size):
                    yield from batch.slice(start, slice_size).to_pylist()
                    slices_read += 1

        for _, group in groupby(iter_rows(), itemgetter(*keys)):
            for result in func(group):
                buffer.append(result)
                if slices_flushed < slices_read:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, slices_flushed = [], slices_read
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_partition, schema)
