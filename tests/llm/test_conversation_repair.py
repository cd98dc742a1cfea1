"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from laneledger.llm.conversation_repair import audit_repairs, repair_conversations
from laneledger.llm.turn_alignment import Turn, align
from tests.builders import collect_sorted_rows, table

GRAMMAR = "(s?(ua)+)?"
ROLES = ["user", "assistant"]
CONFLICTING_COLUMNS = "part place copies content first repeated entry leaving count cost audit turns".split()


def build_conversations_df(spark, rows):
    turns_df = table(spark, "conv_id long, turn long, role string, text string", rows)
    return turns_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def find_min_cost_edits(
    rows: list[tuple], defects: list[str | None]
) -> tuple[int, str, list[str]]:
    """Find the cheapest valid edit script by uniform-cost search; break ties lexicographically."""
    heap, visited = [(0, "", 0, "", [])], set()
    while True:
        cost, edit_script, position, initials, lines = heapq.heappop(heap)
        if position == len(rows) and re.fullmatch(GRAMMAR, initials):
            return cost, edit_script, lines
        if (position, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((position, initials[-1:]))
        transitions = [(2, "I", 0, role, "") for role in ROLES]
        if position < len(rows):
            (_, original_role, text), penalty = (
                rows[position],
                defects[position] == "truncated",
            )
            heapq.heappush(
                heap, (cost + 3, edit_script + "D", position + 1, initials, lines)
            )
            if defects[position] not in ("blank", "duplicate"):
                transitions.append((penalty, "K", 1, original_role or "?", text))
                transitions += [(2 + penalty, "R", 1, role, text) for role in ROLES]
        for edit_cost, edit, consumed, role, text in transitions:
            next_state = (
                position + consumed,
                initials + role[0],
                [*lines, f"{role}:{text}"],
            )
            heapq.heappush(heap, (cost + edit_cost, edit_script + edit, *next_state))


def audit_by_brute_force(conv_id: int, rows: list[tuple]) -> tuple:
    """Compute the expected audit record for one conversation from (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects = []
    for index, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            defects.append("blank")
        elif (role, text) in [row[1:] for row in rows[:index]]:
            defects.append("duplicate")
        else:
            defects.append(None if non_whitespace[-1] in ".!?" else "truncated")
    turn_numbers = {row[0] for row in rows} - {None}
    cost, edit_script, lines = find_min_cost_edits(rows, defects)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        edit_script,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def generate_malformed_conversation(rng: random.Random, num_turns: int) -> list[tuple]:
    rows = []
    for turn in range(num_turns):
        role = rng.choice(
            [ROLES[turn % 2]] * 5 + [*ROLES, "system", "tool", "agent", None]
        )
        text = f"Turn {rng.randrange(num_turns)}" + rng.choice(
            [".", "! \n", "?", "", " é", ". "]
        )
        row = (
            rng.choice([2 * turn] * 9 + [0, None]),
            role,
            rng.choice([text] * 8 + [" \t", None]),
        )
        rows += [row] * rng.choice([1] * 8 + [2, 3])
    return rows


@pytest.mark.parametrize("size", range(6))
def test_align_matches_brute_force_on_all_short_role_sequences(size):
    turn_variants = [Turn(*fields) for fields in product("suat", [False, True])][
        : 8 if size < 5 else 5
    ]
    for turns in product(turn_variants, repeat=size):
        rows = [(0, turn.initial, "") for turn in turns]
        cost, edit_script, lines = find_min_cost_edits(
            rows, ["truncated" * turn.truncated for turn in turns]
        )
        assert align(turns) == (cost, edit_script, "".join(line[0] for line in lines))


def test_repairs_match_hand_computed_results(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!")]
    rows += [(1, 4, "user", "Hello, how"), (1, 5, "user", " "), (1, 6, "user", "Why?")]
    rows += [(1, 7, "assistant", "Because."), (1, 8, "user", "Bye.")]
    rows += [(2, None, "assistant", None), (None, 0, "user", "Lost.")]
    first, second = collect_sorted_rows(
        repair_conversations(build_conversations_df(spark, rows))
    )
    assert first[2:-1] == (2, 1, 1, 1, 4, 11, "KKDRDKKKI")
    assert first[-1] == [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("assistant", "Hello, how"),
        ("user", "Why?"),
        ("assistant", "Because."),
        ("user", "Bye."),
        ("assistant", ""),
    ]
    assert second == (2, 0, 0, 1, 0, 0, 0, 3, "D", [])


@pytest.mark.parametrize("turns_per_part", [1, 3, 100])
def test_repairs_are_independent_of_part_size(spark, turns_per_part):
    rng = random.Random(turns_per_part)
    conversations = [
        generate_malformed_conversation(rng, rng.randint(0, 30)) for _ in range(150)
    ]
    rows = [
        (conv_id, *row) for conv_id, turns in enumerate(conversations) for row in turns
    ]
    rng.shuffle(rows)
    repaired_df = repair_conversations(
        build_conversations_df(spark, rows), turns_per_part
    )
    audits_df = audit_repairs(
        repaired_df, spark.range(len(conversations)).toDF("conv_id")
    )
    assert collect_sorted_rows(audits_df) == [
        audit_by_brute_force(*id_and_turns) for id_and_turns in enumerate(conversations)
    ]


def test_skewed_conversation_is_spread_across_partitions_regardless_of_turn_numbers(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_turns = (
        generate_malformed_conversation(random.Random(1), 900)
        + [(None, "user", "Again.")] * 300
    )
    skewed_turns += [(None, "user", f"Untimed {n}.") for n in range(900)]
    skewed_turns.append((7, "assistant", "A very long answer. " * 200_000))
    repaired_df = repair_conversations(
        build_conversations_df(spark, [(5, *row) for row in skewed_turns])
    )
    parts_df = repaired_df.withColumn("task", F.spark_partition_id()).checkpoint()
    assert collect_sorted_rows(audit_repairs(parts_df)) == [
        audit_by_brute_force(5, skewed_turns)
    ]
    partition_sizes = [
        row["count"] for row in parts_df.groupBy("task").count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_empty_table(spark):
    assert audit_repairs(
        repair_conversations(build_conversations_df(spark, []))
    ).isEmpty()
