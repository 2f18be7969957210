"""Test conversation repair against a brute-force search over edits. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from crowdside.llm.conversations import repair_conversations, hash_transcripts
from crowdside.operators.skew import HOT_KEY_ROWS_CONF
from crowdside.sources.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    collect_sorted_values,
)

SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\v\f\r"


def detect_faults(turns):
    seen = set()
    for _, role, text in turns:
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(turns, faults):
    """Run Dijkstra's algorithm over left-to-right edits, breaking cost ties by audit string."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, turn_idx, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        state = turn_idx, role_initials[-1:]
        if state in visited or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        visited.add(state)
        if turn_idx == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        transitions = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if turn_idx < len(turns):
            (_, original_role, text), penalty = turns[turn_idx], 3 * (
                faults[turn_idx] == "truncated"
            )
            transitions.append((4, "D", 1, []))
            if faults[turn_idx] not in ("blank", "duplicate"):
                transitions.append((penalty, "K", 1, [(original_role, text)]))
                transitions += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, step, added in transitions:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, turn_idx + step, (*repaired, *added)),
            )


def brute_force(conv_id, rows):
    turns = [(turn, role or "", text or "") for turn, role, text in rows]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = list(detect_faults(turns))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    cost, audit, repaired = find_min_cost_repair(turns, faults)
    role_pairs = (prev[1][:1] + curr[1][:1] for prev, curr in pairwise(turns))
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        "cost": cost,
        "audit": audit,
        "sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }


def random_turns(rng, count):
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    for _ in range(count):
        message = f"é{rng.randrange(3 * count)}" + rng.choice(
            [".", "! \n", "?", ".", "", ".\xa0"]
        )
        text = rng.choice([message] * 12 + ["", " \t\r", None])
        turn = rng.choice([rng.randrange(-2, 2 * count)] * 15 + [None])
        yield from [(turn, rng.choice(roles), text)] * rng.choice([1] * 12 + [2, 3])


def check(spark, conversations, **options):
    rows = [
        (conv_id, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn in turns
    ]
    repair = repair_conversations(create_df(spark, SCHEMA, rows), **options)
    actual_df = repair.report.join(hash_transcripts(repair.turns), "conv_id", "left")
    expected = [
        brute_force(conv_id, turns) for conv_id, turns in enumerate(conversations)
    ]
    assert_same_rows(actual_df.fillna(hashlib.sha256().hexdigest()), expected)


@pytest.mark.parametrize("chart_width", [3, 12])
def test_repair_minimises_cost_and_breaks_ties_by_audit(spark, chart_width):
    rng = random.Random(chart_width)
    lengths = [rng.randint(1, 14) for _ in range(600)]
    check(
        spark,
        [list(random_turns(rng, count)) for count in lengths],
        chart_width=chart_width,
    )


def test_skewed_conversation_is_sliced_and_chart_size_stays_bounded(spark, configure):
    configure(HOT_KEY_ROWS_CONF, 50)
    rng = random.Random(0)
    plans = []
    max_cell_sizes = []

    def record_and_checkpoint(df):
        plans.append(get_executed_plan(df))
        checkpointed_df = checkpoint(df)
        max_cell_sizes.append(
            checkpointed_df.agg(F.max(F.length(F.to_json("cell")))).first()[0]
        )
        return checkpointed_df

    long_conversation = [
        *random_turns(rng, 900),
        *((turn, "user", "Again.") for turn in range(0, 900, 3)),
    ]
    check(
        spark,
        [long_conversation, *(list(random_turns(rng, 5)) for _ in range(20))],
        stage=record_and_checkpoint,
    )
    assert (
        "slice#" in plans[0] and len(max_cell_sizes) == 3 and max(max_cell_sizes) < 1000
    )


def test_repaired_turns_match_hand_computed_example(spark):
    long_text = "word " * 200_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
        (1, 4, "user", "Why"),
        (1, 5, "user", "Because."),
        (1, 6, "user", None),
        (None, 0, "user", "Lost."),
    ]
    extra_columns = {
        name: F.lit("extra")
        for name in ("place", "copies", "cost", "audit", "slice", "a.b")
    }
    plans = []

    def record_and_checkpoint(df):
        plans.append(get_executed_plan(df))
        return checkpoint(df)

    report_df, turns_df = repair_conversations(
        create_df(spark, SCHEMA, rows).withColumns(extra_columns),
        stage=record_and_checkpoint,
    )
    assert [tuple(row) for row in report_df.collect()] == [
        (1, 2, 1, 1, 1, 4, 17, "KIKDKRD")
    ]
    assert [
        row[1:]
        for row in collect_sorted_values(
            turns_df, "position", "edit", "turn", "role", "text"
        )
    ] == [
        ("K", 0, "system", "Be brief."),
        ("I", None, "user", ""),
        ("K", 1, "assistant", long_text),
        ("K", 4, "user", "Why"),
        ("R", 5, "assistant", "Because."),
    ]
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_empty_input_returns_empty_report_and_turns(spark):
    report_df, turns_df = repair_conversations(create_df(spark, SCHEMA, []))
    assert (
        report_df.collect()
        == turns_df.collect()
        == hash_transcripts(turns_df).collect()
        == []
    )
