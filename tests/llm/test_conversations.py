"""Conversation repair, against trying every sequence of edits.

All turns here are made up for the tests.
"""

import itertools
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from seclog.llm.conversations import Costs, conversation_digests, repair_conversations, repair_edits

SOUND_ROLES = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, step string, audit string, copy string, place string"


def _every_repair(marks, costs, most_inserts=2):
    """(cost, edits) of every edit sequence that gives a sound conversation."""
    options = []
    for role, fault in marks:
        extra = costs.truncated if fault == "t" else 0
        kept = [("K", role, extra), ("R", "u", costs.rerole + extra), ("R", "a", costs.rerole + extra)]
        options.append([("D", "", costs.delete)] + (kept if fault in ".t" else []))
    inserts = [[("I", r, costs.insert) for r in rs] for n in range(most_inserts + 1) for rs in itertools.product("ua", repeat=n)]
    for gaps in itertools.product(inserts, repeat=len(marks) + 1):
        if sum(map(len, gaps)) > most_inserts:
            continue
        for edits in itertools.product(*options):
            path = [*gaps[0], *itertools.chain.from_iterable([e, *g] for e, g in zip(edits, gaps[1:]))]
            if SOUND_ROLES.fullmatch("".join(role for _, role, _ in path)):
                yield sum(cost for _, _, cost in path), "".join(edit for edit, _, _ in path)


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=2, truncated=1), Costs(2, 2, 2, 2), Costs(1, 1, 1, 0)])
def test_edits_are_the_cheapest_and_first(costs):
    rng = random.Random(7)
    for _ in range(60):
        marks = [rng.choice("suua-a") + rng.choice("....tbd") for _ in range(rng.randint(0, 4))]
        expected = min(_every_repair(marks, costs))
        assert repair_edits(marks, costs) == expected, marks
        # In stretches of two turns the answer stays the same.
        assert repair_edits(marks, costs, stretch=2) == expected, marks


def test_a_very_long_conversation():
    rng = random.Random(8)
    marks = [rng.choice("ua") + "." for _ in range(5_000)]
    cost, edits = repair_edits(marks)
    assert len(edits) == 5_000 and cost == edits.count("R") + 2 * edits.count("D")
    assert repair_edits(marks[:150]) == repair_edits(marks[:150], stretch=150)


def _turns(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA).repartition(3)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Where?"),
        (1, 1, "user", "Where?"),
        (1, 4, "user", "Here."),
        (2, None, "user", "Hm"),
        (2, 3, None, " \t"),
        (3, None, "user", "a.\nb."),
        (3, None, "assistant", None),
        (None, 1, "tool", "One!"),
        (None, 2, "user", "Two\n. \r\n"),
    ]
    plans, turns = repair_conversations(_turns(spark, rows))
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (2, 0, 1, 0, 2, 3, "KKDR"),
        2: (0, 1, 0, 1, 1, 4, "DD"),
        3: (0, 1, 0, 0, 0, 4, "DD"),
        None: (0, 0, 0, 0, 1, 2, "RR"),
    }
    kept = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: r.step):
        kept[r.conv_id].append(f"{r.role}:{r.text}")
    assert kept == {
        1: ["system:Be brief.", "user:Where?", "assistant:Here."],
        None: ["user:One!", "assistant:Two\n. \r\n"],
    }
    digests = {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()}
    assert digests == {c: sha256("\n".join(lines).encode()).hexdigest() for c, lines in kept.items()}


def test_inserted_turns_are_written(spark):
    rows = [(1, 1, "user", "One."), (1, 2, "user", "Two."), (2, 1, "assistant", "Yes.")]
    _, turns = repair_conversations(_turns(spark, rows), Costs(rerole=9, delete=9, insert=1))
    got = sorted((r.conv_id, r.step, r.role, r.text) for r in turns.collect())
    assert got == [
        (1, 1, "user", "One."),
        (1, 2, "assistant", ""),
        (1, 3, "user", "Two."),
        (1, 4, "assistant", ""),
        (2, 1, "user", ""),
        (2, 2, "assistant", "Yes."),
    ]


def test_no_conversations(spark):
    plans, turns = repair_conversations(_turns(spark, []))
    assert plans.count() == turns.count() == conversation_digests(turns).count() == 0
