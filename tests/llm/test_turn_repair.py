"""Repair of turns against dynamic programming and against all possible edits. The chat turns are made up for the test."""

import itertools
import random

import pytest

from skytrack.llm import turn_repair
from skytrack.llm.turn_repair import repair_conversations, repair_plan, repair_report

FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})


def cost_of(marks, edits):
    """What these edits cost, or None if they don't mend the turns."""
    cost = state = i = 0
    for edit in edits:
        if edit != "I":
            if i == len(marks) // 2:
                return None
            initial, fault = marks[2 * i:2 * i + 2]
            i += 1
            if edit != "D":
                if fault in "br":
                    return None
                cost += 5 * (fault == "c")
        cost += {"K": 0, "R": 1, "D": 2, "I": 5}[edit]
        if edit != "D":
            speaker = initial if edit == "K" else "a" if state == 2 else "u"
            if speaker not in FOLLOWS[state]:
                return None
            state = FOLLOWS[state][speaker]
    return cost if i == len(marks) // 2 and state in (0, 3) else None


def by_steps(marks):
    """The best (cost, edits) per role state, one turn after the other."""
    def inserted(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                to = FOLLOWS[state]["a" if state == 2 else "u"]
                best[to] = min(best.get(to, (1e9, "")), (cost + 5, edits + "I"))
        return best

    best = inserted({0: (0, "")})
    for initial, fault in zip(marks[::2], marks[1::2]):
        after = {}
        for state, (cost, edits) in best.items():
            steps = [(state, cost + 2, "D")]
            if fault in ".c":
                cost += 5 * (fault == "c")
                steps.append((FOLLOWS[state]["a" if state == 2 else "u"], cost + 1, "R"))
                if initial in FOLLOWS[state]:
                    steps.append((FOLLOWS[state][initial], cost, "K"))
            for to, c, edit in steps:
                after[to] = min(after.get(to, (1e9, "")), (c, edits + edit))
        best = inserted(after)
    return min(best[s] for s in (0, 3) if s in best)


def random_marks(rng, n):
    return "".join(rng.choice("suuuaaa?") + rng.choice("....cbr") for _ in range(n))


def test_equals_all_edits():
    rng = random.Random(1)
    for _ in range(60):
        marks = random_marks(rng, rng.randrange(5))
        tried = (("".join(e), cost_of(marks, e)) for n in range(len(marks) // 2 + 3) for e in itertools.product("DIKR", repeat=n))
        assert repair_plan(marks) == min((cost, edits) for edits, cost in tried if cost is not None)


@pytest.mark.parametrize("window", [3, 16, 64])
def test_windows_make_no_difference(monkeypatch, window):
    monkeypatch.setattr(turn_repair, "WINDOW", window)
    rng = random.Random(window)
    for n in [*range(12), 40, 90, 300]:
        marks = random_marks(rng, n)
        assert repair_plan.__wrapped__(marks) == by_steps(marks)


def test_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", ""), (1, 4, "assistant", "Hello. "),
            (1, 5, "user", "And then"), (2, None, None, None), (3, 7, "user", "Why?"), (3, 7, "user", "Why?")]
    plans, mended = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: tuple(r)[1:8] for r in plans.collect()}
    assert found == {1: (1, 1, 0, 1, 1, 4, "KKDKD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 1, 0, 1, 4, "DD")}
    turns = mended.where("conv_id = 1").orderBy("place").select("role", "text").collect()
    assert [tuple(r) for r in turns] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello. ")]


def test_long_conversation_and_empty_table(spark):
    long = spark.range(20_000).selectExpr("9 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Turn ', id, '.') AS text", "id AS position", "'x' AS mark")
    found = repair_report(long.where("turn != 700")).collect()
    assert len(found) == 1
    row = found[0]
    assert (row["gaps"], row["illegal"], row["cost"], len(row["audit"])) == (1, 1, 2, 19_999)
    assert repair_report(long.limit(0)).count() == 0
