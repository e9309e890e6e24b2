"""Mend the turns of conversations at the least cost.

A conversation should run [system,] user, assistant, user, assistant, ... and end with the
assistant. Faulty turns (blank, repeated, cut off) and roles out of order are mended by four edits:

* K keeps a turn; R gives it the role that its place asks for (cost 1);
* D deletes it (2), which blank and repeated turns need;
* I inserts an empty turn (5). A cut-off turn that stays costs 5 more.

The edits are found by depth-first branch-and-bound. The stack holds prefixes of edits with their cost.
The best complete solution so far, and a lower bound on what the remaining turns must cost, cut off
hopeless prefixes. Of the prefixes that lead to the same turn in the same state, a table keeps the
best and rejects all others. Of equally cheap solutions the first in ASCII order of their letters wins.

Long conversations are searched in windows of turns, once for each role state a window can begin and
end in, and the windows' solutions are chained. Turns are numbered across range partitions, and only
two characters per turn are gathered per conversation, so that texts never meet in one place.

Turns are taken in the order of turn (nulls first), role and text. A null role or text counts as one
space. Rows with equal content are repeats of the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.operators.ranking import positions_in_groups
from skytrack.session import stored

WINDOW = 16  # turns searched together
PART = 4096  # turns whose marks are joined in one step

# What may follow: role initial -> next state. 0: nothing yet, 1: system, 2: user, 3: assistant.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)
_RANK = str.maketrans("DIKR", "3210")  # the stack's top is searched first

_BLANK, _REPEAT, _CUT, _SOUND = "brc."
_PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string, marks string")
_EDITED = "conv_id long, place long, position long, role string"


def cheapest_edits(marks: str, state: int, ends: tuple[int, ...], closing: bool) -> tuple[int, str] | None:
    """(cost, edits) for turns given as pairs of role initial and fault; None if no edits lead to ``ends``.

    ``closing``: turns may be inserted after the last one.
    """
    n = len(marks) // 2
    rest = [0] * (n + 1)  # the least that the turns from here on can cost
    for i in reversed(range(n)):
        rest[i] = rest[i + 1] + (0 if marks[2 * i + 1] == _SOUND else 2)
    best, seen, stack = None, {}, [(0, "", 0, state)]
    while stack:
        cost, edits, i, state = stack.pop()
        if best and (cost + rest[i], edits) > (best[0], best[1][:len(edits)]):
            continue
        if (i, state) in seen and seen[i, state] <= (cost, edits):
            continue
        seen[i, state] = cost, edits
        follows = _FOLLOWS[state]
        speaker = "a" if "a" in follows else "u"
        steps = []
        if i == n:
            if state in ends and (best is None or (cost, edits) < best):
                best = cost, edits
        else:
            initial, fault = marks[2 * i], marks[2 * i + 1]
            steps.append((cost + 2, edits + "D", i + 1, state))
            if fault in (_SOUND, _CUT):
                stays = cost + 5 * (fault == _CUT)
                steps.append((stays + 1, edits + "R", i + 1, follows[speaker]))
                if initial in follows:
                    steps.append((stays, edits + "K", i + 1, follows[initial]))
        if i < n or closing:
            steps.append((cost + 5, edits + "I", i, follows[speaker]))
        stack += sorted(steps, key=lambda s: (-s[0], s[1][-1].translate(_RANK)))
    return best


@lru_cache(100_000)
def repair_plan(marks: str) -> tuple[int, str]:
    """Cost and edits for a whole conversation."""
    windows = [marks[i:i + 2 * WINDOW] for i in range(0, len(marks), 2 * WINDOW)] or [""]
    if len(windows) == 1:
        return cheapest_edits(marks, 0, _COMPLETE, True)
    states = range(len(_FOLLOWS))
    costs, choices = [0 if s in _COMPLETE else None for s in states], []
    for at in reversed(range(len(windows))):
        last = at == len(windows) - 1
        options = [[(found[0] + costs[end], found[1], end) for end in states if costs[end] is not None
                    and (found := cheapest_edits(windows[at], begin, (end,), last))] for begin in states]
        choices.append([min(o, default=None) for o in options])
        costs = [o and o[0] for o in choices[-1]]
    state, edits = 0, []
    for choice in reversed(choices):
        _, piece, state = choice[state]
        edits.append(piece)
    return costs[0], "".join(edits)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations as id, gaps and marks -> their faults, cost and edits."""
    for batch in batches:
        marks = batch.column("marks").to_pylist()
        plans = [repair_plan(m) for m in marks]
        faults = [[m[1::2].count(f) for m in marks] for f in (_BLANK, _REPEAT, _CUT)]
        illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(m[::2], m[2::2])) for m in marks]
        numbers = [pa.array(x, pa.int64()) for x in (*faults, illegal, [cost for cost, _ in plans])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *numbers, pa.array([e for _, e in plans], pa.string()),
             batch.column("marks")], names=[c.split()[0] for c in _PLAN.split(", ")])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns left by each conversation's edits: place in the new order, old position, new role if any."""
    names = [c.split()[0] for c in _EDITED.split(", ")]
    for batch in batches:
        rows = []
        for conversation, marks, edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "marks", "audit"))):
            position = state = place = 0
            for edit in edits:
                position += edit != "I"
                if edit == "D":
                    continue
                speaker = "a" if state == 2 else "u"
                state = _FOLLOWS[state][marks[2 * position - 2] if edit == "K" else speaker]
                role = None if edit == "K" else "assistant" if speaker == "a" else "user"
                rows.append((conversation, place, None if edit == "I" else position, role))
                place += 1
                if len(rows) == 10_000:
                    yield _batch(rows, names)
                    rows = []
        yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    types = [pa.int64()] * (len(names) - 1) + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order; one line in memory at a time."""
    current = digest = None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield _batch(done, ["c", "repaired_sha256"])
    if digest:
        yield _batch([(current, digest.hexdigest())], ["c", "repaired_sha256"])


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn with its position (from 1) in its conversation, role initial and fault."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    rows = positions_in_groups(rows.withColumn("content", F.sha2(F.concat_ws("\0", "role", "text"), 256)),
                               ["conv_id"], ["turn", "role", "text"])
    # The first of equal turns, joined back on a key that no two rows share.
    first = (rows.groupBy("conv_id", "content").agg(F.min("position").alias("position"))
             .select(F.col("conv_id").alias("c"), F.col("position").alias("first")))
    has_words, ended = F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(~has_words, _BLANK).when(F.col("first").isNull(), _REPEAT).when(~ended, _CUT).otherwise(_SOUND)
    initial = F.substring("role", 1, 1)
    return (rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("position") == F.col("first")), "left")
            .select("conv_id", "turn", "position", "role", "text",
                    F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault).alias("mark")))


def _joined(order: str, value: str) -> Column:
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans and mended turns for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Plans, one per conversation: missing turn numbers (``gaps``), turns by first fault (``blank``,
    ``duplicate``, ``truncated``), neighbours whose roles may not follow each other (``illegal``), ``cost``, the
    edits in order (``audit``) and the ``marks`` they rest on. Mended turns: ``conv_id``, ``place``, the
    ``position`` among the given turns (null if inserted), ``role`` and ``text``.
    """
    marked = _marked(turns)
    part = F.floor((F.col("position") - 1) / PART).alias("part")
    marks = (marked.groupBy("conv_id", part).agg(_joined("position", "mark").alias("marks"))
             .groupBy("conv_id").agg(_joined("part", "marks").alias("marks")))
    gaps = (marked.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy(F.col("conv_id").alias("c"))
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    plans = stored(marks.join(gaps, F.col("conv_id").eqNullSafe(F.col("c"))).select("conv_id", "gaps", "marks")
                   .mapInArrow(_plans, _PLAN), "repair-plans")
    edited = plans.select("conv_id", "marks", "audit").mapInArrow(_edited, _EDITED)
    given = marked.select(F.col("conv_id").alias("c"), F.col("position").alias("p"), F.col("role").alias("old"), "text")
    mended = (edited.join(given, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("position") == F.col("p")), "left")
              .select("conv_id", "place", "position", F.coalesce("role", "old").alias("role"),
                      F.coalesce("text", F.lit("")).alias("text")))
    return plans, mended


def repair_report(turns: DataFrame) -> DataFrame:
    """Each conversation's plan and the SHA-256 of its mended ``role:text`` lines."""
    plans, mended = repair_conversations(turns)
    lines = mended.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
               .mapInArrow(_digests, "c long, repaired_sha256 string"))
    return (plans.drop("marks").join(digests, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
