"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Others are mended by deleting turns, inserting empty
ones or changing roles.  Iterative deepening finds the edits: a depth-first
search under a bound on the cost, which rises until a path is found.  Edits
are tried in alphabetical order, so of several cheapest repairs the first is
taken.  States that failed are remembered with what was left to spend.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Characters that a text can end with without having ended.
SPACES = " \t\n\x0b\x0c\r"

# What a conversation holds so far: nothing, a system turn, an open question, or an answer.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
_SOUND = {EMPTY, ANSWERED}
_FITS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
# The role that goes on from each state, and where it leads.
_NEXT = {EMPTY: ("user", ASKED), SYSTEM: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
# Turns searched at once.  Longer conversations are searched part by part, from and to every state.
PART = 16
# Two insertions and a deletion make up for any difference between two states.
_CATCH_UP = 7
_ROWS = 4096


@lru_cache(1 << 16)
def cheapest(turns: str, start: int, whole: bool) -> dict[int, tuple[int, str]]:
    """Cost and letters of the first cheapest edits from ``start``, by the state that they end in.

    A turn is the initial of its role, in upper case if it is truncated, or
    ``-`` if it must go.  If ``whole``, only the cheapest sound end is
    returned; else all that can still matter, without insertions at the end.
    """
    least = [0]
    for t in reversed(turns):
        least.append(least[-1] + (3 if t == "-" else t.isupper()))
    least.reverse()
    found: dict[int, tuple[int, str]] = {}
    goals = [_SOUND] if whole else [{s} for s in range(4)]
    failed: list[dict[tuple[int, int], int]] = [{} for _ in goals]

    def search(goal: int, i: int, state: int, left: int) -> tuple[int, str] | None:
        if left < least[i] or failed[goal].get((i, state), -1) >= left:
            return None
        if i == len(turns) and state in goals[goal]:
            return state, ""
        moves = []
        turn = turns[i : i + 1]
        if turn:
            moves.append((DELETE, i + 1, state, 3))
        if turn or whole:
            moves.append((INSERT, i, _NEXT[state][1], 2))
        if turn and turn != "-":
            if (state, turn.lower()) in _FITS:
                moves.append((KEEP, i + 1, _FITS[state, turn.lower()], int(turn.isupper())))
            moves.append((REROLE, i + 1, _NEXT[state][1], 2 + turn.isupper()))
        for letter, *to, cost in moves:
            if rest := search(goal, *to, left - cost):
                return rest[0], letter + rest[1]
        failed[goal][i, state] = left
        return None

    bound = least[0]
    while not found or not whole and bound <= min(found.values())[0] + _CATCH_UP:
        for goal in range(len(goals)):
            if (goal not in found or whole) and (end := search(goal, 0, start, bound)):
                found[end[0]] = bound, end[1]
        bound += 1
    return found


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(conv_id, edit, role, text, row)`` of every edit in order; ``row`` is null for inserted turns."""
    for conv_id, turns in groupby(rows, lambda r: r[0]):
        paths, held, state = {EMPTY: (0, "")}, [], EMPTY
        while paths:
            part = list(islice(turns, PART))
            # a turn that must go needs no text any more
            held += [(*r[:3], None, r[4]) if r[4] in (BLANK, DUPLICATE) else r for r in part]
            marks = "".join(_mark(r) for r in part)
            last = len(part) < PART
            ends: dict[int, tuple[int, str]] = {}
            for start, (cost, letters) in paths.items():
                for end, (more, further) in cheapest(marks, start, last).items():
                    ends[end] = min(ends.get(end, (float("inf"), "")), (cost + more, letters + further))
            if last:
                paths, settled = {}, min(ends.values())[1]
            else:
                low = min(ends.values())[0]
                ends = {end: path for end, path in ends.items() if path[0] <= low + _CATCH_UP}
                settled = os.path.commonprefix([letters for _, letters in ends.values()])
                paths = {end: (cost - low, letters[len(settled) :]) for end, (cost, letters) in ends.items()}
            done = 0
            for letter in settled:
                row = None if letter == INSERT else held[done]
                done += letter != INSERT
                role, text = (None, None) if letter == DELETE else (row[2], row[3]) if row else (None, "")
                if letter == KEEP:
                    state = _FITS[state, row[2][:1]]
                elif letter != DELETE:
                    role, state = _NEXT[state]
                yield conv_id, letter, role, text, row
            held = held[done:]


def _mark(row: tuple) -> str:
    _, _, role, _, fault = row
    if fault in (BLANK, DUPLICATE):
        return "-"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial.upper() if fault == TRUNCATED else initial


def _reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation: its faults, what the repair costs, its edits and a hash of the result."""
    for conv_id, edits in groupby(_edits(rows), lambda e: e[0]):
        faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        first = turn = before = None
        distinct = illegal = cost = 0
        letters, digest, joint = [], hashlib.sha256(), ""
        for _, letter, role, text, row in edits:
            letters.append(letter)
            cost += {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}[letter]
            if row:
                if row[4]:
                    faults[row[4]] += 1
                    cost += row[4] == TRUNCATED and letter != DELETE
                if row[1] is not None:
                    first = row[1] if first is None else first
                    distinct += row[1] != turn
                    turn = row[1]
                illegal += before is not None and before + row[2][:1] not in ("su", "ua", "au")
                before = row[2][:1]
            if letter != DELETE:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        gaps = 0 if first is None else turn - first + 1 - distinct
        yield conv_id, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def _numbered(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, edits in groupby(_edits(rows), lambda e: e[0]):
        for place, (conv_id, letter, role, text, row) in enumerate(edits):
            yield conv_id, place, letter, row and row[4], row and row[1], role, text


def _stream(turns: DataFrame, run, schema: str) -> DataFrame:
    """Run over the turns of whole conversations in order, a few thousand rows at a time."""

    def batches(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in arriving for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out = run(rows)
        while some := list(islice(out, _ROWS)):
            yield pa.RecordBatch.from_pylist([dict(zip(target.names, row, strict=True)) for row in some], target)

    kinds = {"long": pa.int64(), "string": pa.string()}
    target = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))])
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), _known("role"), _known("text")).repartition("conv_id")
    # the partitioning by conversation serves the window as well
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    said = F.rtrim("text", F.lit(SPACES))
    fault = F.when(said == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(
        ~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    return rows.withColumn("copy", copy).sortWithinPartitions("conv_id", "turn", "role", "text", "copy").select(
        "conv_id", "turn", "role", "text", fault.alias("fault")).mapInArrow(batches, schema)


def _known(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)


def repair(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation sound, in order.

    Takes ``conv_id, turn, role, text`` and ignores other columns.  Returns
    ``conv_id``, ``place`` (number of the edit), ``edit``, ``fault`` and
    ``turn`` of the turn that it applies to, and the ``role`` and ``text``
    after it.  Rows whose edit isn't ``D`` are the repaired conversation.

    ======  =====================================  ====
    edit    what it does                           cost
    ======  =====================================  ====
    ``D``   delete a turn                             3
    ``I``   insert an empty user/assistant turn       2
    ``K``   keep a turn                               0
    ``R``   make it a user/assistant turn             2
    ======  =====================================  ====

    Turns whose first fault is ``blank`` (no text but white space) or
    ``duplicate`` (same role and text as an earlier one) must go; a
    ``truncated`` one (no full stop, exclamation or question mark at its end)
    costs 1 more if it stays.

    Turns are taken in order of ``turn``, null first, then role and text.  A
    null role or text is a single space, and rows without a conv_id make up
    one conversation.  A role counts by its first letter, so an empty one fits
    nowhere.  A conversation is one task's work, but is read as a stream: of a
    very long one, only the part that isn't decided yet is held.
    """
    return _stream(turns, _numbered, "conv_id long, place long, edit string, fault string, turn long, role string, text string")


def report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and how :func:`repair` mends it.

    ``gaps`` (turn numbers left out), ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (adjacent turns whose roles can't follow
    each other), ``cost``, ``audit`` (the edits' letters) and
    ``repaired_sha256`` of the repaired turns as lines ``role:text``.
    """
    return _stream(turns, _reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                    "cost long, audit string, repaired_sha256 string")
