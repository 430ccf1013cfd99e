"""Stopping early never changes whether two lines are close enough."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from corpora import sentence

from fleetlane.llm import line_dedup
from fleetlane.llm.line_dedup import edit_distance


def _by_table(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, d in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (c != d))
    return row[-1]


def test_early_stop_keeps_close_distances():
    rng = random.Random(7)
    stopped = 0
    for _ in range(120):
        a = "".join(rng.choices("abcdé ", k=rng.randint(0, 260)))
        b = list(a)
        for _ in range(rng.randint(0, 100)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        b = "".join(b)
        true = _by_table(a, b)
        assert edit_distance(a, b) == true
        for most in (int(0.2 * max(len(a), len(b))), true, max(true - 1, 0)):
            found = edit_distance(a, b, most)
            assert found == true if true <= most else found > most
            stopped += found != true
    assert stopped


def test_many_pairs_at_once_match_single_ones():
    rng = random.Random(5)
    a, b = [], []
    for letters, n in (("abcdé 😀", 1000), ("".join(map(chr, range(200, 700))), 200)):
        for _ in range(n):
            size = rng.choice([rng.randint(0, 40), rng.randint(30, 400), rng.randint(1000, 1600)])
            a.append("".join(rng.choices(letters, k=size)))
            line = list(a[-1])
            for _ in range(int(rng.random() * 0.35 * size)):
                at = rng.randint(0, len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(["", *letters[:3]])
            b.append("".join(line))
    same = line_dedup.are_similar(a, b, 0.8)
    assert same.tolist() == [line_dedup.similar(x, y, 0.8) for x, y in zip(a, b, strict=True)]
    assert 200 < same.sum() < 1100
    assert line_dedup.are_similar([], [], 0.8).tolist() == []


def test_each_pair_is_compared_in_one_common_meeting():
    rng = np.random.default_rng(3)
    lines = [rng.choice(np.arange(-20, 0), rng.integers(1, 12), replace=False) for _ in range(60)]
    padded = np.array([np.pad(m, (0, 12 - len(m))) for m in lines])
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            both = np.intersect1d(a, b)
            of, to = (np.repeat(padded[k : k + 1], len(both), axis=0) for k in (i, j))
            assert line_dedup._compared_here(both, of, to, np.full(len(both), i ^ j)).sum() == (len(both) > 0)


def test_lines_with_a_common_passage_are_not_measured_pair_by_pair(monkeypatch):
    rng = random.Random(8)
    passage = sentence(rng, words=30)
    lines = [f"{passage} {sentence(rng, words=30)}" for _ in range(150)]
    lines += [line[:-9] + "another" for line in lines[:20]]
    lines.sort(key=len)
    same = [(i, j) for j in range(len(lines)) for i in range(j) if line_dedup.similar(lines[i], lines[j], 0.8)]
    calls = []
    monkeypatch.setattr(line_dedup, "edit_distance", lambda *a: calls.append(a) or edit_distance(*a))
    n = len(lines)
    batch = pa.RecordBatch.from_arrays([pa.array([7] * n), pa.array(range(n)), pa.array(lines), pa.array([[7]] * n)],
                                       ["meeting", "line", "text", "meetings"])
    links = [(a, b) for out in line_dedup._verified(0.8)(iter([batch])) for a, b in zip(*out.to_pydict().values(), strict=True)]

    def smallest(pairs):
        root = list(range(n))
        for i, j in pairs:
            root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
        return root

    assert smallest(links) == smallest(same) != list(range(n))
    assert len(calls) < n


def test_long_lines_with_little_in_common_are_not_measured(monkeypatch):
    rng = random.Random(9)
    lines = sorted(("".join(rng.choices("abcdefghijklmnop ", k=rng.randint(2800, 3000))) for _ in range(40)), key=len)
    measured = []
    monkeypatch.setattr(line_dedup, "are_similar", lambda a, b, least: measured.extend(a) or np.zeros(len(a), bool))
    n = len(lines)
    batch = pa.RecordBatch.from_arrays([pa.array([7] * n), pa.array(range(n)), pa.array(lines), pa.array([[7]] * n)],
                                       ["meeting", "line", "text", "meetings"])
    assert not sum(len(out) for out in line_dedup._verified(0.8)(iter([batch])))
    assert len(measured) < n


def test_long_lines_edited_all_over_have_enough_pieces_in_common():
    rng = random.Random(10)
    a, b = [], []
    for _ in range(300):
        a.append("".join(rng.choices("abcdefghijklmnop ", k=rng.randint(800, 4000))))
        line = list(a[-1])
        for at in rng.sample(range(len(line)), int(0.18 * len(line))):
            line[at] = "z"
        b.append("".join(line))
    x, y = line_dedup._pieces(a), line_dedup._pieces(b)
    both, n, m = (np.bitwise_count(p).sum(axis=1, dtype=int) for p in (x & y, x, y))
    assert (both >= line_dedup._least_common(n, m, 0.9 * 0.8**6)).mean() > 0.99


def test_lines_meet_only_where_a_run_stands_at_about_the_same_place():
    def row(line, place):
        return {"key": 1, "line": line, "length": 400, "around": 7 << 20 | 9 << 8 | place}

    batch = pa.RecordBatch.from_pylist([row(1, 10), row(2, 20), row(3, 200), row(4, 210), row(5, 120)], pa.schema(
        [("key", pa.int64()), ("line", pa.int64()), ("length", pa.int32()), ("around", pa.int32())]))
    met = [out.to_pydict() for out in line_dedup._meetings(0.8)(iter([batch]))]
    groups = {}
    for meeting, line in zip(met[0]["meeting"], met[0]["line"], strict=True):
        groups.setdefault(meeting, set()).add(line)
    assert sorted(map(sorted, groups.values())) == [[1, 2], [3, 4]]
