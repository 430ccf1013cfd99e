"""Cuts between characters, and texts rebuilt from their rearranged form."""

import hashlib
import random

import numpy as np
from corpora import SCHEMA, odd_rows, text

from fleetlane.llm import fill_in_middle
from pyspark.sql import functions as F


def test_character_ends():
    rng = random.Random(1)
    for size in [*range(40), 500]:
        chars = rng.choices(["a", "\0", "é", "中", "🙂", "\n"], k=size)
        data = np.frombuffer("".join(chars).encode(), np.uint8)
        ends = np.append(0, np.cumsum([len(c.encode()) for c in chars], dtype=int))
        units = fill_in_middle.Units(data)
        assert units.offset(np.arange(size + 1)).tolist() == ends.tolist()
        assert units.count(ends).tolist() == list(range(size + 1))


def plain(doc_id, t):
    """One text, cut in Python."""
    t = t or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not t or any(m in t for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(t), "plain", None, None, t
    a, b = sorted(k % (len(t) + 1) for k in h[:2])
    if h[3] % 100 < 20:
        return len(t), "spm", a, b - a, f"<S>{t[b:]}<P>{t[:a]}<M>{t[a:b]}"
    return len(t), "psm", a, b - a, f"<P>{t[:a]}<S>{t[b:]}<M>{t[a:b]}"


def test_rearranged_texts(spark):
    rng = random.Random(2)
    rows = odd_rows() + [(100 + i, text(rng, rng.choice(["aa", "bb"])), "aa", "s", 1, "x", 0) for i in range(100)]
    signs = ["<P>", "<S>", "<", "P>", "<M", ">", "$1", "\\", "🙂", "\r\n", "x"]
    rows += [(300 + i, "".join(rng.choices(signs, [1, 1] + [9] * 9, k=rng.randint(0, 12))), "aa", "s", 1, "x", 0) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = fill_in_middle.rearrange(docs).withColumn("restored", fill_in_middle.restore(F.col("text"), F.col("form"))).collect()
    want = [(r[0], *plain(r[0], r[1]), r[1] or "") for r in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
