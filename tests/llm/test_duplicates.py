"""Line and vector duplicates, source mixing and the whole pipeline."""

import random

import numpy as np
from corpora import SCHEMA, odd_rows, sentence, text

from fleetlane.llm import line_dedup, mixing, simhash, vectors


def test_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(3)
    for _ in range(400):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(2))
        assert line_dedup.edit_distance(a, b) == plain(a, b) <= line_dedup.some_edits(a, b)
    for _ in range(200):
        a = sentence(rng, words=30)
        at = rng.randrange(len(a))
        b = a[:at] + rng.choice(["", "x", "yz "]) + a[at + rng.randint(0, 3) :]
        assert line_dedup.edit_distance(a, b) <= line_dedup.some_edits(a, b) <= 12


def test_line_dedup(spark):
    rng = random.Random(4)
    shared = sentence(rng, words=60)
    near = shared.replace(" ", ", ", 3).upper() + " 17"  # the same but for case, punctuation and numbers
    close = shared[:-2] + "xy."  # a few letters differ
    own = [text(rng) for _ in range(6)]
    texts = [own[0] + "\n" + shared, near + "\n" + own[1], own[2] + "\n" + close + "\n" + own[3], shared, own[4] + "\n--\n" + own[4], own[5]]
    docs = spark.createDataFrame([(i, t, "aa", "s", 1, "x", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = line_dedup.deduplicate(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {
        0: texts[0], 1: own[1], 2: own[2] + "\n" + own[3], 3: "", 4: own[4] + "\n--", 5: own[5]}


def test_lines_with_edits_anywhere_are_found(spark):
    rng = random.Random(6)

    def word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))

    lines, edited = [], []
    for i in range(300):  # made-up words
        line = [word() for _ in range(rng.randint(8, 100))]
        lines.append(" ".join(line))
        if i % 2:  # one letter
            at = rng.randrange(len(lines[-1]))
            edited.append(lines[-1][:at] + "q" + lines[-1][at + 1 :])
        else:  # a word in eight
            for k in rng.sample(range(len(line)), len(line) // 8):
                line[k] = word()
            edited.append(" ".join(line))
    pairs = [line_dedup.similar(a, b, 0.8) for a, b in zip(lines, edited, strict=True)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines + edited)], "doc_id long, text string")
    left = {r.doc_id for r in line_dedup.deduplicate(docs).where("text != ''").collect()}
    assert left >= set(range(300))
    assert sum(300 + i not in left for i in range(300)) >= 0.98 * sum(pairs) > 250


def test_lines_that_differ_in_what_matters_stay(spark):
    lines = ["Page 1", "Page 2", "Page 27", "3 May 2020 12:00", "9 May 1999 08:15", "17 | 4.5 | 9", "17 | 4.6 | 9", "}", " "]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["17 | 4.5 | 9", "Page 3", "}", "page 1"]))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.deduplicate(docs).collect()}
    assert got == {1: "\n".join(lines), 2: "Page 3\npage 1"}


def test_groups_of_lines_match_all_pairs(spark, monkeypatch):
    rng = random.Random(12)
    base = [sentence(rng, rng.choice(["aa", "bb"]), rng.randint(8, 40)) for _ in range(60)]
    lines = list(base)
    for _ in range(240):  # words replaced, dropped or added, also in lines that were edited before
        line = rng.choice(lines).split()
        for _ in range(rng.randint(1, 1 + len(line) // 6)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = [sentence(rng, words=1)[:-1]] * rng.randint(0, 1)
        lines.append(" ".join(line))
    root = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if root[i] != root[j] and line_dedup.similar(a.lower(), b.lower(), 0.8):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    for tile in (line_dedup.TILE, 4):  # the same when crowded runs are compared in blocks
        monkeypatch.setattr(line_dedup, "TILE", tile)
        left = {r.doc_id for r in line_dedup.deduplicate(docs).where("text != ''").collect()}
        assert left >= set(root) and len(left) <= len(set(root)) * 1.05


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 64))
    pick = rng.integers(0, 60, 250)
    scale = rng.choice([0.1, 0.3, 0.38, 0.45], 250)[:, None]
    x = np.concatenate([base, base[pick] + scale * rng.normal(size=(250, 64)), base[:5], base[:1] * 3]).astype(np.float32)
    labels = [int(i) % 2 for i in rng.integers(0, 2, len(x))]
    rows = [(i, v.tolist(), k, "x") for i, (v, k) in enumerate(zip(x, labels, strict=True))]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 64, 1), (1003, [float("nan")] * 64, 1), (1004, [None] * 64, 1),
           (1005, x[0].tolist(), None), (None, x[0].tolist(), 1), (1006, [1.0, 2.0], 1), (1007, [2.0, 4.0], 1)]
    df = spark.createDataFrame(rows + [(*r, "x") for r in odd], "vec_id long, embedding array<float>, label int, node string")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(close, False)
    root = np.arange(len(x))
    while (new := np.minimum(root, np.where(close, root, len(x)).min(axis=1))).tolist() != root.tolist():
        root = new
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(df).collect()}
    want = {i: (int(close[i].sum()), int(root[i]), root[i] == i) for i in range(len(x))}
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
    assert sum(got[i][0] for i in want) >= 0.995 * close.sum() and all(got[i][0] <= want[i][0] for i in want)
    assert all(got[i] == (0, i, True) for i in range(1000, 1006)) and got[None] == (0, None, False)
    assert got[1006] == (1, 1006, True) and got[1007] == (1, 1006, False)
    assert vectors.near_duplicates(df.limit(0)).count() == 0


def test_close_vectors_share_a_cell_at_any_cosine():
    rng = np.random.default_rng(8)
    for cosine in (0.7, 0.8, 0.93, 0.99):
        a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 3000, 64)))
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        met = vectors.cells(vectors.project(a), cosine) == vectors.cells(vectors.project(b), cosine)
        assert met.any(axis=1).mean() > 0.99


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)
    rng = np.random.default_rng(5)
    x = rng.normal(size=64) + 0.02 * rng.normal(size=(90, 64))
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert {(r.n_links, r.component_id) for r in vectors.near_duplicates(df).collect()} == {(89, 0)}


def test_mixing(spark):
    rows = [(i, f"text {i}", "aa", s, 1, "x", i) for i, s in enumerate(["big"] * 6000 + ["small"] * 200 + [None] * 1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["big"] - 1800) < 200 and abs(n["small"] - 3600) < 300 and abs(n[None] - 1800) < 200
    copies = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(np.var(copies) - 18) < 7  # as a Poisson distribution with this mean has
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs.repartition(5), weights).collect()))
    assert mixing.mix(docs.limit(0), weights).count() == 0
    assert mixing.mix(docs, weights.limit(0)).count() == 0


def test_odd_tables(spark):
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    for docs in (odd, odd.limit(0)):
        assert line_dedup.deduplicate(docs).count() == docs.count()
        assert mixing.mix(docs, mixing.tempered_weights(docs)).columns == [*[c for c in docs.columns if c != "copy"], "copy"]
        kept = simhash.representatives(docs)
        assert kept.columns == docs.columns
        ids = [r.doc_id for r in kept.collect()]
        assert len(ids) == len(set(ids))
    assert ids == []
