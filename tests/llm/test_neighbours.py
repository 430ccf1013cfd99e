"""Nearest vectors against all products."""

import numpy as np

from fleetlane.llm import neighbours


def test_lookups_find_every_code_within_the_radius():
    random = np.random.default_rng(1)
    codes = random.integers(0, 1 << 63, 3000, dtype=np.uint64) & random.integers(0, 1 << 63, 3000, dtype=np.uint64)
    index = neighbours.Index(codes)
    for radius in (0, 1, 7, 8, 13, 22, 31):
        for code in codes[:20]:
            assert index.within(code, radius).tolist() == np.flatnonzero(np.bitwise_count(codes ^ code) <= radius).tolist()


def test_neighbours_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS", 900)
    monkeypatch.setattr(neighbours, "QUERIES", 60)
    random = np.random.default_rng(3)
    x = random.normal(size=(3000, 48)) * random.uniform(0.5, 2, (3000, 1))
    x[:1500] += 3 * x[random.integers(1500, 3000, 1500)]
    x = np.append(x, x[:40], axis=0).astype(np.float32)
    odd = [(9000, None), (9020, []), (9040, [0.0] * 48), (9060, [float("inf")] * 48), (9080, [None] * 48), (None, x[0].tolist()),
           (9100, [1.0, 2.0]), (9101, [3.0, 4.0]), (9102, [0.0, -1.0]), (7, x[7].tolist())]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(*r, 1) for r in odd],
                                 "vec_id long, embedding array<float>, vector int")
    got = {}
    for r in neighbours.nearest(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got.pop(9100) == [(9101, 11.0), (9102, -2.0)]
    assert sorted(got) == list(range(0, len(x), 20))
    hits = 0
    for query, found in got.items():
        score = x.astype(float) @ x[query].astype(float)
        score[query] = -np.inf
        assert len(found) == 20 and found == sorted(found, key=lambda f: (-f[1], f[0]))
        assert np.allclose([s for _, s in found], score[[i for i, _ in found]])
        hits += len({i for i, _ in found} & set(np.argsort(-score, kind="stable")[:20].tolist()))
    assert hits >= 0.95 * 20 * len(got)
    assert neighbours.nearest(rows.limit(0), rows).count() == neighbours.nearest(rows, rows.limit(0)).count() == 0
