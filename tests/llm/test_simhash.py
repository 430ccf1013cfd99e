"""SimHash fingerprints and groups against a plain restatement."""

import random

import xxhash

from fleetlane.llm import graph, simhash


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(150)) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "Two Words", "É é x y z", "a b c " * 3000]
    for b in base:
        words = b.split()
        texts += [b, b.upper()]
        for _ in range(6):  # the texts are made up; near copies replace one word
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i * 3 + 1, t, "x", 7) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string, node int").repartition(4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    fps = {r[0]: plain_fingerprint(r[1]) for r in rows}
    links = [(a, b) for a in fps for b in fps if a < b and (fps[a] ^ fps[b]).bit_count() <= 3]
    want = plain_components(fps, links)
    assert got == {k: (f"{fps[k]:016x}", want[k]) for k in fps}


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "other words entirely here")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]


def test_every_close_pair_shares_a_key(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            b ^= 1 << bit
        rows.append([x - (1 << 64) if x >> 63 else x for x in (a, b)])
    df = spark.createDataFrame(rows, "a long, b long")
    from pyspark.sql import functions as F

    shared = df.select(F.arrays_overlap(simhash.block_keys(F.col("a")), simhash.block_keys(F.col("b"))).alias("x"))
    assert shared.where("x").count() == len(rows)


def test_components_of_random_links(spark):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(60)]
    want = plain_components({x for link in links for x in link}, links)
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "p long, q long")).collect()}
    assert got == {k: v for k, v in want.items() if k != v}
