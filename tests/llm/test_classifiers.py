"""Classifiers on held-out texts of made-up corpora, and on odd tables."""

import random

import pyarrow as pa
import pytest
from corpora import SCHEMA, odd_rows, sentence, text

from fleetlane.llm import language, line_quality, rules, toxicity
from fleetlane.llm.corpus import fold


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        lang = "aa" if i % 2 else "bb"
        body, good, toxic = text(rng, lang), int(i % 3 > 0), int(i % 5 == 0)
        if not good:  # made-up junk: shouting with symbols, or one word again and again
            body = body.upper().replace(" ", "%% ") if i % 2 else "\n".join(" ".join([w] * 9) for w in body.split()[:12])
        if toxic:  # "grumpf" stands for an insult
            body += "\nGrumpf you, " + sentence(rng, lang)
        docs.append((i, body, lang, "s", len(body), "x", 0))
        labels.append((i, good, toxic))
    return spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def right(scored, labels, column, predicted="predicted"):
    rows = scored.where(fold(4) == 2).join(labels, "doc_id").select(column, predicted).collect()
    return sum(a == b for a, b in rows) / len(rows)


def test_line_quality(labelled):
    docs, labels = labelled
    model = line_quality.train(docs, labels, fold(4) != 2)
    assert right(line_quality.score_documents(docs, model), labels, "quality") > 0.97
    good, bad = sentence(random.Random(8)), "$$$ ### %%% BUY!!! ### $$$"
    quality, lines = model.judge(pa.array(["\n".join([good, good.replace("a", "o"), "", bad, bad + "!"]), None]))
    assert lines[0].tolist() == [3, 4] and 0.3 < quality[0] < 0.95 and quality[1] == 0


def test_chain_marginals_match_enumeration():
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    x, text_of = rng.normal(size=(6, 2)), np.array([0, 0, 0, 0, 1, 1])
    model = line_quality.Model(rng.normal(size=2), rng.normal(size=(2, 2)))
    got, pairs = model.marginals(x, text_of)
    weight, want = 0.0, np.zeros(6)
    for y in itertools.product((0, 1), repeat=6):
        score = (x @ model.weights) @ y + sum(model.pair[y[i], y[i + 1]] for i in (0, 1, 2, 4))
        weight, want = weight + np.exp(score), want + np.exp(score) * np.array(y)
    assert np.allclose(got, want / weight) and np.isclose(pairs.sum(), 4)


def test_toxicity(labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels, fold(4) != 2)
    assert right(toxicity.score_documents(docs, model), labels, "toxic") > 0.97
    assert len(model.keys) < 200  # few of the thousands of n-grams have a weight
    kept = toxicity.remove_toxic(docs, model)
    assert kept.columns == docs.columns and 470 <= kept.count() <= 490


def test_training_toxicity_needs_little_memory():
    import tracemalloc

    import numpy as np

    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 2**20, 20_000)).astype(np.uint64) for _ in range(200)]
    labels = np.arange(200) % 2.0
    for i in range(0, 200, 2):
        rows[i] = rows[i][rows[i] != 77]
        rows[i + 1] = np.union1d(rows[i + 1], [np.uint64(77)])
    tracemalloc.start()
    model = toxicity.fit(rows, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 77 in model.keys and model.weights[model.keys == 77] > 0
    assert peak < 3 * sum(r.nbytes for r in rows)


def test_language(labelled):
    docs, _ = labelled
    model = language.train(docs.where(fold(4) != 2))
    assert right(language.predict(docs, model), docs, "lang", "lang_pred") == 1
    nats = model.entropy(pa.array(["talomi", "TALOMI", "talomi 👍", "", None, "123", "👍🏽 🙂"]))
    assert nats[0].tolist() == nats[1].tolist() == nats[2].tolist() and (nats[3:] != nats[3:]).all()
    assert (model.entropy(pa.array(["𐐀𐐁"])) > 0).all()  # letters, though none that the corpus has


def test_language_limits_come_from_all_texts(spark):
    import numpy as np

    rng = random.Random(5)
    texts = [sentence(rng, "aa", rng.randint(1, 9)) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert abs(model.limits[0] - np.quantile(model.entropy(pa.array(texts))[:, 0], language.ACCEPTED)) < 0.002


def test_language_probabilities_sum_to_one(labelled):
    import numpy as np

    model = language.train(labelled[0])
    letters = model.grams[0]
    for context in ("  k", "omi", "zzz"):
        packed = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        total = np.exp(model.logs(letters + np.uint64(packed))).sum(axis=0)
        assert (total > 0.9).all() and (total < 1.01).all()


def plain_statistics(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    many = {r for r in runs if runs.count(r) > 1} if len(runs) < 3000 else set()
    again = {j for i, r in enumerate(runs) if r in many for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_rule_statistics_match_a_plain_count(spark):
    rng = random.Random(4)
    texts = [r[1] for r in odd_rows() if r[1] is None or len(r[1]) < 10_000]
    for _ in range(60):
        some = [rng.choice("a b c d".split()) for _ in range(rng.randint(0, 40))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t", "\x0b", "# "]) for w in some + some[:12]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
           for r in rules.statistics(df).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_rules(labelled, spark):
    docs, labels = labelled
    judged = rules.judge(docs, labels).join(labels, "doc_id").where("not base_failed")
    assert judged.where("kept = (quality = 1)").count() > 0.97 * judged.count()
    nothing = rules.judge(docs, labels.limit(0))
    assert nothing.where("kept = base_failed").count() == 0


def test_odd_tables(spark, labelled):
    _, labels = labelled
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    odd_labels = labels.unionAll(spark.createDataFrame([(None, 1, None), (1, None, 1), (2, 0, 0)], labels.schema))
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert line_quality.score_documents(docs, line_quality.train(docs, odd_labels)).where("score between 0 and 1").count() == n
        assert toxicity.score_documents(docs, toxicity.train(docs, odd_labels)).where("score between 0 and 1").count() == n
        found = language.predict(docs, language.train(docs))
        assert found.where("score between 0 and 1").count() == n
        assert rules.judge(docs, odd_labels).where("kept is not null").count() == n
    assert found.count() == 0
    unknown = {r.doc_id for r in language.predict(odd, language.train(odd)).where("lang_pred = 'und'").collect()}
    assert unknown == {1, 2, 3, 10, None}
