"""Quality rules learned as a decision list, as plain column expressions.

Rules such as ``symbol_share >= 0.08 and upper_share >= 0.31`` are learned one
after another from labelled documents: each one grows by the threshold that
separates best, is pruned on documents it did not grow on, and takes the bad
documents it covers away before the next one starts.  Counting, learning and
applying the rules are DataFrame and SQL functions throughout.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane.sources.tables import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# Steps that a share is cut into, rules in a list, and conditions in a rule.
STEPS = 64
MAX_RULES = 8
MAX_CONDITIONS = 3
# A rule must be right on this share of the pruning documents it covers.
PRECISION = 0.9

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"


def _let(value: Column, use) -> Column:
    """Compute ``value`` once and hand it to ``use``, which may refer to it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match a one-character pattern."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeated(words: Column, window: int) -> Column:
    """Words that lie in a run of ``window`` words found more than once."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(runs: Column) -> Column:
        # places of equal runs stand next to each other after sorting
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            twice = F.filter(s, lambda x, k: (F.get(s, k - 1).h == x.h) | F.coalesce(F.get(s, k + 1).h == x.h, F.lit(False)))
            return F.array_sort(F.transform(twice, lambda x: x.i))

        def cover(at: Column) -> Column:
            return F.aggregate(F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(window)), F.lit(window))),
                               F.lit(0), lambda a, b: a + b)

        return _let(_let(placed, places), cover)

    return F.when(F.size(words) <= window, 0).otherwise(
        _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))).cast("long")


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts of every row's text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in an eight-word run found twice or more, first
    included), then the counts that only rules use.  A null text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select("doc_id", text.alias("text"))
    parts = base.select(
        "doc_id", "text",
        F.filter(F.split("text", _SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"))
    return parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - _matches(F.col("text"), _SPACE)).cast("long").alias("word_chars"),
        _matches(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated(F.col("words"), WINDOW).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        _matches(F.col("text"), r"\p{Lu}").alias("n_upper"),
        _matches(F.col("text"), r"[0-9]").alias("n_digits"),
        _matches(F.col("text"), r"[.,;:!?]").alias("n_stops"))


def base_failed() -> Column:
    """Texts too short to judge, or mostly made of repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def measures() -> dict[str, Column]:
    """Shares that rules set thresholds on, from 0 to 1."""
    def share(a: str, b: str) -> Column:
        return F.least(F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)), F.lit(1.0))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "distinct_word_share": share("n_distinct_words", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "stop_share": share("n_stops", "word_chars"),
        "word_length": F.least(F.coalesce(F.try_divide(F.col("word_chars"), F.col("n_words")), F.lit(0.0)) / 32, F.lit(1.0)),
    }


# A condition is (measure, step, above): the measure is at least step / STEPS, or below it.
Condition = tuple[str, int, bool]


def _step(measure: Column) -> Column:
    """Steps get wider with the value, as small shares tell more than large ones."""
    return F.floor(F.sqrt(measure) * STEPS).cast("int")


def _holds(rule: list[Condition], steps: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, [steps[m] >= s if above else steps[m] < s for m, s, above in rule])


def _any(rules: list[list[Condition]], steps: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a | b, [_holds(r, steps) for r in rules], F.lit(False))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Bad documents kept, times the information gained about each of them."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn(stats: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn an ordered list of rules for bad documents from all labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null labels are
    skipped).  Two thirds of the documents grow rules, the rest prunes them.
    Every step is one aggregation to a row per measure and step, so what comes
    back to the driver does not depend on the number of documents.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    table = materialize(stats.sparkSession, stats.where(~base_failed()).join(known, "doc_id").select(
        *[_step(m).alias(name) for name, m in measures().items()], (F.col("quality") == 0).cast("int").alias("bad"),
        (F.crc32(F.concat(F.lit("prune"), F.col("doc_id").cast("string"))) % 3 == 0).alias("prunes"),
    ).groupBy(*measures(), "bad", "prunes").agg(F.count("*").alias("n")), "rule_statistics")
    steps = {name: F.col(name) for name in measures()}
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        left = table.where(~_any(rules, steps))
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            now = left.where("not prunes")
            best = _best_condition(now.where(_holds(rule, steps)) if rule else now)
            if best is None:
                break
            rule.append(best)
        rule = _prune(left.where("prunes"), rule, steps)
        if not rule:
            break
        rules.append(rule)
    return rules


def _best_condition(rows: DataFrame) -> Condition | None:
    names = list(measures())
    cells = rows.select("bad", "n", F.posexplode(F.array(*names)).alias("m", "step")).groupBy("m", "step").agg(
        F.sum(F.col("bad") * F.col("n")).alias("bad"), F.sum((1 - F.col("bad")) * F.col("n")).alias("good")).collect()
    all_bad, all_good = (sum(getattr(c, k) for c in cells if c.m == 0) for k in ("bad", "good"))
    best, condition = 1e-9, None
    if not all_bad or not all_good:
        return None
    for m, name in enumerate(names):
        bad = good = 0
        for c in sorted((c for c in cells if c.m == m), key=lambda c: c.step):
            for above, b, g in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                gain = _gain(b, g, all_bad, all_good)
                if gain > best:
                    best, condition = gain, (name, c.step, above)
            bad, good = bad + c.bad, good + c.good
    return condition


def _prune(rows: DataFrame, rule: list[Condition], steps: dict[str, Column]) -> list[Condition]:
    """The beginning of the rule that does best on documents it did not grow on; empty if none is right often enough."""
    if not rule:
        return []
    sums = rows.agg(*[F.coalesce(F.sum(F.when(_holds(rule[: k + 1], steps) & (F.col("bad") == bad), F.col("n"))), F.lit(0))
                      for k in range(len(rule)) for bad in (1, 0)]).first()
    worth = [(b - g) / (b + g) if b + g else -1.0 for b, g in zip(sums[::2], sums[1::2], strict=True)]
    k = max(range(len(rule)), key=lambda k: (round(worth[k], 3), -k))
    return rule[: k + 1] if worth[k] >= 2 * PRECISION - 1 and sums[2 * k] >= 3 else []


def verdict(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that finds a document bad, from one; null if none does."""
    steps = {name: _step(m) for name, m in measures().items()}
    return F.coalesce(*[F.when(_holds(rule, steps), F.lit(k)) for k, rule in enumerate(rules, 1)], F.lit(None).cast("int"))


def describe(rules: list[list[Condition]]) -> list[str]:
    """The rules in words, with thresholds on the measures themselves."""
    return [" and ".join(f"{m} {'>=' if above else '<'} {(s / STEPS) ** 2:.4g}" for m, s, above in rule) for rule in rules]


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules and apply them to every row of ``docs``.

    Returns the columns of :func:`statistics`, ``base_failed``, ``rule`` (the
    first rule that applies) and ``kept``: false if the base check failed or a
    rule applies.  Empty and null texts fail the base check.  Without usable
    labels there are no rules, and the base check decides alone.
    """
    stats = materialize(docs.sparkSession, statistics(docs), "text_statistics")
    rules = learn(stats, labels)
    return stats.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
