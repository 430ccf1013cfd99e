"""Conversation repair against a plain dynamic program, and its reports on odd rows."""

import hashlib
import random
import re

from fleetlane.llm import conversations


def plain(turns, start=0):
    """Cheapest edits of turns marked as in ``cheapest``: least cost, then least letters, over all ways."""
    fits = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    after = {0: 2, 1: 2, 2: 3, 3: 2}

    def with_inserts(ways):
        for _ in range(3):
            for s, (c, e) in list(ways.items()):
                ways[after[s]] = min(ways.get(after[s], (10**9, "")), (c + 2, e + "I"))
        return ways

    ways = {start: (0, "")}
    for t in turns:
        new = {}
        for s, (c, e) in with_inserts(ways).items():
            moves = [(s, 3, "D")]
            if t != "-":
                moves += [(fits[s, t.lower()], t.isupper(), "K")] if (s, t.lower()) in fits else []
                moves += [(after[s], 2 + t.isupper(), "R")]
            for to, cost, letter in moves:
                new[to] = min(new.get(to, (10**9, "")), (c + cost, e + letter))
        ways = new
    return min(path for s, path in with_inserts(ways).items() if s in (0, 3))


def test_search_finds_the_first_cheapest_edits():
    rng = random.Random(1)
    for _ in range(1500):
        turns = "".join(rng.choices("suaSUAx-", [1, 5, 5, 1, 2, 2, 1, 2], k=rng.randint(0, 12)))
        ((cost, edits),) = conversations.cheapest(turns, 0, True).values()
        assert (cost, edits) == plain(turns), turns


def test_long_conversations_are_searched_in_parts(monkeypatch):
    rng = random.Random(2)
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    for part in (1, 2, 5, 16):
        monkeypatch.setattr(conversations, "PART", part)
        for size in [*range(8), 40, 64, 90] * 6:
            turns = "".join(rng.choices("suaSUAx-", [1, 9, 9, 1, 2, 2, 1, 2], k=size))
            rows = [(1, i, roles.get(t.lower(), "user"), f"t{i}", "blank" if t == "-" else "truncated" if t.isupper() else None)
                    for i, t in enumerate(turns)]
            edits = list(conversations._edits(iter(rows)))
            assert "".join(e[1] for e in edits) == plain(turns)[1]
            assert re.fullmatch("(s?(ua)+)?", "".join(e[2][0] for e in edits if e[1] != "D"))
            assert [e[4][1] for e in edits if e[4]] == list(range(size))


def test_report_and_repair(spark):
    rows = [  # conversations made up for the test
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 4, "assistant", "Hel"),
        (3, None, None, None), (3, 5, "assistant", " \n"),
        (4, 1, "assistant", "Yes. \n"), (4, 1, "assistant", "Yes. \n"), (4, None, "", "So?"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, copy string")
    got = {r[0]: tuple(r)[1:] for r in conversations.report(turns.repartition(5)).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 0, 1, 1, 1, 4, "KDK", sha("user:Hi!", "assistant:Hel")),
        3: (0, 2, 0, 0, 1, 6, "DD", sha()),
        4: (0, 0, 1, 0, 2, 5, "RKD", sha("user:So?", "assistant:Yes. \n")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?", "assistant:Me."))}
    mended = conversations.repair(turns).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(r)[1:] for r in mended] == [
        (0, "K", None, 0, "user", "Hi!"), (1, "D", "duplicate", 1, None, None), (2, "K", "truncated", 4, "assistant", "Hel")]
    assert conversations.report(turns.limit(0)).count() == conversations.repair(turns.limit(0)).count() == 0
