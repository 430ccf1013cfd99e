"""Small corpora that the tests make up; every text in them is invented."""

import random

SYLLABLES = {"aa": "ka lo mi ta re no su".split(), "bb": "üsch brö zwei grä pfu ßen täch".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, row int"


def sentence(rng, lang="aa", words=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def text(rng, lang="aa", lines=4):
    return "\n".join(sentence(rng, lang, rng.randint(8, 16)) for _ in range(lines))


def odd_rows():
    """Nulls in every column, empty and long texts, repeated ids and rows, other columns with common names."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\t\n "), (4, "x"), (None, "a text without an id"), (None, None), (5, long),
            (6, "the same row twice"), (6, "the same row twice"), (7, "one id"), (7, "two texts"), (8, "\n" * 500 + "end"),
            (9, "🙂 中文 é <|endoftext|> don't ¿?"), (10, "5 5 5 !!! ???")]
    return [(i, t, None if k % 3 else "aa", None if k % 4 else "s", None, "other", k) for k, (i, t) in enumerate(rows)]
