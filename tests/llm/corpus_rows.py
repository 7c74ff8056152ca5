"""Small invented texts for the corpus jobs; every name, number and key in them is made up for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"


def lower(text: str | None) -> str:
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    syllables = ["ka", "lo", "mi", "été", "ru", "sen", "ta", "vo", "x1", "Zu"]
    return " ".join("".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(words))


def near(text: str, seed: int, changes: int) -> str:
    words, chance = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[chance.randrange(len(words))] = f"new{chance.randrange(1000)}"
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """Null, blank, one-word, repeated, very long and non-ASCII texts, exact and near copies."""
    first = prose(1, 300)
    return [None, "", "  \n\t ", "word", "word", "WORD", "é", first, first, None,
            *(near(first, i, 1 + i % 12) for i in range(40)), prose(2, 30_000), "a" * 5000, "ab " * 900,
            "no-blanks-" * 2000, *(prose(100 + i, 5 + 3 * i) for i in range(40)), "tie tie tie tie", "tie tie tie tie"]


def documents(spark, texts: list[str | None]):
    """A table of documents with an extra column whose name other tables use too."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"src{i % 4}", None, "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def smallest_reachable(ids, links) -> dict[int, int]:
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}
