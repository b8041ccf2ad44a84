"""Small documents with the cases that every operator must stand. All texts, addresses, numbers, secrets and
labels in these tests are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, node string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words)) + "."


def edited(text: str, seed: int, changes: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def table(spark, texts: list, ids: list | None = None):
    """Documents with columns that clash with names the operators use."""
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en", None if n % 5 == 4 else f"s{n % 3}", len(t or ""), "x", "y", "z") for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def texts() -> list:
    base = prose(1, 120)
    return [
        *(prose(seed, 60 + seed) for seed in range(2, 20)), base, base, *(edited(base, s, 1 + s % 5) for s in range(12)),
        "", None, " \n\t ", "one two", "one  two", "a", prose(99, 9000), "x" * 50_000, "é 🙂 ü", "�\x00 b",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with a repeated row, a repeated id and a missing id."""
    ids: list = list(range(len(texts)))
    return table(spark, [*texts, texts[0], texts[1], texts[2]], [*ids, 0, 5, None])


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
