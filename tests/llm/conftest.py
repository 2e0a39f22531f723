"""Small document tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, part int, key string"


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdeö", k=rng.randint(1, 6))) for _ in range(words)]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Random texts with shared passages, near copies, exact copies and odd cases."""
    rng = random.Random(5)
    passage, out = sentence(rng, 60), []
    for i in range(40):
        words = sentence(rng, rng.randint(1, 200))
        if i % 4 == 0:
            at = rng.randrange(len(words))
            words[at:at] = passage[rng.randint(0, 10) : rng.randint(35, 60)]
        out.append("".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in words))
    base = sentence(rng, 300)
    for i in range(12):
        copy = list(base)
        copy[rng.randrange(300)] = f"new{i}"
        copy[rng.randrange(300)] = f"other{i}"
        out.append(" ".join(copy).upper() if i % 2 else " ".join(copy))
    lines = ["Same Line", " same line\t", "kept"]
    return [*out, *["\n".join([f"own {i}", *lines[: i % 3 + 1], ""]) for i in range(15)], None, "", " \n ", "one", "one", "a b c d", "A b c D", "\u00a0x", "y " * 50_000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves; the last row is there twice."""
    rows = [(i, t, "aa" if i % 2 else None, [None, "s1", "s2", "s3"][i % 4], "r", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
