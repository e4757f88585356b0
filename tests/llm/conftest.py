"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id string, size int, n int, part int, bucket string"


def _texts() -> list[str | None]:
    """Invented words: exact and near copies, shared passages and lines, empty and long texts."""
    rng = random.Random(7)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(1, 7)))
    sentence = lambda n, letters="abcdefgh": " ".join(word(letters) for _ in range(n))
    shared = "\n".join(sentence(12) for _ in range(4))
    long_line = sentence(14)
    out: list[str | None] = [None, "", " \n\t ", "One", "one", "two words", "TWO words", "x" * 5000, "a b c " * 3000, "?! 12"]
    for k in range(30):
        lines = [sentence(rng.randint(3, 20), "abcdefgh" if k % 2 else "nopqrstué") for _ in range(6)]
        if k % 3 == 0:
            lines[2:2] = shared.split("\n")
        if k % 4 == 0:
            lines.append(long_line)
        out.append("\n".join(lines))
    for k in (12, 12, 15, 20):
        out.append(out[k])
    for k in range(12):
        words = out[14].split(" ")
        for _ in range(k // 2 + 1):
            words[rng.randrange(len(words))] = word("xyz")
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="session")
def documents(spark):
    rows = [(i * 3, t, (None, "aa", "bb")[0 if i % 7 == 0 else 1 + i % 2], None if i % 5 == 0 else f"s{i % 4}", "clash", 1, 2, 3, "clash")
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text for r in documents.collect()}
