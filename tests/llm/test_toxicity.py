"""The clause grammar on symbols and texts, and held-out accuracy. All words and texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from demandlens.llm import toxicity as tox


def read(*symbols):
    """Attacks that the grammar gives out for a clause."""
    state, out = 0, []
    for symbol in symbols:
        state, given = tox.GRAMMAR[state, symbol]
        if given in tox.ATTACKS:
            out.append(given)
    return out


def test_the_grammar_tells_how_an_attack_stands_in_its_clause():
    o = tox.OTHER
    assert read(o, tox.INSULT, o) == [tox.INSULT]
    assert read(tox.TARGET, o, tox.INSULT) == [tox.AIMED] and read(tox.INSULT, o, tox.TARGET) == [tox.INSULT, tox.AIMED]
    assert read(tox.NEGATION, o, tox.INSULT) == [tox.DENIED] and read(tox.NEGATION, o, o, o, o, tox.INSULT) == [tox.INSULT]
    assert read(tox.REPORT, o, o, o, o, o, tox.INSULT) == [tox.QUOTED]
    assert read(tox.HARM, o, tox.TARGET) == [tox.THREAT] and read(tox.HARM, o, o, o, tox.TARGET) == []
    assert read(tox.NEGATION, tox.HARM, tox.TARGET) == [tox.DENIED] and read(tox.HARM) == []


def test_composed_machine_equals_its_parts_one_after_another():
    rng = random.Random(1)
    parts = [tox.machine(n, step) for n, step in ((4, tox.threats), (5, tox.denials), (2, tox.reports), (3, tox.aims))]
    for _ in range(200):
        symbols = [rng.randrange(10) for _ in range(12)]
        states, state = [0] * 4, 0
        for symbol in symbols:
            state, got = tox.GRAMMAR[state, symbol]
            for k, part in enumerate(parts):
                states[k], symbol = part[states[k], symbol]
            assert got == symbol


def test_clauses_are_scored_one_by_one():
    count = tox.attack_counter([b"blorg", b"znar"], np.array([2.0, 3.0]))
    got = count(pa.array(["A Blorgish thing.", "blorg blorg! znar; you znar", None, "", "not a blorg. blorg", "they kill. you", "kill you", "abblorg"]))
    assert got.tolist() == [[2, 0, 0, 0, 0], [5, 0, 3, 0, 0], [0] * 5, [0] * 5, [2, 0, 0, 2, 0], [0] * 5, [0, 5, 0, 0, 0], [0] * 5]


def test_stems_with_endings_and_whole_words():
    counts = {"zna": (9, 1), "znar": (9, 0), "blo": (50, 0), "blor": (50, 0), "blorg": (50, 0), "blorga": (20, 0), "blorgu": (20, 0)}
    assert tox.choose_stems(counts) == ["blorg", "znar"]


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 6)))
    rows, labels = [], []
    for i in range(1200):
        words = [word() for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(["vexgob", "vexgobs", "kwigly"])
        rows.append((i, " ".join(words) + ".", "clash"))
        labels.append((i, int(toxic)))
    rows += [(5000, None, "x"), (5001, "", "x"), (5002, "12 ?!", "x"), (None, "vexgob kwigly", "x"), (5003, "word " * 200_000, "x")]
    folder = tmp_path_factory.mktemp("toxic")
    spark.createDataFrame(rows, "doc_id long, text string, attacks string").write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_held_out_documents_and_odd_rows(spark, labelled):
    got = {r.doc_id: r for r in tox.toxic_documents(spark, labelled).collect()}
    assert len(got) == 1205 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got.values())
    test = [r for i, r in got.items() if i is not None and i < 1200 and r.held_out]
    assert len(test) > 300 and sum(r.predicted == int(r.doc_id % 5 == 0) for r in test) >= 0.99 * len(test)
    assert [got[i].predicted for i in (5000, 5001, 5002, 5003, None)] == [0, 0, 0, 0, 1]


def test_no_labels_and_no_rows(spark, documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = tox.train(documents, none)
    assert model.stems == [] and tox.score_toxicity(documents, model).where("score >= 0.7").count() == 0
    assert tox.score_toxicity(no_documents, tox.train(no_documents, none)).collect() == []
