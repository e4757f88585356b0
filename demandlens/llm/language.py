"""Identify the languages of a text, also where it changes inside the text.

Every word gets a score per language from its byte trigrams. The word's script
narrows the candidates to languages that use it. A Viterbi pass over the words
then finds the best labels when each change of language costs a penalty, so single
odd words don't break a span. A document's language is the one that labels most
of its letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandlens.llm.tables import table
from demandlens.llm.words import Alphabet, Words, scan, slices

LETTERS = Alphabet(bytes([*range(97, 123), *range(128, 256)]), fold_case=True)
LETTER = re.compile(r"[^\W\d_]")
BUCKETS = 1 << 15
SWITCH = 20.0
FOREIGN_SCRIPT = -50.0
UNKNOWN = "und"
#: First code points of script ranges: Latin, Greek, Cyrillic, Hebrew, Arabic, scripts of
#: India and South-East Asia, other, Kana, Han, Hangul.
SCRIPTS = (0x00, 0x380, 0x400, 0x580, 0x600, 0x800, 0x1000, 0x3000, 0x4000, 0xB000)
#: The script range of a character by the first byte of its UTF-8 form; 0 inside a character.
LEAD = np.zeros(256, np.uint8)
LEAD[[*range(97, 123), *range(0xC3, 0xF5)]] = 1
for _number, _first in enumerate(SCRIPTS[1:], 2):
    LEAD[chr(_first).encode()[0]:0xF5] = _number


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams, and the scripts each language uses."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def _trigrams(words: Words) -> np.ndarray:
    """Bucket of the three bytes around every byte; bytes outside words count as space."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[~LETTERS.is_word] = 32
    data = np.concatenate([[32], fold[words.data], [32]]).astype(np.uint32)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def _scripts(words: Words) -> np.ndarray:
    """Script range of every word: the highest of its letters."""
    fold = LEAD.copy()
    fold[65:91] = 1
    if not len(words.start):
        return np.zeros(0, np.uint8)
    return np.maximum.reduceat(fold[words.data], words.start)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          rows_per_language: int = 1500) -> LanguageModel:
    """Count trigrams and scripts per language on labelled texts.

    Uses about ``rows_per_language`` rows of each language, chosen by a hash of the
    id (all, if there are fewer). The counts are summed in Spark; what reaches the driver
    has one row per language and bucket.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    share = F.create_map(*[F.lit(x) for k, v in counts.items() for x in (k, min(1.0, rows_per_language / v))])
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            words = scan(rows["text"], LETTERS)
            at, script = _trigrams(words), _scripts(words)
            owner = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
            inside = LETTERS.is_word[words.data]
            lang = np.array(rows["lang"].to_pylist(), object)
            for name in sorted(set(lang)):
                mine = lang == name
                n = np.concatenate([np.bincount(at[inside & mine[owner]], minlength=BUCKETS),
                                    np.bincount(script[mine[words.text]], minlength=len(SCRIPTS) + 1)])
                held = np.flatnonzero(n)
                yield pa.record_batch({"lang": [name] * len(held), "bucket": held, "n": n[held]})

    total = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(total["lang"].to_pylist()))
    n = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    n[total["bucket"].to_numpy(), [languages.index(x) for x in total["lang"].to_pylist()]] = total["n"].to_numpy()
    grams, scripts = n[:BUCKETS] + 0.5, n[BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts >= np.maximum(1, 0.01 * scripts.sum(axis=0)))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """One row per word with its log probability in each language."""
    total = np.zeros((len(words.data) + 1, len(model.languages)))
    np.cumsum(model.trigrams[_trigrams(words)], axis=0, out=total[1:])
    scores = total[words.end] - total[words.start]
    allowed = model.scripts[_scripts(words)]
    return scores + np.where(allowed | ~allowed.any(axis=1, keepdims=True), 0, FOREIGN_SCRIPT)


def best_labels(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Most likely language number of every word if each change costs ``switch``."""
    best = int(scores.sum(axis=0).argmax())
    gain = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [best]], axis=0)])
    # A path of two or more runs has one change less than runs, so at least half a change per run. One label is
    # optimal if no run of words gains more than that from another.
    if (gain[1:] - np.minimum.accumulate(gain[:-1], axis=0)).max() <= switch / 2:
        return np.full(len(scores), best)
    now, back = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(now)
        leader, floor = now.index(top), top - switch
        back.append([k if x >= floor else leader for k, x in enumerate(now)])
        now = [max(x, floor) - top + s for x, s in zip(now, row)]
    label, labels = now.index(max(now)), []
    for came in reversed(back):
        labels.append(label)
        label = came[label]
    return np.array(labels[::-1])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", switch: float = SWITCH,
             carry: Sequence[str] = ()) -> DataFrame:
    """Language of every row, with the spans of each language.

    Returns ``id_col``, ``language``, ``score`` (the share of letters, 0 to 1, in words of that
    language) and ``spans`` (language, first word, end word). A null text, one without a
    letter, or an empty model gives ``und``, 0 and no spans. Columns named in ``carry`` come back in a struct ``row``,
    which saves joining the result with long texts; others are ignored.
    """
    size = max(1 << 16, (4 << 20) // max(4, len(model.languages)))
    kind = pa.list_(pa.struct([("language", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    inside = text_col in carry  # then the text travels once, in its row

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if inside:
            batches = (b.append_column("text", b["row"].field(text_col)) for b in batches)
        for rows in slices(batches, "text", size):
            words = scan(rows["text"], LETTERS)
            scores, length = word_scores(words, model), words.end - words.start
            out = []
            for text, a, b in zip(rows["text"].to_pylist(), words.first, words.first[1:]):
                if a == b or not model.languages or not LETTER.search(text):
                    out.append((UNKNOWN, 0.0, []))
                    continue
                labels = best_labels(scores[a:b], switch)
                letters = np.bincount(labels, length[a:b])
                edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), int(b - a)]
                spans = [{"language": model.languages[labels[s]], "start": s, "end": e} for s, e in zip(edges, edges[1:])]
                out.append((model.languages[letters.argmax()], float(letters.max() / letters.sum()), spans))
            language, score, spans = zip(*out)
            yield pa.record_batch({"id": rows["id"], "language": pa.array(language), "score": pa.array(score), "spans": pa.array(spans, kind),
                                   **({"row": rows["row"]} if carry else {})})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), *([] if inside else [F.col(text_col).alias("text")]),
                       *([F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row")] if carry else []))
    schema = StructType.fromDDL("id long, language string, score double, spans array<struct<language:string,start:long,end:long>>")
    return rows.mapInArrow(label, StructType(schema.fields + [f for f in rows.schema.fields if f.name == "row"])).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """The quarter of rows that training leaves out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")
