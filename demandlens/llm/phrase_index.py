"""Find test-set phrases in training documents with a positional inverted index.

The index has one row per slice of documents: its distinct words (as hashes) in
order, and for each word the sorted positions where it stands. It is stored once
and can answer any number of searches. A phrase is looked up from its rarest
word: that word's positions, moved to the phrase's start, are kept only where
every other word's list has its offset too. With ``slop``, a word may stand up to
that many words away from its place, which gives proximity matches.

Phrases come in blocks of bounded size, and every index row meets every block,
so neither side has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.tables import saved, table, text_bytes
from demandlens.llm.words import ALPHANUMERIC_FOLDED, covered, pack, scan, slices, unpack

SLICE_BYTES = 2 << 20
PHRASE_BYTES = 4 << 20


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional index of a text column; null texts have no words."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            words = scan(rows["text"], ALPHANUMERIC_FOLDED)
            order = np.argsort(words.hash, kind="stable")
            ordered = words.hash[order]
            starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]]))
            yield pa.record_batch({
                "ids": pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())),
                "first": [pack(words.first.astype(np.int32))],
                "terms": [pack(ordered[starts])],
                "counts": [pack(np.diff(starts, append=len(ordered)).astype(np.int32))],
                "positions": [pack(order.astype(np.int32))]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    built = rows.mapInArrow(index, "ids array<long>, first binary, terms binary, counts binary, positions binary")
    return saved(built.withColumn("slice", F.monotonically_increasing_id()), "phrase-index")


def _phrase_blocks(items: DataFrame, id_col: str, text_col: str, blocks: int) -> DataFrame:
    """Words of the test items in numbered blocks of bounded size."""

    def gather(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words = scan(rows["text"].combine_chunks(), ALPHANUMERIC_FOLDED)
        return pa.table({
            "block": pa.array([key[0].as_py()], pa.int64()), "items": pa.array([rows["id"].to_pylist()], pa.list_(pa.string())),
            "item_first": [pack(words.first.astype(np.int64))], "item_words": [pack(words.hash)]})

    named = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return named.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInArrow(
        gather, "block long, items array<string>, item_first binary, item_words binary")


def find_phrases(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, text_of: np.ndarray,
                 phrases: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases (one row of word hashes each) stand: phrase numbers, first positions and lengths inside the text.

    ``terms`` are the sorted distinct words, ``counts`` and ``positions`` their
    postings and ``text_of`` the text of every position.
    """
    if not len(terms) or not len(phrases):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    which = np.flatnonzero((terms[place] == phrases).all(axis=1))
    place = place[which]
    begin = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    postings = (np.repeat(np.arange(len(terms)), counts) << 32) + positions
    rarity = np.argsort(counts[place], axis=1, kind="stable")
    row = np.arange(len(which))
    rarest = place[row, rarity[:, 0]] if len(which) else row
    many = counts[rarest].astype(np.int64)
    row = np.repeat(row, many)
    offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    found = positions[begin[rarest][row] + offset].astype(np.int64)
    start = found - rarity[row, 0]
    length = phrases.shape[1]
    # Every word is searched in the text of the rarest one only.
    edges = np.searchsorted(text_of, np.arange(text_of[-1] + 2))
    first, end = edges[text_of[found]], edges[text_of[found] + 1]
    inside = (start >= first - slop) & (start + length <= end + slop)
    row, start, first, end = row[inside], start[inside], first[inside], end[inside]
    for k in range(1, length):
        word = rarity[row, k]
        term = place[row, word].astype(np.int64) << 32
        low, high = np.maximum(start + word - slop, first), np.minimum(start + word + slop, end - 1)
        at = np.minimum(np.searchsorted(postings, term + low), len(postings) - 1)
        near = (postings[at] >= term + low) & (postings[at] <= term + high)
        row, start, first, end = row[near], start[near], first[near], end[near]
    begin = np.maximum(start, first)
    return which[row], begin, np.minimum(start + length, end) - begin


def phrase_matches(index: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
                   window: int = 10, slop: int = 0) -> DataFrame:
    """Every indexed document with the test phrases it holds.

    A phrase is ``window`` consecutive words of an item, or the whole item if it
    has fewer; an item without words has none, and one without an id is listed as
    empty text. Returns one row per document: ``id``, ``n_words``, ``hits`` (runs
    of matched words, start and end) and ``items`` (sorted, each once).
    """
    blocks = text_bytes(items, item_text) // PHRASE_BYTES + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # each row holds a whole slice of the texts
                row = batch.slice(k, 1).to_pylist()[0]
                first = unpack(row["first"], np.int32)
                positions = unpack(row["positions"], np.int32)
                terms, counts = unpack(row["terms"], np.uint64), unpack(row["counts"], np.int32)
                text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                hit, found = np.zeros(len(positions), bool), set()
                if row["items"]:
                    item_first, words = unpack(row["item_first"], np.int64), unpack(row["item_words"], np.uint64)
                    size = np.minimum(np.diff(item_first), window)
                    for length in np.unique(size[size > 0]):
                        mine = np.flatnonzero(size == length)
                        starts = [np.arange(item_first[i], item_first[i + 1] - length + 1) for i in mine]
                        owner = np.repeat(mine, [len(s) for s in starts])
                        phrases = words[np.concatenate(starts)[:, None] + np.arange(length)]
                        which, at, inside = find_phrases(terms, counts, positions, text_of, phrases, slop)
                        hit |= covered(at, inside, len(hit))
                        found |= set(zip(text_of[at].tolist(), owner[which].tolist()))
                held = [[] for _ in row["ids"]]
                for text, item in sorted(found):
                    held[text].append(row["items"][item])
                runs = [[] for _ in row["ids"]]
                edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])) | np.isin(np.arange(len(hit) + 1), first))
                for a, b in zip(edge, edge[1:]):
                    if hit[a]:
                        runs[text_of[a]].append({"start": int(a - first[text_of[a]]), "end": int(b - first[text_of[a]])})
                yield pa.record_batch({
                    "slice": pa.array([row["slice"]] * len(runs), pa.int64()), "row": np.arange(len(runs)),
                    "id": pa.array(row["ids"], pa.int64()), "n_words": np.diff(first).astype(np.int64),
                    "hits": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    "items": pa.array(held, pa.list_(pa.string()))})

    met = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = met.join(_phrase_blocks(items, item_id, item_text, blocks), "block", "left").drop("block").mapInArrow(
        search, "slice long, row long, id long, n_words long, hits array<struct<start:long,end:long>>, items array<string>")
    return found.groupBy("slice", "row").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("slice", "row")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents with their number of words inside 10-word phrases of test items."""
    found = phrase_matches(build_index(docs), items)
    # Runs are sorted by start; those of different blocks may overlap.
    union = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda a, h: F.struct(
        (a["n"] + F.greatest(h["end"] - F.greatest(h["start"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(h["end"], a["end"]).alias("end")))["n"]
    return found.select(F.col("id").alias("doc_id"), "n_words", union.alias("n_hit"), "items")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
