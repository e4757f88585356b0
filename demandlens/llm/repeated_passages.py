"""Remove passages that an earlier document already has.

A window is a run of consecutive words, and every document's windows get a
Rabin-Karp hash. A window is a repeat if the same words also start in a document
with a smaller id; overlapping repeats merge into maximal intervals, which are
removed from the text.

How it runs: documents are dealt into groups of bounded size. Each group sends
every distinct window hash once, with the smallest document id that has it, so a
passage shared by a third of all documents costs one entry per group. Hash
buckets find the first owner of each hash and tell every other group that it
came later. Windows are equal if their 64-bit hashes are: for ``n`` distinct
windows, about ``n * n / 2**65`` pairs collide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.tables import table, text_bytes
from demandlens.llm.words import Words, covered, pack, scan, unpack, window_hashes

GROUP_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
LAST = np.iinfo(np.int64).max


def _windows(rows: pa.Table, window: int):
    """Words of a group's documents in id order, with their window hashes."""
    rows = rows.append_column("order", pc.fill_null(rows["id"], LAST)).sort_by("order")
    words = scan(rows["text"].combine_chunks())
    hashes, at = window_hashes(words, window)
    owner = rows["order"].to_numpy()[words.text[at]]
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return rows, words, at, owner, distinct, owner[first], which


def _join_kept(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    step = np.zeros(len(words.data) + 1, np.int8)
    step[start] += 1
    step[end + 1] -= 1
    take = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    last = np.flatnonzero(np.diff(text, append=-1))
    take[end[last]] = False  # no space after a text's last word
    data = words.data.copy()
    data[end] = 32
    length = np.bincount(text, end - start + 1, len(words.offsets) - 1).astype(np.int64)
    length[text[last]] -= 1
    offsets = np.concatenate([[0], np.cumsum(length)])
    return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(data[take]))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13) -> DataFrame:
    """Text of every document without the passages of earlier documents.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` (the kept
    words, joined by one space), one row per input row. A null or empty text
    has no words and gives an empty text; one shorter than ``window`` words is
    kept whole. Repeats inside one document stay, as do rows with equal ids; a
    row without an id counts as the last document. Other columns are ignored.
    """
    size = text_bytes(docs, text_col)
    groups = size // GROUP_BYTES + 1
    bits = int(size // BUCKET_BYTES).bit_length()
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(groups)))

    def offer(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        *_, distinct, first_owner, _ = _windows(rows, window)
        bucket = (distinct >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(distinct), np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)] if len(bucket) else [0]
        spans = list(zip(cuts, cuts[1:]))
        return pa.table({
            "bucket": pa.array([bucket[a] for a, _ in spans], pa.int64()),
            "part": pa.array([key[0].as_py()] * len(spans), pa.int64()),
            "hashes": pa.array([pack(distinct[a:b]) for a, b in spans], pa.binary()),
            "owners": pa.array([pack(first_owner[a:b]) for a, b in spans], pa.binary())})

    def came_later(rows: pa.Table) -> pa.Table:
        hashes = [unpack(x, np.uint64) for x in rows["hashes"].to_pylist()]
        owners = np.concatenate([unpack(x, np.int64) for x in rows["owners"].to_pylist()])
        group = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        every = every[order]
        starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        smallest = np.minimum.reduceat(owners[order], starts)
        later = owners[order] > np.repeat(smallest, np.diff(starts, append=len(every)))
        every, group = every[later], group[order][later]
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(len(hashes) + 1))
        told = [i for i in range(len(hashes)) if cuts[i] < cuts[i + 1]]
        return pa.table({
            "part": rows["part"].take(pa.array(told, pa.int64())),
            "hashes": pa.array([pack(every[order[cuts[i]:cuts[i + 1]]]) for i in told], pa.binary())})

    def remove(rows: pa.Table, told: pa.Table) -> pa.Table:
        rows, words, at, owner, distinct, first_owner, which = _windows(rows, window)
        earlier = np.concatenate([np.zeros(0, np.uint64), *(unpack(x, np.uint64) for x in told["hashes"].to_pylist())])
        repeat = np.isin(distinct, earlier, assume_unique=True)[which] | (owner > first_owner[which])
        gone = covered(at[repeat], window, len(words.hash))
        n_words = np.diff(words.first)
        n_gone = np.bincount(words.text[gone], minlength=len(n_words))
        return pa.table({"id": rows["id"], "n_words": n_words.astype(np.int64), "n_removed": n_gone.astype(np.int64),
                         "kept_text": _join_kept(words, ~gone).cast(pa.string())})

    later = dealt.groupBy("part").applyInArrow(
        offer, "bucket long, part long, hashes binary, owners binary").groupBy("bucket").applyInArrow(
        came_later, "part long, hashes binary")
    return dealt.groupBy("part").cogroup(later.groupBy("part")).applyInArrow(
        remove, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document after removing repeated passages."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
