"""Group near-duplicate documents by MinHash with sequential Bayesian verification.

Each document is a set of word shingles. Documents with equal sets form one class,
and only its first document is compared further. MinHash bands put similar sets
into common buckets. A candidate pair's signatures are compared batch by batch: as
soon as the posterior probability that the similarity reaches the threshold falls
below the chosen miss probability, the pair is dropped. Every survivor is verified
on the full sets.

No bucket is expanded into all its pairs. First every member meets the bucket's
best-connected member, which settles groups around a common original. Only buckets
that still hold several components are compared further, in blocks of bounded size,
and only across components. So every bucket pair is linked, known to be
connected, or ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.components import connected_components
from demandlens.llm.tables import join_counted, saved, table
from demandlens.llm.words import ANY_WORD_FOLDED, mix, scan, slices, window_hashes

BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
BATCH = 24
MISS = 1e-6
BLOCK = 2048
CHUNK = 64
#: Text whose shingles are found at once.
TEXT_BYTES = 1 << 20
_A = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    words = scan(texts, ANY_WORD_FOLDED)
    count = np.diff(words.first)
    hashes, at = window_hashes(words, size)
    for length in range(1, size):
        short, where = window_hashes(words, length)
        whole = count[words.text[where]] == length
        hashes, at = np.concatenate([hashes, short[whole]]), np.concatenate([at, where[whole]])
    order = np.argsort(at, kind="stable")
    cuts = np.searchsorted(at[order], words.first)
    hashes = hashes[order]
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]


def sets_of(rows: pa.Table, size: int) -> list[np.ndarray]:
    """Shingle sets of a table's texts, found in slices so that only the sets of all rows are held at once."""
    return [s for part in slices(rows.to_batches(), "text", TEXT_BYTES) for s in shingle_sets(part["text"], size)]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets have ``percent`` or more of their union in common."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 4096):
        np.minimum(low, (short[k:k + 4096, None] * _A).min(axis=0), out=low)
    return low


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """Equal hashes that a pair needs after each batch to stay a candidate.

    With ``m`` of ``n`` equal and a uniform prior, the similarity reaches ``t``
    with the probability of at most ``m`` successes in ``n + 1`` trials of chance ``t``.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def may_be_similar(a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Numbers of the row pairs whose signatures pass every batch."""
    left, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, m in enumerate(least):
        cut = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (a[left, cut] == b[left, cut]).sum(axis=1)
        left, equal = left[equal >= m], equal[equal >= m]
    return left


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    weight = np.uint64(BAND_ROWS * 2 + 1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", TEXT_BYTES):
            sets = shingle_sets(rows["text"], size)
            signs = np.stack([signature(s) for s in sets])
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for k in range(BAND_ROWS):
                keys = mix(keys * weight + signs[:, k::BAND_ROWS])
            yield pa.record_batch({
                "id": rows["id"], "n_shingles": np.array([len(s) for s in sets], np.int64),
                "set_key": [np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() for s in sets],
                "signature": [s.tobytes() for s in signs],
                "bands": pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), BANDS).cast(pa.list_(pa.int64()))})

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_key binary, signature binary, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Pairs with the same ``b`` are checked in chunks, so ``b``'s text travels
    once per chunk and no task holds all its partners.
    """
    def confirm(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_pylist()
        sets = sets_of(rows, size)
        one, links = sets[ids.index(key[0].as_py())], []
        for i, other in zip(ids, sets):
            if i != key[0].as_py() and similar(one, other, percent):
                links.append(i)
        return pa.table({"a": pa.array(links, pa.int64()), "b": pa.array([key[0].as_py()] * len(links), pa.int64())})

    pairs = saved(pairs, "pairs")
    counts = saved(pairs.groupBy("b").agg(F.count("*").alias("n")), "counts")
    chunked = saved(join_counted(pairs, counts, "b", "n", pairs.count()).select(
        "a", "b", F.pmod(F.xxhash64("a"), F.ceil(F.col("n") / CHUNK)).alias("chunk")), "chunks")
    needed = chunked.select("b", "chunk", F.col("a").alias("id")).union(
        chunked.select("b", "chunk", F.col("b").alias("id")).distinct())
    return needed.join(texts, "id").select("b", "chunk", "id", "text").groupBy("b", "chunk").applyInArrow(
        confirm, "a long, b long")


def _leader_pairs(members: DataFrame, sketches: DataFrame, rows: int, least: list[int]) -> DataFrame:
    """Every bucket member with its bucket's best-connected member, if their signatures allow."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("sign_a", "sign_b"))
            yield batch.select(["a", "b"]).take(pa.array(may_be_similar(a, b, least)))

    links = members.groupBy("id").agg(F.sum("n").alias("links"))
    leaders = saved(members.join(links, "id").groupBy("bucket").agg(
        F.max(F.struct("links", -F.col("id"))).alias("top"), F.first("n").alias("size")).select(
        "bucket", (-F.col("top.col2")).alias("b"), "size"), "leaders")
    led = join_counted(members.select("bucket", "id"), leaders, "bucket", "size", rows)
    pairs = saved(led.where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "pairs")
    counts = pairs.groupBy("b").agg(F.count("*").alias("n"))
    signs = sketches.select("id", "signature")
    signed = saved(counts.join(signs.toDF("b", "sign_b"), "b"), "leaders")
    with_b = join_counted(pairs, signed, "b", "n", pairs.count())
    return with_b.join(signs.toDF("a", "sign_a"), "a").select("a", "b", "sign_a", "sign_b").mapInArrow(prune, "a long, b long")


def _remaining_links(members: DataFrame, linked: DataFrame, sketches: DataFrame, texts: DataFrame, least: list[int],
                     size: int, percent: int) -> DataFrame:
    """Links between different components of one bucket.

    Members are compared and verified in pairs of blocks, so a document's text travels once per
    block pair and only links come out. A pair with several common buckets is handled in the first.
    """
    group = ["bucket", "low", "high"]

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        bucket, low, high = (k.as_py() for k in key)
        signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        bands = np.array(rows["bands"].to_pylist(), np.int64)
        ids, component, block = (rows[c].to_numpy() for c in ("id", "component", "block"))
        found = [np.zeros((2, 0), np.int64)]
        for i in np.flatnonzero(block == low):
            others = np.flatnonzero((component != component[i]) & (block == high) & ((ids > ids[i]) | (low != high)))
            near = others[may_be_similar(np.broadcast_to(signs[i], (len(others), HASHES)), signs[others], least)]
            near = near[bands[i, (bands[near] == bands[i]).argmax(axis=1)] == bucket]
            found.append(np.stack([np.full(len(near), ids[i]), ids[near]]))
        pairs = np.concatenate(found, axis=1)
        n = int(pairs.size > 0)
        return pa.table({**{c: pa.array([v] * n, pa.int64()) for c, v in zip(group, (bucket, low, high))},
                         "pairs": pa.array([pairs.tobytes()] * n, pa.binary()), "ids": pa.array([np.unique(pairs)] * n, pa.list_(pa.int64()))})

    def confirm(found: pa.Table, rows: pa.Table) -> pa.Table:
        sets = dict(zip(rows["id"].to_pylist(), sets_of(rows, size)))
        above, links = {i: i for i in sets}, []

        def top(i: int) -> int:
            while above[i] != i:
                above[i] = i = above[above[i]]
            return i

        for packed in found["pairs"].to_pylist():
            for a, b in np.frombuffer(packed, np.int64).reshape(2, -1).T.tolist():
                if top(a) != top(b) and similar(sets[a], sets[b], percent):
                    above[top(a)] = top(b)
                    links.append((a, b))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    placed = members.where("n > 2").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = placed.join(mixed.select("bucket"), "bucket", "left_semi").withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        "bucket", "id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = saved(dealt.join(sketches.select("id", "signature", "bands"), "id").groupBy(*group).applyInArrow(
        compare, "bucket long, low long, high long, pairs binary, ids array<long>"), "pairs")
    of = [f"of_{c}" for c in group]
    needed = found.select(*[F.col(c).alias(o) for c, o in zip(group, of)], F.explode("ids").alias("id")).join(texts, "id")
    return found.select(*group, "pairs").groupBy(*group).cogroup(needed.groupBy(*of)).applyInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document, linking those with a Jaccard similarity of ``percent`` or more.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept`` (true for that document). A null or wordless text has no
    shingles and no links. Words ignore the case of A-Z. Rows with equal ids count as
    one document. Other columns are ignored. A pair at the threshold stays out of
    all common buckets with a probability below 1 in 10,000.
    """
    least = least_matches(percent / 100)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    sketches = saved(_sketches(rows, shingle_words), "sketches")
    classes = saved(sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.count("*").alias("n")), "classes")
    n = sketches.count()
    banded = sketches.join(classes.select("set_key", "id"), ["set_key", "id"], "left_semi").select(
        "id", F.explode("bands").alias("bucket"))
    buckets = saved(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "counts")
    members = saved(join_counted(banded, buckets, "bucket", "n", n * BANDS), "buckets")
    texts = saved(rows.join(members.select("id").distinct(), "id", "left_semi"), "candidates")

    links = saved(_confirmed(_leader_pairs(members, sketches, n * BANDS, least), texts, shingle_words, percent), "links")
    linked = connected_components(links)
    more = saved(_remaining_links(members, linked, sketches, texts, least, shingle_words, percent), "links")
    if not more.isEmpty():
        linked = connected_components(linked.toDF("a", "b").union(more))

    named = saved(classes.join(linked, "id", "left").select("set_key", "n", F.coalesce("component", "id").alias("component_id")), "named")
    columns = ["id", "n_shingles", "component_id"]
    out = join_counted(sketches.where("n_shingles > 0").select("id", "n_shingles", "set_key"), named, "set_key", "n", n).select(
        *columns).union(sketches.where("n_shingles = 0").select("id", "n_shingles", "id").toDF(*columns))
    return out.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)
