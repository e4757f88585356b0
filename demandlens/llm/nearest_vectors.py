"""Nearest neighbours with randomly rotated one-bit codes.

Every vector is moved to the centre of the data, normalised and rotated at random;
its code keeps one sign bit per dimension. Two correction scalars per vector (its
length, and how well the bits match the rotated vector) turn the product of code and
query into an estimate of the distance with an error bound. Only vectors whose bound
can reach a query's nearest are measured exactly.

Equal vectors are stored once with their smallest ids, which is all that a search can
return. The index is cut into slices of bounded size. A task holds one slice, and all
queries pass it in blocks, so the queries are repeated and the larger index never is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.tables import saved, table

INDEX_ROWS = 8192
QUERY_ROWS = 1024
#: A task holds 2 ** SLICE_BITS index blocks at once, at most.
SLICE_BITS = 3
CENTRE_ROWS = 10_000
#: Error bound in standard deviations.
CERTAINTY = 4.0


def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix for a dimension in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length and match of every vector."""
    moved = vectors - centre
    length = np.linalg.norm(moved, axis=1)
    turned = (moved / np.maximum(length, 1e-30)[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    match = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.maximum(match, 1e-6)


def distance_bounds(codes: np.ndarray, length: np.ndarray, match: np.ndarray, queries: np.ndarray,
                    centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of squared distances, one row per query."""
    size = queries.shape[1]
    moved = queries - centre
    far = np.linalg.norm(moved, axis=1)
    turned = (moved / np.maximum(far, 1e-30)[:, None]).astype(np.float32) @ rotation(size)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    product = (turned @ signs.T) / (np.sqrt(size) * match)
    error = CERTAINTY * np.sqrt(np.maximum(1 - match ** 2, 0) / max(size - 1, 1)) / match + 1e-5
    scale = 2 * far[:, None] * length
    estimate = far[:, None] ** 2 + length ** 2 - scale * product
    return estimate - scale * error, estimate + scale * error


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of equal dimension, without null, zero and non-finite ones."""
    for batch in batches:
        lists = batch["vector"]
        size = np.diff(lists.offsets.to_numpy())
        size[~np.array(lists.is_valid())] = 0
        for n in np.unique(size[size > 0]):
            rows = np.flatnonzero(size == n)
            vectors = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, n)
            good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
            yield batch["id"].to_numpy()[rows[good]], vectors[good]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance.

    Both tables have ``id_col`` and ``vector_col``. A query never finds its own id. Returns
    ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (the exact distance); ties go to
    the smaller id. Vectors that are null, zero, or hold null or non-finite values take no
    part, and only vectors of the same dimension are compared. Queries that share an id
    share one list, with the nearest to any of them. Other columns are ignored.
    """
    named = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _usable(batches):
            held: dict[bytes, list[int]] = {}
            for i, v in sorted(zip(ids.tolist(), (v.tobytes() for v in values))):
                some = held.setdefault(v, [])
                if len(some) <= k:
                    some.append(i)
            yield pa.record_batch({"vector": list(held), "ids": pa.array(held.values(), pa.list_(pa.int64()))})

    points = saved(named(vectors).mapInArrow(distinct, "vector binary, ids array<long>").groupBy("vector").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")), "vectors")
    share = CENTRE_ROWS / max(points.count(), 1)
    sample = points.select("vector").where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < share * (1 << 20)).toArrow()["vector"].to_pylist()
    centres = {n: np.mean([np.frombuffer(v) for v in sample if len(v) == 8 * n], axis=0) for n in {len(v) // 8 for v in sample}}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, ids = batch["vector"].to_pylist(), batch["ids"].to_pylist()
            for n in {len(v) // 8 for v in every}:
                mine = [i for i, v in enumerate(every) if len(v) == 8 * n]
                for a in range(0, len(mine), INDEX_ROWS):
                    rows = mine[a:a + INDEX_ROWS]
                    data = b"".join(every[i] for i in rows)
                    codes, length, match = encode(np.frombuffer(data).reshape(-1, n), centres.get(n, np.zeros(n)))
                    yield pa.record_batch({"size": [n], "codes": [codes.tobytes()], "length": [length.tobytes()], "match": [match.tobytes()],
                                           "vectors": [data], "ids": pa.array([[ids[i] for i in rows]], pa.list_(pa.list_(pa.int64())))})

    def gather(rows: pa.Table) -> pa.Table:
        blocks = list(_usable(rows.combine_chunks().to_batches()))
        return pa.table({"size": pa.array([v.shape[1] for _, v in blocks], pa.int64()), "vectors": [v.tobytes() for _, v in blocks],
                         "ids": pa.array([i.reshape(-1, 1).tolist() for i, _ in blocks], pa.list_(pa.list_(pa.int64())))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
            if row["slice"] != current:
                held, current = [], row["slice"]
            n = row["size"]
            values = np.frombuffer(row["vectors"]).reshape(-1, n)
            if not row["asked"]:
                codes = np.frombuffer(row["codes"], np.uint8).reshape(len(values), -1)
                held.append((values, row["ids"], codes, np.frombuffer(row["length"]), np.frombuffer(row["match"])))
                continue
            best: list[list[tuple[float, int]]] = [[] for _ in values]
            for points, ids, codes, length, match in (part for part in held if part[0].shape[1] == n):
                low, high = distance_bounds(codes, length, match, values, centres.get(n, np.zeros(n)))
                reach = np.partition(high, k, axis=1)[:, k] if len(points) > k else np.full(len(values), np.inf)
                for q, (own,) in enumerate(row["ids"]):
                    known = best[q][-1][0] ** 2 * (1 + 1e-9) if len(best[q]) == k else np.inf
                    near = np.flatnonzero(low[q] <= min(reach[q], known))
                    exact = np.sqrt(((points[near] - values[q]) ** 2).sum(axis=1))
                    if len(near) > k:
                        kept = exact <= np.partition(exact, k)[k]
                        near, exact = near[kept], exact[kept]
                    best[q] = sorted(best[q] + [(d, i) for d, at in zip(exact.tolist(), near) for i in ids[at] if i != own])[:k]
            found = [(own, i, d) for (own,), some in zip(row["ids"], best) for d, i in some]
            yield pa.record_batch({"query_id": pa.array([f[0] for f in found], pa.int64()), "id": pa.array([f[1] for f in found], pa.int64()),
                                   "score": pa.array([f[2] for f in found], pa.float64())})

    blocks = queries.count() // QUERY_ROWS + 1
    asked = named(queries).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInArrow(
        gather, "size long, vectors binary, ids array<array<long>>")
    # The id counts up inside a partition, so a slice is a few neighbouring blocks.
    built = saved(points.mapInArrow(index, "size long, codes binary, length binary, match binary, vectors binary, ids array<array<long>>").withColumn(
        "slice", F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)), "vector-index")
    slices = built.select("slice").distinct()  # one number for many megabytes of vectors
    met = built.withColumn("asked", F.lit(False)).unionByName(
        asked.crossJoin(F.broadcast(slices)).withColumn("asked", F.lit(True)), allowMissingColumns=True)
    found = met.repartition("slice").sortWithinPartitions("slice", "asked").mapInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
