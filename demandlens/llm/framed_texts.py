"""Texts in seekable compressed frames, and their fill-in-the-middle form.

A text is stored as independent zstandard frames with the running number of characters after each.
To take a part of it, only the frames at its two ends are unpacked; those between are copied as
they are. Frames one after another are a normal zstandard stream, so any tool can read the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.tables import saved, table
from demandlens.llm.words import slices

FRAME_CHARS = 1 << 16
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@lru_cache(maxsize=1)
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


def pack(text: str) -> bytes:
    return _codec()[0].compress(text.encode())


def unpack(frame: bytes) -> bytes:
    return _codec()[1].decompress(frame)


def to_frames(text: str, chars: int) -> tuple[list[bytes], list[int]]:
    """Frames of ``chars`` characters each, and the number of characters up to the end of each."""
    starts = range(0, len(text), chars)
    return [pack(text[a:a + chars]) for a in starts], [min(a + chars, len(text)) for a in starts]


def split_frames(frames: list[bytes], ends: list[int], cuts: list[int]) -> list[list[bytes]]:
    """Cut a framed text at ascending characters into lists of frames. Only frames with a cut inside are unpacked."""
    parts, at = [[] for _ in range(len(cuts) + 1)], 0
    for frame, end in zip(frames, ends):
        inside = [c for c in cuts if at < c < end]
        first = sum(c <= at for c in cuts)
        if inside:
            text = unpack(frame).decode()
            for k, (a, b) in enumerate(zip([at, *inside], [*inside, end])):
                if a < b:
                    parts[first + k].append(pack(text[a - at:b - at]))
        else:
            parts[first].append(frame)
        at = end
    return parts


def stream(frames: list[bytes]) -> Iterator[bytes]:
    """The text's UTF-8 bytes, one frame at a time."""
    return map(unpack, frames)


def store_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chars: int = FRAME_CHARS) -> DataFrame:
    """Every row's text in frames: ``id_col``, ``frames``, ``ends`` and ``marked`` (whether it holds one of ``MARKS``).

    A null text is empty and has no frames. Other columns are ignored.
    """
    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = [to_frames(t, chars) for t in rows["text"].to_pylist()]
            yield pa.record_batch({"id": rows["id"], "frames": pa.array([f for f, _ in found], pa.list_(pa.binary())),
                                   "ends": pa.array([e for _, e in found], pa.list_(pa.int64())), "marked": rows["marked"]})

    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains(text, F.lit(mark))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), marked.alias("marked"))
    return rows.mapInArrow(frame, "id long, frames array<binary>, ends array<long>, marked boolean").withColumnRenamed("id", id_col)


def plan(row_id: int | None, n: int, marked: bool, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> tuple[str, int, int]:
    """Form of a text of ``n`` characters, and the ends of its prefix and middle. It depends on the id, ``n`` and ``seed`` only."""
    digest = hashlib.sha256(f"{seed}:{'' if row_id is None else row_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not n or marked or h[2] % 100 >= 100 - plain_percent:
        return PLAIN, 0, 0
    return SUFFIX_FIRST if h[3] % 100 < suffix_first_percent else PREFIX_FIRST, *sorted((h[0] % (n + 1), h[1] % (n + 1)))


def fill_in_middle(stored: DataFrame, id_col: str = "doc_id", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Move the middle of stored texts to their end, so that a model learns to fill it in.

    Returns ``id_col``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``, the
    frames of the new text. Two characters picked by a hash of the id cut a text in three; each part follows
    its mark, in the order of the form. Empty texts, those that hold a mark, and ``plain_percent`` of the others stay
    as they are. Rows with equal ids are cut alike if equally long; rows without an id count as one id.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {mark: [pack(mark)] for mark in MARKS}
        for batch in batches:
            out = {c: [] for c in ("n", "form", "prefix_chars", "middle_chars", "output")}
            for row_id, frames, ends, marked in zip(*(batch[c].to_pylist() for c in ("id", "frames", "ends", "marked"))):
                n = ends[-1] if ends else 0
                form, a, b = plan(row_id, n, marked, seed, plain_percent, suffix_first_percent)
                if form != PLAIN:
                    before, middle, after = split_frames(frames, ends, [a, b])
                    first = [(PREFIX, before), (SUFFIX, after)]
                    frames = [f for mark, part in [*(first if form == PREFIX_FIRST else first[::-1]), (MIDDLE, middle)] for f in marks[mark] + part]
                for column, value in zip(out.values(), (n, form, None if form == PLAIN else a, None if form == PLAIN else b - a, frames)):
                    column.append(value)
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            yield pa.record_batch([batch["id"], *[pa.array(v, k) for v, k in zip(out.values(), kinds)]], names=["id", *out])

    return stored.withColumnRenamed(id_col, "id").mapInArrow(
        transform, "id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>").withColumnRenamed("id", id_col)


def restored(output: bytes, form: str) -> list[bytes]:
    """The original text, in order, from an output text and its form."""
    if form == PLAIN:
        return [output]
    prefix, suffix, middle = (mark.encode() for mark in MARKS)
    first, second = (prefix, suffix) if form == PREFIX_FIRST else (suffix, prefix)
    before, _, rest = output.removeprefix(first).partition(second)
    after, _, inside = rest.partition(middle)
    return [before, inside, after] if form == PREFIX_FIRST else [after, inside, before]


def digests(transformed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """SHA-256 of every output text, and of the original text rebuilt from it, in place of ``output``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for frames, form in zip(batch["output"], batch["form"].to_pylist()):
                whole, parts = hashlib.sha256(), []
                for part in stream(frames.as_py()):
                    whole.update(part)
                    parts.append(part)
                again = hashlib.sha256()
                for part in restored(b"".join(parts), form):
                    again.update(part)
                found.append((whole.hexdigest(), again.hexdigest()))
            keep = batch.drop_columns(["output"])
            yield pa.record_batch([*keep.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                                  names=[*keep.schema.names, "output_sha256", "restored_sha256"])

    return transformed.withColumnRenamed(id_col, "id").mapInArrow(
        digest, "id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string").withColumnRenamed("id", id_col)


def filled_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of all documents in their fill-in-the-middle form."""
    return digests(fill_in_middle(saved(store_texts(table(spark, folder, "documents")), "frames")))
