"""Tokenize documents into files that can be searched without unpacking them.

Documents are sorted by id into ranges. Each task tokenizes its range and writes
shard files: a wavelet matrix of the token ids, plus the documents' ids and lengths.
A table of the finished files says which to read, so files of lost or repeated task
attempts are never used.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.tables import saved, table, text_bytes
from demandlens.llm.wavelet import read_shard, write_shard
from demandlens.llm.words import Alphabet, scan, slices
from demandlens.session import fresh_dir, join_path

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
RANGE_BYTES = 32 << 20
#: Tokens of one file. Whoever writes or reads a file holds all its tokens several times.
SHARD_TOKENS = 1 << 20
#: Bytes of text encoded at once. The tokenizer and the table of known pieces need about 40 times as much memory.
ENCODED_BYTES = 1 << 18
#: Texts whose pieces are letter runs, single digits and runs of other signs: ASCII without
#: apostrophes (they can begin a piece such as 's) and the letters of Latin-1.
PLAIN = re.compile(r"[\t-\r -&(-~À-ÖØ-öø-ÿ]*")
PIECES = Alphabet(bytes([*range(97, 123), *range(128, 256)]), fold_case=True, single=bytes(range(48, 58)),
                  other=bytes(b for b in range(33, 127) if not chr(b).isalnum()))


class CachedTokenizer:
    """Encodes texts, but most pieces of them only once.

    The vocabulary splits texts into pieces that it encodes on their own. For plain
    texts the pieces are found here and looked up in a table of fixed size; new ones
    go through the tokenizer in bulk. Other texts go through it whole.
    """

    SLOT_BITS, WIDTH = 18, 12
    SLOTS = 1 << SLOT_BITS

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(path)
        self.pieces = Tokenizer.from_file(path)
        self.pieces.normalizer = None
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.array([(self.whole.id_to_token(i) or "").endswith("</w>") for i in range(self.whole.get_vocab_size())])
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.length = np.zeros(self.SLOTS, np.uint8)
        self.tokens = np.zeros((self.SLOTS, self.WIDTH), np.uint16)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces one after another, and how many each has."""
        chunks = [" ".join(pieces[i:i + 1000]) for i in range(0, len(pieces), 1000)]
        found = self.pieces.encode_batch_fast(chunks, add_special_tokens=False)
        tokens = np.concatenate([np.array(e.ids, np.uint16) for e in found])
        return tokens, np.diff(np.flatnonzero(self.ends[tokens]), prepend=-1)

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = scan(texts, PIECES)
        slot = (words.hash >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        length = np.where(self.keys[slot] == words.hash, self.length[slot], 0).astype(np.int64)
        missed = np.flatnonzero(length == 0)
        rows = self.tokens[slot]
        out = np.zeros(0, np.uint16)
        if len(missed):
            new, first, which = np.unique(words.hash[missed], return_index=True, return_inverse=True)
            data = words.data.tobytes()
            tokens, size = self._encode_pieces([data[words.start[i]:words.end[i]].decode().lower() for i in missed[first]])
            begin = np.cumsum(size) - size
            length[missed] = size[which]
            small = size <= self.WIDTH
            row = np.zeros((len(new), self.WIDTH), np.uint16)
            at = np.arange(self.WIDTH)
            inside = (at < size[:, None]) & small[:, None]
            row[inside] = tokens[(begin[:, None] + at)[inside]]
            rows[missed] = row[which]
            place = (new >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
            free = small & (self.length[place] == 0)
            self.keys[place[free]], self.length[place[free]], self.tokens[place[free]] = new[free], size[free], row[free]
            # Two new pieces can share a free slot: keep only whole entries.
            clash = free & (self.keys[place] != new)
            self.length[place[clash]] = 0
            self.keys[place[clash]] = 0
        total = np.concatenate([[0], np.cumsum(length)])
        out = np.zeros(total[-1], np.uint16)
        short = length <= self.WIDTH
        out[np.repeat(short, length)] = rows[(np.arange(self.WIDTH) < length[:, None]) & short[:, None]]
        for i in np.flatnonzero(~short):
            k = np.searchsorted(new, words.hash[i])
            out[total[i]:total[i + 1]] = tokens[begin[k]:begin[k] + size[k]]
        return out, np.diff(total[words.first])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each followed by the end mark, and the lengths with it."""
        strings = pc.fill_null(texts, "").to_pylist()
        plain = np.array([bool(PLAIN.fullmatch(t)) and "<|" not in t for t in strings], bool)
        length, parts = np.zeros(len(strings), np.int64), [np.zeros(0, np.uint16)]
        rest = np.flatnonzero(~plain)
        encoded = self.whole.encode_batch_fast([strings[i] for i in rest], add_special_tokens=False) if len(rest) else []
        tokens, length[plain] = self._encode_plain(texts.filter(pa.array(plain)))
        length[rest] = [len(e.ids) for e in encoded]
        total = np.concatenate([[0], np.cumsum(length + 1)])
        out = np.full(total[-1], END_OF_DOCUMENT, np.uint16)
        body = np.repeat(plain, length + 1)
        body[total[1:] - 1] = False
        out[body] = tokens
        for i, e in zip(rest, encoded):
            out[total[i]:total[i + 1] - 1] = e.ids
        return out, length + 1


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> CachedTokenizer:
    return CachedTokenizer(path)


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Ids, lengths and tokens of the rows of all batches, for a little text at a time."""
    for rows in slices(batches, "text", ENCODED_BYTES):
        tokens, length = _tokenizer(vocabulary).encode(rows["text"])
        yield rows["id"].to_pylist(), length, tokens


def _filesystem(uri: str):
    """The Arrow file system of a folder, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_dir: str | None = None, order: Column | None = None) -> DataFrame:
    """Tokenize a text column into shard files below ``path``, in ascending order of ids or of ``order``.

    Returns one row per finished file: ``file``, ``first_id``, ``last_id``, ``tokens`` and
    ``start`` (tokens in all files before it). A null text is empty and has only the end
    mark. Rows without an id come first. Other columns are ignored.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    root, place = _filesystem(path)
    root.create_dir(place, recursive=True)  # also for a table without rows, whose tasks write nothing

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, folder = _filesystem(path)
        target.create_dir(folder, recursive=True)
        ids, lengths, tokens = [], [], []

        def finish() -> pa.RecordBatch:
            name, every = f"{uuid.uuid4().hex}.tokens", np.concatenate(tokens)
            with target.open_output_stream(f"{folder}/{name}") as out:
                out.write(write_shard(ids, np.concatenate(lengths), every))
            row = pa.record_batch({"file": [name], "first_id": pa.array(ids[:1], pa.int64()), "last_id": pa.array(ids[-1:], pa.int64()),
                                   "tokens": [len(every)]})
            for part in (ids, lengths, tokens):
                part.clear()
            return row

        for some, length, found in encoded(batches, vocabulary):
            ids += some
            lengths.append(length)
            tokens.append(found)
            if sum(map(len, tokens)) >= SHARD_TOKENS:
                yield finish()
        if ids:
            yield finish()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       *([] if order is None else [order.alias("order")]))
    by = "id" if order is None else "order"
    ranges = text_bytes(docs, text_col) // RANGE_BYTES + 1
    files = saved(rows.repartitionByRange(ranges, by).sortWithinPartitions(by).mapInArrow(
        write, "file string, first_id long, last_id long, tokens long"), "token-files")
    before = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document's tokens from finished files: ``id_col``, ``start`` and ``tokens``
    (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                ids, length, tokens = read_shard(content.as_buffer().to_pybytes())
                total = np.concatenate([[0], np.cumsum(length)])
                values = tokens.values()
                for a in range(0, len(ids), 1000):
                    some = slice(a, a + 1000)
                    yield pa.record_batch({
                        "id": pa.array(ids[some], pa.int64()), "start": start + total[:-1][some],
                        "tokens": [values[i:j].astype("<u4").tobytes() for i, j in zip(total[:-1][some], total[1:][some])]})

    found = files.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return found.join(F.broadcast(files.select("file", "start")), "file").select("content", "start").mapInArrow(
        read, "id long, start long, tokens binary").withColumnRenamed("id", id_col)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, as read back from its shard file."""
    path = join_path(fresh_dir(spark, "tokens"), "shards")
    files = write_token_files(table(spark, folder, "documents"), path)
    return read_token_files(files, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
