"""A wavelet matrix: a compressed sequence of integers that can be queried in place.

The sequence is stored as one bit plane per binary digit, highest first. After each
plane the values are stably sorted by that digit. Counting the ones before a position
(rank) or finding the k-th one (select) in each plane then answers: which value
stands at a position, how often a value occurs before it, and where it occurs.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pyarrow as pa

MAGIC = b"WAVELET1"
BLOCK = 64  # bytes of a plane per entry of its rank directory


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, n: int):
        self.planes, self.n = planes, n
        self.blocks = -(-planes.shape[1] // BLOCK)
        padded = np.zeros((len(planes), self.blocks * BLOCK), np.uint8)
        padded[:, :planes.shape[1]] = planes
        ones = np.bitwise_count(padded).reshape(len(planes), self.blocks, BLOCK).sum(axis=2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.padded = padded.reshape(len(planes), self.blocks, BLOCK)
        self.zeros = n - self.before[:, -1]

    @classmethod
    def build(cls, values: np.ndarray, bits: int = 16) -> WaveletMatrix:
        planes = np.zeros((bits, -(-len(values) // 8)), np.uint8)
        for level in range(bits):
            ones = (values & values.dtype.type(1 << (bits - 1 - level))) != 0
            planes[level] = np.packbits(ones)
            values = np.concatenate([values[~ones], values[ones]])
        return cls(planes, len(values))

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, rest = divmod(i, BLOCK * 8)
        inside = np.unpackbits(self.padded[level, block])[:rest].sum() if rest else 0
        return int(self.before[level, block] + inside)

    def _select(self, level: int, bit: int, k: np.ndarray) -> np.ndarray:
        """Position of the k-th bits (from 0) that equal ``bit``."""
        before = self.before[level] if bit else np.arange(self.blocks + 1) * BLOCK * 8 - self.before[level]
        block = np.searchsorted(before, k, side="right") - 1
        same = np.unpackbits(self.padded[level][block], axis=1) == bit
        return block * BLOCK * 8 + (np.cumsum(same, axis=1) > (k - before[block])[:, None]).argmax(axis=1)

    def access(self, i: int) -> int:
        """The value at position ``i``."""
        value = 0
        for level in range(len(self.planes)):
            bit = self.planes[level, i // 8] >> (7 - i % 8) & 1
            ones = self._rank(level, i)
            i = int(self.zeros[level]) + ones if bit else i - ones
            value = value * 2 + int(bit)
        return value

    def _interval(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end``."""
        a, b = self._interval(value, self.n if end is None else end)
        return b - a

    def locate(self, value: int) -> np.ndarray:
        """Every position of ``value``, in order."""
        at = np.arange(*self._interval(value, self.n))
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - int(self.zeros[level]) * bit)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above = np.empty_like(out)
            above[~ones], above[ones] = out[:self.zeros[level]], out[self.zeros[level]:]
            above |= ones.astype(out.dtype) << out.dtype.type(len(self.planes) - 1 - level)
            out = above
        return out


def write_shard(ids: list[int | None], lengths: np.ndarray, tokens: np.ndarray, bits: int = 16) -> bytes:
    """One file: a header, then the documents' ids and lengths and the compressed planes."""
    parts = [np.array([0 if i is None else i for i in ids], np.int64), np.array([i is None for i in ids]), lengths.astype(np.int64),
             WaveletMatrix.build(tokens, bits).planes]
    packed = [pa.compress(np.ascontiguousarray(p), codec="zstd", asbytes=True) for p in parts]
    header = json.dumps({"documents": len(ids), "tokens": len(tokens), "bits": bits,
                         "parts": [[p.nbytes, len(z)] for p, z in zip(parts, packed)]}).encode()
    return MAGIC + struct.pack("<I", len(header)) + header + b"".join(packed)


def read_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Ids, lengths and tokens of a file written by :func:`write_shard`."""
    if data[:8] != MAGIC:
        raise ValueError("not a token shard")
    size = struct.unpack("<I", data[8:12])[0]
    header, at, parts = json.loads(data[12:12 + size]), 12 + size, []
    for raw, packed in header["parts"]:
        parts.append(pa.decompress(data[at:at + packed], raw, codec="zstd", asbytes=True) if raw else b"")
        at += packed
    ids, missing = np.frombuffer(parts[0], np.int64).tolist(), np.frombuffer(parts[1], bool)
    planes = np.frombuffer(parts[3], np.uint8).reshape(header["bits"], -1)
    return ([None if m else i for i, m in zip(ids, missing)], np.frombuffer(parts[2], np.int64), WaveletMatrix(planes, header["tokens"]))
