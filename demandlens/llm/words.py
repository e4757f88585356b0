"""Words of a text column as numpy arrays, computed from the Arrow buffers.

A word is a maximal run of word bytes in the UTF-8 text. Splitting and hashing
work on whole buffers, so no Python object is made per word. Word hashes are
64-bit Rabin-Karp hashes (a polynomial in the bytes, mixed at the end).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 18
SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and whether A-Z count as a-z.

    Runs of ``other`` bytes are words too, and every ``single`` byte is one.
    """

    word: bytes
    fold_case: bool = False
    other: bytes = b""
    single: bytes = b""
    kind: np.ndarray = field(init=False, repr=False, compare=False)
    is_word: np.ndarray = field(init=False, repr=False, compare=False)
    codes: np.ndarray = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        of = np.arange(256, dtype=np.uint8)
        if self.fold_case:
            of[65:91] += 32
        kind = np.zeros(256, np.uint8)
        for number, held in enumerate((self.word, self.other, self.single), 1):
            kind[list(held)] = number
        object.__setattr__(self, "kind", kind[of])
        object.__setattr__(self, "is_word", kind[of] > 0)
        object.__setattr__(self, "codes", mix((of.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP)))


ANY_WORD = Alphabet(bytes(b for b in range(256) if b not in WHITESPACE))
ANY_WORD_FOLDED = Alphabet(bytes(b for b in range(256) if b not in WHITESPACE), fold_case=True)
#: Digits, letters (A-Z as a-z) and everything beyond ASCII.
ALPHANUMERIC_FOLDED = Alphabet(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]), fold_case=True)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data``, text number and hash.

    ``data`` holds all texts, each followed by one space; text ``i`` occupies
    ``data[offsets[i]:offsets[i + 1] - 1]``, and its words are numbers
    ``first[i]`` to ``first[i + 1] - 1``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def scan(texts: pa.Array, alphabet: Alphabet = ANY_WORD) -> Words:
    """Find and hash the words of every text; a null text has none."""
    large = pa.large_string()
    spaced = pc.binary_join_element_wise(
        pc.fill_null(texts.cast(large), ""), pa.scalar("", large), pa.scalar(" ", large))
    if isinstance(spaced, pa.ChunkedArray):
        spaced = spaced.combine_chunks()
    n = len(spaced)
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + n + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    parts, at = [], 0
    while at < len(data):
        stop = min(at + PIECE_BYTES, len(data))
        if stop < len(data):  # end the piece after a byte that is in no word
            gaps = np.flatnonzero(~alphabet.is_word[data[at:stop]])
            while not len(gaps):
                ahead = alphabet.is_word[data[stop:stop + PIECE_BYTES]]
                gaps = np.flatnonzero(~ahead) + stop - at
                stop += len(ahead)
            stop = at + int(gaps[-1] if gaps[-1] < PIECE_BYTES else gaps[0]) + 1
        piece = data[at:stop]
        kind = alphabet.kind[piece]
        change = kind[1:] != kind[:-1]
        if alphabet.single:
            change |= kind[1:] == 3
        edges = np.concatenate([[0], np.flatnonzero(change) + 1])
        words = np.flatnonzero(kind[edges])  # never the last run: a piece ends outside words
        start, end = edges[words], edges[words + 1] if len(words) else edges[:0]
        up, down = _powers(max(PIECE_BYTES, 1 << (len(piece) - 1).bit_length()))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(alphabet.codes[piece] * up[:len(piece)], out=total[1:])
        parts.append((start + at, end + at, mix((total[end] - total[start]) * down[start])))
        at = stop
    start, end, hashes = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.uint64 if i == 2 else np.int64)
                          for i in range(3))
    first = np.searchsorted(start, offsets)
    return Words(data, offsets, start, end, np.repeat(np.arange(n), np.diff(first)), first, hashes)


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every run of ``length`` words inside one text.

    Returns the hashes and the number of each run's first word.
    """
    count = len(words.hash) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.text[:count] == words.text[length - 1:])
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words.hash[k:k + count]
    return mix(total[at]), at


def covered(at: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Mask over ``n`` words: those inside any run that starts at ``at``."""
    change = np.bincount(at, minlength=n + 1) - np.bincount(at + length, minlength=n + 1)[:n + 1]
    return np.cumsum(change)[:n] > 0


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text each. Memory of finished batches goes back to the machine."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(length.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: in a sorted array the high planes repeat, so
    the shuffle's compression removes them."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()
