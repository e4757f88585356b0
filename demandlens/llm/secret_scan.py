"""Find secrets in texts: credential patterns, and random strings by token efficiency.

Four kinds of spans are reported:

* ``assign``: a credential name, ``=`` or ``:`` and a value of 6 or more characters;
* ``access``: an access key id, ``AKIA`` and capitals or digits, 20 or more characters;
* ``hex``: a run of 24 or more lower-case hex digits;
* ``random``: a string that a byte-pair vocabulary can only encode with few characters
  per token. Words of any language encode well; random keys don't. Known digests
  (hex of a usual digest length), UUIDs and plain numbers or names are left out, as is
  anything inside another span. Readable words joined to a key, as in a path or a setting,
  neither hide it nor belong to its span.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.tables import table
from demandlens.llm.words import slices

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: In a reported order of kinds; case-blind for ASCII letters only.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: A digit or capitals inside; strings of letters alone need a long part that is no word.
MIXED = re.compile(r"(?=.*[A-Za-z])(?:.*[0-9]|(?:.*[a-z][A-Z]){3})", re.S)
DIGEST_LENGTHS = (32, 40, 48, 56, 64, 96, 128)
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: Names made of words and numbers, such as ``max_retry_count_2`` or ``page-12-of-30``.
NAME = re.compile(r"(?:[A-Za-z]{3,}|[0-9]{1,4})(?:[_/-]+(?:[A-Za-z]{2,}|[0-9]{1,4}))+")
LETTERS = re.compile(r"[A-Za-z]{8,}")
#: What may be a word between separators, also in camel case. Nothing is given back, so a long run takes one pass.
WORD = re.compile(r"(?<![A-Za-z0-9])(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]{3,}+)(?![A-Za-z0-9])")
SEPARATORS = "+/_=-"
LEAST_LENGTH = 20
CHARS_PER_TOKEN = 2.0


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_dense(string: str, encoding, chars_per_token: float) -> bool:
    return len(string) < chars_per_token * len(encoding.encode_ordinary(string))


def is_random(string: str, encoding, chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a string has too few characters per token for words or a known identifier."""
    if UUID.fullmatch(string):
        return False
    if len(string) in DIGEST_LENGTHS and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", string):
        return False
    if not MIXED.match(string) or NAME.fullmatch(string):
        if not any(_is_dense(part, encoding, chars_per_token) for part in LETTERS.findall(string)):
            return False
    return _is_dense(string, encoding, chars_per_token)


def random_parts(string: str, encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int]]:
    """Spans of random strings between the readable words of an unbroken string, or else all of it if that is random."""
    words = [m.span() for m in WORD.finditer(string) if len(m[0]) > 2 and not _is_dense(m[0], encoding, chars_per_token)]
    found = []
    for start, end in zip([0, *(b for _, b in words)], [*(a for a, _ in words), len(string)]):
        if start:
            start = end - len(string[start:end].lstrip(SEPARATORS))
        if end < len(string):
            end = start + len(string[start:end].rstrip(SEPARATORS))
        if end - start >= LEAST_LENGTH and is_random(string[start:end], encoding, chars_per_token):
            found.append((start, end))
    return found or [(0, len(string))] * is_random(string, encoding, chars_per_token)


def secret_spans(text: str, encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """Spans of one text as (kind, start, end), by start and then by kind."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), k, kind, m.end()) for k, kind, pattern in ((1, "access", ACCESS), (2, "hex", HEX))
              for m in pattern.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        for start, end in random_parts(m[0], encoding, chars_per_token):
            start, end = m.start() + start, m.start() + end
            if not any(a < end and start < b for a, _, _, b in known):
                found.append((start, 3, "random", end))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                 chars_per_token: float = CHARS_PER_TOKEN) -> DataFrame:
    """Secret spans of every row: ``id_col`` and ``spans`` (kind, start, end).

    Offsets count characters, the end is exclusive. A null or empty text has no
    spans. ``tokenizer_dir`` holds the vocabulary on every machine and defaults to
    the environment variable TOKENIZER_DIR. Other columns are ignored.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t or "", _encoding(path), chars_per_token)]
                     for t in rows["text"].to_pylist()]
            yield pa.record_batch({"id": rows["id"], "spans": pa.array(spans, kind)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, "id long, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each kind in every document, and all their spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
