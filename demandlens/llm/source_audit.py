"""Audit how far the sources of each language differ in their words.

The terms that occur in enough documents of a language are its vocabulary. They are numbered in
lexicographic order and built into minimal acyclic transducers, one per block of terms. The texts then
stream through them to be counted again: only numbers and counts are shuffled, never words
outside the vocabulary. Sources are compared by smoothed shares in whole billionths, so all sums
are exact and don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.language import LETTERS
from demandlens.llm.tables import running_totals, saved, table
from demandlens.llm.transducer import FOLD, Transducer
from demandlens.llm.words import Words, scan, slices

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_TERMS = 1 << 17
#: Transducers that one pass over the texts carries to all tasks. A larger vocabulary takes more passes.
PASS_BYTES = 128 << 20
COMPARED_TERMS = 1024
TOP = 10
SCALE = 1_000_000_000


def vocabulary(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a language, with their ``number`` in order of language and term."""
    terms = F.array_distinct(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0)))
    kept = docs.select("lang", F.explode(terms).alias("term")).groupBy("lang", "term").agg(F.count("*").alias("docs")).where(F.col("docs") >= least_docs)
    return saved(running_totals(kept.select("lang", "term", F.lit(1).alias("one")), ["lang", "term"], {"number": "one"}, "terms").drop("one"), "vocabulary")


def transducers(terms: DataFrame) -> DataFrame:
    """One row per block of at most ``BLOCK_TERMS`` terms: ``lang``, its ``first`` number, its first and last terms, and ``parts``."""
    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        names = [t.encode() for t in rows["term"].to_pylist()]
        return pa.table({"lang": [key[0].as_py()], "first": [rows["number"][0].as_py()], "low": [names[0]], "high": [names[-1]],
                         "parts": [Transducer.build(names).parts()]})

    return terms.groupBy("lang", F.floor(F.col("number") / BLOCK_TERMS).alias("block")).applyInArrow(
        build, "lang string, first long, low binary, high binary, parts array<binary>")


def _heads(words: Words) -> np.ndarray:
    """The first eight bytes of every word as one number that sorts like the words."""
    head = np.zeros(len(words.start), np.uint64)
    for k in range(8):
        at = np.minimum(words.start + k, len(words.data) - 1)
        head = (head << np.uint64(8)) | np.where(words.start + k < words.end, FOLD[words.data[at]], 0).astype(np.uint64)
    return head


def recount(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Occurrences of every vocabulary term per language and source: ``lang``, ``source``, ``number``, ``n``."""
    context, parts, passes, size = docs.sparkSession.sparkContext, [], [[]], 0
    for row in blocks.select("first", F.aggregate("parts", F.lit(0), lambda n, p: n + F.length(p)).alias("bytes")).orderBy("first").collect():
        if size + row["bytes"] > PASS_BYTES and passes[-1]:
            passes, size = [*passes, []], 0
        passes[-1].append(row["first"])
        size += row["bytes"]
    for firsts in passes:
        held = context.broadcast([tuple(r) for r in blocks.where(F.col("first").isin(firsts)).collect()])

        def count(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            head = lambda term: int.from_bytes(term[:8].ljust(8, b"\0"), "big")
            loaded = [(lang, first, head(low), head(high), Transducer.from_parts(parts)) for lang, first, low, high, parts in held.value]
            for rows in slices(batches, "text"):
                words = scan(rows["text"], LETTERS)
                pairs = list(zip(rows["lang"].to_pylist(), rows["source"].to_pylist()))
                groups = {pair: i for i, pair in enumerate(sorted(set(pairs)))}
                group = np.array([groups[p] for p in pairs])[words.text] if len(words.text) else words.text
                lang = np.array([k[0] for k in groups], object)
                heads = _heads(words)
                for name, first, low, high, transducer in loaded:
                    near = np.flatnonzero((lang == name)[group] & (heads >= np.uint64(low)) & (heads <= np.uint64(high))) if len(group) else group
                    number = transducer.ordinals(words, near)
                    held_in, n = np.unique((group[near[number >= 0]] << 40) | number[number >= 0], return_counts=True)
                    names = [list(groups)[g][1] for g in held_in >> 40]
                    yield pa.record_batch({"lang": pa.array([name] * len(n), pa.string()), "source": pa.array(names, pa.string()),
                                           "number": first + (held_in & ((1 << 40) - 1)), "n": n})

        parts.append(docs.mapInArrow(count, "lang string, source string, number long, n long"))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every.groupBy("lang", "source", "number").agg(F.sum("n").alias("n"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total) for count <= total, in steps that stay within 64 bits."""
    out, rest = np.zeros(np.broadcast(count, total).shape, np.int64), count
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compared(counts: DataFrame, groups: dict[str, tuple[list[str], list[int], int]]) -> DataFrame:
    """Parts of all results from blocks of terms: for two sources the sum over the block, for terms the block's best."""
    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sources, totals, terms = groups[key[0].as_py()]
        numbers, column = np.unique(rows["number"].to_numpy(), return_inverse=True)
        count = np.zeros((len(sources) + 1, len(numbers)), np.int64)
        place = {s: i for i, s in enumerate(sources)}
        count[[place[s] for s in rows["source"].to_pylist()], column] = rows["n"].to_numpy()
        count[-1] = count.sum(axis=0)  # the whole language
        p = shares(count + 2, np.array([*totals, sum(totals)])[:, None] + 2 * terms)
        out = {"source": [], "other": [], "number": [], "value": []}
        for i, source in enumerate(sources):
            value = divergence(p[i], p[-1])
            over = np.flatnonzero((count[i] > 0) & (p[i] > p[-1]))
            best = over[np.lexsort((numbers[over], -value[over]))][:TOP]
            sums = divergence(p[i], p[i + 1:-1]).sum(axis=1)
            for name, part in (("source", [source] * (len(best) + len(sums))), ("other", [None] * len(best) + sources[i + 1:]),
                               ("number", [*numbers[best].tolist(), *[None] * len(sums)]), ("value", [*value[best].tolist(), *sums.tolist()])):
                out[name] += part
        return pa.table({"lang": pa.array([key[0].as_py()] * len(out["source"]), pa.string()), "source": pa.array(out["source"], pa.string()),
                         "other": pa.array(out["other"], pa.string()), "number": pa.array(out["number"], pa.int64()), "value": pa.array(out["value"], pa.int64())})

    return counts.groupBy("lang", F.floor(F.col("number") / COMPARED_TERMS).alias("block")).applyInArrow(
        compare, "lang string, source string, other string, number long, value long")


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 10) -> DataFrame:
    """How much each source of a language differs from its other sources, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has every other source of
    the language, with the divergence summed over the vocabulary. Part ``term`` has the up to ``TOP`` terms that the source uses
    more than its language does, with their divergence. Ranks go by value, then by term or source in byte order.
    A null text, language or source counts as empty. A language without frequent terms has pairs of value 0. Rows need no
    id, repeated rows count each time, and other columns are ignored. One row per language and source goes to the driver, which the
    result exceeds anyway, as it lists their pairs.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    terms = vocabulary(rows, least_docs)
    counts = saved(recount(rows, saved(transducers(terms), "transducers")), "counts")
    totals = rows.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(
        terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0)
    groups: dict[str, tuple[list[str], list[int], int]] = {}
    for r in totals.orderBy("lang", "source").collect():
        names, sizes, _ = groups.setdefault(r.lang, ([], [], r.terms))
        names.append(r.source)
        sizes.append(r.n)
    found = saved(_compared(counts, groups), "compared")

    every = totals.select("lang", "source")
    pairs = every.join(every.withColumnRenamed("source", "item"), "lang").where("source <> item")  # as many rows as the result has
    sums = found.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", "other", "source", "value")).withColumnRenamed("other", "item")
    by_item = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.join(both, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0))).withColumn("rank", F.row_number().over(by_item))
    by_number = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "number")
    best = found.where("other is null").withColumn("rank", F.row_number().over(by_number)).where(F.col("rank") <= TOP)
    named = terms.select("number", F.col("term").alias("item")).join(best, "number")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(named.withColumn("part", F.lit("term")).select(columns))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language in the table ``documents`` differ, and by which terms."""
    return audit_sources(table(spark, folder, "documents"))
