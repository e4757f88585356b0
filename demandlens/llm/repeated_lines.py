"""Delete line runs that an earlier place already has, with a suffix array over line ids.

Lines become ids, and a suffix is the rest of a document from one line on. Prefix doubling sorts
the suffixes by their first 1, 2, 4, ... lines: the pair of ranks at a line and half a prefix later
gives the next rank. A rank is the place in the suffix array where the suffixes with this prefix
begin, so equal ranks form an interval with a longest common prefix of at least that many lines. Only
intervals of two or more suffixes go on to the next round. In every interval the first suffix
stays and the others are later copies; their covered lines merge into maximal runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.tables import join_counted, running_totals, saved, table


#: A document is a row's id and text, so rows that only share an id never lose each other's lines.
DOCUMENT = ["id", "text_key"]
SUFFIX = [*DOCUMENT, "at"]


def _intervals(suffixes: DataFrame, rows: int) -> DataFrame:
    """Suffixes whose prefix ``key`` occurs again, with their ``rank`` and whether they are ``later`` copies."""
    again = suffixes.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(*SUFFIX)).alias("first")).where("n > 1")
    ranked = running_totals(again, ["key"], {"rank": "n"}, "suffix-ranks")
    return saved(join_counted(suffixes, ranked, "key", "n", rows).select(
        *[c for c in suffixes.columns if c != "key"], "rank", (F.struct(*SUFFIX) != F.col("first")).alias("later")), "suffixes")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 3, min_chars: int = 40) -> DataFrame:
    """Texts without the line runs that occur earlier, by id and then by line.

    A repeated run counts from ``min_lines`` lines on, or as a single line from ``min_chars`` characters on, so
    short lines that recur by chance stay. Blank lines are always kept and don't interrupt a run. Returns ``id_col``,
    ``n_lines``, ``n_removed`` and ``kept_text``. A null text has no lines and gives an empty text. Rows with the same id
    are documents of their own, in a fixed order; if their texts are equal too, they count as one and all keep the same lines. Rows
    without an id come first and keep all lines. Other columns are ignored.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    numbered = F.transform(lines, lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("key"), F.length(F.trim(x)).alias("chars")))
    document = [F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key")]
    every = saved(docs.select(*document, F.posexplode(F.filter(numbered, lambda x: x["chars"] > 0)).alias("at", "x")).select(
        *SUFFIX, "x.*"), "lines")
    rows = every.count()
    now = _intervals(every, rows)
    gone = now.where(F.col("later") & (F.col("chars") >= min_chars)).select(*SUFFIX)
    length = 1
    while length < min_lines:
        # The next prefix is two known ones; the last round lets them overlap to end at min_lines.
        step = min(length, min_lines - length)
        half = now.select(*DOCUMENT, (F.col("at") - step).alias("at"), F.col("rank").alias("next")).distinct()
        now = _intervals(now.join(half, SUFFIX).select(*SUFFIX, F.struct("rank", "next").alias("key")), rows)
        length += step
    if min_lines > 1:
        gone = gone.union(now.where("later").select(*DOCUMENT, F.explode(F.sequence("at", F.col("at") + (min_lines - 1))).alias("at")))
    else:
        gone = now.where("later").select(*SUFFIX)
    flags = saved(every.join(gone.distinct(), SUFFIX).groupBy(*DOCUMENT).agg(F.collect_set("line").alias("gone")), "repeated-lines")
    out = docs.select(*document, lines.alias("lines"), F.col(text_col).isNull().alias("none")).join(
        flags.hint("merge"), DOCUMENT, "left")  # it grows with the texts, so it is never broadcast
    # Kept line numbers come from one hash pass over both lists, so long texts take linear time.
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    return out.select(
        F.col("id").alias(id_col), F.when(F.col("none"), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n").alias("kept_text"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of every document after deleting repeated line runs."""
    return remove_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
