"""Prepare a document corpus for training, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and the folder of the input
tables. All but the last return the columns of ``documents``. Stages decide on rows, not on ids: rows with a
repeated or missing ``doc_id`` are documents of their own.

A stage's result is written before the next stage starts. That one then removes the intermediate tables of the stage
before it, so the disk holds those of one stage at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.language import UNKNOWN, identify, train
from demandlens.llm.mixing import mix_sources
from demandlens.llm.near_duplicates import near_duplicates
from demandlens.llm.phrase_index import contamination
from demandlens.llm.tables import recorded, remove, saved, short_batches, table
from demandlens.llm.token_files import read_token_files, write_token_files
from demandlens.session import fresh_dir, join_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_intermediate: list[str] = []


def after_the_last(stage: Stage) -> Stage:
    """The stage, preceded by the removal of what the stage before it saved on its way."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove(spark, _intermediate)
        with recorded(_intermediate), short_batches(spark):
            return stage(spark, docs, sf_dir)

    return run_stage


def keyed(docs: DataFrame) -> DataFrame:
    """Every row in a struct ``doc``, with a unique ``key``. Written once, so that all later steps see the same keys."""
    return saved(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")), "keyed")


@after_the_last
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language, and correct the others' ``lang``.

    If no document has a label, there is no language to know, and all stay as they are.
    """
    model = train(docs)
    if not model.languages:
        return docs
    found = identify(docs, model, carry=docs.columns).where(F.col("language") != UNKNOWN)
    return found.select(*[F.col("language").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


@after_the_last
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    rows = keyed(docs)
    groups = near_duplicates(rows.select("key", "doc.text"), "key").select("key", "component_id")
    members = saved(groups.join(rows.select("key", "doc.doc_id"), "key"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    # Few rows go. As a table of known size, their keys are broadcast if they are small, and the texts stay in place.
    return rows.join(saved(members.select("key").join(kept, "key", "left_anti"), "copies"), "key", "left_anti").select("doc.*")


@after_the_last
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = keyed(docs)
    found = contamination(rows.select(F.col("key").alias("doc_id"), "doc.text"), table(spark, sf_dir, "benchmark"))
    return rows.join(saved(found.where("n_hit > 0").select(F.col("doc_id").alias("key")), "hits"), "key", "left_anti").select("doc.*")


@after_the_last
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document appears as often as the mix takes it, rounded to whole copies.
    """
    rows = keyed(docs)
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    mixed = mix_sources(rows.select("key", "doc.text", "doc.source"), "key").select("key", copies.alias("copies")).where("copies > 0")
    return rows.join(mixed, "key").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return every document's place and length in them.

    Documents come in random order, so that each file holds the sources in about the proportions of the mix.
    """
    remove(spark, _intermediate)
    path = join_path(fresh_dir(spark, "tokens"), "shards")
    with short_batches(spark):
        files = write_token_files(docs, path, order=F.rand(0))
    return read_token_files(files, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Of the documents between them, only the last stage's input stays on disk."""
    docs, last = table(spark, sf_dir, "documents"), []
    for name, stage in STAGES[:-1]:
        written: list[str] = []
        result = stage(spark, docs, sf_dir)
        with recorded(written):
            docs = saved(result, name.replace(" ", "-"))
        remove(spark, last)
        last = written
    return STAGES[-1][1](spark, docs, sf_dir)
