"""Token files by exact round trip, vector search against brute force, and the pipeline."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demandlens.llm import nearest_vectors
from demandlens.llm.nearest_vectors import nearest
from demandlens.llm.tables import saved
from demandlens.llm.token_files import VOCABULARY, CachedTokenizer, encoded, read_token_files, write_token_files
from demandlens.session import checkpoint_dir
from demandlens.llm.wavelet import WaveletMatrix, read_shard, write_shard


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.mark.parametrize("n", [0, 1, 511, 512, 5000])
def test_wavelet_matrix_answers_like_the_list(n):
    values = np.random.default_rng(n).integers(0, 300, n).astype(np.uint16)
    ids, lengths, matrix = read_shard(write_shard([None, 5], np.array([n, 0]), values))
    assert ids == [None, 5] and lengths.tolist() == [n, 0] and matrix.values().tolist() == values.tolist()
    assert [matrix.access(i) for i in range(0, n, 97)] == values[::97].tolist()
    for value in (0, 7, 299, 4000):
        assert matrix.count(value) == (values == value).sum()
        assert matrix.count(value, n // 2) == (values[:n // 2] == value).sum()
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()


def test_long_batches_are_encoded_in_little_memory():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = pa.record_batch({"id": range(40), "text": ["some plain words 12 " * 5000] * 40})  # 4 MB
    list(encoded(iter([texts.slice(0, 1)]), vocabulary))
    tracemalloc.start()
    rows = sum(len(ids) for ids, _, _ in encoded(iter([texts]), vocabulary))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 40 and most < 60 << 20


def test_cached_pieces_encode_like_whole_texts(tokenizer):
    cached = CachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = [None, "", "it's 'the 12 34ab!?c", "É à Ünder œuvre ß", "<|endoftext|> x", "日本語 テスト", "x\x00y\x1fz", "ﬁ Å á", "q" * 100,
             "word " * 50 + "!!!...%%", "a b", "ab" * 40 + "\n" + "zq" * 60]
    for _ in range(2):  # the second time from the cache
        ids, length = cached.encode(pa.array(texts))
        at = np.concatenate([[0], np.cumsum(length)])
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [
            tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_token_files_round_trip(documents, texts, tokenizer, tmp_path):
    files = write_token_files(documents, str(tmp_path / "tokens"))
    got = {r.doc_id: r for r in read_token_files(files, str(tmp_path / "tokens")).collect()}
    start = 0
    for i in sorted(texts):
        want = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, np.frombuffer(got[i].tokens, "<u4").tolist()) == (start, want)
        start += len(want)


def test_token_files_stay_small(spark, tmp_path):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b "), 60_000).alias("text"))
    sizes = [r.tokens for r in write_token_files(docs, str(tmp_path / "tokens")).collect()]
    assert sum(sizes) == 20 * 120_001 and max(sizes) < 1_300_000


def test_token_files_without_rows_and_with_odd_ids(spark, no_documents, tmp_path):
    files = write_token_files(no_documents, str(tmp_path / "none"))
    assert files.collect() == [] and read_token_files(files, str(tmp_path / "none")).collect() == []
    rows = spark.createDataFrame([(None, "a"), (7, "b b"), (7, "c"), (None, "d")], "doc_id long, text string")
    files = write_token_files(rows, str(tmp_path / "some"))
    got = read_token_files(files, str(tmp_path / "some")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 7, 7] and sorted(len(r.tokens) for r in got) == [8, 8, 8, 12]


def test_token_files_of_the_pipeline_mix_sources_grouped_by_id(spark):
    docs = spark.createDataFrame([(k, "word", "ab"[k // 500]) for k in range(1000)], "doc_id long, text string, source string")
    placed = corpus_pipeline.write_tokens(spark, docs, "").orderBy("start").limit(500)
    assert 150 < placed.where("doc_id < 500").count() < 350


@pytest.mark.parametrize("index_rows, query_rows", [(nearest_vectors.INDEX_ROWS, nearest_vectors.QUERY_ROWS), (25, 10)])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, index_rows, query_rows):
    monkeypatch.setattr(nearest_vectors, "INDEX_ROWS", index_rows)
    monkeypatch.setattr(nearest_vectors, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 24))
    vectors = {i: (centres[i % 5] + rng.normal(size=24) * 0.5).astype(np.float32).tolist() for i in range(600)}
    vectors |= {i: vectors[10] for i in range(600, 640)}  # ties
    odd = {700: None, 701: [0.0] * 24, 702: [float("nan")] * 24, 703: [None] * 24, 704: [1.0, 2.0], 710: [1.0, 2.5], 720: []}
    rows = spark.createDataFrame([(i, v, "clash") for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, id string")
    got = {}
    for r in nearest(rows, rows.where("vec_id % 10 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == {i for i in vectors if i % 10 == 0} | {710} and got[710] == {1: (704, 0.5)}
    every = np.array(list(vectors.values()), float)
    right = 0
    for q in (i for i in vectors if i % 10 == 0):
        far = np.sqrt(((every - every[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(len(far)), far)).tolist() if i != q][:10]
        right += len({got[q][k][0] for k in range(1, 11)} & set(want))
        assert all(got[q][k][1] == pytest.approx(far[got[q][k][0]]) for k in got[q])
    assert right >= 0.99 * 10 * 64


def test_pipeline_stages_take_effect(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        sizes.append(docs.count())
        assert docs.columns == columns or name == "tokens"
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] and sizes[5] == sizes[4]
    assert docs.agg(F.max(F.col("start") + F.col("n_tokens")) == F.sum("n_tokens")).first()[0]


def test_pipeline_stages_on_repeated_rows_and_clashing_columns(spark):
    words = ["river stone amber cloud " * 5, "river stone amber cloud " * 5, "seven quiet lamps burn near an old harbour wall tonight", "12 34"]
    rows = [(k, t, "aa", "s") for k, t in enumerate(words)] + [(2, words[2], "aa", "s"), (None, words[0], "aa", "s")]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("language", "copies", "copy", "id", "kept", "found", "doc"):
        docs = docs.withColumn(name, F.lit("clash"))
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: -1 if i is None else i)
    known = stages["language"](spark, docs, "")
    assert known.columns == docs.columns and ids(known) == [None, 0, 1, 2, 2]
    single = stages["near duplicates"](spark, docs, "")
    assert single.columns == docs.columns and ids(single) == [0, 2, 3]
    mixed = stages["mixing"](spark, docs, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) <= {None, 0, 1, 2, 3} and ids(mixed).count(2) <= 4
    unlabelled = stages["language"](spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert unlabelled.columns == docs.columns and ids(unlabelled) == [None, 0, 1, 2, 2, 3]
    other = docs.where("doc_id = 2").limit(1).union(docs.where("doc_id = 0").withColumn("doc_id", F.lit(2).cast("long")))
    assert ids(stages["near duplicates"](spark, other, "")) == [2, 2]  # two texts under one id
    empty = docs.where("false")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert not any(stage(spark, empty, folder).count() for stage in stages.values())


def test_pipeline_keeps_no_intermediate_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert corpus_pipeline.run(spark, folder).count()
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
    assert left == {"mixing", "tokens", "token-files"}


def test_saved_tables_of_long_rows_have_small_row_groups(spark):
    digests = F.transform(F.sequence(F.lit(1), F.lit(16_000)), lambda i: F.sha2(F.concat_ws(" ", "id", i), 256))
    rows = saved(spark.range(0, 60, 1, 1).select("id", F.array_join(digests, "").alias("text")), "long-rows")
    groups = [part.metadata.row_group(k) for part in map(pq.ParquetFile, (f.removeprefix("file://") for f in rows.inputFiles()))
              for k in range(part.metadata.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 60 and max(g.total_byte_size for g in groups) < 20 << 20
