"""Fill-in-the-middle texts against plain string cutting, with exact round trips."""

from __future__ import annotations

import hashlib

import pytest
import zstandard

from demandlens.llm.framed_texts import digests, fill_in_middle, filled_in_documents, split_frames, store_texts, stream, to_frames


def expected(row_id, text):
    """Form, cuts and output text, by plain string work."""
    n, digest = len(text), hashlib.sha256(f"1:{row_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
    form = "spm" if h4 % 100 < 20 else "psm"
    return n, form, a, b - a, (suffix + prefix if form == "spm" else prefix + suffix) + "<M>" + text[a:b]


@pytest.mark.parametrize("chars", [7, 1 << 16])
def test_documents_match_plain_cutting_and_come_back(spark, documents, texts, chars):
    marked = spark.createDataFrame([(1000 + k, t, "clash") for k, t in enumerate(["a<P>b", "<S", "S><", "<M>", "日本語" * 50, "x", "é"] * 6)], "doc_id long, text string, n string")
    rows = documents.select("doc_id", "text", "bucket").toDF("doc_id", "text", "n").union(marked)
    moved = fill_in_middle(store_texts(rows, chars=chars))
    held = {r.doc_id: r.text or "" for r in rows.collect()}
    for r in moved.collect():
        whole = b"".join(bytes(f) for f in r.output)
        text = zstandard.ZstdDecompressor().stream_reader(whole, read_across_frames=True).read().decode() if whole else ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, text) == expected(r.doc_id, held[r.doc_id])
    found = digests(moved).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"} and len(found) == len(held)
    for r in found:
        assert r.output_sha256 == hashlib.sha256(expected(r.doc_id, held[r.doc_id])[-1].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(held[r.doc_id].encode()).hexdigest()


def test_only_frames_with_a_cut_are_unpacked():
    text = "".join(chr(97 + k % 26) for k in range(100))
    frames, ends = to_frames(text, 10)
    first, second, third = split_frames(frames, ends, [20, 55])
    assert [b"".join(stream(part)).decode() for part in (first, second, third)] == [text[:20], text[20:55], text[55:]]
    assert first == frames[:2] and second[:3] == frames[2:5] and third[1:] == frames[6:]


def test_missing_repeated_and_no_ids(spark, tmp_path, no_documents):
    rows = spark.createDataFrame([(None, "some text"), (None, "some text"), (5, "first"), (5, "other")], "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in filled_in_documents(spark, str(tmp_path)).collect()]
    unnamed = [r for r in got if r[0] is None]
    assert len(got) == 4 and unnamed[0] == unnamed[1] and len({r[2:5] for r in got if r[0] == 5}) == 1
    assert digests(fill_in_middle(store_texts(no_documents))).collect() == []
