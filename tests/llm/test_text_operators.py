"""Every text operator against a brute-force version on small rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from demandlens.llm import components as components_of
from demandlens.llm import near_duplicates as near
from demandlens.llm import secret_scan
from demandlens.llm.language import best_labels, document_languages, held_out, identify, train
from demandlens.llm.mixing import block_quotas, mix_sources, source_targets
from demandlens.llm.phrase_index import build_index, contamination, phrase_matches
from demandlens.llm.repeated_lines import remove_repeated_lines
from demandlens.llm.repeated_passages import remove_repeated_passages
from demandlens.llm.secret_scan import find_secrets
from demandlens.llm.sharding import shard_documents

WORD = r"[^\x20\x09-\x0D]+"


def components(sets, percent):
    """Smallest reachable id by comparing all pairs."""
    above = {i: i for i in sets}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                above[max(x, y)] = min(x, y)
    return {i: top(i) for i in sets}


def shingles(text, n):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(documents, texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    want = components(sets, percent)
    got = near.near_duplicates(documents, shingle_words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(got) == len(texts)


def test_components_are_found_in_small_steps(spark, monkeypatch):
    joins, write = [], components_of.saved

    def counted(df, name):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(df, name)

    monkeypatch.setattr(components_of, "saved", counted)
    links = spark.createDataFrame([(i, i + 1) for i in range(20) if i != 9], "a long, b long")
    got = components_of.connected_components(links)
    assert {(r.id, r.component) for r in got.collect()} == {(i, 0 if i < 10 else 10) for i in range(21) if i not in (0, 10)}
    assert max(joins) <= 4  # frequent keys, all others, and the choice between them in links of both directions


def test_near_duplicates_link_copies_around_one_original(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 64)  # several block pairs in one bucket
    rng = random.Random(3)
    rows = []
    for i in range(250):
        words = [f"w{k}" for k in range(120)]
        for _ in range(rng.randint(1, 18)):
            words[rng.randrange(120)] = f"x{rng.random()}"
        rows.append((i, " ".join(words)))
    want = components({i: shingles(t, 3) for i, t in rows}, 85)
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == want


def test_candidates_are_dropped_only_below_the_miss_probability():
    need = near.least_matches(0.85)
    assert need == sorted(need) and need[-1] < 0.75 * near.HASHES


def test_repeated_passages_match_brute_force(documents, texts):
    words = {i: re.findall(WORD, t or "") for i, t in sorted(texts.items())}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents).collect()}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert len(got) == len(texts) and sum(g[1] for g in got.values())


@pytest.mark.parametrize("least, chars", [(3, 40), (1, 1), (4, 10_000)])
def test_repeated_lines_match_brute_force(documents, texts, least, chars):
    first = {}
    lines = {i: (t or "").split("\n") for i, t in sorted(texts.items())}
    full = {i: [k for k, x in enumerate(ls) if x.strip(" ")] for i, ls in lines.items()}
    for i, at in full.items():
        for p in range(len(at)):
            for n in {1, least}:
                if p + n <= len(at):
                    first.setdefault(tuple(lines[i][k] for k in at[p:p + n]), (i, p))
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_lines(documents, min_lines=least, min_chars=chars).collect()}
    for i, at in full.items():
        gone = set()
        for p in range(len(at)):
            for n in {1, least}:
                run = tuple(lines[i][k] for k in at[p:p + n])
                if p + n <= len(at) and first[run] != (i, p) and (n == least or len(run[0].strip(" ")) >= chars):
                    gone.update(at[p:p + n])
        kept = "\n".join(x for k, x in enumerate(lines[i]) if k not in gone)
        assert got[i] == (0 if texts[i] is None else len(lines[i]), len(gone), kept)


def test_rows_with_one_id_keep_their_own_lines(spark):
    shared = "\n".join(f"line {k} of a passage that several texts have in common" for k in range(4))
    one, two = "a line of over forty letters that only one text has", "another line of over forty letters, also in one text"
    rows = [(5, f"{shared}\n{one}"), (5, f"{two}\n{shared}"), (None, shared), (None, shared), (7, shared), (7, shared), (9, f"{one}\n{two}")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, one), (5, two), (None, shared), (None, shared), (7, ""), (7, ""), (9, "")], key=str)


def test_contamination_matches_brute_force(spark, documents, texts):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = texts[45]
    items = [("b", " ".join(long.split()[3:20])), ("a", " ".join(long.split()[3:20])), ("short", "ONE"), ("none", None), ("signs", "?!"), (None, "12")]
    windows = defaultdict(set)
    for item, text in items:
        words = find(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(item or "")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(documents, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in texts.items():
        words, hit, held = find(text), set(), set()
        for k in range(len(words)):
            for n in {len(w) for w in windows}:
                if k + n <= len(words) and tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    held |= windows[tuple(words[k:k + n])]
        assert got[i] == (len(words), len(hit), sorted(held))
    assert sum(g[1] > 0 for g in got.values()) >= 3


def test_phrases_can_match_within_a_distance(spark):
    docs = spark.createDataFrame([(1, "p q alpha beta extra gamma r"), (2, "alpha beta gamma"), (3, "gamma beta")], "doc_id long, text string")
    item = spark.createDataFrame([("i", "alpha beta gamma")], "item_id string, text string")
    index = build_index(docs)
    held = lambda slop: {r.id for r in phrase_matches(index, item, slop=slop).collect() if r["items"]}
    assert held(0) == {2} and held(1) == {1, 2}
    edges = spark.createDataFrame([(1, "y x"), (2, "y y"), (3, "p alpha q beta"), (4, "gamma r")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([("xy", "x y"), ("abc", "alpha beta gamma")], "item_id string, text string")
    held = lambda slop: {r.id: r["items"] for r in phrase_matches(build_index(edges), items, slop=slop).collect() if r["items"]}
    assert held(2) == {1: ["xy"]} and held(1) == {}


def test_secrets_by_pattern_and_by_token_efficiency(spark):
    # All keys below are made up for this test.
    rows = [(1, "é api_key = 'abc123XYZ' end"), (2, "token: abc"), (3, "AKIA" + "A1B2C3D4" * 2), (4, "0123456789abcdef" * 2),
            (5, "see Zx9Kq2Lw8Vn4Rt7Yp3Mb6Hc and 123e4567-E89b-12d3-A456-426614174000"), (6, "max_retry_count_of_worker_2 internationalization"), (7, None), (8, "")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("assign", 2, 22)], 2: [], 3: [("access", 0, 20)], 4: [("hex", 0, 32)], 5: [("random", 4, 27)], 6: [], 7: [], 8: []}


def test_random_keys_of_letters_alone_and_behind_words():
    encoding = secret_scan._encoding(os.path.join(os.environ["TOKENIZER_DIR"], secret_scan.VOCABULARY))
    spans = lambda text: secret_scan.secret_spans(text, encoding)
    # All keys below are made up for this test.
    for key in ("qzxkvbwjhpfmtrcqlkvxzw", "QZXKVBWJHPFMTRCQLKVXZW"):
        assert spans(f"see {key} here") == [("random", 4, 26)]
    for before in ("client_credentials_production=", "download/documents/reports/"):
        assert spans(before + "Zx9Kq2Lw8Vn4Rt7Yp3Mb") == [("random", len(before), len(before) + 20)]
    for word in ("internationalization", "Geschwindigkeitsbegrenzung", "anticonstitutionnellement", "electroencefalografista",
                 "download/documents/reports/quarterly", "INTERNATIONALIZATION"):
        assert spans(word) == []


def test_languages_of_held_out_rows_and_mixed_texts(spark, documents, tmp_path):
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    rows = [(i, " ".join(word(("abcde", "vwxyz")[i % 2]) for _ in range(30)), ("aa", "vv")[i % 2]) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    got = document_languages(spark, str(tmp_path)).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in got)
    assert {r.doc_id for r in got if r.held_out} == {i for i in range(200) if zlib.crc32(str(i).encode()) % 4 == 2}
    model = train(frame.where(~held_out()))
    mixed = spark.createDataFrame([(1, rows[0][1] + " " + rows[1][1]), (2, "12 ?!"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in identify(mixed, model).collect()}
    assert [(s.language, s.start, s.end) for s in found[1].spans] == [("aa", 0, 30), ("vv", 30, 60)]
    assert (found[2].language, found[3].language, found[3].score) == ("und", "und", 0.0)
    assert identify(documents, model).count() == documents.count()


def test_best_labels_match_all_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(2)
    for _ in range(30):
        scores = rng.normal(size=(6, 3)) * 3
        worth = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert worth(best_labels(scores, 2.0)) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=6))))
    # The third label is the best single one, but the first and then the second are worth more.
    assert best_labels(np.array([[15.0, -35, 0], [-35, 15, 0]]), 20.0).tolist() == [0, 1]


@pytest.mark.parametrize("shards", [16, 5, 1])
def test_shards_are_even_and_complete(documents, texts, shards):
    got = shard_documents(documents, shards).collect()
    size = Counter()
    slots = defaultdict(list)
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= sum(size.values()) / shards + max(r["size"] for r in got)


def test_shards_split_sources_that_begin_alike(spark):
    docs = spark.createDataFrame([(k, f"text {k:03}", "en", f"https://crawl_{k % 4}") for k in range(400)], "doc_id long, text string, lang string, source string")
    assert {(r.shard, r.doc_id % 4) for r in shard_documents(docs, 4).collect()} == {(k, k) for k in range(4)}


def test_mix_meets_its_targets(documents, texts):
    got = mix_sources(documents, blocks=500).collect()
    source = {r.doc_id: r.source for r in documents.collect()}
    assert all(r["size"] == len(re.findall(WORD, texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r["size"] for r in got)
    total, taken, target = sum(r["size"] for r in got), Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 1.5 * total / 500 + 1 for s in target)
    assert sorted(map(tuple, mix_sources(documents, blocks=500).collect())) == sorted(map(tuple, got))


def test_mix_takes_sources_smaller_than_a_block(spark):
    sizes = {"big": 20_000, "small": 3, "tiny": 1}
    docs = spark.createDataFrame([(k, "word " * n, s) for k, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    got = {r.doc_id: (r.taken, r.target) for r in mix_sources(docs, blocks=100).collect()}
    assert got[1] == (6, 6.0) and got[2] == (2, 2.0) and got[0][0] == round(got[0][1])


def test_mix_deals_every_source_over_the_shards(spark):
    docs = spark.createDataFrame([(k, "one two three four", "ab"[k // 400]) for k in range(800)], "doc_id long, text string, source string")
    words = Counter()
    for r in mix_sources(docs, shards=4).collect():
        assert len(r.shards) == -(-r.taken // r["size"])
        for copy, shard in enumerate(r.shards):
            words["ab"[r.doc_id // 400], shard] += min(r["size"], r.taken - copy * r["size"])
    # "a" stops at 3,200 words, "b" gives the other 1,600; each shard gets a quarter of both.
    assert words == {(s, k): pytest.approx(n, abs=8) for s, n in (("a", 800), ("b", 400)) for k in range(4)}


def test_apportionment_gives_blocks_by_highest_quotient(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000), ("empty", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sources).collect()}
    # "a" (weight 5) and the unnamed source (5) stop at twice their size; "b" (2) gets the rest of 3,150.
    assert targets == pytest.approx({"a": 200, "b": 950, "empty": 0, None: 2000})
    rows = {r.source: r for r in block_quotas(source_targets(sources), 50, 5).collect()}
    won = Counter()
    for shard in range(5):  # the first shard takes the blocks with the highest quotients, and so on
        upto = {s: r.upto[shard] for s, r in rows.items()}
        while sum(won.values()) < sum(upto.values()):
            won[max(targets, key=lambda s: targets[s] / (2 * won[s] + 1))] += 1
        assert +Counter(upto) == won
    assert all(abs(r.upto[-1] * r.block - r.target) <= r.block / 2 for r in rows.values())


def test_quotas_decide_what_the_mix_takes(spark):
    docs = spark.createDataFrame([(k, "one two three", "ab"[k % 2]) for k in range(2000)], "doc_id long, text string, source string")
    taken = {blocks: sum(r.taken for r in mix_sources(docs, blocks=blocks).collect()) for blocks in (7, 11)}
    # 9,000 words: a fiftieth of the smaller target, 3,000, makes blocks of 60 words at most.
    assert taken == {7: 9000, 11: 9000}
    uneven = spark.createDataFrame([(1, "word " * 997, "a"), (2, "word " * 5003, "b")], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mix_sources(uneven, blocks=1).collect()}
    plan = {r.source: r for r in block_quotas(source_targets(spark.createDataFrame([("a", 997), ("b", 5003)], "source string, source_size long")), 1).collect()}
    assert {i: r.taken for i, r in got.items()} == {i: min(plan[s].upto[-1] * plan[s].block, 2 * got[i]["size"]) for i, s in ((1, "a"), (2, "b"))}


def test_equal_texts_are_only_cut_at_medians(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdef") for _ in range(30)) for _ in range(80)]
    texts = ["copy " * 9] * 500 + [w for w in words for _ in range(rng.randint(1, 12))]  # one group fills several shards
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 3}") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = shard_documents(docs, 8).collect()
    size, held = Counter(), defaultdict(set)
    for r in got:
        size[r.shard] += r["size"]
        held[texts[r.doc_id]].add(r.shard)
    assert max(size.values()) - min(size.values()) <= 2 * 46 * 3 and sum(len(s) - 1 for s in held.values()) <= 7


def plain_secrets(text):
    """Base secrets by reading character by character."""
    out, run = [], lambda at, held: next((k for k in range(at, len(text)) if text[k] not in held), len(text))
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    fold = "".join(c.lower() if c in upper else c for c in text)
    at = 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "apikey", "api_key") if fold.startswith(n, at)), None)
        if name:
            k = at + len(name)
            k += text[k:k + 1] in ("'", '"')
            k = run(k, " ")
            if text[k:k + 1] in (":", "="):
                k = run(k + 1, " ")
                k += text[k:k + 1] in ("'", '"') and k < len(text)
                end = run(k, upper + upper.lower() + digits + "+/_.=-")
                if end > k:
                    out += [("assign", at, end)] * (end - k >= 6)
                    at = end
                    continue
        at += 1
    for kind, start, held, least in (("access", "AKIA", upper + digits, 20), ("hex", "", digits + "abcdef", 24)):
        at = 0
        while at < len(text):
            end = run(at, held)
            if text.startswith(start, at) and end - at > len(start):
                out += [(kind, at, end)] * (end - at >= least)
                at = end
            else:
                at += 1
    return out


def test_base_secrets_match_a_plain_scan():
    rng = random.Random(6)
    encoding = secret_scan._encoding(os.path.join(os.environ["TOKENIZER_DIR"], secret_scan.VOCABULARY))
    # Made-up pieces, joined at random.
    pieces = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", "=", ":", " ", " ", "'", '"', "ab12", "x/y=z.", "AKIA", "Q7" * 9, "0f" * 11, "a", "é", "\n", "="]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        got = [s for s in secret_scan.secret_spans(text, encoding) if s[0] != "random"]
        assert sorted(got) == sorted(plain_secrets(text)), text


def test_long_unbroken_strings_take_one_pass():
    encoding = secret_scan._encoding(os.path.join(os.environ["TOKENIZER_DIR"], secret_scan.VOCABULARY))
    for slug in ("averylongslugofwords" * 500 + "1", "aB" * 5000 + "1", "a-b" * 4000):  # made up
        secret_scan.secret_spans(slug, encoding)


def test_empty_tables_give_empty_results(spark, no_documents):
    items = spark.createDataFrame([], "item_id string, text string")
    model = train(no_documents)
    for out in (near.near_duplicates(no_documents), find_secrets(no_documents), remove_repeated_lines(no_documents), remove_repeated_passages(no_documents),
                shard_documents(no_documents), contamination(no_documents, items), mix_sources(no_documents), identify(no_documents, model)):
        assert out.where(F.lit(True)).collect() == []
