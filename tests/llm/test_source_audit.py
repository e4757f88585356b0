"""The source audit against a brute-force version, and its transducer against a sorted list."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from demandlens.llm import source_audit
from demandlens.llm.language import LETTERS
from demandlens.llm.source_audit import audit_sources, shares
from demandlens.llm.transducer import Transducer
from demandlens.llm.words import scan


def audit(rows, least_docs):
    """All rows of the audit from (text, lang, source), by plain counting."""
    find = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    docs, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        docs[lang].update(set(find(text or "")))
        counts[lang, source or ""].update(find(text or ""))
    merged = defaultdict(list)
    for (lang, source) in counts:
        merged[lang or ""].append(source)
    docs = {k or "": v for k, v in docs.items()}
    counts = {(lang or "", source): c for (lang, source), c in counts.items()}
    for lang, sources in merged.items():
        kept = sorted((t for t, n in docs[lang].items() if n >= least_docs), key=str.encode)
        every = sum((counts[lang, s] for s in sources), Counter())
        p = lambda c: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        q, of = p(every), {s: p(counts[lang, s]) for s in sources}
        for s in sources:
            pair = [(o, sum(f(of[s][t], of[o][t]) for t in kept)) for o in sources if o != s]
            term = [(t, f(of[s][t], q[t])) for t in kept if counts[lang, s][t] and of[s][t] > q[t]]
            for part, found, top in (("pair", pair, len(pair)), ("term", term, 10)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:top]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("least_docs, block, sent", [(2, 1 << 17, 1 << 27), (1, 7, 1500), (1000, 7, 1)])
def test_audit_matches_plain_counting(documents, monkeypatch, least_docs, block, sent):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block)  # several transducers per language
    monkeypatch.setattr(source_audit, "PASS_BYTES", sent)  # and several passes over the texts
    monkeypatch.setattr(source_audit, "COMPARED_TERMS", 16)
    rows = [(r.text, r.lang, r.source) for r in documents.collect()]
    got = sorted(tuple(r) for r in audit_sources(documents, least_docs=least_docs).collect())
    assert got == audit(rows, least_docs) and got


def test_audit_of_no_rows_is_empty(no_documents):
    assert audit_sources(no_documents).collect() == []


def test_transducer_numbers_terms_in_byte_order():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choice("abcé日") for _ in range(rng.randint(1, 6))) for _ in range(500)}, key=str.encode)
    transducer = Transducer.from_parts(Transducer.build(t.encode() for t in terms).parts())
    asked = terms + ["zzz", "abcabcabc"] + [t.upper() for t in terms if t.isascii()]
    words = scan(pa.array([" ".join(asked)]), LETTERS)
    place = {t: i for i, t in enumerate(terms)}
    assert transducer.ordinals(words, np.arange(len(asked))).tolist() == [place.get(t.lower(), -1) for t in asked]
    endings = Transducer.build(sorted(f"{a}{b}".encode() for a in "abcdef" for b in ("ation", "ing", "s")))
    assert len(endings.final) < 12  # the six beginnings share all their endings


def test_shares_are_exact_beyond_64_bits():
    count, total = 8_999_999_999_999_999, 9_000_000_000_000_001
    assert shares(np.array([count]), np.array([total]))[0] == 1 + 10 ** 9 * count // total
