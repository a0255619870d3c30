"""How sources differ in their words, against a plain version, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from deskmetrics.llm import divergence
from deskmetrics.llm.transducer import Transducer

SCHEMA = "doc_id long, text string, lang string, source string, term string, ordinal int"


def plain_divergence(rows, least, top):
    """The definition word for word: rows of text, language and source."""
    upper = {c: c + 32 for c in range(65, 91)}
    docs, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [x.translate(upper) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for of, s in used if of == lang]

        def shares(n):
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        share = {s: shares(used[lang, s]) for s in sources}
        whole = shares(sum((used[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(apart(share[s][t], share[o][t]) for t in kept)) for o in sources if o != s]
            marks = [(t, apart(share[s][t], whole[t])) for t in kept if used[lang, s][t] and share[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", marks, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


def test_transducer_numbers_its_terms():
    rng = random.Random(7)
    words = sorted({"".join(rng.choices(["a", "b", "ing", "é", "日本"], k=rng.randint(1, 6))) for _ in range(900)} | {"a" * 3000}, key=str.encode)
    machine = Transducer.of(w.encode() for w in words)
    again = Transducer.unpack(machine.pack())
    probe = [*words, "", "c", "aing" * 9, "日"]
    want = [words.index(w) if w in words else -1 for w in probe]
    assert machine.places(pa.array(probe)).tolist() == again.places(pa.array(probe)).tolist() == want
    # States that accept the same endings are one.
    assert len(Transducer.of([b"cats", b"dogs", b"rats"]).final) == 7
    assert Transducer.of([]).places(pa.array(["a", ""])).tolist() == [-1, -1]


@pytest.mark.parametrize("shard,cells", [(100_000, 1 << 20), (7, 40)])
def test_source_divergence(spark, monkeypatch, shard, cells):
    monkeypatch.setattr(divergence, "SHARD", shard)
    monkeypatch.setattr(divergence, "CELLS", cells)
    rng = random.Random(3)
    words = ["Tree", "tree", "don't", "naïve", "ÄRGER", "日本語", "x2y", "sun", "moon", "_", "été"]
    rows = [(" ".join(rng.choices(words[i % 3:], k=rng.randint(0, 25))), rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "", None]))
            for i in range(160)]
    rows += [("only once", "xx", "a"), (None, "xx", "b"), ("", "yy", "alone"), ("tree " * 20_000, "en", "long")] + rows[:3]
    docs = spark.createDataFrame([(i, *r, "clash", 1) for i, r in enumerate(rows)], SCHEMA)
    got = {tuple(r) for r in divergence.source_divergence(docs, least_docs=10, top=4).collect()}
    want = plain_divergence(rows, 10, 4)
    assert got == want
    assert ("xx", "a", "pair", "b", 0, 1) in want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact():
    n, total = np.array([10**15 - 1, 12_345_678_901_234, 1]), np.array([10**15, 8 * 10**15, 7 * 10**15])
    assert divergence.parts_per_billion(n, total).tolist() == [1 + 10**9 * a // b for a, b in zip(n.tolist(), total.tolist())]
