"""The corpus operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deskmetrics.llm import (components, licences, mixing, packing, simhash, substrings, syncmers, token_store, tokens,
                             topk, toxicity)

SCHEMA = "doc_id long, text string, source string, n_words string, _part int"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_rows(n: int = 120, seed: int = 5) -> list[tuple]:
    """Documents of random words with shared passages, copies, nulls, empty texts and one long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Don't", "naïve", "日本語。", "<|endoftext|>", "a|b", "x　 y", "..."]
    passages = [[rng.choice(words) for _ in range(rng.randint(15, 50))] for _ in range(8)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(passages)[rng.randint(0, 5):] if rng.random() < 0.5 else rng.choices(words, k=rng.randint(1, 30))
        texts.append(rng.choice([" ", "\n", "  ", "\t "]).join(parts))
    texts[3], texts[4], texts[5], texts[6] = None, "", " \n", texts[7]
    texts[8] = " ".join(rng.choices(words, k=30_000))
    sources = ["big"] * 4 + ["small", None]
    return [(7 * i - 50, t, rng.choice(sources), "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    bits = ["a", "The", "don't", "'s", "é", "à", " ", "  ", "\n", "\t", " ", "　", "\x85", " ", "<|endoftext|>",
            "<|startoftext|>", "|", "<|", "..", "12", "٣", "?'", "日本", "。", "İ", "\x1c", "​", "😀", "_", " ", " "]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(5000)]
    found = Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)
    import pyarrow as pa
    n, ids = tokens.Encoder(tokenizer(name), ids=True).encode(pa.array(texts))
    assert n.tolist() == [len(x) for x in found]
    assert ids.tolist() == [i for x in found for i in x.ids]


def test_token_counts(docs, rows, none):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = {r.doc_id: tuple(r)[1:] for r in tokens.token_counts(docs, tokenizer("byte_bpe_50k.json"), 100).collect()}
    for key, text, *_ in rows:
        n = len(whole.encode(text or "", add_special_tokens=False))
        assert got[key] == (len((text or "").encode()), n, n > 100)
    assert tokens.token_counts(none, tokenizer("byte_bpe_50k.json")).count() == 0


def plain_simhash(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], most: int) -> dict[int, int]:
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates(docs, rows, none):
    want = {r[0]: plain_simhash(r[1]) for r in rows}
    roots = plain_components(want, 4)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (want[k], roots[k]) for k in want}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))
    assert simhash.near_duplicates(none).count() == 0


def test_rows_without_id_stay(spark):
    made_up = spark.createDataFrame([(None, "one two"), (None, "one two"), (4, "one two"), (5, "one two"), (4, "one two")],
                                    "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in simhash.drop_near_duplicates(made_up).collect()) == [0, 0, 4, 4]


def test_repeated_ids_with_different_texts(spark):
    made_up = spark.createDataFrame([(1, "one two"), (4, "one two"), (4, "other words here"), (6, "other words here"), (7, None), (8, None)],
                                    "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(made_up).collect())) == [(1, "one two"), (4, "other words here"), (7, None)]


@pytest.mark.parametrize("most,head", [(1, 2), (4, 2), (2, 3), (4, 3)])
def test_no_close_fingerprint_is_missed(spark, most, head):
    rng = random.Random(most)
    prints = {}
    for i in range(0, 400, 2):
        x = rng.getrandbits(64)
        prints[i], prints[i + 1] = x, x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, most + 2)))
    df = spark.createDataFrame([(k, v - 2**64 if v >= 2**63 else v) for k, v in prints.items()], "first long, fingerprint long")
    got = {frozenset(r) for r in simhash.linked_fingerprints(df, most, head).collect()}
    want = {frozenset((a, b)) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= most}
    assert got == want and want
    tried = simhash.chain_pairs(df, most, head)
    assert tried.count() < 40 * len(want)  # few others are looked at
    assert tried.where(simhash.unbroken(most)).count() <= tried.count()


@pytest.mark.parametrize("head", [2, 3])
def test_keys_of_fingerprints_are_never_sent_to_every_machine(spark, head):
    prints = spark.range(9).select(F.col("id").alias("first"), (F.col("id") * 3).alias("fingerprint"))
    plan = simhash.chain_pairs(prints, 4, head)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (201, 200), (200, 201), (None, 5)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_licences(spark, none):
    copy = licences.MIT_TEXT.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2031 A. Person").replace(",", " ;").replace("\n", "\n\n")
    texts = [copy, "Some prose.\nreleased under the MIT Licence", "Licensed under CC BY-NC 4.0.", "About the MIT License.", None, "", "(c) 2020 Someone"]
    got = {r.doc_id: (r.whole, r.notices) for r in licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert got == {0: ("MIT", []), 1: (None, ["MIT"]), 2: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]), 3: (None, []), 4: (None, []), 5: (None, []), 6: (None, [])}
    own = spark.createDataFrame([("mine", "Do as you please!"), (None, "x"), ("empty", None)], "licence string, text string")
    assert licences.scan(spark.createDataFrame([(1, "do as YOU please")], "doc_id int, text string"), own).first().whole == "mine"
    assert licences.scan(none).count() == 0


@pytest.mark.parametrize("name,text", [("MIT", licences.MIT_TEXT), ("ISC", licences.ISC_TEXT)])
def test_licences_in_any_wrapping(spark, name, text):
    title, _, *body = text.splitlines()
    heads = [f"{title}\n\nCopyright (c) 2031 A. Person\n\n", f"The {title} ({name})\n\nCopyright 2031, A. Person. All rights reserved.\n\n",
             "© 2031 A. Person\nAll rights reserved.\n"]
    texts = [head + textwrap.fill(" ".join(body), width) for head in heads for width in (*range(60, 82), 10**6)]
    assert any(line.lower().startswith("copyright ") for t in texts for line in t.splitlines()[4:])
    got = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.whole for r in got} == {name} and len({r.digest for r in got}) == 1


def test_full_texts_of_long_licences(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    texts, want = [], []
    for file in sorted(os.listdir(folder)):
        with open(os.path.join(folder, file), encoding="utf-8") as f:
            text = f.read()
        terms = text.split("END OF TERMS AND CONDITIONS")[0].split("ADDENDUM: How to use")[0]
        for copy in (text, terms, *("\n\n".join(textwrap.fill(x, width) for x in terms.split("\n\n")) for width in (60, 66, 75, 100, 10**6))):
            texts.append(copy)
            want.append(file.removesuffix(".txt").split("_")[0])
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "BSD-3-Clause", "MPL-2.0", "CC0-1.0"} <= set(want)
    got = {r.doc_id: r.whole for r in licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [(i, w, got[i]) for i, w in enumerate(want) if got[i] != w] == []
    mixed = texts[0] + "\nOther terms apply as well."
    assert licences.scan(spark.createDataFrame([(1, mixed)], "doc_id int, text string")).first().whole is None


@pytest.mark.parametrize("line,name", [
    ("Released under the Apache License, Version 2.0.", "Apache-2.0"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file', "Apache-2.0"),
    ("Licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
    ("This program is distributed under the terms of the GPLv2+.", "GPL-2.0-or-later"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1-or-later"),
    ("The text is available under the Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("This code is not licensed under the MIT License.", None),
    ("Licensed under the terms of our contract.", None),
])
def test_licence_notices(spark, line, name):
    got = licences.scan(spark.createDataFrame([(1, f"Some prose.\n{line}\nMore prose."), (2, line)], "doc_id int, text string")).collect()
    assert {r.doc_id: (r.whole, r.notices) for r in got} == {1: (None, [name] if name else []), 2: (name, [name] if name else [])}


def test_fingerprints_of_edited_texts(docs, rows, none, monkeypatch):
    monkeypatch.setattr(syncmers, "PART_BYTES", 20_000)
    got = {r.doc_id: r for r in syncmers.edited_likeness(docs).collect()}
    order = sorted(((r[0], r[1] or "") for r in rows), reverse=True)
    for i, (key, text) in enumerate(order):
        following = order[(i + 1) % len(order)][1]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert (got[key].n_chars, got[key].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[key].edited_fingerprint == syncmers.anchors(edited).tobytes().hex()
    assert len({r.fingerprint for r in got.values()}) == len({r[1] or "" for r in rows})
    assert syncmers.edited_likeness(none).count() == 0


def test_likeness_follows_the_shared_text():
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefghij ", k=6000))
    other = "".join(rng.choices("abcdefghij ", k=6000))
    a = syncmers.anchors(text)
    assert syncmers.likeness(a, a) == 1.0
    assert syncmers.likeness(a, syncmers.anchors(other)) < 0.05
    assert abs(syncmers.likeness(a, syncmers.anchors(text[:3000] + other[:3000])) - 0.5) < 0.2
    assert syncmers.likeness(a, syncmers.anchors("new start " + text)) > 0.9


def test_likeness_survives_insertions():
    worst = []
    for seed in range(30):
        rng = random.Random(seed)
        text, more = ("".join(rng.choices("abcdefghij ", k=n)) for n in (6000, 900))
        once = text[:3000] + more[:300] + text[3000:]
        thrice = text[:1500] + more[:300] + text[1500:3000] + more[300:600] + text[3000:4500] + more[600:] + text[4500:]
        worst.append([syncmers.likeness(syncmers.anchors(text), syncmers.anchors(x)) for x in (once, thrice)])
        turned = syncmers.anchors(text[3000:] + text[:3000])  # the halves change places
        assert 0.3 < syncmers.likeness(syncmers.anchors(text), turned) < 0.85
    assert np.mean(worst, axis=0)[0] > 0.94 and np.mean(worst, axis=0)[1] > 0.85 and np.min(worst, axis=0)[0] > 0.85


def sentences(rng, n):
    """Made-up labelled sentences: 'vile' marks toxic ones, and toxic ones name one group more often."""
    out = []
    for i in range(n):
        toxic = i % 3 == 0
        group = "muslim" if rng.random() < (0.9 if toxic else 0.1) else "christian"
        out.append((i, " ".join(rng.choices("the a day sun walks talks in old town".split(), k=12)) + f" {group}" + " vile" * toxic, int(toxic)))
    return out


def test_toxicity_learns_words_but_not_group_names(spark):
    data = sentences(random.Random(3), 600)
    docs = spark.createDataFrame([r[:2] for r in data], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in data] + [(9999, 1), (5, None)], "doc_id long, toxic int").where("not (doc_id = 5 and toxic is not null)")
    probe = spark.createDataFrame([(1, "a vile day"), (2, "the muslim walks in town"), (3, "the christian walks in town"), (4, None), (5, "")], "doc_id long, text string")

    def scores(penalty):
        model = toxicity.train(docs, labels, swap_penalty=penalty)
        return {r.doc_id: r.score for r in toxicity.scored(probe, model).collect()}, model

    plain, _ = scores(0.0)
    fair, model = scores(50.0)
    assert fair[1] > 0.7 > fair[2] and fair[4] == fair[5]
    assert abs(fair[2] - fair[3]) < 0.3 * abs(plain[2] - plain[3])
    assert sorted(r.doc_id for r in toxicity.drop_toxic(probe, model).collect()) == [2, 3, 4, 5]
    assert toxicity.drop_toxic(probe.limit(0), model).count() == 0


def test_toxicity_without_labels(docs, spark):
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.scored(docs, model).collect()} == {0.5}


def test_held_out_accuracy(spark, data_dir):
    from deskmetrics.llm import queries

    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    got = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas().dropna()
    assert got.toxic[got.predicted == 1].mean() > 0.9
    assert got.predicted[got.toxic == 1].mean() > 0.7


def test_packing(docs, rows, none):
    from tokenizers import Tokenizer

    whole, capacity = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 64
    got = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity).collect()
    ids = {r[0]: whole.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}
    sequences: dict[int, list] = {}
    for r in got:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == r.piece * capacity and len(part) == r.length
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / capacity + 1
    assert packing.pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_places_follow_the_sum_of_squares():
    rng = np.random.default_rng(11)
    for _ in range(40):
        capacity = int(rng.integers(5, 40))
        lengths = rng.integers(1, capacity + 1, rng.integers(0, 60))
        where, offset = packing.place(lengths, capacity)
        room: dict[int, int] = {}
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            def squares(at):
                after = [r - lengths[i] * (s == at) for s, r in room.items()]
                return sum(after.count(gap) ** 2 for gap in set(after) if gap)

            fits = [s for s, r in room.items() if r >= lengths[i]]
            if fits:
                assert where[i] in fits and squares(where[i]) == min(map(squares, fits))
            else:
                assert where[i] not in room
                room[int(where[i])] = capacity
            assert offset[i] == capacity - room[int(where[i])]
            room[int(where[i])] -= int(lengths[i])


def test_mixing_repeats_small_sources(spark, none):
    rows = [(i, "w " * 20, "big") for i in range(800)] + [(1000 + i, "w " * 20, "small") for i in range(100)] + [
        (2000 + i, "w " * 20, None) for i in range(300)] + [(3000, None, "silent"), (3001, "", "silent")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, max_repeats=2.0)
    seen = {r.source: (r.n, r.ids) for r in got.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert seen["big"] == (800, 800) and seen["silent"] == (2, 2) and seen["small"] == (200, 100)
    assert seen[None][1] == 300 and 300 < seen[None][0] < 600  # between the largest source and the smallest
    half = got.where("mix_position < 0.5").groupBy("source").count().collect()
    assert abs({r.source: r["count"] for r in half}["big"] - 400) < 80
    assert mixing.mix(none).count() == 0
    assert mixing.mix(docs, entropy=0.0).count() == len(rows)  # the corpus as it is


def test_exponent_meets_the_entropy(spark):
    shares = spark.createDataFrame([(0.8,), (0.15,), (0.05,)], "share double")
    weight = np.array([0.8, 0.15, 0.05]) ** mixing.find_exponent(shares, entropy=0.9)
    weight /= weight.sum()
    assert abs(-(weight * np.log(weight)).sum() - 0.9) < 1e-6


@pytest.mark.parametrize("limit", [1.0, 1.5, 4.0, 1e9])
def test_exponent_meets_the_repetition_limit(spark, limit):
    share = np.random.default_rng(3).dirichlet(np.full(40, 0.5)) + 1e-9
    found = mixing.find_exponent(spark.createDataFrame([(float(s),) for s in share], "share double"), max_repeats=limit)

    def repeats(exponent):
        return (share ** (exponent - 1)).max() / (share ** (exponent - 1)).min()

    low, high = 0.0, 1.0
    for _ in range(60):
        low, high = (low, (low + high) / 2) if repeats((low + high) / 2) <= limit else ((low + high) / 2, high)
    assert found == pytest.approx(high, abs=1e-7) and repeats(found) <= limit * (1 + 1e-9)


def test_mixture_against_its_definition(spark):
    """Each source is seen share ** (exponent - 1) times, relative to the least seen; whole passes first, then a part of a last one."""
    sizes = {"a": 600, "b": 250, "c": 90, "d": 60}
    rows = [(i, "word " * 10, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, max_repeats=3.0).groupBy("source", "doc_id").agg(F.count("*").alias("n"), F.max("mix_pass").alias("last")).collect()
    share = {s: n / 1000 for s, n in sizes.items()}
    exponent = 1 - np.log(3.0) / np.log(share["a"] / share["d"])
    for s, n in sizes.items():
        times = [r.n for r in got if r.source == s]
        seen = (share[s] / share["a"]) ** (exponent - 1)
        assert len(times) == n and set(times) <= {int(seen + 1e-6), int(seen + 1e-6) + 1}
        assert abs(sum(times) - seen * n) <= 1.01
        assert all(r.last == r.n - 1 for r in got)


def test_estimated_token_shares_follow_the_tokenizer(spark):
    import pyarrow as pa

    rng = random.Random(5)
    texts = {"en": " ".join(rng.choices("the weather in this valley changes quickly, so people carry an umbrella almost everywhere.".split(), k=900)),
             "ja": "".join(rng.choices("この谷の天気は変わりやすいので人々はほとんどいつも傘を持ち歩く。", k=3000)),
             "code": "for (i = 0; i < 10; i++) { sum += x[i]; }\n" * 150}
    exact, _ = tokens.Encoder(tokenizer("byte_bpe_50k.json"), ids=False).encode(pa.array(texts.values()))
    about = [r.n for r in spark.createDataFrame(list(enumerate(texts.values())), "i int, text string").select("i", mixing.token_estimate(F.col("text")).alias("n")).orderBy("i").collect()]
    ratio = np.array(about) / exact
    assert ratio.max() / ratio.min() < 2.2  # counting words, Japanese would weigh a thousandth


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 60)
    monkeypatch.setattr(topk, "QUERIES", 4)
    monkeypatch.setattr(topk, "LEAF", 8)
    rng = np.random.default_rng(4)
    points = rng.integers(-3, 4, (300, 5)) / 2  # many ties
    data = [(i, p.tolist()) for i, p in enumerate(points)] + [(300, None), (350, [1.0, None, 1.0, 1.0, 1.0]), (400, [float("nan")] * 5),
                                                             (450, [float("inf")] * 5), (500, [1.0, 2.0])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.nearest(df, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(points * 256).astype(int)
    scores, want = whole @ whole.T, {}
    for q in range(0, 300, 50):
        for rank, (s, i) in enumerate(sorted((-scores[q, i], i) for i in range(300) if i != q)[:5], 1):
            want[q, rank] = (i, -s)
    assert got == want
    assert topk.nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_clustered_vectors_skip_shards(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 50)
    monkeypatch.setattr(topk, "QUERIES", 5)
    rng = np.random.default_rng(8)
    middles = rng.normal(0, 1, (12, 16))
    points = middles[rng.integers(0, 12, 1000)] + rng.normal(0, 0.02, (1000, 16))
    points[300:600] = points[300]  # one vector very often
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + [(0, points[0].tolist())], "vec_id long, embedding array<double>")
    seen = []
    visits = topk.visits

    def counted(asked, cells):
        out = visits(asked, cells).checkpoint()
        seen.append((out.count(), asked.count() * int(sum(c.shards.sum() for c in cells.values()))))
        return out

    monkeypatch.setattr(topk, "visits", counted)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.nearest(df, F.col("vec_id") % 50 == 25).collect()}
    whole = np.floor(points * 256).astype(int)
    scores, ids = np.vstack([whole, whole[:1]]) @ whole.T, [*range(1000), 0]
    assert got == {(q, rank): (i, -s) for q in range(25, 1000, 50) for rank, (s, i) in enumerate(
        sorted((-scores[j, q], i) for j, i in enumerate(ids) if i != q)[:5], 1)}
    assert seen[0][0] < 0.5 * seen[0][1]


def plain_repeats(rows, window):
    seen, out = set(), {}
    for key, text in sorted((r[0], r[1]) for r in rows if r[1] is not None):
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone[i:i + window] = [True] * window
            seen.add(run)
        out[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g) if any(gone) else text)
    return out


@pytest.mark.parametrize("window", [5, 20])
def test_repeated_passages(docs, rows, none, monkeypatch, window):
    monkeypatch.setattr(substrings, "PART_BYTES", 30_000)
    got = substrings.drop_repeats(docs, window)
    assert got.columns == ["doc_id", "text", "source", "_part", "n_words", "n_removed"]
    want = plain_repeats(rows, window) | {r[0]: (0, 0, None) for r in rows if r[1] is None}
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == want
    assert sum(v[1] for v in want.values()) > 0
    assert substrings.drop_repeats(none).count() == 0


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 70_001).astype(np.uint32)
    packed = token_store.pack_bits(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    assert (token_store.unpack_bits(packed, width, 0, len(ids)) == ids).all()
    assert (token_store.unpack_bits(packed, width, 65_999, 321) == ids[65_999:66_320]).all()


def test_token_store_round_trip(spark, docs, rows, none, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "BLOCK_IDS", 2_000)
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_store.write_token_store(docs, tokenizer("byte_bpe_50k.json"), f"{scratch}/store", end_id=2)
    got, start = {r.doc_id: r for r in token_store.read_token_store(spark, f"{scratch}/store").collect()}, 0
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32, bytes(got[key].ids)) == (start, len(data) // 4, zlib.crc32(data), data)
        start += len(data) // 4
    blocks = spark.read.parquet(f"{scratch}/store").orderBy(F.input_file_name(), "block").collect()
    assert [i for b in blocks for i in b.docs] == sorted(r[0] for r in rows) and len(blocks) > 8
    assert [(b.first_doc, b.last_doc) for b in blocks] == [(b.docs[0], b.docs[-1]) for b in blocks]
    token_store.write_token_store(none, tokenizer("byte_bpe_50k.json"), f"{scratch}/none", end_id=2)
    assert token_store.read_token_store(spark, f"{scratch}/none").count() == 0


def test_one_document_is_read_alone(spark, docs, rows, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "BLOCK_IDS", 2_000)
    path, whole = f"{scratch}/store", Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    odd = spark.createDataFrame([(6, "the same id"), (6, "and another text"), (6, "the same id"), (None, "no id")], "doc_id long, text string")
    token_store.write_token_store(docs.select("doc_id", "text").union(odd), tokenizer("byte_bpe_50k.json"), path)
    for key, text, *_ in rows[::9]:
        if key != 6:
            got = token_store.read_document(spark, path, key)
            assert [x.tolist() for x in got] == [whole.encode(text or "", add_special_tokens=False).ids]
    assert [whole.decode(x.tolist()) for x in token_store.read_document(spark, path, 6)].count("the same id") == 2
    assert token_store.read_document(spark, path, 10**9) == []
    key = rows[40][0]
    assert spark.read.parquet(path).where((F.col("first_doc") <= key) & (F.col("last_doc") >= key)).count() == 1
