"""Personal data and what reveals it.  All names, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from deskmetrics.llm import disclosure


def plain_base(text: str) -> str:
    """The patterns as they are defined, without the shortcuts that keep long texts fast."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in reversed(m[0]) if c.isdigit()]
        check = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
        out += [(m.start(), 2, m.end())] if 14 <= len(digits) <= 19 and check % 10 == 0 else []
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for a, k, b in sorted(out))


def test_personal_data_is_found_by_its_form():
    rng = random.Random(1)
    bits = ["a", "b@", "@", "c.d", "..", ".", "1", "25", "256", "+", "+1", " ", "-", "(", ")", "4111 1111 1111 11", "0", "é", "_", "1.2.3.4", "12345"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(30_000)]
    assert [t for t in texts if disclosure.listed(disclosure.personal_spans(t)) != plain_base(t)] == []
    assert {s.split(":")[0] for t in texts for s in plain_base(t).split(",") if s} == {"email", "ip", "card", "phone"}


def test_long_runs_stay_fast():
    text = "a" * 300_000 + " " + "1" * 300_000 + " @ " + "x@" * 100_000 + " +1" + "(" * 100_000
    assert disclosure.personal_spans(text) == []


def test_words_that_reveal_an_entity(spark):
    rng = random.Random(4)
    common = [a + b for a in ("lo", "mi", "ra", "te", "su") for b in ("ka", "no", "pe", "ri", "da")]

    def prose(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, prose(30), "x") for i in range(400)]
    rows += [(1000 + i, f"{prose(20)} ask Quimbel at q.b@mail.example today {prose(20)} Quimbel {prose(3)}", "x") for i in range(6)]
    rows += [(2000 + i, "the rare word zyxomma stands by +1 (555) 555-0100 in each copy", "x") for i in range(9)]  # copies prove nothing
    rows += [(3000 + i, f"{prose(9)} Ortelan {prose(9)}", "x") for i in range(8)]
    rows += [(4000 + i, f"{prose(9)} Ortelan 10.20.30.40 {prose(9)}", "x") for i in range(4)]  # a third of the word's documents
    rows += [(5000, None, None), (5001, "", None), (1000, rows[400][1], "again"), (None, "card 4111-1111-1111-1111-0", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(4)
    got = {r.doc_id: r for r in disclosure.personal_data(docs).collect()}
    assert {k: r.base for k, r in got.items()} == {r[0]: plain_base(r[1] or "") for r in rows}
    kinds = {k: sorted(s.split(":")[0] for s in r.spans.split(",") if s) for k, r in got.items()}
    assert kinds[0] == kinds[5000] == kinds[5001] == [] and kinds[3000] == []
    assert kinds[1003] == ["email", "removed", "removed"] or kinds[1003].count("removed") > 2
    assert kinds[2001] == ["phone"]
    assert kinds[4001] == ["initial", "ip"]

    clean = disclosure.sanitised(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert "Quimbel" not in texts[1003] and "[email]" in texts[1003]
    assert "O. [ip]" in texts[4001] and texts[0] == rows[0][1] and texts[5000] is None
    assert disclosure.personal_data(docs.limit(0)).count() == 0
