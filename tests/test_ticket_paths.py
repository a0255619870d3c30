"""Common ticket paths against brute force, and words that keep their patterns when shortened."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from test_ticket_reports import ACT, SD

from conftest import write_tables
from deskmetrics.operators.ordered_patterns import shortened
from deskmetrics.plans.ticket_paths import common_ticket_paths_report


def contains(word, pattern) -> bool:
    letters = iter(word)
    return all(c in letters for c in pattern)


def test_shortened_words_keep_their_patterns():
    rng = random.Random(9)
    for _ in range(400):
        letters = "abc"[:rng.randint(1, 3)]
        word, before, after = ("".join(rng.choices(letters, k=rng.randint(0, n))) for n in (25, 4, 4))
        length = rng.randint(1, 4)
        short = shortened(word, length)
        assert contains(word, short)
        for pattern in itertools.chain.from_iterable(itertools.product("abc", repeat=n) for n in range(length + 1)):
            assert contains(before + word + after, pattern) == contains(before + short + after, pattern)
    assert len(shortened("abcab" * 2_000, 6)) <= 40


def test_common_ticket_paths(spark, scratch):
    rng = random.Random(4)
    types = ["typeCreated", "typeUpdated", "typeNote", "typeCompleted"]
    tickets = [(i, f"T{i % 38}", 1, 1) for i in range(40)]  # two numbers have two tickets
    events = []
    for ticket, *_ in tickets:
        steps = rng.choices(types, k=rng.randint(0, 11)) if ticket else rng.choices(types[1:], k=900)  # one ticket goes on and on
        at = dt.datetime(2020, 1, 1)
        for step in steps:
            at += dt.timedelta(minutes=rng.choice([0, 5, 900]))
            events.append((len(events) ^ 1, ticket, step, at))
    odd = [(9000, 1, None, dt.datetime(2020, 1, 1)), (9001, 1, "typeNote", None), (9002, 777, "typeNote", dt.datetime(2020, 1, 1)),
           (9003, 3, "typeRare", dt.datetime(2020, 1, 1)), events[5], events[5]]
    folder = write_tables(spark, scratch, {"service_desk": spark.createDataFrame(tickets, SD), "service_desk_activity": spark.createDataFrame(events + odd, ACT)})
    got = {r.path: (r.steps, r.tickets, r.share) for r in common_ticket_paths_report(spark, folder, min_percent=20).collect()}

    number, sequences = {t: n for t, n, *_ in tickets}, {}
    for recid, ticket, step, at in sorted(set(events + odd[3:4]), key=lambda e: (e[3], e[0])):
        sequences.setdefault(number[ticket], []).append(step)
    want, paths = {}, [()]
    while paths:
        found = {(*p, t): sum(contains(s, (*p, t)) for s in sequences.values()) for p in paths for t in [*types, "typeRare"]}
        paths = [p for p, n in found.items() if n * 100 >= 20 * len(sequences)]
        want |= {" > ".join(p): (len(p), found[p], found[p] / len(sequences)) for p in paths}
    assert got == want and max(r[0] for r in want.values()) > 2

    write_tables(spark, scratch, {"service_desk_activity": spark.createDataFrame([], ACT)})
    assert common_ticket_paths_report(spark, folder).count() == 0
