"""Survival times and the completion cube: hand-worked cases, exact quantiles and the equivalent SQL."""

from __future__ import annotations

import datetime as dt
import math
import random

from conftest import write_tables
from oracle import compare
from test_ticket_reports import ACTIVITY, AS_OF, TICKETS, _tables

from deskmetrics.plans import completion_reports as cr
from deskmetrics.plans import ticket_reports as tr

DAY = 86_400_000_000


def test_survival_worked_by_hand(spark):
    # Ages in days; + is still open.  At risk and still open after: 1: 4/5 = .8; 3: .8 * 2/3 = .533; 5: .533 * 0 = 0.
    rows = [("web", 1, True), ("web", 2, False), ("web", 3, True), ("web", 4, False), ("web", 5, True),
            ("desk", 1, True), ("desk", 9, False), ("desk", 9, False), ("none", 4, False)]
    tickets = spark.createDataFrame([(s, d * DAY, x) for s, d, x in rows], "source string, micros long, done boolean")
    got = {r.source: tuple(r)[1:] for r in cr.survival_times(tickets, "source", {"half": 0.5, "most": 0.8, "few": 0.1}).collect()}
    assert got == {"web": (5, 2, 7200.0, 1440.0, 7200.0), "desk": (3, 2, None, 1440.0, None), "none": (1, 1, None, None, None)}


def test_survival_without_open_tickets_gives_exact_quantiles(spark):
    rng = random.Random(8)
    times = {s: [rng.choice([rng.randint(-9, 9), rng.randint(0, 60)]) * DAY // 7 for _ in range(rng.randint(1, 90))] for s in "abcdef"}
    tickets = spark.createDataFrame([(s, t, True) for s, x in times.items() for t in x], "source string, micros long, done boolean")
    for r in cr.survival_times(tickets, "source", {"p50": 0.5, "p75": 0.25, "p90": 0.1}).collect():
        x = sorted(times[r.source])
        assert [r.p50, r.p75, r.p90] == [x[math.ceil(len(x) * q / 100) - 1] / 60e6 for q in (50, 75, 90)]


def test_completion_survival_by_source(spark, sf001):
    assert compare(cr.completion_survival_by_source_report(spark, sf001), sf001, cr.COMPLETION_SURVIVAL_BY_SOURCE_SQL) > 5


def test_survival_leaves_out_what_comes_after(spark, scratch):
    folder = write_tables(spark, scratch, _tables(spark))
    got = {r.source: tuple(r)[1:] for r in cr.completion_survival_by_source_report(spark, folder, as_of="2020-05-02 06:00:00").collect()}
    # T1 is open after 1.25 days, T5 took 24 h and 1 s; T7 is 2.25 days old; requesters without a department name count.
    assert got == {"Phone": (2, 1, (DAY + 1_000_000) / 60e6, None, None), "Web": (1, 1, None, None, None)}


def test_completion_cube_levels_equal_the_single_reports(spark, scratch):
    folder = write_tables(spark, scratch, _tables(spark))
    rows = [tuple(r) for r in cr.completion_cube_report(spark, folder, as_of=AS_OF).collect()]
    summary = tr.ticket_resolution_summary_report(spark, folder, as_of=AS_OF).first()
    assert [r[4:] for r in rows if r[0] == "total"] == [(summary.tickets, summary.mean_minutes)]
    for level, report, columns in (
            ("source", tr.completion_by_source_report, [1]), ("department", tr.completion_by_department_report, [2]),
            ("week", tr.weekly_completion_report, [3]), ("source,week", tr.weekly_completion_by_source_report, [1, 3]),
            ("department,week", tr.weekly_completion_by_department_report, [2, 3])):
        names = ["level", "source", "department", "week_end"]
        want = {(*(r[names[c]] for c in columns), r.tickets, r.mean_minutes) for r in report(spark, folder, as_of=AS_OF).collect()}
        assert {(*(r[c] for c in columns), *r[4:]) for r in rows if r[0] == level} == want and want
    assert ("source,week", "Phone", None, dt.date(2020, 5, 3), 1, 4319.5) in rows


def test_completion_cube(spark, sf001, scratch):
    assert compare(cr.completion_cube_report(spark, sf001), sf001, cr.COMPLETION_CUBE_SQL) > 50
    none = write_tables(spark, scratch, _tables(spark, TICKETS, ACTIVITY[:0]))
    assert [tuple(r) for r in cr.completion_cube_report(spark, none).collect()] == [("total", None, None, None, 0, None)]
