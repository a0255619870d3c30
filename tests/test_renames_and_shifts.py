"""Renamed categories and level shifts against brute force, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from test_forecast import _bills

from conftest import write_tables
from deskmetrics.operators import level_shifts
from deskmetrics.plans import category_renames
from deskmetrics.plans import forecast_reports as fr


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_renamed_categories(spark):
    rng = random.Random(2)
    names = ["voice", "voice plan", "voicé", "Fax Line ", "fax lines", "mobile", "mobile data", "promo", "日本 line", "日本 lane"]
    lines = [(i, rng.choice([2018, 2019, 2020]), rng.randint(1, 9), rng.choice(names), Decimal(rng.randint(-200, 900)) / 100) for i in range(120)]
    lines += [(900, 2019, 12, "old", Decimal(1)), (901, 2021, 12, "old plan", Decimal(1)), lines[0]]
    df = spark.createDataFrame(lines, "recid long, bill_year int, bill_month int, revenue_object_code_desc string, cost decimal(18,2)")
    got = {tuple(r[:4]): (r.likeness, r.ly_cost, r.ty_cost, r.percent_of_prior) for r in category_renames.renamed_categories(df).collect()}
    cost: dict = {}
    for _, year, month, name, value in set(lines):
        if value > 0:
            month_costs = cost.setdefault((year, month), {})
            month_costs[name.strip().lower()] = month_costs.get(name.strip().lower(), 0) + value
    want = {}
    for (year, month), new in cost.items():
        old = cost.get((year - 1, month), {})
        pairs = sorted((edits(a, b) / max(len(a), len(b)), a.encode(), b.encode(), a, b) for a in set(old) - set(new) for b in set(new) - set(old))
        used = set()
        for unlike, *_, a, b in pairs:
            if unlike <= 0.5 and not {(0, a), (1, b)} & used:
                used |= {(0, a), (1, b)}
                want[year, month, a, b] = (1 - unlike, float(old[a]), float(new[b]), float(new[b]) / float(old[a]) * 100)
    assert set(got) == set(want) and len(want) > 3
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def brute_force_cuts(x, penalty, shortest):
    n, found = len(x), []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if min(b - a for a, b in zip(edges, edges[1:])) >= shortest:
                fits = (np.polyfit(np.arange(a, b), x[a:b], 1, full=True)[1] for a, b in zip(edges, edges[1:]))
                found.append((round(sum(float(f[0]) if len(f) else 0.0 for f in fits) + penalty * k, 9), k, cuts))
    return list(min(found)[2])


def test_cuts_match_brute_force():
    rng = np.random.default_rng(3)
    many = 0
    for _ in range(60):
        x = rng.normal(0, 0.1, rng.integers(8, 17))
        x = x + np.where(np.arange(len(x)) >= rng.integers(2, len(x)), rng.choice([0.0, 0.6, -0.9]), 0.0)
        cuts = level_shifts.best_cuts(x, 0.05, 4)
        assert cuts == brute_force_cuts(x, 0.05, 4)
        many += bool(cuts)
    assert many > 15
    assert level_shifts.best_cuts(np.zeros(30), 0.2) == [] and level_shifts.best_cuts(np.zeros(0), 0.2) == []


def test_planted_shifts_are_found(spark, scratch):
    rng, rows = np.random.default_rng(1), []
    for account, n in ((1, 60), (2, 60), (3, 23), (4, 60)):
        for k in range(n):
            level = 1000 * (1 + 0.2 * np.sin(k * np.pi / 6)) * np.exp(0.004 * k + rng.normal(0, 0.02))
            level *= 1.6 if account in (1, 4) and k >= 30 else 1.0
            level *= 5000 if account == 4 and k == 12 else 1.0  # an outlier is no shift
            rows.append((len(rows), account, dt.date(2015 + k // 12, k % 12 + 1, 28), 0, 1, f"{level:.2f}"))
    folder = write_tables(spark, scratch, {"bills": _bills(spark, rows)})
    got = {(r.account_recid, r.bill_date): r.ratio for r in fr.bill_level_shifts_report(spark, folder).collect()}
    assert set(got) == {(1, dt.date(2017, 7, 28)), (4, dt.date(2017, 7, 28))}
    assert all(r == pytest.approx(1.6, rel=0.05) for r in got.values())
