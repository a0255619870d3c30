"""Property checks: invariants that hold for any input the tests generate."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmetrics.operators import billing as ops
from deskmetrics.operators import tickets as tops
from deskmetrics.plans import billing_reports as br
from test_billing_reports import LINES

CATEGORIES = st.sampled_from(["Voice", "Data", "voice", "Data ", None])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=2, allow_nan=False))
LINE = st.tuples(st.sampled_from([2019, 2020]), st.just(5), CATEGORIES, AMOUNTS)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(i + 1, 1, y, m, c, v) for i, (y, m, c, v) in enumerate(rows)]
    return spark.createDataFrame(data, LINES)


@SETTINGS
@given(rows=st.lists(LINE, min_size=1, max_size=25))
def test_shares_sum_to_one_and_ignore_partitioning(spark, rows):
    df = _frame(spark, rows)
    shares = br.category_share_frame(df).collect()
    by_year: dict = {}
    for r in shares:
        by_year[r.bill_year] = by_year.get(r.bill_year, 0.0) + r.share
    for total in by_year.values():
        assert total == pytest.approx(1.0)
    shuffled = br.category_share_frame(df.repartition(5).orderBy(F.rand(seed=3)))
    assert sorted(shuffled.collect()) == sorted(shares)


@SETTINGS
@given(rows=st.lists(st.tuples(CATEGORIES, AMOUNTS), min_size=1, max_size=20))
def test_identical_years_read_100_and_0(spark, rows):
    both = [(y, 5, c, v) for y in (2019, 2020) for c, v in rows]
    df = _frame(spark, both)
    for r in br.yoy_category_change_frame(df).collect():
        assert r.percent_of_prior == pytest.approx(100.0)
    g = br.yoy_total_growth_frame(df).collect()[0]
    counted = [v for c, v in rows if c is not None and v is not None and v > 0]
    assert (g.growth is None) == (not counted)
    if counted:
        assert g.growth == pytest.approx(0.0, abs=1e-12)


@SETTINGS
@given(days=st.lists(st.integers(min_value=0, max_value=120), min_size=1, max_size=12))
def test_filled_weeks_are_consecutive_sundays(spark, days):
    base = dt.datetime(2020, 1, 1, 10, 30)
    rows = [("N%d" % i, base, base + dt.timedelta(days=d, minutes=i)) for i, d in enumerate(days)]
    orders = spark.createDataFrame(rows, "sd_number string, created_at timestamp_ntz, completed_at timestamp_ntz")
    orders = orders.withColumn("completion_minutes",
                               F.timestamp_diff("MICROSECOND", "created_at", "completed_at") / 6e7)
    weeks = [r.week_end for r in tops.fill_weekly_gaps(tops.weekly_means(orders)).orderBy("week_end").collect()]
    assert all(w.weekday() == 6 for w in weeks)
    assert all((b - a).days == 7 for a, b in zip(weeks, weeks[1:]))
    assert sum(r.tickets for r in tops.weekly_means(orders).collect()) == len(days)


def test_counted_lines_drop_credits_line_by_line(spark):
    rows = [(2020, 5, "Voice", decimal.Decimal("100")), (2020, 5, "Voice", decimal.Decimal("-100"))]
    costs = ops.cost_by_period_category(ops.counted_lines(_frame(spark, rows))).collect()
    assert [(r.category, float(r.cost_exact), r.lines) for r in costs] == [("Voice", 100.0, 1)]
