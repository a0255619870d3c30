"""Values worked by hand, or by the model itself, for reports that are otherwise compared with SQL only."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from test_forecast import _bills
from test_ticket_reports import AS_OF, _tables

from conftest import write_tables
from deskmetrics.operators import sarima
from deskmetrics.plans import bill_rollups
from deskmetrics.plans import billing_reports as br
from deskmetrics.plans import forecast_reports as fr
from deskmetrics.plans import ticket_reports as tr

LINES = "recid long, bill_year int, bill_month int, revenue_object_code_desc string, cost decimal(18,2)"


def test_weekly_means_by_source_and_department(spark, scratch):
    folder, week = write_tables(spark, scratch, _tables(spark)), {n: dt.date(2020, 5, n) for n in (3, 10, 24)}
    by_source = {tuple(r) for r in tr.weekly_completion_by_source_report(spark, folder, as_of=AS_OF).collect()}
    assert by_source == {("Phone", week[3], 1, 4319.5), ("Phone", week[24], 1, 30.5), ("Web", week[3], 1, 3600.0), ("Web", week[10], 1, 60.0)}
    by_department = {tuple(r) for r in tr.weekly_completion_by_department_report(spark, folder, as_of=AS_OF).collect()}
    assert by_department == {("IT", week[3], 2, 3959.75), ("IT", week[24], 1, 30.5)}


def test_squares_have_a_constant_difference(spark, scratch):
    # With y = k * k, every seasonal difference of a first difference is 24, and decays by half a step ahead.
    rows = [(k, 1, dt.date(2018 + (k - 1) // 12, (k - 1) % 12 + 1, 28), 0, 1, f"{k * k}.99") for k in range(1, 25)]
    folder = write_tables(spark, scratch, {"bills": _bills(spark, rows)})
    found = [r.differenced for r in fr.seasonal_difference_report(spark, folder).orderBy("step").collect()]
    assert found == [None] * 13 + [24] * 11
    line = {r.step: (r.kind, r.bill_date, r.total) for r in fr.bill_history_with_forecast_report(spark, folder).collect()}
    assert line[24] == ("history", dt.date(2019, 12, 28), 576.0) and len(line) == 36
    assert line[25] == ("forecast", dt.date(2020, 1, 28), 576 + 13**2 - 12**2 + 12.0)
    assert line[26] == ("forecast", dt.date(2020, 2, 28), line[25][2] + 14**2 - 13**2 + 6.0)


def test_growth_of_every_month_with_a_year_before(spark, scratch):
    rows = [(1, 2019, 5, "a", 40), (2, 2019, 5, "b", 60), (3, 2020, 5, "a", 150), (4, 2020, 5, "a", -20), (5, 2020, 5, None, 9), (6, 2020, 6, "a", 1), (3, 2020, 5, "a", 150)]
    folder = write_tables(spark, scratch, {"bill_details": spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows], LINES)})
    assert [tuple(r) for r in br.yoy_growth_all_periods_report(spark, folder).collect()] == [(2020, 5, 150.0, 100.0, 0.5)]


def test_category_cost_forecast(spark, scratch):
    rng, rows, cost = np.random.default_rng(3), [], []
    for k in range(48):
        cost.append(round(900 + 5 * k + 80 * np.sin(k * np.pi / 6) + rng.normal(0, 9), 2))
        rows += [(2 * k, 2016 + k // 12, k % 12 + 1, "voice", Decimal("100.00")), (2 * k + 1, 2016 + k // 12, k % 12 + 1, "voice", Decimal(f"{cost[-1] - 100:.2f}"))]
    rows += [(900 + k, 2019, k + 1, "new", Decimal("5.00")) for k in range(12)]
    folder = write_tables(spark, scratch, {"bill_details": spark.createDataFrame(rows, LINES)})
    got = fr.category_cost_forecast_report(spark, folder).orderBy("step_ahead").collect()
    model = sarima.fit(np.array(cost))
    want = sarima.forecast(np.array(cost), *(model[c] for c in ("ar", "ma1", "ma2", "sma", "intercept")), 12)
    assert [(r.category, r.step_ahead, r.bill_year, r.bill_month) for r in got] == [("voice", k, 2020, k) for k in range(1, 13)]
    assert [r.forecast for r in got] == pytest.approx(want.tolist(), rel=1e-6)


def test_bill_forecast_rollup(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(100 * a + k, a, dt.date(2016 + k // 12, k % 12 + 1, 28), 0, 1, f"{300 * a + 2 * k + rng.normal(0, 9):.2f}") for a in (1, 2) for k in range(40)]
    accounts = spark.createDataFrame([(1, 7, 11, "voice"), (2, 7, 12, "data")], "recid long, customer_contacts_recid long, dept_hierarchy_recid long, service string")
    dept = spark.createDataFrame([(11, None, "IT"), (12, 11, "Desk")], "recid long, parent_recid long, name string")
    folder = write_tables(spark, scratch, {"bills": _bills(spark, rows), "accounts": accounts, "dept_hierarchy": dept})
    own = {(r.account_recid, r.bill_date.replace(day=1)): r.total for r in fr.billing_forecast_report(spark, folder).where("kind = 'forecast'").collect()}
    got = {(r.grouping, r.member, r.month): (r.own_total, r.total) for r in bill_rollups.bill_forecast_rollup_report(spark, folder).collect()}
    months = {m for _, m in own}
    assert len(months) == 12 and len(got) == 12 * 5
    for m in months:
        a, b = own[1, m], own[2, m]
        assert got["customer", "7", m] == pytest.approx((a + b, a + b)) and got["service", "data", m] == pytest.approx((b, b))
        assert got["department", "11", m] == pytest.approx((a, a + b)) and got["department", "12", m] == pytest.approx((b, b))
