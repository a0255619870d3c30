"""Physical-plan checks: pushed filters, pruned scans, no Python in relational work."""

from __future__ import annotations

import pytest

from deskmetrics.plans import billing_reports as br
from deskmetrics.plans import forecast_reports as fr
from deskmetrics.plans import ticket_reports as tr


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_filter_reaches_the_scan(spark, sf001):
    plan = _plan(br.cost_by_category_report(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(bill_year,2020)" in plan and "EqualTo(bill_month,5)" in plan
    assert "bills_recid" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "SortAggregate" not in plan


def test_recent_creations_push_type_and_time(spark, sf001):
    plan = _plan(tr.recent_ticket_numbers_report(spark, sf001))
    assert "EqualTo(activity_type,typeCreated)" in plan
    assert "GreaterThanOrEqual(modified_date" in plan
    assert "notes" not in plan


def test_ticket_rollup_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(tr.service_orders_report(spark, sf001))
    # Partial aggregation by ticket id appears below the first exchange of activity.
    assert "partial_min" in plan or "partial_bool_or" in plan


def test_no_python_in_relational_reports(spark, sf001):
    for df in (tr.service_orders_report(spark, sf001), br.billing_yoy_report(spark, sf001),
               tr.ticket_activity_detail_report(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_small_cohort_is_broadcast_into_the_activity_scan(spark, sf001):
    plan = _plan(tr.service_orders_report(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The whole activity log is never sort-merge joined for a 30-day report.
    assert "SortMergeJoin" not in plan


def _scans(df, table: str) -> int:
    return sum(1 for line in _plan(df).splitlines() if line.startswith("Location:") and f"/{table}.parquet" in line)


@pytest.mark.parametrize("report", [br.billing_yoy_report, br.yoy_category_change_report, br.yoy_total_growth_report,
                                    br.yoy_all_periods_report, br.yoy_growth_all_periods_report],
                         ids=lambda r: r.__name__)
def test_years_are_compared_in_one_scan(spark, sf0001, report):
    assert _scans(report(spark, sf0001), "bill_details") == 1


def test_stored_cohort_and_orders_are_not_computed_again(spark, sf0001):
    assert _scans(tr.service_orders_report(spark, sf0001), "service_desk_activity") == 1
    assert _scans(tr.ticket_resolution_report(spark, sf0001), "service_desk_activity") == 0


def test_forecasts_are_dated_without_another_scan(spark, sf0001):
    assert _scans(fr.sarima_forecast_report(spark, sf0001), "bills") == 1
    assert _scans(fr.bill_history_with_forecast_report(spark, sf0001), "bills") == 2
