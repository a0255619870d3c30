"""Tasks stay small however large a table or a single ticket is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskmetrics import session
from deskmetrics.operators import tickets
from deskmetrics.plans import forecast_reports, growth_drivers
from deskmetrics.sources import ingest
from test_plans import _plan


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 500)


def _largest(df, place) -> int:
    return df.select(place.alias("place")).groupBy("place").count().agg(F.max("count")).first()[0]


def _log(spark):
    """4,000 events and a copy of each; every other one is of ticket 1."""
    events = spark.range(4000).select(
        F.col("id").alias("recid"), F.when(F.col("id") % 2 == 1, 1).otherwise(F.col("id")).alias("service_desk_recid"),
        F.lit("typeNote").alias("activity_type"), F.lit("2020-05-01").cast("timestamp_ntz").alias("modified_date"))
    return events.union(events)


def test_a_standing_ticket_is_shared_out(spark, small_tasks):
    numbers = spark.range(1, 4000).select(F.col("id").alias("ticket_recid"), F.concat(F.lit("T"), "id").alias("sd_number"))
    found = tickets.with_tickets(_log(spark), numbers, busy=100)
    assert _largest(found, F.spark_partition_id()) < 500
    rows = {(r.recid, r.sd_number) for r in found.collect()}
    assert found.count() == len(rows) == 3999  # ticket 0 has no number
    assert rows == {(i, "T1" if i % 2 else f"T{i}") for i in range(1, 4000)}


def test_activity_is_copied_in_even_parts(spark, scratch, small_tasks):
    tables = {"service_desk": "sd_number string, sd_source_lists_recid long, requestor_contacts_recid long", "lists": "value string",
              "contacts": "last_name string, dept_hierarchy_recid long", "dept_hierarchy": "name string"}
    for name, columns in tables.items():
        spark.createDataFrame([], f"recid long, {columns}").write.parquet(f"{scratch}/in/{name}.parquet")
    _log(spark).write.parquet(f"{scratch}/in/service_desk_activity.parquet")
    ingest.ingest_ticket_tables(spark, f"{scratch}/in", f"{scratch}/lake")
    copied = spark.read.parquet(f"{scratch}/lake/service_desk_activity.parquet")
    assert copied.count() == 4000 and _largest(copied, F.input_file_name()) < 500


def test_bill_lines_are_compared_in_even_parts(spark, small_tasks):
    lines = spark.range(8000).select((F.col("id") % 4000).alias("recid"), (2019 + F.col("id") % 2).alias("bill_year"), (F.col("id") % 4).alias("bill_month"))
    found = ingest.dedupe_bill_lines(lines)
    assert found.count() == 4000 and _largest(found, F.spark_partition_id()) < 700


def test_bill_lines_go_straight_to_their_parts(spark, monkeypatch):
    """Lines for 401 tasks are shared by 200 that take twice as many; four times as many are the most."""
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    assert [session.tasks_for(spark.range(n)) for n in (5, 4000)] == [1, 401]
    for n, tasks in ((1500, 151), (4000, 200), (12_000, 301)):
        lines = spark.range(n).select(F.col("id").alias("recid"), F.lit(2019).alias("bill_year"), F.lit(5).alias("bill_month"))
        assert f", {tasks}), REPARTITION_BY_NUM" in _plan(ingest.dedupe_bill_lines(lines))


def test_growth_is_explained_in_tasks_that_follow_the_number_of_lines(spark, sf0001, small_tasks):
    n = 1 + spark.read.parquet(f"{sf0001}/bill_details.parquet").count() // 500
    plan = _plan(growth_drivers.billing_growth_drivers_report(spark, sf0001))
    assert plan.count(f", {n}), REPARTITION_BY_NUM") >= 2


@pytest.mark.parametrize("fitted", ["fit_series", "forecast_series", "interval_series", "holdout_series"])
def test_series_are_fitted_in_tasks_that_follow_the_number_of_values(spark, monkeypatch, fitted):
    monkeypatch.setattr(forecast_reports, "TASK_VALUES", 10)
    bills = spark.range(4000).select((F.col("id") % 40).alias("account_recid"), F.col("id").alias("step"), F.lit(5.0).alias("total"))
    assert ", 400), REPARTITION_BY_NUM" in _plan(getattr(forecast_reports, fitted)(bills, "account_recid", "step", "total"))
