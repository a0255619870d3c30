"""What drives billing growth, and how well the outlook of open tickets holds."""

from __future__ import annotations

import os

from oracle import compare
from pyspark.sql import functions as F

from deskmetrics.plans import billing_reports, growth_drivers, outlook
from deskmetrics.plans.ticket_reports import ticket_milestones_report


def test_billing_growth_drivers(spark, sf001):
    found = growth_drivers.billing_growth_drivers_report(spark, sf001)
    assert compare(found, sf001, growth_drivers.BILLING_GROWTH_DRIVERS_SQL, exact=True) > 100
    sums = {tuple(r)[:2]: (float(r.ty), float(r.ly)) for r in found.groupBy("bill_year", "bill_month").agg(F.sum("ty_cost").alias("ty"), F.sum("ly_cost").alias("ly")).collect()}
    assert sums == {tuple(r)[:2]: (r.ty_total, r.ly_total) for r in billing_reports.yoy_growth_all_periods_report(spark, sf001).collect()}
    drivers = {r.driver for r in found.select("driver").distinct().collect()}
    assert drivers == {"no_account", "account_gained", "account_lost", "category_added", "category_dropped", "changed"}


def test_outlook_beats_the_mean_outcome(spark, data_dir):
    """Over the twelve months of 2019, with outcomes that the estimates haven't seen."""
    folder = os.path.join(data_dir, "sf0.1")
    done = ticket_milestones_report(spark, folder).select("sd_number", "completed_at").cache()
    runs = None
    for month in range(1, 13):
        start = F.lit(f"2019-{month:02d}-01 00:00:00").cast("timestamp_ntz")
        within = (F.col("completed_at") >= start) & (F.col("completed_at") < start + F.expr("interval 30 days"))
        run = outlook.open_ticket_outlook_report(spark, folder, as_of=f"2019-{month:02d}-01", days=30).join(done, "sd_number", "left").select(
            "chance", F.coalesce(within, F.lit(False)).cast("double").alias("outcome"))
        runs = run if runs is None else runs.unionByName(run)
    r = runs.agg(F.count("*").alias("n"), F.avg((F.col("chance") - F.col("outcome")) ** 2).alias("error"), F.var_pop("outcome").alias("plain"),
                 F.min("chance").alias("low"), F.max("chance").alias("high")).first()
    assert r.n >= 10_000 and 0 <= r.low and r.high <= 1
    assert r.error <= 0.8 * r.plain
