"""Hand-worked cases: backlog, outliers, the total forecast, fit status, empty tables, large sums and model fits."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from conftest import write_tables
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import mean_minutes
from deskmetrics.operators import sarima
from deskmetrics.operators import series as series_ops
from deskmetrics.plans import billing_reports, forecast_reports, ticket_reports
from deskmetrics.sources import ingest, tables

BILLS = "recid long, account_recid long, bill_date date, test_bill int, call_count long, total decimal(18,2)"


def bill_rows(account, totals, first=0):
    return [(first + i, account, dt.date(2014 + i // 12, i % 12 + 1, 15), 0, 1, Decimal(t)) for i, t in enumerate(totals)]


def made_up_totals(n):
    rng = np.random.default_rng(n)
    return [int(1000 + 5 * i + 100 * np.sin(i / 6 * np.pi) + rng.normal(0, 20)) for i in range(n)]


def test_sums_beyond_64_bits_keep_their_mean(spark):
    four_days = 4 * 86_400_000_000
    df = spark.range(100).select(F.lit(four_days * 1_000_000).alias("micros"))  # 3.5e19 in all
    assert df.agg(mean_minutes("micros").alias("m")).first().m == pytest.approx(4 * 1440 * 1_000_000)


def test_open_ticket_backlog(spark, scratch):
    at = dt.datetime.fromisoformat
    t = {"service_desk": spark.createDataFrame([(i, f"SR{i}", 1, 1) for i in range(1, 5)],
                                               "recid long, sd_number string, sd_source_lists_recid long, requestor_contacts_recid long"),
         "lists": spark.createDataFrame([(1, "Email")], "recid long, value string"),
         "contacts": spark.createDataFrame([(1, "Doe", 1)], "recid long, last_name string, dept_hierarchy_recid long"),
         "dept_hierarchy": spark.createDataFrame([(1, "IT")], "recid long, name string"),
         "service_desk_activity": spark.createDataFrame([
             (1, 1, "typeCreated", at("2020-06-02 10:00")), (2, 1, "typeCompleted", at("2020-06-08 00:00")),  # open at the first week's end
             (3, 2, "typeCreated", at("2020-06-03 10:00")), (4, 2, "typeCompleted", at("2020-06-04 10:00")),  # never at a week's end
             (5, 3, "typeCreated", at("2020-06-16 10:00")), (6, 3, "typeCompleted", at("2020-06-01 10:00")),  # completed before it was created
             (7, 4, "typeCreated", at("2020-06-17 10:00")),  # still open
         ], "recid long, service_desk_recid long, activity_type string, modified_date timestamp_ntz")}
    got = ticket_reports.open_ticket_backlog_report(spark, write_tables(spark, scratch, t)).collect()
    assert {(r.source, r.week_end.isoformat()): r.open_tickets for r in got} == {
        ("Email", "2020-06-07"): 1, ("Email", "2020-06-14"): 0, ("Email", "2020-06-21"): 1, ("Email", "2020-06-28"): 1}


def test_bill_total_outliers(spark, scratch):
    rows = bill_rows(1, ["10", "10", "10", "1000", "999"]) + bill_rows(2, ["200", "2", "200"], 100) + bill_rows(3, ["5"], 200)
    root = write_tables(spark, scratch, {"bills": spark.createDataFrame(rows, BILLS)})
    got = forecast_reports.bill_total_outliers_report(spark, root, side_table=f"{scratch}/side")
    assert sorted((r.recid, r.median_total, r.direction) for r in got.collect()) == [(3, 10.0, "high"), (101, 200.0, "low")]
    assert spark.read.parquet(f"{scratch}/side").count() == 2


def test_total_forecast_sums_accounts_by_month(spark, scratch):
    totals = made_up_totals(40)
    rows = bill_rows(1, totals) + bill_rows(2, [5] * 40, 100)
    root = write_tables(spark, scratch, {"bills": spark.createDataFrame(rows, BILLS)})
    got = sorted(forecast_reports.total_bill_forecast_report(spark, root, status_dir=f"{scratch}/fit").collect())
    assert [(r.step, r.total) for r in got[:40]] == [(i + 1, t + 5.0) for i, t in enumerate(totals)]
    assert [r.month for r in got[40:]] == [dt.date(2017 + (m + 4) // 12, (m + 4) % 12 + 1, 1) for m in range(12)]
    assert {r.kind for r in got[40:]} == {"forecast"} and len({tuple(r.coefficients) for r in got[40:]}) == 1
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/fit/status").collect()] == [("all", 40, "ok")]


def test_bills_against_their_lines(spark, scratch):
    bills = bill_rows(1, ["10.00", "20.00", "5.00"]) + [(3, 1, dt.date(2020, 1, 1), None, 0, None)]
    lines = [(1, 0, "7.00"), (1, 0, "7.00"), (2, 0, "4.00"), (3, 0, "-1.00"), (4, 1, "19.00"), (5, 1, None), (6, 3, "1.00"), (7, 99, "2.00")]
    root = write_tables(spark, scratch, {
        "bills": spark.createDataFrame(bills, BILLS),
        "bill_details": spark.createDataFrame([(a, b, 2020, 1, "Data", c and Decimal(c)) for a, b, c in lines],
                                              "recid long, bills_recid long, bill_year int, bill_month int, "
                                              "revenue_object_code_desc string, cost decimal(18,2)")})
    got = {r.bills_recid: (r.lines, float(r.line_total), r.status)
           for r in billing_reports.bill_line_reconciliation_report(spark, root).collect()}
    assert got == {0: (3, 10.0, "equal"), 1: (2, 19.0, "different"), 2: (0, 0.0, "no_lines"), 3: (1, 1.0, "no_total"),
                   99: (1, 2.0, "no_bill")}


def test_fit_status_is_stored(spark, scratch):
    rows = bill_rows(1, made_up_totals(40)) + bill_rows(2, [7, 8, 9], 100)
    root = write_tables(spark, scratch, {"bills": spark.createDataFrame(rows, BILLS)})
    got = forecast_reports.billing_forecast_report(spark, root, status_dir=f"{scratch}/fit")
    assert got.where("kind = 'forecast'").count() == 12
    status = spark.read.parquet(f"{scratch}/fit/status").collect()
    assert {(r.account_recid, r.status) for r in status} == {(1, "ok"), (2, "too_short")}


def test_empty_tables_are_counted(spark, scratch, sf0001):
    t = {n: tables.read_table(spark, sf0001, n) for n in (*tables.TICKET_TABLES, *tables.BILLING_TABLES)}
    t["lists"], t["bill_details"] = t["lists"].limit(0), t["bill_details"].limit(0)
    root = write_tables(spark, f"{scratch}/in", t)
    found = ingest.ingest_ticket_tables(spark, root, f"{scratch}/lake").unionByName(
        ingest.ingest_billing_tables(spark, root, f"{scratch}/lake")).collect()
    counts = {r.table_name: (r.rows_read, r.rows_written) for r in found}
    assert len(counts) == 7 and counts["lists"] == counts["bill_details"] == (0, 0)


def test_fits_reach_the_best_of_many_starts(spark, data_dir):
    """Every account's likelihood is within 1.0 of the best found from ten random starts."""
    bills = tables.read_bills(spark, os.path.join(data_dir, "sf0.001"))
    frame = series_ops.clean_bills(bills).orderBy("account_recid", "bill_date", "recid").toPandas()
    rng = np.random.default_rng(11)
    fitted = 0
    for _, one in frame.groupby("account_recid"):
        y = one.total.astype(float).to_numpy()
        r = sarima.fit(y)
        if r["status"] != sarima.STATUS_OK:
            continue
        fitted += 1
        w = sarima.difference(y)
        scaled = w / np.std(w)

        def loss(u):
            if not np.all(np.isfinite(u)) or np.abs(u).max() > 12:
                return np.inf
            phi, ma1, ma2, sma = sarima.to_coefficients(u)
            res = sarima.profile_loglik(scaled, phi, sarima.ma_polynomial(ma1, ma2, sma))
            return np.inf if res is None else -res[0]

        best = min(sarima.bfgs(loss, rng.normal(0, 1, 4))[1] for _ in range(10))
        assert r["loglik"] > -best - len(w) * np.log(np.std(w)) - 1.0
    assert fitted
