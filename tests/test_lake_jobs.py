"""Quarantine side tables, lake ingestion and period reloads."""

from __future__ import annotations

import os

import pytest
from oracle import compare
from pyspark.sql import functions as F

from deskmetrics.plans import quarantine
from deskmetrics.sources import ingest
from deskmetrics.sources.tables import SchemaError, read_table


def test_ticket_quarantine_matches_expected_sql_and_writes_side_tables(spark, sf001, scratch):
    side = os.path.join(scratch, "side")
    q = quarantine.ticket_join_quarantine_report(spark, sf001, side)
    compare(q, sf001, quarantine.TICKET_JOIN_QUARANTINE_SQL)
    orphans = spark.read.parquet(os.path.join(side, "orphan_activity.parquet"))
    known = spark.read.parquet(f"{sf001}/service_desk.parquet").select(F.col("recid").alias("service_desk_recid"))
    activity = spark.read.parquet(f"{sf001}/service_desk_activity.parquet")
    expected = activity.join(known, "service_desk_recid", "left_anti").count()
    assert orphans.count() == expected


def test_bill_quarantine_matches_expected_sql(spark, sf001, scratch):
    compare(quarantine.bill_quarantine_report(spark, sf001, scratch), sf001, quarantine.BILL_QUARANTINE_SQL)


def _recid(row):
    return row.recid


def test_ingest_counts_and_rerun(spark, sf001, scratch):
    lake = os.path.join(scratch, "lake")
    compare(ingest.ingest_ticket_tables(spark, sf001, lake), sf001, ingest.INGEST_TICKET_TABLES_SQL)
    # A rerun replaces the earlier output instead of appending to it.
    again = {r.table_name: r.rows_written for r in ingest.ingest_ticket_tables(spark, sf001, lake).collect()}
    activity = spark.read.parquet(ingest.lake_path(lake, "service_desk_activity"))
    assert activity.count() == again["service_desk_activity"] == activity.select("recid").distinct().count()
    # Values are written unchanged: strings, zone-free times.
    src = spark.read.parquet(f"{sf001}/service_desk_activity.parquet").dropDuplicates(["recid"])
    assert sorted(src.collect(), key=_recid) == sorted(activity.collect(), key=_recid)


def test_ingest_billing_partitions_by_period(spark, sf001, scratch):
    lake = os.path.join(scratch, "lake")
    compare(ingest.ingest_billing_tables(spark, sf001, lake), sf001, ingest.INGEST_BILLING_TABLES_SQL)
    folders = os.listdir(ingest.lake_path(lake, "bill_details"))
    assert any(f.startswith("bill_year=") for f in folders)
    lines = spark.read.parquet(ingest.lake_path(lake, "bill_details"))
    assert lines.schema["cost"].dataType.simpleString() == "decimal(18,2)"


def test_schema_check_names_table_and_column(spark, sf001, scratch):
    bad = os.path.join(scratch, "bad")
    spark.read.parquet(f"{sf001}/lists.parquet").drop("value").write.parquet(f"{bad}/lists.parquet")
    with pytest.raises(SchemaError, match="lists.*value"):
        read_table(spark, bad, "lists")
    spark.read.parquet(f"{sf001}/bills.parquet").withColumn("total", F.col("total").cast("string")) \
        .write.parquet(f"{bad}/bills.parquet")
    with pytest.raises(SchemaError, match="bills.*total"):
        read_table(spark, bad, "bills")


def test_reload_replaces_only_requested_periods(spark, sf001, scratch):
    lake = os.path.join(scratch, "lake")
    ingest.ingest_billing_tables(spark, sf001, lake)
    target = ingest.lake_path(lake, "bill_details")
    before = spark.read.parquet(target).where("NOT (bill_year = 2020 AND bill_month = 5)").count()
    out = ingest.reload_bill_periods(spark, sf001, [(2020, 5), (2020, 5), (2019, 5)], lake)
    compare(out, sf001, ingest.BILL_PERIOD_RELOAD_SQL)
    ingest.reload_bill_periods(spark, sf001, [(2020, 5)], lake)
    after = spark.read.parquet(target)
    assert after.where("NOT (bill_year = 2020 AND bill_month = 5)").count() == before
    src = spark.read.parquet(f"{sf001}/bill_details.parquet").where("bill_year = 2020 AND bill_month = 5")
    assert after.where("bill_year = 2020 AND bill_month = 5").count() == src.select("recid").distinct().count()


def test_reload_missing_period_fails_before_writing(spark, sf001, scratch):
    lake = os.path.join(scratch, "lake")
    with pytest.raises(ingest.MissingPeriodError, match="1990-01"):
        ingest.reload_bill_periods(spark, sf001, [(2020, 5), (1990, 1)], lake)
    assert not os.path.exists(ingest.lake_path(lake, "bill_details"))


def test_bills_without_account_are_copied_but_have_no_series(spark, sf0001, scratch):
    from deskmetrics.sources.tables import read_bills

    source = os.path.join(scratch, "source")
    read_table(spark, sf0001, "bills").drop("account_recid").write.parquet(f"{source}/bills.parquet")
    read_table(spark, sf0001, "bill_details").write.parquet(f"{source}/bill_details.parquet")
    rows = {r.table_name: (r.rows_read, r.rows_written) for r in ingest.ingest_billing_tables(spark, source, f"{scratch}/lake").collect()}
    assert rows["bills"][0] == rows["bills"][1] > 0
    with pytest.raises(SchemaError, match="account_recid"):
        read_bills(spark, source)


def test_quarantine_runs_do_not_replace_each_other(spark, sf0001):
    first = quarantine.bill_quarantine_report(spark, sf0001)
    n = first.count()
    quarantine.bill_quarantine_report(spark, sf0001).count()
    assert first.count() == n
