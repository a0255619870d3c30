"""Hand-worked cases of the team times, billing rollups, monthly table loads and dashboard snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import write_tables
from oracle import compare

from deskmetrics.plans import bill_rollups, dashboard
from deskmetrics.plans import billing_reports as br
from deskmetrics.plans import ticket_reports as tr
from deskmetrics.sources import ingest


def test_time_is_split_among_teams(spark, scratch):
    def at(hour, day=1):
        return dt.datetime(2020, 1, day, hour)

    # Invented tickets: 1 is assigned late, moves on overnight, and has two events at one moment; 2 has no team.
    root = write_tables(spark, scratch, {
        "service_desk": spark.createDataFrame([(1, "A", 1, 1), (2, "B", 1, 1)],
                                              "recid long, sd_number string, sd_source_lists_recid long, requestor_contacts_recid long"),
        "service_desk_activity": spark.createDataFrame(
            [(1, 1, "typeCreated", at(0)), (2, 1, "note", at(2)), (3, 1, "note", at(1, 2)), (4, 1, "note", at(1, 2)),
             (4, 1, "note", at(1, 2)), (5, 1, "typeCompleted", at(4, 2)), (6, 2, "typeCreated", at(0)), (7, 2, "typeCompleted", at(1))],
            "recid long, service_desk_recid long, activity_type string, modified_date timestamp_ntz"),
        "activity_assignees": spark.createDataFrame([(2, "desk"), (3, "field"), (4, "network"), (5, "desk"), (6, None)],
                                                    "recid long, team string"),
        "lists": spark.createDataFrame([(1, "Phone")], "recid long, value string"),
        "contacts": spark.createDataFrame([(1, "Doe", 1)], "recid long, last_name string, dept_hierarchy_recid long"),
        "dept_hierarchy": spark.createDataFrame([(1, "IT")], "recid long, name string")})
    rows = {r.team: (r.tickets, r.held_minutes, r.mean_minutes) for r in tr.resolution_time_by_team_report(spark, root).collect()}
    assert rows == {None: (2, 180.0, 90.0), "desk": (1, 1380.0, 1380.0), "network": (1, 180.0, 180.0)}


def test_departments_count_those_below_once(spark):
    day = dt.date(2020, 1, 31)
    totals = spark.createDataFrame([(1, day, 5), (2, day, 7), (3, day, 11), (9, day, 2)], "account_recid long, bill_date date, total long")
    accounts = spark.createDataFrame([(1, 70, 1, "voice"), (2, 70, 2, None), (3, None, 3, "voice")],
                                     "recid long, customer_contacts_recid long, dept_hierarchy_recid long, service string")
    # 3 lies below 2, which forms a loop with 1.
    dept = spark.createDataFrame([(1, 2), (2, 1), (3, 2)], "recid long, parent_recid long")
    rows = {(r.grouping, r.member): (r.own_total, r.total) for r in bill_rollups.rollup_totals(totals, accounts, dept).collect()}
    assert rows == {("customer", "70"): (12, 12), ("customer", None): (13, 13), ("service", "voice"): (16, 16),
                    ("service", None): (9, 9), ("department", "1"): (5, 23), ("department", "2"): (7, 23),
                    ("department", "3"): (11, 11), ("department", None): (2, 2)}


@pytest.mark.parametrize("report, sql", [
    (tr.resolution_time_by_team_report, tr.RESOLUTION_TIME_BY_TEAM_SQL),
    (bill_rollups.bill_totals_rollup_report, bill_rollups.BILL_TOTALS_ROLLUP_SQL)], ids=["teams", "rollup"])
def test_matches_expected_sql(spark, data_dir, report, sql):
    compare(report(spark, f"{data_dir}/odd"), f"{data_dir}/odd", sql)


def test_monthly_tables_become_one_dataset(spark, scratch):
    lines = "recid long, bills_recid long, revenue_object_code_desc string, cost decimal(18,2)"
    months = {"BILL_DETAILS_2005": [(1, 1, "Voice", Decimal(30)), (1, 1, "Voice", Decimal(30)), (2, 1, "Data", Decimal(-5))],
              "BILL_DETAILS_1905": [(3, 2, "Voice", Decimal(20))], "BILL_DETAILS_0912": []}
    write_tables(spark, f"{scratch}/source", {name: spark.createDataFrame(rows, lines) for name, rows in months.items()})
    got = ingest.load_monthly_bill_tables(spark, f"{scratch}/source", lake_dir=f"{scratch}/lake").collect()
    assert sorted(map(tuple, got)) == [("BILL_DETAILS_0912", 2009, 12, 0, 0, None), ("BILL_DETAILS_1905", 2019, 5, 1, 1, Decimal(20)),
                                       ("BILL_DETAILS_2005", 2020, 5, 3, 2, Decimal(30))]
    values = {(r.section, r.label): r.value for r in br.billing_yoy_report(spark, f"{scratch}/lake").collect()}
    assert values == {("percent_of_prior", "Voice"): 150.0, ("share_current", "Voice"): 1.0, ("share_prior", "Voice"): 1.0,
                      ("growth", "total"): 0.5}
    with pytest.raises(ingest.MissingPeriodError, match="BILL_DETAILS_2006"):
        ingest.load_monthly_bill_tables(spark, f"{scratch}/source", [(2020, 5), (2020, 6)], f"{scratch}/other")


def test_snapshot_holds_every_page_and_survives_a_failed_run(spark, sf0001, scratch):
    rows = dashboard.dashboard_snapshot_report(spark, sf0001, years=(2019, 2020), store_dir=scratch).collect()
    may = {(r.section, r.label): r.value for r in rows if r.report == "billing_yoy" and r.period == dt.date(2020, 5, 1)}
    assert may == {(r.section, r.label): r.value for r in br.billing_yoy_report(spark, sf0001).collect()}
    assert len({r.period for r in rows if r.section == "growth"}) == 24
    by_source = {(r.section, r.label, r.position, r.value) for r in rows if r.report == "resolution_by_source"}
    assert by_source == {tuple(r) for r in tr.ticket_resolution_report(spark, sf0001).collect()}
    with pytest.raises(Exception):
        dashboard.dashboard_snapshot_report(spark, f"{scratch}/missing", store_dir=scratch)
    assert dashboard.read_snapshot(spark, scratch).count() == len(rows)
