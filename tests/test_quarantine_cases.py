"""Hand-built tickets, one per quarantine reason, plus cohort edge cases."""

from __future__ import annotations

import datetime as dt

from conftest import write_tables
from deskmetrics.plans import quarantine
from deskmetrics.plans import ticket_reports as tr
from test_ticket_reports import ACT, CONTACTS, DEPT, LISTS, SD

CR, CO = "typeCreated", "typeCompleted"
T0 = dt.datetime(2020, 6, 20, 9, 0)


def _folder(spark, scratch, tickets, activity):
    return write_tables(spark, scratch, {
        "service_desk": spark.createDataFrame(tickets, SD),
        "service_desk_activity": spark.createDataFrame(activity, ACT),
        "lists": spark.createDataFrame([(1, "Phone"), (2, None)], LISTS),
        "contacts": spark.createDataFrame([(1, "Ash", 1), (2, "Bay", None), (3, "Cole", 99), (4, None, 2)], CONTACTS),
        "dept_hierarchy": spark.createDataFrame([(1, "IT"), (2, None)], DEPT),
    })


def test_each_reason_once(spark, scratch):
    tickets = [(1, "OK", 1, 1), (2, "NS", None, 1), (3, "US", 7, 1), (4, "NR", 1, None), (5, "UR", 1, 42),
               (6, "ND", 1, 2), (7, "UD", 1, 3), (8, "NA", 1, 1), (9, "NULLNAMES", 2, 4)]
    activity = [(i, i, CR, T0) for i in (1, 2, 3, 4, 5, 6, 7, 9)] + [(50, None, CR, T0), (51, 777, CR, T0)]
    folder = _folder(spark, scratch, tickets, activity)
    rows = {r.sd_number: r.reason for r in quarantine.ticket_join_quarantine_report(
        spark, folder, scratch + "/side").collect()}
    assert rows == {"NS": "null_source", "US": "unknown_source", "NR": "null_requester",
                    "UR": "unknown_requester", "ND": "null_department", "UD": "unknown_department",
                    "NA": "no_activity"}
    orphans = spark.read.parquet(scratch + "/side/orphan_activity.parquet").collect()
    assert sorted((r.recid, r.reason) for r in orphans) == [(50, "null_ticket"), (51, "unknown_ticket")]


def test_shared_numbers_and_older_events(spark, scratch):
    # Ticket 1 (no source) makes number S recent; ticket 2 shares S and has old,
    # linked activity, which is what the recent reports then show.
    tickets = [(1, "S", None, 1), (2, "S", 1, 1), (3, "OLD", 1, 1)]
    activity = [
        (1, 1, CR, dt.datetime(2020, 6, 25)),
        (2, 2, CR, dt.datetime(2019, 1, 1)), (3, 2, CO, dt.datetime(2019, 1, 2)),
        (4, 3, CR, dt.datetime(2019, 1, 1)),
    ]
    folder = _folder(spark, scratch, tickets, activity)
    detail = tr.recent_ticket_activity_report(spark, folder).collect()
    assert sorted(r.activity_recid for r in detail) == [2, 3]
    orders = tr.service_orders_report(spark, folder).collect()
    assert [(r.sd_number, r.completion_minutes) for r in orders] == [("S", 1440.0)]
    numbers = tr.recent_ticket_numbers_report(spark, folder).collect()
    assert [(r.activity_recid, r.sd_number) for r in numbers] == [(1, "S")]


def test_type_first_times_keeps_case_variants(spark, scratch):
    tickets = [(1, "A", 1, 1)]
    activity = [(1, 1, CR, T0), (2, 1, "typecreated", T0), (3, 1, CO, T0), (4, 1, "typeCompleted ", T0),
                (5, 1, CO, T0 - dt.timedelta(hours=1)), (5, 1, CO, T0 - dt.timedelta(hours=1))]
    folder = _folder(spark, scratch, tickets, activity)
    rows = {r.activity_type: (r.first_recid, r.events) for r in tr.ticket_type_first_times_report(spark, folder).collect()}
    assert rows == {CR: (1, 1), "typecreated": (2, 1), CO: (3, 2), "typeCompleted ": (4, 1)}
    milestone = tr.ticket_milestones_report(spark, folder).collect()[0]
    assert milestone.completed_at == T0 and milestone.completion_minutes == 0.0
