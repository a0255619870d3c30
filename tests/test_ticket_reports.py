"""Ticket reports: hand-worked cases and the equivalent DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle import compare
from pyspark.sql import types as T

from conftest import write_tables
from deskmetrics.plans import ticket_reports as tr

SD = T.StructType([T.StructField("recid", T.LongType()), T.StructField("sd_number", T.StringType()),
                   T.StructField("sd_source_lists_recid", T.LongType()),
                   T.StructField("requestor_contacts_recid", T.LongType())])
ACT = T.StructType([T.StructField("recid", T.LongType()), T.StructField("service_desk_recid", T.LongType()),
                    T.StructField("activity_type", T.StringType()),
                    T.StructField("modified_date", T.TimestampNTZType())])
LISTS = T.StructType([T.StructField("recid", T.LongType()), T.StructField("value", T.StringType())])
CONTACTS = T.StructType([T.StructField("recid", T.LongType()), T.StructField("last_name", T.StringType()),
                         T.StructField("dept_hierarchy_recid", T.LongType())])
DEPT = T.StructType([T.StructField("recid", T.LongType()), T.StructField("name", T.StringType())])

CR, CO = "typeCreated", "typeCompleted"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2020-" + text)


# Seven tickets worked by hand: T1 is created on the cutoff and completes
# late on a Sunday; T2's first completion is not its earliest and lands on
# Monday 00:00; T3's first completion row has no time; T4 stays open; T5 is
# created just before the cutoff; T6 has no source; T7 qualifies by its
# second creation and is measured from its first.
TICKETS = [(1, "T1", 1, 1), (2, "T2", 2, 2), (3, "T3", 1, 1), (4, "T4", 3, 1), (5, "T5", 1, 1),
           (6, "T6", None, 1), (7, "T7", 2, 1)]
ACTIVITY = [
    (1, 1, CR, ts("05-01 00:00:00")), (2, 1, CO, ts("05-03 23:59:30")),
    (3, 2, CR, ts("05-03 23:00:00")), (4, 2, CO, ts("05-04 00:00:00")), (5, 2, CO, ts("05-03 23:30:00")),
    (6, 3, CR, ts("05-18 08:00:00")), (7, 3, CO, None), (8, 3, CO, ts("05-18 08:30:30")),
    (9, 4, CR, ts("05-10 09:00:00")),
    (10, 5, CR, ts("04-30 23:59:59")), (11, 5, CO, ts("05-02 00:00:00")),
    (12, 6, CR, ts("05-05 00:00:00")),
    (13, 7, CR, ts("04-30 00:00:00")), (14, 7, CR, ts("05-02 00:00:00")), (15, 7, CO, ts("05-02 12:00:00")),
]
AS_OF = "2020-05-31 00:00:00"


def _tables(spark, tickets=TICKETS, activity=ACTIVITY):
    return {
        "service_desk": spark.createDataFrame(tickets, SD),
        "service_desk_activity": spark.createDataFrame(activity, ACT),
        "lists": spark.createDataFrame([(1, "Phone"), (2, "Web"), (3, "Email")], LISTS),
        "contacts": spark.createDataFrame([(1, "Ash", 1), (2, "Bay", 2)], CONTACTS),
        "dept_hierarchy": spark.createDataFrame([(1, "IT"), (2, None)], DEPT),
    }


@pytest.fixture
def worked(spark, scratch):
    return write_tables(spark, scratch, _tables(spark))


def test_summary_of_worked_tickets(spark, worked):
    row = tr.ticket_resolution_summary_report(spark, worked, AS_OF, 30).collect()[0]
    assert (row.tickets, row.completed) == (5, 4)
    assert row.mean_minutes == pytest.approx(2002.5)
    assert row.completion_rate == pytest.approx(0.8)


def test_service_orders_pick_first_by_recid(spark, worked):
    rows = {r.sd_number: r for r in tr.service_orders_report(spark, worked, AS_OF, 30).collect()}
    assert sorted(rows) == ["T1", "T2", "T3", "T4", "T7"]
    assert rows["T2"].completion_minutes == pytest.approx(60.0)
    assert rows["T3"].completion_minutes == pytest.approx(30.5)
    assert rows["T7"].created_at == ts("04-30 00:00:00")
    assert rows["T4"].completed_at is None and rows["T4"].completion_minutes is None


def test_completion_by_source_ranks_nulls_last(spark, worked):
    rows = tr.completion_by_source_report(spark, worked, AS_OF, 30).orderBy("position").collect()
    assert [(r.source, r.position) for r in rows] == [("Web", 1), ("Phone", 2), ("Email", 3)]
    assert rows[0].mean_minutes == pytest.approx(1830.0)
    assert rows[1].mean_minutes == pytest.approx(2175.0)
    assert rows[2].mean_minutes is None and rows[2].tickets == 1


def test_completion_by_department_drops_null_names(spark, worked):
    rows = tr.completion_by_department_report(spark, worked, AS_OF, 30).collect()
    assert [(r.department, r.tickets) for r in rows] == [("IT", 4)]
    assert rows[0].mean_minutes == pytest.approx(2650.0)


def test_weekly_filled_labels_sundays(spark, worked):
    rows = tr.weekly_completion_filled_report(spark, worked, AS_OF, 30).orderBy("week_end").collect()
    got = [(r.week_end.isoformat(), r.tickets, r.mean_minutes) for r in rows]
    assert got[0][:2] == ("2020-05-03", 2) and got[0][2] == pytest.approx(3959.75)
    assert got[1][:2] == ("2020-05-10", 1) and got[1][2] == pytest.approx(60.0)
    assert got[2] == ("2020-05-17", 0, None)
    assert got[3][:2] == ("2020-05-24", 1) and got[3][2] == pytest.approx(30.5)


def test_report_long_form(spark, worked):
    rows = tr.ticket_resolution_report(spark, worked, AS_OF, 30, by="department").collect()
    sections = {(r.section, r.label): (r.position, r.value) for r in rows}
    assert sections[("summary", "tickets")] == (None, 5.0)
    assert sections[("by_dimension", "IT")][0] == 1
    assert sections[("weekly", "2020-05-17")] == (3, None)


def test_empty_cohort(spark, worked):
    row = tr.ticket_resolution_summary_report(spark, worked, "2030-01-01 00:00:00", 30).collect()[0]
    assert (row.tickets, row.completed, row.mean_minutes, row.completion_rate) == (0, 0, None, None)
    assert tr.weekly_completion_filled_report(spark, worked, "2030-01-01 00:00:00", 30).count() == 0


def test_no_completions_negative_minutes_and_repeated_creations(spark, scratch):
    tickets = [(1, "A", 1, 1), (2, "B", 1, 1), (3, "C", 1, 1)]
    activity = [
        (1, 1, CR, ts("05-10 00:00:00")),
        (2, 2, CR, ts("05-20 00:00:00")), (3, 2, CO, ts("05-19 23:00:00")),   # completes before creation
        (4, 3, CR, ts("05-21 00:00:00")), (5, 3, CR, ts("05-22 00:00:00")),   # two recent creations
        (6, 3, CO, ts("05-23 00:00:00")),
    ]
    folder = write_tables(spark, scratch, _tables(spark, tickets, activity))
    numbers = tr.recent_ticket_numbers_report(spark, folder, AS_OF, 30).collect()
    assert sorted(r.sd_number for r in numbers) == ["A", "B", "C", "C"]
    orders = {r.sd_number: r for r in tr.service_orders_report(spark, folder, AS_OF, 30).collect()}
    assert len(orders) == 3
    assert orders["B"].completion_minutes == pytest.approx(-60.0)
    assert orders["C"].completion_minutes == pytest.approx(2 * 1440.0)
    only_open = write_tables(spark, os.path.join(scratch, "open"),
                             _tables(spark, tickets[:1], activity[:1]))
    row = tr.ticket_resolution_summary_report(spark, only_open, AS_OF, 30).collect()[0]
    assert (row.tickets, row.completed, row.mean_minutes, row.completion_rate) == (1, 0, None, 0.0)


def test_fractional_days_and_inclusive_cutoff(spark, worked):
    # 30.5 days before 2020-05-31 00:00 is 2020-04-30 12:00: T5 (23:59:59) now qualifies.
    rows = tr.service_orders_report(spark, worked, AS_OF, 30.5).collect()
    assert "T5" in {r.sd_number for r in rows}


EXPECTED_SQL = [
    (tr.service_orders_report, tr.SERVICE_ORDERS_SQL),
    (tr.recent_ticket_numbers_report, tr.RECENT_TICKET_NUMBERS_SQL),
    (tr.ticket_activity_detail_report, tr.TICKET_ACTIVITY_DETAIL_SQL),
    (tr.recent_ticket_activity_report, tr.RECENT_TICKET_ACTIVITY_SQL),
    (tr.ticket_milestones_report, tr.TICKET_MILESTONES_SQL),
    (tr.ticket_first_attributes_report, tr.TICKET_FIRST_ATTRIBUTES_SQL),
    (tr.ticket_type_first_times_report, tr.TICKET_TYPE_FIRST_TIMES_SQL),
    (tr.ticket_resolution_summary_report, tr.TICKET_RESOLUTION_SUMMARY_SQL),
    (tr.completion_by_source_report, tr.COMPLETION_BY_SOURCE_SQL),
    (tr.completion_by_department_report, tr.COMPLETION_BY_DEPARTMENT_SQL),
    (tr.weekly_completion_report, tr.WEEKLY_COMPLETION_SQL),
    (tr.weekly_completion_filled_report, tr.WEEKLY_COMPLETION_FILLED_SQL),
    (tr.weekly_completion_by_source_report, tr.WEEKLY_COMPLETION_BY_SOURCE_SQL),
    (tr.weekly_completion_by_department_report, tr.WEEKLY_COMPLETION_BY_DEPARTMENT_SQL),
    (tr.ticket_resolution_report, tr.TICKET_RESOLUTION_REPORT_SQL),
]


@pytest.mark.parametrize("report,sql", EXPECTED_SQL, ids=[f.__name__ for f, _ in EXPECTED_SQL])
def test_matches_expected_sql(spark, sf001, report, sql):
    assert compare(report(spark, sf001), sf001, sql, exact=True) >= 0


def test_odd_tables_match_expected_sql(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    compare(tr.service_orders_report(spark, odd), odd, tr.SERVICE_ORDERS_SQL)
    compare(tr.ticket_type_first_times_report(spark, odd), odd, tr.TICKET_TYPE_FIRST_TIMES_SQL)


def _exact_quantile(values, q):
    import math
    v = sorted(values)
    k = max(1, math.ceil(q * len(v)))
    return v[k - 1]


def test_quantiles_within_one_percent_rank(spark, sf001):
    """Brute force: each approximate quantile lies between the exact q-0.01 and q+0.01 quantiles."""
    approx = {r.source: r for r in tr.completion_time_quantiles_by_source_report(spark, sf001).collect()}
    milestones = tr.ticket_milestones_report(spark, sf001)
    attrs = tr.ticket_first_attributes_report(spark, sf001)
    rows = (milestones.join(attrs, "sd_number").where("source IS NOT NULL AND completion_minutes IS NOT NULL")
            .select("source", "completion_minutes").collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.source, []).append(r.completion_minutes)
    assert set(groups) == set(approx)
    for source, values in groups.items():
        assert approx[source].tickets == len(values)
        for q, got in ((0.5, approx[source].p50_minutes), (0.9, approx[source].p90_minutes)):
            lo = _exact_quantile(values, max(q - 0.01, 0.0))
            hi = _exact_quantile(values, min(q + 0.01, 1.0))
            assert lo <= got <= hi


def test_cohort_paths_agree(spark, sf001):
    """Broadcasting the cohort into the scan and rolling up the whole log agree."""
    from deskmetrics.sources.tables import TicketTables
    t = TicketTables.read(spark, sf001)
    broadcast = tr.service_orders_frame(t, row_limit=10**9).collect()
    full = tr.service_orders_frame(t, row_limit=0).collect()
    assert sorted(broadcast) == sorted(full) and len(full) > 0


def test_pivot_milestones_wide_form(spark, sf001):
    wide = tr.pivot_milestones_report(spark, sf001)
    assert {"typeCreated", "typeCompleted", "typeUpdated"} <= set(wide.columns)
    compare(wide.select("sd_number", "typeCompleted", "typeCreated"), sf001, tr.PIVOT_MILESTONES_CORE_SQL)
    given = tr.pivot_milestones_report(spark, sf001, types=["typeCreated"])
    assert given.columns == ["sd_number", "typeCreated", "typeCompleted"]


def test_pivot_has_no_column_for_types_of_unknown_tickets(spark, scratch):
    activity = ACTIVITY + [(90, 777, "typeLost", ts("05-05 00:00:00")), (91, None, "typeNowhere", ts("05-05 00:00:00")),
                           (92, 1, "typeNote", ts("05-05 00:00:00"))]
    folder = write_tables(spark, scratch, _tables(spark, activity=activity))
    assert tr.pivot_milestones_report(spark, folder).columns == ["sd_number", CR, CO, "typeNote"]
