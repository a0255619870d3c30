"""Overdue tickets from a stream: reported by the clock alone, corrected by late rows, once each after stops."""

from __future__ import annotations

import os

from test_incremental import _forget_last_commit
from test_ticket_reports import ACT, CO, CR, SD, ts

from deskmetrics.streaming import milestones, overdue


def test_tickets_are_reported_when_their_time_is_up(spark, scratch):
    desk = spark.createDataFrame([(1, "T1", 1, 1), (2, "T2", 1, 1), (3, "T3", 1, 1), (4, "T4", 1, 1), (5, "T4", 1, 1)], SD)
    inbox, sink, checkpoint = (os.path.join(scratch, x) for x in ("in", "sink", "checkpoint"))

    def deliver(rows):
        spark.createDataFrame(rows, ACT).coalesce(1).write.mode("append").parquet(inbox)
        again()

    def again():
        overdue.start_overdue_stream(spark, milestones.read_activity_stream(spark, inbox), desk, sink, checkpoint, days=10).awaitTermination()

    def reports():
        return {r.sd_number: (r.created_at, r.due_at, r.completed_at) for r in overdue.read_overdue_tickets(spark, sink, days=10).collect()}

    deliver([(10, 1, CR, ts("03-01 08:00:00")), (11, 2, CR, ts("03-01 09:00:00")), (12, 3, CR, ts("03-05 00:00:00")),
             (13, 2, CO, ts("03-04 09:00:00")), (14, 4, "typeNote", ts("03-09 00:00:00")), (15, 4, CO, None)])
    assert reports() == {}
    # A note on an unknown ticket moves the clock exactly to the moment at which T1 is due.
    deliver([(20, 99, "typeNote", ts("03-11 08:00:00"))])
    t1 = {"T1": (ts("03-01 08:00:00"), ts("03-11 08:00:00"), None)}
    assert reports() == t1
    n = spark.read.schema(overdue.CHANGES).parquet(sink).count()
    _forget_last_commit(checkpoint)  # a stop after the last batch was written, before it was noted as done
    again()
    assert reports() == t1 and spark.read.schema(overdue.CHANGES).parquet(sink).count() == n
    # Late news: T1 was done in time after all, T3 is completed too late, T4's first creation is far in the past.
    deliver([(30, 1, CO, ts("03-10 00:00:00")), (31, 3, CO, ts("03-20 00:00:00")), (32, 5, CR, ts("02-01 00:00:00")), (33, 4, CR, ts("03-19 00:00:00")),
             (10, 1, CR, ts("03-01 08:00:00"))])
    assert reports() == {"T3": (ts("03-05 00:00:00"), ts("03-15 00:00:00"), ts("03-20 00:00:00")),
                         "T4": (ts("02-01 00:00:00"), ts("02-11 00:00:00"), None)}
    # A row of lower id corrects T4's creation: it isn't due yet, and is again later.
    deliver([(29, 4, CR, ts("03-18 00:00:00"))])
    assert set(reports()) == {"T3"}
    deliver([(40, None, None, ts("05-01 00:00:00"))])
    assert reports()["T4"] == (ts("03-18 00:00:00"), ts("03-28 00:00:00"), None)


def test_any_state_store_will_do(spark, scratch):
    """Spark's default state store keeps no timers; the stream must not depend on the session's choice."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    chosen = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        inbox, sink, checkpoint = (os.path.join(scratch, x) for x in ("in", "sink", "checkpoint"))
        spark.createDataFrame([(1, 1, CR, ts("03-01 08:00:00")), (2, 2, CR, ts("03-11 08:00:00"))], ACT).write.parquet(inbox)
        desk = spark.createDataFrame([(1, "T1", 1, 1), (2, "T2", 1, 1)], SD)
        overdue.start_overdue_stream(spark, milestones.read_activity_stream(spark, inbox), desk, sink, checkpoint, days=10).awaitTermination()
        assert [r.sd_number for r in overdue.read_overdue_tickets(spark, sink, days=10).collect()] == ["T1"]
    finally:
        spark.conf.set(setting, chosen)


def test_a_first_delivery_without_times_moves_no_clock(spark, scratch):
    inbox, sink, checkpoint = (os.path.join(scratch, x) for x in ("in", "sink", "checkpoint"))
    desk = spark.createDataFrame([(1, "T1", 1, 1), (2, "T2", 1, 1)], SD)
    found = []
    for rows in ([(1, 1, CR, None)], [(2, 1, CR, ts("03-01 08:00:00")), (3, 2, CO, ts("03-02 08:00:00"))], [(4, None, None, ts("04-01 00:00:00"))]):
        spark.createDataFrame(rows, ACT).write.mode("append").parquet(inbox)
        overdue.start_overdue_stream(spark, milestones.read_activity_stream(spark, inbox), desk, sink, checkpoint, days=10).awaitTermination()
        found.append([(r.sd_number, r.due_at) for r in overdue.read_overdue_tickets(spark, sink, days=10).collect()])
    assert found == [[], [], [("T1", ts("03-11 08:00:00"))]]
