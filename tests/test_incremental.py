"""Batch upserts and streams end equal to the batch answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from deskmetrics.plans import billing_reports as br
from deskmetrics.plans import ticket_reports as tr
from deskmetrics.sources.tables import read_table
from deskmetrics.streaming import costs, milestones


def _split(df, parts):
    """Batches by recid ranges (entry order), delivered newest first."""
    bounds = df.approxQuantile("recid", [i / parts for i in range(1, parts)], 0.001)
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("recid") > lo
        if hi is not None:
            cond &= F.col("recid") <= hi
        out.append(df.where(cond))
    return out[::-1]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_any_split_equals_batch(spark, sf0001, scratch):
    activity = read_table(spark, sf0001, "service_desk_activity")
    desk = read_table(spark, sf0001, "service_desk")
    store = os.path.join(scratch, "store")
    batches = _split(activity, 3)
    for i, b in enumerate(batches):
        milestones.upsert_activity_batch(spark, store, b, desk, f"b{i}")
    # A batch delivered again is recognised and changes nothing.
    assert milestones.upsert_activity_batch(spark, store, batches[0], desk, "b0") is False
    # A repeat under a new id is merged, and still changes nothing.
    milestones.upsert_activity_batch(spark, store, batches[1], desk, "b1-again")
    cols = ["sd_number", "created_at", "completed_at", "completion_minutes"]
    assert _rows(milestones.read_milestones(spark, store), cols) == _rows(
        tr.ticket_milestones_report(spark, sf0001), cols)
    new = os.path.join(scratch, "compacted")
    milestones.compact_milestones(spark, store, new)
    assert _rows(milestones.read_milestones(spark, new), cols) == _rows(milestones.read_milestones(spark, store), cols)


def _forget_last_commit(checkpoint):
    """Leave a stream as a stop between the sink's commit and its own would."""
    last = max((x for x in os.listdir(f"{checkpoint}/commits") if x.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{last}")
    os.remove(f"{checkpoint}/commits/.{last}.crc")


def test_milestone_stream_equals_batch_after_stops(spark, sf0001, scratch):
    activity = read_table(spark, sf0001, "service_desk_activity").select(*milestones.ACTIVITY_SCHEMA.fieldNames())
    desk = read_table(spark, sf0001, "service_desk")
    src, sink, weekly, ckpt = (os.path.join(scratch, x) for x in ("in", "sink", "weekly", "ckpt"))
    streams = ((milestones.start_milestones_stream, sink, ckpt), (milestones.start_weekly_completion_stream, weekly, ckpt + "w"))
    for batch in _split(activity, 2):
        batch.write.mode("append").parquet(src)
        for start, out, checkpoint in streams:
            milestones.run_stream(start, spark, src, desk, out, checkpoint)
            _forget_last_commit(checkpoint)
    for start, out, checkpoint in streams:
        milestones.run_stream(start, spark, src, desk, out, checkpoint)
        # A stream that starts anew reads everything again, and changes nothing.
        milestones.run_stream(start, spark, src, desk, out, checkpoint + "-new")
    cols = ["sd_number", "created_at", "completed_at", "completion_minutes"]
    want = tr.ticket_milestones_report(spark, sf0001)
    assert _rows(milestones.read_milestones(spark, sink), cols) == _rows(want, cols)
    weeks = ["week_end", "tickets", "mean_minutes"]
    assert _rows(milestones.read_weekly_completion(spark, weekly), weeks) == _rows(tr.weekly_frame(want), weeks)


def test_stream_restart_does_not_double_count(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "bill_details").select(*costs.BILL_LINE_SCHEMA.fieldNames())
    batches = _split(lines, 2)
    src = os.path.join(scratch, "in")
    batches[0].coalesce(1).write.mode("append").parquet(src)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    costs.run_cost_stream(spark, src, sink, ckpt)
    # The same data arriving again (re-delivered lines) plus the rest, after a restart.
    batches[0].coalesce(1).write.mode("append").parquet(src)
    batches[1].coalesce(1).write.mode("append").parquet(src)
    got = costs.run_cost_stream(spark, src, sink, ckpt)
    want = br.category_share_all_periods_frame(spark.read.parquet(f"{sf0001}/bill_details.parquet"))
    got_rows = {(r.bill_year, r.bill_month, r.category): float(r.cost) for r in got.collect()}
    want_rows = {(r.bill_year, r.bill_month, r.category): r.cost for r in want.collect()}
    assert got_rows == want_rows


def test_stream_continues_after_a_stop_between_its_two_commits(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "bill_details").select(*costs.BILL_LINE_SCHEMA.fieldNames())
    batches = _split(lines, 2)
    src, sink, ckpt = (os.path.join(scratch, x) for x in ("in", "sink", "ckpt"))
    batches[0].coalesce(1).write.mode("append").parquet(src)
    costs.run_cost_stream(spark, src, sink, ckpt)
    # The sink holds the last micro-batch, but the stream's own record of it was never written.
    _forget_last_commit(ckpt)
    batches[1].coalesce(1).write.mode("append").parquet(src)
    got = costs.run_cost_stream(spark, src, sink, ckpt)
    want = br.category_share_all_periods_frame(spark.read.parquet(f"{sf0001}/bill_details.parquet"))
    assert {(r.bill_year, r.bill_month, r.category): float(r.cost) for r in got.collect()} == {
        (r.bill_year, r.bill_month, r.category): r.cost for r in want.collect()}
