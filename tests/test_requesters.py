"""Active requesters from monthly sketches against exact counts."""

from __future__ import annotations

from oracle import duckdb_rows
from pyspark.sql import functions as F
from test_ticket_reports import ACT, CR, _tables, ts

from conftest import write_tables
from deskmetrics.plans import requesters


def test_ranges_are_close_to_exact_counts(spark, sf001):
    want = {r[:2]: r[2] for r in duckdb_rows(sf001, requesters.ACTIVE_REQUESTERS_SQL)[1]}
    got = {tuple(r)[:2]: r.requesters for r in requesters.active_requesters_report(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(want) > 2000
    assert [(k, n, got[k]) for k, n in want.items() if abs(got[k] - n) > max(1, 0.03 * n)] == []


def test_reloading_a_month_replaces_only_its_summary(spark, scratch):
    folder, store = write_tables(spark, scratch, _tables(spark)), f"{scratch}/months"
    requesters.store_requester_months(spark, folder, store)

    def counts():
        return {(str(r.first_month)[5:7], str(r.last_month)[5:7]): r.requesters for r in requesters.active_requesters(spark, store).collect()}

    # T5 and T7 are active in April for the same person, who counts once over both months.
    assert counts() == {("04", "04"): 1, ("05", "05"): 2, ("04", "05"): 2}
    late = spark.createDataFrame([(1, 5, CR, ts("04-30 00:00:00")), (1, 5, CR, ts("04-30 00:00:00")), (2, 2, CR, ts("04-30 00:00:00")), (3, 7, CR, ts("06-01 00:00:00"))], ACT)
    late.write.mode("overwrite").parquet(f"{folder}/service_desk_activity.parquet")
    requesters.store_requester_months(spark, folder, store, months=["2020-04-01"])
    assert counts() == {("04", "04"): 2, ("05", "05"): 2, ("04", "05"): 2}
    assert spark.read.parquet(store).agg(F.max(F.length("people"))).first()[0] < 100
