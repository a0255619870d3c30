"""Departments over time from dated extracts, worked by hand."""

from __future__ import annotations

import datetime as dt

from deskmetrics.streaming import departments


def test_department_history(spark, scratch):
    path = f"{scratch}/log"
    extracts = {"2020-03-01": [(1, 10), (2, 20), (3, None)], "2020-04-01": [(1, 10), (2, 21), (3, None), (4, 40)], "2020-05-01": [(2, 21), (3, 30), (4, 40)],
                "2020-06-01": [(1, 10), (2, 21), (4, 40)]}

    def merge(date):
        contacts = spark.createDataFrame([(*r, "Name") for r in extracts[date]], "recid long, dept_hierarchy_recid long, last_name string")
        departments.merge_contacts_extract(spark, path, contacts, date)

    def history():
        return sorted(((r[0], r[1] or 0, r[2].month, r[3] and r[3].month) for r in departments.department_history(spark, path).collect()))

    assert history() == []
    for date in extracts:
        merge(date)
    want = [(1, 10, 3, 5), (1, 10, 6, None), (2, 20, 3, 4), (2, 21, 4, None), (3, 0, 3, 5), (3, 30, 5, 6), (4, 40, 4, None)]
    assert history() == want
    merge("2020-06-01")  # delivered twice
    merge("2020-04-01")
    assert history() == want
    assert spark.read.parquet(path).count() == 9  # changes only
    assert departments.department_history(spark, path).first().valid_from >= dt.date(2020, 3, 1)
