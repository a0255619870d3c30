"""Year-over-year billing reports: worked cases and the equivalent DuckDB SQL."""

from __future__ import annotations

import decimal

import pytest
from oracle import compare
from pyspark.sql import types as T

from conftest import write_tables
from deskmetrics.plans import billing_reports as br

LINES = T.StructType([T.StructField("recid", T.LongType()), T.StructField("bills_recid", T.LongType()),
                      T.StructField("bill_year", T.IntegerType()), T.StructField("bill_month", T.IntegerType()),
                      T.StructField("revenue_object_code_desc", T.StringType()),
                      T.StructField("cost", T.DecimalType(18, 2))])


def _lines(spark, rows):
    data = [(i + 1, 1, y, m, c, None if v is None else decimal.Decimal(v)) for i, (y, m, c, v) in enumerate(rows)]
    return spark.createDataFrame(data, LINES)


# May 2020 against May 2019: credits and zero lines are dropped line by
# line, null categories count nowhere, "New" exists only in 2020 and "Old"
# only counts in 2019.
WORKED = [
    (2020, 5, "Voice", "100"), (2020, 5, "Voice", "50"), (2020, 5, "Voice", "-30"), (2020, 5, "Data", "40"),
    (2020, 5, "Data", None), (2020, 5, "New", "10"), (2020, 5, "Old", "0"), (2020, 5, None, "99"),
    (2019, 5, "Voice", "100"), (2019, 5, "Data", "50"), (2019, 5, "Old", "10"), (2019, 5, "New", "-5"),
]


@pytest.fixture
def worked(spark, scratch):
    return write_tables(spark, scratch, {"bill_details": _lines(spark, WORKED)})


def test_percent_of_prior(spark, worked):
    rows = {r.category: r.percent_of_prior for r in br.yoy_category_change_report(spark, worked).collect()}
    assert rows == {"Data": pytest.approx(80.0), "Voice": pytest.approx(150.0)}


def test_total_growth(spark, worked):
    row = br.yoy_total_growth_report(spark, worked).collect()[0]
    assert (row.ty_total, row.ly_total) == (200.0, 160.0)
    assert row.growth == pytest.approx(0.25)


def test_shares_per_year(spark, worked):
    rows = br.category_share_report(spark, worked).collect()
    shares = {(r.bill_year, r.category): r.share for r in rows}
    assert shares == {
        (2020, "Data"): pytest.approx(0.2), (2020, "New"): pytest.approx(0.05), (2020, "Voice"): pytest.approx(0.75),
        (2019, "Data"): pytest.approx(0.3125), (2019, "Old"): pytest.approx(0.0625),
        (2019, "Voice"): pytest.approx(0.625)}


def test_report_sections(spark, worked):
    rows = br.billing_yoy_report(spark, worked).collect()
    sections = {(r.section, r.label): r.value for r in rows}
    assert sections[("growth", "total")] == pytest.approx(0.25)
    assert sections[("percent_of_prior", "Voice")] == pytest.approx(150.0)
    assert sections[("share_prior", "Old")] == pytest.approx(0.0625)
    assert len(rows) == 2 + 3 + 3 + 1


def test_missing_prior_period(spark, scratch):
    folder = write_tables(spark, scratch, {"bill_details": _lines(spark, WORKED[:8])})
    assert br.yoy_category_change_report(spark, folder).count() == 0
    row = br.yoy_total_growth_report(spark, folder).collect()[0]
    assert (row.ty_total, row.ly_total, row.growth) == (200.0, None, None)


def test_repeated_lines_count_once(spark, scratch):
    df = _lines(spark, WORKED)
    folder = write_tables(spark, scratch, {"bill_details": df.unionByName(df)})
    rows = {r.category: (r.cost, r.lines) for r in br.cost_by_category_report(spark, folder).collect()}
    assert rows == {"Voice": (150.0, 2), "Data": (40.0, 1), "New": (10.0, 1)}


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = sorted(br.yoy_all_periods_report(spark, sf001).collect())
    shuffled = br.yoy_all_periods_frame(
        spark.read.parquet(f"{sf001}/bill_details.parquet").repartition(13).sortWithinPartitions("cost"))
    assert sorted(shuffled.collect()) == base


EXPECTED_SQL = [
    (br.cost_by_category_report, br.COST_BY_CATEGORY_SQL),
    (br.yoy_category_change_report, br.YOY_CATEGORY_CHANGE_SQL),
    (br.yoy_total_growth_report, br.YOY_TOTAL_GROWTH_SQL),
    (br.category_share_report, br.CATEGORY_SHARE_SQL),
    (br.billing_yoy_report, br.BILLING_YOY_REPORT_SQL),
    (br.yoy_all_periods_report, br.YOY_ALL_PERIODS_SQL),
    (br.category_share_all_periods_report, br.CATEGORY_SHARE_ALL_PERIODS_SQL),
    (br.yoy_growth_all_periods_report, br.YOY_GROWTH_ALL_PERIODS_SQL),
]


@pytest.mark.parametrize("report,sql", EXPECTED_SQL, ids=[f.__name__ for f, _ in EXPECTED_SQL])
def test_matches_expected_sql(spark, sf001, report, sql):
    assert compare(report(spark, sf001), sf001, sql, exact=True) > 0
