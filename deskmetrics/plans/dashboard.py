"""All figures of the dashboard, computed ahead and published together."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.functions.expressions import DEFAULT_AS_OF
from deskmetrics.plans.billing_reports import billing_yoy_frame
from deskmetrics.plans.forecast_reports import total_bill_forecast_report
from deskmetrics.plans.ticket_reports import report_frame, service_orders_report
from deskmetrics.session import checkpointed, shared_checkpoint_dir
from deskmetrics.sources.tables import read_bill_details
from deskmetrics.streaming.store import VersionedTable

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("period", T.DateType()), T.StructField("section", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("position", T.IntegerType()), T.StructField("value", T.DoubleType())])
YEARS = (2015, 2020)


def read_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """The last snapshot that was published whole."""
    return VersionedTable(spark, store_dir, SNAPSHOT_SCHEMA).read()


def dashboard_snapshot_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF, days: float = 30, years=YEARS,
                              store_dir: str | None = None) -> DataFrame:
    """Publish every figure of the ticket, billing and forecast pages as one snapshot in ``store_dir``.

    The billing page is computed for all months from the first to the last of ``years`` in one pass.
    A run becomes visible as a whole when it is done; one that fails leaves the earlier snapshot in place.
    """
    def page(report: str, rows: DataFrame, **given) -> DataFrame:
        columns = {"report": F.lit(report), "period": F.lit(None), "position": F.lit(None), **given}
        return rows.select(*[columns.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in SNAPSHOT_SCHEMA])

    position = F.col("position")
    orders = checkpointed(service_orders_report(spark, source, as_of, days))
    pages = [page(f"resolution_by_{by}", report_frame(orders, by), position=position) for by in ("source", "department")]
    months = [(y, m) for y in range(years[0], years[1] + 1) for m in range(1, 13)]
    pages.append(page("billing_yoy", billing_yoy_frame(read_bill_details(spark, source), months),
                      period=F.make_date("bill_year", "bill_month", F.lit(1))))
    pages.append(page("bill_forecast", total_bill_forecast_report(spark, source), section=F.col("kind"),
                      label=F.date_format("month", "yyyy-MM-dd"), position=F.col("step"), value=F.col("total")))
    store_dir = store_dir or f"{shared_checkpoint_dir(spark)}/dashboard-{uuid.uuid4().hex}"
    VersionedTable(spark, store_dir, SNAPSHOT_SCHEMA).commit(reduce(DataFrame.unionByName, pages), uuid.uuid4().hex)
    return read_snapshot(spark, store_dir)
