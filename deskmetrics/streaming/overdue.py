"""Reports of tickets that stay open longer than allowed, from the activity log read as a stream.

The log's own times are the clock: it stands at the latest time read so far.  Each micro-batch adds the first creations and
completions that it holds (by lowest activity id) to the stored ones.  Then it judges the ticket numbers that it touches and those whose
time ran out as the clock moved on, so a ticket is reported even if nothing more happens to it.  Late rows still count, and correct or withdraw a report.

Every change of a report is one more row of the sink, numbered per ticket; readers take the last.  A micro-batch writes its own partitions
and reads only those of earlier ones, so one that is replayed after a stop replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import ntz_literal
from deskmetrics.streaming.milestones import batch_milestones, combine_milestones

MICROS = 1_000_000
TICKETS = "sd_number string, created_recid long, created_at timestamp_ntz, completed_recid long, completed_at timestamp_ntz"
#: The clock, and the times in reports, are microseconds since 1970.
CLOCK = "clock long"
CHANGES = "sd_number string, created long, completed long, overdue boolean, change int"


def _micros(time) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), time)


def overdue_changes(tickets: DataFrame, changes: DataFrame, clock: int | None, days: float = 30) -> DataFrame:
    """New, corrected and withdrawn reports of ``tickets`` (their milestones) at ``clock``, given all earlier ``changes``."""
    due = F.col("created") + int(days * 86_400 * MICROS)
    late = F.coalesce((due <= F.lit(clock).cast("long")) & (F.col("completed").isNull() | (F.col("completed") > due)), F.lit(False))
    now = tickets.select("sd_number", _micros("created_at").alias("created"), _micros("completed_at").alias("completed")).select(
        "sd_number", F.struct(F.when(late, F.col("created")).alias("created"), F.when(late, F.col("completed")).alias("completed"),
                              late.alias("overdue")).alias("now"))
    last = changes.groupBy("sd_number").agg(F.max_by(F.struct("created", "completed", "overdue"), "change").alias("last"), F.max("change").alias("change"))
    silent = F.struct(F.lit(None).cast("long").alias("created"), F.lit(None).cast("long").alias("completed"), F.lit(False).alias("overdue"))
    return now.join(last, "sd_number", "left").where(~F.col("now").eqNullSafe(F.coalesce("last", silent))).select(
        "sd_number", "now.*", (F.coalesce("change", F.lit(0)) + 1).cast("int").alias("change"))


def start_overdue_stream(spark: SparkSession, activity: DataFrame, service_desk: DataFrame, sink_dir: str, checkpoint_dir: str,
                         days: float = 30, available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``.  A sink belongs to one checkpoint and is continued with it.

    First events and clocks lie beside the reports, in folders that readers of the sink pass over.
    """
    tickets_dir, clock_dir = f"{sink_dir}/_tickets", f"{sink_dir}/_clock"

    def write(rows: DataFrame, path: str, batch_id: int) -> None:
        rows.withColumn("batch", F.lit(batch_id).cast("long")).write.partitionBy("batch").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(path)

    def stored(path: str, schema: str, before: int) -> DataFrame:
        """What the batches ``before`` one wrote."""
        if before == 0:
            return spark.createDataFrame([], f"{schema}, batch long")
        return spark.read.schema(f"{schema}, batch long").parquet(path).where(F.col("batch") < before)

    def judge(batch: DataFrame, batch_id: int) -> None:
        write(batch.agg(_micros(F.max("modified_date")).alias("clock")), clock_dir, batch_id)
        write(batch_milestones(batch, service_desk).drop("completion_minutes"), tickets_dir, batch_id)
        before, clock = stored(clock_dir, CLOCK, batch_id + 1).agg(F.max(F.when(F.col("batch") < batch_id, F.col("clock"))), F.max("clock")).first()
        tickets = stored(tickets_dir, TICKETS, batch_id + 1)
        due = _micros("created_at") + int(days * 86_400 * MICROS)
        concerned = tickets.where((F.col("batch") == batch_id) | ((due > F.lit(before).cast("long")) & (due <= F.lit(clock).cast("long")))).select("sd_number")
        milestones = combine_milestones(tickets.join(concerned, "sd_number", "left_semi"))
        write(overdue_changes(milestones, stored(sink_dir, CHANGES, batch_id), clock, days), sink_dir, batch_id)

    writer = activity.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_overdue_tickets(spark: SparkSession, sink_dir: str, days: float = 30) -> DataFrame:
    """The tickets reported as overdue, as they stand now."""
    last = spark.read.schema(CHANGES).parquet(sink_dir).groupBy("sd_number").agg(
        F.max_by(F.struct("created", "completed", "overdue"), "change").alias("r")).where("r.overdue")
    epoch = ntz_literal(dt.datetime(1970, 1, 1))

    def time(micros):
        return F.timestamp_add("MICROSECOND", micros, epoch)

    return last.select("sd_number", time(F.col("r.created")).alias("created_at"),
                       time(F.col("r.created") + int(days * 86_400 * MICROS)).alias("due_at"), time(F.col("r.completed")).alias("completed_at"))
