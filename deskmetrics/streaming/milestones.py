"""Ticket milestones and the weekly completion trend, kept current incrementally.

A ticket number's milestones are its first creation and completion by lowest
activity id.  "Lowest id wins" combines in any order: late rows and copies
change nothing that they shouldn't.  So each batch of activity - merged by
:func:`upsert_activity_batch`, or a micro-batch of :func:`start_milestones_stream` -
is reduced to one row per ticket number that it touches, and only these rows
are added to the stored table.  Neither stream state nor stored rows are rewritten.
Readers combine a number's rows.

:func:`start_weekly_completion_stream` also keeps the weekly trend, a table with one row
per week: it withdraws what the touched numbers added to their weeks before.

:func:`compact_milestones` writes a table with many batches anew as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.functions.expressions import MICROS_PER_MINUTE, micros_between, minutes_between, week_ending
from deskmetrics.operators import tickets as ops
from deskmetrics.session import checkpointed
from deskmetrics.streaming.store import PartialsTable, VersionedTable, merge_name

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("recid", T.LongType()),
    T.StructField("service_desk_recid", T.LongType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

MILESTONE_SCHEMA = T.StructType([
    T.StructField("sd_number", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("completion_minutes", T.DoubleType()),
    T.StructField("created_recid", T.LongType()),
    T.StructField("completed_recid", T.LongType()),
])

WEEKLY_SCHEMA = T.StructType([
    T.StructField("week_end", T.DateType()),
    T.StructField("tickets", T.LongType()),
    T.StructField("sum_micros", T.DecimalType(38, 0)),
])


def _finish(df: DataFrame) -> DataFrame:
    return df.select("sd_number", "created_at", "completed_at",
                     minutes_between("created_at", "completed_at").alias("completion_minutes"),
                     "created_recid", "completed_recid")


def combine_milestones(parts: DataFrame) -> DataFrame:
    """Reduce partial milestone rows per number: the lowest activity id wins."""
    return _finish(parts.groupBy("sd_number").agg(
        F.min("created_recid").alias("created_recid"),
        F.min_by("created_at", "created_recid").alias("created_at"),
        F.min("completed_recid").alias("completed_recid"),
        F.min_by("completed_at", "completed_recid").alias("completed_at")))


def batch_milestones(activity: DataFrame, service_desk: DataFrame) -> DataFrame:
    """Partial milestones of one batch of activity, per ticket number."""
    rollup = ops.ticket_activity_rollup(activity)
    return ops.milestones_by_number(rollup, service_desk).select(*MILESTONE_SCHEMA.fieldNames())


def upsert_activity_batch(spark: SparkSession, store_dir: str, activity_batch: DataFrame,
                          service_desk: DataFrame, batch_id: str) -> bool:
    """Merge one batch of activity into the stored milestones.

    Returns false when a batch of this id was merged before, so after a stop all batches can be offered again.
    """
    table = PartialsTable(spark, store_dir, MILESTONE_SCHEMA)
    return table.add(batch_milestones(activity_batch, service_desk), batch_id)


def read_milestones(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored milestones, one row per ticket number."""
    return combine_milestones(PartialsTable(spark, store_dir, MILESTONE_SCHEMA).read())


def compact_milestones(spark: SparkSession, store_dir: str, new_store_dir: str) -> None:
    """Write the stored milestones to a new table, as a single batch; later batches then go there."""
    PartialsTable(spark, new_store_dir, MILESTONE_SCHEMA).add(read_milestones(spark, store_dir), store_dir)


# ---------------------------------------------------------------- streams


def read_activity_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Activity files under ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(path)


def _start(activity: DataFrame, merge, checkpoint_dir: str, available_now: bool):
    writer = activity.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_milestones_stream(spark: SparkSession, activity: DataFrame, service_desk: DataFrame,
                            sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the milestone stream; returns the ``StreamingQuery``.

    A micro-batch that is replayed after a stop is recognised by its name.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_activity_batch(spark, sink_dir, batch, service_desk, merge_name(checkpoint_dir, batch_id))

    return _start(activity, merge, checkpoint_dir, available_now)


def _by_week(milestones: DataFrame, sign: int) -> DataFrame:
    done = milestones.where(F.col("completion_minutes").isNotNull())
    return done.select(week_ending("completed_at").alias("week_end"), F.lit(sign).cast("long").alias("tickets"),
                       (micros_between("created_at", "completed_at") * sign).cast("decimal(38,0)").alias("sum_micros"))


def start_weekly_completion_stream(spark: SparkSession, activity: DataFrame, service_desk: DataFrame,
                                   sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the weekly-trend stream; returns the ``StreamingQuery``.

    The weeks are committed before the micro-batch's milestones.  So if a stop comes
    between the two, the replay finds the weeks done and adds the milestones only.
    """
    stored = PartialsTable(spark, f"{sink_dir}/milestones", MILESTONE_SCHEMA)
    weekly = VersionedTable(spark, f"{sink_dir}/weekly", WEEKLY_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = merge_name(checkpoint_dir, batch_id)
        part = checkpointed(batch_milestones(batch, service_desk))
        version, done = weekly.committed()
        if name not in done:
            before = stored.read().join(part.select("sd_number"), "sd_number", "left_semi").select(part.columns)
            changes = _by_week(combine_milestones(before), -1).unionByName(
                _by_week(combine_milestones(before.unionByName(part)), 1))
            weeks = (weekly.read(version).unionByName(changes).groupBy("week_end")
                     .agg(F.sum("tickets").alias("tickets"), F.sum("sum_micros").cast("decimal(38,0)").alias("sum_micros"))
                     .where(F.col("tickets") > 0))
            weekly.commit(weeks, name, state=(version, done))
        stored.add(part, name)

    return _start(activity, merge, checkpoint_dir, available_now)


def read_weekly_completion(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The weekly trend as stored: ``week_end, tickets, mean_minutes``."""
    return VersionedTable(spark, f"{sink_dir}/weekly", WEEKLY_SCHEMA).read().select(
        "week_end", "tickets", (F.col("sum_micros").cast("double") / F.col("tickets").cast("double")
                                / F.lit(MICROS_PER_MINUTE)).alias("mean_minutes"))


def run_stream(start, spark: SparkSession, activity_dir: str, service_desk: DataFrame, sink_dir: str,
               checkpoint_dir: str, files_per_trigger: int | None = None) -> None:
    """Run one of the streams above over the activity files that it has not seen yet."""
    start(spark, read_activity_stream(spark, activity_dir, files_per_trigger), service_desk, sink_dir,
          checkpoint_dir).awaitTermination()
