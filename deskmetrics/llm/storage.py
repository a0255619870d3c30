"""Where operators keep tables between their steps."""

from __future__ import annotations

from pyspark.sql import SparkSession

from deskmetrics.session import shared_checkpoint_dir


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the cluster's shared folder where the context names none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_checkpoint_dir(spark))
