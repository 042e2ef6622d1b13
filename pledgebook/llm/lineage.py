"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pledgebook.session import cut_lineage

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark delete its upstream shuffle files immediately.

    Otherwise those files remain until the next garbage collection, and a job with several large steps needs enough
    disk space for all of them at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        # A DataFrame captures this setting when it is created, so create a new one with select("*").
        return cut_lineage(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
