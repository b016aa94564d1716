"""Materialize intermediate results in long jobs to truncate lineage and release shuffle files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.session import scratch_table

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch folder. Spark deletes its shuffle files immediately instead
    of waiting for garbage collection, so a job's peak disk usage is that of its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch_table(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
