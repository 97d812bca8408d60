"""Session settings the jobs are designed for.

The jobs run on any session; these settings are what they are tuned for: adaptive
execution (partition coalescing and skew-join splitting at run time), UTC as the
session time zone (Kafka timestamps become zone-less UTC times), Arrow batches for the
pandas functions, and a shared checkpoint folder for staged data and stream state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key even when the split needs an extra shuffle afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "marketlens", checkpoint_dir: str | None = None,
                  **conf: str) -> SparkSession:
    """A session with the recommended settings; ``checkpoint_dir`` must be shared storage."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**RECOMMENDED, **conf}.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
