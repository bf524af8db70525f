"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, AQE (runtime join strategy, skew splitting,
# partition coalescing), Arrow batches for the page scanner, UTC for day and hour buckets.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages are a few kB to a few hundred kB; batches capped by count and by bytes keep the
    # scanner's memory flat however large the pages are.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 * 1024 * 1024),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or get) a session with ``JOB_CONF``; ``extra`` overrides any setting."""
    builder = SparkSession.builder.master(master).appName("sitegrid")
    conf = dict(JOB_CONF, **{"spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.ui.enabled": "false"})
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
