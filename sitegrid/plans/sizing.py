"""Size checks that guard broadcasts, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows (checked, not assumed).
DEFAULT_BROADCAST_ROWS = 200_000
# A list of bare 64-bit ids may be larger: two million ids are about 16 MB.
DEFAULT_ID_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows. Rows are counted in their tasks, none is moved."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` unchanged (a shuffle join)."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def work_folder(spark: SparkSession, name: str) -> str:
    """A folder for a job's own output under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh temporary folder; a cluster session without one is an error, since a
    machine-local folder is not visible to executors.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        base = tempfile.mkdtemp(prefix="sitegrid-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return f"{base.rstrip('/')}/{name}"


def spread_for_parse(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's parallelism before CPU-heavy Python work.

    The split count is read from a plain scan of the same input files (file metadata only,
    no job). A large store arrives in many file splits and is left as it is (no shuffle).
    Input that arrives in fewer splits than there are cores, such as one big row group, is
    dealt out round-robin so the page scanner runs on every core.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    try:
        files = df.inputFiles()
        if not files or len(files) >= target:  # at least one split per file already
            return df
        current = spark.read.parquet(*files).rdd.getNumPartitions()
    except Exception:  # inputs that are not Parquet files keep their own splits
        return df
    return df.repartition(target) if current < target else df
