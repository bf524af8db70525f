"""Scans of the input tables, with the columns each job relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the input tables that jobs read (a scan selects only what a plan needs).
CAPTURE_COLUMNS = ("capture_id", "crawl_id", "url", "final_url", "status_code", "html", "captured_at", "stored_at")
EVENT_COLUMNS = (
    "event_id", "crawl_id", "url", "event_type", "event_time", "ingest_time", "http_status", "elapsed_ms",
    "capture_id", "message",
)
SITE_INPUT_COLUMNS = ("input_id", "raw_url", "submitted_at", "submitted_by")
CRAWL_COLUMNS = ("crawl_id", "site_url", "started_at", "finished_at", "status", "agent")

CAPTURES_DDL = (
    "capture_id bigint, crawl_id bigint, url string, final_url string, status_code int, html string, "
    "captured_at timestamp, stored_at timestamp"
)
EVENTS_DDL = (
    "event_id bigint, crawl_id bigint, url string, event_type string, event_time timestamp, "
    "ingest_time timestamp, http_status int, elapsed_ms bigint, capture_id bigint, message string"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet``. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, ddl: str, files_per_batch: int = 1000) -> DataFrame:
    """``{folder}/{name}.parquet`` as a stream that takes up new files as they arrive."""
    # braces make the path a pattern, which fits a single file as well as a folder of files
    path = f"{folder.rstrip('/')}/{{{name}}}.parquet"
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures").select(*CAPTURE_COLUMNS)


def capture_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_events").select(*EVENT_COLUMNS)


def site_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_inputs").select(*SITE_INPUT_COLUMNS)


def crawl_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_runs").select(*CRAWL_COLUMNS)


def web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Shared web pages (page_id, url, html)."""
    return read_table(spark, folder, "pages").select("page_id", "url", "html")


PAGES_DDL = "page_id bigint, url string, html string, final_url string"


def scan_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table of captured pages: ``page_id, url, html`` and ``final_url`` (NULL when absent).

    Parquet is read with its own schema (its columns are pruned by later projections);
    JSON lines are read with the declared schema, so no inference pass runs over the pages.
    """
    if fmt == "json":
        return spark.read.schema(PAGES_DDL).json(path)
    df = spark.read.format(fmt).load(path)
    if "final_url" not in df.columns:
        df = df.withColumn("final_url", F.lit(None).cast("string"))
    return df.select("page_id", "url", "html", "final_url")
