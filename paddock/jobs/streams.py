"""Streaming jobs over the landed tables, each run until caught up.

Each job streams a landed table as files, keeps its checkpoint and state
under a new run folder of the shared checkpoint root, and returns the table
it maintains, read back after the stream stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.push import BUSINESS_COLUMNS, _empty_silver
from paddock.plans.gold import TRACKED_DRIVER_COLUMNS
from paddock.session import run_folder
from paddock.sources.files import table_stream
from paddock.streaming import bronze, merges
from paddock.tables import load


def results_bronze_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The result message feed landed once per message into append-only bronze."""
    work = work or run_folder(spark, "results_bronze_stream")
    stream = table_stream(spark, root, "result_feed")
    return bronze.land_message_stream(stream, f"{work}/bronze", f"{work}/checkpoint")


def pushed_results_upsert_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The push feed streamed and merged per micro-batch into one silver row per result."""
    work = work or run_folder(spark, "pushed_results_upsert")
    stream = table_stream(spark, root, "pushed_results")
    empty = _empty_silver(spark, load(spark, root, "pushed_results"))
    return merges.stream_upsert(stream, f"{work}/silver", f"{work}/checkpoint", ["result_id"], BUSINESS_COLUMNS, empty)


def silver_drivers_prepared(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Bronze drivers read as a stream, typed, with null ids sent to the driver quarantine."""
    work = work or run_folder(spark, "silver_drivers_prepared")
    stream = table_stream(spark, root, "driver_files")
    return merges.stream_prepared_drivers(stream, f"{work}/silver", f"{work}/quarantine", f"{work}/checkpoint")


def driver_history_scd2_stream(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Type-2 driver history maintained from the prepared stream."""
    work = work or run_folder(spark, "driver_history_scd2")
    stream = table_stream(spark, root, "driver_files", max_files)
    return merges.stream_driver_history(stream, f"{work}/state", f"{work}/checkpoint", TRACKED_DRIVER_COLUMNS)


def article_ingest_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "article_ingest")
    stream = table_stream(spark, root, "article_revisions")
    return merges.stream_article_ingest(stream, f"{work}/bronze", f"{work}/quarantine", f"{work}/checkpoint")


def chunk_refresh_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Chunks refreshed per micro-batch of arriving revisions."""
    work = work or run_folder(spark, "chunk_refresh_stream")
    stream = table_stream(spark, root, "article_revisions")
    out = merges.stream_chunk_refresh(stream, f"{work}/state", f"{work}/checkpoint")
    return out.select("chunk_id", "chunk_size", "page_id", "section", "chunk_index", "chunk_text", "token_count",
                      "revision_id", "_chunked_at")


def _silver_stream(spark: SparkSession, root: str, work: str | None):
    from paddock.jobs.star import Lakehouse

    work = work or run_folder(spark, "silver_results")
    stream = table_stream(spark, root, "result_feed")
    return merges.stream_silver_results(stream, Lakehouse(spark, root).silver_races, f"{work}/state", f"{work}/checkpoint")


def silver_results_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Silver results maintained from the bronze message stream."""
    return _silver_stream(spark, root, work)[0]


def quarantine_results_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The quarantine twin of the streamed silver results."""
    return _silver_stream(spark, root, work)[1]
