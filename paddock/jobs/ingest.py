"""Ingestion jobs over landed tables that need no landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.star import Lakehouse
from paddock.operators.keys import latest_per_key
from paddock.operators.merge import scd1_upsert
from paddock.operators.scd import scd2_tracked_merge
from paddock.plans.rescue import RESCUE_SCHEMA, type_with_rescue
from paddock.plans.silver import DRIVER_COLUMNS, MESSAGE_ORDER, RACE_TOPIC
from paddock.tables import load


def ingest_rescued_data(spark: SparkSession, root: str) -> DataFrame:
    """Race payloads typed against the results schema, mistyped values kept in ``_rescued_data``."""
    feed = load(spark, root, "result_feed").where(F.col("topic") == RACE_TOPIC)
    return type_with_rescue(feed).select(*RESCUE_SCHEMA, "_rescued_data")


def results_rescued_clean(spark: SparkSession, root: str) -> DataFrame:
    """Rows with nothing rescued and with points, newest per result, upserted into an empty table."""
    feed = load(spark, root, "result_feed").where(F.col("topic") == RACE_TOPIC)
    typed = type_with_rescue(feed, keep=tuple(MESSAGE_ORDER))
    clean = typed.where(F.col("_rescued_data").isNull() & F.col("points").isNotNull() & F.col("resultId").isNotNull())
    newest = latest_per_key(clean, "resultId", MESSAGE_ORDER)
    cols = ["resultId", "raceId", "driverId", "constructorId", "grid", "position", "positionOrder", "laps", "points", "time"]
    source = newest.select(*cols)
    return scd1_upsert(spark.createDataFrame([], source.schema), source, ["resultId"])


def driver_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Drivers merged batch by batch (one batch per ingestion time), tracking only the car number."""
    prepared = Lakehouse(spark, root).silver_drivers_prepared
    carry = [c for c in DRIVER_COLUMNS if c != "driverId"]
    return scd2_tracked_merge(prepared, ["driverId"], "_ingested_at", ["number"], carry)
