"""Schema and layout jobs over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.parse import null_tokens
from paddock.plans import layout
from paddock.plans.silver import RACE_TOPIC
from paddock.session import run_folder
from paddock.tables import load


def enforce_schema(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the push feed's schema and a frame with an extra note column."""
    pushed = load(spark, root, "pushed_results")
    frame = pushed.withColumn("extra_note", F.lit(None).cast("string"))
    diffs = layout.schema_differences(pushed.schema, frame.schema)
    return spark.createDataFrame(diffs, "column_name string, issue string, expected_type string, actual_type string")


def evolve_append(spark: SparkSession, root: str) -> DataFrame:
    """All push rows, then the status-2 rows with widened laps and a new session tag."""
    cols = ["result_id", "laps", "status_id", "points", "_produced_at"]
    pushed = load(spark, root, "pushed_results").select(*cols)
    batch = pushed.where(F.col("status_id") == 2).withColumn("laps", F.col("laps").cast("bigint")).withColumn(
        "session_tag", F.lit("R"))
    return layout.evolve_append(pushed, batch)


def rename_drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return layout.rename_drop_columns(load(spark, root, "driver_files"), {"dob": "date_of_birth"}, ["url"])


def compact_files(spark: SparkSession, root: str, target_rows: int = 1_000_000, out: str | None = None) -> DataFrame:
    out = out or f"{run_folder(spark, 'compact_files')}/result_feed"
    return layout.compact_files(load(spark, root, "result_feed"), out, target_rows)


def clustered_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or f"{run_folder(spark, 'clustered_write')}/pushed_results"
    return layout.clustered_write(load(spark, root, "pushed_results"), "race_id", out)


def json_shard_export(spark: SparkSession, root: str, n: int = 1000, out: str | None = None) -> DataFrame:
    out = out or f"{run_folder(spark, 'json_shard_export')}/payloads"
    feed = load(spark, root, "result_feed").where(F.col("topic") == RACE_TOPIC)
    return layout.json_shard_export(feed.select("topic", "kafka_partition", "kafka_offset", "raw_json"), out, n)


# Race fields of an encoded message, in payload order.
RACE_FIELDS = ["raceId", "year", "round", "circuitId", "name", "date", "time", "url"]


def encode_json_events(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Race rows as JSON payloads: ``\\N`` and empty text become JSON null, keys kept."""
    races = load(spark, root, "race_files")
    now = now or dt.datetime.now(dt.timezone.utc)
    fields = [null_tokens(c).alias(c) for c in RACE_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return races.select(
        null_tokens("raceId").alias("key"), value.alias("value"), F.lit(now).cast("timestamp").alias("_produced_at")
    )
