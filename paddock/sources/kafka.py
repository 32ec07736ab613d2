"""Message streams in the broker envelope used by the bronze feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = ["topic", "kafka_partition", "kafka_offset", "message_key", "raw_json", "broker_ts", "_ingested_at"]


def kafka_envelope(stream: DataFrame) -> DataFrame:
    """Kafka source rows → the bronze envelope; the payload is kept as received text."""
    return stream.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("raw_json"),
        F.col("timestamp").alias("broker_ts"),
        F.current_timestamp().alias("_ingested_at"),
    )


def read_kafka(spark: SparkSession, servers: str, topics: str, max_offsets: int = 10_000) -> DataFrame:
    """Subscribe from the earliest offsets, at most ``max_offsets`` per trigger.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
        .option("startingOffsets", "earliest").option("maxOffsetsPerTrigger", max_offsets).load()
    )
    return kafka_envelope(raw)
