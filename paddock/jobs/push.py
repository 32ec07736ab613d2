"""The typed push feed of results: contract typing, idempotent upsert and audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.parse import computed_once, null_tokens, parse_double, parse_integer
from paddock.operators.keys import latest_per_key
from paddock.operators.merge import hash_guarded_upsert, merge_counts
from paddock.plans.silver import RACE_TOPIC, with_payload
from paddock.session import checkpoint_root
from paddock.tables import load

# Business columns of a pushed result, in record order.
BUSINESS_COLUMNS = [
    "race_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
    "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank",
    "fastest_lap_time", "fastest_lap_speed", "status_id",
]

# Payload key → (record column, type); the record is the snake_case contract of the push feed.
CONTRACT = {
    "resultId": ("result_id", "bigint"), "raceId": ("race_id", "bigint"), "driverId": ("driver_id", "bigint"),
    "constructorId": ("constructor_id", "bigint"), "number": ("number", "int"), "grid": ("grid", "int"),
    "position": ("position", "int"), "positionText": ("position_text", "string"),
    "positionOrder": ("position_order", "int"), "points": ("points", "double"), "laps": ("laps", "int"),
    "time": ("time", "string"), "milliseconds": ("milliseconds", "bigint"), "fastestLap": ("fastest_lap", "int"),
    "rank": ("rank", "int"), "fastestLapTime": ("fastest_lap_time", "string"),
    "fastestLapSpeed": ("fastest_lap_speed", "double"), "statusId": ("status_id", "int"),
}

REQUIRED = ["result_id", "race_id", "driver_id", "constructor_id", "grid", "position_order", "laps", "status_id",
            "position_text", "points"]


def _trimmed(c: Column) -> Column:
    return null_tokens(F.trim(c, F.lit(" \t\n\x0b\f\r")))


def _cast(c: Column, t: str) -> Column:
    if t in ("int", "bigint"):
        return parse_integer(c, t, stripped=True)
    if t == "double":
        return parse_double(c, stripped=True)
    return c


def typed_contract(feed: DataFrame, fields: Collection[str] = tuple(name for name, _ in CONTRACT.values())) -> DataFrame:
    """Race-topic messages, once each, as typed push records with an ``_accepted`` flag.

    ``fields`` are the record columns to make, at least the required ones; a payload's fields take most of the time.
    """
    contract = {k: (name, t) for k, (name, t) in CONTRACT.items() if name in fields}
    msgs = feed.where(F.col("topic") == RACE_TOPIC)
    once = latest_per_key(
        msgs.select("topic", "kafka_partition", "kafka_offset", "raw_json", "broker_ts", "_ingested_at"),
        ["topic", "kafka_partition", "kafka_offset"], ["_ingested_at"], newest=False,
    )
    source = ["topic", "kafka_partition", "kafka_offset", "broker_ts"]
    text = with_payload(once, source, "raw_json", list(contract))
    trimmed = text.select(*source, computed_once(*[_trimmed(F.col(k)).alias(k) for k in contract]))
    typed = trimmed.select(
        *source, computed_once(*[_cast(F.col(k), t).alias(name) for k, (name, t) in contract.items()]),
    ).select(
        *[name for name, _ in contract.values()],
        F.concat_ws(":", "topic", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("_source_file"),
        F.col("broker_ts").alias("_produced_at"),
    )
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return typed.withColumn("_accepted", ok)


def ingest_typed_contract(spark: SparkSession, root: str) -> DataFrame:
    """Accepted typed push records; rejected rows are only counted (see ``typed_contract_rejects``)."""
    return typed_contract(load(spark, root, "result_feed")).where("_accepted").drop("_accepted")


def typed_contract_rejects(spark: SparkSession, root: str) -> DataFrame:
    """One row: the number of race payloads rejected by the push-record contract."""
    rejected = typed_contract(load(spark, root, "result_feed"), REQUIRED).where(~F.col("_accepted"))
    return rejected.agg(F.count(F.lit(1)).alias("rejected_rows"))


def _empty_silver(spark: SparkSession, pushed: DataFrame) -> DataFrame:
    schema = pushed.select("result_id", *BUSINESS_COLUMNS, "_produced_at").schema
    return spark.createDataFrame([], schema).withColumn("_row_hash", F.lit(None).cast("string")).withColumn(
        "_processed_at", F.lit(None).cast("timestamp"))


def upsert_pushed(silver: DataFrame, batch: DataFrame, processed_at=None) -> DataFrame:
    return hash_guarded_upsert(silver, batch, ["result_id"], BUSINESS_COLUMNS, processed_at=processed_at)


def pushed_results_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One silver row per result: the whole push feed applied as one batch."""
    pushed = load(spark, root, "pushed_results")
    return upsert_pushed(_empty_silver(spark, pushed), pushed)


def merge_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and updated keys of three loads: without corrections, everything, everything again."""
    pushed = load(spark, root, "pushed_results")
    loads = [pushed.where(~F.col("_source_file").endswith("_fix.csv")), pushed, pushed]
    checkpoint_root(spark)
    state = _empty_silver(spark, pushed)
    out = []
    clock = dt.datetime.now(dt.timezone.utc)
    for n, batch in enumerate(loads, start=1):
        nxt = upsert_pushed(state, batch, processed_at=clock).checkpoint(eager=True)
        counts = merge_counts(state, nxt, ["result_id"], ignore=["_processed_at"]).first()
        out.append((n, counts.inserted, counts.updated))
        state = nxt
    return spark.createDataFrame(out, "load_no int, inserted bigint, updated bigint")


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated silver keys, expected silver rows and extra bronze copies, in one row."""
    pushed = load(spark, root, "pushed_results")
    silver = pushed_results_upsert(spark, root)
    bronze = pushed.agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct("result_id").alias("expected_rows"))
    silver_rows = silver.select(F.count(F.lit(1))).scalar()
    dups = silver.groupBy("result_id").count().select(F.count_if(F.col("count") > 1)).scalar()
    r = bronze.select(
        "bronze_rows", "expected_rows", silver_rows.alias("silver_rows"), dups.alias("duplicated_silver_keys"),
        (F.col("bronze_rows") - F.col("expected_rows")).alias("extra_bronze_copies"),
    )
    return r.select(
        *[F.col(c).cast("bigint").alias(c) for c in r.columns],
        ((F.col("duplicated_silver_keys") == 0) & (F.col("silver_rows") == F.col("expected_rows"))).alias("passed"),
    )
