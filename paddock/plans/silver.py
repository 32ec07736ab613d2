"""Silver layer: typed, deduplicated, rule-checked tables from bronze.

Each conform function is a plain DataFrame transform so that the same code
serves a batch refresh and a streaming ``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.parse import (
    computed_once,
    null_tokens,
    parse_clock_time,
    parse_date,
    parse_double,
    parse_integer,
)
from paddock.operators.keys import latest_per_key
from paddock.operators.quality import failed_rules, all_pass

RACE_TOPIC = "results.race.v1"
SPRINT_TOPIC = "results.sprint.v1"

# Keys of a result payload, in the order the producer writes them.
RESULT_FIELDS = [
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
    "positionText", "positionOrder", "points", "laps", "time", "milliseconds",
    "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed", "statusId",
]

# Target types of the silver results columns.
RESULT_TYPES = {
    "resultId": "bigint", "raceId": "bigint", "driverId": "bigint", "constructorId": "bigint",
    "grid": "int", "position": "int", "positionOrder": "int", "points": "double",
    "laps": "int", "milliseconds": "bigint", "fastestLapSpeed": "double",
}

RESULT_COLUMNS = list(RESULT_TYPES) + ["_ingested_at"]

# Newest message wins: micro-batch clock, then broker time, then offset.
MESSAGE_ORDER = ["_ingested_at", "broker_ts", "kafka_offset"]


def _typed(c: Column, sql_type: str) -> Column:
    if sql_type in ("int", "bigint"):
        return parse_integer(c, sql_type)
    if sql_type == "double":
        return parse_double(c)
    return c


def with_payload(df: DataFrame, keep: list[str], json_col: str = "raw_json", fields=RESULT_FIELDS) -> DataFrame:
    """``keep`` columns plus every payload field as text, parsing each payload once."""
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = df.select(*keep, computed_once(F.from_json(F.col(json_col), schema).alias("__payload")))
    return parsed.select(*keep, *[null_tokens(F.col("__payload").getField(f)).alias(f) for f in fields])


def parse_results(feed: DataFrame, topic: str = RACE_TOPIC, extra_types: dict | None = None) -> DataFrame:
    """Bronze messages of one topic → typed result columns plus message metadata."""
    types = dict(RESULT_TYPES)
    if extra_types:
        types.update(extra_types)
    wanted = [f for f in RESULT_FIELDS if f in types]
    from paddock.tables import spread

    raw = spread(feed.where(F.col("topic") == topic).select("raw_json", "broker_ts", "kafka_offset", "_ingested_at"))
    msgs = with_payload(raw, ["raw_json", "broker_ts", "kafka_offset", "_ingested_at"], "raw_json", wanted)
    return msgs.select(
        *[_typed(F.col(f), types[f]).alias(f) for f in wanted],
        "_ingested_at", "broker_ts", "kafka_offset", "raw_json",
    )


def dedupe_results(parsed: DataFrame) -> DataFrame:
    """Newest message per resultId; rows with a NULL resultId all continue."""
    return latest_per_key(parsed, "resultId", MESSAGE_ORDER, keep_null_keys=True)


def result_rules(race_ok: Column) -> dict[str, Column]:
    """Silver result rules in reporting order; NULL fails every rule."""
    c = F.col
    return {
        "valid_result_id": c("resultId").isNotNull(),
        "valid_race_id": c("raceId").isNotNull(),
        "valid_driver_id": c("driverId").isNotNull(),
        "valid_constructor_id": c("constructorId").isNotNull(),
        "valid_grid": c("grid").isNotNull() & (c("grid") >= 0),
        "valid_position_order": c("positionOrder").isNotNull(),
        "valid_position": c("position").isNull() | (c("position") >= 1),
        "valid_points": c("points").isNotNull() & (c("points") >= 0),
        "valid_laps": c("laps").isNull() | (c("laps") >= 0),
        "valid_speed": c("fastestLapSpeed").isNull() | (c("fastestLapSpeed") > 0),
        "race_exists": race_ok,
    }


def flag_results(feed: DataFrame, races: DataFrame, payloads: bool = True) -> DataFrame:
    """Parsed, deduplicated results with ``_passed`` and ``_failed_rules``.

    The parent check is a left join to the distinct race ids, so a race that
    appears several times in silver cannot multiply result rows. Silver and
    quarantine are both cut from this one frame. Without ``payloads`` the raw
    messages stay out of the shuffle; the typed columns and flags are the same.
    """
    parsed = parse_results(feed)
    return judge_results(dedupe_results(parsed if payloads else parsed.drop("raw_json")), races)


def judge_results(deduped: DataFrame, races: DataFrame) -> DataFrame:
    """Results, one row each, with ``_passed`` and ``_failed_rules``."""
    race_ids = races.select(F.col("raceId").alias("__race")).distinct()
    joined = deduped.join(race_ids, deduped["raceId"] == race_ids["__race"], "left")
    rules = result_rules(F.col("__race").isNotNull())
    return joined.select(
        *deduped.columns,
        all_pass(rules).alias("_passed"),
        failed_rules(rules).alias("_failed_rules"),
    ).drop("__race")


def silver_results_from_flagged(flagged: DataFrame) -> DataFrame:
    return flagged.where("_passed").select(*RESULT_COLUMNS)


def quarantine_results_from_flagged(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col("_passed")).select(*RESULT_COLUMNS, "raw_json", "_failed_rules")


# ------------------------------------------------------------------ dimensions

def _text(c: str) -> Column:
    """Dimension text: only the ``\\N`` token means NULL; the rest is kept as landed."""
    return null_tokens(F.col(c), ("\\N",)).alias(c)


def conform_races(race_files: DataFrame) -> DataFrame:
    """Typed races (all rows, repeats included)."""
    return race_files.select(
        parse_integer("raceId").alias("raceId"),
        parse_integer("year", "int").alias("year"),
        parse_integer("round", "int").alias("round"),
        parse_integer("circuitId").alias("circuitId"),
        _text("name"),
        parse_date("date").alias("date"),
        parse_clock_time("time").alias("time"),
        "_source_file",
        "_ingested_at",
    )


def race_rules(run_date: dt.date) -> dict[str, Column]:
    c = F.col
    return {
        "valid_race_id": c("raceId").isNotNull(),
        "valid_circuit_id": c("circuitId").isNotNull(),
        "valid_year": c("year").between(1950, run_date.year),
        "valid_round": c("round") >= 1,
        "valid_date": c("date").isNotNull(),
    }


def silver_races(race_files: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or dt.date.today()
    return conform_races(race_files).where(all_pass(race_rules(run_date)))


def conform_circuits(circuit_files: DataFrame) -> DataFrame:
    return circuit_files.select(
        parse_integer("circuitId").alias("circuitId"),
        _text("circuitRef"), _text("name"), _text("location"), _text("country"),
        parse_double(null_tokens("lat", ("\\N",))).alias("lat"),
        parse_double(null_tokens("lng", ("\\N",))).alias("lng"),
        parse_integer(null_tokens("alt", ("\\N",)), "int").alias("alt"),
        "_source_file", "_ingested_at",
    )


def silver_circuits(circuit_files: DataFrame) -> DataFrame:
    return conform_circuits(circuit_files).where(F.col("circuitId").isNotNull())


def circuit_warnings() -> dict[str, Column]:
    c = F.col
    return {"valid_coordinates": c("lat").between(-90, 90) & c("lng").between(-180, 180)}


def conform_constructors(constructor_files: DataFrame) -> DataFrame:
    return constructor_files.select(
        parse_integer("constructorId").alias("constructorId"),
        _text("constructorRef"), _text("name"), _text("nationality"),
        "_source_file", "_ingested_at",
    )


def constructor_rules() -> dict[str, Column]:
    return {"valid_constructor_id": F.col("constructorId").isNotNull(), "valid_name": F.col("name").isNotNull()}


def silver_constructors(constructor_files: DataFrame) -> DataFrame:
    return conform_constructors(constructor_files).where(all_pass(constructor_rules()))


DRIVER_COLUMNS = ["driverId", "driverRef", "number", "code", "forename", "surname", "dateOfBirth", "nationality"]


def conform_drivers(driver_files: DataFrame) -> DataFrame:
    """Typed drivers: ``dob`` becomes ``dateOfBirth``; works on batch and streaming frames."""
    return driver_files.select(
        parse_integer("driverId").alias("driverId"),
        _text("driverRef"),
        parse_integer(null_tokens("number", ("\\N",)), "int").alias("number"),
        _text("code"), _text("forename"), _text("surname"),
        parse_date("dob").alias("dateOfBirth"),
        _text("nationality"),
        "_source_file", "_ingested_at",
    )


def silver_drivers_prepared(driver_files: DataFrame) -> DataFrame:
    return conform_drivers(driver_files).where(F.col("driverId").isNotNull())


def quarantine_dimension(name: str, files: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Typed rows of a landed dimension (races, circuits, constructors or drivers) that break a rule.

    Adds ``landed_id``, the id exactly as landed, and ``_failed_rules``, the
    names of the broken rules; NULL breaks a rule and repeated rows stay.
    """
    conform, landed_id, rules = {
        "races": (conform_races, "raceId", race_rules(run_date or dt.date.today())),
        "circuits": (conform_circuits, "circuitId", {"valid_circuit_id": F.col("circuitId").isNotNull()}),
        "constructors": (conform_constructors, "constructorId", constructor_rules()),
        "drivers": (conform_drivers, "driverId", {"validDriverId": F.col("driverId").isNotNull()}),
    }[name]
    # The landed id travels with the source file through the typing of the row.
    typed = conform(files.withColumn("_source_file", F.struct("_source_file", F.col(landed_id).alias("landed_id"))))
    failed = typed.where(~all_pass(rules)).withColumn("_failed_rules", failed_rules(rules))
    return failed.withColumn("landed_id", F.col("_source_file.landed_id")).withColumn("_source_file", F.col("_source_file._source_file"))


def latest_dimension_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key: latest ``_ingested_at``, then greatest ``_source_file``."""
    return latest_per_key(df, key, ["_ingested_at", "_source_file"])
