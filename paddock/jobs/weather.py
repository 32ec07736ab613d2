"""Weather enrichment jobs over landed API responses and the results star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.star import Lakehouse
from paddock.plans import weather
from paddock.plans.silver import latest_dimension_rows


def race_weather_mean(spark: SparkSession, root: str) -> DataFrame:
    return weather.race_weather_mean(Lakehouse(spark, root).table("weather_responses"))


def _inputs(spark: SparkSession, root: str):
    lh = Lakehouse(spark, root)
    races = latest_dimension_rows(lh.silver_races, "raceId").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("season_year"), F.col("circuitId").alias("circuit_id")
    )
    w = weather.race_weather_mean(lh.table("weather_responses"))
    return lh, races, w


def driver_weather_analytics(spark: SparkSession, root: str) -> DataFrame:
    lh, races, w = _inputs(spark, root)
    return weather.driver_weather_analytics(lh.silver_results, races, lh.dim_circuit, lh.current_drivers, w)


def races_without_weather(spark: SparkSession, root: str) -> DataFrame:
    _, races, w = _inputs(spark, root)
    return weather.races_without_weather(races, w)


def wet_driver_groups(spark: SparkSession, root: str) -> DataFrame:
    return weather.wet_driver_groups(driver_weather_analytics(spark, root))
