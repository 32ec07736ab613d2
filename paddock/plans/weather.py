"""Race-day weather from landed hourly responses, and driver performance by weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import latest_per_key


def hourly_window_mean(values: str, first_hour: int = 12, last_hour: int = 18):
    """Mean of the non-NULL hourly values from ``first_hour`` to ``last_hour`` inclusive.

    Index 0 is hour 00. Hours missing from a short array are skipped; an empty
    or all-NULL window gives 0.0.
    """
    window = F.filter(F.slice(values, first_hour + 1, last_hour - first_hour + 1), lambda x: x.isNotNull())
    total = F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(window) > 0, total / F.size(window)).otherwise(F.lit(0.0))


def race_weather_mean(responses: DataFrame) -> DataFrame:
    """Per race: the mean precipitation of its latest successful response; NULL without one."""
    ok = responses.where(F.col("status_code") == 200).select("race_id", "fetched_at", "hourly_precipitation")
    latest = latest_per_key(ok, "race_id", ["fetched_at"])
    means = latest.select("race_id", hourly_window_mean("hourly_precipitation").alias("precipitation_mm"))
    races = responses.select("race_id").distinct()
    return races.join(means, "race_id", "left")


def driver_weather_analytics(
    results: DataFrame, races: DataFrame, circuits: DataFrame, current_drivers: DataFrame,
    weather: DataFrame, min_year: int = 2022, min_races: int = 5, wet_mm: float = 0.1,
) -> DataFrame:
    """Mean positions gained and finish rate per driver in wet and dry races.

    ``races`` holds one row per race with ``race_id``, ``season_year`` and
    ``circuit_id``; ``results`` are silver results with their raw grid.
    """
    r = races.where(F.col("season_year") >= min_year).join(circuits.select("circuit_id"), "circuit_id", "left_semi")
    w = weather.where(F.col("precipitation_mm").isNotNull())
    d = current_drivers.select("driver_id", "driver_code", "forename", "surname")
    j = (
        results.join(r.select(F.col("race_id").alias("raceId")), "raceId", "inner")
        .join(d, results["driverId"] == d["driver_id"], "inner")
        .join(w, F.col("raceId") == w["race_id"], "inner")
        .where(F.col("grid") > 0)
    )
    cond = F.when(F.col("precipitation_mm") >= wet_mm, "Wet").otherwise("Dry")
    j = j.select(
        "driver_code", "forename", "surname", cond.alias("weather_condition"),
        (F.col("grid") - F.col("position")).alias("gain"),
        F.when(F.col("position").isNotNull(), 1).otherwise(0).alias("finished"),
    )
    g = j.groupBy("driver_code", "forename", "surname", "weather_condition").agg(
        F.round(F.avg("gain"), 2).alias("avg_positions_gained"),
        F.round(100.0 * F.sum("finished") / F.count(F.lit(1)), 2).alias("finishes_percentage"),
        F.count(F.lit(1)).alias("races_count"),
    )
    return g.where(F.col("races_count") >= min_races)


def races_without_weather(races: DataFrame, weather: DataFrame, min_year: int = 2022) -> DataFrame:
    """Races from ``min_year`` on with no usable precipitation value."""
    w = weather.where(F.col("precipitation_mm").isNotNull()).select("race_id")
    return races.where(F.col("season_year") >= min_year).join(w, "race_id", "left_anti")


def wet_driver_groups(analytics: DataFrame) -> DataFrame:
    """Four classes of wet-race drivers by positions gained and finish rate; NULL falls to the last."""
    gain, pct = F.col("avg_positions_gained"), F.col("finishes_percentage")
    group = (
        F.when((gain > 0) & (pct >= 90), "Rainmaster (High Gain, Safe)")
        .when((gain > 0) & (pct < 90), "Gambler (High Gain, High Risk)")
        .when((gain <= 0) & (pct >= 90), "Cruiser (Low Gain, Safe)")
        .otherwise("Struggler (Low Gain, High Risk)")
    )
    return analytics.where(F.col("weather_condition") == "Wet").select(
        "surname", "driver_code", "forename", "avg_positions_gained", "finishes_percentage", group.alias("driver_group")
    )
