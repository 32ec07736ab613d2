"""Dashboard marts over the star: standings, boards and leaderboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def full_name(strict: bool = False) -> Column:
    """Forename and surname joined by a space.

    ``strict`` gives NULL when either part is NULL; otherwise a NULL part is
    skipped and only two NULLs give NULL.
    """
    if strict:
        return F.concat(F.col("forename"), F.lit(" "), F.col("surname"))
    return F.when(F.col("forename").isNull() & F.col("surname").isNull(), F.lit(None)).otherwise(
        F.concat_ws(" ", "forename", "surname")
    )


def driver_standing(agg_driver_season: DataFrame, current_drivers: DataFrame) -> DataFrame:
    """Rank within a season by points then wins; ties share a rank and leave a gap."""
    d = current_drivers.select("driver_id", "driver_code", full_name(strict=True).alias("driver_name"))
    j = agg_driver_season.join(d, "driver_id", "inner")
    w = Window.partitionBy("season_year").orderBy(F.desc("points_sum"), F.desc("wins"))
    return j.select(
        "driver_id", "season_year", "driver_code", "driver_name",
        F.col("points_sum").alias("points"), "wins", "podiums", "races_count",
        F.rank().over(w).cast("int").alias("rnk"),
    )


def standings_corrections(published: DataFrame, today: DataFrame) -> DataFrame:
    """Drivers whose season points or rank differ between two versions of the standings, or whom only one has."""
    key = ["driver_id", "season_year"]
    old = published.select(*key, F.col("driver_name").alias("_name"), F.col("points").alias("published_points"), F.col("rnk").alias("published_rnk"))
    both = old.join(today.select(*key, "driver_name", "points", "rnk"), key, "full_outer")
    # Sums of the same points may differ in their last bits.
    same = F.round("published_points", 6).eqNullSafe(F.round("points", 6)) & F.col("published_rnk").eqNullSafe(F.col("rnk"))
    # A listed driver has a rank, even without points.
    return both.where(~same).select(*key, F.coalesce("driver_name", "_name").alias("driver_name"), "published_points", "points", "published_rnk", "rnk")


def constructor_standing(agg_constructor_season: DataFrame, dim_constructor: DataFrame) -> DataFrame:
    """Each team's share of its season's points; NULL when the season total is 0 or NULL."""
    j = agg_constructor_season.join(dim_constructor.select("constructor_id", "constructor_name"), "constructor_id", "inner")
    total = F.sum("points_sum").over(Window.partitionBy("season_year"))
    return j.select(
        "constructor_id", "season_year", "races_count", "wins", "podiums",
        F.col("points_sum").alias("points"), "constructor_name",
        (F.col("points_sum") / F.when(total != 0, total)).alias("points_share"),
    )


def circuit_stats(agg_driver_circuit: DataFrame, dim_circuit: DataFrame, current_drivers: DataFrame) -> DataFrame:
    d = current_drivers.select("driver_id", "driver_code", full_name().alias("driver_name"))
    j = agg_driver_circuit.join(dim_circuit, "circuit_id", "inner").join(d, "driver_id", "inner")
    return j.select(
        "driver_id", "circuit_id", "races_count", "wins", "podiums",
        F.col("points_sum").alias("points"), "grid_position_sum", "position_order_sum",
        "driver_code", "driver_name", "circuit_ref", "circuit_name", "country", "location", "lat", "lng", "alt",
    )


def race_results_board(fact: DataFrame, dim_race: DataFrame, dim_constructor: DataFrame,
                       dim_circuit: DataFrame, current_drivers: DataFrame) -> DataFrame:
    """Five-table star view with flags and the driver's cumulative season points.

    The running total uses the default RANGE frame, so rows sharing a round share it.
    """
    d = current_drivers.select("driver_id", "driver_code", full_name().alias("driver_name"))
    j = (
        fact.join(dim_race, "race_id", "inner")
        .join(dim_constructor.select("constructor_id", "constructor_name"), "constructor_id", "inner")
        .join(dim_circuit.select("circuit_id", "circuit_name", "country"), "circuit_id", "inner")
        .join(d, "driver_id", "inner")
    )
    w = Window.partitionBy("driver_id", "season_year").orderBy("season_round")
    po = F.col("position_order")
    return j.select(
        "result_id", "driver_id", "season_year", "season_round", "race_name", "race_date",
        "driver_code", "driver_name", "constructor_name", "circuit_id", "circuit_name", "country",
        "grid", "position_order", "points",
        F.when(po == 1, 1).otherwise(0).alias("is_win"),
        F.when(po <= 3, 1).otherwise(0).alias("is_podium"),
        (F.col("grid") - po).alias("positions_gained"),
        F.sum("points").over(w).alias("cumulative_points"),
    )


def start_vs_finish(fact: DataFrame, current_drivers: DataFrame, dim_circuit: DataFrame, min_rows: int = 5) -> DataFrame:
    d = current_drivers.select("driver_id", "driver_code", full_name().alias("driver_name"))
    j = fact.join(d, "driver_id", "inner").join(dim_circuit.select("circuit_id", "country", "circuit_name"), "circuit_id", "inner")
    g = j.groupBy("driver_code", "driver_name", "country", "circuit_name").agg(
        F.count(F.lit(1)).alias("races_count"),
        F.avg("grid").alias("avg_grid"),
        F.avg("position_order").alias("avg_finish"),
    )
    return g.where(F.col("races_count") >= min_rows)


def top_constructors_by_wins(agg_constructor_season: DataFrame, dim_constructor: DataFrame, k: int = 10) -> DataFrame:
    """The k constructors with most wins (then points, then id), numbered 1 to k.

    The top k is taken per partition and merged (no global sort of all teams);
    only those k rows are numbered.
    """
    per_team = agg_constructor_season.groupBy("constructor_id").agg(
        F.sum("wins").alias("wins"), F.sum("points_sum").alias("points")
    )
    order = [F.desc("wins"), F.desc_nulls_last("points"), F.asc("constructor_id")]
    top = per_team.orderBy(*order).limit(k)
    named = top.join(dim_constructor.select("constructor_id", "constructor_name"), "constructor_id", "left")
    ranked = named.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "constructor_id", "constructor_name", "wins", "points")


def top_drivers_per_circuit(agg_driver_circuit: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("circuit_id").orderBy(F.desc("wins"), F.desc_nulls_last("points_sum"), F.asc("driver_id"))
    ranked = agg_driver_circuit.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select(
        "circuit_id", "position", "driver_id", "wins", F.col("points_sum").alias("points")
    )
