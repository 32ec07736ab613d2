"""Row-level and column-level security over the gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.star import Lakehouse
from paddock.operators import security
from paddock.plans import marts

USER_CONF = "paddock.user"


def session_user(spark: SparkSession, user: str | None = None) -> Column:
    """The e-mail a query runs as: the argument, else ``paddock.user``, else the session user."""
    if user:
        return F.lit(user)
    conf = spark.conf.get(USER_CONF, None)
    return F.lit(conf) if conf else F.current_user()


def row_filter(spark: SparkSession, root: str, user: str | None = None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return security.row_filter(lh.fact_results, lh.table("user_roles"), session_user(spark, user))


def column_mask(spark: SparkSession, root: str, user: str | None = None) -> DataFrame:
    lh = Lakehouse(spark, root)
    d = lh.dim_driver.select("driver_id", "valid_from", "driver_ref", "forename", "surname", "date_of_birth", "is_current")
    return security.column_mask(d, lh.table("user_roles"), session_user(spark, user), "date_of_birth")


def role_visibility_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct teams each user may see, for all users at once.

    The fact is reduced to one count per team first; users then join those
    counts through their team grants, so the work does not repeat per user.
    """
    lh = Lakehouse(spark, root)
    roles = lh.table("user_roles").withColumn("user_email", security.normalize_email("user_email"))
    per_team = lh.fact_results.groupBy("constructor_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_team.agg(F.sum("n").alias("all_rows"), F.count(F.lit(1)).alias("all_teams"))
    all_rows = totals.select("all_rows").scalar()
    all_teams = totals.select("all_teams").scalar()
    users = roles.groupBy("user_email").agg(F.max(F.col("role").isin(*security.ALL_ROWS_ROLES)).alias("sees_all"))
    grants = (
        roles.where((F.col("role") == security.VIEWER_ROLE) & F.col("constructor_id").isNotNull())
        .select("user_email", "constructor_id").distinct()
        .join(per_team, "constructor_id", "inner")
        .groupBy("user_email").agg(F.sum("n").alias("team_rows"), F.count(F.lit(1)).alias("team_count"))
    )
    j = users.join(grants, "user_email", "left")
    return j.select(
        "user_email",
        F.when(F.col("sees_all"), F.coalesce(all_rows, F.lit(0))).otherwise(F.coalesce("team_rows", F.lit(0))).cast("bigint").alias("visible_rows"),
        F.when(F.col("sees_all"), F.coalesce(all_teams, F.lit(0))).otherwise(F.coalesce("team_count", F.lit(0))).cast("bigint").alias("visible_constructors"),
    )


def secured_race_results(spark: SparkSession, root: str, user: str | None = None) -> DataFrame:
    """The results board as one user sees it; running totals are computed before filtering."""
    lh = Lakehouse(spark, root)
    board = marts.race_results_board(lh.fact_results, lh.dim_race, lh.dim_constructor, lh.dim_circuit, lh.current_drivers)
    visible = security.row_filter(lh.fact_results, lh.table("user_roles"), session_user(spark, user)).select("result_id")
    return board.join(visible, "result_id", "left_semi").select(
        "result_id", "driver_id", "season_year", "season_round", "constructor_name", "points", "cumulative_points"
    )
