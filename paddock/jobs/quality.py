"""Quality jobs over the gold star and the landed tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.star import Lakehouse
from paddock.operators import quality as q
from paddock.plans import checks
from paddock.plans.silver import dedupe_results, parse_results
from paddock.session import checkpoint_root, run_folder
from paddock.tables import write_table


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def gold_constraints(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL and CHECK violation counts of the gold tables, one aggregation per table."""
    return checks.constraint_reports(Lakehouse(spark, root, materialize=True).gold_tables())


def gold_declarative_checks(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows per declarative check of the gold tables."""
    return checks.declarative_reports(Lakehouse(spark, root, materialize=True).gold_tables())


#: The column that names a row in the list of flagged gold rows.
ROW_IDS = {"fact_results": "result_id", "dim_race": "race_id", "dim_circuit": "circuit_id", "dim_constructor": "constructor_id", "dim_driver": "driver_id", "agg_driver_season": "driver_id"}


def gold_invalid_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gold rows that fail a check, with the names of the failed checks.

    Writes ``valid`` and ``invalid`` rows of every checked table under ``out``; rows with warnings only stay valid.
    """
    out = out or run_folder(spark, "gold_invalid_rows")
    tables, flagged = Lakehouse(spark, root, materialize=True).gold_tables(), []
    for name, rules in checks.gold_checks().items():
        checked = q.apply_checks(tables[name], rules).checkpoint()
        for part, rows in zip(("valid", "invalid"), q.split_checked(checked)):
            write_table(rows, f"{out}/{part}/{name}")
        flagged.append(checked.select(F.lit(name).alias("table_name"), F.col(ROW_IDS[name]).cast("bigint").alias("row_id"), F.col("_errors").alias("errors"), F.col("_warnings").alias("warnings")))
    return reduce(DataFrame.unionByName, flagged).where("size(errors) > 0 or size(warnings) > 0")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Error checks failed, warn checks failed and empty gold tables, with the verdict."""
    tables = Lakehouse(spark, root, materialize=True).gold_tables()
    return checks.quality_gate(checks.declarative_reports(tables), checks.row_counts(tables))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root, materialize=True)
    return checks.orphan_keys(lh.fact_results, {
        "race_id": (lh.dim_race, "race_id"),
        "driver_id": (lh.dim_driver, "driver_id"),
        "constructor_id": (lh.dim_constructor, "constructor_id"),
        "circuit_id": (lh.dim_circuit, "circuit_id"),
    })


def one_current_version(spark: SparkSession, root: str) -> DataFrame:
    return checks.one_current_version(Lakehouse(spark, root, materialize=True).dim_driver)


# Landed tables and the column that stamps their arrival.
FRESHNESS_COLUMNS = {
    "result_feed": "_ingested_at",
    "pushed_results": "_produced_at",
    "race_files": "_ingested_at",
    "driver_files": "_ingested_at",
    "article_revisions": "_ingested_at",
    "ask_log": "requested_at",
    "weather_responses": "fetched_at",
}


def freshness_check(spark: SparkSession, root: str, now: dt.datetime | None = None, max_days: float = 14) -> DataFrame:
    lh = Lakehouse(spark, root, materialize=True)
    tables = {t: (lh.table(t), c) for t, c in FRESHNESS_COLUMNS.items()}
    return checks.freshness(tables, now or _now(), max_days)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bronze against silver plus quarantine, silver against valid bronze keys, fact against silver."""
    lh = Lakehouse(spark, root, materialize=True)
    parsed = parse_results(lh.table("result_feed"))
    dedup_n = dedupe_results(parsed).select(F.count(F.lit(1))).scalar()
    keys_n = parsed.select(F.count_distinct("resultId")).scalar()
    silver_n = lh.silver_results.select(F.count(F.lit(1))).scalar()
    quar_n = lh.judged_results.where("NOT _passed").select(F.count(F.lit(1))).scalar()
    fact_n = lh.fact_results.select(F.count(F.lit(1))).scalar()
    one = spark.range(1).select(
        dedup_n.alias("d"), keys_n.alias("k"), silver_n.alias("s"), quar_n.alias("q"), fact_n.alias("f")
    )
    rows = one.selectExpr(
        "stack(3, 'bronze_vs_silver_plus_quarantine', d, s + q, d = s + q,"
        " 'silver_within_valid_bronze', k, s, s <= k,"
        " 'fact_vs_silver', s, f, s = f) as (check_name, expected, actual, passed)"
    )
    return rows.select("check_name", F.col("expected").cast("bigint"), F.col("actual").cast("bigint"), "passed")


def reconcile_measures(spark: SparkSession, root: str) -> DataFrame:
    """Total points and wins of each aggregate against the fact rows that join a race."""
    lh = Lakehouse(spark, root, materialize=True)
    fact = lh.fact_results.join(lh.dim_race.select("race_id"), "race_id", "inner")
    fact_points = fact.select(F.sum("points")).scalar()
    fact_wins = fact.select(F.count_if(F.col("position_order") == 1)).scalar()
    parts = []
    for name, agg in [("agg_constructor_season", lh.agg_constructor_season),
                      ("agg_driver_season", lh.agg_driver_season),
                      ("agg_driver_circuit", lh.agg_driver_circuit)]:
        parts.append(agg.agg(F.sum("points_sum").alias("agg_points"), F.sum("wins").cast("bigint").alias("agg_wins"))
                     .select(F.lit(name).alias("aggregate"), "agg_points", "agg_wins"))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    u = u.withColumn("fact_points", fact_points).withColumn("fact_wins", fact_wins.cast("bigint"))
    ok = (F.abs(F.coalesce(F.col("fact_points"), F.lit(0.0)) - F.coalesce(F.col("agg_points"), F.lit(0.0))) <= 1e-6) & (
        F.col("fact_wins") == F.col("agg_wins"))
    return u.select("aggregate", "fact_points", "agg_points", "fact_wins", "agg_wins", ok.alias("passed"))


# Landed tables covered by the profile.
PROFILED_TABLES = [
    "result_feed", "pushed_results", "race_files", "circuit_files", "constructor_files", "driver_files",
    "weather_responses", "contact_feed", "article_revisions", "eval_questions", "ask_log", "user_roles",
]


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root, materialize=True)
    frames = [checks.profile(t, lh.table(t)) for t in PROFILED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_volume_log(tables: dict[str, DataFrame], log_path: str, log_ts: dt.datetime) -> DataFrame:
    """Append one row per table to the volume log and return the rows of this build."""
    entries = checks.volume_entries(tables, log_ts)
    checkpoint_root(entries.sparkSession)
    entries = entries.checkpoint()
    entries.write.mode("append").parquet(log_path)
    return entries


def volume_log(spark: SparkSession, root: str, log_path: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Row counts of the gold tables appended to the shared volume log."""
    log_path = log_path or f"{checkpoint_root(spark)}/paddock/volume_log"
    return append_volume_log(Lakehouse(spark, root, materialize=True).gold_tables(), log_path, now or _now())


def feed_volume_log(feed: DataFrame) -> DataFrame:
    """A daily volume log of the message feed: rows per topic and UTC ingestion date."""
    # Days since the epoch in UTC, so the dates do not depend on the session time zone.
    day = F.floor(F.unix_seconds("_ingested_at") / 86400)
    return feed.groupBy(F.col("topic").alias("table_name"), day.alias("d")).agg(
        F.count(F.lit(1)).alias("rows_num")
    ).select("table_name", "rows_num", F.timestamp_seconds(F.col("d") * 86400).alias("log_ts"))


def volume_drop_alert(spark: SparkSession, root: str, threshold: float = -20.0) -> DataFrame:
    lh = Lakehouse(spark, root, materialize=True)
    return checks.volume_drop_alert(feed_volume_log(lh.table("result_feed")), threshold)
