"""Quality checks on the gold tables: constraints, declarative checks and the gate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import quality as q

# NOT NULL columns and named CHECKs of each gold table (a CHECK passes when true or NULL).
GOLD_CONSTRAINTS: dict[str, list[q.Constraint]] = {
    "fact_results": q.not_null("result_id", "race_id", "driver_id", "constructor_id", "circuit_id", "points") + [
        q.check("chk_grid_positive", "grid >= 1"),
        q.check("chk_points_non_negative", "points >= 0"),
        q.check("chk_laps_non_negative", "laps >= 0"),
        q.check("chk_position_positive", "position >= 1"),
    ],
    "dim_race": q.not_null("race_id", "season_year", "season_round") + [
        q.check("chk_season_year", "season_year >= 1950"),
        q.check("chk_round", "season_round >= 1"),
    ],
    "dim_circuit": q.not_null("circuit_id") + [
        q.check("chk_lat", "lat BETWEEN -90 AND 90"),
        q.check("chk_lng", "lng BETWEEN -180 AND 180"),
    ],
    "dim_constructor": q.not_null("constructor_id", "constructor_name"),
    "dim_driver": q.not_null("driver_id", "valid_from") + [q.check("chk_is_current", "is_current IN (0, 1)")],
    "agg_driver_season": q.not_null("driver_id", "season_year") + [
        q.check("chk_wins_le_races", "wins <= races_count"),
        q.check("chk_podiums_ge_wins", "podiums >= wins"),
        q.check("chk_podiums_le_races", "podiums <= races_count"),
        q.check("chk_points_non_negative", "points_sum >= 0"),
    ],
}

# Constraints of the remaining aggregates, which the refresh enforces as well.
AGGREGATE_CONSTRAINTS: dict[str, list[q.Constraint]] = {
    name: q.not_null(*keys) + [q.check("chk_wins_le_races", "wins <= races_count"), q.check("chk_podiums_ge_wins", "podiums >= wins")]
    for name, keys in {"agg_constructor_season": ("constructor_id", "season_year"), "agg_driver_circuit": ("driver_id", "circuit_id")}.items()
}


def gold_checks() -> dict[str, list[q.Check]]:
    """Declarative checks per gold table; error level unless marked warn."""
    return {
        "fact_results": [q.is_not_null(c) for c in ("result_id", "race_id", "driver_id", "constructor_id", "circuit_id", "grid", "points")] + [
            q.is_unique(["result_id"]),
            q.is_unique(["driver_id", "race_id"]),
            q.is_not_less_than("grid", 1),
            q.is_not_less_than("points", 0),
        ],
        "dim_driver": [q.is_unique(["driver_id", "valid_from"]), q.is_in_list("is_current", [0, 1])],
        "dim_race": [q.is_unique(["race_id"])],
        "dim_circuit": [q.is_unique(["circuit_id"]), q.is_latitude("lat"), q.is_longitude("lng")],
        "dim_constructor": [q.is_unique(["constructor_id"]), q.is_not_null("constructor_name")],
        "agg_driver_season": [q.sql_expression("wins_not_above_races", "wins <= races_count")],
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def constraint_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of every constraint; tables that do not exist are skipped."""
    return _union([q.constraint_report(tables[t], t, cs) for t, cs in GOLD_CONSTRAINTS.items() if t in tables])


def declarative_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([q.check_report(tables[t], t, cs) for t, cs in gold_checks().items() if t in tables])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, t in tables.items()])


def quality_gate(check_report: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: failed error checks, failed warn checks, empty tables and the verdict."""
    checks = check_report.agg(
        F.count_if((F.col("criticality") == "error") & (F.col("failing_rows") > 0)).alias("error_checks_failed"),
        F.count_if((F.col("criticality") == "warn") & (F.col("failing_rows") > 0)).alias("warn_checks_failed"),
    )
    empty = counts.select(F.count_if(F.col("rows") == 0)).scalar()
    return checks.withColumn("empty_tables", empty).select(
        "error_checks_failed", "warn_checks_failed", "empty_tables",
        ((F.col("error_checks_failed") == 0) & (F.col("empty_tables") == 0)).alias("passed"),
    )


class QualityGateFailed(RuntimeError):
    """The run stops: an error-level check failed or a gold table is empty."""


def enforce_gate(gate: DataFrame) -> DataFrame:
    row = gate.first()
    if row is None or not row.passed:
        raise QualityGateFailed(str(row.asDict() if row else "no gate row"))
    return gate


def orphan_keys(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Distinct fact key values with no equal dimension key; NULL is an orphan."""
    parts = []
    for fact_col, (dim, dim_key) in dims.items():
        keys = fact.select(F.col(fact_col).alias("key")).distinct()
        known = dim.select(F.col(dim_key).alias("key")).distinct()
        parts.append(keys.join(known, "key", "left_anti").select(F.lit(fact_col).alias("fact_column"), "key"))
    return _union(parts)


def one_current_version(dim: DataFrame, key: str = "driver_id") -> DataFrame:
    return (
        dim.groupBy(key).agg(F.sum("is_current").cast("bigint").alias("current_versions"))
        .where(F.col("current_versions") != 1)
    )


def freshness(tables: Mapping[str, tuple[DataFrame, str]], now, max_days: float = 14) -> DataFrame:
    """Age in days of the newest row per table; empty tables fail."""
    parts = []
    for name, (df, col) in tables.items():
        parts.append(df.agg(F.max(col).alias("newest")).select(F.lit(name).alias("table_name"), "newest"))
    u = _union(parts)
    age = (F.lit(now).cast("timestamp").cast("double") - F.col("newest").cast("double")) / 86400.0
    return u.select(
        "table_name", "newest", age.alias("age_days"),
        F.coalesce(age <= max_days, F.lit(False)).alias("passed"),
    )


def profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns, NULLs per column, size and last change of one table in one scan.

    Counts are first taken per file together with that file's size and
    modification time, then summed, so each file's size is counted once.
    """
    cols = df.columns
    per_file = df.groupBy(F.col("_metadata.file_path").alias("__p")).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.max("_metadata.file_size").alias("__size"),
        F.max("_metadata.file_modification_time").alias("__mtime"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    total = per_file.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("__rows"),
        F.sum("__size").cast("bigint").alias("size_bytes"),
        F.max("__mtime").alias("last_modified"),
        *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(len(cols))],
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    per_col = total.selectExpr("__rows", "size_bytes", "last_modified", f"stack({len(cols)}, {pairs}) as (column_name, null_count)")
    return per_col.select(
        F.lit(name).alias("table_name"), "column_name",
        F.col("__rows").alias("rows"), F.lit(len(cols)).alias("columns_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("__rows") == 0).alias("is_empty"),
        "size_bytes", "last_modified",
    )


def volume_entries(tables: Mapping[str, DataFrame], log_ts) -> DataFrame:
    """One log row per table with its row count and the build clock."""
    return row_counts(tables).select(
        "table_name", F.col("rows").alias("rows_num"), F.lit(log_ts).cast("timestamp").alias("log_ts")
    )


def volume_drop_alert(log: DataFrame, threshold: float = -20.0) -> DataFrame:
    """Newest count against the previous one per table; alerts below the threshold."""
    from pyspark.sql import Window

    w = Window.partitionBy("table_name").orderBy(F.desc("log_ts"))
    ranked = log.withColumn("__rn", F.row_number().over(w)).withColumn("prev_rows", F.lead("rows_num").over(w))
    cur = ranked.where(F.col("__rn") == 1)
    prev = F.col("prev_rows")
    pct = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
        100.0 * (F.col("rows_num") - prev).cast("double") / prev
    )
    return cur.select(
        "table_name", F.col("rows_num").alias("curr_rows"), "prev_rows",
        pct.alias("volume_change_pct"), (pct < threshold).alias("alert"),
    )
