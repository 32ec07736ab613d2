"""The whole refresh: bronze, silver with quarantine, dimensions, fact, aggregates, checks.

Every table is written under ``out`` (bronze appends through checkpointed
streams; silver and gold are overwritten). Constraints are checked before each
gold write: a table that breaks one is refused and recorded with the constraints it
broke. Gold row counts are appended to the volume log. The run fails when the
quality gate fails, or when a table was refused for more than coordinates out of
range, which other layers only warn about. A second run with no new input writes
the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.quality import append_volume_log
from paddock.jobs.star import Lakehouse
from paddock.operators import quality as q
from paddock.plans import checks, gold, silver
from paddock.streaming import bronze

# Landing folder → landed table it holds.
DIMENSION_FOLDERS = {"races": "race_files", "circuits": "circuit_files", "constructors": "constructor_files", "drivers": "driver_files"}
TOLERATED = {"chk_lat", "chk_lng"}


class RefusedTables(RuntimeError):
    """The run stops: gold tables broke constraints that aren't tolerated."""


def write_gold(
    spark: SparkSession, tables: dict[str, DataFrame], constraints: dict[str, list[q.Constraint]], out: str,
) -> tuple[dict[str, DataFrame], dict[str, dict[str, int]]]:
    """Write every table that keeps its constraints; return those written, and the broken constraints of the refused."""
    written, refused = {}, {}
    for name, df in tables.items():
        try:
            if name in constraints:
                q.enforce_constraints(df, name, constraints[name])
        except q.ConstraintViolation as broken:
            refused[name] = broken.violations
        else:
            df.write.mode("overwrite").parquet(f"{out}/gold/{name}")
            written[name] = spark.read.parquet(f"{out}/gold/{name}")
    return written, refused


def medallion_refresh(
    spark: SparkSession, feed_stream: DataFrame, landing_root: str, out: str, run_date: dt.date | None = None,
    constraints: dict[str, list[q.Constraint]] | None = None,
) -> DataFrame:
    """Run every layer in order and return (table_name, rows) for every written table.

    Refused tables are listed in ``{out}/refused_tables`` with each broken
    constraint and its number of rows.
    """
    written: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/silver/{name}")
        written[name] = spark.read.parquet(f"{out}/silver/{name}")
        return written[name]

    written["results_bronze_stream"] = bronze.land_message_stream(feed_stream, f"{out}/bronze/results", f"{out}/checkpoints/results")
    bronze.ingest_landing_folders(spark, landing_root, list(DIMENSION_FOLDERS), f"{out}/bronze", f"{out}/checkpoints",
                                  file_time_clock=True)
    tables = {"result_feed": written["results_bronze_stream"]}
    for folder, table in DIMENSION_FOLDERS.items():
        written[f"bronze_{folder}"] = tables[table] = spark.read.parquet(f"{out}/bronze/{folder}")

    lh = Lakehouse(spark, None, run_date, tables=tables)
    flagged = save("_flagged_results", lh.flagged_results)
    written.pop("_flagged_results")
    results = save("silver_results", silver.silver_results_from_flagged(flagged))
    save("quarantine_results", silver.quarantine_results_from_flagged(flagged))
    for folder, table in DIMENSION_FOLDERS.items():
        save(f"quarantine_{folder}", silver.quarantine_dimension(folder, tables[table], run_date))
    races, circuits, constructors, drivers = (
        save(name, getattr(lh, name)) for name in ("silver_races", "silver_circuits", "silver_constructors", "silver_drivers_prepared")
    )
    history = save("driver_history_scd2", gold.driver_history(drivers))

    built = {
        "dim_race": gold.dim_race(races),
        "dim_circuit": gold.dim_circuit(circuits),
        "dim_constructor": gold.dim_constructor(constructors),
        "dim_driver": gold.dim_driver(history),
        "fact_results": gold.fact_results(results, races),
    }
    constraints = constraints or checks.GOLD_CONSTRAINTS | checks.AGGREGATE_CONSTRAINTS
    stored, refused = write_gold(spark, built, constraints, out)
    # Aggregates are built from the stored fact; from a refused one only for the gate to see.
    built |= stored
    aggregates = {name: gold.aggregate(name, built["fact_results"], built["dim_race"]) for name in gold.AGGREGATES}
    more, more_refused = write_gold(spark, aggregates, constraints, out)
    built |= aggregates | more
    stored |= more
    refused |= more_refused

    rows = [(name, constraint, n) for name, broken in refused.items() for constraint, n in broken.items()]
    spark.createDataFrame(rows, "table_name string, constraint_name string, violations bigint").write.mode("overwrite").parquet(f"{out}/refused_tables")
    append_volume_log(stored, f"{out}/volume_log", dt.datetime.now(dt.timezone.utc))
    grave = {name: broken for name, broken in refused.items() if not broken.keys() <= TOLERATED}
    if grave:
        raise RefusedTables(str(grave))
    checks.enforce_gate(checks.quality_gate(checks.declarative_reports(built), checks.row_counts(built)))
    return checks.row_counts(written | stored)
