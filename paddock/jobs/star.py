"""Silver and gold frames of the racing lakehouse, built from the landed tables.

``Lakehouse`` wires the transforms of ``paddock.plans`` to a folder of landed
tables. Frames are built lazily and memoised per instance, so a job that needs
the fact and three aggregates plans the silver layer only once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.keys import latest_per_key
from paddock.plans import gold, silver
from paddock.session import checkpoint_root, run_folder
from paddock.tables import load, write_table


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str | None, run_date: dt.date | None = None, materialize: bool = False,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(tables or {})
        self.run_date = run_date or dt.date.today()
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        """With ``materialize``, write a frame used by several outputs to the shared
        checkpoint folder once, cutting its lineage; otherwise leave it lazy."""
        if not self.materialize:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def table(self, name: str) -> DataFrame:
        """A landed table: an explicitly given frame, else the Parquet table under ``root``."""
        if name in self.overrides:
            return self.overrides[name]
        return load(self.spark, self.root, name)

    # silver
    @cached_property
    def silver_races(self) -> DataFrame:
        return silver.silver_races(self.table("race_files"), self.run_date)

    @cached_property
    def flagged_results(self) -> DataFrame:
        return self._keep(silver.flag_results(self.table("result_feed"), self.silver_races))

    @cached_property
    def judged_results(self) -> DataFrame:
        """The flagged results without their payloads, which only the quarantine needs."""
        return self._keep(silver.flag_results(self.table("result_feed"), self.silver_races, payloads=False))

    @cached_property
    def silver_results(self) -> DataFrame:
        return silver.silver_results_from_flagged(self.judged_results)

    @cached_property
    def quarantine_results(self) -> DataFrame:
        return silver.quarantine_results_from_flagged(self.flagged_results)

    @cached_property
    def silver_circuits(self) -> DataFrame:
        return silver.silver_circuits(self.table("circuit_files"))

    @cached_property
    def silver_constructors(self) -> DataFrame:
        return silver.silver_constructors(self.table("constructor_files"))

    @cached_property
    def silver_drivers_prepared(self) -> DataFrame:
        return silver.silver_drivers_prepared(self.table("driver_files"))

    @cached_property
    def driver_history(self) -> DataFrame:
        return self._keep(gold.driver_history(self.silver_drivers_prepared))

    # gold
    @cached_property
    def dim_race(self) -> DataFrame:
        return gold.dim_race(self.silver_races)

    @cached_property
    def dim_circuit(self) -> DataFrame:
        return gold.dim_circuit(self.silver_circuits)

    @cached_property
    def dim_constructor(self) -> DataFrame:
        return gold.dim_constructor(self.silver_constructors)

    @cached_property
    def dim_driver(self) -> DataFrame:
        return gold.dim_driver(self.driver_history)

    @cached_property
    def current_drivers(self) -> DataFrame:
        return self.dim_driver.where(F.col("is_current") == 1)

    @cached_property
    def fact_results(self) -> DataFrame:
        return self._keep(gold.fact_results(self.silver_results, self.silver_races))

    @cached_property
    def agg_constructor_season(self) -> DataFrame:
        return gold.aggregate("agg_constructor_season", self.fact_results, self.dim_race)

    @cached_property
    def agg_driver_season(self) -> DataFrame:
        return gold.aggregate("agg_driver_season", self.fact_results, self.dim_race)

    @cached_property
    def agg_driver_circuit(self) -> DataFrame:
        return gold.aggregate("agg_driver_circuit", self.fact_results, self.dim_race)

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "fact_results": self.fact_results,
            "dim_race": self.dim_race,
            "dim_circuit": self.dim_circuit,
            "dim_constructor": self.dim_constructor,
            "dim_driver": self.dim_driver,
            "agg_constructor_season": self.agg_constructor_season,
            "agg_driver_season": self.agg_driver_season,
            "agg_driver_circuit": self.agg_driver_circuit,
        }


class FirstPublished(Lakehouse):
    """The same tables if the first message of every result had stood: later corrections don't count."""

    @cached_property
    def judged_results(self) -> DataFrame:
        parsed = silver.parse_results(self.table("result_feed")).drop("raw_json")
        first = latest_per_key(parsed, "resultId", silver.MESSAGE_ORDER, newest=False, keep_null_keys=True)
        return self._keep(silver.judge_results(first, self.silver_races))


# ---------------------------------------------------------------- silver jobs

def silver_results(spark: SparkSession, root: str) -> DataFrame:
    """Parsed, newest-per-result, parent-checked results that pass every rule."""
    return Lakehouse(spark, root).silver_results


def quarantine_results(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated results that break a rule, with the payload and the broken rules."""
    return Lakehouse(spark, root).quarantine_results


def silver_races(spark: SparkSession, root: str) -> DataFrame:
    """Typed races passing the race rules (repeats stay)."""
    return Lakehouse(spark, root).silver_races


def silver_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Typed circuits with an id; coordinate warnings are counted, not dropped."""
    return Lakehouse(spark, root).silver_circuits


def silver_constructors(spark: SparkSession, root: str) -> DataFrame:
    """Typed constructors with an id and a name."""
    return Lakehouse(spark, root).silver_constructors


def sprint_results_silver(spark: SparkSession, root: str) -> DataFrame:
    """Sprint results: newest message per result, rows with points, upserted by result id."""
    from paddock.operators.merge import scd1_upsert

    lh = Lakehouse(spark, root)
    parsed = silver.parse_results(
        lh.table("result_feed"), silver.SPRINT_TOPIC, {"statusId": "int", "time": "text"}
    )
    deduped = silver.dedupe_results(parsed).where(F.col("resultId").isNotNull() & F.col("points").isNotNull())
    cols = ["resultId", "raceId", "driverId", "constructorId", "grid", "position", "positionOrder",
            "points", "laps", "time", "milliseconds", "statusId", "_ingested_at"]
    source = deduped.select(*cols)
    empty = spark.createDataFrame([], source.schema)
    return scd1_upsert(empty, source, ["resultId"])


# ---------------------------------------------------------------- gold jobs

def driver_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full type-2 driver history by ingestion time."""
    return Lakehouse(spark, root).driver_history


def dim_race(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_race


def dim_circuit(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_circuit


def dim_constructor(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_constructor


def dim_driver(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_driver


def fact_results(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).fact_results


def agg_constructor_season(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).agg_constructor_season


def agg_driver_season(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).agg_driver_season


def agg_driver_circuit(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).agg_driver_circuit


# ---------------------------------------------------------------- marts

def driver_standing(spark: SparkSession, root: str) -> DataFrame:
    """Season driver standings with the current driver name."""
    from paddock.plans import marts
    lh = Lakehouse(spark, root)
    return marts.driver_standing(lh.agg_driver_season, lh.current_drivers)


def standings_corrections(spark: SparkSession, root: str) -> DataFrame:
    """How later corrections changed the season standings: points and rank as first published and as of today."""
    from paddock.plans import marts
    today, first = Lakehouse(spark, root), FirstPublished(spark, root)
    drivers = today.current_drivers
    return marts.standings_corrections(marts.driver_standing(first.agg_driver_season, drivers), marts.driver_standing(today.agg_driver_season, drivers))


def constructor_standing(spark: SparkSession, root: str) -> DataFrame:
    """Season constructor table with each team's share of the season's points."""
    from paddock.plans import marts
    lh = Lakehouse(spark, root)
    return marts.constructor_standing(lh.agg_constructor_season, lh.dim_constructor)


def circuit_stats(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans import marts
    lh = Lakehouse(spark, root)
    return marts.circuit_stats(lh.agg_driver_circuit, lh.dim_circuit, lh.current_drivers)


def race_results_board(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans import marts
    lh = Lakehouse(spark, root)
    return marts.race_results_board(lh.fact_results, lh.dim_race, lh.dim_constructor, lh.dim_circuit, lh.current_drivers)


def start_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans import marts
    lh = Lakehouse(spark, root)
    return marts.start_vs_finish(lh.fact_results, lh.current_drivers, lh.dim_circuit)


def top_constructors_by_wins(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans import marts
    lh = Lakehouse(spark, root)
    return marts.top_constructors_by_wins(lh.agg_constructor_season, lh.dim_constructor)


def top_drivers_per_circuit(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans import marts
    lh = Lakehouse(spark, root)
    return marts.top_drivers_per_circuit(lh.agg_driver_circuit)



def silver_circuit_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Count of typed circuits breaking the coordinate warning rule (rows are kept, not dropped)."""
    from paddock.operators.quality import violation_counts

    return violation_counts(Lakehouse(spark, root).silver_circuits, silver.circuit_warnings())


def quarantine_dimensions(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Every landed race, circuit, constructor and driver that breaks a rule; each table's typed rows are written as well."""
    out = run_folder(spark, "quarantine_dimensions")
    parts = []
    for name, table in {"races": "race_files", "circuits": "circuit_files", "constructors": "constructor_files", "drivers": "driver_files"}.items():
        stored = write_table(silver.quarantine_dimension(name, load(spark, root, table), run_date), f"{out}/{name}")
        parts.append(stored.select(F.lit(name).alias("table_name"), "landed_id", "_source_file", "_ingested_at", "_failed_rules"))
    return reduce(DataFrame.unionByName, parts)
