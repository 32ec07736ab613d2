"""Bringing a stored lakehouse up to date with newly landed rows.

``StoredLakehouse`` keeps the gold tables and, next to them, what later rows may still
change: the newest message of every result, whether or not it passes the
rules, the newest row of every dimension and all driver versions. An update starts
from the keys that landed and follows them through the tables: results to their races,
since a pit-lane grid depends on the whole race, races to results that waited for
them, and changed facts to the aggregates they are part of. Everything else stays as it is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.keys import latest_per_key
from paddock.plans import gold, silver
from paddock.session import checkpoint_root, run_folder
from paddock.streaming.keyed import KeyedTable
from paddock.tables import load

#: Gold tables: the columns they are updated by, and those that identify a row.
GOLD = {
    "fact_results": (["race_id"], ["result_id"]),
    "dim_race": (["race_id"], ["race_id"]),
    "dim_circuit": (["circuit_id"], ["circuit_id"]),
    "dim_constructor": (["constructor_id"], ["constructor_id"]),
    "dim_driver": (["driver_id"], ["driver_id", "valid_from"]),
} | {name: (list(keys), list(keys)) for name, (keys, _) in gold.AGGREGATES.items()}

#: What updates need besides: the newest message per result, the same by race, and dimension rows.
KEPT = {"messages": "resultId", "race_messages": "raceId", "races": "raceId", "circuits": "circuitId", "constructors": "constructorId", "driver_rows": "driverId"}
LANDED = ("result_feed", "race_files", "circuit_files", "constructor_files", "driver_files")


class StoredLakehouse:
    """Gold tables under ``root`` that are updated in place of being built again."""

    def __init__(self, spark: SparkSession, root: str, run_date: dt.date | None = None, buckets: int | None = None):
        checkpoint_root(spark)
        self.run_date = run_date or dt.date.today()
        keys = {name: by for name, (by, _) in GOLD.items()} | {name: [key] for name, key in KEPT.items()}
        self.tables = {name: KeyedTable(spark, f"{root}/{name}", by, buckets) for name, by in keys.items()}

    def version(self) -> int:
        """The newest version that all tables have: an update that was cut off doesn't count."""
        return min(max(table.versions(), default=0) for table in self.tables.values())

    def _renew(self, name: str, version: int, keys: DataFrame, rows: DataFrame) -> DataFrame:
        key = self.tables[name].keys[0]
        return self.tables[name].replace(version, keys.select(F.col(keys.columns[0]).alias(key)), rows)

    def _with_stored(self, name: str, version: int, rows: DataFrame) -> DataFrame:
        """New rows together with the stored ones of the same keys."""
        stored = self.tables[name].read(version - 1, rows)
        return rows if stored is None else stored.unionByName(rows)

    def _newest(self, name: str, gold_name: str, version: int, rows: DataFrame, build) -> DataFrame:
        """Keep the newest row per key of a dimension and renew its gold table; returns the keys that landed."""
        key = KEPT[name]
        keys = rows.select(key).distinct().checkpoint()
        self._renew(name, version, keys, silver.latest_dimension_rows(self._with_stored(name, version, rows), key))
        self._renew(gold_name, version, keys, build(self.tables[name].read(version, keys)))
        return keys

    def _update_messages(self, version: int, feed: DataFrame) -> DataFrame:
        """File the newest message of every result that landed; returns the races whose results changed."""
        landed = silver.parse_results(feed).drop("raw_json").where("resultId is not null")
        newest = latest_per_key(landed, "resultId", silver.MESSAGE_ORDER).checkpoint()
        both = self._with_stored("messages", version, newest)
        self._renew("messages", version, newest.select("resultId"), latest_per_key(both, "resultId", silver.MESSAGE_ORDER))
        now = self.tables["messages"].read(version, newest)
        before = self.tables["messages"].read(version - 1, newest)
        changed = (now if before is None else now.subtract(before)).checkpoint()
        left = changed if before is None else before.join(changed, "resultId", "left_semi")
        races = changed.select("raceId").union(left.select("raceId")).where("raceId is not null").distinct().checkpoint()
        filed = self.tables["race_messages"].read(version - 1, races)
        content = changed if filed is None else filed.join(changed, "resultId", "left_anti").unionByName(changed)
        self._renew("race_messages", version, races, content)
        return races

    def _facts(self, version: int, races: DataFrame) -> DataFrame:
        """The fact rows of some races, from all their results: what waited for a race comes in with it."""
        rows = self.tables["races"].read(version, races)
        judged = silver.judge_results(self.tables["race_messages"].read(version, races), rows)
        return gold.fact_results(silver.silver_results_from_flagged(judged), rows)

    def _update_aggregates(self, version: int, races: DataFrame) -> None:
        """Sum anew what the facts of the changed races are or were part of."""
        races = races.withColumnRenamed("raceId", "race_id")
        known = [v for v in (version - 1, version) if self.tables["fact_results"].read(v) is not None]
        seasons = {v: self.tables["dim_race"].read(v) for v in known}
        touched = [self.tables["fact_results"].read(v, races).join(seasons[v].select("race_id", "season_year"), "race_id") for v in known]
        touched = reduce(DataFrame.unionByName, [t.select("constructor_id", "driver_id", "circuit_id", "season_year") for t in touched]).distinct().checkpoint()
        fact = self.tables["fact_results"].read(version)
        for name, (by, _) in gold.AGGREGATES.items():
            keys = touched.select(*by).distinct()
            # Whatever else the team or driver did is left out before anything is summed.
            own = fact.join(keys.select(by[0]).distinct(), by[0], "left_semi")
            sums = gold.aggregate(name, own, seasons[version]).join(keys, list(by), "left_semi")
            self.tables[name].replace(version, keys, sums)

    def update(self, landed: Mapping[str, DataFrame]) -> int:
        """Apply newly landed rows, by the names in ``LANDED``, and return the new version.

        The tables end as if they had been built from all rows ever landed, in
        whatever order these came. After a stop, the same rows are to be applied again.
        """
        version = self.version() + 1
        races = silver.silver_races(landed["race_files"], self.run_date)
        new_races = self._newest("races", "dim_race", version, races, gold.dim_race)
        self._newest("circuits", "dim_circuit", version, silver.silver_circuits(landed["circuit_files"]), gold.dim_circuit)
        self._newest("constructors", "dim_constructor", version, silver.silver_constructors(landed["constructor_files"]), gold.dim_constructor)

        drivers = silver.silver_drivers_prepared(landed["driver_files"])
        keys = drivers.select("driverId").distinct().checkpoint()
        self._renew("driver_rows", version, keys, self._with_stored("driver_rows", version, drivers).distinct())
        self._renew("dim_driver", version, keys, gold.dim_driver(gold.driver_history(self.tables["driver_rows"].read(version, keys))))

        changed = self._update_messages(version, landed["result_feed"]).union(new_races).distinct().checkpoint()
        self._renew("fact_results", version, changed, self._facts(version, changed))
        self._update_aggregates(version, changed)
        return version

    def changes(self, before: int, after: int) -> DataFrame:
        """Rows inserted, updated, deleted and unchanged per gold table between two versions."""
        counts = [self.tables[name].changes(before, after, identity).select(F.lit(name).alias("table_name"), "*") for name, (_, identity) in GOLD.items()]
        return reduce(DataFrame.unionByName, counts)


def landed_between(spark: SparkSession, folder: str, start: dt.datetime | None, stop: dt.datetime | None) -> dict[str, DataFrame]:
    """The landed rows ingested from ``start`` on and before ``stop``."""
    rows = {name: load(spark, folder, name) for name in LANDED}
    if start:
        rows = {name: df.where(F.col("_ingested_at") >= F.lit(start)) for name, df in rows.items()}
    return {name: df.where(F.col("_ingested_at") < F.lit(stop)) for name, df in rows.items()} if stop else rows


def medallion_increment(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Changes per gold table when a lakehouse built up to ``cutoff`` takes in everything landed since."""
    stored = StoredLakehouse(spark, run_folder(spark, "medallion_increment"))
    first = stored.update(landed_between(spark, folder, None, cutoff))
    return stored.changes(first, stored.update(landed_between(spark, folder, cutoff, None)))
