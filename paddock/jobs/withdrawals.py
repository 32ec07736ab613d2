"""Taking back files of the push feed that should not have been delivered.

Silver results are stored by result id. A withdrawal recomputes the results that the
withdrawn files hold from the rows of all other files, and writes those that differ.
The names of withdrawn files are kept beside the table, and loads leave their rows out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.push import _empty_silver, upsert_pushed
from paddock.session import run_folder
from paddock.streaming.keyed import KeyedTable
from paddock.tables import exists, load, write_table


class PushedResults:
    """Stored silver results of the push feed under ``root``, one row per result id.

    Loads and withdrawals are numbered by their caller, in one rising sequence. Doing the newest one
    again, as after a stop halfway, gives the same table. Rows without a result id aren't stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.table = KeyedTable(spark, f"{root}/silver", ["result_id"])

    def _standing(self, pushed: DataFrame) -> DataFrame:
        """Pushed rows of files that aren't withdrawn."""
        if not exists(self.spark, f"{self.root}/withdrawn"):
            return pushed
        return pushed.join(self.spark.read.parquet(f"{self.root}/withdrawn").select("_source_file").distinct(), "_source_file", "left_anti")

    def load(self, version: int, batch: DataFrame) -> DataFrame:
        """Merge pushed rows into the table, newest first, without those of withdrawn files."""
        rows = self._standing(batch)
        stored = self.table.read(version - 1, rows)
        return self.table.replace(version, rows, upsert_pushed(_empty_silver(self.spark, batch) if stored is None else stored, rows))

    def withdraw(self, version: int, pushed: DataFrame, files: DataFrame) -> DataFrame:
        """Undo ``files`` (``_source_file``), given all rows pushed so far; returns the results whose values change.

        A changed result is ``removed`` if no other file holds it, and ``reverted`` to the
        newest row of the other files if that says something else. Results that keep their values aren't listed.
        """
        write_table(files.select("_source_file").distinct(), f"{self.root}/withdrawn/version={version}")
        held = pushed.join(files.select("_source_file").distinct(), "_source_file", "left_semi").select("result_id").distinct()
        others = self._standing(pushed).join(held, "result_id", "left_semi")
        before = self.table.read(version - 1, held)
        after = upsert_pushed(_empty_silver(self.spark, pushed), others)
        old, new = (df.select("result_id", F.struct(*after.columns).alias(name)) for df, name in ((before, "old"), (after, "new")))
        # The other files may say the same at another time; then only the stored time changes.
        differs = F.col("new").isNull() | (F.col("old._row_hash") != F.col("new._row_hash")) | (F.col("old._produced_at") != F.col("new._produced_at"))
        changed = write_table(old.join(new, "result_id", "left").where(differs), f"{self.root}/changes/version={version}")
        self.table.replace(version, changed, changed.where("new is not null").select("new.*"))
        return changed.where(F.col("new").isNull() | (F.col("old._row_hash") != F.col("new._row_hash"))).select(
            "result_id", F.when(F.col("new").isNull(), "removed").otherwise("reverted").alias("action"),
            F.col("old.points").alias("old_points"), F.col("new.points").alias("new_points"),
            F.col("old.status_id").alias("old_status_id"), F.col("new.status_id").alias("new_status_id"),
        )


def withdraw_files(spark: SparkSession, root: str, files: Sequence[str] | None = None, work: str | None = None) -> DataFrame:
    """Load the push feed, then withdraw ``files``, by default all correction files, and list the results that change."""
    pushed = load(spark, root, "pushed_results")
    results = PushedResults(spark, work or run_folder(spark, "withdraw_files"))
    results.load(0, pushed)
    chosen = F.col("_source_file").endswith("_fix.csv") if files is None else F.col("_source_file").isin(list(files))
    return results.withdraw(1, pushed, pushed.where(chosen).select("_source_file"))
