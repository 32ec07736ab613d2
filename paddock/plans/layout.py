"""Schema enforcement, evolution and file layout jobs.

Rewrites always go to a new folder; a job never overwrites the path it reads.
File-level results are read back from the written folder's file metadata.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def schema_differences(target: StructType, frame: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """(column, issue, expected type, actual type): extra, missing or type; names compare case-insensitively."""
    t = {f.name.lower(): f for f in target.fields}
    f = {x.name.lower(): x for x in frame.fields}
    out = []
    for name, fld in f.items():
        if name not in t:
            out.append((fld.name, "extra", None, fld.dataType.simpleString()))
        elif t[name].dataType != fld.dataType:
            out.append((fld.name, "type", t[name].dataType.simpleString(), fld.dataType.simpleString()))
    for name, fld in t.items():
        if name not in f:
            out.append((fld.name, "missing", fld.dataType.simpleString(), None))
    return out


class SchemaMismatch(ValueError):
    """A write was refused because the frame does not match the target schema."""


def write_enforced(df: DataFrame, target: StructType, path: str, mode: str = "append") -> None:
    """Write only when the frame matches the target schema exactly; refuse otherwise."""
    diffs = schema_differences(target, df.schema)
    if diffs:
        raise SchemaMismatch(diffs)
    df.write.mode(mode).parquet(path)


_WIDER = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("float", "double"), ("int", "double")}


def evolve_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union with schema evolution: new columns are added, integer columns widened."""
    tt = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    bt = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    for name in set(tt) & set(bt):
        if (tt[name], bt[name]) in _WIDER:
            target = target.withColumn(name, F.col(name).cast(bt[name]))
        elif (bt[name], tt[name]) in _WIDER:
            batch = batch.withColumn(name, F.col(name).cast(tt[name]))
    return target.unionByName(batch, allowMissingColumns=True)


def rename_drop_columns(df: DataFrame, renames: Mapping[str, str], drops: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed(dict(renames)).drop(*drops)


def file_counts(spark, path: str) -> DataFrame:
    """Rows per file of a written Parquet folder."""
    return (
        spark.read.parquet(path)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("file_rows"))
    )


def compact_files(df: DataFrame, out: str, target_rows: int = 1_000_000) -> DataFrame:
    """Same rows in ``ceil(rows / target_rows)`` balanced files under ``out``."""
    rows = df.count()
    n = max(1, math.ceil(rows / target_rows))
    df.repartition(n).write.mode("errorifexists").parquet(out)
    return file_counts(df.sparkSession, out)


def clustered_write(df: DataFrame, key: str, out: str, partitions: int | None = None) -> DataFrame:
    """Range-partition by ``key`` and sort within files, so key ranges of files never overlap."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, key).sortWithinPartitions(key).write.mode("errorifexists").parquet(out)
    return (
        spark.read.parquet(out)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.min(key).alias(f"min_{key}"), F.max(key).alias(f"max_{key}"), F.count(F.lit(1)).alias("file_rows"))
    )


def json_shard_export(df: DataFrame, out: str, n: int = 1000) -> DataFrame:
    """Rows as JSON lines in ``n`` balanced files, or one file per row when there are fewer rows.

    Rows are numbered within their scan partition, after the row counts of the
    partitions before it, and dealt to the files in turn.
    """
    spark = df.sparkSession
    row = F.monotonically_increasing_id()
    counts = df.groupBy(F.spark_partition_id().alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per scan partition.
    offsets = counts.select("part", before.alias("offset"))
    numbered = df.withColumn("__row", row).join(F.broadcast(offsets), F.shiftright(F.col("__row"), 33) == F.col("part"))
    place = (F.col("offset") + F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))) % n
    numbered.repartitionById(n, place.cast("int")).select(*df.columns).write.mode("errorifexists").json(out)
    return (
        spark.read.schema(df.schema).json(out)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("file_rows"))
    )
