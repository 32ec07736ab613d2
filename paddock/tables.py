"""Loading the landed tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Parquet keeps pushdown and pruning."""
    return spark.read.parquet(table_path(root, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over the session's parallelism when its scan has fewer splits.

    A table landed as a few large row groups is read by a few tasks; for the
    CPU-heavy parsing that follows, spreading it first uses every core. Large
    inputs already have at least as many splits and are left untouched, so
    this never adds a shuffle at scale.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def write_table(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> DataFrame:
    """Write ``df`` as Parquet (``overwrite`` replaces rows and schema, ``append`` adds) with the writer's ``options`` and read it back."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def by_key(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition by ``cols`` into a fixed number of partitions for CPU-heavy per-key work.

    The count is the larger of ``spark.sql.shuffle.partitions`` and the default
    parallelism. A fixed count is not coalesced by adaptive execution, which
    would otherwise size partitions by bytes and leave text-processing stages
    on a few tasks; later per-key steps reuse this partitioning.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *cols)
