"""Values carried along the rows of a key without sorting a whole key in one task.

One key may hold a large share of all rows. Its rows are cut into slices at
quantiles of the order column; a window works inside each slice, and what a
slice hands on to the next is taken from one summary row per key and slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

# Shuffle partitions of the session for each slice that a key is cut into.
PARTITIONS_PER_SLICE = 16


def quantile_cuts(df: DataFrame, order: str, slices: int | None = None) -> list[float]:
    """Values between which the rows of every key are cut into ``slices``; none for a single slice.

    Left out, the number of slices follows the session: one with few shuffle
    partitions, over a hundred with thousands. The quantiles are those of all keys, so
    a dominant key is spread evenly. Only numbers, dates and timestamps are cut.
    """
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_SLICE
    if slices <= 1 or not isinstance(df.schema[order].dataType, (NumericType, DateType, TimestampType)):
        return []
    shares = [i / slices for i in range(1, slices)]
    # Fixed numbers, as cuts that differ between two evaluations would tear slices apart.
    return sorted(set(df.select(F.percentile_approx(_number(df, order), shares, 100 * slices)).first()[0] or []))


def _number(df: DataFrame, order: str) -> Column:
    kind = df.schema[order].dataType
    if isinstance(kind, TimestampType):
        return F.unix_micros(order).cast("double")
    return (F.unix_date(order) if isinstance(kind, DateType) else F.col(order)).cast("double")


def carry(df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str, cuts: Sequence[float] = (), *, back: bool = False) -> DataFrame:
    """``df`` with ``out``: the nearest non-NULL ``value`` of the key's earlier rows, or with ``back`` of its later ones.

    ``order`` is unique within a key; NULL comes first. Rows with a NULL key form a key of their own.
    """
    keys, direction = list(keys), F.desc if back else F.asc
    before = (Window.unboundedPreceding, -1)
    rows = df.withColumn("__value", value)
    if not cuts:
        whole = Window.partitionBy(*keys).orderBy(direction(order)).rowsBetween(*before)
        return rows.withColumn(out, F.last("__value", ignorenulls=True).over(whole)).drop("__value")
    number = _number(df, order)
    below = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < number))
    rows = rows.withColumn("__slice", F.when(number.isNull(), 0).otherwise(below))
    known = F.when(F.col("__value").isNotNull(), F.coalesce(number, F.lit(float("-inf"))))
    ends = rows.groupBy(*keys, "__slice").agg((F.min_by if back else F.max_by)("__value", known).alias("__end_value"))
    slices = Window.partitionBy(*keys).orderBy(direction("__slice")).rowsBetween(*before)
    handed = ends.select(
        *[F.col(k).alias(f"__of_{k}") for k in keys], F.col("__slice").alias("__to"), F.last("__end_value", ignorenulls=True).over(slices).alias("__handed"))
    inside = Window.partitionBy(*keys, "__slice").orderBy(direction(order)).rowsBetween(*before)
    rows = rows.withColumn("__near", F.last("__value", ignorenulls=True).over(inside))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys], F.col("__slice") == F.col("__to"))
    return rows.join(handed, same, "left").select(*df.columns, F.coalesce("__near", "__handed").alias(out))
