"""Choosing one row per key.

``latest_per_key`` is an aggregation, not a window: Spark combines rows on
the map side before the shuffle, so a hot key that holds a large share of
the rows (resends, replays) is reduced locally instead of landing whole in
one task. Rows whose key is NULL can bypass the reduction entirely.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers that ``with_candidates`` hashes keys to: a bound on what it sends to every task.
KEY_NUMBERS = 1 << 22


def _as_list(x) -> list:
    return [x] if isinstance(x, (str, Column)) else list(x)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: Sequence[str] | str,
    *,
    newest: bool = True,
    keep_null_keys: bool = False,
) -> DataFrame:
    """One row per key: the greatest (or, with ``newest=False``, least) ``order`` tuple.

    Remaining columns break exact ties, so the choice never depends on the
    physical order of the input. With ``keep_null_keys`` every row with a NULL
    key survives unchanged (for example so that it can reach a quarantine);
    otherwise such rows are reduced like any other key value.
    """
    keys = _as_list(keys)
    order = _as_list(order)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    pick = F.max(packed) if newest else F.min(packed)
    if not keep_null_keys:
        return df.groupBy(*keys).agg(pick.alias("__row")).select(*keys, "__row.*").select(*cols)
    # Rows with a NULL key are grouped by their whole content and come back as often
    # as they occurred, so the input is read once and a repeated task changes nothing.
    any_null = reduce(or_, [F.col(k).isNull() for k in keys])
    own = df.withColumn("__own", F.when(any_null, packed))
    reduced = own.groupBy(*keys, "__own").agg(pick.alias("__row"), F.count(F.lit(1)).alias("__times"))
    times = F.when(F.col("__own").isNull(), 1).otherwise(F.col("__times")).cast("int")
    return reduced.select(*keys, "__row.*", F.explode(F.array_repeat(F.lit(0), times))).select(*cols)


def with_candidates(df: DataFrame, wanted: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """The rows of ``df`` whose ``keys`` may occur in ``wanted``: all that do, and few others.

    Made for rows with long texts of which a join or an aggregation needs only some: the others are left
    out where they are read instead of being shuffled. Keys are compared by a hash of bounded range, so every
    task gets a table of bounded size; the exact join or aggregation still has to follow.
    """
    number = F.pmod(F.xxhash64(*_as_list(keys)), F.lit(KEY_NUMBERS)).cast("int").alias("__number")
    numbers = wanted.select(number).distinct()
    return df.select("*", number).join(F.broadcast(numbers), "__number", "left_semi").drop("__number")
