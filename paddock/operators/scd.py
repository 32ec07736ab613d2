"""Slowly changing dimension history from sequenced rows.

The history is a function of all rows seen so far, not of their arrival
order: late rows slot into place and interval ends are recomputed along
each key, so replays and any batch split give the same result. Long histories
of one key are cut into slices that different tasks work on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import latest_per_key
from paddock.operators.sequences import carry, quantile_cuts


def null_safe_equal(cols: Sequence[str], left: str, right: str) -> Column:
    """All listed fields of two structs are equal, NULL equal to NULL."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(left).getField(c).eqNullSafe(F.col(right).getField(c))
    return ok


def scd2_from_sequence(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tracked: Sequence[str],
    tie_break: Sequence[str] = ("_source_file",),
    start_col: str = "__START_AT",
    end_col: str = "__END_AT",
    slices: int | None = None,
) -> DataFrame:
    """Type-2 history: one row per version, ``[start, end)`` with an open newest version.

    Rows sharing a key and sequence value are reduced to one (greatest
    ``tie_break`` columns, then greatest tracked values). Consecutive versions
    whose tracked columns are equal, NULL-safely, collapse into the earliest.
    ``slices`` is the number of parts that a key's rows are cut into; left out, it follows the session.
    """
    keys, tracked = list(keys), list(tracked)
    point = latest_per_key(df.select(*keys, sequence_by, *tracked, *tie_break), keys + [sequence_by], list(tie_break) + tracked)
    changed = _versions(point, keys, sequence_by, tracked, quantile_cuts(df, sequence_by, slices))
    return changed.select(*keys, *tracked, F.col(sequence_by).alias(start_col), F.col("__next").alias(end_col))


def _versions(point: DataFrame, keys: list[str], order: str, tracked: list[str], cuts: Sequence[float]) -> DataFrame:
    """Rows that differ from the key's row before them, with ``__next``: when the next such row begins."""
    rows = carry(point.withColumn("__cur", F.struct(*tracked)), keys, order, F.col("__cur"), "__prev", cuts)
    changed = rows.where(F.col("__prev").isNull() | ~null_safe_equal(tracked, "__cur", "__prev"))
    return carry(changed, keys, order, F.col(order), "__next", cuts, back=True)


def scd2_tracked_merge(
    df: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    tracked: Sequence[str],
    carry: Sequence[str],
    tie_break: Sequence[str] = ("_source_file",),
    slices: int | None = None,
) -> DataFrame:
    """Result of merging successive batches (by ``batch_col``) into an empty type-2 table.

    Per key and batch the source row is the one with the greatest tie-break
    columns, then greatest tracked values. The first source row of a key is
    inserted active; a later one whose tracked columns differ (NULL-safe) from
    the active row's closes it at the batch time and opens a new active row;
    any other change is ignored. Because ignored rows always share the active
    row's tracked values, the comparison with the previous batch's row is the
    comparison with the active row, so one pass along each key replaces the batch loop.
    """
    keys, tracked, carry = list(keys), list(tracked), [c for c in carry if c not in keys]
    cols = list(dict.fromkeys(carry + tracked))
    point = latest_per_key(df.select(*keys, batch_col, *cols, *tie_break), keys + [batch_col], list(tie_break) + tracked)
    opened = _versions(point, keys, batch_col, tracked, quantile_cuts(df, batch_col, slices))
    until = F.col("__next")
    return opened.select(*keys, *cols, F.col(batch_col).alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_active"))
