"""Change feeds: snapshots, diffs, edits and type-2 application of changes.

A change feed is an append-only frame with ``_change_type`` (insert,
update_preimage, update_postimage, delete), ``_commit_version`` and
``_commit_timestamp``. Every operator here is a join or a pass along the rows of
each table key; long runs of one key are cut into slices for several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import latest_per_key
from paddock.operators.sequences import carry, quantile_cuts

INSERT, DELETE, PRE, POST = "insert", "delete", "update_preimage", "update_postimage"


def net_changes(feed: DataFrame, keys: Sequence[str], after: int | None = None, upto: int | None = None) -> DataFrame:
    """Changes with version in ``(after, upto]`` without pre-images, newest per key."""
    v = F.col("_commit_version")
    f = feed.where(F.col("_change_type") != PRE)
    if after is not None:
        f = f.where(v > after)
    if upto is not None:
        f = f.where(v <= upto)
    return latest_per_key(f, list(keys), ["_commit_version"])


def snapshot_as_of(feed: DataFrame, keys: Sequence[str], cols: Sequence[str], version: int) -> DataFrame:
    """Table state at ``version``: the newest change per key, unless it is a delete."""
    last = net_changes(feed, keys, None, version)
    return last.where(F.col("_change_type") != DELETE).select(
        *keys, *cols, F.col("_commit_version").alias("last_version")
    )


def _differs(cols: Sequence[str], a: str, b: str) -> Column:
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return ~same


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], cols: Sequence[str], version, timestamp) -> DataFrame:
    """Feed rows that turn ``before`` into ``after``: one full outer join on the key."""
    keys, cols = list(keys), list(cols)
    a = before.select(*keys, F.struct(*cols).alias("__a"))
    b = after.select(*keys, F.struct(*cols).alias("__b"))
    j = a.join(b, keys, "full_outer")
    only_b = F.col("__a").isNull()
    only_a = F.col("__b").isNull()
    both_changed = ~only_a & ~only_b & _differs(cols, "__a", "__b")
    events = F.when(only_b, F.array(F.struct(F.lit(INSERT).alias("t"), F.col("__b").alias("v")))).when(
        only_a, F.array(F.struct(F.lit(DELETE).alias("t"), F.col("__a").alias("v")))
    ).when(
        both_changed,
        F.array(F.struct(F.lit(PRE).alias("t"), F.col("__a").alias("v")), F.struct(F.lit(POST).alias("t"), F.col("__b").alias("v"))),
    )
    out = j.where(events.isNotNull()).select(*keys, F.explode(events).alias("__e"))
    return out.select(
        *keys, *[F.col(f"__e.v.{c}").alias(c) for c in cols],
        F.col("__e.t").alias("_change_type"),
        F.lit(version).cast("bigint").alias("_commit_version"),
        F.lit(timestamp).cast("timestamp").alias("_commit_timestamp") if not isinstance(timestamp, Column) else timestamp.alias("_commit_timestamp"),
    )


def apply_row_edits(
    df: DataFrame,
    updates: Sequence[tuple[Column, Mapping[str, Column]]] = (),
    deletes: Sequence[Column] = (),
    inserts: DataFrame | None = None,
) -> DataFrame:
    """Predicate updates, then deletes, then inserts; a NULL predicate counts as false."""
    out = df
    for pred, sets in updates:
        hit = F.coalesce(pred, F.lit(False))
        out = out.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})
    for pred in deletes:
        out = out.where(~F.coalesce(pred, F.lit(False)))
    if inserts is not None:
        out = out.unionByName(inserts, allowMissingColumns=True)
    return out


def apply_change_sequence(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    gap_seconds: int = 1,
    slices: int | None = None,
) -> DataFrame:
    """Apply changes to a type-2 history as if each version were applied in turn.

    ``history`` has ``valid_from``/``valid_to`` (NULL = open). For each change,
    in version order per key: a delete closes the open row at the commit time;
    an insert or post-image equal to the open row (NULL-safe) does nothing; a
    different one closes the open row at the commit time and opens a new row
    ``gap_seconds`` later, as does one with no open row.

    The sequential rule is evaluated along each key: the open row is the state
    before the first change, each change sees the state before it, and a new row
    ends at the time of the next change that closes. ``slices`` is the number of
    parts that a key's changes are cut into; left out, it follows the session.
    """
    keys, cols = list(keys), list(cols)
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())

    state = open_rows.select(
        *keys, *cols, F.lit("__state").alias("__kind"), F.lit(-1).cast("bigint").alias("__order"),
        F.col("valid_from").alias("__ts"), F.col("valid_from").alias("__from"),
    )
    ch = changes.where(F.col("_change_type") != PRE).select(
        *keys, *cols, F.col("_change_type").alias("__kind"), F.col("_commit_version").cast("bigint").alias("__order"),
        F.col("_commit_timestamp").alias("__ts"),
        (F.col("_commit_timestamp") + F.make_interval(secs=F.lit(gap_seconds))).alias("__from"),
    )
    ev = state.unionByName(ch)
    cuts = quantile_cuts(changes, "_commit_version", slices)
    ev = ev.withColumn("__exists", F.col("__kind") != DELETE).withColumn("__vals", F.struct(*cols))
    ev = carry(ev, keys, "__order", F.struct("__exists", "__vals"), "__prev", cuts)
    existed = F.coalesce(F.col("__prev.__exists"), F.lit(False))
    opens = F.col("__kind").isin(INSERT, POST) & (~existed | _differs(cols, "__vals", "__prev.__vals"))
    ev = ev.withColumn("__opens", (F.col("__kind") == "__state") | opens)
    ev = ev.withColumn("__closes_prev", existed & ((F.col("__kind") == DELETE) | opens))
    ev = carry(ev, keys, "__order", F.when(F.col("__closes_prev"), F.col("__ts")), "__end", cuts, back=True)
    rows = ev.where("__opens").select(*keys, *cols, F.col("__from").alias("valid_from"), F.col("__end").alias("valid_to"))
    return closed.select(*keys, *cols, "valid_from", "valid_to").unionByName(rows)
