"""Merges as pure functions: (current table, changes) → next table.

Parquet tables cannot be updated in place, so each merge returns the next
state of the table; the caller writes it to a new location. All merges are
joins on the key, shuffled by the key, with no cross joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scd1_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched keys take all source values; new keys are inserted; others stay.

    ``source`` must hold one row per key.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def hash_guarded_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    business: Sequence[str],
    stamp: str = "_produced_at",
    tie_break: Sequence[str] = ("_source_file",),
    processed_at=None,
) -> DataFrame:
    """Newest-wins upsert guarded by a digest of the business columns.

    The batch is reduced to its newest row per key. A new key is inserted; a
    stored key is replaced only when the incoming row is strictly newer and its
    digest differs, so resends and stale retries change nothing. The result
    keeps ``target``'s columns: keys, business columns, ``stamp``,
    ``_row_hash`` and ``_processed_at``.
    """
    from paddock.functions.hashing import row_hash
    from paddock.operators.keys import latest_per_key

    keys, business = list(keys), list(business)
    newest = latest_per_key(batch.select(*keys, *business, stamp, *tie_break), keys, [stamp, *tie_break])
    clock = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    incoming = newest.select(*keys, *business, stamp, row_hash(business).alias("_row_hash"), clock.alias("_processed_at"))
    cols = incoming.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols])
    i = incoming.select(*[F.col(c).alias(f"i__{c}") for c in cols])
    cond = None
    for k in keys:
        e = t[f"t__{k}"] == i[f"i__{k}"]
        cond = e if cond is None else cond & e
    j = t.join(i, cond, "full_outer")
    has_t = F.col(f"t__{keys[0]}").isNotNull()
    has_i = F.col(f"i__{keys[0]}").isNotNull()
    take_new = has_i & (~has_t | ((F.col(f"i__{stamp}") > F.col(f"t__{stamp}")) & (F.col("i___row_hash") != F.col("t___row_hash"))))
    return j.select(*[F.when(take_new, F.col(f"i__{c}")).otherwise(F.col(f"t__{c}")).alias(c) for c in cols])


def merge_counts(before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Keys inserted (absent before) and updated (stored row changed), in one join."""
    from paddock.functions.hashing import row_hash

    keys = list(keys)
    cols = [c for c in after.columns if c not in keys and c not in ignore]
    b = before.select(*keys, row_hash(cols).alias("__hb"))
    a = after.select(*keys, row_hash(cols).alias("__ha"))
    j = a.join(b, keys, "left")
    return j.agg(
        F.count_if(F.col("__hb").isNull()).alias("inserted"),
        F.count_if(F.col("__hb").isNotNull() & (F.col("__ha") != F.col("__hb"))).alias("updated"),
    )


def scoped_sync_merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    scope: Sequence[str],
    compare: Sequence[str],
) -> DataFrame:
    """Make ``target`` match ``source`` within the scopes the source touches.

    ``scope`` columns name the units a batch refreshes (for example a page):
    target rows of a touched scope are replaced by the source rows, except
    that a row whose ``compare`` columns are unchanged keeps its stored
    version; rows of a touched scope absent from the source are deleted, so a
    scope that now yields nothing is cleared; other scopes are untouched.
    ``source`` may carry scope rows with no keyed rows to clear them.
    """
    key, scope, compare = list(key), list(scope), list(compare)
    touched = source.select(*scope).distinct()
    keyed = source.where(F.col(key[0]).isNotNull())
    in_scope = target.join(touched, scope, "left_semi")
    unchanged = in_scope.join(keyed.select(*key, *compare), key + compare, "left_semi")
    changed = keyed.join(unchanged.select(*key), key, "left_anti")
    rest = target.join(touched, scope, "left_anti")
    return rest.unionByName(unchanged).unionByName(changed.select(*target.columns))
