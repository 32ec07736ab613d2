"""Histories of a dominant key are worked on in slices and stay the same."""

import random

import pytest
from pyspark.sql import functions as F

from paddock.operators.changes import apply_change_sequence
from paddock.operators.scd import scd2_from_sequence, scd2_tracked_merge
from paddock.operators.sequences import carry, quantile_cuts


def plain(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def rows(spark):
    """One key holds most rows, one key is NULL, and values repeat, vanish and return."""
    pick = random.Random(3)
    data = [(1, t, pick.choice([None, "a", "b"])) for t in range(300)] + [(k, t, pick.choice("ab")) for k in (None, 2, 3) for t in pick.sample(range(300), 20)]
    return spark.createDataFrame(data, "k int, t int, v string").withColumn("_source_file", F.lit("f")).cache()


def test_nearest_value_equals_a_walk(rows):
    cuts = quantile_cuts(rows, "t", 7)
    assert len(cuts) == 6
    for back in (False, True):
        got = {(r.k, r.t): r.near for r in carry(rows, ["k"], "t", F.col("v"), "near", cuts, back=back).collect()}
        want, last = {}, {}
        for r in sorted(rows.collect(), key=lambda r: r.t, reverse=back):
            want[r.k, r.t] = last.get(r.k)
            last[r.k] = r.v if r.v is not None else last.get(r.k)
        assert got == want


def test_sliced_histories_equal_whole_ones(rows):
    for t in ("t", "at"):
        timed = rows.withColumn("at", F.timestamp_seconds(F.col("t") * 60))
        assert plain(scd2_from_sequence(timed, ["k"], t, ["v"], slices=9)) == plain(scd2_from_sequence(timed, ["k"], t, ["v"], slices=1))
        assert plain(scd2_tracked_merge(timed, ["k"], t, ["v"], ["v"], slices=9)) == plain(scd2_tracked_merge(timed, ["k"], t, ["v"], ["v"], slices=1))


def test_sliced_changes_equal_whole_ones(spark, rows):
    kind = F.when(F.col("t") % 5 == 0, "delete").when(F.col("t") % 5 == 1, "insert").otherwise("update_postimage")
    changes = rows.select("k", "v", kind.alias("_change_type"), F.col("t").cast("long").alias("_commit_version"), F.timestamp_seconds(F.col("t") * 60).alias("_commit_timestamp"))
    history = spark.sql("select 1 k, 'a' v, timestamp'1960-01-01' valid_from, cast(null as timestamp) valid_to")
    whole = plain(apply_change_sequence(history, changes, ["k"], ["v"], slices=1))
    assert len(whole) > 100 and plain(apply_change_sequence(history, changes, ["k"], ["v"], slices=9)) == whole


def test_a_dominant_key_is_spread(rows):
    cuts = quantile_cuts(rows, "t", 6)
    sizes = [sum(1 for r in rows.collect() if r.k == 1 and sum(c < r.t for c in cuts) == i) for i in range(6)]
    assert max(sizes) < 80


def test_empty_input_has_no_cuts(rows):
    assert quantile_cuts(rows.where("false"), "t", 6) == []
