"""Withdrawn files of the push feed and standings before and after corrections."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from paddock.jobs.withdrawals import PushedResults
from paddock.tables import load


def test_withdrawn_files_stay_out_and_spare_other_results(spark, sf0001, tmp_path):
    sample = load(spark, sf0001, "pushed_results").limit(1).drop("result_id", "points", "_source_file", "_produced_at")

    def push(*rows):
        made = [(i, p, f, dt.datetime(2026, 5, day)) for i, p, f, day in rows]
        return spark.createDataFrame(made, "result_id long, points double, _source_file string, _produced_at timestamp").join(F.broadcast(sample))

    pushed = push((1, 5.0, "a", 1), (1, 9.0, "x", 2), (2, 3.0, "x", 2), (3, 4.0, "a", 1), (3, 4.0, "x", 2), (4, 1.0, "a", 1), (5, 2.0, "x", 1), (5, 7.0, "b", 2), (6, 1.0, "a", 1), (6, 2.0, "b", 2), (6, 3.0, "x", 3))
    results = PushedResults(spark, str(tmp_path / "both"))
    first = {r.result_id: r for r in results.load(0, pushed).collect()}
    files = spark.createDataFrame([("x",), ("x",), ("missing",)], "_source_file string")
    changes = {(r.result_id, r.action, r.old_points, r.new_points) for r in results.withdraw(1, pushed, files).collect()}
    assert changes == {(1, "reverted", 9.0, 5.0), (2, "removed", 3.0, None), (6, "reverted", 3.0, 2.0)}
    after = {r.result_id: r for r in results.table.read().collect()}
    assert {i: r.points for i, r in after.items()} == {1: 5.0, 3: 4.0, 4: 1.0, 5: 7.0, 6: 2.0}
    assert after[4] == first[4] and after[5] == first[5]
    assert results.withdraw(2, pushed, files).count() == 0
    results.load(3, pushed.where("_source_file = 'x'"))
    assert {r.result_id: r.points for r in results.table.read().collect()} == {i: r.points for i, r in after.items()}
    results.withdraw(4, pushed, spark.createDataFrame([("b",)], "_source_file string"))
    assert {r.result_id: r.points for r in results.table.read().collect()} == {1: 5.0, 3: 4.0, 4: 1.0, 6: 1.0}
