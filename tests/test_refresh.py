"""Streams over tables in several files, refused gold tables, digests, exports and the session's work folder."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paddock.functions.hashing import row_hash
from paddock.jobs import cdc, refresh, star, streams
from paddock.operators import quality as q
from paddock.plans import checks
from paddock.plans.layout import json_shard_export
from paddock.tables import load


@pytest.fixture(scope="module")
def split_tables(spark, sf0001, tmp_path_factory):
    """The stream tables as folders of four part files."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ("result_feed", "race_files", "pushed_results", "driver_files", "article_revisions"):
        load(spark, sf0001, name).repartition(4).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    streams.pushed_results_upsert_stream, streams.silver_results_stream, streams.quarantine_results_stream, streams.results_bronze_stream,
    streams.silver_drivers_prepared, streams.driver_history_scd2_stream, streams.article_ingest_stream, streams.chunk_refresh_stream,
])
def test_streams_read_folders_of_part_files(spark, sf0001, split_tables, job):
    clocks = [c for c, kind in job(spark, sf0001).dtypes if kind == "timestamp"]
    one, many = (sorted(map(str, job(spark, root).drop(*clocks, "_source_file").collect())) for root in (sf0001, split_tables))
    assert one == many and one


def test_a_refused_table_is_recorded_and_others_are_written(spark, tmp_path):
    tables = {"good": spark.createDataFrame([(1,)], "x int"), "bad": spark.createDataFrame([(1,), (None,)], "x int")}
    written, refused = refresh.write_gold(spark, tables, {n: q.not_null("x") for n in tables}, str(tmp_path))
    assert list(written) == ["good"] and written["good"].count() == 1
    assert list(refused) == ["bad"] and list(refused["bad"].values()) == [1]
    assert not (tmp_path / "gold" / "bad").exists()


def test_an_empty_gold_table_fails_the_gate(spark):
    report = spark.createDataFrame([("t", "c", "error", 0)], "table_name string, check_name string, criticality string, failing_rows long")
    with pytest.raises(checks.QualityGateFailed):
        checks.enforce_gate(checks.quality_gate(report, checks.row_counts({"t": spark.range(0)})))


def test_row_digest_tells_shifted_values_apart(spark):
    rows = spark.createDataFrame([("a\x021=\x01b", "c"), ("a", "b\x021=\x01c"), ("a", None), (None, "a"), ("a", "null")], "x string, y string")
    assert rows.select(row_hash(["x", "y"])).distinct().count() == 5


def test_export_writes_the_asked_number_of_files(spark, tmp_path):
    rows = spark.range(0, 585, 1, 4).select(F.col("id").cast("string").alias("raw_json"))
    files = json_shard_export(rows, str(tmp_path / "out"), n=500).collect()
    assert len(files) == 500 and sum(r.file_rows for r in files) == 585
    few = json_shard_export(rows.limit(3), str(tmp_path / "few"), n=500).collect()
    assert [r.file_rows for r in few] == [1, 1, 1]


def test_an_unreadable_cursor_stops_the_load(spark, sf0001, tmp_path):
    (tmp_path / "cursor").mkdir()
    (tmp_path / "cursor" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        cdc.customer_cdc_load(spark, sf0001, str(tmp_path))
    assert not (tmp_path / "history").exists()


def test_dimension_quarantine_and_silver_cover_all_rows(spark, sf001):
    counts = {r.table_name: r["count"] for r in star.quarantine_dimensions(spark, sf001).groupBy("table_name").count().collect()}
    for name, kept in (("races", star.silver_races), ("circuits", star.silver_circuits), ("constructors", star.silver_constructors)):
        landed = load(spark, sf001, {"races": "race_files", "circuits": "circuit_files", "constructors": "constructor_files"}[name]).count()
        assert counts.get(name, 0) + kept(spark, sf001).count() == landed


def test_a_session_without_checkpoint_folder_gets_one(tmp_path):
    code = (
        "from paddock.session import build_session, run_folder\n"
        "s = build_session('local[1]', 1)\n"
        "s.range(3).write.parquet(run_folder(s, 'job') + '/t')\n"
        "assert s.range(3).checkpoint().count() == 3\n"
    )
    run = subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).resolve().parents[1], env={**os.environ, "SPARK_CONF_DIR": str(tmp_path)}, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-2000:]
