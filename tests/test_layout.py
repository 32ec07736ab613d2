"""Layout jobs: rewrites keep the rows as a bag, files meet their size and range promises."""

import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.jobs import layout as jobs
from paddock.plans import layout


def _bag(df):
    key = lambda r: tuple((v is None, str(v)) for v in r)
    return sorted(df.collect(), key=key)


def test_compact_files_keeps_rows_and_bounds_file_size(spark, sf0001):
    out = tempfile.mkdtemp(prefix="paddock-test-") + "/compact"
    feed = spark.read.parquet(f"{sf0001}/result_feed.parquet")
    n = feed.count()
    files = jobs.compact_files(spark, sf0001, target_rows=1000, out=out).collect()
    assert len(files) == -(-n // 1000)
    assert sum(f.file_rows for f in files) == n
    assert max(f.file_rows for f in files) <= 1100
    assert _bag(spark.read.parquet(out)) == _bag(feed.select(*spark.read.parquet(out).columns))


def test_clustered_write_ranges_do_not_overlap(spark, sf0001):
    out = tempfile.mkdtemp(prefix="paddock-test-") + "/clustered"
    files = sorted(jobs.clustered_write(spark, sf0001, out=out).collect(), key=lambda r: r.min_race_id)
    for a, b in zip(files, files[1:]):
        assert a.max_race_id < b.min_race_id
    pushed = spark.read.parquet(f"{sf0001}/pushed_results.parquet")
    assert sum(f.file_rows for f in files) == pushed.count()
    assert _bag(spark.read.parquet(out)) == _bag(pushed)


def test_json_export_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="paddock-test-") + "/json"
    files = jobs.json_shard_export(spark, sf0001, n=7, out=out).collect()
    race = spark.read.parquet(f"{sf0001}/result_feed.parquet").where(F.col("topic") == "results.race.v1")
    assert len(files) == 7
    assert sum(f.file_rows for f in files) == race.count()
    cols = ["topic", "kafka_partition", "kafka_offset", "raw_json"]
    back = spark.read.schema(race.select(*cols).schema).json(out)
    assert _bag(back) == _bag(race.select(*cols))


def test_write_with_extra_column_is_refused(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    frame = target.withColumn("extra_note", F.lit("x")).withColumn("id", F.col("id").cast("bigint"))
    diffs = layout.schema_differences(target.schema, frame.schema)
    assert sorted(diffs) == [("extra_note", "extra", None, "string"), ("id", "type", "int", "bigint")]
    path = tempfile.mkdtemp(prefix="paddock-test-") + "/t"
    with pytest.raises(layout.SchemaMismatch):
        layout.write_enforced(frame, target.schema, path)


def test_evolve_append_widens_and_adds(spark):
    t = spark.createDataFrame([(1, 5)], "id int, laps int")
    b = spark.createDataFrame([(2, 7, "R")], "id int, laps bigint, session_tag string")
    out = layout.evolve_append(t, b)
    assert dict(out.dtypes)["laps"] == "bigint"
    assert sorted(out.collect(), key=lambda r: r.id) == [(1, 5, None), (2, 7, "R")]


def test_write_table_overwrite_and_append(spark, tmp_path):
    from paddock.tables import write_table

    path = str(tmp_path / "t")
    a = spark.createDataFrame([(1,)], "x int")
    assert write_table(a, path).count() == 1
    assert write_table(a, path, "append").count() == 2
    assert write_table(a, path, "overwrite").count() == 1
    with pytest.raises(ValueError):
        write_table(a, path, "merge")
