"""Streams: a restart with no new input changes nothing; streaming equals batch."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from paddock.jobs import push, star, streams
from paddock.operators.keys import latest_per_key


def _work():
    return tempfile.mkdtemp(prefix="paddock-test-")


def test_bronze_stream_restart_adds_nothing(spark, sf0001):
    work = _work()
    first = streams.results_bronze_stream(spark, sf0001, work).count()
    second = streams.results_bronze_stream(spark, sf0001, work)
    feed = spark.read.parquet(f"{sf0001}/result_feed.parquet")
    distinct = feed.select("topic", "kafka_partition", "kafka_offset").distinct().count()
    assert first == second.count() == distinct
    earliest = latest_per_key(feed.select("topic", "kafka_partition", "kafka_offset", "_ingested_at"),
                              ["topic", "kafka_partition", "kafka_offset"], ["_ingested_at"], newest=False)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(earliest.collect(), key=key) == sorted(second.select(*earliest.columns).collect(), key=key)


def test_stream_upsert_equals_one_batch(spark, sf0001):
    work = _work()
    s = streams.pushed_results_upsert_stream(spark, sf0001, work).drop("_processed_at")
    b = push.pushed_results_upsert(spark, sf0001).drop("_processed_at")
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(s.collect(), key=key) == sorted(b.collect(), key=key)
    again = streams.pushed_results_upsert_stream(spark, sf0001, work).drop("_processed_at")
    assert sorted(again.collect(), key=key) == sorted(s.collect(), key=key)


def test_driver_history_stream_equals_batch(spark, sf0001):
    s = streams.driver_history_scd2_stream(spark, sf0001, _work())
    b = star.driver_history_scd2(spark, sf0001)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(s.collect(), key=key) == sorted(b.select(*s.columns).collect(), key=key)


def test_silver_and_quarantine_partition_the_deduplicated_input(spark):
    from tests.conftest import data_root
    from paddock.plans.silver import dedupe_results, parse_results

    root = f"{data_root()}/odd"
    lh = star.Lakehouse(spark, root)
    kept, bad = lh.silver_results, lh.quarantine_results
    total = dedupe_results(parse_results(lh.table("result_feed"))).count()
    assert kept.count() + bad.count() == total
    assert kept.join(bad, "resultId", "inner").where(F.col("resultId").isNotNull()).count() == 0
    nulls = bad.where(F.col("resultId").isNull())
    assert nulls.where(~F.array_contains("_failed_rules", "valid_result_id")).count() == 0
    assert bad.where(F.size("_failed_rules") == 0).count() == 0


def test_chunk_stream_over_many_batches_equals_batch_chunking(spark, sf0001, tmp_path):
    from paddock.jobs import articles
    from paddock.streaming import merges

    rev = spark.read.parquet(f"{sf0001}/article_revisions.parquet")
    # land the revisions in three files: newest revisions first, older ones arriving afterwards
    ordered = rev.withColumn("__r", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("page_id").orderBy(F.desc("revision_id"))))
    for i, cond in enumerate([F.col("__r") == 1, F.col("__r") == 2, F.col("__r") > 2]):
        ordered.where(cond).drop("__r").coalesce(1).write.parquet(f"{tmp_path}/landing/part{i}")
    files = sorted(str(p) for p in (tmp_path / "landing").glob("part*/*.parquet"))
    for i, f in enumerate(files):
        (tmp_path / "flat").mkdir(exist_ok=True)
        (tmp_path / "flat" / f"{i:03d}.parquet").write_bytes(Path(f).read_bytes())
    stream = spark.readStream.schema(rev.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "flat"))
    out = merges.stream_chunk_refresh(stream, f"{tmp_path}/state", f"{tmp_path}/ck")
    want = articles.chunk_articles(spark, sf0001)
    cols = ["chunk_id", "chunk_size", "page_id", "section", "chunk_index", "chunk_text", "token_count", "revision_id"]
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(out.select(*cols).collect(), key=key) == sorted(want.select(*cols).collect(), key=key)


def test_silver_results_stream_over_batches_equals_batch(spark, sf0001, tmp_path):
    from paddock.jobs.star import Lakehouse
    from paddock.streaming import merges

    feed = spark.read.parquet(f"{sf0001}/result_feed.parquet")
    # land the feed in four files by ingestion order, so re-reads and corrections arrive in later batches
    ordered = feed.withColumn("__q", F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("_ingested_at", "kafka_offset")))
    for i in range(1, 5):
        ordered.where(F.col("__q") == i).drop("__q").coalesce(1).write.parquet(f"{tmp_path}/parts/p{i}")
    (tmp_path / "flat").mkdir()
    for i, f in enumerate(sorted((tmp_path / "parts").glob("p*/*.parquet"))):
        (tmp_path / "flat" / f"{i:03d}.parquet").write_bytes(Path(f).read_bytes())
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "flat"))
    lh = Lakehouse(spark, sf0001)
    s, q = merges.stream_silver_results(stream, lh.silver_races, f"{tmp_path}/state", f"{tmp_path}/ck")
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(s.collect(), key=key) == sorted(lh.silver_results.collect(), key=key)
    assert sorted(q.collect(), key=key) == sorted(lh.quarantine_results.collect(), key=key)


def _land_in_files(spark, df, folder, order_col, parts, descending=False):
    w = __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.desc(order_col) if descending else F.col(order_col))
    ordered = df.withColumn("__q", F.ntile(parts).over(w))
    for i in range(1, parts + 1):
        ordered.where(F.col("__q") == i).drop("__q").coalesce(1).write.parquet(f"{folder}/parts/p{i}")
    (Path(folder) / "flat").mkdir()
    for i, f in enumerate(sorted((Path(folder) / "parts").glob("p*/*.parquet"))):
        (Path(folder) / "flat" / f"{i:03d}.parquet").write_bytes(Path(f).read_bytes())
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/flat")


def test_push_upsert_over_batches_keeps_newest_values(spark, sf0001, tmp_path):
    from paddock.jobs.push import BUSINESS_COLUMNS, _empty_silver
    from paddock.streaming import merges

    pushed = spark.read.parquet(f"{sf0001}/pushed_results.parquet")
    stream = _land_in_files(spark, pushed, str(tmp_path), "_produced_at", 4)
    out = merges.stream_upsert(stream, f"{tmp_path}/silver", f"{tmp_path}/ck", ["result_id"], BUSINESS_COLUMNS,
                               _empty_silver(spark, pushed))
    one = push.pushed_results_upsert(spark, sf0001)
    cols = ["result_id", *BUSINESS_COLUMNS, "_row_hash"]
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(out.select(*cols).collect(), key=key) == sorted(one.select(*cols).collect(), key=key)


def test_rows_written_follow_the_batch_and_not_the_table(spark, tmp_path):
    from paddock.streaming import merges

    schema = "id long, value int, _produced_at timestamp, _source_file string, _row_hash string, _processed_at timestamp"
    stamp = __import__("datetime").datetime(2026, 1, 1)
    (tmp_path / "landing").mkdir()
    rows = [[(i, 0, stamp, "a") for i in range(5000)]] + [[(37 * k + i, k, stamp.replace(day=k + 1), "b") for i in range(2)] for k in range(1, 10)]
    spark.conf.set("paddock.buckets", "200")
    try:
        for number, batch in enumerate(rows):
            spark.createDataFrame(batch, "id long, value int, _produced_at timestamp, _source_file string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
            stream = spark.readStream.schema("id long, value int, _produced_at timestamp, _source_file string").parquet(f"{tmp_path}/landing")
            empty = spark.createDataFrame([], schema).drop("_source_file")
            out = merges.stream_upsert(stream, f"{tmp_path}/silver", f"{tmp_path}/ck", ["id"], ["value"], empty)
            written = spark.read.parquet(f"{tmp_path}/silver/rows/{number}").count()
            assert written == 5000 if number == 0 else written < 150
        again = merges.stream_upsert(stream, f"{tmp_path}/silver", f"{tmp_path}/ck", ["id"], ["value"], empty)
    finally:
        spark.conf.unset("paddock.buckets")
    assert sorted(again.collect()) == sorted(out.collect()) and again.count() == 5000
    assert {r.id: r.value for r in again.where("value > 0").collect()} == {r[0]: r[1] for batch in rows[1:] for r in batch}
