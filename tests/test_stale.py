"""Stale answers and checked gold rows against computing them directly."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.jobs.articles import stale_answers
from paddock.jobs.quality import gold_declarative_checks, gold_invalid_rows
from paddock.operators import quality as q
from paddock.plans import articles
from paddock.tables import load


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stale_answers_equal_chunking_at_every_request(spark, name):
    folder = f"{os.environ['TEST_DATA_DIR']}/{name}"
    revisions, log = load(spark, folder, "article_revisions"), load(spark, folder, "ask_log").where("size(retrieved_chunk_ids) > 0").collect()
    landed = sorted({r[0] for r in revisions.select("_ingested_at").distinct().collect()})

    def chunks_at(count):
        known = articles.newest_revisions(revisions.where(F.col("_ingested_at") <= F.lit(landed[count - 1])))
        return {r.chunk_id: r.chunk_text for r in articles.chunk_pages(known).select("chunk_id", "chunk_text").collect()}

    present, earlier, expected = chunks_at(len(landed)), {0: {}}, set()
    # Requests are dated between few landings; each state is chunked once.
    for row in log:
        count = sum(t <= row.requested_at for t in landed)
        if count not in earlier:
            earlier[count] = chunks_at(count)
        ids = [i for i in set(row.retrieved_chunk_ids) if i in earlier[count]]
        changed, removed = sum(i in present and present[i] != earlier[count][i] for i in ids), sum(i not in present for i in ids)
        if changed or removed:
            expected.add((row.request_id, changed, removed))
    assert {tuple(r) for r in stale_answers(spark, folder).collect()} == expected


def test_late_older_revisions_and_copies_change_no_answer(spark):
    def revision(number, text, minute, file):
        return (1, "T", "general", "u", number, "x", text, file, f"2026-01-01 00:{minute:02}:00")

    schema = "page_id long, title string, category string, url string, revision_id long, fetched_at string, text string, _source_file string, _ingested_at string"
    rows = [revision(5, "One passage.", 0, "a"), revision(7, "Another passage.", 10, "b"), revision(6, "Older.", 20, "c"), revision(7, "Another passage.", 30, "d")]
    log = spark.createDataFrame([("early", 5, ["1_200_0000", "1_200_0009", None]), ("late", 15, ["1_200_0000"]), ("none", 5, [])], "request_id string, minute int, retrieved_chunk_ids array<string>")
    log = log.withColumn("requested_at", F.timestamp_seconds(1767225600 + 60 * F.col("minute")))
    revisions = spark.createDataFrame(rows, schema).withColumn("_ingested_at", F.col("_ingested_at").cast("timestamp"))
    assert [tuple(r) for r in articles.stale_answers(log, revisions).collect()] == [("early", 1, 0)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_flagged_gold_rows_agree_with_the_counts_per_check(spark, tmp_path, name):
    folder = f"{os.environ['TEST_DATA_DIR']}/{name}"
    found = gold_invalid_rows(spark, folder, str(tmp_path)).checkpoint()
    counted = {(r.table_name, r["check"]): r["count"] for r in found.select("table_name", F.explode(F.concat("errors", "warnings")).alias("check")).groupBy("table_name", "check").count().collect()}
    report = gold_declarative_checks(spark, folder).collect()
    assert counted == {(r.table_name, r.check_name): r.failing_rows for r in report if r.failing_rows}
    for table in {r.table_name for r in report}:
        invalid = spark.read.parquet(f"{tmp_path}/invalid/{table}").count()
        assert invalid == found.where((F.col("table_name") == table) & (F.size("errors") > 0)).count()


def test_rows_of_repeated_value_sets_fail_and_warnings_stay_valid(spark):
    rows = spark.createDataFrame([(1, 1), (1, 1), (2, None), (2, None), (3, 200), (4, 5)], "id int, lat int")
    valid, invalid = q.split_checked(q.apply_checks(rows, [q.is_unique(["id", "lat"]), q.is_latitude("lat")]))
    assert sorted(tuple(r) for r in valid.collect()) == [(3, 200), (4, 5)]
    assert sorted((r.id, tuple(r._errors), tuple(r._warnings)) for r in invalid.collect()) == [(1, ("is_unique:id,lat",), ())] * 2 + [(2, ("is_unique:id,lat",), ("is_latitude:lat",))] * 2
