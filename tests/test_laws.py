"""Invariants of the operators on small rows built here, including odd rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.operators import changes as ch
from paddock.operators import security
from paddock.operators.keys import latest_per_key
from paddock.operators.merge import hash_guarded_upsert, merge_counts, scd1_upsert
from paddock.operators.scd import scd2_from_sequence, scd2_tracked_merge

T0 = dt.datetime(2026, 1, 1)


def ts(h):
    return T0 + dt.timedelta(hours=h)


def test_latest_per_key_keeps_null_keys_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (None, 5, "x"), (None, 5, "x")], "k int, o int, v string")
    got = sorted(latest_per_key(df, "k", "o", keep_null_keys=True).collect(), key=lambda r: (r.k is None, r.v))
    assert [(r.k, r.o, r.v) for r in got] == [(1, 2, "c"), (None, 5, "x"), (None, 5, "x")]


def test_scd2_history_collapses_repeats_and_never_overlaps(spark):
    rows = [(1, "a", ts(0), "f1"), (1, "a", ts(1), "f2"), (1, None, ts(2), "f3"), (1, "b", ts(3), "f4"),
            (1, "b", ts(3), "f0"), (2, "z", ts(5), "f9")]
    df = spark.createDataFrame(rows, "k int, v string, t timestamp, _source_file string")
    h = sorted(scd2_from_sequence(df, ["k"], "t", ["v"]).collect(), key=lambda r: (r["k"], r["__START_AT"]))
    assert [(r["k"], r["v"], r["__START_AT"], r["__END_AT"]) for r in h] == [
        (1, "a", ts(0), ts(2)), (1, None, ts(2), ts(3)), (1, "b", ts(3), None), (2, "z", ts(5), None)]


def test_tracked_merge_ignores_untracked_changes(spark):
    rows = [(1, 5, "x", ts(0), "f"), (1, 5, "y", ts(1), "f"), (1, 7, "y", ts(2), "f"), (1, None, "y", ts(3), "f")]
    df = spark.createDataFrame(rows, "k int, n int, name string, t timestamp, _source_file string")
    got = sorted(scd2_tracked_merge(df, ["k"], "t", ["n"], ["name"]).collect(), key=lambda r: r.valid_from)
    assert [(r.n, r.name, r.valid_from, r.valid_to, r.is_active) for r in got] == [
        (5, "x", ts(0), ts(2), False), (7, "y", ts(2), ts(3), False), (None, "y", ts(3), None, True)]
    assert sum(r.is_active for r in got) == 1


FEED = "CustomerID bigint, FirstName string, _change_type string, _commit_version bigint, _commit_timestamp timestamp"


def feed_rows():
    return [
        (1, "a", "insert", 1, ts(1)), (2, "b", "insert", 1, ts(1)),
        (1, "a", "update_preimage", 2, ts(2)), (1, "a", "update_postimage", 2, ts(2)),  # no-op update
        (2, "b", "delete", 2, ts(2)),
        (1, "a", "update_preimage", 3, ts(3)), (1, "A", "update_postimage", 3, ts(3)),  # case change
        (2, "b2", "insert", 3, ts(3)), (3, None, "insert", 3, ts(3)),
        (3, None, "update_preimage", 4, ts(4)), (3, "c", "update_postimage", 4, ts(4)),
        (1, "A", "delete", 4, ts(4)),
    ]


def _history(spark, rows, upto_steps):
    feed = spark.createDataFrame(rows, FEED)
    snap = ch.snapshot_as_of(feed, ["CustomerID"], ["FirstName"], 1)
    hist = snap.select("CustomerID", "FirstName", F.lit(ts(1)).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    last = 1
    for upto in upto_steps:
        window = feed.where((F.col("_commit_version") > last) & (F.col("_commit_version") <= upto))
        hist = ch.apply_change_sequence(hist, window, ["CustomerID"], ["FirstName"])
        hist = spark.createDataFrame(hist.collect(), hist.schema)
        last = upto
    return sorted(hist.collect(), key=lambda r: (r.CustomerID, r.valid_from))


def test_change_sequence_in_one_run_equals_one_run_per_version(spark):
    one_by_one = _history(spark, feed_rows(), [2, 3, 4])
    all_at_once = _history(spark, feed_rows(), [4])
    assert one_by_one == all_at_once
    by_key = {}
    for r in all_at_once:
        by_key.setdefault(r.CustomerID, []).append(r)
    for rs in by_key.values():
        for a, b in zip(rs, rs[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
    open_rows = {(r.CustomerID, r.FirstName) for r in all_at_once if r.valid_to is None}
    feed = spark.createDataFrame(feed_rows(), FEED)
    snap = {(r.CustomerID, r.FirstName) for r in ch.snapshot_as_of(feed, ["CustomerID"], ["FirstName"], 4).collect()}
    assert open_rows == snap == {(2, "b2"), (3, "c")}
    one = [r for r in all_at_once if r.CustomerID == 1]
    assert [(r.FirstName, r.valid_from, r.valid_to) for r in one] == [
        ("a", ts(1), ts(3)), ("A", ts(3) + dt.timedelta(seconds=1), ts(4))]


def test_change_feed_applied_to_before_gives_after(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "CustomerID bigint, FirstName string")
    b = spark.createDataFrame([(1, "x"), (2, "Y"), (4, "n"), (3, "z")], "CustomerID bigint, FirstName string")
    feed = ch.change_feed(a, b, ["CustomerID"], ["FirstName"], 7, ts(7)).collect()
    state = {r.CustomerID: r.FirstName for r in a.collect()}
    for r in feed:
        if r._change_type == "delete":
            state.pop(r.CustomerID)
        elif r._change_type in ("insert", "update_postimage"):
            state[r.CustomerID] = r.FirstName
    assert state == {r.CustomerID: r.FirstName for r in b.collect()}
    assert {r._change_type for r in feed} == {"insert", "update_preimage", "update_postimage"}


PUSH = "result_id bigint, points double, status int, _produced_at timestamp, _source_file string"


def _empty_target(spark):
    return spark.createDataFrame([], "result_id bigint, points double, status int, _produced_at timestamp, _row_hash string, _processed_at timestamp")


def test_hash_guarded_upsert_ignores_resends_and_stale_retries(spark):
    first = spark.createDataFrame([(1, 10.0, 1, ts(1), "a.csv"), (2, 0.5, None, ts(1), "a.csv")], PUSH)
    t1 = hash_guarded_upsert(_empty_target(spark), first, ["result_id"], ["points", "status"], processed_at=ts(9))
    resend = spark.createDataFrame([(1, 10.0, 1, ts(5), "b.csv"), (2, 0.5, None, ts(5), "b.csv")], PUSH)
    t2 = hash_guarded_upsert(t1, resend, ["result_id"], ["points", "status"], processed_at=ts(9))
    assert merge_counts(t1, t2, ["result_id"], ["_processed_at"]).first().asDict() == {"inserted": 0, "updated": 0}
    stale = spark.createDataFrame([(1, 99.0, 1, ts(0), "old.csv")], PUSH)
    t3 = hash_guarded_upsert(t2, stale, ["result_id"], ["points", "status"], processed_at=ts(9))
    assert {r.result_id: r.points for r in t3.collect()} == {1: 10.0, 2: 0.5}
    fix = spark.createDataFrame([(2, 1.5, 3, ts(6), "fix.csv")], PUSH)
    t4 = hash_guarded_upsert(t3, fix, ["result_id"], ["points", "status"], processed_at=ts(9))
    assert merge_counts(t3, t4, ["result_id"], ["_processed_at"]).first().asDict() == {"inserted": 0, "updated": 1}


def test_scd1_upsert_is_idempotent(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    s = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    once = scd1_upsert(t, s, ["k"])
    twice = scd1_upsert(once, s, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted([(1, "a"), (2, "B"), (3, "c")])


def test_row_filter_and_mask(spark):
    # invented users and teams for the test
    roles = spark.createDataFrame([
        (" Boss@X.com", "admin", None), ("v@x.com", "constructor_viewer", 6), ("v@x.com", "constructor_viewer", 6),
        ("v@x.com", "constructor_viewer", 9), ("n@x.com", "constructor_viewer", None), ("g@x.com", "guest", None),
    ], "user_email string, role string, constructor_id bigint")
    fact = spark.createDataFrame([(1, 6), (2, 9), (3, 7), (4, None)], "result_id int, constructor_id bigint")
    seen = lambda u: sorted(r.result_id for r in security.row_filter(fact, roles, u).collect())
    assert seen("boss@x.com") == [1, 2, 3, 4]
    assert seen("v@x.com") == [1, 2]
    assert seen("n@x.com") == seen("g@x.com") == seen("nobody@x.com") == []
    d = spark.createDataFrame([(1, dt.date(1990, 5, 6)), (2, None)], "id int, dob date")
    masked = {r.id: r.dob for r in security.column_mask(d, roles, "v@x.com", "dob").collect()}
    assert masked == {1: dt.date(1990, 1, 1), 2: None}
    clear = {r.id: r.dob for r in security.column_mask(d, roles, "BOSS@x.com ", "dob").collect()}
    assert clear == {1: dt.date(1990, 5, 6), 2: None}


def test_every_row_without_a_key_is_kept(spark):
    rows = [(None, 1, "x"), (None, 1, "x"), (None, 2, None), (7, 1, "old"), (7, 2, "new"), (7, 2, "new")]
    found = latest_per_key(spark.createDataFrame(rows, "k int, t int, v string").repartition(4), "k", "t", keep_null_keys=True)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, 1, "x"), (None, 1, "x"), (None, 2, None), (7, 2, "new")], key=str)
    assert "monotonically" not in found._jdf.queryExecution().toString()


def test_scoped_sync_merge_only_touches_batch_scopes(spark):
    schema = "chunk_id string, page_id int, chunk_text string, rev int, stamp int"
    target = spark.createDataFrame([("1_a", 1, "x", 1, 0), ("1_b", 1, "y", 1, 0), ("2_a", 2, "z", 1, 0), ("3_a", 3, "w", 1, 0)], schema)
    source = spark.createDataFrame([("1_a", 1, "x", 1, 5), ("1_c", 1, "new", 2, 5), (None, 3, None, None, None)], schema)
    got = sorted((r.chunk_id, r.stamp) for r in
                 __import__("paddock.operators.merge", fromlist=["x"]).scoped_sync_merge(
                     target, source, ["chunk_id"], ["page_id"], ["chunk_text", "rev"]).collect())
    # 1_a unchanged keeps its stamp, 1_b deleted, 1_c inserted, page 2 untouched, page 3 cleared
    assert got == [("1_a", 0), ("1_c", 5), ("2_a", 0)]


def test_page_responses_with_text_are_found(spark):
    from paddock.plans.articles import PAGE_RESPONSE, page_responses

    # made-up API responses for the test
    bodies = [
        '{"source_file": "a", "response": {"query": {"pages": [{"pageid": 10, "title": "A", "extract": "first", "revisions": [{"revid": 5}]}]}}}',
        '{"source_file": "b", "response": {"query": {"pages": [{"pageid": 11, "title": "B", "extract": " \\u00a0\\r\\n", "revisions": [{"revid": 6}]}]}}}',
        '{"source_file": "c", "response": {"query": {"pages": [{"title": "C", "missing": true}]}}}',
        '{"source_file": "d", "response": {"query": {"pages": [{"pageid": 12, "title": "D", "extract": ""}]}}}',
        '{"source_file": "e", "response": {"query": {"pages": []}}}',
        "not json",
    ]
    raw = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.from_json("body", PAGE_RESPONSE).alias("r")).select("r.*")
    pages, missing = page_responses(raw)
    assert [(r.page_id, r.revision_id, r.text) for r in pages.collect()] == [(10, 5, "first"), (11, 6, " \u00a0\r\n")]
    assert sorted(str(r._source_file) for r in missing.collect()) == ["None", "c", "d", "e"]


def test_index_sync_embeds_only_new_or_changed_and_drops_removed(spark, tmp_path):
    from paddock.jobs.qa import sync_index

    schema = "chunk_id string, chunk_size int, page_id bigint, category string, chunk_text string"
    first = spark.createDataFrame([("a", 400, 1, "team", "x"), ("b", 400, 1, "team", "y"), ("c", 400, 2, None, "z")], schema)
    mark = lambda v: (lambda text: F.array(F.lit(v).cast("float")))
    sync_index(first, str(tmp_path), mark(1.0))
    second = spark.createDataFrame([("a", 400, 1, "team", "x"), ("b", 400, 1, "team", "y2"), ("d", 400, 3, "team", "w")], schema)
    out = {r.chunk_id: r.embedding[0] for r in sync_index(second, str(tmp_path), mark(2.0)).collect()}
    assert out == {"a": 1.0, "b": 2.0, "d": 2.0}
