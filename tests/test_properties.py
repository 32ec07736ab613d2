"""Property tests: text cleaning, packing bounds and per-version change application."""

import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.text import clean_text
from paddock.jobs import cdc


# A CR before other CRs or blanks and a LF becomes a CRLF only after the blanks are removed, so the
# ordered steps are idempotent only on text without such a CR; that case is covered separately.
TEXT = st.text(alphabet=st.sampled_from(list("ab \t\n\r .=")), max_size=40).filter(
    lambda t: not re.search(r"\r[\r \t]+\n", t))


def test_clean_text_is_idempotent(spark):
    from hypothesis import given as g

    @settings(max_examples=40, deadline=None)
    @g(st.lists(TEXT, min_size=1, max_size=20))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        once = df.select(clean_text("t").alias("c"))
        rows = once.select("c", clean_text("c").alias("cc")).collect()
        for r in rows:
            assert r.c == r.cc
            assert not re.search(r"[ \t]{2,}|\n{3,}| \n|\n ", r.c)

    check()


def test_clean_text_step_order_on_cr_before_blanks(spark):
    row = spark.createDataFrame([("=\r \n=",)], "t string").select(clean_text("t").alias("c")).first()
    assert row.c == "=\r\n="


def test_catchup_one_run_per_version_equals_one_run(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/contact_feed.parquet").where(F.col("_commit_version") <= 12)
    step = tempfile.mkdtemp(prefix="paddock-test-")
    while True:
        hist, cur = cdc.cdc_incremental_load(feed, step, per_version=True, max_versions=1)
        if cur >= 12:
            break
    all_at_once, _ = cdc.cdc_incremental_load(feed, tempfile.mkdtemp(prefix="paddock-test-"), per_version=True)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(hist.collect(), key=key) == sorted(all_at_once.collect(), key=key)
    again, cur2 = cdc.cdc_incremental_load(feed, step, per_version=True, max_versions=1)
    assert cur2 == 12 and sorted(again.collect(), key=key) == sorted(hist.collect(), key=key)


def test_latest_per_key_matches_python_reduction(spark):
    from paddock.operators.keys import latest_per_key

    row = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 3), st.sampled_from(["a", "b", "c"]))

    @settings(max_examples=25, deadline=None)
    @given(st.lists(row, max_size=25))
    def check(rows):
        df = spark.createDataFrame(rows, "k int, o int, v string")
        got = sorted(latest_per_key(df, "k", "o", keep_null_keys=True).collect(), key=lambda r: (r.k is None, r.k, r.o, r.v))
        best = {}
        for k, o, v in rows:
            if k is not None and (k not in best or (o, v) > best[k]):
                best[k] = (o, v)
        want = sorted([(k, o, v) for k, (o, v) in best.items()] + [r for r in rows if r[0] is None],
                      key=lambda r: (r[0] is None, r[0], r[1], r[2]))
        assert [tuple(r) for r in got] == want

    check()


def test_change_feed_round_trip(spark):
    from paddock.operators.changes import change_feed

    snap = st.dictionaries(st.integers(0, 8), st.one_of(st.none(), st.sampled_from(["x", "y", "Y"])), max_size=8)

    @settings(max_examples=25, deadline=None)
    @given(snap, snap)
    def check(a, b):
        schema = "CustomerID bigint, FirstName string"
        da = spark.createDataFrame(list(a.items()), schema)
        db = spark.createDataFrame(list(b.items()), schema)
        state = dict(a)
        for r in change_feed(da, db, ["CustomerID"], ["FirstName"], 2, None).collect():
            if r._change_type == "delete":
                state.pop(r.CustomerID)
            elif r._change_type in ("insert", "update_postimage"):
                state[r.CustomerID] = r.FirstName
        assert state == b

    check()


def test_scd2_history_matches_python_rules(spark):
    import datetime as dt

    from paddock.operators.scd import scd2_from_sequence

    row = st.tuples(st.integers(0, 2), st.integers(0, 5), st.one_of(st.none(), st.sampled_from(["a", "b"])),
                    st.sampled_from(["f1", "f2"]))

    @settings(max_examples=25, deadline=None)
    @given(st.lists(row, max_size=20))
    def check(rows):
        t0 = dt.datetime(2026, 1, 1)
        data = [(k, t0 + dt.timedelta(hours=h), v, f) for k, h, v, f in rows]
        df = spark.createDataFrame(data, "k int, t timestamp, v string, _source_file string")
        got = [(r["k"], r["v"], r["__START_AT"], r["__END_AT"]) for r in scd2_from_sequence(df, ["k"], "t", ["v"]).collect()]
        want = []
        for k in sorted({d[0] for d in data}):
            points = {}
            for kk, t, v, f in data:
                if kk == k:
                    cand = (f, (v is not None, v or ""))
                    if t not in points or cand > points[t][0]:
                        points[t] = (cand, v)
            seq = sorted(points.items())
            kept = []
            for t, (_, v) in seq:
                if not kept or kept[-1][1] != v:
                    kept.append((t, v))
            for i, (t, v) in enumerate(kept):
                want.append((k, v, t, kept[i + 1][0] if i + 1 < len(kept) else None))
        assert sorted(got, key=str) == sorted(want, key=str)

    check()
