"""Long texts are shuffled only if a join or an aggregation needs them."""

import pytest

from paddock import tables
from paddock.operators.keys import with_candidates
from paddock.plans import articles, qa


@pytest.fixture
def no_small_joins(spark):
    """Joins as they are with tables too large to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df) -> list:
    """The shuffles in the plan of ``df``, which has been collected."""
    found, left = [], [df._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        kind = node.nodeName()
        if kind == "AdaptiveSparkPlan":
            left.append(node.executedPlan())
        elif "QueryStage" in kind:
            left.append(node.plan())
        elif kind == "Exchange":
            found.append(node)
        left += [node.children().apply(i) for i in range(node.children().size())]
    return found


def shuffled_rows(df) -> list[int]:
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles(df)]


def chunk_table(spark):
    rows = [(f"{i}_200_0000", f"Page {i}", "Introduction", f"text {i}") for i in range(300)]
    return spark.createDataFrame(rows, "chunk_id string, title string, section string, chunk_text string")


def test_candidates_are_all_wanted_rows_and_few_others(spark):
    rows = spark.createDataFrame([(i % 500, None if i % 7 == 0 else i) for i in range(1000)], "a long, b long")
    wanted = rows.where("a < 20")
    kept = with_candidates(rows, wanted.union(wanted), ["a", "b"])
    assert kept.columns == ["a", "b"]
    assert sorted(map(str, kept.collect())) == sorted(map(str, wanted.collect()))
    assert with_candidates(rows, wanted.limit(0), "a").isEmpty()


def test_texts_of_older_revisions_are_not_shuffled(spark, monkeypatch):
    shuffled = []
    monkeypatch.setattr(tables, "by_key", lambda df, *cols, by_key=tables.by_key: shuffled.append(df) or by_key(df, *cols))
    rows = [(page, revision, f"text {revision} of {page}") for page in range(40) for revision in range(page % 5 + 1)]
    # One page has two texts under its newest revision, another one has no revision number.
    rows += [(4, 4, "a later text"), (40, None, "unnumbered")]
    newest = articles.newest_stored_revisions(spark.createDataFrame(rows, "page_id long, revision_id long, text string")).collect()
    want = {page: (page % 5, f"text {page % 5} of {page}") for page in range(40)} | {40: (None, "unnumbered")}
    assert {r.page_id: (r.revision_id, r.text) for r in newest} == want and len(newest) == 41
    assert [df.count() for df in shuffled] == [42]


def test_prompts_shuffle_only_the_chunks_they_quote(spark, no_small_joins):
    questions = spark.createDataFrame([("a", "who?"), ("b", "what?")], "id string, question string")
    hits = spark.createDataFrame([("a", "7_200_0000", 1), ("a", "9_200_0000", 2)], "id string, chunk_id string, rank int")
    prompts = qa.build_prompts(questions, {200: hits}, chunk_table(spark))
    got = {(r.id, r.config): r.user_message for r in prompts.collect()}
    assert got == {
        ("a", "no_rag"): "who?", ("b", "no_rag"): "what?", ("b", "rag_200"): None,
        ("a", "rag_200"): "Context:\n[1] Page 7 at Introduction\ntext 7\n\n[2] Page 9 at Introduction\ntext 9\n\nQuestion: who?",
    }
    assert 0 < max(shuffled_rows(prompts)) < 10


def test_hit_rates_shuffle_only_the_titles_of_hits(spark, no_small_joins):
    questions = spark.createDataFrame([("a", "Page 9", True), ("b", "Page 1", True)], "id string, expected_title string, answerable boolean")
    hits = spark.createDataFrame([("a", "7_200_0000", 1), ("a", "9_200_0000", 2)], "id string, chunk_id string, rank int")
    rates = qa.hit_at_k(questions, hits, chunk_table(spark))
    assert [tuple(r) for r in rates.collect()] == [(0.5, 2.0)]
    assert 0 < max(shuffled_rows(rates)) < 10


def test_refusals_are_counted_without_shuffling_answers(spark, no_small_joins):
    questions = spark.createDataFrame([("a", "who?", True, "he"), ("b", "what?", False, "-")], "id string, question string, answerable boolean, expected_answer string")
    answers = [("who?", "She did."), ("who?", "I don't know. Maybe he."), ("what?", qa.NO_ANSWER_RAG), ("what?", None), ("why?", "Because.")]
    log = spark.createDataFrame([(*row, True, 200, 10, 5.0) for row in answers], "question string, answer string, use_retrieval boolean, chunk_size int, prompt_tokens int, latency_ms double")
    rates = spark.createDataFrame([("rag_200", 0.5)], "config string, hit_at_5 double")
    summary = qa.eval_summary(qa.matched_log(log, questions), rates)
    assert [tuple(r) for r in summary.collect()] == [("rag_200", 0.5, 0.5, 0.5, 10.0, 5.0)]
    sent = [node.output().toString() for node in shuffles(summary)]
    assert any("question#" in columns for columns in sent) and not any("answer#" in columns.replace("expected_answer#", "") for columns in sent)
