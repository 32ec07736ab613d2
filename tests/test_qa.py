"""Question-answering reports against direct Python versions of their rules."""

import pyarrow.parquet as pq

from paddock.jobs import articles, qa
from paddock.plans.qa import NO_ANSWER_NO_RAG, NO_ANSWER_RAG


def test_cite_sources_matches_direct_rules(spark, sf001):
    chunks = {r.chunk_id: (r.title, r.section, r.url) for r in
              articles.chunk_articles(spark, sf001).select("chunk_id", "title", "section", "url").collect()}
    want = {}
    for row in pq.read_table(f"{sf001}/ask_log.parquet").to_pylist():
        seen = []
        for cid in row["retrieved_chunk_ids"] or []:
            src = chunks.get(cid)
            if src and src not in seen:
                seen.append(src)
        ans = row["answer"]
        if ans is None or ans in (NO_ANSWER_RAG, NO_ANSWER_NO_RAG) or not seen:
            cited = ans
        else:
            cited = ans + "\n\nSources:\n" + "\n".join(f"- {t} § {s} ({u})" for t, s, u in seen)
        want[row["request_id"]] = (cited, len(seen))
    got = {r.request_id: (r.cited_answer, r.sources_count) for r in qa.cite_sources(spark, sf001).collect()}
    assert got == want


def test_hit_rates_match_direct_rules(spark, sf001):
    chunks = articles.chunk_articles(spark, sf001)
    questions = spark.read.parquet(f"{sf001}/eval_questions.parquet")
    titles = {r.chunk_id: r.title for r in chunks.select("chunk_id", "title").collect()}
    got = {r.chunk_size: (r.hit_at_5, r.avg_rank_when_hit) for r in qa.retrieval_hit_at_k(spark, sf001).collect()}
    for size in (200, 400):
        hits = {}
        for r in qa.keyword_hits(questions, chunks, size, 5, False).collect():
            hits.setdefault(r.id, []).append((r.rank, titles[r.chunk_id]))
        ranks = []
        answerable = [q for q in questions.collect() if q.answerable]
        for q in answerable:
            found = [rank for rank, t in sorted(hits.get(q.id, [])) if t == q.expected_title]
            ranks.append(found[0] if found else None)
        hit_rate = round(sum(r is not None for r in ranks) / len(ranks), 2)
        found_ranks = [r for r in ranks if r is not None]
        mean_rank = round(sum(found_ranks) / len(found_ranks), 2) if found_ranks else None
        assert got[size] == (hit_rate, mean_rank)


def test_eval_summary_matches_direct_rules(spark, sf001):
    from collections import Counter, defaultdict

    qs = pq.read_table(f"{sf001}/eval_questions.parquet").to_pylist()
    counts = Counter(q["question"] for q in qs)
    by_text = {q["question"]: q for q in qs if counts[q["question"]] == 1}
    hit = {f"rag_{r.chunk_size}": r.hit_at_5 for r in qa.retrieval_hit_at_k(spark, sf001).collect()}
    groups = defaultdict(list)
    for row in pq.read_table(f"{sf001}/ask_log.parquet").to_pylist():
        q = by_text.get(row["question"])
        if q is None:
            continue
        cfg = "no_rag" if not row["use_retrieval"] else f"rag_{row['chunk_size']}"
        groups[cfg].append((row, q))
    want = {}
    for cfg, rows in groups.items():
        def refused(r):
            a = r["answer"]
            return a is not None and (a.startswith(NO_ANSWER_RAG) or a.startswith(NO_ANSWER_NO_RAG))
        un = [refused(r) for r, q in rows if not q["answerable"]]
        an = [refused(r) for r, q in rows if q["answerable"]]
        mean = lambda xs: round(sum(xs) / len(xs), 2) if xs else None
        pt = [r["prompt_tokens"] for r, _ in rows if r["prompt_tokens"] is not None]
        lat = [r["latency_ms"] for r, _ in rows if r["latency_ms"] is not None]
        want[cfg] = (hit.get(cfg), mean(un), mean(an), mean(pt), mean(lat))
    got = {r.config: (r.hit_at_5, r.honest_refusals, r.false_refusals, r.avg_prompt_tokens, r.avg_latency_ms)
           for r in qa.eval_summary(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for cfg in want:
        for g, w in zip(got[cfg], want[cfg]):
            assert (g is None and w is None) or abs(g - w) <= 0.0100001


def test_secured_board_is_the_board_restricted_to_visible_rows(spark, sf001):
    from paddock.jobs import governance, star

    user = "viewer.t9@racing.example.com"
    visible = {r.result_id for r in governance.row_filter(spark, sf001, user).collect()}
    board = {r.result_id: (r.driver_id, r.season_year, r.season_round, r.constructor_name, r.points, r.cumulative_points)
             for r in star.race_results_board(spark, sf001).collect()}
    got = {r.result_id: (r.driver_id, r.season_year, r.season_round, r.constructor_name, r.points, r.cumulative_points)
           for r in governance.secured_race_results(spark, sf001, user).collect()}
    assert visible and got == {k: v for k, v in board.items() if k in visible}
    assert governance.secured_race_results(spark, sf001, "nobody@example.com").count() == 0


def test_column_mask_for_admin_and_viewer(spark, sf001):
    import datetime as dt

    from paddock.jobs import governance, star

    dims = {(r.driver_id, r.valid_from): r.date_of_birth for r in star.dim_driver(spark, sf001).collect()}
    admin = {(r.driver_id, r.valid_from): r.date_of_birth
             for r in governance.column_mask(spark, sf001, " ADMIN.ONE@racing.example.com ").collect()}
    viewer = {(r.driver_id, r.valid_from): r.date_of_birth
              for r in governance.column_mask(spark, sf001, "viewer.t9@racing.example.com").collect()}
    assert admin == dims
    assert viewer == {k: (dt.date(v.year, 1, 1) if v else None) for k, v in dims.items()}
