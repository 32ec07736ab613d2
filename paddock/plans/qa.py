"""Question answering over chunks: prompts, answers, citations, logs and evaluation."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.text import strip_ws, terms
from paddock.operators.keys import with_candidates

register_pickle_by_value(sys.modules[__name__])

# Fixed replies of the assistant when it cannot answer: with retrieval, and without.
NO_ANSWER_RAG = "I don't know based on the available articles."
NO_ANSWER_NO_RAG = "I don't know."
CONFIGS = ["no_rag", "rag_200", "rag_400"]


def context_block(rank: Column, title: Column, section: Column, text: Column) -> Column:
    return F.concat(F.lit("["), rank.cast("string"), F.lit("] "), title, F.lit(" at "), section, F.lit("\n"), text)


def build_prompts(questions: DataFrame, hits_by_size: dict[int, DataFrame], chunks: DataFrame) -> DataFrame:
    """(id, config, user_message, chunk_ids): the bare question, or numbered context blocks.

    ``hits_by_size`` maps a chunk size to (id, chunk_id, rank) hits. A rag
    configuration without hits has a NULL message and empty ``chunk_ids``.
    """
    info = chunks.select("chunk_id", "title", "section", "chunk_text")
    out = [questions.select("id", F.lit("no_rag").alias("config"), F.col("question").alias("user_message"),
                            F.array().cast("array<string>").alias("chunk_ids"))]
    for size, hits in hits_by_size.items():
        h = hits.join(with_candidates(info, hits, "chunk_id"), "chunk_id", "inner")
        blocks = h.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
            "rank", "chunk_id", context_block(F.col("rank"), F.col("title"), F.col("section"), F.col("chunk_text")).alias("block")
        ))).alias("hits"))
        q = questions.select("id", "question").join(blocks, "id", "left")
        msg = F.concat(
            F.lit("Context:\n"), F.array_join(F.transform("hits", lambda x: x["block"]), "\n\n"),
            F.lit("\n\nQuestion: "), F.col("question"),
        )
        out.append(q.select(
            "id", F.lit(f"rag_{size}").alias("config"),
            F.when(F.size("hits") > 0, msg).alias("user_message"),
            F.coalesce(F.transform("hits", lambda x: x["chunk_id"]), F.array().cast("array<string>")).alias("chunk_ids"),
        ))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


Generator = Callable[[str, str], tuple[str, int, int]]


def extractive_answer(user_message: str, config: str) -> tuple[str, int, int]:
    """Default offline model: the context sentence sharing most words with the question.

    It replies with the fixed refusal when no sentence shares a word. Token
    counts are word-based estimates. Swap in a real model through ``generate``.
    """
    import re

    refusal = NO_ANSWER_NO_RAG if config == "no_rag" else NO_ANSWER_RAG
    prompt_tokens = round(len(user_message.split()) / 0.75)
    if "\n\nQuestion: " not in user_message:
        return refusal, prompt_tokens, round(len(refusal.split()) / 0.75)
    context, question = user_message.rsplit("\n\nQuestion: ", 1)
    qwords = set(re.findall(r"\w+", question.lower()))
    best, best_score = None, 0
    for line in context.split("\n"):
        if line.startswith("[") or not line.strip():
            continue
        body = line.split(": ", 1)[-1]
        for sent in re.split(r"(?<=[.!?])\s+", body):
            score = len(qwords & set(re.findall(r"\w+", sent.lower())))
            if score > best_score:
                best, best_score = sent.strip(), score
    answer = best if best else refusal
    return answer, prompt_tokens, round(len(answer.split()) / 0.75)


def batch_answer(prompts: DataFrame, generate: Generator = extractive_answer) -> DataFrame:
    """Answer every prompt on the executors; a NULL rag prompt is refused without a call."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers, pt, ct, lat = [], [], [], []
            for msg, cfg in zip(pdf["user_message"], pdf["config"]):
                if msg is None:
                    answers.append(NO_ANSWER_RAG); pt.append(0); ct.append(0); lat.append(0.0)
                    continue
                t0 = time.perf_counter()
                a, p, c = generate(msg, cfg)
                lat.append((time.perf_counter() - t0) * 1000.0)
                answers.append((a or "").strip()); pt.append(int(p)); ct.append(int(c))
            yield pd.DataFrame({"id": pdf["id"], "config": pdf["config"], "chunk_ids": pdf["chunk_ids"],
                                "answer": answers, "prompt_tokens": pt, "completion_tokens": ct, "latency_ms": lat})

    schema = ("id string, config string, chunk_ids array<string>, answer string, prompt_tokens int, "
              "completion_tokens int, latency_ms double")
    return prompts.select("id", "config", "user_message", "chunk_ids").mapInPandas(run, schema)


def last_user_message(turns: DataFrame) -> DataFrame:
    """Per conversation, the latest non-blank user turn (ties: greatest text), stripped."""
    u = turns.where((F.col("role") == "user") & F.col("text").isNotNull() & (strip_ws("text") != ""))
    best = u.groupBy("conv_id").agg(F.max(F.struct("turn", "text")).alias("m"))
    return best.select("conv_id", F.col("m.turn").alias("turn"), strip_ws(F.col("m.text")).alias("text"))


def conversations_without_user_message(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id").distinct().join(last_user_message(turns).select("conv_id"), "conv_id", "left_anti")


def is_refusal_exact(c: Column) -> Column:
    return c.isin(NO_ANSWER_RAG, NO_ANSWER_NO_RAG)


def is_refusal_prefix(c: Column) -> Column:
    return F.coalesce(c.startswith(NO_ANSWER_RAG) | c.startswith(NO_ANSWER_NO_RAG), F.lit(False))


def cite_sources(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each answer with a sources list from its retrieved chunks, in first-seen order."""
    ids = log.select("request_id", F.posexplode("retrieved_chunk_ids").alias("pos", "chunk_id"))
    src = ids.join(chunks.select("chunk_id", "title", "section", "url"), "chunk_id", "inner")
    first = src.groupBy("request_id", "title", "section", "url").agg(F.min("pos").alias("pos"))
    per_req = first.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("pos", "title", "section", "url"))).alias("s"))
    j = log.select("request_id", "answer").join(per_req, "request_id", "left")
    n = F.coalesce(F.size("s"), F.lit(0))
    lines = F.transform("s", lambda x: F.concat(F.lit("- "), x["title"], F.lit(" § "), x["section"], F.lit(" ("), x["url"], F.lit(")")))
    cited = F.concat(F.col("answer"), F.lit("\n\nSources:\n"), F.array_join(lines, "\n"))
    plain = F.col("answer").isNull() | is_refusal_exact(F.col("answer")) | (n == 0)
    return j.select("request_id", F.when(plain, F.col("answer")).otherwise(cited).alias("cited_answer"),
                    n.cast("int").alias("sources_count"))


def qa_log_usage(log: DataFrame) -> DataFrame:
    return log.groupBy("use_retrieval").agg(
        F.count(F.lit(1)).alias("requests"),
        F.round(F.avg("prompt_tokens"), 0).cast("double").alias("avg_prompt_tokens"),
        F.round(F.avg("completion_tokens"), 0).cast("double").alias("avg_completion_tokens"),
        F.round(F.avg("latency_ms"), 0).cast("double").alias("avg_latency_ms"),
    )


def recent_requests(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest requests (a top-n, not a full sort)."""
    top = log.orderBy(F.desc("requested_at"), F.desc("request_id")).limit(n)
    return top.select(
        "request_id", "requested_at", "question", "category_filter", "use_retrieval",
        F.when(F.col("retrieved_chunk_ids").isNotNull(), F.size("retrieved_chunk_ids")).cast("int").alias("chunks"),
        F.substring("answer", 1, 120).alias("answer_preview"), "latency_ms",
    )


def hit_at_k(questions: DataFrame, hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """One row: share of answerable questions whose expected title is among the hits, and mean first rank."""
    ans = questions.where(F.col("answerable")).select("id", "expected_title")
    titled = hits.join(with_candidates(chunks.select("chunk_id", "title"), hits, "chunk_id"), "chunk_id", "inner")
    match = titled.join(ans, "id").where(F.col("title") == F.col("expected_title")).groupBy("id").agg(F.min("rank").alias("first"))
    j = ans.join(match, "id", "left")
    return j.agg(
        F.bround(F.avg(F.when(F.col("first").isNotNull(), 1.0).otherwise(0.0)), 2).alias("hit_at_5"),
        F.bround(F.avg("first"), 2).alias("avg_rank_when_hit"),
    )


def matched_log(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Log rows matched to questions by exact text; texts shared by several questions are left out.

    ``refused`` (1.0 or 0.0) is set before the join, so reports that only count refusals don't shuffle the answers.
    """
    uniq = questions.groupBy("question").agg(F.count(F.lit(1)).alias("n"), F.first("id").alias("qid"),
                                              F.first("answerable").alias("answerable"),
                                              F.first("expected_answer").alias("expected_answer")).where("n = 1")
    cfg = F.when(~F.col("use_retrieval"), F.lit("no_rag")).otherwise(F.concat(F.lit("rag_"), F.col("chunk_size").cast("string")))
    refused = F.when(is_refusal_prefix(F.col("answer")), 1.0).otherwise(0.0)
    return log.withColumn("refused", refused).join(uniq.drop("n"), "question", "inner").withColumn("config", cfg)


def eval_summary(matched: DataFrame, hit_rates: DataFrame) -> DataFrame:
    g = matched.groupBy("config").agg(
        F.bround(F.avg(F.when(~F.col("answerable"), F.col("refused"))), 2).alias("honest_refusals"),
        F.bround(F.avg(F.when(F.col("answerable"), F.col("refused"))), 2).alias("false_refusals"),
        F.bround(F.avg("prompt_tokens"), 2).alias("avg_prompt_tokens"),
        F.bround(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
    )
    return g.join(hit_rates, "config", "left").select(
        "config", "hit_at_5", "honest_refusals", "false_refusals", "avg_prompt_tokens", "avg_latency_ms")


def answers_pivot(matched: DataFrame) -> DataFrame:
    newest = matched.groupBy("question", "config").agg(F.max(F.struct("requested_at", "request_id", "answer")).alias("m"))
    p = newest.groupBy("question").pivot("config", CONFIGS).agg(F.first("m.answer"))
    return p.select("question", *CONFIGS)


def overlap(a: Column, b: Column) -> Column:
    """Share of the distinct terms of ``b`` that also occur in ``a`` (NULL when ``b`` has none)."""
    ta, tb = F.array_distinct(terms(a)), F.array_distinct(terms(b))
    return F.when(F.size(tb) > 0, F.size(F.array_intersect(ta, tb)) / F.size(tb))


def score_answers(matched: DataFrame, chunks: DataFrame) -> DataFrame:
    """Default offline judge by term overlap, per answerable question and configuration.

    correctness: F1 of answer and expected answer terms; relevance: share of
    question terms in the answer; groundedness (retrieval only): share of
    answer terms found in the retrieved chunks. A model judge can replace it.
    """
    newest = matched.where(F.col("answerable")).groupBy("qid", "config").agg(
        F.max(F.struct("requested_at", "request_id", "question", "answer", "expected_answer", "retrieved_chunk_ids")).alias("m")
    ).select("qid", "config", "m.*")
    ctx = newest.select("request_id", F.explode("retrieved_chunk_ids").alias("chunk_id")).join(
        chunks.select("chunk_id", "chunk_text"), "chunk_id").groupBy("request_id").agg(
        F.array_join(F.collect_list("chunk_text"), " ").alias("context"))
    j = newest.join(ctx, "request_id", "left")
    p = overlap(F.col("expected_answer"), F.col("answer"))
    r = overlap(F.col("answer"), F.col("expected_answer"))
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return j.select(
        F.col("qid").alias("id"), "config",
        F.round(F.coalesce(f1, F.lit(0.0)), 4).alias("correctness"),
        F.round(F.coalesce(overlap(F.col("answer"), F.col("question")), F.lit(0.0)), 4).alias("relevance"),
        F.when(F.col("config") != "no_rag", F.round(F.coalesce(overlap(F.col("context"), F.col("answer")), F.lit(0.0)), 4)).alias("groundedness"),
    )


def request_log_rows(answers: DataFrame, questions: DataFrame, requested_at, model: str = "extractive") -> DataFrame:
    """Request-log rows for answers: one per answer, in the log's columns."""
    q = questions.select("id", "question")
    j = answers.join(q, "id", "left")
    size = F.when(F.col("config") != "no_rag", F.regexp_extract("config", r"(\d+)$", 1).cast("int"))
    return j.select(
        F.sha2(F.concat_ws("|", "id", "config", F.lit(str(requested_at))), 256).alias("request_id"),
        F.lit(requested_at).cast("timestamp").alias("requested_at"),
        F.lit(None).cast("string").alias("user_name"), "question", F.lit(None).cast("string").alias("category_filter"),
        (F.col("config") != "no_rag").alias("use_retrieval"), F.lit(None).cast("string").alias("index_name"),
        size.alias("chunk_size"),
        F.when(F.col("config") != "no_rag", F.col("chunk_ids")).alias("retrieved_chunk_ids"),
        "answer", F.lit(model).alias("model"), "prompt_tokens", "completion_tokens", "latency_ms",
    )


def append_request_log(answers: DataFrame, questions: DataFrame, log_path: str, requested_at) -> DataFrame:
    """Append one request-log row per answer and return the appended rows."""
    rows = request_log_rows(answers, questions, requested_at)
    rows.write.mode("append").parquet(log_path)
    spark = answers.sparkSession
    return spark.read.parquet(log_path).where(F.col("requested_at") == F.lit(requested_at).cast("timestamp"))
