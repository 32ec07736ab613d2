"""Retrieval, answering and evaluation jobs over the chunked articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import retrieval as rt
from paddock.operators.keys import with_candidates
from paddock.operators.vector_index import VectorIndex, mean_recall
from paddock.plans import articles, qa
from paddock.session import checkpoint_root, run_folder
from paddock.tables import exists, load, write_table


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    """The chunk table of the newest revisions, written once to the checkpoint folder.

    Retrieval reads it several times (postings, statistics, filters, titles), each
    time only the columns and the chunk size it needs.
    """
    chunks = articles.chunk_pages(articles.newest_stored_revisions(load(spark, root, "article_revisions")))
    return write_table(chunks, f"{run_folder(spark, 'chunks')}/chunks", compression="zstd")


def _questions(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "eval_questions")


def keyword_hits(questions: DataFrame, chunks: DataFrame, chunk_size: int = 400, k: int = 5, use_category: bool = True) -> DataFrame:
    if use_category:
        rt.check_categories(questions, articles.CATEGORIES)
    docs = chunks.where(F.col("chunk_size") == chunk_size)
    return rt.bm25(questions, docs, k, filter_on=("category", "category") if use_category else None)


def keyword_retrieve(spark: SparkSession, root: str, chunk_size: int = 400, k: int = 5, use_category: bool = True) -> DataFrame:
    """Top five chunks per question by BM25, filtered by size and the question's category."""
    chunks = _chunks(spark, root)
    hits = keyword_hits(_questions(spark, root), chunks, chunk_size, k, use_category)
    titles = with_candidates(chunks.select("chunk_id", "title"), hits, "chunk_id")
    return hits.join(titles, "chunk_id").select("id", "rank", "chunk_id", "title", "score")


def sync_index(chunks: DataFrame, index_dir: str, embedder: rt.Embedder = rt.hashed_embedding) -> DataFrame:
    """Bring a vector index in step with the chunks: embed new or changed texts, drop removed ids.

    The index lives in versioned folders under ``index_dir``; a sync reads the
    newest version and writes the next, so an interrupted sync leaves the old
    version intact. Counts of index and chunks are compared after writing.
    """
    spark = chunks.sparkSession
    cur = chunks.select("chunk_id", "chunk_size", "page_id", "category", F.sha2("chunk_text", 256).alias("_text_hash"), "chunk_text")
    versions = _versions(spark, index_dir)
    if versions:
        old = spark.read.parquet(f"{index_dir}/v={versions[-1]}")
        unchanged = old.join(cur.select("chunk_id", "_text_hash"), ["chunk_id", "_text_hash"], "left_semi")
        todo = cur.join(old.select("chunk_id", "_text_hash"), ["chunk_id", "_text_hash"], "left_anti")
    else:
        unchanged, todo = None, cur
    fresh = rt.embed(todo, "chunk_text", embedder).drop("chunk_text")
    nxt = fresh if unchanged is None else unchanged.select(*fresh.columns).unionByName(fresh)
    v = (versions[-1] + 1) if versions else 1
    path = f"{index_dir}/v={v}"
    nxt.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    n_index, n_chunks = out.count(), chunks.count()
    if n_index != n_chunks:
        raise RuntimeError(f"index has {n_index} rows for {n_chunks} chunks")
    return out


def _versions(spark: SparkSession, index_dir: str) -> list[int]:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(index_dir)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def embedding_index_sync(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    index_dir = index_dir or f"{run_folder(spark, 'embedding_index')}/index"
    return sync_index(_chunks(spark, root), index_dir).select("chunk_id", "chunk_size", "page_id", "category", "embedding")


def _vectors(spark: SparkSession, root: str, chunk_size: int = 400, chunks: DataFrame | None = None):
    chunks = (chunks if chunks is not None else _chunks(spark, root)).where(F.col("chunk_size") == chunk_size)
    index = rt.embed(chunks.select("chunk_id", "category", "chunk_text"), "chunk_text")
    qs = rt.embed(_questions(spark, root).select("id", "question", "category"), "question")
    return qs, index


def vector_topk_retrieve(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Most similar chunks of size 400 per question embedding (exact cosine top-k)."""
    qs, index = _vectors(spark, root)
    return rt.exact_vector_topk(qs, index, k).select("id", "rank", "chunk_id", "score")


def hybrid_retrieve(spark: SparkSession, root: str, k: int = 5, depth: int = 20) -> DataFrame:
    """Reciprocal rank fusion of keyword and vector top-20 lists, top five per question."""
    chunks = _chunks(spark, root)
    questions = _questions(spark, root)
    kw = keyword_hits(questions, chunks, 400, depth, True)
    qs, index = _vectors(spark, root, chunks=chunks)
    vec = rt.exact_vector_topk(qs, index, depth, filter_on=("category", "category"))
    return rt.reciprocal_rank_fusion([kw, vec], k).select("id", "rank", "chunk_id", "score")


def _prompts(spark: SparkSession, root: str) -> DataFrame:
    chunks = _chunks(spark, root)
    questions = _questions(spark, root)
    hits = {s: keyword_hits(questions, chunks, s, 5, False) for s in (200, 400)}
    return qa.build_prompts(questions, hits, chunks)


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    return _prompts(spark, root).select("id", "config", "user_message")


def batch_answer(spark: SparkSession, root: str, generate: qa.Generator = qa.extractive_answer,
                 log_path: str | None = None) -> DataFrame:
    """Answers for every question and configuration, each appended to the request log.

    The answers are checkpointed before logging so the model runs once and the
    logged rows equal the returned ones.
    """
    import datetime as dt

    checkpoint_root(spark)
    answers = qa.batch_answer(_prompts(spark, root), generate).checkpoint(eager=True)
    log_path = log_path or f"{checkpoint_root(spark)}/paddock/request_log"
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    qa.append_request_log(answers, _questions(spark, root), log_path, now)
    return answers


def last_user_message(spark: SparkSession, root: str) -> DataFrame:
    return qa.last_user_message(load(spark, root, "conversations"))


def cite_sources(spark: SparkSession, root: str) -> DataFrame:
    return qa.cite_sources(load(spark, root, "ask_log"), _chunks(spark, root))


def qa_log_usage(spark: SparkSession, root: str) -> DataFrame:
    return qa.qa_log_usage(load(spark, root, "ask_log"))


def recent_requests(spark: SparkSession, root: str) -> DataFrame:
    return qa.recent_requests(load(spark, root, "ask_log"))


def _hit_rates(spark: SparkSession, root: str) -> DataFrame:
    chunks = _chunks(spark, root)
    questions = _questions(spark, root)
    rows = []
    for s in (200, 400):
        h = qa.hit_at_k(questions, keyword_hits(questions, chunks, s, 5, False), chunks)
        rows.append(h.select(F.lit(s).alias("chunk_size"), "hit_at_5", "avg_rank_when_hit"))
    return rows[0].unionByName(rows[1])


def retrieval_hit_at_k(spark: SparkSession, root: str) -> DataFrame:
    return _hit_rates(spark, root)


def eval_summary(spark: SparkSession, root: str) -> DataFrame:
    matched = qa.matched_log(load(spark, root, "ask_log"), _questions(spark, root))
    hits = _hit_rates(spark, root).select(F.concat(F.lit("rag_"), F.col("chunk_size").cast("string")).alias("config"), "hit_at_5")
    return qa.eval_summary(matched, hits)


def answers_pivot(spark: SparkSession, root: str) -> DataFrame:
    return qa.answers_pivot(qa.matched_log(load(spark, root, "ask_log"), _questions(spark, root)))


def score_answers(spark: SparkSession, root: str) -> DataFrame:
    matched = qa.matched_log(load(spark, root, "ask_log"), _questions(spark, root))
    return qa.score_answers(matched, _chunks(spark, root))


def conversations_without_user_message(spark: SparkSession, root: str) -> DataFrame:
    """Conversations with no non-blank user turn: errors of ``last_user_message``."""
    return qa.conversations_without_user_message(load(spark, root, "conversations"))


#: Elements of the embedding model's vectors.
VECTOR_SIZE = 128
#: Mean recall that a search has to reach, and the questions on which it is measured, at most.
LEAST_RECALL, MEASURED = 0.97, 500


def chunk_embeddings_ann(spark: SparkSession, root: str, k: int = 5, index_dir: str | None = None) -> DataFrame:
    """About the ``k`` chunks most similar to each question, per chunk size, from a stored index.

    An index found in ``index_dir`` is used again, otherwise it is built there. More
    lists are searched until the mean recall on a sample of the questions is high enough for every chunk size.
    Recall and the share of vectors scored are written to ``report`` beside the index.
    """
    folder = index_dir or run_folder(spark, "chunk_vectors")
    index = VectorIndex(spark, folder, VECTOR_SIZE)
    if not exists(spark, f"{folder}/lists/_SUCCESS"):
        index.build(load(spark, root, "chunk_vectors"), "chunk_id", "chunk_size", "embedding")
    questions = load(spark, root, "question_vectors")
    checkpoint_root(spark)
    measured = questions.orderBy(F.xxhash64("id"), "id").limit(MEASURED).checkpoint()
    exact = index.search(measured, "id", "embedding", k, None).checkpoint()
    total = index.list_sizes().groupBy("part").agg(F.sum("vectors").alias("vectors"))
    probes = 1
    while True:
        report = mean_recall(index.search(measured, "id", "embedding", k, probes), exact).join(total, "part").checkpoint()
        if report.where(F.col("recall") < LEAST_RECALL).isEmpty():
            break
        probes *= 2
    report.select(F.col("part").alias("chunk_size"), "recall", (F.col("scored") / F.col("vectors")).alias("share_scored"), F.lit(probes).alias("lists_searched")).write.mode("overwrite").parquet(f"{folder}/report")
    found = index.search(questions, "id", "embedding", k, probes)
    return found.select(F.col("query").alias("id"), F.col("part").cast("int").alias("chunk_size"), "rank", F.col("item").alias("chunk_id"), "score")
