"""Article jobs: ingestion, cleaning, sections and chunks of the newest revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.text import split_sections
from paddock.plans import articles
from paddock.tables import load


def article_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed bronze pages: one row per revision; unparseable fetch times go to quarantine."""
    kept, _ = articles.ingest_revisions(load(spark, root, "article_revisions"))
    return kept


def clean_article_text(spark: SparkSession, root: str) -> DataFrame:
    return articles.cleaned(load(spark, root, "article_revisions"))


def article_sections(spark: SparkSession, root: str) -> DataFrame:
    return split_sections(articles.cleaned(load(spark, root, "article_revisions")))


def chunk_articles(spark: SparkSession, root: str) -> DataFrame:
    newest = articles.newest_stored_revisions(load(spark, root, "article_revisions"))
    return articles.chunk_pages(newest)


def stale_answers(spark: SparkSession, root: str) -> DataFrame:
    """Logged answers whose source passages have changed or vanished since, so that they can be asked again."""
    return articles.stale_answers(load(spark, root, "ask_log"), load(spark, root, "article_revisions"))
