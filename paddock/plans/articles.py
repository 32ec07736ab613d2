"""Article pages: newest revisions, cleaned text, sections and chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.parse import parse_iso_utc
from paddock.functions.text import clean_text, count_tokens
from paddock.operators.keys import latest_per_key, with_candidates
from paddock.operators.text import chunk_sections, split_sections
from paddock.session import checkpoint_root

# Chunk sizes in tokens with their overlaps.
CHUNK_SIZES = [(200, 30), (400, 60)]
CATEGORIES = ["driver", "team", "circuit", "season", "general"]


def typed_revisions(raw: DataFrame) -> DataFrame:
    """Revisions with ``fetched_at`` parsed from ISO UTC text (NULL for other formats)."""
    return raw.withColumn("fetched_at", parse_iso_utc("fetched_at"))


def ingest_revisions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): one kept row per revision, the first request winning."""
    typed = typed_revisions(raw)
    bad = typed.where(F.col("fetched_at").isNull())
    good = typed.where(F.col("fetched_at").isNotNull())
    once = latest_per_key(good, ["page_id", "revision_id"], ["_ingested_at", "_source_file"], newest=False)
    return once, bad


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """The newest revision (greatest ``revision_id``) of every page.

    Revisions are first partitioned by page, so the choice and all later
    per-page text work (cleaning, sections, chunks) run on that partitioning.
    """
    from paddock.tables import by_key

    if revisions.isStreaming:
        return latest_per_key(revisions, "page_id", ["revision_id"])
    return latest_per_key(by_key(revisions, "page_id"), "page_id", ["revision_id"])


def newest_stored_revisions(revisions: DataFrame) -> DataFrame:
    """``newest_revisions`` of a stored table, which is read twice so that texts of older revisions are not shuffled."""
    newest = revisions.groupBy("page_id").agg(F.max("revision_id").alias("revision_id"))
    return newest_revisions(with_candidates(revisions, newest, ["page_id", "revision_id"]))


def cleaned(revisions: DataFrame) -> DataFrame:
    return newest_stored_revisions(revisions).select("page_id", "revision_id", clean_text("text").alias("clean_text"))


def chunk_pages(pages: DataFrame, sizes=CHUNK_SIZES) -> DataFrame:
    """Chunk rows of the given page revisions (one revision per page) at every size."""
    info = ["title", "category", "url", "revision_id"]
    text = pages.select("page_id", *info, clean_text("text").alias("clean_text"))
    sections = split_sections(text, carry=info)
    j = chunk_sections(sections, sizes, carry=info)
    chunk_text = F.concat(F.col("title"), F.lit(" > "), F.col("section"), F.lit(": "), F.col("text"))
    return j.select(
        F.format_string("%d_%d_%04d", F.col("page_id"), F.col("chunk_size"), F.col("chunk_index")).alias("chunk_id"),
        F.col("chunk_size").cast("int").alias("chunk_size"), "page_id", "title", "category", "section", "chunk_index",
        chunk_text.alias("chunk_text"), count_tokens(chunk_text).alias("token_count"), "url", "revision_id",
    )


#: What is read of a page response: the request, and the page that answers it.
PAGE_RESPONSE = (
    "requested_title string, category string, fetched_at string, source_file string, response struct<query: struct<pages: array<struct<"
    "pageid: bigint, title: string, missing: boolean, fullurl: string, extract: string, revisions: array<struct<revid: bigint>>>>>>"
)


def page_responses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages, not found) of raw responses, each with one page.

    A page is found if it isn't marked missing and has text, be it only blanks. Texts and times stay exactly as they were sent.
    """
    page = F.get("response.query.pages", F.lit(0))
    rows = raw.select("requested_title", "category", "fetched_at", F.col("source_file").alias("_source_file"), page.alias("page"))
    found = ~F.coalesce(F.col("page.missing"), F.lit(False)) & (F.length("page.extract") > 0) & F.col("page.pageid").isNotNull()
    pages = rows.where(found).select(
        F.col("page.pageid").alias("page_id"), F.get("page.revisions", F.lit(0)).getField("revid").alias("revision_id"), F.col("page.title").alias("title"),
        "requested_title", "category", F.col("page.fullurl").alias("url"), "fetched_at", F.col("page.extract").alias("text"), "_source_file",
    )
    missing = rows.where(~F.coalesce(found, F.lit(False)))
    return pages, missing.select(F.coalesce("requested_title", "page.title").alias("requested_title"), "category", "fetched_at", "_source_file")


def revision_periods(revisions: DataFrame) -> DataFrame:
    """Every state that a page has had, with the time from which and until which it was the newest.

    A state is the newest revision among the rows ingested so far. Older
    revisions that land late and repeated rows begin no new one.
    """
    content = [c for c in revisions.columns if c not in ("page_id", "revision_id", "_source_file", "_ingested_at")]
    landed = revisions.groupBy("page_id", "_ingested_at").agg(F.max(F.struct("revision_id", *content)).alias("__state"))
    pages = Window.partitionBy("page_id").orderBy("_ingested_at")
    best = landed.withColumn("__state", F.max("__state").over(pages))
    changed = best.withColumn("__before", F.lag("__state").over(pages)).where(F.col("__before").isNull() | (F.col("__before") != F.col("__state")))
    return changed.select("page_id", F.col("_ingested_at").alias("valid_from"), F.lead("_ingested_at").over(pages).alias("valid_to"), "__state.*")


def stale_answers(log: DataFrame, revisions: DataFrame) -> DataFrame:
    """Requests whose retrieved chunks have another text by now, or are gone: (request_id, changed_chunks, removed_chunks).

    Only the page states that a request saw and that have been replaced since
    are cut into chunks, together with the present states of their pages. Ids that weren't chunks at the time don't count.
    """
    asked = log.select("request_id", "requested_at", F.explode(F.array_distinct("retrieved_chunk_ids")).alias("chunk_id")).where("chunk_id is not null")
    asked = asked.withColumn("page_id", F.expr("try_cast(split_part(chunk_id, '_', 1) AS bigint)"))
    checkpoint_root(log.sparkSession)
    states = revision_periods(revisions).checkpoint().withColumn("state", F.monotonically_increasing_id())
    present = states.where("valid_to is null").select("page_id", F.col("state").alias("present"))
    replaced = states.where("valid_to is not null").select("page_id", "valid_from", "valid_to", "state")
    seen = asked.join(replaced, "page_id").where("requested_at >= valid_from and requested_at < valid_to").join(present, "page_id")
    seen = seen.select("request_id", "chunk_id", "state", "present").checkpoint()
    wanted = seen.select("state").union(seen.select("present")).distinct()
    # Each state is chunked as if it were a page of its own.
    pages = states.join(wanted, "state", "left_semi")
    chunks = chunk_pages(pages.withColumn("page_id", F.col("state"))).select(F.col("page_id").alias("state"), "chunk_size", "chunk_index", "chunk_text")
    name = F.format_string("%d_%d_%04d", F.col("page_id"), F.col("chunk_size"), F.col("chunk_index")).alias("chunk_id")
    texts = chunks.join(pages.select("state", "page_id"), "state").select("state", name, "chunk_text").checkpoint()
    now = texts.select(F.col("state").alias("present"), "chunk_id", F.col("chunk_text").alias("__now"))
    compared = seen.join(texts, ["state", "chunk_id"]).join(now, ["present", "chunk_id"], "left")
    counts = compared.groupBy("request_id").agg(
        F.count_if(F.col("__now") != F.col("chunk_text")).alias("changed_chunks"), F.count_if(F.col("__now").isNull()).alias("removed_chunks")
    )
    return counts.where("changed_chunks > 0 or removed_chunks > 0")
