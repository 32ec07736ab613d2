"""Streams that merge each micro-batch into a silver table.

Each merge is a pure function of (stored rows of the batch's keys, batch) from
``paddock.operators`` or ``paddock.plans``. ``KeyedTable`` reads and writes only the
buckets of those keys and numbers its versions by batch id, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import latest_per_key
from paddock.operators.merge import hash_guarded_upsert, scoped_sync_merge
from paddock.operators.scd import scd2_from_sequence
from paddock.plans import articles, silver
from paddock.streaming.keyed import KeyedTable
from paddock.streaming.state import run_until_caught_up


def stream_upsert(stream: DataFrame, silver_root: str, checkpoint: str, keys, business, empty: DataFrame) -> DataFrame:
    """At-least-once feed → one silver row per key, newest wins, guarded by a row digest."""
    table = KeyedTable(stream.sparkSession, silver_root, keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = table.read(batch_id - 1, batch)
        table.replace(batch_id, batch, hash_guarded_upsert(empty if stored is None else stored, batch, keys, business))

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    latest = table.read()
    return empty if latest is None else latest


def stream_prepared_drivers(stream: DataFrame, silver_path: str, quarantine_path: str, checkpoint: str) -> DataFrame:
    """Typed drivers from bronze; rows without a driver id go to the driver quarantine."""
    typed = silver.conform_drivers(stream)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("driverId").isNotNull()).write.mode("overwrite").parquet(f"{silver_path}/batch={batch_id}")
        batch.where(F.col("driverId").isNull()).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    run_until_caught_up(typed.writeStream.foreachBatch(split), checkpoint)
    return stream.sparkSession.read.parquet(silver_path).drop("batch")


def stream_driver_history(stream: DataFrame, state_root: str, checkpoint: str, tracked) -> DataFrame:
    """Type-2 history kept current per batch: only the drivers a batch touches are recomputed.

    Prepared rows are stored by driver, and the history of a touched driver is
    rebuilt from all of them, so late rows reopen and reclose intervals.
    """
    spark = stream.sparkSession
    prepared = KeyedTable(spark, f"{state_root}/prepared", ["driverId"])
    history = KeyedTable(spark, f"{state_root}/history", ["driverId"])
    typed = silver.silver_drivers_prepared(stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = prepared.read(batch_id - 1, batch)
        prepared.replace(batch_id, batch, batch if stored is None else stored.unionByName(batch))
        rows = prepared.read(batch_id, batch)
        history.replace(batch_id, batch, scd2_from_sequence(rows, ["driverId"], "_ingested_at", tracked))

    run_until_caught_up(typed.writeStream.foreachBatch(merge), checkpoint)
    return history.read()


def stream_article_ingest(stream: DataFrame, bronze: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Typed revisions, each (page, revision) once with the first request winning; bad fetch times quarantined."""
    table = KeyedTable(stream.sparkSession, bronze, ["page_id", "revision_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        kept, bad = articles.ingest_revisions(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        stored = table.read(batch_id - 1, kept)
        if stored is not None:
            kept = latest_per_key(stored.unionByName(kept), table.keys, ["_ingested_at", "_source_file"], newest=False)
        table.replace(batch_id, kept, kept)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return table.read()


def stream_page_responses(stream: DataFrame, bronze: str, not_found: str, checkpoint: str) -> DataFrame:
    """Page rows from raw responses, each (page, revision) once, from the file whose name comes first.

    Requests whose page was not found are written to ``not_found``, one folder per batch.
    Opening many small files takes longest, so each is read once and its content kept until the batch is merged.
    """
    table = KeyedTable(stream.sparkSession, bronze, ["page_id", "revision_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            pages, missing = articles.page_responses(batch)
            missing.write.mode("overwrite").parquet(f"{not_found}/batch={batch_id}")
            stored = table.read(batch_id - 1, pages)
            rows = pages if stored is None else stored.select(*pages.columns).unionByName(pages)
            table.replace(batch_id, pages, latest_per_key(rows, table.keys, ["_source_file"], newest=False))
        finally:
            batch.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return table.read()


def stream_chunk_refresh(stream: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    """Chunks kept in step with arriving revisions, merged per batch and scoped to its pages.

    A page is re-chunked only when the batch brings a revision newer than any
    seen before; its chunks are then replaced (unchanged chunks keep their
    stamp) and pages outside the batch are untouched.
    """
    spark = stream.sparkSession
    seen = KeyedTable(spark, f"{state_root}/revisions", ["page_id"])
    chunks = KeyedTable(spark, f"{state_root}/chunks", ["page_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = articles.newest_revisions(batch)
        known = seen.read(batch_id - 1, batch)
        if known is not None:
            newer = newest.join(known.select("page_id", F.col("revision_id").alias("__seen")), "page_id", "left")
            newest = newer.where(F.col("__seen").isNull() | (F.col("revision_id") > F.col("__seen"))).drop("__seen")
        fresh = articles.chunk_pages(newest).withColumn("_chunked_at", F.current_timestamp())
        pages = newest.select("page_id").distinct()
        stored = chunks.read(batch_id - 1, pages)
        if stored is not None:
            # A page that has no chunks any more is named by a row without any.
            scope_rows = pages.select(*[F.lit(None).cast(t).alias(c) if c != "page_id" else F.col("page_id") for c, t in fresh.dtypes])
            source = fresh.unionByName(scope_rows.join(fresh.select("page_id"), "page_id", "left_anti"))
            fresh = scoped_sync_merge(stored, source, ["chunk_id"], ["page_id"], ["chunk_text", "revision_id"])
        chunks.replace(batch_id, pages, fresh)
        seen.replace(batch_id, pages, newest.select("page_id", "revision_id"))

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return chunks.read()


def stream_silver_results(stream: DataFrame, races: DataFrame, state_root: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Silver results and their quarantine kept current from the bronze message stream.

    Each batch is merged into the newest message per result and judged by the
    rules; only the results it touches are read and written. Once caught up, results
    whose race has come or gone since they were judged are judged again. Messages without a
    result id are stored as they come. Returns (silver, quarantine), which together hold the deduplicated input.
    """
    spark = stream.sparkSession
    judged = KeyedTable(spark, f"{state_root}/judged", ["resultId"])
    unnamed = f"{state_root}/without_id"

    # Every batch takes an even version; the odd one after it is for judging again.
    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = silver.parse_results(batch)
        named = parsed.where("resultId is not null")
        parsed.where("resultId is null").write.mode("overwrite").parquet(f"{unnamed}/batch={batch_id}")
        stored = judged.read(2 * batch_id - 1, named)
        rows = named if stored is None else stored.select(*named.columns).unionByName(named)
        judged.replace(2 * batch_id, named, silver.judge_results(silver.dedupe_results(rows), races))

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    last = judged.versions()[-1] // 2 * 2
    known = races.select(F.col("raceId").alias("__race")).distinct()
    current = judged.read(last)
    found = current.join(known, current["raceId"] == known["__race"], "left")
    moved = found.where(F.array_contains("_failed_rules", "race_exists") == F.col("__race").isNotNull()).select(*current.columns)
    if not moved.isEmpty():
        again = silver.judge_results(moved.drop("_passed", "_failed_rules"), races)
        current = judged.replace(last + 1, moved, again)
    without = spark.read.parquet(unnamed).select(*current.drop("_passed", "_failed_rules").columns)
    every = current.unionByName(silver.judge_results(without, races))
    return silver.silver_results_from_flagged(every), silver.quarantine_results_from_flagged(every)
