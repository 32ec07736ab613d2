"""Customer change-feed jobs: snapshots, diffs, edits and the cursor-driven type-2 load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import changes as ch
from paddock.session import run_folder
from paddock.tables import exists, load

KEY = ["CustomerID"]
CONTACT_COLUMNS = ["FirstName", "LastName", "CompanyName", "EmailAddress"]
HISTORY_COLUMNS = KEY + CONTACT_COLUMNS + ["valid_from", "valid_to"]


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "contact_feed")


def _version_ts(feed: DataFrame, version: int):
    return feed.where(F.col("_commit_version") == version).select(F.max("_commit_timestamp")).scalar()


def snapshot_as_of(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Customer table state at a version (default: the newest)."""
    feed = _feed(spark, root)
    if version is None:
        version = feed.agg(F.max("_commit_version")).first()[0] or 0
    return ch.snapshot_as_of(feed, KEY, CONTACT_COLUMNS, version)


def change_feed_diff(spark: SparkSession, root: str, a: int = 100, b: int = 200) -> DataFrame:
    """Change rows that turn the snapshot at version ``a`` into the one at ``b``."""
    feed = _feed(spark, root)
    before = ch.snapshot_as_of(feed, KEY, CONTACT_COLUMNS, a)
    after = ch.snapshot_as_of(feed, KEY, CONTACT_COLUMNS, b)
    return ch.change_feed(before, after, KEY, CONTACT_COLUMNS, b, _version_ts(feed, b))


def apply_row_edits(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case e-mails of media companies, drop rows without a company, add a test row."""
    snap = snapshot_as_of(spark, root).select(*KEY, *CONTACT_COLUMNS)
    test_row = spark.createDataFrame([(-1, "Test")], "CustomerID bigint, FirstName string")
    return ch.apply_row_edits(
        snap,
        updates=[(F.col("CompanyName").endswith(" Media"), {"EmailAddress": F.lower("EmailAddress")})],
        deletes=[F.col("CompanyName").isNull()],
        inserts=test_row,
    )


def initial_history(feed: DataFrame, version: int = 1) -> DataFrame:
    """Open rows of the snapshot at ``version``, valid from that version's commit time."""
    snap = ch.snapshot_as_of(feed, KEY, CONTACT_COLUMNS, version)
    return snap.select(
        *KEY, *CONTACT_COLUMNS,
        _version_ts(feed, version).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def cdc_incremental_load(
    feed: DataFrame,
    state_dir: str,
    *,
    source: str = "contact_feed",
    per_version: bool = False,
    max_versions: int | None = None,
) -> tuple[DataFrame, int]:
    """One run of the cursor-driven load; returns (history, cursor after the run).

    The cursor table holds the last applied version per source. A run reads
    it, stops early when the feed has nothing newer, applies the changes in
    ``(last, upto]`` and writes the new history under a folder named by
    ``upto`` before it writes the new cursor, so a failure between the two
    leaves the old cursor and a rerun rewrites the same folder. Without
    ``per_version`` only the newest change per key in the range is applied;
    with it every version is applied in order, as successive runs would.
    """
    spark = feed.sparkSession
    cursor_path = f"{state_dir}/cursor"
    cur = None
    if exists(spark, cursor_path):
        cur = spark.read.parquet(cursor_path).where(F.col("source") == source).agg(F.max("last_version")).first()[0]
    latest = feed.agg(F.max("_commit_version")).first()[0]
    if cur is None:
        history = initial_history(feed, 1)
        cur = 1
        history.write.mode("overwrite").parquet(f"{state_dir}/history/v=1")
        spark.createDataFrame([(source, 1)], "source string, last_version bigint").write.mode("overwrite").parquet(cursor_path)
    history = spark.read.parquet(f"{state_dir}/history/v={cur}").select(*HISTORY_COLUMNS)
    if latest is None or latest <= cur:
        return history, cur
    upto = latest if max_versions is None else min(latest, cur + max_versions)
    window = feed.where((F.col("_commit_version") > cur) & (F.col("_commit_version") <= upto))
    changes = window if per_version else ch.net_changes(window, KEY)
    nxt = ch.apply_change_sequence(history, changes, KEY, CONTACT_COLUMNS, gap_seconds=1)
    nxt.write.mode("overwrite").parquet(f"{state_dir}/history/v={upto}")
    spark.createDataFrame([(source, upto)], "source string, last_version bigint").write.mode("overwrite").parquet(cursor_path)
    return spark.read.parquet(f"{state_dir}/history/v={upto}").select(*HISTORY_COLUMNS), upto


def customer_cdc_load(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """One cursor-driven run from version 1: net changes, closes and opens, cursor advanced."""
    state_dir = state_dir or run_folder(spark, "customer_cdc_load")
    history, _ = cdc_incremental_load(_feed(spark, root), state_dir)
    return history


def cdc_catchup_history(spark: SparkSession, root: str, state_dir: str | None = None, versions_per_run: int | None = None) -> DataFrame:
    """Complete type-2 history, every version applied in order until caught up.

    Each run applies the versions after the cursor one by one (``per_version``),
    so its result equals one run per version; ``versions_per_run`` bounds how
    many versions a run takes before the cursor is advanced and written.
    """
    state_dir = state_dir or run_folder(spark, "cdc_catchup_history")
    feed = _feed(spark, root)
    latest = feed.agg(F.max("_commit_version")).first()[0]
    while True:
        history, cur = cdc_incremental_load(feed, state_dir, per_version=True, max_versions=versions_per_run)
        if latest is None or cur >= latest:
            return history
