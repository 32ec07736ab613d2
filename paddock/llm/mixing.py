"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to draw documents so
that each source meets its target and no document is taken too often, the balanced
one stays closest, in relative entropy, to taking everything once. A document weighs
as much in this distance as its words and an average document's together. Its rate is then
the exponential of one multiplier per source times a share that grows with its length
but stays below one: long documents bear more of the change, and none is singled out.
The multipliers maximise a concave dual, which Newton steps solve for all sources at once.

Rates are then rounded to whole copies. Within a source, documents of equal size
are interchangeable, so copies are settled per size: running totals are rounded
from the longest documents down, and what the rounding left over is made up for with
shorter and shorter documents. A hash of the id picks the documents within a size.

Everything is DataFrame work; documents are numbered by sorted ranges, so neither a
dominant source nor a common size is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import settle
from paddock.tables import load

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
#: Passes that make up for rounding; each leaves less than one document that still fits.
REPAIRS = 4
#: Newton steps between two looks at how far the sources are from their targets.
STEPS = 3


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with a column ``seat``: its position, from 0, in the given order.

    Rows are sorted by ranges and numbered from each range's row count, so no
    task sees more than its range. The result is written out once, which also
    keeps the numbers the same for every later use.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    seated = settle(ranged.withColumn("_id", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = seated.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    # One row per range: as many as there are shuffle partitions.
    return seated.join(F.broadcast(offsets), "_range").withColumn("seat", F.col("_offset") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).drop("_range", "_id", "_offset")


def source_targets(sized: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) for every source.

    Sources in code-point order, null last, take the ``weights`` in turn. They
    divide ``share`` times all words by weight, but none gets more than ``most``
    times its own words; what it can't take is divided among the others.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("seat") % len(weights) + 1).cast("int"))
    sources = settle(numbered(totals, F.col("source").asc_nulls_last()).select("source", "source_size", weight.alias("weight")))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * level > most * F.col("source_size")
        row = sources.agg(
            F.count(F.when(capped, 1)), F.coalesce(F.sum(F.when(capped, most * F.col("source_size"))), F.lit(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (share * words - row[1]) / row[2]
    return sources.select("source", "source_size", F.least(F.col("weight") * level, most * F.col("source_size")).alias("target"))


def balanced_rates(sizes: DataFrame, most: float = 2.0, precision: float = 1e-9) -> DataFrame:
    """``sizes`` with a column ``rate``: the copies of each document that meet its source's target.

    ``sizes`` has a row per source and size with the number of documents ``n``, the
    ``source_size`` and the ``target``. With s words and a source's mean of a words, a
    rate is ``exp(m * s / (s + a))``, at most ``most``. Newton steps on the logarithm of the
    words taken find m; a step that leaves the known bounds of m halves them instead.
    A source without words or without a target has rate zero.
    """
    # Sums in a fixed order, so that reruns agree to the last bit.
    source = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words, goal = F.col("n") * F.col("size"), F.col("target")
    open_goal = (goal > 0) & (goal < most * F.col("source_size"))
    solved = sizes.withColumn("_mean", F.col("source_size") / F.sum("n").over(source))
    solved = solved.withColumn("_part", F.when(F.col("size") > 0, F.col("size") / (F.col("size") + F.col("_mean"))).otherwise(0.0))
    solved = solved.withColumn("_least", F.min(F.when(F.col("size") > 0, F.col("_part"))).over(source))
    down = F.least(F.lit(0.0), F.log(goal / F.nullif(F.col("source_size"), F.lit(0))))
    solved = solved.withColumn("_m", F.lit(0.0)).withColumn("_low", down / F.col("_least")).withColumn("_high", F.log(F.lit(most)) / F.col("_least"))
    rate = F.least(F.lit(most), F.exp(F.col("_m") * F.col("_part")))
    gap = None
    while gap is None or gap > precision:
        # Several steps share one shuffle, as all their sums are by source.
        for _ in range(STEPS):
            slope = F.when(rate < most, words * rate * F.col("_part")).otherwise(0.0)
            solved = solved.withColumns({"_taken": F.sum(words * rate).over(source), "_slope": F.sum(slope).over(source)})
            low = F.when(F.col("_taken") <= goal, F.col("_m")).otherwise(F.col("_low"))
            high = F.when(F.col("_taken") >= goal, F.col("_m")).otherwise(F.col("_high"))
            solved = solved.withColumns({"_low": low, "_high": high})
            step = F.log(goal / F.nullif(F.col("_taken"), F.lit(0.0))) * F.col("_taken") / F.nullif(F.col("_slope"), F.lit(0.0))
            # Steps are bounded, as a source near its most copies is flat.
            newton = F.col("_m") + F.signum(step) * F.least(F.abs(step), F.abs("_m") + 1)
            inside = (newton > F.col("_low")) & (newton < F.col("_high"))
            solved = solved.withColumn("_m", F.when(inside, newton).otherwise((F.col("_low") + F.col("_high")) / 2))
        solved = settle(solved)
        apart = F.least(F.abs(F.col("_taken") / goal - 1), (F.col("_high") - F.col("_low")) * F.col("_least"))
        gap = solved.where(open_goal).agg(F.max(apart)).first()[0] or 0.0
    whole = F.when((goal > 0) & (F.col("source_size") > 0), F.lit(most)).otherwise(0.0)
    return solved.withColumn("rate", F.when(open_goal, rate).otherwise(whole)).select(*sizes.columns, "rate")


def copies_per_size(sizes: DataFrame, most: int = 2) -> DataFrame:
    """``copies``: how often the documents of each (source, size) are taken together.

    ``sizes`` has a row per source and size with the number of documents ``n``,
    the ``rate`` and the ``target``. No size gets more than ``most`` copies of each of its documents.
    """
    longest_first = Window.partitionBy("source").orderBy(F.desc("size"))
    whole = Window.partitionBy("source")
    running = F.sum(F.col("rate") * F.col("n")).over(longest_first)
    sizes = sizes.withColumn("_up_to", F.round(running)).withColumn("copies", F.greatest(F.lit(0.0), F.least(most * F.col("n"), F.col("_up_to") - F.lag("_up_to", 1, 0.0).over(longest_first))))
    for _ in range(REPAIRS):
        sizes = sizes.withColumn("_gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
        room = F.when((F.col("size") > 0) & (F.col("size") <= F.abs("_gap")), F.when(F.col("_gap") > 0, most * F.col("n") - F.col("copies")).otherwise(F.col("copies"))).otherwise(0.0)
        sizes = sizes.withColumn("_room", room)
        sizes = sizes.withColumn("_used", F.sum(F.col("_room") * F.col("size")).over(longest_first) - F.col("_room") * F.col("size"))
        fitting = F.floor((F.abs("_gap") - F.col("_used")) / F.nullif(F.col("size"), F.lit(0)))
        change = F.greatest(F.lit(0.0), F.least("_room", F.coalesce(fitting, F.lit(0)).cast("double")))
        sizes = sizes.withColumn("copies", F.col("copies") + F.signum("_gap") * change)
    return sizes.withColumn("copies", F.col("copies").cast("long")).drop("_up_to", "_gap", "_room", "_used")


def mix(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", whole: bool = False) -> DataFrame:
    """How often each document is taken: (id, size, source_size, target, copies).

    ``size`` counts words between ASCII white space; a null text has none. The
    result depends on ids, sources and texts alone, so reruns agree. Repeated rows are
    documents of their own, and rows without an id or a source take part like any other.
    With ``whole``, a struct column ``row`` holds all columns of the document.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    carried = [F.struct("*").alias("row")] if whole else []
    sized = documents.select(F.col(id_column).alias("id"), F.col(source).alias("source"), size.alias("size"), *carried)
    # Rows that share an id are told apart by their texts.
    ties = [F.xxhash64(F.col("row")[text])] if whole else []
    seated = numbered(sized, F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("id"), F.col("id"), *ties)
    targets = source_targets(seated).withColumnRenamed("source", "_source")
    sizes = seated.groupBy("source", "size").agg(F.count("*").alias("n"), F.min("seat").alias("first")).alias("s")
    sizes = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sizes = copies_per_size(balanced_rates(sizes))
    sizes = sizes.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "n", "first", "source_size", "target", F.col("copies").alias("together"))
    extra = (F.col("seat") - F.col("first") < F.col("together") % F.col("n")).cast("long")
    return seated.join(sizes, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.floor(F.col("together") / F.col("n")) + extra).alias("copies"), *(["row"] if whole else [])
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to their targets."""
    return mix(load(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_by_mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, numbered by ``copy`` from 1."""
    # Ids may be missing or repeated, so every row travels with its own number of copies.
    taken = mix(documents, whole=True).where("copies > 0")
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
