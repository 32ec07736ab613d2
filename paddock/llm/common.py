"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_root


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """True for rows whose id falls in one fold of a fixed split; rows without an id are in none."""
    remainder = F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut its lineage.

    Frames that several later steps read are computed once this way, and a lost
    executor costs a re-read instead of a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _hashed_low(id_column: str, wanted: int, count: Column) -> Column:
    """True for some ids of the lowest hashes: all but surely ``wanted`` of ``count`` ids, and not many times more."""
    place = F.xxhash64(id_column) / F.lit(float(1 << 64)) + 0.5
    return place < (4 * wanted + 50) / count


def _one_each(texts: DataFrame, chosen: DataFrame, id_column: str, text: str) -> DataFrame:
    """One text, the smallest, for each chosen id: a repeated id must not make the sample larger."""
    found = texts.select(id_column, text).join(F.broadcast(chosen), id_column)
    return found.groupBy(*chosen.columns).agg(F.min(text).alias(text))


def training_rows(texts: DataFrame, labels: DataFrame, id_column: str, label: str, text: str, per_label: int) -> DataFrame:
    """A bounded training sample (id, label, text): up to ``per_label`` rows of every label, picked by a hash of the id.

    Only distinct ids and labels are ranked, and of a common label only those with low hashes, so
    that the ranking stays small however many there are. The chosen ids, ``per_label`` per label at
    most, are small enough to send to every task that reads the texts. An id
    with several texts gives one of them, an id with several labels one row for each.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(id_column), id_column)
    known = labels.select(id_column, label).where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).distinct()
    counts = known.groupBy(label).agg(F.count("*").alias("_count"))
    known = known.join(counts, label).where(_hashed_low(id_column, per_label, F.col("_count"))).drop("_count")
    chosen = known.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank")
    return _one_each(texts, chosen, id_column, text).select(id_column, label, text)


def sampled_texts(texts: DataFrame, id_column: str, text: str, count: int) -> DataFrame:
    """A bounded sample (id, text) of ``count`` rows, picked by a hash of the id; an id with several texts gives one of them.

    Only ids with low hashes are ordered, and the chosen ones are small
    enough to send to every task that reads the texts.
    """
    ids = texts.select(id_column).where(F.col(id_column).isNotNull()).distinct()
    ids = ids.where(_hashed_low(id_column, count, F.lit(max(1, ids.count()))))
    return _one_each(texts, ids.orderBy(F.xxhash64(id_column), id_column).limit(count), id_column, text)


#: Bits of a broadcast mark table: 8 MB whatever it marks.
MARKS = 1 << 26
PAGE = 1 << 15


def broadcast_marks(rows: DataFrame, checksum: Column) -> Broadcast:
    """A table of ``MARKS`` bits, set for the checksum (modulo ``MARKS``) of every row, for use with ``is_marked``.

    It lets tasks skip most of what no row of an unbounded table asks for. Others
    may share a checksum, so what passes still has to be joined with the rows.
    """
    bit = checksum % MARKS
    pages = rows.select(F.floor(bit / PAGE).alias("page"), (bit % PAGE).alias("bit")).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    whole = bytearray(MARKS // 8)
    for row in pages.toLocalIterator():
        whole[row.page * PAGE // 8 : (row.page + 1) * PAGE // 8] = row.bits
    return rows.sparkSession.sparkContext.broadcast(bytes(whole))


def is_marked(marks: Broadcast, checksums: np.ndarray) -> np.ndarray:
    """Whether each checksum is set in a table of ``broadcast_marks``."""
    bits = checksums % MARKS
    return (np.frombuffer(marks.value, np.uint8)[bits >> 3] >> (bits & 7)) & 1 == 1
