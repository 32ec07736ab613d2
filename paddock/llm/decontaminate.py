"""Benchmark items that occur inside training documents.

An item is found in a document when at least ``threshold`` of its distinct
five-word shingles occur there. Short items in long documents have almost no
overall similarity, so the search is by containment:

1. Items are put into partitions by size, each up to a power of two of shingles.
2. For every partition, a document is read in overlapping windows of twice that
   size. An item lies whole inside one of them and makes up a good part of it.
3. Items and windows are reduced to MinHash values. A shared value makes a
   candidate; with the window sizes bounded, a contained item goes unnoticed with
   a chance of less than one in ten thousand.
4. Candidates are verified by counting their shingles in the whole document, as
   text. Items of fewer than five words are looked up word for word instead.

Documents are read once, in place. The benchmark goes to the tasks in blocks of
bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rolling import PIECE, mix, running_sums, spans
from paddock.tables import load

WORDS = 5
VALUES = 48
SMALLEST = 8
#: Characters of benchmark text that are sent to the tasks at a time.
BLOCK_CHARS = 8_000_000
FLAG_BITS = 20

_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, VALUES, np.uint64) | np.uint64(1)


def normalised(text: str | None) -> bytes:
    """Lower-case UTF-8 bytes with ASCII punctuation and white space as blanks."""
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS)


def _word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of every word."""
    parts, at = [], 0
    while at < len(raw):
        cut = len(raw) if len(raw) - at <= PIECE else raw.find(b" ", at + PIECE)
        piece = np.frombuffer(raw, np.uint8, (cut if cut > 0 else len(raw)) - at, at)
        at += max(1, len(piece))
        edge = np.flatnonzero(np.diff(np.concatenate([[False], piece != 32, [False]]).view(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        if starts.size:
            parts.append(spans(running_sums(piece), starts, ends))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingles(raw: bytes, width: int = WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words in order; a text of fewer words is one shingle."""
    words = _word_hashes(raw)
    width = min(width, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * _STEP + words[i : len(words) - width + 1 + i]
    return mix(total)


def _shingle_text(words: list[bytes], at: int) -> bytes:
    return b" ".join(words[at : at + WORDS])


@dataclass(frozen=True)
class ItemBlock:
    """Benchmark items prepared for the search: their shingle texts, and MinHash values per size partition.

    Items of fewer words than a shingle are kept by their number of words: sorted hashes and the items they belong to.
    """

    ids: list[int]
    texts: list[frozenset[bytes]]
    partitions: dict[int, tuple[np.ndarray, np.ndarray]]
    flags: dict[int, np.ndarray]
    short: dict[int, tuple[np.ndarray, list[int]]]


def prepare(items: list[tuple[int, str | None]]) -> ItemBlock:
    """Index (id, text) items; items without words are left out."""
    ids, texts, found, brief = [], [], {}, {}
    for item, text in items:
        raw = normalised(text)
        hashes = shingles(raw)
        if not hashes.size:
            continue
        words = raw.split()
        own = frozenset(_shingle_text(words, i) for i in range(len(hashes)))
        if len(words) < WORDS:
            brief.setdefault(len(words), []).append((int(hashes[0]), len(ids)))
        else:
            size = max(SMALLEST, 1 << (len(hashes) - 1).bit_length())
            found.setdefault(size, []).append((len(ids), (hashes * _FACTORS[:, None]).min(axis=1)))
        ids.append(item)
        texts.append(own)
    partitions, flags = {}, {}
    for size, entries in found.items():
        values = np.concatenate([v for _, v in entries])
        owners = np.repeat([i for i, _ in entries], VALUES)
        order = np.argsort(values, kind="stable")
        partitions[size] = (values[order], owners[order])
        flags[size] = np.zeros(1 << FLAG_BITS, bool)
        flags[size][values >> np.uint64(64 - FLAG_BITS)] = True
    short = {width: (np.array([h for h, _ in sorted(rows)], np.uint64), [i for _, i in sorted(rows)]) for width, rows in brief.items()}
    return ItemBlock(ids, texts, partitions, flags, short)


def _short_items(raw: bytes, block: ItemBlock) -> list[int]:
    """Items of a few words that stand in the text word for word; those of one word only if the text is nothing else."""
    found, words = [], raw.split()
    text = b" " + b" ".join(words) + b" "
    for width, (table, owners) in block.short.items():
        if len(words) == width or 1 < width < len(words):
            near = np.flatnonzero(np.isin(table, shingles(raw, width)))
            found += [owners[k] for k in near if b" " + next(iter(block.texts[owners[k]])) + b" " in text]
    return found


def _candidates(hashes: np.ndarray, block: ItemBlock) -> set[int]:
    """Items that share a MinHash value with some window of a document."""
    found: set[int] = set()
    largest = max(block.partitions, default=SMALLEST)
    reach = max(1 << 14, 2 * largest)
    # Pieces overlap by the largest item size, so every item lies whole in one of them.
    for start in range(0, max(1, len(hashes) - largest), reach - largest):
        piece = hashes[start : start + reach]
        lowest, width = (piece * _FACTORS[:, None]), 1
        for size in sorted(block.partitions):
            lowest = np.minimum.reduceat(lowest, np.arange(0, lowest.shape[1], size // width), axis=1)
            width = size
            windows = np.minimum(lowest[:, :-1], lowest[:, 1:]) if lowest.shape[1] > 1 else lowest
            values = windows[block.flags[size][windows >> np.uint64(64 - FLAG_BITS)]]
            if values.size:
                table, owners = block.partitions[size]
                first, last = np.searchsorted(table, values), np.searchsorted(table, values, "right")
                for a, b in set(zip(first[last > first].tolist(), last[last > first].tolist())):
                    found.update(owners[a:b].tolist())
    return found


def find_items(text: str | None, block: ItemBlock, threshold: float) -> list[tuple[int, float]]:
    """(item id, containment) of every item of the block that the text contains."""
    raw = normalised(text)
    hashes = shingles(raw)
    if not hashes.size or not block.ids:
        return []
    found = [(block.ids[i], 1.0) for i in _short_items(raw, block)] if block.short else []
    candidates = _candidates(hashes, block) if block.partitions else set()
    if candidates:
        words = raw.split()
        present = {_shingle_text(words, i) for i in range(len(hashes))}
        for i in sorted(candidates):
            share = len(block.texts[i] & present) / len(block.texts[i])
            if share >= threshold:
                found.append((block.ids[i], share))
    return found


def item_blocks(benchmark: DataFrame, id_column: str = "item_id", text: str = "text") -> Iterator[ItemBlock]:
    """The benchmark in blocks of about ``BLOCK_CHARS`` characters, dealt by a hash of the id; items without an id are left out."""
    known = benchmark.where(F.col(id_column).isNotNull() & F.col(text).isNotNull())
    chars = known.agg(F.sum(F.length(text))).first()[0] or 0
    count = max(1, math.ceil(chars / BLOCK_CHARS))
    for k in range(count):
        rows = known.where(F.pmod(F.xxhash64(id_column), F.lit(count)) == k).select(id_column, text).orderBy(id_column, text).collect()
        yield prepare([tuple(r) for r in rows])


def contained_items(text: str | Column, block: ItemBlock, spark: SparkSession, threshold: float = 0.8) -> Column:
    """An array column of (item, containment) structs; empty for null and empty texts."""
    sent = spark.sparkContext.broadcast(block)

    @F.pandas_udf("array<struct<item: long, containment: double>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"item": i, "containment": c} for i, c in find_items(t, sent.value, threshold)])

    return find(text)


def leaked_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row (document id, item_id, containment) for every benchmark item inside a document."""
    spark = documents.sparkSession
    passes = [
        documents.select(id_column, F.explode(contained_items(text, block, spark, threshold)).alias("found")).select(id_column, F.col("found.item").alias("item_id"), "found.containment")
        for block in item_blocks(benchmark)
    ]
    return reduce(DataFrame.unionByName, passes)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return leaked_items(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item, with their columns unchanged."""
    for block in item_blocks(load(spark, folder, "benchmark")):
        documents = documents.where(F.size(contained_items("text", block, spark)) == 0)
    return documents
