"""Removal of long passages that already occur earlier in a corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier: in
a document with a smaller id, or further up in the same one. All strings are
judged on the input, so the result doesn't depend on the order of work.

Equal strings are brought together by an anchor: the substring of ``ANCHOR`` bytes
with the smallest hash among those inside the string. Neighbouring strings mostly
share their anchor, so a document becomes a few short snippets, each with a run of
string starts. Only the digests of snippets are dealt by anchor at first:

- a snippet that is alone with its anchor repeats nothing,
- a snippet whose digest also occurs earlier is a repeat as a whole,
- the first of each digest is compared string by string, but only where different
  snippets share an anchor, as at the edges of a copied passage. Just these send
  their bytes.

A snippet that its task has seen before is settled there. A passage that a large part
of all documents share therefore sends one digest per task and not one per document.

At the edges of such a passage, nearly every document has a snippet of its own with
the same anchor. These crowded anchors are found first. Their snippets are dealt by
digest, and then as hashes of single strings, of which each task again sends only the
first of a kind, so no anchor is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import rolling
from paddock.tables import load

LENGTH = 100
ANCHOR = 32
#: Bytes of text whose snippets a task holds at a time.
CHUNK = 32_000_000
#: An anchor with more different snippets than this is crowded.
MANY = 1000
#: Fewer different snippets in one chunk don't count towards a crowd.
SEVERAL = 4
#: Single strings that a task holds at a time.
STRINGS = 1_000_000
_PLACE = np.uint64((1 << 21) - 1)


def _snippets(document: int, raw: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, digest and byte range of every run of string starts with one anchor."""
    for base in range(0, len(raw) - LENGTH + 1, rolling.PIECE):
        piece = np.frombuffer(raw, np.uint8, min(rolling.PIECE + LENGTH - 1, len(raw) - base), base)
        sums = rolling.running_sums(piece)
        hashes = rolling.windows(sums, ANCHOR)
        # The place in the low bits makes the leftmost of equal anchors the smallest.
        lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while 2 * width <= wanted:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        lowest = np.minimum(lowest[: len(piece) - LENGTH + 1], lowest[wanted - width :])
        starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        stops = np.append(starts[1:], len(lowest)) + LENGTH - 1
        yield (lowest[starts] >> np.uint64(21)).astype(np.int64), rolling.spans(sums, starts, stops).view(np.int64), np.full(len(starts), document), starts + base, stops + base


def _settle(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Snippets of a chunk; those that occur earlier in it come back as joined ranges without a digest."""
    table = pd.DataFrame(dict(zip(["anchor", "digest", "document", "start", "stop"], map(np.concatenate, zip(*parts)))))
    table = table.sort_values(["document", "start"], kind="stable").drop_duplicates(["document", "start", "digest"])
    again = table["digest"].duplicated()
    new, old = table[~again].astype({"digest": "Int64"}), table[again]
    run = ((old["document"] != old["document"].shift()) | (old["start"] > old["stop"].shift())).cumsum()
    ranges = old.groupby(run.to_numpy()).agg({"document": "first", "start": "first", "stop": "max"})
    # Settled ranges need not meet the others; dealing them by document spreads common passages.
    return pd.concat([new, ranges.assign(anchor=ranges["document"], digest=pd.array([None] * len(ranges), "Int64"))[new.columns]])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts, size = [], 0
    for batch in batches:
        for document, raw in zip(batch["document"], batch["raw"]):
            parts.extend(_snippets(document, raw))
            size += len(raw)
            if size > CHUNK:
                yield _settle(parts)
                parts, size = [], 0
    if parts:
        yield _settle(parts)


def _crowds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The number of different snippets of every anchor that has several in a chunk."""
    for table in _cut(batches):
        counts = table.loc[table["digest"].notna(), "anchor"].value_counts()
        counts = counts[counts >= SEVERAL]
        yield pd.DataFrame({"anchor": counts.index.to_numpy(), "n": counts.to_numpy()})


def _marks(texts: DataFrame) -> DataFrame:
    """Per document, the ranges that repeat something (``again``) and the snippets still to be compared."""
    long_enough = texts.where(F.col("document").isNotNull() & (F.octet_length("raw") >= LENGTH)).select("document", "raw")
    # At most one anchor for every MANY snippets, so the list is small enough to send to every task.
    crowds = long_enough.mapInPandas(_crowds, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") > MANY)
    snippets = long_enough.mapInPandas(_cut, "anchor long, digest long, document long, start long, stop long").join(F.broadcast(crowds), "anchor", "left")
    # With its digest in the anchor's place, a crowded snippet meets only its equals.
    snippets = snippets.withColumn("anchor", F.coalesce(F.when(F.col("n").isNotNull(), F.col("digest")), "anchor")).drop("n").repartition("anchor")
    crowded = F.coalesce(F.col("anchor") == F.col("digest"), F.lit(False))
    met = Window.partitionBy("anchor")
    # Rows that repeat a document under its own id tie, and neither is a repeat of the other.
    place = F.rank().over(Window.partitionBy("anchor", "digest").orderBy("document", "start"))
    marked = snippets.select(
        "*", crowded.alias("crowded"), (F.col("digest").isNull() | (place > 1)).alias("again"), (F.min("digest").over(met) < F.max("digest").over(met)).alias("differ")
    ).where("again or differ or crowded")
    return marked.groupBy("document").agg(F.collect_list(F.struct("start", "stop", "anchor", "crowded", "again")).alias("marks"))


UNSETTLED = "anchor long, document long, start long, stop long, again boolean, snippet binary"


def _single_strings(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Strings under their hashes in place of an anchor, and joined ranges of those that occur earlier in the same parts."""
    table = _settle(parts)
    return table.assign(again=table["digest"].isna().astype(bool), snippet=None).drop(columns="digest")


def _send_unsettled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with its bytes for every snippet that has to be compared; crowded ones as single strings."""
    strings, held = [], 0
    for batch in batches:
        rows = []
        for document, raw, starts, stops, anchors, crowded in zip(*(batch[c] for c in ("document", "raw", "starts", "stops", "anchors", "crowded"))):
            if starts is None or raw is None:
                continue
            for start, stop, anchor, single in zip(starts.tolist(), stops.tolist(), anchors.tolist(), crowded.tolist()):
                if stop > len(raw):
                    continue
                if not single:
                    rows.append((anchor, document, start, stop, False, raw[start:stop]))
                    continue
                hashes = rolling.windows(rolling.running_sums(np.frombuffer(raw, np.uint8, stop - start, start)), LENGTH).view(np.int64)
                places = np.arange(start, start + len(hashes))
                strings.append((hashes, hashes, np.full(len(hashes), int(document)), places, places + LENGTH))
                held += len(hashes)
            if held > STRINGS:
                yield _single_strings(strings)
                strings, held = [], 0
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in UNSETTLED.split(", ")])
    if strings:
        yield _single_strings(strings)


def _unsettled(marked: DataFrame) -> DataFrame:
    """What has to be compared, to be dealt by ``anchor``."""
    open_marks = F.filter("marks", lambda m: ~m["again"])
    return marked.select(
        "document", "raw", open_marks["start"].alias("starts"), open_marks["stop"].alias("stops"), open_marks["anchor"].alias("anchors"), open_marks["crowded"].alias("crowded")
    ).mapInPandas(_send_unsettled, UNSETTLED)


def _repeated(table: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges (document, start, stop) of the strings that an earlier snippet with the same anchor holds as well."""
    table = table.sort_values(["document", "start"], kind="stable")
    single = table["snippet"].isna()
    strings = table[single].drop_duplicates(["anchor", "document", "start", "stop"])
    found = [strings.loc[strings["again"].astype(bool) | strings.duplicated(["anchor", "again"]), ["document", "start", "stop"]]]
    table = table[~single].drop_duplicates(["document", "start", "snippet"])
    # Anchors are independent of each other; blocks of whole anchors bound the memory.
    for _, block in table.groupby(table["anchor"].to_numpy() % max(1, len(table) // 20_000)):
        sizes = block["snippet"].str.len().to_numpy()
        raw = np.frombuffer(b"".join(block["snippet"]), np.uint8)
        begins = np.cumsum(sizes) - sizes
        count = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(block)), count)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = begins[row] + offset
        hashes = rolling.spans(rolling.running_sums(raw), at, at + LENGTH)
        again = np.ones(len(row), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        edge = np.flatnonzero(again & ~np.append(False, again[:-1] & (row[1:] == row[:-1])))
        last = np.flatnonzero(again & ~np.append(again[1:] & (row[1:] == row[:-1]), False))
        starts = block["start"].to_numpy()
        found.append(pd.DataFrame({"document": block["document"].to_numpy()[row[edge]], "start": starts[row[edge]] + offset[edge], "stop": starts[row[last]] + offset[last] + LENGTH}))
    return pd.concat(found, ignore_index=True)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats among snippets sorted by anchor; an anchor's snippets may go on in the next batch."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            last = batch["anchor"] == batch["anchor"].iloc[-1]
            rest = batch[last]
            yield _repeated(batch[~last])
    if rest is not None:
        yield _repeated(rest)


def remove_ranges(raw: str, starts: Column, stops: Column) -> Column:
    """A struct column (kept, n_removed, n_spans) of binary texts without the bytes in their ranges, which may overlap."""

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, low, high in zip(texts, starts, stops):
            text = text or b""
            if not len(low):
                rows.append((text, 0, 0))
                continue
            order = np.argsort(low, kind="stable")
            low, high = low[order], np.maximum.accumulate(high[order])
            first = np.append(True, low[1:] > high[:-1])
            begins, ends = low[first].tolist(), high[np.append(first[1:], True)].tolist()
            kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)]))
            rows.append((kept, len(text) - len(kept), len(begins)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut(F.col(raw), starts, stops)


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, kept, n_removed, n_spans): every text's remaining bytes and what was removed.

    Texts count as UTF-8 bytes, and a null text as an empty one. Texts shorter
    than a string and rows with a null id stay whole and repeat nothing. Rows
    that share an id are taken as one document.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("document"), F.col(text).cast("binary").alias("raw"))
    # Both uses of this join take all of its columns, so that Spark shuffles the texts once.
    marked = texts.join(_marks(texts), "document", "left")
    compared = _unsettled(marked).repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compare, "document long, start long, stop long")
    edges = compared.groupBy("document").agg(F.collect_list(F.struct("start", "stop")).alias("edges"))
    settled, none = F.filter("marks", lambda m: m["again"]), F.array().cast("array<long>")
    starts, stops = (F.concat(F.coalesce(settled[end], none), F.coalesce(f"edges.{end}", none)) for end in ("start", "stop"))
    return marked.join(edges, "document", "left").select(
        F.col("document").cast(documents.schema[id_column].dataType).alias(id_column),
        F.coalesce(F.octet_length("raw"), F.lit(0)).cast("long").alias("n_bytes"),
        remove_ranges("raw", starts, stops).alias("_cut"),
    ).select(id_column, "n_bytes", "_cut.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, and a digest of what remains."""
    return without_repeats(load(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
