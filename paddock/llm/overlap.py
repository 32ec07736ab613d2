"""Documents that share most of their word n-grams: an exact Jaccard self-join.

Every document is a set of word n-grams. Hashing the n-grams into groups turns the
set into a point, the number of n-grams in each group. Two sets can't share more than the
smaller count of every group, so the summed minima bound their overlap, and the
largest counts of a box of points bound the overlap with anything in the box.

In so many dimensions boxes of unlike points exclude nothing, so the upper nodes of the tree fix
the content of some groups instead: similar sets of a given size differ in at most D
n-grams, and with the groups cut into D + 1 slices, one slice is the same in both.
Every set is filed once per slice, and sets with a slice in common form a family.

Families may be as large as a third of the corpus, so they aren't compared pair by
pair. First every member is verified against the family's first one, which links most copies.
Only families that still hold unconnected members are searched through the boxes, and
only for pairs that would connect something new. All links are verified on the n-grams.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import broadcast_marks, is_marked, settle
from paddock.llm.components import components
from paddock.llm.rolling import mix, running_sums, spans
from paddock.tables import load

WORDS = 3
#: Two sets are linked if they share at least 90 of 100 n-grams of their union.
PERCENT = 90
GROUPS = 64
#: Points in a box.
BOX = 1024

#: Smaller sets are only linked with equal ones: one n-gram more or less is over a tenth.
SMALLEST = PERCENT // (100 - PERCENT)


def _size_classes() -> np.ndarray:
    """Lower bounds of classes of set sizes, each a fifth wider than the one before."""
    bounds = [SMALLEST]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 6 // 5))
    return np.array(bounds)


CLASSES = _size_classes()


def ngram_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer words is one n-gram; without words it has none.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(b" ".join(tokens), np.uint8)
    gaps = np.flatnonzero(raw == 32)
    held = min(words, len(tokens))
    starts = np.append(0, gaps + 1)[: len(tokens) - held + 1]
    ends = np.append(gaps, len(raw))[held - 1 :]
    return np.unique(spans(running_sums(raw), starts, ends))


def _slices(hashes: np.ndarray) -> np.ndarray:
    """One key per slice of the set, for every size class in which it may have a smaller or larger partner."""
    size = len(hashes)
    if size < SMALLEST:
        return np.empty(0, np.uint64)
    first, last = np.searchsorted(CLASSES, [max(SMALLEST, -(-PERCENT * size // 100)), size], side="right") - 1
    keys = []
    for number in range(first, last + 1):
        count = (CLASSES[number + 1] - 1) // SMALLEST + 1
        dealt = (mix(hashes + np.uint64(number)) % np.uint64(count)).astype(np.int64)
        order = np.argsort(dealt)
        sums = np.append(np.uint64(0), np.cumsum(mix(hashes[order] ^ np.uint64(count)), dtype=np.uint64))
        cuts = np.searchsorted(dealt[order], np.arange(count + 1))
        names = mix(np.arange(count, dtype=np.uint64) + np.uint64(number << 40))
        keys.append(mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ names))
    return np.concatenate(keys)


def _digests(hashes: np.ndarray) -> tuple[int, int]:
    """128 bits that name the set."""
    sums = (mix(hashes).sum(dtype=np.uint64), mix(~hashes).sum(dtype=np.uint64))
    return tuple(np.array(sums, np.uint64).view(np.int64).tolist())


SETS = "id long, size long, name long, name2 long, counts binary, slices array<long>"


def _describe(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for name, text in zip(batch["id"], batch["text"]):
            hashes = ngram_hashes(text, words)
            counts = np.bincount((hashes % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)
            rows.append((name, len(hashes), *_digests(hashes), counts.tobytes(), _slices(hashes).view(np.int64)))
        yield pd.DataFrame(rows, columns=["id", "size", "name", "name2", "counts", "slices"]).astype({"id": "Int64"})


def _wanted_sets(batches: Iterator[pd.DataFrame], words: int, marks: Broadcast) -> Iterator[pd.DataFrame]:
    for batch in batches:
        wanted = is_marked(marks, np.fromiter((zlib.crc32(str(i).encode()) for i in batch["id"]), np.int64, len(batch)))
        rows = [(len(h), *_digests(h), h.view(np.int64)) for h in (ngram_hashes(t, words) for t in batch["text"][wanted])]
        yield pd.DataFrame(rows, columns=["size", "name", "name2", "hashes"])


class _Box:
    """Points of one family with a common bound."""

    def __init__(self, nodes: np.ndarray, labels: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> None:
        self.nodes, self.labels, self.sizes, self.counts = nodes, labels, sizes, counts

    @classmethod
    def unpack(cls, nodes: bytes, labels: bytes, sizes: bytes, counts: bytes) -> _Box:
        return cls(*[np.frombuffer(x, np.int64) for x in (nodes, labels, sizes)], np.frombuffer(counts, np.int32).reshape(-1, GROUPS))

    def pack(self) -> tuple:
        return (int(self.nodes[0]), int(self.labels.min()), int(self.labels.max()), int(self.sizes.min()), int(self.sizes.max()), *[x.tobytes() for x in (self.nodes, self.labels, self.sizes, self.counts)])


def _close(overlap, size, other):
    """Whether an overlap, or a bound of it, is enough for sets of these sizes; takes numbers, arrays and columns."""
    return (100 + PERCENT) * overlap >= PERCENT * (size + other)


def _propose(left: _Box, right: _Box, best: bool) -> Iterator[np.ndarray]:
    """Unconnected pairs that may be similar: all of them, or the likeliest for every point and component."""
    if not _close(np.minimum(left.counts.max(0), right.counts.max(0)).sum(), left.sizes.min(), right.sizes.min()):
        return
    for i in range(len(left.nodes)):
        bounds = np.minimum(right.counts, left.counts[i]).sum(axis=1)
        near = np.flatnonzero(_close(bounds, left.sizes[i], right.sizes) & (right.labels != left.labels[i]))
        if best and len(near):
            near = near[np.argsort(-bounds[near] / (right.sizes[near] + left.sizes[i]))]
            near = near[np.unique(right.labels[near], return_index=True)[1]]
        if len(near):
            yield np.column_stack([np.full(len(near), left.nodes[i]), right.nodes[near]])


def _in_frames(pairs: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    held, count = [], 0
    for some in pairs:
        held.append(some)
        count += len(some)
        if count >= 100_000:
            yield pd.DataFrame(np.concatenate(held), columns=["node", "other"])
            held, count = [], 0
    if held:
        yield pd.DataFrame(np.concatenate(held), columns=["node", "other"])


PAIRS = "node long, other long"
BOXES = "family long, first long, low long, high long, least long, most long, nodes binary, labels binary, sizes binary, counts binary"


def _search_boxes(batches: Iterator[pd.DataFrame], best: bool) -> Iterator[pd.DataFrame]:
    """Pairs within the boxes of a sorted partition, and the boxes of families that go on in another box or partition."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    family = rows["family"].to_numpy()
    columns = [rows[c].to_numpy() for c in ("node", "label", "size")] + [np.frombuffer(b"".join(rows["counts"]), np.int32).reshape(-1, GROUPS)]
    starts = np.flatnonzero(np.append(True, family[1:] != family[:-1]))
    names, open_boxes = [c.split()[0] for c in f"{PAIRS}, {BOXES}".split(", ")], []

    def within() -> Iterator[np.ndarray]:
        for start, stop in zip(starts, np.append(starts[1:], len(family))):
            for at in range(start, stop, BOX):
                box = _Box(*[c[at : min(at + BOX, stop)] for c in columns])
                yield from _propose(box, box, best)
                if stop - start > BOX or start == 0 or stop == len(family):
                    open_boxes.append((None, None, int(family[start]), *box.pack()))

    for pairs in _in_frames(within()):
        yield pairs.reindex(columns=names)
    yield pd.DataFrame(open_boxes, columns=names)


def _search_box_pairs(batches: Iterator[pd.DataFrame], best: bool) -> Iterator[pd.DataFrame]:
    def between() -> Iterator[np.ndarray]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                left, right = _Box.unpack(*row[:4]), _Box.unpack(*row[4:])
                yield from _propose(left, right, best)
                if best:
                    yield from _propose(right, left, best)

    yield from _in_frames(between())


def _unconnected_pairs(members: DataFrame, best: bool) -> DataFrame:
    """Pairs of a family that may be similar and aren't connected yet. ``members``: family, node, label, size, counts."""
    mixed = members.groupBy("family").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("family")
    placed = members.join(mixed, "family").repartitionByRange("family", "label", "size", "node").sortWithinPartitions("family", "label", "size", "node")
    found = settle(placed.mapInPandas(lambda rows: _search_boxes(rows, best), f"{PAIRS}, {BOXES}"))
    content = ("nodes", "labels", "sizes", "counts")
    boxes = found.where("nodes is not null").drop("node", "other")
    others = boxes.select("family", *[F.col(c).alias(f"other_{c}") for c in boxes.columns if c != "family"])
    connected = (F.col("low") == F.col("high")) & (F.col("other_low") == F.col("other_high")) & (F.col("low") == F.col("other_low"))
    sized = (100 * F.col("most") >= PERCENT * F.col("other_least")) & (100 * F.col("other_most") >= PERCENT * F.col("least"))
    pairs = boxes.join(others, "family").where((F.col("first") < F.col("other_first")) & ~connected & sized)
    across = pairs.select(*content, *[f"other_{c}" for c in content]).mapInPandas(lambda rows: _search_box_pairs(rows, best), PAIRS)
    every = found.where("node is not null").select("node", "other").unionByName(across)
    return every.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough."""
    others = sets.select(F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("hashes").alias("other_hashes"))
    overlap = F.size(F.array_intersect("hashes", "other_hashes"))
    return pairs.join(sets, "node").join(others, "other").where(_close(overlap, F.col("size"), F.col("other_size"))).select("node", "other")


def overlapping_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """Every document's number of distinct n-grams and its group: (id, n_shingles, component_id).

    ``component_id`` is the smallest id reachable by links, the document's own included.
    Null texts and texts without words have no n-grams and no links. Repeated rows
    and equal texts are linked. A row without an id gets the group of its equals, if one
    of them has an id, but leads to no other text. An id with several texts has a row for each.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    described = settle(texts.mapInPandas(lambda rows: _describe(rows, words), SETS))
    name = ["size", "name", "name2"]
    rows = described.withColumn("row", F.monotonically_increasing_id()).where("size > 0 and id is not null")
    # One row stands for all with the same set.
    nodes = settle(rows.groupBy(*name).agg(F.min("row").alias("node"), F.min("id").alias("id"), F.any_value("counts").alias("counts")))
    equals = rows.select("row", *name).join(nodes.select("node", *name), name).select("row", "node")

    filed = rows.select("row", F.explode("slices").alias("slice"))
    firsts = filed.groupBy("slice").agg(F.min("row").alias("first"), F.max("row").alias("_last")).where("first < _last").drop("_last")
    shared = filed.join(firsts, "slice").select("first", "row").distinct().join(equals, "row")
    shared = shared.join(equals.select(F.col("row").alias("first"), F.col("node").alias("family")), "first").where("family <> node").select("family", "node").distinct()
    families = settle(shared.unionByName(shared.select("family", F.col("family").alias("node")).distinct()))

    wanted = nodes.join(families, "node", "left_semi").select("node", "id", *name)
    marks = broadcast_marks(wanted, F.crc32(F.col("id").cast("string").cast("binary")))
    computed = texts.where("id is not null").mapInPandas(lambda rows: _wanted_sets(rows, words, marks), "size long, name long, name2 long, hashes array<long>")
    sets = settle(computed.join(wanted, name).select("node", "size", "hashes"))

    points = nodes.select("node", "size", "counts")
    links = settle(_links(families.where("family <> node").select(F.col("family").alias("node"), F.col("node").alias("other")), sets))
    for best in (True, False):
        groups = components(links)
        members = families.join(points, "node").join(groups, "node", "left").select("family", "node", F.coalesce("component", "node").alias("label"), "size", "counts")
        more = settle(_unconnected_pairs(members, best))
        if more.isEmpty():
            break
        links = settle(links.unionByName(_links(more, sets)))
    groups = nodes.join(components(links), "node", "left").select(*name, "id", F.coalesce("component", "node").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = groups.join(smallest, "group").select(*name, "component_id")
    return described.join(named, name, "left").select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word triples."""
    return overlapping_groups(load(spark, folder, "documents"))
