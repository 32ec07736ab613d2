"""Near-duplicate groups of documents by 64-bit similarity fingerprints.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles; similar documents differ in few bits. Two documents are linked when at
most ``max_bits`` bits differ, and linked documents form groups.

The search for close fingerprints is exact. The 64 bits are cut into
``max_bits + 2`` blocks; two fingerprints that differ in ``max_bits`` bits still
agree on two whole blocks, so every fingerprint is filed once under each pair of
blocks. Each file is sorted by Gray-code rank, which places fingerprints with
common bits next to each other, and is cut into groups; a group's node keeps the
bits that all its members share. A search adds up the differences to the shared
bits from the top node down and drops a whole group once they exceed
``max_bits``. A file that is too large for one group list is cut into several,
which are compared pairwise where their shared bits allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import settle
from paddock.llm.components import components
from paddock.tables import load

SEED = 42
FANOUT = 32
#: Fingerprints per group list; larger files are cut.
LIST_SIZE = 4096
SHINGLE_BLOCK = 1 << 16


def _fingerprint(raw: bytes | None, words: int) -> int:
    tokens = (raw or b"").lower().split()
    if not tokens:
        return 0
    text = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(tokens) - words + 1)].tolist()
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLE_BLOCK):
        hashes = np.array([digest(text[s:e], SEED) for s, e in zip(starts[i : i + SHINGLE_BLOCK], ends[i : i + SHINGLE_BLOCK])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint(text: str, words: int = 4) -> Column:
    """The 64-bit fingerprint of a text column, as a signed long.

    ASCII letters are lower-cased, words are separated by ASCII white space, and
    repeated shingles count each time. A text with fewer than ``words`` words is
    one shingle; a null text or one without words has fingerprint zero.
    """

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words) for t in texts], dtype="int64")

    return compute(F.col(text).cast("binary"))


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked positions; every label ends as the smallest position of its group."""
    while left.size:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while not np.array_equal(above := labels[labels], labels):
            labels[:] = above


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(shared bits, their values) of the groups on each level, leaves first; ``codes`` are in Gray order."""
    levels, shared, values = [], np.full(len(codes), ~np.uint64(0)), codes
    while len(values) > 1:
        starts = np.arange(0, len(values), FANOUT)
        first = np.repeat(values[starts], np.diff(np.append(starts, len(values))))
        shared = ~np.bitwise_or.reduceat((values ^ first) | ~shared, starts)
        values = values[starts] & shared
        levels.append((shared, values))
    return levels


def _link(labels: np.ndarray, queries: np.ndarray, codes: np.ndarray, offset: int, max_bits: int) -> None:
    """Merge the labels of every query (position i) with all close codes (position offset + j)."""
    levels = _levels(codes)[::-1]
    for start in range(0, len(queries), 256):
        block = queries[start : start + 256]
        who, node, spent = np.arange(len(block)), np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
        known = np.zeros(len(block), np.uint64)
        for depth, (shared, values) in enumerate([*levels, (None, codes)]):
            if depth:
                size = len(values)
                who, known, spent = (np.repeat(x, FANOUT) for x in (who, known, spent))
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < size
                who, known, spent, node = who[inside], known[inside], spent[inside], node[inside]
            bits = ~known if shared is None else shared[node] & ~known
            spent = spent + np.bitwise_count((block[who] ^ values[node]) & bits)
            near = spent <= max_bits
            who, node, spent, known = who[near], node[near], spent[near], (known | bits)[near]
        _merge(labels, start + who, offset + node)


LINKS = "node long, other long"
LISTS = "file int, bits long, seat long, shared long, value long, codes binary, ids binary"


def _search_files(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within one sorted partition, at most one for each row, and the lists that other lists must still be compared with.

    Those are the lists of a file that was cut and of the partition's first and
    last file, which may go on in the neighbouring partition.
    """
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    file, bits, rank, ids = (rows[c].to_numpy() for c in ("file", "bits", "rank", "id"))
    codes = rows["code"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.append(True, (file[1:] != file[:-1]) | (bits[1:] != bits[:-1])))
    ends = np.append(starts[1:], len(codes))
    group = np.repeat(np.arange(len(starts)), ends - starts)
    small = np.repeat(ends - starts <= FANOUT, ends - starts)
    labels = np.arange(len(codes))
    for step in range(1, FANOUT):
        left = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
        if not left.size:
            break
        left = left[np.bitwise_count(codes[left] ^ codes[left + step]) <= max_bits]
        _merge(labels, left, left + step)
    unfinished = []
    for k in np.flatnonzero((ends - starts > FANOUT) | (np.arange(len(starts)) == 0) | (ends == len(codes))):
        for start in range(starts[k], ends[k], LIST_SIZE):
            members = codes[start : min(start + LIST_SIZE, ends[k])]
            if ends[k] - starts[k] > FANOUT:
                own = np.arange(len(members))
                _link(own, members, members, 0, max_bits)
                labels[start : start + len(members)] = own + start
            if ends[k] - starts[k] > LIST_SIZE or k == 0 or ends[k] == len(codes):
                shared = ~np.bitwise_or.reduce(members ^ members[0])
                both = np.array([shared, members[0] & shared]).view(np.int64).tolist()
                unfinished.append((None, None, int(file[start]), int(bits[start]), int(rank[start]), *both, members.tobytes(), ids[start : start + len(members)].tobytes()))
    names = [c.split()[0] for c in f"{LINKS}, {LISTS}".split(", ")]
    moved = np.flatnonzero(labels != np.arange(len(codes)))
    yield pd.DataFrame({"node": ids[moved], "other": ids[labels[moved]]}).reindex(columns=names)
    yield pd.DataFrame(unfinished, columns=names)


def _search_pairs(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links between the lists of each pair, at most one for each member."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            left, right = (np.frombuffer(x, np.uint64) for x in (row.codes, row.other_codes))
            ids = np.concatenate([np.frombuffer(x, np.int64) for x in (row.ids, row.other_ids)])
            labels = np.arange(len(ids))
            _link(labels, left, right, len(left), max_bits)
            moved = np.flatnonzero(labels != np.arange(len(ids)))
            yield pd.DataFrame({"node": ids[moved], "other": ids[labels[moved]]})


def close_links(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (node, other) that connect all fingerprints with at most ``max_bits`` differing bits.

    ``codes`` has one row per distinct fingerprint: ``code`` and ``id``, both
    long. Chains of close fingerprints stay connected, but links that follow
    from others are left out, so a group of n fingerprints gives a multiple of
    n links and not n squared.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in ((a | b) for a, b in combinations(blocks, 2))]
    rank = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    filed = F.explode(F.array(*[F.struct(F.lit(i).alias("file"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]))
    rows = codes.where("id is not null").select("code", "id", filed.alias("place"), rank.alias("rank")).select("place.*", "rank", "code", "id")
    found = settle(
        rows.repartitionByRange("file", "bits", "rank")
        .sortWithinPartitions("file", "bits", "rank")
        .mapInPandas(lambda batches: _search_files(batches, max_bits), f"{LINKS}, {LISTS}")
    )
    lists = found.where("codes is not null").drop("node", "other")
    others = lists.select("file", "bits", *[F.col(c).alias(f"other_{c}") for c in ("seat", "shared", "value", "codes", "ids")])
    differing = F.bit_count(F.expr("(value ^ other_value) & shared & other_shared"))
    pairs = lists.join(others, ["file", "bits"]).where((F.col("seat") < F.col("other_seat")) & (differing <= max_bits))
    across = pairs.select("codes", "ids", "other_codes", "other_ids").mapInPandas(lambda batches: _search_pairs(batches, max_bits), LINKS)
    return found.where("node is not null").select("node", "other").unionByName(across)


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document's fingerprint and group: (id, fingerprint, component_id).

    ``component_id`` is the smallest id that links reach, the document's own
    included. Equal fingerprints are always linked, so only distinct ones are
    searched. Rows with a null id get a fingerprint and the group of their
    fingerprint, if a row with an id has it, but give a group no name.
    """
    marked = settle(documents.select(F.col(id_column).alias("id"), fingerprint(text, words).alias("code")))
    codes = settle(marked.groupBy("code").agg(F.min("id").alias("id")))
    groups = components(close_links(codes, max_bits))
    named = codes.join(groups, codes["id"] == groups["node"], "left").select("code", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "code").select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(load(spark, folder, "documents"))


def keep_one_per_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest id, or one without an id if none has any."""
    # Ids may be missing or repeated, so rows are told apart by a number of their own.
    rows = settle(documents.withColumn("_row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    groups = near_duplicate_groups(rows, "_row").select("_row", F.col("component_id").alias("_group"))
    kept = rows.select("_row", order.alias("_order")).join(groups, "_row").groupBy("_group").agg(F.min("_order").alias("_first")).select("_first._row")
    return rows.join(kept, "_row", "left_semi").drop("_row")
