"""How the vocabulary of each source differs from that of its language.

Terms count only if enough documents of a language hold them. They are found by
iceberg refinement of byte prefixes: a first pass over the texts counts the documents
of every short prefix, and each further pass extends only the prefixes that enough
documents hold. A prefix is never rarer than the terms it begins, so nothing is lost,
and the long tail of rare terms is never shuffled term by term. Tasks learn which
prefixes are worth extending from a table of bits of fixed size; a prefix that passes by a
hash collision is counted like any other and dropped by its exact count.

Shares and divergences are whole numbers, so results do not depend on the order of sums.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import broadcast_marks, is_marked, settle
from paddock.tables import load

#: Bytes of the prefixes of the first level, and how many times longer those of each further level are.
FIRST_PREFIX, GROWTH = 8, 4
#: Bytes of text that are cut into terms at a time.
BLOCK = 4_000_000
SCALE = 1_000_000_000

#: Lower-case letters for letters, bytes of longer characters as they are, zero for all else.
LETTERS = np.array([b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], np.uint8)
PREFIXES = "lang string, source string, prefix binary, whole boolean, documents long, uses long"


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // BLOCK)) + 1).tolist()
    for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(start, stop - start)


class _Terms:
    """The terms of a block of texts, as positions in one array of bytes."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        starts = offsets - offsets[0]
        letters = LETTERS[raw]
        inside = letters != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        texts_begin = starts[:-1][starts[:-1] < len(raw)]
        first[texts_begin] = inside[texts_begin]
        self.letters = letters[inside]
        self.begin = np.flatnonzero(first[inside])
        self.length = np.diff(np.append(self.begin, len(self.letters)))
        self.text = np.searchsorted(starts, np.flatnonzero(first), side="right") - 1

    def prefixes(self, chosen: np.ndarray, length: int) -> pa.DictionaryArray:
        """The first ``length`` bytes of the chosen terms."""
        sizes = np.minimum(self.length[chosen], length)
        ends = np.cumsum(sizes)
        places = np.repeat(self.begin[chosen] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(self.letters[places])]).dictionary_encode()


def _checksums(lang: str, prefixes: list[bytes]) -> np.ndarray:
    seed = zlib.crc32(lang.encode() + b"\0")
    return np.fromiter((zlib.crc32(p, seed) for p in prefixes), np.int64, len(prefixes))


def _count_prefixes(length: int, parent: int, marks: Broadcast | None, by_source: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents and uses of every prefix of ``length`` bytes whose first ``parent`` bytes are marked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                terms = _Terms(block["text"])
                lang, source = block["lang"].dictionary_encode(), block["source"].dictionary_encode()
                langs, sources = lang.dictionary, source.dictionary
                lang = lang.indices.to_numpy().astype(np.int64)
                group = lang * len(sources) + source.indices.to_numpy() if by_source else lang
                chosen, held = np.arange(len(terms.length)), None
                if marks is not None:
                    if not by_source:
                        chosen = chosen[terms.length > parent]
                    held = terms.prefixes(chosen, parent)
                    size = max(1, len(held.dictionary))
                    pairs = lang[terms.text[chosen]] * size + held.indices.to_numpy()
                    keep = np.zeros(len(langs) * size, bool)
                    keep[pairs] = True
                    for k, name in enumerate(langs.to_pylist()):
                        own = np.flatnonzero(keep[k * size : (k + 1) * size])
                        keep[own + k * size] = is_marked(marks, _checksums(name, held.dictionary.take(pa.array(own)).to_pylist()))
                    chosen, held = chosen[keep[pairs]], held.filter(pa.array(keep[pairs])) if parent == length else None
                if not len(chosen):
                    continue
                if held is None:
                    held = terms.prefixes(chosen, length)
                size = 2 * len(held.dictionary)
                code = 2 * held.indices.to_numpy().astype(np.int64) + (terms.length[chosen] <= length)
                each, uses = np.unique(terms.text[chosen] * size + code, return_counts=True)
                found, place = np.unique(group[each // size] * size + each % size, return_inverse=True)
                where, code = found // size, found % size
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(pa.array(where // len(sources) if by_source else where)),
                        sources.take(pa.array(where % len(sources))) if by_source else pa.nulls(len(found), pa.string()),
                        held.dictionary.take(pa.array(code // 2)),
                        pa.array(code % 2 == 1),
                        pa.array(np.bincount(place, minlength=len(found))),
                        pa.array(np.bincount(place, uses, len(found)).astype(np.int64)),
                    ],
                    ["lang", "source", "prefix", "whole", "documents", "uses"],
                )

    return count


def _marks(prefixes: DataFrame) -> Broadcast:
    return broadcast_marks(prefixes, F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "prefix")))


def frequent_terms(texts: DataFrame, least: int) -> DataFrame:
    """(lang, prefix) of every whole term that at least ``least`` documents of a language hold.

    ``texts`` has the string columns lang, source and text without nulls. A pass
    over the texts is made for every level up to the longest prefix still held by enough documents.
    """
    length, parent, marks, kept = FIRST_PREFIX, 0, None, []
    while True:
        counted = texts.mapInArrow(_count_prefixes(length, parent, marks, by_source=False), PREFIXES)
        level = settle(counted.groupBy("lang", "prefix", "whole").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least))
        kept.append(level.where("whole").select("lang", "prefix"))
        longer = level.where("not whole").select("lang", "prefix")
        if longer.isEmpty():
            break
        length, parent, marks = GROWTH * length, length, _marks(longer)
    terms = kept[0]
    for level in kept[1:]:
        terms = terms.unionByName(level)
    return terms


def term_uses(texts: DataFrame, least: int) -> DataFrame:
    """(lang, source, term, uses, lang_uses) of every frequent term in every source that uses it."""
    terms = frequent_terms(texts, least)
    longest = terms.agg(F.max(F.octet_length("prefix"))).first()[0] or 1
    counted = texts.mapInArrow(_count_prefixes(longest, longest, _marks(terms), by_source=True), PREFIXES).where("whole")
    uses = counted.groupBy("lang", "prefix", "source").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))
    # One entry per source of the language, so that its totals need no second shuffle.
    gathered = uses.groupBy("lang", "prefix").agg(
        F.sum("documents").alias("documents"), F.sum("uses").alias("lang_uses"), F.collect_list(F.struct("source", "uses")).alias("sources")
    )
    return gathered.where(F.col("documents") >= least).select("lang", F.decode("prefix", "UTF-8").alias("term"), "lang_uses", "sources")


def share(uses: Column | int, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1; decimals keep the product exact for any count."""
    smoothed = (F.lit(uses) if isinstance(uses, int) else uses).cast("decimal(20,0)") + 2
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * smoothed, total.cast("decimal(20,0)") + 2 * terms.cast("decimal(20,0)")) + 1


def _divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The divergence of every two sources of a language, summed over a batch of terms."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, k))
            absent = rows["absent"][0].values.to_numpy()
            for start in range(0, len(rows), step := max(1, 2_000_000 // len(absent))):
                found = rows["found"].slice(start, step)
                values = np.repeat(absent[:, None], len(found), axis=1)
                flat = found.flatten()
                values[flat.field("seat").to_numpy(), pc.list_parent_indices(found).to_numpy()] = flat.field("share").to_numpy()
                for seat in range(len(absent) - 1):
                    others = values[seat + 1 :]
                    apart = others - values[seat]
                    total = (apart * apart // (others + values[seat])).sum(axis=1)
                    n = len(total)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array([seat] * n, pa.int32()), pa.array(np.arange(seat + 1, seat + 1 + n, dtype=np.int32)), pa.array(total)], ["lang", "seat", "other", "value"])


def source_divergence(documents: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """How far each source's vocabulary is from the other sources' and which terms set it apart.

    Returns (lang, source, part, item, value, rank). Rows of part ``pair`` compare
    a source with every other source of its language, over all frequent terms. Rows of
    part ``term`` name the ``top`` terms that the source uses more than its language
    does. Ties are broken by the item's UTF-8 bytes.

    Null texts, languages and sources are read as empty strings. A source without
    frequent terms takes part like any other; in a language without frequent terms all
    sources are at distance 0. An empty table gives no rows; other columns don't matter,
    and repeated rows count each.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    used = settle(term_uses(texts, least))
    langs = used.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    totals = used.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.uses").alias("total"))
    seat = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = settle(groups.fillna(0, ["total", "terms", "lang_total"]).withColumn("seat", seat))

    member = F.struct("seat", "source", "total", F.when(F.col("terms") > 0, share(0, F.col("total"), F.col("terms"))).alias("absent"))
    members = groups.where("terms > 0").groupBy("lang", "terms", "lang_total").agg(F.array_sort(F.collect_list(member)).alias("members"))
    apart = used.select("lang", "term", "lang_uses", F.explode("sources").alias("s")).select("lang", "term", "lang_uses", "s.*")
    apart = apart.join(groups, ["lang", "source"]).withColumn("share", share(F.col("uses"), F.col("total"), F.col("terms")))

    q = share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    value = F.expr("(share - q) * (share - q) div (share + q)")
    terms = apart.withColumn("q", q).where("share > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))

    found = apart.groupBy("lang", "term").agg(F.collect_list(F.struct("seat", "share")).alias("found"))
    found = found.join(members.select("lang", F.col("members.absent").alias("absent")), "lang").select("lang", "absent", "found")
    halves = found.mapInArrow(_divergences, "lang string, seat int, other int, value long").groupBy("lang", "seat", "other").agg(F.sum("value").alias("value"))
    both = halves.unionByName(halves.select("lang", F.col("other").alias("seat"), F.col("seat").alias("other"), "value"))
    others = groups.select("lang", F.col("seat").alias("other"), F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("seat <> other").join(both, ["lang", "seat", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return source_divergence(load(spark, folder, "documents"))
