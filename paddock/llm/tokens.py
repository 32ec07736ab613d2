"""Token counts of whole texts without building their token ids.

Where a tokenizer only uses blanks to separate words, the number of pieces of a
pre-token depends on nothing else. The pieces of every distinct pre-token of the
corpus are then counted once, joined to how often the documents hold them, and summed. A
tokenizer that keeps blanks encodes whole texts.

What stands between two blanks is always split into the same pre-tokens, so documents
count these words. The most common words of the corpus, a bounded number, are sent to all
tasks with their totals: they make up most of every text, and none of them gathers its
occurrences in one task. All other words are joined.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from paddock.llm.common import settle
from paddock.session import run_folder
from paddock.tables import load, write_table

#: Bytes of text whose words a task groups at a time.
BLOCK = 4_000_000
#: Words sent to every task, at most, and the bytes of the longest among them.
COMMON, COMMON_BYTES = 400_000, 60
TOKEN_LIMIT = 2048


def _drops_blanks(tokenizer: Tokenizer) -> bool:
    """True if blanks only separate pre-tokens, so that a text may be cut at them."""
    return tokenizer.pre_tokenizer is not None and [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a b  c")] == ["a", "b", "c"]


def token_count(text: str | Column, definition: str) -> Column:
    """The number of tokens of each text of a column, as a long; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            yield pd.Series([len(tokenizer.encode(text, add_special_tokens=False)) if text else 0 for text in texts], dtype="int64")

    return count(text)


def pre_tokens(word: str | Column, definition: str) -> Column:
    """The parts of each word that are encoded independently; a word with a special string in it stays whole."""

    @F.pandas_udf("array<string>")
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer.from_str(definition)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        parts = tokenizer.pre_tokenizer.pre_tokenize_str
        for words in batches:
            normal = [None if any(s in word for s in special) else normalize(word) for word in words]
            yield pd.Series([[word] if text is None else [text[a:b] for _, (a, b) in parts(text)] for word, text in zip(words, normal)])

    return split(word)


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray]]:
    """Blocks of rows, with their words and the place of each word's row in the block."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["_text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // BLOCK)) + 1).tolist()
    for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
        block = batch.slice(start, stop - start)
        words = pc.split_pattern(pc.replace_substring(block["_text"], "\n", " "), " ")
        yield block, pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words).dictionary_encode()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in _word_blocks(batch):
            uses = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(uses)], ["word", "uses"])


def _sum_common(common: Broadcast, keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every row with the tokens of its common words, and its other words with their frequencies."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = pa.array(common.value[0], pa.string()), np.array([*common.value[1], 0], np.int64)
        for batch in batches:
            for block, rows, words in _word_blocks(batch):
                place = pc.fill_null(pc.index_in(words.dictionary, known), len(known)).to_numpy()[words.indices.to_numpy()]
                totals = np.bincount(rows, pieces[place], len(block)).astype(np.int64)
                rare, size = place == len(known), max(1, len(words.dictionary))
                each, uses = np.unique(rows[rare] * size + words.indices.to_numpy()[rare], return_counts=True)
                offsets = np.append(0, np.cumsum(np.bincount(each // size, minlength=len(block)))).astype(np.int32)
                others = pa.StructArray.from_arrays([words.dictionary.take(pa.array(each % size)), pa.array(uses)], ["word", "uses"])
                yield pa.RecordBatch.from_arrays([*(block[c] for c in keep), pa.array(totals), pa.ListArray.from_arrays(pa.array(offsets), others)], [*keep, "_common", "_others"])

    return summed


def word_pieces(words: DataFrame, definition: str) -> DataFrame:
    """(word, uses, pieces): distinct words with their tokens. Every distinct pre-token is encoded once."""
    split = words.select("word", "uses", F.explode(pre_tokens("word", definition)).alias("part"))
    pieces = split.select("part").distinct().withColumn("n", token_count("part", definition))
    return split.join(pieces, "part").groupBy("word").agg(F.max("uses").alias("uses"), F.sum("n").alias("pieces"))


def _most_common(words: DataFrame) -> DataFrame:
    """The most common short words, at most ``COMMON``: all those from some frequency on."""
    short = words.where(F.octet_length("word") <= COMMON_BYTES).withColumn("level", F.floor(8 * F.log2("uses")))
    level, count = None, 0
    for row in short.groupBy("level").count().orderBy(F.desc("level")).toLocalIterator():
        count += row["count"]
        if count > COMMON:
            break
        level = row["level"]
    return short.where(F.lit(False) if level is None else F.col("level") >= level).select("word", "pieces")


def count_tokens(documents: DataFrame, definition: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and ``n_tokens``, the number of tokens of its text, as a long.

    ``definition`` is the content of a tokenizer's JSON file. Counts equal the
    length of the library's encoding without added special tokens, truncation or
    padding; special strings inside a text count as the library treats them. Null
    and empty texts have no tokens, and repeated rows are counted each.
    """
    if not _drops_blanks(Tokenizer.from_str(definition)):
        return documents.select(*keep, token_count(text, definition).alias("n_tokens"))
    texts = documents.select(*keep, F.col(text).alias("_text"))
    counted = texts.select("_text").mapInArrow(_count_words, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    # Written as compressed tables, as they hold every distinct word of the corpus.
    folder = run_folder(documents.sparkSession, "token_words")
    distinct = write_table(counted.where("word <> ''"), f"{folder}/counted")
    words = write_table(word_pieces(distinct, definition), f"{folder}/pieces")
    common = _most_common(words).toPandas()
    # Two blanks in a row have an empty word between them.
    shared = documents.sparkSession.sparkContext.broadcast((["", *common["word"]], [0, *common["pieces"]]))
    frequencies = ArrayType(StructType([StructField("word", StringType()), StructField("uses", LongType())]))
    schema = StructType([*documents.select(*keep).schema, StructField("_common", LongType()), StructField("_others", frequencies)])
    summed = settle(texts.mapInArrow(_sum_common(shared, keep), schema)).withColumn("_row", F.monotonically_increasing_id())
    others = summed.select("_row", F.explode("_others").alias("other")).select("_row", "other.*")
    rest = others.join(words.select("word", "pieces"), "word").groupBy("_row").agg(F.sum(F.col("uses") * F.col("pieces")).alias("_rest"))
    total = F.col("_common") + F.coalesce("_rest", F.lit(0))
    return summed.drop("_others").join(rest, "_row", "left").select(*keep, total.cast("long").alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document under the lower-casing word tokenizer, and whether it exceeds the context limit."""
    definition = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sized = load(spark, folder, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    return count_tokens(sized, definition, ["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
