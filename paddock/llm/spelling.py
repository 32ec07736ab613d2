"""Spelling variants: words that differ from a far more common word by one letter.

Neighbours are found by walking all words down a trie that is kept as a table of
edges. A state is a word at a position, on the node that its letters so far lead to.
Where a node has several edges, a state may take one that isn't its own next letter:
that spends its only edit, the rest of the word has to follow to the letter, and the
state ends on a neighbour if such a word exists. Dropping a letter works alike; an
added letter is the same pair seen from the longer word.

The edit lies in one half of a word, so the other half leads to the same node in the
trie of all words read forwards or in that of all words read backwards. States start
there, which keeps them off the crowded first levels. Depths are taken in bands, and
only words that still share their path with another word go on to the next band.

Nodes and words are named by sums of random values for every letter and place, so the
name of an edited word follows from that of the original. Names only propose pairs;
the words themselves are compared before a pair counts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import settle
from paddock.llm.rolling import mix
from paddock.tables import load

#: Letters from A to Z and from U+00C0 to U+00FF, in the one-byte encoding that holds them all.
RUN = rb"[a-z\xC0-\xFF]"
SHORTEST = 7
#: One in so many (document, word) pairs loses a letter.
TYPO_RATE = 31
#: First depth of the second band; every further band ends this many times deeper.
BAND, GROWTH = 16, 4
#: Letters worked on at a time.
BLOCK = 500_000
END = 1


def _with_typos(rows: Iterator[pd.DataFrame], shortest: int, rate: int) -> Iterator[pd.DataFrame]:
    """Words of every batch of documents and how often they occur."""
    runs = re.compile(RUN + b"{%d,}" % shortest)
    for batch in rows:
        found: Counter[bytes] = Counter()
        for name, text in zip(batch["id"], batch["text"]):
            seed = zlib.crc32(f"{name}:".encode())
            # Characters beyond the one-byte encoding are no letters here and become question marks.
            for word, uses in Counter(runs.findall(text.encode("latin-1", "replace").lower())).items():
                digest = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
                if digest % rate == 0:
                    at = digest % len(word)
                    word = word[:at] + word[at + 1 :]
                    if len(word) < shortest:
                        continue
                found[word] += uses
        yield pd.DataFrame({"word": [w.decode("latin-1") for w in found], "n": list(found.values())})


def corpus_words(documents: DataFrame, id_column: str = "doc_id", text: str = "text", shortest: int = SHORTEST, rate: int = TYPO_RATE) -> DataFrame:
    """(word, n) for every word of at least ``shortest`` letters that occurs twice or more.

    Only A to Z are lower-cased. A checksum of the document's id and the word picks
    the pairs in which the word loses a letter, so reruns make the same slips. Null
    texts have no words; a null id counts as an empty one.
    """
    ids = F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id")
    texts = documents.select(ids, F.col(text).alias("text")).where("text is not null")
    counted = texts.mapInPandas(lambda rows: _with_typos(rows, shortest, rate), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where("n >= 2")


def _signed(values: np.ndarray) -> np.ndarray:
    return values.ravel().view(np.int64)


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words of each length, and their letters as a matrix."""
    raw = words.str.encode("latin-1")
    sizes = raw.str.len().to_numpy()
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        for part in np.array_split(places, max(1, len(places) * int(size) // BLOCK)):
            if len(part):
                yield part, np.frombuffer(b"".join(raw.iloc[part]), np.uint8).reshape(len(part), size)


def _value(letters: np.ndarray, places: np.ndarray, backward: bool) -> np.ndarray:
    """A random value for every letter at every place."""
    return mix(letters.astype(np.uint64) + places.astype(np.uint64) * np.uint64(512) + np.uint64(256 * backward + 2))


def _name_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The name of every word in each of the two tries."""
    for batch in batches:
        for part, letters in _by_length(batch["word"]):
            for backward in (False, True):
                values = _value(letters[:, ::-1] if backward else letters, np.arange(letters.shape[1]), backward)
                yield batch.iloc[part].assign(name=_signed(np.bitwise_xor.reduce(values, axis=1)))


STATES = "name long, node long, edge long, following long, dropped long"


def _walk(batches: Iterator[pd.DataFrame], start: int, stop: int) -> Iterator[pd.DataFrame]:
    """States at depths from ``start`` to ``stop``, in the half of each word where its edit may lie.

    ``edge`` is the word's own next edge, ``following`` the edge it would take if the letter
    at this place were dropped, and ``dropped`` the name of the word without that letter.
    """
    for batch in batches:
        for backward in (False, True):
            own = batch[batch["backward"] == backward]
            for _, letters in _by_length(own["word"]):
                letters = letters[:, ::-1] if backward else letters
                count, size = letters.shape
                low, high = max(start, (size + backward) // 2), min(stop, size + 1)
                if low >= high:
                    continue
                none = np.zeros((count, 1), np.uint64)
                places = np.arange(size)
                edges = _value(letters, places, backward)
                nodes = np.hstack([none, np.bitwise_xor.accumulate(edges, axis=1)])
                moved = np.hstack([_value(letters[:, 1:], places[:-1], backward), none + np.uint64(END), none])
                rest = np.bitwise_xor.accumulate(moved[:, size - 2 :: -1] if size > 1 else none, axis=1)[:, ::-1]
                rest = np.hstack([rest, none, none])[:, : size + 1] if size > 1 else np.hstack([none, none])
                edges = np.hstack([edges, none + np.uint64(END)])
                yield pd.DataFrame(
                    {
                        "name": np.repeat(_signed(nodes[:, size].copy()), high - low),
                        "node": _signed(nodes[:, low:high].copy()),
                        "edge": _signed(edges[:, low:high].copy()),
                        "following": _signed(moved[:, low:high].copy()),
                        "dropped": _signed(nodes[:, low:high] ^ rest[:, low:high]),
                    }
                )


def _proposals(states: DataFrame) -> DataFrame:
    """(name, other): names of words and of what they become by one edit along an edge that exists."""
    edges = states.select("node", "edge").distinct().groupBy("node").agg(F.collect_list("edge").alias("edges")).where(F.size("edges") > 1)

    def replaced(edge: Column) -> Column:
        return F.col("name").bitwiseXOR(F.col("edge")).bitwiseXOR(edge)

    # Each replacement is seen from both words; one of them is enough.
    others = F.transform(F.filter("edges", lambda e: (e > F.col("edge")) & (e != END) & (F.col("edge") != END)), replaced)
    # Within a run of equal letters it doesn't matter which is dropped.
    drops = (F.col("edge") != END) & (F.col("edge") != F.col("following")) & F.array_contains("edges", F.col("following"))
    edited = F.concat(others, F.when(drops, F.array("dropped")).otherwise(F.array().cast("array<long>")))
    return states.join(edges, "node").select("name", F.explode(edited).alias("other"))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two words that differ by one inserted, deleted or replaced letter, both ways round.

    ``words`` has distinct words of letters up to U+00FF and their counts ``n``.
    """
    named = settle(words.select("word", "n").mapInPandas(_name_words, "word string, n long, name long"))
    frontier = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    start, stop, found = 0, BAND, []
    while True:
        states = frontier.mapInPandas(lambda rows, a=start, b=stop: _walk(rows, a, b), STATES)
        found.append(settle(_proposals(states)))
        path = F.when(F.col("backward"), F.right("word", F.lit(stop))).otherwise(F.left("word", F.lit(stop)))
        longer = frontier.where(F.length("word") >= stop).withColumn("path", path)
        shared = longer.groupBy("backward", "path").count().where("count > 1").drop("count")
        frontier = settle(longer.join(shared, ["backward", "path"]).select("word", "backward"))
        if frontier.isEmpty():
            break
        start, stop = stop, GROWTH * stop
    proposed = found[0]
    for band in found[1:]:
        proposed = proposed.unionByName(band)
    ends = named.select(F.col("name").alias("other"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = proposed.join(ends, "other").join(named.withColumnsRenamed({"word": "a", "n": "a_n"}), "name")
    pairs = pairs.where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("other"), F.col("b_n").alias("other_n")), F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("other"), F.col("a_n").alias("other_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def follow_to_last(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word of ``forms`` (word, form). Chains must not return to a word."""
    ends = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ends.join(onward, "root", "left_semi").isEmpty():
            return ends
        ends = settle(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word with its usual form: (word, form, root, n, n_near, form_n).

    ``form`` is the most common word one letter away, ties going to the smaller word, if it is
    at least ``ratio`` times as common. ``root`` is the last word that forms lead to, the word itself if it has none.
    """
    words = settle(words)
    near = one_edit_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    better = -F.col("best.less") >= ratio * F.col("n")
    formed = settle(
        words.join(near, "word", "left").select(
            "word", F.when(better, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(better, -F.col("best.less")).alias("form_n")
        )
    )
    roots = follow_to_last(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(corpus_words(load(spark, folder, "documents")))
