"""Language identification by compression.

Every language gets a Zstandard dictionary of raw sample text. A text is cut
into short pieces, each piece is compressed against every dictionary, and the
language whose dictionary gives the smallest total wins: text that resembles
the dictionary is mostly back references into it. When the runner-up is almost
as small, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import in_fold, training_rows
from paddock.tables import load

UNDETERMINED = "und"
PIECE_BYTES = 2048
LEVEL = 5
#: Smallest relative lead over the runner-up with which a text is accepted.
MARGIN = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionary content per language, the most frequent language first."""

    dictionaries: dict[str, bytes]


def fit(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang", samples: int = 128, dictionary_bytes: int = 65_536) -> LanguageModel:
    """Build one dictionary per value of ``lang`` from a bounded sample.

    ``samples`` texts per language, picked by a hash of the id, give at most
    1,024 bytes each from their middle; a dictionary holds at most
    ``dictionary_bytes``. Rows with a null language, id or text teach nothing.
    """
    frequency = {r[lang]: r["count"] for r in labelled.where(F.col(lang).isNotNull()).groupBy(lang).count().collect()}
    middle = F.expr(f"substring(lower(`{text}`), greatest(1, cast(length(`{text}`) / 2 as int) - 512), 1024)")
    pieces: dict[str, set[bytes]] = {}
    for row in training_rows(labelled, labelled, id_column, lang, text, samples).select(lang, middle.alias("piece")).collect():
        if row.piece:
            pieces.setdefault(row[lang], set()).add(row.piece.encode()[:1024])
    ordered = sorted(pieces, key=lambda name: (-frequency[name], name))
    return LanguageModel({name: b"".join(sorted(pieces[name]))[-dictionary_bytes:] for name in ordered})


def _compressors(model: LanguageModel) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for name, content in model.dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)
    return made


def _classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor], margin: float) -> tuple[str, float, bool]:
    if not text or not compressors or not any(c.isalpha() for c in text):
        return UNDETERMINED, 0.0, False
    raw = text.lower().encode("utf-8", "replace")
    pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
    sizes = {name: sum(len(c.compress(p)) for p in pieces) for name, c in compressors.items()}
    best = min(sizes, key=sizes.get)
    leads = [(size - sizes[best]) / sizes[best] for name, size in sizes.items() if name != best]
    confidence = 1 / (1 + sum(2 ** (-min(lead / margin, 60)) for lead in leads))
    return best, confidence, not leads or min(leads) >= margin


def language_of(text: str | Column, model: LanguageModel, margin: float = MARGIN) -> Column:
    """A struct column (lang, score, accepted) for a text column.

    ``lang`` is a learned language, or ``und`` for a null text and for one
    without any letter. ``score`` is between 0 and 1 and is one half when a
    single runner-up trails by exactly ``margin``, a relative size difference,
    counts double. ``accepted`` is false for ``und`` and for narrower leads.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(model)
        for texts in batches:
            yield pd.DataFrame([_classify(t, compressors, margin) for t in texts], columns=["lang", "score", "accepted"])

    return classify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    documents = load(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language_of("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted")
    )


def keep_identified(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose language could be told, with their columns unchanged."""
    model = fit(documents)
    return documents.where(language_of("text", model)["accepted"])
