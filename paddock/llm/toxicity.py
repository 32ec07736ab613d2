"""Toxicity scores from a character n-gram linear classifier with naive Bayes feature scaling.

A text is lower-cased and read as UTF-8 bytes with every run of white space and
punctuation turned into one blank; its features are the 4-, 5- and 6-byte
windows, hashed into a fixed number of slots. Each slot is scaled by the log
ratio of its (smoothed) presence rates in toxic and clean training texts, and a
logistic regression is fitted on the scaled features.

The model is fitted on a bounded sample of labelled rows (``per_class`` rows of
each class, picked by a hash of the id). Scoring is one pass over the texts
with the model's weights sent to the tasks; texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import in_fold, training_rows
from paddock.tables import load

SLOT_BITS = 18
WINDOWS = (4, 5, 6)
CHUNK = 1 << 20
#: Slots whose presence rates differ by less than this log ratio tell the classes apart too weakly to be fitted.
MIN_RATIO = 1.0
SEPARATORS = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Linear weights per slot, already multiplied by the log-count ratios, and the intercept."""

    weights: np.ndarray
    intercept: float


def slots(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-gram slots of a whole text, in bounded pieces that overlap by one window."""
    raw = SEPARATORS.sub(b" ", b" " + (text or "").lower().encode("utf-8", "replace") + b" ")
    for start in range(0, len(raw), CHUNK):
        codes = np.frombuffer(raw, np.uint8, min(CHUNK + max(WINDOWS) - 1, len(raw) - start), start).astype(np.uint32)
        rolling = codes
        for n in range(2, max(WINDOWS) + 1):
            rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
            if n in WINDOWS and rolling.size:
                # Each window starts inside this piece; later pieces count the rest.
                yield ((rolling[:CHUNK] * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)).astype(np.int32)


def present(text: str | None) -> np.ndarray:
    """The distinct slots of a text."""
    parts = list(slots(text))
    return np.unique(np.concatenate(parts)) if parts else np.empty(0, np.int32)


def fit(features: list[np.ndarray], toxic: np.ndarray, share: float = 0.3, smoothing: float = 1.0, penalty: float = 1e-3, steps: int = 150) -> ToxicityModel:
    """Log-count ratios, then logistic regression on the scaled presence features.

    Rows are weighted so that the toxic ones carry ``share`` of the loss,
    whatever their share of the rows is.
    """
    toxic = toxic.astype(np.float64)
    lengths = np.array([len(f) for f in features])
    columns = np.concatenate(features) if len(features) else np.empty(0, np.int32)
    rows = np.repeat(np.arange(len(features)), lengths)
    size = 1 << SLOT_BITS
    seen_toxic = np.bincount(columns[toxic[rows] == 1], minlength=size)
    seen_clean = np.bincount(columns[toxic[rows] == 0], minlength=size)
    ratio = np.log((seen_toxic + smoothing) / (toxic.sum() + 2 * smoothing)) - np.log((seen_clean + smoothing) / ((1 - toxic).sum() + 2 * smoothing))
    ratio[seen_toxic + seen_clean < 3] = 0.0
    kept = np.abs(ratio[columns]) > MIN_RATIO
    rows, columns = rows[kept], columns[kept]
    values = ratio[columns]
    weight = np.where(toxic == 1, share / toxic.sum(), (1 - share) / (1 - toxic).sum())
    coefficients, bias = np.zeros(size), 0.0
    moment, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * coefficients[columns], len(features)) + bias
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
        gradient = np.append(np.bincount(columns, values * error[rows], size) + penalty * coefficients, error.sum())
        moment = 0.9 * moment + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        change = 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        coefficients, bias = coefficients - change[:-1], bias - change[-1]
    return ToxicityModel((coefficients * ratio).astype(np.float32), float(bias))


def toxicity_of(text: str | Column, model: ToxicityModel) -> Column:
    """The probability, between 0 and 1, that a text is toxic; null and empty texts are scored as well."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            margins = np.empty(len(texts))
            for i, text in enumerate(texts):
                seen = np.zeros(1 << SLOT_BITS, bool)
                for part in slots(text):
                    seen[part] = True
                margins[i] = model.weights[seen].sum(dtype=np.float64) + model.intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

    return score(text)


def train(texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 1000) -> ToxicityModel:
    """Fit the classifier on the texts of up to ``per_class`` rows each of label 1 and label 0.

    Rows with a null id or label are left out. The sampled texts are turned
    into distinct slots by the tasks, so the driver receives at most
    ``2 * per_class`` arrays of at most ``2 ** SLOT_BITS`` numbers. With one
    class missing, every text scores as the other; without labels, as clean.
    """
    @F.pandas_udf("binary")
    def distinct_slots(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: present(t).tobytes())

    rows = training_rows(texts, labels.where(F.col(label).isin(0, 1)), id_column, label, text, per_class).orderBy(id_column).select(label, distinct_slots(text).alias("slots")).toPandas()
    toxic = rows[label].to_numpy(dtype=float)
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), 30.0 if toxic.any() else -30.0)
    return fit([np.frombuffer(s, np.int32) for s in rows["slots"]], toxic)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fold."""
    documents = load(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    labels = load(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = train(documents, labels)
    return documents.select("doc_id", held_out.alias("held_out"), toxicity_of("text", model).alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
