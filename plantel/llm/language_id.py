"""Language identification with multinomial naive Bayes.

The features are character n-grams of one to three characters, hashed into a
fixed number of buckets.  Training counts them by language within each task
and adds the counts up; the model is one row of log probabilities per
language, small whatever the corpus, and is sent to all workers.  A document
is scored by adding up the entries of the buckets it holds.

Texts that are null or hold no letter get the label ``und`` with score 0, as
do all texts when nothing was learned.  Languages that tie go to the first
by name.  Rows with a null label aren't learned from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.llm.textarrays import Texts, slices, texts_of

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)
UNDETERMINED = "und"
SMOOTHING = 0.1


@dataclass
class LanguageModel:
    """``log_probs`` has one row per label and one column per bucket."""

    labels: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def character_grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the bucket of every n-gram and the offsets of the texts in that list."""
    chars = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum(texts.count((texts.data & 0xC0) != 0x80))))
    code = np.zeros(len(chars), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        kept = len(chars) - n + 1
        if kept <= 0:
            return
        code = code[:kept] * np.uint32(0x01000193) + (chars[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        if n in LENGTHS:
            bucket = ((code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(16)
            inside = np.ones(kept, dtype=bool)
            for step in range(1, n):
                crossing = bounds[1:-1] - step
                inside[crossing[(crossing >= 0) & (crossing < kept)]] = False
            total = np.concatenate(([0], np.cumsum(inside)))
            yield bucket[inside] & np.uint32(BUCKETS - 1), total[np.minimum(bounds, kept)]


def learn_languages(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Fit the model on all labelled rows of ``docs``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            for name in set(labels):
                row = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                row[BUCKETS] += (labels == name).sum()
                for buckets, _ in character_grams(texts_of(batch.column("text").filter(pa.array(labels == name)), lower=True)):
                    row[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for name, row in counts.items():
            found = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"label": [name] * len(found), "bucket": pa.array(found, pa.int32()), "n": pa.array(row[found], pa.int64())})

    rows = docs.select(F.col(label).cast("string").alias("label"), F.col(text).cast("string").alias("text")).dropna()
    table = rows.mapInArrow(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    labels = sorted(table.column("label").unique().to_pylist())
    counts = np.zeros((len(labels), BUCKETS + 1))
    label, bucket, n = (table.column(c).to_numpy() for c in ("label", "bucket", "n"))
    counts[np.searchsorted(np.array(labels, dtype=object), label), bucket] = n
    grams = counts[:, :BUCKETS] + SMOOTHING
    return LanguageModel(labels, np.log(counts[:, BUCKETS] / max(1, counts[:, BUCKETS].sum())), np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def score_texts(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text, and its posterior probability.

    N-grams of different lengths repeat the same characters, so the evidence
    is divided by the number of lengths.
    """
    scores = np.zeros((len(model.labels), len(column)))
    for buckets, bounds in character_grams(texts_of(column, lower=True)):
        for row, log_probs in zip(scores, model.log_probs):
            total = np.concatenate(([0.0], np.cumsum(log_probs[buckets], dtype=np.float64)))
            row += total[bounds[1:]] - total[bounds[:-1]]
    scores = scores / len(LENGTHS) + model.log_priors[:, None]
    best = scores.argmax(axis=0)
    return best, 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)


def predictions(model: LanguageModel, batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """Language and score of each ``text``; ``lettered`` tells whether it has a letter."""
    names = np.array([*model.labels, UNDETERMINED], dtype=object)
    lettered = np.array(batch.column("lettered").to_pylist(), dtype=bool)
    best, score = score_texts(model, batch.column("text")) if model.labels else (0, 0.0)
    told = names[np.where(lettered & bool(model.labels), best, len(model.labels))]
    return pa.array(told, pa.string()), pa.array(np.where(lettered, score, 0.0), pa.float64())


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language_of(model: LanguageModel, spark: SparkSession, text: str = "text") -> Column:
    """Predicted language and score of each row's text, as a struct of ``lang_pred`` and ``score``."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series, lettered: pd.Series) -> pd.DataFrame:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True), pa.array(lettered)], ["text", "lettered"])
        tables = [pa.Table.from_arrays(predictions(shipped.value, part), ["lang_pred", "score"]) for part in slices([batch])]
        return pa.concat_tables(tables).to_pandas() if tables else pd.DataFrame({"lang_pred": [], "score": []})

    # Else Spark predicts again for each filter on the result, in Python workers of their own.
    return predict.asNondeterministic()(F.col(text).cast("string"), has_letter(text))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            told, score = predictions(shipped.value, batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), told, score], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.withColumn("lettered", has_letter("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
