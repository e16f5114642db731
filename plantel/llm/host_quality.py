"""Quality rules judged per document and per host.

Every document is measured once.  Documents that are too short or mostly
repeated phrases fail at once.  The other rules (symbols, capitals, repeated
lines, words of odd length) are judged with their host: failures are summed
by host, each host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves, and the host's verdict is
joined back.  On a host whose shrunk rate is high one broken rule rejects a
document; elsewhere it takes two.

A null or empty text has no words and fails.  Documents with a null host
are judged as one host.  Repeated rows are each judged; extra columns of the
input are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.textarrays import IS_SPACE, groups_of_equal, mix, slices, texts_of
from plantel.session import cut_lineage

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50

# A host at or above this shrunk share of rule-breaking documents is strict.
STRICT_HOST_RATE = 0.02

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text.

    ``n_repeat_words`` counts words inside a window of three words that the
    text holds more than once; ``n_dup_lines`` counts lines with a word that
    equal an earlier line.
    """
    texts = texts_of(column)
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    salt = mix(np.arange(1, len(n_words) + 1, dtype=np.uint64))

    words = texts.hashes(starts, ends)
    windows = mix(words[:-2] + mix(words[1:-1] + mix(words[2:]))) ^ salt[owner[:-2]] if len(words) > 2 else words[:0]
    whole = np.flatnonzero(owner[2:] == owner[:-2])
    repeated = whole[groups_of_equal(windows[whole])[0]]
    covered = np.zeros(len(words), dtype=bool)
    for step in range(3):
        covered[repeated + step] = True

    breaks = np.flatnonzero(texts.data == 0x0A)
    line_starts = np.unique(np.concatenate((texts.bounds[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.concatenate((line_starts[1:], [len(texts.data)])).astype(np.int64)
    line_ends -= np.isin(line_ends - 1, breaks, assume_unique=True) & (line_ends > line_starts)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(texts.bounds, line_starts, "right") - 1
    later = groups_of_equal(texts.hashes(line_starts, line_ends) ^ salt[line_owner])[1]

    return {
        "n_words": n_words,
        "word_chars": texts.count(~IS_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_owner[later], minlength=len(n_words)),
        "n_repeat_words": np.bincount(owner[covered], minlength=len(n_words)),
        "n_lines": np.bincount(line_owner, minlength=len(n_words)),
        "n_capitals": texts.count(_CAPITALS[texts.data]),
    }


def measured(docs: DataFrame, doc_id: str, text: str, host: str) -> DataFrame:
    """One row of measures per document, with its id and host but not its text."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = measure_texts(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "host": batch.column("host")} | {k: pa.array(v, pa.int64()) for k, v in columns.items()})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of failure rates, by the moments of the hosts' own rates.

    ``hosts`` has ``n_docs`` and ``n_broken``.  With one host, or hosts that
    agree more closely than chance allows, the prior is worth 1000 documents.
    """
    rate = F.col("n_broken") / F.col("n_docs")
    row = hosts.agg(
        F.sum("n_docs").alias("n"),
        F.sum("n_broken").alias("broken"),
        F.count("*").alias("hosts"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
    ).first()
    if not row.n:
        return 1.0, 1.0
    mean = min(max(row.broken / row.n, 1e-6), 1 - 1e-6)
    between = row.squares / row.n - (row.broken / row.n) ** 2 - mean * (1 - mean) * row.hosts / row.n
    weight = min(1000.0, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else 1000.0
    return mean * weight, (1 - mean) * weight


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", strict_rate: float = STRICT_HOST_RATE, min_words: int = MIN_WORDS) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the measures, ``base_failed``, ``kept``."""
    n_words = F.greatest("n_words", F.lit(1))
    word_length = F.col("word_chars") / n_words
    broken = {
        "many_symbols": F.col("n_symbols") * 5 > n_words,
        "mostly_capitals": F.col("n_capitals") * 2 > F.col("word_chars"),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.col("n_lines"),
        "odd_word_length": (word_length < 2) | (word_length > 15),
    }
    spark = docs.sparkSession
    rows = cut_lineage(
        measured(docs, doc_id, text, host)
        .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("n_broken_rules", reduce(add, (rule.cast("int") for rule in broken.values()))),
        spark,
        "quality-measures",
    )
    hosts = cut_lineage(
        rows.filter(~F.col("base_failed")).groupBy("host").agg(F.count("*").alias("n_docs"), F.sum((F.col("n_broken_rules") > 0).cast("long")).alias("n_broken")),
        spark,
        "quality-hosts",
    )
    a, b = host_prior(hosts)
    verdicts = hosts.select("host", ((F.col("n_broken") + a) / (F.col("n_docs") + a + b)).alias("host_rate"))
    allowed = F.when(F.coalesce("host_rate", F.lit(0.0)) >= strict_rate, 0).otherwise(1)
    return rows.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("n_broken_rules") <= allowed)).alias("kept"), "host_rate", "n_broken_rules",
    )
