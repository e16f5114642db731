"""Token counts of documents without shuffling their words.

The pieces of the model never run from a visible character into a following
space, so a text's count is the sum of the counts of its pre-tokens: words
with the spaces before them.  Counts come from two tiers.  A small table of
the corpus's frequent pre-tokens, found by counting within each task and
adding up only each task's leaders, is sent to all workers.  What it lacks is
encoded once by each worker and kept in that worker's cache.

The tiers only save time: every count is the model's own.  A null text is
empty and has no tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.vocabularies import piece_model

TABLE_ENTRIES = 65_536
TASK_LEADERS = 8_192
CACHE_ENTRIES = 1_000_000
# Longer pre-tokens, such as whole sentences in scripts without spaces, rarely come again: they are encoded each time.
LONGEST_KEPT = 48

_PRE_TOKENS = re.compile(r" *[^ ]+| +").findall
_SPACE_MARK = "▁"


def pre_tokens(text: str) -> list[str]:
    """A text's words, each without the one space that precedes it or is implied at the start."""
    text = text.replace(_SPACE_MARK, " ")
    if not text:
        return []
    if text[0] != " " and text[-1] != " " and "  " not in text:
        return text.split(" ")
    return [word[1:] for word in _PRE_TOKENS(" " + text)]


class Lengths(dict):
    """Token counts by pre-token; missing ones are encoded and kept, up to ``CACHE_ENTRIES``."""

    def __init__(self, frequent: dict[str, int], model_file: bytes):
        super().__init__(frequent)
        self.frequent = frequent
        self.encode = piece_model(model_file).encode

    def __missing__(self, word: str) -> int:
        # A lone implied space encodes to the space mark, which the library adds only before text.
        n = len(self.encode(word)) if word else 1
        if len(word) <= LONGEST_KEPT:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


_worker_lengths: dict[str, Lengths] = {}


def frequent_lengths(docs: DataFrame, model_file: bytes) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens, at most ``TABLE_ENTRIES``."""

    def leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update([word for word in pre_tokens(text.as_py() or "") if len(word) <= LONGEST_KEPT])
                if len(counts) > CACHE_ENTRIES:
                    counts = Counter(dict(counts.most_common(CACHE_ENTRIES // 4)))
        words, n = zip(*counts.most_common(TASK_LEADERS)) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    top = docs.mapInArrow(leaders, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(TABLE_ENTRIES)
    lengths = Lengths({}, model_file)
    return {word: lengths[word] for word in top.select("word").toArrow().column("word").to_pylist()}


def count_tokens(docs: DataFrame, model_file: bytes, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per document."""
    model = piece_model(model_file)
    if any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError("this model has pieces that span words, so words can't be counted apart")
    context = docs.sparkSession.sparkContext
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    shipped = context.broadcast((frequent_lengths(narrow.select("text"), model_file), model_file))
    run = f"{context.applicationId}-{id(shipped)}"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _worker_lengths:
            _worker_lengths.clear()
            _worker_lengths[run] = Lengths(*shipped.value)
        length = _worker_lengths[run].__getitem__
        for batch in batches:
            n = [sum(map(length, pre_tokens(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = narrow.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
