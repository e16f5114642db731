"""Removal of passages that an earlier document already holds.

A window is a fixed number of consecutive words of one document.  A word goes
if a window that covers it also stands in a document with a smaller id.  All
windows are judged on the texts as they come.

Almost every word starts a window, so windows are handled in runs.  Each
window is known by its anchor, the smallest hash among the shorter runs of
words that it holds; equal windows have equal anchors.  Neighbouring windows
mostly share theirs, and a run is a stretch of them.

1. A count-min sketch counts in how many documents each anchor occurs.  Each
   task sends the cells that it hit, and Spark adds them up.  Counts can only
   be too high, so a window that repeats is never estimated to be unique.  All
   that the next pass needs is which cells were hit twice: one bit a cell, a
   fixed size.
2. Only runs whose anchor is estimated to repeat are grouped, exactly.  Equal
   runs go to the document with the smallest id, and the others lose theirs
   whole.
3. Runs that differ but share an anchor may still have windows in common, as
   where two texts part.  One of each such run is taken apart into windows.

With more text than the sketch has room for, more runs are grouped than need
be.  The result stays the same, and the work stays in proportion to the text.

Null texts count as empty.  Rows with the same id never take words from each
other.  A row without an id keeps all its words and takes none from others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.textarrays import Texts, groups_of_equal, mix, slices, span_hashes, texts_of
from plantel.session import cut_lineage

# Rows of the sketch, and cells in each: one bit a cell makes 32 MB in all.
SKETCH_ROWS = 2
SKETCH_BITS = 27

RUN = ["anchor", "print"]
DOCUMENT = ["doc_id", "digest"]


@dataclass
class Runs:
    """Stretches of neighbouring windows that share an anchor."""

    owner: np.ndarray  # index of the text
    start: np.ndarray  # word of the text at which the first window starts
    length: np.ndarray  # windows in the run
    anchor: np.ndarray
    print: np.ndarray  # hash of all its words
    windows: np.ndarray  # hashes of the windows of all runs


def least_of_each(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (span - size)], values[span - size :])


def window_runs(texts: Texts, width: int) -> Runs:
    """The runs of all windows of ``width`` words."""
    starts, ends, first = texts.words()
    words = texts.hashes(starts, ends)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(words)) + width <= first[owner + 1])
    if not len(at):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.view(np.uint64), none.view(np.uint64), none.view(np.uint64))
    short = max(1, width // 2)
    begins = np.arange(len(words) - short + 1)
    anchors = least_of_each(span_hashes(words, begins, begins + short), width - short + 1)[at]
    opens = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (anchors[1:] != anchors[:-1]))))
    length = np.diff(np.append(opens, len(at)))
    start, owner = at[opens], owner[at[opens]]
    return Runs(owner, start - first[owner], length, anchors[opens], span_hashes(words, start, start + length - 1 + width), span_hashes(words, at, at + width))


def sketch_cells(anchors: np.ndarray) -> np.ndarray:
    """The cell of each anchor in each row of the sketch, numbered from 1."""
    rows = [(mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - SKETCH_BITS)) + np.uint64((row << SKETCH_BITS) + 1) for row in range(SKETCH_ROWS)]
    return np.array(rows).astype(np.int64)


def _hit_cells(width: int):
    def hit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = window_runs(texts_of(batch.column("text")), width)
            # A document counts once for each anchor, however often it has it.
            again = groups_of_equal(runs.anchor ^ mix(runs.owner.astype(np.uint64) + np.uint64(1)))[1]
            cells, hits = np.unique(sketch_cells(runs.anchor[~again]), return_counts=True)
            # Two hits say as much as more.
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.repeat(cells, np.minimum(hits, 2)), pa.int32())})

    return hit


def cells_hit_twice(docs: DataFrame, width: int) -> np.ndarray:
    """One bit for each cell of the sketch: whether at least two documents hit it."""
    hits = docs.select("text").mapInArrow(_hit_cells(width), "cell int").repartition(F.bitmap_bucket_number("cell"))
    twice = hits.groupBy(F.bitmap_bucket_number("cell").alias("bucket"), F.bitmap_bit_position("cell").alias("bit")).count().filter("count > 1")
    table = twice.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    out = np.zeros((SKETCH_ROWS << SKETCH_BITS) // 8, np.uint8)
    for bucket, bits in zip(table.column("bucket").to_pylist(), table.column("bits")):
        block = np.frombuffer(bits.as_buffer(), np.uint8)
        out[(bucket - 1) * len(block) : bucket * len(block)] = block
    return out


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def repeated_runs(docs: DataFrame, width: int) -> DataFrame:
    """The runs whose anchor is estimated to occur in several documents."""
    shipped = docs.sparkSession.sparkContext.broadcast(cells_hit_twice(docs, width))

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shipped.value
        for batch in slices(batches):
            runs = window_runs(texts_of(batch.column("text")), width)
            cells = sketch_cells(runs.anchor) - 1
            found = ((twice[cells >> 3] >> (cells & 7)) & 1).all(axis=0)
            owner = pa.array(runs.owner[found])
            offsets = np.concatenate(([0], np.cumsum(runs.length[found]))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(owner),
                "digest": batch.column("digest").take(owner),
                "anchor": _signed(runs.anchor[found]),
                "print": _signed(runs.print[found]),
                "start": pa.array(runs.start[found], pa.int32()),
                "length": pa.array(runs.length[found], pa.int32()),
                "windows": pa.ListArray.from_arrays(pa.array(offsets), _signed(runs.windows[np.repeat(found, runs.length)])),
            })

    schema = "doc_id long, digest long, anchor long, print long, start int, length int, windows array<long>"
    return docs.filter("doc_id is not null").mapInArrow(select, schema)


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """For each document that loses words, the windows that an earlier one holds, as ``(start, length)`` of stretches."""
    spark = docs.sparkSession
    runs = cut_lineage(repeated_runs(docs, width), spark, "passage-runs")
    owners = cut_lineage(runs.groupBy(*RUN).agg(F.min("doc_id").alias("owner")), spark, "passage-owners")

    # Different runs with one anchor: take one of each apart.  What gets joined is stored
    # first, as Spark splits a crowded key only where both sides come straight from tables.
    parting = cut_lineage(owners.groupBy("anchor").count().filter("count > 1").select("anchor"), spark, "passage-anchors")
    models = runs.join(owners.join(parting, "anchor", "left_semi").withColumnRenamed("owner", "doc_id"), [*RUN, "doc_id"])
    windows = cut_lineage(models.select(*RUN, "doc_id", F.posexplode("windows").alias("step", "window")), spark, "passage-windows")
    held = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).filter("owner < last")
    held = cut_lineage(held.drop("last"), spark, "passage-shared")
    parts = windows.join(held, ["anchor", "window"]).filter("owner < doc_id").groupBy(*RUN).agg(F.collect_set("step").alias("steps"))

    verdicts = cut_lineage(owners.join(parts, RUN, "left"), spark, "passage-verdicts")
    judged = runs.select(*DOCUMENT, *RUN, "start", "length").join(verdicts, RUN)
    whole = judged.filter("owner < doc_id").select(*DOCUMENT, "start", "length")
    part = judged.filter("owner = doc_id").select(*DOCUMENT, F.explode(F.transform("steps", lambda step: F.col("start") + step)).alias("start"), F.lit(1).alias("length"))
    return whole.unionByName(part).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "length")).alias("repeated"))


def _without(width: int):
    def without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = texts_of(batch.column("text"))
            starts, ends, first = texts.words()
            repeated = batch.column("repeated")
            stretches = repeated.flatten()
            begin = stretches.field("start").to_numpy() + first[pc.list_parent_indices(repeated).to_numpy()]
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + stretches.field("length").to_numpy() - 1 + width, -1)
            kept = np.cumsum(change)[:-1] == 0

            # Copy the bytes of the kept words, each but a text's last with the byte behind it turned into a space.
            total = np.concatenate(([0], np.cumsum(kept)))
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            spaced = ends[kept & (total[1:] < total[first[owner + 1]])]
            edges = np.zeros(len(texts.data) + 1, np.int8)
            edges[starts[kept]] += 1
            edges[ends[kept]] -= 1
            copied = np.cumsum(edges, dtype=np.int8)[:-1].astype(bool)
            copied[spaced] = True
            data = texts.data.copy()
            data[spaced] = ord(" ")
            bounds = np.concatenate(([0], np.cumsum(copied)))[texts.bounds]
            text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(bounds), pa.py_buffer(data[copied]))
            n_words = np.diff(first)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": n_words, "n_removed": n_words - (total[first[1:]] - total[first[:-1]]), "kept": text.cast(pa.string())})

    return without


def remove_repeated_passages(docs: DataFrame, width: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one space) of every document."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    found = rows.join(repeated_windows(rows, width), DOCUMENT, "left")
    return found.select("doc_id", "text", "repeated").mapInArrow(_without(width), "doc_id long, n_words long, n_removed long, kept string")
