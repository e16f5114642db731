"""Pack tokenised documents into training sequences of a fixed capacity.

Harmonic packing: a piece of x tokens belongs to class k = capacity // x, and
every sequence of class k takes exactly k pieces, so each worker packs its
own documents and never looks at another's.

Documents longer than the capacity fill whole sequences first.  A rest that
would leave more than ``slack`` tokens of its slot unused is cut: its head
fills a slot of the next class exactly and the remainder is classed again.
What is left in unfilled classes when a worker ends is packed one after
another, cut where a sequence is full, so a worker pads at most one sequence
by more than a few tokens a piece.

Every document ends with the separator id, so a null or empty text gives one
piece of one token.  Repeated rows are packed like any others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.vocabularies import byte_bpe

CAPACITY = 2048
SLACK = 32

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]

# (document, start, its ids, tokens of the document)
Piece = tuple[int, int, np.ndarray, int]


def cuts(n: int, capacity: int = CAPACITY, slack: int = SLACK) -> list[int]:
    """Lengths of the pieces that a document of ``n`` tokens is cut into."""
    lengths = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        k = capacity // rest
        head = capacity // (k + 1)
        if capacity // k - rest <= slack or not head:
            head = rest
        lengths.append(head)
        rest -= head
    return lengths


class HarmonicPacker:
    """Packs pieces as they come; ``add`` and ``close`` return the sequences that are full."""

    def __init__(self, capacity: int = CAPACITY, slack: int = SLACK):
        self.capacity, self.slack = capacity, slack
        self.open: dict[int, list[Piece]] = {}

    def add(self, doc: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        start = 0
        for length in cuts(len(ids), self.capacity, self.slack):
            k = self.capacity // length
            pieces = self.open.setdefault(k, [])
            pieces.append((doc, start, ids[start : start + length], len(ids)))
            start += length
            if len(pieces) == k:
                yield self.open.pop(k)

    def close(self) -> Iterator[list[Piece]]:
        sequence: list[Piece] = []
        room = self.capacity
        for k in sorted(self.open):
            for doc, start, ids, total in self.open[k]:
                while len(ids):
                    sequence.append((doc, start, ids[:room], total))
                    taken = len(sequence[-1][2])
                    start, ids, room = start + taken, ids[taken:], room - taken
                    if not room:
                        yield sequence
                        sequence, room = [], self.capacity
        self.open = {}
        if sequence:
            yield sequence


def pack_documents(docs: DataFrame, ranks_file: bytes, end_of_text: int, separator: int, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, slack: int = SLACK) -> DataFrame:
    """Where every token of every document goes, one row per piece.

    ``start`` and ``length`` locate the piece in its document's ids,
    ``sequence_id`` and ``offset`` in the packed data; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.  The text
    ``<|endoftext|>`` inside a document becomes the id ``end_of_text``.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(shipped.value, end_of_text)
        packer = HarmonicPacker(capacity, slack)
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence_id
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    rows.append((doc, start, len(ids), zlib.crc32(ids), total, sequence_id, offset))
                    offset += len(ids)
                sequence_id += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(COLUMNS))], COLUMNS)
            rows.clear()
            return batch

        for batch in batches:
            for doc, t in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode_to_numpy(t.as_py() or "", allowed_special="all"), separator).astype("<u4")
                place(packer.add(doc, ids))
            yield flush()
        place(packer.close())
        yield flush()

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return narrow.mapInArrow(pack, SCHEMA)
