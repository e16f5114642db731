"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short, the parts are encoded on their
own, and neighbours are joined on the way up.  A cut may fall anywhere, so a
join encodes a window around the cut again.  The window grows on both sides
until it ends where a token closing with a visible ASCII character meets one
opening with white space.  The split pattern always breaks there, whatever
surrounds it, so the tokens outside the window cannot change.  Texts
without such places (long runs of letters) are encoded again as a whole.

Decoding concatenates the bytes of both halves.

A null text encodes like an empty one, to no tokens.  Markers of special
tokens in a text are ordinary text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.vocabularies import byte_bpe, read_ranks

LEAF_CHARS = 2048

_WHITE = b" \t\n\v\f\r"


class TreeCodec:
    """Encodes and decodes texts with one rank file."""

    def __init__(self, ranks_file: bytes, leaf_chars: int = LEAF_CHARS):
        self.encode_leaf = byte_bpe(ranks_file).encode_ordinary
        self.leaf_chars = leaf_chars
        ranks = read_ranks(ranks_file)
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.opens = [token[:1] in _WHITE and token != b"" for token in self.token_bytes]
        self.closes = [0x20 < (token or b" ")[-1] < 0x7F for token in self.token_bytes]

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.encode_leaf(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two neighbouring texts put together."""
        start, stop = len(left) - 1, 1
        while start > 0 and not (self.closes[left[start - 1]] and self.opens[left[start]]):
            start -= 1
        while stop < len(right) and not (self.closes[right[stop - 1]] and self.opens[right[stop]]):
            stop += 1
        window = self.decode(left[start:]) + self.decode(right[:stop])
        return left[:start] + self.encode_leaf(window.decode()) + right[stop:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=4)
def tree_codec(ranks_file: bytes) -> TreeCodec:
    """The worker's codec for a rank file."""
    return TreeCodec(ranks_file)


def encode_documents(docs: DataFrame, ranks_file: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids`` (array)."""
    shipped = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(shipped.value)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return _narrow(docs, doc_id, text).mapInArrow(encode, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, ranks_file: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    ``ids_sha256`` is taken over the decimal ids joined by commas,
    ``decoded_sha256`` over the decoded bytes.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(shipped.value)
        decimal = [str(i) for i in range(len(codec.token_bytes))]
        for batch in batches:
            rows = []
            for doc, t in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = codec.encode(t.as_py() or "")
                listed = ",".join(map(decimal.__getitem__, ids)).encode()
                rows.append((doc, len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _narrow(docs, doc_id, text).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _narrow(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
