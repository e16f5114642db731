"""Public tokenizer files, read once by the driver and built once per worker.

The driver ships a file's bytes (a few MB, whatever the corpus) to the tasks;
each Python worker builds the tokenizer from them the first time it needs it.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import sentencepiece
import tiktoken

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


@lru_cache(maxsize=4)
def byte_bpe(ranks_file: bytes, end_of_text: int | None = None) -> tiktoken.Encoding:
    """A byte-level BPE encoder; ``end_of_text`` is the id of that marker, if texts may hold it."""
    special = {} if end_of_text is None else {END_OF_TEXT: end_of_text}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens=special)


@lru_cache(maxsize=4)
def piece_model(model_file: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)
