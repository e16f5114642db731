"""Fill-in-the-middle transformation of documents.

A text is cut into units: runs of the letters A-Z and a-z, and single other
characters.  Two cut points drawn from a digest of the document's id split
the units into a prefix, a middle and a suffix, which are written in another
order behind markers, so that a left-to-right model learns to fill gaps.
The draws depend on the id and the seed alone, so every run cuts alike.

Each batch is one pass of Arrow's columnar kernels: all texts are split into
one flat list of units, each unit gets its place within its text, and the
units of one role are joined again.  No Python code runs per text or unit.

A null text counts as empty.  Empty texts and texts that already hold a
marker stay as they are (form ``plain``), as does a share of the others.  A
null id draws like an empty one.  Rows with the same id and text have the
same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.llm.textarrays import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Units in UTF-8: letters, one other ASCII character, or a lead byte with its continuation bytes.
_UNIT = rb"([A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*)"
# A byte that UTF-8 never uses ends each unit.
_END = b"\xff"


@dataclass(frozen=True)
class Rates:
    """Percentages: texts left plain, and of the others those with the suffix first."""

    plain: int = 10
    suffix_first: int = 20


def draws(doc_id: Column, seed: str) -> list[Column]:
    """Four numbers below 2^32 from the digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _modulo(numbers: pa.Array, size: pa.Array | int) -> pa.Array:
    return pc.subtract(numbers, pc.multiply(pc.divide(numbers, size), size))


def _joined(units: pa.Array, chosen: pa.Array, lengths: pa.Array) -> pa.Array:
    """One string per text from its chosen units; ``lengths`` says how many each text has."""
    ends = pc.cumulative_sum(lengths)
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), ends])
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, pc.filter(units, chosen)), pa.scalar(b"", pa.large_binary()))


def cut_units(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """Number of units of each text, and its prefix, middle and suffix.

    The cuts come after ``first % (n + 1)`` and ``second % (n + 1)`` units, in
    ascending order.
    """
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), pattern=_UNIT, replacement=rb"\1" + _END)
    lists = pc.split_pattern(marked, _END)
    # Each list has one empty string after its last unit.
    sizes = pc.list_value_length(lists).cast(pa.int64())
    n = pc.subtract(sizes, 1)
    one, other = _modulo(first, sizes), _modulo(second, sizes)
    low, high = pc.min_element_wise(one, other), pc.max_element_wise(one, other)

    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    starts = pc.subtract(pc.cumulative_sum(sizes), sizes)
    place = pc.subtract(pc.subtract(pc.cumulative_sum(pa.repeat(pa.scalar(1, pa.int64()), len(units))), 1), starts.take(parents))
    before_low, before_high, inside = (pc.less(place, edge.take(parents)) for edge in (low, high, n))
    roles = [
        (before_low, low),
        (pc.and_not(before_high, before_low), pc.subtract(high, low)),
        (pc.and_not(inside, before_high), pc.subtract(n, high)),
    ]
    return n, [_joined(units, chosen, lengths).cast(pa.large_string()) for chosen, lengths in roles]


def _transform(rates: Rates):
    marker = "|".join((PREFIX, SUFFIX, MIDDLE))

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_string())
            n, (prefix, middle, suffix) = cut_units(texts, batch.column("h1"), batch.column("h2"))
            plain = pc.or_(
                pc.or_(pc.equal(n, 0), pc.match_substring_regex(texts, marker)),
                pc.greater_equal(_modulo(batch.column("h3"), 100), 100 - rates.plain),
            )
            suffix_first = pc.less(_modulo(batch.column("h4"), 100), rates.suffix_first)
            p, s, m, nothing = (pa.scalar(x, pa.large_string()) for x in (PREFIX, SUFFIX, MIDDLE, ""))
            moved = pc.if_else(
                suffix_first,
                pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing),
                pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing),
            )
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n": n,
                "form": pc.if_else(plain, PLAIN, pc.if_else(suffix_first, SUFFIX_FIRST, PREFIX_FIRST)),
                "prefix_chars": pc.if_else(plain, None, pc.utf8_length(prefix).cast(pa.int64())),
                "middle_chars": pc.if_else(plain, None, pc.utf8_length(middle).cast(pa.int64())),
                "output": pc.if_else(plain, texts, moved).cast(pa.string()),
            })

    return transform


def move_middles(docs: DataFrame, seed: str, rates: Rates = Rates(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document."""
    names = ["h1", "h2", "h3", "h4"]
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        *[draw.alias(name) for name, draw in zip(names, draws(F.col(doc_id), seed))],
    )
    return rows.mapInArrow(_transform(rates), "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(moved: DataFrame, output: str = "output", form: str = "form", restored: str = "restored") -> DataFrame:
    """Add the original texts, rebuilt from ``output`` and ``form`` alone.

    Markers start with a character that they hold nowhere else, and the
    original holds no marker, so the output splits in one way only.
    """
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = F.when(F.col(form) == SUFFIX_FIRST, F.array(*map(F.lit, (2, 3, 1)))).otherwise(F.array(*map(F.lit, (1, 3, 2))))
    in_order = moved.withColumn("_parts", F.when(F.col(form) != PLAIN, parts)).withColumn("_order", order)
    pieces = [F.get("_parts", F.get("_order", F.lit(i))) for i in range(3)]
    return in_order.withColumn(restored, F.coalesce(F.concat(*pieces), F.col(output))).drop("_parts", "_order")
