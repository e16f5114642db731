"""Near-duplicate documents by MinHash, banding and connected components.

A document is the set of its distinct runs of five words, A-Z in lower case;
a shorter one is its whole sequence of words.  Two documents are linked when
their sets overlap by at least a given percentage of their union.

1. Each task hashes the sets of its texts and keeps a fingerprint of each
   set, the minima of ``BANDS * ROWS`` universal hash functions as one byte
   each, and a hash of the minima of every band.  The minima are dealt into
   bands twice, in different company: a copy of a copy may share with no one
   but its model, and only in the bands that hold the model's own edits.
2. Documents with equal sets are one class from here on, standing for the
   smallest id, so thousands of copies cost no more than one.
3. Classes that share a band are candidates.  Members of a bucket are first
   compared with its centre alone: the one that shares the most bands with
   others, which is the text that the others were copied from.
4. Candidates whose signatures disagree too much are dropped; the rest are
   confirmed or refuted on their full sets.
5. Connected components of the confirmed links give groups.
6. Members that are still in different groups are compared with two more,
   drawn anew for every bucket: a pair of copies meets in most of its
   buckets, and any link to a group is enough.  Two texts can both miss the
   group that crowds their buckets and yet link with each other, so what
   large groups leave of a bucket gets a centre and draws of its own.  Links
   found this way join the groups.
7. Draws can miss a link, so buckets that still hold several groups are
   settled without them.  Of two sets that overlap enough, the rarest
   shingles of each must hold a common one: their members meet there, and
   every pair from two groups is confirmed or refuted on its full sets.

Null texts and texts without words have empty sets and link with nothing.
Rows with the same id count as one document's copies.  Extra columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.llm.components import connected_components
from plantel.llm.textarrays import groups_of_equal, mix, slices, texts_of
from plantel.session import cut_lineage

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 6
DEALS = 2

# Members of a bucket that make a group large there.
LARGE = 8

# Size of the filter that finds the candidates' texts again: 4 MB.
FILTER_BITS = 1 << 25

# Cells that count how often shingles occur, and the most entries of a shingle that one task pairs with the others.
COUNT_CELLS = 1 << 20
PART_ENTRIES = 2_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, and the offsets of each text's own."""
    texts = texts_of(column, lower=True)
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    words = np.append(texts.hashes(starts, ends), np.zeros(SHINGLE_WORDS, np.uint64))
    n_windows = np.where(n_words, np.maximum(1, n_words - SHINGLE_WORDS + 1), 0)
    owner = np.repeat(np.arange(len(n_words)), n_windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + first[:-1][owner]
    short = n_words[owner] < SHINGLE_WORDS
    shingles = np.zeros(len(owner), np.uint64)
    for step in range(SHINGLE_WORDS):
        shingles = mix(shingles + np.where(short & (step >= n_words[owner]), np.uint64(step), words[at + step]))
    fresh = ~groups_of_equal(shingles ^ mix(owner.astype(np.uint64) + np.uint64(1)))[1]
    return shingles[fresh], np.concatenate(([0], np.cumsum(np.bincount(owner[fresh], minlength=len(n_words)))))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set a row of band hashes and a row of signature bytes."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((BANDS * ROWS, len(starts)), np.uint32)
    for row, factor, offset in zip(minima, _FACTORS, _OFFSETS):
        np.minimum.reduceat(short * factor + offset, starts, out=row)
    mixed = mix(minima.astype(np.uint64) + np.uint64(1))
    bands = np.zeros((DEALS * BANDS, len(starts)), np.uint64)
    for row in range(ROWS):
        dealt = np.concatenate((mixed[row::ROWS], mixed[row * BANDS : (row + 1) * BANDS]))
        bands = mix(bands + dealt + np.arange(DEALS * BANDS, dtype=np.uint64)[:, None])
    return bands.T, (mixed & np.uint64(0xFF)).astype(np.uint8).T


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        shingles, bounds = shingle_sets(batch.column("text"))
        sizes = np.diff(bounds)
        filled = sizes > 0
        prints = np.zeros((2, len(sizes)), np.uint64)
        bands, bytes_ = np.zeros((0, DEALS * BANDS), np.uint64), np.zeros((0, BANDS * ROWS), np.uint8)
        if filled.any():
            for row, part in zip(prints, (shingles, mix(shingles))):
                row[filled] = np.add.reduceat(part, bounds[:-1][filled])
            bands, bytes_ = signatures(shingles, bounds)
        offsets = np.concatenate(([0], np.cumsum(filled))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(_signed(prints[0])),
                pa.array(_signed(prints[1])),
                pa.ListArray.from_arrays(pa.array(offsets * (DEALS * BANDS)), pa.array(_signed(bands).ravel())),
                pa.array([signature.tobytes() for signature in np.insert(bytes_, np.flatnonzero(~filled) - np.arange((~filled).sum()), 0, axis=0)], pa.binary()),
            ],
            ["doc_id", "n_shingles", "print_a", "print_b", "bands", "signature"],
        )


SKETCH = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, signature binary"


def shared_buckets(leaders: DataFrame) -> DataFrame:
    """``doc_id``, ``bucket`` and its number of ``members`` wherever documents share a band."""
    entries = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    return cut_lineage(entries.join(crowded, "bucket"), leaders.sparkSession, "duplicate-buckets")


def in_groups(entries: DataFrame, stars: DataFrame) -> DataFrame:
    """The buckets with each member's group so far as ``star``."""
    grouped = entries.join(stars.toDF("doc_id", "star"), "doc_id", "left").withColumn("star", F.coalesce("star", "doc_id"))
    return cut_lineage(grouped, entries.sparkSession, "duplicate-grouped")


def candidate_pairs(entries: DataFrame, centre: bool = True, draws: bool = True) -> DataFrame:
    """Pairs ``a``, ``b`` that share a bucket but no group: every member with the bucket's centre, two drawn members or both."""
    member = F.struct("doc_id", "star")
    drawn = F.struct(F.xxhash64("doc_id", "bucket").alias("draw"), member.alias("member"))
    chosen, members = [], entries
    if centre:
        members = entries.join(entries.groupBy("doc_id").agg(F.sum("members").alias("company")), "doc_id")
        chosen.append(F.max(F.struct("company", member.alias("member")))["member"])
    if draws:
        chosen += [F.min(drawn)["member"], F.max(drawn)["member"]]
    anchors = members.groupBy("bucket").agg(F.array(*chosen).alias("anchors"))
    pairs = entries.join(anchors, "bucket").select("doc_id", "star", F.explode("anchors").alias("anchor")).filter("star != anchor.star")
    return pairs.select(F.greatest("doc_id", "anchor.doc_id").alias("a"), F.least("doc_id", "anchor.doc_id").alias("b")).distinct()


def left_by_large_groups(grouped: DataFrame) -> DataFrame:
    """The buckets again, without the members of groups that are large there."""
    # Centre and draws have already met everyone in buckets of up to three.
    grouped = grouped.filter("members > 3").drop("members")
    small = grouped.groupBy("bucket", "star").agg(F.count("*").alias("fellows")).filter(F.col("fellows") <= LARGE)
    rest = small.groupBy("bucket").agg(F.sum("fellows").alias("members")).filter("members > 1")
    left = grouped.join(small.select("bucket", "star"), ["bucket", "star"], "left_semi").join(rest, "bucket")
    return cut_lineage(left.select("doc_id", "star", "bucket", "members"), grouped.sparkSession, "duplicate-rest")


def _alike(least: float):
    """Keeps pairs whose signatures agree in at least the given share of places."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("one", "other"))
            yield batch.select(["a", "b"]).filter(pa.array((one == other).mean(axis=1) >= least))

    return check


def likely_pairs(pairs: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures don't rule a link out: within four deviations of the required overlap."""
    share = percent / 100
    least = share - 4 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5
    marks = leaders.select("doc_id", "signature")
    both = pairs.join(marks.toDF("a", "one"), "a").join(marks.toDF("b", "other"), "b")
    return cut_lineage(both.mapInArrow(_alike(least), "a long, b long"), leaders.sparkSession, "duplicate-candidates")


def _filter_place(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)).alias("place")


def full_sets(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the needed documents, and of the few that share their filter bits.

    The filter has a fixed size, so the texts are read in place and never
    shuffled.  With very many needed documents it lets more others through,
    which costs time but changes no result.
    """
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    marked = needed.select(_filter_place(F.col("doc_id"))).groupBy(F.floor(F.col("place") / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[marked.column("at").to_numpy()] = marked.column("bits").to_numpy()
    shipped = texts.sparkSession.sparkContext.broadcast(bits)

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            chosen = batch.filter(pa.array((shipped.value[place >> 6] >> (place & 63) & 1).astype(bool)))
            for part in slices([chosen]):
                shingles, bounds = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(_signed(shingles)))], ["id", "shingles"])

    return texts.withColumn("place", _filter_place(F.col("doc_id"))).mapInArrow(sets, "id long, shingles array<long>")


def confirmed_links(texts: DataFrame, likely: DataFrame, percent: int) -> DataFrame:
    """Those of the stored pairs whose full sets overlap by at least ``percent`` of their union."""
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = cut_lineage(full_sets(texts.filter("doc_id is not null"), needed), texts.sparkSession, "duplicate-sets")
    return overlapping(likely, sets, percent)


def overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    common = F.size(F.array_intersect("one", "other"))
    union = F.size("one") + F.size("other") - common
    return pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b").filter(100 * common >= percent * union).select("a", "b")


def unsettled(grouped: DataFrame) -> DataFrame:
    """``doc_id`` and ``star`` of the members of buckets that hold several groups."""
    mixed = grouped.groupBy("bucket").agg(F.min("star").alias("least"), F.max("star").alias("most")).filter("least < most")
    return grouped.join(mixed.select("bucket"), "bucket", "left_semi").select("doc_id", "star").distinct()


def _cell(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.uint64) % np.uint64(COUNT_CELLS)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the offsets of each list's own."""
    return column.flatten().to_numpy(), np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall in each cell."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            n += np.bincount(_cell(_lists(batch.column("shingles"))[0]).astype(np.int64), minlength=COUNT_CELLS)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"at": at, "n": n[at]})

    told = sets.select("shingles").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_CELLS, np.int64)
    counts[told.column("at").to_numpy()] = told.column("n").to_numpy()
    return counts


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set, rarest first, of which two linked sets must share one.

    ``left`` is how many of the set's shingles stand from this one on.  Any
    order that all sets share gives the same links; rare ones first give the
    fewest pairs.
    """
    shipped = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bounds = _lists(batch.column("shingles"))
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, shipped.value[_cell(shingles).astype(np.int64)], owner))
            left = bounds[1:][owner] - np.arange(len(owner))
            first = left >= -(-percent * sizes // 100)[owner]
            of = owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[order][first]), batch.column("id").take(pa.array(of)), batch.column("star").take(pa.array(of)), pa.array(sizes[of].astype(np.int64)), pa.array(left[first])],
                ["shingle", "id", "star", "size", "left"],
            )

    return sets.select("id", "star", "shingles").mapInArrow(rarest, "shingle long, id long, star long, size long, left long")


def pairs_across_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Every pair ``a``, ``b`` of sets from two groups that can overlap by ``percent`` of their union."""
    entries = cut_lineage(rarest_shingles(sets, percent), sets.sparkSession, "duplicate-rarest")
    shared = entries.groupBy("shingle").agg(F.min("star").alias("least"), F.max("star").alias("most"), F.ceil(F.count("*") / PART_ENTRIES).cast("int").alias("parts"))
    entries = cut_lineage(entries.join(shared.filter("least < most").select("shingle", "parts"), "shingle"), sets.sparkSession, "duplicate-shared")
    ones = entries.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts").alias("x")
    others = entries.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts").alias("y")
    # Sets of sizes m and n overlap enough from percent * (m + n) / (100 + percent) common shingles.
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.size") + F.col("y.size"))
    met = ones.join(others, ["shingle", "part"]).filter((F.col("x.id") > F.col("y.id")) & (F.col("x.star") != F.col("y.star")) & enough)
    return cut_lineage(met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), sets.sparkSession, "duplicate-met")


def linked_groups(texts: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of every linked leader but the smallest of each group."""
    entries = shared_buckets(leaders)
    central = candidate_pairs(entries.withColumn("star", F.col("doc_id")), draws=False)
    stars = connected_components(confirmed_links(texts, likely_pairs(central, leaders, percent), percent))
    grouped = in_groups(entries, stars)
    others = candidate_pairs(grouped, centre=False).unionByName(candidate_pairs(left_by_large_groups(grouped))).distinct()
    missed = likely_pairs(others, leaders, percent)
    if not missed.isEmpty():
        stars = connected_components(stars.toDF("a", "b").unionByName(confirmed_links(texts, missed, percent)))
    # Draws have met everyone in buckets of up to three.
    open_ = cut_lineage(unsettled(in_groups(entries.filter("members > 3"), stars)), texts.sparkSession, "duplicate-unsettled")
    if open_.isEmpty():
        return stars
    sets = full_sets(texts.filter("doc_id is not null"), open_).join(open_.withColumnRenamed("doc_id", "id"), "id")
    sets = cut_lineage(sets, texts.sparkSession, "duplicate-unsettled-sets")
    links = overlapping(pairs_across_groups(sets, percent), sets.select("id", "shingles"), percent)
    return connected_components(stars.toDF("a", "b").unionByName(links))


def near_duplicates(docs: DataFrame, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (it is that one)."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch, SKETCH), spark, "duplicate-sketches")
    same_set = ["n_shingles", "print_a", "print_b"]
    filled = sketches.filter("n_shingles > 0")
    classes = cut_lineage(filled.groupBy(*same_set).agg(F.min("doc_id").alias("leader")), spark, "duplicate-classes")
    leaders = filled.join(classes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    leaders = cut_lineage(leaders.select("doc_id", "bands", "signature"), spark, "duplicate-leaders")
    stars = linked_groups(texts, leaders, percent).withColumnRenamed("id", "leader")
    classes = classes.join(stars, "leader", "left").select(*same_set, F.coalesce("component", "leader").alias("component"))
    found = sketches.select("doc_id", *same_set).join(classes, same_set, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))
