"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Two unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c.  After a random rotation the vectors are split into blocks of a few
dimensions.  The blocks' squared distances add up to the whole, so in at least
one block the pair stays within that block's proportional share.  Each block
is therefore a range join in few dimensions: a grid with cells a few radii
wide, where a vector also visits the neighbouring cells that its radius
reaches.  Pairs within the share are verified on the full vectors, and count
in the first block that finds them only.

Only vectors with the same label and length are compared.  Vectors that are
null, zero or hold null or non-finite numbers, and those without a label,
link with nothing.  Equal vectors are compared as one and count as linked.
A crowded cell is cut into parts that meet in pairs, so no task holds more
than a few thousand vectors of it; links are counted where they are found
and only a spanning tree of each cell's links leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.components import connected_components
from plantel.llm.textarrays import mix
from plantel.session import cut_lineage

BLOCK_DIMENSIONS = 4
CELL_RADII = 4
PART_ROWS = 2_000
SHARD_ROWS = 20_000
ROUNDING = 1e-9


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length that occurs: their row numbers and a matrix of doubles, null as NaN."""
    lengths = np.nan_to_num(np.array(column.value_lengths().to_numpy(zero_copy_only=False), float), nan=-1).astype(int)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        yield rows, values.reshape(len(rows), length)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=16)
def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


def blocks(length: int) -> np.ndarray:
    """First dimension of each block."""
    return np.arange(0, length, BLOCK_DIMENSIONS)


def shares(length: int, reach: float) -> np.ndarray:
    """Each block's part of the squared distance ``reach``, widened for rounding."""
    return reach * np.diff(np.append(blocks(length), length)) / length + ROUNDING


def _prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each comparable vector, null for the others."""
    for batch in batches:
        prints = [None] * batch.num_rows
        labels = batch.column("label").to_pylist()
        for rows, vectors in matrices(batch.column("embedding")):
            good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            for row, vector in zip(rows[good], vectors[good] + 0.0):
                if labels[row] is not None:
                    prints[row] = blake2b(vector.tobytes(), key=blake2b(labels[row].encode()).digest(), digest_size=16).digest()
        yield batch.append_column("print", pa.array(prints, pa.binary()))


def visited_cells(turned: np.ndarray, block: int, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Cells of one block: rows, hashed cells, and whether the cell is the vector's own.

    Of two neighbouring cells only the lower one's vectors visit the other,
    so a pair meets once.
    """
    side = CELL_RADII * radius
    place = np.floor(turned / side).astype(np.int64)
    low = turned - place * side
    to_border = {-1: low**2, 0: np.zeros_like(low), 1: (side - low) ** 2}
    for steps in product((-1, 0, 1), repeat=turned.shape[1]):
        if steps < (0,) * len(steps):
            continue
        rows = np.flatnonzero(sum(to_border[step][:, i] for i, step in enumerate(steps)) <= radius**2)
        cell = mix(np.full(len(rows), block + 1, np.uint64))
        for i, step in enumerate(steps):
            cell = mix(cell + (place[rows, i] + step).astype(np.uint64))
        yield rows, cell, not any(steps)


def _cells(reach: float):
    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            labels = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in batch.column("label").to_pylist()], np.uint64)
            for rows, vectors in matrices(batch.column("embedding")):
                length = vectors.shape[1]
                turned = unit(vectors) @ rotation(length)
                for block, (start, share) in enumerate(zip(blocks(length), shares(length, reach))):
                    for chosen, cell, own in visited_cells(turned[:, start : start + BLOCK_DIMENSIONS], block, share**0.5):
                        cell = mix(cell ^ labels[rows[chosen]] ^ np.uint64(length))
                        yield pa.RecordBatch.from_pydict({"vec_id": ids[rows[chosen]], "block": pa.array(np.full(len(chosen), block), pa.int32()), "cell": cell.view(np.int64), "own": np.full(len(chosen), own)})

    return cells


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component; ``a`` and ``b`` list links both ways."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _links(least_cosine: float, reach: float):
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cell", "ascending"), ("part_a", "ascending"), ("part_b", "ascending"), ("vec_id", "ascending")])
        cell, a, b, part, own, ids, copies, block = (table.column(c).to_numpy() for c in ("cell", "part_a", "part_b", "part", "own", "vec_id", "copies", "block"))
        starts = np.flatnonzero(np.concatenate(([True], (cell[1:] != cell[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
        embeddings = table.column("embedding").combine_chunks()
        found = []
        for start, stop in zip(starts, np.append(starts[1:], len(cell))):
            if stop - start < 2 or not own[start:stop].any():
                continue
            ((_, vectors),) = matrices(embeddings.slice(start, stop - start))
            length, here = vectors.shape[1], block[start]
            vectors = unit(vectors)
            turned, budget, first = vectors @ rotation(length), shares(length, reach), blocks(length)
            near = turned[:, first[here] : first[here] + BLOCK_DIMENSIONS]
            square = (near**2).sum(axis=1)
            close = square[:, None] + square - 2 * near @ near.T <= budget[here] + ROUNDING
            close &= own[start:stop, None] | own[start:stop]
            if a[start] != b[start]:
                close &= part[start:stop, None] != part[start:stop]
            one, other = np.nonzero(np.triu(close, 1))
            linked = np.einsum("ij,ij->i", vectors[one], vectors[other]) >= least_cosine
            one, other = one[linked], other[linked]
            by_block = np.add.reduceat((turned[one] - turned[other]) ** 2, first, axis=1) if len(one) else np.zeros((0, len(first)))
            once = (by_block <= budget).argmax(axis=1) == here
            both = np.concatenate((one, other)), np.concatenate((other, one))
            n = stop - start
            weights = np.bincount(np.concatenate((one[once], other[once])), weights=copies[start:stop][np.concatenate((other[once], one[once]))], minlength=n)
            root = local_roots(n, *both)
            told = np.flatnonzero((weights > 0) | (root != np.arange(n)))
            found.append((ids[start:stop][told], weights[told].astype(np.int64), ids[start:stop][root[told]]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["vec_id", "n_links", "root"])

    return links


def link_embeddings(vectors: DataFrame, least_cosine: float, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` (smallest id reachable over links) and ``kept`` (it is that one)."""
    spark = vectors.sparkSession
    reach = 2 - 2 * least_cosine
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(embedding).cast("array<double>").alias("embedding"))
    rows = cut_lineage(rows.mapInArrow(_prints, "vec_id long, label string, embedding array<double>, print binary"), spark, "vectors")
    classes = cut_lineage(rows.filter("print is not null").groupBy("print").agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies")), spark, "vector-classes")
    leaders = cut_lineage(rows.join(classes.select(F.col("leader").alias("vec_id"), "copies", "print"), ["vec_id", "print"]).dropDuplicates(["vec_id", "print"]), spark, "vector-leaders")

    visits = cut_lineage(leaders.select("vec_id", "label", "embedding").mapInArrow(_cells(reach), "vec_id long, block int, cell long, own boolean"), spark, "vector-cells")
    crowds = visits.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("used")).filter("n > 1 and used")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    met = cut_lineage(
        visits.join(crowds, "cell")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("vec_id", "block", "cell", "own", "part", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b")),
        spark,
        "vector-meetings",
    )
    shards = met.count() // SHARD_ROWS + 1
    found = cut_lineage(
        met.join(leaders.select("vec_id", "embedding", "copies"), "vec_id")
        .withColumn("shard", F.pmod(F.xxhash64("cell", "part_a", "part_b"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_links(least_cosine, reach), "vec_id long, n_links long, root long"),
        spark,
        "vector-links",
    )
    stars = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "leader")
    counts = found.groupBy(F.col("vec_id").alias("leader")).agg(F.sum("n_links").alias("others"))
    classes = classes.join(counts, "leader", "left").join(stars, "leader", "left").select("print", "copies", "others", F.coalesce("component", "leader").alias("component"))
    component = F.coalesce("component", "vec_id")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))
    return rows.select("vec_id", "print").join(classes, "print", "left").select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
