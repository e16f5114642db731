"""Distributed positions in a total order.

``global_position`` numbers the rows of a DataFrame 1..n in a given total
order without funnelling them through one task: rows are range-partitioned
on the order, numbered inside each partition, and shifted by the row count
of the partitions before them.  Only one row per partition reaches the small
offset table, so the work grows with the partitions, not with the rows.
The partition-tagged rows are written once below the checkpoint folder so
that both uses see the same tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantel.session import cut_lineage


def global_position(df: DataFrame, order: Sequence[Column], name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (a total order)."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    # The partition tags must not change between the two uses below, even if
    # a recomputation would sample other range bounds: store them once.
    ranged = cut_lineage(ranged, spark, "posiciones")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("int")
    )
    return out.drop("_part", "_local", "_offset")


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "n") -> DataFrame:
    """1-based position within each group (groups are small aggregated rows)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


# Rows of a group whose totals are added up together.
CHUNK_ROWS = 100_000


def running_total(df: DataFrame, group: Sequence[str], position: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row of its group, in order of the whole number ``position``.

    A group may be larger than a task should hold: it is cut into chunks of
    neighbouring positions, and each chunk starts from the sum of those
    before it.
    """
    df = df.withColumn("_chunk", F.floor(F.col(position) / CHUNK_ROWS)).withColumn("_value", value)
    totals = df.groupBy(*group, "_chunk").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.join(starts, [*group, "_chunk"])
    return out.withColumn(name, F.col("_start") + F.sum("_value").over(within)).drop("_chunk", "_value", "_start")
