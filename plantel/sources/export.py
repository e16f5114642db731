"""Write player records back out as delivery CSV text.

Lines use ``;`` between the nine fields, day-first dates, decimals with all
their scale digits and quotes only where the text needs them, so the
delivery reader gives back exactly the same values.
"""

from __future__ import annotations

import shutil
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.functions.delimited import quote_field
from plantel.schema import CSV_HEADER, PLAYER_FIELDS
from plantel.session import drop_at_exit, work_folder

TEXT_FIELDS = {"nombre", "posicion", "pie", "equipo_anterior", "equipo"}


def csv_line() -> Column:
    """A player record as CSV text."""
    def field(name: str):
        c = F.col(name)
        if name in TEXT_FIELDS:
            return quote_field(c)
        if name == "fichado":
            return F.coalesce(F.date_format(c, "dd/MM/yyyy"), F.lit(""))
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.concat_ws(";", *[field(n) for n in PLAYER_FIELDS])


def export_lines(players: DataFrame) -> DataFrame:
    """(seq, line): one CSV line per player record."""
    return players.select("seq", csv_line().alias("line"))


# Most records of a part of a file, which one task sorts and writes.
PART_ROWS = 500_000


def write_csv_file(players: DataFrame, order: Sequence[str], path: str) -> None:
    """Write all records into one file in the new folder ``path``, in ``order`` and under a header.

    Many tasks write sorted parts, and then copy each to its place in the file.
    That takes a disk that all workers mount; other file systems let only one
    task write a file, which sorts on disk there.
    """
    spark = players.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getScheme() != "file":
        body = players.select(F.lit(1).alias("_kind"), *order, csv_line().alias("line"))
        header = spark.range(1).select(F.lit(0).alias("_kind"), *[F.lit(None).cast(body.schema[c].dataType).alias(c) for c in order], F.lit(CSV_HEADER).alias("line"))
        header.unionByName(body).repartition(1).sortWithinPartitions("_kind", *order).select("line").write.text(path)
        return

    parts = work_folder(spark, "partes-csv")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), players.count() // PART_ROWS + 1)
    ordered = players.select(*order, csv_line().alias("line")).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    ordered.select("line").write.option("lineSep", "\n").text(parts)
    drop_at_exit(spark, parts)
    found = files.listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parts))
    sizes = sorted((part.getPath().toUri().getPath(), part.getLen()) for part in found if part.getPath().getName().startswith("part-"))
    files.mkdirs(folder)
    target = f"{folder.toUri().getPath()}/part-00000.txt"
    with open(target, "xb") as whole:
        whole.write(f"{CSV_HEADER}\n".encode())
        start = whole.tell()
    places = []
    for part, size in sizes:
        places.append((part, start))
        start += size

    def put(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as part, open(target, "r+b") as whole:
            whole.seek(place[1])
            shutil.copyfileobj(part, whole, 1 << 20)

    spark.sparkContext.parallelize(places, max(1, len(places))).foreach(put)


def write_csv_files(lines: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write lines into CSV files of consecutive ``seq`` ranges, each with the header.

    Files are cut by ``seq`` range (``chunk``); each chunk goes to one task,
    its header sorted first and its lines in ``seq`` order.
    """
    chunk = F.floor(F.col("seq") / rows_per_file)
    body = lines.select(chunk.alias("chunk"), F.lit(1).alias("_kind"), "seq", "line")
    heads = body.groupBy("chunk").agg(F.min("seq").alias("seq")).select(
        "chunk", F.lit(0).alias("_kind"), "seq", F.lit(CSV_HEADER).alias("line")
    )
    (
        heads.unionByName(body)
        .repartition("chunk")
        .sortWithinPartitions("chunk", "_kind", "seq")
        .select("chunk", "line")
        .write.mode("overwrite")
        .partitionBy("chunk")
        .text(path)
    )
