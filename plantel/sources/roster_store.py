"""A roster stored run by run, each published whole or not at all.

A run writes its tables into a folder of its own and then publishes them by
putting one small file in place.  Readers look at published runs only, so a
run that dies between its writes leaves the roster as it was, and running it
again starts afresh.  A run that is already published stays as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.operators.numbering import held_sets


class RosterStore:
    """Runs below ``path``: ``publicadas/<run>`` names the folder with that run's tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._published = self._at("publicadas")
        self._files = self._published.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def runs(self) -> dict[str, str]:
        """Published runs in order of their names, each with its folder."""
        if not self._files.exists(self._published):
            return {}
        names = [status.getPath().getName() for status in self._files.listStatus(self._published)]
        # A file is called <run>@<folder>, so listing them reads them.
        return dict(sorted(name.split("@") for name in names if not name.startswith((".", "_"))))

    def read(self, table: str, before: str | None = None) -> DataFrame | None:
        """``table`` of all published runs, or of those named before ``before``; None when there are none."""
        folders = [folder for run, folder in self.runs().items() if before is None or run < before]
        return self.spark.read.parquet(*[f"{self.path}/{folder}/{table}" for folder in folders]) if folders else None

    def publish(self, run: str, tables: Mapping[str, DataFrame]) -> bool:
        """Write ``tables`` and publish them together as ``run``; False if that run is published already."""
        if run in self.runs():
            return False
        folder = f"tablas-{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{folder}/{name}")
        self._files.mkdirs(self._published)
        self._files.create(self._at("publicadas", f"{run}@{folder}"), False).close()
        return True

    def names_and_numbers(self, table: str = "roster", before: str | None = None) -> tuple[DataFrame, DataFrame] | None:
        """Names taken (``nombre``) and numbers held per team (``equipo``, ``held``), or None for an empty roster."""
        stored = self.read(table, before)
        if stored is None:
            return None
        teamed = stored.filter(F.col("equipo").isNotNull() & F.col("dorsal").isNotNull())
        return stored.select("nombre"), held_sets(teamed.select("equipo", "dorsal"))
