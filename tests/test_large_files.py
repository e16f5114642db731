"""Delivery files read by several tasks, and records that span lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from plantel.operators.ranking import running_total
from plantel.schema import CSV_HEADER
from plantel.session import work_folder
from plantel.sources.tables import read_players


def _written(spark, texts):
    """A folder of its own with one file holding ``texts`` as lines."""
    folder = work_folder(spark, "prueba-lineas")
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").repartition(1).sortWithinPartitions("i").select("t").write.text(folder)
    return folder


def test_running_total_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("plantel.operators.ranking.CHUNK_ROWS", 7)
    rows = spark.range(100).select((F.col("id") % 2).alias("g"), "id")
    got = running_total(rows, ["g"], "id", F.col("id"), "total").collect()
    assert {r.id: r.total for r in got} == {i: sum(range(i % 2, i + 1, 2)) for i in range(100)}


def test_one_file_is_written_by_many_tasks(spark, small_folder, tmp_path, monkeypatch):
    from plantel.schema import CSV_HEADER
    from plantel.sources import export
    from plantel.sources.tables import read_players

    monkeypatch.setattr(export, "PART_ROWS", 100)
    players = read_players(spark, small_folder)
    tracker, group = spark.sparkContext.statusTracker(), "one file"
    spark.sparkContext.setJobGroup(group, group)
    export.write_csv_file(players, ["lote", "seq"], str(tmp_path / "plantilla"))
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) > 8
    (file,) = (tmp_path / "plantilla").glob("part-*")
    lines = [row.line for row in export.export_lines(players).join(players.select("seq", "lote"), "seq").orderBy("lote", "seq").collect()]
    assert file.read_text(encoding="utf-8") == "\n".join([CSV_HEADER, *lines]) + "\n"
