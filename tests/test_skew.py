"""A third of all rows in one team and one name: results stay exact."""

from __future__ import annotations

import shutil
import tempfile

import pandas as pd
import pytest
from plantel.plans.registration import register_batches
from plantel.schema import PLAYER_SCHEMA
from plantel.sources.tables import read_positions
from tests import models


@pytest.fixture(scope="module")
def skewed_folder(small_folder):
    """Copy of the smallest tables with one over-full team and one name repeated in every batch."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    p = pd.read_parquet(f"{small_folder}/futbolistas.parquet")
    p.loc[p.seq % 3 == 0, "equipo"] = "Equipo Masivo"
    p.loc[p.seq % 50 == 1, "nombre"] = "Nombre Repetido"
    p.to_parquet(f"{folder}/futbolistas.parquet", index=False)
    for name in ("dorsales", "posiciones", "lineas_csv"):
        shutil.copy(f"{small_folder}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_skewed_registration_matches_model(spark, small_folder):
    """Clean deliveries, made up from the records: a team with a third of the rows fills up, and one name keeps coming back."""
    pos = pd.read_parquet(f"{small_folder}/posiciones.parquet")
    lookup = {r.posicion.lower(): list(r.preferidos) for r in pos.itertuples()}

    p = pd.read_parquet(f"{small_folder}/futbolistas.parquet").sort_values("seq")
    p = p.astype(object).where(p.notna(), None).drop_duplicates("nombre")
    p = p[[not models.record_broken(r, set(pos.posicion)) for r in p.to_dict("records")]].reset_index(drop=True)
    p["lote"], p["recibido"] = p.index // 80 + 1, None
    p.loc[p.index % 3 == 0, "equipo"] = "Equipo Masivo"
    p.loc[p.index % 120 == 1, "nombre"] = "Nombre Repetido"
    units = [(lote, [r | {"key": r["seq"]} for r in g.to_dict("records")]) for lote, g in p.groupby("lote")]
    numbers, reasons = models.register(units, lambda position: lookup[position.lower()], set(pos.posicion))
    assert len(numbers) > 100 and {why for *_, why in reasons} == {"nombre_en_plantilla", "sin_dorsal"}

    players = spark.createDataFrame(list(p[PLAYER_SCHEMA.names].itertuples(index=False, name=None)), PLAYER_SCHEMA)
    reg = register_batches(spark, players, read_positions(spark, small_folder))
    assert {r.seq: r.dorsal for r in reg.roster.collect()} == numbers
    assert sorted(map(tuple, reg.rejections.collect())) == reasons
