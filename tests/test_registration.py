"""Registration and incremental numbering against sequential models."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantel import jobs
from plantel.operators.report import player_report
from plantel.plans.registration import _in_dispute, append_batches, register_batches
from plantel.schema import PLAYER_SCHEMA, POSITION_SCHEMA
from plantel.session import work_folder
from plantel.sources.tables import read_players, read_positions
from tests import models


def _folder(name):
    from tests.conftest import data_root

    return f"{data_root()}/{name}"


def _positions(folder):
    pos = pd.read_parquet(f"{folder}/posiciones.parquet")
    lookup = {r.posicion.lower(): list(r.preferidos) for r in pos.itertuples()}

    def prefs_of(p):
        return lookup.get(p.strip(" ").lower(), []) if p is not None else []

    return set(pos.posicion), prefs_of


def _records(df):
    recs = df.astype(object).where(df.notna(), None).to_dict("records")
    return recs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_register_players_matches_sequential_model(spark, scale):
    folder = _folder(scale)
    valid, prefs_of = _positions(folder)
    p = pd.read_parquet(f"{folder}/futbolistas.parquet").sort_values("seq")
    units = []
    for lote, g in p.groupby("lote", sort=True):
        rows = _records(g)
        for r in rows:
            r["key"] = r["seq"]
        units.append((lote, rows))
    expected, reasons = models.register(units, prefs_of, valid)
    got = {r.seq: r.dorsal for r in jobs.register_players(spark, folder).collect()}
    assert got == expected
    assert sorted(map(tuple, jobs.registration_rejections(spark, folder).collect())) == reasons


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_load_players_csv_matches_sequential_model(spark, scale):
    folder = _folder(scale)
    valid, prefs_of = _positions(folder)
    lines = pd.read_parquet(f"{folder}/lineas_csv.parquet")
    order = lines.groupby("archivo").modificado.min().reset_index().sort_values(["modificado", "archivo"])
    by_file = {a: g.sort_values("linea") for a, g in lines.groupby("archivo")}
    units = []
    for archivo in order.archivo:
        rows = []
        for a, linea, text in models.data_lines(by_file[archivo][["archivo", "linea", "texto"]].itertuples(index=False, name=None)):
            f = models.split_line(text)
            if f is None or len(f) != 9:
                rows.append({"key": linea, "motivos": ["campos"]})
                continue
            edad, e1 = models.parse_int(f[2])
            alt, e2 = models.parse_decimal(f[3], 3)
            val, e3 = models.parse_decimal(f[7], 15)
            fecha, e4 = models.parse_date(f[5])
            rows.append({
                "key": linea, "nombre": f[0], "posicion": f[1], "edad": edad,
                "altura": alt, "pie": f[4], "valor_mercado": val, "equipo": f[8],
                "motivos": [c for c, e in [("edad", e1), ("altura", e2), ("valor_mercado", e3), ("fichado", e4)] if e],
            })
        for r in rows:
            r["key"] = (archivo, r["key"])
        units.append((archivo, rows))
    expected, reasons = models.register(units, prefs_of, valid)
    got = {(r.archivo, r.linea): r.dorsal for r in jobs.load_players_csv(spark, folder).collect()}
    assert got == expected
    found = sorted(map(tuple, jobs.csv_load_rejections(spark, folder).collect()))
    assert found == [(archivo, linea, motivo) for archivo, (_, linea), motivo in reasons]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_assign_incremental_matches_sequential_model(spark, scale):
    folder = _folder(scale)
    _, prefs_of = _positions(folder)
    p = pd.read_parquet(f"{folder}/futbolistas.parquet").sort_values("seq")
    d = pd.read_parquet(f"{folder}/dorsales.parquet")
    first_team = p.dropna(subset=["nombre"]).groupby("nombre").first()["equipo"].to_dict()
    held = {}
    for r in d.itertuples():
        team = first_team.get(r.jugador)
        if team is not None and pd.notna(r.dorsal) and 1 <= r.dorsal <= 99:
            held.setdefault(team, set()).add(int(r.dorsal))
    holders = set(d.jugador)
    expected = {}
    for r in _records(p):
        if r["nombre"] is not None and r["nombre"] in holders:
            continue
        prefs = prefs_of(r["posicion"])
        if r["equipo"] is None:
            expected[r["seq"]] = prefs[0] if prefs else 13
            continue
        h = held.setdefault(r["equipo"], set())
        n = models.take_number(prefs, h)
        if n is not None:
            h.add(n)
        expected[r["seq"]] = n
    got = {r.seq: r.dorsal for r in jobs.assign_incremental(spark, folder).collect()}
    assert got == expected


def _made_up_players(spark, batches):
    """Records from {lote: [(nombre, posicion, edad, equipo)]}, made up for the test."""
    rows = []
    for lote, people in batches.items():
        for nombre, posicion, edad, equipo in people:
            rows.append((len(rows) + 1, nombre, posicion, edad, None, None, None, None, None, equipo, lote, None))
    return spark.createDataFrame(rows, PLAYER_SCHEMA)


def _expected(players):
    def prefs_of(p):
        return {"portero": [1, 12], "delantero": [9]}.get(p.lower(), [])

    units = {}
    for r in players.orderBy("seq").collect():
        units.setdefault(r.lote, []).append(r.asDict() | {"key": r.seq})
    return models.register(sorted(units.items()), prefs_of, {"Portero", "Delantero"})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_reason_with_a_crowded_team(spark, ansi):
    """One team gets more players than numbers, in one batch and over several."""
    positions = spark.createDataFrame([("Portero", [1, 12]), ("Delantero", [9])], POSITION_SCHEMA)
    crowd = {lote: [(f"P{lote}-{i}", "Portero" if i % 2 else "Delantero", 25, "Grande") for i in range(count)]
             for lote, count in [(1, 60), (2, 35), (3, 5), (4, 1), (6, 230)]}
    crowd[5] = [("P1-0", "Portero", 25, None), ("Nueva", "Portero", 0, None), ("Nueva", "Portero", 30, None)]
    players = _made_up_players(spark, crowd)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        reg = register_batches(spark, players, positions)
        numbers, reasons = _expected(players)
        assert {r.seq: r.dorsal for r in reg.roster.collect()} == numbers
        assert sorted(map(tuple, reg.rejections.collect())) == reasons
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_a_chain_of_batches_that_share_names(spark):
    """Each batch repeats a name of the one before, so every second one is rejected."""
    positions = spark.createDataFrame([("Portero", [1, 12]), ("Delantero", [9])], POSITION_SCHEMA)
    players = _made_up_players(spark, {n: [(f"N{n}", "Portero", 25, "A"), (f"N{n + 1}", "Portero", 25, "B")] for n in range(1, 7)})
    reg = register_batches(spark, players, positions)
    numbers, reasons = _expected(players)
    assert {r.seq: r.dorsal for r in reg.roster.collect()} == numbers
    assert sorted(map(tuple, reg.rejections.collect())) == reasons


def test_rows_out_of_dispute_are_not_read_again(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (1, "b"), (3, "c"), (4, "c")], "lote int, nombre string")
    live = spark.createDataFrame([(1, False), (2, False), (3, True), (4, True)], "lote int, _acc boolean")
    left = _in_dispute(rows, live, "lote", "nombre", F.min("lote") != F.max("lote"))
    assert sorted((r.lote, r.nombre) for r in left.collect()) == [(1, "a"), (2, "a")]


def test_number_history_adds_up_to_the_roster(spark):
    folder = _folder("sf0.01")
    roster = jobs.register_players(spark, folder).toPandas().dropna(subset=["equipo"])
    held, expected = {}, {}
    for (lote, equipo), numbers in roster.groupby(["lote", "equipo"]).dorsal:
        held[equipo] = sorted(held.get(equipo, []) + list(numbers))
        expected[lote, equipo] = (sorted(numbers), held[equipo])
    got = {(r.lote, r.equipo): (r.nuevos, r.dorsales) for r in jobs.roster_number_history(spark, folder).collect()}
    assert got == expected


def test_report_on_registered_players_reads_only_the_stored_roster(spark):
    folder = _folder("sf0.01")
    kept = jobs.register_players(spark, folder)
    players = read_players(spark, folder).join(kept.select("seq"), "seq", "left_semi")
    expected = player_report(players, kept.select(F.col("nombre").alias("jugador"), "dorsal"), "2022-07-22")
    assert sorted(jobs.register_and_report(spark, folder).collect()) == sorted(expected.collect())


def test_appending_in_steps_equals_one_run_and_replays_change_nothing(spark):
    folder = _folder("sf0.01")
    players, positions = read_players(spark, folder), read_positions(spark, folder)
    out = work_folder(spark, "prueba-anexos")
    lotes = sorted(r.lote for r in players.select("lote").distinct().collect())
    first, rest = lotes[:2], lotes[2:]
    append_batches(spark, players.filter(F.col("lote").isin(first)), positions, out, 0)
    append_batches(spark, players.filter(F.col("lote").isin(rest)), positions, out, 1)
    append_batches(spark, players.filter(F.col("lote").isin(rest)), positions, out, 1)
    stored = {r.seq: r.dorsal for r in spark.read.parquet(f"{out}/roster").collect()}
    assert stored == {r.seq: r.dorsal for r in jobs.register_players(spark, folder).collect()}
