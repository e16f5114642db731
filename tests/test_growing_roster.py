"""Registrations into a stored roster, against a model that handles one row at a time."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantel import jobs
from plantel.plans import growing_roster as G
from plantel.schema import NUMBER_SCHEMA, PLAYER_SCHEMA, POSITION_SCHEMA
from plantel.session import work_folder
from plantel.sources.roster_store import RosterStore
from plantel.sources.tables import read_csv_lines, read_players, read_positions
from tests import models
from tests.conftest import data_root


def _rows(df):
    return [r.asDict() | {"key": r.seq} for r in df.orderBy("seq").collect()]


def _prefs_of(positions):
    lookup = {r.posicion.lower(): list(r.preferidos) for r in positions.collect()}
    return lambda position: lookup.get((position or "").strip(" ").lower(), [])


def _lotes(rows):
    units = {}
    for r in rows:
        units.setdefault(r["lote"], []).append(r)
    return sorted(units.items())


def choosing(rows, numbers, positions):
    """{seq: (number, chosen)} of the accepted batches, one row at a time, and the refused choices."""
    prefs_of, valid = _prefs_of(positions), {r.posicion for r in positions.collect()}
    choices = {}
    for name, number in numbers:
        if number is not None and 1 <= number <= 99:
            choices.setdefault(name, set()).add(number)
    names, held, out, refused = set(), {}, {}, set()
    for lote, group in _lotes(rows):
        trial, given, said = {team: set(h) for team, h in held.items()}, {}, set()
        for phase in ("choice", "position"):
            for r in group:
                team = trial.setdefault(r["equipo"], set()) if r["equipo"] is not None else set()
                if phase == "choice":
                    wanted = sorted(choices.get(r["nombre"], ()))
                    number = next((n for n in wanted if n not in team), None)
                    said |= {(r["seq"], n) for n in wanted if n in team and (number is None or n < number)}
                elif r["seq"] not in given:
                    number = models.take_number(prefs_of(r["posicion"]), team)
                else:
                    continue
                if number is not None:
                    given[r["seq"]] = (number, phase == "choice")
                    team.add(number)
        seen = [r["nombre"] for r in group]
        if len(given) == len(group) == len(set(seen)) and not names & set(seen) and not any(models.record_broken(r, valid) for r in group):
            names, held = names | set(seen), trial
            out |= given
            refused |= said
    return out, refused


def _made_up(spark, seed):
    """Batches made up for the test: crowded teams, popular numbers, names that come back, players without a team."""
    draw = random.Random(seed)
    rows, numbers, seq = [], [], 0
    for lote in range(1, 14):
        for _ in range(draw.choice([3, 12, 30, 45])):
            seq += 1
            name = f"J{seq}" if draw.random() > 0.004 else f"J{draw.randint(1, seq)}"
            rows.append((seq, name, draw.choice(["Portero", "Delantero"]), 25, None, None, None, None, None, draw.choice(["A", "A", "A", "B", None]), lote, None))
            for _ in range(draw.choice([0, 0, 1, 3])):
                numbers.append((name, draw.choice([None, 0, 7, 7, 9, 100, draw.randint(1, 99)])))
    positions = spark.createDataFrame([("Portero", [1, 12]), ("Delantero", [9])], POSITION_SCHEMA)
    return spark.createDataFrame(rows, PLAYER_SCHEMA), numbers + numbers[:20], positions


def _store(spark):
    return RosterStore(spark, work_folder(spark, "prueba-plantilla"))


@pytest.mark.parametrize("seed", [1, 3])
def test_chosen_numbers_in_one_run_and_in_several(spark, seed):
    players, numbers, positions = _made_up(spark, seed)
    expected, refused = choosing(_rows(players), numbers, positions)
    asked = spark.createDataFrame(numbers, NUMBER_SCHEMA)
    whole, steps = _store(spark), _store(spark)
    G.register_with_chosen_numbers(whole, players, asked, positions, "todo")
    for run, (low, high) in enumerate([(1, 4), (5, 6), (7, 20), (7, 20)]):
        G.register_with_chosen_numbers(steps, players.filter(F.col("lote").between(low, high)), asked, positions, str(run))
    for store in (whole, steps):
        assert {r.seq: (r.dorsal, r.elegido) for r in store.read("roster").collect()} == expected
        assert {(r.seq, r.dorsal) for r in store.read("elecciones_rechazadas").collect()} == refused


def test_chosen_numbers_of_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    numbers = [(r.jugador, None if pd.isna(r.dorsal) else int(r.dorsal)) for r in pd.read_parquet(f"{folder}/dorsales.parquet").itertuples()]
    expected, _ = choosing(_rows(read_players(spark, folder)), numbers, read_positions(spark, folder))
    assert {r.seq: (r.dorsal, r.elegido) for r in jobs.register_with_chosen_numbers(spark, folder).collect()} == expected


def test_without_choices_numbers_go_by_position(spark):
    folder = f"{data_root()}/sf0.001"
    roster = G.register_with_chosen_numbers(_store(spark), read_players(spark, folder), spark.createDataFrame([], NUMBER_SCHEMA), read_positions(spark, folder), "todo")
    assert sorted(roster.select("seq", "dorsal").collect()) == sorted(jobs.register_players(spark, folder).select("seq", "dorsal").collect())


def recovered(rows, accepted, positions):
    """{seq: (number, reasons)} of the rows outside ``accepted`` ({seq: number}), one at a time."""
    prefs_of, valid = _prefs_of(positions), {r.posicion for r in positions.collect()}
    names = {r["nombre"] for r in rows if r["seq"] in accepted}
    held, out = {}, {}
    for r in rows:
        if r["seq"] in accepted and r["equipo"] is not None:
            held.setdefault(r["equipo"], set()).add(accepted[r["seq"]])
    stored = {r["lote"] for r in rows if r["seq"] in accepted}
    for r in rows:
        if r["lote"] in stored:
            continue
        why = models.record_broken(r, valid) + ["nombre_repetido"] * (r["nombre"] in names and r["nombre"] is not None)
        number = None
        if not why:
            team = held.setdefault(r["equipo"], set()) if r["equipo"] is not None else set()
            number = models.take_number(prefs_of(r["posicion"]), team)
            if number is None:
                why = ["sin_numero"]
            else:
                team.add(number)
                names.add(r["nombre"])
        out[r["seq"]] = (number, sorted(set(why)))
    return out


@pytest.mark.parametrize("seed", [4])
def test_recovery_of_made_up_batches(spark, seed):
    players, _, positions = _made_up(spark, seed)
    store = _store(spark)
    accepted = {r.seq: r.dorsal for r in G.register_lotes(store, players, positions, "1").collect()}
    got = G.recover_rejected_lotes(store, players, positions, "2")
    expected = recovered(_rows(players), accepted, positions)
    assert {r.seq: (r.dorsal, r.motivos) for r in got.collect()} == expected
    assert store.read("roster").count() == len(accepted) + sum(number is not None for number, _ in expected.values())


def test_recovery_of_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    accepted = {r.seq: r.dorsal for r in jobs.register_players(spark, folder).collect()}
    got = {r.seq: (r.dorsal, r.motivos) for r in jobs.recover_rejected_lotes(spark, folder).collect()}
    assert got == recovered(_rows(read_players(spark, folder)), accepted, read_positions(spark, folder))


def test_files_over_several_runs_give_one_roster(spark):
    folder = f"{data_root()}/sf0.01"
    players, lines, positions = read_players(spark, folder), read_csv_lines(spark, folder), read_positions(spark, folder)
    files = [r.archivo for r in lines.groupBy("archivo").agg(F.min("modificado").alias("m")).orderBy("m", "archivo").collect()]
    store = _store(spark)
    before = G.register_lotes(store, players, positions, "0").collect()
    for run, part in (("1", files[:2]), ("2", files[2:]), ("3", files[:2])):
        G.load_csv_into_roster(store, lines.filter(F.col("archivo").isin(part)), positions, run)
    columns = ["nombre", "equipo", "dorsal", "archivo"]
    roster = store.read("roster").select(*columns).collect()
    assert sorted(map(repr, roster)) == sorted(map(repr, jobs.load_csv_into_roster(spark, folder).select(*columns).collect()))
    assert len({r.nombre for r in roster}) == len(roster) > len(before)
    teamed = [(r.equipo, r.dorsal) for r in roster if r.equipo is not None]
    assert len(set(teamed)) == len(teamed)


def test_files_into_an_empty_roster_load_as_on_their_own(spark):
    folder = f"{data_root()}/sf0.01"
    roster = G.load_csv_into_roster(_store(spark), read_csv_lines(spark, folder), read_positions(spark, folder), "1")
    columns = ["archivo", "linea", "nombre", "dorsal"]
    assert sorted(roster.select(*columns).collect()) == sorted(jobs.load_players_csv(spark, folder).select(*columns).collect())


def test_a_run_that_dies_between_its_tables_leaves_the_roster_whole(spark):
    store = _store(spark)
    store.publish("1", {"roster": spark.range(3), "rechazos": spark.range(1)})
    broken = spark.range(4).select(F.raise_error(F.lit("lost")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.publish("2", {"roster": spark.range(100), "rechazos": broken})
    assert (store.read("roster").count(), store.read("rechazos").count()) == (3, 1)
    assert store.publish("2", {"roster": spark.range(5), "rechazos": spark.range(0)})
    assert not store.publish("2", {"roster": spark.range(50), "rechazos": spark.range(0)})
    assert (store.read("roster").count(), store.read("roster", before="2").count()) == (8, 3)
