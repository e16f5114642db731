"""Chosen shirt numbers and migration against one-at-a-time models."""

from __future__ import annotations

import random

import pytest

from plantel.plans.chosen_numbers import migrate_roster, settle_proposals
from plantel.schema import NUMBER_SCHEMA
from plantel.sources.tables import read_numbers, read_players, read_positions
from plantel.operators.numbering import assign_numbers
from plantel.operators.quality import validate_roster
from tests import models
from tests.conftest import data_root


def _check(spark, numbers, players):
    chosen = settle_proposals(numbers, players)
    people = {r.nombre: (r.seq, r.equipo) for r in players.collect()}
    verdicts, held = models.settle_numbers([tuple(r) for r in numbers.collect()], people)
    assert sorted(map(tuple, chosen.verdicts.collect()), key=repr) == verdicts
    assert {r.seq: r.dorsal for r in chosen.stored.collect()} == held


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_proposals_with_crowded_numbers(spark, seed):
    draw = random.Random(seed)
    people = [(i, f"J{i}", draw.choice(["A", "A", "A", "B", None])) for i in range(400)]
    asked = [(f"J{draw.randrange(420)}", draw.choice([None, 0, 7, 7, 7, 9, 100, draw.randint(1, 99)])) for _ in range(1500)]
    asked += [(None, 5), (None, None)]
    _check(spark, spark.createDataFrame(asked, NUMBER_SCHEMA), spark.createDataFrame(people, "seq long, nombre string, equipo string"))


def _valid(players, positions):
    return players.join(validate_roster(players, positions), "seq", "left_anti")


def test_held_numbers_of_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    _check(spark, read_numbers(spark, folder), _valid(read_players(spark, folder), read_positions(spark, folder)))


def test_migration_numbers_everyone_around_the_kept_numbers(spark):
    folder = f"{data_root()}/sf0.01"
    players, numbers, positions = read_players(spark, folder), read_numbers(spark, folder), read_positions(spark, folder)
    prefs = {r.posicion.lower(): r.preferidos for r in positions.collect()}
    valid = sorted(_valid(players, positions).collect(), key=lambda r: r.seq)
    _, kept = models.settle_numbers([tuple(r) for r in numbers.collect()], {r.nombre: (r.seq, r.equipo) for r in valid})
    held = {}
    for r in valid:
        if r.seq in kept:
            held.setdefault(r.equipo, set()).add(kept[r.seq])
    expected = {}
    for r in valid:
        number = kept.get(r.seq)
        if number is None:
            team = held.setdefault(r.equipo, set()) if r.equipo is not None else set()
            number = models.take_number(prefs[r.posicion.lower()], team)
            team.add(number)
        expected[r.seq] = (number, r.seq in kept)
    assert {r.seq: (r.dorsal, r.conservado) for r in migrate_roster(spark, players, numbers, positions).collect()} == expected


def test_migration_without_held_numbers_is_plain_numbering(spark):
    folder = f"{data_root()}/sf0.001"
    players, positions = read_players(spark, folder), read_positions(spark, folder)
    roster = migrate_roster(spark, players, spark.createDataFrame([], NUMBER_SCHEMA), positions)
    expected = assign_numbers(_valid(players, positions), positions)
    assert sorted(roster.select("seq", "dorsal").collect()) == sorted(expected.select("seq", "dorsal").collect())


def test_repeated_names_are_found_without_shuffling_records(spark):
    from pyspark.sql import functions as F

    from plantel.operators.quality import with_repeat_flag, with_stored_repeats

    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None), (5, None), (6, "a")], "seq long, nombre string")
    found = with_stored_repeats(rows, "nombre")
    assert [r.seq for r in found.filter("_repeat").orderBy("seq").collect()] == [3, 6]
    assert sorted(map(str, found.collect())) == sorted(map(str, with_repeat_flag(rows, ["nombre"]).collect()))
    assert "Exchange hashpartitioning" not in found.select(F.col("*"))._jdf.queryExecution().executedPlan().toString()
