"""Approximate jobs stay within their promised error; name keys obey their laws."""

from __future__ import annotations

import math

import pandas as pd

from plantel import jobs
from plantel.functions.names import normalise_name


def test_quantiles_within_rank_error(spark, mid_folder):
    p = pd.read_parquet(f"{mid_folder}/futbolistas.parquet").dropna(subset=["posicion", "valor_mercado"])
    groups = {k: sorted(g.valor_mercado) for k, g in p.groupby("posicion")}
    for r in jobs.market_value_quantiles_by_position(spark, mid_folder).collect():
        values = groups[r.posicion]
        n = len(values)
        assert r.n == n
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be a value of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_players_within_five_percent(spark, mid_folder):
    p = pd.read_parquet(f"{mid_folder}/futbolistas.parquet").dropna(subset=["equipo_anterior", "nombre"])
    exact = p.groupby("equipo_anterior").nombre.nunique().to_dict()
    got = {r.equipo_anterior: r.jugadores_aprox for r in jobs.distinct_players_by_previous_team(spark, mid_folder).collect()}
    assert set(got) == set(exact)
    for team, n in exact.items():
        assert abs(got[team] - n) <= round(0.05 * n)


def test_name_key_laws():
    composed, decomposed = "José Pérez", "José Pérez"
    assert normalise_name(composed) == normalise_name(decomposed)
    assert normalise_name("  JOSÉ   pérez ") == normalise_name(composed)


def test_near_duplicates_group_distinct_spellings(spark, mid_folder):
    rows = jobs.near_duplicate_names(spark, mid_folder).collect()
    for r in rows:
        assert len(r.nombres) >= 2
        assert list(r.nombres) == sorted(set(r.nombres))
        assert {normalise_name(n) for n in r.nombres} == {r.clave}


def test_small_teams_keep_small_sketches(spark):
    """Each of 20,000 teams has two players, one of them with an empty name."""
    from pyspark.sql import functions as F

    from plantel.operators.stats import distinct_players_by_previous_team

    names = F.when(F.col("id") % 2 == 0, "").otherwise(F.col("id").cast("string"))
    players = spark.range(40_000).select(F.floor(F.col("id") / 2).cast("string").alias("equipo_anterior"), names.alias("nombre"))
    found = distinct_players_by_previous_team(players)
    assert found.filter("jugadores_aprox = 2").count() == 20_000
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "approx_count_distinct" not in plan  # it holds all registers of every team
