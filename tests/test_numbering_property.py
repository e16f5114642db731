"""Rank-based allocation equals one-player-at-a-time allocation on random squads."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plantel.operators.numbering import held_sets, number_rows
from tests import models

LISTS = [[1, 12], [2, 6], [9], [7, 11], []]
TEAMS = ["A", "B", None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(TEAMS), st.sampled_from(range(len(LISTS)))), min_size=1, max_size=140
)
held_strategy = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 99)), max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, held=held_strategy)
def test_ranks_equal_sequential_model(spark, rows, held):
    data = [(i, team, LISTS[k]) for i, (team, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, equipo string, preferidos array<int>")
    held_df = held_sets(spark.createDataFrame(sorted(set(held)) or [("A", 0)], "equipo string, dorsal int")
                        .filter("dorsal > 0"))
    got = {r.seq: r.dorsal for r in number_rows(df, ["seq"], ["seq"], held=held_df).collect()}
    taken = {}
    for team, number in held:
        taken.setdefault(team, set()).add(number)
    expected = {}
    for seq, team, prefs in data:
        if team is None:
            expected[seq] = prefs[0] if prefs else 13
            continue
        h = taken.setdefault(team, set())
        n = models.take_number(prefs, h)
        if n is not None:
            h.add(n)
        expected[seq] = n
    assert got == expected
