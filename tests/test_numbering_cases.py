"""Shirt-number allocation on small made-up squads."""

from __future__ import annotations

import os
import tempfile

from plantel.operators.numbering import held_sets, number_rows


def _rows(spark, specs):
    return spark.createDataFrame(specs, "seq bigint, equipo string, preferidos array<int>")


def test_goalkeepers_fill_one_then_twelve_then_fallback(spark):
    rows = _rows(spark, [(i, "Norte", [1, 12]) for i in range(1, 91)])
    got = [r.dorsal for r in number_rows(rows, ["seq"], ["seq"]).orderBy("seq").collect()]
    assert got[:3] == [1, 12, 13]
    assert got[88] == 99
    assert got[89] is None


def test_new_goalkeepers_fill_gaps_around_held_numbers(spark):
    rows = _rows(spark, [(1, "Norte", [1, 12]), (2, "Norte", [1, 12]), (3, "Norte", [1, 12])])
    held = held_sets(spark.createDataFrame([("Norte", 12), ("Norte", 14)], "equipo string, dorsal int"))
    got = [r.dorsal for r in number_rows(rows, ["seq"], ["seq"], held=held).orderBy("seq").collect()]
    assert got == [1, 13, 15]


def test_teamless_players_never_conflict(spark):
    rows = _rows(spark, [(1, None, [9]), (2, None, [9]), (3, None, [])])
    got = [r.dorsal for r in number_rows(rows, ["seq"], ["seq"]).orderBy("seq").collect()]
    assert got == [9, 9, 13]


def test_overflow_does_not_borrow_other_pools(spark):
    rows = _rows(spark, [(1, "T", [9]), (2, "T", [9]), (3, "T", [1, 12])])
    got = [r.dorsal for r in number_rows(rows, ["seq"], ["seq"]).orderBy("seq").collect()]
    assert got == [9, 13, 1]
