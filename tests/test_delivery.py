"""Delivery CSV parsing against a plain-Python model of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest

from plantel import jobs
from tests import models


def _lines(folder):
    p = pd.read_parquet(f"{folder}/lineas_csv.parquet")
    return list(p[["archivo", "linea", "texto"]].itertuples(index=False, name=None))


@pytest.fixture(params=["sf0.001", "sf0.01"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_split_fields_matches_model(spark, folder):
    got = {(r.archivo, r.linea): r for r in jobs.csv_split_fields(spark, folder).collect()}
    expected = {(a, line): models.split_line(t) for a, line, t in models.data_lines(_lines(folder))}
    assert set(got) == set(expected)
    for k, fields in expected.items():
        row = got[k]
        assert (None if row.campos is None else list(row.campos)) == fields
        assert row.n_campos == (None if fields is None else len(fields))


def test_conversions_match_model(spark, folder):
    coerced = {(r.archivo, r.linea): r for r in jobs.coerce_types(spark, folder).collect()}
    dates = {(r.archivo, r.linea): r for r in jobs.parse_dmy_dates(spark, folder).collect()}
    for a, line, text in models.data_lines(_lines(folder)):
        f = models.split_line(text)
        if f is None or len(f) != 9:
            assert (a, line) not in coerced
            continue
        edad, e1 = models.parse_int(f[2])
        alt, e2 = models.parse_decimal(f[3], 3)
        val, e3 = models.parse_decimal(f[7], 15)
        fecha, e4 = models.parse_date(f[5])
        c, d = coerced[(a, line)], dates[(a, line)]
        assert (c.edad, c.altura, c.valor_mercado) == (edad, alt, val)
        errs = [n for n, e in (("altura", e2), ("edad", e1), ("valor_mercado", e3)) if e]
        assert list(c.errores) == errs
        assert (d.texto, d.fichado, d.error) == (f[5], fecha, e4)


def test_malformed_lines_are_the_non_nine_field_lines(spark, folder):
    got = {(r.archivo, r.linea): r.n_campos for r in jobs.csv_malformed_lines(spark, folder).collect()}
    expected = {}
    for a, line, t in models.data_lines(_lines(folder)):
        f = models.split_line(t)
        if f is None or len(f) != 9:
            expected[(a, line)] = None if f is None else len(f)
    assert got == expected


def test_file_checks_and_quarantine_agree(spark, folder):
    checks = {r.archivo: r for r in jobs.csv_file_checks(spark, folder).collect()}
    lines = jobs.csv_quarantine_lines(spark, folder).collect()
    per_file = {}
    for r in lines:
        n, bad = per_file.get(r.archivo, (0, 0))
        per_file[r.archivo] = (n + 1, bad + (0 if r.valida else 1))
        assert r.valida == (len(r.motivos) == 0)
        assert list(r.motivos) == sorted(set(r.motivos))
    for archivo, (n, bad) in per_file.items():
        assert (checks[archivo].lineas, checks[archivo].malas, checks[archivo].aceptable) == (n, bad, bad == 0)
