"""The signing report on a small hand-made roster, line by line."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plantel.operators import report, stats
from plantel.schema import PLAYER_SCHEMA

# Made-up roster: twelve players covering ties, NULLs, overflow and shared numbers.
ROSTER = """Ana;Portero;30;1.90;derecho;22/07/2022;Sur;1000000.50;Norte
Beto;Portero;21;1.85;derecho;30/07/2022;;500000;Norte
Ciro;Portero;19;1.88;izquierdo;01/08/2022;Sur;200000;Norte
Dani;Extremo derecho;25;1.70;izquierdo;21/07/2022;Este;9000000;Norte
Eli;Extremo izquierdo;24;1.75;derecho;15/08/2022;Este;3000000;Norte
Fran;Extremo derecho;22;;ambidiestro;15/08/2022;;700000;Norte
Gael;Defensa central;28;1.86;;05/01/2023;Norte;3000000.40;Sur
Hugo;Defensa;33;1.81;derecho;;Norte;400000;Sur
Iván;Defensa;20;1.80;izquierdo;10/08/2022;;;Sur
Juli;Delantero;27;1.79;ambidiestro;01/09/2022;Sur;800000;
Kim;Delantero centro;26;1.82;ambidiestro;02/09/2022;Norte;600000;
Leo;Portero;31;1.93;izquierdo;31/08/2022;Este;100000;Sur"""
NUMBERS = [("Ana", 1), ("Beto", 12), ("Ciro", 13), ("Dani", 7), ("Eli", 11), ("Fran", 14), ("Gael", 2),
           ("Hugo", 6), ("Iván", 13), ("Juli", 9), ("Kim", 9), ("Leo", 1)]

DATA_LINES = """INFO:   Pie: ambidiestro................... 2022-09         2     26.5     1.81     800000     1  
INFO:   Pie: derecho....................... 2022-07         2     25.5     1.88     1000001    1  
INFO:   Pie: derecho....................... 2022-08         1     24.0     1.75     3000000    2  
INFO:   Pie: izquierdo..................... 2022-08         2     25.0     1.91     200000     1  
RULE
INFO:   Norte.............................. 2022-07-22      4     23.5     1.85     3000000    1  
INFO:   Sur................................ 2022-08-31      2     29.5     1.90     3000000    2  
RULE
INFO:   Dorsal: 2.......................... 2023-01-05      1     28.0     1.86     3000000    1  
INFO:   Dorsal: 11......................... 2022-08-15      1     24.0     1.75     3000000    2  
INFO:   Dorsal: 1.......................... 2022-07-22      2     30.5     1.92     1000001    3  
INFO:   Dorsal: 9.......................... 2022-09-01      2     26.5     1.81     800000     4  
INFO:   Dorsal: 12......................... 2022-07-30      1     21.0     1.85     500000     5  
RULE"""


def _players(spark):
    rows = []
    for i, line in enumerate(ROSTER.split("\n")):
        f = [x if x != "" else None for x in line.split(";")]
        day = dt.datetime.strptime(f[5], "%d/%m/%Y").date() if f[5] else None
        rows.append((i + 1, f[0], f[1], int(f[2]), Decimal(f[3]) if f[3] else None, f[4], day, f[6],
                     Decimal(f[7]) if f[7] else None, f[8], 1, dt.datetime(2022, 1, 1)))
    return spark.createDataFrame(rows, PLAYER_SCHEMA)


def test_report_text(spark):
    players = _players(spark)
    numbers = spark.createDataFrame(NUMBERS, "jugador string, dorsal int")
    lines = [r.line for r in report.player_report(players, numbers, "2022-07-22").orderBy("line_no").collect()]
    expected = report.BANNER + [report.LINE_RULE if x == "RULE" else x for x in DATA_LINES.split("\n")]
    assert lines == expected
    assert all(len(x) == 98 for x in lines if x.startswith("INFO:   "))


def test_empty_report_keeps_fixed_lines(spark):
    players = _players(spark)
    numbers = spark.createDataFrame(NUMBERS, "jugador string, dorsal int")
    lines = [r.line for r in report.player_report(players, numbers, "2030-01-01").orderBy("line_no").collect()]
    assert lines == report.BANNER + [report.LINE_RULE] * 3


def test_mean_height_rounds_once(spark):
    """10,000 heights of 1.81 and 10,001 of 1.80: the exact mean is just below 1.805."""
    rows = [(i, "P", "Portero", 20, Decimal("1.81") if i < 10_000 else Decimal("1.80"), "derecho",
             dt.date(2023, 1, 1), None, Decimal("1"), "T", 1, dt.datetime(2023, 1, 1)) for i in range(20_001)]
    players = spark.createDataFrame(rows, PLAYER_SCHEMA)
    row = stats.stats_by_team(players, "2022-07-22").first()
    assert row.prom_alt == Decimal("1.80")


def test_long_team_label_is_cut(spark):
    name = "Club Deportivo de Nombre Extraordinariamente Largo"
    rows = [(1, "P", "Portero", 20, Decimal("1.80"), "derecho", dt.date(2023, 1, 1), None, Decimal("5"), name, 1,
             dt.datetime(2023, 1, 1))]
    players = spark.createDataFrame(rows, PLAYER_SCHEMA)
    numbers = spark.createDataFrame([("P", 1)], "jugador string, dorsal int")
    lines = report.report_rows(players, numbers, "2022-07-22").filter("seccion = 2").collect()
    assert lines[0].line.startswith("INFO:   " + name[:35] + " 2023-01-01")
