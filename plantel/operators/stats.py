"""Signing statistics since a cutoff date.

Every statistic is built from mergeable partial measures (row count, sum of
ages, sum of heights in centimetres, top value, first signing date).  The
batch reports, the monthly-cutoff report and the streaming reports all share
``partial_measures`` / ``merge_measures`` / ``final_measures``, so partial
aggregation happens before every shuffle and streaming state stays small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantel.functions.measures import height_cm, mean_age, mean_height, whole_value
from plantel.schema import DEFAULT_CUTOFF, PREFERRED_LAST


def _cutoff(day) -> Column:
    """A date, or its text: ``2022-07-22`` or day-first ``22/07/2022``."""
    if isinstance(day, str):
        day = dt.datetime.strptime(day, "%d/%m/%Y" if "/" in day else "%Y-%m-%d").date()
    return F.lit(day)


def signed_since(players: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    """Rows signed on or after ``day``; rows without a signing date drop out."""
    return players.filter(F.col("fichado") >= _cutoff(day))


def complete_rows(players: DataFrame) -> DataFrame:
    """Rows carrying market value, age and height, the measures a report needs."""
    return players.filter(
        F.col("valor_mercado").isNotNull() & F.col("edad").isNotNull() & F.col("altura").isNotNull()
    )


def base_rows(players: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    """Report base: signed since ``day`` and complete."""
    return complete_rows(signed_since(players, day))


def partial_measures() -> list[Column]:
    """Aggregates over player rows; each is mergeable across partial results."""
    return [
        F.count(F.lit(1)).alias("qty"),
        F.sum(F.col("edad").cast("bigint")).alias("sum_edad"),
        F.sum(height_cm(F.col("altura"))).alias("sum_cm"),
        F.max("valor_mercado").alias("top_valor"),
        F.min("fichado").alias("fecha_min"),
    ]


def _merged() -> dict[str, Column]:
    """How columns of ``partial_measures`` output combine."""
    return {
        "qty": F.sum("qty"), "sum_edad": F.sum("sum_edad"), "sum_cm": F.sum("sum_cm"),
        "top_valor": F.max("top_valor"), "fecha_min": F.min("fecha_min"),
    }


def merge_measures() -> list[Column]:
    """Aggregates that combine rows of ``partial_measures`` output."""
    return [measure.alias(name) for name, measure in _merged().items()]


def final_measures(with_first_date: bool) -> list[Column]:
    cols = []
    if with_first_date:
        cols.append(F.col("fecha_min"))
    cols += [
        F.col("qty").cast("bigint").alias("qty"),
        mean_age(F.col("sum_edad"), F.col("qty")).alias("prom_edad"),
        mean_height(F.col("sum_cm"), F.col("qty")).alias("prom_alt"),
        whole_value(F.col("top_valor")).alias("max_valor"),
    ]
    return cols


def finish(partials: DataFrame, keys: Sequence[str], with_first_date: bool) -> DataFrame:
    """Turn one row of partial measures per group into the reported measures."""
    return partials.select(*keys, *final_measures(with_first_date))


def foot_month_partials(players: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    rows = base_rows(players, day).filter(F.col("pie").isNotNull())
    return rows.groupBy("pie", F.trunc("fichado", "month").alias("mes")).agg(*partial_measures())


def team_partials(players: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    rows = base_rows(players, day).filter(F.col("equipo").isNotNull())
    return rows.groupBy("equipo").agg(*partial_measures())


def number_pairs(players: DataFrame, numbers: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    """Base rows paired with their held numbers below 13, one row per pair."""
    rows = base_rows(players, day).select("nombre", "edad", "altura", "valor_mercado", "fichado")
    held = numbers.filter(F.col("dorsal") <= PREFERRED_LAST).select("jugador", "dorsal")
    return rows.join(held, rows["nombre"] == held["jugador"], "inner")


def number_partials(players: DataFrame, numbers: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    return number_pairs(players, numbers, day).groupBy("dorsal").agg(*partial_measures())


def stats_by_foot_month(players: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    """Per (pie, mes): qty, prom_edad, prom_alt, max_valor."""
    return finish(foot_month_partials(players, day), ["pie", "mes"], with_first_date=False)


def stats_by_team(players: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    """Per equipo: fecha_min, qty, prom_edad, prom_alt, max_valor."""
    return finish(team_partials(players, day), ["equipo"], with_first_date=True)


def stats_by_number(players: DataFrame, numbers: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    """Per held number below 13, across teams: fecha_min and the measures."""
    return finish(number_partials(players, numbers, day), ["dorsal"], with_first_date=True)


def stats_by_team_for_cutoffs(players: DataFrame, first: str, last: str) -> DataFrame:
    """Per-team statistics for every monthly cutoff from ``first`` to ``last``.

    A row counts for cutoff ``dia`` when its signing month starts on or after
    ``dia``.  Rows are first reduced to one partial row per (team, signing
    month).  Added up from a team's last month backwards, each of these holds
    the measures of all cutoffs since the team's signing month before it, so
    nothing is shuffled per cutoff.
    """
    lo = F.lit(first).cast("date")
    hi = F.lit(last).cast("date")
    rows = base_rows(players, first).filter(F.col("equipo").isNotNull())
    monthly = rows.groupBy("equipo", F.trunc("fichado", "month").alias("mes")).agg(*partial_measures())
    latest_first = Window.partitionBy("equipo").orderBy(F.desc("mes"))
    onwards = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = monthly.select(
        "equipo",
        F.coalesce(F.add_months(F.lead("mes").over(latest_first), 1), lo).alias("_from"),
        F.least("mes", hi).alias("_to"),
        *[measure.over(onwards).alias(name) for name, measure in _merged().items()],
    )
    cutoffs = F.when(F.col("_from") <= F.col("_to"), F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH")))
    return finish(since.withColumn("dia", F.explode(cutoffs)), ["dia", "equipo"], with_first_date=True)


def transfer_flows(players: DataFrame) -> DataFrame:
    """Moves from previous team to current team: row count and value moved."""
    rows = players.filter(F.col("equipo_anterior").isNotNull() & F.col("equipo").isNotNull())
    return rows.groupBy("equipo_anterior", "equipo").agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum("valor_mercado").cast("decimal(25,2)").alias("valor_total"),
    )


def market_value_quantiles(players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of market value per position.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; with the default accuracy the rank error is at most
    n / accuracy.
    """
    rows = players.filter(F.col("posicion").isNotNull() & F.col("valor_mercado").isNotNull())
    q = F.percentile_approx("valor_mercado", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("posicion").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "posicion",
        "n",
        F.col("q")[0].cast("decimal(15,2)").alias("p25"),
        F.col("q")[1].cast("decimal(15,2)").alias("p50"),
        F.col("q")[2].cast("decimal(15,2)").alias("p75"),
    )


def distinct_players_by_previous_team(players: DataFrame, log_registers: int = 14) -> DataFrame:
    """Approximate distinct player names per previous team (HyperLogLog sketches).

    A sketch lists its names' hashes until they are many, so the small teams,
    which are nearly all, cost little.  ``2 ** log_registers`` registers keep
    the large ones within 1% or so.
    """
    rows = players.filter(F.col("equipo_anterior").isNotNull() & F.col("nombre").isNotNull())
    # Sketches skip empty text, which is a name like any other here.
    sketch = F.hll_sketch_agg(F.xxhash64("nombre"), F.lit(log_registers))
    return rows.groupBy("equipo_anterior").agg(F.hll_sketch_estimate(sketch).alias("jugadores_aprox"))
