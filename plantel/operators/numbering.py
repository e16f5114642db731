"""Shirt-number allocation, first come first served.

A player takes the first number of the preference list of the position that
no earlier teammate holds, else the lowest free number from 13 to 99, else
none.  Preference lists lie inside 1..12 and never overlap unless equal, so
a player only competes with earlier teammates of the same list (a *pool*)
and, once the pool is used up, with earlier teammates that overflowed too.
That turns the sequential rule into two ranks:

* ``r``: position of the row within (team, pool) in arrival order; the row
  takes the r-th still free number of its list, if there is one;
* ``o``: position among the team's overflow rows; the row takes the o-th
  still free number of 13..99, if there is one.

Only the first 99 rows of a (team, pool) can ever receive a number, so the
ranking runs on those candidates alone: ``row_number() <= 99`` is planned
as a per-partition group limit before the shuffle, which keeps a team
holding a large share of all rows from landing whole in one task.  Rows are
then matched back to their numbers by their unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantel.schema import FALLBACK_FIRST, MAX_NUMBER, MIN_NUMBER, PREFERRED_LAST
from plantel.session import work_folder

# Most rows of a (team, pool) that can ever hold a number.
CANDIDATES_PER_POOL = MAX_NUMBER


def _empty_list() -> Column:
    return F.array().cast("array<int>")


def position_preferences(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``preferidos``: the preferred numbers of the row's position.

    The position is matched ignoring case and surrounding spaces; an
    unknown or missing position gets the empty list.
    """
    lookup = positions.select(
        F.lower(F.col("posicion")).alias("_pos_key"), F.col("preferidos").alias("_pref")
    ).dropDuplicates(["_pos_key"])
    keyed = players.withColumn("_pos_key", F.lower(F.trim(F.col("posicion"))))
    joined = keyed.join(lookup, "_pos_key", "left")
    return joined.withColumn("preferidos", F.coalesce(F.col("_pref"), _empty_list())).drop(
        "_pos_key", "_pref"
    )


def _not_held(values: Column, held: Column) -> Column:
    return F.filter(values, lambda x: ~F.array_contains(held, x))


def number_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    held: DataFrame | None = None,
) -> DataFrame:
    """Add ``dorsal_preferido`` and ``dorsal`` to ``rows``.

    ``rows`` carries ``equipo``, ``preferidos``, the unique ``key`` columns
    and the ``order`` columns (arrival order).  ``held`` optionally lists
    numbers already taken per team as ``(equipo, held array<int>)``; they are
    never handed out.  A row without team conflicts with nobody.
    """
    order_cols = [F.col(c) for c in order]
    teamed = rows.filter(F.col("equipo").isNotNull()).select(
        *key, *[c for c in order if c not in key], "equipo", "preferidos"
    )
    pool = Window.partitionBy("equipo", "preferidos").orderBy(*order_cols)
    cand = teamed.withColumn("_r", F.row_number().over(pool)).filter(
        F.col("_r") <= CANDIDATES_PER_POOL
    )
    if held is not None:
        cand = cand.join(held.select("equipo", F.col("held").alias("_held")), "equipo", "left")
        held_col = F.coalesce(F.col("_held"), _empty_list())
    else:
        held_col = _empty_list()
    cand = cand.withColumn("_held", held_col)
    free_pref = _not_held(F.col("preferidos"), F.col("_held"))
    cand = cand.withColumn("_pref", F.try_element_at(free_pref, F.col("_r").cast("int")))
    team = Window.partitionBy("equipo").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cand = cand.withColumn(
        "_o", F.sum(F.when(F.col("_pref").isNull(), 1).otherwise(0)).over(team)
    )
    free_fallback = _not_held(
        F.sequence(F.lit(FALLBACK_FIRST), F.lit(MAX_NUMBER)), F.col("_held")
    )
    numbered = cand.select(
        *key,
        F.col("_pref").alias("_dp"),
        F.coalesce(
            F.col("_pref"),
            F.when(F.col("_pref").isNull(), F.try_element_at(free_fallback, F.col("_o").cast("int"))),
        ).alias("_d"),
    )
    out = rows.join(numbered, list(key), "left")
    no_team = F.col("equipo").isNull()
    first_pref = F.try_element_at(F.col("preferidos"), F.lit(1))
    return out.withColumn(
        "dorsal_preferido", F.when(no_team, first_pref).otherwise(F.col("_dp")).cast("int")
    ).withColumn(
        "dorsal",
        F.when(no_team, F.coalesce(first_pref, F.lit(FALLBACK_FIRST))).otherwise(F.col("_d")).cast("int"),
    ).drop("_dp", "_d")


def numbered_players(players: DataFrame, positions: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Every player row with ``preferidos``, ``dorsal_preferido`` and ``dorsal``."""
    return number_rows(position_preferences(players, positions), ["seq"], list(order))


def assign_numbers(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Shirt number of every delivered row, in ascending ``seq`` order."""
    return numbered_players(players, positions).select("seq", "nombre", "equipo", "dorsal")


def assign_preferred(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Preferred number each row takes from its pool, or NULL when used up."""
    return numbered_players(players, positions).select("seq", "equipo", "dorsal_preferido")


def assign_fallback(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Fallback number (13..99) of the rows whose pool is used up."""
    n = numbered_players(players, positions)
    return n.filter(F.col("dorsal_preferido").isNull()).select("seq", "equipo", "dorsal")


def numbers_exhausted(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows for which no number is left in their team."""
    n = numbered_players(players, positions)
    return n.filter(F.col("dorsal").isNull()).select("seq", "nombre", "equipo", "posicion")


class NumbersExhausted(Exception):
    """A load left players without a shirt number."""


def require_numbers(exhausted: DataFrame) -> None:
    """Raise when players are left without a number; the error names the table of players and teams."""
    path = work_folder(exhausted.sparkSession, "sin-dorsal")
    exhausted.write.parquet(path)
    total = exhausted.sparkSession.read.parquet(path).count()
    if total:
        raise NumbersExhausted(f"no shirt number left for {total} player(s), all listed in {path}")


def pool_overflow_by_team(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Per team and pool: rows that overflowed to 13..99 and rows left without number."""
    n = numbered_players(players, positions).filter(F.col("equipo").isNotNull())
    outside = n.filter(
        F.col("dorsal").isNull() | ~F.array_contains(F.col("preferidos"), F.col("dorsal"))
    )
    return outside.groupBy("equipo", "preferidos").agg(
        F.count(F.when(F.col("dorsal").between(FALLBACK_FIRST, MAX_NUMBER), 1)).alias("desbordados"),
        F.count(F.when(F.col("dorsal").isNull(), 1)).alias("sin_numero"),
    )


def roster_as_of(players: DataFrame, positions: DataFrame, moment: str) -> DataFrame:
    """Numbered roster of the rows received before ``moment``, in arrival order."""
    before = players.filter(F.col("recibido") < F.lit(moment).cast("timestamp"))
    n = number_rows(position_preferences(before, positions), ["seq"], ["recibido", "seq"])
    return n.select("seq", "nombre", "equipo", "dorsal")


# Held numbers ---------------------------------------------------------------


def first_team_by_name(players: DataFrame) -> DataFrame:
    """Team of the earliest row (by seq) of each exact name."""
    return (
        players.filter(F.col("nombre").isNotNull())
        .groupBy("nombre")
        .agg(F.min(F.struct("seq", "equipo")).alias("_first"))
        .select("nombre", F.col("_first.equipo").alias("equipo"))
    )


def team_lookup(numbers: DataFrame, players: DataFrame) -> DataFrame:
    """Each held-number row with the team of its player (NULL when unknown)."""
    teams = first_team_by_name(players)
    return numbers.join(teams, numbers["jugador"] == teams["nombre"], "left").select(
        numbers["jugador"], numbers["dorsal"], teams["equipo"]
    )


def held_numbers(numbers: DataFrame, players: DataFrame) -> DataFrame:
    """Distinct (equipo, dorsal) held: numbers 1..99 whose player has a team."""
    valid = numbers.filter(F.col("dorsal").between(MIN_NUMBER, MAX_NUMBER))
    return (
        team_lookup(valid, players)
        .filter(F.col("equipo").isNotNull())
        .select("equipo", "dorsal")
        .distinct()
    )


def held_sets(held: DataFrame) -> DataFrame:
    """Held numbers per team as a sorted array (at most 99 entries)."""
    return held.groupBy("equipo").agg(F.array_sort(F.collect_set("dorsal")).alias("held"))


def teams_of(players: DataFrame) -> DataFrame:
    return players.filter(F.col("equipo").isNotNull()).select("equipo").distinct()


def free_numbers(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per team, the numbers 1..99 nobody of the team holds."""
    slots = teams_of(players).select(
        "equipo", F.explode(F.sequence(F.lit(MIN_NUMBER), F.lit(MAX_NUMBER))).alias("dorsal")
    )
    return slots.join(held_numbers(numbers, players), ["equipo", "dorsal"], "left_anti")


def team_capacity(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Squad size and free preferred / other numbers per team."""
    squad = (
        players.filter(F.col("equipo").isNotNull())
        .groupBy("equipo")
        .agg(F.countDistinct("nombre").alias("jugadores"))
    )
    held = held_numbers(numbers, players).groupBy("equipo").agg(
        F.count(F.lit(1)).alias("ocupados"),
        F.count(F.when(F.col("dorsal") <= PREFERRED_LAST, 1)).alias("_pref"),
    )
    out = squad.join(held, "equipo", "left").fillna(0, subset=["ocupados", "_pref"])
    return out.select(
        "equipo",
        "jugadores",
        F.col("ocupados").cast("bigint").alias("ocupados"),
        (F.lit(PREFERRED_LAST) - F.col("_pref")).cast("bigint").alias("libres_preferidos"),
        (F.lit(MAX_NUMBER - PREFERRED_LAST) - (F.col("ocupados") - F.col("_pref")))
        .cast("bigint")
        .alias("libres_resto"),
    )


def players_without_number(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Rows with a name that holds no number yet."""
    named = players.filter(F.col("nombre").isNotNull())
    return named.join(numbers, named["nombre"] == numbers["jugador"], "left_anti").select(
        "seq", "nombre"
    )


def assign_incremental(players: DataFrame, numbers: DataFrame, positions: DataFrame) -> DataFrame:
    """Number the rows whose name holds no number yet, around the held numbers."""
    new = players.join(numbers, players["nombre"] == numbers["jugador"], "left_anti")
    held = held_sets(held_numbers(numbers, players))
    n = number_rows(position_preferences(new, positions), ["seq"], ["seq"], held=held)
    return n.select("seq", "nombre", "equipo", "dorsal")


def roster_join(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Player rows paired with their held-number rows by exact name."""
    return players.join(numbers, players["nombre"] == numbers["jugador"], "inner").select(
        "seq", "nombre", "equipo", "dorsal"
    )
