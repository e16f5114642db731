"""Shirt numbers for players who may choose one.

Deliveries are served one after another.  Within a delivery, rows with
choices first take the smallest one that no teammate has; then the others
get a number by position, as in ``plantel.operators.numbering``.

Choices differ from player to player, so ranks alone don't tell who gets
what: the rows of a team are served in turn.  Few rows count.  A team has 99
numbers, so of all who ask for one number only the first 99 can get it, and
of all who share a preference list only the first 99 get any.  A team's rows
travel as one short array and are served by an array fold in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantel.schema import FALLBACK_FIRST, MAX_NUMBER, MIN_NUMBER

CHOOSING, BY_POSITION = 1, 2

# Rows of a team that are served to see who may be left without a number.
ROWS_LOOKED_AT = 4 * MAX_NUMBER


def with_choices(players: DataFrame, numbers: DataFrame, unit: str, row_order: str) -> DataFrame:
    """Add ``elegibles``: the valid numbers proposed for the player's exact name, ascending.

    A number is left out where 99 teammates of the same delivery ask for it earlier.
    """
    valid = numbers.filter(F.col("dorsal").between(MIN_NUMBER, MAX_NUMBER)).select(F.col("jugador").alias("nombre"), "dorsal").distinct()
    asked = players.select(unit, row_order, "nombre", "equipo").join(valid, "nombre")
    turn = Window.partitionBy("equipo", unit, "dorsal").orderBy(row_order)
    early = asked.filter("equipo is not null").withColumn("_turn", F.row_number().over(turn)).filter(F.col("_turn") <= MAX_NUMBER).drop("_turn")
    early = early.unionByName(asked.filter("equipo is null"))
    choices = early.groupBy(unit, row_order).agg(F.array_sort(F.collect_set("dorsal")).alias("elegibles"))
    return players.join(choices, [unit, row_order], "left").withColumn("elegibles", F.coalesce("elegibles", F.array().cast("array<int>")))


def _requests(row_order: str) -> Column:
    """What a row asks for: its choices, and later a number by position."""
    fallback = F.sequence(F.lit(FALLBACK_FIRST), F.lit(MAX_NUMBER))

    def request(phase: int, wanted: Column) -> Column:
        return F.struct(F.col("_uord").alias("unit"), F.lit(phase).alias("phase"), F.col(row_order).alias("row"), wanted.alias("wanted"))

    own = request(CHOOSING, F.col("elegibles"))
    return F.filter(F.array(own, request(BY_POSITION, F.concat("preferidos", fallback))), lambda r: F.size(r["wanted"]) > 0)


def _same_row(a: Column, b: Column) -> Column:
    return (a["unit"] == b["unit"]) & (a["row"] == b["row"])


def serve(requests: Column, held: Column) -> Column:
    """Grant ``requests`` in order: (unit, row, dorsal, phase) of each row that gets a number; ``held`` ones are taken."""

    def grant(state: Column, request: Column) -> Column:
        number = F.try_element_at(F.array_except(request["wanted"], state["taken"]), F.lit(1))
        served = F.exists(state["given"], lambda g: _same_row(g, request))
        gift = F.struct(request["unit"].alias("unit"), request["row"].alias("row"), number.alias("dorsal"), request["phase"].alias("phase"))
        return F.when(served | number.isNull(), state).otherwise(
            F.struct(F.concat(state["taken"], F.array(number)).alias("taken"), F.concat(state["given"], F.array(gift)).alias("given"))
        )

    # An empty list of gifts of the right type.
    nobody = F.filter(F.transform(requests, lambda r: F.struct(r["unit"].alias("unit"), r["row"].alias("row"), F.lit(None).cast("int").alias("dorsal"), r["phase"].alias("phase"))), lambda g: F.lit(False))
    return F.aggregate(requests, F.struct(held.alias("taken"), nobody.alias("given")), grant, lambda state: state["given"])


def _gathered(rows: DataFrame, by: list[str], row_order: str) -> DataFrame:
    """One row per group with its sorted ``_requests`` and the ``_held`` numbers of its team."""
    listed = F.array_sort(F.flatten(F.collect_list(_requests(row_order))))
    return rows.groupBy(*by).agg(listed.alias("_requests"), F.first("_held").alias("_held"))


def lacking_rows(rows: DataFrame, accepted: DataFrame, unit: str, row_order: str) -> DataFrame:
    """Rows with ``_lacking``: no number is left when their delivery comes right after the ``accepted`` ones before it.

    Rows that can't get a number, as 99 teammates of their delivery come first, are left out.
    """
    pool = Window.partitionBy("equipo", "preferidos", unit).orderBy(row_order)
    near = rows.withColumn("_own", F.row_number().over(pool)).filter((F.col("_own") <= MAX_NUMBER) | (F.size("elegibles") > 0))
    before = _gathered(accepted, ["equipo"], row_order).select("equipo", F.col("_requests").alias("_before"))
    groups = _gathered(near, ["equipo", unit, "_uord"], row_order).join(before, "equipo", "left")
    earlier = F.filter("_before", lambda r: r["unit"] < F.col("_uord"))
    in_turn = F.when(F.col("_before").isNull(), F.col("_requests")).otherwise(F.concat(earlier, F.col("_requests")))
    served = groups.withColumn("_given", serve(in_turn, F.col("_held")))
    asked = served.select(unit, "_given", F.explode(F.filter("_requests", lambda r: r["phase"] == BY_POSITION)).alias("_asked"))
    lacking = ~F.exists("_given", lambda g: _same_row(g, F.col("_asked")))
    return asked.select(unit, F.col("_asked.row").alias(row_order), lacking.alias("_lacking"))


def choice_flags(teamed: DataFrame, unit: str, row_order: str) -> DataFrame:
    """Per undecided delivery: ``_num_rej`` (a row lacks a number even after the fewest deliveries that may precede it)
    and ``_num_risk`` (one may lack it after the most).

    Every further player in a team leaves the later ones fewer numbers, whoever chooses what, so both bounds hold.
    """
    undecided = teamed.filter(~F.col("_acc"))
    crowds = undecided.groupBy(unit, "equipo").count().groupBy(unit).agg(F.max("count").alias("_most"))
    fewest = lacking_rows(undecided, teamed.filter("_acc"), unit, row_order).groupBy(unit).agg(F.bool_or("_lacking").alias("_lacking"))

    in_team = Window.partitionBy("equipo").orderBy("_uord", row_order)
    first = teamed.withColumn("_rank", F.row_number().over(in_team)).filter(F.col("_rank") <= ROWS_LOOKED_AT)
    given = _gathered(first, ["equipo"], row_order).select("equipo", F.explode(serve(F.col("_requests"), F.col("_held"))).alias("g"))
    safe = given.select("equipo", F.col("g.unit").alias("_uord"), F.col("g.row").alias(row_order), F.lit(True).alias("_safe"))
    most = undecided.join(safe, ["equipo", "_uord", row_order], "left").groupBy(unit).agg(F.bool_or(F.col("_safe").isNull()).alias("_num_risk"))
    flags = crowds.join(fewest, unit, "left").join(most, unit)
    return flags.select(unit, ((F.col("_most") > MAX_NUMBER) | F.coalesce("_lacking", F.lit(False))).alias("_num_rej"), "_num_risk")


def number_choosing_rows(accepted: DataFrame, row_order: str) -> DataFrame:
    """Add ``dorsal`` and ``elegido`` (it was the row's choice) to accepted rows, at most 99 of each team."""
    given = _gathered(accepted.filter("equipo is not null"), ["equipo"], row_order)
    given = given.select(F.explode(serve(F.col("_requests"), F.col("_held"))).alias("g"))
    numbers = given.select(F.col("g.unit").alias("_uord"), F.col("g.row").alias(row_order), F.col("g.dorsal").alias("_given"), (F.col("g.phase") == CHOOSING).alias("_chosen"))
    # A row without a team has every number to itself.
    chosen = F.try_element_at("elegibles", F.lit(1))
    alone = F.coalesce(chosen, F.try_element_at("preferidos", F.lit(1)), F.lit(FALLBACK_FIRST))
    teamless = F.col("equipo").isNull()
    return (
        accepted.join(numbers, ["_uord", row_order], "left")
        .withColumn("dorsal", F.when(teamless, alone).otherwise(F.col("_given")).cast("int"))
        .withColumn("elegido", F.when(teamless, chosen.isNotNull()).otherwise(F.col("_chosen")))
        .drop("_given", "_chosen")
    )
