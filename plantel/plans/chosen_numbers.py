"""Take over shirt numbers that players or clubs chose themselves.

Proposals are settled player by player in ascending ``seq``: each player gets
the lowest number proposed for them that no earlier teammate took.  At most
98 teammates can have been served elsewhere, so the winner of a number is
among the first 99 players of the team who ask for it.  Only those proposals
are gathered, at most 99 for each of 99 numbers of a team; the limit is
applied per partition before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantel.operators.numbering import held_sets, number_rows, position_preferences
from plantel.operators.quality import RECORD_FIELDS, violations
from plantel.schema import MAX_NUMBER, MIN_NUMBER
from plantel.session import cut_lineage, work_folder


@dataclass
class ChosenNumbers:
    """Proposals after settling."""

    stored: DataFrame  # seq, nombre, equipo, dorsal
    verdicts: DataFrame  # jugador, dorsal, motivo (NULL when stored), one row per proposal


def _serve_in_turn(proposals: Column) -> Column:
    """From a team's (seq, dorsal) pairs in order, those that are granted."""
    nobody = F.array().cast("array<struct<seq:bigint,dorsal:int>>")

    def grant(held: Column, asked: Column) -> Column:
        taken = F.exists(held, lambda h: (h["dorsal"] == asked["dorsal"]) | (h["seq"] == asked["seq"]))
        return F.when(taken, held).otherwise(F.concat(held, F.array(asked)))

    return F.aggregate(proposals, nobody, grant)


def settle_proposals(numbers: DataFrame, players: DataFrame) -> ChosenNumbers:
    """Settle ``numbers`` (jugador, dorsal) for ``players`` with unique names, none of whom has a number yet."""
    spark = players.sparkSession
    known = numbers.select("jugador", "dorsal").join(
        players.select("seq", "equipo", F.col("nombre").alias("jugador")), "jugador", "left"
    )
    # Equal rows are told apart by an id, which must not change between uses.
    known = cut_lineage(known.withColumn("_id", F.monotonically_increasing_id()), spark, "propuestas")
    usable = known.filter(F.col("seq").isNotNull() & F.col("dorsal").between(MIN_NUMBER, MAX_NUMBER))
    asked = usable.groupBy("seq", "jugador", "equipo", "dorsal").agg(F.min("_id").alias("_granted"))

    turn = F.row_number().over(Window.partitionBy("equipo", "dorsal").orderBy("seq"))
    first = asked.filter("equipo IS NOT NULL").withColumn("_turn", turn).filter(F.col("_turn") <= MAX_NUMBER)
    by_team = first.groupBy("equipo").agg(F.array_sort(F.collect_list(F.struct("seq", "dorsal"))).alias("_asked"))
    granted = by_team.select(F.explode(_serve_in_turn(F.col("_asked"))).alias("g")).select("g.seq", "g.dorsal")
    alone = asked.filter("equipo IS NULL").groupBy("seq").agg(F.min("dorsal").alias("dorsal"))
    stored = cut_lineage(asked.join(granted.unionByName(alone), ["seq", "dorsal"]), spark, "dorsales-elegidos")

    holders = stored.filter("equipo IS NOT NULL").select("equipo", "dorsal", F.col("seq").alias("_holder"))
    judged = known.join(holders, ["equipo", "dorsal"], "left").join(
        stored.select(F.col("_granted").alias("_id"), F.lit(True).alias("_stored")), "_id", "left"
    )
    motivo = (
        F.when(F.col("_stored"), F.lit(None))
        .when(F.col("_holder") < F.col("seq"), "dorsal_compartido")
        .when(F.col("dorsal").isNull(), "dorsal_nulo")
        .when(~F.col("dorsal").between(MIN_NUMBER, MAX_NUMBER), "dorsal_fuera_de_rango")
        .when(F.col("seq").isNull(), "jugador_desconocido")
        .otherwise("jugador_repetido")
    )
    return ChosenNumbers(
        stored=stored.select("seq", F.col("jugador").alias("nombre"), "equipo", "dorsal"),
        verdicts=judged.select("jugador", "dorsal", motivo.cast("string").alias("motivo")),
    )


def store_chosen_numbers(
    spark: SparkSession, numbers: DataFrame, players: DataFrame, positions: DataFrame, out_path: str | None = None
) -> DataFrame:
    """Store the proposed numbers that pass in ``<out>/dorsales``; return every proposal with its verdict.

    Only players who break no record rule can hold a number.
    """
    out = out_path or work_folder(spark, "numeros-elegidos")
    valid = violations(players, positions, store=True).filter(F.size("_broken") == 0).select("seq", *RECORD_FIELDS)
    chosen = settle_proposals(numbers, cut_lineage(valid, spark, "jugadores-validos"))
    chosen.stored.select(F.col("nombre").alias("jugador"), "dorsal").write.mode("overwrite").parquet(f"{out}/dorsales")
    return chosen.verdicts


def migrate_roster(
    spark: SparkSession, players: DataFrame, numbers: DataFrame, positions: DataFrame, out_path: str | None = None
) -> DataFrame:
    """Take over a squad list: keep the held numbers that can stand and number everyone else around them.

    Returns the valid players with their number; ``conservado`` tells whether
    it was held before.  Below ``out_path`` it writes

    * ``futbolistas`` and ``dorsales``: the players and their numbers;
    * ``registros_rechazados``: invalid records with every reason;
    * ``dorsales_rechazados``: held numbers that could not stand, with the reason;
    * ``sin_dorsal``: players and teams with no number left.
    """
    out = out_path or work_folder(spark, "migracion")
    checked = cut_lineage(violations(players, positions, store=True).select("seq", *RECORD_FIELDS, "_broken"), spark, "revisados")
    valid = checked.filter(F.size("_broken") == 0).drop("_broken")
    chosen = settle_proposals(numbers, valid)
    held = held_sets(chosen.stored.filter("equipo IS NOT NULL"))
    others = position_preferences(valid.join(chosen.stored, "seq", "left_anti"), positions)
    columns = ["seq", "nombre", "equipo", "dorsal"]
    roster = chosen.stored.select(*columns, F.lit(True).alias("conservado")).unionByName(
        number_rows(others, ["seq"], ["seq"], held=held).select(*columns, F.lit(False).alias("conservado"))
    )
    roster = cut_lineage(roster, spark, "migrados")

    tables = {
        "futbolistas": valid,
        "dorsales": roster.filter("dorsal IS NOT NULL").select(F.col("nombre").alias("jugador"), "dorsal"),
        "registros_rechazados": checked.filter(F.size("_broken") > 0).withColumn("motivos", F.col("_broken.regla")).drop("_broken"),
        "dorsales_rechazados": chosen.verdicts.filter("motivo IS NOT NULL"),
        "sin_dorsal": roster.filter("dorsal IS NULL").select("seq", "nombre", "equipo"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return roster
