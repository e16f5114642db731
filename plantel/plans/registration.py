"""All-or-nothing registration of delivery units with shirt numbering.

A *unit* is a delivery batch (``lote``) or a delivered file.  Units are
judged one after another in a given order, each against the roster left by
the units accepted before it.  A unit is rejected whole when a row breaks a
record rule, repeats a name inside the unit, carries a name already in the
roster, or would be left without a shirt number; otherwise all its rows join
the roster and take numbers in row order.

The verdicts are found without a loop over units.  Each *wave* looks at all
undecided units at once and bounds what the roster before each of them can
be: at least the units already accepted, at most those not yet rejected.
Name clashes and number exhaustion only grow with the roster, so

* a unit clashing with an accepted earlier unit, or left without a number
  even by the smallest roster, is rejected;
* a unit clashing with no earlier live unit and numbered even by the
  largest roster is accepted;
* anything else waits for the next wave.

The earliest undecided unit is always decided (both bounds coincide for
it), so the waves end.  The rows are prepared once.  A wave reads only the
rows still in dispute: names that several live units carry and teams with
more live rows than free numbers, as far as an undecided unit is among them.
A dispute never reopens, because the live units only become fewer.

Once every verdict is known, the rejected units are compared with the roster
that stood before each of them, so that every reason is listed with its row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from plantel.operators.choices import choice_flags, lacking_rows, number_choosing_rows
from plantel.operators.numbering import held_sets, number_rows, position_preferences
from plantel.operators.quality import RECORD_FIELDS, violations, with_stored_repeats
from plantel.operators.report import player_report, write_report
from plantel.schema import FALLBACK_COUNT, FALLBACK_FIRST, MAX_NUMBER, MIN_NUMBER
from plantel.session import cut_lineage, work_folder
from plantel.sources.keyed import store_by_key, stored_near

ACCEPTED, UNDECIDED, REJECTED = 1, 0, -1

# What a stored roster holds: the whole player record with its number.
STORED_FIELDS = ["seq", *RECORD_FIELDS, "lote", "dorsal"]

POOL = ["equipo", "preferidos"]


@dataclass
class Registration:
    """Result of a registration run."""

    roster: DataFrame  # accepted rows with their number
    verdicts: DataFrame  # one row per unit: unit, _uord, estado
    rejections: DataFrame  # every reason of every rejected unit: unit, row, motivo
    waves: int


@dataclass
class Roster:
    """What earlier registrations left: names taken and numbers held per team."""

    names: DataFrame  # nombre
    held: DataFrame  # equipo, held array<int>


def _free_counts(rows: DataFrame, held: DataFrame | None) -> DataFrame:
    """Add ``_held`` (numbers taken in the team), ``_fpref`` (free ones of the pool) and ``_ffb`` (free 13..99) per row."""
    nothing = F.array().cast("array<int>")
    if held is None:
        return rows.withColumn("_held", nothing).withColumn("_fpref", F.size("preferidos")).withColumn("_ffb", F.lit(FALLBACK_COUNT))
    h = F.coalesce("_held", nothing)
    out = rows.join(held.select("equipo", F.col("held").alias("_held")), "equipo", "left").withColumn("_held", h)
    return out.withColumn(
        "_fpref", F.size(F.filter("preferidos", lambda x: ~F.array_contains("_held", x)))
    ).withColumn("_ffb", F.lit(FALLBACK_COUNT) - F.size(F.filter("_held", lambda x: x >= FALLBACK_FIRST)))


def _in_dispute(rows: DataFrame, live: DataFrame, unit: str, group: str, crowded: Column, job: str = "registro") -> DataFrame:
    """Rows of live units whose ``group`` is ``crowded`` and holds an undecided row, with ``_acc``.

    Few groups are, and Spark sees that once they are stored: it then sends
    them to the rows instead of shuffling all rows.
    """
    rows = rows.join(live, unit)
    groups = rows.groupBy(group).agg(crowded.alias("_crowded"), F.bool_or(~F.col("_acc")).alias("_open"))
    groups = cut_lineage(groups.filter("_crowded AND _open").select(group), rows.sparkSession, f"{job}-en-disputa")
    return cut_lineage(rows.join(groups, group, "left_semi"), rows.sparkSession, job)


def _without_number(rows: DataFrame, accepted: DataFrame, unit: str, row_order: str) -> DataFrame:
    """The first 99 rows of each (team, pool, unit) with ``_lacking``: no number is left for the row.

    Each unit is numbered on its own around the ``accepted`` rows of earlier
    units.  Rows past the first 99 never get a number.  The limit is applied
    per partition before the shuffle, so a team or unit holding a large share
    of the rows does not land whole in one task.  A team never holds more than
    99 accepted rows, so their places in the order travel as one small array.
    """
    ranked = accepted.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*POOL).orderBy("_uord", row_order))
    )
    in_pool = ranked.groupBy(*POOL).agg(F.collect_list("_uord").alias("_in_pool"))
    overflowed = ranked.filter(F.col("_rank") > F.col("_fpref")).groupBy("equipo").agg(
        F.collect_list("_uord").alias("_overflowed")
    )

    def earlier(places: str) -> Column:
        before = F.size(F.filter(places, lambda place: place < F.col("_uord")))
        return F.when(F.col(places).isNull(), 0).otherwise(before)

    own_pool = Window.partitionBy(*POOL, unit).orderBy(row_order)
    own_team_before = Window.partitionBy("equipo", unit).orderBy(row_order).rowsBetween(Window.unboundedPreceding, -1)
    first = rows.withColumn("_own", F.row_number().over(own_pool)).filter(F.col("_own") <= MAX_NUMBER)
    first = first.join(in_pool, POOL, "left").join(overflowed, "equipo", "left")
    first = first.withColumn("_over", earlier("_in_pool") + F.col("_own") > F.col("_fpref"))
    own_over = F.coalesce(F.sum(F.col("_over").cast("int")).over(own_team_before), F.lit(0))
    return first.withColumn("_lacking", F.col("_over") & (earlier("_overflowed") + own_over >= F.col("_ffb")))


def _number_flags(teamed: DataFrame, unit: str, row_order: str) -> DataFrame:
    """Per undecided unit: ``_num_rej`` (a row lacks a number even with the smallest
    roster) and ``_num_risk`` (one may lack it with the largest).

    For the largest roster, too, only the first 99 live rows of each pool are
    ranked; rows past them are at risk and show in the counts.
    """
    undecided = teamed.filter(~F.col("_acc"))
    lacking = _without_number(undecided, teamed.filter("_acc"), unit, row_order)
    smallest = lacking.groupBy(unit).agg(F.bool_or("_lacking").alias("_lacking"))

    live_pool = Window.partitionBy(*POOL).orderBy("_uord", row_order)
    team_before = Window.partitionBy("equipo").orderBy("_uord", row_order).rowsBetween(Window.unboundedPreceding, -1)
    first = teamed.withColumn("_rank", F.row_number().over(live_pool)).filter(F.col("_rank") <= MAX_NUMBER)
    first = first.withColumn("_over", F.col("_rank") > F.col("_fpref"))
    over = F.coalesce(F.sum(F.col("_over").cast("int")).over(team_before), F.lit(0))
    first = first.withColumn("_risk", F.col("_over") & (over >= F.col("_ffb"))).filter(~F.col("_acc"))
    ranked = first.groupBy(unit, *POOL).agg(F.count("*").alias("_ranked"), F.bool_or("_risk").alias("_risk"))
    pools = undecided.groupBy(unit, *POOL).agg(F.count("*").alias("_rows")).join(ranked, [unit, *POOL], "left")
    largest = pools.groupBy(unit).agg(
        F.bool_or(F.col("_rows") > MAX_NUMBER).alias("_too_many"),
        F.bool_or(F.coalesce("_risk", F.lit(True)) | (F.col("_rows") > F.col("_ranked"))).alias("_num_risk"),
    )
    return largest.join(smallest, unit).select(unit, (F.col("_too_many") | F.col("_lacking")).alias("_num_rej"), "_num_risk")


def _name_flags(named: DataFrame, unit: str) -> DataFrame:
    """Per undecided unit: name taken by an accepted earlier unit / by a live earlier unit."""
    per_name = named.groupBy("nombre").agg(
        F.min(F.when(F.col("_acc"), F.col("_uord"))).alias("_first_acc"), F.min("_uord").alias("_first_live")
    )
    rows = named.filter(~F.col("_acc")).join(per_name, "nombre")
    return rows.groupBy(unit).agg(
        F.bool_or(F.coalesce(F.col("_first_acc") < F.col("_uord"), F.lit(False))).alias("_name_rej"),
        F.bool_or(F.col("_first_live") < F.col("_uord")).alias("_name_risk"),
    )


@dataclass(frozen=True)
class Numbering:
    """A way to give numbers, as three functions of ``teamed`` rows.

    More players in a team must never leave a later row better off.
    """

    flags: Callable[[DataFrame, str, str], DataFrame]
    lacking: Callable[[DataFrame, DataFrame, str, str], DataFrame]
    number: Callable[[DataFrame, Sequence[str], str, DataFrame | None], DataFrame]
    columns: Sequence[str] = ()  # what it reads besides team, preferences and order


BY_POSITION = Numbering(
    _number_flags, _without_number, lambda rows, key, row_order, held: number_rows(rows, list(key), ["_uord", row_order], held=held)
)
# Choices first, then by position: rows carry ``elegibles``, their own choices in ascending order.
BY_CHOICE = Numbering(
    choice_flags, lacking_rows, lambda rows, key, row_order, held: number_choosing_rows(rows, row_order), ("elegibles", "_held")
)


def _decide(prepared: DataFrame, status: DataFrame, unit: str, row_order: str, job: str, numbering: Numbering) -> tuple[DataFrame, int]:
    """The final verdict of every unit, and the waves it took."""
    spark = prepared.sparkSession
    named = prepared.filter("nombre IS NOT NULL").select(unit, "_uord", "nombre")
    teamed = prepared.filter("equipo IS NOT NULL").select(unit, "_uord", row_order, *POOL, "_fpref", "_ffb", *numbering.columns)
    flags = ["_name_rej", "_name_risk", "_num_rej", "_num_risk"]
    waves = 0
    while True:
        # The earliest open unit has every earlier unit decided, so its
        # smallest roster is exact and no risk remains beyond the bounds.
        first = status.filter(F.col("estado") == UNDECIDED).orderBy("_uord").select(unit).first()
        if first is None:
            return status, waves
        waves += 1
        live = status.filter(F.col("estado") != REJECTED).select(unit, (F.col("estado") == ACCEPTED).alias("_acc"))
        named = _in_dispute(named.drop("_acc"), live, unit, "nombre", F.min(unit) != F.max(unit), f"{job}-nombres")
        teamed = _in_dispute(teamed.drop("_acc"), live, unit, "equipo", F.count("*") > F.min("_ffb"), f"{job}-equipos")
        found = status.join(_name_flags(named, unit), unit, "left").join(
            numbering.flags(teamed, unit, row_order), unit, "left"
        ).fillna(False, subset=flags)
        state = (
            F.when(F.col("estado") != UNDECIDED, F.col("estado"))
            .when(F.col("_name_rej") | F.col("_num_rej"), REJECTED)
            .when((F.col(unit) == F.lit(first[0])) | ~(F.col("_name_risk") | F.col("_num_risk")), ACCEPTED)
            .otherwise(UNDECIDED)
        )
        status = cut_lineage(found.select(unit, "_uord", state.alias("estado")), spark, f"{job}-estado")


def _with_order(prepared: DataFrame, rows: DataFrame, unit: str, unit_order: Sequence[str], job: str) -> DataFrame:
    """Add ``_uord``, by which units compare: their ordering columns, packed in one struct."""
    order = F.struct(*[F.col(c) for c in unit_order]).alias("_uord")
    others = [c for c in unit_order if c != unit]
    if not others:
        return prepared.filter(F.col(unit).isNotNull()).withColumn("_uord", order)
    # Stored first, so that Spark sees how few units there are: a shuffle would send a large unit to one task.
    units = cut_lineage(rows.groupBy(unit).agg(*[F.min(c).alias(c) for c in others]).select(unit, order), rows.sparkSession, f"{job}-unidades")
    return prepared.join(units, unit)


def register_units(
    spark: SparkSession,
    rows: DataFrame,
    unit: str,
    unit_order: Sequence[str],
    row_order: str,
    key: Sequence[str],
    bad_rows: DataFrame,
    roster: Roster | None = None,
    job: str = "registro",
    carry: Sequence[str] = (),
    numbering: Numbering = BY_POSITION,
) -> Registration:
    """Decide every unit and number the accepted rows.

    ``rows`` carries ``unit``, ``unit_order`` columns (equal within a unit),
    ``row_order``, the unique ``key``, ``nombre``, ``equipo`` and
    ``preferidos``.  ``bad_rows`` lists rows that make their unit fail whatever
    the roster (rule violations, broken lines), as ``(unit, row_order, motivo)``.
    ``carry`` names further columns kept on the numbered roster rows.
    ``numbering`` says who gets which number.
    """
    held = roster.held if roster else None
    kept = dict.fromkeys([unit, row_order, *key, "nombre", "equipo", "preferidos", *carry, *[c for c in numbering.columns if c in rows.columns]])
    prepared = _with_order(_free_counts(rows.select(*kept), held), rows, unit, unit_order, job)
    prepared = cut_lineage(prepared.drop(*{"_held"} - set(numbering.columns)), spark, f"{job}-filas")

    def reason(found: DataFrame, motivo: str) -> DataFrame:
        return found.select(unit, row_order, F.lit(motivo).alias("motivo"))

    repeated = with_stored_repeats(prepared.select(unit, row_order, "nombre"), unit, "nombre", seq=row_order)
    early = bad_rows.select(unit, row_order, "motivo").unionByName(reason(repeated.filter("_repeat"), "nombre_repetido"))
    if roster:
        taken = prepared.join(roster.names.select("nombre"), "nombre", "left_semi")
        early = early.unionByName(reason(taken, "nombre_en_plantilla"))
    early = cut_lineage(early, spark, f"{job}-motivos")
    failed = early.select(unit).distinct().withColumn("_failed", F.lit(True))
    status = prepared.select(unit, "_uord").distinct().join(failed, unit, "left").select(
        unit, "_uord", F.when(F.col("_failed"), REJECTED).otherwise(UNDECIDED).alias("estado")
    )
    status, waves = _decide(prepared, cut_lineage(status, spark, f"{job}-estado"), unit, row_order, job, numbering)

    accepted = prepared.join(status.filter(F.col("estado") == ACCEPTED), unit, "left_semi")
    rejected = prepared.join(status.filter(F.col("estado") == REJECTED), unit, "left_semi")
    clashing = rejected.join(accepted.select("nombre", F.col("_uord").alias("_taken")), "nombre").filter("_taken < _uord")
    teamed = rejected.filter("equipo IS NOT NULL")
    judged = numbering.lacking(teamed, accepted.filter("equipo IS NOT NULL"), unit, row_order)
    numberless = teamed.join(judged.filter("NOT _lacking").select(*key), list(key), "left_anti")
    return Registration(
        roster=numbering.number(accepted, key, row_order, held),
        verdicts=status,
        rejections=early.unionByName(reason(clashing, "nombre_en_plantilla")).unionByName(reason(numberless, "sin_dorsal")),
        waves=waves,
    )


# Player batches -------------------------------------------------------------


def rule_reasons(players: DataFrame, positions: DataFrame) -> DataFrame:
    """(lote, seq, motivo) for every record rule broken, repeats aside."""
    broken = violations(players, positions, repeat_keys=None)
    return broken.select("lote", "seq", F.explode("_broken.regla").alias("motivo"))


def register_batches(
    spark: SparkSession,
    players: DataFrame,
    positions: DataFrame,
    batch_order: Sequence[str] = ("lote",),
    roster: Roster | None = None,
) -> Registration:
    """Register delivery batches in ``batch_order`` (ascending ``lote`` by default)."""
    return register_units(
        spark, position_preferences(players, positions), "lote", list(batch_order), "seq", ["seq"],
        bad_rows=rule_reasons(players, positions), roster=roster, job="registro-lotes", carry=RECORD_FIELDS,
    )


def register_players(spark: SparkSession, players: DataFrame, positions: DataFrame, out_path: str | None = None) -> DataFrame:
    """Register all batches from an empty roster; store and return the roster.

    Writes ``roster`` (the whole player records with lote and dorsal) and ``rechazos``
    (every reason of every rejected lote, with its row) below ``out_path``
    (default: a fresh folder under the checkpoint root).
    """
    reg = register_batches(spark, players, positions)
    out = out_path or work_folder(spark, "plantilla")
    reg.roster.select(*STORED_FIELDS).write.mode("overwrite").parquet(f"{out}/roster")
    reg.rejections.write.mode("overwrite").parquet(f"{out}/rechazos")
    return spark.read.parquet(f"{out}/roster")


def register_and_report(
    spark: SparkSession, players: DataFrame, positions: DataFrame, day: str, out_path: str | None = None
) -> DataFrame:
    """Register all batches into an empty roster, then report on that roster.

    Stores the roster, the rejections and the report text below ``out_path``.
    """
    out = out_path or work_folder(spark, "plantilla-informe")
    roster = register_players(spark, players, positions, out)
    report = player_report(roster, roster.select(F.col("nombre").alias("jugador"), "dorsal"), day)
    write_report(report, f"{out}/informe")
    return report


def roster_number_history(roster: DataFrame) -> DataFrame:
    """Per stored batch and team: the numbers it brought (``nuevos``) and all held since (``dorsales``).

    A team holds at most 99 numbers, so the lists and the window over a
    team's batches stay small.
    """
    new = roster.filter("equipo IS NOT NULL").groupBy("lote", "equipo").agg(
        F.array_sort(F.collect_list("dorsal")).alias("nuevos")
    )
    so_far = Window.partitionBy("equipo").orderBy("lote")
    return new.withColumn("dorsales", F.array_sort(F.flatten(F.collect_list("nuevos").over(so_far))))


# Appending to a stored roster ---------------------------------------------------


NAMES = StructType([StructField("nombre", StringType())])
HELD = StructType([StructField("equipo", StringType()), StructField("dorsal", IntegerType())])


def store_roster(roster: DataFrame, out_path: str, batch_id: int) -> None:
    """Store accepted rows as ``<out>/roster/batch=N``, and their names and held numbers by key below ``<out>/claves``."""
    folder = f"{out_path}/roster/batch={batch_id}"
    roster.write.mode("overwrite").parquet(folder)
    stored = roster.sparkSession.read.schema(roster.schema).parquet(folder)
    store_by_key(stored.select("nombre"), "nombre", f"{out_path}/claves/nombres", batch_id)
    held = stored.filter(F.col("equipo").isNotNull() & F.col("dorsal").between(MIN_NUMBER, MAX_NUMBER))
    store_by_key(held.select("equipo", "dorsal"), "equipo", f"{out_path}/claves/dorsales", batch_id)


def stored_roster(spark: SparkSession, out_path: str, players: DataFrame, before: int) -> Roster | None:
    """What batches below ``before`` stored about the names and teams of ``players``, or None before the first batch.

    Only the buckets of those names and teams are read.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_path}/roster")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    names = stored_near(spark, f"{out_path}/claves/nombres", NAMES, "nombre", players, before)
    held = stored_near(spark, f"{out_path}/claves/dorsales", HELD, "equipo", players, before)
    return Roster(names=names, held=held_sets(held))


def append_batches(
    spark: SparkSession,
    players: DataFrame,
    positions: DataFrame,
    out_path: str,
    batch_id: int,
    batch_order: Sequence[str] = ("lote",),
) -> Registration:
    """Register new delivery batches against the roster stored in ``out_path``.

    Accepted rows go to ``<out>/roster/batch=<batch_id>`` and reasons to
    ``<out>/rechazos/batch=<batch_id>``.  Only folders of earlier batch ids
    count as the stored roster, and this call overwrites its own folders, so
    running the same ``batch_id`` again gives the same roster.
    """
    roster = stored_roster(spark, out_path, players, before=batch_id)
    reg = register_batches(spark, players, positions, batch_order=batch_order, roster=roster)
    store_roster(reg.roster.select(*STORED_FIELDS), out_path, batch_id)
    reg.rejections.write.mode("overwrite").parquet(f"{out_path}/rechazos/batch={batch_id}")
    return reg
