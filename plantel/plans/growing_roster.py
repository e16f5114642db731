"""Registrations into a roster that already holds players.

The roster lies in a ``RosterStore``.  Each run starts from what is stored
there: names taken and numbers held in each team.  It publishes its players,
numbers and rejections together, or nothing, so several runs give the same
roster as one.  Nobody who is already there changes.

Stored tables:

* ``roster``: the nine fields of every player with ``dorsal`` and what brought
  them (``seq`` and ``lote``, or ``archivo`` and ``linea``);
* ``rechazos``: every reason of every rejected batch, file or row;
* ``elecciones_rechazadas``: chosen numbers that a teammate already had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.operators.choices import with_choices
from plantel.operators.numbering import position_preferences
from plantel.operators.quality import RECORD_FIELDS
from plantel.plans.delivery_load import load_files
from plantel.plans.registration import BY_CHOICE, Roster, register_batches, register_units, rule_reasons
from plantel.session import cut_lineage
from plantel.sources.roster_store import RosterStore

SOURCES = {"seq": "long", "lote": "long", "archivo": "string", "linea": "long"}


def _stored_before(store: RosterStore) -> Roster | None:
    known = store.names_and_numbers()
    return Roster(*known) if known else None


def _not_stored(store: RosterStore, rows: DataFrame, unit: str) -> DataFrame:
    """``rows`` of batches or files that the roster does not hold yet."""
    stored = store.read("roster")
    if stored is None:
        return rows
    # Stored as a list, so that Spark sends it to the rows instead of shuffling them by batch.
    return rows.join(cut_lineage(stored.select(unit).distinct(), store.spark, "ya-registrados"), unit, "left_anti")


def _players(rows: DataFrame) -> DataFrame:
    """Numbered ``rows`` with the columns of the stored roster."""
    sources = [(F.col(c) if c in rows.columns else F.lit(None).cast(kind)).alias(c) for c, kind in SOURCES.items()]
    extra = [F.col(c) for c in ("elegido",) if c in rows.columns]
    return rows.select(*RECORD_FIELDS, "dorsal", *sources, *extra)


def register_lotes(store: RosterStore, players: DataFrame, positions: DataFrame, run: str) -> DataFrame:
    """Register player batches by position, in ascending ``lote``; returns the roster."""
    reg = register_batches(store.spark, _not_stored(store, players, "lote"), positions, roster=_stored_before(store))
    store.publish(run, {"roster": _players(reg.roster), "rechazos": reg.rejections})
    return store.read("roster")


def register_with_chosen_numbers(store: RosterStore, players: DataFrame, numbers: DataFrame, positions: DataFrame, run: str) -> DataFrame:
    """Register player batches whose players may choose their number in ``numbers``; returns the roster.

    Within a batch, choices are served first, in ascending ``seq``: each
    player gets the smallest choice that no teammate has.  The others then
    get a number by position.
    """
    spark = store.spark
    pending = _not_stored(store, players, "lote")
    rows = with_choices(position_preferences(pending, positions), numbers, "lote", "seq")
    reg = register_units(
        spark, rows, "lote", ["lote"], "seq", ["seq"], bad_rows=rule_reasons(pending, positions), roster=_stored_before(store),
        job="registro-elegidos", carry=RECORD_FIELDS, numbering=BY_CHOICE,
    )
    roster = cut_lineage(reg.roster, spark, "roster-elegidos")
    asked = roster.select("lote", "seq", "nombre", "equipo", "elegido", F.col("dorsal").alias("_given")).join(
        numbers.select(F.col("jugador").alias("nombre"), "dorsal").distinct(), "nombre"
    )
    # A choice is refused only when taken, and the smallest free one is granted.
    refused = asked.filter("equipo is not null and dorsal between 1 and 99 and (not elegido or dorsal < _given)")
    store.publish(run, {
        "roster": _players(roster),
        "rechazos": reg.rejections,
        "elecciones_rechazadas": refused.select("lote", "seq", "nombre", "dorsal", "equipo"),
    })
    return store.read("roster")


def load_csv_into_roster(store: RosterStore, lines: DataFrame, positions: DataFrame, run: str) -> DataFrame:
    """Load delivered CSV files, each whole or not at all; returns the roster."""
    reg = load_files(store.spark, _not_stored(store, lines, "archivo"), positions, roster=_stored_before(store))
    store.publish(run, {"roster": _players(reg.roster), "rechazos": reg.rejections})
    return store.read("roster")


def recover_rejected_lotes(store: RosterStore, players: DataFrame, positions: DataFrame, run: str) -> DataFrame:
    """Register the rows of rejected batches one by one in ascending ``seq``.

    Every row is a delivery of its own, so one bad row no longer keeps the
    others out.  Returns each of these rows with its number, or with the
    reasons (``motivos``) why it stays out; those go to ``rechazos`` as well.
    """
    spark = store.spark
    pending = cut_lineage(_not_stored(store, players, "lote"), spark, "lotes-rechazados")
    reg = register_units(
        spark, position_preferences(pending, positions).withColumn("fila", F.col("seq")), "fila", ["fila"], "seq", ["seq"],
        bad_rows=rule_reasons(pending, positions).select(F.col("seq").alias("fila"), "seq", "motivo"),
        roster=_stored_before(store), job="recuperacion", carry=["lote", *RECORD_FIELDS],
    )
    reason = F.when(F.col("motivo") == "nombre_en_plantilla", "nombre_repetido").otherwise(F.col("motivo"))
    listed = reg.rejections.groupBy("seq").agg(F.array_sort(F.collect_set(reason)).alias("motivos"))
    # A row that fails for another reason never asks for a number.
    others = F.array_remove("motivos", "sin_dorsal")
    listed = listed.withColumn("motivos", F.when(F.size(others) > 0, others).otherwise(F.array(F.lit("sin_numero"))))
    roster = cut_lineage(reg.roster, spark, "recuperados")
    left_out = cut_lineage(pending.join(listed, "seq"), spark, "no-recuperados")
    store.publish(run, {"roster": _players(roster), "rechazos": left_out.select("lote", "seq", F.explode("motivos").alias("motivo")), "cuarentena": left_out})
    columns = ["seq", "lote", "nombre", "equipo"]
    return roster.select(*columns, "dorsal", F.array().cast("array<string>").alias("motivos")).unionByName(
        left_out.select(*columns, F.lit(None).cast("int").alias("dorsal"), "motivos")
    )
