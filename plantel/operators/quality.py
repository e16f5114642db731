"""Data-quality checks on player records and held shirt numbers.

Each check returns its violations as rows; an empty result means the data
passes.  Row-level rules are evaluated in one projection; rules that look
at other rows (repeated names, foreign keys, shared numbers) use grouped
aggregates joined back on their key, which aggregate partially before the
shuffle and let adaptive execution split a skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantel.schema import FEET, MAX_NUMBER, MIN_NUMBER
from plantel.session import cut_lineage, work_folder

# Row rules: (rule name, column) in the order they are reported.
ROW_RULES = [
    ("nombre_nulo", "nombre"),
    ("posicion_invalida", "posicion"),
    ("edad_invalida", "edad"),
    ("altura_invalida", "altura"),
    ("pie_invalido", "pie"),
    ("valor_invalido", "valor_mercado"),
]
REPEATED_NAME = ("nombre_repetido", "nombre")


def with_known_position(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Add boolean ``_pos_ok``: the position is exactly one of the listed ones."""
    known = positions.select(F.col("posicion").alias("_known_pos")).distinct()
    joined = players.join(known, players["posicion"] == F.col("_known_pos"), "left")
    return joined.withColumn("_pos_ok", F.col("_known_pos").isNotNull()).drop("_known_pos")


def row_rule_conditions() -> dict[str, Column]:
    """Rule name -> condition that is true when the row breaks the rule."""
    altura, valor = F.col("altura"), F.col("valor_mercado")
    return {
        "nombre_nulo": F.col("nombre").isNull(),
        "posicion_invalida": ~F.col("_pos_ok"),
        "edad_invalida": F.col("edad").isNull() | ~F.col("edad").between(1, 99),
        "altura_invalida": altura.isNotNull() & ~((altura > 0) & (altura < 3)),
        "pie_invalido": F.col("pie").isNotNull() & ~F.col("pie").isin(*FEET),
        "valor_invalido": valor.isNotNull() & (valor < 0),
    }


def broken_rules(conditions: dict[str, Column], rules: Sequence[tuple[str, str]]) -> Column:
    """Array of (regla, columna) structs for the rules the row breaks."""
    items = [
        F.when(conditions[name], F.struct(F.lit(name).alias("regla"), F.lit(col).alias("columna")))
        for name, col in rules
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def first_seq_by(df: DataFrame, keys: Sequence[str], seq: str = "seq", name: str = "_first_seq") -> DataFrame:
    """Add the smallest ``seq`` among rows sharing ``keys`` (non-NULL keys only).

    A grouped minimum joined back on the key: partial aggregation before the
    shuffle, and a skewed key is split by adaptive execution.
    """
    firsts = (
        df.filter(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.min(seq).alias(name))
    )
    return df.join(firsts, list(keys), "left")


def with_repeat_flag(df: DataFrame, keys: Sequence[str], seq: str = "seq", name: str = "_repeat") -> DataFrame:
    """Add ``name``: an earlier row (smaller ``seq``) has the same non-NULL keys."""
    out = first_seq_by(df, keys, seq, "_first")
    return out.withColumn(name, F.coalesce(F.col(seq) > F.col("_first"), F.lit(False))).drop("_first")


def with_stored_repeats(df: DataFrame, *keys: str, seq: str = "seq", name: str = "_repeat") -> DataFrame:
    """``with_repeat_flag`` for wide rows of which few repeat: repeated keys are stored before their rows are sought.

    Spark then sees how few they are and does not shuffle the rows.
    """
    found = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.min(seq).alias("_first"), F.max(seq).alias("_last"))
    repeated = cut_lineage(found.filter("_first < _last").drop("_last"), df.sparkSession, "repetidos")
    return df.join(repeated, list(keys), "left").withColumn(name, F.coalesce(F.col(seq) > F.col("_first"), F.lit(False))).drop("_first")


def violations(players: DataFrame, positions: DataFrame, repeat_keys: Sequence[str] | None = ("nombre",), store: bool = False) -> DataFrame:
    """Rows with an array ``_broken`` of (regla, columna) structs they break.

    ``repeat_keys`` decides the repeated-name rule: ``("nombre",)`` compares
    with every earlier row, ``("lote", "nombre")`` only within a delivery
    batch, and ``None`` leaves the rule out.  ``store`` has the repeated names
    stored first, which pays off when whole records are kept.
    """
    df = with_known_position(players, positions)
    rules = list(ROW_RULES)
    conds = row_rule_conditions()
    if repeat_keys:
        df = with_stored_repeats(df, *repeat_keys) if store else with_repeat_flag(df, list(repeat_keys))
        conds[REPEATED_NAME[0]] = F.col("_repeat")
        rules.insert(1, REPEATED_NAME)
    return df.withColumn("_broken", broken_rules(conds, rules))


def validate_roster(players: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per player row and rule it breaks: (seq, regla, columna)."""
    v = violations(players, positions)
    return v.select("seq", F.explode("_broken").alias("b")).select(
        "seq", F.col("b.regla").alias("regla"), F.col("b.columna").alias("columna")
    )


class InvalidRoster(Exception):
    """A delivery breaks at least one rule."""


def require_valid(found: DataFrame) -> None:
    """Raise when ``found`` has any rows; the error names the table that lists them all."""
    path = work_folder(found.sparkSession, "incumplimientos")
    found.write.parquet(path)
    total = found.sparkSession.read.parquet(path).count()
    if total:
        raise InvalidRoster(f"{total} violation(s), all listed in {path}")


def quarantine_players(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Every row with ``valido`` and its sorted list of broken rules ``motivos``."""
    v = violations(players, positions)
    motivos = F.array_sort(F.array_distinct(F.transform("_broken", lambda b: b["regla"])))
    return v.select("seq", motivos.alias("motivos")).select(
        "seq", (F.size("motivos") == 0).alias("valido"), "motivos"
    )


def split_quarantine(players: DataFrame, positions: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid rows to ``clean_path`` and the others, with reasons, to ``quarantine_path``."""
    v = violations(players, positions)
    reasons = F.array_sort(F.array_distinct(F.transform("_broken", lambda b: b["regla"])))
    valid = F.size("_broken") == 0
    v.filter(valid).select(*players.columns).write.mode("overwrite").parquet(clean_path)
    v.filter(~valid).select(*players.columns, reasons.alias("motivos")).write.mode("overwrite").parquet(quarantine_path)


def read_quarantine(spark, clean_path: str, quarantine_path: str) -> DataFrame:
    """(seq, valido, motivos) of every row, from the tables ``split_quarantine`` wrote."""
    clean = spark.read.parquet(clean_path).select(
        "seq", F.lit(True).alias("valido"), F.array().cast("array<string>").alias("motivos")
    )
    bad = spark.read.parquet(quarantine_path).select("seq", F.lit(False).alias("valido"), "motivos")
    return clean.unionByName(bad)


def lote_checks(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Per delivery batch: rows, rule-breaking rows, and whether it could be accepted."""
    v = violations(players, positions, repeat_keys=("lote", "nombre"))
    return v.groupBy("lote").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count(F.when(F.size("_broken") > 0, 1)).alias("malas"),
    ).withColumn("aceptable", F.col("malas") == 0)


def check_not_null(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Missing required values: (tabla, seq, jugador, columna)."""
    p = players.select(
        "seq",
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("nombre", "posicion", "edad")]),
                lambda x: x.isNotNull(),
            )
        ).alias("columna"),
    ).select(F.lit("futbolistas").alias("tabla"), "seq", F.lit(None).cast("string").alias("jugador"), "columna")
    n = numbers.select(
        "jugador",
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("jugador", "dorsal")]),
                lambda x: x.isNotNull(),
            )
        ).alias("columna"),
    ).select(F.lit("dorsales").alias("tabla"), F.lit(None).cast("bigint").alias("seq"), "jugador", "columna")
    return p.unionByName(n)


def check_accepted_values(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Positions and feet outside the accepted values: (seq, columna, valor)."""
    df = with_known_position(players, positions)
    items = F.array(
        F.when(F.col("posicion").isNotNull() & ~F.col("_pos_ok"),
               F.struct(F.lit("posicion").alias("columna"), F.col("posicion").alias("valor"))),
        F.when(F.col("pie").isNotNull() & ~F.col("pie").isin(*FEET),
               F.struct(F.lit("pie").alias("columna"), F.col("pie").alias("valor"))),
    )
    return df.select("seq", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("b")).select(
        "seq", "b.columna", "b.valor"
    )


def check_ranges(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Values outside their ranges: (tabla, seq, jugador, columna, valor)."""
    e, a, v = F.col("edad"), F.col("altura"), F.col("valor_mercado")

    def item(cond: Column, name: str, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("columna"), value.cast("string").alias("valor")))

    p_items = F.array(
        item(e.isNotNull() & ~((e > 0) & (e < 100)), "edad", e),
        item(a.isNotNull() & ~((a > 0) & (a < 3)), "altura", a),
        item(v.isNotNull() & (v < 0), "valor_mercado", v),
    )
    p = players.select("seq", F.explode(F.filter(p_items, lambda x: x.isNotNull())).alias("b")).select(
        F.lit("futbolistas").alias("tabla"), "seq", F.lit(None).cast("string").alias("jugador"),
        "b.columna", "b.valor",
    )
    d = F.col("dorsal")
    n = numbers.filter(d.isNotNull() & ~d.between(MIN_NUMBER, MAX_NUMBER)).select(
        F.lit("dorsales").alias("tabla"), F.lit(None).cast("bigint").alias("seq"), "jugador",
        F.lit("dorsal").alias("columna"), d.cast("string").alias("valor"),
    )
    return p.unionByName(n)


def check_primary_key(players: DataFrame) -> DataFrame:
    """Rows whose name an earlier row already used: (seq, nombre, primera_seq)."""
    named = players.filter(F.col("nombre").isNotNull()).select("seq", "nombre")
    out = first_seq_by(named, ["nombre"], name="primera_seq")
    return out.filter(F.col("seq") > F.col("primera_seq")).select("seq", "nombre", "primera_seq")


def duplicate_number_rows(numbers: DataFrame) -> DataFrame:
    """Players with two or more held-number rows, with their distinct numbers."""
    return (
        numbers.groupBy("jugador")
        .agg(F.count(F.lit(1)).alias("filas"), F.array_sort(F.collect_set("dorsal")).alias("dorsales"))
        .filter(F.col("filas") >= 2)
    )


def check_foreign_key(numbers: DataFrame, players: DataFrame) -> DataFrame:
    """Held-number rows whose player is not among the player records."""
    names = players.select(F.col("nombre").alias("_n")).filter(F.col("_n").isNotNull()).distinct()
    return numbers.join(names, numbers["jugador"] == names["_n"], "left_anti").select("jugador", "dorsal")


def _roster_pairs(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Distinct (equipo, dorsal, nombre) of name-matched player and number rows."""
    p = players.filter(F.col("equipo").isNotNull() & F.col("nombre").isNotNull()).select(
        "nombre", "equipo").distinct()
    n = numbers.filter(F.col("dorsal").isNotNull()).select("jugador", "dorsal").distinct()
    return p.join(n, p["nombre"] == n["jugador"]).select("equipo", "dorsal", "nombre").distinct()


def check_functional_dependency(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """(equipo, dorsal) held by two or more distinct players, with their names."""
    pairs = _roster_pairs(players, numbers)
    shared = pairs.groupBy("equipo", "dorsal").agg(F.count(F.lit(1)).alias("_holders")).filter("_holders >= 2")
    return pairs.join(shared, ["equipo", "dorsal"]).groupBy("equipo", "dorsal").agg(
        F.array_sort(F.collect_list("nombre")).alias("jugadores")
    )


def number_conflicts(numbers: DataFrame, players: DataFrame) -> DataFrame:
    """Held numbers another player of the same team also holds."""
    from plantel.operators.numbering import team_lookup

    rows = (
        team_lookup(numbers, players)
        .filter(F.col("dorsal").isNotNull() & F.col("equipo").isNotNull())
        .select("jugador", "dorsal", "equipo")
        .distinct()
    )
    shared = (
        rows.groupBy("equipo", "dorsal")
        .agg(F.min("jugador").alias("_lo"), F.max("jugador").alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select("equipo", "dorsal")
    )
    return rows.join(shared, ["equipo", "dorsal"], "left_semi").select("jugador", "dorsal", "equipo")


def audit_roster(numbers: DataFrame, players: DataFrame) -> DataFrame:
    """Every (jugador, dorsal, regla) problem of the held numbers."""
    d = F.col("dorsal")
    names = players.select(F.col("nombre").alias("_n")).filter(F.col("_n").isNotNull()).distinct()
    per_player = numbers.groupBy("jugador").agg(F.count(F.lit(1)).alias("_rows"))
    rows = numbers.join(per_player, "jugador", "left").join(
        names, numbers["jugador"] == names["_n"], "left"
    )
    local = rows.select(
        "jugador", "dorsal",
        F.explode(F.filter(F.array(
            F.when(d.isNull(), F.lit("dorsal_nulo")),
            F.when(d.isNotNull() & ~d.between(MIN_NUMBER, MAX_NUMBER), F.lit("dorsal_fuera_de_rango")),
            F.when(F.col("_n").isNull(), F.lit("jugador_desconocido")),
            F.when(F.col("_rows") > 1, F.lit("jugador_repetido")),
        ), lambda x: x.isNotNull())).alias("regla"),
    )
    shared = number_conflicts(numbers, players).select(
        "jugador", "dorsal", F.lit("dorsal_compartido").alias("regla")
    )
    return local.unionByName(shared).distinct()


# Duplicates and look-alike names ------------------------------------------------

RECORD_FIELDS = ["nombre", "posicion", "edad", "altura", "pie", "fichado", "equipo_anterior", "valor_mercado", "equipo"]


def dedupe_resent_players(players: DataFrame) -> DataFrame:
    """Groups of rows equal in all nine fields: earliest seq, copies, the other seqs.

    Grouping on the nine fields treats NULL as equal to NULL.  Only rows of
    repeated records are gathered; single records end in the first count.
    """
    repeated = players.groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("copias")).filter("copias >= 2")
    p, r = players.alias("p"), repeated.alias("r")
    same = reduce(and_, [F.col(f"p.{c}").eqNullSafe(F.col(f"r.{c}")) for c in RECORD_FIELDS])
    groups = p.join(r, same).groupBy(*[f"r.{c}" for c in RECORD_FIELDS], "copias").agg(
        F.array_sort(F.collect_list("p.seq")).alias("_seqs")
    )
    return groups.select(F.col("_seqs")[0].alias("seq"), "copias", F.expr("slice(_seqs, 2, size(_seqs))").alias("repetidas"))


def namesake_conflicts(players: DataFrame) -> DataFrame:
    """Names carried by rows that differ in the other eight fields.

    The names are found from counts; only their rows are gathered.
    """
    named = players.filter(F.col("nombre").isNotNull())
    variants = named.groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("_rows"))
    clashing = variants.groupBy("nombre").agg(
        F.sum("_rows").alias("filas"), F.count(F.lit(1)).alias("variantes")
    ).filter(F.col("variantes") >= 2)
    return named.select("nombre", "seq").join(clashing, "nombre").groupBy("nombre", "filas", "variantes").agg(
        F.array_sort(F.collect_list("seq")).alias("seqs")
    )


def near_duplicate_names(players: DataFrame) -> DataFrame:
    """Distinct exact names sharing a normalised key (case, spacing, composition)."""
    from plantel.functions.names import name_key

    names = players.filter(F.col("nombre").isNotNull()).select("nombre").distinct()
    keyed = names.withColumn("clave", name_key(F.col("nombre")))
    return (
        keyed.groupBy("clave")
        .agg(F.array_sort(F.collect_list("nombre")).alias("nombres"))
        .filter(F.size("nombres") >= 2)
    )


def late_batches(players: DataFrame) -> DataFrame:
    """Batches that arrived after batches with a higher number, and after how many.

    ``llegada`` is a batch's first receipt.  Any two batch numbers part at
    exactly one binary digit, their highest that differs.  So each batch is
    entered once per digit, next to the batches that share all higher digits,
    and those with a 0 there count the earlier arrivals with a 1.  Arrivals
    are counted within the hour and added to the totals of the hours before,
    so no group to sort holds more than one hour's batches or one row per hour.
    """
    lotes = players.groupBy("lote").agg(F.min("recibido").alias("llegada")).filter("lote is not null and llegada is not null")
    # Flipping the sign bit puts negative numbers before the others.
    digits = F.expr("lote ^ (-9223372036854775807L - 1)")
    entries = lotes.select(
        "lote", "llegada", F.date_trunc("hour", "llegada").alias("_hour"), digits.alias("_digits"),
        F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_place"),
    ).withColumn("_from", F.expr("shiftrightunsigned(_digits, _place)"))
    entries = entries.withColumn("_high", F.expr("_from & 1L")).withColumn("_shared", F.shiftrightunsigned("_from", 1))
    group = ["_place", "_shared"]

    hours = entries.groupBy(*group, "_hour").agg(F.sum("_high").alias("_arrived"))
    before = Window.partitionBy(*group).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*group, "_hour", F.coalesce(F.sum("_arrived").over(before), F.lit(0)).alias("_before"))

    # Of equal arrivals those with a 0 come first, so they don't count each other.
    within = Window.partitionBy(*group, "_hour").orderBy("llegada", "_high").rowsBetween(Window.unboundedPreceding, 0)
    counted = entries.withColumn("_within", F.sum("_high").over(within)).filter("_high = 0")
    return counted.join(hours, [*group, "_hour"]).groupBy("lote", "llegada").agg(
        F.sum(F.col("_within") + F.col("_before")).alias("adelantados")
    ).filter("adelantados > 0")
