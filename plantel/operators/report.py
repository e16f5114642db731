"""The signing report: ranked sections and fixed-width text lines.

The report has a six-line banner, then one line per foot and month, per
team and per preferred number, each section closed by a rule line.  Lines
are produced as a DataFrame ``(line_no, line)`` and can be written, in
order, to a text folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.operators import stats
from plantel.operators.ranking import global_position, rank_within
from plantel.schema import DEFAULT_CUTOFF

# Banner and rule lines of the report, verbatim.
LINE_DASHES = "INFO: " + "-" * 91
LINE_TITLE = "INFO: -----------------------------ANALISIS DE JUGADORES Y EQUIPOS ------------------------------"
LINE_HEADER = "INFO: Variable------------------------------Fecha----------Qty--Prom_Edad--Prom_Alt--Valor-----#-"
LINE_RULE = "INFO:  " + "-" * 90
BANNER = [LINE_DASHES, LINE_TITLE, LINE_DASHES, LINE_DASHES, LINE_HEADER, LINE_DASHES]

# Field widths of a data line: label, date, qty, mean age, mean height, top value, counter.
WIDTHS = (35, 15, 5, 8, 8, 10, 3)


def rank_foot_months(foot_month: DataFrame) -> DataFrame:
    """Counter of signing months within each foot, by ascending month."""
    return rank_within(foot_month, ["pie"], [F.col("mes")]).withColumn("n", F.col("n").cast("int"))


def rank_teams(by_team: DataFrame) -> DataFrame:
    """Position of each team by top value descending, ties by name."""
    return global_position(by_team, [F.col("max_valor").desc(), F.col("equipo").asc()])


def rank_numbers(by_number: DataFrame) -> DataFrame:
    """Position of each number by top value descending, ties by number."""
    return global_position(by_number, [F.col("max_valor").desc(), F.col("dorsal").asc()])


def _line(label: Column, date_text: Column, df_cols: dict[str, Column]) -> Column:
    padded_label = F.rpad(label, WIDTHS[0], ".")
    rest = F.format_string(
        "%-15s %-5s %-8s %-8s %-10s %-3s",
        date_text,
        df_cols["qty"].cast("string"),
        df_cols["prom_edad"].cast("string"),
        df_cols["prom_alt"].cast("string"),
        df_cols["max_valor"].cast("string"),
        df_cols["n"].cast("string"),
    )
    return F.concat(F.lit("INFO:   "), padded_label, F.lit(" "), rest)


def _cols() -> dict[str, Column]:
    return {k: F.col(k) for k in ("qty", "prom_edad", "prom_alt", "max_valor", "n")}


def format_foot_month(ranked: DataFrame) -> DataFrame:
    label = F.concat(F.lit("Pie: "), F.col("pie"))
    return ranked.select(
        F.lit(1).alias("seccion"), "pie", "mes", "n",
        _line(label, F.date_format("mes", "yyyy-MM"), _cols()).alias("line"),
    )


def format_team(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        F.lit(2).alias("seccion"), "n",
        _line(F.col("equipo"), F.date_format("fecha_min", "yyyy-MM-dd"), _cols()).alias("line"),
    )


def format_number(ranked: DataFrame) -> DataFrame:
    label = F.concat(F.lit("Dorsal: "), F.col("dorsal").cast("string"))
    return ranked.select(
        F.lit(3).alias("seccion"), "n",
        _line(label, F.date_format("fecha_min", "yyyy-MM-dd"), _cols()).alias("line"),
    )


def ranked_sections(players: DataFrame, numbers: DataFrame, day=DEFAULT_CUTOFF):
    """The three ranked statistic tables of the report."""
    s1 = rank_foot_months(stats.stats_by_foot_month(players, day))
    s2 = rank_teams(stats.stats_by_team(players, day))
    s3 = rank_numbers(stats.stats_by_number(players, numbers, day))
    return s1, s2, s3


def report_rows_from(s1: DataFrame, s2: DataFrame, s3: DataFrame) -> DataFrame:
    cols = ["seccion", "n", "line"]
    return (
        format_foot_month(s1).select(*cols)
        .unionByName(format_team(s2).select(*cols))
        .unionByName(format_number(s3).select(*cols))
        .select(F.col("seccion").cast("int"), F.col("n").cast("int"), "line")
    )


def report_rows(players: DataFrame, numbers: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    """One formatted line per report group: (seccion, n, line)."""
    return report_rows_from(*ranked_sections(players, numbers, day))


def assemble_report(s1: DataFrame, s2: DataFrame, s3: DataFrame) -> DataFrame:
    """Banner, three sections and their rules as ``(line_no, line)``.

    Section 1 lines go in ascending foot, then counter; sections 2 and 3 by
    counter.  The section sizes are three scalars read back to place the
    rule lines; no section row passes through the driver.
    """
    spark = s1.sparkSession
    f1 = global_position(format_foot_month(s1), [F.col("pie").asc(), F.col("n").asc()], name="pos")
    f2 = format_team(s2).withColumn("pos", F.col("n"))
    f3 = format_number(s3).withColumn("pos", F.col("n"))
    n1, n2 = f1.count(), f2.count()
    n3 = f3.count()
    start1 = len(BANNER)
    start2 = start1 + n1 + 1
    start3 = start2 + n2 + 1
    fixed = [(i + 1, text) for i, text in enumerate(BANNER)]
    fixed += [(start2, LINE_RULE), (start3, LINE_RULE), (start3 + n3 + 1, LINE_RULE)]
    fixed_df = spark.createDataFrame(fixed, "line_no int, line string")
    body = (
        f1.select((F.col("pos") + start1).alias("line_no"), "line")
        .unionByName(f2.select((F.col("pos") + start2).alias("line_no"), "line"))
        .unionByName(f3.select((F.col("pos") + start3).alias("line_no"), "line"))
    )
    return fixed_df.unionByName(body.select(F.col("line_no").cast("int"), "line"))


def player_report(players: DataFrame, numbers: DataFrame, day=DEFAULT_CUTOFF) -> DataFrame:
    """The whole signing report since ``day`` as ``(line_no, line)``."""
    return assemble_report(*ranked_sections(players, numbers, day))


def write_report(report: DataFrame, path: str) -> None:
    """Write report lines to a text folder; part files follow line order."""
    report.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.mode(
        "overwrite"
    ).text(path)
