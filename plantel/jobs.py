"""Ready-to-run jobs over a folder of squad tables.

Each job takes a session and the folder holding ``futbolistas``,
``dorsales``, ``posiciones`` and ``lineas_csv`` (``<folder>/<name>.parquet``)
and returns its result as a DataFrame.  Jobs that store tables or text
write below the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantel.operators import numbering as N
from plantel.operators import quality as Q
from plantel.operators import report as R
from plantel.operators import stats as S
from plantel.plans import chosen_numbers as C
from plantel.plans import delivery_load as L
from plantel.plans import growing_roster as W
from plantel.plans import registration as G
from plantel.schema import DEFAULT_CUTOFF, PLAYER_FIELDS
from plantel.sources import delivery as V
from plantel.sources import export as X
from plantel.sources.roster_store import RosterStore
from plantel.sources.tables import read_csv_lines, read_numbers, read_players, read_positions
from plantel.session import cut_lineage, work_folder

# Monthly cutoffs of the multi-cutoff team report, the
# day-first cutoff of the report on registered players, and the as-of moment.
CUTOFF_FIRST = "2019-07-01"
CUTOFF_LAST = "2024-06-01"
REGISTRATION_CUTOFF = "22/07/2022"
AS_OF_MOMENT = "2022-07-22 00:00:00+00:00"


def _p(spark, folder):
    return read_players(spark, folder)


def _n(spark, folder):
    return read_numbers(spark, folder)


def _pos(spark, folder):
    return read_positions(spark, folder)


def _lines(spark, folder):
    return read_csv_lines(spark, folder)


# Quality ------------------------------------------------------------------------


def validate_roster(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_roster(_p(spark, folder), _pos(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(_p(spark, folder), _n(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_accepted_values(_p(spark, folder), _pos(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_ranges(_p(spark, folder), _n(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_primary_key(_p(spark, folder))


def duplicate_number_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_number_rows(_n(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_foreign_key(_n(spark, folder), _p(spark, folder))


def check_functional_dependency(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_functional_dependency(_p(spark, folder), _n(spark, folder))


def team_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return N.team_lookup(_n(spark, folder), _p(spark, folder))


def number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.number_conflicts(_n(spark, folder), _p(spark, folder))


def audit_roster(spark: SparkSession, folder: str) -> DataFrame:
    return Q.audit_roster(_n(spark, folder), _p(spark, folder))


def lote_checks(spark: SparkSession, folder: str) -> DataFrame:
    return Q.lote_checks(_p(spark, folder), _pos(spark, folder))


def quarantine_players(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every record; also writes the clean and quarantine tables."""
    players, positions = _p(spark, folder), _pos(spark, folder)
    out = work_folder(spark, "cuarentena")
    Q.split_quarantine(players, positions, f"{out}/limpios", f"{out}/cuarentena")
    return Q.read_quarantine(spark, f"{out}/limpios", f"{out}/cuarentena")


def dedupe_resent_players(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dedupe_resent_players(_p(spark, folder))


def namesake_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.namesake_conflicts(_p(spark, folder))


def near_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    return Q.near_duplicate_names(_p(spark, folder))


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_batches(_p(spark, folder))


# Numbering ------------------------------------------------------------------------


def position_preferences(spark: SparkSession, folder: str) -> DataFrame:
    return N.position_preferences(_p(spark, folder), _pos(spark, folder)).select("seq", "preferidos")


def assign_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return N.assign_numbers(_p(spark, folder), _pos(spark, folder))


def assign_preferred(spark: SparkSession, folder: str) -> DataFrame:
    return N.assign_preferred(_p(spark, folder), _pos(spark, folder))


def assign_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return N.assign_fallback(_p(spark, folder), _pos(spark, folder))


def numbers_exhausted(spark: SparkSession, folder: str) -> DataFrame:
    return N.numbers_exhausted(_p(spark, folder), _pos(spark, folder))


def pool_overflow_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return N.pool_overflow_by_team(_p(spark, folder), _pos(spark, folder))


def free_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return N.free_numbers(_p(spark, folder), _n(spark, folder))


def team_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return N.team_capacity(_p(spark, folder), _n(spark, folder))


def assign_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return N.assign_incremental(_p(spark, folder), _n(spark, folder), _pos(spark, folder))


def players_without_number(spark: SparkSession, folder: str) -> DataFrame:
    return N.players_without_number(_p(spark, folder), _n(spark, folder))


def roster_join(spark: SparkSession, folder: str) -> DataFrame:
    return N.roster_join(_p(spark, folder), _n(spark, folder))


def roster_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return N.roster_as_of(_p(spark, folder), _pos(spark, folder), AS_OF_MOMENT)


# Statistics and report ---------------------------------------------------------------


def signed_since(spark: SparkSession, folder: str) -> DataFrame:
    return S.signed_since(_p(spark, folder), DEFAULT_CUTOFF).select("seq", "fichado")


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.complete_rows(_p(spark, folder)).select("seq")


def stats_by_foot_month(spark: SparkSession, folder: str) -> DataFrame:
    return S.stats_by_foot_month(_p(spark, folder), DEFAULT_CUTOFF)


def stats_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return S.stats_by_team(_p(spark, folder), DEFAULT_CUTOFF)


def stats_by_number(spark: SparkSession, folder: str) -> DataFrame:
    return S.stats_by_number(_p(spark, folder), _n(spark, folder), DEFAULT_CUTOFF)


def rank_foot_months(spark: SparkSession, folder: str) -> DataFrame:
    return R.rank_foot_months(S.stats_by_foot_month(_p(spark, folder), DEFAULT_CUTOFF)).select("pie", "mes", "n")


def rank_teams(spark: SparkSession, folder: str) -> DataFrame:
    return R.rank_teams(S.stats_by_team(_p(spark, folder), DEFAULT_CUTOFF)).select("equipo", "max_valor", "n")


def rank_numbers(spark: SparkSession, folder: str) -> DataFrame:
    stats = S.stats_by_number(_p(spark, folder), _n(spark, folder), DEFAULT_CUTOFF)
    return R.rank_numbers(stats).select("dorsal", "max_valor", "n")


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_rows(_p(spark, folder), _n(spark, folder), DEFAULT_CUTOFF)


def player_report(spark: SparkSession, folder: str) -> DataFrame:
    """The signing report; also written, in line order, to a text folder."""
    report = R.player_report(_p(spark, folder), _n(spark, folder), DEFAULT_CUTOFF)
    R.write_report(report, work_folder(spark, "informe"))
    return report


def transfer_flows(spark: SparkSession, folder: str) -> DataFrame:
    return S.transfer_flows(_p(spark, folder))


def reports_for_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return S.stats_by_team_for_cutoffs(_p(spark, folder), CUTOFF_FIRST, CUTOFF_LAST)


def market_value_quantiles_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return S.market_value_quantiles(_p(spark, folder))


def distinct_players_by_previous_team(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_players_by_previous_team(_p(spark, folder))


# Registration ------------------------------------------------------------------------


def register_players(spark: SparkSession, folder: str) -> DataFrame:
    roster = G.register_players(spark, _p(spark, folder), _pos(spark, folder))
    return roster.select("seq", "nombre", "equipo", "lote", "dorsal")


def register_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Register the batches and print the signing report over the stored roster."""
    return G.register_and_report(spark, _p(spark, folder), _pos(spark, folder), REGISTRATION_CUTOFF)


def roster_number_history(spark: SparkSession, folder: str) -> DataFrame:
    """Shirt numbers held in each team after each accepted batch."""
    return G.roster_number_history(G.register_players(spark, _p(spark, folder), _pos(spark, folder)))


def store_chosen_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every proposed number with the reason it was refused, or NULL when it was stored."""
    return C.store_chosen_numbers(spark, _n(spark, folder), _p(spark, folder), _pos(spark, folder))


def migrate_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The squad list with the held numbers that can stand and new ones for everyone else."""
    return C.migrate_roster(spark, _p(spark, folder), _n(spark, folder), _pos(spark, folder))


def _new_store(spark: SparkSession) -> RosterStore:
    """An empty roster in a folder of this run."""
    return RosterStore(spark, work_folder(spark, "plantilla-creciente"))


def register_with_chosen_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The roster after all batches, whose players may choose their shirt number."""
    roster = W.register_with_chosen_numbers(_new_store(spark), _p(spark, folder), _n(spark, folder), _pos(spark, folder), "lotes")
    return roster.select("seq", "nombre", "equipo", "lote", "dorsal", "elegido")


def load_csv_into_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The roster after all batches and then all CSV files."""
    store = _new_store(spark)
    W.register_lotes(store, _p(spark, folder), _pos(spark, folder), "1-lotes")
    roster = W.load_csv_into_roster(store, _lines(spark, folder), _pos(spark, folder), "2-archivos")
    return roster.select(*PLAYER_FIELDS, "dorsal", "archivo")


def recover_rejected_lotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the rejected batches, with the number it got on its own or the reasons why it stays out."""
    store = _new_store(spark)
    W.register_lotes(store, _p(spark, folder), _pos(spark, folder), "1-lotes")
    return W.recover_rejected_lotes(store, _p(spark, folder), _pos(spark, folder), "2-recuperados")


def registration_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Every reason each rejected batch was turned away: (lote, seq, motivo)."""
    reg = G.register_batches(spark, _p(spark, folder), _pos(spark, folder))
    return reg.rejections


# Delivery files ----------------------------------------------------------------------


def csv_split_fields(spark: SparkSession, folder: str) -> DataFrame:
    return V.csv_split_fields(_lines(spark, folder))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return V.coerce_types(_lines(spark, folder))


def parse_dmy_dates(spark: SparkSession, folder: str) -> DataFrame:
    return V.parse_dmy_dates(_lines(spark, folder))


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return V.csv_malformed_lines(_lines(spark, folder))


def csv_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    return V.csv_file_checks(_lines(spark, folder), _pos(spark, folder))


def csv_quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of every data line; bad lines are also written to a quarantine table."""
    lines, positions = _lines(spark, folder), _pos(spark, folder)
    problems = cut_lineage(V.csv_quarantine_lines(lines, positions), spark, "problemas-lineas")
    V.write_line_quarantine(problems, lines, work_folder(spark, "cuarentena-lineas"))
    return problems


def load_players_csv(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_players_csv(spark, _lines(spark, folder), _pos(spark, folder))


def csv_load_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Every reason each rejected delivery file was turned away: (archivo, linea, motivo)."""
    reg = L.load_files(spark, _lines(spark, folder), _pos(spark, folder))
    return reg.rejections


def csv_load_and_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.csv_load_and_report(spark, _lines(spark, folder), _pos(spark, folder), DEFAULT_CUTOFF)


def restore_roster_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The registered roster after a move through one CSV file."""
    return L.restore_roster_csv(spark, G.register_players(spark, _p(spark, folder), _pos(spark, folder)), _pos(spark, folder))


def export_roster_csv(spark: SparkSession, folder: str) -> DataFrame:
    """CSV line of every record; also writes the lines as CSV files with headers."""
    lines = X.export_lines(_p(spark, folder))
    X.write_csv_files(lines, work_folder(spark, "exportacion"))
    return lines
