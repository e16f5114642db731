"""Physical plans keep the work inside the JVM and bounded per task."""

from __future__ import annotations

import pytest

from plantel import jobs

PURE_JOBS = [
    "validate_roster", "check_ranges", "check_primary_key", "team_lookup", "number_conflicts", "audit_roster",
    "lote_checks", "dedupe_resent_players", "namesake_conflicts", "late_batches", "assign_numbers",
    "assign_incremental", "pool_overflow_by_team", "free_numbers", "team_capacity", "stats_by_team",
    "stats_by_number", "reports_for_cutoffs", "csv_split_fields", "coerce_types", "parse_dmy_dates",
    "csv_file_checks", "transfer_flows", "market_value_quantiles_by_position",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_evaluation(spark, small_folder, name):
    plan = _plan(getattr(jobs, name)(spark, small_folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_numbering_limits_pools_before_the_shuffle(spark, small_folder):
    plan = jobs.assign_numbers(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_report_filters_reach_the_scan(spark, small_folder):
    plan = _plan(jobs.stats_by_team(spark, small_folder))
    assert "PushedFilters: [IsNotNull(fichado), GreaterThanOrEqual(fichado,2022-07-22)" in plan
    assert "equipo_anterior" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_cutoffs_are_not_shuffled_one_by_one(spark, small_folder):
    """Rows are copied per cutoff after the last exchange only."""
    plan = jobs.reports_for_cutoffs(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan[: plan.index("Generate")]
