"""Each job with reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import pytest

from plantel import jobs
from plantel.reference_sql import all_reference_sql
from tests.helpers import duckdb_rows, multiset, spark_rows

REFERENCE = all_reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    import os

    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    if not os.path.exists(f"{folder}/futbolistas.parquet"):
        pytest.skip(f"no tables in {folder}")
    df = getattr(jobs, name)(spark, folder)
    expected = duckdb_rows(folder, REFERENCE[name], df.columns)
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert multiset(got) == multiset(expected)
