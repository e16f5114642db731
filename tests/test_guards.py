"""The guards that stop a load name a table with every offending row."""

import re

import pytest
from plantel.operators.numbering import NumbersExhausted, require_numbers
from plantel.operators.quality import InvalidRoster, require_valid


@pytest.mark.parametrize("guard, error", [(require_valid, InvalidRoster), (require_numbers, NumbersExhausted)])
def test_guard_lists_every_row(spark, guard, error):
    guard(spark.range(0).toDF("seq"))
    with pytest.raises(error, match="^.*120 ") as raised:
        guard(spark.range(120).toDF("seq"))
    assert spark.read.parquet(re.search(r"in (\S+)$", str(raised.value))[1]).count() == 120
