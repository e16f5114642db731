"""Normalised name key for spotting look-alike player names."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the UDF so Python workers need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalise_name(name: str) -> str:
    """NFC form, Unicode lower case, trimmed, inner white space runs collapsed."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def _keys(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else normalise_name(s))


def name_key(col: Column) -> Column:
    """Key under which names differing only in case, spacing or composition meet.

    Spark has no Unicode normalisation function, so this one small step runs
    as an Arrow-batched pandas UDF over distinct names.
    """
    return F.pandas_udf(_keys, "string")(col)
