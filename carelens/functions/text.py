"""Text normalisation that Spark has no built-in for.

Unicode composition (NFC) and full case folding are not Spark functions,
so names are normalised by an Arrow-batched pandas UDF: a small per-value
helper that runs inside the tasks that Spark schedules.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normal_name(value):
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _normal_names(names: pd.Series) -> pd.Series:
    return names.map(_normal_name, na_action="ignore")


def normal_name(c) -> Column:
    """NFC, full case folding, white-space runs collapsed, ends trimmed."""
    return _normal_names(F.col(c) if isinstance(c, str) else c)
