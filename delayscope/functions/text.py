"""Text keys that treat differently written names as one.

Stop names arrive in several Unicode forms (composed and decomposed
umlauts), in upper-case copies and with stray blanks.  Spark has no Unicode
normalisation function, so the key is computed by a vectorised pandas UDF;
it is applied to dimension tables (stops), never to event tables.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_names(names: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, full Unicode case folding."""
    return names.str.normalize("NFC").str.strip().str.casefold()


@lru_cache(maxsize=1)
def _name_key_udf():
    # Defined here so that it is shipped to the Python workers by value and
    # executors need not have this package installed.
    def key(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip().str.casefold()

    return F.pandas_udf(key, "string")


def station_key(col: str | Column) -> Column:
    return _name_key_udf()(F.col(col) if isinstance(col, str) else col)
