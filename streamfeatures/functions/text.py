"""Text keys: the canonical spelling of a free-text name such as a city."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _canonical(names: pd.Series) -> pd.Series:
    # Outer white space removed, composed (NFC) form, Unicode default lower case.
    return names.str.strip().str.normalize("NFC").str.lower()


def canonical_text(c: Column) -> Column:
    """Canonical spelling: trimmed, NFC-normalised, lower-cased.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched
    pandas UDF. Callers apply it after aggregating by the raw spelling, so it
    runs on distinct spellings (or panes), not on every row.
    """
    return _canonical(c)
