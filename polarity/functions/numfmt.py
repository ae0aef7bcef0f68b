"""Number formatting for results files.

Values are written in shortest round-trip form: plain decimal with '.0' for
whole numbers when 1e-4 <= |v| < 1e16, otherwise mantissa, 'e', sign and an
exponent of at least two digits (0.5, 3.0, 4.5e-05, 1e+16).  The JVM's
double-to-string differs (4.5E-5), so the format is applied by an Arrow-batched
function over the small table of final results.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


@pandas_udf("string")
def _shortest_repr(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else repr(float(v)))


def shortest_repr(col: Column) -> Column:
    """Shortest round-trip decimal text of a double column."""
    return _shortest_repr(col)
