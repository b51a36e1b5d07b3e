"""Java-style text of doubles, for alert messages.

Alert lines print numbers as the established alert format does (Java's
``Double.toString``): the shortest digits that read back as the same double,
plainly for magnitudes from 1e-3 to below 1e7 (``40.0``), otherwise as
``d.dddE±n`` (``1.5E7``).  Spark has no such format, so this is a small
vectorized pandas UDF; it only ever sees alert rows.

The module is self-contained and is pickled by value, so executors do not
need the package installed to run the UDF.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_double_string(x: float | None) -> str | None:
    """A double as Java prints it, using the shortest round-trip digits.

    Magnitudes from 1e-3 up to below 1e7 are written plainly with at least one
    digit after the point (``40.0``); others as ``d.dddE±n`` (``1.5E7``).
    """
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None if x is None else "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(float(x))).normalize().as_tuple()
    text = "".join(map(str, digits))
    prefix = "-" if sign else ""
    magnitude = abs(x)
    if 1e-3 <= magnitude < 1e7:
        point = len(text) + exponent
        if point <= 0:
            whole, frac = "0", "0" * (-point) + text
        elif point >= len(text):
            whole, frac = text + "0" * (point - len(text)), ""
        else:
            whole, frac = text[:point], text[point:]
        return f"{prefix}{whole}.{frac or '0'}"
    sci_exp = len(text) - 1 + exponent
    mantissa = text[0] + "." + (text[1:] or "0")
    return f"{prefix}{mantissa}E{sci_exp}"


@F.pandas_udf(T.StringType())
def java_double_text(values: pd.Series) -> pd.Series:
    """Vectorized :func:`java_double_string` over a double column (nulls stay
    null; Arrow hands them over as NaN)."""
    return values.map(lambda v: None if pd.isna(v) else java_double_string(float(v)))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
