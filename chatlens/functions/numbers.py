"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(count_col: str, total_col: str) -> Column:
    """Return ``count_col`` as a percentage of ``total_col``, rounded half up to two decimal places.

    Integer division avoids floating-point error: doubles would round 23 out of 160 (14.375) to 14.37.
    """
    return F.expr(
        f"((20000BD * {count_col} + {total_col}) DIV (2BD * {total_col})) / 100D"
    )
