"""Row predicates for filters, as plain column expressions that reach the scan.

Comparisons are exact and case-sensitive, and a missing value never passes: Spark's
three-valued logic drops rows whose predicate is null, and the numeric comparison
also rejects NaN (which Spark orders above every number).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equals(col: str, value) -> Column:
    """Exact equality with a literal; null fails."""
    return F.col(col) == F.lit(value)


def greater_than(col: str, bound: float) -> Column:
    """Strictly greater than ``bound``; null and NaN fail."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(bound))


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows passing every predicate, all columns and duplicates kept."""
    return df.where(reduce(lambda a, b: a & b, predicates))
