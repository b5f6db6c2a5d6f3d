"""Evaluate expensive expressions once per row.

Spark may rewrite a filter on a derived column into the expression that derives
it (predicate pushdown through projections), which repeats the work per use.
Deriving the values through a one-element ``inline`` makes them generator
outputs, which later filters read as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive_once(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``df`` plus one column per entry of ``values``, each computed once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in values.items()])
    return df.select("*", F.inline(F.array(packed)))
