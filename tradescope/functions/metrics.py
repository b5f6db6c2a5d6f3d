"""Performance formulas shared by every report.

All ratios that are stored as ``decimal(5,2)`` are computed in exact integer
arithmetic and rounded half away from zero, so the value never depends on
floating-point error or on the order rows were summed in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def percent(part, whole) -> Column:
    """100 * part / whole rounded half away from zero to 2 places, as decimal(5,2).

    NULL when ``whole`` is 0 or NULL. Uses integer arithmetic:
    round(10000 * p / w) = floor((20000 * p + w) / (2 * w)) for p, w >= 0.
    """
    p = _c(part).cast("long")
    w = _c(whole).cast("long")
    hundredths = F.when(w > 0, F.floor((p * 20000 + w) / (w * 2)))
    return (hundredths.cast("decimal(7,0)") / F.lit(100)).cast("decimal(5,2)")


def percent_or_zero(part, whole) -> Column:
    return F.coalesce(percent(part, whole), F.lit(0).cast("decimal(5,2)"))


def profit_factor(gross_win, gross_loss, any_win, any_loss) -> Column:
    """Gross win / |gross loss| as double.

    0 when there is no losing row; NULL when there are losses but no wins.
    ``any_win``/``any_loss`` tell whether such rows exist at all.
    """
    ratio = _c(gross_win).cast("double") / F.abs(_c(gross_loss).cast("double"))
    return (F.when(~_c(any_loss), F.lit(0.0))
            .when(~_c(any_win), F.lit(None).cast("double"))
            .otherwise(ratio))


def profit_factor_or_zero(gross_win, gross_loss, any_win, any_loss) -> Column:
    return F.coalesce(profit_factor(gross_win, gross_loss, any_win, any_loss), F.lit(0.0))


def mean(total, count) -> Column:
    """Mean as double from a (possibly decimal) total and a row count."""
    return _c(total).cast("double") / _c(count).cast("double")


def decimal_sum(c) -> Column:
    """Sum of a decimal(18,2) money column as decimal(28,2)."""
    return F.sum(_c(c)).cast("decimal(28,2)")


def effectiveness_score(avg_profit, trades, reason) -> Column:
    """How much an execution reason hurt: |min(avg profit, 0)| * ln(trades + 1),
    halved for normal execution."""
    base = F.abs(F.least(_c(avg_profit), F.lit(0.0))) * F.log(_c(trades).cast("double") + 1.0)
    return F.when(_c(reason) == "NORMAL_EXECUTION", base * 0.5).otherwise(base)
