"""Ordered classification rules (first matching rule wins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of an order diagnostic: spread spike, then slippage of at least one pip
# (signed, so negative slippage never counts), then a stop placed too close,
# then the broker's error text as sent, else normal execution.
HIGH_SLIPPAGE_PIPS = 1.0


def execution_reason() -> Column:
    return (F.when(F.col("spread_spike"), F.lit("SPREAD_SPIKE"))
            .when(F.col("slippage_pips") >= HIGH_SLIPPAGE_PIPS, F.lit("HIGH_SLIPPAGE"))
            .when(F.col("stop_too_close"), F.lit("STOP_TOO_CLOSE"))
            .when(F.col("execution_problem"), F.col("execution_error_message"))
            .otherwise(F.lit("NORMAL_EXECUTION")))


# Market-phase label of a profile from its regime shares, first match wins.
def phase_label(trend, range_, high_vol, low_vol, breakout) -> Column:
    return (F.when((high_vol >= 0.6) & (trend >= 0.5), F.lit("TREND_HIGH_VOL"))
            .when((low_vol >= 0.6) & (range_ >= 0.5), F.lit("RANGE_LOW_VOL"))
            .when(range_ >= 0.6, F.lit("RANGE"))
            .when(trend >= 0.6, F.lit("TREND"))
            .when(high_vol >= 0.6, F.lit("HIGH_VOL"))
            .when(low_vol >= 0.6, F.lit("LOW_VOL"))
            .when(breakout >= 0.4, F.lit("BREAKOUT"))
            .otherwise(F.lit("MIXED")))


# Drift thresholds on forward/live win rates (percent) over the last 30 and 60 trades.
DRIFT_MIN_TRADES = 30


def drift_level(trades_30, winrate_30, winrate_60) -> Column:
    return (F.when(trades_30 < DRIFT_MIN_TRADES, F.lit("NOT_ENOUGH_DATA"))
            .when((winrate_30 < 35) & (winrate_60 < 40), F.lit("CRITICAL"))
            .when((winrate_30 < 40) & (winrate_60 < 45), F.lit("HIGH"))
            .when(winrate_30 < 45, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def drift_reason(trades_30, winrate_30, winrate_60) -> Column:
    return (F.when(trades_30 < DRIFT_MIN_TRADES, F.lit("Not enough forward trades yet."))
            .when((winrate_30 < 35) & (winrate_60 < 40), F.lit("Critical winrate decay over 30 and 60 trades."))
            .when((winrate_30 < 40) & (winrate_60 < 45), F.lit("Sustained winrate below acceptable threshold."))
            .when(winrate_30 < 45, F.lit("Short-term winrate weakness detected."))
            .otherwise(F.lit("No active drift detected.")))


def change_required(trades_30, winrate_30, winrate_60) -> Column:
    return F.coalesce((trades_30 >= DRIFT_MIN_TRADES) & (winrate_30 < 40) & (winrate_60 < 45), F.lit(False))


def flag_text(c: Column) -> Column:
    """Boolean as one letter, 't' or 'f' (as in pattern names)."""
    return F.when(c, F.lit("t")).when(~c, F.lit("f"))
