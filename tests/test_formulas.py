from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradescope.functions import labels as L
from tradescope.functions import metrics as M


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


@pytest.mark.parametrize("wins,n,want", [
    (1, 3, "33.33"), (2, 3, "66.67"), (1, 8, "12.50"), (1, 16, "6.25"), (1, 32, "3.13"),
    (1, 200, "0.50"), (201, 20000, "1.01"), (0, 5, "0.00"), (5, 5, "100.00")])
def test_percent_rounds_half_away_from_zero(spark, wins, n, want):
    assert one(spark, M.percent(F.lit(wins), F.lit(n))) == Decimal(want)


def test_percent_of_nothing(spark):
    assert one(spark, M.percent(F.lit(0), F.lit(0))) is None
    assert one(spark, M.percent_or_zero(F.lit(0), F.lit(0))) == Decimal("0.00")


def test_profit_factor_modes(spark):
    def pf(gw, gl, w, lo):
        return one(spark, M.profit_factor(F.lit(gw), F.lit(gl), F.lit(w), F.lit(lo)))
    assert pf(30.0, -10.0, True, True) == 3.0
    assert pf(30.0, None, True, False) == 0.0           # no losing trade
    assert pf(None, -10.0, False, True) is None          # losses only
    assert pf(None, None, False, False) == 0.0           # nothing at all
    assert one(spark, M.profit_factor_or_zero(F.lit(None), F.lit(-10.0), F.lit(False), F.lit(True))) == 0.0


def test_effectiveness_score(spark):
    import math
    got = one(spark, M.effectiveness_score(F.lit(-6.0), F.lit(3), F.lit("X")))
    assert math.isclose(got, 6.0 * math.log(4))
    assert one(spark, M.effectiveness_score(F.lit(-6.0), F.lit(3), F.lit("NORMAL_EXECUTION"))) == got / 2
    assert one(spark, M.effectiveness_score(F.lit(5.0), F.lit(3), F.lit("X"))) == 0.0


@pytest.mark.parametrize("spike,slip,close,problem,msg,want", [
    (True, 5.0, True, True, "E", "SPREAD_SPIKE"),
    (False, 1.0, True, True, "E", "HIGH_SLIPPAGE"),
    (False, -3.0, True, True, "E", "STOP_TOO_CLOSE"),
    (False, 0.99, False, True, "ERR_INVALID_STOPS ", "ERR_INVALID_STOPS "),
    (False, 0.0, False, True, "", ""),
    (False, 0.0, False, False, "E", "NORMAL_EXECUTION")])
def test_execution_reason_first_match(spark, spike, slip, close, problem, msg, want):
    df = spark.createDataFrame([(spike, slip, close, problem, msg)],
                               "spread_spike boolean, slippage_pips double, stop_too_close boolean, "
                               "execution_problem boolean, execution_error_message string")
    assert df.select(L.execution_reason().alias("r")).first().r == want


@pytest.mark.parametrize("t,r,h,lo,b,want", [
    (0.5, 0.0, 0.6, 0.0, 0.0, "TREND_HIGH_VOL"), (0.0, 0.5, 0.0, 0.6, 0.0, "RANGE_LOW_VOL"),
    (0.0, 0.6, 0.0, 0.0, 0.0, "RANGE"), (0.6, 0.0, 0.0, 0.0, 0.0, "TREND"),
    (0.0, 0.0, 0.6, 0.0, 0.0, "HIGH_VOL"), (0.0, 0.0, 0.0, 0.6, 0.0, "LOW_VOL"),
    (0.0, 0.0, 0.0, 0.0, 0.4, "BREAKOUT"), (0.59, 0.59, 0.59, 0.59, 0.39, "MIXED")])
def test_phase_label_thresholds(spark, t, r, h, lo, b, want):
    col = L.phase_label(F.lit(t), F.lit(r), F.lit(h), F.lit(lo), F.lit(b))
    assert one(spark, col) == want


@pytest.mark.parametrize("n30,w30,w60,level,change", [
    (29, 10, 10, "NOT_ENOUGH_DATA", False), (30, 34.99, 39.99, "CRITICAL", True),
    (30, 35, 39, "HIGH", True), (30, 39.99, 44.99, "HIGH", True), (30, 40, 40, "MEDIUM", False),
    (30, 44.99, 60, "MEDIUM", False), (30, 45, 10, "LOW", False)])
def test_drift_thresholds(spark, n30, w30, w60, level, change):
    args = (F.lit(n30), F.lit(Decimal(str(w30))).cast("decimal(5,2)"), F.lit(Decimal(str(w60))).cast("decimal(5,2)"))
    assert one(spark, L.drift_level(*args)) == level
    assert one(spark, L.change_required(*args)) is change
