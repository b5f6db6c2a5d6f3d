import pytest

from tests.compare import assert_same
from tradescope.plans import breakdowns, drift

CASES = [
    (breakdowns, "recent_trades", breakdowns.RECENT_TRADES_SQL),
    (breakdowns, "recent_performance_50", breakdowns.RECENT_PERFORMANCE_50_SQL),
    (breakdowns, "session_breakdown", breakdowns.SESSION_BREAKDOWN_SQL),
    (breakdowns, "regime_breakdown", breakdowns.REGIME_BREAKDOWN_SQL),
    (breakdowns, "exit_reason_breakdown", breakdowns.EXIT_REASON_BREAKDOWN_SQL),
    (drift, "drift_check", drift.DRIFT_CHECK_SQL),
    (drift, "drift_review_gate", drift.DRIFT_REVIEW_GATE_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, duck_medium, mod, name, sql):
    df = getattr(mod, name)(spark, medium_dir)
    assert_same(df, duck_medium, sql)
