import pytest

from tests.compare import assert_same
from tradescope.plans import profiles

CASES = [
    ("market_phase_profiles_quarterly", profiles.MARKET_PHASE_PROFILES_QUARTERLY_SQL),
    ("rolling_forward_profile", profiles.ROLLING_FORWARD_PROFILE_SQL),
    ("latest_profile", profiles.LATEST_PROFILE_SQL),
    ("similar_backtest_profiles", profiles.SIMILAR_BACKTEST_PROFILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profiles_match_reference_sql(spark, medium_dir, duck_medium, name, sql):
    df = getattr(profiles, name)(spark, medium_dir)
    assert_same(df, duck_medium, sql)
