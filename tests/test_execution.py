import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.compare import assert_same
from tradescope.plans import execution

CASES = [
    ("execution_reason_label", execution.EXECUTION_REASON_LABEL_SQL),
    ("execution_reason_ranking", execution.EXECUTION_REASON_RANKING_SQL),
    ("execution_reason_ranking_per_trade", execution.EXECUTION_REASON_RANKING_PER_TRADE_SQL),
    ("execution_7day_summary", execution.EXECUTION_7DAY_SUMMARY_SQL),
    ("execution_problem_breakdown", execution.EXECUTION_PROBLEM_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_execution_matches_reference_sql(spark, medium_dir, duck_medium, name, sql):
    df = getattr(execution, name)(spark, medium_dir)
    assert_same(df, duck_medium, sql)


def test_latest_diagnostic_carries_only_its_reason(spark, workdir):
    """Rows made up for the test: ties, missing times, missing tickets and a missing error text."""
    early, late = dt.datetime(2024, 3, 5, 9), dt.datetime(2024, 3, 5, 10)
    keys = "ticket long, symbol string, test_type string, strategy_version string"
    exits = spark.createDataFrame([(ticket, "EURUSD", "LIVE", "v1", late, Decimal("2.50")) for ticket in (1, 2, 3, 4, None)],
                                  f"{keys}, exit_time timestamp, profit decimal(18,2)")
    spark.createDataFrame([
        (10, 1, "EURUSD", "LIVE", "v1", late, True, 0.0, False, False, "", 0.1), (11, 1, "EURUSD", "LIVE", "v1", late, False, 0.0, False, False, "", 0.1),
        (20, 2, "EURUSD", "LIVE", "v1", early, False, 0.0, True, False, "", 0.1), (21, 2, "EURUSD", "LIVE", "v1", None, False, 5.0, False, False, "", 0.1),
        (30, 3, "EURUSD", "LIVE", "v1", early, False, None, False, True, None, 0.1), (50, None, "EURUSD", "LIVE", "v1", late, True, 0.0, False, False, "", 0.1),
    ], f"msg_id long, {keys}, diagnostic_time timestamp, spread_spike boolean, slippage_pips double, stop_too_close boolean, "
       "execution_problem boolean, execution_error_message string, spread_pips double").write.parquet(os.path.join(workdir, "diagnostics"))
    ranking = execution.execution_reason_ranking_per_trade_of(exits, spark.read.parquet(os.path.join(workdir, "diagnostics")))
    assert {(row.execution_reason, row.trades) for row in ranking.collect()} == {("NORMAL_EXECUTION", 1), ("STOP_TOO_CLOSE", 1), (None, 1)}
    scans = [line for line in ranking._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "execution_error_message" in scans[0] and "spread_pips" not in scans[0]
