"""Reference SQL (DuckDB dialect) for the validated facts.

These common table expressions restate the acceptance rules and keyed storage
of the ingest jobs in plain SQL over the raw tables. Tests compose them with
the reference SQL of each report to check the DataFrame jobs independently.
UTC dates are taken with ``timezone('UTC', ts)`` so the session time zone of
the SQL engine does not matter.
"""

CURRENT_EXITS_CTE = """
accepted_exits AS (
  SELECT * FROM trade_exit_posts
  WHERE ticket > 0 AND length(symbol) > 0 AND direction IN ('BUY', 'SELL', 'UNKNOWN')
    AND exit_time IS NOT NULL AND exit_price > 0 AND NOT isnan(exit_price)
    AND profit IS NOT NULL AND profit_r IS NOT NULL AND length(exit_reason) > 0
    AND hit_tp IS NOT NULL AND hit_sl IS NOT NULL
    AND closed_by_exit_logic IS NOT NULL AND closed_by_opposite_bos IS NOT NULL
    AND test_type IN ('BACKTEST', 'FORWARD', 'LIVE', 'UNKNOWN') AND length(strategy_version) > 0
),
current_exits AS (
  SELECT ticket, symbol, test_type, strategy_version, direction, exit_time, exit_price, profit,
         profit_r, exit_reason, hit_tp, hit_sl, closed_by_exit_logic, closed_by_opposite_bos,
         msg_id, received_at,
         CAST(timezone('UTC', exit_time) AS DATE) AS exit_date
  FROM accepted_exits
  QUALIFY row_number() OVER (PARTITION BY ticket, symbol, test_type, strategy_version
                             ORDER BY received_at DESC, msg_id DESC) = 1
)"""

SETUPS_CTE = """
accepted_setups AS (
  SELECT * REPLACE (CASE WHEN ticket = -1 THEN NULL ELSE ticket END AS ticket)
  FROM setup_checks
  WHERE ticket IS NOT NULL AND length(symbol) > 0 AND direction IN ('BUY', 'SELL', 'UNKNOWN')
    AND setup_time IS NOT NULL AND volume_pass IS NOT NULL
    AND volume_value >= 0 AND volume_average >= 0 AND volume_ratio >= 0
    AND htf_aligned IS NOT NULL AND m15_aligned IS NOT NULL AND bos_pass IS NOT NULL
    AND atr_pass IS NOT NULL AND ranging_market IS NOT NULL
    AND atr_value >= 0 AND atr_multiplier >= 0 AND risk_distance >= 0 AND risk_atr_ratio >= 0
    AND spread >= 0 AND candle_range >= 0 AND momentum_value IS NOT NULL AND NOT isnan(momentum_value)
    AND ma_distance >= 0 AND ma_distance_atr_ratio >= 0
    AND session IN ('ASIA', 'LONDON', 'NEW_YORK', 'OFF_HOURS')
    AND hour BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6
    AND entry_price >= 0 AND stop_loss >= 0 AND take_profit >= 0 AND rr_ratio >= 0
    AND setup_allowed IS NOT NULL AND reject_reason IS NOT NULL
    AND test_type IN ('BACKTEST', 'FORWARD', 'LIVE', 'UNKNOWN') AND length(strategy_version) > 0
    AND (setup_allowed OR length(reject_reason) > 0)
),
setups AS (
  SELECT * FROM accepted_setups WHERE ticket IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket, symbol, test_type, strategy_version
                             ORDER BY received_at, msg_id) = 1
  UNION ALL
  SELECT * FROM accepted_setups WHERE ticket IS NULL
  QUALIFY row_number() OVER (PARTITION BY msg_id) = 1
)"""

REGIMES_CTE = """
regimes AS (
  SELECT * REPLACE (CASE WHEN ticket = -1 THEN NULL ELSE ticket END AS ticket)
  FROM regime_readings
  WHERE ticket IS NOT NULL AND length(symbol) > 0 AND direction IN ('BUY', 'SELL', 'UNKNOWN')
    AND regime_time IS NOT NULL
    AND is_trend IS NOT NULL AND is_strong_trend IS NOT NULL AND is_weak_trend IS NOT NULL
    AND is_range IS NOT NULL AND is_chop IS NOT NULL AND is_high_vol IS NOT NULL
    AND is_low_vol IS NOT NULL AND is_normal_vol IS NOT NULL AND is_breakout IS NOT NULL
    AND is_pullback IS NOT NULL AND is_spread_stress IS NOT NULL
    AND trend_direction IN ('UP', 'DOWN', 'FLAT')
    AND atr_value >= 0 AND atr_average >= 0 AND atr_ratio >= 0
    AND ma_fast IS NOT NULL AND NOT isnan(ma_fast) AND ma_slow IS NOT NULL AND NOT isnan(ma_slow)
    AND ma_distance >= 0 AND ma_distance_atr_ratio >= 0 AND candle_range >= 0
    AND candle_range_atr_ratio >= 0 AND spread_pips >= 0
    AND session IN ('ASIA', 'LONDON', 'NEW_YORK', 'OFF_HOURS')
    AND hour BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6
    AND test_type IN ('BACKTEST', 'FORWARD', 'LIVE', 'UNKNOWN') AND length(strategy_version) > 0
)"""

DIAGNOSTICS_CTE = """
diagnostics AS (
  SELECT * FROM execution_diagnostics
  WHERE ticket IS NOT NULL AND length(symbol) > 0
    AND event_type IN ('ORDER_SEND', 'ORDER_MODIFY', 'ORDER_CLOSE', 'ENTRY_CHECK')
    AND order_type IN ('BUY', 'SELL', 'UNKNOWN')
    AND requested_price >= 0 AND executed_price >= 0
    AND slippage_points IS NOT NULL AND NOT isnan(slippage_points)
    AND slippage_pips IS NOT NULL AND NOT isnan(slippage_pips)
    AND spread_pips >= 0 AND spread_spike IS NOT NULL
    AND stop_loss >= 0 AND take_profit >= 0 AND stop_distance_pips >= 0
    AND stop_too_close IS NOT NULL AND entry_problem IS NOT NULL AND entry_problem_reason IS NOT NULL
    AND execution_problem IS NOT NULL AND execution_error_code IS NOT NULL
    AND execution_error_message IS NOT NULL AND atr_value >= 0 AND stop_atr_ratio >= 0
    AND session IN ('ASIA', 'LONDON', 'NEW_YORK', 'OFF_HOURS') AND diagnostic_time IS NOT NULL
    AND test_type IN ('BACKTEST', 'FORWARD', 'LIVE', 'UNKNOWN') AND length(strategy_version) > 0
  QUALIFY row_number() OVER (PARTITION BY msg_id) = 1
),
labelled_diagnostics AS (
  SELECT *,
         CASE WHEN spread_spike THEN 'SPREAD_SPIKE'
              WHEN slippage_pips >= 1.0 THEN 'HIGH_SLIPPAGE'
              WHEN stop_too_close THEN 'STOP_TOO_CLOSE'
              WHEN execution_problem THEN execution_error_message
              ELSE 'NORMAL_EXECUTION' END AS execution_reason
  FROM diagnostics
)"""

MANAGEMENT_CTE = """
management AS (
  SELECT * FROM sl_tp_changes
  WHERE ticket > 0 AND event_time IS NOT NULL
    AND event_type IN ('MOVE_TO_BREAKEVEN', 'STRUCTURE_TRAILING', 'MANUAL_MODIFICATION', 'OTHER')
    AND old_sl >= 0 AND new_sl >= 0 AND old_tp >= 0 AND new_tp >= 0 AND price_at_event >= 0
    AND length(reason) > 0 AND test_type IN ('BACKTEST', 'FORWARD', 'LIVE', 'UNKNOWN')
    AND length(strategy_version) > 0
)"""

# Win rate as 100 * wins / n rounded half away from zero to 2 places, exactly.
WINRATE_SQL = "CAST(CAST((({w} * 20000 + {n}) // ({n} * 2)) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2))"


def winrate_sql(wins: str, n: str) -> str:
    return WINRATE_SQL.format(w=f"({wins})", n=f"({n})")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
