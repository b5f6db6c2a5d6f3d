"""Enum domains, keys and output column orders of the fact tables."""

from __future__ import annotations

# Allowed values of the enum fields; compared exactly and case-sensitively.
TEST_TYPES = ["BACKTEST", "FORWARD", "LIVE", "UNKNOWN"]
SESSIONS = ["ASIA", "LONDON", "NEW_YORK", "OFF_HOURS"]
DIRECTIONS = ["BUY", "SELL", "UNKNOWN"]
TREND_DIRECTIONS = ["UP", "DOWN", "FLAT"]
DIAGNOSTIC_EVENT_TYPES = ["ORDER_SEND", "ORDER_MODIFY", "ORDER_CLOSE", "ENTRY_CHECK"]
MANAGEMENT_EVENT_TYPES = ["MOVE_TO_BREAKEVEN", "STRUCTURE_TRAILING", "MANUAL_MODIFICATION", "OTHER"]
TRADE_EVENT_TYPES = ["OPEN", "CLOSE"]
TRADE_ORDER_TYPES = ["BUY", "SELL", "BUY_LIMIT", "SELL_LIMIT", "BUY_STOP", "SELL_STOP"]

# Test types that count as forward-looking evidence (not back-tests).
FORWARD_TYPES = ["FORWARD", "LIVE"]

# A trade is identified by its ticket within one symbol, test type and version.
KEY4 = ["ticket", "symbol", "test_type", "strategy_version"]

EXIT_COLUMNS = [
    "ticket", "symbol", "test_type", "strategy_version", "direction", "exit_time",
    "exit_price", "profit", "profit_r", "exit_reason", "hit_tp", "hit_sl",
    "closed_by_exit_logic", "closed_by_opposite_bos", "msg_id", "received_at",
]

SETUP_COLUMNS = [
    "msg_id", "received_at", "ticket", "symbol", "direction", "setup_time",
    "volume_pass", "volume_value", "volume_average", "volume_ratio", "htf_aligned",
    "m15_aligned", "bos_pass", "atr_pass", "ranging_market", "atr_value",
    "atr_multiplier", "risk_distance", "risk_atr_ratio", "spread", "candle_range",
    "momentum_value", "ma_distance", "ma_distance_atr_ratio", "session", "hour",
    "day_of_week", "entry_price", "stop_loss", "take_profit", "rr_ratio",
    "setup_allowed", "reject_reason", "test_type", "strategy_version",
]

REGIME_COLUMNS = [
    "msg_id", "received_at", "ticket", "symbol", "direction", "regime_time",
    "is_trend", "is_strong_trend", "is_weak_trend", "is_range", "is_chop",
    "is_high_vol", "is_low_vol", "is_normal_vol", "is_breakout", "is_pullback",
    "is_spread_stress", "trend_direction", "atr_value", "atr_average", "atr_ratio",
    "ma_fast", "ma_slow", "ma_distance", "ma_distance_atr_ratio", "candle_range",
    "candle_range_atr_ratio", "spread_pips", "session", "hour", "day_of_week",
    "test_type", "strategy_version",
]

DIAGNOSTIC_COLUMNS = [
    "msg_id", "received_at", "ticket", "symbol", "event_type", "order_type",
    "requested_price", "executed_price", "slippage_points", "slippage_pips",
    "spread_pips", "spread_spike", "stop_loss", "take_profit", "stop_distance_pips",
    "stop_too_close", "entry_problem", "entry_problem_reason", "execution_problem",
    "execution_error_code", "execution_error_message", "atr_value", "stop_atr_ratio",
    "session", "diagnostic_time", "test_type", "strategy_version",
]

MANAGEMENT_COLUMNS = [
    "msg_id", "received_at", "ticket", "event_time", "event_type", "old_sl", "new_sl",
    "old_tp", "new_tp", "price_at_event", "reason", "test_type", "strategy_version",
]

SNAPSHOT_COLUMNS = [
    "msg_id", "received_at", "ticket", "symbol", "spread", "atr", "trend_status",
    "session", "candle_range", "seconds_since_last_move", "snapshot_time",
    "snapshot_ts", "test_type", "strategy_version",
]

TRADE_EVENT_COLUMNS = [
    "msg_id", "ticket", "event_type", "symbol", "order_type", "lots", "entry_price",
    "exit_price", "stop_loss", "take_profit", "profit", "reason", "event_time",
    "test_type", "strategy_version",
]

QUARANTINE_COLUMNS = ["source", "msg_id", "received_at", "errors", "payload"]
