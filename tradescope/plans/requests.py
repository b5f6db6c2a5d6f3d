"""Validation of report requests supplied from outside (for example a list of
(symbol, date) keys to recompute): the same rule engine as the facts, applied
to the request table, so one job answers every valid request and rejects the
rest with named reasons instead of failing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.functions import rules as R
from tradescope.operators.validate import split_valid

# Test types a profile request may name (UNKNOWN is not a profile type).
REQUEST_TEST_TYPES = ["BACKTEST", "FORWARD", "LIVE"]
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _date_rule(name: str) -> R.Rule:
    """'YYYY-MM-DD' text naming a real calendar date (month 13 or Feb 30 fail)."""
    pattern = R.sql_string(DATE_TEXT)
    return name, f"({name} RLIKE {pattern} AND try_to_date({name}, 'yyyy-MM-dd') IS NOT NULL)"


def validate_report_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests (symbol, report_date text) -> (valid with a DATE column, rejected with errors)."""
    accepted, rejected = split_valid(requests, [R.non_empty("symbol"), _date_rule("report_date")])
    return accepted.withColumn("report_date", F.to_date("report_date", "yyyy-MM-dd")), rejected


def validate_profile_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests (symbol, profile_start, profile_end, test_type, strategy_version)."""
    rules = [R.non_empty("symbol"), _date_rule("profile_start"), _date_rule("profile_end"),
             R.one_of("test_type", REQUEST_TEST_TYPES), R.non_empty("strategy_version")]
    accepted, rejected = split_valid(requests, rules)
    typed = (accepted.withColumn("profile_start", F.to_date("profile_start", "yyyy-MM-dd"))
             .withColumn("profile_end", F.to_date("profile_end", "yyyy-MM-dd")))
    return typed, rejected
