"""Win-rate drift of forward and live trading per (symbol, version).

The last 60 forward/live exits of each pair are chosen by exit time (newest
first; ties to the larger ticket, then test type), never by arrival. Spark
applies the per-pair limit before the shuffle (a window group limit), so a
pair with millions of trades still sends at most 60 rows per input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions import metrics as M
from tradescope.functions.labels import change_required, drift_level, drift_reason
from tradescope.plans.facts_sql import CURRENT_EXITS_CTE, winrate_sql, with_ctes
from tradescope.plans.ingest import FactSet

PAIR = ["symbol", "strategy_version"]
DRIFT_COLUMNS = ["symbol", "strategy_version", "trades_30", "winrate_30", "trades_60", "winrate_60",
                 "drift_level", "change_required", "reason"]


def recency_order():
    return [F.col("exit_time").desc(), F.col("ticket").desc(), F.col("test_type").asc()]


def drift_check_of(exits: DataFrame, short: int = 30, long: int = 60) -> DataFrame:
    fwd = exits.filter(F.col("test_type").isin(S.FORWARD_TYPES))
    w = Window.partitionBy(*PAIR).orderBy(*recency_order())
    last = fwd.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= long)
    win = F.col("profit") > 0
    counts = (last.groupBy(*PAIR)
              .agg(F.count_if(F.col("_pos") <= short).alias("_n30"),
                   F.count_if((F.col("_pos") <= short) & win).alias("_w30"),
                   F.count(F.lit(1)).alias("_n60"),
                   F.count_if(win).alias("_w60")))
    scored = counts.select(*PAIR,
                           F.col("_n30").cast("int").alias("trades_30"),
                           M.percent_or_zero("_w30", "_n30").alias("winrate_30"),
                           F.col("_n60").cast("int").alias("trades_60"),
                           M.percent_or_zero("_w60", "_n60").alias("winrate_60"))
    t30, w30, w60 = F.col("trades_30"), F.col("winrate_30"), F.col("winrate_60")
    return scored.select(*PAIR, "trades_30", "winrate_30", "trades_60", "winrate_60",
                         drift_level(t30, w30, w60).alias("drift_level"),
                         change_required(t30, w30, w60).alias("change_required"),
                         drift_reason(t30, w30, w60).alias("reason"))


def drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Win-rate drift over the last 30 and 60 forward/live trades per symbol and version."""
    return drift_check_of(FactSet(spark, folder).exits)


def drift_gate_of(checks: DataFrame) -> DataFrame:
    """Alerts that require a strategy change and go to review."""
    return checks.filter(F.col("change_required")).select(
        "symbol", "strategy_version", "drift_level", "winrate_30", "winrate_60")


def drift_review_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Drift alerts that require a strategy change."""
    return drift_gate_of(drift_check(spark, folder))


def as_alerts(checks: DataFrame, checked_at) -> DataFrame:
    """Drift checks stamped as alerts with a stable identifier.

    The id is a hash of (symbol, version, check time), so re-running the same
    check produces the same id and appending it twice is detectable.
    """
    at = F.lit(checked_at).cast("timestamp") if isinstance(checked_at, (str, dt.datetime)) else checked_at
    return checks.select(
        F.xxhash64("symbol", "strategy_version", at).alias("alert_id"),
        at.alias("checked_at"), *DRIFT_COLUMNS)


# --- reference SQL (DuckDB) --------------------------------------------------------

DRIFT_CHECK_SQL = with_ctes(CURRENT_EXITS_CTE, """
ordered AS (
  SELECT symbol, strategy_version, profit,
         row_number() OVER (PARTITION BY symbol, strategy_version
                            ORDER BY exit_time DESC, ticket DESC, test_type) AS pos
  FROM current_exits WHERE test_type IN ('FORWARD', 'LIVE')
)""", f"""
rates AS (
  SELECT symbol, strategy_version,
         CAST(count(*) FILTER (WHERE pos <= 30) AS INT) AS trades_30,
         {winrate_sql("count(*) FILTER (WHERE pos <= 30 AND profit > 0)", "count(*) FILTER (WHERE pos <= 30)")} AS winrate_30,
         CAST(count(*) FILTER (WHERE pos <= 60) AS INT) AS trades_60,
         {winrate_sql("count(*) FILTER (WHERE pos <= 60 AND profit > 0)", "count(*) FILTER (WHERE pos <= 60)")} AS winrate_60
  FROM ordered GROUP BY symbol, strategy_version
)""") + """
SELECT *,
  CASE WHEN trades_30 < 30 THEN 'NOT_ENOUGH_DATA'
       WHEN winrate_30 < 35 AND winrate_60 < 40 THEN 'CRITICAL'
       WHEN winrate_30 < 40 AND winrate_60 < 45 THEN 'HIGH'
       WHEN winrate_30 < 45 THEN 'MEDIUM' ELSE 'LOW' END AS drift_level,
  (trades_30 >= 30 AND winrate_30 < 40 AND winrate_60 < 45) AS change_required,
  CASE WHEN trades_30 < 30 THEN 'Not enough forward trades yet.'
       WHEN winrate_30 < 35 AND winrate_60 < 40 THEN 'Critical winrate decay over 30 and 60 trades.'
       WHEN winrate_30 < 40 AND winrate_60 < 45 THEN 'Sustained winrate below acceptable threshold.'
       WHEN winrate_30 < 45 THEN 'Short-term winrate weakness detected.'
       ELSE 'No active drift detected.' END AS reason
FROM rates"""

DRIFT_REVIEW_GATE_SQL = ("SELECT symbol, strategy_version, drift_level, winrate_30, winrate_60 FROM ("
                         + DRIFT_CHECK_SQL + ") WHERE change_required")
