"""Evidence tables for strategy reviews: recent trades, recent performance and
forward/live results split by session, regime flags, exit reason.

The session and regime splits match exits to setups or readings on the ticket
alone (symbol, test type and version are ignored), so back-test tickets that
restart per run can match many rows. The many side is first counted per
(ticket, group) and the counts weight each exit; the result equals the
row-per-match join, but a popular ticket never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions import metrics as M
from tradescope.plans.facts_sql import CURRENT_EXITS_CTE, REGIMES_CTE, SETUPS_CTE, winrate_sql, with_ctes
from tradescope.plans.ingest import FactSet

PAIR = ["symbol", "strategy_version"]


def recent_trades_of(exits: DataFrame, n: int = 100) -> DataFrame:
    """Per (symbol, version): the newest ``n`` forward/live exits, newest first."""
    fwd = exits.filter(F.col("test_type").isin(S.FORWARD_TYPES))
    w = Window.partitionBy(*PAIR).orderBy(F.col("exit_time").desc(), F.col("ticket").desc(),
                                          F.col("test_type").asc())
    return (fwd.withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= n)
            .select(*S.EXIT_COLUMNS, F.col("recency").cast("int")))


def recent_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 forward/live exits per symbol and version."""
    return recent_trades_of(FactSet(spark, folder).exits, 100)


def recent_performance_of(exits: DataFrame, n: int = 50) -> DataFrame:
    """Per symbol: figures of its last ``n`` exits of any test type and version."""
    w = Window.partitionBy("symbol").orderBy(F.col("exit_time").desc(), F.col("ticket").desc(),
                                             F.col("test_type").asc(), F.col("strategy_version").asc())
    last = exits.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n)
    g = (last.groupBy("symbol")
         .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("profit") > 0).alias("_w"),
              F.sum("profit").alias("_sum"), F.sum("profit_r").alias("_sum_r")))
    return g.select("symbol", F.col("_n").cast("int").alias("trades"),
                    F.col("_sum").cast("decimal(28,2)").alias("total_profit"),
                    M.mean("_sum", "_n").alias("avg_profit"),
                    M.mean("_sum_r", "_n").alias("avg_profit_r"),
                    M.percent_or_zero("_w", "_n").alias("winrate"))


def recent_performance_50(spark: SparkSession, folder: str) -> DataFrame:
    """Performance of each symbol's last 50 exits."""
    return recent_performance_of(FactSet(spark, folder).exits, 50)


def _forward(exits: DataFrame) -> DataFrame:
    return exits.filter(F.col("test_type").isin(S.FORWARD_TYPES))


def _weighted_results(df: DataFrame, groups: list[str]) -> DataFrame:
    """trades, mean R, total profit and win rate over rows weighted by ``_w``."""
    p, w = F.col("profit"), F.col("_w")
    g = (df.groupBy(*PAIR, *groups)
         .agg(F.sum(w).alias("_n"), F.sum(F.when(p > 0, w)).alias("_wins"),
              F.sum(p * w).alias("_sum"), F.sum(F.col("profit_r") * w).alias("_sum_r")))
    return g.select(*PAIR, *groups, F.col("_n").cast("int").alias("trades"),
                    M.mean("_sum_r", "_n").alias("avg_profit_r"),
                    F.col("_sum").cast("decimal(28,2)").alias("total_profit"),
                    M.percent_or_zero(F.coalesce(F.col("_wins"), F.lit(0)), "_n").alias("winrate"))


def session_breakdown_of(exits: DataFrame, setups: DataFrame) -> DataFrame:
    per_ticket = (setups.filter(F.col("ticket").isNotNull())
                  .groupBy("ticket", "session").agg(F.count(F.lit(1)).alias("_m")))
    joined = (_forward(exits).join(per_ticket, "ticket", "left")
              .withColumn("_w", F.coalesce(F.col("_m"), F.lit(1))))
    return _weighted_results(joined, ["session"]).select(
        *PAIR, "session", "trades", "avg_profit_r", "total_profit", "winrate")


def session_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Forward/live results per setup session (matched on ticket alone)."""
    f = FactSet(spark, folder)
    return session_breakdown_of(f.exits, f.setups)


REGIME_GROUP = ["is_trend", "is_range", "is_high_vol", "is_low_vol", "is_breakout", "is_pullback"]


def regime_breakdown_of(exits: DataFrame, regimes: DataFrame, top: int = 20) -> DataFrame:
    per_ticket = (regimes.filter(F.col("ticket").isNotNull())
                  .groupBy("ticket", *REGIME_GROUP).agg(F.count(F.lit(1)).alias("_m")))
    joined = (_forward(exits).join(per_ticket, "ticket", "left")
              .withColumn("_w", F.coalesce(F.col("_m"), F.lit(1))))
    res = _weighted_results(joined, REGIME_GROUP)
    w = Window.partitionBy(*PAIR).orderBy(F.col("avg_profit_r").asc_nulls_last(),
                                          *[F.col(c).asc_nulls_last() for c in REGIME_GROUP])
    ranked = res.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= top)
    return ranked.select(*PAIR, F.col("position").cast("int"), *REGIME_GROUP,
                         "trades", "avg_profit_r", "total_profit", "winrate")


def regime_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 regime-flag combinations with the worst mean R per symbol and version."""
    f = FactSet(spark, folder)
    return regime_breakdown_of(f.exits, f.regimes)


def exit_reason_breakdown_of(exits: DataFrame) -> DataFrame:
    joined = _forward(exits).withColumn("_w", F.lit(1))
    return _weighted_results(joined, ["exit_reason"]).select(
        *PAIR, "exit_reason", "trades", "avg_profit_r", "total_profit", "winrate")


def exit_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Forward/live results per exit reason."""
    return exit_reason_breakdown_of(FactSet(spark, folder).exits)


# --- reference SQL (DuckDB) --------------------------------------------------------

RECENT_TRADES_SQL = with_ctes(CURRENT_EXITS_CTE) + """
SELECT * EXCLUDE (exit_date) FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol, strategy_version
                 ORDER BY exit_time DESC, ticket DESC, test_type) AS INT) AS recency
  FROM current_exits WHERE test_type IN ('FORWARD', 'LIVE'))
WHERE recency <= 100"""

RECENT_PERFORMANCE_50_SQL = with_ctes(CURRENT_EXITS_CTE, """
last50 AS (
  SELECT * FROM current_exits
  QUALIFY row_number() OVER (PARTITION BY symbol
            ORDER BY exit_time DESC, ticket DESC, test_type, strategy_version) <= 50
)""") + f"""
SELECT symbol, CAST(count(*) AS INT) AS trades, CAST(sum(profit) AS DECIMAL(28,2)) AS total_profit,
       CAST(sum(profit) AS DOUBLE) / count(*) AS avg_profit,
       CAST(sum(profit_r) AS DOUBLE) / count(*) AS avg_profit_r,
       {winrate_sql("count(*) FILTER (WHERE profit > 0)", "count(*)")} AS winrate
FROM last50 GROUP BY symbol"""

_RESULTS = f"""CAST(count(*) AS INT) AS trades, CAST(sum(profit_r) AS DOUBLE) / count(*) AS avg_profit_r,
       CAST(sum(profit) AS DECIMAL(28,2)) AS total_profit,
       {winrate_sql("count(*) FILTER (WHERE profit > 0)", "count(*)")} AS winrate"""

SESSION_BREAKDOWN_SQL = with_ctes(CURRENT_EXITS_CTE, SETUPS_CTE) + f"""
SELECT e.symbol, e.strategy_version, s.session, {_RESULTS}
FROM current_exits e LEFT JOIN setups s ON s.ticket = e.ticket
WHERE e.test_type IN ('FORWARD', 'LIVE')
GROUP BY e.symbol, e.strategy_version, s.session"""

REGIME_BREAKDOWN_SQL = with_ctes(CURRENT_EXITS_CTE, REGIMES_CTE) + f"""
SELECT symbol, strategy_version, CAST(position AS INT) AS position, is_trend, is_range, is_high_vol,
       is_low_vol, is_breakout, is_pullback, trades, avg_profit_r, total_profit, winrate
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, strategy_version
           ORDER BY avg_profit_r ASC NULLS LAST, is_trend NULLS LAST, is_range NULLS LAST,
                    is_high_vol NULLS LAST, is_low_vol NULLS LAST, is_breakout NULLS LAST,
                    is_pullback NULLS LAST) AS position
  FROM (
    SELECT e.symbol, e.strategy_version, r.is_trend, r.is_range, r.is_high_vol, r.is_low_vol,
           r.is_breakout, r.is_pullback, {_RESULTS}
    FROM current_exits e LEFT JOIN regimes r ON r.ticket = e.ticket
    WHERE e.test_type IN ('FORWARD', 'LIVE')
    GROUP BY ALL))
WHERE position <= 20"""

EXIT_REASON_BREAKDOWN_SQL = with_ctes(CURRENT_EXITS_CTE) + f"""
SELECT symbol, strategy_version, exit_reason, {_RESULTS}
FROM current_exits WHERE test_type IN ('FORWARD', 'LIVE')
GROUP BY symbol, strategy_version, exit_reason"""
