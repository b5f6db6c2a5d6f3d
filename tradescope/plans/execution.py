"""Execution-quality jobs over order diagnostics.

Diagnostics are many per trade. The rankings that weight a trade by its number
of diagnostics first count diagnostics per (trade key, execution reason) and
join those counts one-to-one onto the exits; sums are then weighted by the
count. The result equals joining every diagnostic row to its exit, without
ever materialising that fan-out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions import metrics as M
from tradescope.functions.labels import execution_reason
from tradescope.operators.dedupe import latest_per_key
from tradescope.plans.facts_sql import CURRENT_EXITS_CTE, DIAGNOSTICS_CTE, winrate_sql, with_ctes
from tradescope.plans.ingest import FactSet

RANK_KEY = ["symbol", "report_date"]


def label_diagnostics(diagnostics: DataFrame) -> DataFrame:
    return diagnostics.select("msg_id", "ticket", "symbol", "test_type", "strategy_version",
                              "diagnostic_time", execution_reason().alias("execution_reason"))


def execution_reason_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each diagnostic with its execution reason."""
    return label_diagnostics(FactSet(spark, folder).diagnostics)


def reason_counts(diagnostics: DataFrame) -> DataFrame:
    """Diagnostics per (trade key, execution reason)."""
    return (label_diagnostics(diagnostics).filter(F.col("ticket").isNotNull())
            .groupBy(*S.KEY4, "execution_reason").agg(F.count(F.lit(1)).alias("_w")))


def _ranked(grouped: DataFrame) -> DataFrame:
    w = Window.partitionBy(*RANK_KEY).orderBy(F.col("effectiveness_score").desc())
    return grouped.withColumn("rank", F.rank().over(w))


RANKING_COLUMNS = ["symbol", "report_date", "execution_reason", "trades", "total_profit",
                   "avg_profit", "winrate", "profit_factor", "effectiveness_score", "rank"]


def execution_reason_ranking_of(exits: DataFrame, diagnostics: DataFrame) -> DataFrame:
    """Rank reasons per (symbol, exit date); a trade with n diagnostics of a
    reason adds its profit n times, but counts once as a trade."""
    joined = (exits.withColumn("report_date", F.to_date("exit_time"))
              .join(reason_counts(diagnostics), S.KEY4, "inner"))
    p, w = F.col("profit"), F.col("_w")
    grouped = (joined.groupBy(*RANK_KEY, "execution_reason")
               .agg(F.count_distinct("ticket").alias("_trades"),
                    F.count_distinct(F.when(p > 0, F.col("ticket"))).alias("_win_tickets"),
                    F.sum(w).alias("_rows"),
                    F.sum(p * w).alias("_sum"),
                    F.sum(F.when(p > 0, p * w)).alias("_gw"),
                    F.sum(F.when(p < 0, p * w)).alias("_gl"),
                    F.count_if(p > 0).alias("_nw"),
                    F.count_if(p < 0).alias("_nl")))
    return _finish_ranking(grouped, "_win_tickets")


def _finish_ranking(grouped: DataFrame, wins_col: str) -> DataFrame:
    scored = grouped.select(
        *RANK_KEY, "execution_reason",
        F.col("_trades").cast("int").alias("trades"),
        F.col("_sum").cast("decimal(28,2)").alias("total_profit"),
        M.mean("_sum", "_rows").alias("avg_profit"),
        M.percent(wins_col, "_trades").alias("winrate"),
        M.profit_factor_or_zero("_gw", "_gl", F.col("_nw") > 0, F.col("_nl") > 0).alias("profit_factor"),
    )
    scored = scored.withColumn("effectiveness_score",
                               M.effectiveness_score("avg_profit", "trades", "execution_reason"))
    return _ranked(scored).select(*RANKING_COLUMNS)


def execution_reason_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Execution reasons ranked by how much they hurt each day's trades."""
    f = FactSet(spark, folder)
    return execution_reason_ranking_of(f.exits, f.diagnostics)


def latest_diagnostics(diagnostics: DataFrame) -> DataFrame:
    """Per trade key: its latest diagnostic (diagnostic_time, then msg_id) and
    how many diagnostics it has."""
    rest = [c for c in diagnostics.columns if c not in S.KEY4]
    order = ["diagnostic_time", "msg_id"]
    row = F.struct(*order, *[c for c in rest if c not in order])
    picked = (diagnostics.filter(F.col("ticket").isNotNull()).groupBy(*S.KEY4)
              .agg(F.max(row).alias("_row"), F.count(F.lit(1)).alias("diagnostic_count")))
    return picked.select(*S.KEY4, *[F.col("_row")[c].alias(c) for c in rest], "diagnostic_count")


def execution_reason_ranking_per_trade_of(exits: DataFrame, diagnostics: DataFrame) -> DataFrame:
    """Ranking where each trade counts once, through its latest diagnostic."""
    keyed = label_diagnostics(diagnostics).filter(F.col("ticket").isNotNull())
    labelled = latest_per_key(keyed, S.KEY4, ["diagnostic_time", "msg_id"]).select(*S.KEY4, "execution_reason")
    joined = exits.withColumn("report_date", F.to_date("exit_time")).join(labelled, S.KEY4, "inner")
    p = F.col("profit")
    grouped = (joined.groupBy(*RANK_KEY, "execution_reason")
               .agg(F.count(F.lit(1)).alias("_trades"),
                    F.count_if(p > 0).alias("_nw"),
                    F.count_if(p < 0).alias("_nl"),
                    F.count(F.lit(1)).alias("_rows"),
                    F.sum(p).alias("_sum"),
                    F.sum(F.when(p > 0, p)).alias("_gw"),
                    F.sum(F.when(p < 0, p)).alias("_gl")))
    return _finish_ranking(grouped, "_nw")


def execution_reason_ranking_per_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Execution-reason ranking counting each trade once, by its latest diagnostic."""
    f = FactSet(spark, folder)
    return execution_reason_ranking_per_trade_of(f.exits, f.diagnostics)


def execution_summary_before(diagnostics: DataFrame, instant) -> DataFrame:
    """Per symbol with any diagnostic: spread, spike and error figures of the
    seven days up to ``instant`` (exclusive start, inclusive end)."""
    t = instant if not isinstance(instant, (str, dt.datetime)) else F.lit(instant).cast("timestamp")
    ts = F.col("diagnostic_time")
    inside = (ts > t - F.expr("INTERVAL 7 DAYS")) & (ts <= t)
    grouped = (diagnostics.groupBy("symbol")
               .agg(F.avg(F.when(inside, F.col("spread_pips"))).alias("_avg"),
                    F.max(F.when(inside, F.col("spread_pips"))).alias("_max"),
                    F.count_if(inside & F.col("spread_spike")).alias("_spikes"),
                    F.count_if(inside & F.col("execution_problem")).alias("_errors")))
    return grouped.select(
        "symbol",
        F.coalesce("_avg", F.lit(0.0)).alias("avg_spread"),
        F.coalesce("_max", F.lit(0.0)).alias("max_spread"),
        F.col("_spikes").cast("int").alias("spread_spikes"),
        F.col("_errors").cast("int").alias("execution_errors"))


def latest_diagnostic_instant(diagnostics: DataFrame):
    """The newest diagnostic time, as a scalar subquery (no driver round trip)."""
    return diagnostics.select(F.max("diagnostic_time")).scalar()


def execution_7day_summary(spark: SparkSession, folder: str, instant=None) -> DataFrame:
    """Seven-day execution figures per symbol. ``instant`` defaults to the
    newest diagnostic time in the data, i.e. the figures as of the last reading."""
    diags = FactSet(spark, folder).diagnostics
    t = instant if instant is not None else latest_diagnostic_instant(diags)
    return execution_summary_before(diags, t)


PROBLEM_GROUP = ["event_type", "execution_problem", "entry_problem", "execution_error_message"]


def execution_problem_breakdown_of(diagnostics: DataFrame, top: int = 20) -> DataFrame:
    fwd = diagnostics.filter(F.col("test_type").isin(S.FORWARD_TYPES))
    grouped = (fwd.groupBy("symbol", "strategy_version", *PROBLEM_GROUP)
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.avg("spread_pips").alias("avg_spread"),
                    F.avg("slippage_pips").alias("avg_slippage")))
    w = Window.partitionBy("symbol", "strategy_version").orderBy(
        F.col("_n").desc(), *[F.col(c).asc_nulls_first() for c in PROBLEM_GROUP])
    ranked = grouped.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= top)
    return ranked.select("symbol", "strategy_version", F.col("position").cast("int"), *PROBLEM_GROUP,
                         F.col("_n").cast("int").alias("diagnostics"), "avg_spread", "avg_slippage")


def execution_problem_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent forward/live diagnostic kinds per symbol and version."""
    return execution_problem_breakdown_of(FactSet(spark, folder).diagnostics)


# --- reference SQL (DuckDB) --------------------------------------------------------

EXECUTION_REASON_LABEL_SQL = with_ctes(DIAGNOSTICS_CTE) + """
SELECT msg_id, ticket, symbol, test_type, strategy_version, diagnostic_time, execution_reason
FROM labelled_diagnostics"""

_SCORED_CTE = """
scored AS (
  SELECT *, abs(least(avg_profit, 0)) * ln(trades + 1)
              * CASE WHEN execution_reason = 'NORMAL_EXECUTION' THEN 0.5 ELSE 1.0 END AS effectiveness_score
  FROM grouped
)"""

_RANKING_SELECT = """
SELECT symbol, report_date, execution_reason, trades, total_profit, avg_profit, winrate, profit_factor,
       effectiveness_score,
       CAST(rank() OVER (PARTITION BY symbol, report_date ORDER BY effectiveness_score DESC) AS INT) AS rank
FROM scored"""

EXECUTION_REASON_RANKING_SQL = with_ctes(CURRENT_EXITS_CTE, DIAGNOSTICS_CTE, f"""
joined AS (
  SELECT e.symbol, e.exit_date AS report_date, e.ticket, e.profit, d.execution_reason
  FROM current_exits e JOIN labelled_diagnostics d
    ON d.ticket = e.ticket AND d.symbol = e.symbol AND d.test_type = e.test_type
   AND d.strategy_version = e.strategy_version
),
grouped AS (
  SELECT symbol, report_date, execution_reason,
         CAST(count(DISTINCT ticket) AS INT) AS trades,
         CAST(sum(profit) AS DECIMAL(28,2)) AS total_profit,
         CAST(sum(profit) AS DOUBLE) / count(*) AS avg_profit,
         {winrate_sql("count(DISTINCT ticket) FILTER (WHERE profit > 0)", "count(DISTINCT ticket)")} AS winrate,
         CASE WHEN count(*) FILTER (WHERE profit < 0) = 0 OR count(*) FILTER (WHERE profit > 0) = 0 THEN 0.0
              ELSE CAST(sum(profit) FILTER (WHERE profit > 0) AS DOUBLE)
                   / abs(CAST(sum(profit) FILTER (WHERE profit < 0) AS DOUBLE)) END AS profit_factor
  FROM joined GROUP BY symbol, report_date, execution_reason
)""", _SCORED_CTE) + _RANKING_SELECT

EXECUTION_REASON_RANKING_PER_TRADE_SQL = with_ctes(CURRENT_EXITS_CTE, DIAGNOSTICS_CTE, f"""
latest AS (
  SELECT * FROM labelled_diagnostics
  QUALIFY row_number() OVER (PARTITION BY ticket, symbol, test_type, strategy_version
                             ORDER BY diagnostic_time DESC, msg_id DESC) = 1
),
joined AS (
  SELECT e.symbol, e.exit_date AS report_date, e.ticket, e.profit, d.execution_reason
  FROM current_exits e JOIN latest d
    ON d.ticket = e.ticket AND d.symbol = e.symbol AND d.test_type = e.test_type
   AND d.strategy_version = e.strategy_version
),
grouped AS (
  SELECT symbol, report_date, execution_reason,
         CAST(count(*) AS INT) AS trades,
         CAST(sum(profit) AS DECIMAL(28,2)) AS total_profit,
         CAST(sum(profit) AS DOUBLE) / count(*) AS avg_profit,
         {winrate_sql("count(*) FILTER (WHERE profit > 0)", "count(*)")} AS winrate,
         CASE WHEN count(*) FILTER (WHERE profit < 0) = 0 OR count(*) FILTER (WHERE profit > 0) = 0 THEN 0.0
              ELSE CAST(sum(profit) FILTER (WHERE profit > 0) AS DOUBLE)
                   / abs(CAST(sum(profit) FILTER (WHERE profit < 0) AS DOUBLE)) END AS profit_factor
  FROM joined GROUP BY symbol, report_date, execution_reason
)""", _SCORED_CTE) + _RANKING_SELECT

# The instant defaults to the newest accepted diagnostic time.
EXECUTION_7DAY_SUMMARY_SQL = with_ctes(DIAGNOSTICS_CTE, """
t AS (SELECT max(diagnostic_time) AS at FROM diagnostics)""") + """
SELECT d.symbol,
       coalesce(avg(d.spread_pips) FILTER (WHERE d.diagnostic_time > t.at - INTERVAL 7 DAY AND d.diagnostic_time <= t.at), 0) AS avg_spread,
       coalesce(max(d.spread_pips) FILTER (WHERE d.diagnostic_time > t.at - INTERVAL 7 DAY AND d.diagnostic_time <= t.at), 0) AS max_spread,
       CAST(count(*) FILTER (WHERE d.spread_spike AND d.diagnostic_time > t.at - INTERVAL 7 DAY AND d.diagnostic_time <= t.at) AS INT) AS spread_spikes,
       CAST(count(*) FILTER (WHERE d.execution_problem AND d.diagnostic_time > t.at - INTERVAL 7 DAY AND d.diagnostic_time <= t.at) AS INT) AS execution_errors
FROM diagnostics d, t GROUP BY d.symbol"""

EXECUTION_PROBLEM_BREAKDOWN_SQL = with_ctes(DIAGNOSTICS_CTE, """
grouped AS (
  SELECT symbol, strategy_version, event_type, execution_problem, entry_problem, execution_error_message,
         count(*) AS n, avg(spread_pips) AS avg_spread, avg(slippage_pips) AS avg_slippage
  FROM diagnostics WHERE test_type IN ('FORWARD', 'LIVE')
  GROUP BY ALL
)""") + """
SELECT symbol, strategy_version, CAST(position AS INT) AS position, event_type, execution_problem,
       entry_problem, execution_error_message, CAST(n AS INT) AS diagnostics, avg_spread, avg_slippage
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, strategy_version
        ORDER BY n DESC, event_type, execution_problem, entry_problem, execution_error_message) AS position
      FROM grouped)
WHERE position <= 20"""
