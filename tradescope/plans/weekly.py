"""Weekly pattern rankings and trade examples per (symbol, week).

A week ends on a Sunday; every exit belongs to exactly one week, the Sunday on
or after its UTC exit date, so weeks are an ordinary grouping column rather
than a range join.

Pattern families group the week's exits by a property of the trade's setup,
its regime readings or its order diagnostics. Readings and diagnostics are
many per trade: they are counted per (trade key, pattern) first and the
counts weight the exit's figures, which equals the row-per-match join without
building it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions import metrics as M
from tradescope.functions.labels import flag_text
from tradescope.plans.enrichment import TRADE_STAR_ENRICHMENT_CTE, enrich_exits
from tradescope.plans.execution import reason_counts
from tradescope.plans.facts_sql import (
    CURRENT_EXITS_CTE, DIAGNOSTICS_CTE, REGIMES_CTE, SETUPS_CTE, winrate_sql, with_ctes)
from tradescope.plans.ingest import FactSet

WEEK_KEY = ["symbol", "report_date"]
PATTERN_COLUMNS = ["symbol", "report_date", "analysis_type", "pattern_name", "pattern_value", "trades",
                   "winners", "losers", "total_profit", "avg_profit", "avg_profit_r", "winrate", "rank"]

CONFLUENCE_FLAGS = [("volume", "volume_pass"), ("htf", "htf_aligned"), ("m15", "m15_aligned"),
                    ("bos", "bos_pass"), ("atr", "atr_pass"), ("ranging", "ranging_market")]
REGIME_FLAGS = [("trend", "is_trend"), ("range", "is_range"), ("high_vol", "is_high_vol"),
                ("low_vol", "is_low_vol"), ("breakout", "is_breakout"), ("pullback", "is_pullback")]


def week_ending(date_col: Column) -> Column:
    """The Sunday on or after a date."""
    return F.next_day(F.date_sub(date_col, 1), "Sun")


def week_exits(exits: DataFrame) -> DataFrame:
    return exits.withColumn("report_date", week_ending(F.to_date("exit_time")))


def pattern_text(pairs: list[tuple[str, str]]) -> Column:
    parts = []
    for i, (label, col) in enumerate(pairs):
        parts += [F.lit(("" if i == 0 else ", ") + label + "="), flag_text(F.col(col))]
    return F.concat(*parts)


def _weighted(joined: DataFrame, patterns: dict[str, Column], distinct_tickets: bool = False) -> DataFrame:
    """Figures per (symbol, week, pattern) over rows weighted by ``_w``, for
    each family of ``patterns``; all families come from the one joined input."""
    p, r, w = F.col("profit"), F.col("profit_r"), F.col("_w")
    if distinct_tickets:
        counts = [F.count_distinct("ticket").alias("_trades"),
                  F.count_distinct(F.when(p > 0, F.col("ticket"))).alias("_winners"),
                  F.count_distinct(F.when(p < 0, F.col("ticket"))).alias("_losers")]
    else:
        counts = [F.sum(w).alias("_trades"),
                  F.coalesce(F.sum(F.when(p > 0, w)), F.lit(0)).alias("_winners"),
                  F.coalesce(F.sum(F.when(p < 0, w)), F.lit(0)).alias("_losers")]
    named = F.array(*[F.struct(F.lit(family).alias("analysis_type"), name.alias("pattern_name"))
                      for family, name in patterns.items()])
    grouped = (joined.select("*", F.inline(named))
               .groupBy(*WEEK_KEY, "analysis_type", "pattern_name")
               .agg(*counts, F.sum(w).alias("_rows"), F.sum(p * w).alias("_sum"), F.sum(r * w).alias("_sum_r")))
    return grouped.select(
        *WEEK_KEY, "analysis_type", "pattern_name",
        F.lit(None).cast("string").alias("pattern_value"),
        F.col("_trades").cast("int").alias("trades"),
        F.col("_winners").cast("int").alias("winners"),
        F.col("_losers").cast("int").alias("losers"),
        F.col("_sum").cast("decimal(28,2)").alias("total_profit"),
        M.mean("_sum", "_rows").alias("avg_profit"),
        M.mean("_sum_r", "_rows").alias("avg_profit_r"),
        M.percent("_winners", "_trades").alias("winrate"))


def ranked(patterns: DataFrame) -> DataFrame:
    w = Window.partitionBy(*WEEK_KEY, "analysis_type").orderBy(
        F.col("total_profit").desc(), F.col("winrate").desc(), F.col("trades").desc())
    return patterns.withColumn("rank", F.rank().over(w)).select(*PATTERN_COLUMNS)


SETUP_PATTERNS = ("CONFLUENCE_COMBO", "SESSION", "HOUR")


def setup_patterns(weeks: DataFrame, setups: DataFrame, *families: str) -> DataFrame:
    """The given families among SETUP_PATTERNS, all from one join of trades with their setups."""
    names = {"CONFLUENCE_COMBO": pattern_text(CONFLUENCE_FLAGS), "SESSION": F.col("session"),
             "HOUR": F.col("hour").cast("string")}
    side = setups.filter(F.col("ticket").isNotNull()).select(
        *S.KEY4, "session", "hour", *[c for _, c in CONFLUENCE_FLAGS])
    joined = weeks.join(side, S.KEY4, "inner").withColumn("_w", F.lit(1))
    return _weighted(joined, {family: names[family] for family in families})


def regime_patterns(weeks: DataFrame, regimes: DataFrame) -> DataFrame:
    flags = [c for _, c in REGIME_FLAGS]
    combos = (regimes.filter(F.col("ticket").isNotNull())
              .groupBy(*S.KEY4, *flags).agg(F.count(F.lit(1)).alias("_w")))
    return _weighted(weeks.join(combos, S.KEY4, "inner"), {"REGIME": pattern_text(REGIME_FLAGS)})


def execution_patterns(weeks: DataFrame, diagnostics: DataFrame) -> DataFrame:
    joined = weeks.join(reason_counts(diagnostics), S.KEY4, "inner")
    return _weighted(joined, {"EXECUTION": F.col("execution_reason")}, distinct_tickets=True)


def weekly_pattern_rankings_of(exits, setups, regimes, diagnostics) -> DataFrame:
    weeks = week_exits(exits)
    return ranked(setup_patterns(weeks, setups, *SETUP_PATTERNS)
                  .unionByName(regime_patterns(weeks, regimes))
                  .unionByName(execution_patterns(weeks, diagnostics)))


def weekly_confluence_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly results grouped by the six setup confluence flags, ranked."""
    f = FactSet(spark, folder)
    return ranked(setup_patterns(week_exits(f.exits), f.setups, "CONFLUENCE_COMBO"))


def weekly_session_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly results grouped by setup session, ranked."""
    f = FactSet(spark, folder)
    return ranked(setup_patterns(week_exits(f.exits), f.setups, "SESSION"))


def weekly_hour_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly results grouped by setup hour, ranked."""
    f = FactSet(spark, folder)
    return ranked(setup_patterns(week_exits(f.exits), f.setups, "HOUR"))


def weekly_regime_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly results grouped by six regime flags, ranked."""
    f = FactSet(spark, folder)
    return ranked(regime_patterns(week_exits(f.exits), f.regimes))


def weekly_execution_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly results grouped by execution reason, ranked."""
    f = FactSet(spark, folder)
    return ranked(execution_patterns(week_exits(f.exits), f.diagnostics))


def weekly_pattern_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """All five weekly pattern families together, each ranked within its family."""
    f = FactSet(spark, folder)
    return weekly_pattern_rankings_of(f.exits, f.setups, f.regimes, f.diagnostics)


# --- trade examples ---------------------------------------------------------------

EXAMPLE_COLUMNS = [
    "report_date", "symbol", "trade_group", "example_rank", "ticket", "test_type", "strategy_version",
    "direction", "profit", "profit_r", "exit_reason", "volume_ratio", "htf_aligned", "m15_aligned",
    "bos_pass", "atr_pass", "ranging_market", "session", "hour", "is_trend", "is_range", "is_high_vol",
    "is_low_vol", "is_breakout", "spread_pips", "slippage_pips", "execution_problem",
    "execution_error_message",
]


def weekly_trade_examples_of(exits, setups, regimes, diagnostics, per_group: int = 20) -> DataFrame:
    """The best winners and worst losers of each (symbol, week).

    The top-k is taken on the exits alone (a per-group limit that Spark applies
    before the shuffle), and only the chosen trades are enriched.
    """
    weeks = week_exits(exits).filter(F.col("profit") != 0).withColumn(
        "trade_group", F.when(F.col("profit") > 0, F.lit("WINNER")).otherwise(F.lit("LOSER")))
    order = (F.when(F.col("trade_group") == "WINNER", -F.col("profit")).otherwise(F.col("profit")))
    w = Window.partitionBy(*WEEK_KEY, "trade_group").orderBy(
        order.asc(), F.col("ticket").asc(), F.col("test_type").asc(), F.col("strategy_version").asc())
    top = weeks.withColumn("example_rank", F.row_number().over(w)).filter(F.col("example_rank") <= per_group)
    chosen = top.select(*S.EXIT_COLUMNS, "report_date", "trade_group", "example_rank")
    enriched = enrich_exits(chosen, setups, regimes, diagnostics)
    return enriched.select(*[F.col(c).cast("int").alias(c) if c == "example_rank" else F.col(c)
                             for c in EXAMPLE_COLUMNS])


def weekly_trade_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best winners and 20 worst losers of each symbol-week, enriched."""
    f = FactSet(spark, folder)
    return weekly_trade_examples_of(f.exits, f.setups, f.regimes, f.diagnostics)


# --- reference SQL (DuckDB) --------------------------------------------------------

_WEEK_EXITS = """
week_exits AS (
  SELECT *, CAST(exit_date + ((7 - dayofweek(exit_date)) % 7) * INTERVAL 1 DAY AS DATE) AS report_date
  FROM current_exits
)"""

_KEY_MATCH = """ON x.ticket = e.ticket AND x.symbol = e.symbol AND x.test_type = e.test_type
   AND x.strategy_version = e.strategy_version"""


def _family_sql(analysis_type: str, side: str, name_sql: str, distinct: bool = False) -> str:
    if distinct:
        counts = ("CAST(count(DISTINCT e.ticket) AS INT) AS trades, "
                  "CAST(count(DISTINCT e.ticket) FILTER (WHERE e.profit > 0) AS INT) AS winners, "
                  "CAST(count(DISTINCT e.ticket) FILTER (WHERE e.profit < 0) AS INT) AS losers")
        rate = winrate_sql("count(DISTINCT e.ticket) FILTER (WHERE e.profit > 0)", "count(DISTINCT e.ticket)")
    else:
        counts = ("CAST(count(*) AS INT) AS trades, "
                  "CAST(count(*) FILTER (WHERE e.profit > 0) AS INT) AS winners, "
                  "CAST(count(*) FILTER (WHERE e.profit < 0) AS INT) AS losers")
        rate = winrate_sql("count(*) FILTER (WHERE e.profit > 0)", "count(*)")
    return f"""
  SELECT e.symbol, e.report_date, '{analysis_type}' AS analysis_type, {name_sql} AS pattern_name,
         CAST(NULL AS VARCHAR) AS pattern_value, {counts},
         CAST(sum(e.profit) AS DECIMAL(28,2)) AS total_profit,
         CAST(sum(e.profit) AS DOUBLE) / count(*) AS avg_profit,
         CAST(sum(e.profit_r) AS DOUBLE) / count(*) AS avg_profit_r,
         {rate} AS winrate
  FROM week_exits e JOIN {side} x {_KEY_MATCH}
  GROUP BY e.symbol, e.report_date, {name_sql}"""


def _tf(col: str) -> str:
    return f"CASE WHEN x.{col} THEN 't' ELSE 'f' END"


_CONFLUENCE_NAME = ("concat('volume=', " + _tf("volume_pass") + ", ', htf=', " + _tf("htf_aligned")
                    + ", ', m15=', " + _tf("m15_aligned") + ", ', bos=', " + _tf("bos_pass")
                    + ", ', atr=', " + _tf("atr_pass") + ", ', ranging=', " + _tf("ranging_market") + ")")
_REGIME_NAME = ("concat('trend=', " + _tf("is_trend") + ", ', range=', " + _tf("is_range")
                + ", ', high_vol=', " + _tf("is_high_vol") + ", ', low_vol=', " + _tf("is_low_vol")
                + ", ', breakout=', " + _tf("is_breakout") + ", ', pullback=', " + _tf("is_pullback") + ")")

_RANK = """
SELECT *, CAST(rank() OVER (PARTITION BY symbol, report_date, analysis_type
                            ORDER BY total_profit DESC, winrate DESC, trades DESC) AS INT) AS rank
FROM families"""

_FAMILIES = {
    "CONFLUENCE_COMBO": _family_sql("CONFLUENCE_COMBO", "setups", _CONFLUENCE_NAME),
    "SESSION": _family_sql("SESSION", "setups", "x.session"),
    "HOUR": _family_sql("HOUR", "setups", "CAST(x.hour AS VARCHAR)"),
    "REGIME": _family_sql("REGIME", "regimes", _REGIME_NAME),
    "EXECUTION": _family_sql("EXECUTION", "labelled_diagnostics", "x.execution_reason", distinct=True),
}
_WEEK_CTES = (CURRENT_EXITS_CTE, SETUPS_CTE, REGIMES_CTE, DIAGNOSTICS_CTE, _WEEK_EXITS)


def _weekly_sql(*types: str) -> str:
    union = "\n  UNION ALL".join(_FAMILIES[t] for t in types)
    return with_ctes(*_WEEK_CTES, f"\nfamilies AS ({union}\n)") + _RANK


WEEKLY_CONFLUENCE_PATTERNS_SQL = _weekly_sql("CONFLUENCE_COMBO")
WEEKLY_SESSION_PATTERNS_SQL = _weekly_sql("SESSION")
WEEKLY_HOUR_PATTERNS_SQL = _weekly_sql("HOUR")
WEEKLY_REGIME_PATTERNS_SQL = _weekly_sql("REGIME")
WEEKLY_EXECUTION_PATTERNS_SQL = _weekly_sql("EXECUTION")
WEEKLY_PATTERN_RANKINGS_SQL = _weekly_sql("CONFLUENCE_COMBO", "SESSION", "HOUR", "REGIME", "EXECUTION")

WEEKLY_TRADE_EXAMPLES_SQL = with_ctes(CURRENT_EXITS_CTE, SETUPS_CTE, REGIMES_CTE, DIAGNOSTICS_CTE,
                                      TRADE_STAR_ENRICHMENT_CTE, """
grouped AS (
  SELECT *, CAST(exit_date + ((7 - dayofweek(exit_date)) % 7) * INTERVAL 1 DAY AS DATE) AS report_date,
         CASE WHEN profit > 0 THEN 'WINNER' ELSE 'LOSER' END AS trade_group
  FROM enriched WHERE profit <> 0
)""") + """
SELECT report_date, symbol, trade_group, CAST(example_rank AS INT) AS example_rank, ticket, test_type,
       strategy_version, direction, profit, profit_r, exit_reason, volume_ratio, htf_aligned, m15_aligned,
       bos_pass, atr_pass, ranging_market, session, hour, is_trend, is_range, is_high_vol, is_low_vol,
       is_breakout, spread_pips, slippage_pips, execution_problem, execution_error_message
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, report_date, trade_group
        ORDER BY CASE WHEN trade_group = 'WINNER' THEN -profit ELSE profit END, ticket, test_type,
                 strategy_version) AS example_rank FROM grouped)
WHERE example_rank <= 20"""
