"""Market-phase profiles: what the market looked like while a strategy traded.

A profile summarises the closed trades of one (symbol, period, test type,
version) over the rows of exits left-joined to their setups, regime readings
and diagnostics (one row per combination). Instead of building that cross
product per trade, each side is folded to per-trade counts and sums first;
a trade then stands for setups x readings x diagnostics rows (each at least 1),
and every share, mean and total is the weighted sum of its per-trade parts.
The result is the same as the cross product but costs one row per trade.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions import metrics as M
from tradescope.functions.labels import phase_label
from tradescope.plans.facts_sql import (
    CURRENT_EXITS_CTE, DIAGNOSTICS_CTE, REGIMES_CTE, SETUPS_CTE, winrate_sql, with_ctes)
from tradescope.plans.ingest import FactSet
from tradescope.plans.requests import validate_profile_requests
from tradescope.sinks.tables import replace_by_key

PROFILE_KEY = ["symbol", "profile_start", "profile_end", "test_type", "strategy_version"]
PROFILE_COLUMNS = [
    "symbol", "profile_start", "profile_end", "test_type", "strategy_version", "trades",
    "trend_ratio", "range_ratio", "high_vol_ratio", "low_vol_ratio", "breakout_ratio",
    "pullback_ratio", "avg_atr_ratio", "avg_trend_strength", "avg_volume_ratio", "avg_spread",
    "avg_slippage", "winrate", "profit_factor", "total_profit", "avg_profit", "avg_profit_r",
    "phase_label",
]
RATIO_FLAGS = [("trend_ratio", "is_trend"), ("range_ratio", "is_range"), ("high_vol_ratio", "is_high_vol"),
               ("low_vol_ratio", "is_low_vol"), ("breakout_ratio", "is_breakout"), ("pullback_ratio", "is_pullback")]
MIN_PROFILE_TRADES = 15


def _keyed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("ticket").isNotNull())


def setup_parts(setups: DataFrame) -> DataFrame:
    return (_keyed(setups).groupBy(*S.KEY4)
            .agg(F.count(F.lit(1)).alias("_s_n"), F.sum("volume_ratio").alias("_vol_sum"),
                 F.count("volume_ratio").alias("_vol_n")))


def regime_parts(regimes: DataFrame) -> DataFrame:
    return (_keyed(regimes).groupBy(*S.KEY4)
            .agg(F.count(F.lit(1)).alias("_r_n"),
                 *[F.count_if(F.col(flag)).alias(f"_{name}") for name, flag in RATIO_FLAGS],
                 F.sum("atr_ratio").alias("_atr_sum"), F.count("atr_ratio").alias("_atr_n"),
                 F.sum("ma_distance_atr_ratio").alias("_ma_sum"), F.count("ma_distance_atr_ratio").alias("_ma_n")))


def diagnostic_parts(diagnostics: DataFrame) -> DataFrame:
    return (_keyed(diagnostics).groupBy(*S.KEY4)
            .agg(F.count(F.lit(1)).alias("_d_n"),
                 F.sum("spread_pips").alias("_spread_sum"), F.count("spread_pips").alias("_spread_n"),
                 F.sum("slippage_pips").alias("_slip_sum"), F.count("slippage_pips").alias("_slip_n")))


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _avg_or_zero(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("double") / n.cast("double")).otherwise(F.lit(0.0))


def build_profiles(requested: DataFrame, setups: DataFrame, regimes: DataFrame,
                   diagnostics: DataFrame, min_trades: int = MIN_PROFILE_TRADES) -> DataFrame:
    """Profiles of requested exits; ``requested`` holds exit columns plus the
    profile key columns (profile_start, profile_end, and the exit's own
    symbol, test_type and strategy_version)."""
    star = (requested.join(setup_parts(setups), S.KEY4, "left")
            .join(regime_parts(regimes), S.KEY4, "left")
            .join(diagnostic_parts(diagnostics), S.KEY4, "left"))
    s = F.greatest(_z("_s_n"), F.lit(1))
    r = F.greatest(_z("_r_n"), F.lit(1))
    d = F.greatest(_z("_d_n"), F.lit(1))
    rows = s * r * d
    p = F.col("profit")
    weighted = star.select(
        *PROFILE_KEY, p.alias("profit"),
        rows.alias("_rows"),
        (p * rows).alias("_p"), (F.col("profit_r") * rows).alias("_pr"),
        *[(_z(f"_{name}") * s * d).alias(f"_{name}") for name, _ in RATIO_FLAGS],
        (_z("_atr_sum") * s * d).alias("_atr_sum"), (_z("_atr_n") * s * d).alias("_atr_n"),
        (_z("_ma_sum") * s * d).alias("_ma_sum"), (_z("_ma_n") * s * d).alias("_ma_n"),
        (_z("_vol_sum") * r * d).alias("_vol_sum"), (_z("_vol_n") * r * d).alias("_vol_n"),
        (_z("_spread_sum") * s * r).alias("_spread_sum"), (_z("_spread_n") * s * r).alias("_spread_n"),
        (_z("_slip_sum") * s * r).alias("_slip_sum"), (_z("_slip_n") * s * r).alias("_slip_n"),
    )
    sums = ["_rows", *[f"_{n}" for n, _ in RATIO_FLAGS], "_atr_sum", "_atr_n", "_ma_sum", "_ma_n",
            "_vol_sum", "_vol_n", "_spread_sum", "_spread_n", "_slip_sum", "_slip_n", "_p", "_pr"]
    grouped = (weighted.groupBy(*PROFILE_KEY)
               .agg(F.count(F.lit(1)).alias("_trades"),
                    *[F.sum(c).alias(c) for c in sums],
                    F.sum(F.when(F.col("_p") > 0, F.col("_p"))).alias("_gw"),
                    F.sum(F.when(F.col("_p") < 0, F.col("_p"))).alias("_gl"),
                    F.count_if(F.col("profit") > 0).alias("_nw"),
                    F.count_if(F.col("profit") < 0).alias("_nl"))
               .filter(F.col("_trades") >= min_trades))
    n = F.col("_rows").cast("double")
    ratios = {name: F.col(f"_{name}").cast("double") / n for name, _ in RATIO_FLAGS}
    out = grouped.select(
        *PROFILE_KEY,
        F.col("_trades").cast("int").alias("trades"),
        *[ratios[name].alias(name) for name, _ in RATIO_FLAGS],
        _avg_or_zero(F.col("_atr_sum"), F.col("_atr_n")).alias("avg_atr_ratio"),
        _avg_or_zero(F.col("_ma_sum"), F.col("_ma_n")).alias("avg_trend_strength"),
        _avg_or_zero(F.col("_vol_sum"), F.col("_vol_n")).alias("avg_volume_ratio"),
        _avg_or_zero(F.col("_spread_sum"), F.col("_spread_n")).alias("avg_spread"),
        _avg_or_zero(F.col("_slip_sum"), F.col("_slip_n")).alias("avg_slippage"),
        M.percent("_nw", "_trades").alias("winrate"),
        M.profit_factor("_gw", "_gl", F.col("_nw") > 0, F.col("_nl") > 0).alias("profit_factor"),
        F.col("_p").cast("decimal(28,2)").alias("total_profit"),
        M.mean("_p", "_rows").alias("avg_profit"),
        M.mean("_pr", "_rows").alias("avg_profit_r"),
    )
    return out.withColumn("phase_label", phase_label(
        F.col("trend_ratio"), F.col("range_ratio"), F.col("high_vol_ratio"),
        F.col("low_vol_ratio"), F.col("breakout_ratio"))).select(*PROFILE_COLUMNS)


def quarterly_requests(exits: DataFrame) -> DataFrame:
    start = F.trunc(F.to_date("exit_time"), "quarter")
    return (exits.filter(F.col("test_type").isin("BACKTEST", "FORWARD", "LIVE"))
            .withColumn("profile_start", start)
            .withColumn("profile_end", F.date_sub(F.add_months(start, 3), 1)))


def market_phase_profiles_quarterly_of(exits, setups, regimes, diagnostics) -> DataFrame:
    return build_profiles(quarterly_requests(exits), setups, regimes, diagnostics)


def market_phase_profiles_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Market-phase profile per symbol, quarter, test type and version."""
    f = FactSet(spark, folder)
    return market_phase_profiles_quarterly_of(f.exits, f.setups, f.regimes, f.diagnostics)


def rolling_requests(exits: DataFrame, as_of, days: int = 30) -> DataFrame:
    d = F.lit(as_of).cast("date") if isinstance(as_of, (str, dt.date)) else as_of
    exit_date = F.to_date("exit_time")
    return (exits.filter((F.col("test_type") == "FORWARD") & (exit_date >= F.date_sub(d, days)) & (exit_date <= d))
            .withColumn("profile_start", F.date_sub(d, days))
            .withColumn("profile_end", d))


def latest_forward_exit_date(exits: DataFrame):
    """Newest UTC exit date of forward trades, as a scalar subquery."""
    return exits.filter(F.col("test_type") == "FORWARD").select(F.max(F.to_date("exit_time"))).scalar()


def rolling_forward_profile_of(exits, setups, regimes, diagnostics, as_of) -> DataFrame:
    return build_profiles(rolling_requests(exits, as_of), setups, regimes, diagnostics)


def rolling_forward_profile(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """31-day forward profile ending ``as_of`` (default: the newest forward exit date)."""
    f = FactSet(spark, folder)
    d = as_of if as_of is not None else latest_forward_exit_date(f.exits)
    return rolling_forward_profile_of(f.exits, f.setups, f.regimes, f.diagnostics, d)


def requested_phase_profiles(spark: SparkSession, folder: str, requests: DataFrame | None = None) -> DataFrame:
    """Profiles of requested symbols, periods, test types and versions.

    ``requests`` has the five key columns, dates as yyyy-MM-dd text; invalid
    ones give no row (``validate_profile_requests`` lists them). Without
    requests, every strategy run is profiled over its whole history.
    """
    f = FactSet(spark, folder)
    exits = f.exits.filter(F.col("test_type").isin("BACKTEST", "FORWARD", "LIVE"))
    run = ["symbol", "test_type", "strategy_version"]
    if requests is None:
        date = F.to_date("exit_time")
        wanted = exits.groupBy(*run).agg(F.min(date).alias("profile_start"), F.max(date).alias("profile_end"))
    else:
        wanted = validate_profile_requests(requests)[0].select(*PROFILE_KEY).distinct()
    asked = exits.join(wanted, run).filter(F.to_date("exit_time").between(F.col("profile_start"), F.col("profile_end")))
    return build_profiles(asked, f.setups, f.regimes, f.diagnostics)


def store_requested_profiles(spark: SparkSession, folder: str, requests: DataFrame, path: str) -> DataFrame:
    """Upsert the requested profiles into the table at ``path``; returns the rejected requests with their errors."""
    valid, rejected = validate_profile_requests(requests)
    replace_by_key(spark, requested_phase_profiles(spark, folder, requests), path, PROFILE_KEY, "profile_end",
                   cleared=valid.select(*PROFILE_KEY))
    return rejected


def latest_profile_of(profiles: DataFrame) -> DataFrame:
    """Per (symbol, version): the forward/live profile with the latest end;
    on equal ends a forward profile wins over a live one."""
    fwd = profiles.filter(F.col("test_type").isin(S.FORWARD_TYPES))
    rest = [c for c in PROFILE_COLUMNS if c not in ("symbol", "strategy_version", "profile_end")]
    picked = (fwd.groupBy("symbol", "strategy_version")
              .agg(F.max(F.struct("profile_end", (F.col("test_type") == "FORWARD").alias("_fwd"), *rest)).alias("_p")))
    return picked.select("symbol", "strategy_version",
                         *[F.col("_p")[c].alias(c) for c in ["profile_end", *rest]]).select(*PROFILE_COLUMNS)


def latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Newest forward/live profile per symbol and version."""
    return latest_profile_of(market_phase_profiles_quarterly(spark, folder))


DISTANCE_FEATURES = ["trend_ratio", "range_ratio", "high_vol_ratio", "low_vol_ratio", "breakout_ratio",
                     "avg_atr_ratio", "avg_trend_strength", "avg_volume_ratio"]
NEIGHBOUR_COLUMNS = ["symbol", "strategy_version", "neighbour_rank", "profile_start", "profile_end",
                     "phase_label", "trades", "winrate", "profit_factor", "total_profit", "avg_profit_r",
                     "similarity_distance"]


def similar_profiles_of(latest: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` back-test profiles of the same symbol and version nearest to
    the latest forward profile (Euclidean over unscaled features)."""
    ref = latest.select("symbol", "strategy_version", *[F.col(c).alias(f"_f_{c}") for c in DISTANCE_FEATURES])
    back = profiles.filter(F.col("test_type") == "BACKTEST")
    joined = back.join(ref, ["symbol", "strategy_version"], "inner")
    dist = F.sqrt(sum((F.col(c) - F.col(f"_f_{c}")) ** 2 for c in DISTANCE_FEATURES))
    w = Window.partitionBy("symbol", "strategy_version").orderBy(F.col("similarity_distance").asc(),
                                                                 F.col("profile_start").asc())
    ranked = (joined.withColumn("similarity_distance", dist)
              .withColumn("neighbour_rank", F.row_number().over(w))
              .filter(F.col("neighbour_rank") <= k))
    return ranked.select(*[F.col(c).cast("int").alias(c) if c == "neighbour_rank" else F.col(c)
                           for c in NEIGHBOUR_COLUMNS])


def similar_backtest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten back-test profiles nearest to each latest forward profile."""
    profiles = market_phase_profiles_quarterly(spark, folder)
    return similar_profiles_of(latest_profile_of(profiles), profiles)


# --- reference SQL (DuckDB) --------------------------------------------------------
# These build the literal row-per-combination join, as the profile is defined.

_PROFILE_SELECT = f"""
base AS (
  SELECT q.symbol, q.profile_start, q.profile_end, q.test_type, q.strategy_version, q.ticket,
         q.profit, q.profit_r, s.volume_ratio, r.is_trend, r.is_range, r.is_high_vol, r.is_low_vol,
         r.is_breakout, r.is_pullback, r.atr_ratio, r.ma_distance_atr_ratio, d.spread_pips, d.slippage_pips
  FROM requests q
  LEFT JOIN setups s ON s.ticket = q.ticket AND s.symbol = q.symbol AND s.test_type = q.test_type
   AND s.strategy_version = q.strategy_version
  LEFT JOIN regimes r ON r.ticket = q.ticket AND r.symbol = q.symbol AND r.test_type = q.test_type
   AND r.strategy_version = q.strategy_version
  LEFT JOIN diagnostics d ON d.ticket = q.ticket AND d.symbol = q.symbol AND d.test_type = q.test_type
   AND d.strategy_version = q.strategy_version
),
profiles AS (
  SELECT symbol, profile_start, profile_end, test_type, strategy_version,
         CAST(count(DISTINCT ticket) AS INT) AS trades,
         avg(CASE WHEN coalesce(is_trend, false) THEN 1.0 ELSE 0.0 END) AS trend_ratio,
         avg(CASE WHEN coalesce(is_range, false) THEN 1.0 ELSE 0.0 END) AS range_ratio,
         avg(CASE WHEN coalesce(is_high_vol, false) THEN 1.0 ELSE 0.0 END) AS high_vol_ratio,
         avg(CASE WHEN coalesce(is_low_vol, false) THEN 1.0 ELSE 0.0 END) AS low_vol_ratio,
         avg(CASE WHEN coalesce(is_breakout, false) THEN 1.0 ELSE 0.0 END) AS breakout_ratio,
         avg(CASE WHEN coalesce(is_pullback, false) THEN 1.0 ELSE 0.0 END) AS pullback_ratio,
         coalesce(avg(atr_ratio), 0) AS avg_atr_ratio,
         coalesce(avg(ma_distance_atr_ratio), 0) AS avg_trend_strength,
         coalesce(avg(volume_ratio), 0) AS avg_volume_ratio,
         coalesce(avg(spread_pips), 0) AS avg_spread,
         coalesce(avg(slippage_pips), 0) AS avg_slippage,
         {winrate_sql("count(DISTINCT ticket) FILTER (WHERE profit > 0)", "count(DISTINCT ticket)")} AS winrate,
         CASE WHEN count(*) FILTER (WHERE profit < 0) = 0 THEN 0.0
              WHEN count(*) FILTER (WHERE profit > 0) = 0 THEN NULL
              ELSE CAST(sum(profit) FILTER (WHERE profit > 0) AS DOUBLE)
                   / abs(CAST(sum(profit) FILTER (WHERE profit < 0) AS DOUBLE)) END AS profit_factor,
         CAST(sum(profit) AS DECIMAL(28,2)) AS total_profit,
         CAST(sum(profit) AS DOUBLE) / count(*) AS avg_profit,
         CAST(sum(profit_r) AS DOUBLE) / count(*) AS avg_profit_r
  FROM base GROUP BY symbol, profile_start, profile_end, test_type, strategy_version
  HAVING count(DISTINCT ticket) >= 15
),
labelled AS (
  SELECT *, CASE WHEN high_vol_ratio >= 0.6 AND trend_ratio >= 0.5 THEN 'TREND_HIGH_VOL'
                 WHEN low_vol_ratio >= 0.6 AND range_ratio >= 0.5 THEN 'RANGE_LOW_VOL'
                 WHEN range_ratio >= 0.6 THEN 'RANGE'
                 WHEN trend_ratio >= 0.6 THEN 'TREND'
                 WHEN high_vol_ratio >= 0.6 THEN 'HIGH_VOL'
                 WHEN low_vol_ratio >= 0.6 THEN 'LOW_VOL'
                 WHEN breakout_ratio >= 0.4 THEN 'BREAKOUT'
                 ELSE 'MIXED' END AS phase_label
  FROM profiles
)"""

_QUARTER_REQUESTS = """
requests AS (
  SELECT *, CAST(date_trunc('quarter', exit_date) AS DATE) AS profile_start,
         CAST(date_trunc('quarter', exit_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS profile_end
  FROM current_exits WHERE test_type IN ('BACKTEST', 'FORWARD', 'LIVE')
)"""

_FACT_CTES = (CURRENT_EXITS_CTE, SETUPS_CTE, REGIMES_CTE, DIAGNOSTICS_CTE)

MARKET_PHASE_PROFILES_QUARTERLY_SQL = (with_ctes(*_FACT_CTES, _QUARTER_REQUESTS, _PROFILE_SELECT)
                                       + "SELECT * FROM labelled")

# The as-of date defaults to the newest forward exit date.
ROLLING_FORWARD_PROFILE_SQL = with_ctes(*_FACT_CTES, """
as_of AS (SELECT max(exit_date) AS d FROM current_exits WHERE test_type = 'FORWARD'),
requests AS (
  SELECT e.*, CAST(a.d - INTERVAL 30 DAY AS DATE) AS profile_start, a.d AS profile_end
  FROM current_exits e, as_of a
  WHERE e.test_type = 'FORWARD' AND e.exit_date BETWEEN CAST(a.d - INTERVAL 30 DAY AS DATE) AND a.d
)""", _PROFILE_SELECT) + "SELECT * FROM labelled"

_LATEST = """
latest AS (
  SELECT * FROM labelled WHERE test_type IN ('FORWARD', 'LIVE')
  QUALIFY row_number() OVER (PARTITION BY symbol, strategy_version
                             ORDER BY profile_end DESC, CASE WHEN test_type = 'FORWARD' THEN 0 ELSE 1 END) = 1
)"""

LATEST_PROFILE_SQL = (with_ctes(*_FACT_CTES, _QUARTER_REQUESTS, _PROFILE_SELECT, _LATEST)
                      + "SELECT * FROM latest")

SIMILAR_BACKTEST_PROFILES_SQL = with_ctes(*_FACT_CTES, _QUARTER_REQUESTS, _PROFILE_SELECT, _LATEST, """
distances AS (
  SELECT b.*, sqrt(power(b.trend_ratio - f.trend_ratio, 2) + power(b.range_ratio - f.range_ratio, 2)
                   + power(b.high_vol_ratio - f.high_vol_ratio, 2) + power(b.low_vol_ratio - f.low_vol_ratio, 2)
                   + power(b.breakout_ratio - f.breakout_ratio, 2) + power(b.avg_atr_ratio - f.avg_atr_ratio, 2)
                   + power(b.avg_trend_strength - f.avg_trend_strength, 2)
                   + power(b.avg_volume_ratio - f.avg_volume_ratio, 2)) AS similarity_distance
  FROM labelled b JOIN latest f ON f.symbol = b.symbol AND f.strategy_version = b.strategy_version
  WHERE b.test_type = 'BACKTEST'
),
neighbours AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, strategy_version
                               ORDER BY similarity_distance, profile_start) AS neighbour_rank
  FROM distances
)""") + """
SELECT symbol, strategy_version, CAST(neighbour_rank AS INT) AS neighbour_rank, profile_start, profile_end,
       phase_label, trades, winrate, profit_factor, total_profit, avg_profit_r, similarity_distance
FROM neighbours WHERE neighbour_rank <= 10"""
