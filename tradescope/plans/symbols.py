"""Which (version, symbol) pairs a nightly run processes, and which daily
report keys late or corrected exits force to be recomputed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.plans.facts_sql import CURRENT_EXITS_CTE, DIAGNOSTICS_CTE, REGIMES_CTE, SETUPS_CTE, with_ctes
from tradescope.plans.ingest import INGEST_TRADE_EVENTS_SQL, FactSet, current_exits_from


def active_symbols_of(facts: FactSet) -> DataFrame:
    """Every (version, symbol) of accepted records in the five main message
    sources, plus the fixed watchlist for every version seen.

    The watchlist is a fixed, small table; it is folded into one array by a
    scalar subquery and exploded per version, so no cross join is planned.
    """
    pair = ["strategy_version", "symbol"]
    sources = [facts.trade_events.select(*pair), facts.exit_messages()[0].select(*pair),
               facts.diagnostics.select(*pair), facts.regimes.select(*pair), facts.setups.select(*pair)]
    seen = sources[0]
    for s in sources[1:]:
        seen = seen.unionByName(s)
    seen = seen.distinct()
    watch = facts.raw.watchlist.select(F.collect_set("symbol")).scalar()
    listed = seen.select("strategy_version").distinct().select(
        "strategy_version", F.explode(watch).alias("symbol"))
    return seen.unionByName(listed).distinct()


def active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """(version, symbol) pairs a nightly run processes."""
    return active_symbols_of(FactSet(spark, folder))


def refresh_keys_of(accepted: DataFrame, cutoff) -> DataFrame:
    """(symbol, report_date) keys touched by exit messages received after
    ``cutoff``: the new message's own date and the date of the trade's
    current exit as it stood at the cutoff (a correction can move a trade
    from one day to another, so both days change)."""
    c = F.lit(cutoff).cast("timestamp") if isinstance(cutoff, (str, dt.datetime)) else cutoff
    late = accepted.filter(F.col("received_at") > c)
    touched = late.select(*S.KEY4).distinct()
    # Only the touched keys' history is folded, not every key ever posted.
    earlier = accepted.filter(F.col("received_at") <= c).join(touched, S.KEY4, "left_semi")
    old_days = current_exits_from(earlier).select("symbol", F.to_date("exit_time").alias("report_date"))
    new_days = late.select("symbol", F.to_date("exit_time").alias("report_date"))
    return new_days.unionByName(old_days).distinct()


def previous_run_cutoff(accepted: DataFrame):
    """Default cutoff: midnight UTC of the day of the newest arrival, i.e. the
    previous nightly run; a scalar subquery, no driver round trip."""
    return accepted.select(F.date_trunc("DAY", F.max("received_at"))).scalar()


def late_exit_refresh_keys(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    accepted = FactSet(spark, folder).exit_messages()[0]
    c = cutoff if cutoff is not None else previous_run_cutoff(accepted)
    return refresh_keys_of(accepted, c)


# --- reference SQL (DuckDB) --------------------------------------------------------

ACTIVE_SYMBOLS_SQL = with_ctes(CURRENT_EXITS_CTE, SETUPS_CTE, REGIMES_CTE, DIAGNOSTICS_CTE, f"""
events AS ({INGEST_TRADE_EVENTS_SQL}),
seen AS (
  SELECT strategy_version, symbol FROM events
  UNION SELECT strategy_version, symbol FROM accepted_exits
  UNION SELECT strategy_version, symbol FROM diagnostics
  UNION SELECT strategy_version, symbol FROM regimes
  UNION SELECT strategy_version, symbol FROM setups
)""") + """
SELECT strategy_version, symbol FROM seen
UNION
SELECT v.strategy_version, w.symbol FROM (SELECT DISTINCT strategy_version FROM seen) v, watchlist w"""

# The cutoff defaults to midnight UTC of the newest accepted arrival.
LATE_EXIT_REFRESH_KEYS_SQL = with_ctes(CURRENT_EXITS_CTE, """
cutoff AS (SELECT date_trunc('day', timezone('UTC', max(received_at))) AS c FROM accepted_exits),
tagged AS (
  SELECT a.*, timezone('UTC', a.received_at) > cutoff.c AS is_late FROM accepted_exits a, cutoff
),
before AS (
  SELECT * FROM tagged WHERE NOT is_late
  QUALIFY row_number() OVER (PARTITION BY ticket, symbol, test_type, strategy_version
                             ORDER BY received_at DESC, msg_id DESC) = 1
)""") + """
SELECT DISTINCT symbol, CAST(timezone('UTC', exit_time) AS DATE) AS report_date FROM tagged WHERE is_late
UNION
SELECT DISTINCT b.symbol, CAST(timezone('UTC', b.exit_time) AS DATE)
FROM before b JOIN (SELECT DISTINCT ticket, symbol, test_type, strategy_version FROM tagged WHERE is_late) l
  ON l.ticket = b.ticket AND l.symbol = b.symbol AND l.test_type = b.test_type
 AND l.strategy_version = b.strategy_version"""
