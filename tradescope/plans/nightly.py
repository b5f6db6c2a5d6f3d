"""The nightly batch: refresh reports touched by new exits, publish weekly
rankings and examples together, store profiles, record drift alerts, and queue
review requests (prompt texts) for the model reviewer.

Everything is one set-based pass over all symbols and versions; nothing loops
over symbols on the driver. A run takes up at the ingest run where the last finished
one ended, so late messages and missed nights are made up for, and the first run
covers every day. Results land under one output folder:

* ``current_exits`` by month: the state of every trade's exit, kept up to date;
* ``daily_reports`` and ``execution_rankings`` by month, replaced by (report_date, symbol);
* ``weekly`` versions of rankings and examples with a manifest (published together,
  each version writing only the weeks it changes);
* ``profiles`` (rolling) and ``quarterly_profiles`` by month, replaced by profile key;
* ``drift_alerts`` and ``review_requests`` by run; repeating a run replaces its rows;
* ``runs``: up to which ingest run each finished run got.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.plans.context import review_prompts_of
from tradescope.plans.daily import daily_report_of
from tradescope.plans.drift import as_alerts, drift_check_of
from tradescope.plans.execution import execution_reason_ranking_of
from tradescope.plans.ingest import FactSet, current_exits_from, last_ingest_run, run_ingest, touched_since
from tradescope.plans.profiles import (PROFILE_KEY, latest_forward_exit_date, market_phase_profiles_quarterly_of,
                                       quarterly_requests, rolling_forward_profile_of)
from tradescope.plans.symbols import active_symbols_of
from tradescope.plans.weekly import week_ending, weekly_pattern_rankings_of, weekly_trade_examples_of
from tradescope.session import materialize, scratch_dir
from tradescope.sinks.tables import exists, publish_together, published_tables, replace_by_key, replace_run

PATTERN_KEY = ["report_date", "symbol"]


def last_nightly_run(spark: SparkSession, out: str) -> int:
    """Up to which ingest run the finished nightly runs got; 0 before the first."""
    if not exists(spark, f"{out}/runs"):
        return 0
    return spark.read.parquet(f"{out}/runs").agg(F.max("ingest_run")).first()[0] or 0


def refresh_current_exits(spark: SparkSession, messages: DataFrame, keys: DataFrame, path: str) -> DataFrame:
    """Bring the stored current exits of the days in ``keys`` (symbol, report_date) up to date; returns all of them.

    Only the trades that have a message on these days are settled anew.
    """
    dated = messages.withColumn("report_date", F.to_date("exit_time"))
    trades = dated.join(keys, PATTERN_KEY, "left_semi").select(*S.KEY4).distinct()
    current = current_exits_from(messages.join(trades, S.KEY4, "left_semi")).withColumn("report_date", F.to_date("exit_time"))
    current = current.join(keys, PATTERN_KEY, "left_semi")
    replace_by_key(spark, current, path, PATTERN_KEY, "report_date", cleared=keys)
    return spark.read.schema(current.schema).parquet(path).drop("report_date")


def run_nightly(spark: SparkSession, folder: str, ingested: str, out: str, as_of=None) -> dict[str, str]:
    """Ingest the new files of ``folder`` into ``ingested`` and run the nightly chain into ``out``.

    Reports are refreshed for the days that the ingest runs since the last nightly run
    touched. Facts are read from the ingested tables. Returns the paths of the written
    tables, apart from the weekly ones, which ``published_tables`` reads.
    """
    run_ingest(spark, folder, ingested)
    facts = FactSet.from_ingested(spark, folder, ingested)
    last = last_ingest_run(spark, ingested)
    run_id = f"run-{last:08d}"
    keys = materialize(touched_since(spark, ingested, last_nightly_run(spark, out)))
    accepted = facts.exit_messages()[0]
    facts = facts.with_exits(refresh_current_exits(spark, accepted, keys, f"{out}/current_exits"))
    exits = facts.exits
    active_symbols_of(facts).write.mode("overwrite").parquet(f"{out}/active_symbols")
    until = accepted.agg(F.max("received_at")).first()[0] or dt.datetime(1, 1, 1)
    d = as_of if as_of is not None else latest_forward_exit_date(exits)

    # Reports and execution rankings of every touched day.
    reports = daily_report_of(exits, facts.setups, facts.regimes, facts.management, facts.diagnostics,
                              requested=keys)
    replace_by_key(spark, reports, f"{out}/daily_reports", PATTERN_KEY, "report_date", cleared=keys)
    day_exits = _exits_within(exits, keys, F.to_date("exit_time"))
    replace_by_key(spark, execution_reason_ranking_of(day_exits, facts.diagnostics), f"{out}/execution_rankings",
                   PATTERN_KEY, "report_date", cleared=keys)

    # Weekly rankings and examples of the weeks those days fall in, published together.
    # Only the exits of touched weeks are ranked; untouched weeks keep their rows.
    weeks = keys.select("symbol", week_ending(F.col("report_date")).alias("report_date")).distinct()
    week_exits = _exits_within(exits, weeks, week_ending(F.to_date("exit_time")))
    rankings = weekly_pattern_rankings_of(week_exits, facts.setups, facts.regimes, facts.diagnostics)
    examples = weekly_trade_examples_of(week_exits, facts.setups, facts.regimes, facts.diagnostics)
    publish_together(spark, f"{out}/weekly", {"rankings": rankings, "examples": examples},
                     PATTERN_KEY, "report_date", cleared=weeks)

    # Profiles of the touched quarters, and the 31-day forward profile ending on the run date.
    quarters = keys.select("symbol", F.trunc("report_date", "quarter").alias("report_date")).distinct()
    quarter_exits = _exits_within(exits, quarters, F.trunc(F.to_date("exit_time"), "quarter"))
    replace_by_key(spark, market_phase_profiles_quarterly_of(quarter_exits, facts.setups, facts.regimes, facts.diagnostics),
                   f"{out}/quarterly_profiles", PROFILE_KEY, "profile_end",
                   cleared=quarterly_requests(quarter_exits).select(*PROFILE_KEY).distinct())
    profile = rolling_forward_profile_of(exits, facts.setups, facts.regimes, facts.diagnostics, d)
    replace_by_key(spark, profile, f"{out}/profiles", PROFILE_KEY, "profile_end")

    # Drift alerts and the review requests for the model reviewer, stamped with the newest arrival.
    replace_run(as_alerts(drift_check_of(exits), until), f"{out}/drift_alerts", run_id)
    prompts = review_prompts_of(facts, until, profiles=_stored(spark, f"{out}/quarterly_profiles"),
                                reports=_stored(spark, f"{out}/daily_reports"))
    replace_run(prompts, f"{out}/review_requests", run_id)
    replace_run(spark.createDataFrame([(last, until)], "ingest_run int, received_until timestamp"), f"{out}/runs", run_id)
    return {name: f"{out}/{name}" for name in ("active_symbols", "daily_reports", "execution_rankings", "profiles",
                                               "quarterly_profiles", "drift_alerts", "review_requests", "runs")}


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table; None when nothing was ever written to it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _exits_within(exits: DataFrame, keys: DataFrame, period: Column) -> DataFrame:
    """Exits whose symbol and period are among ``keys`` (symbol, report_date)."""
    return (exits.withColumn("_period", period)
            .join(keys.selectExpr("symbol", "report_date AS _period"), ["symbol", "_period"], "left_semi").drop("_period"))


def _table_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    parts = []
    for name, stored in sorted(tables.items()):
        if stored is None:
            stored = spark.createDataFrame([], "x int")
        parts.append(stored.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nightly_review_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly chain into a fresh folder below the shared checkpoint
    folder and report how many rows each output table holds."""
    out = scratch_dir(spark, "nightly")
    paths = run_nightly(spark, folder, scratch_dir(spark, "ingested"), out)
    weekly = {f"weekly_{name}": table for name, table in published_tables(spark, f"{out}/weekly").items()}
    return _table_counts(spark, {name: _stored(spark, path) for name, path in paths.items()} | weekly)


def weekly_tables_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all weekly rankings and examples as one version and report,
    per table and (symbol, week), the rows that readers now see."""
    root = scratch_dir(spark, "weekly")
    facts = FactSet(spark, folder).stored(scratch_dir(spark, "facts"), ("exits", "setups", "regimes", "diagnostics"))
    rankings = weekly_pattern_rankings_of(facts.exits, facts.setups, facts.regimes, facts.diagnostics)
    examples = weekly_trade_examples_of(facts.exits, facts.setups, facts.regimes, facts.diagnostics)
    publish_together(spark, root, {"rankings": rankings, "examples": examples},
                     PATTERN_KEY, "report_date")
    parts = [table.groupBy("symbol", "report_date").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "symbol", "report_date", "rows")
             for name, table in sorted(published_tables(spark, root).items())]
    return parts[0].unionByName(parts[1])
