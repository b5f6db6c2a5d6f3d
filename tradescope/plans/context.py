"""Evidence documents for the model reviewer, built for all keys at once.

Each document is a typed nested struct (arrays of structs for the ranked
evidence tables); JSON text is produced only where a document leaves the
system (the prompt text, or a JSON sink). Every array is built from an input
already limited per key (last 100 trades, 10 neighbours, 20 regime groups,
20 diagnostic kinds) or from a small set of groups (sessions, exit reasons),
and it is ordered by an explicit position, so no document grows with history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.plans.breakdowns import (exit_reason_breakdown_of, recent_performance_of,
                                         recent_trades_of, regime_breakdown_of, session_breakdown_of)
from tradescope.plans.daily import REPORT_COLUMNS, daily_report_of
from tradescope.plans.drift import as_alerts, drift_check_of
from tradescope.plans.execution import (execution_problem_breakdown_of, execution_summary_before,
                                        latest_diagnostic_instant)
from tradescope.plans.ingest import FactSet
from tradescope.plans.profiles import (PROFILE_COLUMNS, latest_profile_of, market_phase_profiles_quarterly_of,
                                       similar_profiles_of)
from tradescope.plans.reviews import ACTION_FIELDS, CHANGE_FIELDS, ERROR_FIELDS, PATTERN_FIELDS
from tradescope.session import materialize, scratch_dir

PAIR = ["symbol", "strategy_version"]
JSON_OPTIONS = {"ignoreNullFields": "false"}
DOCUMENT_FACTS = ("exits", "setups", "regimes", "diagnostics")

def _answer_form(fields: dict[str, object]) -> str:
    """The JSON form of an answer: each field with its allowed values, or a list of such objects."""
    lines = []
    for name, values in fields.items():
        if isinstance(values, dict):
            members = ", ".join(f'"{member}": {allowed}' for member, allowed in values.items())
            values = f"[{{{members}}}, ...]"
        lines.append(f'  "{name}": {values}')
    return "{\n" + ",\n".join(lines) + "\n}"


def _levels(*names: str) -> str:
    return "one of " + ", ".join(names)


def _items(fields: list[str], **graded: str) -> dict[str, str]:
    return {name: graded.get(name, "text") for name in fields}


GRADE = _levels("LOW", "MEDIUM", "HIGH")

DRIFT_REVIEW_INSTRUCTIONS = f"""A win-rate check flagged this symbol and strategy version. Its alert is under driftAlert.

Find out what changed. Set the forward profile against the back-test profiles closest to it, then look for
sessions, regime flags and exit reasons whose average R is well below the rest, and check whether the last 100
trades show the same. Name one main cause, and suggest only changes that these figures support; a group of few
trades supports none. Where the document has no figure for a claim, leave the claim out and lower the confidence.

Answer with one JSON object and nothing around it:
{_answer_form({
    "diagnosis": "text", "mainCause": "text", "urgency": _levels("LOW", "MEDIUM", "HIGH", "CRITICAL"),
    "confidence": GRADE, "suggestedActions": _items(ACTION_FIELDS, priority=GRADE), "reasoningSummary": "text"})}

Evidence:
"""

STRATEGY_REVIEW_INSTRUCTIONS = f"""Review how this strategy version trades this symbol, from its recent forward and live trades.

Say which market regime its latest profile shows. List the conditions under which it wins or loses most, each with
the number of trades behind it. List faults in order execution apart from faults in the strategy's rules. Propose a
change only where a listed condition or fault calls for it, and say what it may cost.

Answer with one JSON object and nothing around it:
{_answer_form({
    "marketRegime": _levels("TREND", "RANGE", "HIGH_VOL", "LOW_VOL", "BREAKOUT", "MIXED", "UNKNOWN"),
    "riskLevel": GRADE, "confidence": GRADE, "keyPatterns": _items(PATTERN_FIELDS, importance=GRADE),
    "detectedErrors": _items(ERROR_FIELDS, severity=GRADE), "suggestedChanges": _items(CHANGE_FIELDS),
    "reasoningSummary": "text"})}

Evidence:
"""

MARKET_ANALYSIS_INSTRUCTIONS = """Write a short note for the trading log on how this symbol stands.

Cover, in this order: results of the last 50 trades, the regime of the latest profile, what stood out in the latest
daily report, and spreads and order errors of the last seven days. A part that is null has no data yet; say so.
Give figures, no forecasts and no advice to trade.

Evidence:
"""


def ordered_list(df: DataFrame, keys: list[str], position: Column, columns: list[str], name: str) -> DataFrame:
    """Per key, the rows of ``df`` as an array of structs ordered by ``position``.

    Only used on inputs already limited per key, so each array is bounded.
    """
    packed = F.struct(position.alias("_pos"), F.struct(*columns).alias("_row"))
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias("_items"))
    return grouped.select(*keys, F.transform("_items", lambda x: x["_row"]).alias(name))


def _row_struct(df: DataFrame, keys: list[str], columns: list[str], name: str) -> DataFrame:
    return df.select(*keys, F.struct(*columns).alias(name))


def _with(base: DataFrame, part: DataFrame, keys: list[str], name: str, empty_array: bool) -> DataFrame:
    joined = base.join(part, keys, "left")
    if empty_array:
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.array()))
    return joined


def _evidence_parts(facts: FactSet, profiles: DataFrame | None = None):
    """Exits and the profile tables both documents use. Stored quarterly ``profiles``
    are taken as they are; else they are built once and shared by every branch."""
    exits = facts.exits
    if profiles is None:
        profiles = materialize(market_phase_profiles_quarterly_of(exits, facts.setups, facts.regimes,
                                                                  facts.diagnostics))
    latest = latest_profile_of(profiles)
    neighbours = similar_profiles_of(latest, profiles)
    return exits, profiles, latest, neighbours


def _ranked_by(df: DataFrame, keys: list[str], order: list[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def drift_documents_of(facts: FactSet, checked_at, parts=None) -> DataFrame:
    """Per drift alert: alert, latest forward profile, 10 nearest back-test
    profiles, session/regime/exit breakdowns and the last 100 trades."""
    exits, _, latest, neighbours = parts or _evidence_parts(facts)
    alerts = as_alerts(drift_check_of(exits), checked_at)
    base = alerts.select(*PAIR, "alert_id", F.struct(*alerts.columns).alias("driftAlert"))
    sessions = session_breakdown_of(exits, facts.setups)
    regimes = regime_breakdown_of(exits, facts.regimes)
    exit_reasons = exit_reason_breakdown_of(exits)
    trades = recent_trades_of(exits, 100)
    parts = [
        (_row_struct(latest, PAIR, PROFILE_COLUMNS, "currentForwardProfile"), False),
        (ordered_list(neighbours, PAIR, F.col("neighbour_rank"), neighbours.columns, "similarBacktestProfiles"), True),
        (ordered_list(sessions.withColumn("_p", _ranked_by(sessions, PAIR, [F.col("avg_profit_r").asc(), F.col("session").asc_nulls_first()])),
                      PAIR, F.col("_p"), ["session", "trades", "avg_profit_r", "total_profit", "winrate"],
                      "sessionBreakdown"), True),
        (ordered_list(regimes, PAIR, F.col("position"), [c for c in regimes.columns if c not in PAIR],
                      "regimeBreakdown"), True),
        (ordered_list(exit_reasons.withColumn("_p", _ranked_by(exit_reasons, PAIR, [F.col("avg_profit_r").asc(), F.col("exit_reason").asc()])),
                      PAIR, F.col("_p"), ["exit_reason", "trades", "avg_profit_r", "total_profit", "winrate"],
                      "exitBreakdown"), True),
        (ordered_list(trades, PAIR, F.col("recency"), trades.columns, "last100Trades"), True),
    ]
    doc = base
    for part, is_array in parts:
        name = [c for c in part.columns if c not in PAIR][0]
        doc = _with(doc, part, PAIR, name, is_array)
    fields = ["driftAlert", "currentForwardProfile", "similarBacktestProfiles", "sessionBreakdown",
              "regimeBreakdown", "exitBreakdown", "last100Trades"]
    return doc.select(*PAIR, "alert_id", F.struct(
        F.col("symbol"), F.col("strategy_version").alias("strategyVersion"), *fields).alias("document"))


def decision_documents_of(facts: FactSet, parts=None) -> DataFrame:
    """Per (symbol, version) with forward/live trades: the strategy-review evidence."""
    exits, _, latest, neighbours = parts or _evidence_parts(facts)
    trades = recent_trades_of(exits, 100)
    base = trades.select(*PAIR).distinct()
    sessions = session_breakdown_of(exits, facts.setups)
    exit_reasons = exit_reason_breakdown_of(exits)
    problems = execution_problem_breakdown_of(facts.diagnostics)
    parts = [
        (ordered_list(trades, PAIR, F.col("recency"), trades.columns, "recentTrades"), True),
        (_row_struct(latest, PAIR, PROFILE_COLUMNS, "currentForwardProfile"), False),
        (ordered_list(neighbours, PAIR, F.col("neighbour_rank"), neighbours.columns, "similarBacktestProfiles"), True),
        (ordered_list(sessions.withColumn("_p", _ranked_by(sessions, PAIR, [F.col("avg_profit_r").desc(), F.col("session").asc_nulls_first()])),
                      PAIR, F.col("_p"), ["session", "trades", "avg_profit_r", "total_profit", "winrate"],
                      "sessionBreakdown"), True),
        (ordered_list(exit_reasons.withColumn("_p", _ranked_by(exit_reasons, PAIR, [F.col("avg_profit_r").desc(), F.col("exit_reason").asc()])),
                      PAIR, F.col("_p"), ["exit_reason", "trades", "avg_profit_r", "total_profit", "winrate"],
                      "exitReasonBreakdown"), True),
        (ordered_list(problems, PAIR, F.col("position"), [c for c in problems.columns if c not in PAIR],
                      "executionProblems"), True),
    ]
    doc = base
    for part, is_array in parts:
        name = [c for c in part.columns if c not in PAIR][0]
        doc = _with(doc, part, PAIR, name, is_array)
    fields = ["recentTrades", "currentForwardProfile", "similarBacktestProfiles", "sessionBreakdown",
              "exitReasonBreakdown", "executionProblems"]
    return doc.select(*PAIR, F.struct(
        F.col("symbol"), F.col("strategy_version").alias("strategyVersion"), *fields).alias("document"))


def _shared_facts(spark: SparkSession, folder: str) -> FactSet:
    """The facts that a document's many branches read, validated and stored once for the job."""
    return FactSet(spark, folder).stored(scratch_dir(spark, "facts"), DOCUMENT_FACTS)


def _latest_check_time(exits: DataFrame):
    """Alert stamp: the newest exit time, as a scalar subquery."""
    return exits.select(F.max("exit_time")).scalar()


def drift_context_document(spark: SparkSession, folder: str) -> DataFrame:
    """Nested drift-review evidence per drift alert."""
    facts = _shared_facts(spark, folder)
    return drift_documents_of(facts, _latest_check_time(facts.exits))


def decision_context_document(spark: SparkSession, folder: str) -> DataFrame:
    """Nested strategy-review evidence per symbol and version."""
    return decision_documents_of(_shared_facts(spark, folder))


def review_prompts_of(facts: FactSet, checked_at, instant=None, profiles: DataFrame | None = None,
                      reports: DataFrame | None = None) -> DataFrame:
    """The prompt text per review request: drift reviews for alerts that
    require a change, strategy reviews for every (symbol, version), and a
    market analysis per symbol from its market context (seven-day execution
    figures as of ``instant``, default the newest diagnostic). Stored quarterly
    ``profiles`` and daily ``reports`` are read instead of built."""
    parts = _evidence_parts(facts, profiles)
    drift = drift_documents_of(facts, checked_at, parts).filter(F.col("document.driftAlert.change_required"))
    drift = drift.select(*PAIR, F.lit("DRIFT").alias("review_kind"), "alert_id",
                         F.concat(F.lit(DRIFT_REVIEW_INSTRUCTIONS), F.to_json("document", JSON_OPTIONS),
                                  F.lit("\n")).alias("prompt"))
    strategy = decision_documents_of(facts, parts).select(
        *PAIR, F.lit("STRATEGY").alias("review_kind"), F.lit(None).cast("long").alias("alert_id"),
        F.concat(F.lit(STRATEGY_REVIEW_INSTRUCTIONS), F.to_json("document", JSON_OPTIONS),
                 F.lit("\n")).alias("prompt"))
    t = instant if instant is not None else latest_diagnostic_instant(facts.diagnostics)
    ctx = market_context_of(facts, t, parts[1], reports)
    analysis = ctx.select(
        "symbol", F.lit(None).cast("string").alias("strategy_version"),
        F.lit("MARKET_ANALYSIS").alias("review_kind"), F.lit(None).cast("long").alias("alert_id"),
        F.concat(F.lit(MARKET_ANALYSIS_INSTRUCTIONS), F.lit('{"performance":'), F.col("performance"),
                 F.lit(',"regime":'), F.coalesce("regime", F.lit("null")), F.lit(',"daily_report":'), F.coalesce("daily_report", F.lit("null")),
                 F.lit(',"execution":'), F.col("execution"), F.lit("}\n")).alias("prompt"))
    return drift.unionByName(strategy).unionByName(analysis)


def review_prompt_text(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt text per review request: instruction template plus evidence JSON."""
    facts = _shared_facts(spark, folder)
    return review_prompts_of(facts, _latest_check_time(facts.exits))


def market_context_of(facts: FactSet, instant, profiles: DataFrame | None = None, reports: DataFrame | None = None) -> DataFrame:
    """Per symbol with exits: recent performance (last 50 trades), latest
    profile, latest daily report and seven-day execution figures, each as a
    JSON document; null where a symbol has no profile or report yet."""
    exits = facts.exits
    perf = recent_performance_of(exits, 50)
    if profiles is None:
        profiles = market_phase_profiles_quarterly_of(exits, facts.setups, facts.regimes, facts.diagnostics)
    rest = [c for c in PROFILE_COLUMNS if c not in ("symbol", "profile_end", "test_type", "strategy_version")]
    latest_profile = (profiles.groupBy("symbol")
                      .agg(F.max(F.struct("profile_end", F.col("test_type"), F.col("strategy_version"), *rest)).alias("_p"))
                      .select("symbol", F.col("_p").alias("_p")))
    if reports is None:
        reports = daily_report_of(exits, facts.setups, facts.regimes, facts.management, facts.diagnostics)
    latest_report = (reports.groupBy("symbol")
                     .agg(F.max(F.struct(*[c for c in REPORT_COLUMNS if c != "symbol"])).alias("_r")))
    execution = execution_summary_before(facts.diagnostics, instant)
    joined = (perf.join(latest_profile, "symbol", "left").join(latest_report, "symbol", "left")
              .join(execution, "symbol", "left"))
    perf_doc = F.struct("trades", "total_profit", "avg_profit", "avg_profit_r", "winrate")
    profile_doc = F.struct(F.col("symbol"), *[F.col("_p")[c].alias(c) for c in
                                               ["profile_start", "profile_end", "test_type", "strategy_version", *rest]])
    report_doc = F.struct(F.col("symbol"), *[F.col("_r")[c].alias(c) for c in REPORT_COLUMNS if c != "symbol"])
    exec_doc = F.struct(F.coalesce("avg_spread", F.lit(0.0)).alias("avg_spread"),
                        F.coalesce("max_spread", F.lit(0.0)).alias("max_spread"),
                        F.coalesce("spread_spikes", F.lit(0)).alias("spread_spikes"),
                        F.coalesce("execution_errors", F.lit(0)).alias("execution_errors"))
    return joined.select("symbol",
                         F.to_json(perf_doc, JSON_OPTIONS).alias("performance"),
                         F.when(F.col("_p").isNotNull(), F.to_json(profile_doc, JSON_OPTIONS)).alias("regime"),
                         F.when(F.col("_r").isNotNull(), F.to_json(report_doc, JSON_OPTIONS)).alias("daily_report"),
                         F.to_json(exec_doc, JSON_OPTIONS).alias("execution"))


def market_context(spark: SparkSession, folder: str, instant=None) -> DataFrame:
    facts = _shared_facts(spark, folder)
    t = instant if instant is not None else latest_diagnostic_instant(facts.diagnostics)
    return market_context_of(facts, t)
