import datetime as dt
import json

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tradescope.plans import context, symbols
from tradescope.plans.breakdowns import recent_performance_of, recent_trades_of
from tradescope.plans.ingest import FactSet, current_exits_from


def test_active_symbols_brute_force(spark, small_dir):
    facts = FactSet(spark, small_dir)
    got = {(r.strategy_version, r.symbol) for r in symbols.active_symbols(spark, small_dir).collect()}
    seen = set()
    for df in (facts.trade_events, facts.exit_messages()[0], facts.diagnostics, facts.regimes, facts.setups):
        seen |= {(r.strategy_version, r.symbol) for r in df.select("strategy_version", "symbol").collect()}
    watch = {r.symbol for r in facts.raw.watchlist.collect()}
    want = seen | {(v, s) for v in {v for v, _ in seen} for s in watch}
    assert got == want


def test_refresh_keys_brute_force(spark, medium_dir):
    accepted = FactSet(spark, medium_dir).exit_messages()[0]
    cutoff = dt.datetime(2026, 11, 1)
    got = {(r.symbol, r.report_date) for r in symbols.refresh_keys_of(accepted, cutoff).collect()}
    rows = accepted.select("ticket", "symbol", "test_type", "strategy_version", "exit_time",
                           "received_at", "msg_id").collect()
    late = [r for r in rows if r.received_at > cutoff]
    want = {(r.symbol, r.exit_time.date()) for r in late}
    before = {}
    for r in rows:
        if r.received_at <= cutoff:
            k = (r.ticket, r.symbol, r.test_type, r.strategy_version)
            if k not in before or (r.received_at, r.msg_id) > (before[k].received_at, before[k].msg_id):
                before[k] = r
    for r in late:
        old = before.get((r.ticket, r.symbol, r.test_type, r.strategy_version))
        if old is not None:
            want.add((old.symbol, old.exit_time.date()))
    assert got == want and len(want) > 0
    assert current_exits_from(accepted).count() > 0


def test_drift_documents_hold_their_evidence(spark, medium_dir):
    facts = FactSet(spark, medium_dir)
    docs = context.drift_documents_of(facts, dt.datetime(2027, 1, 1)).collect()
    recent = {}
    for r in recent_trades_of(facts.exits, 100).collect():
        recent.setdefault((r.symbol, r.strategy_version), []).append(r)
    assert docs
    for d in docs:
        doc = d.document
        trades = doc.last100Trades
        want = sorted(recent[(d.symbol, d.strategy_version)], key=lambda r: r.recency)
        assert [t.msg_id for t in trades] == [t.msg_id for t in want]
        assert len(doc.similarBacktestProfiles) <= 10 and len(doc.regimeBreakdown) <= 20
        assert [n.neighbour_rank for n in doc.similarBacktestProfiles] == \
            list(range(1, len(doc.similarBacktestProfiles) + 1))
        assert doc.driftAlert.symbol == d.symbol and doc.strategyVersion == d.strategy_version


def test_prompts_carry_the_document(spark, small_dir):
    facts = FactSet(spark, small_dir)
    prompts = context.review_prompts_of(facts, dt.datetime(2027, 1, 1))
    row = prompts.filter(F.col("review_kind") == "STRATEGY").first()
    assert row.prompt.startswith(context.STRATEGY_REVIEW_INSTRUCTIONS)
    doc = json.loads(row.prompt[len(context.STRATEGY_REVIEW_INSTRUCTIONS):])
    assert doc["symbol"] == row.symbol and doc["strategyVersion"] == row.strategy_version
    assert "executionProblems" in doc and "recentTrades" in doc


def test_market_context_performance_matches(spark, medium_dir):
    facts = FactSet(spark, medium_dir)
    ctx = context.market_context_of(facts, dt.datetime(2026, 12, 31)).collect()
    perf = {r.symbol: r for r in recent_performance_of(facts.exits, 50).collect()}
    assert {r.symbol for r in ctx} == {r.symbol for r in facts.exits.select("symbol").distinct().collect()}
    for r in ctx:
        p = json.loads(r.performance)
        assert p["trades"] == perf[r.symbol].trades
        assert all(doc is None or json.loads(doc)["symbol"] == r.symbol for doc in (r.daily_report, r.regime))
        assert set(json.loads(r.execution)) == {"avg_spread", "max_spread", "spread_spikes", "execution_errors"}
    assert spark_rows(facts.exits.select("symbol").distinct().limit(0)) == []


def test_symbol_jobs_match_reference_sql(spark, medium_dir, duck_medium):
    from tests.compare import assert_same
    assert_same(symbols.active_symbols(spark, medium_dir), duck_medium, symbols.ACTIVE_SYMBOLS_SQL)
    assert_same(symbols.late_exit_refresh_keys(spark, medium_dir), duck_medium, symbols.LATE_EXIT_REFRESH_KEYS_SQL)
