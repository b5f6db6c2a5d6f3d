import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.compare import assert_same, spark_rows
from tradescope.plans import ingest
from tradescope.plans.ingest import FactSet, current_exits_from, upsert_exits, validate_exits, validate_setups
from tradescope.sources.trade_events import validate_trade_events

CASES = [
    ("ingest_trade_exits", ingest.INGEST_TRADE_EXITS_SQL),
    ("ingest_setup_checks", ingest.INGEST_SETUP_CHECKS_SQL),
    ("ingest_regime_readings", ingest.INGEST_REGIME_READINGS_SQL),
    ("ingest_execution_diagnostics", ingest.INGEST_EXECUTION_DIAGNOSTICS_SQL),
    ("ingest_sl_tp_changes", ingest.INGEST_SL_TP_CHANGES_SQL),
    ("ingest_trade_events", ingest.INGEST_TRADE_EVENTS_SQL),
    ("ingest_quote_snapshots", ingest.INGEST_QUOTE_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_ingest_matches_reference_sql(spark, medium_dir, duck_medium, name, sql):
    df = getattr(ingest, name)(spark, medium_dir)
    assert_same(df, duck_medium, sql)


@pytest.fixture(scope="module")
def odd_dir():
    root = os.environ.get("TEST_DATA_DIR")
    path = os.path.join(root, "odd") if root else None
    if not path or not os.path.isdir(path):
        pytest.skip("odd tables not available")
    return path


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_ingest_on_odd_rows(spark, odd_dir, name, sql):
    from tests.conftest import duck_for
    df = getattr(ingest, name)(spark, odd_dir)
    assert_same(df, duck_for(odd_dir), sql)


def test_accepted_plus_rejected_is_every_message(spark, odd_dir):
    facts = FactSet(spark, odd_dir)
    for raw, (accepted, rejected) in [
        (facts.raw.trade_exit_posts, facts.exit_messages()),
        (facts.raw.setup_checks, facts.setup_messages()),
        (facts.raw.regime_readings, facts.regime_messages()),
        (facts.raw.execution_diagnostics, facts.diagnostic_messages()),
        (facts.raw.sl_tp_changes, facts.management_messages()),
        (facts.raw.quote_snapshots, facts.snapshot_messages()),
        (facts.raw.trade_event_posts, facts.trade_event_messages()),
    ]:
        ids = {r.msg_id for r in raw.select("msg_id").distinct().collect()}
        ok = {r.msg_id for r in accepted.select("msg_id").distinct().collect()}
        bad = {r.msg_id for r in rejected.select("msg_id").distinct().collect()}
        assert ok | bad == ids and not (ok & bad)


def _exit(msg_id, received, ticket=7, profit="1.00", symbol="AAA"):
    return (msg_id, received, ticket, symbol, "BUY", dt.datetime(2026, 3, 2, 10), 1.5,
            Decimal(profit), Decimal("0.5000"),
            "TAKE_PROFIT", True, False, False, False, "FORWARD", "v1")


EXIT_SCHEMA = ("msg_id long, received_at timestamp, ticket long, symbol string, direction string, "
               "exit_time timestamp, exit_price double, profit decimal(18,2), profit_r decimal(20,4), "
               "exit_reason string, hit_tp boolean, hit_sl boolean, closed_by_exit_logic boolean, "
               "closed_by_opposite_bos boolean, test_type string, strategy_version string")


def test_upsert_is_order_independent_and_idempotent(spark):
    t0 = dt.datetime(2026, 3, 2, 11)
    rows = [_exit(1, t0, profit="1.00"), _exit(2, t0 + dt.timedelta(hours=1), profit="2.00"),
            _exit(3, t0 + dt.timedelta(hours=1), profit="3.00"),  # same arrival, larger id wins
            _exit(3, t0 + dt.timedelta(hours=1), profit="3.00"),  # repeated delivery
            _exit(4, t0, ticket=8, symbol=" aaa ")]               # other key, kept as sent
    df = spark.createDataFrame(rows, EXIT_SCHEMA)
    accepted, _ = validate_exits(df)
    once = current_exits_from(accepted)
    first, second = accepted.filter("msg_id <= 2"), accepted.filter("msg_id > 2")
    stepwise = upsert_exits(upsert_exits(None, second), first)
    again = upsert_exits(once, accepted)
    assert spark_rows(once) == spark_rows(stepwise) == spark_rows(again)
    got = {(r.ticket, r.symbol): str(r.profit) for r in once.collect()}
    assert got == {(7, "AAA"): "3.00", (8, " aaa "): "1.00"}


def test_snapshot_time_forms(spark):
    from tradescope.plans.ingest import snapshot_instant
    # Made-up snapshot time texts covering every accepted form and some junk.
    cases = {
        "2026-01-04T23:16:31-05:00": dt.datetime(2026, 1, 5, 4, 16, 31),
        "2026-01-04T23:16Z": dt.datetime(2026, 1, 4, 23, 16),
        "2026-01-04T23:16:31.1234567Z": dt.datetime(2026, 1, 4, 23, 16, 31, 123456),
        "2026-01-04 23:16:31": dt.datetime(2026, 1, 4, 23, 16, 31),
        "1767605967869": dt.datetime(2026, 1, 5, 9, 39, 27, 869000),
        "2026-13-01T00:00:00Z": None, "2026-02-30 10:00:00": None, "": None, "yesterday": None,
        "2026-01-04T23:16:31": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "snapshot_time string")
    got = {r.snapshot_time: r.ts for r in df.select("snapshot_time", snapshot_instant().alias("ts")).collect()}
    assert got == cases


def test_bad_event_bodies_go_to_quarantine_and_good_ones_stay(spark):
    # Bodies made up for the test.
    body = ('{"ticket": %s, "eventType": "CLOSE", "symbol": "A", "orderType": "BUY", "lots": 1, "entryPrice": 1.5, '
            '"stopLoss": 1, "takeProfit": 2, "profit": %s, "reason": "x", "eventTime": "2026-05-01T10:00:00Z", '
            '"testType": "LIVE", "strategyVersion": "1.10"}')
    good = body % (7, 12.5)
    bodies = [good, good + " xyz", good + "," + good, f"[{good}]", good + "] [", body % (8, "1e17"), body % (9, "1e30"),
              body % ("1e20", 1), good.replace('"lots": 1,', '"lots": 1, "lots": 2,')]
    posts = spark.createDataFrame([(i, dt.datetime(2026, 5, 1), b) for i, b in enumerate(bodies)],
                                  "msg_id long, received_at timestamp, body string")
    accepted, rejected = validate_trade_events(posts)
    assert {r.msg_id: r.lots for r in accepted.collect()} == {0: 1.0, 8: 2.0}
    assert {r.msg_id: r.errors for r in rejected.collect()} == {
        **{i: ["JSON_PARSE_ERROR"] for i in range(1, 5)}, 5: ["profit"], 6: ["profit"], 7: ["ticket"]}


def test_a_record_is_listed_under_every_rule_it_fails(spark, small_dir):
    checks = FactSet(spark, small_dir).raw.setup_checks.filter("NOT setup_allowed").limit(1)
    broken = checks.selectExpr(*[{"hour": "24 AS hour", "reject_reason": "'' AS reject_reason"}.get(c, c) for c in checks.columns])
    errors = validate_setups(broken)[1].first().errors
    assert {"hour", "REJECTED_SETUP_NEEDS_REJECT_REASON"} <= set(errors)


def test_only_refused_setups_need_a_reason(spark, small_dir):
    checks = FactSet(spark, small_dir).raw.setup_checks.filter("ticket > 0 AND setup_allowed").limit(1)

    def errors(allowed, reason):
        changed = {"setup_allowed": f"{allowed} AS setup_allowed", "reject_reason": f"{reason} AS reject_reason"}
        return validate_setups(checks.selectExpr(*[changed.get(c, c) for c in checks.columns]))[1].selectExpr("explode(errors)").collect()

    rule = "REJECTED_SETUP_NEEDS_REJECT_REASON"
    assert (rule,) in errors("false", "''") and (rule,) in errors("false", "CAST(NULL AS STRING)")
    assert [row[0] for row in errors("CAST(NULL AS BOOLEAN)", "''")] == ["setup_allowed"]
    assert errors("true", "''") == []
