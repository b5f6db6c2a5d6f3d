import datetime as dt

from tradescope.plans.reviews import drift_reviews_of, strategy_reviews_of

SCHEMA = ("response_id long, review_kind string, symbol string, strategy_version string, "
          "alert_ref long, received_at timestamp, body string")
T = dt.datetime(2026, 12, 1)

# Made-up reviewer answers for the test.
DRIFT_BODIES = {
    1: '{"diagnosis": "spread widened", "mainCause": "EXECUTION", "urgency": "HIGH", "confidence": "MEDIUM",'
       ' "suggestedActions": [{"action": "pause", "why": "cost", "risk": 3, "priority": "HIGH"}, "x", 5],'
       ' "reasoningSummary": "ok"}',
    2: '```json\n{"diagnosis": "x"}\n```',
    3: '{"diagnosis": 42, "urgency": null, "suggestedActions": {"action": "not a list"}}',
    4: '',
    5: '{"diagnosis": "cut',
}


def _responses(spark, kind, bodies):
    rows = [(i, kind, "AAA", "v1", 10 + i if kind == "DRIFT" else None, T, b) for i, b in bodies.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_drift_reviews(spark):
    out = {r.response_id: r for r in drift_reviews_of(_responses(spark, "DRIFT", DRIFT_BODIES)).collect()}
    good = out[1]
    assert good.parsed and good.diagnosis == "spread widened" and good.urgency == "HIGH"
    assert [a.asDict() for a in good.suggested_actions] == [
        {"action": "pause", "why": "cost", "risk": None, "priority": "HIGH"}]
    for rid in (2, 4, 5):
        bad = out[rid]
        assert not bad.parsed and bad.diagnosis == "AI response could not be parsed."
        assert bad.main_cause == "UNKNOWN" and bad.urgency == "MEDIUM" and bad.confidence == "LOW"
        assert bad.suggested_actions == [] and bad.reasoning_summary == DRIFT_BODIES[rid][:1500]
    odd = out[3]
    assert odd.parsed and odd.diagnosis == "42" and odd.urgency == "MEDIUM" and odd.main_cause == ""
    assert odd.suggested_actions == [] and odd.reasoning_summary == ""
    assert odd.raw_response == DRIFT_BODIES[3]


def test_long_unparsable_answer_is_cut_to_1500_chars(spark):
    body = "prose " * 600
    row = drift_reviews_of(_responses(spark, "DRIFT", {9: body})).first()
    assert row.reasoning_summary == body[:1500]


def test_strategy_reviews(spark):
    bodies = {
        1: '{"marketRegime": "TREND", "riskLevel": "LOW", "confidence": 0.7, "keyPatterns": '
           '[{"pattern": "p", "evidence": "e", "importance": "HIGH"}], "detectedErrors": "none", '
           '"suggestedChanges": [{"parameterOrRule": "sl", "suggestedChange": "wider", "why": 1}]}',
        2: "not json at all",
    }
    out = {r.response_id: r for r in strategy_reviews_of(_responses(spark, "STRATEGY", bodies)).collect()}
    good = out[1]
    assert good.parsed and good.market_regime == "TREND" and good.confidence == "0.7"
    assert good.detected_errors == [] and good.reasoning_summary == ""
    assert good.key_patterns[0].pattern == "p"
    assert good.suggested_changes[0].why is None and good.suggested_changes[0].expectedEffect is None
    bad = out[2]
    assert not bad.parsed and bad.market_regime == "UNKNOWN" and bad.risk_level == "HIGH"
    assert [e.asDict() for e in bad.detected_errors] == [
        {"error": "AI_RESPONSE_NOT_VALID_JSON", "evidence": "not json at all", "severity": "HIGH"}]
    assert bad.reasoning_summary == "AI response could not be parsed as JSON."


def test_missing_strategy_fields_stay_null(spark):
    row = strategy_reviews_of(_responses(spark, "STRATEGY", {1: '{"reasoningSummary": "s"}'})).first()
    assert row.parsed and row.market_regime is None and row.risk_level is None and row.reasoning_summary == "s"
