"""Typed review rows from the model reviewer's raw answers.

Answers are parsed with ``try_parse_json`` into VARIANT. An answer that is not
one JSON object (empty, prose, fenced, cut off) yields a fallback row; else each
field is read with its JSON type in hand: strings as they are, other values as
their JSON text, and missing values replaced by the documented defaults. Array
fields keep only their object elements, in order, with string members taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.functions.json import one_object_sql
from tradescope.sources.tables import RawTables

# Defaults and fallback texts of a drift review.
DRIFT_FALLBACK_DIAGNOSIS = "AI response could not be parsed."
DRIFT_FALLBACK_CAUSE = "UNKNOWN"
DRIFT_DEFAULT_URGENCY = "MEDIUM"
DRIFT_DEFAULT_CONFIDENCE = "LOW"
DRIFT_FALLBACK_SUMMARY_CHARS = 1500

# Defaults and fallback texts of a strategy review.
STRATEGY_FALLBACK_REGIME = "UNKNOWN"
STRATEGY_FALLBACK_RISK = "HIGH"
STRATEGY_FALLBACK_CONFIDENCE = "LOW"
STRATEGY_FALLBACK_ERROR = "AI_RESPONSE_NOT_VALID_JSON"
STRATEGY_FALLBACK_SEVERITY = "HIGH"
STRATEGY_FALLBACK_SUMMARY = "AI response could not be parsed as JSON."
STRATEGY_FALLBACK_EVIDENCE_CHARS = 1000

ACTION_FIELDS = ["action", "why", "risk", "priority"]
PATTERN_FIELDS = ["pattern", "evidence", "importance"]
ERROR_FIELDS = ["error", "evidence", "severity"]
CHANGE_FIELDS = ["parameterOrRule", "suggestedChange", "why", "expectedEffect", "risk"]


def _sql_text(v: str, default: str | None) -> str:
    """A JSON value as text: strings as is, others as JSON, NULL/missing -> default."""
    fallback = "CAST(NULL AS STRING)" if default is None else f"'{default}'"
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN {fallback} "
            f"WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') "
            f"ELSE to_json({v}) END")


def _sql_objects(path: str, fields: list[str]) -> str:
    """Object elements of an array field, string members taken, others NULL."""
    members = ", ".join(
        f"'{f}', CASE WHEN schema_of_variant(variant_get(e, '$.{f}')) = 'STRING' "
        f"THEN variant_get(e, '$.{f}', 'string') END" for f in fields)
    return (f"transform(filter(coalesce(try_variant_get(_v, '$.{path}', 'array<variant>'), array()), "
            f"e -> startswith(schema_of_variant(e), 'OBJECT')), e -> named_struct({members}))")


def _parsed(responses: DataFrame, kind: str, fields: dict[str, str]) -> DataFrame:
    """One row per response of ``kind``; the body is parsed once (a one-row
    ``inline`` keeps later expressions from re-parsing it)."""
    reads = ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    return (responses.filter(F.col("review_kind") == kind)
            .select("*", F.expr(one_object_sql("body")).alias("_v"))
            .select("*", F.expr("inline(array(named_struct('parsed', "
                                "_v IS NOT NULL, " + reads + ")))")))


def drift_reviews_of(responses: DataFrame) -> DataFrame:
    fields = {
        "_diagnosis": _sql_text("variant_get(_v, '$.diagnosis')", ""),
        "_main_cause": _sql_text("variant_get(_v, '$.mainCause')", ""),
        "_urgency": _sql_text("variant_get(_v, '$.urgency')", DRIFT_DEFAULT_URGENCY),
        "_confidence": _sql_text("variant_get(_v, '$.confidence')", DRIFT_DEFAULT_CONFIDENCE),
        "_actions": _sql_objects("suggestedActions", ACTION_FIELDS),
        "_summary": _sql_text("variant_get(_v, '$.reasoningSummary')", ""),
    }
    rows = _parsed(responses, "DRIFT", fields)
    ok = F.col("parsed")
    empty_actions = F.expr("CAST(array() AS ARRAY<STRUCT<action: STRING, why: STRING, risk: STRING, priority: STRING>>)")
    return rows.select(
        "response_id", "symbol", "strategy_version", "alert_ref", "parsed",
        F.when(ok, F.col("_diagnosis")).otherwise(F.lit(DRIFT_FALLBACK_DIAGNOSIS)).alias("diagnosis"),
        F.when(ok, F.col("_main_cause")).otherwise(F.lit(DRIFT_FALLBACK_CAUSE)).alias("main_cause"),
        F.when(ok, F.col("_urgency")).otherwise(F.lit(DRIFT_DEFAULT_URGENCY)).alias("urgency"),
        F.when(ok, F.col("_confidence")).otherwise(F.lit(DRIFT_DEFAULT_CONFIDENCE)).alias("confidence"),
        F.when(ok, F.col("_actions")).otherwise(empty_actions).alias("suggested_actions"),
        F.when(ok, F.col("_summary"))
        .otherwise(F.substring(F.coalesce(F.col("body"), F.lit("")), 1, DRIFT_FALLBACK_SUMMARY_CHARS))
        .alias("reasoning_summary"),
        F.col("body").alias("raw_response"))


def strategy_reviews_of(responses: DataFrame) -> DataFrame:
    fields = {
        "_market_regime": _sql_text("variant_get(_v, '$.marketRegime')", None),
        "_risk_level": _sql_text("variant_get(_v, '$.riskLevel')", None),
        "_confidence": _sql_text("variant_get(_v, '$.confidence')", None),
        "_patterns": _sql_objects("keyPatterns", PATTERN_FIELDS),
        "_errors": _sql_objects("detectedErrors", ERROR_FIELDS),
        "_changes": _sql_objects("suggestedChanges", CHANGE_FIELDS),
        "_summary": _sql_text("variant_get(_v, '$.reasoningSummary')", ""),
    }
    rows = _parsed(responses, "STRATEGY", fields)
    ok = F.col("parsed")
    fallback_errors = F.array(F.struct(
        F.lit(STRATEGY_FALLBACK_ERROR).alias("error"),
        F.substring(F.coalesce(F.col("body"), F.lit("")), 1, STRATEGY_FALLBACK_EVIDENCE_CHARS).alias("evidence"),
        F.lit(STRATEGY_FALLBACK_SEVERITY).alias("severity")))
    empty_patterns = F.expr("CAST(array() AS ARRAY<STRUCT<pattern: STRING, evidence: STRING, importance: STRING>>)")
    empty_changes = F.expr("CAST(array() AS ARRAY<STRUCT<parameterOrRule: STRING, suggestedChange: STRING, "
                           "why: STRING, expectedEffect: STRING, risk: STRING>>)")
    return rows.select(
        "response_id", "symbol", "strategy_version", "parsed",
        F.when(ok, F.col("_market_regime")).otherwise(F.lit(STRATEGY_FALLBACK_REGIME)).alias("market_regime"),
        F.when(ok, F.col("_risk_level")).otherwise(F.lit(STRATEGY_FALLBACK_RISK)).alias("risk_level"),
        F.when(ok, F.col("_confidence")).otherwise(F.lit(STRATEGY_FALLBACK_CONFIDENCE)).alias("confidence"),
        F.when(ok, F.col("_patterns")).otherwise(empty_patterns).alias("key_patterns"),
        F.when(ok, F.col("_errors")).otherwise(fallback_errors).alias("detected_errors"),
        F.when(ok, F.col("_changes")).otherwise(empty_changes).alias("suggested_changes"),
        F.when(ok, F.col("_summary")).otherwise(F.lit(STRATEGY_FALLBACK_SUMMARY)).alias("reasoning_summary"),
        F.col("body").alias("raw_response"))


def drift_review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed drift reviews from raw model answers."""
    return drift_reviews_of(RawTables(spark, folder).review_responses)


def strategy_review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed strategy reviews from raw model answers."""
    return strategy_reviews_of(RawTables(spark, folder).review_responses)


def store_reviews(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Append the typed drift and strategy reviews below ``out``, each
    response once (re-running adds nothing)."""
    from tradescope.sinks.tables import append_once
    raw = RawTables(spark, folder).review_responses
    paths = {"drift_reviews": f"{out}/drift_reviews", "strategy_reviews": f"{out}/strategy_reviews"}
    for name, rows in (("drift_reviews", drift_reviews_of(raw)), ("strategy_reviews", strategy_reviews_of(raw))):
        append_once(spark, rows, paths[name], "response_id", "symbol")
    return paths
