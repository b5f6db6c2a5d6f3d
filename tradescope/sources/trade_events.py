"""Open/close trade events posted as raw JSON bodies.

Bodies are parsed with ``try_parse_json`` into Spark's VARIANT type, which keeps
the JSON type of every field. That makes the rules strict the way the posting
contract is: a number sent as text, a string sent as a number, or an explicit
``null`` for an optional field all fail. Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions.json import one_object_sql
from tradescope.functions.rules import sql_string
from tradescope.operators.validate import error_list, quarantine_rows

# ISO-8601 date-time in UTC ('Z'), seconds and fractions optional.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z$"

# What the stored types hold: a bigint ticket, a profit of 16 digits before the point.
LARGEST_TICKET = (1 << 63) - 1
PROFIT_LIMIT = 10 ** 16 - 1

# Body fields: JSON name, snake-case name, and the SQL type its value is read as.
FIELDS = [
    ("ticket", "ticket", "decimal(38,6)"),
    ("eventType", "event_type", "string"),
    ("symbol", "symbol", "string"),
    ("orderType", "order_type", "string"),
    ("lots", "lots", "double"),
    ("entryPrice", "entry_price", "double"),
    ("exitPrice", "exit_price", "double"),
    ("stopLoss", "stop_loss", "double"),
    ("takeProfit", "take_profit", "double"),
    ("profit", "profit", "decimal(38,10)"),
    ("reason", "reason", "string"),
    ("eventTime", "event_time", "string"),
    ("testType", "test_type", "string"),
    ("strategyVersion", "strategy_version", "string"),
]

_NUMBER_TYPE_SQL = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


def _read_fields_sql() -> str:
    """One struct holding, per body field, its JSON type name and typed value."""
    parts = ["'_object', _v IS NOT NULL"]
    for json_name, snake, sql_type in FIELDS:
        parts.append(f"'_t_{snake}', schema_of_variant(variant_get(_v, '$.{json_name}'))")
        parts.append(f"'{snake}', try_variant_get(_v, '$.{json_name}', '{sql_type}')")
    return "inline(array(named_struct(" + ", ".join(parts) + ")))"


def _is_number(snake: str) -> str:
    return f"(_t_{snake} IN {_NUMBER_TYPE_SQL} OR startswith(_t_{snake}, 'DECIMAL'))"


def _is_text(snake: str) -> str:
    return f"(_t_{snake} = 'STRING' AND length({snake}) > 0)"


def _is_enum(snake: str, values: list[str]) -> str:
    quoted = ", ".join(f"'{v}'" for v in values)
    return f"(_t_{snake} = 'STRING' AND {snake} IN ({quoted}))"


def _iso_time_sql() -> str:
    """The event time when it is ISO-8601 text in UTC, else NULL."""
    trimmed = (f"regexp_replace(regexp_replace(event_time, {sql_string(r'(\.\d{6})\d+')}, '$1'), "
               f"{sql_string(r'(T\d{2}:\d{2})Z$')}, '$1:00Z')")
    return (f"CASE WHEN _t_event_time = 'STRING' AND event_time RLIKE {sql_string(ISO_UTC)} "
            f"THEN try_to_timestamp({trimmed}) END")


def _field_rules() -> list[tuple[str, str]]:
    """(rule name, SQL condition that holds when the field is valid)."""
    return [
        ("ticket", f"({_is_number('ticket')} AND ticket > 0 AND ticket = floor(ticket) AND ticket <= {LARGEST_TICKET})"),
        ("event_type", _is_enum("event_type", S.TRADE_EVENT_TYPES)),
        ("symbol", _is_text("symbol")),
        ("order_type", _is_enum("order_type", S.TRADE_ORDER_TYPES)),
        ("lots", f"({_is_number('lots')} AND lots > 0)"),
        ("entry_price", f"({_is_number('entry_price')} AND entry_price > 0)"),
        ("exit_price", f"(_t_exit_price IS NULL OR {_is_number('exit_price')})"),
        ("stop_loss", f"({_is_number('stop_loss')} AND stop_loss >= 0)"),
        ("take_profit", f"({_is_number('take_profit')} AND take_profit >= 0)"),
        ("profit", f"({_is_number('profit')} AND abs(profit) < {PROFIT_LIMIT})"),
        ("reason", _is_text("reason")),
        ("event_time", f"({_iso_time_sql()}) IS NOT NULL"),
        ("test_type", _is_enum("test_type", S.TEST_TYPES)),
        ("strategy_version", _is_text("strategy_version")),
    ]


def validate_trade_events(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted events with snake-case columns, quarantine rows).

    The body is parsed once per row; every field is read once into a plain
    column (through a one-row ``inline`` so that the later filters are not
    rewritten into repeated parses), and the rules are evaluated on those.
    """
    # A field named twice is valid JSON; the last value counts.
    posts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = (posts.select("msg_id", "received_at", "body", F.expr(one_object_sql("body")).alias("_v"))
              .select("msg_id", "received_at", "body", F.expr(_read_fields_sql())))
    open_rule = [("OPEN_TRADE_HAS_EXIT_PRICE",
                  "NOT (_t_event_type = 'STRING' AND event_type = 'OPEN' AND coalesce(exit_price > 0, false))")]
    checked = parsed.withColumn(
        "errors",
        F.when(~F.col("_object"), F.array(F.lit("JSON_PARSE_ERROR")))
        .otherwise(error_list(_field_rules() + open_rule)))
    accepted = checked.filter(F.size("errors") == 0).select(
        "msg_id", F.expr("CAST(ticket AS BIGINT)").alias("ticket"), "event_type", "symbol", "order_type",
        "lots", "entry_price", "exit_price", "stop_loss", "take_profit",
        F.expr("CAST(round(profit, 2) AS DECIMAL(18,2))").alias("profit"), "reason",
        F.expr(_iso_time_sql()).alias("event_time"), "test_type", "strategy_version")
    rejected = checked.filter(F.size("errors") > 0)
    return accepted, quarantine_rows(rejected, "trade_event_posts", ["msg_id", "received_at", "body"])
