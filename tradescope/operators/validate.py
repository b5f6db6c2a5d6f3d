"""Split records into accepted rows and quarantined rejects.

Every rule is evaluated on every row in one projection; the names of the failed
rules form the ``errors`` array. Rows with no error are accepted. The split is
a pair of filters over the same projection, so no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.functions.rules import Rule, sql_string


def error_sql(rules: list[Rule]) -> str:
    """SQL for the names of the rules a row fails, in rule order."""
    checks = ", ".join(f"CASE WHEN NOT coalesce({cond}, false) THEN {sql_string(name)} END" for name, cond in rules)
    return f"array_compact(array({checks}))"


def error_list(rules: list[Rule]) -> Column:
    """The failed-rule names as one compiled expression."""
    return F.expr(error_sql(rules))


def with_errors(df: DataFrame, rules: list[Rule]) -> DataFrame:
    return df.withColumn("errors", error_list(rules))


def split_valid(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``errors``, rejected rows with ``errors``)."""
    checked = with_errors(df, rules)
    accepted = checked.filter(F.size("errors") == 0).drop("errors")
    rejected = checked.filter(F.size("errors") > 0)
    return accepted, rejected


def quarantine_rows(rejected: DataFrame, source: str, payload_columns: list[str],
                    id_column: str = "msg_id") -> DataFrame:
    """Quarantine records: source table, message id, arrival, failed rules, payload.

    The payload is the JSON text of the record as received (NULL fields kept),
    so a rejected message can be inspected and replayed.
    """
    payload = ", ".join(f"'{c}', {c}" for c in payload_columns)
    received = "received_at" if "received_at" in rejected.columns else "CAST(NULL AS TIMESTAMP)"
    return rejected.selectExpr(
        f"{sql_string(source)} AS source",
        f"CAST({id_column} AS BIGINT) AS msg_id",
        f"{received} AS received_at",
        "errors",
        f"to_json(named_struct({payload}), map('ignoreNullFields', 'false')) AS payload",
    )
