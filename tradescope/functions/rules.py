"""Field rules for record validation.

A rule is a pair ``(name, valid)`` where ``valid`` is a SQL boolean condition
that holds when the field passes. A NULL outcome counts as a failure, so a
missing value fails every rule on its field. Rules are SQL text so that a whole
rule list compiles into one expression.
"""

from __future__ import annotations

Rule = tuple[str, str]


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def filled(name: str) -> Rule:
    """Present (not NULL)."""
    return name, f"{name} IS NOT NULL"


def number(name: str) -> Rule:
    """A real number: present and not NaN."""
    return name, f"({name} IS NOT NULL AND NOT isnan({name}))"


def non_negative(name: str) -> Rule:
    return name, f"(NOT isnan({name}) AND {name} >= 0)"


def positive(name: str) -> Rule:
    return name, f"(NOT isnan({name}) AND {name} > 0)"


def positive_int(name: str) -> Rule:
    return name, f"{name} > 0"


def non_empty(name: str) -> Rule:
    """Text of at least one character, kept exactly as sent (no trimming)."""
    return name, f"length({name}) > 0"


def one_of(name: str, values: list[str]) -> Rule:
    """Exact, case-sensitive membership in an enum domain."""
    return name, f"{name} IN ({', '.join(sql_string(v) for v in values)})"


def int_between(name: str, low: int, high: int) -> Rule:
    return name, f"{name} BETWEEN {low} AND {high}"


def cross(name: str, valid: str) -> Rule:
    """A rule spanning several fields, reported under its own name."""
    return name, valid
