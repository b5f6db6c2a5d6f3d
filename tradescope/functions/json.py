"""Strict reading of JSON texts."""

from __future__ import annotations


def one_object_sql(text: str) -> str:
    """SQL: the VARIANT of a text that is exactly one JSON object, else NULL.

    The parser stops after the first value, so ``{"a":1} xyz`` would pass. Put
    into an array and into an object, a text with anything behind the value no
    longer parses in at least one of them.
    """
    parsed = f"try_parse_json({text})"
    return (f"CASE WHEN try_parse_json(concat('[', {text}, ']')) IS NOT NULL "
            f"AND try_parse_json(concat('{{\"v\":', {text}, '}}')) IS NOT NULL "
            f"AND startswith(schema_of_variant({parsed}), 'OBJECT') THEN {parsed} END")
