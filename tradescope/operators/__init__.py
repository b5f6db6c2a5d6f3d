"""Reusable DataFrame operators (validation, keyed dedupe, top-k)."""
