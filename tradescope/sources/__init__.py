"""Readers of the raw landing tables and raw text formats."""
