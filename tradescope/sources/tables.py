"""Read the raw landing tables of one folder.

Each table is one Parquet dataset named ``<table>.parquet`` below the folder.
Only the columns a job selects are read (Parquet column pruning) and filters
on them are pushed into the scan by the optimizer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = [
    "trade_exit_posts", "setup_checks", "regime_readings", "execution_diagnostics",
    "sl_tp_changes", "trade_event_posts", "quote_snapshots", "backtest_lines",
    "review_responses", "watchlist",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class RawTables:
    """Lazy access to the raw tables of one folder, read once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
