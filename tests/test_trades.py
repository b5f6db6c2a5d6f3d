"""The trade reports against plain Python over the same facts."""

import datetime as dt
from collections import Counter

import pytest
from tradescope.plans import backtest, profiles
from tradescope.plans.ingest import FactSet


@pytest.fixture(scope="module")
def facts(spark, medium_dir):
    return FactSet(spark, medium_dir)


@pytest.fixture(scope="module")
def exits(facts):
    return facts.exits.collect()


def key(row):
    return row.ticket, row.symbol, row.test_type, row.strategy_version


def percent(part, whole):
    return (20000 * part + whole) // (2 * whole) / 100 if whole else None


def test_requested_profiles_are_stored_once(spark, medium_dir, workdir, exits):
    busiest = Counter((e.symbol, e.test_type, e.strategy_version) for e in exits if e.test_type != "UNKNOWN").most_common(1)[0]
    (symbol, kind, version), count = busiest
    asked = [(symbol, "2026-01-01", "2027-12-31", kind, version)] * 2 + [(symbol, "2026-13-01", "2027-01-01", kind, version)]
    requests = spark.createDataFrame(asked, "symbol string, profile_start string, profile_end string, test_type string, "
                                            "strategy_version string")
    for _ in range(2):
        assert profiles.store_requested_profiles(spark, medium_dir, requests, f"{workdir}/profiles").count() == 1
    assert [r.trades for r in spark.read.parquet(f"{workdir}/profiles").collect()] == [count]


def test_importing_backtest_lines_twice_leaves_the_same_tables(spark, small_dir, workdir):
    lines = FactSet(spark, small_dir).raw.backtest_lines
    counts = [{name: table.count() for name, table in backtest.store_backtest_files(spark, lines, workdir).items()}
              for _ in range(2)]
    assert counts[0] == counts[1] and counts[0]["exits"] > 0
    summary = backtest.import_backtest_files(spark, small_dir).collect()
    assert sum(r.imported_rows for r in summary if r.target_table == "exits") == counts[0]["exits"]
    assert sum(r.quarantined_lines for r in summary) == counts[0]["quarantine"]
