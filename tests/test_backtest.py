import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tradescope.plans import backtest
from tradescope.plans.backtest import import_exits, import_regimes, import_setups
from tradescope.sources.backtest import export_lines, split_lines
from tradescope.sources.tables import table_path

# A made-up export line in the 69-field positional layout.
FIELDS = ["12", "AAAUSD", "FORWARD", "v1.0", "BUY", "2026-04-14 06:18:15", "2026-04-14 06:59:05",
          "1.50000", "1.49000", "1.49000", "1.52000", "-47.255", "-1.0000", "STOP_LOSS",
          "true", "0.75", "false", "true", "true", "true", "false",
          "false", "true", "true", "false", "false", "false", "1.6", "0.1", "0.75", "10.00", "0.00",
          "ASIA", "6", "2", "false", "false", "true", "false", "true", "UP", "0.5", "0.3", "1.51",
          "1.50", "0.01", "1.1", "1.9", "1459.8", "1925.9", "0.40", "0.01", "0.02", "10.00", "-24.8",
          "1.8", "true", "", "true", "34.2", "false", "false", "", "false", "0", "BACKTEST_IMPORT",
          "0.58", "false", "true"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_line_rules(spark):
    assert len(FIELDS) == 69
    good = ";".join(FIELDS) + "\r"
    comma = list(FIELDS)
    comma[8] = "1,49000"                         # decimal comma in exit_price
    zero_risk = list(FIELDS)
    zero_risk[9] = zero_risk[7]                  # stop equals entry
    zero_risk[12] = "99999999999999999999999"   # absurd profit_r
    rows = [("f.csv", 1, "header;names\r"), ("f.csv", 2, good), ("f.csv", 3, ";".join(FIELDS[:60]) + "\r"),
            ("f.csv", 4, ";".join(comma) + "\r"), ("f.csv", 5, ";".join(zero_risk) + "\r")]
    parts = split_lines(_lines(spark, rows))
    exits, quarantine = import_exits(parts)
    got = {r.line_no: r for r in exits.collect()}
    assert set(got) == {2, 5}
    assert got[2].test_type == "BACKTEST" and str(got[2].profit) == "-47.26" and got[2].risk_valid
    assert got[5].profit_r is None and got[5].risk_valid is False
    bad = {r.line_no: r.errors for r in quarantine.collect()}
    assert bad == {3: ["field_count"], 4: ["exit_price"]}
    # The comma only breaks a field that setups do not read.
    setups, _ = import_setups(parts)
    assert sorted(r.line_no for r in setups.collect()) == [2, 4, 5]
    assert setups.filter("line_no = 2").first().reject_reason == ""


def test_real_export_lines_parse(spark, medium_dir):
    from tradescope.sources.tables import RawTables
    parts = split_lines(RawTables(spark, medium_dir).backtest_lines)
    exits, quarantine = import_exits(parts)
    regimes, _ = import_regimes(parts)
    data_lines = parts.count()
    assert exits.count() + quarantine.count() == data_lines
    assert exits.filter(F.col("test_type") != "BACKTEST").count() == 0
    assert regimes.count() > 0


def test_exit_import_matches_reference_sql(spark, medium_dir, duck_medium):
    from tests.compare import assert_same
    assert_same(backtest.backtest_import_exits(spark, medium_dir), duck_medium, backtest.BACKTEST_IMPORT_EXITS_SQL)


def test_export_folder_gives_the_same_tables_however_files_are_split(spark, medium_dir, workdir):
    lines = spark.read.parquet(table_path(medium_dir, "backtest_lines")).select("file_name", "line_no", "line").collect()
    texts = defaultdict(list)
    for row in sorted(lines):
        texts[row.file_name].append(row.line)
    # Made-up additions: an empty file, one with a header only, and blank lines between the data.
    one = next(iter(texts))
    texts |= {"no lines.csv": [], "header 100%20 + é#.csv": ["ticket;symbol\r"], "blanks.csv": ["x", "", texts[one][1], "a\rb", texts[one][1]]}
    os.makedirs(f"{workdir}/exports")
    for name, content in texts.items():
        with open(f"{workdir}/exports/{name}", "w", newline="") as file:
            file.write("".join(f"{line}\n" for line in content))
    numbered = {(name, place, line) for name, content in texts.items() for place, line in enumerate(content, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        assert {tuple(row) for row in export_lines(spark, f"{workdir}/exports").collect()} == numbered
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for _ in range(2):
        log = backtest.import_export_folder(spark, f"{workdir}/exports", f"{workdir}/tables").collect()
    found = {row.file_name: row for row in log}
    assert len(log) == len(texts) == len(found)
    assert all(found[name].data_lines == max(0, len(content) - 1) for name, content in texts.items())
    assert found["no lines.csv"][1:] == (0, 0, 0, None, None, 0)
    assert (found["blanks.csv"].imported, found["blanks.csv"].rejected) == (2, 2)
    stored = backtest.store_backtest_files(spark, _lines(spark, list(numbered)), f"{workdir}/tables")
    assert spark_rows(stored["exits"]) == spark_rows(import_exits(split_lines(_lines(spark, list(numbered))))[0])
