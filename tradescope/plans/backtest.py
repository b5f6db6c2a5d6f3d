"""Import back-test export files into the fact tables.

One data line describes one back-test trade: its exit, the analyzer setup at
entry, the regime reading at entry and the entry order diagnostic. Each import
reads only the fields of its table; a line with the wrong field count or an
unreadable field is quarantined for that table. Every line is one row (the
same trade in two files gives two rows); test_type is always BACKTEST,
whatever the export's own column says.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions import metrics as M
from tradescope.operators.dedupe import latest_per_key
from tradescope.plans.ingest import FactSet
from tradescope.session import scratch_dir
from tradescope.sinks.tables import new_run_id, table_ddl
from tradescope.sources.backtest import FIELD_COUNT, export_files, export_lines, read_layout, split_lines
from tradescope.sources.tables import RawTables

# Positions (0-based) of the export fields each table reads.
EXIT_LAYOUT = [
    ("ticket", 0, "long"), ("symbol", 1, "string"), ("strategy_version", 3, "string"),
    ("direction", 4, "string"), ("exit_time", 6, "timestamp"), ("entry_price", 7, "double"),
    ("exit_price", 8, "double"), ("stop_loss", 9, "double"), ("profit", 11, "decimal"),
    ("profit_r", 12, "decimal"), ("exit_reason", 13, "string"), ("hit_tp", 67, "boolean"),
    ("hit_sl", 68, "boolean"),
]

SETUP_LAYOUT = [
    ("ticket", 0, "long"), ("symbol", 1, "string"), ("strategy_version", 3, "string"),
    ("direction", 4, "string"), ("setup_time", 5, "timestamp"), ("entry_price", 7, "double"),
    ("stop_loss", 9, "double"), ("take_profit", 10, "double"), ("volume_pass", 14, "boolean"),
    ("volume_ratio", 15, "double"), ("htf_aligned", 16, "boolean"), ("m15_aligned", 17, "boolean"),
    ("bos_pass", 18, "boolean"), ("atr_pass", 19, "boolean"), ("ranging_market", 20, "boolean"),
    ("ma_distance_atr_ratio", 28, "double"), ("session", 32, "string"), ("hour", 33, "int"),
    ("day_of_week", 34, "int"), ("atr_value", 41, "double"), ("ma_distance", 45, "double"),
    ("candle_range", 46, "double"), ("volume_value", 48, "double"), ("volume_average", 49, "double"),
    ("atr_multiplier", 50, "double"), ("risk_distance", 51, "double"), ("risk_atr_ratio", 52, "double"),
    ("spread", 53, "double"), ("momentum_value", 54, "double"), ("rr_ratio", 55, "double"),
    ("setup_allowed", 56, "boolean"), ("reject_reason", 57, "string"),
]

REGIME_LAYOUT = [
    ("ticket", 0, "long"), ("symbol", 1, "string"), ("strategy_version", 3, "string"),
    ("direction", 4, "string"), ("regime_time", 5, "timestamp"), ("is_trend", 21, "boolean"),
    ("is_range", 22, "boolean"), ("is_high_vol", 23, "boolean"), ("is_low_vol", 24, "boolean"),
    ("is_breakout", 25, "boolean"), ("is_pullback", 26, "boolean"), ("atr_ratio", 27, "double"),
    ("ma_distance_atr_ratio", 28, "double"), ("spread_pips", 30, "double"), ("session", 32, "string"),
    ("hour", 33, "int"), ("day_of_week", 34, "int"), ("is_strong_trend", 35, "boolean"),
    ("is_weak_trend", 36, "boolean"), ("is_chop", 37, "boolean"), ("is_normal_vol", 38, "boolean"),
    ("is_spread_stress", 39, "boolean"), ("trend_direction", 40, "string"), ("atr_value", 41, "double"),
    ("atr_average", 42, "double"), ("ma_fast", 43, "double"), ("ma_slow", 44, "double"),
    ("ma_distance", 45, "double"), ("candle_range", 46, "double"), ("candle_range_atr_ratio", 47, "double"),
]

# The entry order of the trade: one ORDER_SEND diagnostic at entry time.
DIAGNOSTIC_LAYOUT = [
    ("ticket", 0, "long"), ("symbol", 1, "string"), ("strategy_version", 3, "string"),
    ("order_type", 4, "string"), ("diagnostic_time", 5, "timestamp"), ("requested_price", 7, "double"),
    ("stop_loss", 9, "double"), ("take_profit", 10, "double"), ("spread_pips", 30, "double"),
    ("slippage_pips", 31, "double"), ("session", 32, "string"), ("atr_value", 41, "double"),
    ("spread_spike", 58, "boolean"), ("stop_distance_pips", 59, "double"), ("stop_too_close", 60, "boolean"),
    ("entry_problem", 61, "boolean"), ("entry_problem_reason", 62, "string"),
    ("execution_problem", 63, "boolean"), ("execution_error_code", 64, "int"),
    ("execution_error_message", 65, "string"), ("stop_atr_ratio", 66, "double"),
]

EXIT_COLUMNS = ["file_name", "line_no", "ticket", "symbol", "test_type", "strategy_version", "direction",
                "exit_time", "entry_price", "exit_price", "stop_loss", "profit", "profit_r", "risk_valid",
                "exit_reason", "hit_tp", "hit_sl"]
SETUP_COLUMNS = ["file_name", "line_no", "ticket", "symbol", "test_type", "strategy_version", "direction",
                 "setup_time", "entry_price", "stop_loss", "take_profit", "volume_pass", "volume_ratio",
                 "htf_aligned", "m15_aligned", "bos_pass", "atr_pass", "ranging_market",
                 "ma_distance_atr_ratio", "session", "hour", "day_of_week", "atr_value", "ma_distance",
                 "candle_range", "volume_value", "volume_average", "atr_multiplier", "risk_distance",
                 "risk_atr_ratio", "spread", "momentum_value", "rr_ratio", "setup_allowed", "reject_reason"]
REGIME_COLUMNS = ["file_name", "line_no", "ticket", "symbol", "test_type", "strategy_version", "direction",
                  "regime_time", "is_trend", "is_range", "is_high_vol", "is_low_vol", "is_breakout",
                  "is_pullback", "atr_ratio", "ma_distance_atr_ratio", "spread_pips", "session", "hour",
                  "day_of_week", "is_strong_trend", "is_weak_trend", "is_chop", "is_normal_vol",
                  "is_spread_stress", "trend_direction", "atr_value", "atr_average", "ma_fast", "ma_slow",
                  "ma_distance", "candle_range", "candle_range_atr_ratio"]
DIAGNOSTIC_COLUMNS = ["file_name", "line_no", "ticket", "symbol", "event_type", "order_type",
                      "requested_price", "executed_price", "slippage_points", "slippage_pips", "spread_pips",
                      "spread_spike", "stop_loss", "take_profit", "stop_distance_pips", "stop_too_close",
                      "entry_problem", "entry_problem_reason", "execution_problem", "execution_error_code",
                      "execution_error_message", "atr_value", "stop_atr_ratio", "session", "diagnostic_time",
                      "test_type", "strategy_version"]

# Points per pip on five-digit quotes.
POINTS_PER_PIP = 10


def _split(read: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    ok = F.size("errors") == 0
    quarantine = read.filter(~ok).select(F.lit(source).alias("source"), "file_name", "line_no", "errors", "line")
    return read.filter(ok), quarantine


def import_exits(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    read = read_layout(parts, EXIT_LAYOUT)
    risk_valid = F.col("entry_price") != F.col("stop_loss")
    profit_r = F.round(F.col("profit_r"), 4).try_cast("decimal(20,4)")
    profit = F.round(F.col("profit"), 2).try_cast("decimal(18,2)")
    # A value that its column can't hold is unreadable.
    too_large = F.array_compact(F.array(F.when(profit.isNull(), F.lit("profit")),
                                        F.when(risk_valid & profit_r.isNull(), F.lit("profit_r"))))
    read = read.withColumn("errors", F.when(F.size("errors") == 0, too_large).otherwise(F.col("errors")))
    accepted, quarantine = _split(read, "backtest_exits")
    out = accepted.select(
        "file_name", "line_no", "ticket", "symbol", F.lit("BACKTEST").alias("test_type"), "strategy_version",
        "direction", "exit_time", "entry_price", "exit_price", "stop_loss",
        profit.alias("profit"),
        F.when(risk_valid, profit_r).alias("profit_r"), risk_valid.alias("risk_valid"),
        "exit_reason", "hit_tp", "hit_sl")
    return out, quarantine


def import_setups(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, quarantine = _split(read_layout(parts, SETUP_LAYOUT), "backtest_setups")
    out = accepted.withColumn("test_type", F.lit("BACKTEST")).select(*SETUP_COLUMNS)
    return out, quarantine


def import_regimes(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, quarantine = _split(read_layout(parts, REGIME_LAYOUT), "backtest_regimes")
    out = accepted.withColumn("test_type", F.lit("BACKTEST")).select(*REGIME_COLUMNS)
    return out, quarantine


def import_diagnostics(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, quarantine = _split(read_layout(parts, DIAGNOSTIC_LAYOUT), "backtest_diagnostics")
    out = (accepted.withColumn("event_type", F.lit("ORDER_SEND"))
           .withColumn("executed_price", F.col("requested_price"))
           .withColumn("slippage_points", F.col("slippage_pips") * POINTS_PER_PIP)
           .withColumn("test_type", F.lit("BACKTEST"))
           .select(*DIAGNOSTIC_COLUMNS))
    return out, quarantine


def backtest_import_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Back-test exits read by position from export lines."""
    return import_exits(split_lines(RawTables(spark, folder).backtest_lines))[0]


def backtest_import_setups(spark: SparkSession, folder: str) -> DataFrame:
    """Back-test setups read by position from export lines."""
    return import_setups(split_lines(RawTables(spark, folder).backtest_lines))[0]


def backtest_import_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Back-test regime readings read by position from export lines."""
    return import_regimes(split_lines(RawTables(spark, folder).backtest_lines))[0]


def backtest_import_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Back-test entry diagnostics read by position from export lines."""
    return import_diagnostics(split_lines(RawTables(spark, folder).backtest_lines))[0]


IMPORTS = {"exits": import_exits, "setups": import_setups, "regime_readings": import_regimes,
           "diagnostics": import_diagnostics}
LINE_KEY = ["file_name", "line_no"]


def store_backtest_files(spark: SparkSession, lines: DataFrame, out: str, files: DataFrame | None = None) -> dict[str, DataFrame]:
    """Import export lines into the four fact tables and a quarantine below ``out``.

    An import only adds files, under an id of its own, and counts once its log is
    written, which comes last: readers see all or nothing of it. A file imported again
    is read from its newest import. ``files`` lists the imported files (default: those
    with lines). Returns the stored tables, among them the log ``imports``.
    """
    parts = split_lines(lines)
    tables, rejected = {}, []
    for name, importer in IMPORTS.items():
        tables[name], bad = importer(parts)
        rejected.append(bad.withColumn("target_table", F.lit(name)))
    tables["quarantine"] = reduce(DataFrame.unionByName, rejected)
    import_id = new_run_id()
    written = {}
    for name, rows in tables.items():
        path = f"{out}/{name}/import_id={import_id}"
        rows.write.parquet(path)
        written[name] = spark.read.schema(rows.schema).parquet(path)
    files = files or lines.select("file_name").distinct()
    tables["imports"] = _import_log(files, written["exits"], written["quarantine"])
    tables["imports"].write.parquet(f"{out}/imports/import_id={import_id}")

    stored = {name: spark.read.schema(f"{table_ddl(rows)}, import_id string").parquet(f"{out}/{name}") for name, rows in tables.items()}
    newest = stored["imports"].groupBy("file_name").agg(F.max("import_id").alias("import_id"))
    return {name: rows.join(newest, ["file_name", "import_id"]).select(tables[name].columns) for name, rows in stored.items()}


def _import_log(files: DataFrame, exits: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row a file: how many lines gave an exit or none, when the first and last trade closed, and what all earned."""
    imported = exits.groupBy("file_name").agg(
        F.count("*").alias("n"), F.min("exit_time").alias("first_exit"), F.max("exit_time").alias("last_exit"),
        F.sum("profit").alias("total_profit"))
    rejected = quarantine.where("target_table = 'exits'").groupBy("file_name").agg(F.count("*").alias("bad"))
    return files.join(imported, "file_name", "left").join(rejected, "file_name", "left").selectExpr(
        "file_name", "CAST(coalesce(n, 0) + coalesce(bad, 0) AS INT) AS data_lines", "CAST(coalesce(n, 0) AS INT) AS imported",
        "CAST(coalesce(bad, 0) AS INT) AS rejected", "first_exit", "last_exit",
        "CAST(coalesce(total_profit, 0) AS DECIMAL(28, 2)) AS total_profit")


def import_export_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Import all export files of ``folder`` into the tables below ``out``; returns the log of these files."""
    files = export_files(spark, folder)
    stored = store_backtest_files(spark, export_lines(spark, folder), out, files)
    return stored["imports"].join(files, "file_name", "left_semi")


def import_backtest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import every export line into the four fact tables, in a new folder below
    the shared checkpoint folder; the result tells, per file and table, how many
    lines are stored there and how many went to quarantine."""
    stored = store_backtest_files(spark, RawTables(spark, folder).backtest_lines, scratch_dir(spark, "backtest"))
    counted = stored["quarantine"].select("file_name", "target_table", F.lit(0).alias("_ok"))
    for name in IMPORTS:
        counted = counted.unionByName(stored[name].select("file_name", F.lit(name).alias("target_table"), F.lit(1).alias("_ok")))
    return (counted.groupBy("file_name", "target_table")
            .agg(F.count(F.lit(1)).cast("int").alias("data_lines"), F.sum("_ok").cast("int").alias("imported_rows"),
                 F.count_if(F.col("_ok") == 0).cast("int").alias("quarantined_lines")))


def _side_results(trades: DataFrame, side: str) -> DataFrame:
    """Figures of one side per symbol and version, its columns named after it."""
    p = F.col("profit")
    added = trades.groupBy("symbol", "strategy_version").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(p > 0).alias("_won"), F.count_if(p < 0).alias("_lost"),
        F.sum("profit_r").alias("_r"), F.count("profit_r").alias("_n_r"),
        F.sum(F.when(p > 0, p)).alias("_gain"), F.sum(F.when(p < 0, p)).alias("_loss"))
    return added.select(
        "symbol", "strategy_version", F.col("_n").cast("int").alias(f"{side}_trades"),
        M.percent("_won", "_n").alias(f"{side}_winrate"),
        F.when(F.col("_n_r") > 0, M.mean("_r", "_n_r")).alias(f"{side}_avg_profit_r"),
        M.profit_factor("_gain", "_loss", F.col("_won") > 0, F.col("_lost") > 0).alias(f"{side}_profit_factor"))


def backtest_forward_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """What the imported back-tests promised and what forward and live trading
    delivered, per symbol and version."""
    facts = FactSet(spark, folder)
    stored = store_backtest_files(spark, facts.raw.backtest_lines, scratch_dir(spark, "backtest"))
    # A trade on several lines counts through the last one.
    tested = latest_per_key(stored["exits"].select("ticket", "symbol", "strategy_version", *LINE_KEY, "profit", "profit_r"),
                            ["ticket", "symbol", "strategy_version"], LINE_KEY)
    traded = facts.exits.filter(F.col("test_type").isin(S.FORWARD_TYPES))
    both = _side_results(tested, "backtest").join(_side_results(traded, "forward"), ["symbol", "strategy_version"], "full")
    return both.select(
        "symbol", "strategy_version", *[F.coalesce(c, F.lit(0)).alias(c) if c.endswith("_trades") else F.col(c)
                                        for c in both.columns[2:]],
        (F.col("forward_winrate") - F.col("backtest_winrate")).cast("decimal(5,2)").alias("winrate_change"))


# --- reference SQL (DuckDB) --------------------------------------------------------
# Fields are 1-based in DuckDB lists; every read field must match its text form.

def _sql_read(pos: int, kind: str) -> tuple[str, str]:
    raw = f"f[{pos + 1}]"
    if kind == "string":
        return raw, f"{raw} IS NOT NULL"
    if kind in ("long", "int"):
        sql_type = "BIGINT" if kind == "long" else "INTEGER"
        return f"TRY_CAST({raw} AS {sql_type})", f"regexp_matches({raw}, '^[+-]?[0-9]+$') AND TRY_CAST({raw} AS {sql_type}) IS NOT NULL"
    number = "regexp_matches({r}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')".format(r=raw)
    if kind == "double":
        return f"TRY_CAST({raw} AS DOUBLE)", number
    if kind == "decimal":
        return f"TRY_CAST({raw} AS DECIMAL(38,10))", f"{number} AND TRY_CAST({raw} AS DECIMAL(38,10)) IS NOT NULL"
    if kind == "boolean":
        return f"({raw} = 'true')", f"{raw} IN ('true', 'false')"
    if kind == "timestamp":
        value = f"try_strptime({raw}, '%Y-%m-%d %H:%M:%S')"
        return value, f"regexp_matches({raw}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') AND {value} IS NOT NULL"
    raise ValueError(kind)


def _exit_import_sql() -> str:
    reads = {name: _sql_read(pos, kind) for name, pos, kind in EXIT_LAYOUT}
    values = ",\n         ".join(f"{v} AS {name}" for name, (v, _) in reads.items())
    checks = " AND ".join(f"coalesce({ok}, false)" for _, ok in reads.values())
    return f"""
WITH lines AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM backtest_lines WHERE line_no <> 1
),
typed AS (
  SELECT file_name, line_no, {values},
         len(f) = {FIELD_COUNT} AND {checks} AS readable
  FROM lines
)
SELECT file_name, line_no, ticket, symbol, 'BACKTEST' AS test_type, strategy_version, direction, exit_time,
       entry_price, exit_price, stop_loss, CAST(round(profit, 2) AS DECIMAL(18,2)) AS profit,
       CASE WHEN entry_price <> stop_loss THEN TRY_CAST(round(profit_r, 4) AS DECIMAL(20,4)) END AS profit_r,
       entry_price <> stop_loss AS risk_valid, exit_reason, hit_tp, hit_sl
FROM typed
WHERE readable AND NOT (entry_price <> stop_loss AND TRY_CAST(round(profit_r, 4) AS DECIMAL(20,4)) IS NULL)"""


BACKTEST_IMPORT_EXITS_SQL = _exit_import_sql()
