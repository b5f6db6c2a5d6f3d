"""Validation and keyed storage of the raw trade messages.

Each source has a rule list (one rule per input field, named after the field,
plus a few cross-field rules). Accepted messages become facts; rejects become
quarantine rows that name every failed rule and keep the payload.

Storage semantics per fact table:

* trade exits: upsert on the trade key, last arrival wins;
* setup checks: insert-if-absent on the trade key, first arrival wins;
* diagnostics: append, each message once (repeated deliveries collapse);
* regime readings, stop/target changes, snapshots, open/close events: append.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions import rules as R
from tradescope.operators.dedupe import earliest_per_key, latest_per_key, one_per_id
from tradescope.operators.validate import quarantine_rows, split_valid
from tradescope.plans.facts_sql import (
    CURRENT_EXITS_CTE, DIAGNOSTICS_CTE, MANAGEMENT_CTE, REGIMES_CTE, SETUPS_CTE, with_ctes)
from tradescope.sinks.tables import exists
from tradescope.sources.tables import RawTables, table_path

ARRIVAL = ["received_at", "msg_id"]


def exit_rules() -> list:
    return [
        R.positive_int("ticket"),
        R.non_empty("symbol"),
        R.one_of("direction", S.DIRECTIONS),
        R.filled("exit_time"),
        R.positive("exit_price"),
        R.filled("profit"),
        R.filled("profit_r"),
        R.non_empty("exit_reason"),
        R.filled("hit_tp"),
        R.filled("hit_sl"),
        R.filled("closed_by_exit_logic"),
        R.filled("closed_by_opposite_bos"),
        R.one_of("test_type", S.TEST_TYPES),
        R.non_empty("strategy_version"),
    ]


def setup_rules() -> list:
    return [
        R.filled("ticket"),
        R.non_empty("symbol"),
        R.one_of("direction", S.DIRECTIONS),
        R.filled("setup_time"),
        R.filled("volume_pass"),
        R.non_negative("volume_value"),
        R.non_negative("volume_average"),
        R.non_negative("volume_ratio"),
        R.filled("htf_aligned"),
        R.filled("m15_aligned"),
        R.filled("bos_pass"),
        R.filled("atr_pass"),
        R.filled("ranging_market"),
        R.non_negative("atr_value"),
        R.non_negative("atr_multiplier"),
        R.non_negative("risk_distance"),
        R.non_negative("risk_atr_ratio"),
        R.non_negative("spread"),
        R.non_negative("candle_range"),
        R.number("momentum_value"),
        R.non_negative("ma_distance"),
        R.non_negative("ma_distance_atr_ratio"),
        R.one_of("session", S.SESSIONS),
        R.int_between("hour", 0, 23),
        R.int_between("day_of_week", 0, 6),
        R.non_negative("entry_price"),
        R.non_negative("stop_loss"),
        R.non_negative("take_profit"),
        R.non_negative("rr_ratio"),
        R.filled("setup_allowed"),
        R.filled("reject_reason"),
        R.one_of("test_type", S.TEST_TYPES),
        R.non_empty("strategy_version"),
    ]


def setup_record_rules() -> list:
    """Judged once the fields are well formed: a refused setup must say why."""
    return [
        R.cross("REJECTED_SETUP_NEEDS_REJECT_REASON", "(coalesce(setup_allowed, true) OR length(reject_reason) > 0)"),
    ]


REGIME_FLAGS = [
    "is_trend", "is_strong_trend", "is_weak_trend", "is_range", "is_chop",
    "is_high_vol", "is_low_vol", "is_normal_vol", "is_breakout", "is_pullback",
    "is_spread_stress",
]


def regime_rules() -> list:
    return [
        R.filled("ticket"),
        R.non_empty("symbol"),
        R.one_of("direction", S.DIRECTIONS),
        R.filled("regime_time"),
        *[R.filled(f) for f in REGIME_FLAGS],
        R.one_of("trend_direction", S.TREND_DIRECTIONS),
        R.non_negative("atr_value"),
        R.non_negative("atr_average"),
        R.non_negative("atr_ratio"),
        R.number("ma_fast"),
        R.number("ma_slow"),
        R.non_negative("ma_distance"),
        R.non_negative("ma_distance_atr_ratio"),
        R.non_negative("candle_range"),
        R.non_negative("candle_range_atr_ratio"),
        R.non_negative("spread_pips"),
        R.one_of("session", S.SESSIONS),
        R.int_between("hour", 0, 23),
        R.int_between("day_of_week", 0, 6),
        R.one_of("test_type", S.TEST_TYPES),
        R.non_empty("strategy_version"),
    ]


def diagnostic_rules() -> list:
    return [
        R.filled("ticket"),
        R.non_empty("symbol"),
        R.one_of("event_type", S.DIAGNOSTIC_EVENT_TYPES),
        R.one_of("order_type", S.DIRECTIONS),
        R.non_negative("requested_price"),
        R.non_negative("executed_price"),
        R.number("slippage_points"),
        R.number("slippage_pips"),
        R.non_negative("spread_pips"),
        R.filled("spread_spike"),
        R.non_negative("stop_loss"),
        R.non_negative("take_profit"),
        R.non_negative("stop_distance_pips"),
        R.filled("stop_too_close"),
        R.filled("entry_problem"),
        R.filled("entry_problem_reason"),
        R.filled("execution_problem"),
        R.filled("execution_error_code"),
        R.filled("execution_error_message"),
        R.non_negative("atr_value"),
        R.non_negative("stop_atr_ratio"),
        R.one_of("session", S.SESSIONS),
        R.filled("diagnostic_time"),
        R.one_of("test_type", S.TEST_TYPES),
        R.non_empty("strategy_version"),
    ]


def management_rules() -> list:
    return [
        R.positive_int("ticket"),
        R.filled("event_time"),
        R.one_of("event_type", S.MANAGEMENT_EVENT_TYPES),
        R.non_negative("old_sl"),
        R.non_negative("new_sl"),
        R.non_negative("old_tp"),
        R.non_negative("new_tp"),
        R.non_negative("price_at_event"),
        R.non_empty("reason"),
        R.one_of("test_type", S.TEST_TYPES),
        R.non_empty("strategy_version"),
    ]


def snapshot_rules() -> list:
    return [
        R.positive_int("ticket"),
        R.non_empty("symbol"),
        R.positive("spread"),
        R.positive("atr"),
        R.one_of("trend_status", S.TREND_DIRECTIONS),
        R.one_of("session", S.SESSIONS),
        R.non_negative("candle_range"),
        R.filled("seconds_since_last_move"),
        R.filled("snapshot_time"),
        R.one_of("test_type", S.TEST_TYPES),
        R.non_empty("strategy_version"),
    ]


# --- trade exits: upsert, last arrival wins --------------------------------

def validate_exits(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted exit messages, quarantine rows). Copies of a message stay copies."""
    cols = ["msg_id", "received_at", *[c for c in S.EXIT_COLUMNS if c not in ("msg_id", "received_at")]]
    accepted, rejected = split_valid(posts.select(*cols), exit_rules())
    return accepted, quarantine_rows(one_per_id(rejected), "trade_exit_posts", cols)


def current_exits_from(accepted: DataFrame) -> DataFrame:
    """Current state per trade key: the accepted message with the latest
    (received_at, msg_id). Identical re-deliveries tie and are interchangeable."""
    return latest_per_key(accepted, S.KEY4, ARRIVAL).select(*S.EXIT_COLUMNS)


def upsert_exits(existing: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Apply accepted messages to a stored current-exits table.

    Because the stored rows carry their own (received_at, msg_id), the union
    followed by last-arrival-per-key is idempotent and order-independent:
    re-applying a batch, or applying batches in any order, gives the same table.
    """
    incoming = accepted.select(*S.EXIT_COLUMNS)
    both = incoming if existing is None else existing.select(*S.EXIT_COLUMNS).unionByName(incoming)
    return current_exits_from(both)


# --- setup checks: insert-if-absent, first arrival wins ---------------------

def validate_setups(checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_valid(checks.select(*S.SETUP_COLUMNS), setup_rules() + setup_record_rules())
    accepted = accepted.withColumn("ticket", F.nullif(F.col("ticket"), F.lit(-1).cast("long")))
    return accepted, quarantine_rows(one_per_id(rejected), "setup_checks", S.SETUP_COLUMNS)


def first_setups_from(accepted: DataFrame) -> DataFrame:
    """Keep the earliest arrival per trade key; setups without a ticket
    (analyzer decisions that opened no trade) are all kept, once per message."""
    keyed = accepted.filter(F.col("ticket").isNotNull())
    first = earliest_per_key(keyed, S.KEY4, ARRIVAL)
    untaken = one_per_id(accepted.filter(F.col("ticket").isNull()))
    return first.unionByName(untaken).select(*S.SETUP_COLUMNS)


# --- append-only facts -------------------------------------------------------

def validate_regimes(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_valid(readings.select(*S.REGIME_COLUMNS), regime_rules())
    accepted = accepted.withColumn("ticket", F.nullif(F.col("ticket"), F.lit(-1).cast("long")))
    return accepted, quarantine_rows(rejected, "regime_readings", S.REGIME_COLUMNS)


def validate_diagnostics(diags: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_valid(diags.select(*S.DIAGNOSTIC_COLUMNS), diagnostic_rules())
    return one_per_id(accepted), quarantine_rows(one_per_id(rejected), "execution_diagnostics", S.DIAGNOSTIC_COLUMNS)


def validate_management(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_valid(changes.select(*S.MANAGEMENT_COLUMNS), management_rules())
    return accepted, quarantine_rows(rejected, "sl_tp_changes", S.MANAGEMENT_COLUMNS)


# --- snapshot time text -------------------------------------------------------

# Readable forms of the unchecked snapshot time text: ISO-8601 with 'Z' or a
# numeric offset, 'yyyy-MM-dd HH:mm:ss' taken as UTC, or 12-14 digits of epoch ms.
_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_EPOCH_MS = r"^\d{12,14}$"


def snapshot_instant(text_col: str = "snapshot_time"):
    t = F.col(text_col)
    iso_text = F.regexp_replace(t, r"(\.\d{6})\d+", "$1")
    iso_text = F.regexp_replace(iso_text, r"([+-]\d{2})(\d{2})$", "$1:$2")
    iso_text = F.regexp_replace(iso_text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    iso_text = F.regexp_replace(iso_text, r"(T[0-9:.]+[+-]\d{2})$", "$1:00")
    iso = F.try_to_timestamp(iso_text)
    return (F.when(t.rlike(_ISO_ZONED), iso)
            .when(t.rlike(_PLAIN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(t.rlike(_EPOCH_MS), F.timestamp_millis(t.cast("long"))))


def validate_snapshots(snaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = [c for c in S.SNAPSHOT_COLUMNS if c != "snapshot_ts"]
    accepted, rejected = split_valid(snaps.select(*cols), snapshot_rules())
    accepted = accepted.withColumn("snapshot_ts", snapshot_instant()).select(*S.SNAPSHOT_COLUMNS)
    return accepted, quarantine_rows(rejected, "quote_snapshots", cols)


# --- the fact set of one folder -----------------------------------------------

class FactSet:
    """Validated facts of one raw folder, built lazily and shared within a job.

    Only the tables that a job asks for are read. Nothing is kept between jobs;
    a job whose many branches read the same facts stores them first (``stored``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw = RawTables(spark, folder)
        self._memo: dict[str, object] = {}

    @classmethod
    def from_ingested(cls, spark: SparkSession, raw_folder: str, ingested: str) -> "FactSet":
        """Facts read from the tables ``run_ingest`` keeps below ``ingested``
        (the production path: ingest merges new messages nightly, reports
        read the merged tables). ``raw_folder`` still serves the raw tables
        reports read directly, such as the watchlist."""
        facts, raw = cls(spark, raw_folder), cls(spark, raw_folder)
        for name, source in (("exits", "exit_messages"), ("setups", "setup_messages"), ("regimes", "regime_messages"),
                             ("diagnostics", "diagnostic_messages"), ("management", "management_messages"),
                             ("snapshots", "snapshot_messages"), ("trade_events", "trade_event_messages")):
            like = getattr(raw, source)()[0]
            facts._memo[source] = (spark.read.schema(like.schema).parquet(f"{ingested}/{name}"), None)
        return facts

    def with_exits(self, current: DataFrame) -> "FactSet":
        """The same facts, with the current exits read from a table that keeps them."""
        copy = FactSet(self.spark, self.raw.folder)
        copy._memo = self._memo | {"exits": current}
        return copy

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # accepted messages and quarantine per source
    def exit_messages(self):
        return self._get("exit_messages", lambda: validate_exits(self.raw.trade_exit_posts))

    def setup_messages(self):
        return self._get("setup_messages", lambda: validate_setups(self.raw.setup_checks))

    def regime_messages(self):
        return self._get("regime_messages", lambda: validate_regimes(self.raw.regime_readings))

    def diagnostic_messages(self):
        return self._get("diagnostic_messages", lambda: validate_diagnostics(self.raw.execution_diagnostics))

    def management_messages(self):
        return self._get("management_messages", lambda: validate_management(self.raw.sl_tp_changes))

    def snapshot_messages(self):
        return self._get("snapshot_messages", lambda: validate_snapshots(self.raw.quote_snapshots))

    def trade_event_messages(self):
        from tradescope.sources.trade_events import validate_trade_events
        return self._get("trade_event_messages", lambda: validate_trade_events(self.raw.trade_event_posts))

    # facts as later jobs use them
    @property
    def exits(self) -> DataFrame:
        """Current exits: one row per trade key, last arrival wins."""
        return self._get("exits", lambda: current_exits_from(self.exit_messages()[0]))

    @property
    def setups(self) -> DataFrame:
        return self._get("setups", lambda: first_setups_from(self.setup_messages()[0]))

    @property
    def regimes(self) -> DataFrame:
        return self.regime_messages()[0]

    @property
    def diagnostics(self) -> DataFrame:
        return self.diagnostic_messages()[0]

    @property
    def management(self) -> DataFrame:
        return self.management_messages()[0]

    @property
    def snapshots(self) -> DataFrame:
        return self.snapshot_messages()[0]

    @property
    def trade_events(self) -> DataFrame:
        return self.trade_event_messages()[0]

    def stored(self, out: str, names=("exit_messages", "exits", "setups", "regimes", "diagnostics",
                                      "management", "trade_events")) -> "FactSet":
        """Write the accepted facts to tables below ``out`` and return a fact
        set that reads them back.

        A job that derives many reports from the same facts validates and
        deduplicates once; the written tables also cut the lineage, so a lost
        executor re-reads stored rows instead of recomputing the ingest.
        """
        copy = FactSet(self.spark, self.raw.folder)
        copy.raw = self.raw
        builders = {"exit_messages": lambda: self.exit_messages()[0], "exits": lambda: self.exits,
                    "setups": lambda: self.setups, "regimes": lambda: self.regimes,
                    "diagnostics": lambda: self.diagnostics, "management": lambda: self.management,
                    "trade_events": lambda: self.trade_events}
        memo_names = {"exit_messages": "exit_messages", "regimes": "regime_messages",
                      "diagnostics": "diagnostic_messages", "management": "management_messages",
                      "trade_events": "trade_event_messages"}
        for name in names:
            builders[name]().write.mode("overwrite").parquet(f"{out}/{name}")
            table = self.spark.read.parquet(f"{out}/{name}")
            if name in memo_names:
                copy._memo[memo_names[name]] = (table, table.limit(0))
            else:
                copy._memo[name] = table
        return copy

    def quarantine(self) -> DataFrame:
        """All quarantine rows of the seven message sources."""
        parts = [
            self.exit_messages()[1], self.setup_messages()[1], self.regime_messages()[1],
            self.diagnostic_messages()[1], self.management_messages()[1],
            self.trade_event_messages()[1], self.snapshot_messages()[1],
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# --- jobs ---------------------------------------------------------------------

def ingest_trade_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Current exits of the folder's posted exits (validated, last arrival per key)."""
    return FactSet(spark, folder).exits


def ingest_setup_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validated setups, ticket -1 as NULL, the first arrival per trade key."""
    return FactSet(spark, folder).setups


def ingest_regime_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validated regime readings, ticket -1 as NULL; every reading kept."""
    return FactSet(spark, folder).regimes


def ingest_execution_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Validated order diagnostics, each message once."""
    return FactSet(spark, folder).diagnostics


def ingest_sl_tp_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Validated stop-loss / take-profit changes."""
    return FactSet(spark, folder).management


def ingest_quote_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Validated snapshots with a timestamp read from the time text where readable."""
    return FactSet(spark, folder).snapshots


def ingest_trade_events(spark: SparkSession, folder: str) -> DataFrame:
    """Open/close events parsed from JSON bodies with strict JSON types."""
    return FactSet(spark, folder).trade_events


def run_ingest(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Validate the messages in new files of ``folder`` and add them to the tables below ``out``.

    Accepted messages and the quarantine are stored once each, in a folder for each
    run, and stored files are never rewritten. Which exit of a trade is current, and which
    setup came first, is settled on reading (``FactSet.from_ingested``).

    Every run that finds new files gets the next number. ``touched`` keeps by run the
    (symbol, report_date) whose reports its messages change, whatever time stamps these
    carry, and ``deliveries`` the files that were read. The latter is written last, so
    a run that failed halfway is repeated with the same files and adds nothing twice.
    """
    from tradescope.sources.trade_events import validate_trade_events
    sources = {"exits": ("trade_exit_posts", validate_exits), "setups": ("setup_checks", validate_setups),
               "regimes": ("regime_readings", validate_regimes), "diagnostics": ("execution_diagnostics", validate_diagnostics),
               "management": ("sl_tp_changes", validate_management), "snapshots": ("quote_snapshots", validate_snapshots),
               "trade_events": ("trade_event_posts", validate_trade_events)}
    paths = {name: f"{out}/{name}" for name in (*sources, "quarantine")}
    run, delivered, arrived = last_ingest_run(spark, out) + 1, [], {}
    for name, (table, validate) in sources.items():
        files = _new_files(spark, table_path(folder, table), out)
        if not files:
            continue
        delivered += files
        accepted, rejected = validate(spark.read.parquet(*[file.path for file in files]))
        _store_new(spark, accepted, paths[name], run, "event_time" if name == "trade_events" else "received_at")
        arrived[name] = spark.read.schema(accepted.schema).parquet(f"{paths[name]}/run={run}")
        _store_new(spark, rejected.drop("source"), f"{paths['quarantine']}/source={table}", run, "received_at")
    if delivered:
        exits = FactSet.from_ingested(spark, folder, out).exit_messages()[0]
        _touched_days(exits, arrived).write.mode("overwrite").parquet(f"{out}/touched/run={run}")
        spark.createDataFrame(delivered, FILE).coalesce(1).write.mode("overwrite").parquet(f"{out}/deliveries/run={run}")
    return paths


def _store_new(spark: SparkSession, messages: DataFrame, path: str, run: int, time: str) -> None:
    """Store the messages that no earlier run has stored.

    Copies of a message carry the same ``time``, so only stored messages from the
    same stretch of time are searched for them; files are sorted by it.
    """
    fresh = one_per_id(messages)
    if run > 1 and exists(spark, path):
        first, last = messages.agg(F.min(time), F.max(time)).first()
        stored = spark.read.schema(f"msg_id long, {time} timestamp, run int").parquet(path).where(F.col("run") < run)
        if first is not None:
            fresh = fresh.join(stored.where(F.col(time).between(first, last)).select("msg_id"), "msg_id", "left_anti")
    fresh.select(messages.columns).sortWithinPartitions(time).write.mode("overwrite").parquet(f"{path}/run={run}")


FILE = "path string, modificationTime timestamp, length long"


def last_ingest_run(spark: SparkSession, out: str) -> int:
    """Number of the last finished ingest run into ``out``; 0 before the first."""
    if not exists(spark, f"{out}/deliveries"):
        return 0
    return spark.read.schema(f"{FILE}, run int").parquet(f"{out}/deliveries").agg(F.max("run")).first()[0] or 0


def touched_since(spark: SparkSession, out: str, run: int) -> DataFrame:
    """(symbol, report_date) whose reports changed through the finished ingest runs after number ``run``."""
    touched = spark.read.schema("symbol string, report_date date, run int").parquet(f"{out}/touched")
    return touched.where(F.col("run").between(run + 1, last_ingest_run(spark, out))).select("symbol", "report_date").distinct()


def _new_files(spark: SparkSession, path: str, out: str) -> list:
    """Files at ``path`` that no finished run has read; a file that was replaced is new again."""
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    if exists(spark, f"{out}/deliveries"):
        files = files.join(spark.read.schema(FILE).parquet(f"{out}/deliveries"), files.columns, "left_anti")
    return files.collect()


def _touched_days(exits: DataFrame, arrived: dict[str, DataFrame]) -> DataFrame:
    """Days on which a trade with new messages ever closed, and the days of new diagnostics.

    A correction can move a trade to another day, so each day that any message of the
    trade names counts.
    """
    day = F.to_date("exit_time").alias("report_date")
    keyed = [rows.where("ticket IS NOT NULL").select(*S.KEY4) for name, rows in arrived.items()
             if name in ("exits", "setups", "regimes", "diagnostics")]
    days = []
    if keyed:
        trades = reduce(DataFrame.unionByName, keyed).distinct()
        days.append(exits.join(trades, S.KEY4, "left_semi").select("symbol", day))
    if "management" in arrived:
        trades = [key for key in S.KEY4 if key != "symbol"]
        days.append(exits.join(arrived["management"].select(*trades).distinct(), trades, "left_semi").select("symbol", day))
    if "diagnostics" in arrived:
        days.append(arrived["diagnostics"].select("symbol", F.to_date("diagnostic_time").alias("report_date")))
    return reduce(DataFrame.unionByName, days, exits.limit(0).select("symbol", day)).distinct()


def quarantine_summary_of(quarantine: DataFrame) -> DataFrame:
    """Rejected messages per (source, failed rule); a message failing several
    rules counts once under each."""
    per_rule = quarantine.select("source", "msg_id", F.explode("errors").alias("rule"))
    return (per_rule.groupBy("source", "rule")
            .agg(F.count_distinct("msg_id").alias("rejected_messages")))


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected message once: source table, msg_id, arrival, failed
    rules and the payload as received, for inspection and replay."""
    return FactSet(spark, folder).quarantine()


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per source table and failed rule."""
    return quarantine_summary_of(FactSet(spark, folder).quarantine())


# --- reference SQL (DuckDB) --------------------------------------------------------

INGEST_TRADE_EXITS_SQL = with_ctes(CURRENT_EXITS_CTE) + "SELECT * EXCLUDE (exit_date) FROM current_exits"
INGEST_SETUP_CHECKS_SQL = with_ctes(SETUPS_CTE) + "SELECT * FROM setups"
INGEST_REGIME_READINGS_SQL = with_ctes(REGIMES_CTE) + "SELECT * FROM regimes"
INGEST_EXECUTION_DIAGNOSTICS_SQL = with_ctes(DIAGNOSTICS_CTE) + "SELECT * FROM diagnostics"
INGEST_SL_TP_CHANGES_SQL = with_ctes(MANAGEMENT_CTE) + "SELECT * FROM management"

# Open/close events: DuckDB's JSON types stand in for the strict JSON typing.
_JSON_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def _json_text(field: str) -> str:
    return f"(json_type(jbody, '$.{field}') = 'VARCHAR' AND length(jbody->>'$.{field}') > 0)"


def _json_enum(field: str, values: list[str]) -> str:
    quoted = ", ".join(f"'{v}'" for v in values)
    return f"(json_type(jbody, '$.{field}') = 'VARCHAR' AND jbody->>'$.{field}' IN ({quoted}))"


def _json_number(field: str, condition: str = "") -> str:
    value = f"TRY_CAST(jbody->>'$.{field}' AS DOUBLE)"
    extra = f" AND {value} {condition}" if condition else ""
    return f"(json_type(jbody, '$.{field}') IN {_JSON_NUMBER}{extra})"


_EVENT_TIME = ("CASE WHEN json_type(jbody, '$.eventTime') = 'VARCHAR' AND regexp_matches(jbody->>'$.eventTime', "
               "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?Z$') "
               "THEN TRY_CAST(rtrim(jbody->>'$.eventTime', 'Z') AS TIMESTAMP) END")

INGEST_TRADE_EVENTS_SQL = f"""
WITH parsed AS (
  SELECT msg_id, jbody, coalesce(json_type(jbody) = 'OBJECT', false) AS is_object
  FROM (SELECT msg_id, CASE WHEN json_valid(body) THEN body END AS jbody FROM trade_event_posts)
),
checked AS (
  SELECT *,
    is_object
    AND {_json_number('ticket', '> 0')} AND TRY_CAST(jbody->>'$.ticket' AS DOUBLE) = floor(TRY_CAST(jbody->>'$.ticket' AS DOUBLE))
    AND {_json_enum('eventType', S.TRADE_EVENT_TYPES)} AND {_json_text('symbol')}
    AND {_json_enum('orderType', S.TRADE_ORDER_TYPES)}
    AND {_json_number('lots', '> 0')} AND {_json_number('entryPrice', '> 0')}
    AND (json_type(jbody, '$.exitPrice') IS NULL OR {_json_number('exitPrice')})
    AND {_json_number('stopLoss', '>= 0')} AND {_json_number('takeProfit', '>= 0')}
    AND {_json_number('profit')} AND {_json_text('reason')} AND ({_EVENT_TIME}) IS NOT NULL
    AND {_json_enum('testType', S.TEST_TYPES)} AND {_json_text('strategyVersion')} AS fields_ok
  FROM parsed
)
SELECT msg_id, CAST(TRY_CAST(jbody->>'$.ticket' AS DOUBLE) AS BIGINT) AS ticket,
       jbody->>'$.eventType' AS event_type, jbody->>'$.symbol' AS symbol, jbody->>'$.orderType' AS order_type,
       TRY_CAST(jbody->>'$.lots' AS DOUBLE) AS lots, TRY_CAST(jbody->>'$.entryPrice' AS DOUBLE) AS entry_price,
       TRY_CAST(jbody->>'$.exitPrice' AS DOUBLE) AS exit_price,
       TRY_CAST(jbody->>'$.stopLoss' AS DOUBLE) AS stop_loss, TRY_CAST(jbody->>'$.takeProfit' AS DOUBLE) AS take_profit,
       CAST(round(TRY_CAST(jbody->>'$.profit' AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS profit,
       jbody->>'$.reason' AS reason, {_EVENT_TIME} AS event_time,
       jbody->>'$.testType' AS test_type, jbody->>'$.strategyVersion' AS strategy_version
FROM checked
WHERE fields_ok AND NOT (jbody->>'$.eventType' = 'OPEN' AND coalesce(TRY_CAST(jbody->>'$.exitPrice' AS DOUBLE) > 0, false))
"""

# Snapshots: the readable time forms parsed by DuckDB's own casts.
INGEST_QUOTE_SNAPSHOTS_SQL = """
SELECT msg_id, received_at, ticket, symbol, spread, atr, trend_status, session, candle_range,
       seconds_since_last_move, snapshot_time,
       CASE
         WHEN regexp_matches(snapshot_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
           THEN timezone('UTC', TRY_CAST(snapshot_time AS TIMESTAMPTZ))
         WHEN regexp_matches(snapshot_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN TRY_CAST(snapshot_time AS TIMESTAMP)
         WHEN regexp_matches(snapshot_time, '^[0-9]{12,14}$')
           THEN epoch_ms(CAST(snapshot_time AS BIGINT))
       END AS snapshot_ts,
       test_type, strategy_version
FROM quote_snapshots
WHERE ticket > 0 AND length(symbol) > 0 AND spread > 0 AND NOT isnan(spread) AND atr > 0 AND NOT isnan(atr)
  AND trend_status IN ('UP', 'DOWN', 'FLAT') AND session IN ('ASIA', 'LONDON', 'NEW_YORK', 'OFF_HOURS')
  AND candle_range >= 0 AND NOT isnan(candle_range) AND seconds_since_last_move IS NOT NULL
  AND snapshot_time IS NOT NULL AND test_type IN ('BACKTEST', 'FORWARD', 'LIVE', 'UNKNOWN')
  AND length(strategy_version) > 0
"""
