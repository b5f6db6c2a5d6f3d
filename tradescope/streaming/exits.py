"""Streaming ingest of posted exits and the running reports built on it.

Arriving exit messages are validated per row. Accepted messages are grouped by
the trade key, rejected ones by their msg_id, in one streaming aggregation
that keeps ``max(struct(received_at, msg_id, ...))`` per key in Spark's state
store: the key's current exit (last arrival wins), or the rejected message
once. In update mode every micro-batch emits the current row of each key it
touched.

The sink writes every micro-batch into its own ``batch_id`` partition with
overwrite semantics, so a batch re-run after a failure replaces its own
output and nothing is applied twice; the checkpoint holds offsets and state,
so a restart resumes where the last committed batch ended.

Each emitted exit carries the exit that was current before the batch, so daily
profit and drift are kept up to date from the changes alone (``running``). Read
views over the emitted rows give the current exits and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.functions import metrics as M
from tradescope.operators.dedupe import latest_per_key
from tradescope.operators.validate import with_errors
from tradescope.plans.ingest import exit_rules
from tradescope.session import start_with_state
from tradescope.sinks.tables import exists
from tradescope.streaming import running

RAW_EXIT_SCHEMA = ("msg_id bigint, received_at timestamp, ticket bigint, symbol string, direction string, "
                   "exit_time timestamp, exit_price double, profit decimal(18,2), profit_r decimal(20,4), "
                   "exit_reason string, hit_tp boolean, hit_sl boolean, closed_by_exit_logic boolean, "
                   "closed_by_opposite_bos boolean, test_type string, strategy_version string")

CHANGE_SCHEMA = "key string, kind string, " + RAW_EXIT_SCHEMA + (
    ", errors array<string>, before struct<exit_time: timestamp, profit: decimal(18,2)>")

RAW_COLUMNS = [c.split()[0] for c in RAW_EXIT_SCHEMA.split(", ")]


def exit_changes(messages: DataFrame) -> DataFrame:
    """Per key touched: its current row (a streaming or batch aggregation).

    ``before`` is the exit of the trade that was current before this batch. To know
    it, the state holds time, profit and batch of every delivery of a trade, a few
    small values. A batch is told by its time stamp, which a repeated batch keeps.
    """
    checked = with_errors(messages.select(*RAW_COLUMNS), exit_rules())
    ok = F.size("errors") == 0
    keyed = checked.select(
        F.when(ok, F.to_json(F.struct(*S.KEY4))).otherwise(F.concat(F.lit("msg:"), F.col("msg_id").cast("string")))
        .alias("key"),
        F.when(ok, F.lit("CURRENT")).otherwise(F.lit("REJECTED")).alias("kind"),
        *RAW_COLUMNS, "errors", F.current_timestamp().alias("landed_at"))
    order = ["received_at", "msg_id"]
    rest = [c for c in keyed.columns if c not in [*order, "key", "landed_at"]]
    delivery = F.struct(*order, "landed_at", "exit_time", "profit")
    latest = keyed.groupBy("key").agg(F.expr(f"max(struct({', '.join(order + rest)})) AS _row"),
                                      F.collect_set(F.when(F.col("kind") == "CURRENT", delivery)).alias("_deliveries"))
    before = F.array_max(F.filter("_deliveries", lambda d: d.landed_at != F.current_timestamp()))
    return (latest.withColumn("_before", before)
            .selectExpr("key", "_row.kind", *[f"_row.{c}" for c in RAW_COLUMNS], "_row.errors",
                        "IF(_before IS NULL, NULL, struct(_before.exit_time, _before.profit)) AS before"))


# --- read views over the emitted rows ---------------------------------------------

def _newest(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes.drop("batch_id") if "batch_id" in changes.columns else changes,
                          ["key"], ["received_at", "msg_id"])


def current_exits_view(changes: DataFrame) -> DataFrame:
    return _newest(changes.filter(F.col("kind") == "CURRENT")).select(*S.EXIT_COLUMNS)


def quarantine_view(changes: DataFrame) -> DataFrame:
    rejected = _newest(changes.filter(F.col("kind") == "REJECTED"))
    return rejected.select(
        F.lit("trade_exit_posts").alias("source"), "msg_id", "received_at", "errors",
        F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false"}).alias("payload"))


def weekly_pnl(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day windows ending each date, from daily totals: a day d
    counts for window ends d .. d + days - 1 (a bounded fan-out of ``days`` rows)."""
    spread = daily.withColumn("window_end", F.explode(F.sequence("report_date", F.date_add("report_date", days - 1))))
    g = (spread.groupBy("symbol", "window_end")
         .agg(F.sum("trades").alias("_n"), F.sum("winning_trades").alias("_w"), F.sum("total_profit").alias("_p")))
    return g.select("symbol", "window_end", F.col("_n").cast("int").alias("trades"),
                    F.col("_p").cast("decimal(28,2)").alias("total_profit"),
                    M.percent("_w", "_n").alias("winrate"))


# --- running the stream -------------------------------------------------------------

def _write_partition(rows: DataFrame, path: str, batch_id: int) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


LEVEL_SCHEMA = ("symbol string, strategy_version string, trades_30 int, winrate_30 decimal(5,2), "
                "trades_60 int, winrate_60 decimal(5,2), drift_level string, change_required boolean, "
                "reason string, previous_level string, batch_id int")


def update_reports(spark: SparkSession, out: str, batch_id: int) -> None:
    """Bring daily profit and drift up to date with one stored batch, and record
    an alert for every pair whose drift level it changed. Levels and alerts go
    to the batch's own partition, so a re-run of the batch replaces them."""
    stored = f"{out}/changes/batch_id={batch_id}"
    if not exists(spark, stored):
        return
    changed = spark.read.schema(CHANGE_SCHEMA).parquet(stored).where("kind = 'CURRENT'")
    running.update_daily_profit(changed, out, batch_id)
    current = current_exits_view(read_changes(spark, out).where(F.col("batch_id") <= batch_id))
    _write_partition(running.update_recent_trades(changed, current, out, batch_id), f"{out}/drift_levels", batch_id)
    alerts = (read_levels(spark, out).where(F.col("batch_id") == batch_id).drop("batch_id")
              .where("NOT drift_level <=> previous_level")
              .select(F.xxhash64("symbol", "strategy_version", F.lit(batch_id)).alias("alert_id"), "*"))
    _write_partition(alerts, f"{out}/drift_alerts", batch_id)


def _write_batch(spark: SparkSession, out: str):
    # A batch's own session plans without adaptive execution, so the reports, many small steps, run in ``spark``.
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, f"{out}/changes", batch_id)
        update_reports(spark, out, batch_id)
    return write


def start_exit_stream(spark: SparkSession, source: DataFrame, out: str, checkpoint: str, available_now=True):
    """Start the exit ingest stream from a streaming source of raw exit messages."""
    writer = (exit_changes(source).writeStream.outputMode("update").foreachBatch(_write_batch(spark, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state(spark, writer)


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA + ", batch_id int").parquet(f"{out}/changes")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/drift_alerts")


def read_levels(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(LEVEL_SCHEMA).parquet(f"{out}/drift_levels")
