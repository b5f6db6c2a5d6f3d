"""Running reports that the exit stream keeps up to date as trades change.

Each micro-batch of the stream names the trades whose current exit it changed,
with the exit that was current before. That is enough to update

* the daily profit per symbol: a changed trade is taken off its old day and
  added to its new one;
* the newest forward and live trades of every symbol and version, from which
  the drift level follows.

Work and storage follow what a batch touches. Both tables are divided into
parts, and each part is stored in two copies: a batch writes the parts it touches
over their older copies and reads only the newer ones, so repeating it after a
failure gives the same tables. A part is published at once, several parts one
after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope import schemas as S
from tradescope.plans.drift import PAIR, drift_check_of, recency_order
from tradescope.sinks.tables import exists

DAILY_SCHEMA = ("symbol string, report_date date, trades bigint, winning_trades bigint, "
                "total_profit decimal(38,2)")
RECENT_SCHEMA = ("ticket bigint, symbol string, test_type string, strategy_version string, exit_time timestamp, "
                 "profit decimal(18,2), dropped_until timestamp")
RECENT_COLUMNS = S.KEY4 + ["exit_time", "profit"]

DRIFT_TRADES = 60
# Some more are kept, as corrections can move trades out of the newest ones.
KEPT_TRADES = 4 * DRIFT_TRADES
PAIR_PARTS = 64


# --- tables in parts -----------------------------------------------------------------

def read_parts(spark: SparkSession, path: str, schema: str, parts: list[str] | None = None,
               before_batch: int | None = None) -> DataFrame:
    """The newest copy of each part (or of the given ones), as it was before a batch if one is given."""
    stored_schema = f"{schema}, batch_id bigint, part string, copy int"
    if not exists(spark, path):
        # By its limit the planner knows that nothing is stored, and leaves out what would be read and joined.
        return spark.createDataFrame([], stored_schema).limit(0)
    rows = spark.read.schema(stored_schema).parquet(path)
    if parts is not None:
        rows = rows.where(F.col("part").isin(parts))
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    newest = rows.groupBy("part").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["part", "batch_id"], "left_semi").select(*rows.columns)


def write_parts(rows: DataFrame, stored: DataFrame, path: str, batch_id: int) -> None:
    """Write whole parts over the copies that ``stored``, their state before the batch, doesn't use."""
    used = stored.select("part", "copy").distinct().withColumnRenamed("copy", "used")
    placed = (rows.join(used, "part", "left").withColumn("copy", F.when(F.col("used") == 0, 1).otherwise(0)).drop("used")
              .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    (placed.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part", "copy").parquet(path))


def _parts_of(rows: DataFrame) -> list[str]:
    return [row.part for row in rows.select("part").distinct().collect()]


def _kept(rows: DataFrame) -> DataFrame:
    """Small results that are read more than once, in no more pieces than there are cores."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist()


# --- daily profit --------------------------------------------------------------------

def update_daily_profit(changed: DataFrame, out: str, batch_id: int) -> None:
    """Take changed trades off their old days and add them to their new ones."""
    spark, path, totals = changed.sparkSession, f"{out}/daily_profit", ["trades", "winning_trades", "total_profit"]
    moves = changed.selectExpr("symbol", """inline(array(
        struct(1 AS n, exit_time AS at, profit AS amount), struct(-1 AS n, before.exit_time AS at, before.profit AS amount)))""")
    sums = _kept(moves.where("at IS NOT NULL").groupBy("symbol", F.to_date("at").alias("report_date"))
                 .agg(F.sum("n").alias("trades"), F.expr("sum(IF(amount > 0, n, 0))").alias("winning_trades"),
                      F.expr("sum(n * amount)").cast("decimal(38,2)").alias("total_profit"))
                 .where("trades <> 0 OR winning_trades <> 0 OR total_profit <> 0")
                 .withColumn("part", F.date_format("report_date", "yyyy-MM")))
    months = _parts_of(sums)
    if months:
        stored = read_parts(spark, path, DAILY_SCHEMA, months, batch_id)
        # Days left without trades stay as zeros, so that no part becomes empty.
        rows = (stored.select(*sums.columns).unionByName(sums).groupBy("part", "symbol", "report_date")
                .agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in totals]))
        write_parts(rows, stored, path, batch_id)
    sums.unpersist()


def daily_profit(spark: SparkSession, out: str) -> DataFrame:
    """Trades, winning trades and profit per symbol and exit date, as of the last batch."""
    return read_parts(spark, f"{out}/daily_profit", DAILY_SCHEMA).where("trades > 0").selectExpr(
        "symbol", "report_date", "CAST(trades AS INT) AS trades", "CAST(winning_trades AS INT) AS winning_trades",
        "CAST(total_profit AS DECIMAL(28,2)) AS total_profit")


# --- newest trades and drift -----------------------------------------------------------

def _newest(trades: DataFrame) -> DataFrame:
    """The newest trades of each pair; ``dropped_until`` is the exit time up to which others were left out."""
    pair = Window.partitionBy(*PAIR)
    placed = trades.withColumn("_pos", F.row_number().over(pair.orderBy(*recency_order()))).where(F.col("_pos") <= KEPT_TRADES + 1)
    first_dropped = F.max(F.when(F.col("_pos") > KEPT_TRADES, F.col("exit_time"))).over(pair)
    return placed.withColumn("dropped_until", first_dropped).where(F.col("_pos") <= KEPT_TRADES).drop("_pos")


def update_recent_trades(changed: DataFrame, current_exits: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Put changed forward and live trades in their places; returns the drift of their pairs with its level before.

    Only if corrections moved so many of a pair's trades into the past that fewer
    than DRIFT_TRADES certain ones are left is its list made anew from ``current_exits``.
    """
    spark, path = changed.sparkSession, f"{out}/recent_trades"
    part = F.lpad(F.pmod(F.hash(*PAIR), F.lit(PAIR_PARTS)).cast("string"), 2, "0").alias("part")
    arrived = changed.where(F.col("test_type").isin(S.FORWARD_TYPES)).select(*RECENT_COLUMNS, part, "before")
    parts = _parts_of(arrived)
    stored = read_parts(spark, path, RECENT_SCHEMA, parts, batch_id)
    columns = [*RECENT_COLUMNS, "part"]

    known = stored.groupBy(*PAIR).agg(F.max("dropped_until").alias("_until"))
    # Only trades known before this batch can be among the stored ones.
    kept = stored.join(arrived.where("before IS NOT NULL"), S.KEY4, "left_anti").select(*columns)
    merged = _kept(_newest(kept.unionByName(arrived.select(*columns))).join(known, PAIR, "left")
                   .withColumn("dropped_until", F.greatest("dropped_until", "_until")).drop("_until"))
    short = _kept(merged.where("dropped_until IS NOT NULL").groupBy(*PAIR)
                  .agg(F.count_if(F.col("exit_time") > F.col("dropped_until")).alias("certain"))
                  .where(F.col("certain") < DRIFT_TRADES).select(*PAIR))
    rows = merged
    if not short.isEmpty():
        again = current_exits.where(F.col("test_type").isin(S.FORWARD_TYPES)).join(short, PAIR, "left_semi")
        rows = merged.join(short, PAIR, "left_anti").unionByName(_newest(again.select(*RECENT_COLUMNS, part)))
    write_parts(rows, stored, path, batch_id)
    for done in (merged, short):
        done.unpersist()
    before, after = (drift_check_of(read_parts(spark, path, RECENT_SCHEMA, parts, until)) for until in (batch_id, None))
    return (after.join(before.select(*PAIR, F.col("drift_level").alias("previous_level")), PAIR, "left")
            .join(arrived.select(*PAIR).distinct(), PAIR, "left_semi"))


def drift(spark: SparkSession, out: str) -> DataFrame:
    """Drift of every symbol and version, as of the last batch."""
    return drift_check_of(read_parts(spark, f"{out}/recent_trades", RECENT_SCHEMA))
