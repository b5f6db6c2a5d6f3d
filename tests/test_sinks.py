import datetime as dt
import os
import re
import shutil

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tradescope.plans import execution
from tradescope.plans.ingest import FactSet
from tradescope.sinks.tables import publish_together, published_tables, replace_by_key
from tradescope.sources.tables import table_path

SCHEMA = "report_date string, symbol string, v int"


def test_replace_by_key_keeps_untouched_rows(spark, workdir):
    path = os.path.join(workdir, "t")
    d1, d2, d3, d4 = (dt.date(2026, month, day) for month, day in ((1, 5), (1, 6), (2, 1), (3, 1)))
    schema = "report_date date, symbol string, v int"

    def stored():
        return spark_rows(spark.read.parquet(path).select("report_date", "symbol", "v"))

    first = spark.createDataFrame([(d1, "A", 1), (d1, "B", 1), (d2, "A", 1), (d2, "A", 2), (d4, "A", 3)], schema)
    replace_by_key(spark, first, path, ["report_date", "symbol"], "report_date")
    update = spark.createDataFrame([(d2, "A", 9), (d3, "C", 5)], schema)
    for _ in range(2):
        replace_by_key(spark, update, path, ["report_date", "symbol"], "report_date")
        got = stored()
        assert got == sorted([(d1, "A", 1), (d1, "B", 1), (d2, "A", 9), (d3, "C", 5), (d4, "A", 3)])
    # A recomputed key without new rows loses its stored rows, also the last ones of a month.
    gone = spark.createDataFrame([(d1, "B"), (d4, "A")], "report_date date, symbol string")
    replace_by_key(spark, update.limit(0), path, ["report_date", "symbol"], "report_date", cleared=gone)
    assert stored() == [r for r in got if r[:2] not in ((d1, "B"), (d4, "A"))]


def test_publish_together_switches_both_tables_and_writes_only_touched_dates(spark, workdir):
    root, keys = os.path.join(workdir, "pub"), ["report_date", "symbol"]

    def publish(a, b, cleared=None):
        tables = {name: spark.createDataFrame(rows, SCHEMA) for name, rows in (("a", a), ("b", b))}
        run = publish_together(spark, root, tables, keys, "report_date",
                               cleared and spark.createDataFrame(cleared, "report_date string, symbol string"))
        written = {name: sorted(f for f in os.listdir(os.path.join(root, "runs", run, name)) if "=" in f) for name in tables}
        return written, {name: spark_rows(rows) for name, rows in published_tables(spark, root).items()}

    assert published_tables(spark, root) == {}
    written, tables = publish([("d1", "A", 1), ("d1", "B", 1), ("d2", "A", 1)], [])
    assert tables == {"a": [("d1", "A", 1), ("d1", "B", 1), ("d2", "A", 1)], "b": []}
    first = published_tables(spark, root)
    written, tables = publish([("d1", "A", 3), ("d3", "B", 4)], [("d1", "A", 2)])
    assert written == {"a": ["date=d1", "date=d3"], "b": ["date=d1"]}
    assert tables == {"a": [("d1", "A", 3), ("d1", "B", 1), ("d2", "A", 1), ("d3", "B", 4)], "b": [("d1", "A", 2)]}
    # Who still reads the earlier version sees it unchanged.
    assert spark_rows(first["a"]) == [("d1", "A", 1), ("d1", "B", 1), ("d2", "A", 1)]
    # Recomputed keys without new rows lose their rows, also the last ones of a date.
    written, tables = publish([], [], cleared=[("d1", "A"), ("d2", "A")])
    assert written == {"a": ["date=d1"], "b": []}
    assert tables == {"a": [("d1", "B", 1), ("d3", "B", 4)], "b": []}


def test_ingest_rerun_and_split_input_leave_the_same_tables(spark, small_dir, workdir):
    from tradescope.plans.ingest import run_ingest
    out = os.path.join(workdir, "facts")
    paths = run_ingest(spark, small_dir, out)
    first = {n: spark_rows(spark.read.parquet(p)) for n, p in paths.items()}
    run_ingest(spark, small_dir, out)
    again = {n: spark_rows(spark.read.parquet(p)) for n, p in paths.items()}
    assert first == again
    facts, stored = FactSet(spark, small_dir), FactSet.from_ingested(spark, small_dir, out)
    assert spark_rows(stored.exits) == spark_rows(facts.exits)
    assert spark_rows(stored.setups) == spark_rows(facts.setups)
    assert stored.diagnostics.count() == facts.diagnostics.count()


def test_ingest_in_two_deliveries_equals_one(spark, small_dir, workdir):
    from tradescope.plans.ingest import run_ingest
    from tradescope.sources.tables import table_path
    messages = ["trade_exit_posts", "setup_checks", "regime_readings", "execution_diagnostics",
                "sl_tp_changes", "trade_event_posts", "quote_snapshots"]
    early = os.path.join(workdir, "early")
    for name in messages:
        raw = spark.read.parquet(table_path(small_dir, name))
        raw.filter(F.col("received_at") < "2026-09-01").write.parquet(table_path(early, name))
    split_out, whole_out = os.path.join(workdir, "split"), os.path.join(workdir, "whole")
    run_ingest(spark, early, split_out)
    before = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(split_out)
              for f in files if f.endswith(".parquet")}
    paths = run_ingest(spark, small_dir, split_out)
    # What was stored stays as it was; the second delivery only adds files.
    assert before and all(os.stat(file).st_mtime_ns == time for file, time in before.items())
    whole = run_ingest(spark, small_dir, whole_out)
    for name in paths:
        assert spark_rows(spark.read.parquet(paths[name]).drop("run")) == spark_rows(spark.read.parquet(whole[name]).drop("run")), name


def test_a_version_that_looks_like_a_number_stays_text(spark, small_dir, workdir):
    from tradescope.plans.ingest import run_ingest
    posts = spark.read.parquet(table_path(small_dir, "trade_exit_posts"))
    raw, out = os.path.join(workdir, "raw"), os.path.join(workdir, "facts")
    for name in ("setup_checks", "regime_readings", "execution_diagnostics", "sl_tp_changes", "trade_event_posts", "quote_snapshots"):
        spark.read.parquet(table_path(small_dir, name)).limit(5).write.parquet(table_path(raw, name))
    posts.withColumn("strategy_version", F.lit("1.10")).write.parquet(table_path(raw, "trade_exit_posts"))
    run_ingest(spark, raw, out)
    versions = FactSet.from_ingested(spark, raw, out).exits.select("strategy_version").distinct().collect()
    assert [r.strategy_version for r in versions] == ["1.10"]


def test_messages_delivered_again_change_no_days(spark, small_dir, workdir):
    from tradescope.plans.ingest import run_ingest, touched_since
    again, out = os.path.join(workdir, "again"), os.path.join(workdir, "ingested")
    shutil.copytree(small_dir, again)
    run_ingest(spark, small_dir, out)
    assert not touched_since(spark, out, 0).isEmpty()
    run_ingest(spark, again, out)
    assert touched_since(spark, out, 1).isEmpty()
