"""Keyed writes on plain Parquet tables.

Parquet has no MERGE, so replacing rows by key is done partition-wise: only the
partitions that hold a recomputed key are read, merged with the new rows
(new rows win on their keys, every other stored row is kept), staged in the
shared checkpoint folder, and written back with dynamic partition overwrite.
Untouched partitions are never read or rewritten. The staging copy cuts the
lineage between reading and overwriting the same partitions, and a job that
is retried after losing executors re-runs the same deterministic merge.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.session import scratch_dir


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def new_run_id() -> str:
    """A new id; later ones sort behind earlier ones."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def replace_by_key(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                   dated_by: str, cleared: DataFrame | None = None) -> None:
    """Store ``rows`` at ``path`` so that each recomputed key holds exactly the
    new rows (earlier rows of that key are removed) and all other keys keep
    their stored rows. ``cleared`` lists the recomputed keys when some of them
    may now have no rows at all (default: the keys of ``rows``).
    ``dated_by`` must be a date among ``keys``; the table is divided by its ``month``."""
    month = F.date_format(dated_by, "yyyy-MM").alias("month")
    if not exists(spark, path):
        _gathered(rows.select("*", month), "month").write.mode("overwrite").partitionBy("month").parquet(path)
        return
    replaced = (rows.select(*keys) if cleared is None
                else cleared.select(*keys).unionByName(rows.select(*keys))).distinct()
    months = [row[0] for row in replaced.select(month).distinct().collect()]
    stored = spark.read.schema(f"{table_ddl(rows)}, month string").parquet(path).where(F.col("month").isin(months))
    merged = stored.join(replaced, keys, "left_anti").unionByName(rows.select("*", month))
    staging = scratch_dir(spark, "staging")
    merged.write.mode("overwrite").parquet(staging)
    (_gathered(spark.read.parquet(staging), "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    # A month without rows is not among the written ones, so it is emptied by itself.
    left = {row.month for row in spark.read.parquet(staging).select("month").distinct().collect()}
    for emptied in set(months) - left:
        rows.limit(0).write.mode("overwrite").parquet(f"{path}/month={emptied}")
    remove_own(spark, staging)


def table_ddl(rows: DataFrame) -> str:
    """The columns of ``rows`` as text, to which others can be added."""
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)


def append_once(spark: SparkSession, rows: DataFrame, path: str, id_column: str, partition_by: str) -> None:
    """Append the rows whose ``id_column`` is not stored yet. Stored files stay
    as they are, and repeating the call, also after a failed one, adds nothing twice.

    Copies of a row must have the same ``partition_by``: only the partitions of the
    new rows are searched for them.
    """
    fresh = rows.dropDuplicates([id_column])
    if exists(spark, path):
        places = [row[0] for row in rows.select(partition_by).distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(path)
        stored = stored.where(F.col(partition_by).isin(places) | F.col(partition_by).isNull())
        fresh = fresh.join(stored.select(id_column), id_column, "left_anti")
    _gathered(fresh.select(*rows.columns), partition_by).write.mode("append").partitionBy(partition_by).parquet(path)


def _gathered(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rows of one partition brought together, so that few files arise; large partitions stay divided."""
    return rows.hint("rebalance", partition_by)


def replace_run(rows: DataFrame, path: str, run_id: str) -> None:
    """Store ``rows`` as the output of one run; repeating the run replaces them."""
    (rows.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


MANIFEST_SCHEMA = "run_id string, published_at timestamp, table_name string, columns string, folders map<string,string>"


def publish_together(spark: SparkSession, root: str, tables: dict[str, DataFrame], keys: list[str],
                     dated_by: str, cleared: DataFrame | None = None) -> str:
    """Publish several tables as one version: readers see all or none.

    New rows replace the published ones of their ``keys``. ``cleared`` optionally
    lists recomputed keys whose earlier rows go even if no new row replaces them.
    Each date of ``dated_by``, one of the keys, has a folder of its own, which never
    changes: a version writes the dates it touches below ``root/runs/<run_id>/<table>``
    and takes over the folders of all others. Only after every table is written is
    the version added to the manifest, which names its folders. Returns the run id.
    """
    run_id, entries, current = new_run_id(), [], _newest_version(spark, root)
    for name, rows in tables.items():
        target, columns = f"{root}/runs/{run_id}/{name}", table_ddl(rows)
        folders, staging = dict(current[name].folders) if name in current else {}, None
        if folders:
            staging = scratch_dir(spark, "staging")
            rows.write.parquet(staging)
            rows = spark.read.schema(columns).parquet(staging)
            replaced = rows.select(*keys)
            if cleared is not None:
                replaced = replaced.unionByName(cleared.select(*keys))
            touched = [row[0] for row in replaced.select(F.col(dated_by).cast("string")).distinct().collect()]
            before = [folders.pop(date) for date in touched if date in folders]
            if before:
                rows = spark.read.schema(columns).parquet(*before).join(replaced.distinct(), keys, "left_anti").unionByName(rows)
        _gathered(rows.withColumn("date", F.col(dated_by).cast("string")), "date").write.partitionBy("date").parquet(target)
        written = spark.read.schema("date string").parquet(target).distinct().collect()
        folders |= {row.date: f"{target}/date={row.date}" for row in written}
        entries.append((run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), name, columns, folders))
        if staging:
            remove_own(spark, staging)
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/manifest")
    return run_id


def _newest_version(spark: SparkSession, root: str) -> dict:
    """The manifest's entry for each table of the newest version."""
    if not exists(spark, f"{root}/manifest"):
        return {}
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    newest = manifest.agg(F.max(F.struct("published_at", "run_id")).alias("m")).select("m.run_id")
    return {row.table_name: row for row in manifest.join(newest, "run_id").collect()}


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest published version (none when nothing is published)."""
    return {name: spark.read.schema(entry.columns).parquet(*entry.folders.values()) if entry.folders
            else spark.createDataFrame([], entry.columns) for name, entry in _newest_version(spark, root).items()}
