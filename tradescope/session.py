"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Stream state (one row per trade key) lives in RocksDB on local disk, not
# in executor memory, and is checkpointed as a changelog.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows, only a metric, would look up every key once more when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Every micro-batch opens and commits each state store, however little arrives, so a stream
# has fewer of them than a batch job has shuffle partitions. A checkpoint keeps its number.
STATE_PARTITIONS = 24

# Settings every job assumes: UTC calendar dates, ANSI arithmetic, adaptive
# execution for skewed keys and small reducers.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STATE_CONF,
}


def build_session(master: str = "local[*]", app_name: str = "tradescope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps its state on disk, also in a session made elsewhere, in at most STATE_PARTITIONS stores."""
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only when
    that setting is unset in a local session a fresh folder is made and set; on a
    cluster a folder of one machine would lose the other machines' data.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
    local = tempfile.mkdtemp(prefix="tradescope-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    # A unique name per call; nothing is ever removed from the shared folder here.
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_counter)}-{_token()}")


def _token() -> str:
    return os.urandom(4).hex()


def _make_counter():
    n = 0
    while True:
        n += 1
        yield n


_counter = _make_counter()


def materialize(df):
    """Cut the lineage of ``df`` by checkpointing it into the shared checkpoint
    folder. Used for small intermediate tables that several branches of one
    job read, so they are computed once and a lost executor re-reads them."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
