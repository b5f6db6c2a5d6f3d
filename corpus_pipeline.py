"""From raw documents to token ids: filtering, deduplication, decontamination and encoding.

Each stage takes the documents its predecessor kept, written as Parquet and read
again, so that a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradescope.llm import bpe, decontaminate, jobs, linededup, simhash, toxicity
from tradescope.session import scratch_dir
from tradescope.sinks.tables import remove_own


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, jobs.read(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Runs of lines that repeat earlier ones go; a text that is a copy throughout becomes empty."""
    return linededup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the first document stays."""
    return simhash.keep_first_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.drop_leaks(docs, jobs.read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode_and_decode(docs, bpe.tokenizer_path()).selectExpr(
        "doc_id", "CAST(octet_length(token_ids) / 4 AS BIGINT) AS n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table in the shared checkpoint folder is removed once the next one is written."""
    docs, before = jobs.read(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        written = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if before:
            remove_own(spark, before)
        before = written
    return docs
