"""Jobs over the corpus tables of one folder; each returns its operator's whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradescope.llm import bpe, decontaminate, extraction, language, licenses, linededup, quality, ranking, simhash, topk, toxicity


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(parts: int, part: int) -> str:
    """SQL: true for the documents kept from training, one of ``parts`` shares by a checksum of the id."""
    return f"coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {parts} = {part}, false)"


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract(read(spark, folder, "pages"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs, and how many characters that took away."""
    docs = read(spark, folder, "documents").selectExpr("doc_id", "text", "length(text) AS length_before")
    return linededup.drop_repeated_lines(docs).selectExpr("doc_id", "text", "length_before - length(text) AS removed_chars")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier behind the toxicity jobs; a quarter of the documents is kept from training."""
    return toxicity.train_on_table(docs, labels.where(f"NOT {held_out(4, 2)}"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document; held-out ones were not trained on."""
    docs = read(spark, folder, "documents")
    scores = toxicity.score_documents(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scores.selectExpr("doc_id", f"{held_out(4, 2)} AS held_out", "score",
                             f"CAST(score >= {toxicity.THRESHOLD}D AS INT) AS predicted")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    coded = bpe.encode_and_decode(read(spark, folder, "documents"), bpe.tokenizer_path())
    return coded.selectExpr("doc_id", "CAST(octet_length(token_ids) / 4 AS BIGINT) AS n_tokens",
                            "sha2(token_ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License names, notices and texts in every document."""
    return licenses.scan_documents(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items they hold."""
    return decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return topk.top_products(read(spark, folder, "embeddings"), "vec_id % 50 = 0", 5)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; held-out ones were not trained on."""
    docs = read(spark, folder, "documents")
    found = language.identify(docs, language.train_on_table(docs.where(f"NOT {held_out(5, 0)}")))
    return found.selectExpr("doc_id", f"{held_out(5, 0)} AS held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"))
    return groups.selectExpr("doc_id", "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint", "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document; labels of held-out ones were not trained on."""
    docs = read(spark, folder, "documents")
    model = quality.train_on_table(docs, read(spark, folder, "labels").where(f"NOT {held_out(5, 0)}"))
    return quality.score_documents(docs, model).selectExpr(
        "doc_id", f"{held_out(5, 0)} AS held_out", "score", f"CAST(score >= {quality.THRESHOLD}D AS INT) AS predicted")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranking.top_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
