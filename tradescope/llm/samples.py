"""Bounded samples of labelled rows, for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Shares that are limited on their own, so that no task sorts all rows of a frequent label.
SHARES = 8


def sample_ids(rows: DataFrame, label: str, size: int) -> DataFrame:
    """Distinct ``doc_id`` with their ``label``: about ``size`` of each label, never more, chosen by a hash.

    Rows without ``doc_id`` or label don't count. An id with several labels takes the
    highest one. Every eighth of the ids, by hash, gives at most an eighth of ``size``.
    """
    known = rows.select("doc_id", label).where(f"doc_id IS NOT NULL AND {label} IS NOT NULL")
    known = known.groupBy("doc_id").agg({label: "max"}).toDF("doc_id", label)
    return known.selectExpr("*", f"""row_number() OVER (PARTITION BY {label}, pmod(xxhash64(doc_id), {SHARES})
        ORDER BY xxhash64(doc_id, 1), doc_id) AS place""").where(f"place <= {size // SHARES}").select("doc_id", label)
