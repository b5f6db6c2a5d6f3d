import pytest
from tradescope.plans import weekly


def test_week_ends_on_sunday(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([("2026-03-02",), ("2026-03-08",), ("2026-03-09",)], "d string") \
        .select(weekly.week_ending(F.to_date("d")).cast("string").alias("w")).collect()
    assert [r.w for r in rows] == ["2026-03-08", "2026-03-08", "2026-03-15"]
