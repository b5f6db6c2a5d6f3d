import os

from tests.compare import spark_rows
from tradescope.plans.requests import validate_profile_requests, validate_report_requests
from tradescope.plans.reviews import store_reviews


def test_report_requests(spark):
    df = spark.createDataFrame([("AAA", "2026-03-02"), ("", "2026-03-02"), ("AAA", "2026-13-01"),
                                ("AAA", "2026-02-30"), ("AAA", "03/02/2026"), (None, None)],
                               "symbol string, report_date string")
    ok, bad = validate_report_requests(df)
    assert [(r.symbol, str(r.report_date)) for r in ok.collect()] == [("AAA", "2026-03-02")]
    assert sorted(tuple(r.errors) for r in bad.collect()) == sorted(
        [("symbol",), ("report_date",), ("report_date",), ("report_date",), ("symbol", "report_date")])


def test_profile_requests_reject_unknown_type(spark):
    df = spark.createDataFrame([("AAA", "2026-01-01", "2026-03-31", "FORWARD", "v1"),
                                ("AAA", "2026-01-01", "2026-03-31", "UNKNOWN", "v1")],
                               "symbol string, profile_start string, profile_end string, test_type string, "
                               "strategy_version string")
    ok, bad = validate_profile_requests(df)
    assert ok.count() == 1 and [list(r.errors) for r in bad.collect()] == [["test_type"]]


def test_reviews_are_stored_once(spark, small_dir, workdir):
    out = os.path.join(workdir, "reviews")
    paths = store_reviews(spark, small_dir, out)
    first = {k: spark_rows(spark.read.parquet(p).select("response_id")) for k, p in paths.items()}
    store_reviews(spark, small_dir, out)
    assert {k: spark_rows(spark.read.parquet(p).select("response_id")) for k, p in paths.items()} == first
    assert all(len(v) > 0 for v in first.values())
