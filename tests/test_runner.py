"""The writing runs produce their tables and agree with the lazy jobs."""

import os
import tempfile

from tillcast import jobs
from tillcast.runner import build_fact_tables, weekly_backtest


def test_fact_run_writes_tables(spark, sf_small):
    out = tempfile.mkdtemp(prefix="facts-run-")
    counts = build_fact_tables(spark, sf_small, out)
    for name in ("weather", "holidays", "rejected_responses", "order_facts", "stage_counts", "quarantine"):
        assert os.path.isdir(os.path.join(out, name))
    facts = spark.read.parquet(os.path.join(out, "order_facts"))
    assert facts.count() == counts["complete"] == jobs.build_order_facts(spark, sf_small).count()
    weekly_backtest(spark, os.path.join(out, "order_facts"), os.path.join(out, "wb"))
    errs = spark.read.parquet(os.path.join(out, "wb", "arima_errors")).collect()
    assert sorted(r.transform for r in errs) == ["log", "raw"]
    comp = spark.read.parquet(os.path.join(out, "wb", "model_comparison")).collect()
    assert sorted(r.model for r in comp) == ["arima_log", "arima_raw", "mean_log", "mean_raw", "seasonal_naive"]
    assert sorted(r.rank for r in comp) == [1, 2, 3, 4, 5]
