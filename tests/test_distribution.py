"""Results do not depend on the number of shuffle partitions or on input order."""

from tillcast import jobs
from tillcast.plans import facts as fx, weekly
from tillcast.sources.tables import load_shop_tables

from .compare import rows_equal


def with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return fn().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_category_series_independent_of_partitioning(spark, sf_small):
    one = with_partitions(spark, 1, lambda: jobs.weekly_revenue_by_category(spark, sf_small))
    many = with_partitions(spark, 13, lambda: jobs.weekly_revenue_by_category(spark, sf_small))
    ok, why = rows_equal(one, many, digits=12)
    assert ok, why


def test_facts_independent_of_input_order(spark, sf_small):
    t = load_shop_tables(spark, sf_small)
    shuffled = {k: v.repartition(7).orderBy(v.columns[-1]) for k, v in t.items()}
    ok, why = rows_equal(fx.build_order_facts(t).collect(), fx.build_order_facts(shuffled).collect(), digits=12)
    assert ok, why


def test_diagnostics_independent_of_partitioning(spark, sf_small):
    one = with_partitions(spark, 1, lambda: jobs.diagnostics_by_category(spark, sf_small))
    many = with_partitions(spark, 9, lambda: jobs.diagnostics_by_category(spark, sf_small))
    ok, why = rows_equal(one, many, digits=12)
    assert ok, why


def test_split_keys_match_single_series(spark, sf_small):
    facts = jobs.build_order_facts(spark, sf_small)
    whole = weekly.weekly_split(facts).collect()
    keyed = weekly.weekly_split(facts.withColumn("k", facts.order_id.substr(1, 0)), ["k"]).drop("k").collect()
    ok, why = rows_equal(whole, keyed, digits=12)
    assert ok, why
