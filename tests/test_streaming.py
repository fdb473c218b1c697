"""Streaming jobs over purchases landing in several files, with a stop and restart in between."""

import os
import tempfile

from pyspark.sql import functions as F

from tillcast import jobs
from tillcast.plans import facts as fx
from tillcast.sources.tables import load_shop_tables
from tillcast.streaming import streams

from .compare import rows_equal


def land(spark, src_dir, out_dir, parts):
    """Split purchases into ``parts`` files by hash of order_id, each a separate landing."""
    purchases = load_shop_tables(spark, src_dir, ["purchases"])["purchases"]
    with_part = purchases.withColumn("_p", F.abs(F.hash("order_id")) % parts)
    for i in range(parts):
        tmp = os.path.join(out_dir, f"_tmp{i}")
        with_part.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(out_dir, f"purchases-{i:03d}.parquet"))


def test_fact_upsert_and_weekly_stream_survive_restart(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    land(spark, sf_small, landing, 3)
    # a repeated landing: the same orders arrive again in a later file
    os.link(os.path.join(landing, "purchases-000.parquet"), os.path.join(landing, "purchases-100.parquet"))
    target, ck = os.path.join(work, "facts"), os.path.join(work, "ck")
    # first run sees only two files, then stops; the restart picks up the rest
    streams.upsert_order_facts(spark, landing, sf_small, target, ck, os.path.join(work, "static"),
                               max_files_per_trigger=1)
    got = streams.read_order_facts(spark, target)
    want = fx.build_order_facts(load_shop_tables(spark, sf_small))
    ok, why = rows_equal(got.collect(), want.collect())
    assert ok, why
    # restart on the same checkpoint with nothing new: nothing changes
    streams.upsert_order_facts(spark, landing, sf_small, target, ck, os.path.join(work, "static2"))
    assert streams.read_order_facts(spark, target).count() == want.count()

    wk, wck = os.path.join(work, "weekly"), os.path.join(work, "wck")
    streams.weekly_revenue_stream(spark, landing, sf_small, wk, wck, os.path.join(work, "wstatic"),
                                  max_files_per_trigger=2)
    weekly = {r.week_end: r.payment_value for r in streams.read_weekly_revenue(spark, wk).collect()}
    batch = {r.week_end: r.payment_value for r in jobs.weekly_revenue(spark, sf_small).collect()
             if r.payment_value != 0}
    assert weekly.keys() == batch.keys()
    assert all(abs(weekly[k] - batch[k]) < 1e-6 for k in batch)


def test_streams_see_nulls_in_extra_purchase_columns(spark, sf_small, tmp_path):
    """Orders with a null in a column beyond the declared ones leave the facts, as in the batch build."""
    purchases = load_shop_tables(spark, sf_small, ["purchases"])["purchases"]
    checked = F.when(F.hash("order_id") % 2 == 0, "yes")  # made up for the test
    purchases.withColumn("checked", checked).write.parquet(f"{tmp_path}/in/purchases.parquet")
    landed = load_shop_tables(spark, f"{tmp_path}/in", ["purchases"])
    want = fx.build_order_facts(load_shop_tables(spark, sf_small) | landed)
    streams.upsert_order_facts(spark, f"{tmp_path}/in", sf_small, f"{tmp_path}/facts", f"{tmp_path}/ck", f"{tmp_path}/static")
    ok, why = rows_equal(streams.read_order_facts(spark, f"{tmp_path}/facts").collect(), want.collect())
    assert ok, why
    streams.weekly_revenue_stream(spark, f"{tmp_path}/in", sf_small, f"{tmp_path}/weeks", f"{tmp_path}/wck", f"{tmp_path}/static")
    weekly = streams.read_weekly_revenue(spark, f"{tmp_path}/weeks")
    assert weekly.agg(F.sum("n_orders")).first()[0] == want.count() < purchases.select("order_id").distinct().count() * 0.6


def test_dedup_stream_writes_each_order_once(spark, sf_small):
    work = tempfile.mkdtemp(prefix="dedup-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    land(spark, sf_small, landing, 2)
    streams.dedup_purchases(spark, landing, os.path.join(work, "t"), os.path.join(work, "ck"),
                            max_files_per_trigger=1)
    os.link(os.path.join(landing, "purchases-001.parquet"), os.path.join(landing, "purchases-101.parquet"))
    streams.dedup_purchases(spark, landing, os.path.join(work, "t"), os.path.join(work, "ck"))
    out = spark.read.parquet(os.path.join(work, "t"))
    n_ids = load_shop_tables(spark, sf_small, ["purchases"])["purchases"].select("order_id").distinct().count()
    assert out.count() == n_ids == out.select("order_id").distinct().count()


def test_response_ingest_any_order(spark, sf_small):
    work = tempfile.mkdtemp(prefix="resp-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    resp = load_shop_tables(spark, sf_small, ["api_responses"])["api_responses"]
    rows = resp.orderBy(F.col("fetched_at").desc()).collect()
    for i, r in enumerate(rows):  # newest first: a later fetch lands before an earlier one
        spark.createDataFrame([r], resp.schema).coalesce(1).write.parquet(os.path.join(work, f"_t{i}"))
        part = [f for f in os.listdir(os.path.join(work, f"_t{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(work, f"_t{i}", part), os.path.join(landing, f"api_responses-{i:03d}.parquet"))
    streams.ingest_responses(spark, landing, os.path.join(work, "tables"), os.path.join(work, "ck"),
                             max_files_per_trigger=3)
    ok, why = rows_equal(streams.read_weather(spark, os.path.join(work, "tables")).collect(),
                         jobs.weather_from_responses(spark, sf_small).collect())
    assert ok, why
    assert streams.read_rejects(spark, os.path.join(work, "tables")).count() == \
        jobs.rejected_responses(spark, sf_small).count()
    assert streams.read_holidays(spark, os.path.join(work, "tables")).count() == \
        jobs.holidays_from_responses(spark, sf_small).count()


def test_replayed_batch_is_read_once(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="batches-"), "facts")
    first = spark.createDataFrame([("o1", 1.0), ("o2", 2.0)], "order_id string, v double")
    second = spark.createDataFrame([("o2", 5.0)], "order_id string, v double")
    streams._write_batch(first, target, 0)
    streams._write_batch(first, target, 0)      # the same batch written again after a restart
    streams._write_batch(second, target, 1)
    streams._write_batch(second.limit(0), target, 2)
    rows = sorted((r.batch_id, r.order_id, r.v) for r in streams.read_batches(spark, target).collect())
    assert rows == [(0, "o1", 1.0), (0, "o2", 2.0), (1, "o2", 5.0)]
    latest = streams.latest_per_key(streams.read_batches(spark, target), ["order_id"], [streams.BATCH])
    assert sorted((r.order_id, r.v) for r in latest.collect()) == [("o1", 1.0), ("o2", 5.0)]


def test_stream_reads_folder_tables_and_skips_unmarked_attempts(spark, tmp_path):
    from tillcast.streaming import streams

    # made-up responses, stored as a folder of part files
    rows = spark.range(40).selectExpr("'weather' as source", "cast(2000 + id as int) as year", "500 as status",
                                      "timestamp_ntz'2024-01-01 00:00:00' as fetched_at", "'{}' as body")
    rows.repartition(3).write.parquet(f"{tmp_path}/in/api_responses.parquet")
    target = f"{tmp_path}/out"
    streams.ingest_responses(spark, f"{tmp_path}/in", target, f"{tmp_path}/state")
    assert streams.read_rejects(spark, target).count() == 40
    # an attempt cut short: half the rows, no mark, and the smallest name
    streams.read_rejects(spark, target).limit(20).write.parquet(f"{target}/rejects/batch_id=0/attempt=a0")
    assert streams.read_rejects(spark, target).count() == 40
