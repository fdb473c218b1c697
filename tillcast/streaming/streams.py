"""Structured Streaming jobs: purchases and API responses processed as they land.

Sinks are written so that a restart never loses or doubles rows:

* the file sink of :func:`dedup_purchases` is exactly-once through its own
  commit log;
* ``foreachBatch`` sinks write each micro-batch to a new folder
  ``<target>/batch_id=<n>/attempt=<id>``; nothing is ever replaced.  A batch
  replayed after a failure writes the same rows under another attempt.  A mark
  written last tells complete attempts; readers keep one of them per batch.
  Keyed tables are *merged on read*: the reader keeps, per key, the row of the
  latest batch (or latest ``fetched_at``), and :func:`compact` folds the
  batches into one snapshot when they pile up.

Static inputs (payments, items, products, translations, weather, holidays)
are prepared once per run and written to the shared folder, so each batch
joins against stored tables instead of recomputing them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.series import week_end
from ..plans import facts as fx
from ..sources import responses as rs
from ..sources.tables import SCHEMAS, SHOP_TABLES, conform, load_shop_tables

BATCH = "batch_id"
ATTEMPT = "attempt"
COMMITS = "_commits"


def file_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` as it lands: files and folders of part files named ``<table>*.parquet`` in ``folder``.

    Extra columns of the files landed so far are kept; before the first landing the declared columns are read.
    """
    path = f"{folder.rstrip('/')}/{glob or table + '*.parquet'}"
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException:
        schema = SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), SCHEMAS[table])


def _write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder of that batch."""
    import uuid

    # the letter keeps partition discovery from reading an all-digit id as a number
    attempt = f"a{uuid.uuid4().hex}"
    df.write.parquet(f"{target.rstrip('/')}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
    # written last: readers ignore attempts without this mark
    mark = df.sparkSession.range(1).select(F.lit(batch_id).cast("int").alias(BATCH), F.lit(attempt).alias(ATTEMPT))
    mark.write.parquet(f"{target.rstrip('/')}/{COMMITS}/{attempt}")


def _run(writer, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if until_caught_up:
        q.awaitTermination()
    return q


def read_batches(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """Rows of every committed micro-batch, each batch once: the marked attempt with the smallest id.

    Replays of a batch hold identical rows, so any one complete attempt is the batch.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(target)
    marks = spark.read.schema(f"{BATCH} int, {ATTEMPT} string").parquet(f"{target.rstrip('/')}/{COMMITS}/*")
    chosen = marks.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return df.join(chosen, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def latest_per_key(df: DataFrame, key: list[str], order_cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order_cols`` (merge-on-read resolution).

    Written as ``max(struct(order_cols, rest))``: an aggregate that combines
    map-side, so a key rewritten in many batches collapses to one row per
    input partition before the shuffle instead of landing whole in one task.
    Remaining columns break ties deterministically.
    """
    rest = [c for c in df.columns if c not in key and c not in order_cols]
    packed = F.max(F.struct(*order_cols, *rest)).alias("_latest")
    return df.groupBy(*key).agg(packed).select(
        *key, *[F.col(f"_latest.{c}").alias(c) for c in [*order_cols, *rest]]).select(*df.columns)


def compact(spark: SparkSession, target: str, key: list[str], out: str, order_cols=(BATCH,)) -> None:
    """Fold all batches of a merge-on-read table into one snapshot at the new path ``out``."""
    latest_per_key(read_batches(spark, target), key, list(order_cols)).drop(BATCH).write.parquet(out)


# ---- purchases ------------------------------------------------------------

def dedup_purchases(spark: SparkSession, source: str, target: str, checkpoint: str,
                    until_caught_up: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each order_id once to ``target``; later copies are dropped (state holds seen ids)."""
    stream = file_stream(spark, source, "purchases", max_files_per_trigger=max_files_per_trigger)
    writer = stream.dropDuplicates(["order_id"]).writeStream.format("parquet").outputMode("append") \
        .option("path", target)
    return _run(writer, checkpoint, until_caught_up)


def prepare_fact_inputs(spark: SparkSession, tables: dict[str, DataFrame], work: str) -> dict[str, DataFrame]:
    """Materialise the static sides of the fact build once, in a fresh folder under ``work``."""
    pay, item = fx.order_parts(tables)
    weather = rs.weather_from_responses(tables["api_responses"])
    parts = {"pay": pay, "item": item, "weather": weather, "holidays": tables["holiday_calendar"]}
    return {name: _store(spark, df, work, name) for name, df in parts.items()}


def _store(spark: SparkSession, df: DataFrame, work: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``work`` (one per run, never reused) and read it back."""
    import uuid

    path = f"{work.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _fact_tables(spark: SparkSession, folder: str, purchases: DataFrame) -> dict[str, DataFrame]:
    """The stored side tables of ``folder`` and the streamed purchases, without clashing column names."""
    sides = load_shop_tables(spark, folder, [name for name in SHOP_TABLES if name != "purchases"])
    return fx.with_distinct_names({"purchases": purchases, **sides})


def facts_for(purchases: DataFrame, parts: dict[str, DataFrame], item_cols: list[str]) -> DataFrame:
    joined = fx.join_parts(purchases, parts["pay"], parts["item"], item_cols)
    return fx.facts_from_complete(fx.complete_orders(joined), parts["weather"], parts["holidays"])


def upsert_order_facts(spark: SparkSession, source: str, tables_folder: str, target: str, checkpoint: str,
                       work: str, until_caught_up: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn each arriving purchase into its fact row and upsert it into ``target`` by order_id."""
    stream = file_stream(spark, source, "purchases", max_files_per_trigger=max_files_per_trigger)
    tables = _fact_tables(spark, tables_folder, stream)
    parts = prepare_fact_inputs(spark, tables, work)
    item_cols = fx.item_columns(tables)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _write_batch(facts_for(batch, parts, item_cols), target, batch_id)

    return _run(tables["purchases"].writeStream.foreachBatch(merge), checkpoint, until_caught_up)


def read_order_facts(spark: SparkSession, target: str) -> DataFrame:
    """The fact table as of the last committed batch: one row per order_id."""
    return latest_per_key(read_batches(spark, target), ["order_id"], [BATCH]).select(*fx.FACT_COLUMNS)


def weekly_revenue_stream(spark: SparkSession, source: str, tables_folder: str, target: str, checkpoint: str,
                          work: str, until_caught_up: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep weekly revenue current; each distinct order adds to its week once, however late it arrives.

    Seen order ids are streaming state (no watermark, so late orders still
    count); the weekly sums are a second stateful aggregate, emitted whole
    each batch and written as that batch's snapshot.
    """
    stream = file_stream(spark, source, "purchases", max_files_per_trigger=max_files_per_trigger)
    tables = _fact_tables(spark, tables_folder, stream)
    pay, item = fx.order_parts(tables)
    pay, item = _store(spark, pay, work, "pay"), _store(spark, item, work, "item")
    once = tables["purchases"].dropDuplicates(["order_id"])
    joined = once.join(pay, "order_id", "inner").join(item, "order_id", "inner")
    complete = fx.complete_orders(joined.select(*[c for c in joined.columns]))
    weeks = complete.groupBy(week_end(F.to_date("order_purchase_timestamp")).alias("week_end")).agg(
        F.sum("payment_value").alias("payment_value"), F.count(F.lit(1)).alias("n_orders"))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, target, batch_id)

    writer = weeks.writeStream.outputMode("complete").foreachBatch(snapshot)
    return _run(writer, checkpoint, until_caught_up)


def read_weekly_revenue(spark: SparkSession, target: str) -> DataFrame:
    snaps = read_batches(spark, target)
    last = snaps.agg(F.max(BATCH).alias("_last"))
    return snaps.join(last, snaps[BATCH] == last["_last"], "left_semi").select(
        "week_end", F.col("payment_value").cast("double").alias("payment_value"),
        F.col("n_orders").cast("bigint").alias("n_orders"))


# ---- API responses --------------------------------------------------------

def ingest_responses(spark: SparkSession, source: str, target: str, checkpoint: str,
                     location: str = rs.DEFAULT_LOCATION, until_caught_up: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route each response batch: weather days (upserted by date), holidays (appended), rejects (quarantined)."""
    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(rs.weather_days(batch, location), f"{target}/weather", batch_id)
        _write_batch(rs.holidays_from_responses(batch), f"{target}/holidays", batch_id)
        _write_batch(rs.rejected_responses(batch), f"{target}/rejects", batch_id)
        batch.unpersist()

    stream = file_stream(spark, source, "api_responses", max_files_per_trigger=max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(route), checkpoint, until_caught_up)


def read_weather(spark: SparkSession, target: str) -> DataFrame:
    """Daily weather: per date the values of the latest fetched response."""
    return rs.latest_per_date(read_batches(spark, f"{target}/weather").drop(BATCH))


def read_holidays(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/holidays").drop(BATCH)


def read_rejects(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/rejects").drop(BATCH)
