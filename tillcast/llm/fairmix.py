"""Mixing sources to target weights by weighted fair queueing.

Documents of a source are shuffled by a hash.  Each gets a virtual finish time: the source's words up to
and including it, divided by the source's target.  In the order of these times every source advances in
proportion to its target, so the order cut at the total budget is the mix.  A source whose target exceeds
its size is passed through again, `max_passes` times at most.

Running sums are taken in two steps, over ranges of the hash (or of the finish time) and inside each
range, so no task ever holds a whole source.  Null sources form a source of their own, ranked last.
Documents without words cost nothing and take no part.  Equal rows are interchangeable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import written

ROWS_PER_RANGE = 50_000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_passes: int) -> DataFrame:
    """Target words of each source.

    `sizes` has one row per source.  Sources in order of code points take the weights in turn and divide
    `share` times all words; what a source cannot take within `max_passes` goes to the others by weight.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
    budget = F.sum("source_size").over(everything) * F.lit(share)
    fullest = F.col("cap") / F.col("weight")
    before = Window.orderBy("fullest", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # words per unit of weight if exactly the sources before this one stop at their cap
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = caps.withColumn("fullest", fullest).withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("fullest"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.coalesce(F.least("cap", common * F.col("weight")), "cap")).select("source", "source_size", "target")


def _running(rows: DataFrame, group: list[str], key: str, ranges: int, order: list[str], value: str, out: str) -> DataFrame:
    """Add the running sum of `value` within each group; `key` in [0, 1) rises with `order`."""
    rows = rows.withColumn("range", F.least(F.floor(F.col(key) * ranges), F.lit(ranges - 1)))
    keys = [*group, "range"]
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(F.sum(value).alias("words")).select(*keys, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(offsets, keys).withColumn(out, F.col("offset") + F.sum(value).over(inside)).drop("offset", "range")


def mix(docs: DataFrame, weights: list[float], share: float, max_passes: int = 2, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix (doc_id, source, size) rows.

    Returns the mix, with one row per document and pass taken (doc_id, source, size, pass, finish,
    position: words up to and including it), and the targets (source, source_size, target).
    """
    n = docs.count()
    ranges = 1 << max(4, math.ceil(math.log2(max(n, 1) / ROWS_PER_RANGE)))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, share, max_passes), "mix-targets")
    names = targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    known = docs.where("size > 0").join(names, docs["source"].eqNullSafe(names["source"])).select(docs["*"], "source_no", "source_size", "target")
    shuffled = known.withColumn("draw", F.xxhash64("doc_id", "size", F.lit(seed))).withColumn("place", F.col("draw") / F.lit(2.0**64) + 0.5)
    queued = _running(shuffled, ["source_no"], "place", ranges, ["draw", "doc_id", "size"], "size", "served")
    passes = queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
    timed = passes.withColumn("finish", (F.col("served") + F.col("pass") * F.col("source_size")) / F.col("target"))
    # finish times have no upper limit, and late ones must not share one range
    line = _running(timed.withColumn("place", F.col("finish") / (1 + F.col("finish"))).withColumn("all", F.lit(0)), ["all"], "place", ranges,
                    ["finish", "source_no", "pass", "draw", "doc_id"], "size", "position")
    budget = targets.agg(F.sum("target").alias("budget"))
    taken = line.crossJoin(F.broadcast(budget)).where("position <= budget")  # the budget is one row
    return taken.select("doc_id", "source", "size", "pass", "finish", "position"), targets


def mixed_words(docs: DataFrame, weights: list[float], share: float, max_passes: int = 2) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words of it that the mix takes."""
    sized = written(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    taken, targets = mix(sized, weights, share, max_passes)
    key = ["doc_id", "size", "source"]
    per_doc = taken.groupBy(*key).agg(F.count("*").alias("copies"))
    # equal rows share what was taken of them
    rows = sized.groupBy(*key).agg(F.count("*").alias("rows"))
    both = rows.alias("r").join(per_doc.alias("t"), [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in key], "left")
    each = both.select(*(F.col(f"r.{c}") for c in key), F.coalesce("copies", F.lit(0)).alias("copies"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("n"), "rows")
    share_of = F.floor(F.col("copies") / F.col("rows")) + (F.col("n") <= F.col("copies") % F.col("rows")).cast("long")
    return each.alias("e").join(targets.alias("s"), F.col("e.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "source_size", "target", (share_of * F.col("size")).alias("taken"))
