"""CSV landings: exact round trips through the declared-schema reader and the folder catalog."""

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from tillcast.sources import csv as csvsrc

SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("bought_at", T.TimestampNTZType()),
])

# made-up rows for the test: separators, doubled quotes, empty and null fields, a repeated row
ROWS = [
    ("a1", "plain", 1, dt.datetime(2017, 1, 2, 10, 30, 0)),
    ("a2", 'says "hi", twice', 2, dt.datetime(2017, 1, 3, 0, 0, 0)),
    ("a3", None, None, None),
    ("a2", 'says "hi", twice', 2, dt.datetime(2017, 1, 3, 0, 0, 0)),
    ("a4", "comma, inside", 0, dt.datetime(2018, 12, 31, 23, 59, 59)),
]
MULTILINE_ROW = ("a5", "first line\nsecond line", 5, dt.datetime(2017, 6, 1, 12, 0, 0))


def write_csv(spark, rows, folder, parts=1):
    """Write ``rows`` as headed CSV part files in ``folder`` the way a landing export would."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    (df.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("nullValue", "").option("timestampNTZFormat", csvsrc.TIMESTAMP_FORMAT).csv(folder))


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_read_csv_round_trip_is_exact(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-rt-"), "orders.csv")
    write_csv(spark, ROWS, folder, parts=3)
    got = csvsrc.read_csv(spark, folder, SCHEMA)
    assert got.schema == SCHEMA
    assert sorted_rows(got.collect()) == sorted_rows(ROWS)


def test_multi_line_fields_need_multi_line_reads(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-ml-"), "orders.csv")
    write_csv(spark, ROWS + [MULTILINE_ROW], folder)
    got = csvsrc.read_csv(spark, folder, SCHEMA, multi_line=True)
    assert sorted_rows(got.collect()) == sorted_rows(ROWS + [MULTILINE_ROW])


def test_multi_line_files_with_strict_quotes_are_split_across_tasks(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-split-"), "orders.csv")
    # made-up texts: line breaks of both kinds, quotes, blank lines, and records longer than a block
    texts = ["plain", 'one\n"two", 2\n\n3', '"', "a\r\nb", None, "\n".join(f'line "{i}"' for i in range(30))]
    rows = [(f"a{i}", texts[i % 6], i, dt.datetime(2017, 1, 2, 10, 30, i)) for i in range(36)]
    write_csv(spark, rows, folder, parts=2)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block in ("250b", "500b", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", block)
            got = csvsrc.read_csv(spark, folder, SCHEMA, multi_line=True, strict_quotes=True)
            assert got.schema == SCHEMA
            assert sorted_rows(got.collect()) == sorted_rows(rows)
            assert got.count() == len(rows)
            if block == "500b":
                assert got.rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_null_tokens_read_as_null(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-null-"), "orders.csv")
    write_csv(spark, [("a1", "NA", 1, None), ("a2", "kept", 2, None)], folder)
    got = csvsrc.read_csv(spark, folder, SCHEMA, null_tokens=("NA",))
    assert sorted_rows(got.collect()) == sorted_rows([("a1", None, 1, None), ("a2", "kept", 2, None)])


def test_table_name_strips_suffix_and_prefix():
    assert csvsrc.table_name("file:/land/shop_orders.csv", "shop_") == "orders"
    assert csvsrc.table_name("/land/orders.csv", "shop_") == "orders"
    assert csvsrc.table_name("/land/shop_orders.csv/", "") == "shop_orders"


def test_catalog_reads_each_csv_file_and_ignores_others(spark):
    land = tempfile.mkdtemp(prefix="csv-cat-")
    staging = tempfile.mkdtemp(prefix="csv-cat-parts-")
    for name, rows in {"orders": ROWS, "notes_table": ROWS[:2], "texts": ROWS + [MULTILINE_ROW]}.items():
        write_csv(spark, rows, os.path.join(staging, name))
        part = [f for f in os.listdir(os.path.join(staging, name)) if f.endswith(".csv")][0]
        os.rename(os.path.join(staging, name, part), os.path.join(land, f"shop_{name}.csv"))
    with open(os.path.join(land, "readme.txt"), "w") as fh:
        fh.write("not a table\n")
    tables = csvsrc.csv_catalog(spark, land, "shop_", {n: SCHEMA for n in ("orders", "notes_table", "texts")},
                                multi_line=["texts"])
    assert sorted(tables) == ["notes_table", "orders", "texts"]
    counts = {r.table_name: r.n_rows for r in csvsrc.row_counts(tables).collect()}
    assert counts == {"orders": 5, "notes_table": 2, "texts": 6}
    assert sorted_rows(tables["texts"].collect()) == sorted_rows(ROWS + [MULTILINE_ROW])


def test_inferred_types_without_a_schema(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-infer-"), "orders.csv")
    write_csv(spark, ROWS, folder)
    plain = csvsrc.read_csv(spark, folder)
    assert all(isinstance(f.dataType, T.StringType) for f in plain.schema.fields)
    typed = csvsrc.read_csv(spark, folder, infer_schema=True)
    kinds = {f.name: type(f.dataType) for f in typed.schema.fields}
    assert kinds == {"order_id": T.StringType, "note": T.StringType, "qty": T.IntegerType,
                     "bought_at": T.TimestampNTZType}
    back = sorted_rows((r.order_id, r.note, r.qty, r.bought_at) for r in typed.collect())
    assert back == sorted_rows(ROWS)
