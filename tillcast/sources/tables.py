"""Declared schemas of the shop's landed tables and a schema-checked reader.

Columns the jobs rely on are declared with their types; any extra column a
table carries is kept, because the fact build's null check looks at every
column of the joined inputs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("order_id", T.StringType()), ("customer_id", T.StringType()), ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS)),
    "purchase_lines": _schema(
        ("order_id", T.StringType()), ("order_item_id", T.IntegerType()), ("product_id", T.StringType()),
        ("seller_id", T.StringType()), ("shipping_limit_date", TS), ("price", MONEY),
        ("freight_value", MONEY)),
    "purchase_payments": _schema(
        ("order_id", T.StringType()), ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()), ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY)),
    "products": _schema(
        ("product_id", T.StringType()), ("product_category_name", T.StringType()),
        ("product_name_lenght", T.IntegerType()), ("product_description_lenght", T.IntegerType()),
        ("product_photos_qty", T.IntegerType()), ("product_weight_g", T.IntegerType()),
        ("product_length_cm", T.IntegerType()), ("product_height_cm", T.IntegerType()),
        ("product_width_cm", T.IntegerType())),
    "category_names": _schema(
        ("product_category_name", T.StringType()), ("product_category_name_english", T.StringType())),
    "api_responses": _schema(
        ("source", T.StringType()), ("year", T.IntegerType()), ("status", T.IntegerType()),
        ("fetched_at", TS), ("body", T.StringType())),
    "holiday_calendar": _schema(("Date", T.StringType()), ("name", T.StringType())),
}

SHOP_TABLES = tuple(SCHEMAS)
CATEGORY_GROUPS = _schema(("label", T.StringType()), ("category_combined", T.StringType()))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns to their declared types, keeping extra columns.

    A missing declared column is an error.  Casts to the type a column already
    has are removed by the optimizer, so a conforming file costs nothing.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    declared = {f.name for f in schema.fields}
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed Parquet table and conform it to its declared schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name])


def load_shop_tables(spark: SparkSession, folder: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    """Lazily open ``folder/<name>.parquet`` for each shop table.

    Nothing is read until a job runs; unused tables cost nothing.  If the folder holds ``category_groups.parquet``
    (label, category_combined), it comes with the translations and replaces the built-in category groups.
    """
    folder = folder.rstrip("/")
    tables = {name: read_table(spark, f"{folder}/{name}.parquet", name) for name in names}
    if "category_names" in tables:
        try:
            tables["category_groups"] = conform(spark.read.parquet(f"{folder}/category_groups.parquet"), CATEGORY_GROUPS)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return tables
