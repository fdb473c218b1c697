"""CSV landing files: a schema-declared reader and a folder catalog.

Quoted fields may hold the separator, doubled quotes and (with
``multi_line=True``) line breaks; empty unquoted fields, and any extra null
tokens given, read as null.  ``multi_line`` stops Spark from splitting a file
across tasks, so it is off unless a table needs it.  Files whose quotes only
enclose fields or stand doubled in them can be split all the same, with
``strict_quotes=True``: a line break then ends a record where the number of
quotes before it is even.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.session import ship_package

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """Texts of consecutive lines, each up to the next of ``ends``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), lines), "\n")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files as texts, without the headers.

    Spark deals the files to tasks in blocks of whole lines.  One pass counts
    the quotes of each block, which tells the blocks that begin inside a quoted
    field.  A record cut by the end of a block leaves a piece in each block it
    touches; the pieces are grouped by the block in which the record begins.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    block = F.xxhash64("file", "start")
    found = lines.groupBy("file", "start").agg(F.sum(quotes % 2).alias("odd_lines")) \
        .select("file", "start", "odd_lines", block.alias("block")).orderBy("file", "start").collect()
    begins: dict[int, tuple[bool, int]] = {}  # whether a block begins inside a field, and the block where that record began
    headed, file, inside, owner, cut = set(), None, False, 0, False
    for row in found:
        if row.file != file:
            file, inside = row.file, False
            headed.add(row.block)
        begins[row.block] = inside, owner
        if row.odd_lines:
            inside, owner = inside ^ bool(row.odd_lines % 2), row.block
        cut |= inside

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(texts: pa.Array, owner: int | None = None) -> pa.RecordBatch:
            n = len(texts)
            return pa.RecordBatch.from_arrays(
                [texts, pa.repeat(pa.scalar(owner, pa.int64()), n), pa.repeat(pa.scalar(at, pa.int64()), n)],
                ["value", "owner", "start"])

        block, at, inside, held, owner, header = None, 0, False, [], None, False
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if blocks[a] != block:
                    if held:
                        yield rows(pa.array(["\n".join(held)]), block if owner is None else owner)
                    block, at, held = int(blocks[a]), batch.column("start")[a].as_py(), []
                    inside, owner = begins[block]
                    owner, header = owner if inside else None, block in headed
                part = batch.column("value").slice(a, b - a)
                state = (np.cumsum(pc.count_substring(part, '"').to_numpy() & 1) + inside) & 1
                ends = np.flatnonzero(state == 0) + 1
                inside = bool(state[-1])
                done, rest = _joined(part, ends), part.slice(ends[-1] if len(ends) else 0)
                if len(done) and (held or header or owner is not None):
                    if not header:
                        yield rows(pa.array(["\n".join([*held, done[0].as_py()])]), owner)
                    done, held, owner, header = done.slice(1), [], None, False
                yield rows(done)
                if len(rest):
                    held.append("\n".join(rest.to_pylist()))
        if held:
            yield rows(pa.array(["\n".join(held)]), block if owner is None else owner)

    ship_package(spark)
    texts = lines.select("value", "start", block.alias("block")).mapInArrow(run, "value string, owner long, start long")
    records = texts.where("owner is null").select("value")
    if cut:
        pieces = F.sort_array(F.collect_list(F.struct("start", "value")))
        records = records.unionByName(texts.where("owner is not null").groupBy("owner").agg(pieces.alias("pieces"))
                                      .select(F.array_join("pieces.value", "\n").alias("value")))
    # files may end their lines with a carriage return, too
    return records.select(F.regexp_replace("value", "\r\\z", "").alias("value")).where("value <> ''")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False,
             null_tokens: tuple[str, ...] = (), sep: str = ",", infer_schema: bool = False,
             strict_quotes: bool = False) -> DataFrame:
    """Read headed CSV file(s) with a declared schema.

    Without one, columns are strings, or with ``infer_schema`` typed from the
    data (integers, doubles, booleans; timestamps as wall-clock values without
    a zone).  Inference
    reads the files once more before the real read, so declared schemas are
    the choice for large landings.

    ``strict_quotes`` promises that quotes only enclose fields or stand doubled
    in them, and that lines end in a line feed.  Multi-line files are then read
    by many tasks, after one pass that counts their quotes.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": str(multi_line).lower(), "mode": "FAILFAST",
               "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT}
    reader = spark.read.option("header", True).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True).option("preferDate", False) \
            .option("timestampFormat", TIMESTAMP_FORMAT).option("timestampNTZFormat", TIMESTAMP_FORMAT)
    if multi_line and strict_quotes:
        fields = F.from_csv("value", (schema or reader.csv(path).schema).toDDL(), options | {"lineSep": "\n"})
        df = _records(spark, path).select(fields.alias("fields")).select("fields.*")
    else:
        df = reader.csv(path)
    if schema is None and infer_schema:
        # landed times are wall-clock values without a zone, as in the declared schemas
        df = df.select(*[F.col(f.name).cast("timestamp_ntz").alias(f.name)
                         if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields])
    for token in null_tokens:
        df = df.select(*[F.when(F.col(c) == token, None).otherwise(F.col(c)).alias(c)
                         if isinstance(df.schema[c].dataType, T.StringType) else F.col(c) for c in df.columns])
    return df


def table_name(path: str, prefix: str = "") -> str:
    """Last path segment without the '.csv' suffix and the dataset prefix."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".csv"):
        name = name[:-4]
    return name[len(prefix):] if prefix and name.startswith(prefix) else name


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``folder`` (file metadata only; contents are not read)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path")
    return sorted(r.path for r in files.collect())


def csv_catalog(spark: SparkSession, folder: str, prefix: str = "",
                schemas: dict[str, T.StructType] | None = None,
                multi_line: bool | Iterable[str] = False, infer_schema: bool = False,
                strict_quotes: bool = False) -> dict[str, DataFrame]:
    """Every CSV file of a landing folder as a lazily read table, keyed by its name.

    Tables without a declared schema are read as strings, or typed from the
    data when ``infer_schema`` is set.

    Files are read splittably (many tasks per large file) unless ``multi_line``
    is true or names the table: only tables whose quoted fields may hold line
    breaks should pay for whole-file parsing, or with ``strict_quotes`` for a
    second pass over the file.
    """
    schemas = schemas or {}
    out = {}
    for path in list_csv_files(spark, folder):
        name = table_name(path, prefix)
        whole = multi_line if isinstance(multi_line, bool) else name in set(multi_line)
        out[name] = read_csv(spark, path, schemas.get(name), multi_line=whole, infer_schema=infer_schema,
                             strict_quotes=strict_quotes)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows)`` for each table of a catalog, computed in one job."""
    out = None
    for name, df in sorted(tables.items()):
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out
