"""Flow record sources: Parquet tables, headerless CSV shards and the column catalog."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from flowlens.schema import FLOW_COLUMNS
from flowlens.session import scratch_path

# Stored types of the 49 flow columns (lenient columns stay text until cleaning).
_STRING = {"srcip", "sport", "dstip", "dsport", "proto", "state", "service",
           "ct_ftp_cmd", "attack_cat"}
_DOUBLE = {"dur", "Sload", "Dload", "Sjit", "Djit", "Sintpkt", "Dintpkt", "tcprtt",
           "synack", "ackdat", "ct_flw_http_mthd", "is_ftp_login"}


def flow_type(name: str):
    if name in _STRING:
        return StringType()
    if name in _DOUBLE:
        return DoubleType()
    return LongType()


def flow_schema(names: list[str] | None = None) -> StructType:
    """Explicit schema of the flow columns (no inference on dirty CSV)."""
    names = names or FLOW_COLUMNS
    return StructType([StructField(n, flow_type(n), True) for n in names])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flow_records: flow_id, shard and the 49 catalog columns."""
    return read_table(spark, tables_dir, "flow_records")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_catalog")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The published name catalog: cp1252 CSV with a header, one row per flow column.

    Headers lose their white space (one published header is ``ct_src_ ltm``),
    and the result has the Parquet catalog's layout.
    """
    raw = spark.read.option("header", True).option("encoding", "iso-8859-1").csv(path)
    renamed = raw.toDF(*["".join(c.split()) for c in raw.columns])
    cols = {c.lower().rstrip("."): c for c in renamed.columns}
    return renamed.select(
        F.col(f"`{cols['no']}`").cast("bigint").alias("col_no"),
        F.col(f"`{cols['name']}`").alias("col_name"),
        F.col(f"`{cols.get('type', cols['name'])}`").alias("col_type"),
        F.col(f"`{cols.get('description', cols['name'])}`").alias("description"),
    )


def catalog_names(catalog: DataFrame) -> list[str]:
    """Column names in catalog order with all white space removed (49 rows, fixed size)."""
    rows = catalog.select("col_no", "col_name").orderBy("col_no").collect()
    return ["".join((r.col_name or "").split()) for r in rows]


def check_catalog(catalog: DataFrame, flow_columns: list[str]) -> list[str]:
    """Raise unless the catalog names the flow columns, in order, ignoring case."""
    names = catalog_names(catalog)
    if len(names) != len(flow_columns):
        raise ValueError(f"catalog has {len(names)} columns, flow data has {len(flow_columns)}")
    for pos, (a, b) in enumerate(zip(names, flow_columns), start=1):
        if a.lower() != b.lower():
            raise ValueError(f"catalog column {pos} is {a!r}, flow data has {b!r}")
    return names


# Stands for an unquoted empty field while a line is parsed, so that quoted empty text stays text.
_NO_VALUE = "\x00"


def read_csv_records(spark: SparkSession, paths: list[str], names: list[str], header: bool = False) -> DataFrame:
    """CSV shards as text columns, with ``shard``, ``_broken`` and ``_file``.

    Each path is a file or a folder of part files; ``shard`` is the 1-based
    position of its path in ``paths`` (arrival order). Quoted text may hold commas,
    doubled quotes, line breaks and outer blanks. An unquoted empty field is null.
    ``_broken`` is the text of a record with another number of fields, else null.
    """
    schema = StructType([StructField(n, StringType()) for n in [*names, "_broken"]])
    options = {"header": header, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": _NO_VALUE,
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken", "columnPruning": False, "maxCharsPerColumn": -1}
    reader = spark.read.schema(schema).options(**options)
    return reduce(DataFrame.unionByName, [reader.csv(path).withColumns({"shard": F.lit(i), "_file": F.col("_metadata.file_path")})
                                          for i, path in enumerate(paths, start=1)])


def check_records(records: DataFrame, names: list[str]) -> None:
    """Raise if any record has not one field for each name; the message quotes the first one found."""
    broken = records.where(F.col("_broken").isNotNull()).select(names[0], "_broken", "_file").head(1)
    if broken:
        raise ValueError(f"expected {len(names)} fields in {broken[0]['_file']}: {broken[0]['_broken'][:200]!r}")


def read_flow_csv(spark: SparkSession, paths: list[str], names: list[str], header: bool = False) -> DataFrame:
    """Typed flow columns and ``shard`` of headerless CSV shards named by the catalog; a bad record is an error."""
    records = read_csv_records(spark, paths, names, header)
    check_records(records, names)
    return records.select(*[F.col(n).cast(flow_type(n)).alias(n) for n in names], "shard")


def import_flow_csv(spark: SparkSession, paths: list[str], names: list[str], table_dir: str,
                    header: bool = False) -> DataFrame:
    """Store CSV shards as a flow record table at ``table_dir``, which must not exist yet.

    All records are checked before anything is stored. CSV exports carry no record
    numbers, so each record gets a ``flow_id`` here: records are numbered file by
    file, in the order of shards and file names, so the same files give the same
    ids. The result has the layout of ``flow_records`` and is ready for cleaning.
    """
    records = read_csv_records(spark, paths, names, header)
    check_records(records, names)
    # One task reads a whole file, so numbers that rise within a task rise within each file.
    staged = scratch_path(spark, "csv-records")
    typed = [F.col(n).cast(flow_type(n)).alias(n) for n in names]
    records.select("shard", "_file", F.monotonically_increasing_id().alias("_place"), *typed).write.parquet(staged)
    numbered = spark.read.parquet(staged)
    files = numbered.groupBy("shard", "_file").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    before = Window.orderBy("shard", "_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    flow_id = F.col("_before") + F.col("_place") - F.col("_first")
    numbered.join(files, ["shard", "_file"]).select(flow_id.alias("flow_id"), "shard", *names).write.parquet(table_dir)
    return spark.read.parquet(table_dir)
