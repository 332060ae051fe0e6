"""Helpers shared by the text operators: stored tables, word splitting, shared files."""

from __future__ import annotations

import re

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import scratch_path, ship_package

# Characters that end a word: ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, through Spark's reader so any store works."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared checkpoint folder and read back.

    The result no longer depends on its inputs' lineage, so lost executors cost
    at most the stage that runs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(x)`` with ``x`` bound to ``value``, which is computed once per row."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, separators: str = SPACE) -> Column:
    """Words of a text as an array; null gives an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def row_key(df: DataFrame, id_col: str, text_col: str) -> Column:
    """A key that tells rows apart by id and text; equal rows share it."""
    return F.xxhash64(F.coalesce(df[id_col].cast("string"), F.lit("\x00null")),
                      F.coalesce(df[text_col], F.lit("\x00null")))


def python_ready(spark: SparkSession) -> None:
    """Make this package importable in Python workers."""
    ship_package(spark)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a URI as Hadoop writes it (``file:/x`` included)."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def write_bytes(uri: str, data: bytes) -> None:
    fs, path = file_system(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(data)


def read_bytes(uri: str) -> bytes:
    fs, path = file_system(uri)
    with fs.open_input_stream(path) as source:
        return source.read()
