"""Report and table sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> str:
    """Store a table as Parquet, replacing an earlier version at the same path."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store a table in a new folder under ``path`` and read it back; what earlier runs returned stays readable."""
    return df.sparkSession.read.parquet(write_table(df, f"{path}/{uuid.uuid4().hex[:12]}"))


def write_report(df: DataFrame, root: str, model: str, report: str) -> str:
    """Store one evaluation report under ``root/model=<model>/report=<report>``.

    Writing the same model and report again replaces only that table.
    """
    path = f"{root.rstrip('/')}/model={model}/report={report}"
    return write_table(df, path)
