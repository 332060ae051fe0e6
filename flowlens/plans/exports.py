"""From the capture's CSV exports to cleaned flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.clean import clean_flows
from flowlens.schema import FLOW_COLUMNS
from flowlens.sources.flows import check_catalog, import_flow_csv
from flowlens.sources.reports import write_table


def clean_csv_exports(spark: SparkSession, paths: list[str], catalog: DataFrame, out_dir: str) -> DataFrame:
    """Import headerless CSV shards and clean them; ``out_dir`` must be new.

    It gets the tables ``records`` (with the assigned ids), ``quarantine`` (labels
    that name no class, with their raw text) and ``flows``, the result: ``row_id``,
    ``shard``, ``class_id`` and the typed, imputed columns of every other record.
    Equal records all stay.
    """
    check_catalog(catalog, FLOW_COLUMNS)
    records = import_flow_csv(spark, paths, FLOW_COLUMNS, f"{out_dir}/records")
    result = clean_flows(records, repeats=False, keep=("shard",))
    write_table(result.quarantine, f"{out_dir}/quarantine")
    flows = write_table(result.flows, f"{out_dir}/flows")
    result.release()
    return spark.read.parquet(flows)
