"""Training sets for networks that are trained outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.arrays import to_float_array
from flowlens.operators.sampling import SHARDS, TRAIN, assign_batches
from flowlens.operators.transforms import index_labels
from flowlens.session import scratch_path
from flowlens.sources.reports import write_table


def checked_label_map(prepared: DataFrame) -> DataFrame:
    """Dense labels of the training classes; a row of any other class is an error that names the classes."""
    index = index_labels(prepared.where(F.col("split") == TRAIN)).withColumnRenamed("label_index", "label")
    present = prepared.select("class_id").distinct()
    unseen = [str(r["class_id"]) for r in present.join(index, "class_id", "left_anti").orderBy("class_id").collect()]
    if unseen:
        raise ValueError(f"classes without training rows: {', '.join(unseen)}")
    return index


def export_training_set(prepared: DataFrame, path: str, batch_size: int = 512, shards: int = SHARDS) -> DataFrame:
    """Write labels 0 to K-1, 32-bit features, shard and first-epoch batch of every prepared row to ``path``/rows.

    The label map goes to ``path``/labels. Both are first written in full to the
    shared scratch folder, and classes are checked before anything is written, so
    a failed export leaves an earlier one as it was.
    """
    spark = prepared.sparkSession
    index = checked_label_map(prepared)
    batches = assign_batches(prepared, epochs=(0,), batch_size=batch_size, shards=shards).select("row_id", "shard", "batch")
    rows = (prepared.join(batches, "row_id").join(F.broadcast(index), "class_id")  # one row per class
            .select("row_id", "split", "class_id", "label", to_float_array("features").alias("features"), "shard", "batch"))
    for name, table in (("labels", index), ("rows", rows)):
        staged = write_table(table, scratch_path(spark, f"export-{name}"))
        write_table(spark.read.parquet(staged), f"{path}/{name}")
    return spark.read.parquet(f"{path}/rows")
