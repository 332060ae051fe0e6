"""Cleaning: one row per flow, typed numbers, class ids, imputed gaps.

Every preparation job starts here. The steps, in order:

1. ``distinct_flows`` -- re-delivered records (same ``flow_id``) become one row;
   copies of a flow under other ids stay.
2. ``label_flows`` -- raw label text -> class id; unmappable records go to a
   quarantine table with their raw text.
3. ``type_flows`` -- zero-fill "none" columns and parse the dirty numeric columns.
4. ``fit_means`` / ``apply_means`` -- mean imputation of the parsed columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.labels import encode_label
from flowlens.functions.numeric import coerce_numeric_column
from flowlens.schema import DIRTY_NUMERIC, FLOW_COLUMNS, LABEL_TEXT, ZERO_FILLED
from flowlens.session import scratch_path
from flowlens.sources.reports import write_table


def distinct_flows(raw: DataFrame, key: str = "flow_id") -> DataFrame:
    """One row per ``flow_id``: ``row_id``, smallest ``shard``, ``n_copies`` and the record.

    Copies of one record may differ only in ``shard``; the copy from the
    earliest shard is kept (ties broken by value, so the choice is stable).
    """
    data_cols = [c for c in raw.columns if c not in (key, "shard")]
    return merge_copies(raw.select(F.col(key).alias("row_id"), "shard", F.lit(1).cast("long").alias("n_copies"), *data_cols))


def merge_copies(records: DataFrame) -> DataFrame:
    """The smallest record of each ``row_id``, compared by ``shard`` first, with the sum of ``n_copies``.

    The ids that occur more than once are looked up first, from the id column alone.
    Only their records are grouped; all others pass as they are, without a sort.
    """
    spark = records.sparkSession
    counts = records.groupBy("row_id").agg(F.count("*").alias("_n")).where("_n > 1")
    repeated = spark.read.parquet(write_table(counts.select(F.col("row_id").alias("_id")), scratch_path(spark, "repeated")))
    same = F.col("row_id").eqNullSafe(F.col("_id"))
    record = ["shard", *[c for c in records.columns if c not in ("row_id", "shard", "n_copies")]]
    merged = (records.join(repeated, same, "left_semi").groupBy("row_id")
              .agg(F.min(F.struct(*record)).alias("_rec"), F.sum("n_copies").alias("n_copies"))
              .select("row_id", "n_copies", "_rec.*"))
    return records.join(repeated, same, "left_anti").unionByName(merged)


def label_flows(flows: DataFrame) -> DataFrame:
    """Add ``class_id`` from the raw label text (null when it names no class)."""
    return flows.withColumn("class_id", encode_label(LABEL_TEXT))


def quarantine(labelled: DataFrame) -> DataFrame:
    """Records whose label maps to no class, with their raw text."""
    return (labelled.where(F.col("class_id").isNull())
            .select("row_id", "shard", F.col(LABEL_TEXT).alias("raw_label")))


def type_flows(labelled: DataFrame, keep: tuple = ()) -> DataFrame:
    """Keep labelled records; zero-fill, parse numbers; clean column order after the ``keep`` columns."""
    return typed_flows(labelled.where(F.col("class_id").isNotNull()), (*keep, F.col("class_id").cast("int").alias("class_id")))


def typed_flows(kept: DataFrame, keep: tuple = ()) -> DataFrame:
    """``row_id``, the ``keep`` columns and the zero-filled, parsed flow columns of all records."""
    out = []
    for c in FLOW_COLUMNS:
        if c == LABEL_TEXT:
            continue
        if c in DIRTY_NUMERIC:
            out.append(coerce_numeric_column(kept, c))
        elif c in ZERO_FILLED:
            out.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return kept.select("row_id", *keep, *out)


def fit_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Column means over non-null values: one aggregate job, one row to the driver."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def apply_means(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Nulls take the fitted mean; a column without values stays null."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast("double"))
                           for c, m in means.items() if m is not None})


@dataclass
class CleanResult:
    flows: DataFrame              # typed, labelled, imputed rows keyed by row_id
    typed: DataFrame | None       # the same rows before imputation
    quarantine: DataFrame         # unmappable records with their raw label text
    means: dict                   # fitted imputation means
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the persisted intermediate rows once the results are stored."""
        if self.cached is not None:
            self.cached.unpersist()


def clean_flows(raw: DataFrame, persist: bool = True, repeats: bool = True, keep: tuple = ()) -> CleanResult:
    """Raw flow records -> typed, labelled, imputed rows (the shared prefix).

    Without ``repeats`` every ``flow_id`` (or ``row_id``) is known to be there once.
    ``keep`` names further columns of the result.

    The mean fit, the quarantine and the final rows all read the labelled distinct
    rows, so these are persisted; for rows read from a stored table of distinct flows,
    which Spark reads faster than its cache, ``persist`` should be off.
    """
    labelled = label_flows(distinct_flows(raw) if repeats else raw.withColumnRenamed("flow_id", "row_id"))
    if persist:
        labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    typed = type_flows(labelled, keep)
    means = fit_means(typed, DIRTY_NUMERIC)
    return CleanResult(apply_means(typed, means), typed, quarantine(labelled), means,
                       labelled if persist else None)


def drop_columns(df: DataFrame, cols: list[str], strict: bool = True) -> DataFrame:
    """Remove columns; with ``strict`` a name the table lacks is an error, else it is ignored."""
    missing = [c for c in cols if c not in df.columns]
    if strict and missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.drop(*[c for c in cols if c in df.columns])


def select_numeric(df: DataFrame, exclude=()) -> DataFrame:
    """Keep the numeric columns (in order), minus ``exclude``."""
    from pyspark.sql.types import NumericType
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields
                       if isinstance(f.dataType, NumericType) and f.name not in exclude])
