"""Seeded sampling, exact stratified splits, rebalancing plans and mini-batches.

All random choices hash (seed, purpose, row_id), so results do not depend on
partitioning or row order. Nothing here ranks a whole class inside one task:
per-class cuts use the exact rank selection of ``selection.nth_smallest`` and
positions use a global range-partitioned sort with per-partition offsets.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.hashing import seeded_hash, seeded_uniform
from flowlens.functions.labels import decode_label
from flowlens.operators.selection import nth_smallest
from flowlens.schema import CLASS_NAMES
from flowlens.session import checkpoint_dir

TRAIN, TEST = "train", "test"


def class_sizes(df: DataFrame, label: str = "class_id") -> DataFrame:
    """Rows per class (map-side combined; one row per class)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def split_quotas(sizes: DataFrame, test_fraction: float = 0.2, label: str = "class_id") -> DataFrame:
    """Exact training and test places per class.

    n_test = ceil(fraction * n) in exact decimal arithmetic; class c gets
    floor(n_c * n_train / n) training places and the missing places go to the
    largest remainders, ties to the lower class id. ``sizes`` has one row per
    class, so the windows below see at most the class vocabulary.
    """
    everything = Window.partitionBy()
    dec = "decimal(38,0)"
    q = (sizes.withColumn("_total", F.sum("n").over(everything).cast(dec))
         .withColumn("_n_test", F.ceil(F.col("_total") * F.lit(Decimal(str(test_fraction)))).cast(dec))
         .withColumn("_n_train", F.col("_total") - F.col("_n_test"))
         .withColumn("_prod", F.col("n").cast(dec) * F.col("_n_train"))
         .withColumn("_rem", F.pmod(F.col("_prod"), F.col("_total")))
         # Without its remainder the quotient is whole, so decimal division cannot round it.
         .withColumn("_base", ((F.col("_prod") - F.col("_rem")) / F.col("_total")).cast("long"))
         .withColumn("_missing", F.col("_n_train").cast("long") - F.sum("_base").over(everything))
         .withColumn("_order", F.row_number().over(
             Window.orderBy(F.col("_rem").desc(), F.col(label)))))
    train = F.col("_base") + F.when(F.col("_order") <= F.col("_missing"), 1).otherwise(0)
    return q.select(F.col(label), F.col("n"), train.cast("long").alias("train"),
                    (F.col("n") - train).cast("long").alias("test"))


def split_distribution(clean: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Training and test counts for all ten classes plus a 'Total' row."""
    spark = clean.sparkSession
    quotas = split_quotas(class_sizes(clean), test_fraction)
    classes = spark.range(len(CLASS_NAMES)).select(F.col("id").cast("int").alias("class_id"))
    per_class = (classes.join(F.broadcast(quotas), "class_id", "left")
                 .select(decode_label("class_id").alias("class_name"),
                         F.coalesce("train", F.lit(0)).alias("train"),
                         F.coalesce("test", F.lit(0)).alias("test")))
    total = per_class.agg(F.lit("Total").alias("class_name"), F.sum("train").alias("train"),
                          F.sum("test").alias("test"))
    return per_class.unionByName(total).select(
        "class_name", F.col("train").cast("long"), F.col("test").cast("long"))


def _cut_below(df: DataFrame, counts: dict, seed: int, purpose: str,
               label: str = "class_id", key: str = "row_id") -> F.Column:
    """Boolean column: the row is among the ``counts[c]`` smallest seeded draws of its class."""
    u = seeded_uniform(seed, purpose, key)
    keyed = df.select(F.col(label).alias("k"), u.alias("u"), F.col(key).alias("id"))
    targets = {c: [m - 1] for c, m in counts.items() if m > 0}
    cuts = nth_smallest(keyed, targets, key="k", value="u", tiebreak="id")
    cond = F.lit(False)
    for (c, _), (cu, cid) in cuts.items():
        inside = (u < F.lit(cu)) | ((u == F.lit(cu)) & (F.col(key) <= F.lit(cid)))
        cond = F.when(F.col(label) == F.lit(c), inside).otherwise(cond)
    return cond


def stratified_split(clean: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     label: str = "class_id", key: str = "row_id") -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-class quotas.

    The test rows of a class are those with the smallest seeded draws of
    ``row_id``; the cut is found per class without ranking the class in one task.
    """
    quotas = split_quotas(class_sizes(clean, label), test_fraction, label).collect()
    small = [r[label] for r in quotas if r["n"] < 2]
    if small:
        raise ValueError(f"classes with fewer than 2 rows cannot be split: {small}")
    in_test = _cut_below(clean, {r[label]: r["test"] for r in quotas}, seed, "split", label, key)
    return clean.withColumn("split", F.when(in_test, F.lit(TEST)).otherwise(F.lit(TRAIN)))


def stratified_folds(clean: DataFrame, folds: int = 5, seed: int = 42, label: str = "class_id",
                     key: str = "row_id") -> DataFrame:
    """Add ``fold``, 0 to ``folds`` - 1, by seeded draws; within a class, fold sizes differ by at most one."""
    sizes = {r[label]: r["n"] for r in class_sizes(clean, label).collect()}
    later = [~_cut_below(clean, {c: n * i // folds for c, n in sizes.items()}, seed, "fold", label, key)
             for i in range(1, folds)]
    return clean.withColumn("fold", sum((x.cast("int") for x in later), F.lit(0)))


def rebalance_plan(train_sizes: DataFrame, label: str = "class_id") -> DataFrame:
    """Target = floor(median class size); grow smaller classes, shrink larger ones.

    ``train_sizes`` has one row per class (n), so the median is over at most
    the class vocabulary.
    """
    median = F.median("n").over(Window.partitionBy())
    plan = train_sizes.withColumn("target", F.floor(median).cast("long"))
    action = (F.when(F.col("n") < F.col("target"), "grow")
              .when(F.col("n") > F.col("target"), "shrink").otherwise("keep"))
    return plan.select(F.col(label).cast("int").alias(label), F.col("n").cast("long"), "target",
                       action.alias("action"),
                       (F.col("target") - F.col("n")).cast("long").alias("change"))


def undersample(df: DataFrame, targets: dict, seed: int = 42, label: str = "class_id",
                key: str = "row_id") -> DataFrame:
    """Keep exactly ``targets[c]`` rows of each class above its target, chosen by seeded draw."""
    sizes = {r[label]: r["n"] for r in class_sizes(df, label).collect()}
    shrink = {c: t for c, t in targets.items() if c in sizes and sizes[c] > t}
    if not shrink:
        return df
    keep = _cut_below(df, shrink, seed, "undersample", label, key)
    is_shrinking = F.col(label).isin(list(shrink))
    return df.where(~is_shrinking | keep)


def positions(df: DataFrame, order_cols: list, group_cols: list | None = None,
              name: str = "position") -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order.

    A range-partitioned global sort spreads even a huge group over many tasks.
    The sorted rows are checkpointed (so every read sees the same partitions),
    each partition's rows per group are counted, and a small offsets table --
    at most partitions + groups rows -- turns local indexes into positions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group_cols = group_cols or []
    sorted_ = (df.orderBy(*group_cols, *order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = (sorted_.groupBy("_pid", *group_cols)
              .agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first")))
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    joined = sorted_.join(F.broadcast(offsets.select("_pid", *group_cols, "_offset", "_first")),
                          ["_pid", *group_cols])
    pos = F.col("_offset") + F.col("_mid") - F.col("_first")
    return joined.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_offset", "_first")


def shuffle_rows(df: DataFrame, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Seeded permutation: (row_id, position 0..n-1), independent of input order."""
    keyed = df.select(F.col(key), seeded_hash(seed, "shuffle", key).alias("_h"))
    return positions(keyed, ["_h", key]).select(key, "position")


# Shards of data-parallel training. Fixed, so that equal rows always meet in equal
# batches; set it to the workers of the training cluster.
SHARDS = 4


def permuted(df: DataFrame, place: str, size: str, keys: list[str], seed: int, steps: int = 8) -> DataFrame:
    """Reorder the places 0 to ``size`` - 1 of each group by a permutation that ``keys`` choose.

    Each step pairs every place with its mirror image around a keyed point and swaps
    the pair if a keyed bit says so. That is a permutation whatever the size, and
    each row finds its new place by itself: no sort, no shuffle.
    """
    for step in range(steps):
        point = F.pmod(seeded_hash(seed, f"mirror-{step}", *keys), F.col(size))
        df = df.withColumn("_image", F.pmod(point - F.col(place), F.col(size)))
        df = df.withColumn("_pair", F.greatest(place, "_image"))
        swap = seeded_hash(seed, f"swap-{step}", "_pair", *keys) % 2 != 0
        df = df.withColumn(place, F.when(swap, F.col("_image")).otherwise(F.col(place)))
    return df.drop("_image", "_pair")


def in_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 42) -> DataFrame:
    """``rows`` with their ``shard``, their place ``_pos`` in a seeded order of their split and shard, and its size ``_n``."""
    shard = F.pmod(seeded_hash(seed, "shard", "row_id"), F.lit(shards)).cast("int")
    keyed = rows.withColumns({"shard": shard, "_k": seeded_hash(seed, "batch", "row_id")})
    placed = positions(keyed, ["_k", "row_id"], ["split", "shard"], "_pos").drop("_k")
    sizes = placed.groupBy("split", "shard").agg(F.count("*").alias("_n"))
    return placed.join(F.broadcast(sizes), ["split", "shard"])  # one row for each split and shard


def in_epoch(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Rows of ``in_shards`` with an ``epoch`` and their ``place`` in it: permuted for training, the same for test rows."""
    moved = permuted(rows.withColumn("place", F.col("_pos")), "place", "_n", ["epoch", "split", "shard"], seed)
    return moved.withColumn("place", F.when(F.col("split") == TRAIN, F.col("place")).otherwise(F.col("_pos")))


def assign_batches(prepared: DataFrame, epochs=range(100), batch_size: int = 512,
                   shards: int = SHARDS, seed: int = 42) -> DataFrame:
    """Shard and mini-batch of every row for each epoch of distributed training.

    The shard is a seeded hash of row_id (fixed across epochs and cluster
    sizes). Rows are sorted once, for all epochs; an epoch's batches do not depend
    on the others asked for.
    """
    placed = in_shards(prepared.select("row_id", "split"), shards, seed)
    rows = in_epoch(placed.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs]))), seed)
    return rows.select("epoch", "row_id", "split", "shard", F.floor(F.col("place") / batch_size).cast("int").alias("batch"))
