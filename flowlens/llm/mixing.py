"""Mixing sources to target sizes by dependent rounding of each document's copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import let, store

BLOCK = 256  # documents that one fold handles
_COPIES = 1000  # of one row that are dealt out together


def ordered_ranks(values: DataFrame, column: str) -> DataFrame:
    """Add ``rank`` (from 0, nulls last) to distinct values, without one task seeing all of them."""
    parts = store(values.repartitionByRange(F.col(column).asc_nulls_last()).withColumn("_part", F.spark_partition_id()),
                  "ranges")
    sizes = {r["_part"]: r["count"] for r in parts.groupBy("_part").count().collect()}  # one row per partition
    starts = [sum(n for part, n in sizes.items() if part < p) for p in range(max(sizes, default=0) + 1)]
    within = F.row_number().over(Window.partitionBy("_part").orderBy(F.col(column).asc_nulls_last())) - 1
    return parts.withColumn("rank", within + F.array(*map(F.lit, starts))[F.col("_part")]).drop("_part")


def source_targets(sizes: DataFrame, share: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets are in proportion to the weights and sum to ``share`` of all sizes,
    but none exceeds ``max_repeat`` times its source's size; what is over goes to
    the others by weight until none is above.
    """
    sizes = store(sizes, "sources")
    cap = F.col("source_size") * F.lit(float(max_repeat))
    budget, level = share * (sizes.agg(F.sum("source_size")).first()[0] or 0), 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        capped, open_ = sizes.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_ or (budget - (capped or 0)) / open_ <= level:
            break
        level = (budget - (capped or 0)) / open_
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(level), cap) if open_ else cap)


def _transfer(a: Column, b: Column, seed: int) -> Column:
    """Move mass between two fractional items until one is whole: ``(whole, carried)``.

    Moves keep the expected copies of both and the sum of weight times fraction.
    """
    up = F.least(1 - a["p"], b["p"] * b["w"] / a["w"])        # a gains what b can give
    down = F.least(a["p"], (1 - b["p"]) * b["w"] / a["w"])    # a gives what b can take
    chance = F.shiftrightunsigned(F.xxhash64(a["key"], b["key"], F.lit(seed)), 11) / F.lit(float(1 << 53))
    item = lambda x, p: F.struct(x["key"].alias("key"), x["w"].alias("w"), p.cast("double").alias("p"))

    def settle(move: Column) -> Column:
        rises = move["chance"] * (move["up"] + move["down"]) < move["down"]
        a_whole = F.when(rises, 1 - a["p"] <= b["p"] * b["w"] / a["w"]).otherwise(
            a["p"] <= (1 - b["p"]) * b["w"] / a["w"])
        step = F.when(rises, move["up"]).otherwise(-move["down"])
        kept = lambda p: F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
        return F.when(a_whole, F.struct(item(a, F.when(rises, 1.0).otherwise(0.0)).alias("whole"),
                                        item(b, kept(b["p"] - step * a["w"] / b["w"])).alias("carried"))
                      ).otherwise(F.struct(item(b, F.when(rises, 0.0).otherwise(1.0)).alias("whole"),
                                           item(a, kept(a["p"] + step)).alias("carried")))

    return let(F.struct(up.alias("up"), down.alias("down"), chance.alias("chance")), settle)


def _fold(items: Column, seed: int) -> Column:
    """Trade mass through an array of items: ``done`` (each whole one) and the ``carried`` rest."""
    start = F.struct(items[0].alias("carried"),
                     F.array().cast("array<struct<key:bigint,up:double>>").alias("done"))

    def step(state: Column, item: Column) -> Column:
        return let(_transfer(state["carried"], item, seed), lambda t: F.struct(
            t["carried"].alias("carried"),
            F.concat(state["done"], F.array(F.struct(t["whole"]["key"].alias("key"), t["whole"]["p"].alias("up"))))
            .alias("done")))

    return F.aggregate(F.slice(items, 2, F.size(items)), start, step)


def round_dependently(items: DataFrame, seed: int = 0) -> DataFrame:
    """Round each fraction ``p`` to 0 or 1 so that each group's sum of ``w * p`` stays.

    ``items``: ``group``, ``n`` (about how many items the group has), ``key`` (a
    distinct long), ``w`` > 0 and 0 <= ``p`` <= 1.  Returns ``group``, ``key`` and ``up``.
    Blocks of about 256 items are folded: two fractions trade mass until one is
    whole, and the other meets the next item.  What each block has left over
    forms the next level, 256 times smaller, until one is left in each group and
    is drawn by its fraction.  A group's sum so changes by less than one weight.
    """
    level, whole, current = 0, [], items.select("group", "n", "key", "w", "p")
    most = items.agg(F.max("n")).first()[0] or 0
    while True:
        blocks = F.ceil(F.col("n") / BLOCK)
        members = F.sort_array(F.collect_list(F.struct("key", "w", "p")))
        folded = store(current.groupBy("group", blocks.alias("blocks"),
                                       F.pmod(F.xxhash64("key", F.lit(seed + level)), blocks).alias("block"))
                       .agg(members.alias("members")).select("group", "blocks", _fold(F.col("members"), seed).alias("f")),
                       "rounding")
        whole.append(folded.select("group", F.explode("f.done").alias("d")).select("group", "d.key", "d.up"))
        current = folded.select("group", F.col("blocks").alias("n"), "f.carried.key", "f.carried.w", "f.carried.p")
        level, most = level + 1, -(-most // BLOCK)
        if most <= 1:
            break
    drawn = F.pmod(F.xxhash64("key", F.lit(seed + level)), F.lit(1 << 53)) / F.lit(float(1 << 53)) < F.col("p")
    whole.append(current.select("group", "key", drawn.cast("double").alias("up")))
    return reduce(DataFrame.union, whole)


def _single_rows(docs: DataFrame) -> DataFrame:
    """The same rows, each with a long ``_item`` of its own that does not depend on their order.

    Equal rows are counted and dealt out again in blocks, so that no task holds
    all copies of a row that is repeated very often.
    """
    counted = docs.groupBy(*docs.columns).agg(F.count("*").alias("_rows"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rows") - 1, F.lit(_COPIES).cast("long")))
    blocks = counted.withColumn("_first", first).repartition("key", "_first")
    last = F.least(F.col("_first") + _COPIES, "_rows") - 1
    return (blocks.withColumn("_number", F.explode(F.sequence("_first", last)))
            .withColumn("_item", F.xxhash64(*docs.columns, "_number")).drop("_rows", "_first", "_number"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeat: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs``: ``key`` (a long), ``source``, ``size``; ``weights``: ``source``,
    ``weight``.  Adds ``source_size``, ``target`` and ``copies`` (an integer
    between 0 and ``max_repeat``, rounded up).  Every document of a source has
    the same expected copies, ``target / source_size``; their fractions are
    rounded together, so what a source yields differs from its target by less
    than its largest document.  A null source is a source of its own; equal
    rows are rounded one by one; documents of size 0 get the whole part of the
    expected copies.  Equal input gives equal results.
    """
    docs = store(_single_rows(docs), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    same = sources["source"].eqNullSafe(weights["source"])
    targets = store(source_targets(sources.join(weights, same).select(sources["*"], "weight"), share, max_repeat),
                    "targets").withColumnRenamed("source", "_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (docs.join(targets, docs["source"].eqNullSafe(targets["_source"])).drop("_source")
              .withColumn("base", F.floor(copies)).withColumn("p", copies - F.col("base")))
    items = placed.where("size > 0 and p > 0").select(
        F.col("source").alias("group"), "n", F.col("_item").alias("key"), "p", F.col("size").cast("double").alias("w"))
    rounded = round_dependently(items, seed).withColumnRenamed("key", "_key")
    return (placed.join(rounded, (F.col("_item") == F.col("_key")) & F.col("source").eqNullSafe(F.col("group")), "left")
            .withColumn("copies", F.col("base") + F.coalesce("up", F.lit(0)).cast("long"))
            .drop("base", "p", "up", "n", "weight", "group", "_key", "_item"))
