"""Recent-connection counters: how many of the last flows resemble each flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.sampling import positions

# Each counter with the columns in which the counted flows equal the flow itself.
COUNTERS = {
    "ct_srv_src": ["service", "srcip"],
    "ct_srv_dst": ["service", "dstip"],
    "ct_dst_ltm": ["dstip"],
    "ct_src_ltm": ["srcip"],
    "ct_src_dport_ltm": ["srcip", "dsport"],
    "ct_dst_sport_ltm": ["dstip", "sport"],
    "ct_dst_src_ltm": ["srcip", "dstip"],
}


def connection_counters(flows: DataFrame, last: int = 100, block: int = 50_000) -> DataFrame:
    """For each flow, the equal ones among the ``last`` flows that end with it, by ``Ltime`` and ``row_id``.

    A flow without ``Ltime`` has null counters and is counted by no other; a null
    port makes its counter null.

    All flows form one order, so they are numbered by a distributed sort and cut
    into blocks of ``block`` flows. Each block also gets the last flows before it,
    so that it is counted on its own, however many flows one host has.
    """
    block = max(block, last)
    used = sorted({c for keys in COUNTERS.values() for c in keys})
    rows = flows.select("row_id", "Ltime", *used)
    placed = positions(rows.where(F.col("Ltime").isNotNull()), ["Ltime", "row_id"], name="place")
    inside = F.pmod("place", F.lit(block))
    own = ((F.col("place") - inside) / block).cast("long")
    also_next = F.when(inside > block - last, own + 1)
    copies = (placed.withColumn("own", own).withColumn("block", F.explode(F.array_compact(F.array(own, also_next))))
              .repartition("block"))

    def counter(keys):
        near = Window.partitionBy("block", *keys).orderBy("place").rangeBetween(1 - last, 0)
        known = [F.col(k).isNotNull() for k in keys]
        return F.when(F.array_min(F.array(*known)), F.count("*").over(near))

    counted = copies.withColumns({name: counter(keys) for name, keys in COUNTERS.items()})
    untimed = rows.where(F.col("Ltime").isNull()).select(
        "row_id", *[F.lit(None).cast("long").alias(c) for c in COUNTERS])
    return counted.where(F.col("block") == F.col("own")).select("row_id", *COUNTERS).unionByName(untimed)
