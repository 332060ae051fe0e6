"""Attack incidents: runs of attack flows from one source host."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.labels import encode_label
from flowlens.schema import LABEL_TEXT, NORMAL_CLASS


def attack_incidents(flows: DataFrame, gap: int = 3600) -> DataFrame:
    """Attack flows grouped into incidents per ``srcip``.

    A flow opens an incident if it starts more than ``gap`` seconds after the latest
    end of all earlier attack flows of its host. A missing start or end takes the
    other's value, and an end before the start counts as the start. Flows without
    either form one incident per host, with null times.

    Flows that start within ``gap`` seconds of each other always share an incident.
    So flows are first summed up per host and stretch of that length, on the map
    side too, and only those sums are put in order: a host with very many flows
    still has few of them.
    """
    width = F.lit(gap + 1).cast("long")
    start = F.coalesce("Stime", "Ltime").cast("long")
    attacks = (flows.withColumn("class_id", encode_label(LABEL_TEXT))
               .where(F.col("class_id") != NORMAL_CLASS)
               .select("srcip", "dstip", "class_id", start.alias("start"),
                       F.greatest(start, F.coalesce("Ltime", "Stime").cast("long")).alias("end")))
    # Flows without times get a stretch of their own, which no start can have.
    stretch = F.coalesce(F.col("start") - F.pmod("start", width), F.lit(-2 ** 63))
    parts = (attacks.groupBy("srcip", stretch.alias("stretch"), "dstip", "class_id")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("flows")))

    in_order = Window.partitionBy("srcip").orderBy("stretch")
    latest = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest.isNull() | (F.col("start") > latest + gap)
    stretches = (parts.groupBy("srcip", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                 .withColumn("opens", opens.cast("long"))
                 .select("srcip", "stretch", F.sum("opens").over(in_order).alias("incident")))
    return (parts.join(stretches, ["srcip", "stretch"]).groupBy("srcip", "incident")
            .agg(F.min("start").alias("first_seen"), F.max("end").alias("last_seen"), F.sum("flows").alias("flows"),
                 F.count_distinct("dstip").alias("targets"), F.sort_array(F.collect_set("class_id")).alias("classes"))
            .drop("incident"))
