"""Incidents, connection counters, drift and leakage on small made-up flows."""

import random

import pytest

from flowlens.operators.connections import COUNTERS, connection_counters
from flowlens.operators.drift import feature_drift
from flowlens.operators.incidents import attack_incidents
from flowlens.operators.metrics import leakage_check, weighted_focal_loss
from flowlens.sources.flows import flow_schema

TIMES = "srcip string, dstip string, Stime long, Ltime long, attack_cat string"


def test_a_long_flow_keeps_its_incident_open(spark):
    rows = [("a", "x", 0, 50_000, "DoS"), ("a", "y", 10, 20, " worms"), ("a", "x", 53_600, 53_600, "DoS"),
            ("a", "x", 57_201, 57_300, "DoS"), ("a", "x", 40, None, "normal"), ("a", "x", 41, 42, None),
            ("b", "x", None, 7, "Generic"), ("b", "x", 3_607, 5, "Generic"), ("b", "z", None, None, "Generic"),
            ("b", "z", None, None, "Fuzzers"), ("c", "x", -5_000, -4_999, "Generic"), ("c", "x", -1_398, 1, "Generic")]
    found = attack_incidents(spark.createDataFrame(rows, TIMES)).orderBy("srcip", "first_seen").collect()
    assert [tuple(r) for r in found] == [
        ("a", 0, 53_600, 3, 2, [2, 9]), ("a", 57_201, 57_300, 1, 1, [2]),
        ("b", None, None, 2, 1, [4, 5]), ("b", 7, 3_607, 2, 1, [5]),
        ("c", -5_000, -4_999, 1, 1, [5]), ("c", -1_398, 1, 1, 1, [5])]


def test_incidents_of_no_flows(spark):
    assert attack_incidents(spark.createDataFrame([], TIMES)).count() == 0


@pytest.mark.parametrize("block", [7, 40, 1000])
def test_counters_do_not_depend_on_blocks(spark, block):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(60)]), rng.choice("aab"), rng.choice("xyz"), rng.choice(["http", "dns"]),
             rng.choice(["1", "1 ", None]), rng.choice(["80", "443", None])) for i in range(200)]
    names = ["row_id", "Ltime", "srcip", "dstip", "service", "sport", "dsport"]
    schema = "row_id long, Ltime long, srcip string, dstip string, service string, sport string, dsport string"
    found = {r.row_id: r for r in connection_counters(
        spark.createDataFrame(rows, schema).repartition(5), last=7, block=block).collect()}
    assert len(found) == 200
    flows = [dict(zip(names, r)) for r in rows]
    order = sorted((f for f in flows if f["Ltime"] is not None), key=lambda f: (f["Ltime"], f["row_id"]))
    for place, flow in enumerate(order):
        recent = order[max(0, place - 6):place + 1]
        for counter, keys in COUNTERS.items():
            equal = sum(all(r[k] == flow[k] for k in keys) for r in recent)
            assert found[flow["row_id"]][counter] == (None if None in [flow[k] for k in keys] else equal)
    for flow in flows:
        if flow["Ltime"] is None:
            assert all(found[flow["row_id"]][c] is None for c in COUNTERS)


def _flows(spark, rows):
    """Flow records from the few columns that a test sets; all others are null."""
    schema = flow_schema().add("row_id", "long").add("shard", "integer")
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_drift_between_shards(spark):
    rows = [{"row_id": i, "shard": shard, "proto": proto, "dur": dur, "sttl": i % 4} for i, (shard, proto, dur) in enumerate(
        [(1, "tcp", 1.0), (1, "udp", 2.0), (1, "tcp", float("nan")), (1, "udp", None),
         (3, "tcp", 5.0), (3, "tcp", 6.0), (3, "udp", 2.0), (3, "udp", -0.0),
         (4, "icmp", None), (4, "icmp", float("inf")), (4, "icmp", None), (4, "icmp", None)])]
    found = {(r.shard, r.column): (r.n, r.n_before, r.distance) for r in feature_drift(_flows(spark, rows)).collect()}
    assert len(found) == 2 * 45
    assert found[3, "proto"] == (4, 4, 0.0) and found[4, "proto"] == (4, 8, 1.0)
    assert found[3, "dur"] == (4, 2, 0.5) and found[4, "dur"] == (0, 6, None)
    assert found[3, "sttl"] == found[3, "attack_cat"] == (4, 4, 0.0)
    assert found[4, "service"] == (0, 0, None)


def test_drift_of_one_shard_or_none_is_empty(spark):
    assert feature_drift(_flows(spark, [{"row_id": 1, "shard": 2, "dur": 1.0}])).count() == 0
    assert feature_drift(_flows(spark, [])).count() == 0


def test_drift_with_values_spread_over_tasks(spark):
    rng = random.Random(5)
    rows = [{"row_id": i, "shard": 1 + i % 3, "dur": rng.random() + i % 3 / 10} for i in range(3000)]
    found = {r.shard: r.distance for r in feature_drift(_flows(spark, rows)).where("column = 'dur'").collect()}
    for shard in (2, 3):
        new = [r["dur"] for r in rows if r["shard"] == shard]
        old = [r["dur"] for r in rows if r["shard"] < shard]
        gaps = [abs(sum(v <= x for v in new) / len(new) - sum(v <= x for v in old) / len(old)) for x in new[::7] + old[::7]]
        assert max(gaps) <= found[shard] + 1e-12 and found[shard] - max(gaps) < 0.02


def test_copies_among_scored_flows_are_no_leak(spark):
    nan = float("nan")
    flows = spark.createDataFrame([(1, nan, "a"), (2, nan, "a"), (3, 0.0, None), (4, -0.0, None), (5, 1.0, "a"), (6, 1.0, "A")],
                                  "row_id long, dur double, service string")
    preds = spark.createDataFrame([("m", 1, 6, 6), ("m", 2, 6, 0), ("m", 3, 6, 6), ("m", 5, 0, 0), ("m", 9, 0, 6)],
                                  "model string, flow_id long, class_id int, prediction int")
    found = {(r.class_id, r.copy): (r.rows, r.correct) for r in leakage_check(preds, flows, ["dur", "service"]).collect()}
    assert found == {(6, "none"): (2, 1), (0, "none"): (1, 1), (None, "none"): (3, 2), (6, "training"): (1, 1),
                     (None, "training"): (1, 1), (0, "unrecorded"): (1, 0), (None, "unrecorded"): (1, 0)}


def test_class_without_training_rows_has_no_weight(spark):
    preds = spark.createDataFrame([("m", 1, 0, [0.5, 0.5], None), ("m", 2, 1, [0.5, 0.5], None), ("m", 3, 1, None, None)],
                                  "model string, flow_id long, class_id int, probability array<double>, logits array<double>")
    sizes = spark.createDataFrame([(0, 8), (1, 0)], "class_id int, train long")
    found = {r.class_id: r for r in weighted_focal_loss(preds, sizes).collect()}
    assert found[0].alpha == 1.0 and found[1].alpha is None and found[1].sum_loss is None and found[1].rows == 1
    assert found[None].rows == 1 and found[None].sum_loss == pytest.approx(found[0].mean_loss)
    assert found[0].sum_loss == pytest.approx(0.25 * 0.6931471805599453)
