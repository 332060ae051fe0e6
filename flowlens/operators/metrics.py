"""Evaluation reports over prediction tables, one set per model.

A predictions table has ``model, class_id, prediction`` and optionally
``probability`` and ``logits`` arrays indexed by class id. Hard-label metrics
all follow from one partial-aggregated count per (model, true, predicted) --
at most models x K^2 rows -- so the only pass over the rows is that count.
Score-based ROC works on distinct scores, with running sums over a
range-partitioned order so that no (model, class) is ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.arrays import argmax, log_softmax_at, softmax
from flowlens.functions.labels import decode_label
from flowlens.schema import NORMAL_CLASS
from flowlens.session import checkpoint_dir

CLIP_EPS = 1e-7


def distinct_predictions(preds: DataFrame, key: str = "flow_id") -> DataFrame:
    """Rows equal in (model, key) are copies; keep one."""
    return preds.dropDuplicates(["model", key])


def pair_counts(preds: DataFrame) -> DataFrame:
    return (preds.groupBy("model", F.col("class_id").cast("int").alias("t"),
                          F.col("prediction").cast("int").alias("p"))
            .agg(F.count(F.lit(1)).alias("c")))


def model_classes(pairs: DataFrame) -> DataFrame:
    """Classes seen per model in truth or prediction."""
    return (pairs.select("model", F.col("t").alias("cls"))
            .union(pairs.select("model", F.col("p").alias("cls"))).distinct())


def accuracy(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("model")
            .agg(F.sum("c").alias("rows"), F.sum(F.when(F.col("t") == F.col("p"), F.col("c"))
                                                 .otherwise(0)).alias("correct"))
            .select("model", F.col("rows").cast("long"), F.col("correct").cast("long"),
                    (F.col("correct") / F.col("rows")).alias("accuracy")))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Counts over the full true x predicted grid of each model's classes, zeros included."""
    cls = model_classes(pairs)
    grid = (cls.withColumnRenamed("cls", "true_class")
            .join(cls.withColumnRenamed("cls", "predicted_class"), "model"))
    return (grid.join(pairs.withColumnRenamed("t", "true_class").withColumnRenamed("p", "predicted_class"),
                      ["model", "true_class", "predicted_class"], "left")
            .select("model", "true_class", "predicted_class",
                    F.coalesce("c", F.lit(0)).cast("long").alias("count")))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class(pairs: DataFrame) -> DataFrame:
    """tp, predicted, support, precision, recall and F-score per model and class (0/0 is 0)."""
    cls = model_classes(pairs)
    margins = cls.join(pairs, "model").groupBy("model", "cls").agg(
        F.sum(F.when((F.col("t") == F.col("cls")) & (F.col("p") == F.col("cls")), F.col("c"))
              .otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("p") == F.col("cls"), F.col("c")).otherwise(0)).alias("predicted"),
        F.sum(F.when(F.col("t") == F.col("cls"), F.col("c")).otherwise(0)).alias("support"),
        F.sum("c").alias("rows"))
    prec = _ratio(F.col("tp"), F.col("predicted"))
    rec = _ratio(F.col("tp"), F.col("support"))
    out = margins.withColumn("precision", prec).withColumn("recall", rec)
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select(
        "model", F.col("cls").cast("int").alias("class_id"), "precision", "recall", "f1",
        F.col("support").cast("long"), F.col("tp").cast("long"), F.col("predicted").cast("long"),
        F.col("rows").cast("long"))


def weighted_metrics(pairs: DataFrame) -> DataFrame:
    m = per_class(pairs)
    return m.groupBy("model").agg(
        *[(F.sum(F.col(x) * F.col("support")) / F.sum("support")).alias(x)
          for x in ("precision", "recall", "f1")])


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per-class rows named by class, then 'accuracy', 'macro avg' and 'weighted avg'."""
    m = per_class(pairs)
    classes = m.select("model", decode_label("class_id").alias("row"), "precision", "recall",
                       "f1", "support")
    acc = accuracy(pairs).select("model", F.lit("accuracy").alias("row"),
                                 F.col("accuracy").alias("precision"),
                                 F.col("accuracy").alias("recall"), F.col("accuracy").alias("f1"),
                                 F.col("rows").alias("support"))
    macro = m.groupBy("model").agg(F.lit("macro avg").alias("row"), F.avg("precision").alias("precision"),
                                   F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                                   F.sum("support").cast("long").alias("support"))
    weighted = m.groupBy("model").agg(
        F.lit("weighted avg").alias("row"),
        *[(F.sum(F.col(x) * F.col("support")) / F.sum("support")).alias(x)
          for x in ("precision", "recall", "f1")],
        F.sum("support").cast("long").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def roc_from_labels(pairs: DataFrame) -> DataFrame:
    """One-vs-rest ROC point from hard labels and the area under (0,0)-(fpr,tpr)-(1,1)."""
    m = per_class(pairs)
    neg = F.col("rows") - F.col("support")
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double"))
    fpr = F.try_divide((F.col("predicted") - F.col("tp")).cast("double"), neg.cast("double"))
    return m.select("model", "class_id", tpr.alias("tpr"), fpr.alias("fpr"),
                    ((1 + tpr - fpr) / 2).alias("auc"))


def roc_micro(pairs: DataFrame) -> DataFrame:
    """Pooled one-vs-rest indicators: tpr = accuracy, fpr = (1 - accuracy) / (K - 1)."""
    k = model_classes(pairs).groupBy("model").agg(F.count(F.lit(1)).cast("int").alias("k"))
    a = accuracy(pairs).join(k, "model")
    fpr = F.when(F.col("k") > 1, (1 - F.col("accuracy")) / (F.col("k") - 1))
    return a.select("model", "k", F.col("accuracy").alias("tpr"), fpr.alias("fpr"),
                    ((1 + F.col("accuracy") - fpr) / 2).alias("auc"))


def label_mse(preds: DataFrame) -> DataFrame:
    d = (F.col("prediction") - F.col("class_id")).cast("double")
    return preds.groupBy("model").agg(F.count(F.lit(1)).alias("rows"),
                                      F.avg(d * d).alias("label_mse"))


def compare_models(preds: DataFrame) -> DataFrame:
    pairs = pair_counts(preds)
    m = per_class(pairs)
    f1s = m.groupBy("model").agg(F.avg("f1").alias("macro_f1"),
                                 (F.sum(F.col("f1") * F.col("support")) / F.sum("support"))
                                 .alias("weighted_f1"))
    mse = label_mse(preds).drop("rows")
    return (accuracy(pairs).join(f1s, "model").join(mse, "model")
            .select("model", "rows", "accuracy", "macro_f1", "weighted_f1", "label_mse"))


def _score_counts(preds: DataFrame) -> DataFrame:
    """(model, class_id = array position, score, pos, neg) over distinct scores, for positions
    with at least one positive and one negative row."""
    rows = preds.where(F.col("probability").isNotNull()).select(
        "model", F.col("class_id").alias("truth"), F.posexplode("probability").alias("cls", "score"))
    g = (rows.groupBy("model", "cls", "score")
         .agg(F.count_if(F.col("truth") == F.col("cls")).alias("pos"),
              F.count_if(F.col("truth") != F.col("cls")).alias("neg")))
    totals = g.groupBy("model", "cls").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return g.join(totals.where((F.col("P") > 0) & (F.col("N") > 0)), ["model", "cls"])


def _cumulative_below(g: DataFrame) -> DataFrame:
    """Add pos_below / neg_below: counts with a strictly smaller score in the same (model, cls).

    The distinct scores are range-partitioned on (model, cls, score), which
    spreads even a crowded score range evenly over tasks, and checkpointed so
    that every read sees the same partitions. Running sums are taken within
    each partition; a small offsets table (at most partitions + models x
    classes rows) carries the totals of the partitions before.
    """
    checkpoint_dir(g.sparkSession)
    ordered = (g.repartitionByRange("model", "cls", "score")
               .withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    before = Window.unboundedPreceding, -1
    parts = (ordered.groupBy("_pid", "model", "cls")
             .agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn")))
    w_parts = Window.partitionBy("model", "cls").orderBy("_pid").rowsBetween(*before)
    offsets = parts.select("_pid", "model", "cls",
                           F.coalesce(F.sum("_bp").over(w_parts), F.lit(0)).alias("_op"),
                           F.coalesce(F.sum("_bn").over(w_parts), F.lit(0)).alias("_on"))
    w = Window.partitionBy("_pid", "model", "cls").orderBy("score").rowsBetween(*before)
    return (ordered.join(F.broadcast(offsets), ["_pid", "model", "cls"])
            .withColumn("pos_below", F.col("_op") + F.coalesce(F.sum("pos").over(w), F.lit(0)))
            .withColumn("neg_below", F.col("_on") + F.coalesce(F.sum("neg").over(w), F.lit(0)))
            .drop("_pid", "_op", "_on"))


def roc_from_scores(preds: DataFrame) -> DataFrame:
    """AUC per class = P(positive scores above negative), ties counting one half."""
    g = _cumulative_below(_score_counts(preds))
    contrib = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    return (g.groupBy("model", "cls").agg(F.first("P").alias("positives"),
                                          F.first("N").alias("negatives"),
                                          F.sum(contrib).alias("_s"))
            .select("model", F.col("cls").cast("int").alias("class_id"),
                    F.col("positives").cast("long"), F.col("negatives").cast("long"),
                    (F.col("_s") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc")))


def roc_curve_points(preds: DataFrame) -> DataFrame:
    """One point per distinct score (tpr, fpr of scores >= threshold) plus (0, 0)."""
    g = _cumulative_below(_score_counts(preds))
    tpr = (F.col("P") - F.col("pos_below")) / F.col("P")
    fpr = (F.col("N") - F.col("neg_below")) / F.col("N")
    pts = g.select("model", F.col("cls").cast("int").alias("class_id"),
                   F.col("score").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))
    origin = g.select("model", F.col("cls").cast("int").alias("class_id")).distinct().select(
        "model", "class_id", F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    return pts.unionByName(origin)


def focal_loss_rows(preds: DataFrame, alpha: float | dict[int, float] = 1.0, gamma: float = 2.0) -> DataFrame:
    """Per-row focal loss -alpha (1-p)^gamma ln p, p the true class's probability.

    ``alpha`` is one weight for all rows or one per class id (1 for classes left out).

    From logits by log-softmax when present, else from the probability clipped
    to [1e-7, 1 - 1e-7]; rows with neither are skipped.
    """
    has_logits = F.col("logits").isNotNull()
    log_p_logits = log_softmax_at("logits", F.col("class_id"))
    p_prob = F.least(F.greatest(F.element_at("probability", F.col("class_id") + 1),
                                F.lit(CLIP_EPS)), F.lit(1 - CLIP_EPS))
    log_p = F.when(has_logits, log_p_logits).otherwise(F.log(p_prob))
    p = F.exp(log_p)
    if isinstance(alpha, dict):
        by_class = F.create_map(*[F.lit(x) for c, a in alpha.items() for x in (int(c), float(a))])
        weight = F.coalesce(F.try_element_at(by_class, F.col("class_id").cast("int")), F.lit(1.0))
    else:
        weight = F.lit(alpha)
    loss = -weight * F.pow(1 - p, F.lit(gamma)) * log_p
    return (preds.where(has_logits | F.col("probability").isNotNull())
            .select("model", "class_id", F.when(has_logits, "logits").otherwise("probability").alias("input"),
                    loss.alias("loss")))


def focal_loss(preds: DataFrame, alpha: float | dict[int, float] = 1.0, gamma: float = 2.0) -> DataFrame:
    rows = focal_loss_rows(preds, alpha, gamma)
    return rows.groupBy("model").agg(
        F.when(F.max(F.col("input") == "logits"), "logits").otherwise("probability").alias("input"),
        F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("mean_loss"),
        F.sum("loss").alias("sum_loss"))


def weighted_focal_loss(preds: DataFrame, train_sizes: DataFrame, gamma: float = 2.0) -> DataFrame:
    """Focal loss per model and true class, each class weighted by ``alpha`` = N / (K N_c).

    ``train_sizes`` has the training rows ``train`` of each ``class_id``; K classes have
    some, N in all. A class without any has null ``alpha`` and losses, and the model's
    own row (null ``class_id``) leaves it out. Means divide by rows, not by weights.
    """
    classes = Window.partitionBy()  # one row for each class
    alpha = F.sum("train").over(classes) / (F.count("*").over(classes) * F.col("train"))
    alphas = train_sizes.where(F.col("train") > 0).select(F.col("class_id").cast("int"), alpha.alias("alpha"))
    by_class = (focal_loss_rows(preds, gamma=gamma).groupBy("model", F.col("class_id").cast("int").alias("class_id"))
                .agg(F.count("*").alias("rows"), F.sum("loss").alias("_loss"))
                .join(F.broadcast(alphas), "class_id", "left")  # one row for each class
                .withColumn("sum_loss", F.col("alpha") * F.col("_loss")))
    used = F.when(F.col("alpha").isNotNull(), F.col("rows")).otherwise(0)
    overall = by_class.groupBy("model").agg(
        F.lit(None).cast("int").alias("class_id"), F.sum(used).alias("rows"), F.lit(None).cast("double").alias("alpha"),
        F.sum("sum_loss").alias("sum_loss"))
    mean = F.try_divide("sum_loss", "rows").alias("mean_loss")
    return by_class.drop("_loss").unionByName(overall).select("model", "class_id", "rows", "alpha", mean, "sum_loss")


def errors_by_service(preds: DataFrame, flows: DataFrame) -> DataFrame:
    """Missed attacks, attacks taken for another class and false alarms per model and service.

    ``flows`` has ``row_id`` and ``service``. Predictions of unrecorded flows count under a
    null service; a rate over nothing is null.
    """
    service = flows.select(F.col("row_id").alias("flow_id"), "service")
    attack, alarm = F.col("class_id") != NORMAL_CLASS, F.col("prediction") != NORMAL_CLASS
    counts = preds.join(service, "flow_id", "left").groupBy("model", "service").agg(
        F.count("*").alias("rows"), F.count_if(attack).alias("attacks"), F.count_if(attack & ~alarm).alias("missed"),
        F.count_if(attack & alarm & (F.col("class_id") != F.col("prediction"))).alias("confused"),
        F.count_if(~attack & alarm).alias("false_alarms"))
    return counts.select("*", F.try_divide("missed", "attacks").alias("miss_rate"),
                         F.try_divide("false_alarms", F.col("rows") - F.col("attacks")).alias("false_alarm_rate"))


def leakage_check(preds: DataFrame, flows: DataFrame, compared: list[str]) -> DataFrame:
    """Accuracy on scored flows that have an exact copy in the model's training data, and on the rest.

    A model's training flows are those in ``flows`` that it has no prediction for. Copies
    are equal in all ``compared`` columns; null equals null and NaN equals NaN. ``copy``
    is 'training', 'none', or 'unrecorded' for predictions of flows that are not there.

    Flows are compared by a digest of their values. A content has training copies for a
    model if more flows have it than the model scored, so copies are only ever
    counted and never paired, however often a flow repeats.
    """
    # Adding 0.0 turns -0.0 into 0.0, which equals it.
    values = [(F.col(c) + 0.0 if t == "double" else F.col(c)).alias(c) for c, t in flows.select(*compared).dtypes]
    content = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
    keyed = flows.select(F.col("row_id").alias("flow_id"), content.alias("content"))
    recorded = keyed.groupBy("content").agg(F.count("*").alias("recorded"))
    right = F.count_if(F.col("prediction") == F.col("class_id"))
    scored = (preds.join(keyed, "flow_id", "left").groupBy("model", "content", "class_id")
              .agg(F.count("*").alias("rows"), right.alias("correct")))
    per_content = Window.partitionBy("model", "content")  # one row for each class
    known = scored.where(F.col("content").isNotNull()).withColumn("scored", F.sum("rows").over(per_content))
    copy = F.when(F.col("recorded") > F.col("scored"), "training").otherwise("none")
    judged = (known.join(recorded, "content").withColumn("copy", copy).select("model", "class_id", "copy", "rows", "correct")
              .unionByName(scored.where(F.col("content").isNull())
                           .select("model", "class_id", F.lit("unrecorded").alias("copy"), "rows", "correct")))
    each_and_all = F.explode(F.array(F.col("class_id").cast("int"), F.lit(None)))
    return (judged.withColumn("class_id", each_and_all).groupBy("model", "class_id", "copy")
            .agg(F.sum("rows").alias("rows"), F.sum("correct").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def softmax_scores(preds: DataFrame) -> DataFrame:
    p = softmax("logits")
    return (preds.where(F.col("logits").isNotNull())
            .select("model", "flow_id", p.alias("probability"))
            .withColumn("predicted", argmax("probability")))


def argmax_prediction(preds: DataFrame) -> DataFrame:
    return (preds.where(F.col("probability").isNotNull())
            .select("model", "flow_id", argmax("probability").alias("predicted"), "prediction")
            .select("model", "flow_id", "predicted",
                    (F.col("predicted") == F.col("prediction")).alias("agrees")))


def decode_predictions(preds: DataFrame) -> DataFrame:
    return preds.select("model", "flow_id", decode_label("class_id").alias("true_name"),
                        decode_label("prediction").alias("predicted_name"))


def training_curves(batch_stats: DataFrame) -> DataFrame:
    """Loss (batch mean and row mean) and accuracy per model, epoch and split."""
    d = batch_stats.dropDuplicates(["model", "epoch", "split", "shard", "batch"])
    return d.groupBy("model", "epoch", "split").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("n").alias("rows"),
        F.avg(F.col("loss_sum") / F.col("n")).alias("loss_batch_mean"),
        (F.sum("loss_sum") / F.sum("n")).alias("loss_row_mean"),
        (F.sum("correct") / F.sum("n")).alias("accuracy"))


def run_timings(run_log: DataFrame) -> DataFrame:
    """Seconds per (model, phase, epoch), per (model, phase) and per model."""
    d = run_log.distinct()
    r = d.rollup("model", "phase", "epoch").agg(F.sum("seconds").alias("seconds"),
                                                F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "epoch").when(F.col("_g") == 1, "phase") \
        .when(F.col("_g") == 3, "model")
    return (r.where(F.col("_g").isin(0, 1, 3))
            .select("model", "phase", F.col("epoch").cast("int"), level.alias("level"),
                    F.col("seconds").cast("double")))
