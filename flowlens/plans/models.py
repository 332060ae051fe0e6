"""Model jobs: train on a preparation preset, predict, evaluate, store models and timings.

Fitted models and their results are saved under ``work_dir/models/<input>`` and
reloaded for scoring, so a later job (or another cluster) scores with exactly the
stored model, and inputs never mix. Fit and predict seconds go to ``work_dir/run_log/<name>``.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import boosting, forest, metrics, sampling, trees
from flowlens.operators.sampling import TEST, TRAIN
from flowlens.plans import jobs
from flowlens.plans.prepare import prepare_holdout
from flowlens.session import path_exists, scratch_path, work_dir
from flowlens.sources.reports import write_table, write_version
from flowlens.streaming.detect import Detector, read_detector, write_fitted


def record_timings(spark: SparkSession, model: str, phases: dict) -> str:
    """Store (model, phase, epoch, seconds) rows for one model run."""
    rows = [(model, phase, int(epoch), float(sec)) for (phase, epoch), sec in phases.items()]
    df = spark.createDataFrame(rows, "model string, phase string, epoch int, seconds double")
    return write_table(df, f"{work_dir(spark)}/run_log/{model}")


def _model_path(spark, tables_dir, name):
    """Models are stored per input, so a model is never reused for other data."""
    from flowlens.session import input_fingerprint
    from flowlens.sources.flows import table_path
    key = input_fingerprint(spark, table_path(tables_dir, "flow_records"))
    return f"{work_dir(spark)}/models/{key}/{name}"


LEAST_SPLIT = 50  # rows that a node of the decision tree needs to be split


def _fit_and_store(spark: SparkSession, train: DataFrame, name: str, path: str):
    """Fit a model, store it and read it back; returns what predicts with it."""
    if name == "boosted_trees":
        boosting.save(spark, boosting.fit(train), path)
        return partial(boosting.predict, boosting.load(spark, path))
    if name == "random_forest":
        forest.save(spark, forest.fit(train), path)
        return partial(forest.predict, forest.load(spark, path))
    model, _ = trees.fit(trees.decision_tree(), train)
    trees.save(model, path, LEAST_SPLIT)
    return partial(trees.predict, trees.load(name, path))


def train_and_predict(spark: SparkSession, prepared: DataFrame, name: str,
                      model_path: str | None = None) -> DataFrame:
    """Fit a tree model on the 'train' rows, save and reload it, predict the 'test' rows."""
    path = model_path or f"{work_dir(spark)}/models/{name}"
    start = time.time()
    predict_rows = _fit_and_store(spark, prepared.where(F.col("split") == TRAIN), name, path)
    fitted = time.time()
    test = prepared.where(F.col("split") == TEST).select("row_id", "split", "class_id", "features")
    out = write_version(predict_rows(test).drop("features"), f"{path}-predictions")
    record_timings(spark, name, {("fit", 0): fitted - start, ("evaluate", 0): time.time() - fitted})
    return out


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy decision tree on the rebalanced tree preparation; test rows with predictions."""
    return train_and_predict(spark, jobs.stored_preparation(spark, tables_dir, "balanced"), "decision_tree",
                             _model_path(spark, tables_dir, "decision_tree"))


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree class-weighted random forest on the rebalanced tree preparation."""
    return train_and_predict(spark, jobs.stored_preparation(spark, tables_dir, "balanced"), "random_forest",
                             _model_path(spark, tables_dir, "random_forest"))


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees for all classes (100 rounds, depth 6, rate 0.3) on the neural preparation."""
    return train_and_predict(spark, jobs.stored_preparation(spark, tables_dir, "neural"), "boosted_trees",
                             _model_path(spark, tables_dir, "boosted_trees"))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every prepared row (both splits) with the stored decision tree.

    The tree is trained and stored first when no stored model exists yet.
    """
    prepared = jobs.stored_preparation(spark, tables_dir, "balanced")
    path = _model_path(spark, tables_dir, "decision_tree")
    if not path_exists(spark, f"{path}/data/_SUCCESS"):
        _fit_and_store(spark, prepared.where(F.col("split") == TRAIN), "decision_tree", path)
    return trees.predict(trees.load("decision_tree", path), prepared).drop("features")


def attack_detector(spark: SparkSession, tables_dir: str) -> Detector:
    """The stored decision tree of these flows with the means and scaling it was trained with, all read from disk.

    The tree is trained and stored first when no stored model exists yet.
    """
    predict(spark, tables_dir)
    path = _model_path(spark, tables_dir, "decision_tree")
    if not path_exists(spark, f"{path}-fitted/_SUCCESS"):
        means = jobs.cleaned(spark, tables_dir).means
        write_fitted(spark, means, jobs.stored_scaling(spark, tables_dir, "balanced"), f"{path}-fitted")
    return read_detector(spark, path, f"{path}-fitted")


def run_experiment(spark: SparkSession, tables_dir: str, model: str = "random_forest") -> DataFrame:
    """Train, predict the test rows and return the classification report of one model.

    The predictions, the confusion matrix and the report are stored per model.
    """
    preds = train_and_predict(spark, jobs.stored_preparation(spark, tables_dir, "balanced"), model,
                              _model_path(spark, tables_dir, model))
    preds = preds.withColumn("model", F.lit(model))
    pairs = metrics.pair_counts(preds)
    root = _model_path(spark, tables_dir, f"experiments/{model}")
    write_version(metrics.confusion_matrix(pairs), f"{root}/confusion")
    report = write_version(metrics.classification_report(pairs), f"{root}/report")
    return report.select(F.lit(model).alias("model"), "row", "precision", "recall", "f1", "support")


def cross_validate(spark: SparkSession, tables_dir: str, folds: int = 5, at_once: int = 3) -> DataFrame:
    """Both tree classifiers on every cleaned flow: each fold is predicted by models that never saw it.

    Each fold is prepared on its own by ``prepare_holdout``, as test rows against all
    others. ``at_once`` folds run side by side. Accuracy and macro F-score per model and
    fold are stored as a report.
    """
    root = scratch_path(spark, "folds")
    flows = spark.read.parquet(write_table(sampling.stratified_folds(jobs.typed(spark, tables_dir), folds), f"{root}/flows"))

    def judge(fold: int) -> None:
        split = F.when(F.col("fold") == fold, TEST).otherwise(TRAIN)
        rows = prepare_holdout(flows.withColumn("split", split).drop("fold")).rows
        prepared = spark.read.parquet(write_table(rows, f"{root}/rows/{fold}"))
        for name in ("decision_tree", "random_forest"):
            predict_rows = _fit_and_store(spark, prepared.where(F.col("split") == TRAIN), name, f"{root}/models/{name}-{fold}")
            found = predict_rows(prepared.where(F.col("split") == TEST))
            write_table(found.select(F.lit(name).alias("model"), "row_id", F.lit(fold).alias("fold"), "class_id", "prediction"),
                        f"{root}/predictions/{name}-{fold}")

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(inheritable_thread_target(spark)(judge), range(folds)))
    predictions = spark.read.parquet(f"{root}/predictions/*")
    report = metrics.compare_models(predictions.withColumn("model", F.concat_ws("/", "model", "fold")))
    name_and_fold = F.split("model", "/")
    write_version(report.select(name_and_fold[0].alias("model"), name_and_fold[1].cast("int").alias("fold"), "accuracy", "macro_f1"),
                  _model_path(spark, tables_dir, "cross_validation"))
    return predictions


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stored random forest loses on the test rows when one feature is reordered, for each feature.

    The forest is trained and stored first when no stored model exists yet.
    """
    from flowlens.operators.importance import feature_importance as importance
    prepared = jobs.stored_preparation(spark, tables_dir, "balanced")
    path = _model_path(spark, tables_dir, "random_forest")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        _fit_and_store(spark, prepared.where(F.col("split") == TRAIN), "random_forest", path)
    names = list(jobs.stored_scaling(spark, tables_dir, "balanced"))
    return importance(forest.load(spark, path), prepared.where(F.col("split") == TEST), names)


def dense_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-parallel dense network with focal loss on the neural preparation; batch statistics."""
    from flowlens.operators import neural
    prepared = jobs.stored_preparation(spark, tables_dir, "neural")
    result = neural.train_dense_classifier(prepared, epochs=100)
    model = neural.save_weights(spark, result.weights, _model_path(spark, tables_dir, "dense_classifier"))
    record_timings(spark, "dense_mlp", result.timings)
    preds = neural.predict_dense(prepared.where(F.col("split") == TEST), result.weights)
    write_version(preds, f"{model}-predictions")
    return write_version(result.batch_stats, f"{model}-batches")


def autoencoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-batch dense autoencoder on the base preparation; reconstruction error per epoch."""
    from flowlens.operators import neural
    prepared = jobs.stored_preparation(spark, tables_dir, "base")
    result = neural.train_autoencoder(prepared, epochs=3)
    model = neural.save_weights(spark, result.weights, _model_path(spark, tables_dir, "autoencoder"))
    return write_version(result.errors, f"{model}-errors")


def _stored_autoencoder(spark: SparkSession, tables_dir: str, prepared: DataFrame) -> dict:
    """Weights of the stored autoencoder; it is trained (3 full-batch steps) and stored first if this input has none yet."""
    from flowlens.operators import neural
    path = _model_path(spark, tables_dir, "autoencoder")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        neural.save_weights(spark, neural.train_autoencoder(prepared, epochs=3).weights, path)
    return neural.load_weights(spark, path)


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latent features of every base-prepared flow from the stored autoencoder's encoder."""
    from flowlens.operators import neural
    prepared = jobs.stored_preparation(spark, tables_dir, "base")
    return neural.encode(prepared, _stored_autoencoder(spark, tables_dir, prepared))


def reconstruction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How badly the stored autoencoder reproduces each base-prepared flow; large errors are traffic unlike the rest."""
    from flowlens.operators import neural
    prepared = jobs.stored_preparation(spark, tables_dir, "base")
    errors = neural.reconstruction_error(prepared, _stored_autoencoder(spark, tables_dir, prepared))
    return errors.select("row_id", "split", "class_id", F.col("reconstruction_mse").alias("error"))


def latent_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three epochs of: one autoencoder step, re-encode, fit boosted trees, score both splits."""
    from flowlens.operators import neural
    prepared = jobs.stored_preparation(spark, tables_dir, "neural")
    rows, timings = neural.latent_boosting(prepared, epochs=3)
    record_timings(spark, "latent_boosting", timings)
    return rows


def network_loader(weights: dict):
    """A loader for stored dense-network weights, usable wherever a network file is."""
    params = {k: v.astype("float32") for k, v in weights["params"].items()}

    def make():
        from flowlens.operators.neural import forward

        def predict(x):
            logits, _ = forward(params, x.reshape(x.shape[0], -1))
            return logits

        return predict

    return make


def score_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the neural preparation with a stored network through batch inference.

    The network is the stored dense classifier of this input (trained and
    stored first if missing); the same path takes any ONNX file through
    ``flowlens.operators.scoring.onnx_loader``. Class indices of the network
    are mapped back to class ids.
    """
    from flowlens.operators import neural
    from flowlens.operators.scoring import score_network as score
    prepared = jobs.stored_preparation(spark, tables_dir, "neural")
    path = _model_path(spark, tables_dir, "dense_classifier")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        neural.save_weights(spark, neural.train_dense_classifier(prepared, epochs=100).weights, path)
    weights = neural.load_weights(spark, path)
    width = len(prepared.select("features").first()["features"])
    scored = score(prepared, network_loader(weights), width=width)
    ids = [c for c, _ in sorted(weights["label_map"].items(), key=lambda kv: kv[1])]
    to_id = F.element_at(F.array(*[F.lit(c) for c in ids]), F.col("prediction") + 1)
    return scored.select("row_id", "split", "class_id", to_id.cast("int").alias("prediction"),
                         "probability")
