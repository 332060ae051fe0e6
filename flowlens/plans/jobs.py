"""Named jobs over a folder of flow tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
that folder (``flow_records``, ``feature_catalog``, ``flow_predictions``,
``batch_stats``, ``run_log``) and returns a DataFrame. Jobs that store tables
write under ``flowlens.session.work_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schema
from flowlens.operators import clean as clean_ops
from flowlens.operators import sampling
from flowlens.session import compile_wide_rows, results_dir, work_dir
from flowlens.sources import flows as src
from flowlens.sources.reports import write_table, write_version


def cleaned(spark: SparkSession, tables_dir: str) -> clean_ops.CleanResult:
    """Cleaned flows of a table folder, stored once and read back by every job.

    The cleaned table, its quarantine and the imputation means are written
    under ``work_dir/clean/<fingerprint of flow_records>``; later jobs read
    only the columns they use (Parquet pruning and pushdown) instead of
    repeating the de-duplication shuffle. New input gives a new fingerprint.
    """
    from flowlens.session import input_fingerprint, path_exists
    compile_wide_rows(spark)
    base = f"{work_dir(spark)}/clean/{input_fingerprint(spark, src.table_path(tables_dir, 'flow_records'))}"
    parts = {name: f"{base}/{name}" for name in ("flows", "quarantine", "means")}
    if not all(path_exists(spark, f"{p}/_SUCCESS") for p in parts.values()):
        result = clean_ops.clean_flows(recorded(spark, tables_dir), persist=False, repeats=False)
        write_table(result.flows, parts["flows"])
        write_table(result.quarantine, parts["quarantine"])
        means = spark.createDataFrame([(c, result.means[c]) for c in schema.DIRTY_NUMERIC],
                                      "column string, mean double")
        write_table(means, parts["means"])
    means = {r["column"]: r["mean"] for r in spark.read.parquet(parts["means"]).collect()}
    flows = spark.read.parquet(parts["flows"])
    return clean_ops.CleanResult(flows, None, spark.read.parquet(parts["quarantine"]), means)


def recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct flow record under its row_id, stored once per input; readers take only the columns they use."""
    from flowlens.session import path_exists
    compile_wide_rows(spark)
    source = src.table_path(tables_dir, "flow_records")
    path = f"{results_dir(spark, source)}/recorded"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(clean_ops.distinct_flows(src.read_flow_records(spark, tables_dir)), path)
    return spark.read.parquet(path)


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flows of ``cleaned`` before missing values are filled, for jobs that fit the means themselves."""
    return clean_ops.type_flows(clean_ops.label_flows(recorded(spark, tables_dir)))


# ---------------------------------------------------------------- ingest and clean

def ingest_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the catalog against the flow columns, then store each distinct flow once.

    The stored table is keyed by row_id (= flow_id) and written as a whole, so a
    stopped run is repaired by running again.
    """
    raw = src.read_flow_records(spark, tables_dir)
    src.check_catalog(src.read_catalog(spark, tables_dir),
                      [c for c in raw.columns if c not in ("flow_id", "shard")])
    distinct = clean_ops.distinct_flows(raw)
    return write_version(distinct, f"{results_dir(spark, src.table_path(tables_dir, 'flow_records'))}/flows")


def clean_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, labelled, imputed flows; unmappable records go to a stored quarantine table."""
    return cleaned(spark, tables_dir).flows


def label_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw label texts with their frequency and the class each maps to."""
    from flowlens.operators.profile import label_spellings as spellings
    labelled = clean_ops.label_flows(clean_ops.distinct_flows(src.read_flow_records(spark, tables_dir)))
    write_table(clean_ops.quarantine(labelled), f"{results_dir(spark, src.table_path(tables_dir, 'flow_records'))}/quarantine")
    return spellings(labelled)


# ---------------------------------------------------------------- split

def split_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test flows per attack class under the exact 80/20 quota rule."""
    return sampling.split_distribution(cleaned(spark, tables_dir).flows)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned flow assigned to 'train' or 'test' by exact per-class quotas."""
    flows = cleaned(spark, tables_dir).flows
    return sampling.stratified_split(flows).select("row_id", "class_id", "split")


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded order of all cleaned flows (seed 42)."""
    return sampling.shuffle_rows(cleaned(spark, tables_dir).flows.select("row_id"))


# ---------------------------------------------------------------- profiling

def null_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or NaN cells per column and in total, as read ('raw') and after cleaning ('clean')."""
    from flowlens.operators.profile import null_census as census
    raw = src.read_flow_records(spark, tables_dir)
    return census({"raw": raw, "clean": cleaned(spark, tables_dir).flows})


def stage_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns as read, after de-duplication, after labelling and after cleaning."""
    raw = src.read_flow_records(spark, tables_dir)
    labelled = clean_ops.label_flows(clean_ops.distinct_flows(raw))
    clean = cleaned(spark, tables_dir).flows
    width = len(raw.columns)

    def shape(stage, df, columns):
        return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"),
                      F.lit(columns).cast("int").alias("columns"))

    return (shape("read", raw, width)
            .unionByName(shape("distinct", labelled, width))
            .unionByName(shape("labelled", labelled.where(F.col("class_id").isNotNull()), width))
            .unionByName(shape("clean", clean, len(clean.columns))))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.profile import class_counts as counts
    return counts(cleaned(spark, tables_dir).flows)


def rank_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.profile import rank_classes as ranks
    return ranks(cleaned(spark, tables_dir).flows)


def binary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.profile import binary_distribution as dist
    return dist(cleaned(spark, tables_dir).flows)


def distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.profile import distinct_classes as dc
    return dc(cleaned(spark, tables_dir).flows)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.profile import class_weights as cw
    return cw(cleaned(spark, tables_dir).flows)


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.transforms import index_labels as il
    return il(cleaned(spark, tables_dir).flows)


def _numeric_profile_input(spark, tables_dir):
    from flowlens.operators.profile import numeric_columns
    flows = cleaned(spark, tables_dir).flows
    return flows, numeric_columns(flows)


def skewness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-corrected skewness of every numeric cleaned column."""
    from flowlens.operators import profile as prof
    flows, cols = _numeric_profile_input(spark, tables_dir)
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    skew = prof.skewness_table(prof.long_values(flows, cols))
    return names.join(skew, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "skewness")


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of every numeric cleaned column."""
    from flowlens.operators import profile as prof
    flows, cols = _numeric_profile_input(spark, tables_dir)
    return prof.box_stats(flows, cols)


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics from quantile sketches, for tables too large for exact quartiles."""
    from flowlens.operators import profile as prof
    flows, cols = _numeric_profile_input(spark, tables_dir)
    return prof.approx_box_stats(flows, cols)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators import profile as prof
    flows, cols = _numeric_profile_input(spark, tables_dir)
    return prof.histogram(flows, cols)


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators import profile as prof
    flows, cols = _numeric_profile_input(spark, tables_dir)
    return prof.density_curve(flows, cols)


def profile_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile after ln(1+x) and derived features; addresses, ports and categories dropped."""
    from flowlens.operators import profile as prof
    from flowlens.plans.prepare import logged_with_derived
    df = logged_with_derived(cleaned(spark, tables_dir).flows, drop_failed_log=False)
    df = df.drop(*schema.ADDRESS_AND_CATEGORY)
    return prof.profile(df, prof.numeric_columns(df))


# ---------------------------------------------------------------- row transforms

def _key_and(df: DataFrame, cols) -> DataFrame:
    return df.select("row_id", *cols)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 dirty numeric columns parsed and mean-imputed."""
    return _key_and(cleaned(spark, tables_dir).flows, schema.DIRTY_NUMERIC)


def log_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.functions.numeric import log1p_or_null
    flows = cleaned(spark, tables_dir).flows
    return flows.select("row_id", *[log1p_or_null(c).alias(c) for c in schema.DIRTY_NUMERIC])


def replace_nonpositive(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.functions.numeric import positive_or
    flows = cleaned(spark, tables_dir).flows
    return flows.select("row_id", *[positive_or(c).alias(c) for c in schema.DIRTY_NUMERIC])


def derive_flow_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.functions.numeric import derived_feature_columns
    return cleaned(spark, tables_dir).flows.select("row_id", *derived_feature_columns())


def label_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.functions.arrays import label_indicators as ind
    flows = cleaned(spark, tables_dir).flows
    return flows.select("row_id", "class_id", ind("class_id", schema.NUM_CLASSES).alias("indicators"))


def binary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.functions.labels import binary_label as bl
    flows = cleaned(spark, tables_dir).flows
    b = bl("class_id")
    agrees = F.coalesce(((b == "Normal") & (F.col("Label") == 0))
                        | ((b == "Attack") & (F.col("Label") == 1)), F.lit(False))
    return flows.select("row_id", b.alias("binary"), agrees.alias("label_agrees"))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features in catalog order (addresses, ports, categories dropped; Label kept)."""
    flows = cleaned(spark, tables_dir).flows
    cols = [c for c in flows.columns
            if c not in ("row_id", "class_id", *schema.ADDRESS_AND_CATEGORY)]
    return flows.select("row_id", "class_id",
                        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def _scaled(spark, tables_dir, fit):
    from flowlens.operators.transforms import apply_affine
    flows = cleaned(spark, tables_dir).flows.select("row_id", *schema.DIRTY_NUMERIC)
    return apply_affine(flows, fit(flows, schema.DIRTY_NUMERIC))


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.transforms import fit_standard
    return _scaled(spark, tables_dir, fit_standard)


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.transforms import fit_minmax
    return _scaled(spark, tables_dir, fit_minmax)


def scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.transforms import fit_robust
    return _scaled(spark, tables_dir, fit_robust)


def box_cox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted lambda per dirty numeric column and the transformed values, in long form."""
    from flowlens.operators.transforms import box_cox_value, fit_box_cox
    flows = cleaned(spark, tables_dir).flows.select("row_id", *schema.DIRTY_NUMERIC)
    lambdas = fit_box_cox(flows, schema.DIRTY_NUMERIC)
    lam_rows = spark.createDataFrame(
        [("lambda", c, None, lambdas[c]) for c in schema.DIRTY_NUMERIC],
        "kind string, column string, row_id bigint, value double")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), box_cox_value(c, lambdas[c]).alias("value"))
                      for c in schema.DIRTY_NUMERIC])
    values = flows.select("row_id", F.inline(pairs)).select(
        F.lit("value").alias("kind"), "column", "row_id", "value")
    return lam_rows.unionByName(values)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """proto, state and service as indicator names and indexes, one row per record and column."""
    from flowlens.operators.transforms import one_hot_long
    return one_hot_long(cleaned(spark, tables_dir).flows, schema.CATEGORICAL)


# ---------------------------------------------------------------- stored predictions

def _predictions(spark, tables_dir):
    from flowlens.operators.metrics import distinct_predictions
    return distinct_predictions(src.read_table(spark, tables_dir, "flow_predictions"))


def _pairs(spark, tables_dir):
    from flowlens.operators.metrics import pair_counts
    return pair_counts(_predictions(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import accuracy as acc
    return acc(_pairs(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import confusion_matrix as cm
    return cm(_pairs(spark, tables_dir))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import per_class
    return per_class(_pairs(spark, tables_dir)).select(
        "model", "class_id", "precision", "recall", "f1", "support")


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import weighted_metrics as wm
    return wm(_pairs(spark, tables_dir))


def roc_from_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import roc_from_labels as roc
    return roc(_pairs(spark, tables_dir))


def roc_micro(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import roc_micro as roc
    return roc(_pairs(spark, tables_dir))


def roc_from_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import roc_from_scores as roc
    return roc(_predictions(spark, tables_dir))


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import roc_curve_points as roc
    return roc(_predictions(spark, tables_dir))


def focal_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import focal_loss as fl
    return fl(_predictions(spark, tables_dir))


def weighted_focal_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Focal loss per stored model and true class, with the balanced weights of the training split."""
    from flowlens.operators.metrics import weighted_focal_loss as wfl
    sizes = sampling.split_quotas(sampling.class_sizes(cleaned(spark, tables_dir).flows))
    return wfl(_predictions(spark, tables_dir), sizes)


def errors_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed attacks, wrongly named attacks and false alarms of each stored model per service."""
    from flowlens.operators.metrics import errors_by_service as errors
    return errors(_predictions(spark, tables_dir), recorded(spark, tables_dir))


def leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each stored model on flows with and without an exact copy in its training data."""
    from flowlens.operators.metrics import leakage_check as check
    compared = [c for c in schema.FLOW_COLUMNS if c not in (schema.LABEL_TEXT, schema.BINARY_LABEL)]
    return check(_predictions(spark, tables_dir), recorded(spark, tables_dir), compared)


def label_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import label_mse as mse
    return mse(_predictions(spark, tables_dir))


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification report per stored model; each model's report is also stored."""
    from flowlens.operators.metrics import classification_report
    from flowlens.session import input_fingerprint, path_exists
    report = classification_report(_pairs(spark, tables_dir))
    stamp = input_fingerprint(spark, src.table_path(tables_dir, "flow_predictions"))
    path = f"{work_dir(spark)}/reports/evaluate-{stamp}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("model", "row", "precision", "recall", "f1", "support")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import compare_models as cmp
    return cmp(_predictions(spark, tables_dir))


def softmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import softmax_scores as sm
    return sm(_predictions(spark, tables_dir))


def argmax_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import argmax_prediction as am
    return am(_predictions(spark, tables_dir))


def decode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import decode_predictions
    return decode_predictions(_predictions(spark, tables_dir))


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report, confusion and label-ROC tables of each model; return their row counts."""
    from flowlens.operators import metrics as m
    from flowlens.sources.reports import write_report as store
    pairs = _pairs(spark, tables_dir).persist()
    reports = {"report": m.classification_report(pairs), "confusion": m.confusion_matrix(pairs),
               "roc_labels": m.roc_from_labels(pairs)}
    root = f"{results_dir(spark, src.table_path(tables_dir, 'flow_predictions'))}/by_model"
    models = [r["model"] for r in pairs.select("model").distinct().collect()]
    counts = None
    for model in models:
        for name, df in reports.items():
            path = store(df.where(F.col("model") == model), root, model, name)
            c = spark.read.parquet(path).agg(F.lit(model).alias("model"), F.lit(name).alias("report"),
                                             F.count(F.lit(1)).alias("rows"))
            counts = c if counts is None else counts.unionByName(c)
    return counts


def training_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch loss and accuracy from batch statistics; the curve table is stored."""
    from flowlens.operators.metrics import training_curves as tc
    curves = tc(src.read_table(spark, tables_dir, "batch_stats"))
    return write_version(curves, f"{results_dir(spark, src.table_path(tables_dir, 'batch_stats'))}/curves")


def run_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from flowlens.operators.metrics import run_timings as rt
    return rt(src.read_table(spark, tables_dir, "run_log"))


# ---------------------------------------------------------------- outliers, rebalancing, presets

def _isolation_input(spark, tables_dir):
    """Cleaned flows with the derived features, addresses/ports/categories and Label dropped."""
    from flowlens.plans.prepare import feature_columns, logged_with_derived
    flows = cleaned(spark, tables_dir).flows
    df = logged_with_derived(flows, log=False).drop(*schema.ADDRESS_AND_CATEGORY, schema.BINARY_LABEL)
    names = feature_columns(df)
    return df.select("row_id", "class_id",
                     *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names]), names


def isolation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation-forest score of every cleaned flow (100 trees of 256 rows, seed 42)."""
    from flowlens.operators.outliers import isolation_scores as iso
    df, names = _isolation_input(spark, tables_dir)
    return iso(df, names).select("row_id", "score")


def drop_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows kept after removing those scoring above the 99th percentile; removals are stored."""
    from flowlens.operators import outliers
    df, names = _isolation_input(spark, tables_dir)
    scored = outliers.isolation_scores(df, names).select("row_id", "class_id", "score")
    kept, removed, _ = outliers.drop_outliers(scored.checkpoint(eager=True))
    write_table(removed, f"{results_dir(spark, src.table_path(tables_dir, 'flow_records'))}/outliers_removed")
    return kept.select("row_id", "class_id", "score")


def _training_rows(spark, tables_dir):
    flows = cleaned(spark, tables_dir).flows
    return sampling.stratified_split(flows).where(F.col("split") == sampling.TRAIN)


def rebalance_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target class size (truncated median) for the training flows of the exact split."""
    return sampling.rebalance_plan(sampling.class_sizes(_training_rows(spark, tables_dir)))


def undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training flows with classes above the target cut to exactly the target."""
    train = _training_rows(spark, tables_dir).select("row_id", "class_id").checkpoint(eager=True)
    plan = sampling.rebalance_plan(sampling.class_sizes(train)).collect()
    return sampling.undersample(train, {r["class_id"]: r["target"] for r in plan})


def _balanced_training_features(spark, tables_dir):
    """Training rows of the tree preparation before rebalancing and scaling."""
    from flowlens.operators import outliers
    from flowlens.plans.prepare import stored_scores
    df, names = _isolation_input(spark, tables_dir)
    scored = stored_scores(outliers.isolation_scores(df, names))
    kept, _, _ = outliers.drop_outliers(scored)
    train = sampling.stratified_split(kept.drop("score")).where(F.col("split") == sampling.TRAIN)
    return train.select("row_id", "class_id", F.array(*names).alias("features")).checkpoint(eager=True)


def smote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows plus synthetic rows that bring small classes to the median size of these rows."""
    from flowlens.operators.smote import smote as grow
    train = _balanced_training_features(spark, tables_dir)
    plan = sampling.rebalance_plan(sampling.class_sizes(train)).collect()
    return grow(train, {r["class_id"]: r["target"] for r in plan})


def rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with every class at the target size; class counts before and after are stored."""
    from flowlens.plans.prepare import rebalance_rows
    train = _balanced_training_features(spark, tables_dir)
    out, after = rebalance_rows(train)
    out = out.checkpoint(eager=True)
    write_table(sampling.class_sizes(train).withColumn("stage", F.lit("before"))
                .unionByName(after.withColumn("stage", F.lit("after"))),
                f"{results_dir(spark, src.table_path(tables_dir, 'flow_records'))}/rebalance_counts")
    return out


def _prepared_base(spark, tables_dir, preset):
    from flowlens.session import input_fingerprint
    key = input_fingerprint(spark, src.table_path(tables_dir, "flow_records"))
    return f"{work_dir(spark)}/prepared/{key}/{preset}"


def _prepared(spark, tables_dir, preset, with_names=False, reuse=False):
    """Run one preparation preset and store its rows, removals and class counts.

    With ``reuse``, a preparation already stored for the same input is read
    back instead (model jobs use this; the preparation jobs always rerun). A
    rerun gets a folder of its own, so earlier results stay readable.
    """
    from flowlens.plans.prepare import prepare, prepare_holdout
    from flowlens.session import path_exists, scratch_path
    base = _prepared_base(spark, tables_dir, preset)
    known = path_exists(spark, f"{base}/names/_SUCCESS")
    if known and not reuse:
        base = scratch_path(spark, preset)
    if not (known and reuse):
        if preset == "holdout":
            result = prepare_holdout(sampling.stratified_split(typed(spark, tables_dir)))
        else:
            result = prepare(cleaned(spark, tables_dir).flows, preset)
        write_table(result.rows, f"{base}/rows")
        write_table(result.removed_per_class, f"{base}/outliers_removed")
        if result.counts_before is not None:
            write_table(result.counts_before.withColumn("stage", F.lit("before"))
                        .unionByName(result.counts_after.withColumn("stage", F.lit("after"))),
                        f"{base}/class_counts")
        names = spark.createDataFrame([(i, n, *map(float, fitted)) for i, (n, fitted) in
                                       enumerate(zip(result.feature_names, result.scaling))],
                                      "position int, name string, center double, scale double")
        write_table(names, f"{base}/names")
    rows = spark.read.parquet(f"{base}/rows")
    if with_names:
        names = [r["name"] for r in spark.read.parquet(f"{base}/names").orderBy("position").collect()]
        rows = rows.withColumn("feature_names", F.array(*[F.lit(n) for n in names]))
    return rows


def stored_scaling(spark: SparkSession, tables_dir: str, preset: str) -> dict:
    """{feature: (center, scale)} of a stored preparation, in feature order."""
    _prepared(spark, tables_dir, preset, reuse=True)
    rows = spark.read.parquet(f"{_prepared_base(spark, tables_dir, preset)}/names").orderBy("position").collect()
    return {r["name"]: (r["center"], r["scale"]) for r in rows}


def stored_preparation(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    """Prepared rows of a preset, reusing the stored preparation of the same input."""
    return _prepared(spark, tables_dir, preset, reuse=True)


def prepare_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree-model input: outlier cut, exact split, rebalanced training rows, standardized."""
    return _prepared(spark, tables_dir, "balanced")


def prepare_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree-model input for an honest test: everything is fitted on training rows, and no test flow is removed."""
    return _prepared(spark, tables_dir, "holdout")


def prepare_neural(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neural-network input: log-scaled, derived features, outlier cut, split, standardized."""
    return _prepared(spark, tables_dir, "neural")


def prepare_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autoencoder input: as the neural preparation without derived features."""
    return _prepared(spark, tables_dir, "base")


def prepare_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories one-hot encoded, log-scaled and standardized; feature names in every row."""
    return _prepared(spark, tables_dir, "one_hot", with_names=True)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards and mini-batches of 512 rows of the neural preparation, for all 100 epochs of a training run."""
    return sampling.assign_batches(stored_preparation(spark, tables_dir, "neural"))


def export_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense labels, 32-bit features, shard and first batch of the neural preparation, written for a training run."""
    from flowlens.plans.export import export_training_set as export
    rows = stored_preparation(spark, tables_dir, "neural")
    return export(rows, f"{results_dir(spark, src.table_path(tables_dir, 'flow_records'))}/training_set")


def to_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neural-preparation features as float32 arrays, flat and with a leading unit axis."""
    from flowlens.functions.arrays import to_float_array, to_sequence
    rows = stored_preparation(spark, tables_dir, "neural")
    return rows.select("row_id", to_float_array("features").alias("flat"),
                       to_sequence("features").alias("sequence"))


# ---------------------------------------------------------------- traffic over time

def attack_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack flows grouped into incidents per source host, an hour of silence apart."""
    from flowlens.operators.incidents import attack_incidents as incidents
    return incidents(recorded(spark, tables_dir))


def connection_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven recent-connection features, recounted over the last 100 flows."""
    from flowlens.operators.connections import connection_counters as counters
    return counters(recorded(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every flow column in each shard from all earlier shards."""
    from flowlens.operators.drift import feature_drift as drift
    return drift(recorded(spark, tables_dir))


# ---------------------------------------------------------------- review tables

def quarantined_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flow records whose label text maps to no class, with that raw text."""
    labelled = clean_ops.label_flows(clean_ops.distinct_flows(src.read_flow_records(spark, tables_dir)))
    return clean_ops.quarantine(labelled)


def outlier_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows per class removed by the isolation-forest cut, next to the class size."""
    from flowlens.operators import outliers
    df, names = _isolation_input(spark, tables_dir)
    scored = outliers.isolation_scores(df, names).select("row_id", "class_id", "score")
    scored = scored.checkpoint(eager=True)
    _, removed, _ = outliers.drop_outliers(scored)
    sizes = sampling.class_sizes(scored)
    return (sizes.join(removed, "class_id", "left")
            .select(F.col("class_id").cast("int"), F.col("n").alias("rows"),
                    F.coalesce("removed", F.lit(0)).cast("long").alias("removed")))


def rebalance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per class before and after rebalancing (stage 'before' / 'after')."""
    from flowlens.plans.prepare import rebalance_rows
    train = _balanced_training_features(spark, tables_dir)
    _, after = rebalance_rows(train)
    return (sampling.class_sizes(train).withColumn("stage", F.lit("before"))
            .unionByName(after.withColumn("stage", F.lit("after")))
            .select(F.col("class_id").cast("int"), "stage", F.col("n").cast("long")))
