"""Preparation presets: cleaned flows -> split, rebalanced, scaled feature arrays.

Every preset runs the same stages with different switches:

1. optional ln(1+x) of the dirty numeric columns (rows whose value is <= -1 are
   dropped, since a model must not see nulls), optional Box-Cox;
2. optional derived features (duration and five direction ratios), computed
   after the log so that log-scaled presets get ratios of logged values;
3. drop addresses / ports / categories (or one-hot encode the categories);
4. isolation-forest outlier cut (about 1% of rows, fitted on all rows);
5. exact stratified 80/20 split;
6. optional rebalancing of the training rows (SMOTE up, undersampling down);
7. scaling with statistics of the training rows only.

A zero denominator in a ratio gives null; prepared features use 0 there.
The scored rows and the rebalanced training rows are stored in the
shared folder, because the threshold, the split, the rebalancing and the
scaler fit all read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import schema
from flowlens.functions.numeric import derived_feature_columns, log1p_or_null
from flowlens.operators import clean, outliers, sampling, transforms
from flowlens.operators.smote import smote
from flowlens.session import checkpoint_dir, scratch_path
from flowlens.sources.reports import write_table


@dataclass
class Preset:
    log: bool = True
    boxcox: bool = False
    derived: bool = True
    drop: tuple = tuple(schema.ADDRESS_AND_CATEGORY)
    one_hot: tuple = ()
    rebalance: bool = False
    scaler: str = "standard"
    keep_label: bool = False


PRESETS = {
    "balanced": Preset(log=False, rebalance=True),
    "neural": Preset(drop=tuple(schema.ADDRESS_AND_CATEGORY + schema.NEURAL_EXTRA_DROP)),
    "base": Preset(derived=False, drop=tuple(schema.ADDRESS_AND_CATEGORY + schema.NEURAL_EXTRA_DROP)),
    "one_hot": Preset(drop=("srcip", "dstip"), one_hot=tuple(schema.CATEGORICAL)),
}


@dataclass
class Prepared:
    rows: DataFrame                      # row_id, split, class_id, features
    feature_names: list[str]
    removed_per_class: DataFrame         # outlier removals per class
    counts_before: DataFrame | None = None   # training class counts before rebalancing
    counts_after: DataFrame | None = None
    threshold: float | None = None
    scaling: list = field(default_factory=list)   # (center, scale) of each feature


def logged_with_derived(flows: DataFrame, log: bool = True, derived: bool = True,
                        drop_failed_log: bool = True) -> DataFrame:
    """ln(1+x) of the dirty numeric columns, then the derived features."""
    df = flows
    if log:
        if drop_failed_log:
            ok = F.lit(True)
            for c in schema.DIRTY_NUMERIC:
                ok = ok & (F.col(c).isNull() | (F.col(c) > F.lit(-1.0)))
            df = df.where(ok)
        df = df.withColumns({c: log1p_or_null(c) for c in schema.DIRTY_NUMERIC})
    if derived:
        df = df.select("*", *derived_feature_columns())
    return df


def _fit_scaling(rows: DataFrame, names: list[str], scaler: str) -> dict:
    train = rows.where(F.col("split") == sampling.TRAIN)
    fit = {"minmax": transforms.fit_minmax, "robust": transforms.fit_robust}.get(
        scaler, transforms.fit_standard)
    return fit(train, names)


def stored_scores(scored: DataFrame) -> DataFrame:
    """Scored rows as a stored table, of which the threshold and the split read two or three columns."""
    return scored.sparkSession.read.parquet(write_table(scored, scratch_path(scored.sparkSession, "scored")))


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("row_id", "class_id", "split", "score")]


def prepare(flows: DataFrame, preset: Preset | str = "balanced", seed: int = 42,
            trees: int = 100, contamination: float = 0.01, test_fraction: float = 0.2) -> Prepared:
    """Run one preset over cleaned flows; see the module docstring for the stages."""
    p = PRESETS[preset] if isinstance(preset, str) else preset
    df = logged_with_derived(flows, p.log, derived=False)
    if p.boxcox:
        lambdas = transforms.fit_box_cox(df, schema.DIRTY_NUMERIC)
        df = transforms.apply_box_cox(df, lambdas)
    df = logged_with_derived(df, log=False, derived=p.derived)
    drop = list(p.drop) + ([] if p.keep_label else [schema.BINARY_LABEL])
    df = df.drop(*[c for c in drop if c in df.columns])
    shown = {}
    if p.one_hot:
        vocab = transforms.collect_vocabulary(df, list(p.one_hot))
        df, shown = transforms.apply_one_hot(df, vocab)
        numeric = [c for c in feature_columns(df) if c not in shown]
        df = df.select("row_id", "class_id", *numeric, *shown)
    names = feature_columns(df)
    df = df.select("row_id", "class_id",
                   *[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)).alias(c) for c in names])

    checkpoint_dir(df.sparkSession)
    forest = outliers.fit_isolation_forest(df, names, trees=trees, seed=seed)
    scored = stored_scores(outliers.score_isolation(df, forest))
    kept, removed, threshold = outliers.drop_outliers(scored, contamination)
    kept = kept.drop("score")

    split = sampling.stratified_split(kept, test_fraction, seed)
    return _finished(split, names, p, seed, removed, threshold, [shown.get(c, c) for c in names])


def _finished(split: DataFrame, names: list[str], p: Preset, seed: int, removed: DataFrame, threshold: float,
              shown: list[str]) -> Prepared:
    """The last stages: rebalance the training rows, if the preset says so, then scale both splits by them."""
    before = after = None
    if p.rebalance:
        train = split.where(F.col("split") == sampling.TRAIN)
        test = split.where(F.col("split") == sampling.TEST)
        before = sampling.class_sizes(train)
        train_rows, after = rebalance_rows(
            train.select("row_id", "class_id",
                         F.array(*[F.col(f"`{c}`") for c in names]).alias("features")), seed)
        train_rows = train_rows.checkpoint(eager=True)
        test_rows = test.select("row_id", "class_id",
                                F.array(*[F.col(f"`{c}`") for c in names]).alias("features"))
        arr = (train_rows.select("row_id", "class_id", "features", F.lit(sampling.TRAIN).alias("split"))
               .unionByName(test_rows.withColumn("split", F.lit(sampling.TEST))))
        split = arr.select("row_id", "class_id", "split",
                           *[F.col("features")[i].alias(c) for i, c in enumerate(names)])
    scaling = _fit_scaling(split, names, p.scaler)
    scaled = transforms.apply_affine(split, scaling)
    rows = scaled.select("row_id", "split", F.col("class_id").cast("int"),
                         F.array(*[F.col(f"`{c}`") for c in names]).alias("features"))
    return Prepared(rows, shown, removed, before, after, threshold, list(scaling.values()))


def prepare_holdout(rows: DataFrame, seed: int = 42, trees: int = 100, contamination: float = 0.01) -> Prepared:
    """The balanced preset with Box-Cox for an honest test: all that is fitted comes from training rows.

    ``rows`` are typed flows before imputation, with their ``split``. Means for missing
    values, Box-Cox powers, the outlier cut, rebalancing and scaling are fitted in this
    order on the training rows. The cut removes training rows only, so every test row
    is kept, and what a test row holds changes no other row.
    """
    in_train = F.col("split") == sampling.TRAIN
    rows = clean.apply_means(rows, clean.fit_means(rows.where(in_train), schema.DIRTY_NUMERIC))
    rows = transforms.apply_box_cox(rows, transforms.fit_box_cox(rows.where(in_train), schema.DIRTY_NUMERIC))
    rows = logged_with_derived(rows, log=False).drop(*schema.ADDRESS_AND_CATEGORY, schema.BINARY_LABEL)
    names = feature_columns(rows)
    rows = rows.select("row_id", "class_id", "split", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])

    checkpoint_dir(rows.sparkSession)
    forest = outliers.fit_isolation_forest(rows.where(in_train), names, trees=trees, seed=seed)
    scored = stored_scores(outliers.score_isolation(rows, forest))
    kept, removed, threshold = outliers.drop_outliers(scored.where(in_train), contamination)
    split = kept.unionByName(scored.where(~in_train)).drop("score")
    return _finished(split, names, PRESETS["balanced"], seed, removed, threshold, names)


def rebalance_rows(train: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """All classes to the truncated median size: undersample big ones, SMOTE small ones.

    ``train`` has (row_id, class_id, features). Returns the rebalanced rows
    (row_id, class_id, synthetic, features) and their class counts.
    """
    plan = sampling.rebalance_plan(sampling.class_sizes(train)).collect()
    targets = {r["class_id"]: r["target"] for r in plan}
    kept = sampling.undersample(train, targets, seed)
    out = smote(kept, targets, seed=seed)
    return out, sampling.class_sizes(out)
