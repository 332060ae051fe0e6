"""Every job with a fixed answer equals its reference SQL run in DuckDB."""

import pytest

from flowlens.plans import expected_sql, jobs
from support import assert_same, duck, duck_rows, spark_rows, tables_dir

KEYS = {
    "clean_flows": ["row_id"], "class_counts": ["class_id"], "rank_classes": ["class_name"],
    "binary_distribution": ["group"], "distinct_classes": ["class_id"], "class_weights": ["class_id"],
    "index_labels": ["class_id"], "label_spellings": ["raw"], "stage_shapes": ["stage"],
    "split_distribution": ["class_name"], "impute_mean": ["row_id"], "log_transform": ["row_id"],
    "replace_nonpositive": ["row_id"], "derive_flow_features": ["row_id"],
    "label_indicators": ["row_id"], "binary_label": ["row_id"], "feature_vectors": ["row_id"],
    "scale_standard": ["row_id"], "scale_minmax": ["row_id"], "scale_robust": ["row_id"],
    "skewness_profile": ["column"], "box_stats": ["column"], "histogram": ["column", "bin"],
    "density_curve": ["column", "point"], "one_hot": ["row_id", "source"],
    "accuracy": ["model"], "confusion_matrix": ["model", "true_class", "predicted_class"],
    "per_class_metrics": ["model", "class_id"], "weighted_metrics": ["model"],
    "roc_from_labels": ["model", "class_id"], "roc_micro": ["model"],
    "roc_from_scores": ["model", "class_id"], "roc_curve_points": ["model", "class_id", "threshold"],
    "focal_loss": ["model"], "label_mse": ["model"], "evaluate_predictions": ["model", "row"],
    "compare_models": ["model"], "softmax_scores": ["model", "flow_id"],
    "argmax_prediction": ["model", "flow_id"], "decode_label": ["model", "flow_id"],
    "training_curves": ["model", "epoch", "split"], "run_timings": ["model", "phase", "epoch", "level"],
    "quarantined_flows": ["row_id"], "null_census": ["stage", "column"], "ingest_flows": ["row_id"],
    "attack_incidents": ["srcip", "first_seen"], "connection_counters": ["row_id"], "feature_drift": ["shard", "column"],
    "errors_by_service": ["model", "service"], "leakage_check": ["model", "class_id", "copy"],
    "weighted_focal_loss": ["model", "class_id"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_equals_reference_sql(spark, folder, name):
    where = tables_dir(folder)
    df = getattr(jobs, name)(spark, where)
    cols = df.columns
    expected = duck_rows(duck(where), getattr(expected_sql, name.upper() + "_SQL"), cols)
    assert_same(spark_rows(df, cols), expected, KEYS[name])
