"""Reference SQL (DuckDB dialect) stating what the fixed-result jobs return.

Each constant is a complete query over the tables registered as views under
their own names (``flow_records``, ``flow_predictions``, ``batch_stats``,
``run_log``). The test suite runs them in DuckDB and compares with the Spark
jobs of the same name. They are written for clarity, not speed.
"""

from __future__ import annotations

from flowlens.schema import CLASS_NAMES, DIRTY_NUMERIC, FLOW_COLUMNS, ZERO_FILLED

_WS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_DECIMAL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_STRING_DIRTY = {"sport", "dsport", "ct_ftp_cmd"}


def _q(c: str) -> str:
    return f'"{c}"'


def _class_case(expr: str) -> str:
    whens = " ".join(f"WHEN '{n}' THEN {i}" for i, n in enumerate(CLASS_NAMES))
    return f"CAST(CASE {expr} {whens} END AS INTEGER)"


def _name_case(expr: str) -> str:
    whens = " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(CLASS_NAMES))
    return f"CASE {expr} {whens} END"


def _label_id(expr: str) -> str:
    norm = f"lower(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g'))"
    name = f"CASE WHEN {expr} IS NULL THEN 'normal' WHEN {norm} = 'backdoors' THEN 'backdoor' ELSE {norm} END"
    return _class_case(name)


def _parsed(c: str) -> str:
    if c in _STRING_DIRTY:
        v = (f"CASE WHEN regexp_full_match({_q(c)}, '{_DECIMAL}') "
             f"THEN TRY_CAST(regexp_replace({_q(c)}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
    else:
        v = f"CAST({_q(c)} AS DOUBLE)"
    return f"CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END"


# Copies of one flow_id: the earliest shard wins, then the smallest record (nulls first).
_COPY_ORDER = ", ".join(f"{_q(c)} ASC NULLS FIRST" for c in FLOW_COLUMNS)


def _clean_select() -> str:
    typed = []
    for c in FLOW_COLUMNS:
        if c == "attack_cat":
            continue
        if c in DIRTY_NUMERIC:
            typed.append(f"{_parsed(c)} AS {_q(c)}")
        elif c in ZERO_FILLED:
            typed.append(f"coalesce({_q(c)}, 0.0) AS {_q(c)}")
        else:
            typed.append(_q(c))
    final = []
    for c in FLOW_COLUMNS:
        if c == "attack_cat":
            continue
        if c in DIRTY_NUMERIC:
            final.append(f"coalesce({_q(c)}, avg({_q(c)}) OVER ()) AS {_q(c)}")
        else:
            final.append(_q(c))
    return f"""
distinct_flows AS (
  SELECT * EXCLUDE (rn__) FROM (
    SELECT *, row_number() OVER (PARTITION BY flow_id ORDER BY shard, {_COPY_ORDER}) AS rn__ FROM flow_records)
  WHERE rn__ = 1),
labelled AS (
  SELECT *, {_label_id('attack_cat')} AS class_id FROM distinct_flows),
typed AS (
  SELECT flow_id AS row_id, class_id, {', '.join(typed)} FROM labelled WHERE class_id IS NOT NULL),
clean_flows AS (
  SELECT row_id, class_id, {', '.join(final)} FROM typed)"""


CLEAN_FLOWS_CTE = _clean_select()

CLEAN_FLOWS_SQL = f"WITH {CLEAN_FLOWS_CTE} SELECT * FROM clean_flows"

CLASS_COUNTS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT class_id, {_name_case('class_id')} AS class_name, count(*) AS n
FROM clean_flows GROUP BY class_id"""

RANK_CLASSES_SQL = f"""WITH {CLEAN_FLOWS_CTE}, c AS (
  SELECT {_name_case('class_id')} AS class_name, count(*) AS n FROM clean_flows GROUP BY class_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, class_name) AS INTEGER) AS rank, class_name, n FROM c"""

BINARY_DISTRIBUTION_SQL = f"""WITH {CLEAN_FLOWS_CTE}, c AS (
  SELECT CASE WHEN class_id = 6 THEN 'Normal' ELSE 'Attack' END AS "group", count(*) AS n
  FROM clean_flows GROUP BY 1)
SELECT "group", n, CAST(round(CAST(n AS DECIMAL(38,6)) * 100 / sum(n) OVER (), 1) AS DOUBLE) AS percent FROM c"""

DISTINCT_CLASSES_SQL = f"""WITH {CLEAN_FLOWS_CTE}, d AS (SELECT DISTINCT class_id FROM clean_flows)
SELECT class_id, CAST(row_number() OVER (ORDER BY class_id) - 1 AS INTEGER) AS position,
       CAST(count(*) OVER () AS INTEGER) AS n_classes FROM d"""

CLASS_WEIGHTS_SQL = f"""WITH {CLEAN_FLOWS_CTE}, c AS (SELECT class_id, count(*) AS n FROM clean_flows GROUP BY 1)
SELECT class_id, n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c"""

INDEX_LABELS_SQL = f"""WITH {CLEAN_FLOWS_CTE}, d AS (SELECT DISTINCT class_id FROM clean_flows)
SELECT class_id, CAST(row_number() OVER (ORDER BY class_id) - 1 AS INTEGER) AS label_index FROM d"""

LABEL_SPELLINGS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT attack_cat AS raw, count(*) AS n, {_label_id('attack_cat')} AS class_id
FROM distinct_flows GROUP BY attack_cat"""

STAGE_SHAPES_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT 'read' AS stage, (SELECT count(*) FROM flow_records) AS rows, 51 AS columns
UNION ALL SELECT 'distinct', (SELECT count(*) FROM distinct_flows), 51
UNION ALL SELECT 'labelled', (SELECT count(*) FROM labelled WHERE class_id IS NOT NULL), 51
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean_flows), 50"""

SPLIT_DISTRIBUTION_SQL = f"""WITH {CLEAN_FLOWS_CTE},
sizes AS (SELECT class_id, count(*) AS n FROM clean_flows GROUP BY 1),
tot AS (SELECT sum(n) AS total, CAST(ceil(sum(n) * 0.2) AS BIGINT) AS n_test FROM sizes),
base AS (
  SELECT s.class_id, s.n, (s.n * (t.total - t.n_test)) // t.total AS b,
         (s.n * (t.total - t.n_test)) % t.total AS rem, t.total - t.n_test AS n_train
  FROM sizes s, tot t),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, class_id) AS ord,
         n_train - sum(b) OVER () AS missing FROM base),
quota AS (
  SELECT class_id, b + CASE WHEN ord <= missing THEN 1 ELSE 0 END AS train, n FROM ranked),
all_classes AS (SELECT range AS class_id FROM range(10)),
per_class AS (
  SELECT {_name_case('a.class_id')} AS class_name, coalesce(q.train, 0) AS train,
         coalesce(q.n - q.train, 0) AS test
  FROM all_classes a LEFT JOIN quota q ON a.class_id = q.class_id)
SELECT class_name, CAST(train AS BIGINT) AS train, CAST(test AS BIGINT) AS test FROM per_class
UNION ALL SELECT 'Total', CAST(sum(train) AS BIGINT), CAST(sum(test) AS BIGINT) FROM per_class"""

IMPUTE_MEAN_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, {', '.join(_q(c) for c in DIRTY_NUMERIC)} FROM clean_flows"""

LOG_TRANSFORM_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, {', '.join(f'CASE WHEN {_q(c)} > -1 THEN ln(1 + {_q(c)}) END AS {_q(c)}' for c in DIRTY_NUMERIC)}
FROM clean_flows"""

REPLACE_NONPOSITIVE_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, {', '.join(f'CASE WHEN {_q(c)} > 0 THEN {_q(c)} ELSE 1e-6 END AS {_q(c)}' for c in DIRTY_NUMERIC)}
FROM clean_flows"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END"


DERIVE_FLOW_FEATURES_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, "Ltime" - "Stime" AS duration,
  {_div('sbytes', 'dbytes + 1')} AS byte_ratio,
  {_div('"Spkts"', '"Dpkts" + 1')} AS pkt_ratio,
  {_div('"Sload"', '"Dload" + 1')} AS load_ratio,
  {_div('"Sjit"', '"Djit" + 1')} AS jit_ratio,
  {_div('tcprtt', 'synack + ackdat + 1')} AS tcp_setup_ratio
FROM clean_flows"""

LABEL_INDICATORS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, class_id, [CASE WHEN class_id = i THEN 1 ELSE 0 END FOR i IN range(10)] AS indicators
FROM clean_flows"""

BINARY_LABEL_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, CASE WHEN class_id = 6 THEN 'Normal' ELSE 'Attack' END AS binary,
  coalesce(CASE WHEN class_id = 6 THEN "Label" = 0 ELSE "Label" = 1 END, false) AS label_agrees
FROM clean_flows"""

_FEATURE_COLS = [c for c in FLOW_COLUMNS if c not in (
    "attack_cat", "srcip", "sport", "dstip", "dsport", "proto", "state", "service")]

FEATURE_VECTORS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, class_id, [{', '.join(f'CAST({_q(c)} AS DOUBLE)' for c in _FEATURE_COLS)}] AS features
FROM clean_flows"""

SCALE_STANDARD_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, {', '.join(f'({_q(c)} - avg({_q(c)}) OVER ()) / CASE WHEN stddev_pop({_q(c)}) OVER () = 0 THEN 1 ELSE stddev_pop({_q(c)}) OVER () END AS {_q(c)}' for c in DIRTY_NUMERIC)}
FROM clean_flows"""

SCALE_MINMAX_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT row_id, {', '.join(f'({_q(c)} - min({_q(c)}) OVER ()) / CASE WHEN max({_q(c)}) OVER () = min({_q(c)}) OVER () THEN 1 ELSE max({_q(c)}) OVER () - min({_q(c)}) OVER () END AS {_q(c)}' for c in DIRTY_NUMERIC)}
FROM clean_flows"""

SCALE_ROBUST_SQL = f"""WITH {CLEAN_FLOWS_CTE}, q AS (
  SELECT {', '.join(f'quantile_cont({_q(c)}, 0.5) AS m_{i}, quantile_cont({_q(c)}, 0.75) - quantile_cont({_q(c)}, 0.25) AS r_{i}' for i, c in enumerate(DIRTY_NUMERIC))}
  FROM clean_flows)
SELECT row_id, {', '.join(f'({_q(c)} - m_{i}) / CASE WHEN r_{i} = 0 THEN 1 ELSE r_{i} END AS {_q(c)}' for i, c in enumerate(DIRTY_NUMERIC))}
FROM clean_flows, q"""

_NUMERIC_CLEAN = ["class_id"] + [c for c in FLOW_COLUMNS if c not in (
    "attack_cat", "srcip", "dstip", "proto", "state", "service")]

_LONG = f"""long_values AS (
  SELECT "column", value FROM (
    UNPIVOT (SELECT {', '.join(f'CAST({_q(c)} AS DOUBLE) AS {_q(c)}' for c in _NUMERIC_CLEAN)} FROM clean_flows)
    ON {', '.join(_q(c) for c in _NUMERIC_CLEAN)} INTO NAME "column" VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value))"""

SKEWNESS_PROFILE_SQL = f"""WITH {CLEAN_FLOWS_CTE}, {_LONG}
SELECT "column", count(*) AS n,
  CASE WHEN count(*) < 3 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skewness
FROM long_values GROUP BY "column" """

BOX_STATS_SQL = f"""WITH {CLEAN_FLOWS_CTE}, {_LONG},
q AS (SELECT "column", count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long_values GROUP BY "column"),
w AS (SELECT q.*, (SELECT min(value) FROM long_values l WHERE l."column" = q."column" AND value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             (SELECT max(value) FROM long_values l WHERE l."column" = q."column" AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q)
SELECT w.*, (SELECT count(*) FROM long_values l WHERE l."column" = w."column" AND (value < whisker_low OR value > whisker_high)) AS n_outliers
FROM w"""

HISTOGRAM_SQL = f"""WITH {CLEAN_FLOWS_CTE}, {_LONG},
s AS (SELECT "column", count(*) AS n, min(value) AS lo, max(value) AS hi,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM long_values GROUP BY "column"),
w AS (SELECT *, hi - lo AS rng, (hi - lo) / (log2(n) + 1) AS sturges,
             greatest(2 * iqr * pow(n, -1.0 / 3), (hi - lo) / (2 * sqrt(n))) AS fd FROM s),
b AS (SELECT *, CASE WHEN rng = 0 THEN 1 ELSE greatest(1, CAST(ceil(rng / CASE WHEN fd > 0 THEN least(sturges, fd) ELSE sturges END) AS BIGINT)) END AS bins FROM w),
l AS (SELECT *, CASE WHEN rng = 0 THEN 0.0 ELSE rng / bins END AS bw FROM b),
grid AS (SELECT l."column", lo, hi, bins, bw, g.range AS bin FROM l, range(l.bins) g),
raw_bins AS (
  SELECT v."column", v.value, l.lo, l.bw, l.bins,
         CASE WHEN l.bw = 0 THEN 0 ELSE least(greatest(CAST(floor((v.value - l.lo) / l.bw) AS BIGINT), 0), l.bins - 1) END AS b0
  FROM long_values v JOIN l USING ("column")),
down AS (SELECT *, CASE WHEN b0 > 0 AND value < lo + b0 * bw THEN b0 - 1 ELSE b0 END AS b1 FROM raw_bins),
counts AS (
  SELECT "column", CASE WHEN b1 < bins - 1 AND value >= lo + (b1 + 1) * bw THEN b1 + 1 ELSE b1 END AS bin, count(*) AS c
  FROM down GROUP BY 1, 2)
SELECT g."column", CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.bw AS lower,
       CASE WHEN g.bin = g.bins - 1 THEN g.hi ELSE g.lo + (g.bin + 1) * g.bw END AS upper,
       coalesce(c.c, 0) AS count
FROM grid g LEFT JOIN counts c ON g."column" = c."column" AND g.bin = c.bin"""

ONE_HOT_SQL = f"""WITH {CLEAN_FLOWS_CTE},
long AS (SELECT row_id, source, value FROM (
  SELECT row_id, 'proto' AS source, proto AS value FROM clean_flows
  UNION ALL SELECT row_id, 'state', state FROM clean_flows
  UNION ALL SELECT row_id, 'service', service FROM clean_flows)),
vocab AS (SELECT source, value, CAST(row_number() OVER (PARTITION BY source ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS idx
          FROM (SELECT DISTINCT source, value FROM long WHERE value IS NOT NULL))
SELECT l.row_id, l.source, CASE WHEN l.value IS NOT NULL THEN l.source || '_' || l.value END AS feature, v.idx AS "index"
FROM long l LEFT JOIN vocab v ON l.source = v.source AND l.value = v.value"""

DENSITY_CURVE_SQL = HISTOGRAM_SQL.split("grid AS")[0].rstrip().rstrip(",") + """,
sd AS (SELECT "column", stddev_samp(value) AS s FROM long_values GROUP BY 1),
pts AS (
  SELECT l."column", l.lo, l.hi, l.n, l.bw, sd.s * pow(l.n, -0.2) AS h, g.range AS point,
         l.lo + g.range * (l.hi - l.lo) / 199 AS x
  FROM l JOIN sd USING ("column"), range(200) g
  WHERE l.n >= 2 AND l.hi > l.lo AND sd.s > 0)
SELECT p."column", CAST(p.point AS INTEGER) AS point, p.x,
       p.bw / (p.h * sqrt(2 * pi())) * sum(exp(-pow(p.x - v.value, 2) / (2 * p.h * p.h))) AS density
FROM pts p JOIN long_values v USING ("column")
GROUP BY p."column", p.point, p.x, p.bw, p.h"""

# ------------------------------------------------------------------ stored predictions

_PRED = """preds AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, flow_id) AS rn__ FROM flow_predictions) WHERE rn__ = 1),
pairs AS (SELECT model, CAST(class_id AS INTEGER) AS t, CAST(prediction AS INTEGER) AS p, count(*) AS c FROM preds GROUP BY 1, 2, 3),
classes AS (SELECT DISTINCT model, t AS cls FROM pairs UNION SELECT DISTINCT model, p FROM pairs),
margins AS (
  SELECT k.model, k.cls,
    coalesce(sum(CASE WHEN t = k.cls AND p = k.cls THEN c END), 0) AS tp,
    coalesce(sum(CASE WHEN p = k.cls THEN c END), 0) AS predicted,
    coalesce(sum(CASE WHEN t = k.cls THEN c END), 0) AS support,
    sum(c) AS rows
  FROM classes k JOIN pairs USING (model) GROUP BY 1, 2),
metrics AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM margins),
metrics_f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM metrics),
acc AS (SELECT model, sum(c) AS rows, sum(CASE WHEN t = p THEN c ELSE 0 END) AS correct FROM pairs GROUP BY 1)"""

ACCURACY_SQL = f"WITH {_PRED} SELECT model, rows, correct, correct / rows AS accuracy FROM acc"

CONFUSION_MATRIX_SQL = f"""WITH {_PRED}
SELECT a.model, a.cls AS true_class, b.cls AS predicted_class, coalesce(p.c, 0) AS count
FROM classes a JOIN classes b ON a.model = b.model
LEFT JOIN pairs p ON p.model = a.model AND p.t = a.cls AND p.p = b.cls"""

PER_CLASS_METRICS_SQL = f"""WITH {_PRED}
SELECT model, cls AS class_id, precision, recall, f1, support FROM metrics_f"""

WEIGHTED_METRICS_SQL = f"""WITH {_PRED}
SELECT model, sum(precision * support) / sum(support) AS precision, sum(recall * support) / sum(support) AS recall,
       sum(f1 * support) / sum(support) AS f1 FROM metrics_f GROUP BY model"""

ROC_FROM_LABELS_SQL = f"""WITH {_PRED}
SELECT model, cls AS class_id,
  CASE WHEN support > 0 THEN tp / support END AS tpr,
  CASE WHEN rows - support > 0 THEN (predicted - tp) / (rows - support) END AS fpr,
  (1 + CASE WHEN support > 0 THEN tp / support END - CASE WHEN rows - support > 0 THEN (predicted - tp) / (rows - support) END) / 2 AS auc
FROM margins"""

ROC_MICRO_SQL = f"""WITH {_PRED}, k AS (SELECT model, count(*) AS k FROM classes GROUP BY 1)
SELECT model, CAST(k AS INTEGER) AS k, correct / rows AS tpr,
  CASE WHEN k > 1 THEN (1 - correct / rows) / (k - 1) END AS fpr,
  (1 + correct / rows - CASE WHEN k > 1 THEN (1 - correct / rows) / (k - 1) END) / 2 AS auc
FROM acc JOIN k USING (model)"""

_SCORES = """scored AS (
  SELECT model, class_id AS truth, CAST(i - 1 AS INTEGER) AS cls, probability[i] AS score
  FROM preds, range(1, 11) r(i) WHERE probability IS NOT NULL AND i <= len(probability)),
pn AS (SELECT model, cls, score, count(*) FILTER (WHERE truth = cls) AS pos, count(*) FILTER (WHERE truth <> cls) AS neg
       FROM scored GROUP BY 1, 2, 3),
tot AS (SELECT model, cls, sum(pos) AS "P", sum(neg) AS "N" FROM pn GROUP BY 1, 2 HAVING sum(pos) > 0 AND sum(neg) > 0),
cum AS (
  SELECT pn.*, "P", "N",
    coalesce(sum(pos) OVER (PARTITION BY pn.model, pn.cls ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
    coalesce(sum(neg) OVER (PARTITION BY pn.model, pn.cls ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM pn JOIN tot USING (model, cls))"""

ROC_FROM_SCORES_SQL = f"""WITH {_PRED}, {_SCORES}
SELECT model, cls AS class_id, any_value("P") AS positives, any_value("N") AS negatives,
       sum(pos * (neg_below + 0.5 * neg)) / (any_value("P") * any_value("N")) AS auc
FROM cum GROUP BY 1, 2"""

ROC_CURVE_POINTS_SQL = f"""WITH {_PRED}, {_SCORES}
SELECT model, cls AS class_id, score AS threshold, ("P" - pos_below) / "P" AS tpr, ("N" - neg_below) / "N" AS fpr FROM cum
UNION ALL SELECT DISTINCT model, cls, NULL, 0.0, 0.0 FROM cum"""

FOCAL_LOSS_SQL = f"""WITH {_PRED},
r AS (
  SELECT model,
    CASE WHEN logits IS NOT NULL THEN 'logits' ELSE 'probability' END AS input,
    CASE WHEN logits IS NOT NULL
         THEN logits[class_id + 1] - (list_max(logits) + ln(list_sum([exp(x - list_max(logits)) FOR x IN logits])))
         ELSE ln(least(greatest(probability[class_id + 1], 1e-7), 1 - 1e-7)) END AS log_p
  FROM preds WHERE logits IS NOT NULL OR probability IS NOT NULL),
l AS (SELECT model, input, -1.0 * pow(1 - exp(log_p), 2) * log_p AS loss FROM r)
SELECT model, CASE WHEN bool_or(input = 'logits') THEN 'logits' ELSE 'probability' END AS input,
       count(*) AS rows, avg(loss) AS mean_loss, sum(loss) AS sum_loss FROM l GROUP BY model"""

LABEL_MSE_SQL = f"""WITH {_PRED}
SELECT model, count(*) AS rows, avg(pow(prediction - class_id, 2)) AS label_mse FROM preds GROUP BY model"""

EVALUATE_PREDICTIONS_SQL = f"""WITH {_PRED}
SELECT model, {_name_case('cls')} AS row, precision, recall, f1, support FROM metrics_f
UNION ALL SELECT model, 'accuracy', correct / rows, correct / rows, correct / rows, rows FROM acc
UNION ALL SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM metrics_f GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM metrics_f GROUP BY model"""

COMPARE_MODELS_SQL = f"""WITH {_PRED},
f AS (SELECT model, avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1 FROM metrics_f GROUP BY 1),
m AS (SELECT model, avg(pow(prediction - class_id, 2)) AS label_mse FROM preds GROUP BY 1)
SELECT model, rows, correct / rows AS accuracy, macro_f1, weighted_f1, label_mse
FROM acc JOIN f USING (model) JOIN m USING (model)"""

SOFTMAX_SCORES_SQL = f"""WITH {_PRED},
s AS (SELECT model, flow_id, [exp(x - list_max(logits)) / list_sum([exp(y - list_max(logits)) FOR y IN logits]) FOR x IN logits] AS probability
      FROM preds WHERE logits IS NOT NULL)
SELECT model, flow_id, probability, CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS predicted FROM s"""

ARGMAX_PREDICTION_SQL = f"""WITH {_PRED},
s AS (SELECT model, flow_id, prediction, CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS predicted
      FROM preds WHERE probability IS NOT NULL)
SELECT model, flow_id, predicted, predicted = prediction AS agrees FROM s"""

DECODE_LABEL_SQL = f"""WITH {_PRED}
SELECT model, flow_id, {_name_case('class_id')} AS true_name, {_name_case('prediction')} AS predicted_name FROM preds"""

TRAINING_CURVES_SQL = """WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, epoch, split, shard, batch) AS rn__ FROM batch_stats) WHERE rn__ = 1)
SELECT model, epoch, split, count(*) AS batches, sum(n) AS rows, avg(loss_sum / n) AS loss_batch_mean,
       sum(loss_sum) / sum(n) AS loss_row_mean, sum(correct) / sum(n) AS accuracy
FROM d GROUP BY model, epoch, split"""

RUN_TIMINGS_SQL = """WITH d AS (SELECT DISTINCT * FROM run_log),
e AS (SELECT model, phase, epoch, sum(seconds) AS seconds FROM d GROUP BY 1, 2, 3)
SELECT model, phase, CAST(epoch AS INTEGER) AS epoch, 'epoch' AS level, seconds FROM e
UNION ALL SELECT model, phase, NULL, 'phase', sum(seconds) FROM d GROUP BY 1, 2
UNION ALL SELECT model, NULL, NULL, 'model', sum(seconds) FROM d GROUP BY 1"""

QUARANTINED_FLOWS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT flow_id AS row_id, shard, attack_cat AS raw_label FROM labelled WHERE class_id IS NULL"""

_RAW_TYPES = {"flow_id": "BIGINT", "shard": "INTEGER"}
_DOUBLE_RAW = {"dur", "Sload", "Dload", "Sjit", "Djit", "Sintpkt", "Dintpkt", "tcprtt", "synack",
               "ackdat", "ct_flw_http_mthd", "is_ftp_login"}
_CLEAN_DOUBLE = set(DIRTY_NUMERIC) | _DOUBLE_RAW


def _null_count(c: str, is_double: bool) -> str:
    cond = f"{_q(c)} IS NULL" + (f" OR isnan({_q(c)})" if is_double else "")
    return f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {cond}) AS nulls FROM"


def _census(stage: str, table: str, columns: list[str], doubles: set) -> str:
    parts = [f"{_null_count(c, c in doubles)} {table}" for c in columns]
    body = " UNION ALL ".join(parts)
    return (f"SELECT '{stage}' AS stage, \"column\", nulls FROM ({body}) "
            f"UNION ALL SELECT '{stage}', '*', sum(nulls) FROM ({body})")


_CLEAN_COLUMNS = ["row_id", "class_id"] + [c for c in FLOW_COLUMNS if c != "attack_cat"]

NULL_CENSUS_SQL = (f"WITH {CLEAN_FLOWS_CTE} "
                   + _census("raw", "flow_records", ["flow_id", "shard", *FLOW_COLUMNS], _DOUBLE_RAW)
                   + " UNION ALL "
                   + _census("clean", "clean_flows", _CLEAN_COLUMNS, _CLEAN_DOUBLE))

INGEST_FLOWS_SQL = f"""WITH {CLEAN_FLOWS_CTE},
copies AS (SELECT flow_id, count(*) AS n_copies FROM flow_records GROUP BY flow_id)
SELECT d.flow_id AS row_id, d.shard, c.n_copies, {', '.join(f'd.{_q(x)}' for x in FLOW_COLUMNS)}
FROM distinct_flows d JOIN copies c USING (flow_id)"""

ATTACK_INCIDENTS_SQL = f"""WITH {CLEAN_FLOWS_CTE},
t AS (SELECT srcip, dstip, class_id, flow_id, coalesce(Stime, Ltime) AS s, greatest(coalesce(Stime, Ltime), coalesce(Ltime, Stime)) AS e
      FROM labelled WHERE class_id <> 6),
o AS (SELECT *, max(e) OVER (PARTITION BY srcip ORDER BY s NULLS FIRST, flow_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM t),
i AS (SELECT *, sum(CASE WHEN s IS NOT NULL AND (latest IS NULL OR s > latest + 3600) THEN 1 ELSE 0 END)
                OVER (PARTITION BY srcip ORDER BY s NULLS FIRST, flow_id ROWS UNBOUNDED PRECEDING) AS incident FROM o)
SELECT srcip, min(s) AS first_seen, max(e) AS last_seen, count(*) AS flows, count(DISTINCT dstip) AS targets,
       list_sort(list(DISTINCT class_id)) AS classes
FROM i GROUP BY srcip, incident"""


def _recent(*same: str) -> str:
    equal = " AND ".join(f"b.{c} = a.{c}" for c in same)
    known = " AND ".join(f"a.{c} IS NOT NULL" for c in ("Ltime", *same))
    return f"CASE WHEN {known} THEN count(*) FILTER (WHERE {equal}) END"


CONNECTION_COUNTERS_SQL = f"""WITH {CLEAN_FLOWS_CTE},
o AS (SELECT *, CASE WHEN Ltime IS NOT NULL THEN row_number() OVER (ORDER BY Ltime NULLS LAST, flow_id) END AS place FROM distinct_flows)
SELECT a.flow_id AS row_id, {_recent('service', 'srcip')} AS ct_srv_src, {_recent('service', 'dstip')} AS ct_srv_dst,
       {_recent('dstip')} AS ct_dst_ltm, {_recent('srcip')} AS ct_src_ltm, {_recent('srcip', 'dsport')} AS ct_src_dport_ltm,
       {_recent('dstip', 'sport')} AS ct_dst_sport_ltm, {_recent('srcip', 'dstip')} AS ct_dst_src_ltm
FROM o a LEFT JOIN o b ON b.place BETWEEN a.place - 99 AND a.place
GROUP BY a.flow_id, a.Ltime, a.service, a.srcip, a.dstip, a.sport, a.dsport"""

_MOVING = [c for c in FLOW_COLUMNS if c not in ("srcip", "dstip", "Stime", "Ltime")]
_NAMED = ["proto", "state", "service", "attack_cat"]


def _drift_values(c: str) -> str:
    text = "CAST(class_id AS VARCHAR)" if c == "attack_cat" else _q(c) if c in _NAMED else "NULL"
    number = "NULL" if c in _NAMED else _parsed(c)
    return f"SELECT shard, '{c}' AS \"column\", CAST({text} AS VARCHAR) AS t, CAST({number} AS DOUBLE) AS x FROM labelled"


FEATURE_DRIFT_SQL = f"""WITH {CLEAN_FLOWS_CTE},
v AS ({' UNION ALL '.join(_drift_values(c) for c in _MOVING)}),
shards AS (SELECT DISTINCT shard AS s FROM labelled),
pairs AS (SELECT s, "column", t, x, CAST(shard = s AS INTEGER) AS new, CAST(shard < s AS INTEGER) AS old FROM v JOIN shards ON shard <= s),
sizes AS (SELECT s, "column", count(*) FILTER (WHERE new = 1 AND coalesce(t, CAST(x AS VARCHAR)) IS NOT NULL) AS n,
                 count(*) FILTER (WHERE old = 1 AND coalesce(t, CAST(x AS VARCHAR)) IS NOT NULL) AS n_before FROM pairs GROUP BY 1, 2),
named AS (SELECT s, "column", sum(abs(a / n - b / n_before)) / 2 AS distance
          FROM (SELECT s, "column", t, sum(new) AS a, sum(old) AS b FROM pairs WHERE t IS NOT NULL GROUP BY 1, 2, 3)
          JOIN sizes USING (s, "column") WHERE n > 0 AND n_before > 0 GROUP BY 1, 2),
upto AS (SELECT s, "column", sum(new) OVER w AS a, sum(old) OVER w AS b FROM pairs WHERE x IS NOT NULL WINDOW w AS (PARTITION BY s, "column" ORDER BY x)),
numbers AS (SELECT s, "column", max(abs(a / n - b / n_before)) AS distance
            FROM upto JOIN sizes USING (s, "column") WHERE n > 0 AND n_before > 0 GROUP BY 1, 2)
SELECT s AS shard, "column", n, n_before, distance
FROM sizes LEFT JOIN (SELECT * FROM named UNION ALL SELECT * FROM numbers) USING (s, "column")
WHERE s > (SELECT min(s) FROM shards)"""

ERRORS_BY_SERVICE_SQL = f"""WITH {CLEAN_FLOWS_CTE}, {_PRED},
c AS (SELECT p.model, f.service, count(*) AS rows, count(*) FILTER (WHERE p.class_id <> 6) AS attacks,
             count(*) FILTER (WHERE p.class_id <> 6 AND prediction = 6) AS missed,
             count(*) FILTER (WHERE p.class_id <> 6 AND prediction <> 6 AND prediction <> p.class_id) AS confused,
             count(*) FILTER (WHERE p.class_id = 6 AND prediction <> 6) AS false_alarms
      FROM preds p LEFT JOIN distinct_flows f USING (flow_id) GROUP BY 1, 2)
SELECT *, missed / nullif(attacks, 0) AS miss_rate, false_alarms / nullif(rows - attacks, 0) AS false_alarm_rate FROM c"""

_COMPARED = " AND ".join(f"a.{_q(c)} IS NOT DISTINCT FROM b.{_q(c)}" for c in FLOW_COLUMNS if c not in ("attack_cat", "Label"))

LEAKAGE_CHECK_SQL = f"""WITH {CLEAN_FLOWS_CTE}, {_PRED},
twins AS (SELECT a.flow_id, b.flow_id AS twin FROM distinct_flows a JOIN distinct_flows b ON {_COMPARED}),
trained AS (SELECT DISTINCT p.model, p.flow_id FROM preds p JOIN twins t USING (flow_id)
            WHERE NOT EXISTS (SELECT 1 FROM preds q WHERE q.model = p.model AND q.flow_id = t.twin)),
j AS (SELECT p.model, p.class_id, CAST(p.prediction = p.class_id AS INTEGER) AS correct,
             CASE WHEN f.flow_id IS NULL THEN 'unrecorded' WHEN t.flow_id IS NULL THEN 'none' ELSE 'training' END AS copy
      FROM preds p LEFT JOIN distinct_flows f USING (flow_id) LEFT JOIN trained t ON t.model = p.model AND t.flow_id = p.flow_id)
SELECT model, class_id, copy, count(*) AS rows, sum(correct) AS correct, sum(correct) / count(*) AS accuracy
FROM j GROUP BY GROUPING SETS ((model, class_id, copy), (model, copy))"""

WEIGHTED_FOCAL_LOSS_SQL = SPLIT_DISTRIBUTION_SQL.split("all_classes AS")[0] + f"""{_PRED},
alphas AS (SELECT class_id, sum(train) OVER () / (count(*) OVER () * train) AS alpha FROM quota WHERE train > 0),
r AS (
  SELECT model, class_id,
    CASE WHEN logits IS NOT NULL
         THEN logits[class_id + 1] - (list_max(logits) + ln(list_sum([exp(x - list_max(logits)) FOR x IN logits])))
         ELSE ln(least(greatest(probability[class_id + 1], 1e-7), 1 - 1e-7)) END AS log_p
  FROM preds WHERE logits IS NOT NULL OR probability IS NOT NULL),
l AS (SELECT model, r.class_id, alpha, -alpha * pow(1 - exp(log_p), 2) * log_p AS loss FROM r LEFT JOIN alphas USING (class_id))
SELECT model, class_id, count(*) AS rows, any_value(alpha) AS alpha, avg(loss) AS mean_loss, sum(loss) AS sum_loss FROM l GROUP BY 1, 2
UNION ALL SELECT model, NULL, count(loss), NULL, avg(loss), sum(loss) FROM l GROUP BY 1"""
