"""Quality scores from text statistics and an additive model."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.additive_model import AdditiveModel
from flowlens.llm.common import python_ready

_SIGNS, _STOPS = b"#*$%&|<>{}[]~^_=+\\/@", b".,;:!?"
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
FEATURES = ("log_words", "word_length", "signs", "stops", "exclaims", "upper", "digits", "bars", "distinct_words",
            "distinct_pairs", "distinct_lines", "line_words", "non_ascii", "top_word")


def text_features(text: str | None) -> list[float]:
    """Statistics of a whole text in the order of ``FEATURES``; zeros without words."""
    data = text.encode() if text else b""
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    size = sum(map(len, words))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts = Counter(words)
    return [float(np.log1p(n)), size / n, share(_SIGNS), share(_STOPS), data.count(b"!") / n, share(_UPPER),
            share(_DIGITS), data.count(b"|") / n, len(counts) / n, len(set(zip(words, words[1:]))) / n,
            len(set(lines)) / len(lines), n / len(lines),
            1 - len(data.decode("ascii", "ignore")) / len(data), max(counts.values()) / n]


def features(text: Column) -> Column:
    """``FEATURES`` of a text as an array; only the text travels to Python."""
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(measure, "array<double>")(text)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Score of a text from 0 to 1, higher is better.

    Null, empty and blank texts are scored by the statistics of no words.
    """
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_features(t.as_py()) for t in texts]
        return pa.array(model.score(np.array(rows).reshape(-1, len(FEATURES))))

    return F.arrow_udf(score, "double")(text)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows with a null label are left out; an id with several labels counts with
    each.  Labels without a document are ignored.  Repeated labels count once,
    and of the rows that share an id one is used, so none can crowd out others.
    """
    chosen = (labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("_label")).distinct()
              .orderBy(F.xxhash64(id_col), id_col, "_label").limit(max_rows))
    python_ready(docs.sparkSession)
    known = docs.join(F.broadcast(chosen), id_col)  # no more than max_rows pairs of numbers
    rows = (known.select(id_col, "_label", F.xxhash64(text_col).alias("_text"), features(F.col(text_col)).alias("features"))
            .groupBy(id_col, "_label").agg(F.min_by("features", "_text").alias("features"))
            .select("_label", "features").orderBy("_label", "features").toArrow())
    y = np.array(rows["_label"].to_pylist(), float)
    x = np.array(rows["features"].to_pylist(), float).reshape(len(y), len(FEATURES))
    return AdditiveModel.fit(x, y)
