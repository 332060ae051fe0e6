"""Column expressions for lenient number parsing and flow feature arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, blanks allowed around it. Hex, Java suffixes
# ('1d', '1f'), 'NaN' and 'inf' do not match.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """NaN and +/-infinity become null so that they cannot poison a mean."""
    x = _col(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)  # NaN counts as larger than infinity


def parse_decimal(c) -> Column:
    """Text -> double when it is a plain decimal, else null."""
    x = _col(c)
    return finite_or_null(F.when(x.rlike(PLAIN_DECIMAL), x.try_cast("double")))  # the cast ignores outer blanks


def coerce_numeric_column(df: DataFrame, name: str) -> Column:
    """Typed double for one column, whatever its stored type."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return parse_decimal(name).alias(name)
    if isinstance(dtype, IntegralType):
        return F.col(name).cast("double").alias(name)
    if isinstance(dtype, NumericType):
        return finite_or_null(F.col(name).cast("double")).alias(name)
    return parse_decimal(F.col(name).cast("string")).alias(name)


def log1p_or_null(c) -> Column:
    """ln(1 + x); x <= -1 gives null, never minus infinity."""
    x = _col(c)
    return F.when(x > F.lit(-1.0), F.log1p(x))


def positive_or(c, eps: float = 1e-6) -> Column:
    """x when x > 0, else eps (small positive values stay as they are)."""
    x = _col(c)
    return F.when(x > F.lit(0.0), x).otherwise(F.lit(eps))


def safe_ratio(num, den) -> Column:
    """num / den as double; a zero denominator gives null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def derived_feature_columns() -> list[Column]:
    """Duration and the five direction ratios of a flow, in output order."""
    return [
        (F.col("Ltime") - F.col("Stime")).cast("double").alias("duration"),
        safe_ratio("sbytes", F.col("dbytes") + 1).alias("byte_ratio"),
        safe_ratio("Spkts", F.col("Dpkts") + 1).alias("pkt_ratio"),
        safe_ratio("Sload", F.col("Dload") + 1).alias("load_ratio"),
        safe_ratio("Sjit", F.col("Djit") + 1).alias("jit_ratio"),
        safe_ratio("tcprtt", F.col("synack") + F.col("ackdat") + 1).alias("tcp_setup_ratio"),
    ]
