"""Aggregate and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Population Pearson correlation as an aggregate.

    cov_pop(x, y) / (sd_pop(x) · sd_pop(y)). NULL, never an error, when
    there are fewer than two rows or either side is constant: Spark's own
    ``corr`` raises a division-by-zero error under ANSI mode there.
    The moments are Spark's mergeable (Welford) aggregates, so the result
    has map-side partial aggregation and is stable for large values.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def mean_abs_error(pred: Column | str, label: Column | str) -> Column:
    pred = F.col(pred) if isinstance(pred, str) else pred
    label = F.col(label) if isinstance(label, str) else label
    return F.avg(F.abs(pred - label))


def _zero_sign_fix(c: Column) -> Column:
    # -0.0 compares equal to 0; return a positive zero.
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def round_float_tenths(value: Column | str) -> Column:
    """Round a score to one decimal the way a float32 model output is rounded.

    The value is narrowed to float, widened back to double and rounded half
    to even. For float-widened values Spark's decimal rounding agrees with
    rounding the exact binary value: no float lies strictly between its
    shortest decimal form and a tie x.x5. -0.0 becomes 0.0; nothing is
    clipped.
    """
    value = F.col(value) if isinstance(value, str) else value
    return _zero_sign_fix(F.bround(value.cast("float").cast("double"), 1))


def round_tenths(value: Column | str) -> Column:
    """Round a double to one decimal, half to even; -0.0 becomes 0.0."""
    value = F.col(value) if isinstance(value, str) else value
    return _zero_sign_fix(F.bround(value.cast("double"), 1))


def round_ratio_tenths(num: Column, den: Column, scale: int = 50) -> Column:
    """round(scale · num / den) / 10 on the exact fraction, half to even.

    With the lexical scorer (scale 50 = 5 × 10) this rounds 5·|A∩B|/|A∪B|
    to one decimal without any floating point error. 0 when den is 0.
    """
    n = num.cast("long") * scale
    d = den.cast("long")
    q = F.floor(n / d).cast("long")
    r = n - q * d
    k = (F.when(2 * r > d, q + 1)
         .when((2 * r == d) & (q % 2 != 0), q + 1)
         .otherwise(q))
    return F.when(d > 0, k / F.lit(10.0)).otherwise(F.lit(0.0))


def round_exact_tenths(value: Column | str) -> Column:
    """Round a double's exact binary value to one decimal, half to even; -0.0 becomes 0.0.

    0.35 is stored slightly below 0.35 and gives 0.3, where rounding its decimal form would
    give 0.4. The value is split into two parts short enough that 20 times each is exact, so
    the comparison with the midpoint between two tenths is exact too.
    """
    value = F.col(value) if isinstance(value, str) else value
    high = value.cast("float").cast("double")
    tenths = F.floor(value * 10).cast("double")
    beyond = (high * 20 - (tenths * 2 + 1)) + (value - high) * 20
    up = (beyond > 0) | ((beyond == 0) & (F.pmod(tenths, F.lit(2.0)) != 0))
    return F.when(value.isNotNull(), _zero_sign_fix((tenths + F.when(up, 1.0).otherwise(0.0)) / 10))
