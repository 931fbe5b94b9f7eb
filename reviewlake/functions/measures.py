"""Exact ratios rounded half away from zero.

Marts report averages and percentages rounded like SQL NUMERIC: the exact
quotient rounded half away from zero.  Rounding a double (or a decimal
quotient that Spark has already rounded to six places) can round twice, so
the quotient is formed with integer arithmetic on DECIMAL(38, 0):

    q = (2 * 10^p * |n| + d) div (2 * d);   result = sign(n) * q / 10^p

``div`` is written as ``(a - pmod(a, b)) / b``, which is exact in decimals.
Numerators must therefore be integral; fractional sums are first scaled by a
power of ten (see ``SCORE_SCALE``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,0)"
# Sentiment scores are summed as DECIMAL(38, 10): exact for scores with up to
# ten decimal places, and order-independent across partitions.
SCORE_SCALE = 10
SCORE_DECIMAL = f"decimal(38,{SCORE_SCALE})"


def _int_div(a: Column, b: Column) -> Column:
    return (a - F.pmod(a, b)) / b


def round_ratio(num: Column, den: Column, places: int, num_scale: int = 0) -> Column:
    """Round ``num / 10^num_scale / den`` half away from zero to ``places``.

    ``num`` is integral after scaling by 10^num_scale; ``den`` is a positive
    count.  A null or zero ``den`` gives null.  Returns a double.
    """
    k = 10 ** places
    scale = F.lit(10 ** num_scale).cast(DEC)
    n_int = (num.cast(f"decimal(38,{num_scale})") * scale).cast(DEC)
    d = (den.cast(DEC) * scale).cast(DEC)
    a = (F.lit(2 * k).cast(DEC) * F.abs(n_int) + d).cast(DEC)
    b = (F.lit(2).cast(DEC) * d).cast(DEC)
    q = _int_div(a, b).cast(DEC)
    signed = F.when(n_int < 0, -q).otherwise(q)
    return F.when(d > 0, (signed / F.lit(k).cast(DEC)).cast("double"))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, exact, rounded half away from zero."""
    return round_ratio(part.cast(DEC) * F.lit(100).cast(DEC), whole, places)


def mean(total: Column, count: Column, places: int) -> Column:
    """total / count for an integral total (e.g. a rating sum)."""
    return round_ratio(total, count, places)


def score_mean(score_sum: Column, score_count: Column, places: int) -> Column:
    """Mean of sentiment scores summed as ``SCORE_DECIMAL``."""
    return round_ratio(score_sum, score_count, places, num_scale=SCORE_SCALE)


def score_decimal(c: Column) -> Column:
    return c.cast(SCORE_DECIMAL)
