"""Rounding of doubles half to even, in the two forms published figures use.

``round_half_even`` judges the exact binary value (Python's ``round``): used for theme shares and
trend figures. ``round_half_even_scaled`` scales in double arithmetic first and rounds the product
half to even (numpy / pandas ``round``, SQL ``round_even``): used for opportunity scores and
classifier confidences. They differ only when the scaled value lands on a .5 tie.


Spark's ``bround`` on a fraction rounds the shortest decimal text of a double, so 0.0075 (stored as
0.00749999...) becomes 0.008. Published scores, shares and trend figures are rounded half to even
on the exact value instead (0.007), as Python's ``round`` and most SQL engines do. The expression
below computes x * 10^n together with its exact rounding error (Dekker's two-product with a
Veltkamp split), so a product that lands on .5 is resolved by the true value; only an exact tie
goes to the even neighbour. It is plain arithmetic, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1


def _split(a: Column) -> tuple[Column, Column]:
    t = a * F.lit(_SPLITTER)
    hi = t - (t - a)
    return hi, a - hi


def round_half_even(x: Column, places: int) -> Column:
    """Round ``x`` to ``places`` decimals, half to even, judged on the exact binary value."""
    scale = float(10**places)
    s = F.lit(scale)
    p = x * s
    xh, xl = _split(x)
    sh, sl = _split(s)
    err = ((xh * sh - p) + xh * sl + xl * sh) + xl * sl
    fl = F.floor(p).cast("double")
    frac = p - fl
    up = (
        F.when(frac > 0.5, F.lit(1.0))
        .when(frac < 0.5, F.lit(0.0))
        .when(err > 0, F.lit(1.0))
        .when(err < 0, F.lit(0.0))
        .when(F.pmod(fl, F.lit(2.0)) == 0, F.lit(0.0))
        .otherwise(F.lit(1.0))
    )
    return (fl + up) / s


def round_half_even_scaled(x: Column, places: int) -> Column:
    """Round ``x * 10^places`` (a double product) half to even, then scale back.

    ``bround`` at scale 0 is exact here: a double that is not exactly k + 0.5 never prints as
    k.5, so only true ties go to the even neighbour.
    """
    s = F.lit(float(10**places))
    return F.bround(x * s, 0) / s


def round_half_up_scaled(x: Column, places: int) -> Column:
    """Round ``x * 10^places`` (a double product) half away from zero, then scale back, as SQL
    ``round`` does on doubles."""
    s = F.lit(float(10**places))
    return F.round(x * s, 0) / s
