"""Display labels for prices.

``price_label`` rounds a double to cents from its exact binary value, ties to
even (2.675 is stored as 2.67499999... and becomes 2.67), and prints the
result in plain decimal with at least one digit after the point, all in JVM
expressions.

The exact rounding uses an error-free product: with Veltkamp's split of ``x``
into ``hi + lo`` (26 significant bits each), ``hi*100`` and ``lo*100`` are
exact, so ``err = (hi*100 - p) + lo*100`` is exactly ``x*100 - p`` for the
rounded product ``p``.  ``rint(p)`` is then corrected only when ``p`` sits on
a half and ``err`` says on which side of it the true product lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp's constant for doubles
_WHOLE = 2.0 ** 53  # from here on every double is a whole number


def cents_half_even(price: Column) -> Column:
    """``price * 100`` rounded half-to-even from the exact binary value, as a long."""
    p = price * F.lit(100.0)
    c = price * F.lit(_SPLITTER)
    hi = c - (c - price)
    lo = price - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    n = F.rint(p)
    a = p - n
    step = (F.when((a == 0.5) & (err > 0), 1.0)
             .when((a == -0.5) & (err < 0), -1.0)
             .otherwise(0.0))
    # From 2**53 on, p is even and what its rounding left in err may be whole cents.
    return F.when(F.abs(p) < F.lit(_WHOLE), (n + step).cast("long")).otherwise(p.cast("long") + F.rint(err).cast("long"))


def price_label(price: Column | str, prefix: str = "$ ") -> Column:
    """``'$ '`` and the price rounded to two decimals, e.g. ``'$ 12.0'``, ``'$ 0.07'``.

    NULL when the price is NULL or not finite.  Prices of 2**53 and more are
    whole numbers already and are printed as such, in plain digits that read
    back to the same double (their cents would not fit in a long).
    """
    x = F.col(price) if isinstance(price, str) else price
    small = F.abs(x) < F.lit(_WHOLE)
    k = cents_half_even(F.when(small, x))
    ak = F.abs(k)
    whole = (ak / 100).cast("long").cast("string")
    frac = ak % 100
    frac_text = F.when(frac % 10 == 0, (frac / 10).cast("long").cast("string")) \
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    huge = F.concat(F.lit(prefix), x.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))
    return (F.when(finite & small, F.concat(F.lit(prefix), sign, whole, F.lit("."), frac_text))
             .when(finite, huge))
