"""Numeric column helpers: logistic squashing, z-scores, normal tail, bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagewatch import schema as S


def round_half_up(x: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of ``x``.

    The value is first rounded to 9 decimals, so a result that should sit
    exactly on a half (2.45 computed as 2.4499999999999997) is treated as the
    half it stands for, whatever the floating evaluation order was.
    """
    return F.round(F.round(x, 9), digits)


def sigmoid(z: Column) -> Column:
    """Logistic function 1 / (1 + e^-z); null stays null."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def zscore(value: Column, mean: Column, std: Column, negate: bool = False) -> Column:
    """(value - mean) / std, or 0 when std <= 0; optionally negated."""
    diff = (mean - value) if negate else (value - mean)
    return F.when(std <= 0, F.lit(0.0)).otherwise(diff / std)


def clip(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0.

    Chebyshev-fitted approximation published in Numerical Recipes (erfcc), with
    fractional error below 1.2e-7 everywhere, so tail p-values stay accurate.
    """
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    # Coefficients of the published fit, lowest order first.
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-x * x + poly)


def two_sided_normal_p(z: Column) -> Column:
    """min(1, 2 * (1 - Phi(z))) = min(1, erfc(z / sqrt 2)); z <= 0 gives 1."""
    return F.when(z <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), erfc(z / F.lit(2.0 ** 0.5))))


def band_report(score: Column) -> Column:
    """Report band with half-open bounds at 50, 70 and 90."""
    return (
        F.when(score < 50, "NOMINAL")
        .when(score < 70, "ELEVATED")
        .when(score < 90, "HIGH")
        .otherwise("CRITICAL")
    )


def band_engine(score: Column) -> Column:
    """Advice-engine band with closed upper bounds 49, 69 and 89."""
    return (
        F.when(score <= 49, "NOMINAL")
        .when(score <= 69, "ELEVATED")
        .when(score <= 89, "HIGH")
        .otherwise("CRITICAL")
    )


def autonomy_level(score: Column) -> Column:
    return F.when(score <= 49, 0).when(score <= 69, 1).when(score <= 89, 2).otherwise(3).cast("int")


def default_hep(score: Column) -> Column:
    """Error probability (%) from the fatigue score alone: 2 % scaled up above 50."""
    f = F.when(score > 50, F.exp((score - 50) / 25.0)).otherwise(F.lit(1.0))
    return round_half_up(F.least(F.lit(99.9), F.lit(2.0) * f), 2)


def tactic_weight(tactic: Column) -> Column:
    """Complexity weight of an attack tactic label; unknown or null labels weigh 2.0."""
    pairs = []
    for name, w in S.TACTIC_WEIGHTS.items():
        pairs += [F.lit(name), F.lit(w)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, tactic), F.lit(S.TACTIC_DEFAULT_WEIGHT))
