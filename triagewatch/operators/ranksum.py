"""Two-sided Mann-Whitney rank-sum test, set-based.

For a window sample W and a history sample H of one analyst:

* U1 = #{(w, h): w > h} + 0.5 #{(w, h): w = h} = sum over w in W of u(w), where
  u(v) = (history values below v) + 0.5 (history values equal to v) comes from the
  analyst's history histogram - no pairs are formed and nothing is sorted per window;
* ties: sum over values of (t^3 - t) with t = b + w (history and window counts);
* normal approximation with tie and continuity correction, or the exact null
  distribution when the pooled sample has no ties and min(n1, n2) <= 8.

The exact branch is a small pandas UDF over the few rows that need it: the null
distribution of U for (n1, n2) is computed once per worker and size pair from the
Gaussian-binomial generating function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagewatch import schema as S
from triagewatch.functions.stats import two_sided_normal_p


def _make_exact_p():
    """Build a self-contained exact p-value function (shipped to Python workers by value)."""
    cache: dict[tuple[int, int], tuple[list[int], int]] = {}

    def null_counts(n1: int, n2: int):
        # number of arrangements giving U = k, k = 0..n1*n2, from
        # prod_{i=1..m} (1 - q^(n+i)) / (1 - q^i) in exact integers
        key = (n1, n2)
        if key not in cache:
            m, n = min(n1, n2), max(n1, n2)
            deg = m * n
            poly = [0] * (deg + 1)
            poly[0] = 1
            for i in range(1, m + 1):
                step = n + i
                for k in range(deg, step - 1, -1):
                    poly[k] -= poly[k - step]
                for k in range(i, deg + 1):
                    poly[k] += poly[k - i]
            cache[key] = (poly, sum(poly))
        return cache[key]

    def exact_p(n1: int, n2: int, u_max: float) -> float:
        poly, total = null_counts(int(n1), int(n2))
        start = int(-(-float(u_max) // 1))
        tail = sum(poly[start:]) if start < len(poly) else 0
        return min(1.0, 2.0 * tail / total)

    return exact_p


exact_two_sided_p = _make_exact_p()


def _exact_p_udf():
    fn = _make_exact_p()

    @F.pandas_udf(T.DoubleType())
    def exact_p(needed: pd.Series, n1: pd.Series, n2: pd.Series, um: pd.Series) -> pd.Series:
        out = [fn(a, b, c) if flag else None for flag, a, b, c in zip(needed, n1, n2, um)]
        return pd.Series(out, dtype="float64")

    return exact_p


def tie_term(count: Column) -> Column:
    """t^3 - t as a double: the cube of a count over two million doesn't fit a long."""
    t = count.cast("double")
    return t * t * t - t


def p_value_columns(n1: Column, n2: Column, u1: Column, ties: Column) -> dict[str, Column]:
    """Normal-approximation pieces; ``ties`` = sum of (t^3 - t) over the pooled sample."""
    n1, n2 = n1.cast("double"), n2.cast("double")
    prod = n1 * n2
    n = n1 + n2
    um = F.greatest(u1, prod - u1)
    # guarded divisions: empty and all-tied samples are decided by the rules instead
    var = prod / 12.0 * ((n + 1) - F.try_divide(ties, n * (n - 1)))
    z = F.try_divide(um - prod / 2.0 - 0.5, F.sqrt(var))
    return {"_um": um, "_p_normal": two_sided_normal_p(z)}


def finish_p_value(df: DataFrame, n1: str, n2: str, u1: str, ties: str, const_w: str, const_h: str,
                   equal_const: str) -> DataFrame:
    """Add ``p_value`` following the decision rules (empty, constant, exact, normal)."""
    x = df.withColumns(p_value_columns(F.col(n1), F.col(n2), F.col(u1), F.col(ties)))
    exact = (F.col(ties) == 0) & (F.least(F.col(n1), F.col(n2)) <= S.EXACT_MAX_SMALL_SAMPLE)
    empty = (F.col(n1) == 0) | (F.col(n2) == 0)
    both_const = F.col(const_w) & F.col(const_h)
    rule = (
        F.when(empty, F.lit(1.0))
        .when(both_const & F.col(equal_const), F.lit(1.0))
        .when(both_const, F.lit(0.0))
    )
    needed = F.coalesce(rule.isNull() & exact, F.lit(False))
    # One pass: the UDF sees every row but computes only where the exact branch applies.
    x = x.withColumn("_exact_p", _exact_p_udf()(needed, F.col(n1), F.col(n2), F.col("_um")))
    x = x.withColumn("p_value", F.coalesce(rule, F.col("_exact_p"), F.col("_p_normal")))
    return x.drop("_um", "_p_normal", "_exact_p")


def history_histogram(values: DataFrame, group: str = "analyst_id", value: str = "v",
                      weight: str = "b") -> DataFrame:
    """Per (group, value): count ``b`` with ``cum_below`` (rows of smaller value) and ``u``.

    ``values`` holds (group, value, b) where b may be 0 for values seen only in
    windows; the window over each group's distinct values is small.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return values.withColumn("cum_below", F.coalesce(F.sum(weight).over(w), F.lit(0))).withColumn(
        "u", F.col("cum_below") + F.col(weight) * 0.5
    )
