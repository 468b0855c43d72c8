"""Rank-sum test: exact distribution, decision rules and the set-based statistic."""

import itertools
import math

import pandas as pd
import pytest

from triagewatch.operators import ranksum as RS
from triagewatch.operators.degradation import mann_whitney
from tests.fixtures import T0, log_frame, log_row


def brute_exact_p(n1, n2, um):
    """Enumerate every split of ranks 1..n into samples of size n1 (no ties)."""
    n = n1 + n2
    count = ge = 0
    for chosen in itertools.combinations(range(1, n + 1), n1):
        u = sum(chosen) - n1 * (n1 + 1) / 2
        count += 1
        ge += u >= um
    return min(1.0, 2 * ge / count)


@pytest.mark.parametrize("n1,n2", [(1, 5), (3, 4), (5, 5), (2, 9), (6, 7)])
def test_exact_distribution_matches_enumeration(n1, n2):
    for um in range(math.ceil(n1 * n2 / 2), n1 * n2 + 1):
        assert RS.exact_two_sided_p(n1, n2, um) == pytest.approx(brute_exact_p(n1, n2, um), abs=1e-12)


def _log(spark, history, active):
    rows = []
    # history: long before the shift; active: within the last 8 hours
    for i, v in enumerate(history):
        rows.append(log_row(alert=f"H{i}", closure=T0 + pd.Timedelta(minutes=10 * i), enrichment=v))
    start = T0 + pd.Timedelta(days=2)
    for i, v in enumerate(active):
        rows.append(log_row(alert=f"W{i}", closure=start + pd.Timedelta(minutes=5 * i), enrichment=v))
    from triagewatch.operators.cleaning import clean_log

    return clean_log(log_frame(spark, rows))


def test_shifted_sample_is_significant(spark):
    out = mann_whitney(_log(spark, [5, 6, 5, 6, 7, 5, 6, 5, 6, 5], [1, 1, 2, 1, 2, 1, 1, 2])).collect()[0]
    assert out.p_value < 0.05 and out.n1 == 8 and out.n2 == 10


def test_equal_constants_give_one_and_unequal_zero(spark):
    assert mann_whitney(_log(spark, [3] * 10, [3] * 6)).collect()[0].p_value == 1.0
    assert mann_whitney(_log(spark, [3] * 10, [4] * 6)).collect()[0].p_value == 0.0


def test_empty_sample_gives_one_and_null_u(spark):
    out = mann_whitney(_log(spark, [], [1, 2, 3])).collect()[0]
    assert out.p_value == 1.0 and out.u1 is None and out.n2 == 0


def test_no_ties_uses_exact_branch(spark):
    hist = [10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20]
    act = [1, 2, 3, 4, 5, 21]
    out = mann_whitney(_log(spark, hist, act)).collect()[0]
    u1 = sum((w > h) + 0.5 * (w == h) for w in act for h in hist)
    assert out.u1 == u1
    assert out.p_value == pytest.approx(brute_exact_p(6, 11, max(u1, 66 - u1)), abs=1e-12)
