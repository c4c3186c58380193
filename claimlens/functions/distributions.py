"""Tail probabilities of the normal and chi-square distributions, in closed form.

Used on the driver for a handful of test statistics per fit, so the standard library
suffices: the normal tail is ``erfc`` and the chi-square tail at integer degrees of freedom is
a finite series (with an ``erfc`` term when the degrees are odd).
"""

from __future__ import annotations

import math


def normal_two_sided_p(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float, df: int) -> float:
    """P(X >= x) for X chi-square with ``df`` (a positive integer) degrees of freedom."""
    if df <= 0:
        raise ValueError("degrees of freedom must be positive")
    if x is None or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if df % 2 == 0:
        # exp(-x/2) * sum_{k < df/2} (x/2)^k / k!
        term, total = 1.0, 1.0
        for k in range(1, df // 2):
            term *= half / k
            total += term
        return math.exp(-half) * total
    # Odd df: erfc(sqrt(x/2)) + exp(-x/2) * sum_{k=1}^{(df-1)/2} (x/2)^(k-1/2) / Gamma(k+1/2)
    total = math.erfc(math.sqrt(half))
    term = math.sqrt(half) / math.gamma(1.5)
    for k in range(1, (df - 1) // 2 + 1):
        if k > 1:
            term *= half / (k - 0.5)
        total += math.exp(-half) * term
    return total
