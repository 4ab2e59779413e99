"""Tail probabilities for test statistics.

These run on already-aggregated statistics (one value per test or model
term), so they are plain Python on small inputs. They use only ``math``:
the normal tail from ``erfc``, the chi-square tail from the regularised
incomplete gamma function, and the exact rank-sum distribution by counting.
"""

from __future__ import annotations

import math


def normal_upper(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def two_sided_normal_p(z: float) -> float:
    return min(1.0, 2.0 * normal_upper(abs(z)))


def _gamma_lower_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_upper_fraction(a: float, x: float) -> float:
    # Modified Lentz evaluation of the continued fraction for Q(a, x).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper(stat: float, df: float) -> float:
    """P(X > stat) for X chi-square with ``df`` degrees of freedom."""
    if stat is None or df is None or df <= 0:
        return float("nan")
    if stat <= 0:
        return 1.0
    a, x = df / 2.0, stat / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_lower_series(a, x))
    return _gamma_upper_fraction(a, x)


def _rank_sum_counts(m: int, n: int) -> tuple[int, ...]:
    """Number of ways each Mann-Whitney U in 0..m*n arises (no ties)."""
    # counts[i][j] over i of m and j of n, rolled over j.
    prev = [[1] for _ in range(n + 1)]  # i = 0: only U = 0
    for i in range(1, m + 1):
        cur = [[1]]  # j = 0: only U = 0
        for j in range(1, n + 1):
            a = prev[j]
            b = cur[j - 1]
            size = i * j + 1
            out = [0] * size
            # f(i, j, u) = f(i - 1, j, u - j) + f(i, j - 1, u)
            for u, v in enumerate(a):
                out[u + j] += v
            for u, v in enumerate(b):
                out[u] += v
            cur.append(out)
        prev = cur
    return tuple(prev[n])


def rank_sum_exact_p(w: float, m: int, n: int) -> float:
    """Two-sided exact p for W (the first sample's rank sum minus m(m+1)/2)."""
    counts = _rank_sum_counts(m, n)
    total = float(sum(counts))
    w = int(round(w))
    if w > m * n / 2.0:
        p = sum(counts[w:]) / total
    else:
        p = sum(counts[: w + 1]) / total
    return min(1.0, 2.0 * p)
