"""Fisher's exact test against the enumeration of all tables with the same margins."""

from itertools import product
from math import comb

import numpy as np
import pytest

from cohortline.operators.exact_tables import fisher_tests
from cohortline.operators.hypothesis import contingency_tests

SMALL = {
    "tea": ([3, 1], [1, 3]),
    "three levels": ([1, 2, 7], [4, 4, 2]),
    "equal levels": ([0, 4, 1, 2, 3], [4, 0, 3, 2, 1]),
    "empty cells": ([2, 0], [0, 3]),
    "one dominant": ([30, 1, 0, 1], [22, 0, 2, 4]),
}


def brute_force(c1, c2):
    rows = [a + b for a, b in zip(c1, c2)]

    def ways(entries):
        out = 1
        for n, k in zip(rows, entries):
            out *= comb(n, k)
        return out

    tables = [ways(t) for t in product(*[range(n + 1) for n in rows]) if sum(t) == sum(c1)]
    return sum(w for w in tables if w <= ways(c1) * (1 + 1e-7)) / comb(sum(rows), sum(c1))


def p_values(spark, tables):
    rows = [(name, *cells) for name, cells in tables.items()]
    return {r.variable: r.p_value for r in fisher_tests(spark.createDataFrame(rows, "variable string, c1 array<long>, c2 array<long>")).collect()}


def test_small_tables_equal_enumeration(spark):
    found = p_values(spark, SMALL)
    assert found["tea"] == pytest.approx(34 / 70, rel=1e-12)
    assert found == pytest.approx({name: brute_force(*cells) for name, cells in SMALL.items()}, rel=1e-10)


def test_large_levels_beside_a_rare_one(spark):
    """The sum over all tables, two pairs of large levels at a time: for each total of a pair, its splits are sorted by probability."""
    cells = ([3, 480, 520, 505, 495], [1, 1520, 1480, 1495, 1505])
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 8005)))])

    def log_comb(n, k):
        return log_factorial[n] - log_factorial[k] - log_factorial[n - k]

    limit = log_comb(4, 3) + sum(log_comb(2000, k) for k in cells[0][1:]) + 1e-7
    expected = 0.0
    for rare in range(5):
        for pair in range(2004 - rare):
            first, second = (np.arange(max(0, n - 2000), min(2000, n) + 1) for n in (pair, 2003 - rare - pair))
            one = log_comb(4, rare) + log_comb(2000, first) + log_comb(2000, pair - first)
            other = np.sort(log_comb(2000, second) + log_comb(2000, 2003 - rare - pair - second))
            below = np.insert(np.cumsum(np.exp(other - other[-1])), 0, 0)
            expected += (np.exp(one + other[-1] - log_comb(8004, 2003)) * below[np.searchsorted(other, limit - one)]).sum()
    assert p_values(spark, {"five levels": cells})["five levels"] == pytest.approx(expected, rel=1e-6)


def test_method_follows_the_expected_counts(spark):
    rows = [("few", g, v) for g, v, n in [("a", "x", 3), ("a", "y", 1), ("b", "x", 1), ("b", "y", 3)] for _ in range(n)]
    rows += [("many", g, v) for g, v, n in [("a", "x", 30), ("a", "y", 10), ("b", "x", 12), ("b", "y", 28)] for _ in range(n)]
    rows += [("one level", "a", "x"), ("one level", "b", "x"), ("one group", "a", "x"), ("one group", "a", "y")]
    found = {r.variable: r for r in contingency_tests(spark.createDataFrame(rows, "variable string, group string, value string"), "a", "b").collect()}
    assert {v: r.method for v, r in found.items()} == {"few": "fisher", "many": "chi_square", "one level": "fisher", "one group": "fisher"}
    assert found["few"].p_value == pytest.approx(34 / 70) and found["few"].significant is False and found["many"].significant is True
    assert found["one level"].p_value is None and found["one group"].p_value is None
