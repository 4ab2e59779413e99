import pytest

from cohortline.functions.distributions import chi2_upper, rank_sum_exact_p, two_sided_normal_p


def test_chi_square_tails():
    assert chi2_upper(16.792941, 1) == pytest.approx(4.1688e-05, rel=1e-3)
    assert chi2_upper(5.333333, 1) == pytest.approx(0.020921, rel=1e-4)
    assert chi2_upper(0.0, 3) == 1.0


def test_normal_tail():
    assert two_sided_normal_p(1.959963984540054) == pytest.approx(0.05, rel=1e-9)


def test_rank_sum_exact():
    # 1, 2, 3 against 4, 5, 6: W = 0, exact p = 0.1
    assert rank_sum_exact_p(0, 3, 3) == pytest.approx(0.1)
    assert rank_sum_exact_p(9, 3, 3) == pytest.approx(0.1)
