"""Tests for sigma clipping."""

import pytest

from degreewatch.operators.clipping import clip_outliers
from tests.builders import make_df, collect_sorted_rows


def test_clipping_is_exact_at_threshold_and_iterates_to_convergence(spark):
    temperatures = {
        "at three deviations": [2**31 - 2] * 9 + [2**31 - 1],
        "just beyond": [2**31 - 2] * 10 + [2**31 - 1],
        "nine clips": [0] * 50 + [10**power for power in range(9)],
        "single": [-5],
    }
    rows = [(key, value) for key, values in temperatures.items() for value in values]
    assert collect_sorted_rows(
        clip_outliers(make_df(spark, rows, "record_key STRING, temperature INT"), 3)
    ) == [
        ("at three deviations", 10, 0, 0, 2**31 - 1.9, pytest.approx(0.3)),
        ("just beyond", 10, 1, 1, 2**31 - 2, 0),
        ("nine clips", 50, 9, 9, 0, 0),
        ("single", 1, 0, 0, -5, 0),
    ]
