"""Test the gene report's statistics against a brute-force Python reference implementation."""

import math
import random
from decimal import Decimal
from itertools import product

import pytest
from somasift.functions.poisson import poisson_upper_tail
from tests.support import make_df

CALLS_SCHEMA = "chrom string, pos bigint, ref string, alt string"


def poisson_tail(count: int, mean: float) -> float:
    if not count or not mean:
        return float(not count)
    term, total = Decimal(-mean).exp(), Decimal(0)
    for n in range(1, count + 2 * int(mean) + 200):
        term *= Decimal(mean) / n
        total += term * (n >= count)
    return float(total)


def test_poisson_upper_tail_is_accurate_across_magnitudes(spark):
    cases = list(
        product([0, 1, 2, 21, 150, 5000], [0.0, 1e-3, 1.0, 20.5, 150.0, 4900.0, 5100.0])
    )
    cases_df = make_df(spark, "n long, mean double", cases)
    for count, mean, probability in cases_df.select(
        "*", poisson_upper_tail("n", "mean")
    ).collect():
        assert probability == pytest.approx(
            poisson_tail(count, mean), rel=1e-9, abs=1e-300
        )
