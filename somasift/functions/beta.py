"""Beta distribution of an allele fraction, given integer read counts.

With `alt` and `ref` reads, the fraction follows Beta(alt + 1, ref + 1). Its CDF at x is the
probability of more than `alt` successes in `alt + ref + 1` trials with success probability x.
This binomial tail is summed from its largest term outwards and truncated once the terms fall below
double precision. The cost is at most O(sqrt(read depth)), and very small results retain their
relative accuracy. String arguments are names of double columns.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EXACT_FACTORIAL = 20

# Terms this far below the first, on a natural log scale, cannot change a double-precision sum.
NEGLIGIBLE_LOG_RATIO = 40


def log_beta_scale(alt: str, ref: str) -> Column:
    """Compute ln((alt + ref + 1)! / (alt! ref!)), which `beta_cdf` reuses across values of x."""
    trials = f"({alt} + {ref} + 1)"
    return F.expr(
        f"{log_factorial(trials)} - {log_factorial(alt)} - {log_factorial(ref)}"
    )


def beta_cdf(x: float, alt: str, ref: str, log_scale: str) -> Column:
    """Return the probability that the allele fraction is at most `x`, or null if a count is null.

    `log_scale` is the name of a column containing `log_beta_scale(alt, ref)`.
    """
    if not 0 < x < 1:
        return F.expr(f"CASE WHEN {log_scale} IS NOT NULL THEN {int(x >= 1)}D END")
    return F.expr(f"""
        CASE WHEN {log_scale} IS NULL THEN NULL
             WHEN {alt} = 0 THEN -expm1(({ref} + 1) * {math.log1p(-x)!r}D)
             WHEN {alt} + 1 > ({alt} + {ref} + 2) * {x!r}D THEN {_binomial_tail_sql(x, alt, ref, log_scale)}
             ELSE 1 - {_binomial_tail_sql(1 - x, ref, alt, log_scale)} END""")


def _binomial_tail_sql(
    probability: float, successes: str, failures: str, log_scale: str
) -> str:
    """Build SQL for P(X > `successes`), assuming that tail lies beyond the mode."""
    odds = f"{probability / (1 - probability)!r}D"
    first_term = f"""
        exp({log_scale} + ({successes} + 1) * {math.log(probability)!r}D
            + {failures} * {math.log1p(-probability)!r}D) / ({successes} + 1)"""
    # Relative to the first term, term j is bounded by both (first ratio)^j and
    # exp(-j(j-1) / (2 * failures)).
    n_terms = f"""
        bigint(least(
            {failures},
            sqrt({2 * NEGLIGIBLE_LOG_RATIO} * {failures}),
            try_divide({NEGLIGIBLE_LOG_RATIO}, -ln({odds} * {failures} / ({successes} + 2)))))"""
    return f"""
        {first_term} * aggregate(
            sequence({n_terms}, 0L, -1L), 1D,
            (later, j) -> 1 + later * {odds} * ({failures} - j) / ({successes} + 2 + j))"""


def log_factorial(n: str) -> str:
    """Build SQL for ln(n!): exact while n! fits in a bigint, otherwise using Stirling's series."""
    return f"""
        CASE WHEN {n} <= {MAX_EXACT_FACTORIAL} THEN ln(factorial(int({n})))
             ELSE ({n} + 0.5D) * ln({n}) - {n} + ln(2 * pi()) / 2 + 1 / (12 * {n})
                  - pow({n}, -3) / 360 + pow({n}, -5) / 1260 - pow({n}, -7) / 1680 END"""
