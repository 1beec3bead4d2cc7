"""Upper tail of the Poisson distribution, accurate even for very small probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from somasift.functions.beta import NEGLIGIBLE_LOG_RATIO, log_factorial


def poisson_upper_tail(count: str, mean: str) -> Column:
    """Return P(X >= `count`) for a Poisson distribution with the given `mean`.

    The smaller of the two tails is summed from its largest term outwards. The terms decay at least
    as fast as a Gaussian, so the cost is O(sqrt(count)).
    """

    def build_pmf_sql(n: str) -> str:
        return f"exp({n} * ln({mean}) - {mean} - {log_factorial(n)})"

    def build_series_sql(n_terms: str, ratio: str) -> str:
        return f"aggregate(sequence({n_terms}, 0L, -1L), 1D, (later, j) -> 1 + later * {ratio})"

    cutoff = 2 * NEGLIGIBLE_LOG_RATIO
    max_terms = f"bigint(sqrt({cutoff} * {count})) + {cutoff}"
    count_minus_one = f"({count} - 1)"
    upper = build_series_sql(max_terms, f"{mean} / ({count} + 1 + j)")
    lower = build_series_sql(
        f"least({count_minus_one}, {max_terms})", f"({count_minus_one} - j) / {mean}"
    )
    return F.expr(f"""
        CASE WHEN {count} <= 0 THEN 1D
             WHEN {mean} <= 0 THEN 0D
             WHEN {count} > {mean} THEN {build_pmf_sql(count)} * {upper}
             ELSE 1 - {build_pmf_sql(count_minus_one)} * {lower} END""")
