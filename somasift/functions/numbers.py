"""Strict numeric parsing and safe division.

A plain cast also accepts whitespace, `Infinity` and `1d`. In a variant file these indicate
malformed data, so values are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
}


def parse_number(column: str, data_type: str = "double") -> Column:
    """Parse a string as a `bigint` or `double`, returning null if it is malformed."""
    is_number = rf"{column} RLIKE r'\A{NUMBER_PATTERNS[data_type]}\z'"
    return F.expr(f"CASE WHEN {is_number} THEN try_cast({column} AS {data_type}) END")


def all_numeric(fields: str, data_type: str = "double") -> Column:
    """Check whether an array of one line's fields has only nulls or valid `data_type` values."""
    return F.expr(
        rf"concat_ws('\n', '', {fields}) RLIKE r'\A(\n{NUMBER_PATTERNS[data_type]})*\z'"
    )


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return F.expr(f"nanvl({column}, NULL)")


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either value is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")
