"""Parsing of the VCF INFO field: `KEY=value` entries and bare flags, separated by `;`.

Keys may be duplicated and the field can be many kilobytes long, so lookups search for the requested
key instead of building a map of all entries. Arguments are SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def info_value(key: str, info: str = "info") -> Column:
    """Return the first value for `key`, which may be empty, or null if there is none."""
    entries = f"concat(';', {info})"
    marker = f"concat(';', {key}, '=')"
    remainder = (
        f"substring_index(substring_index({entries}, {marker}, 2), {marker}, -1)"
    )
    return F.expr(
        f"CASE WHEN contains({entries}, {marker}) THEN substring_index({remainder}, ';', 1) END"
    )


def info_keys(info: str = "info") -> Column:
    """Return the distinct keys, including flags. Null and `.` produce an empty array."""
    entries = f"coalesce(nullif({info}, '.'), '')"
    return F.expr(
        f"array_distinct(regexp_extract_all({entries}, '(?:^|;)(?=[^;])([^;=]*)', 1))"
    )


def list_item(items: str, index: str) -> Column:
    """Return the item at a 1-based `index` in a comma-separated list, or null if out of range."""
    return F.expr(f"get(split({items}, ','), int({index}) - 1)")
