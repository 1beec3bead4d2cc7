"""Global sorting, row numbers and running totals without moving all rows to a single partition.

Rows are range-partitioned and sorted. Per-partition totals, one row per partition, then give the
starting offset of each subsequent partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.functions.contigs import contig_number
from somasift.operators.joins import join_lookup
from somasift.sources.scratch import materialize

Order = Sequence[Column | str]

# Spark pads part file numbers to five digits; a sixth would break their lexicographic order.
MAX_ORDERED_FILES = 100_000

# `monotonically_increasing_id` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33
_PARTITION_ID = f"int(shiftright(_place, {_ROW_BITS}))"
_ROW_IN_PARTITION = f"(_place & {(1 << _ROW_BITS) - 1}L)"

_MERGE_TEMPLATES = {
    "sum": "nvl({}, 0) + nvl({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def sort_for_files(df: DataFrame, sort_keys: Order) -> DataFrame:
    """Sort so that reading the output files in name order yields rows ordered by `sort_keys`."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_ORDERED_FILES
    ):
        return df.orderBy(*sort_keys)
    return df.repartitionByRange(MAX_ORDERED_FILES, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def sort_genomic(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Sort by contig and position. A row hash as the last key spreads skewed loci across files."""
    return sort_for_files(
        df, [contig_number(), "pos", *tiebreakers, F.xxhash64(*df.columns)]
    )


def with_row_number(df: DataFrame, sort_keys: Order, output_col: str) -> DataFrame:
    """Add a zero-based global row number. `sort_keys` must be unique per row."""
    sorted_df = _materialize_sorted(df, sort_keys)
    (offset,) = _partition_offsets(sorted_df, ["1"])
    return sorted_df.selectExpr(
        *df.columns, f"{offset} + {_ROW_IN_PARTITION} AS {output_col}"
    )


def with_running_totals(
    df: DataFrame, sort_keys: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add a running total, excluding the current row, for each integer expression in `totals`.

    `sort_keys` must be unique per row.
    """
    sorted_df = _materialize_sorted(df, sort_keys)
    offsets = _partition_offsets(sorted_df, list(totals.values()))
    window = (
        f"OVER (PARTITION BY {_PARTITION_ID} ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    )
    return sorted_df.selectExpr(
        *df.columns,
        *(
            f"{offset} + sum({expr}) {window} - ({expr}) AS {name}"
            for offset, (name, expr) in zip(offsets, totals.items())
        ),
    )


def aggregate_preceding_rows(
    df: DataFrame, sort_keys: Order, aggregates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a `sum`, `min` or `max` over all preceding rows for each entry in `aggregates`.

    For the first row, `sum` is 0 and `min` and `max` are null. `sort_keys` must be unique per row.
    """
    sorted_df = _materialize_sorted(df, sort_keys).withColumn(
        "_partition", F.expr(_PARTITION_ID)
    )
    totals = (
        F.expr(f"{func}({expr}) AS _{name}")
        for name, (func, expr) in aggregates.items()
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets, columns = [], []
    for name, (func, expr) in aggregates.items():
        offsets.append(f"{func}(_{name}) OVER (ORDER BY _partition {frame}) AS _{name}")
        local_agg = (
            f"{func}({expr}) OVER (PARTITION BY _partition ORDER BY _place {frame})"
        )
        columns.append(
            f"{_MERGE_TEMPLATES[func].format(f'_{name}', local_agg)} AS {name}"
        )
    # Small enough to broadcast: one row per partition.
    offsets_df = (
        sorted_df.groupBy("_partition").agg(*totals).selectExpr("_partition", *offsets)
    )
    return sorted_df.join(F.broadcast(offsets_df), "_partition").selectExpr(
        *df.columns, *columns
    )


def rank_genomic(calls: DataFrame) -> DataFrame:
    """Add `chrom_no`, and the 1-based genomic rank (`call_rank`) and dense rank (`locus_rank`)."""
    with_chrom_no = calls.withColumn("chrom_no", contig_number())
    locus_key = ["chrom_no", "pos"]
    loci = with_chrom_no.groupBy(*locus_key).agg(F.expr("count(*) AS n_calls"))
    totals = with_running_totals(
        loci, locus_key, {"calls_before": "n_calls", "loci_before": "1"}
    )
    ranks = totals.selectExpr(
        *locus_key, "calls_before + 1 AS call_rank", "loci_before + 1 AS locus_rank"
    )
    ranked = join_lookup(with_chrom_no, ranks, locus_key, scout=with_chrom_no)
    return ranked.select(*with_chrom_no.columns, "call_rank", "locus_rank")


def _materialize_sorted(df: DataFrame, sort_keys: Order) -> DataFrame:
    """Sort and materialize, since Spark resamples range boundaries whenever a sort is recomputed."""
    return materialize(
        df.orderBy(*sort_keys).withColumn("_place", F.monotonically_increasing_id())
    )


def _partition_offsets(df: DataFrame, exprs: Sequence[str]) -> list[str]:
    """Return, for each of `exprs`, a SQL expression for its sum over all preceding partitions."""
    if len(df.inputFiles()) <= 1:
        return ["0L"] * len(exprs)
    sums = [F.expr(f"sum({expr})") for expr in exprs]
    totals = {
        row[0]: row[1:]
        for row in df.groupBy(F.expr(_PARTITION_ID)).agg(*sums).collect()
    }
    zeros = (0,) * len(exprs)
    ordered = [
        totals.get(partition, zeros) for partition in range(max(totals, default=0) + 1)
    ]
    prefix_sums = (accumulate(column, initial=0) for column in zip(*ordered))
    return [
        f"array({', '.join(f'{n}L' for n in offsets)})[{_PARTITION_ID}]"
        for offsets in prefix_sums
    ]
