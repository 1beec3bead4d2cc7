"""Audit how many documents each filter removes under every possible filter order.

No order is actually executed. Each task pre-aggregates its documents' survival bitmasks into 32
counts per part and label, so a part with most of the corpus shuffles no more data than a small one.
Every audit metric is derived from differences between those counts.
"""

import json
import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.arrays import list_column, columns_to_numpy
from somasift.llm.corpus import sanitize_text
from somasift.llm.survival_words import (
    MAX_FILTERS,
    positional_popcounts,
    survival_bitmask,
)
from somasift.llm.tasks import Batches, map_batches

MAX_LABELS = 30

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, own: int, earlier: int>>"


def count_survivors_by_subset(
    filter_results: DataFrame,
    filters: Sequence[str],
    part_col: str,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Count `survivors` and `labelled` survivors for each `part` and filter `subset`.

    `filter_results` has one row per document. `filters` names boolean columns that are true on
    failure, and bit `i` of a subset represents the `i`-th filter. `labels` also names boolean
    columns, and `labelled` has one count per label. Null flags are treated as false, and a null
    `part_col` value as an empty string. Duplicate rows are all counted, other columns are ignored,
    and empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or len(labels) > MAX_LABELS:
        raise ConfigError(
            f"an audit takes 1 to {MAX_FILTERS} filters and {MAX_LABELS} labels"
        )
    n_subsets = 1 << len(filters)
    n_labels = len(labels)

    def count_survivors(batches: Batches) -> Batches:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            label_bits, bitmasks = columns_to_numpy(batch, "label_bits", "word")
            keys = parts.indices.to_numpy().astype(np.int64) << n_labels | label_bits
            _, first_rows, group_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
            counts = positional_popcounts(group_ids, bitmasks, len(first_rows))[
                :, :n_subsets
            ]
            count_lists = list_column(
                counts.ravel(), np.arange(0, counts.size + 1, n_subsets)
            )
            yield batch.drop_columns("word").take(first_rows).append_column(
                "counts", count_lists
            )

    label_masks = (
        F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(labels)
    )
    encoded = filter_results.select(
        sanitize_text(part_col).alias("part"),
        sum(label_masks, F.lit(0)).alias("label_bits"),
        survival_bitmask([F.col(name) for name in filters]).alias("word"),
    )
    partial_counts = map_batches(
        encoded, count_survivors, "part string, label_bits int, counts array<long>"
    )
    label_sums = ", ".join(f"sum(n * getbit(label_bits, {i}))" for i in range(n_labels))
    return (
        partial_counts.selectExpr(
            "part", "label_bits", "posexplode(counts) AS (subset, n)"
        )
        .groupBy("part", "subset")
        .agg(
            F.expr("sum(n) AS survivors"),
            F.expr(f"array({label_sums})").cast("array<long>"),
        )
        .toDF("part", "subset", "survivors", "labelled")
    )


def audit_filters(
    filter_results: DataFrame,
    filters: Sequence[str],
    part_col: str,
    labels: Sequence[str] = (),
    separator: str = ",",
) -> DataFrame:
    """Return the following document counts for each `part`, `filter_order` and 1-based `step`.

    kept            remaining after the step
    removed         removed by the step
    redundant       fail the step's filter, but were removed by an earlier step
    unique_fails    fail only the step's filter
    <label>_lost    removed by the step, and have the label
    shapley         removed by the step's filter, summed over all orders

    The last column, `filter`, names the step's filter. `filter_order` is the filter names joined by
    `separator`. See `count_survivors_by_subset` for the other arguments and edge cases.
    """
    n_filters = len(filters)
    full_mask = (1 << n_filters) - 1
    # The collected list is bounded: a part has at most 32 subsets.
    by_subset = F.expr(
        "sort_array(collect_list(struct(subset, survivors, labelled))) AS table"
    )
    part_counts = (
        count_survivors_by_subset(filter_results, filters, part_col, labels)
        .groupBy("part")
        .agg(by_subset)
    )
    steps = F.inline(
        F.from_json(
            F.lit(json.dumps(list(_enumerate_steps(filters, separator)))), _STEPS_SCHEMA
        )
    )

    def build_removed_sql(subset: object, count_field: str = "survivors") -> str:
        return (
            f"(table[{subset}].{count_field} - table[({subset}) | own].{count_field})"
        )

    # Shapley weights: the number of orders in which exactly a given set of k filters precedes
    # another. The full set gets weight 0, as there is nothing left to remove.
    n_orders = [
        math.factorial(k) * math.factorial(n_filters - 1 - k) for k in range(n_filters)
    ]
    shapley_term = f"array{(*n_orders, 0)}[bit_count(s)] * {build_removed_sql('s')}"
    return part_counts.select("*", steps).selectExpr(
        "part",
        "filter_order",
        "step",
        "table[earlier | own].survivors AS kept",
        f"{build_removed_sql('earlier')} AS removed",
        f"{build_removed_sql(0)} - {build_removed_sql('earlier')} AS redundant",
        f"{build_removed_sql(f'{full_mask} - own')} AS unique_fails",
        *(
            f"{build_removed_sql('earlier', f'labelled[{i}]')} AS `{name}_lost`"
            for i, name in enumerate(labels)
        ),
        f"aggregate(sequence(0, {full_mask}), 0L, (total, s) -> total + {shapley_term}) AS shapley",
        "filter",
    )


def _enumerate_steps(filters: Sequence[str], separator: str) -> Iterator[dict]:
    """Yield each step of each filter order, with its `own` and `earlier` filters as bitmasks."""
    for order in permutations(range(len(filters))):
        for step, filter_index in enumerate(order):
            yield {
                "filter_order": separator.join(filters[i] for i in order),
                "step": step + 1,
                "filter": filters[filter_index],
                "own": 1 << filter_index,
                "earlier": sum(1 << i for i in order[:step]),
            }
