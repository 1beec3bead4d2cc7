"""Find the exact thresholds at which a single feature best separates the classes.

The distinct values of all features are counted and globally sorted once. Every group produced by
splitting is a contiguous range in that order, so the counts on both sides of each candidate are
differences of running totals. Each level of splits then takes one scan and no further shuffle.

Only one row per task and split is collected, regardless of the row count or cardinality.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.config import MAX_SPLIT_LEVELS
from somasift.errors import ConfigError, InputError
from somasift.models import sorted_values
from somasift.models.sorted_values import (
    IMPURITY_TOLERANCE,
    RowRange,
    SplitProposal,
    RunningTotal,
    merge_proposals,
)
from somasift.session import run_concurrently
from somasift.sources.scratch import materialize, stage_scratch
from somasift.sources.tables import literal_rows

# Ascending cut points per feature. A value equal to a cut point falls in the lower bin.
Cuts = dict[str, list[float]]

_PROPOSAL_SCHEMA = """series long, group_no long, n long, somatic long,
             threshold double, impurity double, least double"""

cloudpickle.register_pickle_by_value(sorted_values)


class _Split(NamedTuple):
    threshold: float
    below: RowRange
    above: RowRange


@stage_scratch()
def find_split_thresholds(
    rows: DataFrame, features: Sequence[str], label: str, n_levels: int = 5
) -> DataFrame:
    """Recursively split each feature to minimize Gini impurity, up to `n_levels` deep.

    Group 1 holds all rows with both a label and a value. Splitting group `k` produces group `2k`
    below the threshold and `2k + 1` above it. Groups with a single label or value are not split.
    Each output row has a `feature`, `group_no` and `threshold` (the midpoint of two adjacent
    values), plus the total and somatic row counts on each side.
    """
    splits = _ThresholdSearch(rows, features, label, ["true"]).best_splits(n_levels)
    return literal_rows(
        rows.sparkSession,
        """feature string, group_no int, threshold double, n_below bigint, n_above bigint,
           somatic_below bigint, somatic_above bigint""",
        (
            (features[below.series], below.group_no // 2, threshold)
            + (below.n_rows, above.n_rows, below.n_somatic, above.n_somatic)
            for threshold, below, above in splits
        ),
    )


@stage_scratch()
def choose_cuts(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    parts: Sequence[str],
    n_levels: int,
    n_bins: int,
) -> list[Cuts]:
    """Return cut points for forests: the best thresholds plus the edges of `n_bins` quantile bins.

    Each entry in `parts` is a SQL predicate selecting a subset of rows. A subset's cut points are
    computed from its own rows and labels only.
    """
    search = _ThresholdSearch(rows, features, label, parts)
    splits, bin_edges = run_concurrently(
        rows.sparkSession,
        lambda: search.best_splits(n_levels),
        lambda: search.bin_borders(n_bins),
    )
    cuts_by_part: list[Cuts] = [{name: [] for name in features} for _ in parts]
    for series, threshold in sorted(
        {*bin_edges, *((s.below.series, s.threshold) for s in splits)}
    ):
        part, feature_idx = divmod(series, len(features))
        cuts_by_part[part][features[feature_idx]].append(threshold)
    return cuts_by_part


def collect_cuts(thresholds: DataFrame) -> Cuts:
    """Collect each feature's sorted, distinct cut points from `find_split_thresholds` output."""
    cuts_by_feature = thresholds.groupBy("feature").agg(
        F.expr("sort_array(collect_set(threshold))")
    )
    return dict(map(tuple, cuts_by_feature.collect()))


class _ThresholdSearch:
    """Search sorted value counts per feature and row subset, materialized as packed chunks."""

    def __init__(
        self, rows: DataFrame, features: Sequence[str], label: str, parts: Sequence[str]
    ) -> None:
        if missing_columns := [
            name for name in (*features, label) if name not in rows.columns
        ]:
            raise InputError(f"the columns {', '.join(missing_columns)} are absent")
        sorted_counts = _value_counts(rows, features, label, parts).orderBy(
            "place", "value"
        )
        with_partition_id = sorted_counts.withColumn("task", F.spark_partition_id())
        pack_fn = partial(
            sorted_values.pack_chunks, n_features=len(features), n_parts=len(parts)
        )
        self._chunks = materialize(
            with_partition_id.mapInArrow(pack_fn, sorted_values.CHUNK_SCHEMA)
        )

        agg_exprs = map(
            F.expr, ("sum(n)", "sum(somatic)", "max(highest)", "sum(n_values)")
        )
        task_totals = self._chunks.groupBy("series", "task").agg(*agg_exprs).collect()
        self._starts = {}
        self._totals = defaultdict(RunningTotal)
        self._n_values = Counter()
        for series, task, n, somatic, max_value, n_distinct in sorted(task_totals):
            offset = self._starts[series, task] = self._totals[series]
            self._totals[series] = RunningTotal(
                offset.n + n, offset.somatic + somatic, max_value
            )
            self._n_values[series] += n_distinct

    def best_splits(self, n_levels: int) -> list[_Split]:
        if not 0 <= n_levels <= MAX_SPLIT_LEVELS:
            raise ConfigError(
                f"the levels must be 0 to {MAX_SPLIT_LEVELS}, not {n_levels}"
            )

        def select_splittable(groups: Iterable[RowRange]) -> dict[RowRange, float]:
            impure_groups = (
                group for group in groups if 0 < group.n_somatic < group.n_rows
            )
            return {
                group: math.inf
                for group in impure_groups
                if group.group_no < 1 << n_levels
            }

        roots = (
            RowRange(series, 1, 0, total.n, 0, total.somatic)
            for series, total in self._totals.items()
        )
        pending, splits = select_splittable(roots), []
        while pending:
            proposals, pending = self._offers(pending), {}
            for group, (
                offset,
                somatic,
                threshold,
                impurity,
                min_impurity,
            ) in proposals.items():
                if impurity > min_impurity + IMPURITY_TOLERANCE:
                    # A near tie between two tasks is resolved in the next scan.
                    pending[group] = min_impurity
                    continue
                child_no = 2 * group.group_no
                below = group._replace(
                    group_no=child_no, end=offset, somatic_end=somatic
                )
                above = group._replace(
                    group_no=child_no + 1, start=offset, somatic_start=somatic
                )
                splits.append(_Split(threshold, below, above))
                pending |= select_splittable([below, above])
        return splits

    def bin_borders(self, n_bins: int) -> list[tuple[int, float]]:
        sizes = {
            series: (total.n, self._n_values[series])
            for series, total in self._totals.items()
        }
        search_fn = partial(sorted_values.bin_borders, sizes=sizes, n_bins=n_bins)
        return self._scan(search_fn, "series long, threshold double")

    def _offers(self, pending: dict[RowRange, float]) -> dict[RowRange, SplitProposal]:
        groups_by_series = defaultdict(list)
        groups_by_key = {g[:2]: g for g in pending}
        proposals = {}
        for group, min_impurity in pending.items():
            groups_by_series[group.series].append((group, min_impurity))
        for row in self._scan(
            partial(sorted_values.best_offers, groups=groups_by_series),
            _PROPOSAL_SCHEMA,
        ):
            group = groups_by_key[row[:2]]
            proposal = SplitProposal(*row[2:])
            proposals[group] = merge_proposals(proposal, proposals.get(group, proposal))
        return proposals

    def _scan(
        self, search_fn: Callable[[Iterable], list[tuple]], schema: str
    ) -> list[tuple]:
        """Apply `search_fn` to each partition's split candidates and collect the results."""
        starts = self._starts

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = search_fn(sorted_values.unpack_chunks(batches, starts))
            return sorted_values.to_record_batches(results, schema)

        return list(
            map(tuple, self._chunks.mapInArrow(scan_partition, schema).collect())
        )


def _value_counts(
    rows: DataFrame, features: Sequence[str], label: str, parts: Sequence[str]
) -> DataFrame:
    """Count values for all row subsets at once, aggregating before the shuffle to avoid hot keys.

    Each feature value has one row with count columns per subset, so overlapping subsets add no
    rows to the sort.
    """
    # Adding zero normalizes -0.0 to 0.0.
    value_exprs = ", ".join(f"double(`{name}`) + 0D" for name in features)
    unpivoted = rows.filter(f"`{label}` IN (0, 1)").selectExpr(
        f"`{label}` = 1 AS is_somatic",
        *(f"({condition}) AS in_{part}" for part, condition in enumerate(parts)),
        f"posexplode(array({value_exprs})) AS (place, value)",
    )
    count_exprs = (
        F.expr(f"count_if(in_{part} AND {predicate}) AS {name}_{part}")
        for part in range(len(parts))
        for name, predicate in (("n", "true"), ("somatic", "is_somatic"))
    )
    grouped = unpivoted.filter("value IS NOT NULL AND NOT isnan(value)").groupBy(
        "place", "value"
    )
    return grouped.agg(*count_exprs)
