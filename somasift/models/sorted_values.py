"""Scan one partition of the sorted feature values for split thresholds.

A series is one feature within one subset of rows. This module depends only on NumPy and PyArrow
and is pickled by value, so the library does not need to be installed on executors.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Impurities within this tolerance are tied. Ties are broken by the lowest threshold.
IMPURITY_TOLERANCE = 1e-12

CHUNK_SCHEMA = """task long, series long, n_before long, somatic_before long, previous double,
                  n long, somatic long, highest double, n_values long, packed binary"""

_VALUE_DTYPE = np.dtype([("value", "<f8"), ("n", "<i8"), ("somatic", "<i8")])


class RunningTotal(NamedTuple):
    """Cumulative total and somatic row counts of a series, up to and including `value`."""

    n: int = 0
    somatic: int = 0
    value: float = np.nan


class RowRange(NamedTuple):
    """The rows `[start, end)` of a series, with the cumulative somatic count before each offset."""

    series: int
    group_no: int
    start: int
    end: int
    somatic_start: int
    somatic_end: int

    @property
    def n_rows(self) -> int:
        return self.end - self.start

    @property
    def n_somatic(self) -> int:
        return self.somatic_end - self.somatic_start


class SplitCandidates(NamedTuple):
    """Thresholds just below consecutive values of a series, with the row counts below each one.

    `end` is the cumulative row count through the last of these values.
    """

    series: int
    end: int
    threshold: np.ndarray
    n: np.ndarray
    somatic: np.ndarray


class SplitProposal(NamedTuple):
    """The lowest threshold that may be optimal for a group. `least` is the minimum impurity seen."""

    n: int
    somatic: int
    threshold: float
    impurity: float
    least: float


def pack_chunks(
    batches: Iterable[pa.RecordBatch], n_features: int, n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Pack sorted value counts into one row per series and batch, with the partition's prior total."""
    totals: dict[int, RunningTotal] = {}
    for task, series_ids, value_counts in _iter_part_counts(
        batches, n_features, n_parts
    ):
        chunks = []
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(series_ids)) + 1, len(series_ids)]
        ):
            counts = value_counts[start:end]
            series = int(series_ids[start])
            offset = totals.get(series, RunningTotal())
            n = counts.n.sum()
            somatic = counts.somatic.sum()
            max_value = counts.value[-1]
            chunks.append(
                (
                    task,
                    series,
                    *offset,
                    n,
                    somatic,
                    max_value,
                    len(counts),
                    counts.tobytes(),
                )
            )
            totals[series] = RunningTotal(
                offset.n + n, offset.somatic + somatic, max_value
            )
        yield from to_record_batches(chunks, CHUNK_SCHEMA)


def _iter_part_counts(
    batches: Iterable[pa.RecordBatch], n_features: int, n_parts: int
) -> Iterator[tuple]:
    """Yield the task ID, series IDs and nonzero value counts for each batch and row subset."""
    for batch in batches:
        feature_indices = np.asarray(batch["place"])
        task = batch["task"][0].as_py()
        for part in range(n_parts):
            columns = [
                np.asarray(batch[name])
                for name in ("value", f"n_{part}", f"somatic_{part}")
            ]
            if (nonzero_indices := np.flatnonzero(columns[1])).size:
                value_counts = np.rec.fromarrays(
                    [column[nonzero_indices] for column in columns], _VALUE_DTYPE
                )
                yield task, part * n_features + feature_indices[
                    nonzero_indices
                ], value_counts


def unpack_chunks(
    batches: Iterable[pa.RecordBatch], starts: Mapping[tuple[int, int], RunningTotal]
) -> Iterator[SplitCandidates]:
    """Yield each chunk's split candidates. `starts` maps (series, task) to the earlier tasks' total."""
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        counts = np.frombuffer(chunk["packed"], _VALUE_DTYPE)
        offset = starts[chunk["series"], chunk["task"]]
        values = counts["value"]
        prev_values = np.append(
            chunk["previous"] if chunk["n_before"] else offset.value, values[:-1]
        )
        # Halve first to avoid overflow. Adjacent doubles have no midpoint, so use the lower value.
        midpoints = prev_values / 2 + values / 2
        yield SplitCandidates(
            chunk["series"],
            offset.n + chunk["n_before"] + chunk["n"],
            np.where(midpoints < values, midpoints, prev_values),
            offset.n + chunk["n_before"] + counts["n"].cumsum() - counts["n"],
            offset.somatic
            + chunk["somatic_before"]
            + counts["somatic"].cumsum()
            - counts["somatic"],
        )


def best_offers(
    chunks: Iterable[SplitCandidates],
    groups: Mapping[int, Sequence[tuple[RowRange, float]]],
) -> list[tuple]:
    """Return the series, group number and `SplitProposal` fields for groups overlapping the chunks.

    `groups` maps each series to its groups, each with its minimum impurity (infinity if unknown).
    """
    proposals: dict[tuple[int, int], SplitProposal] = {}
    for series, _, *columns in chunks:
        for group, known_min in groups.get(series, ()):
            group_slice = slice(*columns[1].searchsorted([group.start + 1, group.end]))
            threshold, n, somatic = (column[group_slice] for column in columns)
            child_counts = (
                (n - group.start, somatic - group.somatic_start),
                (group.end - n, group.somatic_end - somatic),
            )
            impurity = (
                2
                * sum(
                    n_somatic * (1 - n_somatic / n_rows)
                    for n_rows, n_somatic in child_counts
                )
                / group.n_rows
            )
            min_impurity = impurity.min(initial=known_min)
            for idx in np.flatnonzero(impurity <= min_impurity + IMPURITY_TOLERANCE)[
                :1
            ]:
                proposal = SplitProposal(
                    n[idx], somatic[idx], threshold[idx], impurity[idx], min_impurity
                )
                proposals[group[:2]] = merge_proposals(
                    proposal, proposals.get(group[:2], proposal)
                )
    return [(*key, *proposal) for key, proposal in proposals.items()]


def merge_proposals(first: SplitProposal, second: SplitProposal) -> SplitProposal:
    """Keep the lower-threshold proposal unless none of the candidates it covers ties with the best.

    No threshold tied for minimum impurity lies below the result, but the result itself may not tie.
    """
    lower, higher = sorted([first, second])
    min_impurity = min(first.least, second.least)
    return (
        lower if lower.least <= min_impurity + IMPURITY_TOLERANCE else higher
    )._replace(least=min_impurity)


def bin_borders(
    chunks: Iterable[SplitCandidates], sizes: Mapping[int, tuple[int, int]], n_bins: int
) -> list[tuple[int, float]]:
    """Return (series, threshold) for the bin edge just below each exact quantile.

    `sizes` maps each series to its row count and distinct value count. A series with at most
    `n_bins` distinct values keeps all of its candidate thresholds.
    """
    bin_edges = []
    for series, end, threshold, n, _ in chunks:
        n_rows, n_distinct = sizes[series]
        indices = np.arange(len(n))
        if n_distinct > n_bins:
            ranks = np.arange(1, n_bins) * n_rows // n_bins
            indices = np.unique(
                n.searchsorted(ranks[(n[0] <= ranks) & (ranks < end)], "right") - 1
            )
        bin_edges += [(series, edge) for edge in threshold[indices[n[indices] > 0]]]
    return bin_edges


def to_record_batches(rows: Sequence[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    if rows:
        names = [field.split()[0] for field in schema.split(",")]
        yield pa.record_batch(list(map(pa.array, zip(*rows))), names)
