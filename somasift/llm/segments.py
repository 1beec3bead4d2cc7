"""Find all maximal scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A span that starts and ends on a positive score, with the prefix sums before and after it."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side.
    Uses the linear-time algorithm of Ruzzo and Tompa (1999). Ties go to the shorter segment.
    """
    prefix_sums = np.append(0.0, scores.cumsum())
    positions = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one that starts at a lower prefix sum.
    predecessors: list[int] = []
    for position, sum_before, sum_after in zip(
        positions.tolist(),
        prefix_sums[positions].tolist(),
        prefix_sums[positions + 1].tolist(),
    ):
        current = Segment(position, position, sum_before, sum_after)
        prev_idx = len(segments) - 1
        while prev_idx >= 0:
            if segments[prev_idx].before >= current.before:
                prev_idx = predecessors[prev_idx]
            elif segments[prev_idx].after < current.after:
                current = segments[prev_idx]._replace(last=position, after=sum_after)
                merge_idx = prev_idx
                prev_idx = predecessors[prev_idx]
                del segments[merge_idx:], predecessors[merge_idx:]
            else:
                break
        segments.append(current)
        predecessors.append(prev_idx)
    return segments


@dataclass(frozen=True)
class ExtremeValues:
    """Gumbel distribution of the top segment score in non-toxic text (Karlin and Altschul, 1990).

    Segments occur at `rate` per token, and their scores are exponential with rate `decay`.
    """

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fit(cls, n_tokens: int, n_segments: int, total_score: float) -> "ExtremeValues":
        """Fit by maximum likelihood, with add-one smoothing so the estimate is always defined."""
        return cls(
            (n_segments + 1) / (n_tokens + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprises(self, scores: Sequence[float], n_tokens: int) -> np.ndarray:
        """Return the negative log probability that a text of this length reaches each score."""
        log_expected = np.log(self.rate * max(n_tokens, 1)) - self.decay * np.asarray(
            scores, float
        )
        # Below this bound, the probability equals the expected count to double precision.
        clipped = np.maximum(log_expected, -40.0)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
