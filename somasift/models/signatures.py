"""Fit mutational signatures, modelling per-sample substitution counts as mixtures of shared spectra.

This is non-negative matrix factorisation (NMF) under the Kullback-Leibler (KL) divergence. Each
iteration sends the signatures, 96 weights each, to the tasks. The tasks fit exposures for their own
samples and return partial sums of the same small size, which are used to update the signatures.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import CheckError, ConfigError
from somasift.sources.scratch import materialize
from somasift.sources.tables import literal_rows

CHANNEL = ("substitution", "trinucleotide")
CHANNELS = [
    (f"{ref}>{alt}", left + ref + right)
    for ref, alt, left, right in product("CT", "ACGT", "ACGT", "ACGT")
    if ref != alt
]

# The fit has converged once neither factor alone could reduce the divergence by this fraction.
TOLERANCE = 0.009
# The fit fails if it has not converged after this many iterations.
MOST_PASSES = 10_000
# More variant calls need more unaccelerated updates. Momentum is enabled beyond both thresholds.
UNACCELERATED_PASSES = 100
SMALL_CALL_COUNT = 50_000

_EXPOSURE_TOLERANCE = 1e-4
_PERFECT_FIT_TOLERANCE = 1e-6
_MIN_WEIGHT = 1e-12


def fit_signatures(
    counts: DataFrame, n_signatures: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit `weight_k` per channel and `exposure_k` per sample from `n_calls` per sample and channel.

    Each signature's weights sum to 1, and each sample's exposures sum to its call count. Signatures
    are numbered from 1 by descending total exposure. Raises `CheckError` if the fit does not
    converge within `TOLERANCE`.
    """
    if n_signatures < 1:
        raise ConfigError("at least one signature is needed")
    channel_keys = F.lit(["".join(channel) for channel in CHANNELS])
    count_map = F.map_from_entries(
        F.collect_list(F.struct(F.concat(*CHANNEL), "n_calls"))
    )
    sample_counts = counts.groupBy("sample_id").agg(count_map.alias("counts"))
    spectrum = F.transform(
        channel_keys, lambda key: F.coalesce(F.col("counts")[key], F.lit(0))
    )
    spectra = materialize(sample_counts.select("sample_id", spectrum.alias("spectrum")))

    weights = np.random.default_rng(seed).dirichlet(
        np.ones(len(CHANNELS)), n_signatures
    )
    exposure_tol = _EXPOSURE_TOLERANCE
    last_update = weights
    n_momentum_steps = 0
    for iteration in range(MOST_PASSES):
        divergence, neg_grad = _gradient(spectra, weights, exposure_tol)
        attributed_calls = weights * neg_grad
        abs_tol = TOLERANCE * max(divergence, _PERFECT_FIT_TOLERANCE)
        n_calls = attributed_calls.sum()
        # The divergence is convex in each factor, so its tangent bounds the possible improvement.
        improvement_bound = neg_grad.max(axis=1).sum() - n_calls
        # Applying the tighter bound any earlier could stop the fit on its initial plateau.
        if is_slow := iteration >= UNACCELERATED_PASSES and n_calls > SMALL_CALL_COUNT:
            improvement_bound = min(
                improvement_bound,
                _channel_improvement_bound(attributed_calls, neg_grad),
            )
        if iteration and max(improvement_bound, exposure_tol * n_calls) <= abs_tol:
            break
        exposure_tol = min(exposure_tol, abs_tol / max(2 * n_calls, 1))
        prev_weights = weights
        weights = np.where(
            neg_grad.any(axis=0) | ~neg_grad.any(), attributed_calls + _MIN_WEIGHT, 0
        )
        weights /= weights.sum(axis=1, keepdims=True)
        step_ratio = np.clip(weights / np.maximum(last_update, 1e-300), 0.5, 2)
        is_descent = (
            attributed_calls.sum(axis=1)
            @ ((weights - prev_weights) * np.log(step_ratio)).sum(axis=1)
            > 0
        )
        last_update = weights
        n_momentum_steps = n_momentum_steps + 1 if is_slow and is_descent else 0
        if n_momentum_steps:
            weights = weights * step_ratio ** (
                n_momentum_steps / (n_momentum_steps + 3)
            )
            weights /= weights.sum(axis=1, keepdims=True)
    else:
        raise CheckError(
            f"the signatures were still improving after {MOST_PASSES} passes"
        )

    weights = weights[np.argsort(-attributed_calls.sum(axis=1), kind="stable")]
    signature_ids = range(1, n_signatures + 1)
    columns = [
        *(f"{name} string" for name in CHANNEL),
        *(f"weight_{k} double" for k in signature_ids),
    ]
    rows = (
        (*channel, *channel_weights)
        for channel, channel_weights in zip(CHANNELS, weights.T.tolist())
    )
    exposures = _with_exposures(spectra, weights, exposure_tol).selectExpr(
        "sample_id", *(f"exposures[{k - 1}] AS exposure_{k}" for k in signature_ids)
    )
    return literal_rows(counts.sparkSession, ", ".join(columns), rows), exposures


def _channel_improvement_bound(
    attributed_calls: np.ndarray, neg_grad: np.ndarray
) -> float:
    """Bound how much changing the weights could reduce the divergence, using Jensen's inequality.

    The improvement per call in a channel is at most the log of the largest factor by which an
    unaccelerated update would multiply one of that channel's weights.
    """
    update_factors = neg_grad / np.maximum(
        attributed_calls.sum(axis=1, keepdims=True), 1e-300
    )
    return attributed_calls.sum(axis=0) @ np.log(
        np.maximum(update_factors.max(axis=0), 1e-300)
    )


def _gradient(
    spectra: DataFrame, weights: np.ndarray, exposure_tol: float
) -> tuple[float, np.ndarray]:
    """Return the KL divergence and its log term's negative gradient with respect to the weights."""
    partial_sums = _with_exposures(spectra, weights, exposure_tol).select(
        F.posexplode("sums")
    )
    totals = np.zeros(weights.size + 1)
    for pos, total in partial_sums.groupBy("pos").sum("col").collect():
        totals[pos] = total
    return totals[-1], totals[:-1].reshape(weights.shape)


def _with_exposures(
    spectra: DataFrame, weights: np.ndarray, exposure_tol: float
) -> DataFrame:
    """Fit each sample's `exposures` to within `exposure_tol` per call of the minimum divergence.

    The first row of each batch holds that batch's partial sums for `_gradient`.
    """

    def fit_exposures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["spectrum"].flatten().to_numpy().reshape(len(batch), -1)
            exposures = np.outer(
                counts.sum(axis=1), np.full(len(weights), 1 / len(weights))
            )
            unconverged = np.arange(len(counts))
            while unconverged.size:
                expected = np.maximum(exposures[unconverged] @ weights, 1e-300)
                update_factors = (counts[unconverged] / expected) @ weights.T
                needs_update = update_factors.max(axis=1) > 1 + exposure_tol
                unconverged = unconverged[needs_update]
                exposures[unconverged] *= update_factors[needs_update]
            ratios = counts / np.maximum(exposures @ weights, 1e-300)
            divergence = counts[counts > 0] @ np.log(ratios[counts > 0])
            sums = [
                np.append(exposures.T @ ratios, divergence),
                *[None] * (len(batch) - 1),
            ]
            yield pa.record_batch(
                {
                    "sample_id": batch["sample_id"],
                    "exposures": list(exposures),
                    "sums": sums,
                }
            )

    return spectra.mapInArrow(
        fit_exposures, "sample_id string, exposures array<double>, sums array<double>"
    )
