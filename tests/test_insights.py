import numpy as np
import pytest

from somasift.errors import CheckError
from somasift.models import signatures
from somasift.models.ensemble import Ensemble
from somasift.plans import insights
from somasift.plans.cohort import Cohort
from somasift.schemas import FEATURES
from tests.support import make_df, read_input, collect_sorted_rows


def test_contributions_match_reference_tree_traversal(spark, awkward):
    cohort = Cohort(spark, awkward)
    nodes = {node["node_id"]: node for node in read_input(awkward, "saved_forests")}
    roots = [node for node in nodes.values() if node["depth"] == 0]
    multi_pass = Ensemble(cohort["saved_forests"], most_nodes=len(nodes) // 2)
    for row in multi_pass.explain(cohort.ready.complete("test")).collect():
        expected = np.zeros(len(FEATURES))
        for node in roots:
            tree_weight = (
                1 / 5 / sum(root["model_no"] == node["model_no"] for root in roots)
            )
            while feature_no := node["feature_no"]:
                child_key = (
                    "left_id"
                    if row[FEATURES[feature_no - 1]] <= node["threshold"]
                    else "right_id"
                )
                expected[feature_no - 1] += tree_weight * (
                    nodes[node[child_key]]["p_somatic"] - node["p_somatic"]
                )
                node = nodes[node[child_key]]
        assert row.contributions == pytest.approx(expected)
        assert row.baseline + expected.sum() == pytest.approx(row.p_mean)


def test_signature_fit_beats_rank_one_baseline_and_both_factors_converge(spark, small):
    fit_pdf = insights.extract_mutation_signatures(spark, small).toPandas()
    samples = fit_pdf.groupby("sample_id").ngroup().to_numpy()
    channels = fit_pdf.groupby(["substitution", "trinucleotide"]).ngroup().to_numpy()
    counts = np.zeros((samples.max() + 1, channels.max() + 1))
    exposures = np.zeros((len(counts), 3))
    weights = np.zeros((3, counts.shape[1]))
    counts[samples, channels] = fit_pdf.n_calls
    exposures[samples] = fit_pdf.filter(like="exposure")
    weights.T[channels] = fit_pdf.filter(like="weight")
    assert weights.sum(axis=1) == pytest.approx(1)
    assert exposures.sum(axis=1) == pytest.approx(counts.sum(axis=1))
    assert (np.diff(exposures.sum(axis=0)) <= 0).all()
    assert (exposures @ weights)[samples, channels] == pytest.approx(
        fit_pdf.expected.to_numpy()
    )

    def kl_divergence(expected: np.ndarray) -> float:
        return fit_pdf.n_calls @ np.log(fit_pdf.n_calls / expected[samples, channels])

    fitted_divergence = kl_divergence(exposures @ weights)
    rank_one_baseline = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    assert fitted_divergence <= 0.99 * kl_divergence(rank_one_baseline)
    new_exposures = exposures + 1e-3
    new_weights = weights + 1e-3
    for _ in range(500):
        new_exposures *= counts / (new_exposures @ weights + 1e-300) @ weights.T
        new_weights *= exposures.T @ (counts / (exposures @ new_weights + 1e-300))
        new_weights /= new_weights.sum(axis=1, keepdims=True)
    assert kl_divergence(new_exposures @ weights) >= 0.99 * fitted_divergence
    assert kl_divergence(exposures @ new_weights) >= 0.99 * fitted_divergence


def test_fit_converges_for_similar_signatures_with_high_counts(spark, monkeypatch):
    rng = np.random.default_rng(2)
    spectra = rng.dirichlet(np.full(len(signatures.CHANNELS), 20), 3)
    counts = rng.poisson(50_000 * rng.dirichlet(np.ones(3), 30) @ spectra)

    def compute_local_gradient(
        _, weights: np.ndarray, tolerance: float
    ) -> tuple[float, np.ndarray]:
        """Run one gradient pass in NumPy, without launching a Spark job."""
        exposures = np.outer(counts.sum(axis=1), [1 / 3] * 3)
        while (
            multipliers := (ratios := counts / (exposures @ weights)) @ weights.T
        ).max() > 1 + tolerance:
            exposures *= multipliers
        return (counts * np.log(ratios)).sum(), exposures.T @ ratios

    monkeypatch.setattr(signatures, "_gradient", compute_local_gradient)
    rows = [
        (f"{s:02}", *signatures.CHANNELS[c], int(n))
        for (s, c), n in np.ndenumerate(counts)
    ]
    schema = (
        "sample_id string, substitution string, trinucleotide string, n_calls bigint"
    )
    weights, exposures = signatures.fit_signatures(
        make_df(spark, schema, rows), 3, seed=42
    )
    weights, exposures = (
        np.array([r[-3:] for r in collect_sorted_rows(df)])
        for df in (weights, exposures)
    )
    fitted_divergence = (counts * np.log(counts / (exposures @ weights.T))).sum()
    for _ in range(2000):
        weights *= (counts / (exposures @ weights.T)).T @ exposures
        weights /= weights.sum(axis=0)
    assert (
        counts * np.log(counts / (exposures @ weights.T))
    ).sum() >= 0.99 * fitted_divergence
    # Poisson noise alone contributes a divergence of about 0.5 per matrix entry.
    assert fitted_divergence < 0.6 * counts.size


def test_fit_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(signatures, "MOST_PASSES", 2)
    channels = list(enumerate(signatures.CHANNELS))
    rows = [
        (str(s), *channel, 1 + (n * s) % 17)
        for s in range(9)
        for n, channel in channels
    ]
    schema = (
        "sample_id string, substitution string, trinucleotide string, n_calls bigint"
    )
    with pytest.raises(CheckError, match="still improving"):
        signatures.fit_signatures(make_df(spark, schema, rows), 3, seed=1)
