"""Test the training jobs for held-out accuracy and data isolation."""

import dataclasses

import pandas as pd
import pytest

from somasift.config import ForestSettings, TrainingConfig
from somasift.errors import ConfigError, InputError
from somasift.plans import calling, experiments, stages, steps, training, watch
from somasift.plans.cohort import Cohort
from somasift.plans.sql import expected_sql
from somasift.schemas import FEATURES, INPUT_TYPES, SAMPLE_SITE_KEY, SITE_KEY
from somasift.sources.outputs import Workspace
from tests.support import (
    connect_duckdb,
    read_input,
    collect_sorted_rows,
    sample_data_dir,
    read_output_lines,
    override_inputs,
    write_input,
)

# For orchestration tests, where model accuracy is not the focus.
FAST_CONFIG = TrainingConfig(
    n_train_samples=60, n_folds=2, forest=ForestSettings(10, max_depth=3)
)


@pytest.fixture(scope="module")
def medium() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def whole_run(spark, small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run"))
    return training.call_somatic_variants(spark, small, out), Workspace(spark, out)


def expected(data_dir: str, query_name: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(expected_sql(query_name)).df()


def f1_from_rows(predictions: pd.DataFrame, label_col: str) -> float:
    return (
        2
        * (predictions.pred * predictions[label_col]).sum()
        / (predictions.pred.sum() + predictions[label_col].sum())
    )


def f1_from_counts(counts: pd.DataFrame) -> float:
    return 2 * counts.tp.sum() / (counts.tp + counts.fp + counts.n_positive).sum()


def test_end_to_end_run_writes_sites_and_reports(whole_run):
    result_df, workspace = whole_run
    sites = {
        (chrom, str(pos), alt)
        for chrom, pos, alt in collect_sorted_rows(
            result_df.where("pred = 1"), *SITE_KEY
        )
    }
    export_dir = workspace["somatic_sites"].current()
    vcf_records = [
        line.split("\t") for line in read_output_lines(export_dir / "somatics.vcf")[26:]
    ]
    assert sorted((r[0], r[1], r[4]) for r in vcf_records) == sorted(sites)
    header, *maf_rows = [
        line.split("\t") for line in read_output_lines(export_dir / "somatics.maf")
    ]
    assert "Hugo_Symbol" in header and {(r[0], r[1], r[3]) for r in maf_rows} == sites
    reports_dir = workspace["training_reports"].current()
    assert (
        read_output_lines(reports_dir / "per_sample")[0]
        == "Fold,Sample,Precision,Recall"
    )
    assert [
        len(read_output_lines(reports_dir / name)) for name in ("per_fold", "summary")
    ] == [6, 3]


def test_saved_models_call_cohort_variants(spark, whole_run, small):
    result_df, workspace = whole_run
    sites_df = calling.call_with_saved_models(
        spark, small, trained_in=str(workspace.root)
    )
    assert set(collect_sorted_rows(sites_df, *SITE_KEY)) >= set(
        collect_sorted_rows(result_df.where("pred = 1"), *SITE_KEY)
    )
    with pytest.raises(InputError, match="expected models 1 to 2"):
        calling.call_with_saved_models(
            spark, small, trained_in=str(workspace.root), n_folds=2
        )


def test_called_sites_are_annotated_with_protein_effects(spark, whole_run, small):
    result_df, workspace = whole_run
    effects_df = calling.annotate_protein_effect(
        spark, small, called_in=str(workspace.root)
    )
    assert collect_sorted_rows(effects_df, *SITE_KEY) == sorted(
        set(collect_sorted_rows(result_df.where("pred = 1"), *SITE_KEY))
    )


def test_saved_models_call_variants_in_streamed_samples(
    spark, whole_run, small, out, tmp_path
):
    result_df, workspace = whole_run
    write_input(
        tmp_path / "arrived" / "0.parquet",
        "call_stats",
        read_input(small, "call_stats"),
    )
    landing_dir = str(tmp_path / "arrived")
    streamed_df = watch.watch_somatic_calls(
        spark, landing_dir, small, out, str(workspace.root)
    )
    batch_calls = set(
        collect_sorted_rows(result_df.where("pred = 1"), *SAMPLE_SITE_KEY)
    )
    # Batch and streaming impute with different means, so a few borderline calls may differ.
    assert len(
        batch_calls & set(collect_sorted_rows(streamed_df, *SAMPLE_SITE_KEY))
    ) >= 0.9 * len(batch_calls)


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, small, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def count_versions() -> list[int]:
        output_names = (
            "labelled_calls",
            "model_table",
            "split",
            "models",
            "somatic_sites",
        )
        return [len(Workspace(spark, out)[name].versions()) for name in output_names]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "save_ensemble", raise_interrupted)
        training.call_somatic_variants(spark, small, out, FAST_CONFIG)
    assert count_versions() == [1, 1, 1, 0, 0]
    training.call_somatic_variants(spark, small, out, FAST_CONFIG)
    assert count_versions() == [1, 1, 1, 1, 1]
    training.call_somatic_variants(
        spark, small, out, dataclasses.replace(FAST_CONFIG, draw_seed=1)
    )
    assert count_versions() == [1, 1, 2, 2, 2]


def test_run_without_annotator_writes_full_maf(spark, small, out):
    required_tables = set(INPUT_TYPES) - {"annotated_vcf", "vcf_headers"}
    input_paths = {name: f"{small}/{name}.parquet" for name in required_tables}
    predictions = training.call_unannotated_cohort(
        spark, input_paths, out, FAST_CONFIG
    ).toPandas()
    joined = predictions.merge(
        expected(small, "computed_annotations"), on=list(SITE_KEY)
    )
    assert (
        len(joined) == len(predictions)
        and (joined.region_class == joined.variant_class_y).all()
    )
    assert (predictions.variant_class.notna() == (predictions.pred == 1)).all()
    assert (
        f1_from_rows(predictions[predictions.split == "holdout"], "is_real_keep") >= 0.6
    )
    header, *maf_lines = read_output_lines(
        Workspace(spark, out)["protein_effects"].current() / "somatics.maf"
    )
    assert len(header.split("\t")) == 52
    assert len(maf_lines) == len(
        predictions[predictions.pred == 1].drop_duplicates(list(SITE_KEY))
    )


def test_run_can_annotate_only_missing_sites(spark, small, whole_run, out):
    workspace = Workspace(spark, out)
    workspace["labelled_calls"].write(whole_run[1]["labelled_calls"].read())
    annotations_df = stages.store_annotations(
        Cohort(spark, small), workspace, "missing"
    )
    expected_annotations = expected(small, "extended_annotations").merge(
        expected(small, "cohort_sites")
    )
    assert set(expected_annotations.origin) == {"stored", "computed"}
    columns = [*SITE_KEY, "classification_to_remove"]
    assert collect_sorted_rows(annotations_df, *columns) == sorted(
        map(tuple, expected_annotations[columns].to_numpy())
    )


def test_ensemble_transfers_to_other_cancer_types(spark, small):
    scores = training.transfer_across_cancer_types(spark, small).toPandas()
    assert scores.trained_on.nunique() == 1 and scores.trained_on[0] not in set(
        scores.cancer_type
    )
    assert f1_from_counts(scores) >= 0.6


def test_per_cancer_type_training_is_isolated_and_idempotent(
    spark, small, out, tmp_path
):
    calls = read_input(small, "call_stats")
    type_by_tumor = {
        name: "ab"[n % 2]
        for n, name in enumerate(sorted({c["tumor_name"] for c in calls}))
    }
    reassigned_calls = [
        call | {"cancer_type": type_by_tumor[call["tumor_name"]]} for call in calls
    ]
    inputs = override_inputs(
        small,
        tmp_path,
        call_stats=[*reassigned_calls, calls[0] | {"cancer_type": "rare"}],
    )
    scores_df = training.train_per_cancer_type(spark, inputs, out, FAST_CONFIG)
    assert collect_sorted_rows(scores_df, "cancer_type", "fold") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 2),
    ]
    assert f1_from_counts(scores_df.toPandas()) >= 0.7
    assert collect_sorted_rows(
        training.train_per_cancer_type(spark, inputs, out, FAST_CONFIG)
    ) == collect_sorted_rows(scores_df)
    workspace = Workspace(spark, out)
    assert len(workspace.child("type-a")["models"].versions()) == 1
    assert read_output_lines(workspace["skipped_types"].current())[1].startswith(
        "rare,"
    )


def test_trains_forests_on_presplit_sets(spark, medium):
    scores = (
        training.train_presplit_ensemble(spark, medium).toPandas().set_index("set_name")
    )
    expected_counts = expected(medium, "ready_set_scores").set_index("set_name").n_rows
    assert (
        scores.tp + scores.fp + scores.fn + scores.tn
    ).to_dict() == expected_counts.to_dict()
    assert f1_from_counts(scores.loc[["test"]]) >= 0.6


def test_trains_forests_on_presplit_files(spark, tmp_path):
    def write_features(name: str, n_rows: int) -> str:
        lines = ["\t".join([str(n % 2)] * 32) for n in range(n_rows)]
        (tmp_path / name).write_text(
            "\n".join(["x\t" * 31 + "label", *lines, "1\t" * 31])
        )
        return str(tmp_path / name)

    train_paths = [write_features("a", 20), write_features("b", 20)]
    val_paths = [write_features("c", 4), write_features("d", 6)]
    scores_df = training.train_presplit_files(
        spark, train_paths, val_paths, write_features("e", 8), config=FAST_CONFIG
    )
    actual = collect_sorted_rows(scores_df, "set_name", "n_rows", "n_positive")
    assert actual == [("test", 8, 4), ("val_1", 4, 2), ("val_2", 6, 3)]
    with pytest.raises(ConfigError, match="5 folds need as many"):
        training.train_presplit_files(spark, train_paths, val_paths, train_paths[0])


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (training.train_single_forest, "is_somatic"),
        (steps.train_forest, "is_somatic"),
        (steps.train_presplit_folds, "is_somatic"),
        (steps.persist_ensemble, "is_real_keep"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_held_out_predictions_meet_minimum_f1(spark, medium, job, label):
    predictions = job(spark, medium).toPandas()
    assert (
        "set_name" not in predictions
        or not predictions.set_name.str.startswith("train").any()
    )
    assert f1_from_rows(predictions, label) >= 0.75


def test_feature_importances_are_normalized_and_ranked(spark, small):
    importances = experiments.forest_feature_importance(spark, small).toPandas()
    assert len(importances) == 5 * len(FEATURES)
    for _, model_rows in importances.sort_values("importance_rank").groupby("model_no"):
        assert model_rows.importance.sum() == pytest.approx(1)
        assert model_rows.importance.is_monotonic_decreasing
    expected_means = importances.groupby("feature").importance.transform("mean")
    assert importances.mean_importance.tolist() == pytest.approx(
        expected_means.tolist()
    )


def test_ablation_excludes_one_feature_group_at_a_time(spark, medium):
    scores = (
        experiments.feature_group_ablation(spark, medium)
        .toPandas()
        .set_index("left_out")
    )
    assert (
        scores.n_features.tolist() == [31, 27, 23, 30, 22, 22]
        and scores.n_rows.nunique() == 1
    )
    assert f1_from_counts(scores.loc[["none"]]) >= 0.75


def test_backward_elimination_keeps_top_ranked_features(spark, medium):
    scores = experiments.backward_feature_elimination(
        spark, medium, FAST_CONFIG
    ).toPandas()
    assert scores.n_features.tolist() == [31, 16, 8, 4, 2] and scores.f1[0] >= 0.75
    rankings = scores.features.str.split(",").tolist()
    assert all(
        set(current) == set(previous[: len(current)])
        for previous, current in zip(rankings, rankings[1:])
    )


def test_tuning_saves_best_hyperparameters(spark, medium, out):
    scores = experiments.tune_forest_settings(spark, medium, out).toPandas()
    best = scores.sort_values(
        ["f1", "n_trees", "max_depth"], ascending=[False, True, True]
    ).iloc[0]
    assert (
        len(scores) == 6
        and scores.is_best.sum() == 1
        and best.is_best
        and best.f1 >= 0.75
    )
    saved_settings = (
        Workspace(spark, out)["models"].current() / "ensemble.json"
    ).read_json()["settings"]
    assert (saved_settings["n_trees"], saved_settings["max_depth"]) == (
        best.n_trees,
        best.max_depth,
    )
