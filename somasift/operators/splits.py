"""Sample-level dataset splits. A sample's calls are correlated, so they stay in the same split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.errors import CheckError, InputError
from somasift.functions.contigs import contig_name, contig_number
from somasift.operators.cleaning import is_noise
from somasift.operators.joins import join_per_group
from somasift.operators.ordering import with_row_number
from somasift.schemas import LABEL
from somasift.sources.scratch import materialize


def random_sample_order(seed: int) -> list[Column]:
    """Return pseudorandom sort keys that depend only on the sample ID and the seed."""
    return [F.expr(f"md5(concat('{seed:d}:', sample_id))"), F.col("sample_id")]


def select_training_samples(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Select exactly `n` distinct samples uniformly at random, regardless of their row counts."""
    samples = df.select("sample_id").distinct()
    train_samples = materialize(samples.orderBy(*random_sample_order(seed)).limit(n))
    n_available = train_samples.count()
    if n_available < n:
        raise InputError(
            f"training needs {n} samples, but the cohort has only {n_available}"
        )
    return train_samples


def filter_to_samples(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep only the rows that belong to the given samples."""
    matched = join_per_group(
        df, samples.select("sample_id"), ["sample_id"], "left_semi"
    )
    return matched.select(*df.columns)


def exclude_samples(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Drop the rows that belong to the given samples."""
    unmatched = join_per_group(
        df, samples.select("sample_id"), ["sample_id"], "left_anti"
    )
    return unmatched.select(*df.columns)


def split_by_sample(df: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows of the given samples and all remaining rows."""
    return filter_to_samples(df, samples), exclude_samples(df, samples)


def holdout_samples(df: DataFrame, train_samples: DataFrame) -> DataFrame:
    """Return the distinct sample IDs that are not in `train_samples`."""
    return (
        df.select("sample_id").distinct().join(train_samples, "sample_id", "left_anti")
    )


def count_sample_rows(model_table: DataFrame) -> DataFrame:
    """Count total, noise and somatic model rows per sample."""
    return model_table.groupBy("sample_id").agg(
        F.expr("count(*) AS n_rows"),
        F.count_if(is_noise()).alias("n_noise"),
        F.expr(f"count_if({LABEL} = 1) AS n_positive"),
    )


def describe_split(sizes: DataFrame, train_samples: DataFrame) -> DataFrame:
    """Add each sample's split and retained row count to the output of `count_sample_rows`."""
    flagged = sizes.join(
        train_samples.withColumn("drawn", F.lit(True)), "sample_id", "left"
    )
    return flagged.selectExpr(
        "sample_id",
        "if(drawn, 'train', 'holdout') AS split",
        "n_rows",
        "n_noise",
        "n_positive",
        "n_rows - if(drawn, n_noise, 0) AS n_kept",
    )


def check_split(train: DataFrame, holdout: DataFrame, split_summary: DataFrame) -> None:
    """Raise `CheckError` unless the row counts per sample and split match `describe_split`."""
    signed_counts = (
        train.selectExpr("sample_id", "'train' AS split", "1L AS step")
        .union(holdout.selectExpr("sample_id", "'holdout'", "1L"))
        .union(split_summary.selectExpr("sample_id", "split", "-n_kept"))
    )
    count_diffs = signed_counts.groupBy("sample_id", "split").agg(
        F.expr("sum(step) AS surplus")
    )
    mismatch = count_diffs.filter("surplus <> 0").first()
    if mismatch:
        raise CheckError(
            f"sample {mismatch.sample_id} has {mismatch.surplus:+d} rows in {mismatch.split}"
        )


def assign_sample_folds(df: DataFrame, k: int = 5) -> DataFrame:
    """Assign samples to `k` contiguous folds, ordered by first locus and then by sample ID.

    Folds are numbered from 1. With n samples, the first `n % k` folds get one extra sample.
    """
    per_contig = df.groupBy("sample_id", "chrom").agg(
        F.expr("min(pos) AS pos"), F.expr("count(*) AS n_calls")
    )
    samples = per_contig.groupBy("sample_id").agg(
        F.min(F.struct(contig_number().alias("chrom_no"), "pos")).alias("earliest"),
        F.expr("sum(n_calls) AS n_calls"),
    )
    ranked = with_row_number(samples, ["earliest", "sample_id"], "place")
    fold_size, remainder = divmod(ranked.count(), k)
    fold_sql = f"""
        CASE WHEN place < {remainder * (fold_size + 1)} THEN place DIV {fold_size + 1}
             ELSE (place - {remainder}) DIV {max(fold_size, 1)} END + 1"""
    return ranked.select(
        "sample_id",
        contig_name("earliest.chrom_no").alias("first_chrom"),
        F.expr("earliest.pos AS first_pos"),
        "n_calls",
        F.expr(f"int({fold_sql}) AS fold"),
    )


def join_folds(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Add the `fold` column by joining on `sample_id`."""
    return join_per_group(df, folds.select("sample_id", "fold"), ["sample_id"])
