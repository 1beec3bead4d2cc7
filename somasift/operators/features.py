"""Build the model table from labelled calls: enrich, select features and impute missing values."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from somasift.errors import InputError
from somasift.functions.numbers import nan_to_null
from somasift.operators.cleaning import distinct_sites
from somasift.operators.joins import (
    BLOCK,
    join_bucketed,
    join_lookup,
    join_per_group,
    join_tables,
)
from somasift.operators.panel import with_panel_scores
from somasift.schemas import (
    CALL_ID_COLUMNS,
    ENRICHED_COLUMNS,
    FEATURES,
    FREQUENCY_COLUMNS,
    LOCUS_KEY,
    MATRIX_LABEL,
    NONCODING_FLAG,
    LEGACY_FEATURE_NAMES,
    SITE_KEY,
    POPULATION_SOURCES,
    VARIANT_KEY,
)
from somasift.sources.scratch import materialize


class Resources(NamedTuple):
    """Lookup tables with one row per key. Tables read from a store include the `BLOCK` column."""

    frequencies: DataFrame
    annotations: DataFrame
    panel_bins: DataFrame


def join_resources(sites: DataFrame, resources: Resources) -> DataFrame:
    """Left join all resources to distinct sites or variants, without imputing missing values.

    Bucketed resources are never shuffled. The others use regular joins, since neither side can have
    hot keys. These joins reuse the partitioning from the resource's aggregation, its only shuffle.
    """
    lookups = {
        SITE_KEY: resources.annotations,
        VARIANT_KEY: resources.frequencies,
        LOCUS_KEY: resources.panel_bins,
    }
    for keys in [keys for keys, lookup in lookups.items() if BLOCK in lookup.columns]:
        sites = join_bucketed(sites, lookups.pop(keys), keys)
    for keys, lookup in lookups.items():
        sites = join_tables(sites, lookup, keys, "left")
    return sites.drop(BLOCK).fillna(0, [*POPULATION_SOURCES, NONCODING_FLAG])


def attach_evidence(
    calls: DataFrame,
    evidence: DataFrame,
    by: Sequence[str] = (),
    scout: DataFrame | None = None,
) -> DataFrame:
    """Join the site-level `join_resources` columns to calls and add per-call panel scores.

    There are far fewer sites than calls, so the three lookups run on sites and calls are joined once.
    """
    site_evidence = evidence.drop("ref", "n_calls")
    return with_panel_scores(
        join_lookup(calls, site_evidence, [*by, *SITE_KEY], scout=scout), scout=scout
    )


def fill_frequencies(sites: DataFrame) -> DataFrame:
    """Impute missing frequencies with the mean across sites, weighted by `n_calls`."""
    materialized = materialize(sites)
    return fill_missing(
        materialized,
        column_means(materialized, FREQUENCY_COLUMNS, per_call=FREQUENCY_COLUMNS),
    )


def enrich_calls(calls: DataFrame, resources: Resources) -> DataFrame:
    """Enrich labelled calls with imputed frequencies, annotation fields and panel evidence."""
    evidence = fill_frequencies(join_resources(distinct_sites(calls), resources))
    return attach_evidence(calls, evidence, scout=calls).select(*ENRICHED_COLUMNS)


def project_model_features(
    enriched: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Select each call's identifiers, label and features, casting the features to double."""
    dtypes = {field.name: field.dataType for field in enriched.schema}
    missing = [name for name in features if name not in dtypes]
    if missing:
        raise InputError(f"the features {', '.join(missing)} are absent")
    non_numeric = [
        name for name in features if not isinstance(dtypes[name], NumericType)
    ]
    if non_numeric:
        raise InputError(f"the features {', '.join(non_numeric)} are not numeric")
    cast_exprs = (f"double({name}) AS {name}" for name in features)
    return enriched.selectExpr(*by, *CALL_ID_COLUMNS, *cast_exprs)


def distinct_model_rows(
    enriched: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and materialize unimputed model rows, counting occurrences in `n_calls`."""
    projected = project_model_features(enriched, features, by)
    return materialize(
        projected.groupBy(*projected.columns).agg(F.expr("count(*) AS n_calls"))
    )


def fill_model_rows(
    rows: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Mean-impute `distinct_model_rows`, weighting only the frequency columns by `n_calls`."""
    means = column_means(rows, features, per_call=FREQUENCY_COLUMNS, by=by)
    return fill_missing(rows, means, by).drop("n_calls")


def model_table(enriched: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return deduplicated, imputed model rows, whether or not frequencies were already imputed."""
    return fill_model_rows(distinct_model_rows(enriched, features), features)


def column_means(
    rows: DataFrame,
    columns: Sequence[str],
    per_call: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute column means per group, ignoring null and NaN and defaulting to 0.

    Means of the columns in `per_call` are weighted by `n_calls`.
    """

    def build_mean_expr(name: str) -> Column:
        value = f"nanvl({name}, NULL)"
        weighted_mean = f"sum({value} * n_calls) / sum(nvl2({value}, n_calls, NULL))"
        mean_expr = weighted_mean if name in per_call else f"avg({value})"
        return F.expr(f"coalesce({mean_expr}, 0D) AS {name}")

    return rows.groupBy(*by).agg(*map(build_mean_expr, columns))


def fill_missing(
    rows: DataFrame, means: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replace null and NaN with the `column_means` of the row's group."""
    if not by:
        return fill_constants(rows, means.first().asDict())
    columns = [name for name in means.columns if name not in by]
    joined = join_per_group(
        rows, means.select(*by, F.struct(*columns).alias("means")), by
    )
    return _fill_columns(
        joined, rows.columns, {name: f"means.{name}" for name in columns}
    )


def fill_constants(rows: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN with a constant per column."""
    return _fill_columns(
        rows, rows.columns, {name: f"{value}D" for name, value in values.items()}
    )


def impute_column_means(
    rows: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute missing values with column means from `fit_on`, which defaults to `rows`."""
    return fill_missing(rows, column_means(rows if fit_on is None else fit_on, columns))


def profile_features(
    rows: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Profile `distinct_model_rows` per group and feature: null count and post-imputation stats.

    Frequencies are treated as imputed before deduplication, so they report no missing values.
    Imputed values fall within the observed range, so one pass over the unimputed rows is enough.
    """
    long_df = rows.unpivot(
        [*by, "n_calls"], list(features), "feature", "value"
    ).withColumn(
        "weight",
        F.expr(f"nvl2(value, if(feature IN {FREQUENCY_COLUMNS}, n_calls, 1), NULL)"),
    )
    stats = long_df.groupBy(*by, "feature").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(value IS NULL) AS n_gaps"),
        F.expr("sum(value) AS total"),
        F.expr("sum(value * weight) / sum(weight) AS filler"),
        F.expr("coalesce(min(value), 0D) AS min_value"),
        F.expr("coalesce(max(value), 0D) AS max_value"),
    )
    return stats.selectExpr(
        *by,
        "feature",
        "n_rows",
        f"if(feature IN {FREQUENCY_COLUMNS}, 0, n_gaps) AS n_filled",
        "coalesce((total + n_gaps * filler) / n_rows, 0D) AS mean_value",
        "min_value",
        "max_value",
    )


def current_feature_names(matrix: DataFrame) -> DataFrame:
    """Rename the legacy columns of a precomputed feature matrix and convert NaN to null."""
    renamed = matrix.withColumnsRenamed(
        {old: new for new, old in LEGACY_FEATURE_NAMES.items()}
    )
    return renamed.withColumns({name: nan_to_null(name) for name in FEATURES})


def count_missing(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))


def is_complete(columns: Sequence[str] = (*FEATURES, MATRIX_LABEL)) -> Column:
    """Return whether all `columns` are non-null; defaults to the features and the matrix label.

    This deliberately uses one predicate per column. Given a single predicate on many aliased
    columns, the optimizer infers a constraint for every subset of them and runs out of memory.
    """
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _fill_columns(
    rows: DataFrame, columns: Sequence[str], fill_exprs: Mapping[str, str]
) -> DataFrame:
    return rows.selectExpr(
        *(
            (
                f"coalesce(nanvl({name}, NULL), {fill_exprs[name]}) AS {name}"
                if name in fill_exprs
                else name
            )
            for name in columns
        )
    )
