"""Panels of normals: per-locus histograms of normal samples across eight evidence bins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import CheckError
from somasift.functions.beta import beta_cdf, log_beta_scale
from somasift.functions.contigs import contig_name
from somasift.operators.joins import (
    SKEW_SAMPLE_FRACTION,
    exceeds_broadcast_threshold,
    join_lookup,
    join_per_group,
    join_tables,
)
from somasift.schemas import (
    BIN_NUMBERS,
    BIN_COLUMNS,
    LOCUS_KEY,
    PANEL_BINS,
    PANEL_LOCUS_KEY,
    PANEL_SCORE,
    PANELS,
)
from somasift.sources.scratch import materialize

# Representative allele fraction of each bin with alternate allele evidence.
# Bin 1 holds normals without coverage, and bin 2 those without alternate evidence.
BIN_FRACTIONS = {3: 0.001, 4: 0.003, 5: 0.03, 6: 0.2, 7: 1.0, 8: 1.0}
MIN_LIKELIHOOD = 1e-20

NORMAL_COUNTS = ("n_ref_count", "n_alt_count")
# Maximum number of frequent read count pairs whose beta CDFs are precomputed and broadcast.
MOST_SHARED_COUNTS = 30_000


def valid_tokens(tokens: DataFrame) -> DataFrame:
    """Return the measurements whose token is a valid bin number."""
    return tokens.filter(f"token BETWEEN {BIN_NUMBERS[0]} AND {BIN_NUMBERS[-1]}")


def deduplicate_normals(tokens: DataFrame) -> DataFrame:
    """Deduplicate by panel, locus and normal sample, keeping the highest valid token."""
    grouped = valid_tokens(tokens).groupBy(*PANEL_LOCUS_KEY, "normal_id")
    return grouped.agg(F.expr("max(token) AS token"))


def build_panel_histogram(tokens: DataFrame) -> DataFrame:
    """Count the deduplicated normals in each bin, per panel and locus."""
    grouped = deduplicate_normals(tokens).groupBy(*PANEL_LOCUS_KEY)
    return grouped.agg(
        *(
            F.expr(f"count_if(token = {n}) AS {name}")
            for n, name in zip(BIN_NUMBERS, BIN_COLUMNS)
        ),
        F.expr("count(*) AS n_normals"),
    )


def digest(tokens: DataFrame) -> str:
    """Return a batch fingerprint that is independent of duplicates, row order and file layout."""
    summary = (
        deduplicate_normals(tokens)
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()
    )
    return ":".join(map(str, summary))


def with_contig_names(panels: DataFrame) -> DataFrame:
    """Replace `chrom_no` with `chrom`, preserving column order."""
    return panels.withColumn("chrom_no", contig_name()).withColumnRenamed(
        "chrom_no", "chrom"
    )


def flatten_bins(histogram: DataFrame) -> DataFrame:
    """Flatten the stored `bins` array into one column per bin."""
    bin_exprs = (f"bins[{i}] AS {name}" for i, name in enumerate(BIN_COLUMNS))
    return histogram.selectExpr(*PANEL_LOCUS_KEY, *bin_exprs)


def gather_bins(flat_histogram: DataFrame) -> DataFrame:
    """Pack the per-bin columns into a `bins` array. Inverse of `flatten_bins`."""
    return flat_histogram.withColumn("bins", F.array(*BIN_COLUMNS)).drop(*BIN_COLUMNS)


def check_bin_count(histogram: DataFrame) -> None:
    """Raise `CheckError` if any histogram does not have exactly eight bins."""
    invalid_key = (
        histogram.filter(f"NOT size(bins) <=> {len(BIN_COLUMNS)}")
        .select(*PANEL_LOCUS_KEY)
        .first()
    )
    if invalid_key:
        raise CheckError(
            f"the histogram at {tuple(invalid_key)} does not have {len(BIN_COLUMNS)} bins"
        )


def new_measurements(
    tokens: DataFrame, history: DataFrame, panels: DataFrame
) -> DataFrame:
    """Return the batch's measurements that are absent from `history` or exceed the token there.

    `old_token` is the previous token, if any. `is_new_locus` flags loci missing from `panels`.
    """
    batch = deduplicate_normals(tokens)
    matched = join_per_group(
        history, tokens.select("normal_id").distinct(), ["normal_id"], "inner"
    )
    old_tokens = deduplicate_normals(matched).withColumnRenamed("token", "old_token")
    joined = join_tables(batch, old_tokens, [*PANEL_LOCUS_KEY, "normal_id"], "left")
    existing = panels.selectExpr(*PANEL_LOCUS_KEY, "false AS is_new_locus")
    flagged = join_lookup(joined, existing, PANEL_LOCUS_KEY, scout=tokens).fillna(
        True, ["is_new_locus"]
    )
    return flagged.filter("token > coalesce(old_token, 0)")


def add_normals(panels: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return updated bin counts for the loci affected by the output of `new_measurements`."""
    deltas = measurements.groupBy(*PANEL_LOCUS_KEY).agg(
        *(
            F.expr(f"count_if(token = {n}) - count_if(old_token = {n}) AS step_{n}")
            for n in BIN_NUMBERS
        )
    )
    return join_tables(deltas, panels, PANEL_LOCUS_KEY, "left").selectExpr(
        *PANEL_LOCUS_KEY,
        *(
            f"coalesce({name}, 0) + step_{n} AS {name}"
            for n, name in zip(BIN_NUMBERS, BIN_COLUMNS)
        ),
    )


def describe_additions(panels: DataFrame, measurements: DataFrame) -> DataFrame:
    """Add each locus's count of new normals and its `change` type, based on `new_measurements`."""
    additions = measurements.groupBy(*PANEL_LOCUS_KEY).agg(
        F.expr("count_if(old_token IS NULL) AS n_added"),
        F.expr("any(is_new_locus) AS is_new"),
    )
    return join_tables(panels, additions, PANEL_LOCUS_KEY, "left").selectExpr(
        *panels.columns,
        "coalesce(n_added, 0) AS n_added",
        "if(is_new, 'inserted', if(n_added > 0, 'updated', 'unchanged')) AS change",
    )


def bins_by_locus(histogram: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pivot both panels' bins to one row per locus, so that a lookup needs only one join.

    `keep` lists extra columns to retain, which must be functionally dependent on the locus.
    """
    agg_exprs = [
        F.expr(f"max(CASE WHEN panel = '{panel}' THEN bins[{i}] END) AS {name}")
        for panel in PANELS
        for i, name in enumerate(PANEL_BINS[panel])
    ]
    return with_contig_names(histogram).groupBy(*keep, *LOCUS_KEY).agg(*agg_exprs)


def lookup_panel_histogram(
    rows: DataFrame, panel_bins: DataFrame, scout: DataFrame | None = None
) -> DataFrame:
    """Left join the output of `bins_by_locus`. A panel's bins are null for loci it lacks."""
    return join_lookup(rows, panel_bins, LOCUS_KEY, scout=scout)


def with_likelihoods(
    rows: DataFrame,
    scores: Mapping[str, Sequence[str]],
    count_cols: tuple[str, str] = NORMAL_COUNTS,
    fractions: Mapping[int, float] = BIN_FRACTIONS,
    scout: DataFrame | None = None,
) -> DataFrame:
    """Add a log-likelihood for each entry in `scores`, a map of output name to eight bin columns.

    The score is log10 of the expected proportion of normals whose allele fraction is at least the
    row's, as estimated from the ref and alt `count_cols`. It is null if either count is null or
    the locus has no normals. `rows` is not shuffled, and all scores share the expensive beta CDFs.

    The CDFs depend only on the read counts. Given a large `scout` (see `join_lookup`), they are
    precomputed for its most frequent count pairs. Other rows compute the same values inline.
    """
    ref_col, alt_col = count_cols
    cdfs = {
        f"_reached_{n}": beta_cdf(x, "_alt", "_ref", "_log_scale")
        for n, x in fractions.items()
    }

    def with_log_scale(df: DataFrame, condition: str = "true") -> DataFrame:
        counts = df.selectExpr(
            "*", f"double({ref_col}) AS _ref", f"double({alt_col}) AS _alt"
        )
        return counts.withColumn(
            "_log_scale", F.when(F.expr(condition), log_beta_scale("_alt", "_ref"))
        )

    if scout is not None and exceeds_broadcast_threshold(scout):
        top_pairs = with_log_scale(
            _most_frequent_counts(scout, count_cols)
        ).withColumns(cdfs)
        cdf_lookup = materialize(
            top_pairs.select(*count_cols, F.struct(*cdfs).alias("_known"))
        )
        joined = rows.join(F.broadcast(cdf_lookup), list(count_cols), "left")
        with_cdfs = with_log_scale(joined, "_known IS NULL").withColumns(
            {
                name: F.coalesce(f"_known.{name}", fallback)
                for name, fallback in cdfs.items()
            }
        )
    else:
        with_cdfs = with_log_scale(rows).withColumns(cdfs)

    def score_sql(bin_cols: Sequence[str]) -> str:
        weighted_sum = " + ".join(
            f"{bin_cols[n - 1]} * _reached_{n}" for n in fractions
        )
        return f"log10(try_divide({weighted_sum}, {' + '.join(bin_cols)}) + {MIN_LIKELIHOOD}D)"

    return with_cdfs.selectExpr(
        *rows.columns,
        *(f"{score_sql(bin_cols)} AS {name}" for name, bin_cols in scores.items()),
    )


def with_panel_scores(
    rows: DataFrame,
    count_cols: tuple[str, str] = NORMAL_COUNTS,
    scout: DataFrame | None = None,
) -> DataFrame:
    """Add both panels' scores from existing bin columns. For `scout`, see `with_likelihoods`."""
    scores = {PANEL_SCORE[panel]: PANEL_BINS[panel] for panel in PANELS}
    return with_likelihoods(rows, scores, count_cols, scout=scout)


def join_panel_features(
    calls: DataFrame, panel_bins: DataFrame, scout: DataFrame | None = None
) -> DataFrame:
    """Add each panel's eight bin counts and score to every call."""
    return with_panel_scores(lookup_panel_histogram(calls, panel_bins, scout))


def score_panel_likelihood(calls: DataFrame, panel_bins: DataFrame) -> DataFrame:
    """Return bins and score for each distinct combination of panel, locus and normal read counts."""
    keys = calls.select(*LOCUS_KEY, *NORMAL_COUNTS).distinct()
    stack_args = ", ".join(
        f"'{panel}', {', '.join(PANEL_BINS[panel])}, {PANEL_SCORE[panel]}"
        for panel in PANELS
    )
    stack_sql = f"stack({len(PANELS)}, {stack_args}) AS (panel, {', '.join(BIN_COLUMNS)}, log_like)"
    scored = join_panel_features(keys, panel_bins).selectExpr(*keys.columns, stack_sql)
    return scored.select("panel", *keys.columns, *BIN_COLUMNS, "log_like")


def _most_frequent_counts(scout: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    pairs = (
        scout.select(*count_cols)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(*count_cols)
        .count()
    )
    return pairs.orderBy(F.desc("count"), *count_cols).limit(MOST_SHARED_COUNTS)
