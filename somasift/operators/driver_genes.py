"""Detect genes with more non-silent mutations than the cohort's silent mutations predict.

Silent mutations are selectively neutral, so they estimate the background rate of each of the twelve
substitution types. A gene's expected mutation burden is the sum of these rates over all its possible
non-silent substitutions, which accounts for gene length and base composition.
"""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.functions.alleles import CODON_BASES, GENETIC_CODE
from somasift.functions.numbers import ratio_or_zero
from somasift.functions.poisson import poisson_upper_tail
from somasift.operators.genome import with_bases
from somasift.operators.intervals import containing_regions
from somasift.operators.joins import join_lookup, join_tables
from somasift.operators.ordering import aggregate_preceding_rows
from somasift.operators.protein import orient_to_strand, with_coding_parts
from somasift.schemas import LOCUS_KEY, SITE_KEY
from somasift.sources.scratch import materialize
from somasift.sources.tables import literal_rows

# Coding sequences are assembled in chunks of this many bases, so no gene has to fit in one row.
BASES_PER_CHUNK = 300

_CHUNK_KEY = ("gene", "run_no")
_EFFECT_KEY = ("gene", "kind", "is_silent")


def detect_driver_genes(
    calls: DataFrame, transcripts: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return one burden test per coding gene, using its longest coding sequence.

    `n_possible` counts the possible non-silent single-base substitutions, while `n_silent` and
    `n_nonsilent` count the observed `calls` of each type. A call counts toward every gene it
    overlaps. `p_value` is the Poisson upper-tail probability of `n_nonsilent` given `expected`,
    and `q_value` corrects for multiple testing. Codons with an unknown base are excluded.
    """
    genes = materialize(_gene_models(transcripts))
    segments = materialize(_coding_segments(genes))
    chunks = materialize(_coding_chunks(segments, tiles))
    schema = "codon string, place bigint, base string, kind string, is_silent boolean"
    substitutions = F.broadcast(
        literal_rows(calls.sparkSession, schema, _codon_changes())
    )

    codons = chunks.selectExpr(
        "gene", "explode(regexp_extract_all(bases, '...', 0)) AS codon"
    )
    possible = codons.groupBy("gene", "codon").count().join(substitutions, "codon")
    observed = _mutated_codons(calls, segments, chunks).join(
        substitutions, ["codon", "place", "base"]
    )
    combined = possible.selectExpr(
        *_EFFECT_KEY, "count AS n_changes", "0L AS n_calls"
    ).union(observed.selectExpr(*_EFFECT_KEY, "0L", "n_calls"))
    sum_exprs = (F.sum(name).alias(name) for name in ("n_changes", "n_calls"))
    counts = materialize(combined.groupBy(*_EFFECT_KEY).agg(*sum_exprs))

    rate = ratio_or_zero("sum(n_calls)", "sum(n_changes)").alias("rate")
    background_rates = F.broadcast(counts.filter("is_silent").groupBy("kind").agg(rate))
    burdens = (
        counts.join(background_rates, "kind", "left")
        .groupBy("gene")
        .agg(
            F.expr("sum(n_changes) FILTER (WHERE NOT is_silent) AS n_possible"),
            F.expr("sum(n_calls) FILTER (WHERE is_silent) AS n_silent"),
            F.expr("sum(n_calls) FILTER (WHERE NOT is_silent) AS n_nonsilent"),
            F.expr("sum(n_changes * rate) FILTER (WHERE NOT is_silent) AS expected"),
        )
    )
    gene_stats = (
        genes.select("gene", "transcript_id").join(burdens, "gene", "left").fillna(0)
    )
    p_value = poisson_upper_tail("n_nonsilent", "expected")
    return with_q_values(materialize(gene_stats.withColumn("p_value", p_value)))


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg `q_value` for each `p_value` in a materialized DataFrame."""
    tie_counts = tests.groupBy("p_value").count()
    ranked = aggregate_preceding_rows(
        tie_counts, ["p_value"], {"n_smaller": ("sum", "count")}
    )
    scaled = ranked.selectExpr(
        "p_value", f"p_value * {tests.count()} / (n_smaller + count) scaled"
    )
    running_min = aggregate_preceding_rows(
        scaled, [F.desc("p_value")], {"beyond": ("min", "scaled")}
    )
    adjusted = running_min.selectExpr("p_value", "least(scaled, beyond) AS q_value")
    return join_lookup(tests, adjusted, ["p_value"], scout=tests).select(
        *tests.columns, "q_value"
    )


def _codon_changes() -> Iterator[tuple[str, int, str, str, bool]]:
    """Yield all 576 single-base codon substitutions."""
    codon_table = dict(zip(map("".join, product(CODON_BASES, repeat=3)), GENETIC_CODE))
    for codon, offset, base in product(codon_table, range(3), CODON_BASES):
        if base != codon[offset]:
            mutated = codon[:offset] + base + codon[offset + 1 :]
            yield codon, offset, base, f"{codon[offset]}>{base}", codon_table[
                mutated
            ] == codon_table[codon]


def _gene_models(transcripts: DataFrame) -> DataFrame:
    model_expr = "struct(transcript_id, chrom, strand, parts, cds_length)"
    longest_model = F.expr(
        f"min_by({model_expr}, struct(-cds_length, transcript_id)) AS model"
    )
    coding_transcripts = with_coding_parts(transcripts).filter("cds_length > 0")
    return (
        coding_transcripts.groupBy("gene").agg(longest_model).select("gene", "model.*")
    )


def _coding_segments(genes: DataFrame) -> DataFrame:
    """Return each exon's coding segment. Zero-based CDS offset `n` maps to `origin + step * n`."""
    preceding_length = "aggregate(slice(parts, 1, part_no), 0L, (n, one) -> n + one.high - one.low + 1)"
    return genes.selectExpr("*", "posexplode(parts) AS (part_no, part)").selectExpr(
        "gene",
        "chrom",
        "strand",
        "part.low AS start_pos",
        "part.high AS end_pos",
        "if(strand = '+', 1, -1) AS step",
        f"part.low - {preceding_length} + if(strand = '+', 0, cds_length - 1) AS origin",
    )


def _coding_chunks(segments: DataFrame, tiles: DataFrame) -> DataFrame:
    """Assemble the `bases` of each coding sequence chunk, oriented to the gene's strand."""
    cds_bounds = "step * (start_pos - origin), step * (end_pos - origin)"
    chunk_ids = f"explode(sequence(least({cds_bounds}) DIV {BASES_PER_CHUNK}, greatest({cds_bounds}) DIV {BASES_PER_CHUNK}))"
    chunk_start = f"origin + step * run_no * {BASES_PER_CHUNK}"
    chunk_bounds = f"{chunk_start}, {chunk_start} + step * {BASES_PER_CHUNK - 1}"
    intervals = segments.selectExpr("*", f"{chunk_ids} AS run_no").withColumns(
        {
            "start_pos": F.expr(f"greatest(start_pos, least({chunk_bounds}))"),
            "end_pos": F.expr(f"least(end_pos, greatest({chunk_bounds}))"),
        }
    )
    sequences = with_bases(intervals, tiles, "start_pos", "end_pos").withColumn(
        "bases", orient_to_strand("bases")
    )
    sorted_expr = "sort_array(collect_list(struct(step * start_pos AS place, bases)))"
    return sequences.groupBy(*_CHUNK_KEY).agg(
        F.expr(f"array_join({sorted_expr}.bases, '') AS bases")
    )


def _mutated_codons(
    calls: DataFrame, segments: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return `n_calls`, `codon`, codon offset (`place`) and alternate `base` per site and gene."""
    snvs_by_site = calls.filter("length(ref) = 1 AND length(alt) = 1").groupBy(
        *SITE_KEY
    )
    sites = materialize(snvs_by_site.agg(F.expr("count(*) AS n_calls")))
    overlaps = containing_regions(
        sites, segments, keep=["gene", "strand", "step", "origin"]
    )
    coding_sites = (
        join_tables(sites, overlaps, LOCUS_KEY)
        .withColumn("alt", F.upper("alt"))
        .select(
            "gene",
            "n_calls",
            orient_to_strand("alt").alias("base"),
            F.expr(f"step * (pos - origin) DIV {BASES_PER_CHUNK} AS run_no"),
            F.expr(f"step * (pos - origin) % {BASES_PER_CHUNK} AS in_run"),
        )
    )
    codon_expr = "substring(bases, int(in_run - in_run % 3 + 1), 3) AS codon"
    joined = join_lookup(coding_sites, chunks, _CHUNK_KEY, "inner")
    return joined.selectExpr(
        "gene", "n_calls", "base", "in_run % 3 AS place", codon_expr
    )
