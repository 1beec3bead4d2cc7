"""Protein effect annotation for variants.

Each site is annotated against one transcript. Among those overlapping its first changed base, the
one with the longest coding sequence (CDS) is selected, with ties broken by smallest ID. The
location of that base determines the site's region. Only the affected codons are read from the
genome, so the cost does not grow with transcript length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.functions.alleles import (
    amino_acids,
    reverse_complement,
    shared_prefix_length,
    variant_type,
)
from somasift.operators.annotation import INTERGENIC
from somasift.operators.genome import with_bases
from somasift.operators.intervals import best_region
from somasift.operators.joins import join_lookup
from somasift.schemas import VARIANT_KEY
from somasift.sources.scratch import materialize

# Number of intronic bases adjacent to an exon that form the essential splice site.
SPLICE_BASES = 2

# Output column to source column. Populated only for substitutions in fully known codons.
TRANSLATION = {
    "ref_codon": "ref_codons",
    "alt_codon": "alt_codons",
    "ref_aa": "ref_protein",
    "alt_aa": "alt_protein",
}


def annotate_protein_effect(
    sites: DataFrame, transcripts: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Annotate each distinct site with its gene, transcript, `effect` and affected codons.

    `removed` and `added` are the alleles with their common prefix trimmed. The edit spans `first`
    to `last`; for an insertion, these are the flanking positions. The affected CDS range is
    `cds_pos` to `cds_last`. Its codons start at `codon_no` and are reported on the transcript's
    strand. `protein_pos` is the number of the codon containing `first`.
    """
    edits = materialize(_locate_in_transcripts(sites, transcripts))
    # On the minus strand, an insertion just after an exon's last base precedes that base.
    inserts_after_base = "removed = '' AND (strand = '+' OR cds_last > cds_pos)"
    prefix_len = F.expr(f"(cds_pos - 1) % 3 + int({inserts_after_base})")
    replace_len = F.expr("if(removed = '', 0, cds_last - cds_pos + 1)")
    indel_codons = F.overlay(
        "ref_codons", orient_to_strand("coding_added"), prefix_len + 1, replace_len
    )
    alt_codons = F.when(F.col("is_indel"), indel_codons).otherwise(F.col("overwritten"))
    translated = (
        edits.join(_with_codons(edits, tiles), "site", "left")
        .withColumn("alt_codons", alt_codons)
        .withColumns(
            {
                f"{allele}_protein": amino_acids(f"{allele}_codons")
                for allele in ("ref", "alt")
            }
        )
    )
    effects = translated.select(
        "site.*",
        "first",
        "last",
        "removed",
        "added",
        variant_type("site.ref", "site.alt").alias("variant_type"),
        "gene",
        "transcript_id",
        "strand",
        "exon_no",
        "cds_pos",
        "cds_last",
        F.expr("(cds_pos + 2) DIV 3 AS codon_no"),
        "protein_pos",
        "ref_codons",
        "alt_codons",
        "ref_protein",
        "alt_protein",
        _classify_effect().alias("effect"),
    )
    is_known = F.expr("length(ref) = length(alt) AND effect <> 'Unknown'")
    translation = {
        name: F.when(is_known, F.col(source)) for name, source in TRANSLATION.items()
    }
    return effects.withColumns(translation)


def protein_changes(effects: DataFrame) -> DataFrame:
    """Select the summary columns of sites annotated with protein effects and sequence context."""
    return effects.selectExpr(
        *VARIANT_KEY,
        "variant_type",
        "ref_context",
        "gc_content",
        "if(removed = '', '-', removed) AS maf_ref",
        "if(added = '', '-', added) AS maf_alt",
        "first AS start_pos",
        "last AS end_pos",
        "transcript_id",
        "gene",
        "strand",
        "effect AS variant_class",
        "protein_pos",
        *TRANSLATION,
    )


def _normalize_edits(sites: DataFrame) -> DataFrame:
    trimmed = sites.withColumn("shared", shared_prefix_length()).selectExpr(
        f"struct({', '.join(VARIANT_KEY)}) AS site",
        "pos + shared AS start",
        "substring(ref, shared + 1) AS removed",
        "substring(alt, shared + 1) AS added",
    )
    return trimmed.selectExpr(
        "site",
        "site.chrom",
        "if(removed = '', start - 1, start) AS pos",
        "start + greatest(length(removed) - 1, 0) AS last",
        "removed",
        "added",
        "length(removed) <> length(added) AS is_indel",
    )


def with_coding_parts(transcripts: DataFrame) -> DataFrame:
    """Add `parts`, the CDS interval of each coding exon, and their total length `cds_length`."""
    interval = "struct(greatest(low, cds_start) AS low, least(high, cds_end) AS high)"
    cds_intervals = f"""filter(zip_with(exon_starts, exon_ends, (low, high) -> {interval}),
                       part -> cds_start <= cds_end AND part.low <= part.high)"""
    return transcripts.selectExpr("*", f"{cds_intervals} AS parts").selectExpr(
        "*", f"{_coding_bases_up_to('cds_end')} AS cds_length"
    )


def _locate_in_transcripts(sites: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Map each edit to transcript coordinates. `region` is null for coding edits."""
    gene_models = with_coding_parts(transcripts)
    spans = gene_models.selectExpr(
        "chrom",
        "array_min(exon_starts) AS start_pos",
        "array_max(exon_ends) AS end_pos",
        "-cds_length AS shortness",
        "transcript_id",
    )
    edits = materialize(
        best_region(_normalize_edits(sites), spans, ["shortness", "transcript_id"])
    )
    joined = join_lookup(
        edits, gene_models.drop("chrom"), ["transcript_id"], scout=edits
    )
    exon_flags = (
        "zip_with(exon_starts, exon_ends, (low, high) -> pos >= low AND pos <= high)"
    )
    next_starts = "slice(exon_starts, 2, size(exon_starts))"
    splice_flags = f"""zip_with(exon_ends, {next_starts}, (low, high) -> pos > low AND pos < high
        AND (pos <= low + {SPLICE_BASES} OR pos >= high - {SPLICE_BASES}))"""
    # A substitution overwrites the reference with its untrimmed alt allele.
    bounds = (
        "if(is_indel, pos, site.pos)",
        "if(is_indel, last, site.pos + length(site.alt) - 1)",
    )
    annotated = joined.selectExpr(
        "*",
        f"nullif(array_position({exon_flags}, true), 0) AS exon",
        f"{_coding_bases_up_to('pos')} AS own",
        f"{_coding_bases_up_to(f'{bounds[0]} - 1')} AS below",
        f"{_coding_bases_up_to(bounds[1])} AS through",
    ).withColumn(
        "region",
        F.expr(f"""
            CASE WHEN transcript_id IS NULL THEN '{INTERGENIC}'
                 WHEN cds_length = 0 THEN 'RNA'
                 WHEN array_contains({splice_flags}, true) THEN 'Splice_Site'
                 WHEN exon IS NULL THEN 'Intron'
                 WHEN pos < cds_start OR pos > cds_end
                 THEN if((pos < cds_start) = (strand = '+'), "5'UTR", "3'UTR") END"""),
    )
    return annotated.selectExpr(
        "site",
        "pos AS first",
        "last",
        "removed",
        "added",
        "is_indel",
        "gene",
        "transcript_id",
        "strand",
        "parts",
        "cds_length",
        "region",
        "if(strand = '+', exon, size(exon_starts) - exon + 1) AS exon_no",
        "nvl2(region, NULL, if(strand = '+', below, cds_length - through) + 1) AS cds_pos",
        "nvl2(region, NULL, if(strand = '+', through, cds_length - below)) AS cds_last",
        "nvl2(region, NULL, if(strand = '+', own - 1, cds_length - own) DIV 3 + 1) AS protein_pos",
        "upper(added) AS coding_added",
    )


def _with_codons(edits: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each coding edit's codons before (`ref_codons`) and after (`overwritten`) substitution.

    A codon may span an exon junction.
    """
    cds_positions = (
        "sequence(cds_pos - (cds_pos - 1) % 3, cds_last + 2 - (cds_last - 1) % 3)"
    )
    forward_pos = "if(strand = '+', base_no, cds_length - base_no + 1)"
    # Position 0 has no base, which correctly handles a codon truncated by the last exon.
    genomic_pos = f"""aggregate(parts, struct({forward_pos} AS rest, 0L AS pos), (seen, part) -> struct(
        seen.rest - (part.high - part.low + 1) AS rest,
        if(seen.rest > 0 AND part.low + seen.rest - 1 <= part.high,
           part.low + seen.rest - 1, seen.pos) AS pos)).pos"""
    loci = (
        edits.filter("cds_pos <= cds_last")
        .selectExpr("*", f"explode({cds_positions}) AS base_no")
        .selectExpr("site", "strand", "base_no", "site.chrom", f"{genomic_pos} AS pos")
    )
    alt_base = """if(pos >= site.pos AND pos < site.pos + length(site.alt),
                     upper(substring(site.alt, int(pos - site.pos + 1), 1)), bases)"""
    bases = with_bases(materialize(loci), tiles, "pos", "pos").withColumn(
        "new", F.expr(alt_base)
    )
    oriented = bases.withColumns(
        {"old": orient_to_strand("bases"), "new": orient_to_strand("new")}
    )
    # `collect_list` is bounded: each group spans at most one allele plus two codons.
    sorted_bases = F.expr(
        "sort_array(collect_list(struct(base_no, old, new))) AS listed"
    )
    return (
        oriented.groupBy("site")
        .agg(sorted_bases)
        .selectExpr(
            "site",
            "array_join(listed.old, '') ref_codons",
            "array_join(listed.new, '') overwritten",
        )
    )


def _coding_bases_up_to(position: str) -> str:
    overlap_len = f"greatest(least(part.high, {position}) - part.low + 1, 0)"
    return f"aggregate(parts, 0L, (total, part) -> total + {overlap_len})"


def _classify_effect() -> Column:
    """Return an expression for the MAF variant classification."""
    stops_gained = (
        "length(replace(ref_protein, '*')) - length(replace(alt_protein, '*'))"
    )
    return F.expr(f"""
        CASE WHEN region IS NOT NULL THEN region
             WHEN is_indel THEN concat(
                 if((length(added) - length(removed)) % 3 = 0, 'In_Frame_', 'Frame_Shift_'),
                 if(length(added) > length(removed), 'Ins', 'Del'))
             WHEN contains(ref_protein || alt_protein, 'X') IS NOT FALSE THEN 'Unknown'
             WHEN ref_protein = alt_protein THEN 'Silent'
             WHEN {stops_gained} > 0 THEN 'Nonsense_Mutation'
             WHEN {stops_gained} < 0 THEN 'Nonstop_Mutation'
             ELSE 'Missense_Mutation' END""")


def orient_to_strand(bases: str) -> Column:
    """Reverse-complement upper-case genomic bases if the row's `strand` is minus."""
    return F.when(F.col("strand") == "-", reverse_complement(bases)).otherwise(
        F.col(bases)
    )
