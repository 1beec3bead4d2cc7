"""Build the full column set of the Mutation Annotation Format (MAF)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.operators.joins import join_lookup
from somasift.operators.protein import TRANSLATION, orient_to_strand
from somasift.schemas import VARIANT_KEY

GENOME_BUILD = "hg19"

# Required MAF 2.4 columns in spec order, then common annotation columns, then custom columns.
MAF_COLUMNS = """
    Hugo_Symbol Entrez_Gene_Id Center NCBI_Build Chromosome Start_position End_position Strand
    Variant_Classification Variant_Type Reference_Allele Tumor_Seq_Allele1 Tumor_Seq_Allele2
    dbSNP_RS dbSNP_Val_Status Tumor_Sample_Barcode Matched_Norm_Sample_Barcode
    Match_Norm_Seq_Allele1 Match_Norm_Seq_Allele2 Tumor_Validation_Allele1 Tumor_Validation_Allele2
    Match_Norm_Validation_Allele1 Match_Norm_Validation_Allele2 Verification_Status
    Validation_Status Mutation_Status Sequencing_Phase Sequence_Source Validation_Method Score
    BAM_File Sequencer Tumor_Sample_UUID Matched_Norm_Sample_UUID
    Genome_Change Annotation_Transcript Transcript_Strand Transcript_Exon Transcript_Position
    cDNA_Change Codon_Change Protein_Change ref_context gc_content
    Protein_position ref_codon alt_codon ref_aa alt_aa vcf_pos vcf_ref vcf_alt
""".split()


def build_maf_table(
    effects: DataFrame, population: DataFrame, genome_build: str
) -> DataFrame:
    """Convert sites annotated with protein effects and sequence context to MAF rows.

    The variant key columns come first. Columns that only a sequencing centre can fill are null.
    """
    dbsnp_ids = (
        population.filter("source = 'dbsnp' AND id NOT IN ('', '.')")
        .groupBy(*VARIANT_KEY)
        .agg(F.expr("min(id) AS dbsnp_id"))
    )
    # Substitutions use the untrimmed alleles in the cDNA change.
    is_indel = F.length("ref") != F.length("alt")
    coding_alleles = {
        f"coding_{trimmed_col}": F.when(is_indel, F.col(trimmed_col)).otherwise(
            F.col(full_col)
        )
        for trimmed_col, full_col in (("removed", "ref"), ("added", "alt"))
    }
    df = join_lookup(effects, dbsnp_ids, VARIANT_KEY).withColumns(coding_alleles)
    df = df.withColumns({name: orient_to_strand(name) for name in coding_alleles})
    genome_change = _change_sql("first", "last", "removed", "added")
    cdna_change = _change_sql("cds_pos", "cds_last", "coding_removed", "coding_added")
    first_residue = "concat(left(ref_protein, 1), codon_no)"
    last_residue = "concat(right(ref_protein, 1), codon_no + length(ref_protein) - 1)"
    column_sql = {
        "Hugo_Symbol": "coalesce(gene, 'Unknown')",
        "Chromosome": "chrom",
        "Start_position": "first",
        "End_position": "last",
        "Strand": "'+'",
        "Variant_Classification": "effect",
        "Variant_Type": "variant_type",
        "Reference_Allele": _allele_sql("removed"),
        "Tumor_Seq_Allele1": _allele_sql("removed"),
        "Tumor_Seq_Allele2": _allele_sql("added"),
        "dbSNP_RS": "coalesce(dbsnp_id, 'novel')",
        "Validation_Status": "'Untested'",
        "Mutation_Status": "'Somatic'",
        "Sequence_Source": "'RNA-Seq'",
        "Genome_Change": f"concat('g.chr', chrom, ':', {genome_change})",
        "Annotation_Transcript": "transcript_id",
        "Transcript_Strand": "strand",
        "Transcript_Exon": "exon_no",
        "Transcript_Position": "cds_pos",
        "cDNA_Change": f"concat('c.', {cdna_change})",
        "Codon_Change": """concat(
            'c.(', 3 * codon_no - 2, '-', 3 * codon_no - 3 + length(ref_codons), ')',
            ref_codons, '>', alt_codons)""",
        "Protein_Change": f"""CASE
            WHEN startswith(effect, 'Frame_Shift') THEN concat('p.', {first_residue}, 'fs')
            WHEN startswith(effect, 'In_Frame') THEN concat(
                'p.', {_range_sql(first_residue, last_residue)},
                if(alt_protein = '', 'del', 'delins'), alt_protein)
            ELSE concat('p.', ref_protein, codon_no, alt_protein) END""",
        "ref_context": "ref_context",
        "gc_content": "gc_content",
        "Protein_position": "protein_pos",
        **{name: name for name in TRANSLATION},
        **{f"vcf_{name}": name for name in ("pos", "ref", "alt")},
    }
    cols = {name: F.expr(sql) for name, sql in column_sql.items()}
    cols["NCBI_Build"], null_col = F.lit(genome_build), F.expr("string(NULL)")
    return df.select(
        *VARIANT_KEY, *(cols.get(name, null_col).alias(name) for name in MAF_COLUMNS)
    )


def _allele_sql(bases: str) -> str:
    return f"if({bases} = '', '-', {bases})"


def _range_sql(start: str, end: str) -> str:
    return f"if({start} = {end}, string({start}), concat({start}, '_', {end}))"


def _change_sql(start: str, end: str, ref: str, alt: str) -> str:
    return f"""concat({_range_sql(start, end)},
        CASE WHEN {ref} = '' THEN concat('ins', {alt})
             WHEN {alt} = '' THEN concat('del', {ref})
             ELSE concat({ref}, '>', {alt}) END)"""
