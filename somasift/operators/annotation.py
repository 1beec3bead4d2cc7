"""Parse or compute site annotations: gene, variant class, variant type and sequence context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.functions.alleles import variant_type
from somasift.functions.numbers import parse_number
from somasift.operators.cleaning import normalize_contigs
from somasift.operators.genome import annotate_sequence_context
from somasift.operators.intervals import best_region
from somasift.operators.joins import join_lookup, join_per_group
from somasift.schemas import ANNOTATION_FIELDS, NONCODING_FLAG, SITE_KEY, VARIANT_KEY
from somasift.sources.scratch import materialize

# INFO key of the annotated VCF format and the source names of the five extracted fields.
INFO_KEY = "FUNCOTATION"
FIELD_NAMES = {
    "gene": "Gencode_34_hugoSymbol",
    "variant_class": "Gencode_34_variantClassification",
    "variant_type": "Gencode_34_variantType",
    "ref_context": "Gencode_34_referenceContext",
    "gc_content": "Gencode_34_gcContent",
}

# Region classes that are not protein-coding.
NONCODING_CLASSES = ("IGR", "Intron", "RNA", "lincRNA")
INTERGENIC = "IGR"
EXON = "Exon"

_INFO_PREFIX = f"{INFO_KEY}=["


def parse_field_indices(headers: DataFrame) -> DataFrame:
    """Return each field's zero-based index in each file's last `##INFO` line, or -1 if absent."""
    names_expr = """split(regexp_extract(max_by(line, line_no), '(?s): (.*)">', 1), '[|]') AS names"""
    header_fields = (
        headers.filter("startswith(line, '##INFO')")
        .groupBy("file_name")
        .agg(F.expr(names_expr))
    )
    return header_fields.selectExpr(
        "file_name",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {field}_at"
            for field, name in FIELD_NAMES.items()
        ),
    )


def annotated_records(vcf: DataFrame) -> DataFrame:
    """Keep records whose INFO is a complete annotation list and normalize their contigs."""
    return normalize_contigs(
        vcf.filter(f"startswith(info, '{_INFO_PREFIX}') AND endswith(info, ']')")
    )


def split_annotation_fields(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the five annotation fields to `annotated_records`, using each file's header order."""
    with_indices = join_per_group(records, parse_field_indices(headers), ["file_name"])
    return _parse_fields(with_indices, records.columns)


def _parse_fields(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    payload_expr = f"substring(info, {len(_INFO_PREFIX) + 1}, length(info) - {len(_INFO_PREFIX) + 1})"
    parsed = df.withColumn(
        "fields", F.expr(f"split({payload_expr}, r'\\|')")
    ).selectExpr(
        *keep_columns,
        *(f"nullif(get(fields, {field}_at), '') AS {field}" for field in FIELD_NAMES),
    )
    return parsed.withColumn("gc_content", parse_number("gc_content"))


def flag_noncoding(
    df: DataFrame, classes: Sequence[str] = NONCODING_CLASSES, ignore_case: bool = False
) -> DataFrame:
    """Flag rows with a non-coding `variant_class`. The flag is a feature; no rows are dropped."""
    variant_class = F.upper("variant_class") if ignore_case else F.col("variant_class")
    noncoding_classes = [name.upper() if ignore_case else name for name in classes]
    return df.withColumn(
        NONCODING_FLAG, F.when(variant_class.isin(noncoding_classes), 1).otherwise(0)
    )


def site_annotations(vcf: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one annotation per site, keeping the record with the greatest (file name, INFO)."""
    field_indices = parse_field_indices(headers)
    with_indices = join_per_group(annotated_records(vcf), field_indices, ["file_name"])
    max_record = F.max(F.struct("file_name", "info", *field_indices.columns[1:])).alias(
        "record"
    )
    deduplicated = (
        with_indices.groupBy(*SITE_KEY).agg(max_record).select(*SITE_KEY, "record.*")
    )
    return flag_noncoding(_parse_fields(deduplicated, SITE_KEY))


def join_annotations(
    df: DataFrame, annotations: DataFrame, scout: DataFrame | None = None
) -> DataFrame:
    """Left join `site_annotations`. Unmatched rows get null fields and a non-coding flag of 0."""
    return join_lookup(df, annotations, SITE_KEY, scout=scout).fillna(
        0, [NONCODING_FLAG]
    )


def annotate_gene_overlap(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the gene and class of the overlapping region with the lowest (priority, gene, class)."""
    annotated = best_region(sites, regions, ["priority", "gene", "variant_class"])
    return annotated.drop("priority").fillna(INTERGENIC, ["variant_class"])


def annotate_sites(sites: DataFrame, regions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute the five annotation fields for distinct sites from gene regions and the genome.

    The gene columns pass through the sequence context lookup, which avoids an extra join.
    """
    with_genes = materialize(annotate_gene_overlap(sites.select(*VARIANT_KEY), regions))
    with_context = annotate_sequence_context(with_genes, tiles)
    annotated = with_context.withColumn("variant_type", variant_type())
    return annotated.select(*VARIANT_KEY, *ANNOTATION_FIELDS)


def computed_annotations(
    sites: DataFrame, regions: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return the output of `annotate_sites` with the schema of `site_annotations`."""
    return flag_noncoding(annotate_sites(sites, regions, tiles).drop("ref"))


def annotation_header() -> str:
    """Return the `##INFO` header line that declares the fields of `annotation_info`."""
    description = f"Site annotation. Fields are: {'|'.join(FIELD_NAMES.values())}"
    return f'##INFO=<ID={INFO_KEY},Number=A,Type=String,Description="{description}">'


def annotation_info() -> Column:
    """Serialize the five fields as an INFO string, percent-encoding any embedded delimiters."""
    fields = ", ".join(
        f"replace(replace(coalesce(string({field}), ''), '|', '%7C'), '\\t', '%09')"
        for field in FIELD_NAMES
    )
    return F.expr(f"concat('{_INFO_PREFIX}', concat_ws('|', {fields}), ']')")
